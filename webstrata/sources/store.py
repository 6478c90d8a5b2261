"""Mutable tables with atomic commits, which stay readable if a job is interrupted at any point.

Each commit writes to new directories named after its number, and becomes visible only once its marker exists::

    store/<table>/part=<part>/number=7/part-*
    store/_commits/00000007-change-<label>

Files are never overwritten or deleted. A store supports one writer process at a time and any number of readers.
"""

import threading
from collections.abc import Callable, Collection, Mapping
from dataclasses import dataclass
from typing import NamedTuple
from urllib.parse import quote, unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from webstrata.sources import files

COMPACT_AFTER = 20
N_BUCKETS = 16

_DEFAULT_PARTITION = "0"
_NUMBERING_LOCK = threading.Lock()


def partition_by_day(timestamp_col: str) -> str:
    """Return a ``Table.part`` expression that partitions by UTC day. Consecutive days have consecutive values."""
    return f"floor(unix_seconds({timestamp_col}) / 86400)"


def partition_by_bucket(key: str) -> str:
    """Return a ``Table.part`` expression that partitions by the hash bucket of a key."""
    return f"pmod(xxhash64({key}), {N_BUCKETS})"


@dataclass(frozen=True)
class Table:
    """The definition of a table in a store. By default, each commit appends rows."""

    name: str
    schema: str
    key: tuple[str, ...] = ()
    """Optional primary key. If set, commits upsert rows by key, or delete them where ``deleted`` is true."""
    part: str = _DEFAULT_PARTITION
    """SQL expression for a low-cardinality integer partition value, which must be equal for all rows with the
    same key. Partitions are read and compacted independently."""
    format: str = "parquet"

    def columns(self) -> list[str]:
        """Return the column names exposed to readers."""
        return StructType.fromDDL(self.schema).names

    def stored_schema(self) -> StructType:
        """Return the schema of the data files, including the metadata columns of keyed tables."""
        return StructType.fromDDL(
            f"{self.schema}, deleted boolean, commit int" if self.key else self.schema
        )

    def parts_of(self, df: DataFrame, margin: int = 0) -> set[int]:
        """Return the partition values of the rows in ``df``, plus all values within ``margin`` of them."""
        partitions = df.selectExpr(self.part).distinct().collect()
        return {
            partition + offset
            for (partition,) in partitions
            for offset in range(-margin, margin + 1)
        }


class _Commit(NamedTuple):
    number: int
    kind: str
    """One of "change" (incremental), "fold" (replaces the partitions it compacts) or "full" (replaces all data)."""
    label: str


class Store:
    """A directory of tables that are updated together in atomic commits."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")

    def holds(self, table: Table) -> bool:
        """Return whether the path is a store that has commits and contains the table."""
        return bool(self._commits()) and table.name in files.list_names(
            self.spark, self.path
        )

    def labels(self) -> list[str]:
        """Return all commit labels, oldest first. Jobs use them to skip work that is already committed."""
        return [commit.label for commit in self._commits() if commit.label]

    def commit(
        self,
        changes: Mapping[Table, DataFrame],
        label: str = "",
        *,
        replace: bool = False,
    ) -> None:
        """Atomically write rows to the given tables. With ``replace``, they supersede all rows in the store."""
        self._commit(changes, "full" if replace else "change", label)

    def compact(self, *tables: Table, after: int = COMPACT_AFTER) -> None:
        """Every ``after`` incremental commits, compact only the partitions with over ``after // 2`` directories."""
        if [commit.kind for commit in self._commits()[-after:]] != ["change"] * after:
            return
        compacted = {}
        for table in tables:
            if parts := [
                partition
                for partition, paths in self._folders(table).items()
                if len(paths) > after // 2
            ]:
                compacted[table] = self.read(table, parts=parts)
        self._commit(compacted, "fold", "")

    def folders(
        self, table: Table, parts: Collection[int] | None = None, label: str = ""
    ) -> list[str]:
        """Return the directories ``read`` scans. Table directories not in the unfiltered list are safe to expire."""
        return [
            path
            for paths in self._folders(table, parts, label).values()
            for path in paths
        ]

    def read(
        self,
        table: Table,
        prefilter: Callable[[DataFrame], DataFrame] | None = None,
        parts: Collection[int] | None = None,
        label: str = "",
    ) -> DataFrame:
        """Read the latest snapshot, optionally filtered by partition (``parts``) or commit ``label`` prefix.

        ``prefilter`` drops unwanted keys before the shuffle that selects the latest version of each key.
        """
        partition_paths = self._folders(table, parts, label).values()
        all_paths = [path for paths in partition_paths for path in paths]
        if not all_paths:
            return (
                self.spark.range(1)
                .limit(0)
                .drop("id")
                .to(StructType.fromDDL(table.schema))
            )
        df = self.spark.read.load(all_paths, table.format, table.stored_schema())
        if prefilter:
            df = prefilter(df)
        if table.key and any(len(paths) > 1 for paths in partition_paths):
            values = F.struct(
                "deleted", *(name for name in table.columns() if name not in table.key)
            )
            df = (
                df.groupBy(*table.key)
                .agg(F.max_by(values, "commit").alias("row"))
                .select(*table.key, "row.*")
            )
        if table.key:
            df = df.filter(~F.col("deleted"))
        return df.select(*table.columns())

    def _commit(
        self, changes: Mapping[Table, DataFrame], kind: str, label: str
    ) -> None:
        with _NUMBERING_LOCK:
            commit_number = len(files.list_names(self.spark, f"{self.path}/_begun")) + 1
            files.create_marker(self.spark, f"{self.path}/_begun/{commit_number:08d}")
        for table, df in changes.items():
            if table.key:
                is_deleted = (
                    F.col("deleted") if "deleted" in df.columns else F.lit(False)
                )
                df = df.withColumns(
                    {"deleted": is_deleted, "commit": F.lit(commit_number)}
                )
            df = df.to(table.stored_schema())
            table_path = f"{self.path}/{table.name}"
            if table.part == _DEFAULT_PARTITION:
                df.write.save(
                    f"{table_path}/part={_DEFAULT_PARTITION}/number={commit_number}",
                    table.format,
                )
            else:
                output_df = df.withColumns(
                    {"part": F.expr(table.part), "number": F.lit(commit_number)}
                )
                output_df.hint("rebalance", "part").write.save(
                    table_path, table.format, "append", ["part", "number"]
                )
        files.create_marker(
            self.spark,
            f"{self.path}/_commits/{commit_number:08d}-{kind}-{quote(label, safe='')}",
        )

    def _commits(self) -> list[_Commit]:
        markers = (
            name.split("-", 2)
            for name in files.list_names(self.spark, f"{self.path}/_commits")
        )
        return [
            _Commit(int(number), kind, unquote(label))
            for number, kind, label in markers
        ]

    def _folders(
        self, table: Table, parts: Collection[int] | None = None, label: str = ""
    ) -> dict[int, list[str]]:
        commits = self._commits()
        last_full = max(
            (commit.number for commit in commits if commit.kind == "full"), default=0
        )
        kinds = {
            number: kind
            for number, kind, commit_label in commits
            if number >= last_full and commit_label.startswith(label)
        }
        table_path = f"{self.path}/{table.name}"
        paths = {}
        for partition in self._values(table_path) if parts is None else parts:
            commit_numbers = [
                number
                for number in self._values(f"{table_path}/part={partition}")
                if number in kinds
            ]
            last_compaction = max(
                (number for number in commit_numbers if kinds[number] == "fold"),
                default=0,
            )
            paths[partition] = [
                f"{table_path}/part={partition}/number={number}"
                for number in commit_numbers
                if number >= last_compaction
            ]
        return paths

    def _values(self, path: str) -> list[int]:
        """Return the sorted partition values of the ``column=value`` subdirectories."""
        return sorted(
            int(name.partition("=")[2])
            for name in files.list_names(self.spark, path)
            if "=" in name
        )
