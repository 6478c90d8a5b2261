"""Tests for schema validation, the shared scratch directory and the store."""

from pathlib import Path
from types import SimpleNamespace

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from tests.helpers import make_attempt, make_df, rows
from webstrata.sources.rule_files import read_rules
from webstrata.sources.store import Store, Table
from webstrata.sources.tables import (
    SchemaError,
    read_domain_list,
    read_domains,
    read_responses,
)
from webstrata.sources.workspace import (
    materialize,
    scratch_path,
    stage,
    temporary_tables,
)

LOG = Table("log", "name string, n int")
KEYED = Table("keyed", "name string, n int", key=("name",))
PARTITIONED = Table("parted", "name string, n int", key=("name",), part="length(name)")


def values(spark, *records):
    return spark.sql(f"SELECT * FROM VALUES {', '.join(records)}")


@pytest.mark.parametrize("columns", ["'a.test' AS domain", "1 AS root_domain"])
@pytest.mark.parametrize("read", [read_domain_list, read_domains])
def test_domain_list_requires_string_root_domain_column(spark, tmp_path, read, columns):
    spark.sql(f"SELECT {columns}").write.parquet(str(tmp_path / "list"))
    with pytest.raises(SchemaError, match="root_domain"):
        read(spark, str(tmp_path / "list"))


def test_domain_list_requires_only_root_domain(spark, tmp_path):
    spark.sql("SELECT 1 AS rank, 'a.test' AS root_domain").write.parquet(
        str(tmp_path / "list")
    )
    assert rows(read_domains(spark, str(tmp_path / "list"))) == [("a.test", None, None)]


def test_responses_without_body_column_raise_schema_error(spark, tmp_path):
    make_df(spark, "responses", [make_attempt(1)]).drop("body").write.parquet(
        str(tmp_path / "responses")
    )
    with pytest.raises(SchemaError, match="no column body"):
        read_responses(spark, str(tmp_path / "responses"))


def test_malformed_rule_file_raises_instead_of_dropping_rules(spark, tmp_path):
    (tmp_path / "rules.json").write_text('{"sig_id": "a", "confidence": "high"}\n')
    with pytest.raises((Py4JJavaError, PySparkException)):
        read_rules(spark, str(tmp_path / "rules.json")).collect()


def test_intermediate_results_use_configured_checkpoint_dir(spark):
    shared_dir = spark.conf.get("spark.checkpoint.dir")
    assert scratch_path(spark, "x").startswith(shared_dir) and scratch_path(
        spark, "x"
    ) != scratch_path(spark, "x")
    assert (
        materialize(spark.range(3)).count() == 3
        and shared_dir in spark.sparkContext.getCheckpointDir()
    )


def test_scratch_path_requires_checkpoint_dir_on_cluster():
    cluster = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        scratch_path(cluster, "x")


def test_appends_upserts_and_deletes_survive_compaction(spark, tmp_path):
    store = Store(spark, str(tmp_path))
    assert rows(store.read(KEYED)) == [] and store.read(KEYED).columns == ["name", "n"]
    initial_df = values(spark, "('a', 1)", "('b', 1)", "(NULL, 1)").toDF("name", "n")
    changes_df = values(
        spark, "('a', 2, false)", "('b', 2, true)", "(NULL, 2, false)"
    ).toDF("name", "n", "deleted")
    store.commit({LOG: initial_df, KEYED: initial_df}, "first/1")
    store.commit({LOG: changes_df, KEYED: changes_df}, "second-2")
    for n_folders in (2, 1):
        assert len(store.folders(KEYED)) == n_folders
        assert rows(store.read(KEYED)) == [(None, 2), ("a", 2)]
        assert store.read(LOG).count() == 6
        assert store.labels() == ["first/1", "second-2"]
        store.compact(LOG, KEYED, after=2)


def test_failed_commit_leaves_all_tables_unchanged(spark, tmp_path):
    store = Store(spark, str(tmp_path))
    df = values(spark, "('a', 1)").toDF("name", "n")
    store.commit({LOG: df, KEYED: df})
    with pytest.raises((Py4JJavaError, PySparkException)):
        store.commit(
            {
                LOG: df,
                KEYED: df.repartition(1).withColumn(
                    "n", F.raise_error("stopped").cast("int")
                ),
            }
        )
    assert rows(store.read(LOG)) == rows(store.read(KEYED)) == [("a", 1)]
    store.commit({LOG: df, KEYED: df})
    assert rows(store.read(LOG)) == [("a", 1)] * 2


def test_partitions_are_read_and_compacted_independently(spark, tmp_path):
    store = Store(spark, str(tmp_path))
    store.commit(
        {
            PARTITIONED: values(spark, "('a', 1)", "('bb', 1)", "('cc', 1)").toDF(
                "name", "n"
            )
        }
    )
    store.commit({PARTITIONED: values(spark, "('bb', 2)").toDF("name", "n")})
    unchanged_dirs = store.folders(PARTITIONED, [1])
    for n_folders in (2, 1):
        assert (
            len(store.folders(PARTITIONED, [2, 3])) == n_folders
            and store.folders(PARTITIONED, [1]) == unchanged_dirs
        )
        assert rows(store.read(PARTITIONED, parts=[2, 3])) == [("bb", 2), ("cc", 1)]
        assert rows(store.read(PARTITIONED)) == [("a", 1), ("bb", 2), ("cc", 1)]
        store.compact(PARTITIONED, after=2)


def test_only_temporary_tables_are_deleted_on_context_exit(spark):
    with temporary_tables(spark) as stage_temp:
        temp_df = stage_temp(spark.range(3))
        staged_df = stage(temp_df)
        temp_file = Path(temp_df.inputFiles()[0].removeprefix("file:"))
        assert temp_file.exists()
    assert not temp_file.parent.exists() and staged_df.count() == 3
