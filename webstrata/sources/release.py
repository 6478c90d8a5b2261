"""Stage and publish output directories that other tools read as plain files."""

import uuid
from collections.abc import Iterable
from posixpath import dirname

from pyspark.sql import SparkSession

from webstrata.sources import files


class StagedOutput:
    """A staging area for an output. Directories are written and validated under ``draft``, then moved into place.

    Replaced directories are backed up under ``output/_replaced`` for their owner to restore or expire. Spark,
    Hive and Arrow ignore directories that start with an underscore, so they do not read duplicate rows.
    """

    def __init__(self, spark: SparkSession, output: str):
        staging_id = uuid.uuid4().hex
        self._spark, self._output = spark, output
        self.draft = f"{output}/_drafts/{staging_id}"
        self._replaced = f"{output}/_replaced/{staging_id}"

    def partitions(self, table: str = "") -> set[str]:
        """Return the partition directory names of a staged table."""
        return {
            name
            for name in files.list_names(self._spark, f"{self.draft}/{table}")
            if "=" in name
        }

    def publish(self, folders: Iterable[str]) -> None:
        """Replace the given output directories with their staged versions, removing any that were not staged.

        An interruption can leave one directory missing, but never duplicated. Rerunning the job restores it.
        """
        for folder in folders:
            for source, target in (
                (self._output, self._replaced),
                (self.draft, self._output),
            ):
                if files.exists(self._spark, f"{source}/{folder}"):
                    files.make_folder(self._spark, dirname(f"{target}/{folder}"))
                    files.move(self._spark, f"{source}/{folder}", f"{target}/{folder}")
