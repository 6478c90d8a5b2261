"""The number of stored rows read per batch does not grow with the length of the history."""

from concurrent.futures import ThreadPoolExecutor

import pyarrow.parquet as pq
import pytest

from tests.helpers import (
    at,
    make_attempt,
    make_df,
    pages_from_attempts,
    scripts,
    write_file,
)
from webstrata.jobs.stacks import CurrentStacks
from webstrata.operators.catalog import Catalog
from webstrata.sources.store import Store
from webstrata.streaming.changes import StackChanges
from webstrata.streaming.health import FailureBursts
from webstrata.streaming.renders import RenderJoin
from webstrata.streaming.scripts import UnknownScripts


class CountingStore(Store):
    n_rows_read = 0

    def read(self, table, row_filter=None, parts=None, label=""):
        self.n_rows_read += sum(
            pq.read_table(folder).num_rows
            for folder in self.folders(table, parts, label)
        )
        return super().read(table, row_filter, parts, label)


def daily_attempts(days) -> list[dict]:
    """Build one thin-content page and one failed fetch per day for each of three sites."""
    return [
        make_attempt(
            10 * day + n,
            f"s{n % 3}.test",
            scripts("app.js"),
            status=[200, 500][n // 3],
            fetched_at=at(days=day),
        )
        for day in days
        for n in range(6)
    ]


def rows_read_after(spark, folder, job_class, n_days: int) -> int:
    job_args = (
        [Catalog(make_df(spark, "signatures", []))]
        if job_class is UnknownScripts
        else []
    )
    job = job_class(spark, str(folder / "out"), *job_args)
    write_file(folder / "renders" / "none.parquet", "renders", [])
    for days in (range(n_days), [n_days]):
        job.store = CountingStore(spark, job.store.path)
        if job_class is CurrentStacks:
            job.merge(pages_from_attempts(spark, daily_attempts(days)))
        else:
            write_file(
                folder / "responses" / f"{days[0]}.parquet",
                "responses",
                daily_attempts(days),
            )
            job.catch_up(
                *(
                    str(folder / name)
                    for name in ("responses", "renders")[: len(job.inputs)]
                )
            )
    return job.store.n_rows_read


@pytest.mark.parametrize(
    "job_class",
    [CurrentStacks, StackChanges, FailureBursts, RenderJoin, UnknownScripts],
)
def test_rows_read_per_batch_do_not_grow_with_history(spark, tmp_path, job_class):
    with ThreadPoolExecutor(2) as pool:
        n_read_short, n_read_long = pool.map(
            lambda n: rows_read_after(spark, tmp_path / str(n), job_class, n), (3, 30)
        )
    assert 0 < n_read_short == n_read_long
