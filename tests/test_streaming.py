"""Streaming results are independent of batch boundaries, arrival order, duplicates and restarts."""

from concurrent.futures import ThreadPoolExecutor
from random import Random

import pytest

from tests.awkward import generate_edge_case_tables
from tests.helpers import (
    assert_same_table,
    at,
    make_attempt,
    make_df,
    rows,
    run_sql,
    scripts,
    write_file,
)
from webstrata.dataset import Dataset
from webstrata.operators.catalog import Catalog
from webstrata.plans.sql import build_statement
from webstrata.streaming.changes import StackChanges
from webstrata.streaming.detections import DailyCounts, ProfileStream, RollingProfiles
from webstrata.streaming.health import FailureBursts, FetchHealth
from webstrata.streaming.renders import RenderJoin
from webstrata.streaming.scripts import UnknownScripts

JOBS = {
    "detect_incremental": ProfileStream,
    "stream_tech_counts": DailyCounts,
    "stream_fetch_health": FetchHealth,
    "stream_failure_bursts": FailureBursts,
    "stream_stack_changes": StackChanges,
    "stream_render_join": RenderJoin,
    "stream_unknown_scripts": UnknownScripts,
}


def run_roughly(spark, folder, tables_folder, job_class):
    """Stream the edge-case rows in random order, so duplicate and adjacent rows land in different batches.

    Each batch uses a new job instance. The second simulates a crash just before Spark commits the batch.
    """
    job_args = (
        [Dataset(spark, tables_folder).catalog] if job_class is UnknownScripts else []
    )
    tables = generate_edge_case_tables()
    input_names = ["responses", "renders"][: len(job_class.inputs)]
    for name in input_names:
        Random(3).shuffle(tables[name])
    for batch_id in range(3):
        for name in input_names:
            write_file(
                folder / name / f"{batch_id}.parquet", name, tables[name][batch_id::3]
            )
        job = job_class(spark, str(folder / "out"), *job_args)
        job.catch_up(*(str(folder / name) for name in input_names))
        if batch_id == 1:
            for commit_file in ("1", ".1.crc"):
                (folder / "out" / "progress" / "commits" / commit_file).unlink()
    return job.result().toArrow()


@pytest.fixture(scope="module")
def rough_results(spark, folders, tmp_path_factory):
    with ThreadPoolExecutor(4) as pool:
        yield {
            name: pool.submit(
                run_roughly,
                spark,
                tmp_path_factory.mktemp(name),
                folders["awkward"],
                job_class,
            )
            for name, job_class in JOBS.items()
        }


@pytest.mark.parametrize("name", JOBS)
def test_result_matches_sql_despite_out_of_order_input_and_crash(
    rough_results, folders, name
):
    expected = run_sql(folders["awkward"], build_statement(name))
    assert expected.num_rows
    assert_same_table(rough_results[name].result(), expected)


@pytest.fixture
def deliver(tmp_path):
    """Return a function that adds a file to each input directory, runs the job and returns its result rows."""

    def run_batch(job, *input_batches):
        input_dirs = [
            tmp_path / name for name in ("responses", "renders")[: len(input_batches)]
        ]
        for input_dir, records in zip(input_dirs, input_batches):
            write_file(
                input_dir / f"{len(list(input_dir.glob('*')))}.parquet",
                input_dir.name,
                records,
            )
        job.catch_up(*map(str, input_dirs))
        return rows(job.result())

    return run_batch


def test_late_failure_merges_two_bursts(spark, tmp_path, deliver):
    def make_failures(*minutes):
        return [
            make_attempt(minute, status=429, fetched_at=at(minutes=minute))
            for minute in minutes
        ]

    job = FailureBursts(spark, str(tmp_path / "out"))
    assert len(deliver(job, make_failures(0, 1, 2, 62, 63, 64))) == 2
    assert deliver(job, make_failures(32, 2)) == [
        ("shop.test", at(), at(minutes=64), 7, 7)
    ]


def test_late_page_corrects_change_feed(spark, tmp_path, deliver):
    def make_page(day, source):
        return make_attempt(day, body=scripts(source), fetched_at=at(days=day))

    job = StackChanges(spark, str(tmp_path / "out"))
    assert deliver(job, [make_page(1, "app.js"), make_page(3, "vue.js")]) == [
        ("shop.test", 3, "Vue", "added", at(days=3), 1)
    ]
    assert deliver(job, [make_page(2, "vue.js")]) == [
        ("shop.test", 2, "Vue", "added", at(days=2), 1)
    ]


def test_page_and_render_join_in_either_arrival_order(spark, tmp_path, deliver):
    def make_render(response_id):
        return (
            10 * response_id,
            response_id,
            at(hours=24),
            None,
            '<a href="https://shop.test/a.php">',
        )

    job = RenderJoin(spark, str(tmp_path / "out"))
    joined_values = ("empty_body", at(hours=24), "PHP")
    assert deliver(job, [make_attempt(1)], [make_render(2)]) == [
        (1, None, "empty_body", None, None)
    ]
    assert deliver(job, [make_attempt(2), make_attempt(1)], [make_render(1)]) == [
        (1, 10, *joined_values),
        (2, 20, *joined_values),
    ]


@pytest.mark.parametrize("rules_per_pass", [100, 2])
def test_profile_stream_supports_single_and_multi_pass_catalogs(
    spark, tmp_path, deliver, rules_per_pass
):
    rules = [(name, name, "script", "", f"{name}.js", 100) for name in "ABCDEF"]
    job = ProfileStream(
        spark,
        str(tmp_path / "out"),
        Catalog(make_df(spark, "signatures", rules), rules_per_pass),
    )
    assert deliver(
        job, [make_attempt(1, body=scripts("a.js b.js c.js d.js", "f.js"))]
    ) == [(1, "shop.test", "A,B,C,D,F")]


def test_each_period_checkpoints_only_its_own_files_and_processes_late_files(
    spark, tmp_path
):
    for response_id, period in enumerate(["monday", "tuesday", "monday"]):
        write_file(
            tmp_path / "inbox" / period / f"{response_id}.parquet",
            "responses",
            [make_attempt(response_id)],
        )
        job = RollingProfiles(spark, str(tmp_path / "out"))
        job.catch_up(str(tmp_path / "inbox"))
    assert rows(job.result(), "response_id") == [(0,), (1,), (2,)]
    source_logs = tmp_path.glob("out/tuesday/progress/sources/0/[0-9]*")
    assert sum(log.read_text().count(".parquet") for log in source_logs) == 1
