"""Test the output and idempotency of the batch jobs."""

import csv
import json
from datetime import date
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from tests.helpers import (
    assert_same_table,
    at,
    make_attempt,
    make_df,
    read_output_lines,
    pages_from_attempts,
    rows,
    run_sql,
    scripts,
    write_file,
)
from webstrata import cli
from webstrata.dataset import Dataset
from webstrata.functions.arrays import join_with_commas
from webstrata.jobs import catalog, lists, publish
from webstrata.jobs.stacks import CurrentStacks, UsageHistory
from webstrata.operators.catalog import Catalog
from webstrata.operators.detect import build_crawl_snapshots, detect_site_stacks
from webstrata.plans.sql import build_statement
from webstrata.sources.rule_files import read_rules
from webstrata.sources.store import Store
from webstrata.sources.tables import read_domain_list
from webstrata.sources.workspace import materialize


@pytest.fixture(scope="module")
def data(spark, folders):
    return Dataset(spark, folders["awkward"])


def expected_result(data, query_name):
    return run_sql(data.folder, build_statement(query_name))


def test_export_accounts_for_every_attempt_and_is_idempotent(spark, data, tmp_path):
    first_export = publish.export_crawls(
        spark, data.path("responses"), str(tmp_path / "out")
    )
    published = rows(first_export.lines)
    n_quarantined = first_export.quarantine.count()
    assert (
        len(published) + n_quarantined
        == data.responses.select("response_id").distinct().count()
    )
    assert first_export.total == sum(
        len(json.loads(line)["technologies"]) for _, line in published
    )
    assert {'q"uote.test', "étoile.test"} <= {
        json.loads(line)["domain"] for _, line in published
    }
    assert (
        rows(
            publish.export_crawls(
                spark, data.path("responses"), str(tmp_path / "out")
            ).lines
        )
        == published
    )
    assert (
        rows(spark.read.text(str(tmp_path / "out" / "profiles")), "crawl_date", "value")
        == published
    )
    assert (
        spark.read.parquet(str(tmp_path / "out" / "quarantine")).count()
        == n_quarantined
    )
    assert {folder.name for folder in tmp_path.glob("out/profiles/*")} == {
        f"crawl_date={day}" for day, _ in published
    }

    replacement_path = write_file(
        tmp_path / "redone.parquet", "responses", [make_attempt(1, "only.test")]
    )
    updated_export = publish.export_crawls(
        spark, replacement_path, str(tmp_path / "out")
    )
    first_crawl = date(2025, 1, 6)
    unchanged_rows = [row for row in published if row[0] != first_crawl]
    assert rows(updated_export.lines) == [
        (first_crawl, '{"domain":"only.test","technologies":[]}'),
        *unchanged_rows,
    ]
    assert updated_export.quarantine.filter(
        F.col("crawl_date") == first_crawl
    ).isEmpty()


def test_import_rejects_malformed_profiles_and_reports_count_mismatch(spark, tmp_path):
    valid_lines = [
        '{"domain":"a.test","technologies":["A","B"]}',
        ' {"technologies":[],"domain":"\\u00e9","more":1} ',
    ]
    # Synthetic lines, each deliberately malformed in a different way.
    malformed_lines = [
        '{"domain":"a"b.test","technologies":["A"]}',
        '{"domain":"a.test\\","technologies":[]}',
        '{"domain":"a.test","technologies":[]} and more',
        '{"domain":1,"technologies":[]}',
        '{"domain":"a.test","technologies":[1]}',
        '{"domain":"a.test","technologies":["A",null]}',
        '{"domain":"a.test"}',
        "{'domain':'a.test','technologies':[]}",
        "WARN something happened",
    ]
    (tmp_path / "console.txt").write_text(
        "\n".join([*valid_lines, *malformed_lines, "Total technologies detected: 7"])
    )
    imported = publish.import_profiles(
        spark, str(tmp_path / "console.txt"), str(tmp_path / "out")
    )
    assert rows(spark.read.parquet(str(tmp_path / "out" / "profiles"))) == [
        ("a.test", ["A", "B"]),
        ("é", []),
    ]
    assert read_output_lines(tmp_path / "out" / "rejected") == sorted(malformed_lines)
    assert imported.gap == 5


def test_compaction_preserves_attempts_and_is_idempotent(spark, data, tmp_path):
    for _ in range(2):
        publish.compact_responses(data.responses, str(tmp_path))
    compacted = spark.read.parquet(str(tmp_path)).select(data.responses.columns)
    assert (
        compacted.orderBy("response_id").collect()
        == data.responses.distinct().orderBy("response_id").collect()
    )
    assert all(
        row.n_rows_in == row.n_rows_out
        for row in publish.compact_responses(compacted, str(tmp_path)).collect()
    )


def test_compaction_fails_without_publishing_on_row_count_mismatch(
    spark, data, tmp_path, monkeypatch
):
    monkeypatch.setattr(
        publish, "prefilter", lambda attempts, *_, **__: attempts.limit(1)
    )
    with pytest.raises(publish.RowCountMismatchError):
        publish.compact_responses(data.responses, str(tmp_path))
    assert not any(tmp_path.glob("crawl_date=*"))


def test_applying_edit_feed_is_idempotent(spark, data, tmp_path):
    first_run = rows(
        catalog.update_catalog(data.signatures, data.signature_edits, str(tmp_path))
    )
    assert (
        rows(
            catalog.update_catalog(
                read_rules(spark, str(tmp_path)), data.signature_edits, str(tmp_path)
            )
        )
        == first_run
    )
    verdicts = rows(
        expected_result(data, "catalog_edit_validate"), "edit_id", "verdict"
    )
    rejected = Store(spark, str(tmp_path)).read(catalog.REJECTED_EDITS)
    assert rows(rejected, "edit_id", "verdict") == [
        row for row in verdicts if row[1] != "ok"
    ]
    assert len({verdict for _, verdict in verdicts}) == 9


def test_backfill_matches_full_run_and_is_idempotent(spark, data, tmp_path):
    new_catalog = Catalog(
        catalog.update_catalog(
            data.signatures, data.signature_edits, str(tmp_path / "catalog")
        )
    )
    findings_path = str(tmp_path / "findings")
    catalog.sync_findings(data.pages, data.catalog, findings_path)
    assert set(
        rows(catalog.sync_findings(data.pages, new_catalog, findings_path), "change")
    ) == {("added",), ("removed",)}
    assert catalog.sync_findings(data.pages, new_catalog, findings_path).isEmpty()
    full_run = detect_site_stacks(data.pages, new_catalog).select(
        "site", F.explode("technologies")
    )
    assert rows(Store(spark, findings_path).read(catalog.FINDINGS)) == rows(full_run)


def test_calibration_updates_only_catalog_confidences(spark, data, tmp_path):
    calibration = catalog.calibrate_catalog(
        data.pages, data.known_stacks, data.catalog, str(tmp_path / "rules")
    )
    calibrated_rules = read_rules(spark, str(tmp_path / "rules"))
    assert rows(calibrated_rules.drop("confidence")) == rows(
        data.signatures.drop("confidence")
    )
    assert rows(calibrated_rules, "sig_id", "confidence") == rows(
        calibration, "sig_id", "new_confidence"
    )


def test_current_stacks_merge_handles_out_of_order_and_overlapping_batches(
    spark, data, tmp_path
):
    table = CurrentStacks(spark, str(tmp_path))
    newer_batch = data.pages.filter(F.col("fetched_at") > at(days=20))
    older_batch = data.pages.filter(F.col("fetched_at") < at(days=90))
    for batch in (newer_batch, older_batch, newer_batch):
        table.merge(batch)
    merged = table.read().withColumn("technologies", join_with_commas("technologies"))
    assert_same_table(merged.toArrow(), expected_result(data, "current_stack"))
    assert {Path(folder).name for folder in table.store.folders(table.SITES)} == {
        "number=1",
        "number=2",
    }


def test_incremental_history_merge_matches_full_rebuild(spark, data, tmp_path):
    snapshots = materialize(build_crawl_snapshots(data.pages))
    history = UsageHistory(spark, str(tmp_path))
    for (crawl_date,) in rows(snapshots.select("crawl_date").distinct()):
        history.merge(snapshots, crawl_date)
        history.merge(snapshots, crawl_date)
    assert_same_table(history.read().toArrow(), expected_result(data, "tech_history"))


def test_history_rejects_late_arriving_crawl_until_rebuilt(spark, data, tmp_path):
    snapshots = materialize(build_crawl_snapshots(data.pages))
    history = UsageHistory(spark, str(tmp_path))
    (older_date,), (newer_date,), *_ = rows(snapshots.select("crawl_date").distinct())
    history.merge(snapshots, newer_date)
    with pytest.raises(ValueError, match="rebuild"):
        history.merge(snapshots, older_date)
    history.rebuild(snapshots, through=newer_date)
    history.merge(snapshots, older_date)


def test_cleaned_lists_and_recrawl_queues_are_readable_as_domain_lists(
    spark, data, tmp_path
):
    hosts = lists.clean_domain_list(data.domains, str(tmp_path))
    assert rows(read_domain_list(spark, str(tmp_path / "domains"))) == rows(
        hosts.filter("verdict = 'ok'"), "host"
    )
    assert rows(spark.read.parquet(str(tmp_path / "rejected"))) == rows(
        hosts.filter("verdict <> 'ok'")
    )
    recrawl_queue = lists.queue_recrawl(
        data.domains, data.responses, str(tmp_path / "queue")
    )
    assert rows(read_domain_list(spark, str(tmp_path / "queue"))) == rows(
        recrawl_queue, "site"
    )


def test_only_flagged_pages_without_a_render_are_queued(spark, tmp_path):
    pages = [
        make_attempt(1, body="word " * 20),
        make_attempt(2, body=scripts("app.js")),
        make_attempt(3, body=None),
    ]
    renders = [
        (1, 1, at(), None, scripts("vue")),
        (2, 2, at(), None, scripts("vue")),
        (3, 3, at(), "crash", None),
    ]
    profiles = lists.detect_with_renders(
        pages_from_attempts(spark, pages),
        make_df(spark, "renders", renders),
        str(tmp_path),
    )
    assert rows(profiles, "mode", "technologies") == [
        ("pending", ""),
        ("rendered", "Vue"),
        ("static", ""),
    ]
    assert rows(spark.read.parquet(str(tmp_path / "render_queue"))) == [
        (3, "shop.test")
    ]


@pytest.fixture
def command(spark, tmp_path):
    """Provide a function that runs a CLI command on two sites and a rule file and returns its output directory."""
    pages = [
        make_attempt(1, "a.test", scripts("yoast.js")),
        make_attempt(2, 'b",.test', scripts("vue.js", "yoast.js")),
    ]
    rule = {
        "sig_id": "1",
        "technology": "Yoast SEO",
        "vector": "script",
        "needle": "yoast",
        "confidence": 40,
    }
    (tmp_path / "rules.json").write_text(
        f"{json.dumps(rule)}\n{json.dumps(rule | {'sig_id': '2', 'needle': ''})}"
    )
    paths = {
        "responses": write_file(
            tmp_path / "inbox" / "responses.parquet", "responses", pages
        ),
        "domains": write_file(
            tmp_path / "domains.parquet",
            "domains",
            [("a.test",), ('b",.test',), ("c.test",)],
        ),
        "edits": write_file(
            tmp_path / "edits.parquet",
            "signature_edits",
            [(1, at(), '{"op":"delete","sig_id":"2"}')],
        ),
        "categories": write_file(
            tmp_path / "categories.parquet", "tech_categories", [("Vue", "framework")]
        ),
        "rules": tmp_path / "rules.json",
        "inbox": tmp_path / "inbox",
    }

    def run_command(name, *inputs, options=()):
        cli.main(
            [
                name,
                *(f"--{flag}={paths[flag]}" for flag in inputs),
                f"--output={tmp_path / name}",
                *options,
            ]
        )
        return tmp_path / name

    return run_command


def test_scan_command(command, caplog):
    assert read_output_lines(command("scan", "domains", "responses") / "profiles") == [
        '{"domain":"a.test","technologies":["Yoast SEO"]}',
        '{"domain":"b\\",.test","technologies":["Vue","Yoast SEO"]}',
    ]
    assert "Total technologies detected: 3" in caplog.messages


def test_scan_command_prints_rule_file_detections_in_strict_mode(command, capfdbinary):
    command("scan", "domains", "responses", "rules", options=["--strict", "--stdout"])
    *lines, summary_line, trailing_output = capfdbinary.readouterr().out.split(b"\n")
    assert [json.loads(line)["technologies"] for line in lines] == [["Yoast SEO"]] * 2
    assert (summary_line, trailing_output) == (b"Total technologies detected: 2", b"")


def test_commands_read_a_feature_table_in_place_of_responses(spark, command):
    output = command(
        "backfill", "rules", options=[f"--responses={command('features', 'responses')}"]
    )
    findings = Store(spark, str(output)).read(catalog.FINDINGS)
    assert rows(findings) == [("a.test", "Yoast SEO"), ('b",.test', "Yoast SEO")]


def test_share_command_reads_stored_stacks(spark, command):
    output = command(
        "share", options=[f"--current-stacks={command('merge-stacks', 'responses')}"]
    )
    assert rows(spark.read.parquet(str(output))) == [
        ("Vue", 1, 0.5, 2),
        ("Yoast SEO", 2, 1.0, 1),
    ]


def test_detect_command(spark, command):
    output = command("detect", "responses", "rules", options=["--min-score=40"])
    stacks = spark.read.parquet(str(output / "stacks")).filter("site = 'a.test'")
    assert rows(stacks) == [
        ("a.test", "WordPress", False, 40),
        ("a.test", "Yoast SEO", True, 40),
    ]
    assert rows(spark.read.parquet(str(output / "dead_rules")), "sig_id", "defect") == [
        ("2", "empty_needle")
    ]


def test_search_command(command):
    output = command(
        "search",
        "domains",
        "responses",
        options=["--all-of", "Vue", "Yoast SEO", "--none-of", "React"],
    )
    matches = [
        row
        for file in output.glob("part-*")
        for row in csv.DictReader(file.read_text().splitlines())
    ]
    assert [(row["site"], row["technologies"]) for row in matches] == [
        ('b",.test', "Vue,Yoast SEO")
    ]


@pytest.mark.parametrize(
    ("name", "inputs", "options"),
    [
        ("resume", ["domains", "responses"], ["--offline"]),
        ("export", ["responses"], ["--strict"]),
        ("compact", ["responses"], []),
        ("clean-list", ["domains"], []),
        ("queue", ["domains", "responses"], []),
        ("update-catalog", ["rules", "edits"], []),
        ("backfill", ["responses", "rules"], []),
        ("merge-stacks", ["responses", "rules"], []),
        ("merge-history", ["responses"], ["--crawl-date=2025-01-06"]),
        ("diff", ["responses"], ["--from-crawl=2025-01-06", "--to-crawl=2025-02-03"]),
        ("enrich", ["domains", "responses", "rules", "categories"], []),
        ("stream", ["inbox"], ["--job=profiles"]),
    ],
)
def test_other_commands_write_their_output(command, name, inputs, options):
    assert any(command(name, *inputs, options=options).rglob("part-*"))
