"""Test the output, idempotency and failure recovery of jobs that write tables."""

from __future__ import annotations

import json
import math
from collections import Counter
from itertools import count

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from pantrylens import plain_sql
from pantrylens.plans.operations import publish
from pantrylens.plans.operations.loading import (
    CLEAN_COLUMNS,
    load_clean_events,
    sample_sessions,
)
from pantrylens.plans.operations.quality import PREVIEW_ROWS, preview_tables
from pantrylens.plans.operations.refresh import refresh_daily_activity
from pantrylens.sources import SchemaError, Tables
from pantrylens.sources.folders import Folder
from pantrylens.sources.recent_groups import RecentGroupsTable
from pantrylens.sources.scratch import Scratch
from pantrylens.sources.tables import TABLE_COLUMNS
from pantrylens.sources.upserts import UpsertTable
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    create_df,
    collect_rows,
    run_sql,
)

CLEAN_SQL = f"SELECT {', '.join(CLEAN_COLUMNS)} FROM typed_events WHERE day IS NOT NULL AND payload IS NOT NULL"
QUARANTINED_SQL = """
    SELECT DISTINCT raw.*, if(day IS NULL, 'no_timestamp', 'bad_payload')
    FROM website_activity raw JOIN typed_events USING (event_id) WHERE day IS NULL OR payload IS NULL
"""


@pytest.fixture
def activity(spark, awkward):
    return Tables(spark, awkward)["website_activity"]


def create_failing_df(df):
    """Return a DataFrame with the same schema that raises an error when evaluated."""
    return df.filter(F.raise_error("stopped by the test").isNull())


def test_publish_resumes_from_failed_report(spark, awkward, tmp_path, monkeypatch):
    failing_report = "report_daily_activity"
    reports = dict(publish.REPORTS)
    monkeypatch.setitem(
        publish.REPORTS,
        failing_report,
        lambda *args: create_failing_df(reports[failing_report](*args)),
    )
    with pytest.raises(Exception, match="stopped by the test"):
        publish.publish_reports(spark, awkward, output=tmp_path)
    assert {path.name for path in tmp_path.glob("report_*")} == reports.keys() - {
        failing_report
    }

    for name in reports:
        monkeypatch.setitem(
            publish.REPORTS, name, reports[name] if name == failing_report else None
        )
    counts_df = publish.publish_reports(spark, awkward, output=tmp_path)
    assert_matches_sql(counts_df, awkward, plain_sql.build_statement("publish_reports"))
    for name in reports:
        assert_matches_sql(
            spark.read.parquet(str(tmp_path / name)),
            awkward,
            plain_sql.build_statement(name),
        )


def test_publish_lists_all_schema_errors_and_writes_nothing(spark, awkward, tmp_path):
    source = {
        name: Tables(spark, awkward)[name]
        for name in TABLE_COLUMNS
        if name != "recipe_tags"
    }
    source["us_cities"] = source["us_cities"].drop("geo_location")
    source["orders"] = source["orders"].withColumn("o_custkey", F.lit(True))
    with pytest.raises(
        SchemaError,
        match="recipe_tags cannot.*geo_location is missing.*o_custkey is boolean",
    ):
        publish.publish_reports(spark, source, output=tmp_path)
    assert not any(tmp_path.iterdir())


def test_overlapping_and_repeated_loads_deduplicate_events(
    spark, awkward, activity, tmp_path
):
    load_clean_events(
        spark,
        {"website_activity": activity.filter("event_id % 2 = 0")},
        output=tmp_path,
    )
    for _ in range(2):
        counts_df = load_clean_events(spark, awkward, output=tmp_path)
        assert_matches_sql(
            counts_df, awkward, plain_sql.build_statement("load_clean_events")
        )
        clean_df, quarantine_df = (
            spark.read.parquet(str(tmp_path / name)) for name in ("clean", "quarantine")
        )
        assert_same_rows(
            clean_df.select(*CLEAN_COLUMNS), run_sql(awkward, CLEAN_SQL, "typed_events")
        )
        assert_same_rows(
            quarantine_df, run_sql(awkward, QUARANTINED_SQL, "typed_events")
        )
    assert (tmp_path / "clean" / "day=2024-03-10").is_dir()


def test_load_recovers_from_partial_write(spark, awkward, tmp_path):
    (tmp_path / "clean").mkdir()
    original_rename = Folder.rename
    call_counter = count(1)

    def fail_on_fifth_rename(folder, target):
        if next(call_counter) == 5:
            raise OSError("stopped by the test")
        original_rename(folder, target)

    with pytest.MonkeyPatch.context() as patch, pytest.raises(OSError):
        patch.setattr(Folder, "rename", fail_on_fifth_rename)
        load_clean_events(spark, awkward, output=tmp_path)
    load_clean_events(spark, awkward, output=tmp_path)
    clean_df = spark.read.parquet(str(tmp_path / "clean"))
    assert_same_rows(
        clean_df.select(*CLEAN_COLUMNS), run_sql(awkward, CLEAN_SQL, "typed_events")
    )


def test_reloading_same_input_writes_no_new_files(spark, awkward, tmp_path):
    load_clean_events(spark, awkward, output=tmp_path)
    files = set(tmp_path.rglob("*"))
    load_clean_events(spark, awkward, output=tmp_path)
    assert set(tmp_path.rglob("*")) == files


def test_refresh_deduplicates_across_loads_and_skips_processed_loads(
    spark, awkward, activity, tmp_path
):
    first_df, second_df, third_df = activity.randomSplit([1.0, 1.0, 1.0], seed=1)
    refresh_daily_activity(spark, {"a/1": first_df, "b": second_df}, output=tmp_path)
    loads = {
        "c": third_df,
        "b": create_failing_df(second_df),
        "a/1": create_failing_df(first_df),
        "nothing": third_df.limit(0),
    }
    report_df = refresh_daily_activity(spark, loads, output=tmp_path)
    assert_matches_sql(
        report_df, awkward, plain_sql.build_statement("report_daily_activity")
    )


def test_refresh_resumes_interrupted_load_of_late_arriving_rows(
    spark, awkward, activity, tmp_path
):
    is_late = F.coalesce(
        F.col("event_timestamp") < F.expr("timestamp_ntz '2024-03-10 02:30:00'"),
        F.lit(True),
    )
    loads = {"on time": activity.filter(~is_late), "late": activity.filter(is_late)}
    initial_rows = collect_rows(
        refresh_daily_activity(spark, {"on time": loads["on time"]}, output=tmp_path)
    )
    original_commit = UpsertTable.commit

    def fail_on_report_commit(table, changes, version):
        if "avg_search_count" in changes.columns:
            raise OSError("stopped by the test")
        original_commit(table, changes, version)

    with pytest.MonkeyPatch.context() as patch, pytest.raises(OSError):
        patch.setattr(UpsertTable, "commit", fail_on_report_commit)
        refresh_daily_activity(spark, loads, output=tmp_path)
    assert_same_rows(refresh_daily_activity(spark, {}, output=tmp_path), initial_rows)
    with pytest.raises(RuntimeError, match="the load late was stopped"):
        refresh_daily_activity(spark, {"other": activity}, output=tmp_path)
    report_df = refresh_daily_activity(spark, loads, output=tmp_path)
    assert_matches_sql(
        report_df, awkward, plain_sql.build_statement("report_daily_activity")
    )


def test_batch_read_does_not_scan_full_history(spark, tmp_path):
    def generate_sessions(end_day: int, start_day: int = 0):
        """Generate 3,000 sessions per day, including a kiosk session that has a row on every day."""
        key_expr = "if(id % 3000 = 0, 'kiosk', md5(string(id))) as key"
        return spark.range(3000 * start_day, 3000 * end_day).selectExpr(
            key_expr, "date_from_unix_date(id div 3000) as day"
        )

    rows_read = []
    for days in (4, 40):
        table = RecentGroupsTable(
            Folder(spark, tmp_path / str(days)), "key string, day date", "key", "day"
        )
        table.commit(generate_sessions(days), 0)
        batch_df = generate_sessions(days + 1, start_day=days).union(
            generate_sessions(days, start_day=days - 1).filter("key like '0%'")
        )
        with Scratch(spark) as scratch:
            matched_df = table.read(batch_df, 1, scratch)
            assert_same_rows(
                matched_df, generate_sessions(days).join(batch_df, "key", "left_semi")
            )
            files = (file for file in matched_df.inputFiles() if str(tmp_path) in file)
            rows_read.append(sum(pq.read_metadata(file).num_rows for file in files))
    assert rows_read == [3003, 3039]


def test_read_returns_only_latest_version_of_each_group(spark, tmp_path):
    schema = "key string, day date, value int"
    table = RecentGroupsTable(Folder(spark, tmp_path), schema, "key", "day")
    batches = [
        [("a", None, 1), ("b", None, 2), (None, None, 3)],
        [("a", None, 4), *2 * [(None, None, 5)]],
        [],
    ]
    for version, rows in enumerate(batches):
        table.commit(create_df(spark, schema, rows), version)
    keys_df = create_df(spark, "key string", [("a",), ("b",), ("c",), (None,)])
    with Scratch(spark) as scratch:
        assert_same_rows(table.read(keys_df, 1, scratch), batches[0])
        assert_same_rows(table.read(keys_df, 3, scratch), [("b", None, 2), *batches[1]])


def test_sample_keeps_all_events_for_ten_percent_of_sessions(spark, sample, tmp_path):
    activity_df = Tables(spark, sample)["website_activity"]
    sampled_sessions = dict(
        collect_rows(sample_sessions(spark, sample, output=tmp_path))
    )
    num_sessions = activity_df.select("session_id").dropna().distinct().count()
    assert abs(len(sampled_sessions) - num_sessions / 10) <= math.sqrt(num_sessions)

    expected_df = activity_df.filter(F.col("session_id").isin(*sampled_sessions))
    assert_same_rows(spark.read.parquet(str(tmp_path / "sample")), expected_df)
    assert_same_rows(
        sampled_sessions.items(), expected_df.groupBy("session_id").count()
    )
    deduplicated_source = {
        "website_activity": activity_df.dropDuplicates(["session_id"])
    }
    assert (
        dict(collect_rows(sample_sessions(spark, deduplicated_source))).keys()
        == sampled_sessions.keys()
    )


def test_previews_contain_source_rows_with_consecutive_row_numbers(spark, awkward):
    previews = preview_tables(spark, awkward).collect()
    for name, limit in PREVIEW_ROWS.items():
        source_counts = Counter(
            json.dumps(
                {key: value for key, value in row.asDict().items() if value is not None}
            )
            for row in Tables(spark, awkward)[name].collect()
        )
        preview_rows = [row for row in previews if row.table_name == name]
        assert sorted(row.row_no for row in preview_rows) == list(
            range(1, min(limit, source_counts.total()) + 1)
        )
        assert (
            Counter(json.dumps(json.loads(row.row_json)) for row in preview_rows)
            <= source_counts
        )
