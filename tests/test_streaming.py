"""The streams over several batches, with a failure and a restart, against their batch definitions."""

from __future__ import annotations

import time
from concurrent.futures import ThreadPoolExecutor
from itertools import count
from pathlib import Path
from unittest.mock import patch

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from pantrylens import plain_sql
from pantrylens.session import RECOMMENDED_SETTINGS
from pantrylens.sources.tables import TABLE_COLUMNS
from pantrylens.sources.upserts import UpsertTable, read_current
from pantrylens.streaming import customers, events
from pantrylens.streaming.runner import Pace
from tests.support import assert_matches_sql, settings

STREAMED_TABLES = {
    events.stream_recipe_views: "website_activity",
    events.stream_daily_activity: "website_activity",
    events.stream_session_summary: "website_activity",
    events.stream_tag_view_windows: "website_activity",
    events.stream_abandoned_searches: "website_activity",
    customers.stream_nearest_supplier: "customer_address",
    customers.stream_recipe_suggestion: "customer_survey",
}


class IncrementalSource:
    """A source folder in which one table arrives in thirds, in no order of time."""

    def __init__(self, whole: str, table: str, folder: Path):
        self.source = str(folder)
        self._rows = pq.read_table(Path(whole, f"{table}.parquet"))
        self._arrivals = folder / f"{table}.parquet"
        self._arrivals.mkdir(parents=True)
        for other in TABLE_COLUMNS.keys() - {table}:
            (folder / f"{other}.parquet").symlink_to(Path(whole, f"{other}.parquet"))

    def deliver(self, *thirds: int) -> None:
        for third in thirds:
            pq.write_table(self._rows[third::3], self._arrivals / "_incomplete")
            (self._arrivals / "_incomplete").rename(self._arrivals / f"{third}.parquet")


@pytest.mark.parametrize("job", STREAMED_TABLES)
def test_a_stream_that_stops_after_a_write_resumes_without_doubling(
    spark, awkward, tmp_path, job
):
    inbox = IncrementalSource(awkward, STREAMED_TABLES[job], tmp_path / "in")
    options = {"output": tmp_path / "out", "pace": Pace(files_per_batch=1)}
    commit = UpsertTable.commit

    def commit_then_stop(table, changes, version):
        commit(table, changes, version)
        if version == 1:
            raise OSError("stopped by the test")

    inbox.deliver(0, 1)
    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        StreamingQueryException, match="stopped by the test"
    ):
        patch.setattr(UpsertTable, "commit", commit_then_stop)
        job(spark, inbox.source, **options)
    inbox.deliver(2)
    assert_matches_sql(
        job(spark, inbox.source, **options),
        awkward,
        plain_sql.build_statement(job.__name__),
    )


def test_a_stream_on_rocksdb_that_stops_before_a_write_loses_nothing(
    spark, awkward, tmp_path, monkeypatch
):
    inbox = IncrementalSource(awkward, "website_activity", tmp_path / "in")
    inbox.deliver(0, 1, 2)
    options = {"output": tmp_path / "out", "pace": Pace(files_per_batch=1)}
    commit, calls = UpsertTable.commit, count(1)

    def stop_at_second_commit(table, changes, version):
        if next(calls) == 2:
            raise OSError("stopped by the test")
        commit(table, changes, version)

    monkeypatch.setattr(UpsertTable, "commit", stop_at_second_commit)
    with settings(
        spark,
        {
            key: value
            for key, value in RECOMMENDED_SETTINGS.items()
            if "stateStore" in key
        },
    ):
        with pytest.raises(StreamingQueryException):
            events.stream_session_summary(spark, inbox.source, **options)
        events.stream_session_summary(spark, inbox.source, **options)
        idle_run = events.stream_session_summary(spark, inbox.source, **options)
    assert_matches_sql(
        idle_run, awkward, plain_sql.build_statement("stream_session_summary")
    )


def test_a_running_stream_picks_up_new_files_and_its_table_can_be_read_meanwhile(
    spark, awkward, tmp_path
):
    inbox = IncrementalSource(awkward, "website_activity", tmp_path / "in")
    table = tmp_path / "out" / "table"
    options = {"output": tmp_path / "out", "pace": Pace(interval="1 second")}
    with ThreadPoolExecutor(1) as pool:
        running = pool.submit(
            events.stream_daily_activity, spark, inbox.source, **options
        )
        try:
            for third in range(3):
                inbox.deliver(third)
                deadline = time.monotonic() + 120
                while len(list(table.glob("[0-9]*"))) <= third:
                    assert not running.done() and time.monotonic() < deadline
                    time.sleep(0.2)
            assert_matches_sql(
                read_current(spark, table),
                awkward,
                plain_sql.build_statement("stream_daily_activity"),
            )
        finally:
            for query in spark.streams.active:
                query.processAllAvailable()
                query.stop()


def test_the_suggestion_stream_reads_no_stored_row_for_a_batch(spark, sample, tmp_path):
    inbox = IncrementalSource(sample, "customer_survey", tmp_path / "in")
    inbox.deliver(0, 1, 2)
    with patch.object(
        UpsertTable, "read", autospec=True, side_effect=UpsertTable.read
    ) as reads:
        result = customers.stream_recipe_suggestion(
            spark, inbox.source, pace=Pace(files_per_batch=1)
        )
    assert reads.call_count == 1
    assert_matches_sql(
        result, sample, plain_sql.build_statement("stream_recipe_suggestion")
    )
