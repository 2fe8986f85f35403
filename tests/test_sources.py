from __future__ import annotations

from contextlib import nullcontext
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from pantrylens import plain_sql
from pantrylens.plans.activity.daily import daily_unique_sessions
from pantrylens.sources.folders import Folder
from pantrylens.sources.scratch import (
    Scratch,
    materialize,
    materialize_with_count,
    materialize_step,
    release,
    get_checkpoint_root,
)
from pantrylens.sources.sinks import write_atomically
from pantrylens.sources.upserts import UpsertTable, read_current
from pantrylens.streaming.events import stream_daily_activity
from tests.support import assert_matches_sql, assert_same_rows, create_df, settings

SCHEMA = "key string, value bigint"


def test_jobs_read_source_tables_from_catalog(spark, awkward):
    spark.read.parquet(f"{awkward}/website_activity.parquet").write.saveAsTable(
        "default.site_events"
    )
    source = {"website_activity": "default.site_events"}
    for job in (daily_unique_sessions, stream_daily_activity):
        assert_matches_sql(
            job(spark, source), awkward, plain_sql.build_statement(job.__name__)
        )


def test_intermediate_tables_are_written_to_checkpoint_dir(spark):
    df, count = materialize_with_count(spark.range(5))
    assert count == df.count() == 5
    assert all(
        get_checkpoint_root(spark).removeprefix("file:") in path
        for path in df.inputFiles()
    )


@pytest.mark.parametrize("fails", [False, True])
def test_materialize_step_deletes_intermediates_and_preserves_input(spark, fails):
    input_df = materialize(spark.range(5))
    intermediate_files = []

    def double(df):
        doubled_df = materialize(df.union(df))
        intermediate_files.extend(doubled_df.inputFiles())
        return doubled_df

    def quadruple(df):
        inner_df = materialize_step(double, df)
        intermediate_files.extend(inner_df.inputFiles())
        if fails:
            raise InterruptedError
        return double(inner_df)

    with pytest.raises(InterruptedError) if fails else nullcontext():
        assert materialize_step(quadruple, input_df).count() == 20
    assert (
        input_df.count() == 5
        and intermediate_files
        and not any(Folder(spark, file).exists() for file in intermediate_files)
    )


def test_release_deletes_only_intermediate_tables(spark, tmp_path):
    spark.range(2).write.parquet(str(tmp_path / "mine"))
    external_df, (intermediate_df, _) = spark.read.parquet(
        str(tmp_path / "mine")
    ), materialize_with_count(spark.range(5))
    files = intermediate_df.inputFiles()
    release(external_df, intermediate_df, intermediate_df)
    assert external_df.count() == 2 and not any(
        Folder(spark, file).exists() for file in files
    )


def test_cluster_requires_configured_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_root(SimpleNamespace(sparkContext=context, conf={}))
    assert (
        get_checkpoint_root(
            SimpleNamespace(
                sparkContext=context, conf={"spark.checkpoint.dir": "hdfs:/x/"}
            )
        )
        == "hdfs:/x"
    )


def test_scratch_context_manager_deletes_only_its_own_folder(spark):
    other_folder = Scratch(spark)
    with Scratch(spark) as scoped_folder:
        scoped_folder.keep(spark.range(1))
    assert other_folder.exists() and not scoped_folder.exists()


def test_atomic_write_does_not_overwrite_existing_table(spark, tmp_path):
    write_atomically(spark.range(1), Folder(spark, tmp_path), "table")
    with pytest.raises(FileExistsError):
        write_atomically(spark.range(2), Folder(spark, tmp_path), "table")
    assert spark.read.parquet(str(tmp_path / "table")).count() == 1


def test_upserts_keep_latest_row_across_compactions_and_replays(spark, tmp_path: Path):
    table = UpsertTable(
        Folder(spark, tmp_path), SCHEMA, ["key"], bucket_by="key", fan_in=2
    )
    snapshots = [{}]
    for version, keys in enumerate([["a", None], ["a", "b"], [], [None], ["c", "b"]]):
        table.commit(
            create_df(spark, SCHEMA, [(key, version) for key in keys]), version
        )
        table.commit(create_df(spark, SCHEMA, [("replayed", version)]), version)
        snapshots.append(snapshots[-1] | dict.fromkeys(keys, version))
        assert_same_rows(table.read(), snapshots[-1].items())
        assert_same_rows(read_current(spark, tmp_path), snapshots[-1].items())
        assert_same_rows(table.read(before=version), snapshots[-2].items())
    assert any(tmp_path.glob("*/merged"))

    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": -1}):
        lookup_keys_df = create_df(
            spark, "key string", [(None,), ("a",), ("a",), ("absent",)]
        )
        assert_same_rows(table.read(matching=lookup_keys_df), [(None, 3), ("a", 1)])


def test_small_batch_reads_and_rewrites_only_affected_partitions(spark, tmp_path):
    def open_table() -> UpsertTable:
        return UpsertTable(
            Folder(spark, tmp_path),
            "key bigint, value bigint",
            ["key"],
            partition_by=F.expr("key div 100"),
        )

    table = open_table()
    table.commit(spark.range(1000).selectExpr("id as key", "0 as value"), 0)
    for version in range(1, 20):
        table.commit(
            spark.range(300, 302).selectExpr("id as key", f"{version} as value"),
            version,
        )

    incremental_files = [
        file for file in tmp_path.rglob("*.parquet") if "0000000000" not in file.parts
    ]
    assert {file.parent.name for file in incremental_files} == {"partition=3"}
    compacted_row_counts = [
        spark.read.parquet(str(folder)).count()
        for folder in sorted(tmp_path.glob("*/merged"))
    ]
    assert compacted_row_counts == [100, 2]

    matched_df = open_table().read(
        matching=create_df(spark, "key bigint", [(301,), (399,), (5000,)])
    )
    assert {Path(file).parent.name for file in matched_df.inputFiles()} == {
        "partition=3"
    }
    assert_same_rows(matched_df, [(301, 19), (399, 0)])
    assert_same_rows(
        read_current(spark, tmp_path),
        [(key, 19 * (key in (300, 301))) for key in range(1000)],
    )


def test_table_without_keys_appends_each_batch_once(spark, tmp_path):
    table = UpsertTable(Folder(spark, tmp_path), SCHEMA)
    for version in (0, 1, 1):
        table.commit(create_df(spark, SCHEMA, [("a", 1)]), version)
    assert_same_rows(read_current(spark, tmp_path), [("a", 1)] * 2)
