"""Test window and ranking operators that split large groups against Spark's native window functions."""

from __future__ import annotations

from random import Random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from pantrylens import plain_sql
from pantrylens.operators.events import SLICE_SECONDS_KEY
from pantrylens.operators.ranking import with_row_number, rank_descending, top_per_group
from pantrylens.operators.sliced import (
    Fold,
    count_where,
    sliced_window,
    with_group_totals,
)
from pantrylens.plans.activity.journeys import event_transitions
from pantrylens.plans.activity.sessions import (
    burst_sessions,
    events_with_session_context,
    session_summary,
)
from pantrylens.plans.delivery.nearest import report_nearest_supplier
from pantrylens.plans.explore import joins, rankings
from pantrylens.sources.scratch import materialize
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    create_df,
    physical_plan,
    settings,
    written_tables,
)


@pytest.fixture(scope="module")
def rows(spark):
    rng = Random(3)
    values = [None, 0, 0, 0, -7, 5, 10**12, 10**12 + 1, *range(20)]
    keys = [*40 * ["hot"], *20 * [None], *(f"k{i}" for i in range(40))]
    records = [(row_id, rng.choice(keys), rng.choice(values)) for row_id in range(400)]
    return create_df(spark, "id bigint, key string, value bigint", records)


@pytest.fixture(scope="module")
def skewed(spark):
    """Return a DataFrame in which half the rows share one hot key."""
    return spark.range(40_000).withColumn("key", F.expr("if(id % 2 = 0, 0, id)"))


@pytest.mark.parametrize("slice_length", [1, 17, 1000])
def test_sliced_window_matches_native_window(rows, slice_length):
    preceding_aggs = {"total": Fold(F.sum, "value"), "largest": Fold(F.max, "value")}
    group_aggs = {"smallest": Fold(F.min, "value"), "size": count_where()}
    group_window = Window.partitionBy("key")
    preceding_window = group_window.orderBy("id").rowsBetween(
        Window.unboundedPreceding, -1
    )
    expected_df = rows.select(
        "*",
        F.sum("value").over(preceding_window),
        F.max("value").over(preceding_window),
    )
    slice_id = F.floor(F.col("id") / slice_length)
    assert_same_rows(
        sliced_window(rows, ["key"], slice_id, ["id"], before=preceding_aggs),
        expected_df,
    )
    assert_same_rows(
        sliced_window(
            rows, ["key"], slice_id, ["id"], before=preceding_aggs, overall=group_aggs
        ),
        expected_df.select(
            "*", F.min("value").over(group_window), F.count("*").over(group_window)
        ),
    )


@pytest.mark.parametrize("seconds", [1, 10**7])
@pytest.mark.parametrize(
    "job", [events_with_session_context, event_transitions, burst_sessions]
)
def test_session_results_are_independent_of_slice_length(spark, awkward, job, seconds):
    with settings(spark, {SLICE_SECONDS_KEY: seconds}):
        assert_matches_sql(
            job(spark, awkward), awkward, plain_sql.build_statement(job.__name__)
        )


def test_hot_key_is_distributed_across_partitions(spark, skewed):
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        totals_df = sliced_window(
            skewed, ["key"], F.expr("id div 1000"), overall={"size": count_where()}
        )
        partition_stats = (
            totals_df.groupBy(F.spark_partition_id())
            .agg(F.count("*"), F.max("size"))
            .collect()
        )
    assert max(count for _, count, _ in partition_stats) < 40_000 / 4
    assert max(size for _, _, size in partition_stats) == 20_000


@pytest.mark.parametrize(
    "join_back",
    [
        lambda df: df.join(materialize(df.groupBy("key").count()), "key"),
        lambda df: with_group_totals(df, ["key"], count=F.count("*")),
    ],
    ids=["a written lookup", "group totals"],
)
def test_join_to_group_aggregates_uses_skew_join(spark, skewed, join_back):
    low_threshold_conf = {
        "spark.sql.autoBroadcastJoinThreshold": -1,
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": 2,
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
    }
    with settings(spark, low_threshold_conf):
        joined_df = join_back(skewed)
        assert max(row["count"] for row in joined_df.collect()) == 20_000
        assert "skew=true" in physical_plan(joined_df)


@pytest.mark.parametrize("days", [3, 600])
def test_order_recency_matches_native_row_number_with_small_slices(
    spark, monkeypatch, days
):
    monkeypatch.setattr(rankings, "_ORDERS_PER_SLICE", 7)
    orders_df = spark.range(600).selectExpr(
        "id * id - 900 as o_orderkey",
        "nullif(id % 2, 0) as o_custkey",
        f"if(id % 5 = 0, null, date_from_unix_date(id % {days})) as o_orderdate",
        "'' as o_orderpriority",
    )
    result_df = rankings.orders_numbered_by_recency(spark, {"orders": orders_df})
    expected_recency = F.row_number().over(
        Window.partitionBy("customer_key").orderBy(
            F.desc_nulls_first("order_date"), "order_key"
        )
    )
    assert result_df.count() == 600
    assert_same_rows(result_df, result_df.withColumn("recency", expected_recency))


@pytest.mark.parametrize("hot_orders", [0, 30_000])
def test_order_recency_scans_twice_shuffles_once_and_splits_hot_key(
    spark, monkeypatch, hot_orders
):
    monkeypatch.setattr(rankings, "_ORDERS_PER_SLICE", 1000)
    orders_df = spark.range(90_000).selectExpr(
        "id as o_orderkey",
        f"if(id < {hot_orders}, -1, id % 5000) as o_custkey",
        "date_from_unix_date(id % 400) as o_orderdate",
        "'' as o_orderpriority",
    )
    source = {"orders": materialize(orders_df)}
    with written_tables() as written_dfs:
        result_df = rankings.orders_numbered_by_recency(spark, source)
    plans = "".join(map(physical_plan, [*written_dfs, result_df]))
    assert plans.count("FileScan parquet [o_orderkey") == 2
    (numbered_df,) = (
        df for df in [*written_dfs, result_df] if "row_number" in physical_plan(df)
    )
    assert physical_plan(numbered_df).count("Exchange hashpartitioning") == 1
    if hot_orders:
        assert "Exchange hashpartitioning" not in physical_plan(result_df)
        assert (
            numbered_df.groupBy("customer_key", "slice")
            .count()
            .agg(F.max("count"))
            .first()[0]
            < 1200
        )
        assert result_df.agg(
            F.max("recency"), F.count_distinct("customer_key", "recency")
        ).first() == (30_000, 90_000)


def test_daily_traffic_scans_events_once(spark, sample):
    with written_tables() as written_dfs:
        result_df = joins.daily_traffic(spark, sample)
    assert [physical_plan(df).count("FileScan") for df in written_dfs] == [1]
    assert "event_timestamp" not in physical_plan(result_df)


def test_session_summary_uses_one_scan_and_no_join(spark, sample):
    plan = physical_plan(session_summary(spark, sample))
    assert plan.count("FileScan") == 1 and "Join" not in plan


def test_top_rows_with_ties_use_one_scan_and_one_shuffle(spark, sample):
    plan = physical_plan(rankings.largest_lines_per_order(spark, sample))
    assert plan.count("FileScan") == plan.count("Exchange") == 1
    assert (
        physical_plan(report_nearest_supplier(spark, sample)).count(
            "FileScan parquet [address_id"
        )
        == 1
    )


@pytest.mark.parametrize("spark_limit", [1000, 2])
def test_top_per_group_with_and_without_salting(spark, rows, spark_limit):
    order_by = [F.desc("value"), "id"]
    expected_df = rows.withColumn(
        "rank", F.row_number().over(Window.partitionBy("key").orderBy(*order_by))
    )
    with settings(
        spark, {"spark.sql.optimizer.windowGroupLimitThreshold": spark_limit}
    ):
        assert_same_rows(
            top_per_group(rows, ["key"], order_by, 5, "rank"),
            expected_df.filter("rank <= 5"),
        )


def test_rank_descending_matches_native_rank(rows):
    non_null_df = rows.dropna(subset="value")
    expected_df = non_null_df.withColumn(
        "rank", F.rank().over(Window.partitionBy("key").orderBy(F.desc("value")))
    )
    assert_same_rows(
        rank_descending(non_null_df, ["key"], "value", "rank"), expected_df
    )


def test_row_numbers_are_consecutive_across_partitions(spark, rows):
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        result_df = with_row_number(rows.select("id"), [F.desc("id")], "number")
        assert_same_rows(result_df, [(row_id, 400 - row_id) for row_id in range(400)])
