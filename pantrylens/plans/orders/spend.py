"""Spend on urgent orders, by customer and by part. Prices are summed exactly, to the cent."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pantrylens.functions.numbers import TOTAL_TYPE, money
from pantrylens.operators.order_lines import (
    get_customer_segments,
    get_order_headers,
    join_line_items,
)
from pantrylens.operators.ranking import rank_descending, top_per_group
from pantrylens.plans.orders import URGENT_PRIORITY
from pantrylens.sources import Source, Tables


def urgent_spend_by_customer(
    spark: SparkSession, source: Source, *, priority: str = URGENT_PRIORITY
) -> DataFrame:
    """Return each customer's urgent spend, its share of their total spend, and their rank within their segment.

    Line items are pre-aggregated by order and orders by customer, so both joins are on
    unique keys regardless of skew in lines per order or orders per customer.
    """
    tables = Tables(spark, source)
    order_totals = (
        tables["lineitem"]
        .groupBy(F.col("l_orderkey").alias("order_key"))
        .agg(F.sum(money("l_extendedprice")).alias("spent"))
    )
    is_urgent = F.col("priority") == priority.upper()
    spend = (
        get_order_headers(tables["orders"])
        .join(order_totals, "order_key", "left")
        .groupBy("customer_key")
        .agg(
            F.count_if(is_urgent).alias("urgent_orders"),
            F.max(F.when(is_urgent, F.col("order_date"))).alias("last_urgent_date"),
            F.sum(F.when(is_urgent, F.col("spent")))
            .cast(TOTAL_TYPE)
            .alias("urgent_spent"),
            F.sum("spent").cast(TOTAL_TYPE).alias("total_spent"),
        )
    )
    customers = (
        get_customer_segments(tables["customer"])
        .join(spend, "customer_key", "left")
        .fillna(0, ["urgent_orders", "urgent_spent", "total_spent"])
        .withColumn(
            "urgent_share",
            F.try_divide(F.col("urgent_spent").cast("double"), "total_spent"),
        )
    )
    return rank_descending(customers, ["segment"], "urgent_spent", "segment_rank")


def top_urgent_parts_by_segment(
    spark: SparkSession, source: Source, *, priority: str = URGENT_PRIORITY, n: int = 10
) -> DataFrame:
    """Find the parts with the highest urgent spend per market segment and year, for inventory planning."""
    tables = Tables(spark, source)
    orders = (
        get_order_headers(tables["orders"], priority)
        .join(get_customer_segments(tables["customer"]), "customer_key")
        .withColumn("order_year", F.year("order_date"))
    )
    part_totals = (
        join_line_items(orders, tables["lineitem"])
        .dropna(subset=["segment", "order_year", "part_key", "price"])
        .groupBy("segment", "order_year", "part_key")
        .agg(
            F.sum("price").cast(TOTAL_TYPE).alias("total_spent"),
            F.coalesce(F.sum("quantity"), F.lit(0)).alias("total_quantity"),
            F.count_distinct("customer_key").alias("customer_count"),
        )
    )
    top_parts = top_per_group(
        part_totals,
        ["segment", "order_year"],
        [F.desc("total_spent"), "part_key"],
        n,
        "part_rank",
    )
    return top_parts.select(
        "segment",
        "order_year",
        "part_rank",
        "part_key",
        "total_spent",
        "total_quantity",
        "customer_count",
    )
