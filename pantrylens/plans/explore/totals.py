"""Grouped aggregations: counts, averages and sums."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pantrylens.operators.order_lines import get_order_headers, get_line_items
from pantrylens.sources import Source, Tables


def answers_per_tag(spark: SparkSession, source: Source) -> DataFrame:
    """Count survey answers per tag ID."""
    return (
        Tables(spark, source)["customer_survey"]
        .groupBy("tag_id")
        .agg(F.count("*").alias("answer_count"))
    )


def sessions_per_customer(spark: SparkSession, source: Source) -> DataFrame:
    """Count distinct sessions per customer; signed-out visitors are grouped into one row."""
    by_customer = Tables(spark, source)["website_activity"].groupBy("customer_id")
    return by_customer.agg(F.count_distinct("session_id").alias("session_count"))


def mean_price_by_quantity(spark: SparkSession, source: Source) -> DataFrame:
    """Compute the average line item price for each rounded quantity."""
    avg_price = F.try_divide(F.sum("price").cast("double"), F.count("price"))
    return (
        get_line_items(Tables(spark, source)["lineitem"])
        .groupBy("quantity")
        .agg(avg_price.alias("avg_price"))
    )


def last_order_dates(spark: SparkSession, source: Source) -> DataFrame:
    """Return the date of each customer's latest order."""
    by_customer = get_order_headers(Tables(spark, source)["orders"]).groupBy(
        "customer_key"
    )
    return by_customer.agg(F.max("order_date").alias("last_order_date"))


def order_totals(spark: SparkSession, source: Source) -> DataFrame:
    """Sum line item prices per order without loss of precision."""
    return (
        get_line_items(Tables(spark, source)["lineitem"])
        .groupBy("order_key")
        .agg(F.sum("price").alias("total"))
    )
