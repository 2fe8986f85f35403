"""Customers' most expensive line items.

Duplicate lines are kept. Lines are ranked by descending price, nulls first, with ties broken by order, part and quantity.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pantrylens.operators.order_lines import (
    PART_COLUMNS,
    get_customer_segments,
    line_summary_aggs,
    get_top_lines_by_price,
    get_order_headers,
    pivot_top_lines,
    join_line_items,
)
from pantrylens.operators.ranking import pivot_ranks
from pantrylens.plans.orders import AUTOMOBILE, URGENT_PRIORITY
from pantrylens.sources import Source, Tables


def report_urgent_top_parts(
    spark: SparkSession,
    source: Source,
    *,
    segment: str = AUTOMOBILE,
    priority: str = URGENT_PRIORITY,
    n: int = 3,
    limit: int = 100,
) -> DataFrame:
    """List a segment's most recent customers with their most expensive urgent line items pivoted into columns.

    Customers with fewer than ``n`` such lines are excluded. The last order date, order numbers
    and total cover only the listed lines, not the customer's full order history.
    """
    tables = Tables(spark, source)
    customers = get_customer_segments(tables["customer"]).filter(
        F.col("segment") == segment.upper()
    )
    orders = get_order_headers(tables["orders"], priority).join(
        customers, "customer_key", "left_semi"
    )
    pivoted = pivot_top_lines(
        join_line_items(orders, tables["lineitem"]), ["customer_key"], n
    )
    return pivoted.orderBy(F.desc_nulls_first("last_order_date"), "customer_key").limit(
        limit
    )


def top_line_items(
    spark: SparkSession, source: Source, *, priority: str = URGENT_PRIORITY, n: int = 3
) -> DataFrame:
    """Return each customer's ``n`` most expensive line items across their urgent orders.

    Orders with a null customer key are grouped as a single customer.
    """
    tables = Tables(spark, source)
    lines = join_line_items(
        get_order_headers(tables["orders"], priority), tables["lineitem"]
    )
    return get_top_lines_by_price(lines, ["customer_key"], n).select(
        "customer_key",
        "price_rank",
        "order_key",
        "order_date",
        "part_key",
        "quantity",
        "price",
    )


def summarize_top_lines(
    spark: SparkSession, source: Source, *, priority: str = URGENT_PRIORITY, n: int = 3
) -> DataFrame:
    """Return the latest order date, order numbers and total price of each customer's top urgent lines."""
    return (
        top_line_items(spark, source, priority=priority, n=n)
        .groupBy("customer_key")
        .agg(*line_summary_aggs(n))
    )


def top_lines_as_columns(
    spark: SparkSession, source: Source, *, priority: str = URGENT_PRIORITY, n: int = 3
) -> DataFrame:
    """Pivot the top ``n`` urgent lines into columns for each customer who has at least that many."""
    ranked = top_line_items(spark, source, priority=priority, n=n)
    return pivot_ranks(ranked, ["customer_key"], "price_rank", n, PART_COLUMNS)


def top_parts_by_priority(
    spark: SparkSession, source: Source, *, n: int = 3
) -> DataFrame:
    """Summarize and pivot the most expensive line items per customer and order priority."""
    tables = Tables(spark, source)
    keys = ["customer_key", "priority"]
    orders = get_order_headers(tables["orders"]).filter(
        "customer_key is not null and priority is not null"
    )
    return pivot_top_lines(join_line_items(orders, tables["lineitem"]), keys, n)
