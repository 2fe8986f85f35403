"""Order line items with exact prices, and the top line items by price for each customer."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pantrylens.functions.numbers import TOTAL_TYPE, money, whole_number
from pantrylens.functions.times import day_of
from pantrylens.operators.ranking import value_at_rank, pivot_ranks, top_per_group

PART_COLUMNS = {
    "part_{}_key": "part_key",
    "part_{}_quantity": "quantity",
    "part_{}_price": "price",
}


def get_order_headers(orders: DataFrame, priority: str | None = None) -> DataFrame:
    """Select ``order_key``, ``customer_key``, ``order_date`` and upper-cased ``priority`` from orders.

    If ``priority`` is given, filter to orders with that priority (case-insensitive).
    """
    headers = orders.select(
        F.col("o_orderkey").alias("order_key"),
        F.col("o_custkey").alias("customer_key"),
        day_of("o_orderdate").alias("order_date"),
        F.upper("o_orderpriority").alias("priority"),
    )
    return (
        headers
        if priority is None
        else headers.filter(F.col("priority") == priority.upper())
    )


def get_customer_segments(customers: DataFrame) -> DataFrame:
    """Select ``customer_key`` and upper-cased ``segment`` from customers."""
    segment = F.upper("c_mktsegment").alias("segment")
    return customers.select(F.col("c_custkey").alias("customer_key"), segment)


def get_line_items(lineitem: DataFrame) -> DataFrame:
    """Select ``order_key``, ``part_key``, integer ``quantity`` and ``price`` (to the cent) from line items."""
    return lineitem.select(F.col("l_orderkey").alias("order_key"), *_line_columns())


def join_line_items(headers: DataFrame, lineitem: DataFrame) -> DataFrame:
    """Join order headers to their line items, adding ``part_key``, ``quantity`` and ``price``.

    The exact numeric casts are applied after the join to avoid casting unmatched line items.
    """
    joined = lineitem.join(headers, F.col("l_orderkey") == F.col("order_key"))
    return joined.select(*headers.columns, *_line_columns())


def get_top_lines_by_price(lines: DataFrame, keys: Sequence[str], n: int) -> DataFrame:
    """Return the ``n`` most expensive lines per group with their ``price_rank``. Null prices rank first."""
    order_by = [
        F.desc_nulls_first("price"),
        *map(F.asc_nulls_last, ("order_key", "part_key", "quantity")),
    ]
    return top_per_group(lines, keys, order_by, n, "price_rank")


def line_summary_aggs(n: int) -> list[Column]:
    """Build aggregates over a group's ranked lines: latest order date, order keys by rank and total price."""
    order_keys = (
        value_at_rank("price_rank", rank, "order_key").cast("string")
        for rank in range(1, n + 1)
    )
    return [
        F.max("order_date").alias("last_order_date"),
        F.concat_ws(", ", *order_keys).alias("order_numbers"),
        F.sum("price").cast(TOTAL_TYPE).alias("total_spent"),
    ]


def pivot_top_lines(lines: DataFrame, keys: Sequence[str], n: int) -> DataFrame:
    """Summarize and pivot each group's top ``n`` lines by price into one row. Groups with fewer lines are dropped."""
    return pivot_ranks(
        get_top_lines_by_price(lines, keys, n),
        keys,
        "price_rank",
        n,
        PART_COLUMNS,
        line_summary_aggs(n),
    )


def _line_columns() -> list[Column]:
    return [
        F.col("l_partkey").alias("part_key"),
        whole_number("l_quantity").alias("quantity"),
        money("l_extendedprice").alias("price"),
    ]
