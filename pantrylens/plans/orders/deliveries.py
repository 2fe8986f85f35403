"""Ingestion of orders from multiple deliveries with differing column types."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pantrylens.functions.times import day_of
from pantrylens.operators.order_lines import get_line_items
from pantrylens.sources import SchemaError, Source, Tables
from pantrylens.sources.sinks import OutputPath, resolve_output_folder, write_atomically

_ORDER_LINE_COLUMNS = [
    "delivery",
    "order_key",
    "customer_key",
    "priority",
    "order_date",
    "part_key",
    "quantity",
    "price",
]


def load_order_deliveries(
    spark: SparkSession, deliveries: Mapping[int, Source], *, output: OutputPath = None
) -> DataFrame:
    """Load numbered deliveries of ``orders`` and ``lineitem`` into the typed table ``<output>/order_lines``.

    Keys, dates and amounts may be stored as numbers, decimals, dates or strings. The output has a row for every line
    item whose order appears in any delivery. Quantities are rounded to integers and prices to cents, half away from
    zero; values that overflow become null. Nothing is written if a delivery is missing a required column.
    """
    order_dfs, line_item_dfs = [], []
    for delivery_number, source in deliveries.items():
        tables = Tables(spark, source)
        try:
            order_dfs.append(tables["orders"])
            line_item_dfs.append(
                get_line_items(tables["lineitem"]).withColumn(
                    "delivery", F.lit(delivery_number)
                )
            )
        except SchemaError as error:
            raise SchemaError(f"delivery {delivery_number}: {error}") from error

    headers = reduce(DataFrame.union, order_dfs).select(
        F.col("o_orderkey").alias("order_key"),
        F.col("o_custkey").alias("customer_key"),
        F.col("o_orderpriority").alias("priority"),
        day_of("o_orderdate").alias("order_date"),
    )
    order_lines = (
        reduce(DataFrame.union, line_item_dfs)
        .join(headers, "order_key")
        .select(*_ORDER_LINE_COLUMNS)
    )
    folder = resolve_output_folder(spark, output, "orders")
    write_atomically(order_lines, folder, "order_lines")
    return spark.read.schema(order_lines.schema).parquet((folder / "order_lines").path)
