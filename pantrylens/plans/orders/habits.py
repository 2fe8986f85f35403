"""Customer order frequency analysis."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pantrylens.operators.order_lines import get_order_headers
from pantrylens.sources import Source, Tables


def overdue_customers(
    spark: SparkSession, source: Source, *, gap_factor: float = 3, min_days: int = 4
) -> DataFrame:
    """Find regular customers who have been inactive for more than ``gap_factor`` times their typical order gap.

    Regular customers have ordered on at least ``min_days`` distinct days, and their typical gap is the median
    interval between those days. Inactivity is measured up to the latest order date in the dataset.
    """
    orders = get_order_headers(Tables(spark, source)["orders"])
    as_of_date = orders.agg(F.max("order_date")).scalar()
    previous_order_date = F.lag("order_date").over(
        Window.partitionBy("customer_key").orderBy("order_date")
    )
    return (
        orders.select("customer_key", "order_date")
        .filter("customer_key is not null and order_date is not null")
        .distinct()
        .withColumn("pause", F.date_diff("order_date", previous_order_date))
        .groupBy("customer_key")
        .agg(
            F.count("*").alias("order_days"),
            F.median("pause").alias("usual_pause_days"),
            F.max("order_date").alias("last_order_date"),
        )
        .withColumn("silent_days", F.date_diff(as_of_date, "last_order_date"))
        .filter(
            (F.col("order_days") >= min_days)
            & (F.col("silent_days") > gap_factor * F.col("usual_pause_days"))
        )
    )
