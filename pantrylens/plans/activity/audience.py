"""Active customer counts and cohort retention for signed-in customers."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pantrylens.functions.times import day_of
from pantrylens.sources import Source, Tables
from pantrylens.sources.scratch import materialize_with_metrics


def rolling_active_customers(
    spark: SparkSession, source: Source, *, periods: Sequence[int] = (1, 7, 28)
) -> DataFrame:
    """Compute exact daily counts of new customers and of active customers over trailing windows of ``periods`` days.

    On any day, a customer is counted through their most recent active day. Active days are pre-aggregated
    by the gap to the next one, so only the aggregated counts are exploded across dates.
    """
    max_period = max(periods)
    customer_window = Window.partitionBy("customer_id").orderBy("active_on")
    gap_counts, date_bounds = materialize_with_metrics(
        _get_active_days(spark, source, day_of("event_timestamp"))
        .select(
            "active_on",
            F.least(
                F.lead("active_on").over(customer_window) - F.col("active_on"),
                F.lit(max_period),
            ).alias("stay"),
            F.lag("active_on").over(customer_window).isNull().alias("is_first"),
        )
        .groupBy("active_on", "stay", "is_first")
        .count(),
        first=F.min("active_on"),
        last=F.max("active_on"),
    )
    first_day, last_day = (
        F.lit(date_bounds[bound]).cast("int") for bound in ("first", "last")
    )
    date_spine = spark.range(1).select(
        F.explode(F.sequence(first_day, last_day)).alias("day")
    )

    def count_customers(condition: Column) -> Column:
        return F.sum(F.when(condition, F.col("count")).otherwise(0))

    return (
        gap_counts.withColumn("age", F.explode(F.sequence(F.lit(0), F.col("stay") - 1)))
        .withColumn("day", F.col("active_on") + F.col("age"))
        .filter(F.col("day") <= last_day)
        .unionByName(date_spine, allowMissingColumns=True)
        .groupBy(F.date_from_unix_date("day").alias("day"))
        .agg(
            *(
                count_customers(F.col("age") < days).alias(f"active_{days}d")
                for days in periods
            ),
            count_customers(F.col("is_first") & (F.col("age") == 0)).alias(
                "new_customers"
            ),
        )
    )


def weekly_retention(spark: SparkSession, source: Source) -> DataFrame:
    """Compute weekly retention, with cohorts defined by each customer's first active week. Weeks start on Monday."""
    cohort_activity, date_bounds = materialize_with_metrics(
        _get_active_days(spark, source, F.trunc(day_of("event_timestamp"), "week"))
        .withColumn(
            "cohort", F.min("active_on").over(Window.partitionBy("customer_id"))
        )
        .groupBy("cohort", "active_on")
        .agg(F.count("*").alias("active_customers")),
        last=F.max("active_on"),
    )
    week_starts = F.sequence("cohort", F.lit(date_bounds["last"]).cast("int"), F.lit(7))
    return (
        cohort_activity.filter("active_on = cohort")
        .select(
            "cohort",
            F.col("active_customers").alias("cohort_size"),
            F.posexplode(week_starts),
        )
        .withColumnsRenamed({"pos": "week_no", "col": "active_on"})
        .join(cohort_activity, ["cohort", "active_on"], "left")
        .fillna(0, ["active_customers"])
        .selectExpr(
            "date_from_unix_date(cohort) as cohort_week",
            "week_no",
            "cohort_size",
            "active_customers",
            "active_customers / cohort_size as retention",
        )
    )


def _get_active_days(
    spark: SparkSession, source: Source, date_col: Column
) -> DataFrame:
    """Return distinct (``customer_id``, ``active_on``) pairs, where ``active_on`` is ``date_col`` in epoch days."""
    activity = Tables(spark, source)["website_activity"]
    signed_in = activity.filter(
        "customer_id is not null and event_timestamp is not null"
    )
    return signed_in.select(
        "customer_id", F.unix_date(date_col).alias("active_on")
    ).distinct()
