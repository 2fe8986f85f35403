"""Entry point for publishing the five reports."""

from __future__ import annotations

from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pantrylens.plans.activity.daily import report_daily_activity
from pantrylens.plans.delivery.nearest import report_nearest_supplier
from pantrylens.plans.delivery.regions import report_regional_customers
from pantrylens.plans.orders.top_lines import report_urgent_top_parts
from pantrylens.plans.recipes.suggestions import report_recipe_suggestion
from pantrylens.session import run_concurrently
from pantrylens.sources import Source, Tables
from pantrylens.sources.sinks import OutputPath, resolve_output_folder, write_atomically
from pantrylens.sources.tables import TABLE_COLUMNS

REPORTS = {
    "report_nearest_supplier": report_nearest_supplier,
    "report_recipe_suggestion": report_recipe_suggestion,
    "report_regional_customers": report_regional_customers,
    "report_daily_activity": report_daily_activity,
    "report_urgent_top_parts": report_urgent_top_parts,
}


def publish_reports(
    spark: SparkSession, source: Source, *, output: OutputPath = None
) -> DataFrame:
    """Write each of the five reports to ``<output>/<report>``, and return their row counts.

    All source schemas are validated before anything is written. Each report is written atomically,
    and a rerun with the same ``output`` computes only the missing reports.
    An output folder therefore holds a single edition: use a new folder whenever the sources change.
    """
    Tables(spark, source).require(TABLE_COLUMNS)
    folder = resolve_output_folder(spark, output, "reports")

    def publish_report(name: str) -> None:
        write_atomically(REPORTS[name](spark, source), folder, name)

    run_concurrently(
        spark,
        [
            partial(publish_report, name)
            for name in REPORTS
            if not (folder / name).exists()
        ],
    )
    row_counts = (
        spark.read.parquet((folder / name).path).agg(
            F.lit(name).alias("report"), F.count("*").alias("row_count")
        )
        for name in REPORTS
    )
    return reduce(DataFrame.union, row_counts)
