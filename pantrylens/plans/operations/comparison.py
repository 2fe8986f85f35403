"""Compare reports built from raw and cleaned sources."""

from __future__ import annotations

from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pantrylens.operators.differences import (
    summarize_changes_by_key,
    get_unmatched_rows,
    count_rows_by_version,
)
from pantrylens.plans.delivery.places import repair_unknown_places
from pantrylens.plans.operations.publish import REPORTS
from pantrylens.session import run_concurrently
from pantrylens.sources import Source, Tables
from pantrylens.sources.editions import edition, fingerprint
from pantrylens.sources.scratch import materialize
from pantrylens.sources.sinks import OutputPath, resolve_output_folder, write_once

# Reports built on the meal service's own tables, mapped to the key column used to group their differences.
REPORT_KEYS = {
    "report_nearest_supplier": "customer_id",
    "report_recipe_suggestion": "customer_id",
    "report_regional_customers": "customer_name",
    "report_daily_activity": "day",
}

_KEYED_TABLES = (
    "customer_data",
    "customer_address",
    "supplier_info",
    "recipe_tags",
    "recipe",
)
_TABLES_TO_DEDUPLICATE = ("us_cities", "customer_survey", "website_activity")


def compare_report_editions(
    spark: SparkSession, source: Source, *, output: OutputPath = None
) -> DataFrame:
    """Run four reports on raw and cleaned sources, and return the keys that cleaning would add, remove or change.

    Cleaning deduplicates rows and corrects misspelt towns using ``repair_unknown_places``. Both versions of each
    report are written to the current edition of ``output`` as ``old/<report>`` and ``new/<report>``, and the
    row-level diff of those stored tables is written to ``differences/<report>``. The sources are not modified.
    """
    table_names = _KEYED_TABLES + _TABLES_TO_DEDUPLICATE
    Tables(spark, source).require(table_names)
    sources = {"old": source, "new": _clean_sources(spark, source)}
    with edition(
        resolve_output_folder(spark, output, "comparison"),
        fingerprint(spark, source, table_names),
    ) as folder:

        def compare_report(report: str) -> DataFrame:
            report_dfs = (
                write_once(
                    REPORTS[report](spark, sources[version]), folder / version, report
                )
                for version in sources
            )
            row_counts = materialize(
                count_rows_by_version(*report_dfs, REPORT_KEYS[report])
            )
            write_once(get_unmatched_rows(row_counts), folder / "differences", report)
            return summarize_changes_by_key(row_counts).select(
                F.lit(report).alias("report"), "*"
            )

        return reduce(
            DataFrame.union,
            run_concurrently(
                spark, [partial(compare_report, report) for report in REPORT_KEYS]
            ),
        )


def _clean_sources(spark: SparkSession, source: Source) -> dict[str, DataFrame]:
    """Return the cleaned source tables. Tables with a primary key need no deduplication."""
    tables = Tables(spark, source)
    corrections = (
        repair_unknown_places(spark, source)
        .select("address_id", "suggested_city")
        .dropna()
    )
    addresses = tables["customer_address"].join(corrections, "address_id", "left")
    corrected_addresses = addresses.withColumn(
        "customer_city", F.coalesce("suggested_city", "customer_city")
    )
    return (
        {name: tables[name] for name in _KEYED_TABLES}
        | {name: tables[name].distinct() for name in _TABLES_TO_DEDUPLICATE}
        | {"customer_address": materialize(corrected_addresses.drop("suggested_city"))}
    )
