"""Previews and data quality checks for the source tables."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pantrylens.functions.payload import build_string_schema
from pantrylens.operators.events import with_payload
from pantrylens.operators.places import (
    PLACE_KEYS,
    get_address_places,
    get_place_names,
    get_place_rows,
    get_supplier_places,
)
from pantrylens.sources import Source, Tables

# Default number of rows to preview per table.
PREVIEW_ROWS = {
    "customer_data": 100,
    "customer_address": 100,
    "us_cities": 100,
    "supplier_info": 10,
    "customer_survey": 100,
    "recipe_tags": 100,
    "recipe": 100,
}


def preview_tables(
    spark: SparkSession, source: Source, *, rows: Mapping[str, int] = PREVIEW_ROWS
) -> DataFrame:
    """Return the first few rows of each source table as JSON, in no guaranteed order."""
    tables = Tables(spark, source)
    previews = (
        tables[name]
        .limit(row_limit)
        .agg(F.collect_list(F.to_json(F.struct("*"))).alias("shown"))
        .select(F.lit(name).alias("table_name"), F.posexplode("shown"))
        for name, row_limit in rows.items()
    )
    return reduce(DataFrame.union, previews).selectExpr(
        "table_name", "pos + 1 as row_no", "col as row_json"
    )


def validate_sources(spark: SparkSession, source: Source) -> DataFrame:
    """For each check, count the source rows that the reports would silently drop, duplicate or leave empty."""
    tables = Tables(spark, source)
    places = get_place_names(tables["us_cities"])
    is_unknown_place = F.col("spellings").isNull()
    is_untagged = F.coalesce(F.size(F.array_compact("tag_list")), F.lit(0)) <= 0
    row_count = F.count("*")
    check_results = [
        _run_customer_checks(tables, places),
        _run_checks(
            get_supplier_places(tables["supplier_info"]).join(
                places, PLACE_KEYS, "left"
            ),
            supplier_unknown_place=(row_count, F.count_if(is_unknown_place)),
        ),
        _run_checks(
            get_place_rows(tables["us_cities"]),
            place_unreadable_point=(row_count, row_count - F.count("lon")),
        ),
        _run_checks(
            tables["recipe"], recipe_without_tags=(row_count, F.count_if(is_untagged))
        ),
        _run_checks(
            with_payload(tables["website_activity"], build_string_schema(["event"])),
            event_repeated=(row_count, row_count - F.count_distinct("event_id")),
            event_without_session=(row_count, row_count - F.count("session_id")),
            event_without_timestamp=(row_count, row_count - F.count("event_timestamp")),
            event_unreadable_payload=(row_count, row_count - F.count("payload")),
        ),
    ]
    return reduce(DataFrame.union, check_results).fillna(0)


def _run_customer_checks(tables: Tables, places: DataFrame) -> DataFrame:
    """Check referential integrity, pre-aggregating addresses and answers per customer to match accounts one-to-one."""
    address_counts = (
        get_address_places(tables["customer_address"])
        .join(places, PLACE_KEYS, "left")
        .groupBy("customer_id")
        .agg(
            F.count("*").alias("addresses"),
            F.count_if(F.col("spellings").isNull()).alias("lost"),
        )
    )
    answer_counts = (
        tables["customer_survey"]
        .join(
            tables["recipe_tags"].withColumn("offered", F.lit(True)), "tag_id", "left"
        )
        .groupBy("customer_id")
        .agg(
            F.count("*").alias("answers"),
            F.count_if(F.col("offered").isNull()).alias("untagged"),
        )
    )
    accounts = tables["customer_data"].select("customer_id", F.lit(1).alias("accounts"))
    count_cols = ["accounts", "addresses", "lost", "answers", "untagged"]
    customer_stats = (
        accounts.unionByName(address_counts, allowMissingColumns=True)
        .unionByName(answer_counts, allowMissingColumns=True)
        .groupBy("customer_id")
        .agg(*(F.sum(name).alias(name) for name in count_cols))
    )

    def count_unmatched(missing_col: str, count_col: str) -> Column:
        return F.sum(F.when(F.col(missing_col).isNull(), F.col(count_col)))

    return _run_checks(
        customer_stats,
        customer_without_address=(
            F.sum("accounts"),
            count_unmatched("addresses", "accounts"),
        ),
        address_unknown_customer=(
            F.sum("addresses"),
            count_unmatched("accounts", "addresses"),
        ),
        address_unknown_place=(F.sum("addresses"), F.sum("lost")),
        survey_unknown_customer=(
            F.sum("answers"),
            count_unmatched("accounts", "answers"),
        ),
        survey_unknown_tag=(F.sum("answers"), F.sum("untagged")),
    )


def _run_checks(df: DataFrame, **checks: tuple[Column, Column]) -> DataFrame:
    """Evaluate the named checks in a single pass. Each check is a ``(rows_checked, rows_failed)`` aggregate pair."""
    results = (
        F.struct(
            F.lit(name).alias("check_name"),
            rows_checked.alias("rows_checked"),
            rows_failed.alias("rows_failed"),
        )
        for name, (rows_checked, rows_failed) in checks.items()
    )
    return df.agg(F.array(*results).alias("results")).select(F.inline("results"))
