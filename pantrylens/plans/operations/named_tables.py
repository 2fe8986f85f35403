"""Register the sources and the five reports as tables in the Spark catalog."""

from __future__ import annotations

import os
from collections.abc import Mapping
from functools import reduce
from threading import Lock

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pantrylens.plans.operations.publish import REPORTS, publish_reports
from pantrylens.sources import Source, Tables
from pantrylens.sources.editions import edition, fingerprint
from pantrylens.sources.scratch import materialize
from pantrylens.sources.sinks import OutputPath, resolve_output_folder

SOURCE_TABLE_NAMES = {
    "customer_data": "customers.customer_data",
    "customer_address": "customers.customer_address",
    "customer_survey": "customers.customer_survey",
    "us_cities": "resources.us_cities",
    "recipe_tags": "resources.recipe_tags",
    "supplier_info": "suppliers.supplier_info",
    "recipe": "chefs.recipe",
    "website_activity": "events.website_activity",
    "customer": "customer",
    "orders": "orders",
    "lineitem": "lineitem",
}

# The catalog is shared by all threads of an application, so runs must not register tables concurrently.
_CATALOG_LOCK = Lock()


def reports_from_named_tables(
    spark: SparkSession,
    source: Source,
    *,
    output: OutputPath = None,
    namespace: str = "reports",
) -> DataFrame:
    """Build and register the five reports from catalog tables, returning row and null counts for sources and reports.

    If ``source`` is a folder, its tables are first registered under ``SOURCE_TABLE_NAMES``. The reports are published
    as an edition of ``output`` before the ``<namespace>.<report>`` tables are repointed to it. A run on different
    sources therefore updates the catalog without deleting data, and a run on the same sources resumes.
    """
    tables = Tables(spark, source)
    tables.require(SOURCE_TABLE_NAMES)
    source_fingerprint = fingerprint(spark, source, SOURCE_TABLE_NAMES)
    with _CATALOG_LOCK, edition(
        resolve_output_folder(spark, output, "reports"), source_fingerprint
    ) as folder:
        if not isinstance(source, Mapping):
            for source_table, catalog_table in SOURCE_TABLE_NAMES.items():
                register_external_table(spark, catalog_table, tables.path(source_table))
            source = SOURCE_TABLE_NAMES
        publish_reports(spark, source, output=folder.path)
        for report in REPORTS:
            register_external_table(
                spark, f"{namespace}.{report}", (folder / report).path
            )

        table_names = [name for name in source.values() if isinstance(name, str)]
        table_names += [f"{namespace}.{report}" for report in REPORTS]
        return materialize(
            reduce(
                DataFrame.union,
                (_count_rows_and_nulls(spark, name) for name in table_names),
            )
        )


def register_external_table(spark: SparkSession, table_name: str, path: str) -> None:
    """Create or replace an external table over the Parquet data at ``path``. Managed tables are never replaced."""
    if namespace := table_name.rpartition(".")[0]:
        spark.sql(
            "CREATE NAMESPACE IF NOT EXISTS IDENTIFIER(:name)", {"name": namespace}
        )
    if spark.catalog.tableExists(table_name):
        if spark.catalog.getTable(table_name).tableType != "EXTERNAL":
            raise FileExistsError(f"the table {table_name}")
        spark.sql("DROP TABLE IDENTIFIER(:name)", {"name": table_name})
    spark.catalog.createTable(
        table_name, path if ":/" in path else os.path.abspath(path), "parquet"
    )


def _count_rows_and_nulls(spark: SparkSession, table_name: str) -> DataFrame:
    df = spark.table(table_name)
    null_counts = F.array(
        *(F.count_if(F.col(column).isNull()) for column in df.columns)
    )
    counts = df.agg(
        F.count("*").alias("row_count"),
        F.map_from_arrays(F.lit(df.columns), null_counts).alias("nulls"),
    )
    column_stats = counts.select(
        "row_count", F.explode("nulls").alias("column_name", "null_count")
    )
    return column_stats.select(
        F.lit(table_name).alias("table_name"), "column_name", "row_count", "null_count"
    )
