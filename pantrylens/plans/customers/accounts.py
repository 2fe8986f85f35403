"""Cleaned copies of the customer tables, with deleted accounts purged or duplicate accounts merged.

The copies are written to ``<output>/<table>.parquet`` with the same columns as the source tables, so they can be
used as sources themselves. Each table is written atomically, and a rerun with the same ``output`` writes only the
missing tables. The source tables are never modified.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pantrylens.functions.text import upper_key
from pantrylens.operators.ranking import top_per_group
from pantrylens.plans.customers.profiles import duplicate_customer_groups
from pantrylens.sources import Source, Tables
from pantrylens.sources.scratch import materialize, release
from pantrylens.sources.sinks import OutputPath, resolve_output_folder, write_once

# Maps each table that references accounts to the audit column that counts its removed rows.
_REFERENCING_TABLES = {
    "customer_address": "address_rows",
    "customer_survey": "survey_rows",
    "website_activity": "event_rows",
}

_CONTACT_COLUMNS = ("first_name", "last_name", "email")


def purge_deleted_accounts(
    spark: SparkSession, source: Source, *, output: OutputPath = None
) -> DataFrame:
    """Purge the addresses, survey answers and events of deleted accounts, and return removed row counts per account.

    An account is deleted if those tables reference it but it is missing from ``customer_data``. Its rows are removed,
    along with the signed-out rows of its sessions, which are attributed to the lowest deleted account id in the
    session. Rows are filtered out before writing, so no stored copy ever contains them. The counts are written to
    ``<output>/audit`` last, after the stored copies have been validated.
    """
    tables = Tables(spark, source)
    folder = resolve_output_folder(spark, output, "purged")
    tables.require(["customer_data", *_REFERENCING_TABLES])
    deleted_accounts = materialize(
        _find_deleted_accounts(
            {name: tables[name] for name in _REFERENCING_TABLES},
            tables["customer_data"],
        )
    )
    activity = tables["website_activity"]
    affected_sessions = materialize(
        activity.join(deleted_accounts, "customer_id", "left_semi")
        .groupBy(F.col("session_id").alias("tainted_session"))
        .agg(F.min("customer_id").alias("credited"))
    )
    signed_out_join_condition = F.when(
        F.col("customer_id").isNull(), F.col("session_id")
    ) == F.col("tainted_session")

    retained = {
        name: tables.as_stored(name).join(deleted_accounts, "customer_id", "left_anti")
        for name in _REFERENCING_TABLES
    }
    retained["website_activity"] = retained["website_activity"].join(
        affected_sessions, signed_out_join_condition, "left_anti"
    )
    purged_tables = {
        name: write_once(
            df.select(*tables.as_stored(name).columns), folder, f"{name}.parquet"
        )
        for name, df in retained.items()
    }
    if not _find_deleted_accounts(purged_tables, tables["customer_data"]).isEmpty():
        raise RuntimeError(
            f"{folder.path} holds copies that name deleted accounts; purge into a new folder"
        )

    signed_out_counts = (
        activity.join(affected_sessions, signed_out_join_condition)
        .groupBy(F.col("credited").alias("customer_id"))
        .agg(F.count("*").alias("signed_out_rows"))
    )
    audit = write_once(
        deleted_accounts.join(signed_out_counts, "customer_id", "left").fillna(0),
        folder,
        "audit",
    )
    release(deleted_accounts, affected_sessions)
    return audit


def merge_duplicate_accounts(
    spark: SparkSession, source: Source, *, output: OutputPath = None
) -> DataFrame:
    """Merge duplicate accounts into one customer, and remap their addresses, survey answers and events to it.

    The merged customer takes the lowest id in the group, and the first non-blank first name, last name and email by
    account id. Other columns come from the account with the lowest id. Addresses are deduplicated by city and state,
    keeping the first. Answers are deduplicated by tag, and are active if any duplicate was. Rows with no matching
    account are left unchanged. ``<output>/account_map`` maps every account to its merged customer.
    """
    tables = Tables(spark, source)
    folder = resolve_output_folder(spark, output, "merged")
    tables.require(["customer_data", *_REFERENCING_TABLES])
    groups = duplicate_customer_groups(spark, source).selectExpr(
        "customer_id as account_id", "group_id as customer_id"
    )
    account_map = write_once(groups, folder, "account_map").toDF(
        "customer_id", "merged_id"
    )

    def remap_customer_ids(df: DataFrame) -> DataFrame:
        joined = df.join(account_map, "customer_id", "left")
        return joined.withColumn("customer_id", F.coalesce("merged_id", "customer_id"))

    def write_copy(name: str, df: DataFrame) -> DataFrame:
        return write_once(
            df.select(*tables.as_stored(name).columns), folder, f"{name}.parquet"
        )

    def write_deduplicated(name: str, dedup_key: Column, order_by: Column) -> DataFrame:
        remapped = remap_customer_ids(tables.as_stored(name)).withColumn(
            "_same", dedup_key
        )
        deduplicated = top_per_group(
            remapped.filter("merged_id is not null"), ["merged_id", "_same"], [order_by]
        )
        return write_copy(
            name, deduplicated.unionByName(remapped.filter("merged_id is null"))
        )

    place_key = F.struct(upper_key("customer_city"), upper_key("customer_state"))
    addresses = write_deduplicated("customer_address", place_key, F.asc("address_id"))
    answers = write_deduplicated(
        "customer_survey", F.col("tag_id"), F.desc_nulls_last("is_active")
    )
    events = write_copy(
        "website_activity", remap_customer_ids(tables.as_stored("website_activity"))
    )
    grouped_accounts = (
        tables["customer_data"].join(account_map, "customer_id").groupBy("merged_id")
    )
    contact_details = grouped_accounts.agg(
        *map(_first_non_blank, _CONTACT_COLUMNS)
    ).withColumnRenamed("merged_id", "customer_id")
    other_attributes = tables.as_stored("customer_data").drop(*_CONTACT_COLUMNS)
    customers = write_copy(
        "customer_data", contact_details.join(other_attributes, "customer_id")
    ).select(*contact_details.columns)

    count_specs = {
        "account_count": (
            account_map.selectExpr("merged_id as customer_id"),
            F.count("*"),
        ),
        "address_count": (addresses, F.count("*")),
        "active_answers": (answers, F.count_if("is_active")),
        "event_count": (events, F.count_distinct("event_id")),
    }
    for name, (df, count_expr) in count_specs.items():
        customers = customers.join(
            df.groupBy("customer_id").agg(count_expr.alias(name)), "customer_id", "left"
        )
    account_count_column, *row_count_columns = count_specs
    return customers.fillna(0, row_count_columns).select(
        "customer_id", account_count_column, *_CONTACT_COLUMNS, *row_count_columns
    )


def _find_deleted_accounts(
    referencing_tables: dict[str, DataFrame], accounts: DataFrame
) -> DataFrame:
    """Return each referenced ``customer_id`` that is missing from ``accounts``, with its row count per table."""
    references = (
        df.select("customer_id", F.lit(name).alias("origin"))
        for name, df in referencing_tables.items()
    )
    count_exprs = (
        F.count_if(F.col("origin") == name).alias(column)
        for name, column in _REFERENCING_TABLES.items()
    )
    counts_by_account = (
        reduce(DataFrame.union, references)
        .dropna()
        .groupBy("customer_id")
        .agg(*count_exprs)
    )
    return counts_by_account.join(accounts, "customer_id", "left_anti")


def _first_non_blank(column: str) -> Column:
    """Build an aggregate that returns the first non-blank trimmed value, ordered by ``customer_id``."""
    value = F.trim(column)
    return F.min_by(value, F.when(value != "", F.col("customer_id"))).alias(column)
