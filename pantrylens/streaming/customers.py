"""Streaming jobs over customer addresses and survey answers. All other tables are read once per run."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pantrylens.operators.places import PLACE_KEYS, get_customer_places
from pantrylens.operators.preferences import (
    answers,
    get_first_recipe_by_tag,
    preference_columns,
    preference_column_names,
    with_first_recipe,
)
from pantrylens.operators.suppliers import SUPPLIER_SORT_KEYS, find_nearest_by_place
from pantrylens.sources import Source, Tables
from pantrylens.sources.sinks import OutputPath, resolve_output_folder
from pantrylens.sources.upserts import UpsertTable
from pantrylens.streaming.runner import AVAILABLE_NOW, Pace, run_stream

_ASSIGNMENTS_SCHEMA = "customer_id bigint, address_id bigint, supplier_id bigint, distance_miles decimal(7,2)"
_MAX_TAGS = 1_000_000


def stream_nearest_supplier(
    spark: SparkSession,
    source: Source,
    *,
    output: OutputPath = None,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Upsert each customer's nearest supplier as new addresses arrive.

    A new address replaces the current assignment only if it ranks first by distance, then supplier ID, then address ID.
    Each customer's best match is kept in streaming state, so micro-batches never read the output table.
    """
    tables = Tables(spark, source)
    folder = resolve_output_folder(spark, output, "nearest-supplier")
    table = UpsertTable(
        folder / "table", _ASSIGNMENTS_SCHEMA, ["customer_id"], bucket_by="customer_id"
    )
    nearest_by_place = find_nearest_by_place(
        tables["supplier_info"], tables["us_cities"]
    )
    assignments = (
        get_customer_places(tables.stream("customer_address", pace.files_per_batch))
        .join(nearest_by_place, PLACE_KEYS)
        .groupBy("customer_id")
        .agg(F.min(F.struct(*SUPPLIER_SORT_KEYS, "address_id")).alias("offer"))
    )
    run_stream(assignments.select("customer_id", "offer.*"), folder, pace, table.commit)
    return table.read()


def stream_recipe_suggestion(
    spark: SparkSession,
    source: Source,
    *,
    output: OutputPath = None,
    pace: Pace = AVAILABLE_NOW,
    n: int = 3,
) -> DataFrame:
    """Upsert each customer's ranked preferences and suggested recipe as survey answers arrive.

    Streaming state holds each customer's tag counts, so its size per customer is bounded by the number of available
    tags. Micro-batches never need to read the output table.
    """
    tables = Tables(spark, source)
    folder = resolve_output_folder(spark, output, "recipe-suggestion")
    if tables["recipe_tags"].count() >= _MAX_TAGS:
        raise ValueError(f"a survey must offer fewer than {_MAX_TAGS} tags")
    preferences_ddl = ", ".join(f"{name} string" for name in preference_column_names(n))
    schema = f"customer_id bigint, {preferences_ddl}, recipe_name string"
    table = UpsertTable(
        folder / "table", schema, ["customer_id"], bucket_by="customer_id"
    )
    first_recipes = get_first_recipe_by_tag(tables["recipe"])

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        table.commit(with_first_recipe(batch_df, first_recipes), batch_id)

    # approx_top_k is exact while its capacity exceeds the distinct item count, and uses memory only for items seen.
    tag_counts = F.expr(
        f"approx_top_k(tag_property, {_MAX_TAGS}, {_MAX_TAGS}) as counts"
    )
    first_tags = (
        f"slice(array_sort(filter(counts, tag -> tag.item is not null)), 1, {n})"
    )
    ranked_tags = F.expr(
        f"flatten(transform({first_tags}, tag -> array_repeat(tag.item, int(least(tag.count, {n})))))"
    )
    answer_stream = answers(
        tables.stream("customer_survey", pace.files_per_batch), tables["recipe_tags"]
    )
    customer_tags = (
        answer_stream.groupBy("customer_id")
        .agg(tag_counts)
        .withColumn("leading", ranked_tags)
    )
    run_stream(
        customer_tags.select("customer_id", *preference_columns(n)),
        folder,
        pace,
        write_batch,
    )
    return table.read()
