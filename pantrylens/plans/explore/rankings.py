"""Sorting, ranking and group aggregates added to each row. Nulls sort as the largest value."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pantrylens.operators.events import is_search, with_payload_fields
from pantrylens.operators.order_lines import get_top_lines_by_price, get_line_items
from pantrylens.operators.places import PLACE_KEYS, get_address_places
from pantrylens.operators.preferences import answers
from pantrylens.operators.ranking import top_with_ties, pivot_ranks, top_per_group
from pantrylens.operators.sliced import with_group_totals
from pantrylens.plans.explore.selections import typed_orders
from pantrylens.plans.orders import URGENT_PRIORITY
from pantrylens.sources import Source, Tables
from pantrylens.sources.scratch import materialize, materialize_with_count

_ORDERS_PER_SLICE = 100_000


def customers_by_name(spark: SparkSession, source: Source) -> DataFrame:
    """Sort customers by last name, then first name."""
    sort_order = map(F.asc_nulls_last, ("last_name", "first_name", "customer_id"))
    return Tables(spark, source)["customer_data"].orderBy(*sort_order)


def orders_newest_first(spark: SparkSession, source: Source) -> DataFrame:
    """Sort orders by date, newest first."""
    return typed_orders(spark, source).orderBy(*_newest_first_order())


def newest_orders(spark: SparkSession, source: Source, *, n: int = 100) -> DataFrame:
    """Return the ``n`` most recent orders without a full sort."""
    return orders_newest_first(spark, source).limit(n)


def latest_orders(spark: SparkSession, source: Source) -> DataFrame:
    """Return the latest order for each customer."""
    return top_per_group(
        typed_orders(spark, source), ["customer_key"], _newest_first_order()
    )


def orders_numbered_by_recency(spark: SparkSession, source: Source) -> DataFrame:
    """Assign row numbers to each customer's orders, newest first.

    Most customers use a single window partition. To handle skew, customers with more than ``_ORDERS_PER_SLICE``
    orders are split into slices by date range and, within a day, by order key range. Their orders are numbered per
    slice and then offset by the cumulative row count of the newer slices.
    """
    days_ago = -F.unix_date("order_date")
    order_key = F.col("order_key").cast("double")
    orders = typed_orders(spark, source)
    join_key = F.struct("customer_key").alias("customer")
    skewed_customers, skewed_count = materialize_with_count(
        orders.groupBy("customer_key")
        .agg(
            F.ceil(F.count("*") / _ORDERS_PER_SLICE).alias("slices"),
            (F.min(days_ago) - 1).alias("newest"),
            F.coalesce(F.max(days_ago) - F.min(days_ago) + 2, F.lit(1)).alias("days"),
            F.min(order_key).alias("lowest_key"),
            (F.max(order_key) - F.min(order_key) + 1).alias("keys"),
        )
        .filter("slices > 1")
        .select(join_key, "slices", "newest", "days", "lowest_key", "keys")
    )

    def rank_by_recency(*partition_cols: str) -> Column:
        return (
            F.row_number()
            .over(Window.partitionBy(*partition_cols).orderBy(*_newest_first_order()))
            .cast("bigint")
        )

    if not skewed_count:
        return orders.withColumn("recency", rank_by_recency("customer_key"))

    # Orders with a null date are bucketed as one day newer than the latest order, so they sort first.
    day_bucket = F.floor(
        F.coalesce(days_ago - F.col("newest"), F.lit(0))
        / F.ceil(F.col("days") / F.col("slices"))
    )
    key_bucket = F.floor(
        (order_key - F.col("lowest_key")) / F.col("keys") * F.expr("slices div days")
    )
    slice_key = F.when(
        F.col("slices").isNotNull(),
        F.struct(day_bucket.alias("day"), key_bucket.alias("key")),
    )
    sliced = (
        orders.select("*", join_key)
        .join(skewed_customers, "customer", "left")
        .withColumn("slice", slice_key)
    )
    ranked = materialize(
        sliced.select(
            *orders.columns,
            "slice",
            rank_by_recency("customer_key", "slice").alias("recency"),
        )
    )
    offset = F.sum("count").over(
        Window.partitionBy("customer").orderBy("slice")
    ) - F.col("count")
    offsets = materialize(
        ranked.dropna(subset="slice")
        .groupBy(join_key, "slice")
        .count()
        .withColumn("newer", offset)
    )
    with_offsets = ranked.select("*", join_key).join(
        offsets, ["customer", "slice"], "left"
    )
    return with_offsets.select(
        *orders.columns, F.expr("recency + coalesce(newer, 0) as recency")
    )


def recent_orders_side_by_side(
    spark: SparkSession, source: Source, *, n: int = 3
) -> DataFrame:
    """Pivot each customer's ``n`` most recent order keys into columns, excluding customers with fewer orders."""
    recent_orders = top_per_group(
        typed_orders(spark, source),
        ["customer_key"],
        _newest_first_order(),
        n,
        "recency",
    )
    return pivot_ranks(
        recent_orders, ["customer_key"], "recency", n, {"order_{}_key": "order_key"}
    )


def recent_order_numbers(
    spark: SparkSession, source: Source, *, n: int = 3
) -> DataFrame:
    """Concatenate each customer's ``n`` most recent order keys into a comma-separated string."""
    recent_orders = top_per_group(
        typed_orders(spark, source),
        ["customer_key"],
        _newest_first_order(),
        n,
        "recency",
    )
    order_numbers = F.expr(
        "listagg(string(order_key), ', ') within group (order by recency)"
    )
    return recent_orders.groupBy("customer_key").agg(
        order_numbers.alias("order_numbers")
    )


def dearest_lines_per_part(
    spark: SparkSession, source: Source, *, n: int = 3
) -> DataFrame:
    """Return the ``n`` most expensive line items for each part."""
    return get_top_lines_by_price(
        get_line_items(Tables(spark, source)["lineitem"]), ["part_key"], n
    )


def largest_lines_per_order(spark: SparkSession, source: Source) -> DataFrame:
    """Return the line items tied for each order's largest quantity, or all of them if every quantity is null."""
    line_items = get_line_items(Tables(spark, source)["lineitem"]).drop("price")
    return top_with_ties(line_items, ["order_key"], [F.desc_nulls_last("quantity")])


def largest_town_per_state(spark: SparkSession, source: Source) -> DataFrame:
    """Return the town with the most addresses in each state."""
    addresses = get_address_places(Tables(spark, source)["customer_address"]).dropna(
        subset=PLACE_KEYS
    )
    address_counts = addresses.groupBy(*PLACE_KEYS).agg(
        F.count("*").alias("address_count")
    )
    return top_per_group(address_counts, ["state"], [F.desc("address_count"), "city"])


def answer_ranks(spark: SparkSession, source: Source) -> DataFrame:
    """Rank each customer's tags by untrimmed text. As with SQL ``RANK``, duplicates share a rank and leave a gap."""
    window = Window.partitionBy("customer_id").orderBy(F.asc_nulls_last("tag_property"))
    tables = Tables(spark, source)
    return (
        answers(tables["customer_survey"], tables["recipe_tags"])
        .groupBy("customer_id", "tag_property")
        .agg(F.count("*").alias("answer_count"))
        .withColumn(
            "tag_rank", F.sum("answer_count").over(window) - F.col("answer_count") + 1
        )
    )


def events_with_session_span(spark: SparkSession, source: Source) -> DataFrame:
    """Add the session's start and end timestamps to each event row; null session IDs form a single group."""
    return with_group_totals(
        Tables(spark, source)["website_activity"].select(
            "event_id", "session_id", "event_timestamp"
        ),
        ["session_id"],
        session_start=F.min("event_timestamp"),
        session_end=F.max("event_timestamp"),
    )


def events_with_search_count(spark: SparkSession, source: Source) -> DataFrame:
    """Add the session's distinct search count to each deduplicated event."""
    activity = with_payload_fields(Tables(spark, source)["website_activity"], "event")
    events = activity.select(
        "event_id", "session_id", is_search().alias("is_search")
    ).distinct()
    with_counts = with_group_totals(
        events, ["session_id"], search_count=F.count_if("is_search")
    )
    return with_counts.drop("is_search")


def orders_with_last_urgent_date(
    spark: SparkSession, source: Source, *, priority: str = URGENT_PRIORITY
) -> DataFrame:
    """Add the date of the customer's latest urgent order to each order."""
    urgent_date = F.when(F.col("priority") == priority.upper(), F.col("order_date"))
    orders = typed_orders(spark, source)
    return with_group_totals(
        orders, ["customer_key"], last_urgent_date=F.max(urgent_date)
    )


def _newest_first_order() -> list[Column]:
    return [F.desc_nulls_first("order_date"), F.asc("order_key")]
