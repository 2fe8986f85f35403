"""Customer food preferences and recipe tags.

The survey has two representations. The *ranked* one, used by the suggestion report, sorts all answers,
including inactive and duplicate ones, by their untrimmed text. The *set* one, used by the analyses,
contains the distinct trimmed tags of the active answers.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pantrylens.functions import prevent_filter_pushdown
from pantrylens.functions.text import distinct_tags
from pantrylens.operators.ranking import top_per_group
from pantrylens.sources.scratch import materialize


def answers(survey: DataFrame, tags: DataFrame) -> DataFrame:
    """Return answers that have a ``customer_id``, with the untrimmed ``tag_property`` (null for unknown tags)."""
    customer_answers = survey.filter(F.col("customer_id").isNotNull()).join(
        tags, "tag_id", "left"
    )
    return customer_answers.select("customer_id", "tag_property")


def collect_top_answers(all_answers: DataFrame, n: int) -> DataFrame:
    """Collect each customer's first ``n`` non-null answers, including duplicates, into the sorted array ``leading``.

    Later answers cannot affect the first ``n`` ranks, so they can be discarded.
    """
    top_answers = top_per_group(
        all_answers, ["customer_id"], [F.asc_nulls_last("tag_property")], n
    )
    return top_answers.groupBy("customer_id").agg(
        F.sort_array(F.collect_list("tag_property")).alias("leading")
    )


def preference_columns(n: int, repeat_count: Column | None = None) -> list[Column]:
    """Build ``pref_1`` to ``pref_n``, the trimmed tag at each rank of ``leading``. Equal tags share a rank.

    A duplicate tag therefore leaves the next column null. If ``repeat_count`` is given, each answer is
    counted that many times.
    """

    def get_answer(position: int) -> Column:
        index = (
            F.lit(position)
            if repeat_count is None
            else F.floor(position / repeat_count).cast("int")
        )
        return F.get("leading", index)

    return [
        F.when(
            ~get_answer(i).eqNullSafe(get_answer(i - 1)), F.trim(get_answer(i))
        ).alias(name)
        for i, name in enumerate(preference_column_names(n))
    ]


def preference_column_names(n: int) -> list[str]:
    """Return the names of the columns built by :func:`preference_columns`."""
    return [f"pref_{rank}" for rank in range(1, n + 1)]


def get_first_recipe_by_tag(recipes: DataFrame) -> DataFrame:
    """Return the alphabetically first ``recipe_name`` for each trimmed tag, keyed by ``pref_1``."""
    return materialize(
        recipes.select("recipe_name", F.explode("tag_list").alias("entry"))
        .groupBy(F.trim("entry").alias("pref_1"))
        .agg(F.min("recipe_name").alias("recipe_name"))
    )


def with_first_recipe(preferences: DataFrame, first_recipes: DataFrame) -> DataFrame:
    """Add ``recipe_name`` from :func:`get_first_recipe_by_tag`, joined on ``pref_1``; null if unmatched."""
    return preferences.join(first_recipes, "pref_1", "left").select(
        *preferences.columns, "recipe_name"
    )


def count_active_answers(survey: DataFrame) -> DataFrame:
    """Count active answers per customer as ``food_pref_count``, including duplicates and unknown tags."""
    return (
        survey.filter("is_active")
        .groupBy("customer_id")
        .agg(F.count("*").alias("food_pref_count"))
    )


def get_active_tags(survey: DataFrame, tags: DataFrame) -> DataFrame:
    """Return the ``customer_id`` and trimmed, non-empty ``tag`` of each active answer, including duplicates."""
    valid_tags = tags.select("tag_id", F.trim("tag_property").alias("tag")).filter(
        "tag != ''"
    )
    active_answers = survey.filter("is_active and customer_id is not null")
    return active_answers.join(valid_tags, "tag_id").select("customer_id", "tag")


def get_customer_tag_sets(survey: DataFrame, tags: DataFrame) -> DataFrame:
    """Collect each customer's distinct active ``tags``, sorted. Set size is bounded by the number of available tags."""
    tag_list = F.sort_array(F.collect_set("tag")).alias("tags")
    return get_active_tags(survey, tags).groupBy("customer_id").agg(tag_list)


def get_recipe_tag_sets(recipes: DataFrame) -> DataFrame:
    """Replace each recipe's ``tag_list`` with ``tags``, a sorted, non-null array of distinct trimmed tags."""
    tags = F.coalesce(F.sort_array(distinct_tags("tag_list")), F.array())
    return recipes.withColumn("tags", prevent_filter_pushdown(tags)).drop("tag_list")
