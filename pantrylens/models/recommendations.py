"""Recipe recommendations and preference inference by collaborative filtering on recipe views."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pantrylens.operators.events import recipe_views
from pantrylens.operators.preferences import get_customer_tag_sets, get_recipe_tag_sets
from pantrylens.operators.ranking import with_row_number, top_per_group
from pantrylens.operators.vectors import find_top_candidates, factorize
from pantrylens.operators.votes import compute_top_vote_sums
from pantrylens.sources import Source, Tables
from pantrylens.sources.scratch import (
    materialize,
    materialize_with_count,
    materialize_with_metrics,
    release,
)

# Pseudo-count added to each recipe's viewer count, to shrink rates estimated from few viewers.
_SHRINKAGE = 5

# Weight of recipe popularity, relative to a weight of 1 for each of the customer's views.
_POPULARITY_WEIGHT = 0.5

# Weight of a recipe's own tag, relative to a weight of 1 for each viewer with that tag.
_RECIPE_TAG_WEIGHT = 0.25


def recommend_recipes(
    spark: SparkSession,
    source: Source,
    *,
    n: int = 10,
    held_out_days: int = 14,
    dimensions: int = 16,
    recall: float = 0.97,
) -> DataFrame:
    """Recommend ``n`` unseen recipes to each customer, based on co-views.

    A recipe's score sums the probabilities of reaching it by a recipe-viewer-recipe random walk from each recipe the
    customer viewed, plus a small popularity term. The full transition matrix is represented by low-rank factors, so
    no co-viewed pairs are pruned. Each customer's search retrieves ``n`` more candidates than they have viewed, at
    the target ``recall``; a ``recall`` of 1 is exact. The last ``held_out_days`` are held out for evaluation; pass 0
    to train on all data.
    """
    views, view_count = materialize_with_count(
        _get_training_views(Tables(spark, source), held_out_days)
    )
    recipes = materialize(views.groupBy("recipe_id").agg(F.count("*").alias("viewers")))
    customers = materialize(
        views.groupBy("customer_id").agg(F.count("*").alias("seen"))
    )
    entries = materialize(
        views.join(recipes, "recipe_id")
        .join(customers, "customer_id")
        .selectExpr(
            "customer_id as row",
            "recipe_id as column",
            f"1 / sqrt(seen * (viewers + {_SHRINKAGE})) as weight",
        )
    )
    customer_factors, recipe_factors = map(
        materialize, factorize(entries, dimensions, passes=3)
    )

    def build_vector_expr(scale: str, bias: str) -> str:
        # Cast to single precision to remove floating-point noise from summation order, keeping reruns deterministic.
        vector = f"array_append(transform(vector, value -> value * {scale}), {bias})"
        return f"cast({vector} as array<float>) as vector"

    candidates = find_top_candidates(
        customer_factors.join(
            customers.withColumnRenamed("customer_id", "row"), "row"
        ).selectExpr(
            "row as query",
            build_vector_expr("sqrt(seen)", f"{_POPULARITY_WEIGHT}d"),
            f"seen + {n} as wanted",
        ),
        recipe_factors.join(
            recipes.withColumnRenamed("recipe_id", "column"), "column"
        ).selectExpr(
            "column as item",
            build_vector_expr(
                f"sqrt(viewers + {_SHRINKAGE})", f"viewers / {view_count}"
            ),
        ),
        depth=2 * n,
        recall=recall,
    )
    release(recipes, customers, entries, customer_factors, recipe_factors)
    scored = candidates.selectExpr(
        "query as customer_id", "item as recipe_id", "rint(score * 1e9) / 1e9 as score"
    )
    unseen = scored.join(views, ["customer_id", "recipe_id"], "left_anti")
    top_recipes = top_per_group(
        unseen, ["customer_id"], [F.desc("score"), "recipe_id"], n, "suggestion_rank"
    )
    return top_recipes.select("customer_id", "suggestion_rank", "recipe_id", "score")


def infer_preferences(
    spark: SparkSession, source: Source, *, n: int = 3, hold_out_every: int | None = 5
) -> DataFrame:
    """Infer ``n`` food preferences for viewers who stated none, based on the views of surveyed customers.

    For each recipe, the model stores each tag's share among its surveyed viewers, with the recipe's own tags
    as a prior for when it has few. A customer's tag scores sum these shares over the recipes they viewed.
    Customers whose ID is divisible by ``hold_out_every`` are treated as unsurveyed, as a holdout for evaluation.
    """
    tables = Tables(spark, source)
    surveyed = get_customer_tag_sets(tables["customer_survey"], tables["recipe_tags"])
    if hold_out_every:
        surveyed = surveyed.filter(F.col("customer_id") % hold_out_every != 0)
    surveyed, metrics = materialize_with_metrics(surveyed, customers=F.count("*"))
    survey_tags, tag_count = materialize_with_count(
        surveyed.select(F.explode("tags").alias("tag")).groupBy("tag").count()
    )
    views = materialize(
        _get_valid_views(tables).select("customer_id", "recipe_id").distinct()
    )

    surveyed_views = views.join(surveyed, "customer_id")
    recipe_tags = get_recipe_tag_sets(tables["recipe"]).select(
        "recipe_id", F.explode("tags").alias("tag")
    )
    votes = (
        surveyed_views.select(
            "recipe_id", F.explode("tags").alias("tag"), F.lit(1.0).alias("votes")
        )
        .unionByName(
            recipe_tags.join(survey_tags, "tag", "left_semi").withColumn(
                "votes", F.lit(_RECIPE_TAG_WEIGHT)
            )
        )
        .groupBy("recipe_id", "tag")
        .agg(F.sum("votes").alias("votes"))
    )
    tag_codes = with_row_number(survey_tags, ["tag"], "code").selectExpr(
        "tag", "count", "int(code - 1) as code"
    )
    model = materialize(
        votes.join(tag_codes, "tag")
        .groupBy("recipe_id")
        .agg(F.collect_list(F.struct("code", "votes")).alias("ballot"))
        .join(surveyed_views.groupBy("recipe_id").count(), "recipe_id", "left")
        .select(
            F.col("recipe_id").alias("voter"),
            F.col("ballot.code").alias("codes"),
            F.col("ballot.votes").alias("votes"),
            F.expr(f"coalesce(count, 0) + {_SHRINKAGE} as divisor"),
        )
    )

    unsurveyed_views = materialize(views.join(surveyed, "customer_id", "left_anti"))
    popular_tags = tag_codes.orderBy(F.desc("count"), "tag").take(n)
    popularity_scores = [
        F.struct(
            F.lit(tag).alias("tag"),
            F.lit(customer_count / metrics["customers"] / _SHRINKAGE).alias("score"),
        )
        for tag, customer_count, _ in popular_tags
    ]
    fallback = F.inline(
        F.array(*popularity_scores).cast("array<struct<tag:string,score:double>>")
    )
    members = unsurveyed_views.selectExpr(
        "customer_id as `group`", "recipe_id as voter"
    )
    scores = (
        compute_top_vote_sums(
            members, model, tag_count, n, also=[code for _, _, code in popular_tags]
        )
        .join(tag_codes, "code")
        .selectExpr("`group` as customer_id", "tag", "score")
        .unionByName(
            unsurveyed_views.select("customer_id")
            .distinct()
            .select("customer_id", fallback)
        )
        .groupBy("customer_id", "tag")
        .agg(F.rint(F.sum("score") * 1e9).alias("score"))
    )
    top_tags = top_per_group(
        scores, ["customer_id"], [F.desc("score"), "tag"], n, "guess_rank"
    )
    return top_tags.select("customer_id", "guess_rank", "tag")


def _get_valid_views(tables: Tables) -> DataFrame:
    """Return signed-in customers' views of recipes that exist in the catalogue."""
    views = recipe_views(tables["website_activity"].filter("customer_id is not null"))
    return views.join(tables["recipe"], "recipe_id", "left_semi")


def _get_training_views(tables: Tables, held_out_days: int) -> DataFrame:
    """Return the distinct (``customer_id``, ``recipe_id``) pairs with a view before the holdout period."""
    views, metrics = materialize_with_metrics(
        _get_valid_views(tables)
        .groupBy("customer_id", "recipe_id")
        .agg(
            F.unix_date(F.min("day")).alias("first"),
            F.unix_date(F.max("day")).alias("last"),
        ),
        cutoff=F.max("last") - held_out_days,
    )
    return views.filter(F.col("first") <= metrics["cutoff"]).select(
        "customer_id", "recipe_id"
    )
