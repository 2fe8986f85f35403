"""Recipe embeddings and nearest-neighbour search by cosine similarity."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pantrylens.operators.events import count_recipe_transitions
from pantrylens.operators.preferences import get_recipe_tag_sets
from pantrylens.operators.ranking import top_per_group
from pantrylens.operators.sliced import with_group_totals
from pantrylens.operators.vectors import find_top_candidates, factorize
from pantrylens.sources import Source, Tables
from pantrylens.sources.scratch import (
    materialize,
    materialize_with_count,
    materialize_step,
    release,
)

# Weight of browsing features, relative to a weight of 1 for content features (name and tags).
_BROWSING_WEIGHT = 0.3

# Maximum number of feature counts to broadcast, so that most entries are weighted without a shuffle.
_COMMON_FEATURES = 50_000


def recipe_embeddings(
    spark: SparkSession,
    source: Source,
    *,
    dimensions: int = 32,
    passes: int = 2,
    seed: int = 0,
) -> DataFrame:
    """Learn a unit-length embedding for each recipe from its name, tags and neighbours in browsing sequences.

    Embeddings come from a low-rank factorization of the TF-IDF weighted recipe-feature matrix. Each feature has
    a single vector, regardless of how many recipes share it. The dot product of two embeddings measures how
    similar the recipes are. Recipes with no features get the zero vector.
    """
    tables = Tables(spark, source)
    recipes = get_recipe_tag_sets(tables["recipe"])
    features, entry_count = materialize_with_count(
        _build_content_features(recipes).union(_build_browsing_features(tables))
    )
    doc_freq = materialize(
        features.groupBy("feature").agg(F.count("*").alias("recipes"))
    )
    tf_idf = F.log2(1 + F.col("times")) * F.log1p(
        tables["recipe"].count() / F.col("recipes")
    )
    common_doc_freq = F.broadcast(
        doc_freq.filter(F.col("recipes") > entry_count / _COMMON_FEATURES)
    )
    rare_features = features.join(common_doc_freq, "feature", "left_anti").join(
        doc_freq, "feature"
    )
    weighted = (
        features.join(common_doc_freq, "feature")
        .union(rare_features)
        .withColumn("weight", tf_idf)
    )
    entries = materialize(
        with_group_totals(
            weighted, ["recipe_id", "say"], length=F.expr("sqrt(sum(weight * weight))")
        ).selectExpr(
            "recipe_id as row",
            "xxhash64(feature) as column",
            "say * weight / length as weight",
        )
    )
    factors, _ = factorize(entries, dimensions, passes, seed, precision="float")
    release(features, doc_freq, entries)

    unit_vectors = _normalize_vectors(factors).selectExpr(
        "row as recipe_id", "cast(unit as array<float>) as unit"
    )
    zero_vector = F.array_repeat(F.lit(0.0).cast("float"), dimensions)
    embedding = F.coalesce("unit", zero_vector).alias("embedding")
    return (
        tables["recipe"]
        .join(unit_vectors, "recipe_id", "left")
        .select("recipe_id", embedding)
    )


def related_recipes(
    spark: SparkSession, source: Source, *, n: int = 10, recall: float = 0.97
) -> DataFrame:
    """Return each recipe's ``n`` nearest neighbours by cosine similarity of their embeddings, most similar first.

    The search is approximate and is tuned on each run to reach the target ``recall``. A ``recall`` of 1 runs an
    exact search, which compares all pairs. Recipes with the zero vector get empty lists and are never returned as
    neighbours.
    """
    vectors = materialize_step(recipe_embeddings, spark, source).withColumnRenamed(
        "embedding", "vector"
    )
    return find_cosine_neighbours(vectors, n, recall).withColumn(
        "vector", F.col("vector").cast("array<double>")
    )


def find_cosine_neighbours(
    vectors: DataFrame, n: int, recall: float = 0.97
) -> DataFrame:
    """Add ``related_ids`` and their ``similarities`` to rows of ``recipe_id`` and ``vector``.

    Recipes with identical vectors share one query, and only the first ``n + 1`` of them by ID can be neighbours.
    """
    valid_vectors = _normalize_vectors(vectors).select("recipe_id", "vector")
    items = _normalize_vectors(
        materialize(
            top_per_group(valid_vectors, ["vector"], ["recipe_id"], n + 1, "turn")
        )
    )
    queries = items.filter("turn = 1").withColumnRenamed("recipe_id", "query")
    candidates = find_top_candidates(
        queries.selectExpr("query", "unit as vector", f"{n + 1} as wanted"),
        items.selectExpr("recipe_id as item", "unit as vector"),
        depth=n + 1,
        recall=recall,
    )
    neighbour_lists = materialize(
        top_per_group(candidates, ["query"], [F.desc("score"), "item"], n + 1, "rank")
        .groupBy("query")
        .agg(
            F.sort_array(F.collect_list(F.struct("rank", "item", "score"))).alias(
                "closest"
            )
        )
        .join(queries, "query")
        .select("vector", "closest")
    )
    neighbours = F.slice(
        F.filter(F.coalesce("closest", F.array()), _is_another_recipe), 1, n
    )
    return vectors.join(neighbour_lists, "vector", "left").select(
        "recipe_id",
        "vector",
        neighbours["item"].alias("related_ids"),
        neighbours["score"].alias("similarities"),
    )


def _is_another_recipe(entry: Column) -> Column:
    return entry["item"] != F.col("recipe_id")


def _normalize_vectors(df: DataFrame) -> DataFrame:
    """Add the L2-normalized ``vector`` as ``unit``, dropping rows whose vector is zero or not finite."""
    norm = F.expr(
        "sqrt(aggregate(vector, 0d, (total, value) -> total + double(value) * value))"
    )
    return (
        df.withColumn("length", norm)
        .filter("length > 0 and length < double('inf')")
        .withColumn("unit", F.expr("transform(vector, value -> value / length)"))
    )


def _build_content_features(recipes: DataFrame) -> DataFrame:
    """Build features from each recipe's tags and from the tokens in its name and tags."""
    text = F.lower(F.concat_ws(" ", "recipe_name", "tags"))
    tokens = F.regexp_extract_all(text, F.lit(r"\p{L}{2,}"), 0)
    tags = F.transform("tags", lambda tag: F.concat(F.lit("tag:"), F.lower(tag)))
    feature = F.explode(F.array_union(tokens, tags)).alias("feature")
    return recipes.select(
        "recipe_id", feature, F.lit(1).alias("times"), F.lit(1.0).alias("say")
    )


def _build_browsing_features(tables: Tables) -> DataFrame:
    """Build features from the recipes viewed immediately before or after each recipe.

    The recipe itself is included, so that adjacent recipes have a feature in common.
    """
    pairs_expr = "stack(4, source, target, target, source, source, source, target, target) as (recipe_id, other)"
    return (
        count_recipe_transitions(tables["website_activity"])
        .dropna()
        .selectExpr(pairs_expr, "weight")
        .groupBy("recipe_id", F.concat(F.lit("near:"), "other").alias("feature"))
        .agg(F.sum("weight").alias("times"))
        .join(tables["recipe"], "recipe_id", "left_semi")
        .withColumn("say", F.lit(_BROWSING_WEIGHT))
    )
