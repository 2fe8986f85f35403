"""Full-text search over the recipe catalogue."""

from __future__ import annotations

from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, GroupedData, SparkSession
from pyspark.sql import functions as F

from pantrylens.functions import ColumnOrName
from pantrylens.operators.events import get_nonempty_searches
from pantrylens.operators.ranking import with_row_number, top_per_group
from pantrylens.sources import Source, Tables
from pantrylens.sources.scratch import materialize, materialize_with_metrics

# Standard BM25 parameters: term frequency saturation (k1) and document length normalization (b).
_BM25_K1 = 1.2
_BM25_B = 0.75

# Approximate number of search terms and recipes processed by one task.
_TERMS_PER_TILE = 2**16
_RECIPES_PER_TILE = 2**14


def search_recipe_catalogue(
    spark: SparkSession, source: Source, *, n: int = 10
) -> DataFrame:
    """Return the top ``n`` recipes for each visitor search term, ranked by BM25 over recipe names and tags.

    A recipe matches if it contains every token of the term; ``match_count`` counts all matches. Scores are compared
    to six decimal places, with ties broken by ascending id. Terms with the same tokens are evaluated as one query,
    and only recipes containing its rarest token are candidates. Queries and recipes are cogrouped into tiles that
    each return only a query's top matches and match count, so the full set of pairs is never shuffled or stored.
    """
    tables = Tables(spark, source)
    recipes, corpus_stats = materialize_with_metrics(
        tables["recipe"].select(
            "recipe_id",
            _tokenize(F.concat_ws(" ", "recipe_name", "tag_list")).alias("held"),
        ),
        size=F.count("*"),
        mean_length=F.avg(F.size("held")),
    )
    postings = recipes.select(
        "recipe_id", F.explode(F.array_distinct("held")).alias("word")
    )
    idf = F.log1p((corpus_stats["size"] - F.count("*") + 0.5) / (F.count("*") + 0.5))
    token_stats = materialize(
        postings.groupBy("word").agg(idf.alias("rarity"), F.count("*").alias("holders"))
    )

    distinct_terms = (
        get_nonempty_searches(tables["website_activity"]).select("term").distinct()
    )
    terms = materialize(
        distinct_terms.withColumn(
            "words", F.sort_array(F.array_distinct(_tokenize("term")))
        )
    )
    matchable = (
        terms.select("words", F.explode("words").alias("word"))
        .join(token_stats, "word")
        .groupBy("words")
        .agg(
            F.sort_array(F.collect_set(F.struct("rarity", "word")), asc=False).alias(
                "wanted"
            )
        )
        .filter("size(wanted) = size(words)")
    )
    queries = with_row_number(
        matchable.withColumn("word", F.col("wanted")[0]["word"]),
        ["word", "words"],
        "question",
    )
    queries = queries.withColumn("block", F.expr(f"question div {_TERMS_PER_TILE}"))

    token_blocks = materialize(queries.select("word", "block").distinct())
    candidates = materialize(
        postings.join(token_blocks, "word").select("recipe_id", "block").distinct()
    )
    shard_counts, tile_stats = materialize_with_metrics(
        candidates.groupBy("block").agg(
            F.ceil(F.count("*") / _RECIPES_PER_TILE).alias("shards")
        ),
        tiles=F.sum("shards"),
    )
    length_norm = (
        1
        - _BM25_B
        + _BM25_B * F.size("held") / F.lit(corpus_stats["mean_length"] or 1.0)
    )
    shard = F.pmod(F.xxhash64("recipe_id"), "shards").alias("shard")
    recipe_tiles = candidates.join(recipes, "recipe_id").join(shard_counts, "block")
    recipe_tiles = recipe_tiles.select(
        "block", shard, "recipe_id", "held", length_norm.alias("length")
    )
    query_tiles = queries.join(shard_counts, "block")
    query_tiles = query_tiles.selectExpr(
        "block", "explode(sequence(0, shards - 1)) as shard", "question", "wanted"
    )
    num_partitions = 4 * (tile_stats["tiles"] or 1)
    keys = ["block", "shard"]
    query_tiles, recipe_tiles = (
        df.repartition(num_partitions, *keys).groupBy(*keys)
        for df in (query_tiles, recipe_tiles)
    )
    tile_matches = materialize(_find_top_matches_per_tile(query_tiles, recipe_tiles, n))

    match_counts = tile_matches.groupBy("question").agg(
        F.sum("matches").alias("match_count")
    )
    score_order = [F.desc(F.round("score", 6)), "recipe_id"]
    top_matches = top_per_group(
        tile_matches.drop("matches"), ["question"], score_order, n, "match_rank"
    )
    matched_terms = (
        terms.join(queries, "words")
        .select("term", "question")
        .join(match_counts, "question")
    )
    return matched_terms.join(top_matches, "question").select(
        "term", "match_rank", "recipe_id", "score", "match_count"
    )


def _find_top_matches_per_tile(
    query_tiles: GroupedData, recipe_tiles: GroupedData, n: int
) -> DataFrame:
    """Return each query's top ``n`` matches per tile. Only the first row has the tile's match count in ``matches``."""

    def search_tile(queries: pa.Table, recipes: pa.Table) -> pa.Table:
        recipes, num_docs = recipes.sort_by("recipe_id"), len(recipes)
        tokens = pc.list_flatten(recipes["held"]).combine_chunks().dictionary_encode()
        token_docs = np.repeat(
            np.arange(num_docs), pc.list_value_length(recipes["held"]).to_numpy()
        )
        postings, freqs = np.unique(
            tokens.indices.to_numpy().astype(np.int64) * num_docs + token_docs,
            return_counts=True,
        )
        doc_ids = postings % num_docs
        offsets = np.searchsorted(
            postings, np.arange(len(tokens.dictionary) + 1) * num_docs
        )
        length_penalty = _BM25_K1 * recipes["length"].to_numpy()
        posting_slices = dict(
            zip(tokens.dictionary.to_pylist(), map(slice, offsets[:-1], offsets[1:]))
        )

        @lru_cache(maxsize=256)
        def get_term_frequencies(token: str) -> np.ndarray:
            return np.bincount(
                doc_ids[posting_slices[token]], freqs[posting_slices[token]], num_docs
            )

        query_ids = []
        top_doc_ids = []
        top_scores = []
        match_counts = []
        for query_id, query_tokens in zip(
            queries["question"].to_pylist(), queries["wanted"].to_pylist()
        ):
            if any(entry["word"] not in posting_slices for entry in query_tokens):
                continue
            matches = doc_ids[posting_slices[query_tokens[0]["word"]]]
            for entry in query_tokens[1:]:
                matches = matches[get_term_frequencies(entry["word"])[matches] > 0]
            scores = np.zeros(len(matches))
            for entry in query_tokens:
                tf = get_term_frequencies(entry["word"])[matches]
                scores += (
                    entry["rarity"]
                    * (_BM25_K1 + 1)
                    * tf
                    / (tf + length_penalty[matches])
                )
            top_indices = np.argsort(-np.floor(scores * 1e6 + 0.5), kind="stable")[:n]
            query_ids += [query_id] * len(top_indices)
            top_doc_ids += matches[top_indices].tolist()
            top_scores += scores[top_indices].tolist()
            match_counts += [
                0 if rank else len(matches) for rank in range(len(top_indices))
            ]
        return pa.table(
            {
                "question": pa.array(query_ids, pa.int64()),
                "recipe_id": recipes["recipe_id"].take(
                    pa.array(top_doc_ids, pa.int64())
                ),
                "score": pa.array(top_scores, pa.float64()),
                "matches": pa.array(match_counts, pa.int64()),
            }
        )

    return query_tiles.cogroup(recipe_tiles).applyInArrow(
        search_tile, "question long, recipe_id string, score double, matches long"
    )


def _tokenize(text: ColumnOrName) -> Column:
    """Lowercase the text and extract runs of letters and decimal digits as tokens."""
    return F.regexp_extract_all(F.lower(text), F.lit(r"[\p{L}\p{Nd}]+"), 0)
