"""License detection by diagonal voting, implemented with DataFrame operations.

Each document's word ``k``-grams are hashed and joined to an index of template k-grams. A match votes for its
diagonal: its document position minus its template position. An unmodified notice puts all votes on one diagonal.
Each inserted or deleted word shifts the remaining votes to an adjacent one, so nearby diagonals are merged. Each
merged span is then verified by its word-level edit distance to the template. Only matches are shuffled.
"""

from __future__ import annotations

import re
import string
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pantrylens.llm.corpus import deduplicate_by_key, text_or_empty
from pantrylens.llm.license_templates import TEMPLATES, LicenseTemplate
from pantrylens.sources.scratch import materialize, create_small_table

# Matches runs of digits, lowercase letters and non-ASCII characters.
WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"

_WORDS_PER_SHIFT = 8
_MAX_BROADCAST_WORDS = 200_000

# Each template word is encoded as one private-use character so that ``levenshtein`` can compare word sequences.
_FIRST_SYMBOL = 0xF0000


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[LicenseTemplate] = TEMPLATES,
    k: int = 3,
    min_similarity: float = 0.7,
) -> DataFrame:
    """Return ``n_words`` and the ``spans`` that match a license template, in text order, for each ``doc_id``.

    A span has ``start`` and ``end`` (zero-based word positions, end exclusive), ``template``, ``label`` and
    ``similarity``: 1 minus the word edits per template word. Words outside any shared ``k``-gram count as edits.
    Templates shorter than eight words must match exactly, and each occurrence is a separate span.

    Matching is case-insensitive for A-Z. Null text is treated as empty and has no spans. Rows are deduplicated by
    id, keeping the maximum text, and rows with a null id are dropped. Texts are never truncated. Other columns
    are ignored, and empty input returns no rows.
    """
    template_words = {
        template: words
        for template in templates
        if (words := _tokenize_template(template))
    }
    if not template_words:
        raise ValueError("the templates hold no words")
    ngram_sizes = sorted({min(k, len(words)) for words in template_words.values()})
    index, encoded_templates = _build_template_tables(
        docs.sparkSession, template_words, k
    )
    if sum(map(len, template_words.values())) <= _MAX_BROADCAST_WORDS:
        index = F.broadcast(index)
        encoded_templates = F.broadcast(encoded_templates)

    # Always keep the row for each document's first word, so a single pass over the texts also yields word counts.
    ngram_matches = F.slice("words", F.col("at") + 1, F.col("width")) == F.col("gram")
    joined = materialize(
        _compute_rolling_hashes(
            deduplicate_by_key(docs.select("doc_id", "text").dropna(subset="doc_id")),
            ngram_sizes,
        )
        .join(index, (F.col("probe") == F.col("hash")) & ngram_matches, "left")
        .filter("template is not null or at = 0")
        .select(
            "doc_id",
            F.size("words").cast("long").alias("n_words"),
            "at",
            *index.drop("gram", "hash").columns,
        )
    )
    spans = _verify_spans(
        _merge_diagonals(joined.filter("template is not null")),
        encoded_templates,
        min_similarity,
    )
    word_counts = joined.groupBy("doc_id").agg(F.max("n_words").alias("n_words"))
    return word_counts.join(spans, "doc_id", "left").withColumn(
        "spans", F.coalesce("spans", F.array())
    )


def _tokenize_template(template: LicenseTemplate) -> list[str]:
    return re.findall(
        WORD_PATTERN,
        template.text.translate(
            str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
        ),
    )


def _build_template_tables(
    spark: SparkSession, template_words: dict[LicenseTemplate, list[str]], k: int
) -> tuple[DataFrame, DataFrame]:
    """Build the ``k``-gram index and the encoded template table. A template under ``k`` words is a single n-gram."""

    def encode_words(words: list[str]) -> str:
        symbols = {
            word: chr(_FIRST_SYMBOL + i) for i, word in enumerate(dict.fromkeys(words))
        }
        return "".join(symbols[word] for word in words)

    rows = [
        (template.name, template.label, encode_words(words), words)
        for template, words in template_words.items()
    ]
    templates = create_small_table(
        spark,
        rows,
        "template string, label string, spelling string, wording array<string>",
    )
    index = (
        templates.selectExpr(
            "*", "size(wording) as total", f"least({k}, size(wording)) as width"
        )
        .withColumn("place", F.expr("explode(sequence(0, total - width))"))
        .selectExpr(
            "template",
            "total",
            "width",
            "place",
            "slice(wording, place + 1, width) as gram",
        )
        .withColumn("hash", F.xxhash64("gram"))
    )
    return materialize(index), templates.drop("wording")


def _compute_rolling_hashes(docs: DataFrame, ngram_sizes: Sequence[int]) -> DataFrame:
    """Compute the n-gram hash ``probe`` for each word position ``at`` and each n-gram size."""
    lowercase_text = F.translate(
        text_or_empty(), string.ascii_uppercase, string.ascii_lowercase
    )
    hashes = (
        F.xxhash64(*(F.get("words", F.col("at") + offset) for offset in range(n)))
        for n in ngram_sizes
    )
    return (
        docs.select(
            "doc_id",
            F.regexp_extract_all(lowercase_text, F.lit(WORD_PATTERN), 0).alias("words"),
        )
        .withColumn(
            "at",
            F.explode_outer(
                F.sequence(F.lit(0), F.greatest(F.size("words") - 1, F.lit(0)))
            ),
        )
        .withColumn("probe", F.explode_outer(F.array(*hashes)))
    )


def _merge_diagonals(matches: DataFrame) -> DataFrame:
    """Count votes per diagonal and assign the same ``span`` id to diagonals within the template's tolerance."""
    window = Window.partitionBy("doc_id", "template").orderBy("diagonal")
    starts_new_span = (
        F.col("diagonal") - F.lag("diagonal").over(window) > _diagonal_tolerance()
    )
    return (
        matches.repartition("doc_id")
        .groupBy(
            "doc_id",
            "template",
            "total",
            "width",
            F.expr("at - place").alias("diagonal"),
        )
        .agg(F.count("*").alias("votes"), F.collect_list("place").alias("places"))
        .withColumn("apart", starts_new_span)
        .withColumn("span", F.count_if("apart").over(window))
    )


def _verify_spans(
    diagonals: DataFrame, encoded_templates: DataFrame, min_similarity: float
) -> DataFrame:
    """Align each template word on its highest-voted diagonal and keep spans that meet the similarity threshold."""
    span_keys = ["doc_id", "template", "total", "span"]
    best_diagonal = F.max_by("diagonal", F.struct("votes", -F.col("diagonal")))
    aligned = (
        diagonals.withColumn("place", F.explode("places"))
        .withColumn("word", F.explode(F.sequence("place", F.expr("place + width - 1"))))
        .groupBy(*span_keys, "word")
        .agg((F.col("word") + best_diagonal).alias("at"))
        .groupBy(*span_keys, "at")
        .agg(F.min("word").alias("word"))
        .groupBy(*span_keys)
        .agg(F.sort_array(F.collect_list(F.struct("at", "word"))).alias("found"))
    )

    def encode_with_gap(word: Column, index: Column) -> Column:
        gap = F.coalesce(word["at"] - F.get("found", index - 1)["at"] - 1, F.lit(0))
        return F.concat(
            F.repeat(F.lit("?"), gap),
            F.col("spelling").substr(word["word"] + 1, F.lit(1)),
        )

    threshold = F.when(_diagonal_tolerance() > 0, min_similarity).otherwise(1.0)
    edit_distance = F.levenshtein(
        F.array_join(F.transform("found", encode_with_gap), ""), "spelling"
    )
    start, last = (F.element_at("found", index)["at"].cast("long") for index in (1, -1))
    span_struct = F.struct(
        start.alias("start"), (last + 1).alias("end"), "template", "label", "similarity"
    )
    return (
        aligned.filter(F.size("found") / F.col("total") >= threshold)
        .join(encoded_templates, "template")
        .withColumn("similarity", (F.col("total") - edit_distance) / F.col("total"))
        .filter(F.col("similarity") >= threshold)
        .groupBy("doc_id")
        .agg(F.sort_array(F.collect_list(span_struct)).alias("spans"))
    )


def _diagonal_tolerance() -> Column:
    """Return the maximum distance, in words, at which two diagonals of a template are merged."""
    return F.floor(F.col("total") / _WORDS_PER_SHIFT)
