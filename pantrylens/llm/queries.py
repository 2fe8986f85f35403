"""Queries that run each operator with its production settings on a full table from a corpus folder.

The folder contains ``documents`` (doc_id, text, source), ``labels`` (doc_id, quality, toxic), ``embeddings``
(vec_id, embedding, label), ``benchmark`` (text) and ``pages`` (page_id, url, html), each as ``<name>.parquet``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pantrylens.llm import (
    exact_dedup,
    hard_negatives,
    jaccard,
    licenses,
    mixing,
    packing,
    quality,
    resampling,
    search,
    secrets,
    sharding,
    toxicity,
    warc,
)
from pantrylens.llm.corpus import read_table, text_or_empty
from pantrylens.llm.license_templates import BASE_PHRASES
from pantrylens.llm.tokens import Vocabulary
from pantrylens.sources.scratch import Scratch, materialize

# Weights are assigned round-robin in source order. The total budget is 1.5 times the corpus size, and no source is
# used more than twice.
MIX_WEIGHTS = (3, 1, 2)
MIX_BUDGET = 1.5
MIX_MAX_REPEATS = 2


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top 20 neighbours by inner product for every 20th vector, after quantising in steps of 1/64."""
    vectors = search.quantize(read_table(spark, folder, "embeddings"), scale=64)
    return search.top_k(
        vectors.filter(F.col("id") % 20 == 0), vectors, k=20
    ).withColumnRenamed("id", "vec_id")


def held_out() -> Column:
    """Return whether ``doc_id`` is in the 20% holdout split, whose labels are never used for training."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0


def read_training_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Read the labels, excluding the holdout split."""
    return read_table(spark, folder, "labels").filter(~held_out())


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's expected quality grade, probability of a grade of at least 1, and keep flag."""
    docs = read_table(spark, folder, "documents")
    model = quality.fit_quality(docs, read_training_labels(spark, folder))
    return quality.score_quality(docs, model).withColumn("held_out", held_out())


def packed_sequences(
    spark: SparkSession, folder: str, vocab_path: str | None = None
) -> DataFrame:
    """Pack all documents into training sequences of 512 to 8,192 token ids, using the rank file at ``vocab_path``."""
    return packing.pack_tokens(
        read_table(spark, folder, "documents"), vocabulary=Vocabulary.read(vocab_path)
    )


def sample_source_mix(docs: DataFrame) -> DataFrame:
    """Sample each document's copy count for the production mix, with sizes measured in words."""
    sizes = materialize(mixing.compute_document_sizes(docs))
    weighted = mixing.assign_round_robin_weights(
        mixing.aggregate_source_sizes(sizes), MIX_WEIGHTS
    )
    return mixing.sample_copy_counts(
        sizes, mixing.compute_source_targets(weighted, MIX_BUDGET, MIX_MAX_REPEATS)
    )


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's sampled word count, including repeats, with its source's size and target."""
    sampled_words = (F.col("size") * F.col("copies")).alias("taken")
    sampled = sample_source_mix(read_table(spark, folder, "documents"))
    return sampled.select(
        "doc_id", "size", "source_size", "target", sampled_words, "source", "copies"
    )


def secret_findings(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's secret count per base kind, a digest of those spans, and all spans as a string."""
    base_kinds = [rule.kind for rule in secrets.BASE_RULES]

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("findings", lambda finding: finding["kind"].isin(*kinds))

    def format_spans(findings: Column | str) -> Column:
        spans = F.transform(
            findings,
            lambda span: F.concat_ws(":", span["kind"], span["start"], span["end"]),
        )
        return F.array_join(spans, ",")

    return secrets.scan_secrets(read_table(spark, folder, "documents")).select(
        "path.doc_id",
        *(
            F.size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in base_kinds
        ),
        F.sha2(format_spans(filter_by_kind(*base_kinds)), 256).alias("base_sha256"),
        format_spans("findings").alias("spans"),
    )


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's 4-word shingle set size and connected component at Jaccard similarity >= 0.85."""
    return jaccard.jaccard_join(
        read_table(spark, folder, "documents"),
        width=4,
        threshold=0.85,
        count_links=False,
    )


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's toxicity probability and whether it is at least 0.5."""
    docs = read_table(spark, folder, "documents")
    scores = toxicity.score_toxicity(
        docs, toxicity.fit_toxicity(docs, read_training_labels(spark, folder))
    )
    predicted = (F.col("score") >= 0.5).cast("int")
    return scores.select(
        "doc_id", held_out().alias("held_out"), "score", predicted.alias("predicted")
    )


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Round-trip all pages through WARC archives and return their record metadata and full payload size and digest."""
    archive_path = Scratch(spark).path
    warc.write_pages(read_table(spark, folder, "pages"), archive_path)
    columns = {
        "payload_bytes": F.length("payload").cast("long"),
        "payload_digest": F.sha2("payload", 256),
    }
    return warc.read_pages(spark, archive_path, columns).select(
        "page_id", *columns, "record_type", "refers_to"
    )


def license_findings(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's MIT, Apache and GPL mention positions, all license labels, and highest similarity."""
    base_spans = F.filter(
        "spans",
        lambda span: span["template"].isin(*(phrase.name for phrase in BASE_PHRASES)),
    )

    def format_labels(spans: Column) -> Column:
        return F.array_join(F.sort_array(F.array_distinct(spans["label"])), ",")

    return licenses.scan_licenses(read_table(spark, folder, "documents")).select(
        "doc_id",
        "n_words",
        F.size(base_spans).cast("long").alias("n_base"),
        F.array_min(base_spans["start"]).alias("first_word"),
        F.array_max(base_spans["start"]).alias("last_word"),
        format_labels(base_spans).alias("base_labels"),
        format_labels(F.col("spans")).alias("labels"),
        F.coalesce(F.array_max("spans.similarity"), F.lit(0.0)).alias("score"),
    )


def exact_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Return the canonical document and size of each document's exact-duplicate group."""
    return exact_dedup.find_duplicate_groups(read_table(spark, folder, "documents"))


def training_triplets(embeddings: DataFrame) -> DataFrame:
    """Mine the 3 hardest negatives for every 50th vector and each of its top 5 positives, quantised to 1/256."""
    rows = hard_negatives.quantize_vectors(embeddings, scale=256)
    return hard_negatives.mine_hard_negatives(
        rows, F.col("id") % 50 == 0, positives=5, negatives=3, band=(0.5, 0.95)
    )


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Write all documents to 8 shards of nearly equal byte size and return a manifest with checksums.

    ``law`` names the metric used to balance the shards. Range bounds are recomputed when the shard count changes,
    so ``grown_shard`` (a document's shard after adding one more) is unknown and left null.
    """
    sharded = sharding.shard_rows(read_table(spark, folder, "documents"), shards=8)
    return sharding.write_shards(sharded, (Scratch(spark) / "shards").path).select(
        "row.doc_id",
        "size",
        F.crc32(text_or_empty("row.text").cast("binary")).alias("text_crc32"),
        F.lit("bytes").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def benchmark_like_sample(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's importance weight for the benchmark distribution and its rank in a 5% weighted sample."""
    docs = read_table(spark, folder, "documents")
    target = read_table(spark, folder, "benchmark")
    weights = resampling.compute_importance_weights(
        docs, target, longest=3, buckets=10_000
    )
    ranked = resampling.draw(weights, share=0.05, min_words=20, seed=42)
    return ranked.select("doc_id", "n_features", "weight", "score", "rank", "n_words")
