"""Pipeline that turns raw documents into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the corpus directory, and processes the full output
of the previous stage. All but the last preserve the ``documents`` schema, including extra columns of any name.
Every stage reads texts without truncation and returns an empty DataFrame for empty input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pantrylens.llm import exact_dedup, jaccard, mixing, packing, quality
from pantrylens.llm.corpus import read_table
from pantrylens.llm.queries import sample_source_mix, read_training_labels
from pantrylens.llm.tokens import Vocabulary
from pantrylens.sources.scratch import materialize_step, release


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter documents with a quality classifier trained on the labels in ``sf_dir``.

    Predictions depend only on the text (null is treated as empty), so duplicate rows are kept or dropped together,
    even if their id is null. If there are no labels, all rows are kept.
    """
    return quality.filter_by_quality(
        docs, quality.fit_quality(docs, read_training_labels(spark, sf_dir))
    )


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents by exact text, keeping the smallest id.

    Null and empty texts compare equal, and identical rows collapse to one. A row with a null id is kept only if no
    other row has the same text. Ties on id and text are broken by a hash of all columns.
    """
    return exact_dedup.drop_copies(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the smallest id in each near-duplicate cluster (Jaccard similarity >= 0.8 on 5-word shingles).

    Null texts and texts with no words never match, and all rows with a null id are kept. Duplicate ids resolve to
    the row with the greatest text, with ties broken by a hash of all columns.
    """
    return jaccard.drop_near_duplicates(docs, width=5, threshold=0.8)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample whole documents so each source reaches its target share. Replicas keep their id.

    Null is a valid source and id, and duplicate rows are sampled independently. A null or empty text has no words
    and uses the floor of its source's sampling rate.
    """
    return mixing.replicate_documents(docs, sample_source_mix(docs))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize the documents and pack the token ids into training sequences, one row per sequence.

    Every row is packed, including duplicates and rows with a null id. A null or empty text yields only the
    end-of-document token. A text is split only if it exceeds the maximum sequence length.
    """
    return packing.pack_tokens(docs, vocabulary=Vocabulary.read())


STAGES = [
    ("quality_classifier", filter_quality),
    ("exact_dedup", drop_exact_copies),
    ("ngram_jaccard_join", drop_near_copies),
    ("source_mixing", mix_sources),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each result as Parquet in the shared scratch directory.

    A stage's input and intermediate tables are released as soon as its output is written.
    """
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        previous_docs = docs
        docs = materialize_step(stage, spark, docs, sf_dir)
        release(previous_docs)
    return docs
