"""Corpus table reader and document transformations shared by several operators."""

from __future__ import annotations

import os
from contextlib import AbstractContextManager

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pantrylens.session import borrowed_setting
from pantrylens.sources.scratch import materialize, materialize_with_count, release

MAX_SAMPLE_BYTES = 32 << 20

# In Java regexes, whitespace is exactly the space character and U+0009 to U+000D.
_WORD_PATTERN = r"\S+"

_ARROW_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = 2 << 20
_NUMBERS_PER_BLOCK = 4096


def read_table(
    spark: SparkSession, base_dir: str | os.PathLike, name: str
) -> DataFrame:
    """Read the Parquet table at ``<base_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{os.fspath(base_dir).rstrip('/')}/{name}.parquet")


def text_or_empty(text: Column | str = "text") -> Column:
    """Replace null text with an empty string."""
    return F.coalesce(text, F.lit(""))


def word_count(text: Column | str = "text") -> Column:
    """Count the words delimited by ASCII whitespace; 0 for null."""
    return F.regexp_count(text_or_empty(text), F.lit(_WORD_PATTERN)).cast("long")


def row_struct() -> Column:
    """Pack all columns into a ``row`` struct to avoid name collisions with an operator's own columns."""
    return F.struct("*").alias("row")


def row_hash() -> Column:
    """Hash the ``row`` struct, regardless of its field types. Used as the final tiebreaker."""
    return F.xxhash64(F.col("row").cast("string"))


def limit_arrow_batch_size(spark: SparkSession) -> AbstractContextManager[None]:
    """Return a context manager that caps Arrow batches at a few megabytes, unless the session sets its own limit."""
    return borrowed_setting(
        spark,
        _ARROW_BATCH_BYTES_CONF,
        spark.conf.get(_ARROW_BATCH_BYTES_CONF, str(_BATCH_BYTES)),
    )


def deduplicate_by_key(
    df: DataFrame, key_col: str = "doc_id", order_col: str = "text"
) -> DataFrame:
    """Keep the row with the greatest ``order_col`` for each ``key_col``, breaking ties by greatest :func:`row_hash`.

    All rows with a null key are kept. Detection scans only the key column, and ``df`` is returned unchanged if it has
    no duplicates.
    """
    key_counts = df.select(F.col(key_col).alias("id")).dropna().groupBy("id").count()
    duplicate_keys, num_duplicate_keys = materialize_with_count(
        key_counts.filter("count > 1").select("id")
    )
    if not num_duplicate_keys:
        release(duplicate_keys)
        return df
    keyed_df = df.select(F.col(key_col).alias("id"), row_struct())
    max_row = F.max_by("row", F.struct(F.col("row")[order_col], row_hash())).alias(
        "row"
    )
    deduplicated_df = (
        keyed_df.join(duplicate_keys, "id", "semi").groupBy("id").agg(max_row)
    )
    return (
        keyed_df.join(duplicate_keys, "id", "anti")
        .unionByName(deduplicated_df)
        .select("row.*")
    )


def number_duplicate_rows(df: DataFrame) -> DataFrame:
    """Number identical rows with a zero-based ``copy`` column. Large groups are spread across tasks to avoid skew."""
    last_index = F.col("count") - 1
    block_starts = F.explode(
        F.sequence(F.lit(0).cast("long"), last_index, F.lit(_NUMBERS_PER_BLOCK))
    ).alias("first_copy")
    copy_indices = F.sequence(
        "first_copy", F.least(F.col("first_copy") + _NUMBERS_PER_BLOCK - 1, last_index)
    )
    blocks_df = (
        df.groupBy(*df.columns)
        .count()
        .select("*", block_starts)
        .repartition(*df.columns, "first_copy")
    )
    return blocks_df.select(*df.columns, F.explode(copy_indices).alias("copy"))


def sample_labelled_docs(
    docs: DataFrame, labels: DataFrame, label_col: str, max_rows: int, max_bytes: int
) -> DataFrame:
    """Sample up to ``max_rows`` labelled documents for training, returning ``doc_id``, full ``text`` and ``label``.

    Documents are taken in id hash order, so the sample is deterministic, while their cumulative text size is within
    ``max_bytes``. This bounds training memory without biasing towards short texts: a text is skipped only if it
    exceeds the limit on its own. Null ids and labels are ignored. An id with several labels or texts uses the
    maximum of each. Only the sampled texts are shuffled.
    """
    valid_labels = (
        labels.select("doc_id", F.col(label_col).alias("label"))
        .dropna()
        .join(docs.select("doc_id"), "doc_id", "semi")
    )
    sorted_labels = (
        valid_labels.groupBy("doc_id")
        .agg(F.max("label").alias("label"))
        .orderBy(F.xxhash64("doc_id"), "doc_id")
    )
    texts = docs.select("doc_id", text_or_empty().alias("text")).join(
        F.broadcast(sorted_labels.limit(max_rows)), "doc_id"
    )
    sample = texts.groupBy("doc_id").agg(
        F.max("text").alias("text"), F.max("label").alias("label")
    )
    sample = materialize(
        sample.withColumn("bytes", F.octet_length("text")).filter(
            F.col("bytes") <= max_bytes
        )
    )

    # The unpartitioned window and the broadcast handle only ids and lengths, for at most ``max_rows`` rows.
    cumulative_bytes = (
        F.sum("bytes")
        .over(Window.orderBy(F.xxhash64("doc_id"), "doc_id"))
        .alias("so_far")
    )
    selected_ids = sample.select("doc_id", cumulative_bytes).filter(
        F.col("so_far") <= max_bytes
    )
    return sample.drop("bytes").join(F.broadcast(selected_ids), "doc_id", "semi")
