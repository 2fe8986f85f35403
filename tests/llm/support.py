"""Small test corpora and reference implementations. All texts are synthetic."""

from __future__ import annotations

import re
import string
from collections.abc import Iterable, Sequence
from pathlib import Path
from random import Random

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pantrylens import plain_sql
from tests.support import assert_matches_sql, create_df

SYLLABLES = [consonant + vowel for consonant in "bdfgklmnprstvz" for vowel in "aeiou"]

# Column names that the operators use internally.
CONFLICTING_COLUMNS = [
    "row",
    "id",
    "key",
    "count",
    "copies",
    "digest",
    "score",
    "label",
    "blob",
    "words",
    "family",
    "a.b",
]


def documents(spark: SparkSession, rows: Iterable[Sequence]) -> DataFrame:
    """Create a (doc_id, text) DataFrame with extra columns that collide with the operators' internal names."""
    return add_conflicting_columns(create_df(spark, "doc_id long, text string", rows))


def add_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.select(
        "*",
        *(
            F.lit("extra").alias(name)
            for name in CONFLICTING_COLUMNS
            if name not in df.columns
        ),
    )


def generate_words(rng: Random, num_words: int) -> list[str]:
    return [
        "".join(rng.choices(SYLLABLES, k=rng.randint(1, 3))) for _ in range(num_words)
    ]


def ascii_lower(text: str | None) -> str:
    return (text or "").translate(
        str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
    )


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def read_table_rows(data_dir: str, table: str, *columns: str) -> list[tuple]:
    rows = pq.read_table(
        Path(data_dir, f"{table}.parquet"), columns=list(columns)
    ).to_pylist()
    return [tuple(row.values()) for row in rows]


def assert_matches_reference_sql(spark: SparkSession, query, data_dir: str) -> None:
    """Assert that the query's columns, types and rows match the reference SQL statement of the same name."""
    assert_matches_sql(
        query(spark, data_dir), data_dir, plain_sql.build_statement(query.__name__)
    )
