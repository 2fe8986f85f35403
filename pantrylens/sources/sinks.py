"""Crash-safe writes for output tables.

Rows are written to a hidden staging folder that is renamed on completion, so a published folder is
always complete and nothing is ever overwritten. Like Spark's streaming checkpoints, this requires a file
system with atomic renames and a single writer per table.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pantrylens.sources.folders import Folder
from pantrylens.sources.scratch import Scratch, make_unique_path

OutputPath = str | os.PathLike | None


def resolve_output_folder(
    spark: SparkSession, output: OutputPath, label: str
) -> Folder:
    """Return the ``output`` folder, defaulting to a unique path under the checkpoint directory."""
    return Folder(spark, output or make_unique_path(spark, label))


def write_atomically(rows: DataFrame, parent: Folder, name: str) -> None:
    """Atomically write ``rows`` to the Parquet folder ``parent/name``, which must not already exist."""
    target = parent / name
    if target.exists():
        raise FileExistsError(target.path)
    with Scratch(parent.spark, inside=parent) as scratch:
        rows.write.parquet((scratch / name).path)
        (scratch / name).rename(target)


def write_once(rows: DataFrame, parent: Folder, name: str) -> DataFrame:
    """Atomically write ``rows`` unless ``parent/name`` already exists, then return the stored table."""
    if not (parent / name).exists():
        write_atomically(rows, parent, name)
    return parent.spark.read.schema(rows.schema).parquet((parent / name).path)


def append_files(rows: DataFrame, parent: Folder, name: str, *partitions: str) -> None:
    """Append ``rows`` to the Parquet folder ``parent/name`` by moving in fully written files.

    Spark's append mode would also commit leftover files from an earlier job that was killed.
    """
    with Scratch(parent.spark, inside=parent) as scratch:
        rows.write.partitionBy(*partitions).parquet((scratch / name).path)
        (scratch / name).merge_into(parent / name)


def build_range_filter(rows: DataFrame, column: str) -> Column:
    """Build a predicate from the min and max of ``column`` in ``rows``, so scans can skip older data."""
    return F.col(column).between(*rows.agg(F.min(column), F.max(column)).first())
