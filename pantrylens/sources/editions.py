"""Versioned output folders that make jobs safe to rerun on the same or different sources.

Each source snapshot gets its own output version (an *edition*): a subfolder named after the source fingerprint. A rerun
on unchanged sources reuses that version and writes only what is missing; runs on other sources are isolated from it.
A numbered marker file in ``_finished`` makes a completed version current. Nothing is ever overwritten.
"""

from __future__ import annotations

import hashlib
import os
from collections.abc import Iterable, Iterator, Mapping
from contextlib import contextmanager
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pantrylens.sources.folders import Folder
from pantrylens.sources.scratch import Scratch
from pantrylens.sources.tables import Source, Tables

_FINISHED_MARKER = "_finished"


def fingerprint(
    spark: SparkSession, source: Source, table_names: Iterable[str], *settings: object
) -> str:
    """Return a hash of the current state of the given tables and the job settings.

    Tables in a folder are hashed by file path, size and modification time. Other tables are hashed by content,
    since a view or DataFrame can change even when its files do not.
    """
    tables = Tables(spark, source)

    def hash_rows(name: str) -> DataFrame:
        if isinstance(source, Mapping):
            df = tables[name]
        else:
            df = spark.read.load(
                tables.path(name), "binaryFile", recursiveFileLookup=True
            ).drop("content")
        return df.select(
            F.xxhash64(
                F.lit(name), *df.columns, *(F.isnull(column) for column in df.columns)
            )
        )

    checksum = (
        reduce(DataFrame.union, map(hash_rows, table_names))
        .toDF("mark")
        .selectExpr("sum(cast(mark as decimal(28, 0)))")
    )
    return hashlib.sha256(repr((checksum.first()[0], *settings)).encode()).hexdigest()[
        :24
    ]


@contextmanager
def edition(output: Folder, name: str) -> Iterator[Folder]:
    """Yield the version folder for the fingerprint ``name``, and mark it as current if the block succeeds."""
    yield output / name
    marker_folder = output / _FINISHED_MARKER
    markers = marker_folder.names()
    if not markers or (marker_folder / markers[-1]).read_text() != name:
        marker_folder.create()
        with Scratch(output.spark, inside=output) as scratch:
            (scratch / "entry").write_text(name)
            (scratch / "entry").rename(marker_folder / f"{len(markers):010d}")


def get_current_version_path(spark: SparkSession, output: str | os.PathLike) -> str:
    """Return the path of the most recently completed version in ``output``."""
    folder = Folder(spark, output)
    if not (markers := (folder / _FINISHED_MARKER).names()):
        raise FileNotFoundError(f"{folder.path} holds no finished edition")
    return (folder / (folder / f"{_FINISHED_MARKER}/{markers[-1]}").read_text()).path
