"""Intermediate tables, kept in the shared folder that ``spark.checkpoint.dir`` names.

Writing a result there and reading it back serves three ends. The lineage is cut, so a lost executor
costs one task and iterative jobs keep short plans. Several consumers share one computation. And a
computed lookup becomes a plain table of known size, which Spark broadcasts only if it is under the
broadcast threshold, and otherwise joins by a shuffle whose hot partitions it can split.
"""

from __future__ import annotations

import json
import tempfile
import uuid
from collections.abc import Callable, Iterable, Sequence
from contextvars import ContextVar, copy_context
from typing import Any
from weakref import WeakKeyDictionary

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

from pantrylens.sources.folders import Folder


def get_checkpoint_root(spark: SparkSession) -> str:
    """Return the checkpoint directory. If none is set, fall back to a temporary directory in local mode only."""
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if root:
        return root.rstrip("/")
    if sc.master != "local" and not sc.master.startswith("local["):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="pantrylens-"))
    return sc.getCheckpointDir()


def make_unique_path(spark: SparkSession, label: str) -> str:
    """Return a unique path under the checkpoint directory."""
    return f"{get_checkpoint_root(spark)}/pantrylens-{label}-{uuid.uuid4().hex}"


class Scratch(Folder):
    """A temporary folder for intermediate tables. This is the only kind of folder the library deletes.

    It is created in the checkpoint directory, or as a hidden subfolder of ``inside``. It is deleted when the
    application exits or, when used as a context manager, at the end of the block.
    """

    def __init__(self, spark: SparkSession, inside: Folder | None = None):
        path = (
            f"{inside.path}/_scratch-{uuid.uuid4().hex}"
            if inside
            else make_unique_path(spark, "scratch")
        )
        super().__init__(spark, path)
        self.create()
        self._files.deleteOnExit(self._location)

    def __enter__(self) -> Scratch:
        return self

    def __exit__(self, *exc_info: object) -> None:
        self.remove()

    def remove(self) -> None:
        """Delete the folder recursively."""
        self._files.delete(self._location, True)
        self._files.cancelDeleteOnExit(self._location)

    def keep(self, rows: DataFrame) -> DataFrame:
        """Eagerly write ``rows`` to Parquet and return a DataFrame backed by the written files."""
        path = f"{self.path}/{uuid.uuid4().hex}"
        rows.write.option(
            "mapreduce.fileoutputcommitter.marksuccessfuljobs", "false"
        ).parquet(path)
        return self.spark.read.schema(rows.schema).parquet(path)


_SCRATCH_FOLDERS: WeakKeyDictionary[DataFrame, Scratch] = WeakKeyDictionary()
_STEP_TABLES: ContextVar[list[DataFrame]] = ContextVar("tables_of_step")


def materialize(rows: DataFrame) -> DataFrame:
    """Write ``rows`` to an intermediate table that persists until it is released or the application exits."""
    folder = Scratch(rows.sparkSession)
    table = folder.keep(rows)
    _SCRATCH_FOLDERS[table] = folder
    _STEP_TABLES.get([]).append(table)
    return table


def materialize_step(step: Callable[..., DataFrame], *args: Any) -> DataFrame:
    """Materialize the result of ``step(*args)`` and release all intermediate tables the step created."""
    intermediate_tables: list[DataFrame] = []
    context = copy_context()
    context.run(_STEP_TABLES.set, intermediate_tables)
    try:
        return materialize(context.run(step, *args))
    finally:
        release(*intermediate_tables)


def release(*tables: DataFrame) -> None:
    """Delete the files of materialized tables that will not be read again. Other DataFrames are ignored."""
    for table in tables:
        if folder := _SCRATCH_FOLDERS.pop(table, None):
            folder.remove()


def union_materialized(*tables: DataFrame) -> DataFrame:
    """Union materialized tables with the same schema in one scan, so the plan does not grow with the table count."""
    paths = (_SCRATCH_FOLDERS[table].path for table in tables)
    return (
        tables[0]
        .sparkSession.read.schema(tables[0].schema)
        .parquet(*paths, recursiveFileLookup=True)
    )


def materialize_with_metrics(
    rows: DataFrame, **metrics: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Like :func:`materialize`, but also compute the given aggregate metrics in the same pass."""
    observation = Observation()
    table = materialize(
        rows.observe(observation, *(expr.alias(name) for name, expr in metrics.items()))
    )
    return table, observation.get


def materialize_with_count(rows: DataFrame) -> tuple[DataFrame, int]:
    """Like :func:`materialize`, but also count the rows in the same pass."""
    table, metrics = materialize_with_metrics(rows, row_count=F.count("*"))
    return table, metrics["row_count"]


def create_small_table(
    spark: SparkSession, rows: Iterable[Sequence[Any]], schema: str
) -> DataFrame:
    """Create a DataFrame from a few local rows. Unlike ``createDataFrame``, this starts no Python workers."""
    struct_type = StructType.fromDDL(schema)
    rows_json = json.dumps(
        [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    )
    return spark.range(1, numPartitions=1).select(
        F.inline(F.from_json(F.lit(rows_json), ArrayType(struct_type)))
    )
