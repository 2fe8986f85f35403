"""Parquet tables with versioned batch upserts, whose cost scales with batch size rather than table size.

Each batch is a folder committed by one atomic rename. It contains the partitioned rows and a small manifest listing
the folders (runs) that hold each partition's current rows. Readers scan only the partitions they request, and commits
touch only partitions with changes. Once a partition has ``fan_in`` runs at the same level, they are compacted into
one run at the next level, so each row is rewritten a logarithmic number of times.
"""

from __future__ import annotations

import json
import os
from collections.abc import Iterable, Sequence
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from pantrylens.sources.folders import Folder
from pantrylens.sources.scratch import Scratch, create_small_table

_MANIFEST_FILE = "_manifest.json"
_PARTITION_COLUMN = "partition"


class UpsertTable:
    """A table that keeps the latest row for each value of ``keys``. Without keys, it is append-only.

    It is partitioned either by ``partition_by``, an integer expression over the keys, or into hash buckets of the key
    ``bucket_by``. The bucket count is fixed at creation to the number of shuffle partitions. Assumes a single writer.
    """

    def __init__(
        self,
        folder: Folder,
        schema: str,
        keys: Sequence[str] = (),
        *,
        partition_by: Column | None = None,
        bucket_by: str | None = None,
        fan_in: int = 8,
    ):
        self._folder = folder
        self._schema = schema
        self._stored_schema = StructType.fromDDL(f"{schema}, _version bigint")
        self._keys = list(keys)
        self._partition_by = partition_by
        self._bucket_by = bucket_by
        self._fan_in = fan_in
        self._versions = _list_versions(folder)

    def next_version(self) -> int:
        """Return the last committed version plus one, or 0 for a new table."""
        return self._versions[-1] + 1 if self._versions else 0

    def read(
        self, *, before: int | None = None, matching: DataFrame | None = None
    ) -> DataFrame:
        """Return the current snapshot, or the snapshot prior to version ``before``.

        ``matching`` contains a subset of the key columns, which must include those that determine the partition.
        If it is given, only rows with matching keys are returned, and only their partitions are scanned.
        """
        versions = [
            version for version in self._versions if before is None or version < before
        ]
        if not self._keys or not versions:
            return self._scan(
                f"{_format_batch_name(version)}/changes" for version in versions
            ).drop("_version")

        manifest = _read_manifest(self._folder, versions[-1])
        partitions = manifest["partitions"]
        if matching is not None and len(partitions) > 1:
            partition_values = (
                matching.select(self._partition(manifest)).distinct().collect()
            )
            partitions = {
                value: partitions.get(f"{_PARTITION_COLUMN}={value}", [])
                for (value,) in partition_values
            }
        df = self._scan(path for runs in partitions.values() for path, _ in runs)
        if matching is not None:
            join_key = F.struct(*matching.columns)
            df = df.join(
                matching.distinct().select(join_key.alias("wanted")),
                join_key == F.col("wanted"),
                "left_semi",
            )
        needs_dedup = any(len(runs) > 1 for runs in partitions.values())
        return (self._newest(df) if needs_dedup else df).drop("_version")

    def commit(self, changes: DataFrame, version: int) -> None:
        """Commit ``changes``, which must have unique keys, as batch ``version``. Replaying a batch is a no-op."""
        if version < self.next_version():
            return
        spark = self._folder.spark
        batch_name = _format_batch_name(version)
        if self._versions:
            manifest = _read_manifest(self._folder, self._versions[-1])
        else:
            num_buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
            manifest = {
                "schema": self._schema,
                "keys": self._keys,
                "buckets": num_buckets,
                "partitions": {},
            }

        with Scratch(spark, inside=self._folder) as scratch:
            batch = scratch / batch_name
            self._write(
                changes.withColumn("_version", F.lit(version)),
                batch / "changes",
                manifest,
            )
            if self._keys:
                self._enter(batch, batch_name, manifest)
            (batch / _MANIFEST_FILE).write_text(json.dumps(manifest))
            batch.rename(self._folder / batch_name)
        self._versions.append(version)

    def _enter(self, batch: Folder, batch_name: str, manifest: dict[str, Any]) -> None:
        """Register the batch's partitions in the manifest as (path, level) pairs, compacting runs where needed."""
        paths_to_compact = []
        for partition in (batch / "changes").names():
            runs, level = manifest["partitions"].setdefault(partition, []), 0
            while sum(run_level == level for _, run_level in runs) + 1 >= self._fan_in:
                paths_to_compact += [
                    f"{self._folder.path}/{path}"
                    for path, run_level in runs
                    if run_level == level
                ]
                runs[:] = [run for run in runs if run[1] != level]
                level += 1
            if level:
                paths_to_compact.append(f"{batch.path}/changes/{partition}")
            runs.append(
                [f"{batch_name}/{'merged' if level else 'changes'}/{partition}", level]
            )
        if paths_to_compact:
            df = batch.spark.read.schema(self._stored_schema).parquet(*paths_to_compact)
            self._write(self._newest(df), batch / "merged", manifest)

    def _partition(self, manifest: dict[str, Any]) -> Column:
        if self._bucket_by:
            return F.pmod(F.xxhash64(self._bucket_by), F.lit(manifest["buckets"]))
        return (
            F.lit(0)
            if self._partition_by is None
            else F.coalesce(self._partition_by, F.lit(0))
        )

    def _write(self, df: DataFrame, target: Folder, manifest: dict[str, Any]) -> None:
        df = df.to(self._stored_schema).withColumn(
            _PARTITION_COLUMN, self._partition(manifest)
        )
        if self._bucket_by or self._partition_by is not None:
            df = df.hint("rebalance", _PARTITION_COLUMN)
        df.write.partitionBy(_PARTITION_COLUMN).parquet(target.path)

    def _scan(self, paths: Iterable[str]) -> DataFrame:
        spark, paths = self._folder.spark, [
            f"{self._folder.path}/{path}" for path in paths
        ]
        if not paths:
            return create_small_table(spark, [], self._stored_schema.toDDL()).limit(0)
        return spark.read.schema(self._stored_schema).parquet(
            *paths, recursiveFileLookup=True
        )

    def _newest(self, df: DataFrame) -> DataFrame:
        return (
            df.groupBy(*self._keys)
            .agg(F.max_by(F.struct("*"), "_version").alias("row"))
            .select("row.*")
        )


def read_current(spark: SparkSession, path: str | os.PathLike) -> DataFrame:
    """Read the current snapshot of the :class:`UpsertTable` at ``path``. Safe to call while its job is writing."""
    folder = Folder(spark, path)
    if not (versions := _list_versions(folder)):
        raise FileNotFoundError(f"{folder.path} holds no batch yet")
    manifest = _read_manifest(folder, versions[-1])
    return UpsertTable(folder, manifest["schema"], manifest["keys"]).read()


def _format_batch_name(version: int) -> str:
    return f"{version:010d}"


def _list_versions(folder: Folder) -> list[int]:
    names = folder.names()
    if not all(map(str.isdecimal, names)):
        raise ValueError(f"{folder.path} holds something other than numbered batches")
    return [int(name) for name in names]


def _read_manifest(folder: Folder, version: int) -> dict[str, Any]:
    return json.loads(
        (folder / f"{_format_batch_name(version)}/{_MANIFEST_FILE}").read_text()
    )
