"""Storage for row groups that are replaced in full, optimized for batches of mostly new or recently updated groups.

Each group is stored in the batch that last updated it, partitioned by the group's latest day. Each partition has a key
filter: the 64-bit hashes of its group keys, packed into a few rows. A lookup scans the filters and reads only the
partitions that contain the latest version of a requested group. New groups need no partition reads, and the rows read
per batch do not grow with history. Hash bucketing cannot provide this, because any large batch touches every bucket.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pantrylens.sources.folders import Folder
from pantrylens.sources.scratch import Scratch, create_small_table

_FILTERS_SCHEMA = "version bigint, last_day int, hashes array<bigint>"
_HASHES_PER_ROW = 2048


class RecentGroupsTable:
    """A table with the given ``schema``, grouped by the ``key`` column and partitioned by each group's latest ``day``.

    Groups with colliding key hashes are read and replaced together. Assumes a single writer.
    """

    def __init__(self, folder: Folder, schema: str, key: str, day: str):
        self._folder = folder
        self._schema = schema
        self._hash = F.xxhash64(key)
        self._day = day

    def read(self, keys_df: DataFrame, before: int, scratch: Scratch) -> DataFrame:
        """Read the groups in ``keys_df`` as stored prior to version ``before``. Valid only while ``scratch`` exists."""
        spark = self._folder.spark
        empty_df = create_small_table(spark, [], self._schema).limit(0)
        batches = [name for name in self._folder.names() if int(name) < before]
        if not batches:
            return empty_df
        filters = spark.read.schema(_FILTERS_SCHEMA).parquet(
            *(f"{self._folder.path}/{name}/filters" for name in batches)
        )
        latest_locations = scratch.keep(
            filters.select(
                F.explode("hashes").alias("hash"),
                F.struct("version", "last_day").alias("home"),
            )
            .join(
                keys_df.select(self._hash.alias("hash")).distinct(), "hash", "left_semi"
            )
            .groupBy("hash")
            .agg(F.max("home").alias("home"))
        )
        partitions = latest_locations.select("home.*").distinct().collect()
        if not partitions:
            return empty_df
        paths = (
            f"{self._folder.path}/{version:010d}/rows/last_day={day}"
            for version, day in partitions
        )
        rows = spark.read.schema(f"{self._schema}, version bigint").parquet(
            *paths, recursiveFileLookup=True
        )
        is_latest = (self._hash == F.col("hash")) & (
            F.col("version") == F.col("home.version")
        )
        return rows.join(latest_locations, is_latest, "left_semi").drop("version")

    def commit(self, groups: DataFrame, version: int) -> None:
        """Idempotently commit complete groups as batch ``version``. ``groups`` must include every group that was read."""
        target = self._folder / f"{version:010d}"
        if target.exists():
            return
        last_day = F.coalesce(
            F.max(F.unix_date(self._day)).over(Window.partitionBy(self._hash)), F.lit(0)
        )
        rows = groups.withColumns(
            {"version": F.lit(version).cast("bigint"), "last_day": last_day}
        )
        with Scratch(target.spark, inside=self._folder) as scratch:
            batch = scratch / "batch"
            rows.hint("rebalance", "last_day").write.partitionBy("last_day").parquet(
                (batch / "rows").path
            )
            staged = target.spark.read.schema(rows.schema).parquet(
                (batch / "rows").path
            )
            chunk_keys = "_metadata.file_name", F.expr(
                f"_metadata.row_index div {_HASHES_PER_ROW}"
            )
            filters = staged.groupBy("version", "last_day", *chunk_keys).agg(
                F.collect_set(self._hash).alias("hashes")
            )
            filters.select("version", "last_day", "hashes").write.parquet(
                (batch / "filters").path
            )
            batch.rename(target)
