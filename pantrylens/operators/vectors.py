"""Low-rank factorization of a sparse matrix, and maximum inner product search over the resulting vectors.

Spark handles the joins, aggregation and partitioning. NumPy only multiplies bounded-size matrices within a task.
"""

from __future__ import annotations

import math
import sys
from collections.abc import Iterator
from itertools import product
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, StructType

from pantrylens.operators.ranking import top_per_group
from pantrylens.sources.scratch import (
    materialize,
    materialize_with_count,
    materialize_with_metrics,
    release,
)

# Pickle this module by value so the library does not need to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Maximum number of children per cell. The tree gets as many levels as its leaf count requires.
_FAN_OUT = 512
_ITEMS_PER_LEAF = 512
_SAMPLES_PER_CENTROID = 32

_CALIBRATION_QUERIES = 400
_TILE_SIZE = 2048

# Target queries and items per task. If items span several tasks, those with the largest norms are replicated to all.
_QUERIES_PER_TASK = 2**17
_ITEMS_PER_TASK = 2**18
_LEADING_ITEMS = 512

# Target number of sparse matrix entries multiplied per task, and the maximum length of a row that is processed whole.
_ENTRIES_PER_BAND = 3_000_000
_ENTRIES_PER_ROW = 2**17


class _ItemBlock(NamedTuple):
    """A block of items from one leaf, with their maximum norm. ``leaf`` is -1 for the replicated top-norm items."""

    leaf: int
    longest: float
    items: np.ndarray
    vectors: np.ndarray


def factorize(
    entries: DataFrame, rank: int, passes: int, seed: int = 0, precision: str = "double"
) -> tuple[DataFrame, DataFrame]:
    """Project the matrix A, given as ``row``, ``column`` and ``weight``, onto its ``rank`` dominant directions V.

    Returns each ``row`` with its ``vector`` in AV, and each ``column`` with its ``vector`` in A'AV; both are evaluated
    lazily. Equal rows get equal vectors. Uses randomized subspace iteration (Halko, Martinsson and Tropp, 2011).
    Rows are multiplied in bands, so a column's vector is shuffled once per band rather than once per entry. With
    multiple bands, values are shuffled as the type ``precision``; sums always use doubles. Very long rows use a Spark
    join and partial aggregation instead, so a row or column of any length is distributed across many tasks.
    """
    is_long = F.col("count") > _ENTRIES_PER_ROW
    row_lengths, metrics = materialize_with_metrics(
        entries.groupBy("row").count(),
        entries=F.sum("count"),
        long_rows=F.count_if(is_long),
    )
    bands = math.ceil((metrics["entries"] or 1) / _ENTRIES_PER_BAND)
    precision = precision if bands > 1 else "double"
    long_rows = materialize(row_lengths.filter(is_long).select("row"))
    skewed = (
        materialize(entries.join(long_rows, "row", "left_semi"))
        if metrics["long_rows"]
        else entries.limit(0)
    )
    entry = F.struct("column", F.col("weight").cast(precision).alias("weight"))
    packed = materialize(
        entries.join(long_rows, "row", "left_anti")
        .groupBy("row")
        .agg(F.sort_array(F.collect_list(entry)).alias("held"))
        .selectExpr(
            f"pmod(xxhash64(row), {bands}) as band",
            "row",
            "held.column as columns",
            "held.weight as weights",
        )
    )
    band_columns = materialize(
        packed.select("band", F.explode("columns").alias("column")).distinct()
    )
    release(row_lengths, long_rows)
    cast_vector = F.col("vector").cast(f"array<{precision}>")

    def partition_by_band(df: DataFrame) -> DataFrame:
        return df.repartition(4 * bands, "band")

    def multiply(
        band_vectors: DataFrame, skewed_terms: DataFrame
    ) -> tuple[DataFrame, DataFrame]:
        long_row_vectors = _sum_weighted_vectors(skewed_terms, "row", rank)
        partials = _multiply_bands(
            partition_by_band(packed), band_vectors, "column", rank
        ).withColumn("vector", cast_vector)
        partials = partials.repartition("column").withColumn("weight", F.lit(1.0))
        if metrics["long_rows"]:
            partials = partials.unionByName(
                skewed.join(materialize(long_row_vectors), "row").select(
                    *partials.columns
                )
            )
        rows = _multiply_bands(
            partition_by_band(packed), band_vectors, "row", rank
        ).union(long_row_vectors)
        return rows, _sum_weighted_vectors(partials, "column", rank)

    initial = F.array(
        *(
            F.xxhash64("column", F.lit(seed), F.lit(axis)) / 2.0**63
            for axis in range(rank)
        )
    )
    rows, columns = multiply(
        partition_by_band(band_columns).withColumn("vector", initial),
        skewed.withColumn("vector", initial),
    )
    current = columns
    for _ in range(passes):
        previous = current
        current = materialize(columns.withColumn("vector", cast_vector))
        release(previous)
        basis = _orthonormalize(current, rank)
        rows, columns = multiply(
            partition_by_band(band_columns.join(basis, "column")),
            skewed.join(basis, "column"),
        )
    return rows, columns


def find_top_candidates(
    queries: DataFrame, items: DataFrame, depth: int, recall: float = 0.97
) -> DataFrame:
    """Return at least ``wanted`` high-scoring ``item`` rows per ``query``, or all items if there are fewer.

    The ``score`` is the inner product of their ``vector`` columns. Items are clustered into a tree of cells, which is
    stored in DataFrames and deepens as the item count grows. At each level a query probes its highest-scoring cells.
    A cell's leaves are selected and searched in the same task, so a query is not replicated per leaf, and only its top
    items across those leaves are returned. Probe counts are calibrated on every run: an exact search is run for a
    sample of queries, and the probed cells must contain the fraction ``recall`` of their top ``depth`` items. Large
    cells are searched in tiles, and their vectors are then shuffled in single precision. With a ``recall`` of 1 all
    items form one cell, so the search is exhaustive.
    """
    if not 0 < recall <= 1:
        raise ValueError("recall must be above 0 and at most 1")
    root = F.lit(0).cast("bigint").alias("cell")
    items, item_count = materialize_with_count(items.select("item", "vector", root))
    queries, query_count = materialize_with_count(
        queries.select("query", "vector", F.col("wanted").cast("bigint"), root)
    )
    if item_count > _ITEMS_PER_TASK or query_count > _QUERIES_PER_TASK:
        items, queries = (
            df.withColumn("vector", F.col("vector").cast("array<float>"))
            for df in (items, queries)
        )

    leaf_size = min(math.isqrt(item_count), _ITEMS_PER_LEAF)
    levels = (
        math.ceil(math.log(item_count / leaf_size, _FAN_OUT))
        if item_count and query_count and recall < 1
        else 0
    )
    tree = []
    for levels_left in range(levels, 0, -1):
        items, cells = _split_cells(items, leaf_size, levels_left)
        tree.append(cells)

    *upper_probes, leaf_probes = (
        _calibrate_probes(queries, items, tree, depth, recall) if tree else [1]
    )
    query_cells = queries.withColumn("is_first", F.lit(True))
    for cells, probes in zip(tree, upper_probes):
        window = Window.partitionBy("query").orderBy(F.desc("score"), "item")
        needs_more = F.sum("size").over(window) - F.col("size") < F.col("wanted")
        rank = F.rank().over(window)
        ranked = _search_cells(query_cells, cells, probes).withColumns(
            {"due": needs_more | (rank <= probes), "turn": rank}
        )
        selected = materialize(
            ranked.filter("due").selectExpr(
                "query", "item as cell", "turn = 1 as is_first"
            )
        )
        query_cells = selected.join(queries.drop("cell"), "query")

    root_leaf = items.limit(1).selectExpr(
        "cell as item", "vector", "cell", f"{item_count}L as size"
    )
    squared_norm = F.expr(
        "aggregate(vector, 0d, (total, value) -> total + value * value)"
    )
    top_norm = items.orderBy(squared_norm.desc(), "item").limit(
        _LEADING_ITEMS if item_count > _ITEMS_PER_TASK else 0
    )
    return _search_leaves(
        query_cells,
        tree[-1] if tree else root_leaf,
        items,
        top_norm.toArrow(),
        leaf_probes,
    )


def _sum_weighted_vectors(entries: DataFrame, key: str, rank: int) -> DataFrame:
    sums = ", ".join(f"sum(weight * vector[{axis}])" for axis in range(rank))
    return entries.groupBy(key).agg(F.expr(f"array({sums}) as vector"))


def _multiply_bands(
    packed: DataFrame, band_vectors: DataFrame, key: str, rank: int
) -> DataFrame:
    """For each band B with column vectors V, compute BV if ``key`` is ``row``, or B'BV if it is ``column``."""

    def multiply(rows: pa.Table, columns: pa.Table) -> pa.Table:
        rows = rows.sort_by("row")
        row_idx = np.repeat(
            np.arange(len(rows)), pc.list_value_length(rows["columns"]).to_numpy()
        )
        col_idx = (
            pc.index_in(pc.list_flatten(rows["columns"]), columns["column"])
            .to_numpy()
            .astype(np.intp)
        )
        weights = pc.list_flatten(rows["weights"]).to_numpy()
        keys = (rows if key == "row" else columns)[key]
        result = np.empty((len(keys), rank))
        for axis in range(rank):
            values = (
                pc.list_element(columns["vector"], axis).to_numpy().astype(np.float64)
            )
            sums = np.bincount(row_idx, weights * values[col_idx], len(rows))
            result[:, axis] = (
                sums
                if key == "row"
                else np.bincount(col_idx, weights * sums[row_idx], len(columns))
            )
        return _rechunk_table(
            pa.table(
                {key: keys, "vector": _to_list_array(result, pa.list_(pa.float64()))}
            )
        )

    schema = StructType([(packed if key == "row" else band_vectors).schema[key]]).add(
        "vector", ArrayType(DoubleType())
    )
    return (
        packed.groupBy("band")
        .cogroup(band_vectors.groupBy("band"))
        .applyInArrow(multiply, schema.toNullable())
    )


def _orthonormalize(columns: DataFrame, rank: int) -> DataFrame:
    """Orthonormalize the matrix of stacked vectors using its Gram matrix. Directions outside their span become 0."""

    def compute_partial_grams(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for vectors in (_to_matrix(batch, rank) for batch in batches):
            yield pa.record_batch(
                {
                    "place": np.arange(rank * rank),
                    "product": (vectors.T @ vectors).ravel(),
                }
            )

    gram = np.zeros((rank, rank))
    partials = columns.mapInArrow(compute_partial_grams, "place long, product double")
    for flat_idx, total in partials.groupBy("place").sum("product").collect():
        gram.flat[flat_idx] = total
    eigenvalues, eigenvectors = np.linalg.eigh(gram)
    in_span = eigenvalues > 1e-10 * eigenvalues.max()
    whitening = (
        eigenvectors[:, in_span]
        / np.sqrt(eigenvalues[in_span])
        @ eigenvectors[:, in_span].T
    )

    def whiten(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            vectors = _to_list_array(
                _to_matrix(batch, rank) @ whitening, batch["vector"].type
            )
            yield pa.record_batch({"column": batch["column"], "vector": vectors})

    return columns.mapInArrow(whiten, columns.schema.toNullable())


def _to_matrix(rows: pa.RecordBatch | pa.Table, width: int) -> np.ndarray:
    return (
        pc.list_flatten(rows["vector"])
        .to_numpy()
        .astype(np.float64, copy=False)
        .reshape(len(rows), width)
    )


def _to_list_array(matrix: np.ndarray, kind: pa.DataType) -> pa.Array:
    return pa.FixedSizeListArray.from_arrays(matrix.ravel(), matrix.shape[1]).cast(kind)


def _rechunk_table(table: pa.Table) -> pa.Table:
    return pa.Table.from_batches(table.to_batches(max_chunksize=2**15), table.schema)


def _explode_range(count_column: str) -> Column:
    return F.explode(F.sequence(F.lit(0), F.col(count_column) - 1))


def _split_into_tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    return (
        batch.slice(start, _TILE_SIZE)
        for batch in batches
        for start in range(0, len(batch), _TILE_SIZE)
    )


def _find_nearest_centroid(vectors: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    return np.argmin((centroids**2).sum(axis=1) - 2 * vectors @ centroids.T, axis=1)


def _fit_centroids(sample: np.ndarray, num_clusters: int) -> np.ndarray:
    """Fit centroids with a fixed number of k-means iterations."""
    centroids = sample[:num_clusters].copy()
    for _ in range(6):
        chunks = np.split(sample, range(_TILE_SIZE, len(sample), _TILE_SIZE))
        labels = np.concatenate(
            [_find_nearest_centroid(chunk, centroids) for chunk in chunks]
        )
        for cluster in np.unique(labels):
            centroids[cluster] = sample[labels == cluster].mean(axis=0)
    return centroids


def _count_tiles(df: DataFrame, name: str, tile_size: int) -> DataFrame:
    return df.groupBy("cell").agg(F.ceil(F.count("*") / tile_size).alias(name))


def _split_cells(
    items: DataFrame, leaf_size: int, levels_left: int
) -> tuple[DataFrame, DataFrame]:
    """Split each ``cell`` by k-means on a sample of its items, targeting ``leaf_size`` after the remaining levels.

    Returns the items reassigned to child cells, and the child cells as ``item`` rows of their parent ``cell``, with
    their centroid ``vector`` and ``size``.
    """

    def fit(sample: pa.Table) -> pa.Table:
        centroids = _fit_centroids(
            _to_matrix(sample.sort_by("draw"), -1), sample["parts"][0].as_py()
        )
        cell = np.full(len(centroids), sample["cell"][0].as_py())
        part = np.arange(len(centroids))
        return pa.table({"cell": cell, "part": part, "vector": centroids.tolist()})

    def assign_cells(shard_items: pa.Table, children: pa.Table) -> pa.Table:
        centroids = _to_matrix(children := children.sort_by("item"), -1)
        nearest = _find_nearest_centroid(
            _to_matrix(shard_items, centroids.shape[1]), centroids
        )
        return shard_items.select(["item", "vector"]).append_column(
            "cell", children["item"].take(nearest)
        )

    sample_key = F.xxhash64("item", F.lit(levels_left)) / 2.0**64 + 0.5
    # A query is replicated for each non-leaf cell it probes, so the last level gets the largest fan-out.
    num_leaves = F.count("*") / leaf_size
    fan_out = (
        num_leaves
        if levels_left == 1
        else F.pow(num_leaves / _FAN_OUT, 1 / (levels_left - 1))
    )
    fan_out = F.least(F.ceil(fan_out), F.lit(_FAN_OUT))
    fraction = F.greatest(
        fan_out * _SAMPLES_PER_CENTROID / F.count("*"), F.min(sample_key)
    )
    shards = F.ceil(F.count("*") / _TILE_SIZE)
    plans = materialize(
        items.groupBy("cell").agg(
            fan_out.alias("parts"), fraction.alias("share"), shards.alias("shards")
        )
    )
    sharded = items.join(plans, "cell").withColumns(
        {"draw": sample_key, "shard": F.pmod(F.hash("item"), "shards")}
    )
    samples = sharded.filter("draw <= share").groupBy("cell")
    fitted = samples.applyInArrow(fit, "cell long, part long, vector array<double>")
    centroids = materialize(
        fitted.select(F.xxhash64("cell", "part").alias("item"), "vector", "cell")
    )

    replicated = centroids.join(plans, "cell").withColumn(
        "shard", _explode_range("shards")
    )
    left, right = (
        df.select(*items.columns, "shard").groupBy("cell", "shard")
        for df in (sharded, replicated)
    )
    assigned = materialize(left.cogroup(right).applyInArrow(assign_cells, items.schema))
    sizes = assigned.groupBy(F.col("cell").alias("item")).agg(
        F.count("*").alias("size")
    )
    cells = materialize(centroids.join(sizes, "item"))
    release(items, plans, centroids)
    return assigned, cells


def _search_cells(query_cells: DataFrame, members: DataFrame, probes: int) -> DataFrame:
    """Return each query's top ``probes`` members per tile of a ``cell``, and more until sizes total ``wanted``."""
    schema = StructType(
        [query_cells.schema["query"], members.schema["item"]]
    ).toNullable()
    schema = schema.add("wanted", "long").add("size", "long").add("score", "double")

    def search_tile(queries: pa.Table, children: pa.Table) -> pa.Table:
        children, width = children.sort_by("item"), len(
            (children if len(children) else queries)["vector"][0]
        )
        scores = _to_matrix(queries, width) @ _to_matrix(children, width).T
        sizes = children["size"].to_numpy()
        order = np.argsort(-scores, axis=1, kind="stable")
        probe_mask = (
            np.cumsum(sizes[order], axis=1) - sizes[order]
            < queries["wanted"].to_numpy()[:, None]
        )
        probe_mask[:, :probes] = True
        query = np.nonzero(probe_mask)[0]
        member = order[probe_mask]
        columns = (
            queries["query"].take(query),
            children["item"].take(member),
            queries["wanted"].take(query),
        )
        return pa.table([*columns, sizes[member], scores[query, member]], schema.names)

    blocks = _count_tiles(query_cells, "blocks", _TILE_SIZE)
    shards = _count_tiles(members, "shards", _TILE_SIZE)
    tiles = materialize(blocks.join(shards, "cell"))
    left = query_cells.join(tiles, "cell").withColumn(
        "block", F.pmod(F.hash("query"), "blocks")
    )
    right = members.join(tiles, "cell").withColumn(
        "shard", F.pmod(F.hash("item"), "shards")
    )
    left, right = left.withColumn("shard", _explode_range("shards")), right.withColumn(
        "block", _explode_range("blocks")
    )
    left, right = (
        df.drop("blocks", "shards").groupBy("cell", "block", "shard")
        for df in (left, right)
    )
    return left.cogroup(right).applyInArrow(search_tile, schema)


def _search_leaves(
    query_cells: DataFrame,
    leaves: DataFrame,
    items: DataFrame,
    top_norm: pa.Table,
    probes: int,
) -> DataFrame:
    """Return each query's top ``wanted`` items from its probed leaves, per tile of each probed ``cell``.

    The ``top_norm`` items are scored in every tile to prune other candidates, but only a query's first tile emits them.
    """
    schema = (
        StructType([query_cells.schema["query"], items.schema["item"]])
        .toNullable()
        .add("score", "double")
    )

    def search_tile(queries: pa.Table, rows: pa.Table) -> pa.Table:
        cells = rows.filter(pc.is_valid(rows["size"])).sort_by("leaf")
        centroids = _to_matrix(cells, -1)
        sizes = cells["size"].to_numpy()
        width = centroids.shape[1]
        rows = rows.filter(
            pc.and_not(
                pc.is_null(rows["size"]), pc.is_in(rows["item"], top_norm["item"])
            )
        )
        leaf = np.append(
            np.full(len(top_norm), -1),
            pc.index_in(rows["leaf"], cells["leaf"]).to_numpy(),
        )
        item_ids = pa.chunked_array(
            top_norm["item"].chunks + rows["item"].chunks, rows["item"].type
        ).combine_chunks()
        order = pc.sort_indices(item_ids).to_numpy()
        item_ids, leaf = item_ids.take(order), leaf[order]
        blocks = _build_item_blocks(
            np.vstack([_to_matrix(top_norm, width), _to_matrix(rows, width)])[order],
            leaf,
        )

        vectors = _to_matrix(queries, width)
        k = queries["wanted"].to_numpy()
        results = []
        query_ids = queries["query"].combine_chunks()
        is_first = queries["is_first"].to_numpy()
        for batch in _batch_queries_by_k(k):
            leaf_scores = vectors[batch] @ centroids.T
            probe_mask = _select_leaves_to_probe(leaf_scores, sizes, k[batch], probes)
            query, item, score = _search_item_blocks(
                vectors[batch], k[batch], blocks, probe_mask, leaf_scores.argmax(axis=1)
            )
            emit_mask = is_first[batch[query]] | (leaf[item] >= 0)
            columns = [
                query_ids.take(batch[query[emit_mask]]),
                item_ids.take(item[emit_mask]),
                score[emit_mask],
            ]
            results.append(pa.table(columns, schema.names))
        return _rechunk_table(pa.concat_tables(results))

    vector_type = items.schema["vector"].dataType
    centroids = leaves.select(
        F.col("item").alias("leaf"), F.col("vector").cast(vector_type), "cell", "size"
    )
    shards = centroids.groupBy("cell").agg(
        F.ceil(F.sum("size") / _ITEMS_PER_TASK).alias("shards")
    )
    tiles = materialize(
        _count_tiles(query_cells, "blocks", _QUERIES_PER_TASK).join(shards, "cell")
    )
    members = (
        items.withColumnRenamed("cell", "leaf")
        .join(centroids.select("leaf", "cell"), "leaf")
        .join(tiles, "cell")
    )
    left = (
        query_cells.join(tiles, "cell")
        .withColumns(
            {
                "block": F.pmod(F.hash("query"), "blocks"),
                "shard": _explode_range("shards"),
            }
        )
        .withColumn("is_first", F.expr("is_first and shard = 0"))
    )
    right = (
        members.withColumn("shard", F.pmod(F.hash("item"), "shards"))
        .unionByName(
            centroids.join(tiles, "cell").withColumn("shard", _explode_range("shards")),
            allowMissingColumns=True,
        )
        .withColumn("block", _explode_range("blocks"))
    )
    # Set the partition count explicitly: AQE would coalesce by byte size, a poor proxy for compute cost here.
    partitions = 4 * (tiles.agg(F.expr("sum(blocks * shards)")).first()[0] or 1)
    tile_keys = ["cell", "block", "shard"]
    left, right = (
        df.drop("blocks", "shards").repartition(partitions, *tile_keys)
        for df in (left, right)
    )
    return (
        left.groupBy(*tile_keys)
        .cogroup(right.groupBy(*tile_keys))
        .applyInArrow(search_tile, schema)
    )


def _split_by_label(order: np.ndarray, labels: np.ndarray) -> list[np.ndarray]:
    """Split the indices in ``order`` into runs with the same label."""
    return np.split(order, np.flatnonzero(np.diff(labels[order])) + 1)


def _batch_queries_by_k(k: np.ndarray) -> Iterator[np.ndarray]:
    """Yield batches of query indices with similar ``k``, sized so that their results fit in memory."""
    for run in _split_by_label(np.argsort(k, kind="stable"), np.frexp(k)[1]):
        batch_size = max(1, 128 * _TILE_SIZE // max(32, k[run[-1]]))
        yield from np.split(run, range(batch_size, len(run), batch_size))


def _build_item_blocks(vectors: np.ndarray, leaf: np.ndarray) -> list[_ItemBlock]:
    """Split each leaf's items into bounded-size blocks, sorted by descending maximum norm."""
    norms = np.linalg.norm(vectors, axis=1)
    runs = _split_by_label(np.lexsort((-norms, leaf)), leaf)
    block_size = _TILE_SIZE // 4
    chunks = (
        run[start : start + block_size]
        for run in runs
        for start in range(0, len(run), block_size)
    )
    blocks = (
        _ItemBlock(leaf[chunk[0]], norms[chunk[0]], chunk, vectors[chunk])
        for chunk in chunks
    )
    return sorted(blocks, key=lambda block: -block.longest)


def _select_leaves_to_probe(
    leaf_scores: np.ndarray, sizes: np.ndarray, k: np.ndarray, probes: int
) -> np.ndarray:
    """Return a (leaf, query) mask of the top ``probes`` leaves, plus any needed to reach ``k`` items."""
    kth = max(len(sizes) - probes, 0)
    probe_mask = leaf_scores >= np.partition(leaf_scores, kth, axis=1)[:, [kth]]
    underfilled = np.flatnonzero(probe_mask @ sizes < k)
    order = np.argsort(-leaf_scores[underfilled], axis=1, kind="stable")
    probe_mask[underfilled[:, None], order] = (
        np.cumsum(sizes[order], axis=1) - sizes[order] < k[underfilled, None]
    )
    return np.ascontiguousarray(probe_mask.T)


def _search_item_blocks(
    vectors: np.ndarray,
    k: np.ndarray,
    blocks: list[_ItemBlock],
    due: np.ndarray,
    best_leaf: np.ndarray,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the query indices, item indices and scores of each query's top ``k`` items.

    Searches the top-norm items and the leaves selected by the (leaf, query) mask ``due``. A first pass over the
    top-norm items and each query's best leaf sets a score threshold. Blocks whose norms are too small to reach it
    are pruned.
    """
    threshold = np.full(len(vectors), -np.inf)
    norms = np.linalg.norm(vectors, axis=1) * (1 + 1e-9)
    max_k = k.max()
    candidates, num_pending = [
        (np.empty(0, np.intp), np.empty(0, np.intp), np.empty(0))
    ], 0

    def merge_top_k() -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        query, item, score = map(np.concatenate, zip(*candidates))
        order = np.flatnonzero(score >= threshold[query])
        order = order[np.lexsort((item[order], -score[order], query[order]))]
        query = query[order]
        item = item[order]
        score = score[order]
        slots_left = k[query] - (
            np.arange(len(query))
            - np.searchsorted(query, np.arange(len(vectors)))[query]
        )
        threshold[query[slots_left == 1]] = score[slots_left == 1]
        return query[slots_left > 0], item[slots_left > 0], score[slots_left > 0]

    for is_first_pass, block in product((True, False), blocks):
        is_probed = (
            is_first_pass
            if block.leaf < 0
            else due[block.leaf] & ((best_leaf == block.leaf) == is_first_pass)
        )
        active = np.flatnonzero(is_probed & (norms * block.longest >= threshold))
        if not len(active):
            continue
        scores = vectors[active] @ block.vectors.T
        if is_first_pass and len(block.items) >= max_k > 0:
            threshold[active] = np.maximum(
                threshold[active], np.partition(scores, -max_k, axis=1)[:, -max_k]
            )
        query, member = np.divmod(
            np.flatnonzero(scores >= threshold[active, None]), len(block.items)
        )
        candidates.append((active[query], block.items[member], scores[query, member]))
        if (num_pending := num_pending + len(query)) > 4 * max_k * len(vectors):
            candidates, num_pending = [merge_top_k()], 0
    return merge_top_k()


def _calibrate_probes(
    queries: DataFrame,
    items: DataFrame,
    tree: list[DataFrame],
    depth: int,
    recall: float,
) -> list[int]:
    """Estimate the probe count per tree level needed to reach ``recall``, using exact search on sampled queries."""
    sample = _to_matrix(
        queries.orderBy(F.xxhash64("query")).limit(_CALIBRATION_QUERIES).toArrow(), -1
    )

    def search_exact(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _split_into_tiles(batches):
            scores = sample @ _to_matrix(batch, -1).T
            top_items = np.argsort(-scores, axis=1, kind="stable")[:, :depth]
            query = np.repeat(np.arange(len(sample)), top_items.shape[1])
            item = top_items.ravel()
            yield pa.record_batch(
                {
                    "trial": query,
                    "item": batch["cell"].take(item),
                    "score": scores[query, item],
                }
            )

    candidates = items.mapInArrow(search_exact, "trial long, item long, score double")
    targets = top_per_group(candidates, ["trial"], [F.desc("score"), "item"], depth)
    probes = []
    for cells in reversed(tree):
        targets = materialize(targets.join(cells, "item"))
        ranks = _compute_probe_ranks(
            sample, targets.toArrow(), cells, among_siblings=cells is tree[-1]
        )
        probes.append(
            int(np.quantile(ranks, 1 - (1 - recall) / len(tree), method="higher"))
        )
        targets = targets.selectExpr("trial", "cell as item")
    return probes[::-1]


def _compute_probe_ranks(
    sample: np.ndarray, targets: pa.Table, cells: DataFrame, among_siblings: bool
) -> np.ndarray:
    """For each (sampled query, target centroid) pair, count the cells, or just siblings, scoring at least as high."""
    query = targets["trial"].to_numpy()
    parents = targets["cell"].to_numpy()
    target_scores = np.einsum("ij,ij->i", sample[query], _to_matrix(targets, -1))
    cutoffs = target_scores - 1e-12 * np.abs(target_scores)

    def count_cells_ahead(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in _split_into_tiles(batches):
            scores, cell = sample @ _to_matrix(batch, -1).T, batch["cell"].to_numpy()
            masks = (cell == parent if among_siblings else True for parent in parents)
            counts = [
                np.count_nonzero(mask & (scores[row] >= cutoff))
                for row, cutoff, mask in zip(query, cutoffs, masks)
            ]
            yield pa.record_batch({"pair": np.arange(len(query)), "ahead": counts})

    return (
        cells.mapInArrow(count_cells_ahead, "pair long, ahead long")
        .groupBy("pair")
        .sum("ahead")
        .toArrow()[1]
        .to_numpy()
    )
