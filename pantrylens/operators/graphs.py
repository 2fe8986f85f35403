"""Connected components and PageRank, as joins and aggregations over an edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pantrylens.sources.scratch import (
    materialize,
    materialize_with_count,
    materialize_with_metrics,
    release,
)

# PageRank chains several iterations per materialization to avoid reshuffling the links. Spark cannot split a
# skewed key inside such a chain, so each node's links are salted into parts of bounded size beforehand.
_STEPS_PER_PASS = 6
_LINKS_PER_PART = 50_000

# A relative change this small may be caused by floating-point summation order alone, and would never converge.
_FLOAT_TOLERANCE = 1e-10


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` of the undirected ``bigint`` edges ``a``-``b`` with a representative of its ``component``.

    Each iteration merges every node into the node with the lowest pseudo-random priority within two hops, then
    continues on the contracted graph. This shrinks the graph by a constant factor, so even a long chain takes a
    logarithmic number of iterations (randomised contraction; Bögeholz, Brand and Todor, 2020). The second hop
    merges a hub and all its neighbours in one iteration. Nodes with only self-loops are excluded.
    """
    edges, edge_count = materialize_with_count(_to_undirected_edges(edges))
    mappings: list[DataFrame] = []
    while edge_count:
        mappings.append(_merge_into_neighbours(edges, seed=len(mappings)))
        previous_edges = edges
        for endpoint in ("a", "b"):
            edges = (
                edges.join(mappings[-1].toDF(endpoint, "into"), endpoint)
                .withColumn(endpoint, F.col("into"))
                .drop("into")
            )
        edges, edge_count = materialize_with_count(_to_undirected_edges(edges))
        release(previous_edges)

    labels = mappings.pop() if mappings else edges
    for mapping in reversed(mappings):
        previous_labels = labels
        labels = materialize(_compose_mappings(mapping, labels))
        release(mapping, previous_labels)
    return labels.toDF("node", "component")


def _to_undirected_edges(edges: DataFrame) -> DataFrame:
    endpoints = F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")
    return edges.filter("a != b").select(*endpoints).distinct()


def _merge_into_neighbours(edges: DataFrame, seed: int) -> DataFrame:
    def select_lowest_hash(candidates: DataFrame) -> DataFrame:
        return materialize(
            candidates.groupBy("node").agg(
                F.min_by("into", F.xxhash64("into", F.lit(seed))).alias("into")
            )
        )

    min_endpoint = F.when(
        F.xxhash64("a", F.lit(seed)) <= F.xxhash64("b", F.lit(seed)), F.col("a")
    ).otherwise(F.col("b"))
    one_hop_mapping = select_lowest_hash(
        edges.select(
            F.explode(F.array("a", "b")).alias("node"), min_endpoint.alias("into")
        )
    )
    neighbours = edges.selectExpr("stack(2, a, b, b, a) as (node, neighbour)")
    two_hop_mapping = select_lowest_hash(
        neighbours.join(one_hop_mapping.toDF("neighbour", "into"), "neighbour")
    )
    release(one_hop_mapping)
    return two_hop_mapping


def _compose_mappings(first: DataFrame, second: DataFrame) -> DataFrame:
    """Compose two mappings from ``node`` to ``into``, applying ``first`` and then ``second``."""
    joined = first.join(second.toDF("into", "onward"), "into", "left")
    return joined.select("node", F.coalesce("onward", "into").alias("into"))


def pagerank(
    links: DataFrame, damping: float = 0.85, tolerance: float = 5e-4
) -> DataFrame:
    """Compute the PageRank ``score`` of each ``node``: its stationary probability under a random walk.

    ``links`` has one row per ``source`` and ``target`` with a ``weight``, and no self-loops. Every node must
    appear as a target; a row with a null source declares a node without linking to it. The walk follows a
    link with probability ``damping``; otherwise, or at a dangling node, it teleports to a random node.

    Scores are scaled to a mean of 1 while iterating. If an iteration changes no score by more than c, the
    scores are exact for teleport terms perturbed by at most c, which bounds each score's relative error by
    about 2c divided by the teleport term. Iteration stops when that bound is below ``tolerance``.
    """
    links = materialize(links)
    nodes, graph_stats = materialize_with_metrics(
        links.selectExpr(
            "stack(2, source, bigint(weight), target, 0L) as (node, weight)"
        )
        .dropna()
        .groupBy("node")
        .agg(
            F.sum("weight").alias("outgoing"),
            F.count_if(F.col("weight") > 0).alias("links"),
        )
        .withColumn("parts", F.floor(F.col("links") / _LINKS_PER_PART) + 1)
        .withColumn("id", F.monotonically_increasing_id()),
        size=F.count("*"),
        dead_ends=F.count_if(F.col("links") == 0),
    )
    if not graph_stats["size"]:
        return nodes.select("node", F.lit(0.0).alias("score"))

    transitions = materialize(_build_transitions(links, nodes))
    release(links)
    scores = nodes.select("id", "parts", F.lit(1.0).alias("score"))
    total_mass = graph_stats["size"]
    dangling_mass = graph_stats["dead_ends"]
    while True:
        teleport = ((1 - damping) * total_mass + damping * dangling_mass) / graph_stats[
            "size"
        ]
        previous_scores = scores
        for _ in range(_STEPS_PER_PASS):
            scores = _run_pagerank_iteration(scores, transitions, damping, teleport)
        scores, metrics = materialize_with_metrics(
            scores,
            total=F.sum("score"),
            stranded=F.sum(F.when(F.col("dead_end"), F.col("score")).otherwise(0.0)),
            change=F.max(
                F.abs(F.col("score") - F.col("previous"))
                - _FLOAT_TOLERANCE * F.col("score")
            ),
        )
        release(previous_scores)
        total_mass = metrics["total"]
        dangling_mass = metrics["stranded"]
        if 2 * metrics["change"] <= tolerance * (teleport - metrics["change"]):
            release(transitions)
            return nodes.join(scores, "id").select(
                "node", (F.col("score") / total_mass).alias("score")
            )


def _build_transitions(links: DataFrame, nodes: DataFrame) -> DataFrame:
    """Return transition probabilities between node ids, plus zero-weight self-loops so that no node is dropped."""
    sources = nodes.selectExpr("node as source", "id as from_id", "outgoing", "parts")
    targets = nodes.selectExpr("node as target", "id as to_id")
    transitions = (
        links.join(sources, "source")
        .join(targets, "target")
        .withColumn("part", F.pmod(F.xxhash64("to_id"), "parts"))
        .selectExpr(
            "from_id",
            "part",
            "to_id",
            "weight / outgoing as share",
            "false as dead_end",
            "1L as parts",
        )
    )
    return transitions.union(
        nodes.selectExpr("id", "0L", "id", "0d", "outgoing = 0", "parts")
    )


def _run_pagerank_iteration(
    scores: DataFrame, transitions: DataFrame, damping: float, teleport: float
) -> DataFrame:
    salted_scores = scores.selectExpr(
        "id as from_id", "explode(sequence(0L, parts - 1)) as part", "score"
    )
    return (
        transitions.join(salted_scores.hint("merge"), ["from_id", "part"])
        .groupBy(F.col("to_id").alias("id"))
        .agg(
            (teleport + damping * F.sum(F.col("score") * F.col("share"))).alias(
                "score"
            ),
            F.expr("max(if(from_id = to_id, score, null))").alias("previous"),
            F.max("dead_end").alias("dead_end"),
            F.max("parts").alias("parts"),
        )
    )
