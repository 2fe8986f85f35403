from __future__ import annotations

from collections import defaultdict
from itertools import pairwise
from random import Random
from unittest.mock import Mock

import numpy as np
import pytest

from pantrylens.operators import graphs
from pantrylens.plans.activity.popularity import recipe_pagerank
from tests.support import create_df, collect_rows, run_sql

VIEW_PAIRS_SQL = """
    SELECT lag(recipe_id) OVER (PARTITION BY session_id ORDER BY event_no), recipe_id, 1
    FROM ordered_events WHERE is_view AND recipe_id IS NOT NULL
"""


def solve_pagerank(edges: list[tuple]) -> dict[str, float]:
    """Compute exact PageRank scores by solving the linear system for the stationary distribution."""
    nodes = {
        node: index for index, node in enumerate({target for _, target, _ in edges})
    }
    weights = np.zeros((len(nodes), len(nodes)))
    for source, target, weight in edges:
        if source not in (None, target):
            weights[nodes[target], nodes[source]] += weight
    scores = np.linalg.solve(
        np.eye(len(nodes)) - 0.85 * weights / weights.sum(axis=0).clip(1),
        np.ones(len(nodes)),
    )
    return dict(zip(nodes, scores / scores.sum()))


def test_connected_components_of_long_chain_star_and_small_clusters(spark):
    chain = list(range(3000))
    star = list(range(-500, -1))
    clusters = [[10_000 + 3 * i + offset for offset in range(3)] for i in range(100)]
    edges = [*pairwise(chain), *((star[7], leaf) for leaf in star), (50_000, 50_000)]
    edges += [
        edge
        for cluster in clusters
        for edge in [*pairwise(cluster), (cluster[1], cluster[0])]
    ]
    Random(1).shuffle(edges)
    members = defaultdict(list)
    for node, component in graphs.connected_components(
        create_df(spark, "a bigint, b bigint", edges)
    ).collect():
        members[component].append(node)
    assert sorted(map(sorted, members.values())) == [star, chain, *clusters]
    assert all(component in nodes for component, nodes in members.items())


def test_hub_merges_with_all_neighbours_in_one_iteration(spark, monkeypatch):
    merge_spy = Mock(wraps=graphs._merge_into_neighbours)
    monkeypatch.setattr(graphs, "_merge_into_neighbours", merge_spy)
    components_df = graphs.connected_components(
        spark.range(30_000).selectExpr("id as a", "id % 3 as b")
    )
    assert [
        size for _, size in components_df.groupBy("component").count().collect()
    ] == [10_000] * 3
    assert merge_spy.call_count == 1


@pytest.mark.parametrize("source", ["awkward", "sample"])
def test_recipe_pagerank_matches_exact_solution_within_tolerance(
    spark, request, source
):
    folder = request.getfixturevalue(source)
    scores = dict(collect_rows(recipe_pagerank(spark, folder)))
    assert scores == pytest.approx(
        solve_pagerank(run_sql(folder, VIEW_PAIRS_SQL, "ordered_events")), rel=1e-3
    )
    assert sum(scores.values()) == pytest.approx(1)


def test_pagerank_converges_with_rank_sink_dangling_and_isolated_nodes(spark):
    edges = [
        ("a", "b", 1),
        ("b", "a", 1),
        ("c", "a", 5),
        ("c", "end", 1),
        (None, "c", 1),
        (None, "lone", 9),
    ]
    scores_df = graphs.pagerank(
        create_df(spark, "source string, target string, weight bigint", edges)
    )
    assert dict(collect_rows(scores_df)) == pytest.approx(
        solve_pagerank(edges), rel=1e-3
    )


def test_pagerank_splits_hub_edges_into_chunks(spark, monkeypatch):
    monkeypatch.setattr(graphs, "_LINKS_PER_PART", 4)
    edges = [(None, "hub", 1), *(("hub", f"leaf {i}", i) for i in range(1, 30))]
    scores_df = graphs.pagerank(
        create_df(spark, "source string, target string, weight bigint", edges)
    )
    assert dict(collect_rows(scores_df)) == pytest.approx(
        solve_pagerank(edges), rel=1e-3
    )
