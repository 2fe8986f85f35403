"""Check grid-based spatial joins against brute-force pairwise distances."""

from __future__ import annotations

from collections import defaultdict
from itertools import product
from random import Random

import pytest

from pantrylens.operators.spatial import (
    find_nearest_candidates,
    join_within_distance,
    compute_max_spread,
)
from tests.support import assert_same_rows, create_df, reference_distance_miles

POINTS_SCHEMA = "point int, lon double, lat double"
SITES_SCHEMA = "site int, lon double, lat double"


def generate_points(count: int, seed: int) -> list[tuple[float, float]]:
    """Generate points worldwide, with clusters at a pole, at the antimeridian and in a street-sized area."""
    rng = Random(seed)
    samplers = [
        lambda: (rng.uniform(-180, 180), rng.uniform(-90, 90)),
        lambda: (rng.uniform(-180, 180), rng.uniform(89.5, 90)),
        lambda: (rng.choice([-1, 1]) * rng.uniform(179.5, 180), rng.uniform(-0.5, 0.5)),
        lambda: (rng.uniform(0, 0.001), rng.uniform(0, 0.001)),
        lambda: (float(rng.randrange(3)), 0.0),
    ]
    return [rng.choice(samplers)() for _ in range(count)]


@pytest.mark.parametrize("radius", [0, 25, 69.09, 20_000])
def test_join_within_distance_returns_each_matching_pair_once(spark, radius):
    points, sites = (
        [(i, *point) for i, point in enumerate(generate_points(120, seed))]
        for seed in (1, 2)
    )
    all_pairs = (
        (point[0], site[0], reference_distance_miles(point[1:], site[1:]))
        for point, site in product(points, sites)
    )
    joined_df = join_within_distance(
        create_df(spark, POINTS_SCHEMA, points),
        create_df(spark, SITES_SCHEMA, sites),
        radius,
    )
    assert_same_rows(
        joined_df.select("point", "site", "distance_miles"),
        (pair for pair in all_pairs if float(pair[2]) <= radius),
    )


@pytest.mark.parametrize(
    ("site_count", "k"), [(90, 1), (90, 3), (90, 20), (1, 1), (3, 3)]
)
def test_nearest_candidates_include_k_nearest_sites_and_ties(spark, site_count, k):
    points = [(i, *point) for i, point in enumerate(generate_points(150, 3))]
    sites = [(i // 2, *site) for i, site in enumerate(generate_points(site_count, 4))]
    candidates_df = find_nearest_candidates(
        create_df(spark, POINTS_SCHEMA, points),
        create_df(spark, SITES_SCHEMA, sites),
        k,
        "site",
    )
    actual = {
        (row.point, row.site, row.distance_miles) for row in candidates_df.collect()
    }
    for point_id, *point_coords in points:
        distances_by_site = defaultdict(list)
        for site_id, *site_coords in sites:
            distances_by_site[site_id].append(
                reference_distance_miles(point_coords, site_coords)
            )
        kth_distance = sorted(map(min, distances_by_site.values()))[:k][-1]
        assert {
            (point_id, site_id, min(distances))
            for site_id, distances in distances_by_site.items()
            if min(distances) <= kth_distance
        } <= actual


def test_nearest_candidate_count_is_bounded(spark):
    rng = Random(5)
    points_df, sites_df = (
        create_df(
            spark,
            schema,
            [(i, rng.uniform(-120, -70), rng.uniform(25, 50)) for i in range(2000)],
        )
        for schema in (POINTS_SCHEMA, SITES_SCHEMA)
    )
    assert find_nearest_candidates(points_df, sites_df).count() < 3 * 2000


def test_max_spread_is_largest_pairwise_distance_per_group(spark):
    groups = {
        size: sorted(set(generate_points(size, size))) for size in (1, 2, 3, 5, 8, 150)
    }
    points_df = create_df(
        spark,
        POINTS_SCHEMA,
        [(key, *point) for key, members in groups.items() for point in members],
    )
    expected = [
        (key, max(reference_distance_miles(a, b) for a, b in product(members, members)))
        for key, members in groups.items()
    ]
    assert_same_rows(compute_max_spread(points_df, ["point"]), expected)
