"""Test depot placement, site selection and capacity-constrained assignment against pure Python references."""

from __future__ import annotations

import math
from collections import Counter, defaultdict
from itertools import product
from unittest.mock import patch

import numpy as np
import pytest

from pantrylens.operators import assignment
from pantrylens.operators.places import get_customer_places, get_place_points
from pantrylens.operators.suppliers import get_supplier_points
from pantrylens.plans.delivery.nearest import capacity_assignment
from pantrylens.plans.delivery.siting import depot_centres, new_supplier_sites
from pantrylens.sources import Tables
from tests.support import (
    assert_same_rows,
    reference_distance_miles,
    run_sql,
    unit_vector,
    write_source_tables,
)


def read_points_by_key(
    source_dir: str, key: str, table: str
) -> dict[int, set[tuple[float, float]]]:
    sql = f"SELECT {key}, lon, lat FROM {table} JOIN lookup_points USING (city, state) WHERE {key} IS NOT NULL"
    points = defaultdict(set)
    for key_value, lon, lat in run_sql(source_dir, sql, table, "lookup_points"):
        points[key_value].add((lon, lat))
    return points


def min_distance_miles(points_a, points_b):
    return min(reference_distance_miles(a, b) for a, b in product(points_a, points_b))


def assign_closest_pairs_first(source_dir: str, headroom: float) -> list[tuple]:
    """Assign pairs greedily by distance, which gives a stable matching because both sides prefer shorter distances."""
    customers = read_points_by_key(source_dir, "customer_id", "cleaned_addresses")
    suppliers = read_points_by_key(source_dir, "supplier_id", "cleaned_suppliers")
    remaining_capacity = dict.fromkeys(
        suppliers, math.ceil(headroom * len(customers) / len(suppliers))
    )
    assignments = {}
    pairs = sorted(
        (min_distance_miles(customers[c], suppliers[s]), c, s)
        for c, s in product(customers, suppliers)
    )
    for distance, customer, supplier in pairs:
        if customer not in assignments and remaining_capacity[supplier]:
            remaining_capacity[supplier] -= 1
            assignments[customer] = (customer, supplier, distance)
    return list(assignments.values())


def test_capacity_assignment_is_stable_matching(spark, sample):
    assert_same_rows(
        capacity_assignment(spark, sample), assign_closest_pairs_first(sample, 2)
    )


@pytest.mark.parametrize(
    ("headroom", "shortlist", "crowd_size"), [(2, 16, 8), (1, 1, 8), (1, 2, 0)]
)
def test_assignment_with_ties_is_independent_of_tuning_parameters(
    spark, awkward, headroom, shortlist, crowd_size
):
    tables = Tables(spark, awkward)
    customers_df = get_customer_places(tables["customer_address"])
    cities_df = tables["us_cities"]
    suppliers_df = get_supplier_points(tables["supplier_info"], cities_df)
    assignments_df = assignment.compute_stable_assignment(
        customers_df,
        get_place_points(cities_df),
        suppliers_df,
        headroom,
        shortlist,
        crowd_size,
    )
    assert_same_rows(assignments_df, assign_closest_pairs_first(awkward, headroom))


def test_assignment_converges_quickly_when_one_town_saturates_thirty_suppliers(
    spark, tmp_path
):
    customer_towns = [(customer, 0) for customer in range(0, 600, 2)] + [
        (customer, customer % 80) for customer in range(150)
    ]
    source = write_source_tables(
        tmp_path,
        us_cities=[(f"Town {town}", "AA", f"POINT({town} 0)") for town in range(80)],
        supplier_info=[(town, None, f"Town {town}", "AA") for town in range(1, 80)],
        customer_address=[
            (i, customer, f"Town {town}", "AA")
            for i, (customer, town) in enumerate(customer_towns)
        ],
    )
    with patch.object(
        assignment, "_queue_up", wraps=assignment._queue_up
    ) as iteration_spy:
        assert_same_rows(
            capacity_assignment(spark, source), assign_closest_pairs_first(source, 2)
        )
    assert iteration_spy.call_count <= 10


@pytest.mark.parametrize(
    ("source", "radius", "sites", "picks"),
    [("sample", 50, 10, 10), ("awkward", 6, 4, 4), ("awkward", 50, 10, 1)],
    ids=["realistic", "ties and several addresses", "nobody left after the first"],
)
def test_new_supplier_sites_match_greedy_max_coverage(
    spark, request, source, radius, sites, picks
):
    source_dir = request.getfixturevalue(source)
    supplier_points = set().union(
        *read_points_by_key(source_dir, "supplier_id", "cleaned_suppliers").values()
    )
    customer_points = read_points_by_key(source_dir, "customer_id", "cleaned_addresses")
    uncovered = {
        customer
        for customer, points in customer_points.items()
        if min_distance_miles(points, supplier_points) > radius
    }
    # The latitude prefilter is safe because one degree exceeds every radius tested.
    coverage = {
        site: {
            c
            for c in uncovered
            for point in customer_points[c]
            if abs(point[1] - site[1]) < 1
            and reference_distance_miles(point, site) <= radius
        }
        for site in sorted(
            run_sql(
                source_dir,
                "SELECT DISTINCT lon, lat FROM lookup_points",
                "lookup_points",
            )
        )
    }
    expected = []
    while uncovered and len(expected) < sites:
        best_site = max(coverage, key=lambda site: len(coverage[site] & uncovered))
        expected.append(
            (len(expected) + 1, *best_site, len(coverage[best_site] & uncovered))
        )
        uncovered -= coverage[best_site]
    assert len(expected) == picks
    assert_same_rows(
        new_supplier_sites(spark, source_dir, sites=sites, miles=radius), expected
    )


def test_depot_centres_match_twenty_iterations_of_spherical_k_means(spark, sample):
    address_points = read_points_by_key(
        sample, "address_id", "cleaned_addresses"
    ).values()
    counts = Counter(point for points in address_points for point in points)
    sorted_points = sorted(counts, key=lambda point: (-counts[point], point))
    vectors = np.array([unit_vector(point) for point in sorted_points])
    weights = np.array([counts[point] for point in sorted_points])
    centroids = vectors[:12].copy()
    for _ in range(20):
        cluster_weights = (
            np.arange(12)[:, None] == (vectors @ centroids.T).argmax(axis=1)
        ) * weights
        weighted_sums = cluster_weights @ vectors
        centroids = weighted_sums / np.linalg.norm(weighted_sums, axis=1, keepdims=True)
    expected = [
        (
            i + 1,
            math.degrees(math.atan2(y, x)),
            math.degrees(math.asin(z)),
            cluster_weights[i].sum(),
        )
        for i, (x, y, z) in enumerate(centroids)
    ]
    assert_same_rows(depot_centres(spark, sample), expected)


@pytest.mark.parametrize(
    ("east", "west", "depots", "expected"),
    [
        (170, -160, 1, [(1, -175.0, 0.0, 2)]),
        (90, -90, 1, [(1, -90.0, 0.0, 2)]),
        (90, -90, 12, [(1, -90.0, 0.0, 1), (2, 90.0, 0.0, 1)]),
    ],
    ids=[
        "across the 180th meridian",
        "pulled equally both ways",
        "fewer points than depots",
    ],
)
def test_depot_centres_for_two_towns(spark, tmp_path, east, west, depots, expected):
    source = write_source_tables(
        tmp_path,
        us_cities=[
            (name, "AA", f"POINT({lon} 0)")
            for name, lon in [("East", east), ("West", west), ("Empty", 9)]
        ],
        customer_address=[
            (1, None, "east", "AA"),
            (2, 1, "West ", "AA"),
            (3, 1, None, "AA"),
        ],
    )
    assert_same_rows(depot_centres(spark, source, depots=depots), expected)
