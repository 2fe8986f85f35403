"""Check delivery tours against brute-force results and the upper bound on their total length."""

from __future__ import annotations

from collections import defaultdict
from itertools import combinations, pairwise

import numpy as np
import pytest

from pantrylens.operators import tours
from pantrylens.plans.delivery.nearest import plan_delivery_tours
from pantrylens.sources import Tables
from pantrylens.sources.tables import TABLE_COLUMNS
from tests.support import (
    assert_same_rows,
    reference_distance_miles,
    run_sql,
    unit_vector,
    write_source_tables,
)

MILES_PER_RADIAN = 6371008.8 * 0.000621371


def compute_distance_matrix(vectors) -> np.ndarray:
    vectors = np.array(vectors)
    return (
        2
        * MILES_PER_RADIAN
        * np.arcsin(
            np.minimum(np.linalg.norm(vectors[:, None] - vectors, axis=2) / 2, 1)
        )
    )


def compute_mst_length(distances: np.ndarray) -> float:
    """Return the length of a minimum spanning tree, using Kruskal's algorithm."""
    component, total = np.arange(len(distances)), 0.0
    for u, v in sorted(
        combinations(range(len(distances)), 2), key=lambda edge: distances[edge]
    ):
        if component[u] != component[v]:
            component[component == component[u]] = component[v]
            total += distances[u, v]
    return total


def assert_valid_tours(rows: list, capacity: int) -> None:
    tours_by_depot = defaultdict(lambda: defaultdict(list))
    for row in sorted(rows, key=lambda row: (row.tour_no, row.stop_no)):
        tours_by_depot[row.supplier_id, row.depot_lon, row.depot_lat][
            row.tour_no
        ].append(row)
    for (_, *depot), depot_tours in tours_by_depot.items():
        points = [
            tuple(depot),
            *{(row.lon, row.lat) for stops in depot_tours.values() for row in stops},
        ]
        distances, total_miles, radial_miles = (
            compute_distance_matrix(list(map(unit_vector, points))),
            0.0,
            0.0,
        )
        assert list(depot_tours) == list(range(1, len(depot_tours) + 1))
        for stops in depot_tours.values():
            assert [row.stop_no for row in stops] == list(
                range(1, len(stops) + 1)
            ) and len(stops) <= capacity
            route = [0, *(points.index((row.lon, row.lat)) for row in stops), 0]
            legs = [distances[pair] for pair in pairwise(route)]
            assert [row.leg_miles for row in stops] == pytest.approx(
                legs[:-1], abs=1e-4
            )
            total_miles = total_miles + sum(legs)
            radial_miles = radial_miles + distances[0, route].sum()
        assert (
            total_miles
            <= 2 * radial_miles / capacity + 2 * compute_mst_length(distances) + 0.01
        )


@pytest.mark.parametrize("seed", range(25))
def test_tour_split_is_optimal_for_given_stop_order(seed):
    rng = np.random.default_rng(seed)
    route_vectors = np.array(
        [unit_vector(point) for point in rng.uniform(-5, 5, (7, 2))]
    )
    customer_counts = rng.integers(1, 9, 6)
    capacity = int(rng.integers(1, 7))
    distances = compute_distance_matrix(route_vectors)
    stops = np.repeat(np.arange(1, 7), customer_counts)

    def compute_tour_length(tour_stops) -> float:
        return sum(distances[pair] for pair in pairwise([0, *tour_stops, 0]))

    min_lengths = [0.0]
    for end in range(1, len(stops) + 1):
        min_lengths.append(
            min(
                min_lengths[start] + compute_tour_length(stops[start:end])
                for start in range(max(0, end - capacity), end)
            )
        )
    offsets = tours.compute_load_offsets(route_vectors, customer_counts, capacity)
    van_ids = (
        np.concatenate(
            [
                offset + np.arange(count)
                for offset, count in zip(offsets, customer_counts)
            ]
        )
        // capacity
    )
    assert sum(
        compute_tour_length(stops[van_ids == van_id]) for van_id in set(van_ids)
    ) == pytest.approx(min_lengths[-1])


def test_points_on_circle_are_visited_in_angular_order():
    positions = np.random.default_rng(0).permutation(30)
    points = np.array(
        [
            unit_vector((np.cos(position * np.pi / 15), np.sin(position * np.pi / 15)))
            for position in positions
        ]
    )
    assert set(np.diff(positions[tours.plan_round_trip(points)]) % 30) in ({1}, {29})


@pytest.mark.parametrize(("source", "capacity"), [("awkward", 3), ("sample", 40)])
def test_tours_serve_each_customer_from_nearest_depot_within_length_bound(
    spark, request, source, capacity
):
    folder = request.getfixturevalue(source)
    rows = plan_delivery_tours(spark, folder, van_capacity=capacity).collect()
    assert_valid_tours(rows, capacity)

    points = defaultdict(list)
    for key, table in (
        ("customer_id", "cleaned_addresses"),
        ("supplier_id", "cleaned_suppliers"),
    ):
        geocode_sql = f"SELECT {key}, lon, lat FROM {table} JOIN lookup_points USING (city, state)"
        for entity_id, *point in run_sql(folder, geocode_sql, table, "lookup_points"):
            points[key, entity_id].append(point)
    nearest_supplier_sql = "SELECT customer_id, supplier_id FROM nearest_three_suppliers WHERE supplier_rank = 1"
    expected = []
    for customer, supplier in run_sql(
        folder, nearest_supplier_sql, "nearest_three_suppliers"
    ):
        addresses, depots = (
            points["customer_id", customer],
            points["supplier_id", supplier],
        )
        _, *closest_pair = min(
            (reference_distance_miles(address, depot), *address, *depot)
            for address in addresses
            for depot in depots
        )
        expected.append((customer, supplier, *closest_pair))
    assert_same_rows([row[:6] for row in rows], expected)


def test_tours_for_multi_van_city_are_independent_of_row_order(spark, tmp_path):
    folder = write_source_tables(
        tmp_path,
        us_cities=[
            (f"Town {town}", "AA", f"POINT({(355 + town) % 360 - 180} {town % 3})")
            for town in range(12)
        ],
        supplier_info=[(1, None, "Town 0", "AA")],
        customer_address=[
            (n, n, f"Town {7 if n % 3 == 0 else n % 12}", "AA") for n in range(3001)
        ],
    )
    rows = plan_delivery_tours(spark, folder).collect()
    assert len(rows) == 3001
    assert_valid_tours(rows, 40)
    repartitioned_tables = {
        name: Tables(spark, folder)[name].repartition(5) for name in TABLE_COLUMNS
    }
    assert_same_rows(plan_delivery_tours(spark, repartitioned_tables), rows)
