"""Capacitated vehicle routing from depots to their customers: route first, split second (Beasley, 1983).

Customers at the same point are interchangeable, so a task receives only a depot's distinct points and their counts,
bounded by the size of the place lookup. It orders the points by a preorder traversal of their minimum spanning tree,
improves that tour with 2-opt, and splits it into vehicle loads optimally for that order. This is no worse than an even
split, whose total distance is at most 2 D / capacity + 2 T, where D is the sum of depot-to-customer distances and T is
the tree's length (Haimovich and Rinnooy Kan, 1985). Spark then assigns each point's customers, in id order, to the
capacity slots reserved for that point.
"""

from __future__ import annotations

import sys

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pantrylens.functions.geo import MILES_PER_METRE, metres_between, to_unit_vector
from pantrylens.operators.places import POINT
from pantrylens.operators.ranking import with_row_number
from pantrylens.sources.scratch import materialize, release

# Pickle this module by value so the library does not need to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

DEPOT_POINT_COLUMNS = ("depot_lon", "depot_lat")
DEPOT_KEYS = ["supplier_id", *DEPOT_POINT_COLUMNS]

# In radians (a few millimetres). Smaller gains may be rounding error and would stop 2-opt from terminating.
_MIN_IMPROVEMENT = 1e-9


def plan_tours(customers: DataFrame, capacity: int) -> DataFrame:
    """Add ``tour_no``, ``stop_no`` and ``leg_miles`` to rows with ``customer_id``, ``POINT`` and ``DEPOT_KEYS``."""
    if capacity < 1:
        raise ValueError("capacity must be positive")
    materialized = materialize(customers)
    numbered = with_row_number(
        materialized, [*DEPOT_KEYS, *POINT, "customer_id"], "number"
    )
    release(materialized)
    points = numbered.groupBy(*DEPOT_KEYS, *POINT).agg(
        F.min("number").alias("first"), F.count("*").alias("customers")
    )

    def plan_depot_route(group: pa.Table) -> pa.Table:
        group = group.sort_by("first")
        vectors = np.array([group["origin"][0].as_py(), *group["place"].to_pylist()])
        order = plan_round_trip(vectors)
        stops = group.take(order[1:] - 1)
        offsets = compute_load_offsets(
            vectors[order], stops["customers"].to_numpy(), capacity
        )
        previous = {
            f"previous_{name}": np.roll(stops[name].to_numpy(), 1) for name in POINT
        }
        return pa.table(
            {name: stops[name] for name in [*DEPOT_KEYS, *POINT, "first"]}
            | {"first_seat": offsets}
            | previous
        )

    keys_ddl = points.drop("customers").schema.toNullable().toDDL()
    routes = materialize(
        points.withColumns(
            {
                "origin": F.array(*to_unit_vector(DEPOT_POINT_COLUMNS)),
                "place": F.array(*to_unit_vector(POINT)),
            }
        )
        .groupBy(*DEPOT_KEYS)
        .applyInArrow(
            plan_depot_route,
            f"{keys_ddl}, first_seat bigint, previous_lon double, previous_lat double",
        )
    )
    leg_metres = (
        F.when(
            F.col("seat") % capacity == 0, metres_between(DEPOT_POINT_COLUMNS, POINT)
        )
        .when(
            F.col("number") == F.col("first"),
            metres_between(("previous_lon", "previous_lat"), POINT),
        )
        .otherwise(0.0)
    )
    assigned = numbered.join(routes, [*DEPOT_KEYS, *POINT]).withColumn(
        "seat", F.expr("first_seat + number - first")
    )
    return assigned.select(
        *customers.columns,
        F.expr(f"seat div {capacity} + 1 as tour_no"),
        F.expr(f"int(seat % {capacity} + 1) as stop_no"),
        (MILES_PER_METRE * leg_metres).alias("leg_miles"),
    )


def plan_round_trip(points: np.ndarray) -> np.ndarray:
    """Return the visit order of a 2-opt tour over the unit vectors ``points``, starting at the first."""
    order = _traverse_spanning_tree(points)
    improved = True
    tour = points[np.append(order, 0)]
    legs = _arc_distances(tour[:-1], tour[1:])
    while improved:
        improved = False
        for start in range(1, len(order) - 1):
            # Reversing the segment from ``start`` to a later point changes only the legs at its two ends.
            new_legs = _arc_distances(tour[start - 1], tour[start:-1]) + _arc_distances(
                tour[start], tour[start + 1 :]
            )
            gains = legs[start - 1] + legs[start:] - new_legs
            if gains.max() > _MIN_IMPROVEMENT:
                segment = slice(start, start + gains.argmax() + 1)
                improved = True
                order[segment], tour[segment] = (
                    order[segment][::-1],
                    tour[segment][::-1],
                )
                legs = _arc_distances(tour[:-1], tour[1:])
    return order


def compute_load_offsets(
    tour: np.ndarray, demands: np.ndarray, capacity: int
) -> np.ndarray:
    """Return the first customer's slot for each stop after the depot, numbering slots from 0 across all vehicles.

    Each stop either continues the current vehicle's load or starts a new vehicle. Dynamic programming tracks the
    minimum distance for every possible load along the tour, then backtracks to recover the splits.
    """
    to_depot = _arc_distances(tour[0], tour)
    legs = _arc_distances(tour[:-1], tour[1:])
    costs = np.append(0.0, np.full(capacity - 1, np.inf))
    best_loads = []
    for stop, demand in enumerate(demands):
        best_loads.append(costs.argmin())
        arrival_costs = np.append(
            costs.min() + to_depot[stop] + to_depot[stop + 1], costs[1:] + legs[stop]
        )
        refills = (np.arange(capacity) + demand - 1) // capacity
        costs = np.roll(arrival_costs + 2 * to_depot[stop + 1] * refills, demand)

    load = costs.argmin()
    unused_slots = np.zeros(len(demands), np.int64)
    for stop in reversed(range(len(demands))):
        if not (load := (load - demands[stop]) % capacity):
            load = best_loads[stop]
            unused_slots[stop] = -load % capacity
    return np.cumsum(unused_slots + demands) - demands


def _arc_distances(starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    return 2 * np.arcsin(np.minimum(np.linalg.norm(starts - ends, axis=-1) / 2, 1))


def _traverse_spanning_tree(points: np.ndarray) -> np.ndarray:
    """Build the minimum spanning tree with Prim's algorithm and return the point indices in preorder."""
    min_distances = _arc_distances(points[0], points)
    parents = np.zeros(len(points), int)
    unvisited = np.arange(len(points)) > 0
    children = [[] for _ in points]
    while unvisited.any():
        nearest = int(np.where(unvisited, min_distances, np.inf).argmin())
        unvisited[nearest] = False
        children[parents[nearest]].append(nearest)
        distances = _arc_distances(points[nearest], points)
        parents[distances < min_distances] = nearest
        min_distances = np.minimum(min_distances, distances)
    order, stack = [], [0]
    while stack:
        order.append(stack.pop())
        stack += reversed(children[order[-1]])
    return np.array(order)
