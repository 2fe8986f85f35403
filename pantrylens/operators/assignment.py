"""Stable assignment of customers to capacity-constrained suppliers.

Implements deferred acceptance (Gale and Shapley, 1962), batching all proposals in each iteration. Each
supplier keeps its top-ranked applicants; rejected customers propose to the nearest supplier that would
still accept them. Both sides rank by distance and then by id, so the result is unique.
An iteration recomputes the queues only for suppliers that gain or lose an applicant.

A town that fills many suppliers would need one iteration per supplier. Customers who live only in that
town share the same supplier ranking, so they are instead allocated along it in bulk, in id order.
"""

from __future__ import annotations

import math
from functools import partial

from pyspark.ml.feature import QuantileDiscretizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pantrylens.operators.places import PLACE_KEYS
from pantrylens.operators.ranking import top_per_group
from pantrylens.operators.sliced import count_where, get_slice_count, sliced_window
from pantrylens.operators.suppliers import SUPPLIER_SORT_KEYS, find_nearest_sites
from pantrylens.session import run_concurrently
from pantrylens.sources.scratch import (
    materialize,
    materialize_with_count,
    materialize_with_metrics,
    release,
    union_materialized,
    create_small_table,
)

_RESULT_COLUMNS = ["customer_id", "supplier_id", "distance_miles"]
_RESULT_SCHEMA = "customer_id bigint, supplier_id bigint, distance_miles decimal(7,2)"

# More buckets would need a quantile summary too large to merge in one task.
_MAX_ID_BUCKETS = 1024


def compute_stable_assignment(
    homes: DataFrame,
    points: DataFrame,
    sites: DataFrame,
    headroom: float,
    shortlist: int = 16,
    crowd_size: float = 8,
) -> DataFrame:
    """Return the assigned ``supplier_id`` and its ``distance_miles`` for each ``customer_id`` in ``homes``.

    ``homes`` maps customers to places; ``points`` and ``sites`` hold place and supplier coordinates.
    Supplier capacity is ``headroom`` times the mean number of customers per supplier, rounded up.

    The last two parameters affect performance only. ``shortlist`` is the initial number of nearest
    suppliers per place, and grows for places where a customer exhausts the list. A town is allocated
    in bulk if its customers would fill more than ``crowd_size`` suppliers.
    """
    if headroom < 1:
        raise ValueError("headroom below 1 leaves some customers without a supplier")
    spark = homes.sparkSession
    homes = (
        homes.join(points, PLACE_KEYS, "left_semi")
        .select("customer_id", *PLACE_KEYS)
        .distinct()
    )
    homes, (sites, supplier_count) = run_concurrently(
        spark, [partial(materialize, homes), partial(_materialize_sites, sites)]
    )
    if not supplier_count or homes.isEmpty():
        return create_small_table(spark, [], _RESULT_SCHEMA)
    candidates, (homes, capacity, bulk_customers) = run_concurrently(
        spark,
        [
            partial(
                _build_supplier_shortlists,
                points,
                homes,
                sites,
                shortlist,
                supplier_count,
            ),
            partial(_prepare_demand, homes, headroom, supplier_count, crowd_size),
        ],
    )

    is_exhausted = F.col("supplier_id").isNull()
    applications = new_proposals = _propose_to_suppliers(homes, candidates)
    assignments = _AssignmentStore()
    vacated_suppliers = None
    while True:
        queues, metrics = materialize_with_metrics(
            assignments.stamped(_queue_up(applications, capacity)),
            rejected=F.count_if("rejected"),
            stuck=F.count_if(is_exhausted),
        )
        assignments.replace(queues, vacated_suppliers)
        release(new_proposals)
        if not metrics["rejected"]:
            return assignments.taken().select(*_RESULT_COLUMNS)
        if metrics["stuck"]:
            shortlist *= 4
            exhausted_homes = homes.join(
                queues.filter(is_exhausted), "customer_id", "left_semi"
            )
            places = materialize(exhausted_homes.select(*PLACE_KEYS).distinct())
            extended = _build_supplier_shortlists(
                points, places, sites, shortlist, supplier_count
            )
            candidates = materialize(
                candidates.join(places, PLACE_KEYS, "left_anti").unionByName(extended)
            )

        rejected = queues.filter("rejected")
        individuals = (
            rejected
            if bulk_customers is None
            else rejected.join(bulk_customers, "customer_id", "left_anti")
        )
        individual_proposals = _propose_to_suppliers(
            homes.join(individuals, "customer_id", "left_semi"),
            candidates,
            assignments.last_claims(),
        )
        proposals = individual_proposals.withColumn(
            "leaves", F.lit(None).cast("bigint")
        )
        if bulk_customers is not None:
            bulk_proposals = _propose_in_bulk(
                bulk_customers,
                candidates,
                assignments.taken().union(rejected),
                capacity,
            )
            previous = assignments.taken().selectExpr(
                "customer_id", "supplier_id as leaves"
            )
            proposals = proposals.union(
                bulk_proposals.join(previous, "customer_id", "left").filter(
                    "(supplier_id = leaves) is not true"
                )
            )
        new_proposals = materialize(proposals)
        retained = assignments.taken(
            new_proposals.selectExpr(
                "explode(array(supplier_id, leaves)) as supplier_id"
            )
        )
        if bulk_customers is not None:
            retained = retained.join(new_proposals, "customer_id", "left_anti")
            vacated_suppliers = new_proposals.selectExpr("leaves as supplier_id")
        applications = new_proposals.drop("leaves").union(
            retained.select(*individual_proposals.columns)
        )


class _AssignmentStore:
    """Accepted applicants, stored in the table of the latest iteration that updated their supplier.

    A supplier state table records that iteration (``pass``) and the cutoff (``last``): the priority key in the final slot.
    """

    def __init__(self) -> None:
        self._passes = 0
        self._queues: dict[str, DataFrame] = {}
        self._suppliers: DataFrame | None = None

    def stamped(self, df: DataFrame) -> DataFrame:
        """Add the current iteration as ``pass``. A string literal lets Spark reuse its generated code."""
        return df.withColumn("pass", F.lit(f"{self._passes:09d}"))

    def replace(self, queues: DataFrame, vacated_suppliers: DataFrame | None) -> None:
        """End an iteration: upsert ``queues`` by supplier, and clear any ``vacated_suppliers`` absent from it."""
        states = queues.select(
            "supplier_id",
            "pass",
            F.when(F.col("has_last_seat"), _priority_key()).alias("last"),
        )
        for df in (
            vacated_suppliers and self.stamped(vacated_suppliers),
            self._suppliers,
        ):
            states = (
                states
                if df is None
                else states.unionByName(df, allowMissingColumns=True)
            )
        latest = (
            states.groupBy("supplier_id")
            .agg(F.max(F.struct("pass", "last")).alias("state"))
            .dropna()
        )
        suppliers, metrics = materialize_with_metrics(
            latest.select("supplier_id", "state.*"), passes=F.collect_set("pass")
        )
        release(
            *filter(None, [self._suppliers]),
            *map(self._queues.pop, self._queues.keys() - metrics["passes"]),
        )
        self._queues[f"{self._passes:09d}"], self._suppliers = queues, suppliers
        self._passes += 1

    def last_claims(self) -> DataFrame:
        """Return each ``supplier_id`` with its cutoff priority key, ``last``, which is null while below capacity."""
        return self._suppliers.select("supplier_id", "last")

    def taken(self, supplier_ids: DataFrame | None = None) -> DataFrame:
        """Return the current assignments, optionally filtered to ``supplier_ids``."""
        suppliers = (
            self._suppliers
            if supplier_ids is None
            else self._suppliers.join(supplier_ids, "supplier_id", "left_semi")
        )
        queued = union_materialized(*self._queues.values())
        return (
            queued.filter("not rejected")
            .join(suppliers, ["supplier_id", "pass"], "left_semi")
            .select(queued.columns)
        )


def _priority_key() -> Column:
    return F.struct("distance_miles", "customer_id")


def _materialize_sites(sites: DataFrame) -> tuple[DataFrame, int]:
    """Return the materialized sites and the number of distinct suppliers."""
    sites = materialize(sites)
    return sites, sites.select("supplier_id").distinct().count()


def _prepare_demand(
    homes: DataFrame, headroom: float, supplier_count: int, crowd_size: float
) -> tuple[DataFrame, int, DataFrame | None]:
    """Return ``homes`` with ``id_band`` added, the per-supplier capacity, and the customers to allocate in bulk."""
    capacity = math.ceil(
        headroom * homes.select("customer_id").distinct().count() / supplier_count
    )
    large_towns = (
        homes.groupBy(*PLACE_KEYS)
        .count()
        .filter(F.col("count") > crowd_size * capacity)
    )
    homes = _with_id_buckets(homes)
    return homes, capacity, _get_large_town_customers(homes, large_towns)


def _build_supplier_shortlists(
    points: DataFrame,
    places: DataFrame,
    sites: DataFrame,
    shortlist: int,
    supplier_count: int,
) -> DataFrame:
    """Rank each place's nearest suppliers as ``turn``. A truncated list repeats its last row as a ``list_end`` sentinel."""
    points = materialize(points.join(places.select(*PLACE_KEYS).distinct(), PLACE_KEYS))
    nearest = find_nearest_sites(points, sites, min(shortlist, max(supplier_count, 1)))
    is_truncated = (F.col("supplier_rank") == shortlist) & F.lit(
        shortlist < supplier_count
    )
    list_end = F.explode(
        F.when(is_truncated, F.lit([False, True])).otherwise(F.lit([False]))
    )
    flagged = nearest.withColumn("list_end", list_end)
    return flagged.selectExpr(
        *PLACE_KEYS,
        *SUPPLIER_SORT_KEYS,
        "list_end",
        "supplier_rank + int(list_end) as turn",
    )


def _with_id_buckets(homes: DataFrame) -> DataFrame:
    """Bucket customer ids by quantile, so that a queue holding an entire town can be split into slices."""
    num_buckets = min(get_slice_count(homes), _MAX_ID_BUCKETS)
    discretizer = QuantileDiscretizer(
        inputCol="customer_id",
        outputCol="id_band",
        numBuckets=num_buckets,
        relativeError=0.5 / num_buckets,
    )
    return discretizer.fit(homes).transform(homes)


def _propose_to_suppliers(
    homes: DataFrame, candidates: DataFrame, cutoffs: DataFrame | None = None
) -> DataFrame:
    """Propose each customer to the nearest supplier that has spare capacity or ranks them above its cutoff."""
    choices = homes.join(candidates, PLACE_KEYS)
    if cutoffs is not None:
        choices = choices.join(cutoffs, "supplier_id", "left")
        choices = choices.filter(
            F.col("list_end")
            | F.col("last").isNull()
            | (_priority_key() < F.col("last"))
        )
    return _to_proposals(
        top_per_group(choices, ["customer_id"], [*SUPPLIER_SORT_KEYS, "list_end"])
    )


def _to_proposals(choices: DataFrame) -> DataFrame:
    """Select the proposal columns. An exhausted shortlist gives a null supplier, as an unlisted one may be closer."""
    supplier_expr = "if(list_end, null, supplier_id) as supplier_id"
    return choices.selectExpr(
        "customer_id", "id_band", supplier_expr, "distance_miles", "turn"
    )


def _queue_up(applications: DataFrame, capacity: int) -> DataFrame:
    """Rank applicants per supplier, flagging those ``rejected`` and the one that fills the final slot."""
    slice_key = F.struct("distance_miles", "id_band")
    ranked = sliced_window(
        applications,
        ["supplier_id"],
        slice_key,
        ["customer_id"],
        before={"ahead": count_where()},
    )
    rank = F.coalesce("ahead", F.lit(0)) + 1
    flags = {
        "rejected": F.col("supplier_id").isNull() | (rank > capacity),
        "has_last_seat": rank == capacity,
    }
    return ranked.withColumns(flags).drop("ahead")


def _get_large_town_customers(
    homes: DataFrame, large_towns: DataFrame
) -> DataFrame | None:
    """Return customers whose only place is a large town; ``seniors`` counts those in that town with smaller ids."""
    large_towns, town_count = materialize_with_count(large_towns)
    if not town_count:
        return None
    multi_place_customers = homes.groupBy("customer_id").count().filter("count > 1")
    customers = homes.join(large_towns, PLACE_KEYS, "left_semi").join(
        multi_place_customers, "customer_id", "left_anti"
    )
    ranked = sliced_window(
        customers,
        PLACE_KEYS,
        F.col("id_band"),
        ["customer_id"],
        before={"seniors": count_where()},
    )
    return materialize(ranked.fillna(0, ["seniors"]))


def _propose_in_bulk(
    bulk_customers: DataFrame, candidates: DataFrame, queues: DataFrame, capacity: int
) -> DataFrame:
    """Propose each customer to the first supplier that may have capacity left after their town's smaller ids.

    A supplier's available capacity is at most its total minus the applicants who live closer. Once a customer
    has had to skip a supplier, all larger ids in that town must skip it too, regardless of apparent capacity.
    """
    applicant_counts = queues.groupBy(
        "supplier_id", F.col("distance_miles").alias("rival_miles")
    ).count()
    closer_count = F.expr("sum(if(rival_miles < distance_miles, count, 0))")
    skip_cutoffs = (
        bulk_customers.join(queues, "customer_id")
        .groupBy(
            *PLACE_KEYS,
            F.expr("if(rejected and supplier_id is not null, turn, turn - 1) as turn"),
        )
        .agg(F.min("seniors").alias("first_to_pass"))
    )
    rank_window = Window.partitionBy(*PLACE_KEYS).orderBy("turn")
    reverse_rank_window = Window.partitionBy(*PLACE_KEYS).orderBy(F.desc("turn"))
    unusable_capacity = F.greatest(
        F.max(F.col("seats") - F.col("first_to_pass")).over(rank_window), F.lit(0)
    )
    allocation_ranges = materialize(
        candidates.join(bulk_customers.select(*PLACE_KEYS).distinct(), PLACE_KEYS)
        .join(applicant_counts, "supplier_id", "left")
        .groupBy(*candidates.columns)
        .agg(F.greatest(capacity - closer_count, F.lit(0)).alias("room"))
        .join(skip_cutoffs, [*PLACE_KEYS, "turn"], "left")
        .withColumn("first_to_pass", F.min("first_to_pass").over(reverse_rank_window))
        .withColumn("seats", F.sum("room").over(rank_window))
        .withColumn("end", F.col("seats") - unusable_capacity)
        .withColumn("start", F.lag("end", default=0).over(rank_window))
    )
    return _to_proposals(
        bulk_customers.join(allocation_ranges, PLACE_KEYS).filter(
            "seniors >= start and (seniors < end or list_end)"
        )
    )
