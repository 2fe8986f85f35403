"""Check job outputs against hand-computed results on a small synthetic dataset.

The cities lie on the equator, where a degree is 111,195.08 metres or 69.0934 miles.
"""

from __future__ import annotations

from decimal import Decimal

import pytest

from pantrylens.catalog import jobs
from tests.support import assert_same_rows, write_source_tables
from tests.test_worked_cases import SECONDS_PER_DAY, at, day, event

TABLES = {
    "us_cities": [
        *[
            ("Chicago", "IL", "POINT(0 0)"),
            ("Gary", "IN", "POINT(0.1 0)"),
            ("Half", "IL", "point (0.5 0)"),
        ],
        *[
            ("Twin", "IL", "POINT(0.2 0)"),
            (" twin", "IL", "POINT(1 0)"),
            ("Far", "IL", "POINT(2 0)"),
        ],
        *[("Arlington", "TX", "POINT(4 0)"), ("Lost", "IL", "POINT(0)")],
    ],
    "supplier_info": [
        (1, "A", "Chicago", "IL"),
        (2, "B", "chicago", "il"),
        (3, "C", "Far", "IL"),
        (4, None, "?", "IL"),
    ],
    "customer_data": [
        (1, " Ann", "Roe", " a@x"),
        (2, "ann", "ROE", None),
        (3, None, "Poe", "A@X"),
        (4, "B", "L", ""),
    ],
    "customer_address": [
        *[
            (10, 1, "Gary", "IN"),
            (11, 2, " gary", "in"),
            (12, 2, "Twin", "IL"),
            (13, 3, "Far", "IL"),
        ],
        *[
            (14, 3, "Fra", "IL"),
            (15, None, "Lost", "IL"),
            (16, None, "ARLINGTON", "tx"),
            (17, None, "Half", "IL"),
        ],
    ],
    "recipe_tags": [(1, "apple"), (2, " bean"), (3, "corn"), (4, "apple")],
    "customer_survey": [
        *[
            (1, 1, True),
            (1, 4, True),
            (1, 2, True),
            (2, 1, True),
            (2, 2, True),
            (2, 3, False),
        ],
        *[(3, 1, True), (3, 2, True), (3, 9, True), (4, 3, True)],
    ],
    "recipe": [
        ("r1", "Pie", ["bean", " z", "a", "b"]),
        ("r2", "Pie", ["a", "b", "bean", "z", "onion", None]),
        ("r3", "Cake", ["corn"]),
        ("r4", None, [None]),
    ],
    "website_activity": [
        event(1, "s", 0, "search", customer=1),
        *2 * [event(2, "s", 5, "view_recipe", customer=1, recipe_id="r1")],
        event(3, "s", 5, "view_recipe", customer=1, recipe_id="r3"),
        event(4, "t", SECONDS_PER_DAY, "view_recipe", customer=4, recipe_id="r3"),
        event(5, "t", None, "view_recipe", recipe_id="r1"),
        event(6, None, SECONDS_PER_DAY, "view_recipe", recipe_id="r1"),
    ],
    "customer": [(1, "auto")],
    "orders": [
        *[(1, 1, at(0), "1-urgent"), (2, 1, at(SECONDS_PER_DAY), "1-URGENT")],
        *[(3, 1, at(2 * SECONDS_PER_DAY), "5-LOW"), (4, None, None, "1-URGENT")],
    ],
    "lineitem": [
        *[(1, 7, 1.0, None), (1, 8, 2.5, 10.005), (2, 8, None, 10.01)],
        *[(2, 9, 2.0, 5.0), (3, 9, 2.0, 99.0), (4, 7, 0.0, 1.0)],
    ],
}

EXPECTED_DELIVERY = {
    "customer_eligibility": [
        (1, 1, 1, "eligible"),
        (2, 2, 2, "eligible"),
        (3, 2, 1, "eligible"),
        (4, 0, 0, "no_address"),
    ],
    "geocode_by_place": [
        *[
            (10, 1, "GARY", "IN", 0.1, 0),
            (11, 2, "GARY", "IN", 0.1, 0),
            (13, 3, "FAR", "IL", 2, 0),
        ],
        *[
            (12, 2, "TWIN", "IL", 0.2, 0),
            (12, 2, "TWIN", "IL", 1, 0),
            (15, None, "LOST", "IL", None, None),
        ],
        *[(16, None, "ARLINGTON", "TX", 4, 0), (17, None, "HALF", "IL", 0.5, 0)],
    ],
    "distance_to_anchors": [
        *[
            (10, 1, 7, 0),
            (11, 2, 7, 0),
            (12, 2, 14, 7),
            (12, 2, 69, 62),
            (13, 3, 138, 131),
        ],
        *[(15, None, None, None), (16, None, 276, 270), (17, None, 35, 28)],
    ],
    "ambiguous_places": [("TWIN", "IL", 2, 2, 55.27, 1)],
    "repair_unknown_places": [(14, "FRA", "IL", "FAR", 2)],
    "nearest_three_suppliers": [
        *[(1, 1, 1, 6.91), (1, 2, 2, 6.91), (1, 3, 3, 131.28)],
        *[(2, 1, 1, 6.91), (2, 2, 2, 6.91), (2, 3, 3, 69.09)],
        *[(3, 1, 3, 0), (3, 2, 1, 138.19), (3, 3, 2, 138.19)],
    ],
    "suppliers_within_radius": [
        (1, 1, 6.91),
        (1, 2, 6.91),
        (2, 1, 6.91),
        (2, 2, 6.91),
        (3, 3, 0),
    ],
    "supplier_catchment": [
        *[(1, "A", 2, 6.91, 6.91, 6.91), (2, "B", 0, None, None, None)],
        *[(3, "C", 1, 0, 0, 0), (4, None, 0, None, None, None)],
    ],
    "supplier_outage_impact": [(1, 2, 2, 0), (3, 1, 1, 138.19)],
    "coverage_by_state": [
        *[("city", "IN", "GARY", 2, 2, 2, 0), ("state", "IN", None, 2, 2, 2, 0)],
        *[("city", "TX", "ARLINGTON", 1, 0, 0, 1), ("state", "TX", None, 1, 0, 0, 1)],
        *[
            ("city", "IL", "TWIN", 1, 1, 1, 0),
            ("city", "IL", "FAR", 1, 1, 1, 0),
            ("city", "IL", "HALF", 1, 0, 1, 0),
        ],
        *[("state", "IL", None, 3, 2, 3, 0), ("all", None, None, 6, 4, 5, 1)],
    ],
    "customers_near_place": [
        (0, 0, 2),
        (0.1, 0, 2),
        (0.2, 0, 2),
        (0.5, 0, 1),
        (1, 0, 1),
        (2, 0, 1),
        (4, 0, 0),
    ],
    "delivery_zones": [
        (0.1, 0, 0.1, 0, 2, 3),
        (0.2, 0, 0.1, 0, 2, 3),
        *((x, 0, x, 0, 1, 1) for x in (0.5, 1, 2, 4)),
    ],
    "stream_nearest_supplier": [(1, 10, 1, 6.91), (2, 11, 1, 6.91), (3, 13, 3, 0)],
}

EXPECTED_PREFERENCES = {
    "ranked_preferences": [
        *[(1, "bean", "apple", None, 3), (2, "bean", "apple", "corn", 2)],
        *[(3, "bean", "apple", None, 3), (4, "corn", None, None, 1)],
    ],
    "stream_recipe_suggestion": [
        *[(1, "bean", "apple", None, "Pie"), (2, "bean", "apple", "corn", "Pie")],
        *[(3, "bean", "apple", None, "Pie"), (4, "corn", None, None, "Cake")],
    ],
    "active_preference_counts": [(1, 3), (2, 2), (3, 3), (4, 1)],
    "first_tag_match": [
        (1, "bean", "Pie"),
        (2, "bean", "Pie"),
        (3, "bean", "Pie"),
        (4, "corn", "Cake"),
    ],
    "normalize_tag_lists": [
        ("Pie", "z a a b b bean bean onion z".split()),
        ("Cake", ["corn"]),
        (None, []),
    ],
    "similar_recipes": [("r1", "r2", 4, 0.8)],
    "tag_affinity_pairs": [("apple", "bean", 3, 3, 3, 4 / 3)],
    "frequent_preference_sets": [
        (["apple"], 1, 3, 0.75),
        (["bean"], 1, 3, 0.75),
        (["apple", "bean"], 2, 3, 0.75),
    ],
    "unseen_recipe_suggestion": [
        (1, "r2", 0),
        (2, "r1", 3),
        (3, "r1", 3),
        (4, None, None),
    ],
    "supplier_recipe_demand": [(1, "Pie", 2, 13.82), (3, "Pie", 1, 0)],
    "duplicate_customer_groups": [(1, 1, 3), (2, 1, 3), (3, 1, 3), (4, 4, 1)],
    "customer_profile": [
        *[(1, 1, 6.91, 3, 1, 2, at(5)), (2, 1, 6.91, 2, 0, 0, None)],
        *[(3, 3, 0, 3, 0, 0, None), (4, None, None, 1, 1, 1, at(SECONDS_PER_DAY))],
    ],
    "answers_per_tag": [(1, 3), (2, 3), (3, 2), (4, 1), (9, 1)],
    "recipes_of_offered_tags": [(1, None), (2, "r1"), (2, "r2"), (3, "r3"), (4, None)],
    "recipes_flagged_by_tag": [
        ("r1", False),
        ("r2", True),
        ("r3", False),
        ("r4", False),
    ],
    "customer_names": [(1, " Ann Roe"), (2, "ann ROE"), (3, None), (4, "B L")],
}

EXPECTED_ACTIVITY = {
    "preference_view_match": [(day(0), 2, 1, 0.5), (day(1), 1, 1, 1)],
    "recipe_coviews": [("r1", 1, "r3", 2), ("r3", 1, "r1", 2)],
    "events_with_session_context": [
        *((number, "s", number, at(0), at(5), 1, 1) for number in (1, 2, 3)),
        (4, "t", 1, at(SECONDS_PER_DAY), at(SECONDS_PER_DAY), 0, 0),
    ],
    "stream_session_summary": [
        ("s", at(0), at(5), 5, 3, 1, 2),
        ("t", at(SECONDS_PER_DAY), at(SECONDS_PER_DAY), 0, 1, 0, 1),
    ],
    "stream_daily_activity": [(day(0), 1, "r1", 2), (day(1), 1, "r1", 1)],
    "daily_unique_sessions": [(day(0), 1), (day(1), 1), (None, 1)],
    "sessions_per_customer": [(1, 1), (4, 1), (None, 1)],
    "events_with_search_count": [
        (1, "s", 1),
        (2, "s", 1),
        (3, "s", 1),
        (4, "t", 0),
        (5, "t", 0),
        (6, None, 0),
    ],
    "events_weighted_by_views": [
        (1, "s", 3),
        (2, "s", 3),
        (2, "s", 3),
        (3, "s", 3),
        (4, "t", 2),
        (5, "t", 2),
    ],
    "events_with_session_span": [
        *(
            (event_id, "s", at(seconds), at(0), at(5))
            for event_id, seconds in [(1, 0), (2, 5), (2, 5), (3, 5)]
        ),
        *[
            (4, "t", *3 * [at(SECONDS_PER_DAY)]),
            (5, "t", None, at(SECONDS_PER_DAY), at(SECONDS_PER_DAY)),
            (6, None, *3 * [at(SECONDS_PER_DAY)]),
        ],
    ],
}

EXPECTED_ORDERS = {
    "top_line_items": [
        *[(1, 1, 1, day(0), 7, 1, None), (1, 2, 1, day(0), 8, 3, 10.01)],
        *[(1, 3, 2, day(1), 8, None, 10.01), (None, 1, 4, None, 7, 0, 1)],
    ],
    "top_parts_by_priority": [
        (
            1,
            "1-URGENT",
            day(1),
            "1, 1, 2",
            20.02,
            7,
            1,
            None,
            8,
            3,
            10.01,
            8,
            None,
            10.01,
        )
    ],
    "top_urgent_parts_by_segment": [
        ("AUTO", 2024, 1, 8, 20.02, 3, 1),
        ("AUTO", 2024, 2, 9, 5, 2, 1),
    ],
    "summarize_top_lines": [(1, day(1), "1, 1, 2", 20.02), (None, None, "4", 1)],
    "order_totals": [(1, 10.01), (2, 15.01), (3, 99), (4, 1)],
    "mean_price_by_quantity": [(0, 1), (1, None), (2, 52), (3, 10.01), (None, 10.01)],
    "last_order_dates": [(1, day(2)), (None, None)],
    "recent_order_numbers": [(1, "3, 2, 1"), (None, "4")],
    "recent_orders_side_by_side": [(1, 3, 2, 1)],
    "orders_numbered_by_recency": [
        *[(1, 1, day(0), "1-URGENT", 3), (2, 1, day(1), "1-URGENT", 2)],
        *[(3, 1, day(2), "5-LOW", 1), (4, None, None, "1-URGENT", 1)],
    ],
    "orders_with_last_urgent_date": [
        *[(1, 1, day(0), "1-URGENT", day(1)), (2, 1, day(1), "1-URGENT", day(1))],
        *[(3, 1, day(2), "5-LOW", day(1)), (4, None, None, "1-URGENT", None)],
    ],
}

EXPECTED = (
    EXPECTED_DELIVERY | EXPECTED_PREFERENCES | EXPECTED_ACTIVITY | EXPECTED_ORDERS
)


@pytest.fixture(scope="module")
def world(spark, tmp_path_factory) -> str:
    return write_source_tables(tmp_path_factory.mktemp("world"), **TABLES)


@pytest.mark.parametrize("name", EXPECTED)
def test_job_returns_expected_rows(spark, world, name):
    rows = jobs()[name](spark, world).collect()
    assert_same_rows(
        [[float(x) if isinstance(x, Decimal) else x for x in row] for row in rows],
        EXPECTED[name],
    )
