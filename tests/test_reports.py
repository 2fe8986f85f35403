"""Test the five reports against hand-computed results and check their sort order."""

from __future__ import annotations

from datetime import date, datetime
from decimal import Decimal

import pytest

from pantrylens.operators.places import Place
from pantrylens.plans.activity.daily import report_daily_activity
from pantrylens.plans.delivery.nearest import (
    coverage_by_state,
    report_nearest_supplier,
    supplier_outage_impact,
)
from pantrylens.plans.delivery.regions import report_regional_customers
from pantrylens.plans.orders.top_lines import report_urgent_top_parts
from pantrylens.plans.recipes.suggestions import report_recipe_suggestion
from tests.support import (
    assert_same_rows,
    physical_plan,
    collect_rows,
    collect_sorted_rows,
    write_source_tables,
)

ACCOUNTS = [
    (customer_id, "First", f"Last{customer_id}", None) for customer_id in range(1, 7)
]
CITIES = [
    ("Alpha", "AA", "POINT(0 0)"),
    ("Beta", "AA", "POINT(1 0)"),
    ("Gamma", "AA", "POINT(-1 0)"),
    ("Delta", "AA", "POINT(5 0)"),
    ("Lost", "AA", "POINT EMPTY"),
]


def addresses(*customer_cities):
    return [
        (address_id, customer, city, "aa")
        for address_id, (customer, city) in enumerate(customer_cities)
    ]


def suppliers(*cities):
    return [
        (supplier_id, None, city, "AA")
        for supplier_id, city in enumerate(cities, start=1)
    ]


def test_nearest_supplier_keeps_ties_and_drops_unknown_places(spark, tmp_path):
    source = write_source_tables(
        tmp_path,
        customer_data=ACCOUNTS,
        customer_address=addresses(
            (1, " alpha "), (2, "Nowhere"), (4, "Alpha"), (4, "Delta"), (5, "Lost")
        ),
        supplier_info=suppliers("Beta", "Gamma", "Delta"),
        us_cities=CITIES,
    )
    assert (
        collect_rows(report_nearest_supplier(spark, source).select("customer_id"))
        == [(1,)] * 2 + [(4,)] + [(5,)] * 3
    )
    assert_same_rows(
        report_nearest_supplier(spark, source).select(
            "customer_id", "supplier_id", "distance_miles"
        ),
        [
            (1, 1, Decimal("69.09")),
            (1, 2, Decimal("69.09")),
            (4, 3, 0),
            (5, 1, None),
            (5, 2, None),
            (5, 3, None),
        ],
    )


def test_distances_are_null_when_no_supplier_has_coordinates(spark, tmp_path):
    tables = {
        "customer_data": ACCOUNTS,
        "customer_address": addresses((1, "Alpha")),
        "us_cities": CITIES,
    }
    source = write_source_tables(
        tmp_path, supplier_info=suppliers("Lost", "Lost", "Nowhere"), **tables
    )
    nearest_df = report_nearest_supplier(spark, source).select(
        "customer_id", "supplier_id", "distance_miles"
    )
    assert_same_rows(nearest_df, [(1, 1, None), (1, 2, None)])
    assert_same_rows(
        coverage_by_state(spark, source).filter("level = 'all'"),
        [("all", None, None, 1, 0, 0, 1)],
    )


def test_single_supplier_has_no_fallback(spark, tmp_path):
    source = write_source_tables(
        tmp_path,
        customer_address=addresses((1, "Alpha")),
        supplier_info=suppliers("Beta", "Lost"),
        us_cities=CITIES,
    )
    assert_same_rows(supplier_outage_impact(spark, source), [(1, None, 1, None)])


def test_recipe_suggestion_ranks_untrimmed_tags_and_leaves_rank_gaps(spark, tmp_path):
    survey_tags = {1: [1, 2, 3, 4], 2: [1, 1, 2], 3: [4], 4: [99], 6: [1, 2, 4]}
    source = write_source_tables(
        tmp_path,
        customer_data=ACCOUNTS,
        customer_address=addresses(
            *((customer, "Alpha") for customer in range(1, 7)), (6, "Lost")
        ),
        us_cities=CITIES,
        customer_survey=[
            (customer, tag, tag != 3)
            for customer, tags in survey_tags.items()
            for tag in tags
        ],
        recipe_tags=[(1, "apple"), (2, "bean"), (3, " zest"), (4, "corn")],
        recipe=[
            ("r1", "Pie", ["apple"]),
            ("r2", "Cake", [" apple"]),
            ("r3", "Cake", ["zest"]),
            ("r4", "Air", []),
        ],
    )
    assert collect_sorted_rows(
        report_recipe_suggestion(spark, source).drop("email", "first_name")
    ) == [
        (1, "zest", "apple", "bean", "Cake"),
        (2, "apple", None, "bean", "Cake"),
        (3, "corn", None, None, None),
        (4, None, None, None, None),
        (6, "apple", None, "bean", "Cake"),
    ]


@pytest.mark.parametrize(("chicagos", "garys"), [(1, 1), (2, 1), (2, 3), (1, 0)])
def test_regional_customers_appear_once_per_hub_row_combination(
    spark, tmp_path, chicagos, garys
):
    source = write_source_tables(
        tmp_path,
        customer_data=ACCOUNTS,
        customer_address=[
            (1, 1, " brownsville", "tn"),
            (2, 2, "Brownsville", "TN"),
            (3, 3, "Arlington", "VA"),
        ],
        customer_survey=[(1, 1, True), (1, 1, True), (2, 1, False), (3, 1, True)],
        us_cities=[
            ("Brownsville", "TN", "POINT(6 0)"),
            ("Arlington", "VA", "POINT(2 0)"),
        ]
        + [("Chicago", "IL", "POINT(0 0)")] * chicagos
        + [("Gary", "IN", "POINT(1 0)")] * garys,
    )
    expected = [("First Last1", "Brownsville", "TN", 2, 415, 346)] * (chicagos * garys)
    assert collect_rows(report_regional_customers(spark, source)) == expected


def test_regional_customers_accepts_custom_towns_and_hubs(spark, tmp_path):
    source = write_source_tables(
        tmp_path,
        customer_data=ACCOUNTS,
        customer_address=addresses((1, "ALPHA"), (2, "Beta")),
        customer_survey=[(1, 1, True), (2, 1, True)],
        us_cities=CITIES,
    )
    report_df = report_regional_customers(
        spark, source, towns=[Place("alpha")], hubs={"east": Place("Delta", "aa")}
    )
    assert collect_rows(report_df.select("customer_city", "east_distance_miles")) == [
        ("Alpha", 346)
    ]


def test_daily_activity_weights_sessions_and_tracks_them_across_midnight(
    spark, tmp_path
):
    search = '{"event":"search"}'
    view = '{"event":"view_recipe","recipe_id":"%s"}'
    events = [
        ("s1", datetime(2024, 1, 1, 10, 0, 0), search),
        ("s1", datetime(2024, 1, 1, 10, 0, 10), search),
        ("s1", datetime(2024, 1, 1, 10, 0, 20), view % "r1"),
        ("s1", datetime(2024, 1, 1, 10, 0, 30), view % "r1"),
        ("s2", datetime(2024, 1, 1, 23, 59, 50), view % "r2"),
        ("s2", datetime(2024, 1, 2, 0, 0, 10), search),
        ("s3", datetime(2024, 1, 1, 12, 0, 0), search),
        ("s4", None, None),
    ]
    source = write_source_tables(
        tmp_path,
        website_activity=[
            (event_id, *event, None) for event_id, event in enumerate(events)
        ],
    )
    assert collect_rows(report_daily_activity(spark, source)) == [
        (date(2024, 1, 1), 3, pytest.approx(50 / 3), pytest.approx(17 / 9), "r1"),
        (date(2024, 1, 2), 1, None, 1.0, None),
        (None, None, None, None, None),
    ]


def test_urgent_top_parts_includes_only_top_three_line_items(spark, tmp_path):
    orders = [
        (10, 1, 1, "1-URGENT"),
        (11, 1, 2, "1-urgent"),
        (12, 1, 3, "1-URGENT"),
        (13, 1, 4, "5-LOW"),
    ]
    orders += [(20, 2, 1, "1-URGENT"), (30, 3, 1, "1-URGENT")]
    prices_by_order = {
        10: [300, 200],
        11: [100],
        12: [50],
        13: [999],
        20: [1, 2],
        30: [1, 2, 3],
    }
    source = write_source_tables(
        tmp_path,
        customer=[(1, "automobile"), (2, "AUTOMOBILE"), (3, "BUILDING")],
        orders=[
            (key, customer, datetime(2024, month, 1), priority)
            for key, customer, month, priority in orders
        ],
        lineitem=[
            (key, price, 1.5, price)
            for key, prices in prices_by_order.items()
            for price in prices
        ],
    )
    assert collect_rows(report_urgent_top_parts(spark, source)) == [
        (1, date(2024, 2, 1), "10, 10, 11", 600, 300, 2, 300, 200, 2, 200, 100, 2, 100)
    ]


@pytest.mark.parametrize(
    ("report", "order", "descending"),
    [
        (report_nearest_supplier, ["last_name", "first_name"], False),
        (report_recipe_suggestion, ["email"], False),
        (report_daily_activity, ["day"], False),
        (report_urgent_top_parts, ["last_order_date"], True),
    ],
)
def test_reports_sort_nulls_as_largest_value(spark, awkward, report, order, descending):
    sort_keys = [
        tuple(row[name] for name in order) for row in report(spark, awkward).collect()
    ]
    assert any(None in key for key in sort_keys)
    assert sort_keys == collect_sorted_rows(sort_keys)[:: -1 if descending else 1]


def test_daily_activity_scans_events_once_with_column_pruning(spark, sample):
    plan = physical_plan(report_daily_activity(spark, sample))
    assert plan.count("FileScan") == 1
    assert "customer_id" not in plan
