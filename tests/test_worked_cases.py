"""Hand-computed test cases for tie-breaking, null handling and boundary conditions. All rows are synthetic."""

from __future__ import annotations

import json
from datetime import date, datetime, timedelta
from decimal import Decimal

import pytest

from pantrylens.catalog import jobs
from pantrylens.sources.tables import TABLE_COLUMNS, get_schema_ddl
from tests.support import assert_same_rows, create_df, collect_rows, settings

MONDAY = datetime(2024, 1, 1)
SECONDS_PER_DAY = 86_400

TRAILING_GARBAGE_PAYLOAD = '{"event":"search","device":"tv"},null] junk'
DUPLICATE_NESTED_KEY_PAYLOAD = '{"event":"search","device":"tv","o":{"a":1,"a":2}}'


@pytest.fixture
def run(spark):
    def run_job(name: str, **tables):
        return jobs()[name](
            spark,
            {
                table: create_df(spark, get_schema_ddl(table), tables.get(table, []))
                for table in TABLE_COLUMNS
            },
        )

    return run_job


def at(seconds: float) -> datetime:
    return MONDAY + timedelta(seconds=seconds)


def day(day_offset: int) -> date:
    return at(day_offset * SECONDS_PER_DAY).date()


def event(
    event_id: int,
    session_id: str | None,
    seconds: float | None,
    event_name: str | None = None,
    customer=None,
    **fields,
):
    return (
        event_id,
        session_id,
        None if seconds is None else at(seconds),
        json.dumps({"event": event_name, **fields}),
        customer,
    )


def test_sort_jobs_order_rows_with_null_as_largest_value(spark, run):
    names = [
        (4, "Zoe", "Abel"),
        (2, None, "Abel"),
        (1, "Al", "Zed"),
        (6, "Al", "Zed"),
        (5, "Al", "abel"),
        (3, "Al", None),
    ]
    orders = [
        (7, None),
        (2, at(2 * SECONDS_PER_DAY)),
        (5, at(2 * SECONDS_PER_DAY + 9)),
        (1, at(SECONDS_PER_DAY)),
        (9, at(0)),
    ]
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        customers_df = run(
            "customers_by_name", customer_data=sorted((*name, None) for name in names)
        )
        assert [row[:3] for row in collect_rows(customers_df)] == names
        orders_df = run(
            "orders_newest_first",
            orders=sorted((key, 1, order_ts, None) for key, order_ts in orders),
        )
        assert [row.order_key for row in orders_df.collect()] == [
            key for key, _ in orders
        ]


def test_largest_lines_per_order_keeps_all_lines_when_all_quantities_are_null(run):
    lines = [
        (1, 1, None, 1.0),
        (1, 2, None, 1.0),
        (2, 1, 2.4, 1.0),
        (2, 2, 1.5, 1.0),
        (2, 3, None, 1.0),
        (2, 4, 1.0, 1.0),
    ]
    assert_same_rows(
        run("largest_lines_per_order", lineitem=lines),
        [(1, 1, None), (1, 2, None), (2, 1, 2), (2, 2, 2)],
    )


def test_geocoded_addresses_keep_nearest_suppliers_regardless_of_distance(run):
    pairs_df = run(
        "scored_supplier_pairs",
        us_cities=[
            ("Near", "X", "POINT(0 0)"),
            ("Far", "X", "POINT(90 0)"),
            ("West", "X", "POINT(-1 0)"),
            ("Lost", "X", None),
        ],
        supplier_info=[
            (1, None, "Near", "X"),
            (2, None, "near ", "x"),
            (3, None, "West", "X"),
        ],
        customer_address=[
            (10, None, "Far", "X"),
            (11, 1, "West", "X"),
            (12, 1, "Lost", "X"),
            (13, 1, "Unknown", "X"),
        ],
    )
    quarter_circumference_miles = Decimal("6218.41")
    assert_same_rows(
        pairs_df,
        [
            (10, 1, quarter_circumference_miles),
            (10, 2, quarter_circumference_miles),
            (11, 3, 0),
            (12, 1, None),
            (12, 2, None),
            (12, 3, None),
        ],
    )


@pytest.mark.parametrize(
    ("name", "columns", "expected"),
    [
        ("parse_events", ["event_id", "event"], [(1, None), (2, "search")]),
        ("event_origins", ["event_id", "device"], [(1, None), (2, "tv")]),
        ("payload_sizes", ["*"], [(1, False, None), (2, True, 3)]),
        (
            "load_clean_events",
            ["status", "row_count"],
            [("bad_payload", 1), ("loaded", 1)],
        ),
        (
            "store_variant_events",
            ["event_id", "payload_type", "event"],
            [(1, None, None), (2, "object", "search")],
        ),
        (
            "payload_key_profile",
            ["field_name", "event_count"],
            [("event", 1), ("device", 1), ("o", 1)],
        ),
        ("validate_sources", ["sum(rows_failed)"], [(1,)]),
    ],
)
def test_payload_validation_is_consistent_across_jobs(run, name, columns, expected):
    activity = [
        (1, "s", MONDAY, TRAILING_GARBAGE_PAYLOAD, None),
        (2, "s", MONDAY, DUPLICATE_NESTED_KEY_PAYLOAD, None),
    ]
    assert_same_rows(
        run(name, website_activity=activity).selectExpr(*columns), expected
    )


def test_payload_key_profile(run):
    first_event = (
        1,
        None,
        at(0),
        '{"event":"Save","a":"1","b":true,"c":"{x","s":null,"o":{"inner":1}}',
        None,
    )
    second_event = (
        2,
        None,
        at(3 * SECONDS_PER_DAY),
        '{"event":"save","a":1.5,"b":"true","c":[]}',
        None,
    )
    activity = [
        first_event,
        first_event,
        second_event,
        (3, None, None, '{"a":-2}', None),
        (4, None, None, '[{"a":1}]', None),
    ]
    first_field_types = [
        ("a", "string"),
        ("b", "boolean"),
        ("c", "string"),
        ("s", "null"),
        ("o", "object"),
    ]
    second_field_types = [("a", "number"), ("b", "string"), ("c", "array")]
    assert_same_rows(
        run("payload_key_profile", website_activity=activity),
        [
            ("save", "event", "string", 2, day(0), day(3)),
            *(("save", *field, 1, day(0), day(0)) for field in first_field_types),
            *(("save", *field, 1, day(3), day(3)) for field in second_field_types),
            (None, "a", "number", 1, None, None),
        ],
    )


def test_validate_sources(run):
    checks_df = run(
        "validate_sources",
        customer_data=[(1, None, None, None), (2, None, None, None)],
        customer_address=[
            (1, 1, " gary", "in"),
            (2, None, "Gary\t", "IN"),
            (3, 9, None, "IN"),
            (4, 9, "Off", "IN"),
        ],
        us_cities=[
            ("Gary", "IN", "point (180 -90)"),
            ("Off", "IN", "POINT(180.1 0)"),
            (None, "IN", None),
        ],
        supplier_info=[(1, None, "GARY", "IN"), (2, None, "Gary", None)],
        recipe_tags=[(1, None)],
        customer_survey=[
            (1, 1, None),
            (None, None, True),
            (2, 7, False),
            (2, 7, False),
        ],
        recipe=[
            ("a", None, None),
            ("b", None, []),
            ("c", None, [None]),
            ("d", None, [""]),
        ],
        website_activity=[
            *3 * [(1, None, MONDAY, "{}", None)],
            (2, "", None, "[]", None),
        ],
    )
    assert {row[0]: row[1:] for row in collect_rows(checks_df)} == {
        "customer_without_address": (2, 1),
        "address_unknown_customer": (4, 3),
        "address_unknown_place": (4, 2),
        "supplier_unknown_place": (2, 1),
        "place_unreadable_point": (3, 2),
        "survey_unknown_customer": (4, 1),
        "survey_unknown_tag": (4, 3),
        "recipe_without_tags": (4, 3),
        "event_repeated": (4, 2),
        "event_without_session": (4, 3),
        "event_without_timestamp": (4, 1),
        "event_unreadable_payload": (4, 1),
    }


def test_peak_concurrent_sessions(run):
    offsets_by_session = {
        "long": [10, 2 * SECONDS_PER_DAY],
        "touching": [5, 10],
        "just missing": [4, 4.999999],
        "instant": [2 * SECONDS_PER_DAY],
        None: [10],
    }
    activity = [
        event(0, session_id, seconds)
        for session_id, offsets in offsets_by_session.items()
        for seconds in offsets
    ]
    expected = [
        (day(0), 2, at(10)),
        (day(1), 1, at(SECONDS_PER_DAY)),
        (day(2), 2, at(2 * SECONDS_PER_DAY)),
    ]
    assert_same_rows(
        run("peak_concurrent_sessions", website_activity=activity), expected
    )


def test_trending_recipes(run):
    view_days_by_recipe = {
        "steady": [0, 7],
        "falling": [6, 6, 13],
        "b": [13],
        "B": [8],
        "new": [14, 14],
    }
    views = [
        (recipe_id, day_offset)
        for recipe_id, day_offsets in view_days_by_recipe.items()
        for day_offset in day_offsets
    ]
    activity = [
        event(
            event_id,
            None,
            day_offset * SECONDS_PER_DAY,
            "View Recipe",
            recipe_id=recipe_id,
        )
        for event_id, (recipe_id, day_offset) in enumerate(views)
    ]
    assert_same_rows(
        run("trending_recipes", website_activity=2 * activity),
        [
            *[(day(13), 1, "B", 1, 0, 1), (day(13), 2, "b", 1, 0, 1)],
            *[
                (day(14), 1, "new", 2, 0, 2),
                (day(14), 2, "B", 1, 0, 1),
                (day(14), 3, "b", 1, 0, 1),
            ],
        ],
    )


def test_weekly_retention_and_rolling_active_customers(run):
    customer_offsets = [
        (1, 0),
        (2, 7 * SECONDS_PER_DAY - 1),
        (1, 14 * SECONDS_PER_DAY),
        (1, 14 * SECONDS_PER_DAY),
        (3, 7 * SECONDS_PER_DAY),
        (None, 30 * SECONDS_PER_DAY),
        (4, None),
    ]
    activity = [
        event(event_id, None, seconds, customer=customer)
        for event_id, (customer, seconds) in enumerate(customer_offsets)
    ]
    assert_same_rows(
        run("weekly_retention", website_activity=activity),
        [
            (day(0), 0, 2, 2, 1),
            (day(0), 1, 2, 0, 0),
            (day(0), 2, 2, 1, 0.5),
            (day(7), 0, 1, 1, 1),
            (day(7), 1, 1, 0, 0),
        ],
    )
    counts_by_date = {
        row[0]: row[1:]
        for row in collect_rows(
            run("rolling_active_customers", website_activity=activity)
        )
    }
    assert len(counts_by_date) == 15
    assert [counts_by_date[day(n)] for n in (6, 7, 13, 14)] == [
        (1, 2, 2, 1),
        (1, 2, 3, 1),
        (0, 1, 3, 0),
        (1, 1, 3, 0),
    ]


def test_best_recipe_for_preferences_and_tag_supply(run):
    tables = {
        "recipe_tags": [
            (1, " a"),
            (2, "a"),
            (3, "b"),
            (4, "c"),
            (5, "d"),
            (6, "rare"),
            (7, " "),
        ],
        "customer_survey": [
            *((1, tag, True) for tag in range(1, 6)),
            (2, 5, True),
            (3, 6, True),
            (4, 7, True),
            (5, 1, False),
        ],
        "recipe": [
            ("r1", "A", ["a", "a ", "d"]),
            ("r2", None, ["b", "c"]),
            ("r4", "Z", ["a", "c"]),
            ("r3", "Z", ["b", "c"]),
        ],
    }
    expected_best_recipes = [
        (1, 3, "r3", "Z", 2),
        (2, 1, "r1", "A", 1),
        (3, 1, None, None, 0),
    ]
    assert_same_rows(
        run("best_recipe_for_preferences", **tables), expected_best_recipes
    )
    assert_same_rows(
        run("tag_supply_and_demand", **tables),
        [
            ("a", 1, 2, "A", 0.5),
            ("b", 1, 2, "Z", 0.5),
            ("c", 1, 3, "Z", 1 / 3),
            ("d", 2, 1, "A", 2),
            ("rare", 1, 0, None, None),
        ],
    )


def test_urgent_spend_by_customer(run):
    spend_df = run(
        "urgent_spend_by_customer",
        customer=[(1, "auto"), (2, "AUTO"), (3, "Auto"), (4, None)],
        orders=[
            (1, 1, at(0), "1-urgent"),
            (2, 1, at(SECONDS_PER_DAY), "1-URGENT"),
            (3, 1, at(2 * SECONDS_PER_DAY), " 1-URGENT"),
            (4, 2, None, "1-URGENT"),
        ],
        lineitem=[
            (1, 1, 1.0, 1.005),
            (1, 1, 1.0, 1.005),
            (1, 1, 1.0, 1e8),
            (3, 1, 1.0, 6.06),
            (4, 1, 1.0, 2.02),
            (4, 1, 1.0, None),
        ],
    )
    assert_same_rows(
        spend_df,
        [
            (1, "AUTO", 2, day(1), Decimal("2.02"), Decimal("8.08"), 0.25, 1),
            (2, "AUTO", 1, None, Decimal("2.02"), Decimal("2.02"), 1.0, 1),
            (3, "AUTO", 0, None, 0, 0, None, 3),
            (4, None, 0, None, 0, 0, None, 1),
        ],
    )


# The view has the same timestamp as two searches; the event_id tie-breaker sorts it between them.
JOURNEY_EVENTS = [
    event(5, "s", 0.9, "save_recipe", customer=7),
    event(1, "s", 10, "SEARCH", query=" Pie "),
    *2 * [event(2, "s", 10, "view-recipe", customer=8, recipe_id="r1")],
    event(3, "s", 10, "search", query="stew"),
    event(4, "s", 1810, "search", query="pie"),
    event(6, "s", 3610.000001),
    event(7, "t", 5, "view_recipe", recipe_id=3),
    event(8, "s", None, "save_recipe"),
]


@pytest.mark.parametrize(
    ("name", "expected"),
    [
        ("daily_funnel", [(day(0), 2, 1, 1, 0)]),
        ("searches_before_first_view", [(day(0), 2, 0.5, 5.0)]),
        (
            "view_search_attribution",
            [(2, "s", "r1", 1, "pie", 0), (7, "t", "3", None, None, None)],
        ),
        ("search_term_conversion", [("pie", 2, 1, 0, 1), ("stew", 1, 0, 1, 0)]),
        (
            "daily_top_recipes",
            [(day(0), 1, "3", None, 1, 1, 0.5), (day(0), 2, "r1", None, 1, 1, 0.5)],
        ),
        (
            "split_visits",
            [
                ("s", 1, at(0.9), at(1810), 5, 1),
                ("s", 2, *2 * [at(3610.000001)], 1, 0),
                ("t", 1, at(5), at(5), 1, 1),
            ],
        ),
        (
            "session_summary",
            [
                (
                    "s",
                    at(0.9),
                    at(3610.000001),
                    3610,
                    6,
                    3,
                    1,
                    1,
                    "save_recipe",
                    None,
                    8,
                ),
                ("t", at(5), at(5), 0, 1, 0, 1, 1, "view_recipe", "view_recipe", None),
            ],
        ),
        (
            "event_transitions",
            [
                *[
                    ("save_recipe", "search", 1, 1, 10),
                    ("view-recipe", "search", 1, 1, 0),
                ],
                *[
                    ("search", "view-recipe", 1, 1 / 3, 0),
                    ("search", "search", 1, 1 / 3, 1800),
                ],
                *[
                    ("search", "(unknown)", 1, 1 / 3, 1800),
                    ("view_recipe", "(exit)", 1, 1, None),
                ],
                ("(unknown)", "(exit)", 1, 1, None),
            ],
        ),
    ],
)
def test_clickstream_jobs_on_sample_user_journey(run, name, expected):
    assert_same_rows(run(name, website_activity=JOURNEY_EVENTS), expected)


def test_burst_sessions(run):
    session_offsets = [
        ("just inside", 0.000001),
        ("just outside", 0),
        *19 * [("just inside", 60), ("just outside", 60)],
    ]
    activity = [
        event(event_id, *session_offset)
        for event_id, session_offset in enumerate(session_offsets)
    ]
    assert_same_rows(
        run("burst_sessions", website_activity=2 * activity),
        [("just inside", 20, at(60), 20)],
    )


def test_error_impact(run):
    activity = [
        *[
            event(1, "a", 0, "error", message="Oops"),
            *2 * [event(2, "a", 0, "ERROR", message="Oops")],
        ],
        *[
            event(3, "b", 0, "error", message="Oops"),
            (4, "b", at(SECONDS_PER_DAY), "cut off {", None),
        ],
        *[
            event(6, "c", 0, "error", message="oops"),
            event(5, "c", 1, "error"),
            event(7, "c", None, "search"),
        ],
        *[
            event(8, None, 0, "error", message="Oops"),
            event(9, "d", 0, "error ", message="Oops"),
        ],
    ]
    expected = [("Oops", 3, 2, 1, 0.5), ("oops", 1, 1, 0, 0), (None, 1, 1, 1, 1)]
    assert_same_rows(run("error_impact", website_activity=activity), expected)


def test_save_referrer_attribution(run):
    save_offset = 31 * SECONDS_PER_DAY
    activity = [
        event(1, "too old", SECONDS_PER_DAY - 0.000001, customer=1, referrer="old"),
        *[
            event(2, "just in time", SECONDS_PER_DAY, referrer=" Ad "),
            event(3, "just in time", 2 * SECONDS_PER_DAY, customer=1, referrer="x"),
        ],
        *[
            event(4, "own", 3 * SECONDS_PER_DAY, referrer=""),
            *2 * [event(20, "own", save_offset, "Save_Recipe", customer=1)],
        ],
        event(19, "tied before", save_offset, customer=1, referrer="mail"),
        *[
            event(5, "signed in after", 4 * SECONDS_PER_DAY, referrer="late"),
            event(21, "signed in after", save_offset, customer=1),
        ],
        event(6, "second ad", 5 * SECONDS_PER_DAY, customer=1, referrer="ad"),
        *[
            event(7, "ancient", 0, customer=2, referrer="tab"),
            event(8, "ancient", save_offset, "save_recipe", customer=2),
        ],
        event(9, "signed out", save_offset, "save_recipe", referrer="nobody"),
    ]
    assert_same_rows(
        run("save_referrer_attribution", website_activity=activity),
        [
            (day(31), "ad", 1, 0, 0.5),
            (day(31), "(none)", 0, 0, 0.25),
            (day(31), "mail", 0, 1, 0.25),
            (day(31), "tab", 1, 1, 1),
        ],
    )


def test_search_recipe_catalogue(run):
    recipes = [
        ("b", "Pie", ["CRÈME", None]),
        ("a", None, ["crème-pie"]),
        ("c", "pie pie", ["pie", "2"]),
        ("d", None, None),
    ]
    search_terms = ["pie", " PIE, crème ", "creme", "pie stew", "?"]
    activity = [
        event(event_id, None, None, "search", query=term)
        for event_id, term in enumerate(search_terms)
    ]
    # BM25 inputs: four recipes averaging two tokens each; three contain "pie" and two contain "crème".
    pie_idf = 0.356674943939
    creme_idf = 0.693147180560
    assert_same_rows(
        run("search_recipe_catalogue", recipe=recipes, website_activity=activity),
        [
            *[
                ("pie", 1, "c", pie_idf * 6.6 / 5.1, 3),
                ("pie", 2, "a", pie_idf, 3),
                ("pie", 3, "b", pie_idf, 3),
            ],
            *[
                ("pie, crème", 1, "a", pie_idf + creme_idf, 2),
                ("pie, crème", 2, "b", pie_idf + creme_idf, 2),
            ],
        ],
    )
