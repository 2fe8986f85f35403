from __future__ import annotations

import json
from datetime import datetime
from decimal import Decimal
from random import Random

import pytest
from pyspark.sql import functions as F

from pantrylens.functions import geo, numbers, text, times
from pantrylens.functions.payload import (
    STRING_MAP_SCHEMA,
    prefix_json_strings,
    build_string_schema,
)
from pantrylens.operators.events import (
    is_view,
    recipe_views,
    with_payload_fields,
    with_payload,
)
from tests.support import create_df, physical_plan, collect_rows, settings


def apply_column_function(spark, dtype, values, function):
    """Apply a column function and return a dict mapping each input value to its result."""
    df = create_df(spark, f"value {dtype}", [(value,) for value in values])
    return dict(zip(values, (row[0] for row in df.select(function("value")).collect())))


def create_events_df(spark, payloads):
    schema = "sent string, event_details string, event_timestamp timestamp_ntz"
    return create_df(spark, schema, [(payload, payload, None) for payload in payloads])


def test_upper_key_trims_ascii_spaces_only(spark):
    expected = {
        " étang ": "ÉTANG",
        "gary\t": "GARY\t",
        "gary ": "GARY ",
        "straße": "STRASSE",
        None: None,
    }
    assert apply_column_function(spark, "string", expected, text.upper_key) == expected


def test_title_case_splits_words_at_spaces_only(spark):
    expected = {
        " PLEASANT hill": "Pleasant Hill",
        "winston-SALEM": "Winston-salem",
        "o'FALLON": "O'fallon",
    }
    assert apply_column_function(spark, "string", expected, text.title_key) == expected


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_rounds_half_away_from_zero_and_returns_null_on_overflow(spark, ansi):
    prices = {
        1.005: Decimal("1.01"),
        -2.675: Decimal("-2.68"),
        99_999_999.995: None,
        float("inf"): None,
    }
    quantities = {2.5: 3, -2.5: -3, 0.49: 0, 2.0**63: None, None: None}
    with settings(spark, {"spark.sql.ansi.enabled": ansi}):
        assert apply_column_function(spark, "double", prices, numbers.money) == prices
        assert (
            apply_column_function(spark, "double", quantities, numbers.whole_number)
            == quantities
        )


def test_seconds_between_counts_boundaries_and_ignores_dst(spark):
    intervals = [
        (
            datetime(2024, 1, 1, 0, 0, 0, 900_000),
            datetime(2024, 1, 1, 0, 0, 1, 100_000),
        ),
        (
            datetime(1969, 12, 31, 23, 59, 59, 500_000),
            datetime(1970, 1, 1, 0, 0, 0, 500_000),
        ),
        (datetime(2024, 3, 10, 1, 0), datetime(2024, 3, 10, 2, 30)),
    ]
    df = create_df(spark, "start timestamp_ntz, end timestamp_ntz", intervals)
    assert collect_rows(df.select(times.seconds_between("start", "end"))) == [
        (1,),
        (1,),
        (5400,),
    ]


def test_timestamps_are_floored_to_slot_start(spark):
    expected = {
        datetime(2024, 3, 10, 5, 59, 59, 999_999): datetime(2024, 3, 10, 0),
        datetime(2024, 3, 10, 6): datetime(2024, 3, 10, 6),
    }
    starts = apply_column_function(
        spark,
        "timestamp_ntz",
        expected,
        lambda ts: times.slot_start(times.slot_number(ts, 21600), 21600),
    )
    assert starts == expected


def test_decode_point_accepts_only_well_formed_points_in_range(spark):
    valid = {"POINT(1 -2.5)": (1, -2.5), "  point ( -180   90 ) ": (-180, 90)}
    invalid = [
        "POINT(180.1 0)",
        "POINT(0 91)",
        "POINT(1e1 2)",
        "POINT(+1 2)",
        "POINT(1\t2)",
        "POINT(1 2)\n",
    ]
    expected = valid | dict.fromkeys([*invalid, "", None])
    assert (
        apply_column_function(spark, "string", expected, geo.decode_point) == expected
    )


def test_wkt_point_round_trip_is_idempotent(spark):
    def round_trip(value):
        point = geo.decode_point(value)
        return geo.to_wkt_point((point["lon"], point["lat"]))

    expected = {
        "point(1.0000005 -0.0000004)": "POINT(1.000001 0.000000)",
        "POINT(1)": None,
    }
    assert apply_column_function(spark, "string", expected, round_trip) == expected
    assert (
        apply_column_function(
            spark, "string", expected, lambda value: round_trip(round_trip(value))
        )
        == expected
    )


def test_distances_handle_antipodal_and_null_points(spark):
    points_df = create_df(
        spark, "lon double, lat double", [(1.0, 0.0), (180.0, 0.0), (None, None)]
    )
    endpoints = (F.lit(0.0), F.lit(0.0)), ("lon", "lat")
    assert collect_rows(
        points_df.select(
            geo.miles_between(*endpoints), geo.hub_miles_between(*endpoints)
        )
    ) == [
        (Decimal("69.09"), 69),
        (Decimal("12436.81"), 12439),
        (None, None),
    ]


def test_payload_fields_require_single_valid_json_object(spark):
    # These payloads, including the malformed ones, are synthetic test data.
    expected = {
        '\n{ "recipe_id" : " r\\u00e9\\"1" }\t': ' ré"1',
        '{"recipe_id":12345678901234567890}': "12345678901234567890",
        '{"previous":{"recipe_id":"inner"},"recipe_id":"outer"}': "outer",
        '{"previous":{"recipe_id":"inner"}}': None,
        '{"Recipe_Id":"r1"}': None,
        '{"recipe_id":null}': None,
        '{"recipe_id":"r1","device":"mob': None,
        '{"recipe_id":"r1",}': None,
        '{"recipe_id":"r1","score":NaN}': None,
        '{"recipe_id":"r1"}}': None,
        '{"recipe_id":"r1"}]': None,
        '{"recipe_id":"r1"},{}': None,
        '[{"recipe_id":"r1"}]': None,
    }
    parsed_df = with_payload_fields(create_events_df(spark, expected), "recipe_id")
    assert dict(collect_rows(parsed_df.select("sent", "recipe_id"))) == expected


def test_recipe_views_matches_event_name_variants(spark):
    views = [
        '{"event":"VIEW\\nRECIPE"}',
        '{"event":"view_re\\u0063ipe"}',
        '{"event":"View\U0001f345Recipe"}',
    ]
    non_views = [
        '{"event":"pageview"}',
        '{"event":"save_recipe"}',
        '{"previous":{"event":"view_recipe"}}',
        None,
    ]
    assert [
        row.sent
        for row in recipe_views(create_events_df(spark, views + non_views)).collect()
    ] == views


def test_fuzzed_payloads_parse_iff_valid_json_objects(spark):
    # Fuzz a synthetic payload with random insertions, deletions and replacements.
    rng = Random(1)
    original = '{"event":"a\\"b","n":[1,{"k":null,"k":2}],"o":{"event":true}}'
    payloads = set()
    for _ in range(4000):
        mutated = original
        for _ in range(rng.randint(1, 2)):
            offset = rng.randint(0, len(mutated))
            replacement = rng.choice([*'{}[],:"\\ 1', "", ",{}]", ",null]"])
            mutated = (
                mutated[:offset] + replacement + mutated[offset + rng.randrange(3) :]
            )
        payloads.add(mutated)

    def get_json_type(raw: str) -> type | None:
        try:
            return type(json.loads(raw))
        except ValueError:
            return None

    events_df = create_events_df(spark, payloads)
    expected = {raw for raw in payloads if get_json_type(raw) is dict}
    prefixed_df = events_df.withColumn(
        "event_details", prefix_json_strings("event_details")
    )
    for df, schema in [
        (events_df, build_string_schema(["event"])),
        (events_df, STRING_MAP_SCHEMA),
        (prefixed_df, STRING_MAP_SCHEMA),
    ]:
        valid_df = with_payload(df, schema).filter("payload is not null")
        assert {row.sent for row in valid_df.select("sent").collect()} == expected


def test_filter_on_field_does_not_reparse_payload(spark, sample):
    events_df = with_payload_fields(
        spark.read.parquet(f"{sample}/website_activity.parquet"), "event", "recipe_id"
    )
    assert (
        physical_plan(events_df.filter(is_view()).dropna(subset="recipe_id")).count(
            "from_json"
        )
        == 1
    )
