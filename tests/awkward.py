"""Small source tables covering edge cases: nulls, duplicates, ties, skewed keys and boundary values.

All names, emails and payloads, including the malformed ones, are synthetic test data.
"""

from __future__ import annotations

import json
from datetime import datetime, timedelta
from random import Random

HOT_CUSTOMER = 1
CUSTOMERS = [*range(1, 70), -5, 2**40]
UNKNOWN_CUSTOMERS = [None, 999]

TAGS = [
    "apple",
    " apple",
    "Apple",
    "bean",
    "bean",
    " zest",
    "corn ",
    "date",
    "égrain",
    "fig",
    "herb",
    "kale",
    "leek",
    "mint",
    "\U0001f345",
    "Ａ",
    "uncarried",
    "",
    " ",
    None,
]

NAMED_CITIES = [
    ("Chicago", "IL", "POINT(-87.6 41.8)"),
    ("CHICAGO", "il", "point (-87.7 41.9)"),
    ("Gary", "IN", "POINT(-87.3 41.6)"),
    (" Gary", "IN", "POINT(-87.3)"),
    ("Concord", "KY", "POINT(-87.5 41.2)"),
    ("Concord", "KY", "POINT(-87.5 41.2)"),
    ("Concord", "CA", "POINT(-122 38)"),
    ("Pleasant Hill", "CA", " POINT( -122.06  37.95 ) "),
    ("pleasant hill ", "CA", "POINT(-122.06 37.95)"),
    ("Brownsville", "TN", None),
    ("Brownsville", None, "POINT(-97.5 25.9)"),
    ("Eastedge", "AK", "POINT(179.98 52)"),
    ("Westedge", "AK", "POINT(-179.97 52.01)"),
    ("Dateline", "AK", "POINT(180 52)"),
    ("Pole", "AK", "POINT(0 90)"),
    ("Nearpole", "AK", "POINT(-120 89.95)"),
    ("Antipode", "ZZ", "POINT(92.4 -41.7)"),
    ("Origin", "ZZ", "POINT(0.0000005 -0.0000004)"),
    ("Étang-Neuf", "LA", "POINT(-91.1234565 30.5)"),
    ("Offworld", "ZZ", "POINT(181 0)"),
    ("Exponent", "ZZ", "POINT(1e1 2)"),
    ("Ab", "IL", "POINT(-88 42)\n"),
    (None, "IL", "POINT(-87.9 41.5)"),
]

MALFORMED_PAYLOADS = [
    None,
    "",
    "null",
    '"search"',
    '{"event":"view_recipe","recipe_id":"r1',
    '[{"event":"search"}]',
    '{"event":"search"} and more',
    "{'event':'search'}",
    "{}",
    '{"Event":"search"}',
    '{"event":"search"},null] junk',
    '{"event":"search","o":{"a":1,"a":2}}',
]

EVENT_NAMES = 6 * ["view_recipe", "search"] + [
    "VIEW_RECIPE",
    "View Recipe",
    "view-recipe",
    "view_recipe ",
    "viewrecipe",
    "Search",
    "search ",
    "save_recipe",
    "SAVE_RECIPE",
    "save-recipe",
    "pageview",
    "error",
    None,
]

# Gaps between events, at and around the thresholds for bursts, abandoned searches and visits.
EVENT_GAPS_SECONDS = [
    0,
    0,
    0.4,
    1,
    59.999999,
    60,
    600,
    600.000001,
    900,
    1800,
    1800.000001,
    40_000,
]


def generate_edge_case_tables(seed: int = 1) -> dict[str, list[tuple]]:
    rng = Random(seed)
    cities = NAMED_CITIES + [
        (
            f"Town {i % 30}",
            "IL",
            f"POINT({-88 + rng.randrange(14) / 8} {41 + rng.randrange(8) / 8})",
        )
        for i in range(40)
    ]
    recipes = _recipes(rng)
    return {
        "us_cities": cities,
        "supplier_info": [
            (
                i,
                rng.choice(["Depot", f"Depot {i}", None]),
                *_random_city_state(rng, cities),
            )
            for i in range(18)
        ],
        "customer_data": [
            _random_account(rng, customer_id) for customer_id in CUSTOMERS
        ],
        "customer_address": [
            (i, _random_customer_id(rng), *_random_city_state(rng, cities))
            for i in range(200)
        ],
        "recipe_tags": list(enumerate(TAGS)),
        "customer_survey": [
            (
                _random_customer_id(rng),
                rng.choice([*range(len(TAGS)), 99, None]),
                rng.choice([*4 * [True], False, None]),
            )
            for _ in range(500)
        ],
        "recipe": recipes,
        "website_activity": _generate_activity(rng, [recipe[0] for recipe in recipes]),
        **_generate_order_tables(rng),
    }


def _random_customer_id(rng: Random) -> int | None:
    return (
        HOT_CUSTOMER
        if rng.random() < 1 / 3
        else rng.choice(CUSTOMERS + UNKNOWN_CUSTOMERS)
    )


def _random_account(rng: Random, customer_id: int) -> tuple:
    email = rng.choice(
        [f"user{customer_id}@mail.example"] * 3
        + [f" Shared{customer_id % 7}@mail.example", "", None]
    )
    return (
        customer_id,
        rng.choice(["Ana", " ana", "Bo", "", None]),
        rng.choice(["Émile", "Roe", None]),
        email,
    )


def _random_city_state(rng: Random, cities: list[tuple]) -> tuple:
    city, state, _ = (
        ("Concord", "KY", None) if rng.random() < 0.2 else rng.choice(cities)
    )
    if city is None:
        return city, state
    variants = [city] * 6 + [
        city.upper(),
        f" {city.lower()} ",
        city[1:],
        f"{city}\t",
        city[::-1],
        f"é{city}x",
        "",
    ]
    return rng.choice(variants), rng.choice([state] * 8 + [f" {state}".lower(), None])


def _recipes(rng: Random) -> list[tuple]:
    tag_lists: list = [None, [], [None], [""]]
    for _ in range(20):
        tags = rng.choices(TAGS[:16] + TAGS[17:], k=rng.randrange(1, 14))
        tag_lists += [tags, rng.choice([tags, tags[1:], [*tags, "extra"]])]
    names = ["Pie", " Pie", "pie", "Éclair", "Stew", None]
    return [
        (f"r{i}" if i else "7", rng.choice(names), tags)
        for i, tags in enumerate(tag_lists)
    ]


def _random_payload(rng: Random, recipe_ids: list[str]) -> str | None:
    if rng.random() < 0.05:
        return rng.choice(MALFORMED_PAYLOADS)
    query = rng.choice(["pie", " Pie ", 'a "quoted" crêpe', "stew", "stéws", " ", None])
    fields = {
        "previous": {"event": "view_recipe", "recipe_id": "r1"},
        "event": rng.choice(EVENT_NAMES),
        "recipe_id": rng.choice(recipe_ids + 12 * ["r5"] + [7, "gone", None]),
        "query": query,
        "results": 12 if query in ("pie", "stew") else 0,
        "referrer": rng.choice(["ad", "mail"]),
        "flags": rng.choice([[1], True, 1.5]),
    }
    payload = {key: value for key, value in fields.items() if rng.random() < 0.92}
    return json.dumps(payload, indent=rng.choice([None, 1]))


def _generate_activity(rng: Random, recipe_ids: list[str]) -> list[tuple]:
    """Generate sessions around a DST transition, with one very large session and one heavily duplicated event."""
    sessions = [
        ("kiosk", 500, EVENT_GAPS_SECONDS),
        ("scraper", 90, [0, 1, 3]),
        ("steady", 45, [3]),
        (None, 30, EVENT_GAPS_SECONDS),
    ]
    sessions += [
        (f"s{i}" if i else "", rng.randrange(1, 14), EVENT_GAPS_SECONDS)
        for i in range(110)
    ]
    events = []
    for session_id, num_events, gaps in sessions:
        event_time = datetime(2024, 3, 10, 1, 59, 30) + timedelta(
            hours=rng.choice([0, 22, *range(-800, 500, 37)])
        )
        customer_id = _random_customer_id(rng)
        for _ in range(num_events):
            event_time += timedelta(seconds=rng.choice(gaps))
            timestamp = event_time if rng.random() < 0.98 else None
            events.append(
                (
                    session_id,
                    timestamp,
                    _random_payload(rng, recipe_ids),
                    rng.choice([customer_id] * 3 + [None]),
                )
            )
    rng.shuffle(events)
    rows = [(event_id, *event) for event_id, event in enumerate(events)]
    rows += rng.choices(rows, k=100) + 300 * [rows[0]]
    rng.shuffle(rows)
    return rows


def _generate_order_tables(rng: Random) -> dict[str, list[tuple]]:
    dates = [None, *(datetime(1995 + i % 2, 1 + i, 1, 23, 30) for i in range(6))]
    prices = [
        1.005,
        2.675,
        -1.005,
        10.0,
        10.0,
        20.5,
        99_999_999.994,
        99_999_999.995,
        float("nan"),
        None,
    ]
    quantities = [0.5, 1.0, 2.5, -2.5, 0.0, 1e19, float("inf"), None]
    return {
        "customer": [
            (key, rng.choice(["AUTOMOBILE", "Automobile", " AUTOMOBILE", None]))
            for key in CUSTOMERS
        ],
        "orders": [
            (
                key,
                _random_customer_id(rng),
                rng.choice(dates),
                rng.choice(["1-URGENT", "1-urgent", "5-LOW", None]),
            )
            for key in range(200)
        ],
        "lineitem": [
            (
                rng.choice([3, rng.randrange(210), rng.randrange(210)]),
                rng.choice([*range(14), None]),
                rng.choice(quantities),
                rng.choice(prices),
            )
            for _ in range(900)
        ],
    }
