"""Tests for data exports and report version comparison. All people, emails and secrets are synthetic."""

from __future__ import annotations

import csv
import hmac
from collections import Counter, defaultdict
from pathlib import Path

import pytest

from pantrylens import plain_sql
from pantrylens.operators.differences import (
    summarize_changes_by_key,
    get_unmatched_rows,
    count_rows_by_version,
)
from pantrylens.plans.customers import extract, mailing
from pantrylens.plans.operations.comparison import REPORT_KEYS, compare_report_editions
from pantrylens.sources import Tables
from pantrylens.sources.editions import get_current_version_path, edition, fingerprint
from pantrylens.sources.folders import Folder
from pantrylens.sources.tables import TABLE_COLUMNS
from tests.support import (
    assert_same_rows,
    connect_duckdb,
    create_df,
    run_sql,
    write_source_tables,
)

EDGE_CASE_NAMES = [
    None,
    "",
    " padded ",
    'say "hi", twice',
    "two\nlines",
    "old\rmac",
    "dos\r\n",
    "back\\slash\\",
    '""',
    "#Zoë\t",
]


def test_version_tracks_sources_and_becomes_current_only_on_success(spark, tmp_path):
    names = ["recipe_tags"]
    output = Folder(spark, tmp_path / "out")
    source = write_source_tables(tmp_path / "in", recipe_tags=[(1, "a")])
    first_version = fingerprint(spark, source, names)
    assert (
        first_version
        == fingerprint(spark, source, names)
        != fingerprint(spark, source, names, "a setting")
    )
    write_source_tables(tmp_path / "in", recipe_tags=[(1, "b"), (2, None)])
    second_version = fingerprint(spark, source, names)
    tags_df = Tables(spark, source)["recipe_tags"]
    variants = tags_df, tags_df.repartition(2), tags_df.limit(1)
    full_hash, repartitioned_hash, subset_hash = (
        fingerprint(spark, {"recipe_tags": df}, names) for df in variants
    )
    assert (
        first_version != second_version
        and full_hash == repartitioned_hash != subset_hash
    )

    for version in (first_version, second_version, first_version):
        with edition(output, version) as folder:
            folder.create()
        assert get_current_version_path(spark, output.path) == folder.path
    with pytest.raises(OSError), edition(output, second_version):
        raise OSError("stopped by the test")
    assert get_current_version_path(spark, output.path).endswith(first_version)


def test_diff_reports_added_removed_and_changed_rows(spark):
    schema = "key int, name string, mean double"
    common = [(1, "a", 0.5), (None, None, None)]
    old = [
        *common,
        (2, "noise", 1.0),
        *3 * [(3, "often", None)],
        (4, "gone", 1.0),
        (6, None, 1.0),
        (None, "x", 1.0),
    ]
    new = [
        (2, "noise", 1 + 1e-12),
        (3, "often", None),
        (5, "came", 1.0),
        (6, "null", 1.001),
        (None, "y", 1.0),
        *common,
    ]
    counts_df = count_rows_by_version(
        create_df(spark, schema, old), create_df(spark, schema, new), "key"
    )
    expected = [
        ("3", "changed", 2, 0, []),
        ("4", "removed", 1, 0, []),
        ("5", "added", 0, 1, []),
    ]
    expected += [
        ("6", "changed", 1, 1, ["mean", "name"]),
        (None, "changed", 1, 1, ["name"]),
    ]
    assert_same_rows(summarize_changes_by_key(counts_df), expected)
    assert_same_rows(
        get_unmatched_rows(counts_df),
        [("old", *row) for row in old[4:]] + [("new", *row) for row in new[2:5]],
    )


@pytest.mark.parametrize("source", ["awkward", "sample"])
def test_report_comparison_matches_reference_sql_on_raw_and_cleaned_tables(
    spark, request, tmp_path, source
):
    folder = request.getfixturevalue(source)
    tables = {
        name: run_sql(folder, f"SELECT DISTINCT * FROM {name}")
        for name in list(TABLE_COLUMNS)[:8]
    }
    repair_sql = """SELECT address_id, customer_id, coalesce(suggested_city, customer_city), customer_state
        FROM customer_address LEFT JOIN repair_unknown_places USING (address_id)"""
    tables["customer_address"] = run_sql(folder, repair_sql, "repair_unknown_places")
    cleaned_folder = write_source_tables(tmp_path / "cleaned", **tables)
    result = compare_report_editions(spark, folder, output=tmp_path / "out").collect()

    def round_floats(row: tuple) -> tuple:
        return tuple(
            float(f"{value:.9g}") if isinstance(value, float) else value
            for value in row
        )

    expected = []
    for report, key in REPORT_KEYS.items():
        counts_by_key = defaultdict(lambda: (Counter(), Counter()))
        unmatched_rows = []
        for side, tables in enumerate((folder, cleaned_folder)):
            relation = connect_duckdb(tables).sql(plain_sql.build_statement(report))
            columns = relation.columns
            for row in relation.fetchall():
                counts_by_key[row[columns.index(key)]][side][round_floats(row)] += 1
        for value, (old, new) in counts_by_key.items():
            if old != new:
                change_type = (
                    "changed" if old and new else "removed" if old else "added"
                )
                differing = [
                    name
                    for i, name in enumerate(columns)
                    if {r[i] for r in old} != {r[i] for r in new}
                ]
                counts = ((old - new).total(), (new - old).total())
                changed_cols = sorted(differing) if old and new else []
                expected.append(
                    (
                        report,
                        None if value is None else str(value),
                        change_type,
                        *counts,
                        changed_cols,
                    )
                )
                unmatched_rows += [("old", *row) for row in (old - new).elements()]
                unmatched_rows += [("new", *row) for row in (new - old).elements()]
        diff_df = spark.read.parquet(
            f"{get_current_version_path(spark, tmp_path / 'out')}/differences/{report}"
        )
        assert_same_rows(map(round_floats, diff_df.collect()), unmatched_rows)
    assert expected
    assert_same_rows(result, expected)


@pytest.fixture
def subscribers(tmp_path) -> str:
    customers = [
        (i, name, None, f" {9 - i}@Mail.example")
        for i, name in enumerate(EDGE_CASE_NAMES)
    ]
    customers += [
        (10 + i, None, None, email)
        for i, email in enumerate([None, "a@b@c", "@b", "a b@c", "a@b\n"])
    ]
    customers += [(20, "Al", "Roe", "broken"), (21, "Al", "Roe", "al@1")]
    customers += [(22, "al", "roe", "al@2"), (23, "AL", "ROE", "a@3")]
    return write_source_tables(
        tmp_path / "in",
        customer_data=customers,
        customer_address=[
            (customer_id, customer_id, "Gary", "IN") for customer_id, *_ in customers
        ],
        customer_survey=[
            (customer_id, 2 if customer_id == 21 else 1, True)
            for customer_id, *_ in customers
        ],
        us_cities=[("Gary", "IN", None)],
        recipe_tags=[(1, "soup"), (2, "rare")],
        recipe=[("r", ' Soup, "hot"', ["soup"])],
    )


def test_mailing_retry_writes_complete_batches_as_standard_csv(
    spark, subscribers, tmp_path
):
    options = {"output": tmp_path / "out", "batch_size": 4}
    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        RuntimeError, match="do not read back"
    ):
        patch.setitem(mailing._CSV_OPTIONS, "ignoreLeadingWhiteSpace", True)
        mailing.prepare_recipe_mailing(spark, subscribers, **options)
    assert not list(tmp_path.rglob("*.csv"))
    result_df = mailing.prepare_recipe_mailing(spark, subscribers, **options).select(
        "customer_id", "status", "batch_no"
    )

    excluded = [
        *((i, "bad_email") for i in (10, 11, 12, 13, 14, 20)),
        (21, "no_recipe"),
        (23, "duplicate"),
    ]
    mailed = [*((i, "mail", (9 - i) // 4 + 1) for i in range(10)), (22, "mail", 3)]
    assert_same_rows(result_df, mailed + [(*row, None) for row in excluded])
    folder = Path(get_current_version_path(spark, tmp_path / "out"))
    assert_same_rows(
        spark.read.parquet(str(folder / "not_mailed")).select("customer_id", "status"),
        excluded,
    )
    names = []
    for batch in (1, 2, 3):
        (path,) = folder.glob(f"batches/batch_no={batch}/*.csv")
        with path.open(encoding="utf-8", newline="") as csv_file:
            header, *rows = csv.reader(csv_file, strict=True)
        assert header == mailing.MESSAGE_COLUMNS
        names += [row[2] for row in rows]
    assert names == [*(name or "" for name in reversed(EDGE_CASE_NAMES)), "al"]
    batches_df = mailing.read_batches(spark, str(folder / "batches"))
    assert_same_rows(
        batches_df.filter("customer_id < 10").select("customer_id", "first_name"),
        enumerate(EDGE_CASE_NAMES),
    )


def test_extract_matches_python_reference(spark, sample, tmp_path):
    def pseudonymize(prefix: str, value: object) -> str | None:
        return (
            None
            if value is None
            else hmac.digest(
                b"made-up secret", f"{prefix}:{value}".encode(), "sha256"
            ).hex()
        )

    pseudonyms = {
        customer: pseudonymize("customer", customer)
        for customer, *_ in run_sql(sample, "FROM customer_data")
    }
    addresses_sql = """SELECT customer_id, city, state FROM cleaned_addresses SEMI JOIN lookup_rows USING (city, state)
        ORDER BY address_id DESC"""
    addresses = run_sql(sample, addresses_sql, "cleaned_addresses", "lookup_rows")
    locations = {
        customer: (city, state)
        for customer, city, state in addresses
        if customer in pseudonyms
    }
    city_counts = Counter(locations.values())
    state_counts = Counter(
        state for city, state in locations.values() if city_counts[city, state] < 10
    )
    generalized = {
        (city, state): (None, state)
        for city, state in city_counts
        if state_counts[state] >= 10
    }
    generalized |= {
        location: location for location, count in city_counts.items() if count >= 10
    }
    answers = [
        (pseudonyms.get(customer), *rest)
        for customer, *rest in run_sql(sample, "FROM customer_survey")
    ]
    events = run_sql(
        sample,
        "SELECT customer_id, session_id, day, event, recipe_id FROM typed_events",
        "typed_events",
    )
    events = [
        (pseudonyms.get(customer), pseudonymize("session", session), *rest)
        for customer, session, *rest in events
    ]
    row_counts = [Counter(row[0] for row in rows) for rows in (answers, events)]
    masked_locations = {
        key: generalized.get(locations.get(key), (None, None)) for key in pseudonyms
    }
    key_rows = [
        (key, token, *masked_locations[key], *(counts[token] for counts in row_counts))
        for key, token in pseudonyms.items()
    ]
    assert (
        len({(city is None, state is None) for _, _, city, state, _, _ in key_rows})
        == 3
    )

    assert_same_rows(
        extract.export_pseudonymous_extract(
            spark, sample, output=tmp_path, secret="made-up secret"
        ),
        key_rows,
    )
    folder = get_current_version_path(spark, tmp_path)
    expected = {
        "extract/customers": [row[1:4] for row in key_rows],
        "extract/survey": answers,
        "extract/events": events,
    }
    for name, rows in (expected | {"private/keys": key_rows}).items():
        assert_same_rows(spark.read.parquet(f"{folder}/{name}"), rows)
    assert not any(
        b"made-up secret" in path.read_bytes()
        for path in tmp_path.rglob("*")
        if path.is_file()
    )


def test_extract_violating_k_anonymity_is_not_published(
    spark, subscribers, tmp_path, monkeypatch
):
    small_group_df = spark.range(3).selectExpr(
        "id as customer_id", "'GARY' as city", "'IN' as state"
    )
    monkeypatch.setattr(
        extract, "_released_homes", lambda tables, min_customers: small_group_df
    )
    with pytest.raises(RuntimeError, match="withheld"):
        extract.export_pseudonymous_extract(spark, subscribers, output=tmp_path / "out")
    assert not list((tmp_path / "out").rglob("*.parquet"))
