"""Test alternative source column types, catalog tables, and customer account purges and merges."""

from __future__ import annotations

from datetime import date, datetime
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from pantrylens import plain_sql
from pantrylens.plans.activity.daily import report_daily_activity
from pantrylens.plans.activity.payloads import parse_events
from pantrylens.plans.customers.accounts import (
    merge_duplicate_accounts,
    purge_deleted_accounts,
)
from pantrylens.plans.operations.loading import store_variant_events
from pantrylens.plans.operations.named_tables import (
    SOURCE_TABLE_NAMES,
    register_external_table,
    reports_from_named_tables,
)
from pantrylens.plans.operations.publish import REPORTS
from pantrylens.plans.orders.deliveries import load_order_deliveries
from pantrylens.plans.orders.top_lines import report_urgent_top_parts
from pantrylens.sources import SchemaError, Tables, sinks
from pantrylens.streaming.events import stream_daily_activity
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    create_df,
    collect_rows,
    write_source_tables,
)


def cast_columns(df, **types):
    return df.withColumns(
        {
            name: F.col(name).try_cast(data_type)
            for name, data_type in types.items()
            if name in df.columns
        }
    )


@pytest.mark.parametrize(
    ("key", "amount", "moment"),
    [
        ("decimal(38,0)", "decimal(15,2)", "date"),
        ("string", "string", "string"),
        ("int", "double", "timestamp"),
    ],
)
def test_order_report_is_independent_of_source_column_types(
    spark, sample, tmp_path, key, amount, moment
):
    types = dict.fromkeys(
        ["c_custkey", "o_orderkey", "o_custkey", "l_orderkey", "l_partkey"], key
    )
    types |= {"l_quantity": amount, "l_extendedprice": amount, "o_orderdate": moment}
    for name in ("customer", "orders", "lineitem"):
        cast_columns(Tables(spark, sample)[name], **types).write.parquet(
            str(tmp_path / f"{name}.parquet")
        )
    assert_matches_sql(
        report_urgent_top_parts(spark, tmp_path),
        sample,
        plain_sql.build_statement("report_urgent_top_parts"),
    )


@pytest.mark.parametrize("job", [report_daily_activity, stream_daily_activity])
def test_missing_column_after_overwrite_raises_schema_error(
    spark, awkward, tmp_path, job
):
    activity_df = Tables(spark, awkward)["website_activity"]
    path = str(tmp_path / "website_activity.parquet")
    activity_df.write.parquet(path)
    Tables(spark, tmp_path).require(["website_activity"])
    activity_df.withColumnRenamed("event_details", "details").write.mode(
        "overwrite"
    ).parquet(path)
    with pytest.raises(SchemaError, match="website_activity.event_details is missing"):
        job(spark, tmp_path)


def test_deliveries_load_into_one_typed_table(spark, tmp_path):
    def create_delivery(
        key_type: str, amount_type: str, date_type: str, orders: list, line_items: list
    ) -> dict:
        return {
            "orders": create_df(
                spark,
                f"o_orderkey {key_type}, o_custkey {key_type}, o_orderdate {date_type}, o_orderpriority string",
                orders,
            ),
            "lineitem": create_df(
                spark,
                f"l_orderkey {key_type}, l_partkey {key_type}, l_quantity {amount_type}, l_extendedprice {amount_type}",
                line_items,
            ),
        }

    large_key, leap_day = 2**62 + 1, date(2024, 2, 29)
    decimal_line_items = 2 * [(1, 10**30, Decimal("-2.50"), Decimal(10**8))] + [
        (99, 1, 1, 1)
    ]
    deliveries = {
        1: create_delivery(
            "decimal(38,0)",
            "decimal(15,2)",
            "date",
            [(1, None, leap_day, " low")],
            decimal_line_items,
        ),
        2: create_delivery(
            *3 * ["string"],
            [(str(large_key), "7", "2024-02-29 23:59:59", None)],
            [(str(large_key), "3", "0.5", "1.005")],
        ),
    }
    invalid_delivery = deliveries[2] | {
        "lineitem": deliveries[2]["lineitem"].drop("l_quantity")
    }
    with pytest.raises(SchemaError, match="delivery 3: lineitem.l_quantity is missing"):
        load_order_deliveries(
            spark, deliveries | {3: invalid_delivery}, output=tmp_path
        )
    assert not any(tmp_path.iterdir())

    expected = 2 * [(1, 1, None, " low", leap_day, None, -3, None)] + [
        (2, large_key, 7, None, leap_day, 3, 1, Decimal("1.01"))
    ]
    assert_same_rows(
        load_order_deliveries(spark, deliveries, output=tmp_path), expected
    )
    assert_same_rows(spark.read.parquet(str(tmp_path / "order_lines")), expected)


def test_variant_fields_are_extracted_only_when_type_matches(spark, tmp_path):
    # These payloads are synthetic.
    expected = {
        '{"results":3,"fatal":false,"previous":{"recipe_id":"r"},"recipe_id":12}': (
            "object",
            None,
            "12",
            3,
            False,
            "r",
        ),
        '{"results":"3","fatal":"true","previous":{"recipe_id":5},"event":" A"}': (
            "object",
            " A",
            *4 * [None],
        ),
        '{"results":3.0,"fatal":1,"previous":"r","Event":"x"}': ("object", *5 * [None]),
        '{"results":9223372036854775808,"event":"a","event":"a"}': (
            "object",
            "a",
            *4 * [None],
        ),
        '[{"results":3}]': ("array", *5 * [None]),
        **dict.fromkeys(["null", ' "text" ', "7"], ("scalar", *5 * [None])),
        **dict.fromkeys([None, "", "1,2", "{} {}", '{"a":'], (None,) * 6),
    }
    source = write_source_tables(
        tmp_path,
        website_activity=[
            (n, None, None, payload, None) for n, payload in enumerate(expected)
        ],
    )
    result_df = store_variant_events(spark, source).drop(
        "session_id", "event_timestamp"
    )
    assert_same_rows(
        result_df,
        [(event_id, *fields) for event_id, fields in enumerate(expected.values())],
    )


def test_daily_report_accepts_variant_table(spark, awkward, tmp_path):
    store_variant_events(spark, awkward, output=tmp_path)
    assert (
        dict(Tables(spark, tmp_path).as_stored("website_activity").dtypes)[
            "event_details"
        ]
        == "variant"
    )
    assert_matches_sql(
        report_daily_activity(spark, tmp_path),
        awkward,
        plain_sql.build_statement("report_daily_activity"),
    )


def test_variant_conversion_preserves_oversized_integers_and_session_config(
    spark, tmp_path
):
    # These payloads are synthetic.
    digits = "1234567890" * 4
    payloads = [
        f'{{"note":"a \\": {digits}","recipe_id": {digits},"event":-{digits},"previous":{{"recipe_id":{digits}}}}}',
        f'{{"recipe_id":"id: {digits}","weight":{digits}.5,"event":{digits[:38]}}}',
        f'{{"recipe_id":0{digits}}}',
    ]
    source = write_source_tables(
        tmp_path,
        website_activity=[
            (n, None, None, payload, None) for n, payload in enumerate(payloads)
        ],
    )
    original_conf = spark.conf.getAll
    result_df = store_variant_events(spark, source, output=tmp_path / "out")
    assert spark.conf.getAll == original_conf
    expected = [
        (0, f"-{digits}", digits),
        (1, digits[:38], f"id: {digits}"),
        (2, None, None),
    ]
    for events_df in (
        result_df,
        parse_events(spark, source),
        parse_events(spark, tmp_path / "out"),
    ):
        assert_same_rows(events_df.select("event_id", "event", "recipe_id"), expected)
    assert result_df.filter("previous_recipe_id is not null").isEmpty()


def test_catalog_tables_reflect_latest_run_to_same_output(
    spark, awkward, empty, tmp_path
):
    reports_from_named_tables(spark, empty, output=tmp_path)
    reports_from_named_tables(spark, awkward, output=tmp_path)
    files = set(tmp_path.rglob("*"))
    counts_df = reports_from_named_tables(spark, awkward, output=tmp_path)
    assert set(tmp_path.rglob("*")) == files
    for report in REPORTS:
        assert_matches_sql(
            spark.table(f"reports.{report}"), awkward, plain_sql.build_statement(report)
        )
    tables = {
        name: Tables(spark, awkward).as_stored(table)
        for table, name in SOURCE_TABLE_NAMES.items()
    }
    tables |= {
        f"reports.{report}": spark.table(f"reports.{report}") for report in REPORTS
    }
    expected = []
    for name, df in tables.items():
        rows = df.collect()
        expected += [
            (name, column, len(rows), sum(row[column] is None for row in rows))
            for column in df.columns
        ]
    assert_same_rows(counts_df, expected)


def test_register_external_table_does_not_replace_managed_table(spark, awkward):
    spark.range(3).write.saveAsTable("default.owned")
    with pytest.raises(FileExistsError):
        register_external_table(spark, "default.owned", f"{awkward}/recipe.parquet")
    assert spark.table("default.owned").count() == 3


def test_interrupted_purge_resumes_with_same_tables_and_audit(spark, tmp_path):
    retained_events = [
        (1, "shared", None, None, 1),
        (2, None, None, None, None),
        (3, "other", None, None, None),
    ]
    purged_events = [
        (4, "shared", None, None, 9),
        (5, "shared", None, None, 8),
        (6, None, None, None, 8),
    ]
    source = write_source_tables(
        tmp_path / "in",
        customer_data=[(1, None, None, None)],
        customer_address=[(1, 1, "A", None), (2, None, "B", None), (3, 9, "C", None)],
        customer_survey=[(7, 1, True), (7, 1, True), (1, 1, None)],
        website_activity=retained_events
        + purged_events
        + 2 * [(7, "shared", None, None, None)],
    )
    output = tmp_path / "out"
    original_write = sinks.write_atomically

    def fail_on_activity_write(df, parent, name):
        if name == "website_activity.parquet":
            raise OSError("stopped by the test")
        original_write(df, parent, name)

    with pytest.MonkeyPatch.context() as patch, pytest.raises(OSError):
        patch.setattr(sinks, "write_atomically", fail_on_activity_write)
        purge_deleted_accounts(spark, source, output=output)
    expected_audit = [(7, 0, 2, 0, 0), (8, 0, 0, 2, 2), (9, 1, 0, 1, 0)]
    assert_same_rows(
        purge_deleted_accounts(spark, source, output=output), expected_audit
    )
    assert_same_rows(spark.read.parquet(str(output / "audit")), expected_audit)

    output_tables = {
        name: Tables(spark, output)[name]
        for name in ("customer_address", "customer_survey", "website_activity")
    }
    assert_same_rows(
        output_tables["customer_address"], [(1, 1, "A", None), (2, None, "B", None)]
    )
    assert_same_rows(output_tables["customer_survey"], [(1, 1, None)])
    assert_same_rows(output_tables["website_activity"], retained_events)
    assert not collect_rows(
        purge_deleted_accounts(
            spark,
            output_tables | {"customer_data": Tables(spark, source)["customer_data"]},
        )
    )


def test_merge_reassigns_all_rows_to_first_account(spark, tmp_path):
    # The names and emails are synthetic.
    noon = datetime(2024, 1, 1, 12)
    source = write_source_tables(
        tmp_path / "in",
        customer_data=[
            (1, " ", None, " Al@x.example"),
            (2, " al ", "Roe", "al@x.example"),
            (3, "Bo", None, None),
        ],
        customer_address=[
            (5, 2, "gary ", None),
            (6, 1, "Gary", None),
            (7, 1, "Gary", "IN"),
            (8, 9, "A", "B"),
            (9, 9, "A", "B"),
        ],
        customer_survey=[
            (1, None, False),
            (2, None, True),
            (2, 4, False),
            (1, 4, None),
            *2 * [(None, 4, True)],
        ],
        website_activity=[
            *2 * [(1, "s", noon, "{}", 2)],
            (2, "s", noon, "{}", 1),
            (3, "s", noon, "{}", 9),
        ],
    )
    for _ in range(2):
        merged_df = merge_duplicate_accounts(spark, source, output=tmp_path / "out")
        assert_same_rows(
            merged_df,
            [
                (1, 2, "al", "Roe", "Al@x.example", 2, 1, 2),
                (3, 1, "Bo", None, None, 0, 0, 0),
            ],
        )
    output_tables = Tables(spark, tmp_path / "out")
    assert_same_rows(
        spark.read.parquet(str(tmp_path / "out" / "account_map")),
        [(1, 1), (2, 1), (3, 3)],
    )
    assert_same_rows(
        output_tables["customer_data"],
        [(1, "al", "Roe", "Al@x.example"), (3, "Bo", None, None)],
    )
    assert_same_rows(
        output_tables["customer_address"],
        [
            (5, 1, "gary ", None),
            (7, 1, "Gary", "IN"),
            (8, 9, "A", "B"),
            (9, 9, "A", "B"),
        ],
    )
    assert_same_rows(
        output_tables["customer_survey"],
        [(1, None, True), (1, 4, False), *2 * [(None, 4, True)]],
    )
    assert_same_rows(
        output_tables["website_activity"].select("event_id", "customer_id"),
        [(1, 1), (1, 1), (2, 1), (3, 9)],
    )


def test_merge_preserves_extra_columns_from_first_account(spark, empty, tmp_path):
    # The emails are synthetic.
    schema = "tier string, customer_id bigint, first_name string, last_name string, email string"
    accounts_df = create_df(
        spark,
        schema,
        [
            ("gold", 1, None, None, "a@x.example"),
            ("free", 2, "Al", None, "a@x.example"),
        ],
    )
    source = {name: Tables(spark, empty)[name] for name in SOURCE_TABLE_NAMES} | {
        "customer_data": accounts_df
    }
    merge_duplicate_accounts(spark, source, output=tmp_path)
    assert collect_rows(Tables(spark, tmp_path).as_stored("customer_data")) == [
        ("gold", 1, "Al", None, "a@x.example")
    ]
