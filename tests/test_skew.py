"""Test that AQE splits skewed joins when broadcasts are disabled and one city, tag, customer or order has half the rows."""

from __future__ import annotations

import re
from fractions import Fraction

import pytest
from pyspark.sql import functions as F

from pantrylens.catalog import jobs
from pantrylens.operators import similarity
from pantrylens.sources import Tables
from pantrylens.sources.scratch import materialize
from pantrylens.sources.tables import TABLE_COLUMNS
from tests.support import physical_plan, settings

# Large-cluster thresholds, scaled down for tables of a few thousand rows.
LOW_THRESHOLD_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": -1,
    "spark.sql.shuffle.partitions": 32,
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": 2,
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
    # AQE splits a partition by map task, so the upstream stage must not be coalesced to a single task.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k",
}

# Table name -> (column hashed to select about half the rows, hot key values assigned to those rows).
HOT_VALUES = {
    "customer_address": (
        "address_id",
        {"customer_city": "Arlington", "customer_state": "TX"},
    ),
    "customer_survey": ("customer_id", {"tag_id": 25}),
    "website_activity": ("event_id", {"customer_id": 1000}),
    "lineitem": ("l_partkey", {"l_orderkey": 1}),
}


@pytest.fixture(scope="module")
def skewed(spark, sample):
    tables = {name: Tables(spark, sample)[name] for name in TABLE_COLUMNS}
    for name, (hash_column, values) in HOT_VALUES.items():
        is_hot = F.xxhash64(hash_column) > 0
        skewed_columns = {
            column: F.when(is_hot, value).otherwise(F.col(column))
            for column, value in values.items()
        }
        tables[name] = materialize(
            tables[name].withColumns(skewed_columns).repartition(4)
        )
    return tables


@pytest.mark.parametrize(
    ("name", "hot_key"),
    [
        ("report_nearest_supplier", "city"),
        ("report_recipe_suggestion", "city"),
        ("report_recipe_suggestion", "tag_id"),
        ("report_regional_customers", "city"),
        ("report_urgent_top_parts", "l_orderkey"),
        ("customer_eligibility", "city"),
        ("nearest_three_suppliers", "city"),
        ("preference_view_match", "customer_id"),
    ],
)
def test_all_joins_on_hot_key_use_skew_join(spark, skewed, name, hot_key):
    with settings(spark, LOW_THRESHOLD_CONF):
        result_df = jobs()[name](spark, skewed)
        result_df.collect()
    final_plan = physical_plan(result_df).split("== Initial Plan ==")[0]
    skew_flags = re.findall(rf"SortMergeJoin(\S*) \[{hot_key}#", final_plan)
    assert skew_flags and set(skew_flags) == {"(skew=true)"}


def test_join_on_hot_signature_uses_skew_join(spark):
    tags_expr = (
        "if(id % 20 = 0, array(1L, 2L, 3L, 4L), sequence(10 * id, 10 * id + 3)) as tags"
    )
    sets_df = materialize(
        spark.range(1, 8000, numPartitions=4).selectExpr("id as number", tags_expr)
    )
    with settings(spark, LOW_THRESHOLD_CONF | {"spark.sql.shuffle.partitions": 128}):
        candidates_df = similarity._candidates(sets_df, Fraction(1))
        assert candidates_df.toArrow().num_rows == 399 * 398 // 2
    assert "SortMergeJoin(skew=true) [signature#" in physical_plan(candidates_df)
