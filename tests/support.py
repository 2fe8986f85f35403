"""Helpers for building small tables and comparing results."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from decimal import ROUND_HALF_UP, Decimal
from pathlib import Path
from unittest.mock import patch

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from pantrylens import plain_sql
from pantrylens.sources.tables import TABLE_COLUMNS, get_schema_ddl

DUCKDB_TYPES = {
    "bigint": "BIGINT",
    "int": "INTEGER",
    "string": "VARCHAR",
    "timestamp_ntz": "TIMESTAMP",
    "array<string>": "VARCHAR[]",
}


def create_arrow_table(schema: str, rows: Iterable[Sequence]) -> pa.Table:
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    return pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row, strict=True)) for row in rows], arrow_schema
    )


def create_df(spark: SparkSession, schema: str, rows: Iterable[Sequence]) -> DataFrame:
    return spark.createDataFrame(
        create_arrow_table(schema, rows), StructType.fromDDL(schema)
    )


def write_source_tables(folder: Path, **tables: Iterable[Sequence]) -> str:
    """Write all source tables to ``folder`` as Parquet; omitted tables are written empty."""
    folder.mkdir(parents=True, exist_ok=True)
    for name in TABLE_COLUMNS:
        pq.write_table(
            create_arrow_table(get_schema_ddl(name), tables.get(name, [])),
            folder / f"{name}.parquet",
        )
    return str(folder)


def collect_rows(result: DataFrame) -> list[tuple]:
    """Collect the rows as tuples, preserving their order."""
    return [tuple(row) for row in result.collect()]


def collect_sorted_rows(result: DataFrame | Iterable[Sequence]) -> list[tuple]:
    """Collect the rows as tuples and sort them, nulls last."""
    rows = collect_rows(result) if isinstance(result, DataFrame) else map(tuple, result)
    return sorted(rows, key=lambda row: [_sort_key(value) for value in row])


def connect_duckdb(folder: str) -> duckdb.DuckDBPyConnection:
    connection = duckdb.connect()
    for path in Path(folder).glob("*.parquet"):
        connection.read_parquet(
            str(path / "*.parquet" if path.is_dir() else path)
        ).create_view(path.stem)
    return connection


def run_sql(folder: str, sql: str, *statement_names: str) -> list[tuple]:
    """Materialize the named ``plain_sql`` statements, then run ``sql`` over them and the tables in ``folder``."""
    connection = connect_duckdb(folder)
    for name in statement_names:
        connection.sql(plain_sql.build_statement(name)).create(name)
    return connection.sql(sql).fetchall()


def assert_same_rows(
    actual: DataFrame | Iterable[Sequence], expected: DataFrame | Iterable[Sequence]
) -> None:
    """Assert that the rows match, including duplicates, in any order and within a floating-point tolerance."""
    actual = collect_sorted_rows(actual)
    expected = collect_sorted_rows(expected)
    for got, wanted in zip(actual, expected):
        assert len(got) == len(wanted) and all(
            map(_values_match, got, wanted)
        ), f"{got} instead of {wanted}"
    assert len(actual) == len(expected)


def assert_matches_sql(result: DataFrame, folder: str, sql: str) -> None:
    """Assert that ``result`` has the same schema and rows as ``sql`` run in DuckDB over the tables in ``folder``."""
    expected = connect_duckdb(folder).sql(sql)
    columns = [
        (name, DUCKDB_TYPES.get(dtype, dtype.upper())) for name, dtype in result.dtypes
    ]
    assert columns == list(zip(expected.columns, map(str, expected.types)))
    assert_same_rows(result, expected.fetchall())


def physical_plan(result: DataFrame) -> str:
    return result._jdf.queryExecution().executedPlan().toString()


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, object]) -> Iterator[None]:
    """Temporarily override Spark session config, restoring the previous values on exit."""
    previous = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, str(value))
    try:
        yield
    finally:
        for key, value in previous.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


@contextmanager
def written_tables() -> Iterator[list[DataFrame]]:
    """Capture the DataFrames written to Parquet inside the ``with`` block."""
    original_write = DataFrameWriter.parquet
    written_dfs = []

    def capture_and_write(writer: DataFrameWriter, path: str) -> None:
        written_dfs.append(writer._df)
        original_write(writer, path)

    with patch.object(DataFrameWriter, "parquet", capture_and_write):
        yield written_dfs


def measure_shuffle_megabytes(job: Callable[[], DataFrame]) -> float:
    """Return a job's total uncompressed shuffle size in MB, across its intermediate tables and its result."""
    return _sum_plan_metric(job, "Exchange", "dataSize") / 1e6


def count_scanned_rows(job: Callable[[], DataFrame]) -> int:
    """Count the rows a job scans from Parquet to compute the tables it writes and its result."""
    return _sum_plan_metric(job, "Scan parquet", "numOutputRows")


def _sum_plan_metric(job: Callable[[], DataFrame], operator: str, metric: str) -> int:
    original_write = DataFrameWriter.parquet
    metric_values = []

    def collect_metrics(df: DataFrame) -> None:
        execution = df._jdf.queryExecution()
        execution.toRdd().count()
        stack = [execution.executedPlan()]
        while stack:
            node = stack.pop()
            name, children = node.nodeName(), node.children()
            stack += [children.apply(index) for index in range(children.size())]
            if name == "AdaptiveSparkPlan":
                stack.append(node.executedPlan())
            elif name.endswith("QueryStage"):
                stack.append(node.plan())
            elif name.startswith(operator):
                metric_values.append(node.metrics().apply(metric).value())

    def write_and_measure(writer: DataFrameWriter, path: str) -> None:
        original_write(writer, path)
        collect_metrics(writer._df)

    with patch.object(DataFrameWriter, "parquet", write_and_measure):
        collect_metrics(job())
    return sum(metric_values)


def unit_vector(point: Sequence[float]) -> tuple[float, float, float]:
    lon, lat = map(math.radians, point)
    return math.cos(lat) * math.cos(lon), math.cos(lat) * math.sin(lon), math.sin(lat)


def reference_distance_miles(start: Sequence[float], end: Sequence[float]) -> Decimal:
    """Return great-circle miles between two (lon, lat) points, using a different formula from the library's."""
    angle = 2 * math.asin(min(1.0, math.dist(unit_vector(start), unit_vector(end)) / 2))
    return Decimal(angle * 6371008.8 * 0.000621371).quantize(
        Decimal("0.01"), ROUND_HALF_UP
    )


def _sort_key(value: object) -> tuple:
    return (value is None, round(value, 6) if isinstance(value, float) else value)


def _values_match(got: object, wanted: object) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-9)
    return got == wanted
