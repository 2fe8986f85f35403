"""Source table schemas, with batch and streaming readers."""

from __future__ import annotations

import os
from collections.abc import Iterable, Mapping

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from pantrylens.functions.numbers import whole_number
from pantrylens.functions.payload import variant_to_json
from pantrylens.sources.folders import Folder

TABLE_COLUMNS: dict[str, dict[str, str]] = {
    "customer_data": {
        "customer_id": "bigint",
        "first_name": "string",
        "last_name": "string",
        "email": "string",
    },
    "customer_address": {
        "address_id": "bigint",
        "customer_id": "bigint",
        "customer_city": "string",
        "customer_state": "string",
    },
    "customer_survey": {
        "customer_id": "bigint",
        "tag_id": "bigint",
        "is_active": "boolean",
    },
    "recipe": {
        "recipe_id": "string",
        "recipe_name": "string",
        "tag_list": "array<string>",
    },
    "recipe_tags": {"tag_id": "bigint", "tag_property": "string"},
    "supplier_info": {
        "supplier_id": "bigint",
        "supplier_name": "string",
        "supplier_city": "string",
        "supplier_state": "string",
    },
    "us_cities": {
        "city_name": "string",
        "state_abbr": "string",
        "geo_location": "string",
    },
    "website_activity": {
        "event_id": "bigint",
        "session_id": "string",
        "event_timestamp": "timestamp_ntz",
        "event_details": "string",
        "customer_id": "bigint",
    },
    "customer": {"c_custkey": "bigint", "c_mktsegment": "string"},
    "orders": {
        "o_orderkey": "bigint",
        "o_custkey": "bigint",
        "o_orderdate": "timestamp_ntz",
        "o_orderpriority": "string",
    },
    "lineitem": {
        "l_orderkey": "bigint",
        "l_partkey": "bigint",
        "l_quantity": "double",
        "l_extendedprice": "double",
    },
}

# Join keys from events to customers and recipes. The five reports do not require them.
OPTIONAL_COLUMNS = {("recipe", "recipe_id"), ("website_activity", "customer_id")}

# Source types that can be cast to each declared type on read.
_INTEGER_TYPES = {"tinyint", "smallint", "int", "bigint"}
_NUMERIC_CASTABLE_TYPES = _INTEGER_TYPES | {"decimal", "float", "double", "string"}
_ALLOWED_SOURCE_TYPES = {
    "bigint": _NUMERIC_CASTABLE_TYPES,
    "double": _NUMERIC_CASTABLE_TYPES,
    "string": _INTEGER_TYPES | {"variant"},
    "timestamp_ntz": {"date", "timestamp", "string"},
}

# Schema inference triggers a Spark job, so schemas are cached by path until ``Folder.stamp()`` changes.
_SCHEMA_CACHE: dict[str, tuple[tuple[int, int], StructType]] = {}

Source = str | os.PathLike | Mapping[str, DataFrame | str]


class SchemaError(ValueError):
    """Raised when a source table or required column is missing, or a column has an incompatible type."""


class Tables:
    """Provides access to a job's source tables by name.

    ``source`` is either a folder with a Parquet file or folder ``<name>.parquet`` per table, or a
    mapping from table names to DataFrames or to names in Spark's catalog (``sales.orders``).
    """

    def __init__(self, spark: SparkSession, source: Source):
        self._spark = spark
        self._source = source

    def __getitem__(self, name: str) -> DataFrame:
        """Return the table's declared columns, cast to their declared types. Values that fail the cast become null.

        Raises :class:`SchemaError` if the table or a required column is missing, or if a column's type cannot be cast.
        """
        return _conform_to_schema(name, self.as_stored(name))

    def as_stored(self, name: str) -> DataFrame:
        """Return the raw table with its original schema."""
        try:
            if not isinstance(self._source, Mapping):
                return _read_parquet(Folder(self._spark, self.path(name)))
            table = self._source[name]
            return self._spark.table(table) if isinstance(table, str) else table
        except (AnalysisException, FileNotFoundError, KeyError) as error:
            raise SchemaError(f"{name} cannot be read ({error})") from error

    def stream(self, name: str, files_per_batch: int | None = None) -> DataFrame:
        """Read the table as a stream that picks up new files in its folder. An empty folder uses the declared schema."""
        reader = self._spark.readStream
        if files_per_batch:
            reader = reader.option("maxFilesPerTrigger", files_per_batch)
        if isinstance(self._source, Mapping):
            table = self._source[name]
            return _conform_to_schema(
                name, reader.table(table) if isinstance(table, str) else table
            )
        has_files = Folder(self._spark, self.path(name)).names()
        reader = reader.schema(
            self.as_stored(name).schema if has_files else get_schema_ddl(name)
        )
        # The streaming file source rejects a path to a single file, but accepts a glob that matches one.
        return _conform_to_schema(name, reader.parquet(self.path("{" + name + "}")))

    def require(self, names: Iterable[str]) -> None:
        """Validate the named tables and report any failures in a single :class:`SchemaError`."""
        errors = []
        for name in names:
            try:
                self[name]
            except SchemaError as error:
                errors.append(str(error))
        if errors:
            raise SchemaError("; ".join(errors))

    def path(self, name: str) -> str:
        """Return the table's path within the source folder."""
        return f"{os.fspath(self._source).rstrip('/')}/{name}.parquet"


def get_schema_ddl(name: str) -> str:
    """Return the declared schema of a source table as a DDL string."""
    return ", ".join(
        f"{column} {dtype}" for column, dtype in TABLE_COLUMNS[name].items()
    )


def _read_parquet(folder: Folder) -> DataFrame:
    if not folder.exists():
        raise FileNotFoundError(f"{folder.path} does not exist")
    stamp = folder.stamp()
    cached_stamp, schema = _SCHEMA_CACHE.get(folder.path, (None, None))
    if stamp == cached_stamp:
        return folder.spark.read.schema(schema).parquet(folder.path)
    df = folder.spark.read.parquet(folder.path)
    _SCHEMA_CACHE[folder.path] = stamp, df.schema
    return df


def _conform_to_schema(name: str, df: DataFrame) -> DataFrame:
    source_types = {column.lower(): dtype for column, dtype in df.dtypes}
    columns, errors = [], []
    for column, declared_type in TABLE_COLUMNS[name].items():
        source_type = source_types.get(column, "missing")
        if source_type == declared_type:
            columns.append(column)
        elif source_type == "void" or source_type.partition("(")[
            0
        ] in _ALLOWED_SOURCE_TYPES.get(declared_type, ()):
            columns.append(
                _cast_to_declared_type(F.col(column), source_type, declared_type).alias(
                    column
                )
            )
        elif column in source_types or (name, column) not in OPTIONAL_COLUMNS:
            errors.append(f"{name}.{column} is {source_type}, expected {declared_type}")
    if errors:
        raise SchemaError("; ".join(errors))
    return df.select(*columns)


def _cast_to_declared_type(
    column: Column, source_type: str, declared_type: str
) -> Column:
    if source_type == "variant":
        return variant_to_json(column)
    # Cast floats via string to preserve their decimal representation.
    column = column.cast("string") if source_type == "float" else column
    return (
        whole_number(column)
        if declared_type == "bigint"
        else column.try_cast(declared_type)
    )
