"""The ``warc`` data source, for reading and writing web archives.

The reader plans partitions of roughly equal size: small files are grouped, and large compressed files can be split.
Predicates on the record type and other header columns are pushed down: headers are parsed first, and blocks are
decoded only for matching records. No blocks are decoded if the schema has no ``payload`` column. Paths may be on any
file system supported by PyArrow.
"""

from __future__ import annotations

import io
import operator
import os
import uuid
import zlib
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from itertools import chain
from typing import NamedTuple

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import datasource as ds
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from pantrylens.llm.corpus import limit_arrow_batch_size
from pantrylens.llm.warc_records import (
    WarcRecord,
    WarcError,
    encode_record,
    extract_payload,
    read_range,
)

# Columns included in every read, mapped to their WARC header names.
HEADER_COLUMNS = {
    "record_type": "warc-type",
    "record_id": "warc-record-id",
    "date": "warc-date",
    "target_uri": "warc-target-uri",
    "refers_to": "warc-refers-to",
    "payload_digest": "warc-payload-digest",
    "content_type": "content-type",
}

_BATCH_BYTES = 4 << 20
_ROW_BYTES = 1024

_COMPARISONS = {
    ds.EqualTo: operator.eq,
    ds.GreaterThan: operator.gt,
    ds.GreaterThanOrEqual: operator.ge,
    ds.LessThan: operator.lt,
    ds.LessThanOrEqual: operator.le,
    ds.StringStartsWith: str.startswith,
    ds.StringEndsWith: str.endswith,
    ds.StringContains: operator.contains,
}


def read_warc(
    spark: SparkSession,
    path: str | os.PathLike,
    where: Column | str = "true",
    payloads: bool = True,
    headers: Sequence[str] = (),
    partition_bytes: int = 32 << 20,
    split: bool = False,
) -> DataFrame:
    """Read an archive, or all ``.warc`` and ``.warc.gz`` files under a directory, as one row per record.

    The schema has the ``HEADER_COLUMNS``, ``content_length``, ``file``, ``offset``, a map of all ``headers``, and
    ``payload`` unless ``payloads`` is false. Each extra header listed in ``headers`` also gets a column: ``Page-ID``
    becomes ``page_id``. Missing headers are null, an empty directory yields no rows, and a corrupt file raises.

    With ``split``, a compressed file larger than ``partition_bytes`` is read by multiple tasks. This raises if a split
    boundary falls inside a payload that is itself a compressed archive; text payloads are unaffected.

    ``where`` is the predicate to push down. Filters on the result are deliberately not pushed down: in Spark 4.1, all
    queries on the same loaded Python source share the most recently pushed predicates, which would drop rows.
    """
    _register_data_source(spark)
    schema = _schema([name.lower().replace("-", "_") for name in headers], payloads)
    reader = spark.read.options(
        partition_bytes=partition_bytes, split=split, push_down=True
    )
    records = reader.load(os.fspath(path), "warc", schema)
    return records.where(where).select(F.inline(F.array(F.struct("*"))))


def write_warc(
    records: DataFrame,
    folder: str | os.PathLike,
    compress: bool = True,
    file_bytes: int = 256 << 20,
) -> None:
    """Append rows of ``headers`` (a map) and ``block`` to a directory, in WARC files of about ``file_bytes``.

    A null block is written as empty. Files stay hidden until all tasks succeed, so task retries leave no duplicates.
    """
    _register_data_source(records.sparkSession)
    writer = records.select("headers", "block").write.format("warc").mode("append")
    with limit_arrow_batch_size(records.sparkSession):
        writer.options(compress=compress, file_bytes=file_bytes).save(os.fspath(folder))


class WarcDataSource(ds.DataSource):
    """Spark data source for WARC files.

    Read options: ``partition_bytes``, ``split`` and ``push_down``. Write options: ``compress`` and ``file_bytes``.
    Set ``push_down`` only if all queries on the loaded source have the same predicates; see :func:`read_warc`.
    """

    @classmethod
    def name(cls) -> str:
        return "warc"

    def schema(self) -> str:
        return _schema([], payloads=True)

    def reader(self, schema: StructType) -> WarcReader:
        partition_bytes = int(self.options.get("partition_bytes", 32 << 20))
        return WarcReader(
            self.options["path"],
            schema,
            partition_bytes,
            self._is_on("split"),
            self._is_on("push_down"),
        )

    def writer(self, schema: StructType, overwrite: bool) -> WarcWriter:
        if overwrite:
            raise ValueError(
                "archives are only added to; write to a new folder instead"
            )
        compress = self._is_on("compress", default=True)
        return WarcWriter(
            self.options["path"],
            compress,
            int(self.options.get("file_bytes", 256 << 20)),
        )

    def _is_on(self, option: str, default: bool = False) -> bool:
        return self.options.get(option, str(default)).lower() == "true"


class _FileRange(NamedTuple):
    file: str
    start: int
    size: int


class WarcReader(ds.DataSourceReader):
    """Reads the WARC records that match the pushed-down predicates."""

    def __init__(
        self,
        path: str,
        schema: StructType,
        partition_bytes: int,
        split: bool = False,
        push_down: bool = True,
    ):
        self._files, self._root = _resolve_path(path)
        self._schema = schema
        self._partition_bytes = partition_bytes
        self._split = split
        self._push = push_down
        self._filters: list[ds.Filter] = []

    def pushFilters(self, filters: list[ds.Filter]) -> Iterable[ds.Filter]:
        """Push down supported predicates on header columns, ``file`` and ``offset``; return the rest to Spark."""
        if self._push:
            self._filters = [
                predicate
                for predicate in filters
                if _get_predicate_column(predicate) not in (None, "headers", "payload")
            ]
        return [predicate for predicate in filters if predicate not in self._filters]

    def partitions(self) -> list[ds.InputPartition]:
        """Prune files using predicates on ``file``, then pack their byte ranges into partitions, largest first."""
        files = [self._files.get_file_info(self._root)]
        if not files[0].is_file:
            listing = self._files.get_file_info(
                fs.FileSelector(self._root, recursive=True)
            )
            files = [
                file for file in listing if file.is_file and _is_archive(file.base_name)
            ]
        file_predicates = [
            predicate
            for predicate in self._filters
            if _get_predicate_column(predicate) == "file"
        ]
        matching_files = [
            file
            for file in files
            if all(
                _evaluate_predicate(predicate, file.path)
                for predicate in file_predicates
            )
        ]
        groups: list[list[_FileRange]] = [[]]
        group_bytes = 0
        for file_range in sorted(
            chain.from_iterable(map(self._ranges, matching_files)),
            key=lambda r: (-r.size, r),
        ):
            if groups[-1] and group_bytes + file_range.size > self._partition_bytes:
                groups.append([])
                group_bytes = 0
            groups[-1].append(file_range)
            group_bytes += file_range.size
        return [ds.InputPartition(group) for group in groups]

    def read(self, partition: ds.InputPartition) -> Iterator[pa.RecordBatch]:
        schema = to_arrow_schema(self._schema)
        rows, batch_bytes = [], 0
        for row in chain.from_iterable(map(self._rows, partition.value)):
            rows.append(row)
            batch_bytes += _ROW_BYTES + len(row.get("payload", b""))
            if batch_bytes >= _BATCH_BYTES:
                yield pa.RecordBatch.from_pylist(rows, schema)
                rows, batch_bytes = [], 0
        if rows:
            yield pa.RecordBatch.from_pylist(rows, schema)

    def _ranges(self, file: fs.FileInfo) -> list[_FileRange]:
        step = (
            self._partition_bytes
            if self._split and file.path.endswith(".gz")
            else max(file.size, 1)
        )
        return [
            _FileRange(file.path, start, min(step, file.size - start))
            for start in range(0, file.size, step)
        ]

    def _rows(self, file_range: _FileRange) -> Iterator[dict[str, object]]:
        file, start, size = file_range
        predicates = [
            (predicate, _get_predicate_column(predicate)) for predicate in self._filters
        ]
        with io.BufferedReader(self._files.open_input_file(file), 1 << 18) as archive:
            try:
                for record in read_range(archive, start, start + size):
                    if all(
                        _evaluate_predicate(
                            predicate, _get_column_value(record, file, column)
                        )
                        for predicate, column in predicates
                    ):
                        yield {
                            column: _get_column_value(record, file, column)
                            for column in self._schema.names
                        }
            except (WarcError, zlib.error) as error:
                raise WarcError(f"{file}: {error}") from error


@dataclass
class _WarcCommitMessage(ds.WriterCommitMessage):
    names: list[str]


class WarcWriter(ds.DataSourceArrowWriter):
    """Stages each task attempt's output in its own hidden files, and publishes those of successful attempts on commit."""

    def __init__(self, path: str, compress: bool, file_bytes: int):
        self._files, self._root = _resolve_path(path)
        self._compress = compress
        self._file_bytes = file_bytes
        self._files.create_dir(self._root)

    def write(self, iterator: Iterator[pa.RecordBatch]) -> _WarcCommitMessage:
        records = (
            encode_record(headers or [], block or b"", self._compress)
            for batch in iterator
            for headers, block in zip(
                batch["headers"].to_pylist(), batch["block"].to_pylist(), strict=True
            )
        )
        names = []
        for first_record in records:
            names.append(uuid.uuid4().hex + (".warc.gz" if self._compress else ".warc"))
            with self._files.open_output_stream(
                self._hidden(names[-1]), compression=None, buffer_size=1 << 20
            ) as file:
                bytes_written = file.write(first_record)
                while bytes_written < self._file_bytes and (
                    record := next(records, None)
                ):
                    bytes_written += file.write(record)
        return _WarcCommitMessage(names)

    def commit(self, messages: list[_WarcCommitMessage]) -> None:
        for name in (name for message in messages for name in message.names):
            self._files.move(self._hidden(name), f"{self._root}/{name}")

    def abort(self, messages: list[_WarcCommitMessage | None]) -> None:
        for name in (name for message in messages if message for name in message.names):
            self._files.delete_file(self._hidden(name))

    def _hidden(self, name: str) -> str:
        return f"{self._root}/.{name}"


def _register_data_source(spark: SparkSession) -> None:
    spark.conf.set("spark.sql.python.filterPushdown.enabled", "true")
    spark.dataSource.register(WarcDataSource)
    # Spark resolves data sources through the calling thread's active session, which is unset in a new thread.
    spark._jvm.org.apache.spark.sql.SparkSession.setActiveSession(spark._jsparkSession)


def _schema(extra_headers: Sequence[str], payloads: bool) -> str:
    header_fields = [
        f"`{name}` string" for name in dict.fromkeys([*HEADER_COLUMNS, *extra_headers])
    ]
    metadata_fields = [
        "content_length long",
        "file string",
        "offset long",
        "headers map<string,string>",
    ]
    return ", ".join(header_fields + metadata_fields + ["payload binary"] * payloads)


def _resolve_path(path: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(path if ":/" in path else os.path.abspath(path))


def _is_archive(name: str) -> bool:
    return name.endswith((".warc", ".warc.gz")) and not name.startswith((".", "_"))


def _get_column_value(record: WarcRecord, file: str, column: str) -> object:
    match column:
        case "file":
            return file
        case "offset":
            return record.offset
        case "headers":
            return record.headers
        case "content_length":
            return int(record.headers["content-length"])
        case "payload":
            return extract_payload(record.headers, record.read_block())
    return record.headers.get(HEADER_COLUMNS.get(column) or column.replace("_", "-"))


def _get_predicate_column(predicate: ds.Filter) -> str | None:
    """Return the column a predicate references, or None if :func:`_evaluate_predicate` does not support its type."""
    if isinstance(predicate, ds.Not):
        return _get_predicate_column(predicate.child)
    is_supported = isinstance(
        predicate, (*_COMPARISONS, ds.IsNull, ds.IsNotNull, ds.EqualNullSafe, ds.In)
    )
    return predicate.attribute[0] if is_supported else None


def _evaluate_predicate(predicate: ds.Filter, value: object) -> bool | None:
    """Evaluate a predicate using SQL three-valued logic, where None means unknown."""
    match predicate:
        case ds.Not():
            child_result = _evaluate_predicate(predicate.child, value)
            return None if child_result is None else not child_result
        case ds.IsNull():
            return value is None
        case ds.IsNotNull():
            return value is not None
        case ds.EqualNullSafe():
            return value == predicate.value
        case _ if value is None:
            return None
        case ds.In():
            return value in predicate.value or (
                None if None in predicate.value else False
            )
    return _COMPARISONS[type(predicate)](value, predicate.value)
