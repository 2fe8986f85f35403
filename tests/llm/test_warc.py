"""All pages and archives in this module, including the corrupted ones, are synthetic test data."""

from __future__ import annotations

import gzip
import hashlib
import io
from random import Random

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import datasource as ds
from pyspark.sql.types import StructType

from pantrylens.llm.queries import archived_pages
from pantrylens.llm.warc import read_pages, write_pages
from pantrylens.llm.warc_records import (
    WarcError,
    encode_record,
    read_range,
    read_records,
)
from pantrylens.llm.warc_source import (
    WarcDataSource,
    WarcReader,
    WarcWriter,
    read_warc,
    write_warc,
)
from tests.llm.support import (
    assert_matches_reference_sql,
    read_table_rows,
    add_conflicting_columns,
)
from tests.support import create_arrow_table, assert_same_rows, create_df, physical_plan

PAGES_SCHEMA = "page_id long, url string, html string"
RECORDS_SCHEMA = "headers map<string,string>, block binary"

HTML_WITH_WARC_HEADER = "<p>\r\n\r\nWARC/1.1\r\nContent-Length: 3\r\n\r\n\x00é</p>"
EDGE_CASE_PAGES = [
    *[
        (7, "http://a.example/", "é" * 50),
        (3, "http://b.example/", "é" * 50),
        (9, "http://c.example/", "é" * 50),
    ],
    *[
        (1, "http://d.example/", "x" * 99),
        (2, "http://d.example/", "x" * 99),
        (4, None, None),
        (5, "", ""),
    ],
    *[
        (6, "http://e.example/\r\nWARC-Type: revisit", HTML_WITH_WARC_HEADER),
        (-8, "http://f.example/", "<b>long</b>" * 600_000),
    ],
]
BLOCKS = [b"", HTML_WITH_WARC_HEADER.encode(), Random(1).randbytes(200_000)]


def build_archive(compress: bool) -> bytes:
    return b"".join(
        encode_record([("WARC-Type", f"t{n}")], block, compress)
        for n, block in enumerate(BLOCKS)
    )


ARCHIVES = {
    "plain": build_archive(False),
    "members with lengths": build_archive(True),
    "ordinary members": b"".join(
        gzip.compress(encode_record([("WARC-Type", f"t{n}")], block, False))
        for n, block in enumerate(BLOCKS)
    ),
    "one member": gzip.compress(build_archive(False)),
}


@pytest.mark.parametrize("form", ARCHIVES)
def test_reads_or_skips_blocks_and_detects_truncation(form):
    for target in range(3):
        records = read_records(io.BytesIO(ARCHIVES[form]))
        blocks = [
            record.read_block() if record.headers["warc-type"] == f"t{target}" else None
            for record in records
        ]
        assert blocks == [
            block if index == target else None for index, block in enumerate(BLOCKS)
        ]
    with pytest.raises(WarcError):
        list(read_records(io.BytesIO(ARCHIVES[form][:-500])))


def read_blocks_by_range(data: bytes, step: int) -> list[bytes]:
    ranges = (
        read_range(io.BytesIO(data), start, start + step)
        for start in range(0, len(data), step)
    )
    return [record.read_block() for records in ranges for record in records]


@pytest.mark.parametrize("form", ARCHIVES)
@pytest.mark.parametrize("step", [61, 1000, 70_000, 1 << 20])
def test_range_reads_return_each_record_exactly_once(form, step):
    assert read_blocks_by_range(3 * ARCHIVES[form], step) == 3 * BLOCKS


def test_split_boundary_can_fall_on_any_byte_of_gzip_member():
    data = b"".join(encode_record([], block, True) for block in 3 * BLOCKS[:2])
    assert all(
        read_blocks_by_range(data, step) == 3 * BLOCKS[:2]
        for step in range(1, len(data) + 1)
    )


def test_split_inside_nested_archive_raises():
    inner = 50 * encode_record([], b"inner", True)
    outer = 2 * gzip.compress(encode_record([], inner, False), compresslevel=0)
    assert (
        read_blocks_by_range(outer, len(outer))
        == read_blocks_by_range(outer, len(outer) // 2)
        == [inner, inner]
    )
    with pytest.raises(WarcError, match="cannot be split"):
        read_blocks_by_range(outer, 500)


def test_large_archive_is_split_into_multiple_partitions(spark, tmp_path):
    (tmp_path / "a.warc.gz").write_bytes(
        5 * ARCHIVES["ordinary members"] + 5 * build_archive(True)
    )
    unsplit_df, split_df = (
        read_warc(spark, tmp_path, partition_bytes=300_000, split=split)
        for split in (False, True)
    )
    assert (
        unsplit_df.rdd.getNumPartitions(),
        split_df.rdd.getNumPartitions(),
        split_df.count(),
    ) == (1, 7, 30)
    assert_same_rows(split_df.drop("headers"), unsplit_df.drop("headers"))


def test_compressed_archives_are_standard_gzip():
    assert gzip.decompress(build_archive(True)) == build_archive(False)
    assert build_archive(False).startswith(
        b"WARC/1.1\r\nWARC-Type: t0\r\nContent-Length: 0\r\n\r\n\r\n\r\nWARC/1.1\r\n"
    )


def test_parses_folded_repeated_and_mixed_case_headers():
    raw_record = b"WARC/1.0\r\nwarc-TYPE:resource\r\nNote: a\r\n\tb\r\nNote: c\r\ncontent-length: 2\r\n\r\nhi\r\n\r\n"
    record = next(read_records(io.BytesIO(raw_record)))
    assert record.headers == {
        "warc-type": "resource",
        "note": "a b, c",
        "content-length": "2",
    }
    with pytest.raises(WarcError):
        next(read_records(io.BytesIO(b"<html>")))


def test_payload_of_filtered_out_record_is_not_decoded(spark, tmp_path):
    corrupted = bytearray(
        encode_record(
            [("WARC-Type", "response")],
            Random(1).randbytes(99_999).hex().encode(),
            True,
        )
    )
    corrupted[20_000:-8] = b"\xff" * (len(corrupted) - 20_008)
    (tmp_path / "a.warc.gz").write_bytes(
        corrupted + encode_record([("WARC-Type", "metadata")], b"whole", True)
    )
    reader = WarcReader(str(tmp_path), StructType.fromDDL("payload binary"), 1 << 20)
    (partition,) = reader.partitions()
    with pytest.raises(WarcError, match="a.warc.gz"):
        list(reader.read(partition))

    payload_filter = ds.IsNotNull(("payload",))
    assert reader.pushFilters(
        [ds.EqualTo(("record_type",), "metadata"), payload_filter]
    ) == [payload_filter]
    assert [batch.to_pylist() for batch in reader.read(partition)] == [
        [{"payload": b"whole"}]
    ]


def test_predicate_pushdown_matches_spark_filtering(spark, tmp_path):
    record_types = ["response", "request", "metadata", None]
    rows = [
        ({"WARC-Type": record_types[n % 4], "Crawl-Batch": f"b{n % 3}"}, bytes(n))
        for n in range(60)
    ]
    write_warc(
        create_df(spark, RECORDS_SCHEMA, rows).coalesce(1),
        tmp_path,
        compress=False,
        file_bytes=500,
    )
    assert len(list(tmp_path.glob("*.warc"))) > 5

    def load(where="true"):
        return read_warc(
            spark, tmp_path, where, headers=["Crawl-Batch"], partition_bytes=2000
        ).drop("headers")

    unfiltered_df = spark.createDataFrame(load().toArrow())
    assert unfiltered_df.count() == 60 and 1 < load().rdd.getNumPartitions() < 6
    for predicate in [
        "record_type != 'request' and content_length >= 20 and crawl_batch in ('b0', 'b2', null)",
        "not record_type <=> 'metadata' and crawl_batch like '%1' and length(payload) < 50",
    ]:
        assert_same_rows(load(predicate), unfiltered_df.filter(predicate))
    plan = physical_plan(load("record_type like 're%'"))
    assert "BatchScan" in plan and "Filter " not in plan


@pytest.mark.parametrize("by_format", [False, True])
def test_loaded_source_is_reusable_with_different_predicates(
    spark, tmp_path, by_format
):
    (tmp_path / "a.warc").write_bytes(build_archive(False))
    records_df = read_warc(spark, tmp_path)
    if by_format:
        records_df = spark.read.format(WarcDataSource.name()).load(str(tmp_path))
    first_df = records_df.filter("record_type = 't0'")
    rest_df = records_df.filter("record_type > 't0'")
    assert [
        len(df.collect())
        for df in (first_df, records_df, rest_df, first_df.union(rest_df))
    ] == [1, 3, 2, 3]


def test_only_committed_attempts_become_visible(tmp_path):
    writer = WarcWriter(str(tmp_path), compress=True, file_bytes=1 << 20)
    batch = pa.record_batch(
        {
            "headers": pa.array([[("A", "b")]], pa.map_(pa.string(), pa.string())),
            "block": [b"x"],
        }
    )
    writer.write(iter([batch]))
    writer.commit([writer.write(iter([batch])), writer.write(iter([]))])
    assert (
        len(WarcReader(str(tmp_path), StructType(), 1 << 20).partitions()[0].value) == 1
    )


def test_pages_round_trip_byte_for_byte(spark, tmp_path):
    pages = [*EDGE_CASE_PAGES, (None, "http://g.example/", "é" * 50)]
    write_pages(
        add_conflicting_columns(create_df(spark, PAGES_SCHEMA, [*pages, pages[1]])),
        tmp_path,
    )
    expected = [
        (
            page_id,
            *(("revisit", 3) if page_id in (7, 9) else ("response", None)),
            (html or "").encode(),
        )
        for page_id, _, html in pages
    ]
    assert_same_rows(read_pages(spark, tmp_path).drop("url"), expected)


@pytest.mark.parametrize("empty", [False, True])
def test_archived_pages_matches_reference_sql(spark, sample, tmp_path, empty):
    sample_pages = [
        (page_id + 100, *rest)
        for page_id, *rest in read_table_rows(sample, "pages", "page_id", "url", "html")
    ]
    pq.write_table(
        create_arrow_table(
            PAGES_SCHEMA, [] if empty else sample_pages + EDGE_CASE_PAGES
        ),
        tmp_path / "pages.parquet",
    )
    assert_matches_reference_sql(spark, archived_pages, str(tmp_path))


def test_archived_pages_matches_python_reference(spark, sample, tmp_path):
    sample_pages = read_table_rows(sample, "pages", "page_id", "url", "html")
    pages = EDGE_CASE_PAGES + [
        (100 + i, url, html)
        for i, (_, url, html) in enumerate(sample_pages + sample_pages[::3])
    ]
    pq.write_table(create_arrow_table(PAGES_SCHEMA, pages), tmp_path / "pages.parquet")
    expected, first_id_by_payload = [], {}
    for page_id, _, html in sorted(pages):
        payload = (html or "").encode()
        first_id = (
            first_id_by_payload.setdefault(payload, page_id)
            if len(payload) >= 100
            else page_id
        )
        record = ("response", None) if first_id == page_id else ("revisit", first_id)
        expected.append(
            (page_id, len(payload), hashlib.sha256(payload).hexdigest(), *record)
        )
    assert_same_rows(archived_pages(spark, str(tmp_path)), expected)
