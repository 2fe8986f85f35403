"""Read and write web pages as WARC archives. Duplicate payloads are stored once and referenced by revisit records."""

from __future__ import annotations

import os
from collections.abc import Mapping
from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pantrylens.llm.corpus import deduplicate_by_key, text_or_empty
from pantrylens.llm.warc_source import read_warc, write_warc
from pantrylens.sources.scratch import materialize, release

_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_HTTP_HEADER_TEMPLATE = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"


def write_pages(
    pages: DataFrame,
    output_dir: str | os.PathLike,
    min_revisit_bytes: int = 100,
    captured_at: datetime | None = None,
    compress: bool = True,
) -> None:
    """Write one WARC record per row of ``page_id``, ``url`` and ``html``, dated ``captured_at`` (default: now).

    The payload is the UTF-8 encoded html, or empty if null. Among identical payloads of at least
    ``min_revisit_bytes``, the smallest id is written as a response and the rest as revisits of it. Smaller payloads
    and pages with a null id are always responses. Rows are deduplicated by id, keeping the maximum html value. A null
    url is written as ``about:blank``. Pages are never split or truncated. Other columns are ignored, and empty input
    produces an empty directory.
    """
    payload = text_or_empty("html").cast("binary")
    pages = deduplicate_by_key(
        pages.select("page_id", "url", "html"), "page_id", "html"
    ).select(
        "page_id", "url", payload.alias("payload"), F.sha2(payload, 256).alias("digest")
    )
    duplicate_digests = materialize(
        pages.filter(F.length("payload") >= min_revisit_bytes)
        .groupBy("digest")
        .agg(F.min("page_id").alias("original"), F.count("page_id").alias("pages"))
        .filter("pages > 1")
    )
    is_revisit = F.col("page_id") > F.col("original")
    headers = {
        "WARC-Type": F.when(is_revisit, "revisit").otherwise("response"),
        "WARC-Record-ID": _record_id("page_id"),
        "WARC-Date": F.lit(
            f"{(captured_at or datetime.now(UTC)).astimezone(UTC):%Y-%m-%dT%H:%M:%SZ}"
        ),
        "WARC-Target-URI": F.coalesce("url", F.lit("about:blank")),
        "WARC-Payload-Digest": F.concat(F.lit("sha256:"), "digest"),
        "WARC-Profile": F.when(is_revisit, _REVISIT_PROFILE),
        "WARC-Refers-To": F.when(is_revisit, _record_id("original")),
        "Page-ID": F.col("page_id").cast("string"),
        "Content-Type": F.lit("application/http; msgtype=response"),
    }
    http_header = F.format_string(_HTTP_HEADER_TEMPLATE, F.length("payload")).cast(
        "binary"
    )
    records = pages.join(duplicate_digests, "digest", "left").select(
        F.map_from_arrays(F.lit(list(headers)), F.array(*headers.values())).alias(
            "headers"
        ),
        F.when(is_revisit, http_header)
        .otherwise(F.concat(http_header, "payload"))
        .alias("block"),
    )
    write_warc(records, output_dir, compress)
    release(duplicate_digests)


def read_pages(
    spark: SparkSession,
    input_dir: str | os.PathLike,
    payload_exprs: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Return each record's ``page_id``, ``url``, ``record_type``, referenced page (``refers_to``) and full ``payload``.

    A revisit gets the payload of its response, or null if that response is missing from the archives.
    ``payload_exprs`` maps column names to expressions over ``payload`` to return instead. They are evaluated once per
    response, which avoids shuffling payloads.
    """
    payload_exprs = payload_exprs or {"payload": F.col("payload")}
    page_cols = [
        F.col("page_id").try_cast("long"),
        F.col("target_uri").alias("url"),
        "record_type",
    ]
    raw_responses = read_warc(
        spark, input_dir, "record_type = 'response'", headers=["Page-ID"], split=True
    )
    responses = materialize(
        raw_responses.select(
            *page_cols,
            "record_id",
            *(expr.alias(name) for name, expr in payload_exprs.items()),
        )
    )
    originals = responses.select(
        "record_id", F.col("page_id").alias("refers_to"), *payload_exprs
    )
    revisits = (
        read_warc(
            spark,
            input_dir,
            "record_type = 'revisit'",
            payloads=False,
            headers=["Page-ID"],
            split=True,
        )
        .select(*page_cols, F.col("refers_to").alias("record_id"))
        .join(materialize(originals.dropDuplicates(["record_id"])), "record_id", "left")
    )
    return revisits.unionByName(responses, allowMissingColumns=True).drop("record_id")


def _record_id(id_col: str) -> Column:
    """Derive a UUID from the page id and ``digest``, so a revisit can reference its response without a lookup."""
    md5_hex = F.md5(F.concat_ws(":", F.col(id_col).cast("string"), "digest"))
    return F.regexp_replace(
        md5_hex, "(.{8})(.{4}).(.{3}).(.{3})(.{12})", "<urn:uuid:$1-$2-3$3-8$4-$5>"
    )
