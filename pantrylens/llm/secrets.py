"""Incremental secret scanning of a corpus and its history, backed by a ledger of completed scans.

Each document version is content-addressed by the SHA-256 of its text (its blob). The ledger records which rule
versions have run on each blob, and their findings. A scan runs only the (blob, rule version) pairs missing from the
ledger, appends the results, and joins the findings back to every path with that blob. Duplicates and unchanged
files are therefore scanned once, and changing a rule reruns only that rule. The ledger stores positions, never the
secrets themselves. The implementation uses only DataFrame operations.

A text that is unique and not yet in the ledger is scanned without a shuffle. Only the remaining texts, identified by
a bounded-size Bloom filter, are shuffled to select one copy and look up its pending rules.
"""

from __future__ import annotations

import hashlib
import operator
import os
from collections.abc import Sequence
from dataclasses import astuple, dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pantrylens.functions import prevent_filter_pushdown
from pantrylens.llm.corpus import text_or_empty
from pantrylens.sources.folders import Folder
from pantrylens.sources.scratch import (
    Scratch,
    materialize,
    materialize_with_metrics,
    release,
)


@dataclass(frozen=True)
class SecretRule:
    """A rule that finds the leftmost, non-overlapping matches of a Java regex, which must not match an empty string.

    A match is dropped if its capture ``group`` has fewer than ``min_length`` characters. If ``keywords`` are given,
    every match must contain one of them (case-sensitive); the regex is skipped for texts that contain none.
    """

    kind: str
    pattern: str
    group: int = 0
    min_length: int = 1
    keywords: tuple[str, ...] = ()

    @property
    def version(self) -> str:
        """An identifier that changes whenever the rule definition changes."""
        return f"{self.kind}@{hashlib.sha256(repr(astuple(self)).encode()).hexdigest()[:12]}"


# Assignments to credential-like names, cloud access key ids, and long hex strings.
BASE_RULES = (
    SecretRule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        group=2,
        min_length=6,
        keywords=(":", "="),
    ),
    SecretRule("access", r"AKIA[A-Z0-9]{16,}", keywords=("AKIA",)),
    SecretRule("hex", r"[0-9a-f]{24,}"),
)

# Published key and token formats.
FORMAT_RULES = (
    SecretRule(
        "private_key",
        r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----(?:[A-Za-z0-9+/=\s]++-----END [A-Z ]{0,31}-----)?",
        keywords=("PRIVATE KEY",),
    ),
    SecretRule("github", r"gh[pousr]_[A-Za-z0-9]{36,}", keywords=("_",)),
    SecretRule("slack", r"xox[abprs]-[0-9]{6,}-[A-Za-z0-9-]{10,}", keywords=("xox",)),
    SecretRule("google", r"AIza[A-Za-z0-9_-]{35}", keywords=("AIza",)),
    SecretRule(
        "jwt",
        r"eyJ(?<![A-Za-z0-9_-]eyJ)[A-Za-z0-9_-]{8,}+\.eyJ[A-Za-z0-9_-]{8,}+\.[A-Za-z0-9_-]{16,}",
        keywords=(".eyJ",),
    ),
    SecretRule("url_login", r"://[^\s/:@]{1,64}:[^\s/@]{3,128}@", keywords=("://",)),
)

RULES = BASE_RULES + FORMAT_RULES

_LEDGER_SCHEMA = "blob binary, versions array<string>, findings array<struct<start:long,end:long,version:string>>"

_BITS_PER_BLOB = 3
_BLOBS_PER_WORD = 5


def scan_secrets(
    docs: DataFrame,
    ledger_path: str | os.PathLike | None = None,
    rules: Sequence[SecretRule] = RULES,
    path: Sequence[str] = ("doc_id",),
    max_filter_words: int = 1 << 21,
) -> DataFrame:
    """Scan for secrets and return each row's ``path`` (a struct of those columns), hex ``blob`` and ``findings``.

    A finding has ``start`` and ``end`` (zero-based code point offsets of the full match, end exclusive) and ``kind``.
    Findings are sorted by start, then rule order. To scan a history, include the revision in the ``path`` columns.
    ``ledger_path`` is a folder that persists between scans; if omitted, a temporary ledger is created for this
    application. Each ledger row is self-contained, so an interrupted scan can safely be rerun. The broadcast Bloom
    filter has at most ``max_filter_words`` 64-bit words, each sized for five duplicate or previously scanned blobs.
    Exceeding that capacity shuffles more texts but does not change the result.

    A null text is treated as empty, and texts are never truncated. Duplicate rows and null paths are returned like
    any other, other columns are ignored, and an empty table returns no rows.
    """
    if max_filter_words < 1:
        raise ValueError("max_filter_words must be positive")
    spark = docs.sparkSession
    folder = Scratch(spark) if ledger_path is None else Folder(spark, ledger_path)
    folder.create()
    blob = prevent_filter_pushdown(F.unhex(F.sha2(text_or_empty(), 256))).alias("blob")
    texts = docs.select(
        F.struct(*path).alias("path"), blob, text_or_empty().alias("text")
    )
    paths = materialize(texts.drop("text"))

    is_pending = F.size("versions") > 0
    blobs, metrics = materialize_with_metrics(
        _plan_blob_scans(paths, read_ledger(folder), rules),
        due=F.count_if(is_pending),
        familiar=F.count_if("familiar"),
    )
    if metrics["due"]:
        filter_words = min(metrics["familiar"] // _BLOBS_PER_WORD + 1, max_filter_words)
        matched = scan_unseen_blobs(
            texts, blobs.filter("familiar"), filter_words, rules
        )
        pending = matched.join(blobs.filter(is_pending), ["blob", "holder"])
        _scan(pending, rules).write.mode("append").parquet(folder.path)
    release(blobs)

    findings = materialize(_get_current_findings(read_ledger(folder), rules))
    return paths.join(findings, "blob", "left").select(
        "path",
        F.lower(F.hex("blob")).alias("blob"),
        F.coalesce("findings", F.array()).alias("findings"),
    )


def read_ledger(folder: Folder) -> DataFrame:
    """Read the ledger: one row per scan of a ``blob``, with the rule ``versions`` that ran and their ``findings``."""
    return folder.spark.read.schema(_LEDGER_SCHEMA).parquet(folder.path)


def scan_unseen_blobs(
    texts: DataFrame, seen: DataFrame, filter_words: int, rules: Sequence[SecretRule]
) -> DataFrame:
    """Replace ``text`` with its ``matches`` wherever a Bloom filter proves that the blob is not in ``seen``.

    ``filter_words`` is the size of the filter in 64-bit words.
    """
    bitmask_sql = " | ".join(
        f"shiftleft(1L, hash(blob, {seed}) & 63)" for seed in range(_BITS_PER_BLOB)
    )
    bloom_cols = {
        "word": F.pmod(F.xxhash64("blob"), F.lit(filter_words)),
        "bits": F.expr(bitmask_sql),
    }
    bloom_filter = (
        seen.withColumns(bloom_cols)
        .groupBy("word")
        .agg(F.bit_or("bits").alias("marks"))
    )
    probed = texts.withColumns(bloom_cols).join(
        F.broadcast(bloom_filter), "word", "left"
    )
    is_new = F.expr("(bits & coalesce(marks, 0)) != bits")
    return probed.withColumn("versions", _versions(rules)).select(
        "blob",
        F.xxhash64("path").alias("holder"),
        F.when(is_new, F.concat(*map(_find_rule_matches, rules))).alias("matches"),
        F.when(~is_new, F.col("text")).alias("text"),
    )


def _versions(rules: Sequence[SecretRule]) -> Column:
    return F.lit([rule.version for rule in rules])


def _plan_blob_scans(
    paths: DataFrame, ledger: DataFrame, rules: Sequence[SecretRule]
) -> DataFrame:
    """Return each blob's pending rule ``versions`` and its ``holder``, the hash of the one path to scan.

    A blob is flagged ``familiar`` if it occurs in multiple rows or is already in the ledger.
    """
    blobs = paths.groupBy("blob").agg(
        F.min(F.xxhash64("path")).alias("holder"), F.count("*").alias("copies")
    )
    scanned = ledger.groupBy("blob").agg(
        F.flatten(F.collect_set("versions")).alias("seen")
    )
    pending_versions = F.array_except(_versions(rules), F.coalesce("seen", F.array()))
    is_seen = F.expr("copies > 1 or seen is not null as familiar")
    return blobs.join(scanned, "blob", "left").select(
        "blob", "holder", pending_versions.alias("versions"), is_seen
    )


def _scan(pending: DataFrame, rules: Sequence[SecretRule]) -> DataFrame:
    """Build ledger rows for the pending texts. A match's offset is the total length of preceding gaps and matches."""
    rule_matches = F.coalesce("matches", F.concat(*map(_find_rule_matches, rules)))
    matches = pending.select(
        "blob", "versions", F.inline_outer(rule_matches)
    ).distinct()
    running_window = (
        Window.partitionBy("blob", "version")
        .orderBy("number")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    finding = F.struct(
        (F.col("end") - F.col("length")).alias("start"), "end", "version"
    )
    return (
        matches.repartition("blob")
        .withColumn("end", F.sum(F.col("gap") + F.col("length")).over(running_window))
        .groupBy("blob", "versions")
        .agg(F.collect_list(F.when(F.col("passes"), finding)).alias("findings"))
    )


def _find_rule_matches(rule: SecretRule) -> Column:
    """Return the rule's matches in ``text``, even those below ``min_length``, or none if it already ran on the blob."""
    pattern = F.lit(rule.pattern)
    parts = F.arrays_zip(
        F.split("text", pattern).alias("gap"),
        F.regexp_extract_all("text", pattern, 0).alias("whole"),
        F.regexp_extract_all("text", pattern, rule.group).alias("value"),
    )

    def build_match(part: Column, index: Column) -> Column:
        return F.struct(
            F.lit(rule.version).alias("version"),
            index.alias("number"),
            F.length(part["gap"]).alias("gap"),
            F.length(part["whole"]).alias("length"),
            (F.length(part["value"]) >= rule.min_length).alias("passes"),
        )

    text = F.col("text")
    may_match = reduce(
        operator.or_, map(text.contains, rule.keywords), F.lit(not rule.keywords)
    )
    should_scan = (
        F.array_contains("versions", rule.version)
        & may_match
        & text.rlike(rule.pattern)
    )
    return F.when(should_scan, F.transform(parts, build_match)).otherwise(F.array())


def _get_current_findings(ledger: DataFrame, rules: Sequence[SecretRule]) -> DataFrame:
    """Return the sorted findings of the given rules for each blob that has any."""
    rank = F.array_position(_versions(rules), F.col("version")).cast("int")
    kinds = F.lit([rule.kind for rule in rules])
    sorted_hits = F.sort_array(F.collect_set(F.struct("start", "rank", "end")))

    def build_finding(hit: Column) -> Column:
        kind = F.element_at(kinds, hit["rank"])
        return F.struct(
            hit["start"].alias("start"), hit["end"].alias("end"), kind.alias("kind")
        )

    hits = (
        ledger.select("blob", F.inline("findings"))
        .withColumn("rank", rank)
        .filter("rank > 0")
    )
    return hits.groupBy("blob").agg(
        F.transform(sorted_hits, build_finding).alias("findings")
    )
