"""All credentials in this module are fake test data."""

from __future__ import annotations

import hashlib
import re
from random import Random

from pantrylens.llm.queries import secret_findings
from pantrylens.llm.secrets import (
    BASE_RULES,
    SecretRule,
    scan_unseen_blobs,
    read_ledger,
    scan_secrets,
)
from pantrylens.sources.folders import Folder
from tests.llm.support import documents, read_table_rows
from tests.support import assert_same_rows, create_df, collect_rows

# Maps each secret kind to (regex, capture group to measure, minimum length of that group).
SECRET_RULES = {
    "assign": (
        r"""(?ia)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        6,
    ),
    "access": (r"AKIA[A-Z0-9]+", 0, 20),
    "hex": (r"[0-9a-f]+", 0, 24),
}


def reference_findings(text: str | None) -> list[tuple[int, int, str]]:
    findings = [
        (*match.span(), kind)
        for kind, (pattern, group, min_length) in SECRET_RULES.items()
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    ]
    return sorted(findings, key=lambda finding: finding[0])


def collect_findings_by_id(result) -> list[tuple]:
    return [
        (row.path.doc_id, [tuple(finding) for finding in row.findings])
        for row in result.collect()
    ]


def test_findings_match_reference_on_random_texts(spark):
    rng = Random(1)
    parts = [
        "token",
        "API_KEY",
        "PassWd",
        "toKen",
        ": ",
        "=",
        "'",
        '"',
        " ",
        "\n",
        "AKIA",
        "\U0001f345é",
    ]
    parts += ["abc12", "0123456789ab", "ABCDEF12"]
    texts = ["".join(rng.choices(parts, k=rng.randrange(40))) for _ in range(1500)]
    texts += [
        None,
        "",
        "token: token: hidden99",
        "a" * 23,
        "a" * 24,
        "x " * 200_000 + "secret=at.the.end",
        "token=abcdef " * 9000,
    ]
    rows = [*enumerate(texts), (3, texts[3]), (None, "passwd=123456")]
    actual = collect_findings_by_id(
        scan_secrets(documents(spark, rows), rules=BASE_RULES)
    )
    assert_same_rows(
        actual, [(doc_id, reference_findings(text)) for doc_id, text in rows]
    )


def test_detects_known_credential_formats(spark):
    secrets = {
        "github": "ghp_" + "X" * 36,
        "slack": "xoxb-000000-XXXXXXXXXX",
        "google": "AIza" + "X" * 35,
        "jwt": "eyJXXXXXXXX.eyJXXXXXXXX.XXXXXXXXXXXXXXXX",
        "url_login": "://name:XXXX@",
        "private_key": "-----BEGIN RSA PRIVATE KEY-----\nXXXX\n-----END RSA PRIVATE KEY-----",
    }
    result = scan_secrets(
        documents(spark, enumerate(f"see {secret} here" for secret in secrets.values()))
    )
    expected = [[(4, 4 + len(secret), kind)] for kind, secret in secrets.items()]
    assert_same_rows(collect_findings_by_id(result), enumerate(expected))


def test_only_unseen_blobs_and_rule_versions_are_scanned(spark, tmp_path):
    def scan(history, rules):
        versions = create_df(spark, "file string, revision int, text string", history)
        result = scan_secrets(versions, tmp_path, rules, path=["file", "revision"])
        return {
            tuple(row.path): [finding.kind for finding in row.findings]
            for row in result.collect()
        }

    def count_scanned_pairs() -> int:
        return sum(
            len(row.versions) for row in read_ledger(Folder(spark, tmp_path)).collect()
        )

    history = [
        ("a", 1, "token=abcdef"),
        ("a", 2, "cleaned 1234"),
        ("b", 2, "token=abcdef"),
    ]
    assert scan(history, BASE_RULES) == {
        ("a", 1): ["assign"],
        ("a", 2): [],
        ("b", 2): ["assign"],
    }
    assert count_scanned_pairs() == 2 * 3

    history += [("moved", 3, "token=abcdef"), ("c", 3, "new")]
    assert scan(history, BASE_RULES)["moved", 3] == ["assign"]
    assert count_scanned_pairs() == 3 * 3

    updated_rules = [SecretRule("assign", r"[0-9]{4}"), *BASE_RULES[1:]]
    for _ in range(2):
        assert {
            path for path, kinds in scan(history, updated_rules).items() if kinds
        } == {("a", 2)}
        assert count_scanned_pairs() == 3 * 4


def test_shuffles_text_only_for_seen_blobs_and_few_false_positives(spark):
    texts = spark.range(5000).selectExpr(
        "id as path", "unhex(sha2(string(id), 256)) as blob", "string(id) as text"
    )
    rows = scan_unseen_blobs(
        texts, texts.filter("path < 500"), 100, BASE_RULES
    ).collect()
    assert all((row.text is None) != (row.matches is None) for row in rows)
    ids_with_text = {int(row.text) for row in rows if row.text}
    assert ids_with_text >= set(range(500)) and len(ids_with_text) < 650


def test_saturated_filter_does_not_affect_findings_or_ledger(spark, tmp_path):
    rows = [(doc_id, f"{'x' * (doc_id % 400)} token=abcdef") for doc_id in range(700)]
    result = scan_secrets(
        documents(spark, rows), tmp_path, BASE_RULES, max_filter_words=1
    )
    assert_same_rows(
        collect_findings_by_id(result),
        [(doc_id, reference_findings(text)) for doc_id, text in rows],
    )
    assert read_ledger(Folder(spark, tmp_path)).count() == 400


def test_empty_input_returns_no_rows(spark):
    assert scan_secrets(documents(spark, [])).isEmpty()


def test_query_counts_and_hashes_base_rule_findings(spark, sample):
    expected = []
    for doc_id, text in read_table_rows(sample, "documents", "doc_id", "text"):
        findings = reference_findings(text)
        spans = ",".join(f"{kind}:{start}:{end}" for start, end, kind in findings)
        counts = [
            sum(finding[2] == kind for finding in findings) for kind in SECRET_RULES
        ]
        expected.append(
            (doc_id, *counts, hashlib.sha256(spans.encode()).hexdigest(), spans)
        )
    assert any(row[-1] for row in expected)
    assert_same_rows(collect_rows(secret_findings(spark, sample)), expected)
