"""Tests for secret scanning. All credentials in this file are fake."""

import random
import re

from pyspark.sql import functions as F

from lessontally.llm.secret_scan import scan_secrets
from tests.llm.support import EDGE_CASE_ROWS, documents, with_conflicting_columns

RULES = [
    (
        "assign",
        r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        8,
    ),
    ("access", r"AKIA[A-Z0-9]+", 0, 16),
    ("hex", r"[0-9a-f]+", 0, 32),
]
FRAGMENTS = [
    *[
        "token",
        "API_KEY",
        "passwd",
        "ſecret",
        '"',
        "=",
        "=",
        ": ",
        " ",
        "\n",
        "😀",
        "é",
        "x1y2",
    ],
    *[
        "AKIA",
        "AKIA0123456789A",
        "B",
        "0123456789abcdef",
        "0123456789abcde",
        "secret=abc",
    ],
]


def run_secret_scan(spark, rows, **limits):
    docs = with_conflicting_columns(documents(spark, rows))
    return scan_secrets(
        docs, owner=F.col("source"), repository=F.col("doc_id"), **limits
    ).collect()


def find_reference_spans(text):
    matches = [
        (match.start(), priority, kind, match.end())
        for priority, (kind, pattern, group, min_length) in enumerate(RULES)
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    ]
    return [(kind, start, end) for start, _, kind, end in sorted(matches)]


def test_spans_match_regex_reference(spark):
    rng = random.Random(0)
    rows = [
        (i, "".join(rng.choices(FRAGMENTS, k=i))) for i in [*range(200), 20_000]
    ] + EDGE_CASE_ROWS
    actual = [
        (
            row.doc_id,
            [
                (finding.kind, finding.start, finding.end)
                for finding in row.findings
                if finding.kind != "random"
            ],
        )
        for row in run_secret_scan(spark, rows)
    ]
    assert sorted(actual, key=repr) == sorted(
        ((doc_id, find_reference_spans(text)) for doc_id, text in rows), key=repr
    )
    assert {kind for _, spans in actual for kind, _, _ in spans} == {
        "assign",
        "access",
        "hex",
    }


def test_ownership_separates_examples_from_live_credentials(spark):
    shared_key = "AKIA" + "TUTORIAL12345678"
    unshared_key = "AKIA" + "MADEUP0123456789"
    rows = [
        (doc_id, f"{shared_key} ghp_{'ghijkl' * 6}", f"owner{doc_id % 3}")
        for doc_id in range(6)
    ]
    rows += [
        (6, f"{unshared_key} {unshared_key}", None),
        (7, unshared_key, None),
        (7, unshared_key, None),
    ]
    rows += [
        (8, f"ghp_{'uvwxyz' * 6} db://me:not-4-real@host", "solo"),
        (9, "token=your_token_here", "solo"),
    ]
    rows += [(doc_id, "secret=from-a-template", "solo") for doc_id in range(10, 14)]
    rows += [
        (14, f"{'MadeUp12' * 4} {'Copied34' * 4} {'NoDigits' * 4}", "solo"),
        (15, "Copied34" * 4, "other"),
    ]
    findings_by_doc = {
        row.doc_id: [
            (finding.kind, finding.owners, finding.repositories, finding.verdict)
            for finding in row.findings
        ]
        for row in run_secret_scan(spark, rows, max_repositories=3)
    }
    assert findings_by_doc[0] == [
        ("access", 3, 6, "example"),
        ("prefixed", 3, 6, "example"),
    ]
    assert (
        findings_by_doc[6] == 2 * findings_by_doc[7] == 2 * [("access", 1, 2, "live")]
    )
    assert findings_by_doc[8] == [("prefixed", 1, 1, "live"), ("url", 1, 1, "live")]
    assert findings_by_doc[9] == [("assign", 1, 1, "placeholder")]
    assert findings_by_doc[10] == [("assign", 1, 4, "example")]
    assert findings_by_doc[14] == [
        ("random", 1, 1, "live"),
        ("random", 2, 2, "example"),
    ]
    assert findings_by_doc[15] == [("random", 2, 2, "example")]
