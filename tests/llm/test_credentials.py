"""Test credential detection against Python's regex matching and a pairwise check of all parts.

Every key, password and host in this file is fake.
"""

import random
import re

import pytest

from formguide.llm.credentials import (
    COMPLEMENTARY_PARTS,
    CREDENTIAL_PATTERNS,
    find_credentials,
    redact_credentials,
)
from tests.llm.support import (
    to_sorted_tuples,
    make_edge_case_documents,
    make_random_text,
    table,
)

FAKE_ACCESS_KEY_ID = "AKIA" + "MADEUP00" * 2
FAKE_HEX_SECRET = "0123456789abcdef" * 2
FAKE_BASE64_SECRET = "Made/Up+" * 5


def brute_force_spans(text, max_gap=200):
    text = text or ""
    paragraph_breaks = [match.start() for match in re.finditer(r"\n[ \t\r]*\n", text)]
    parts = sorted(
        (match.start(1), rule_idx, match.end(1))
        for rule_idx, rule in enumerate(CREDENTIAL_PATTERNS)
        for match in re.finditer(rule.pattern, text, re.ASCII)
        if len(match[1]) >= rule.min_length
    )
    spans = []
    for start, rule_idx, end in parts:
        is_linked = any(
            0 <= max(other_start - end, start - other_end) <= max_gap
            and tuple(
                sorted(
                    [
                        CREDENTIAL_PATTERNS[other_idx].role,
                        CREDENTIAL_PATTERNS[rule_idx].role,
                    ]
                )
            )
            in COMPLEMENTARY_PARTS
            and not any(
                min(start, other_start) < pos < max(start, other_start)
                for pos in paragraph_breaks
            )
            for other_start, other_idx, other_end in parts
        )
        is_new = not any(
            (start, earlier_idx, end) in parts for earlier_idx in range(rule_idx)
        )
        if (
            CREDENTIAL_PATTERNS[rule_idx].is_strong
            or (is_linked or CREDENTIAL_PATTERNS[rule_idx].completes)
            and is_new
        ):
            spans.append((CREDENTIAL_PATTERNS[rule_idx].name, start, end, is_linked))
    return spans


def make_mixed_documents():
    fragments = [
        FAKE_ACCESS_KEY_ID,
        FAKE_ACCESS_KEY_ID[:-1],
        FAKE_HEX_SECRET,
        FAKE_HEX_SECRET[:23],
        FAKE_BASE64_SECRET,
        "Token",
        "API_KEY",
        "ſecret",
        "pwd",
    ]
    fragments += [
        "user",
        "host",
        "=",
        "=",
        " : ",
        '"',
        " ",
        "\n\n",
        "😀",
        "abc",
        "db://",
        "a:b@",
    ]
    fragments += ["é" * 90]
    rng = random.Random(6)
    return [
        (n, "".join(rng.choices(fragments, k=rng.randrange(70)))) for n in range(300)
    ]


def test_spans_match_brute_force_on_mixed_and_edge_case_rows(spark):
    docs = (
        make_mixed_documents()
        + make_edge_case_documents()
        + [(None, FAKE_HEX_SECRET), (7, FAKE_HEX_SECRET), (7, FAKE_HEX_SECRET)]
    )
    docs += [(8000, make_random_text(1, 40_000) + " secret=at-the-very-end")]
    rows = find_credentials(table(spark, docs)).collect()
    actual = [(row.doc_id, [tuple(span) for span in row.spans]) for row in rows]
    expected = [(doc_id, brute_force_spans(text)) for doc_id, text in docs]
    assert to_sorted_tuples(actual) == to_sorted_tuples(expected)


def test_weak_matches_require_nearby_complement_in_same_paragraph(spark):
    cases = {
        "user=ann host=db.test": [],
        f"pwd=x1 {FAKE_BASE64_SECRET}": [],
        "user=ann pwd=x1": ["ann", "x1"],
        "user=ann\n\npwd=x1": [],
        "user=ann" + " " * 196 + "pwd=x1": ["ann", "x1"],
        "user=ann" + " " * 197 + "pwd=x1": [],
        f"{FAKE_ACCESS_KEY_ID} {FAKE_BASE64_SECRET}": [
            FAKE_ACCESS_KEY_ID,
            FAKE_BASE64_SECRET,
        ],
        "see https://db.test:80/x": [],
        "db://ann:x1@db.test:80/x": ["ann:x1", "db.test:80"],
        "token=token = abcdefgh": [],
    }
    rows = sorted(find_credentials(table(spark, enumerate(cases))).collect())
    actual = {
        text: [text[s.start : s.end] for s in row.spans]
        for text, row in zip(cases, rows)
    }
    assert actual == cases


def test_redaction_replaces_exactly_the_detected_spans(spark):
    docs = (
        make_mixed_documents()
        + make_edge_case_documents()
        + [(8000, f"😀é {FAKE_HEX_SECRET} " * 200)]
    )
    expected = []
    for doc_id, text in docs:
        span_positions = {
            pos
            for _, start, end, _ in brute_force_spans(text)
            for pos in range(start, end)
        }
        masked_text = text and "".join(
            "\1" if pos in span_positions else c for pos, c in enumerate(text)
        )
        redacted_text = masked_text and re.sub("\1+", "<redacted>", masked_text)
        expected.append(
            (
                doc_id,
                redacted_text,
                len(redacted_text) if span_positions else -1,
                "spans",
            )
        )
    docs_df = table(spark, docs).selectExpr("*", "-1L AS n_chars")
    redacted_df = redact_credentials(docs_df, length_column="n_chars")
    assert redacted_df.dtypes == docs_df.dtypes
    actual = redacted_df.select("doc_id", "text", "n_chars", "spans").collect()
    assert to_sorted_tuples(actual) == to_sorted_tuples(expected)


def test_redaction_replaces_whole_values_and_preserves_prose(spark):
    commit_sha = "0123456789abcdef" * 2 + "01234567"
    cases = {
        "password=Tr0ub4dor&3xyz! next": "password=<redacted> next",
        "password=p@ss,w0'rd, then": "password=<redacted>, then",
        'secret: "made up, with spaces" stays': 'secret: "<redacted>" stays',
        "pwd=a&b;host=db.test;mode=ro": "pwd=<redacted>;host=<redacted>;mode=ro",
        "dbPass=x1 db_user=ann": "dbPass=<redacted> db_user=<redacted>",
        f"Fixed in {commit_sha}, see https://git.test/x": "Fixed in <redacted>, see https://git.test/x",
    }
    prose_only = [
        "Set your compass: north. Map at https://maps.test/x",
        "pin: up. A ghost: story",
    ]
    cases |= {text: text for text in prose_only}
    rows = sorted(redact_credentials(table(spark, enumerate(cases))).collect())
    assert [row.text for row in rows] == list(cases.values())


@pytest.mark.parametrize("operator", [find_credentials, redact_credentials])
def test_empty_input(spark, operator):
    assert operator(table(spark, [])).collect() == []
