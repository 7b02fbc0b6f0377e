"""Tests for secret detection and redaction. All keys, passwords and digests are synthetic."""

import hashlib
import random
import re
import string

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from closebell.llm import queries
from closebell.llm.secret_scan import (
    EfficiencyTest,
    SecretScanner,
    find_secrets,
    redact_secrets,
)
from closebell.llm.vocabularies import vocabulary_path
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, get_executed_plan, prose

EFFICIENCY_TEST = EfficiencyTest.from_file(
    vocabulary_path(queries.SECRET_SCAN_VOCABULARY)
)
SCANNER = SecretScanner(EFFICIENCY_TEST)
RANDOM_KEY = "q7Xv2LpZ9kTfW3mB8sYc1HdJ"
REFERENCE_PATTERNS = [
    (
        "assign",
        r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([\w+/.=-]+)""",
        2,
        12,
    ),
    ("access", "AKIA[A-Z0-9]+", 0, 18),
    ("hex", "[0-9a-f]+", 0, 16),
]


def find_reference_spans(text):
    spans = [
        (kind, *match.span())
        for kind, pattern, group, min_length in REFERENCE_PATTERNS
        for match in re.finditer(pattern, text)
        if len(match[group]) >= min_length
    ]
    return sorted(spans, key=lambda span: span[1])


def scan(text):
    return SCANNER.scan(pa.array([text]))[0]


FRAGMENTS = [
    "token",
    "API_KEY",
    "ſecret",
    "=",
    ":",
    " ",
    '"',
    "AKIA",
    "Z9Z9Z9Z",
    "0123abcd",
    "😀",
    "\n",
]


@settings(max_examples=500, deadline=None)
@given(st.lists(st.sampled_from(FRAGMENTS), max_size=14).map("".join))
def test_known_secret_formats_match_reference_regexes(text):
    assert [
        span for span in scan(text) if span.kind != "random"
    ] == find_reference_spans(text)


def test_offsets_count_code_points_and_kinds_may_overlap():
    assert scan('😀 Token = "0123456789abcdef"') == [("assign", 2, 27), ("hex", 11, 27)]
    assert scan("password=12345678901 AKIA1234567890123 0123456789abcde") == []


def test_token_efficiency_check_detects_nearly_all_random_keys():
    rng = random.Random(5)
    alphabet = string.ascii_letters + string.digits + "+/"
    keys = ["".join(rng.choices(alphabet, k=rng.randint(20, 60))) for _ in range(500)]
    assert (
        sum(scan(f"use {key} here") == [("random", 4, 4 + len(key))] for key in keys)
        >= 495
    )


@pytest.mark.parametrize(
    "alphabet, shortest, longest",
    [
        (string.ascii_lowercase, 20, 60),
        (string.ascii_uppercase, 20, 60),
        (string.ascii_letters + string.digits, 12, 19),
    ],
)
def test_detects_most_single_case_and_short_keys(alphabet, shortest, longest):
    rng = random.Random(6)
    keys = [
        "".join(rng.choices(alphabet, k=rng.randint(shortest, longest)))
        for _ in range(500)
    ]
    assert (
        sum(scan(f"use {key} here") == [("random", 4, 4 + len(key))] for key in keys)
        >= 450
    )


@pytest.mark.parametrize(
    "harmless",
    [
        "AbstractSingletonProxyFactoryBean",
        "get_user_account_by_email_address",
        "XML_HTTP_REQ_MAX_TTL_V2_SECS",
        "usr/lib/x86_64-linux-gnu/libssl",
        "Donaudampfschifffahrtsgesellschaftskapitaen",
        "3f2b8c1e-9d4a-4e7b-a1c6-5f0e2d7b9a38",
        "9233A8ECF7C5B09FE5949719B6B82BC439E9329B",
        f"sha256-{RANDOM_KEY}{RANDOM_KEY}=",
        f"checksum: {RANDOM_KEY}",
        "01ARZ3NDEKTSV4RRFFQ69G5FAV",
        "-" * 80,
        "KONSTANTYNOPOLITANCZYKOWIANECZKA",
        string.ascii_lowercase,
        "OAuth2JwtRS256",
        "RTX4090Ti24GB",
    ],
)
def test_digests_and_identifiers_are_not_flagged(harmless):
    assert scan(f"see {harmless} there") == []


def test_find_secrets_handles_edge_case_long_and_duplicate_rows(spark):
    long_text = prose(1, 400_000)
    texts = [
        None,
        "",
        "clean",
        f"{long_text} {RANDOM_KEY}",
        RANDOM_KEY * 20_000,
        *EDGE_CASE_TEXTS[2:10],
    ]
    docs_df = documents(spark, texts).withColumn("secrets", F.lit("clash"))
    result_df = find_secrets(docs_df.union(docs_df), EFFICIENCY_TEST).drop("text")
    expected = {
        3: [("random", len(long_text) + 1, len(long_text) + 25)],
        4: [("random", 0, 480_000)],
    }
    assert (
        result_df.collect() == [(i, expected.get(i, [])) for i in range(len(texts))] * 2
    )
    assert "Exchange" not in get_executed_plan(result_df)
    assert find_secrets(documents(spark, []), EFFICIENCY_TEST).collect() == []


def test_redaction_removes_all_secrets_and_preserves_clean_text(spark):
    texts = [None, "", "clean", f'a token="0123456789abcdef" b {RANDOM_KEY}']
    redacted_df = redact_secrets(documents(spark, texts), EFFICIENCY_TEST)
    assert [row.text for row in redacted_df.collect()] == [
        *texts[:3],
        'a [REDACTED]" b [REDACTED]',
    ]
    assert (
        find_secrets(redacted_df, EFFICIENCY_TEST)
        .filter(F.size("secrets") > 0)
        .isEmpty()
    )


def test_counts_and_digests_match_reference_on_sample_data(spark, data_root):
    sf_dir = f"{data_root}/sf0.01"
    rows_by_id = {
        row.doc_id: row for row in queries.document_secrets(spark, sf_dir).collect()
    }
    for doc in pq.read_table(f"{sf_dir}/documents.parquet").to_pylist():
        row, spans = rows_by_id[doc["doc_id"]], find_reference_spans(doc["text"])
        serialized_spans = [":".join(map(str, span)) for span in spans]
        assert (
            row.base_sha256
            == hashlib.sha256(",".join(serialized_spans).encode()).hexdigest()
        )
        assert set(serialized_spans) <= set(row.spans.split(","))
        for kind, *_ in REFERENCE_PATTERNS:
            assert row[f"n_{kind}"] == sum(span[0] == kind for span in spans)
    assert any(row.n_assign for row in rows_by_id.values())
