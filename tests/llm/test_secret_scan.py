"""Tests for secret scanning. All credentials are synthetic, and most are generated at runtime."""

import hashlib
import re
import zlib

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.support import (
    documents,
    make_edge_case_rows,
    prose,
    records,
    read_sample_table,
    with_conflicting_columns,
)
from tillhouse.llm import queries
from tillhouse.llm.checksums import BASE58, BASE62, is_base58check, is_bech32
from tillhouse.llm.secret_scan import SecretScanner, scan_secrets, redact_secrets

REFERENCE_RULES = [
    (
        "assign",
        r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        6,
    ),
    ("access", "AKIA[A-Z0-9]+", 0, 20),
    ("hex", "[0-9a-f]+", 0, 24),
]
TEXT_FRAGMENTS = [
    *" =:\"'\né😀İſK",
    *"token PassWord passwd secre api _key key AKIA akia X2345678 0123456789ab".split(),
]
scan = SecretScanner()


def reference_spans(text, whole_match=False):
    spans = sorted(
        (match.start(0 if whole_match else group), rule_index, kind, match.end(group))
        for rule_index, (kind, pattern, group, min_length) in enumerate(REFERENCE_RULES)
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    )
    return [(kind, start, end) for start, _, kind, end in spans]


def encode_base_n(value, alphabet, width):
    return "".join(
        alphabet[value // len(alphabet) ** exponent % len(alphabet)]
        for exponent in reversed(range(width))
    )


def make_crc_token(prefix):
    body = "MadeUpForATest" + "z" * 16
    return prefix + body + encode_base_n(zlib.crc32(body.encode()), BASE62, 6)


def make_wallet_key():
    data = bytes.fromhex("0488ade4") + bytes(73) + b"\1"
    return encode_base_n(
        int.from_bytes(
            data + hashlib.sha256(hashlib.sha256(data).digest()).digest()[:4]
        ),
        BASE58,
        111,
    )


@settings(max_examples=1000)
@given(st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=30).map("".join))
def test_prefiltered_scan_matches_reference_regexes(text):
    assert scan(text) == reference_spans(text)


@pytest.mark.parametrize(
    "text",
    [
        "token=token:abcdefgh",
        "secretoken = 'abcdef'",
        "é😀 API_KEY:" + "a1" * 12,
        "AKIA" * 5,
        "toKen=abcdefg",
    ],
)
def test_overlapping_keywords_and_failing_matches(text):
    assert scan(text) == reference_spans(text)


@pytest.mark.parametrize(
    ("kind", "token"),
    [
        ("github", make_crc_token("ghp_")),
        ("npm", make_crc_token("npm_")),
        ("wallet", make_wallet_key()),
    ],
)
def test_detects_only_tokens_with_valid_checksum(kind, token):
    assert scan(f"é {token}.") == [(kind, 2, 2 + len(token))]
    assert scan(f"é {token[:20]}{'y' if token[20] != 'y' else 'x'}{token[21:]}.") == []


def test_checksums_match_standard_test_vectors():
    assert is_bech32("A12UEL5L") and is_bech32(
        "abcdef1qpzry9x8gf2tvdw0s3jn54khce6mua7lmqqqxw"
    )
    assert not is_bech32("A12UEL5M")
    assert is_base58check("1111111111111111111114oLvT2") and not is_base58check(
        "1111111111111111111114oLvT3"
    )


def test_detects_private_key_block_as_single_span():
    block = "\n".join(
        [
            "-----BEGIN EC PRIVATE KEY-----",
            "TWFkZVVw" * 8,
            "-----END EC PRIVATE KEY-----",
        ]
    )
    assert scan(f"{block}\n{block.replace('PRIVATE', 'PUBLIC')}") == [
        ("private_key", 0, len(block))
    ]


def test_scans_and_redacts_edge_case_rows_without_truncation(spark):
    prefix = prose(40_000, 0) + " 😀 token = "
    rows = [*make_edge_case_rows(), (7, f"{prefix}{'ab' * 15}-x, AKIA{'Z' * 16}", "a")]
    scanned_df = scan_secrets(
        with_conflicting_columns(documents(spark, rows), "secrets")
    )
    actual = records(scanned_df.withColumn("masked", redact_secrets()))
    assert [[tuple(span.values()) for span in row["secrets"]] for row in actual] == [
        reference_spans(row[1]) for row in rows
    ]
    assert [row["masked"] for row in actual] == [
        *(row[1] for row in make_edge_case_rows()),
        f"{prefix}[SECRET], [SECRET]",
    ]
    assert scan_secrets(documents(spark, [])).count() == 0


def test_job_matches_reference_regexes(spark, medium_dir):
    findings = {
        row["doc_id"]: row
        for row in records(queries.secret_findings(spark, medium_dir))
    }
    for doc in read_sample_table(medium_dir, "documents"):
        spans = reference_spans(doc["text"], whole_match=True)
        serialized_spans = ",".join(
            f"{kind}:{start}:{end}" for kind, start, end in spans
        )
        counts = {
            f"n_{kind}": sum(span[0] == kind for span in spans)
            for kind, *_ in REFERENCE_RULES
        }
        digest = hashlib.sha256(serialized_spans.encode()).hexdigest()
        assert findings[doc["doc_id"]] == {
            "doc_id": doc["doc_id"],
            **counts,
            "base_sha256": digest,
            "spans": serialized_spans,
        }
    assert any(row["spans"] for row in findings.values())


def test_job_includes_keyword_in_assignment_span_but_applies_min_length_to_value(
    spark, tmp_path
):
    texts = [
        f"😀 Token = '{'ab' * 12}'",
        "password: short",
        f"{'0' * 23}apikey=AKIA{'Z' * 16}",
        None,
    ]
    rows = [(doc_id, text, "a") for doc_id, text in enumerate(texts)]
    documents(spark, rows).write.parquet(str(tmp_path / "documents.parquet"))
    actual = (
        queries.secret_findings(spark, str(tmp_path))
        .orderBy("doc_id")
        .select("spans", "base_sha256")
        .collect()
    )
    expected = ["assign:2:35,hex:11:35", "", "hex:0:24,assign:23:50,access:30:50", ""]
    assert actual == [
        (spans, hashlib.sha256(spans.encode()).hexdigest()) for spans in expected
    ]
