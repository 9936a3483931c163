"""Secret scanner tests. All keys, tokens and passwords are synthetic: random bytes in the expected format."""

import base64
import hashlib
import random
import re
import textwrap

import pytest

from tests.llm.support import DOCUMENT_SCHEMA, EDGE_CASE_ROWS, documents
from tests.support import assert_rows_equal, make_df
from wakeline.llm import queries
from wakeline.llm.secret_scan import (
    PATTERN_KINDS,
    find_secrets,
    redact_secrets,
    scan_secrets,
)

random_bytes = random.Random(0).randbytes


def encode_der(tag, *parts):
    body = b"".join(parts)
    return (
        bytes([tag])
        + (
            bytes([len(body)])
            if len(body) < 128
            else b"\x82" + len(body).to_bytes(2, "big")
        )
        + body
    )


def encode_ssh_strings(*parts):
    return b"".join(len(part).to_bytes(4, "big") + part for part in parts)


def encoded(data):
    return base64.b64encode(data).decode()


def make_jwt(header, signature_length):
    parts = header, b'{"sub":"nobody"}', random_bytes(signature_length)
    return ".".join(
        base64.urlsafe_b64encode(part).decode().rstrip("=") for part in parts
    )


def find_validated_secrets(text):
    return [
        (span.kind, text[span.start : span.end])
        for span in find_secrets(text)
        if span.kind not in PATTERN_KINDS
    ]


ALGORITHM = encode_der(0x30, encode_der(6, random_bytes(3)))
KEYS = {
    "rsa_key": encode_der(
        0x30, encode_der(2, b"\0"), *[encode_der(2, random_bytes(65)) for _ in range(8)]
    ),
    "dsa_key": encode_der(
        0x30, encode_der(2, b"\0"), *[encode_der(2, random_bytes(40)) for _ in range(5)]
    ),
    "ec_key": encode_der(
        0x30,
        encode_der(2, b"\1"),
        encode_der(4, random_bytes(32)),
        encode_der(0xA0, encode_der(6, random_bytes(8))),
    ),
    "pkcs8_key": encode_der(
        0x30,
        encode_der(2, b"\0"),
        ALGORITHM,
        encode_der(4, encode_der(4, random_bytes(32))),
    ),
    "encrypted_key": encode_der(
        0x30,
        encode_der(
            0x30,
            encode_der(6, random_bytes(9)),
            encode_der(0x30, encode_der(4, random_bytes(8))),
        ),
        encode_der(4, random_bytes(200)),
    ),
    "openssh_key": b"openssh-key-v1\0"
    + encode_ssh_strings(b"none", b"none", b"")
    + b"\0\0\0\1"
    + encode_ssh_strings(random_bytes(51), random_bytes(136)),
}


@pytest.mark.parametrize("kind", KEYS)
@pytest.mark.parametrize("line_end", ["\n", "\r\n", "\\n", "\n    "])
def test_detects_full_key_span_regardless_of_line_wrapping(kind, line_end):
    body = line_end.join(textwrap.wrap(encoded(KEYS[kind]), 64))
    assert find_validated_secrets(
        f"é -----BEGIN KEY-----{line_end}{body}{line_end}more words"
    ) == [(kind, body)]


@pytest.mark.parametrize("kind", KEYS)
def test_detects_hex_keys_and_ignores_truncated_keys(kind):
    assert find_validated_secrets(f"key {KEYS[kind].hex().upper()}.") == [
        (kind, KEYS[kind].hex().upper())
    ]
    assert find_validated_secrets(encoded(KEYS[kind][:-3])) == []


def test_ignores_public_keys_and_random_bytes():
    public_key = encode_der(0x30, ALGORITHM, encode_der(3, random_bytes(140)))
    blobs = [
        public_key,
        encode_der(0x30, public_key, ALGORITHM, encode_der(3, random_bytes(64))),
        *[b"0" + random_bytes(300) for _ in range(300)],
    ]
    assert find_validated_secrets(" ".join(map(encoded, blobs))) == []


def test_jwt_requires_algorithm_and_matching_signature_length():
    valid_jwt = make_jwt(b'{"alg":"HS256","typ":"JWT"}', 32)
    assert find_validated_secrets(f"Bearer {valid_jwt}, thanks") == [
        ("signed_token", valid_jwt)
    ]
    for header, signature_length in [
        (b'{"alg":"HS256"}', 33),
        (b'{"typ":"JWT"}', 32),
        (b'{"alg":["x"]}', 32),
        (b'{"broken  ', 32),
    ]:
        assert find_validated_secrets(make_jwt(header, signature_length)) == []


def test_detects_secret_with_nested_encoding():
    encoded_secret = encoded(b"password=not-a-real-one".hex().encode())
    assert find_validated_secrets(
        f"data: {encoded_secret} {encoded(b'just an ordinary sentence')}"
    ) == [("encoded_secret", encoded_secret)]


def reference_pattern_spans(text):
    assignment_pattern = r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
    rules = [
        (assignment_pattern, re.I | re.A, 2, 6),
        ("AKIA[A-Z0-9]+", 0, 0, 20),
        ("[0-9a-f]+", 0, 0, 24),
    ]
    return sorted(
        (match.start(), rule_index, match.end())
        for rule_index, (pattern, flags, group, min_length) in enumerate(rules)
        for match in re.finditer(pattern, text, flags)
        if len(match[group]) >= min_length
    )


def test_secrets_query_matches_regex_reference(spark, tmp_path):
    rng = random.Random(4)
    fragments = [
        "ToKen",
        "api_key",
        "ſecret",
        "=",
        ": ",
        "'",
        "abcdef012345",
        "AKIA",
        "ABCD1234",
        "\U0001f6a2",
        " ",
    ]
    rows = [
        (doc_id, "".join(rng.choices(fragments, k=60))) for doc_id in range(400)
    ] + EDGE_CASE_ROWS
    rows.append((400, "é " * 1_000_000 + "passwd=at-the-very-end"))
    documents(spark, rows, "spans").write.parquet(str(tmp_path / "documents.parquet"))
    expected = []
    for doc_id, text in rows:
        spans = reference_pattern_spans(text or "")
        serialized_spans = ",".join(
            f"{PATTERN_KINDS[kind]}:{start}:{end}" for start, kind, end in spans
        )
        counts = [sum(span[1] == kind for span in spans) for kind in range(3)]
        expected.append(
            (
                doc_id,
                *counts,
                hashlib.sha256(serialized_spans.encode()).hexdigest(),
                serialized_spans,
            )
        )
    assert all(any(row[column] for row in expected) for column in (1, 2, 3))
    assert_rows_equal(queries.document_secrets(spark, str(tmp_path)), expected)


def test_redaction_merges_overlapping_secrets_and_preserves_other_data(spark):
    text_with_secrets = f"é token={'ab' * 20} and {encoded(KEYS['ec_key'])} end"
    rows = [
        (1, text_with_secrets, 0, "x"),
        (2, "clean", 99, "x"),
        (None, None, None, None),
    ]
    redacted_df = redact_secrets(
        make_df(spark, rows, f"{DOCUMENT_SCHEMA}, n_chars bigint, spans string")
    )
    assert_rows_equal(
        redacted_df, [(1, "é [REDACTED] and [REDACTED] end", 31, "x"), *rows[1:]]
    )
    assert_rows_equal(scan_secrets(documents(spark, [])), [])
