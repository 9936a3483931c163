"""Detect and redact secrets, using three regex-only rules plus rules that validate encoded candidates by parsing.

Each rule prefilters a whole chunk of texts with a linear-time regex, so Python only processes texts with a candidate.
"""

import re
from bisect import bisect_left
from collections import defaultdict
from collections.abc import Callable, Iterator
from functools import partial
from itertools import accumulate
from typing import NamedTuple

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, length

from wakeline.llm.batches import map_text
from wakeline.llm.key_formats import decode_base64, is_signed_token, detect_private_key

PATTERN_KINDS = ("assign", "access", "hex")
PLACEHOLDER = "[REDACTED]"
_CHUNK_BYTES = 8 << 20

_ASSIGNMENT = r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""
_MIN_ASSIGNED_CHARS = 6
_ACCESS_KEY = r"AKIA[A-Z0-9]{16,}"
_LONG_HEX = r"[0-9a-f]{24,}"
_SIGNED_TOKEN = r"(e[wy][\w-]{10,})\.[\w-]*\.([\w-]{40,})"
_BASE64_CHAR = r"[A-Za-z0-9+/_-]"
_LONG_LINE = _BASE64_CHAR + "{24,}"
# Line breaks are escaped inside quoted strings. The escape's letter must not be parsed as a base64 character.
_ESCAPE = r"\\[rn]"
_LINE_BREAK = rf"(?:[\r\n]|{_ESCAPE}){{1,2}}[ \t]*"
_ENCODED_RUN = re.compile(
    rf"{_ESCAPE}|({_LONG_LINE}(?:{_LINE_BREAK}{_LONG_LINE})*(?:{_LINE_BREAK}{_BASE64_CHAR}+)?)"
)
_ENCODED_LINE = re.compile(rf"{_ESCAPE}|({_BASE64_CHAR}+)")
_HEX_DIGITS = re.compile(r"[0-9a-fA-F]{24,}")
_PADDING = re.compile(r"={0,2}")
# Base64 and hex prefixes of DER sequences and OpenSSH keys.
_KEY_PREFIXES = ("M", "b3Bl", "30", "6f70", "6F70")
# Three times the hex-encoded length of a 16,384-bit RSA key, the largest in use.
_MAX_KEY_CHARS = 60_000


class Span(NamedTuple):
    """A secret's kind and its offsets in code points. `end` is exclusive."""

    kind: str
    start: int
    end: int


def _find_assignments(text: str) -> Iterator[Span]:
    for match in re.finditer(_ASSIGNMENT, text, re.ASCII):
        if len(match[2]) >= _MIN_ASSIGNED_CHARS:
            yield Span("assign", *match.span())


def _matches(kind: str, pattern: str, text: str) -> Iterator[Span]:
    return (Span(kind, *match.span()) for match in re.finditer(pattern, text))


def _find_signed_tokens(text: str) -> Iterator[Span]:
    for match in re.finditer(rf"(?<![\w-]){_SIGNED_TOKEN}", text, re.ASCII):
        if is_signed_token(*match.groups()):
            yield Span("signed_token", *match.span())


def _decode(encoded: str) -> tuple[bytes, int]:
    """Decode a hex or base64 string, returning the bytes and the number of bits per encoded character."""
    if match := _HEX_DIGITS.match(encoded):
        return bytes.fromhex(encoded[: match.end() // 2 * 2]), 4
    return decode_base64(encoded), 6


def _scan_encoded_run(lines: list[re.Match]) -> list[Span]:
    """Find private keys starting on any line of an encoded run, or else flag the run if it decodes to a secret."""
    encoded = "".join(line[1] for line in lines)
    line_offsets = [0, *accumulate(len(line[1]) for line in lines)]
    spans = []
    for line, start in zip(lines, line_offsets):
        if (spans and line.start() < spans[-1].end) or not encoded.startswith(
            _KEY_PREFIXES, start
        ):
            continue
        data, bits_per_char = _decode(encoded[start : start + _MAX_KEY_CHARS])
        if key := detect_private_key(data):
            kind, size = key
            end = start - (-8 * size // bits_per_char)
            last_line = bisect_left(line_offsets, end) - 1
            spans.append(
                Span(
                    kind,
                    line.start(),
                    lines[last_line].start() + end - line_offsets[last_line],
                )
            )
    if not spans and any(
        inner.kind != "hex"
        for inner in find_secrets(_decode(encoded)[0].decode("latin-1"))
    ):
        spans.append(Span("encoded_secret", lines[0].start(), lines[-1].end()))
    return spans


def _find_encoded_secrets(text: str) -> Iterator[Span]:
    for run in _ENCODED_RUN.finditer(text):
        if run[1]:
            for span in _scan_encoded_run(
                [line for line in _ENCODED_LINE.finditer(text, *run.span()) if line[1]]
            ):
                yield span._replace(end=_PADDING.match(text, span.end).end())


def _get_detectors() -> dict[str, Callable[[str], Iterator[Span]]]:
    """Return detectors keyed by a prefilter that all their matches contain. Their order breaks ties on span start."""
    return {
        _ASSIGNMENT: _find_assignments,
        _ACCESS_KEY: partial(_matches, "access", _ACCESS_KEY),
        _LONG_HEX: partial(_matches, "hex", _LONG_HEX),
        _SIGNED_TOKEN: _find_signed_tokens,
        _LONG_LINE: _find_encoded_secrets,
    }


def find_secrets(text: str) -> list[Span]:
    """Return the spans of all secrets in `text`, sorted by start offset."""
    return sorted(
        (span for detector in _get_detectors().values() for span in detector(text)),
        key=lambda span: span.start,
    )


def _find_in_chunk(texts: pa.Array) -> list[list[Span]]:
    spans_by_row = defaultdict(list)
    for prefilter, detector in _get_detectors().items():
        for row in pc.indices_nonzero(
            pc.match_substring_regex(texts, prefilter)
        ).to_pylist():
            spans_by_row[row] += detector(texts[row].as_py())
    return [
        sorted(spans_by_row.get(row, ()), key=lambda span: span.start)
        for row in range(len(texts))
    ]


def scan_secrets(documents: DataFrame) -> DataFrame:
    """Scan each full `text` for secrets, returning `doc_id` and `spans` sorted by start offset.

    Each span has a `kind`, a `start` and an exclusive `end` in code points. The kinds `assign`, `access` and `hex` are
    matched by regex alone. Private keys, `signed_token` and `encoded_secret` are reported only if the decoded bytes
    parse. Spans of different kinds may overlap. Null texts have no spans.
    """
    arrow_type = pa.list_(
        pa.struct({"kind": pa.string(), "start": pa.int64(), "end": pa.int64()})
    )
    spans = map_text(
        "text",
        lambda texts: pa.array(_find_in_chunk(texts), arrow_type),
        "array<struct<kind string, start long, end long>>",
        _CHUNK_BYTES,
    )
    return documents.select("doc_id", spans.alias("spans"))


def _redact(text: str, spans: list[Span], placeholder: str) -> str:
    segments = [text[: spans[0].start]]
    position = spans[0].end
    for span in spans[1:]:
        if span.start > position:
            segments.append(text[position : span.start])
        position = max(position, span.end)
    return placeholder.join([*segments, text[position:]])


def redact_secrets(documents: DataFrame, placeholder: str = PLACEHOLDER) -> DataFrame:
    """Replace secrets in `text` with `placeholder`, merging overlapping spans. All rows and columns are preserved.

    If an `n_chars` column exists, it is recomputed for redacted rows. Rows without secrets are unchanged.
    """

    def redact_chunk(texts: pa.Array) -> pa.Array:
        matches = zip(texts, _find_in_chunk(texts))
        return pa.array(
            [
                _redact(text.as_py(), spans, placeholder) if spans else None
                for text, spans in matches
            ],
            "utf8",
        )

    redacted = map_text("text", redact_chunk, "string", _CHUNK_BYTES)
    updates = {"text": redacted, "n_chars": length(redacted)}
    return documents.withColumns(
        {
            name: coalesce(updates[name], name)
            for name in updates.keys() & documents.columns
        }
    )
