"""Detection of private keys and signed tokens from the structure of their decoded bytes."""

import base64
import json
import re

_SEQUENCE = 0x30
_OPENSSH_MAGIC = b"openssh-key-v1\0"
# One-letter codes for DER tags: integer, bit string, octet string, null, object identifier, and optional key fields.
_TAG_LETTERS = {
    0x02: "i",
    0x03: "b",
    0x04: "o",
    0x05: "n",
    0x06: "d",
    0xA0: "x",
    0xA1: "x",
    0x81: "x",
}
# Field layouts of PKCS #1, DSA, SEC 1, PKCS #8 and encrypted PKCS #8 keys in those codes. Brackets denote sequences.
_DER_KEY_SHAPES = {
    "rsa_key": re.compile(r"i{9}(\[.*\])?"),
    "dsa_key": re.compile(r"i{6}"),
    "ec_key": re.compile(r"iox{0,2}"),
    "pkcs8_key": re.compile(r"i\[d.*\]ox{0,2}"),
    "encrypted_key": re.compile(r"\[d\[.*\]\]o"),
}
_MIN_KEY_BYTES = 32
_MAX_NESTING = 8
# Valid signature sizes in bytes for each JSON Web Signature algorithm.
_SIGNATURE_BYTES = {
    "HS256": [32],
    "HS384": [48],
    "HS512": [64],
    "ES256": [64],
    "ES256K": [64],
    "ES384": [96],
    "ES512": [132],
    "EdDSA": [64, 114],
    **{
        f"{family}{bits}": range(128, 2049)
        for family in ("RS", "PS")
        for bits in (256, 384, 512)
    },
}


def decode_base64(encoded: str) -> bytes:
    """Decode unpadded standard or URL-safe base64, ignoring a trailing character that cannot form a byte."""
    return base64.urlsafe_b64decode(
        encoded[: len(encoded) - (len(encoded) % 4 == 1)] + "=="
    )


def _parse_der_element(data: bytes, start: int, limit: int) -> tuple[int, int]:
    """Return the content start and end offsets of the DER element at `start`, which must end by `limit`."""
    if start + 2 > limit:
        raise ValueError("The header is cut off")
    content_start, length = start + 2, data[start + 1]
    if length >= 0x80:
        content_start += length - 0x80
        length = int.from_bytes(data[start + 2 : content_start], "big")
    if content_start + length > limit:
        raise ValueError("The element is longer than what holds it")
    return content_start, content_start + length


def _der_shape(data: bytes, start: int, end: int, depth: int = 0) -> str:
    """Return the tag codes of the DER elements in `data[start:end]`, which must fill that range exactly."""
    if depth > _MAX_NESTING:
        raise ValueError("No key is nested this deeply")
    codes = []
    while start < end:
        tag, (content_start, start) = data[start], _parse_der_element(data, start, end)
        is_nested = tag == _SEQUENCE
        codes.append(
            f"[{_der_shape(data, content_start, start, depth + 1)}]"
            if is_nested
            else _TAG_LETTERS.get(tag, "?")
        )
    return "".join(codes)


def _detect_der_key(data: bytes) -> tuple[str, int] | None:
    content_start, end = _parse_der_element(data, 0, len(data))
    shape = _der_shape(data, content_start, end)
    key_types = [
        key_type
        for key_type, pattern in _DER_KEY_SHAPES.items()
        if pattern.fullmatch(shape)
    ]
    return (key_types[0], end) if key_types and end >= _MIN_KEY_BYTES else None


def _skip_strings(data: bytes, offset: int, count: int) -> int:
    """Return the offset after `count` strings, each with a four-byte length prefix."""
    for _ in range(count):
        offset += 4 + int.from_bytes(data[offset : offset + 4], "big")
        if offset > len(data):
            raise ValueError("The string is longer than what holds it")
    return offset


def _detect_openssh_key(data: bytes) -> tuple[str, int] | None:
    """Match the OpenSSH key layout: magic, cipher, KDF name, KDF options, key count, public keys, private section."""
    count_offset = _skip_strings(data, len(_OPENSSH_MAGIC), 3)
    n_keys = int.from_bytes(data[count_offset : count_offset + 4], "big")
    return (
        ("openssh_key", _skip_strings(data, count_offset + 4, n_keys + 1))
        if n_keys
        else None
    )


def detect_private_key(data: bytes) -> tuple[str, int] | None:
    """Return the type and byte length of the private key at the start of `data`, or None.

    Public keys and certificates do not match.
    """
    try:
        if data.startswith(_OPENSSH_MAGIC):
            return _detect_openssh_key(data)
        return _detect_der_key(data) if data and data[0] == _SEQUENCE else None
    except ValueError:
        return None


def is_signed_token(header: str, signature: str) -> bool:
    """Check that a token's header is a JSON object with a known `alg` and that the signature size is valid for it."""
    try:
        algorithm = json.loads(decode_base64(header))["alg"]
        return len(decode_base64(signature)) in _SIGNATURE_BYTES[algorithm]
    except (ValueError, KeyError, TypeError, RecursionError):
        return False
