"""Find credentials in texts: patterns, then encoded keys and tokens confirmed by their structure.

A long base64 or hexadecimal run is only reported as a key or a signed token
if it decodes to one: DER key encodings are parsed by their nested lengths,
OpenSSH keys by their length-prefixed fields, and signed tokens by their JSON
header.
"""

from __future__ import annotations

import base64
import binascii
import json
import re

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

# Kinds in the order in which spans with the same start are listed; the first
# three are found by pattern alone.
KINDS = ("assign", "access", "hex", "signed_token", "der_key", "openssh_key")

_ASSIGN = re.compile(
    r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII
)
_ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
_HEX = re.compile(r"[0-9a-f]{24,}")
_SIGNED = re.compile(r"(?<![A-Za-z0-9_-])(eyJ[A-Za-z0-9_-]{8,})\.([A-Za-z0-9_-]{2,})\.([A-Za-z0-9_-]*)")
# A line break between parts of a key, real or written out as in a string, with indentation.
_LINE_BREAK = r"[ \t]*(?:\r?\n|(?:\\+r)?\\+n(?:\\\r?\n)?)[ \t]*"
# A base64 run that starts like a DER sequence of 16 bytes or more or an OpenSSH
# key, at its first character or after a written-out escape; continued over
# following lines that hold nothing else.
_BASE64 = re.compile(
    r"(?:M[B-I]|b3)(?:(?<![A-Za-z0-9+/]..)|(?<=\\[nrt]..))[A-Za-z0-9+/]{30,}"
    rf"(?:{_LINE_BREAK}[A-Za-z0-9+/]+(?=={{0,2}}(?:{_LINE_BREAK}|[ \t]*$|[\"'`])))*={{0,2}}"
)
_NOT_BASE64 = re.compile(r"\\+[nr]|[\\\s=]")
_HEX_KEY = re.compile(r"(?<![0-9A-Fa-f])30[0-9A-Fa-f]{62,}")
_OPENSSH = b"openssh-key-v1\0"

SPANS = "array<struct<kind:string,start:int,end:int>>"


def _der_item(data: bytes, at: int) -> tuple[int, int, int]:
    """Tag, content start and content end of the DER item at ``at``; IndexError or ValueError if it isn't one."""
    tag, size, at = data[at], data[at + 1], at + 2
    if size >= 0x80:
        width = size & 0x7F
        if not 1 <= width <= 4 or data[at] == 0:
            raise ValueError("not a definite, minimal length")
        size, at = int.from_bytes(data[at : at + width], "big"), at + width
        if size < 0x80:
            raise ValueError("not a minimal length")
    if at + size > len(data):
        raise ValueError("longer than the data")
    return tag, at, at + size


def der_key_length(data: bytes) -> int:
    """Bytes taken by the key that ``data`` starts with, or 0: a sequence whose items fill it exactly and look like a key's."""
    try:
        tag, at, end = _der_item(data, 0)
        if tag != 0x30:
            return 0
        items, inner = [], at
        while inner < end:
            kind, start, inner = _der_item(data[:end], inner)
            items.append((kind, inner - start, data[start : start + 1]))
            if kind == 0x30:  # nested lengths must fit as well
                while start < inner:
                    start = _der_item(data[:inner], start)[2]
    except (IndexError, ValueError):
        return 0
    kinds = [k for k, _, _ in items]
    numbered = kinds[:1] == [0x02] and items[0][1] == 1
    whole_rsa_or_dsa = numbered and len(kinds) >= 6 and set(kinds) == {0x02}
    private_info = numbered and kinds[1:3] == [0x30, 0x04]
    elliptic = numbered and kinds[1:2] == [0x04] and len(kinds) >= 2 and items[1][1] >= 16
    return end if whole_rsa_or_dsa or private_info or elliptic else 0


def is_openssh_key(data: bytes) -> bool:
    """Whether data is an OpenSSH private key up to its first public key: three strings, a count and a string in bounds."""
    if not data.startswith(_OPENSSH):
        return False
    at = len(_OPENSSH)
    for field in range(5):
        size = int.from_bytes(data[at : at + 4], "big")
        at += 4 + (0 if field == 3 else size)
        if at > len(data) or field == 3 and size < 1:
            return False
    return True


def _is_signed_token(header: str) -> bool:
    try:
        found = json.loads(base64.urlsafe_b64decode(header + "=" * (-len(header) % 4)))
    except (ValueError, RecursionError):
        return False
    return isinstance(found, dict) and isinstance(found.get("alg"), str)


def _encoded_keys(text: str) -> list[tuple[str, int, int]]:
    found = []
    for m in _BASE64.finditer(text):
        packed = _NOT_BASE64.sub("", m[0])
        data = base64.b64decode(packed[: len(packed) - (len(packed) % 4 == 1)] + "=" * (-len(packed) % 4 % 3))
        if is_openssh_key(data):
            found.append(("openssh_key", m.start(), m.end()))
        elif der_key_length(data):
            found.append(("der_key", m.start(), m.end()))
    for m in _HEX_KEY.finditer(text):
        data = binascii.unhexlify(m[0][: len(m[0]) // 2 * 2])
        if size := der_key_length(data):
            found.append(("der_key", m.start(), m.start() + 2 * size))
    return found


def find_secrets(text: str | None) -> list[tuple[str, int, int]]:
    """All secrets of a text as (kind, start, end) in code points, by start and then kind; null: none.

    Spans of one kind don't overlap; spans of different kinds may.
    """
    if not isinstance(text, str) or not text:
        return []
    found = [("assign", *m.span()) for m in _ASSIGN.finditer(text) if len(m[1]) >= 6]
    found += [("access", *m.span()) for m in _ACCESS.finditer(text)]
    found += [("hex", *m.span()) for m in _HEX.finditer(text)]
    found += [("signed_token", *m.span()) for m in _SIGNED.finditer(text) if _is_signed_token(m[1])]
    found += _encoded_keys(text)
    return sorted(found, key=lambda s: (s[1], KINDS.index(s[0]), s[2]))


def secret_spans(text: str | Column) -> Column:
    """Array of (kind, start, end) structs of a text column; empty for null and empty texts."""

    @F.pandas_udf(SPANS)
    def spans(texts: pd.Series) -> pd.Series:
        return pd.Series([[{"kind": k, "start": s, "end": e} for k, s, e in find_secrets(t)] for t in texts], dtype=object)

    return spans(F.col(text) if isinstance(text, str) else text)


def redacted(text: str | Column, mark: str = "[secret]") -> Column:
    """The text column with every secret replaced by ``mark``; overlapping spans become one. Null stays null."""

    @F.pandas_udf("string")
    def redact(texts: pd.Series) -> pd.Series:
        return pd.Series([redact_text(t, mark) for t in texts], dtype=object)

    return redact(F.col(text) if isinstance(text, str) else text)


def redact_text(text: str | None, mark: str) -> str | None:
    out, at = [], 0
    for _, start, end in find_secrets(text):
        if start >= at:
            out += [text[at:start], mark]
        at = max(at, end)
    return "".join([*out, text[at:]]) if out else text
