"""Find credentials in text, and confirm encoded ones by their structure.

Plain patterns catch assignments, access key ids and long hexadecimal strings. Base64 and
hexadecimal runs are also decoded: a run counts as a private key only if it parses as one (DER
with lengths that nest exactly, or the OpenSSH container), and as a signed token only if its
header is JSON that names an algorithm. Random text of the same look is not reported as either.
"""

from __future__ import annotations

import base64
import binascii
import json
import re
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BASE_KINDS = ("assign", "access", "hex")
KINDS = (*BASE_KINDS, "key", "token")
SPANS = "array<struct<kind:string,start:bigint,end:bigint>>"

ASSIGN = re.compile(
    r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
    re.ASCII)
ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
HEX = re.compile(r"[0-9a-f]{24,}")
HEX_BYTES = re.compile(r"(?<![0-9A-Fa-f])(?:[0-9A-Fa-f]{2}){32,}(?![0-9A-Fa-f])")
# Quoted strings, as in JSON, spell a line break as a backslash and a letter.
LINE_BREAK = re.compile(r"\r?\n|(?:\\+r)?\\+n")
# Where the base64 text of a key may start: the tag of a DER sequence, or the OpenSSH name. The letter of a
# line break is not part of it.
KEY_START = re.compile(r"(?:(?<![A-Za-z0-9+])|(?<=\\[nr]))(?=M[A-P][A-Za-z0-9+/]{38}|b3BlbnNzaC1rZXktdjEA)")
# Base64 text, possibly broken into lines as key files are.
BASE64 = re.compile(rf"[A-Za-z0-9+/]+(?:(?:{LINE_BREAK.pattern})[A-Za-z0-9+/]+)*")
TOKEN = re.compile(r"(?<![A-Za-z0-9_-])(eyJ[A-Za-z0-9_-]+)\.[A-Za-z0-9_-]+\.[A-Za-z0-9_-]*")

OPENSSH = b"openssh-key-v1\0"
_SEQUENCE, _INTEGER, _OCTETS = 0x30, 0x02, 0x04


def _elements(data: bytes) -> list[tuple[int, bytes]] | None:
    """The DER elements that fill ``data`` exactly, or None if any length is off."""
    found, at = [], 0
    while at < len(data):
        if at + 2 > len(data):
            return None
        tag, size, at = data[at], data[at + 1], at + 2
        if size >= 0x80:
            wide = size & 0x7F
            if not 1 <= wide <= 4 or at + wide > len(data):
                return None
            size, at = int.from_bytes(data[at:at + wide], "big"), at + wide
        if at + size > len(data):
            return None
        found.append((tag, data[at:at + size]))
        at += size
    return found


def _is_der_key(data: bytes) -> bool:
    outer = _elements(data)
    if not outer or len(outer) != 1 or outer[0][0] != _SEQUENCE:
        return False
    parts = _elements(outer[0][1])
    if not parts or len(parts) < 2 or parts[0] not in ((_INTEGER, b"\0"), (_INTEGER, b"\1")):
        return False
    tags = [tag for tag, _ in parts]
    if tags[:3] == [_INTEGER, _SEQUENCE, _OCTETS]:
        return bool(_elements(parts[1][1]))
    return tags[:2] == [_INTEGER, _OCTETS] or len(tags) >= 6 and set(tags) == {_INTEGER}


def _openssh_size(data: bytes) -> int:
    """The length of the OpenSSH container that ``data`` starts with, or 0."""
    if not data.startswith(OPENSSH):
        return 0
    at = len(OPENSSH)
    for field in range(5):
        if at + 4 > len(data):
            return 0
        size = int.from_bytes(data[at:at + 4], "big")
        at += 4 + (0 if field == 3 else size)
    return at if at <= len(data) else 0


def _der_size(data: bytes) -> int:
    """The length of the DER element that ``data`` starts with, by its header, or 0."""
    size, wide = data[1], data[1] & 0x7F
    if size < 0x80:
        return 2 + size
    return 2 + wide + int.from_bytes(data[2:2 + wide], "big") if 1 <= wide <= 4 else 0


def is_private_key(data: bytes) -> bool:
    return _is_der_key(data) or 0 < _openssh_size(data) == len(data)


def _decoded(run: str) -> bytes:
    run = LINE_BREAK.sub("", run)
    try:
        return base64.b64decode(run + "=" * (-len(run) % 4))
    except (binascii.Error, ValueError):
        return b""


def _end_of(run: re.Match, letters: int) -> int:
    """Where the first so many base64 letters of a run end in its text, line breaks apart; 0 if it has fewer."""
    breaks = 0
    for found in LINE_BREAK.finditer(run[0]):
        if found.start() - breaks >= letters:
            break
        breaks += len(found[0])
    return run.start() + letters + breaks if letters + breaks <= len(run[0]) else 0


def _base64_keys(text: str) -> Iterator[tuple[int, int]]:
    """Start and end of every private key in base64; its own header tells how far it goes."""
    last = 0
    for begun in KEY_START.finditer(text):
        start = begun.start()
        if start < last:
            continue
        run = BASE64.match(text, start)
        if text[start] == "M":
            size = _der_size(_decoded(text[start:start + 8]))
        else:
            whole = LINE_BREAK.sub("", run[0])
            # A single letter left over decodes to nothing.
            size = _openssh_size(_decoded(whole[:len(whole) - (len(whole) % 4 == 1)]))
        letters = -(-size * 4 // 3)
        end = _end_of(run, letters) if size else 0
        if end and is_private_key(_decoded(text[start:end])):
            last = end
            while last - end < -letters % 4 and text[last:last + 1] == "=":
                last += 1
            yield start, last


def is_signed_token(header: str) -> bool:
    try:
        parsed = json.loads(base64.urlsafe_b64decode(header + "=" * (-len(header) % 4)))
    except (binascii.Error, ValueError, RecursionError):
        return False
    return isinstance(parsed, dict) and isinstance(parsed.get("alg"), str)


def _found(text: str) -> Iterator[tuple[str, int, int]]:
    for m in ASSIGN.finditer(text):
        if len(m[1]) >= 6:
            yield "assign", m.start(), m.end()
    for kind, pattern in (("access", ACCESS), ("hex", HEX)):
        for m in pattern.finditer(text):
            yield kind, m.start(), m.end()
    for m in HEX_BYTES.finditer(text):
        if is_private_key(bytes.fromhex(m[0])):
            yield "key", m.start(), m.end()
    for start, end in _base64_keys(text):
        yield "key", start, end
    for m in TOKEN.finditer(text):
        if is_signed_token(m[1]):
            yield "token", m.start(), m.end()


def secrets_in(text: str | None) -> list[tuple[str, int, int]]:
    """``(kind, start, end)`` of every secret, in code points, by start and then kind."""
    return sorted(_found(text or ""), key=lambda s: (s[1], KINDS.index(s[0]), s[2]))


def masked(text: str | None) -> str | None:
    """The text with each secret, or group of overlapping secrets, replaced by ``[secret]``."""
    spans = secrets_in(text)
    if not spans:
        return text
    parts, end = [], 0
    for _, start, stop in spans:
        if start >= end:
            parts += [text[end:start], "[secret]"]
        end = max(end, stop)
    return "".join(parts) + text[end:]


def secret_spans(text: Column) -> Column:
    """Spans of all secrets of a text column as an array of ``(kind, start, end)``."""
    @F.pandas_udf(SPANS)
    def scan(texts: pd.Series) -> pd.Series:
        return texts.map(lambda t: [dict(kind=k, start=a, end=b) for k, a, b in secrets_in(t)],
                         na_action=None)

    return scan(text)


def mask_secrets(docs: DataFrame) -> DataFrame:
    """``docs`` with the secrets of ``text`` masked; rows and other columns stay as they are.

    Null and empty texts, and texts without secrets, come back unchanged.
    """
    @F.pandas_udf("string")
    def clean(texts: pd.Series) -> pd.Series:
        return texts.map(masked, na_action="ignore")

    return docs.withColumn("text", clean("text"))


def _listing(spans: Column) -> Column:
    return F.concat_ws(",", F.transform(spans, lambda s: F.concat_ws(
        ":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))))


def secret_report(docs: DataFrame) -> DataFrame:
    """Per document: how many base secrets of each kind, a digest of them, and all spans.

    Every input row gives one row, with or without secrets; a null text counts as empty. Only
    ``doc_id`` and ``text`` are read, so other columns may have any name.
    """
    found = docs.select("doc_id", secret_spans(F.col("text")).alias("found"))
    base = F.filter("found", lambda s: s["kind"].isin(*BASE_KINDS))

    def count(kind: str) -> Column:
        return F.size(F.filter("found", lambda s: s["kind"] == kind)).cast("bigint").alias(f"n_{kind}")

    return found.select("doc_id", *map(count, BASE_KINDS), F.sha2(_listing(base), 256).alias("base_sha256"),
                        _listing(F.col("found")).alias("spans"))
