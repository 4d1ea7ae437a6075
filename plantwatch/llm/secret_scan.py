"""Secrets in documents: credentials by their shape, and keys and tokens that prove to be such when decoded.

Three kinds go by shape: `assign` (a password, secret, token or API key with a value of 12 and more
characters), `access` (access key ids) and `hex` (16 and more hexadecimal digits). The others are reported
only if their encoding parses: `private_key` (base64 or hex of a DER key whose nested lengths fit, or of an
OpenSSH key) and `signed_token` (a token whose header is JSON and names its algorithm).
"""

from __future__ import annotations

import base64
import binascii
import json
import re
from bisect import bisect_right
from collections.abc import Iterator
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plantwatch.llm.batches import extend, text as text_of

SHAPES = ("assign", "access", "hex")
KINDS = (*SHAPES, "private_key", "signed_token")
SPANS = "array<struct<kind: string, start: long, end: long>>"
REDACTED = "[secret]"

ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.A | re.I)
ACCESS = re.compile(r"AKIA[A-Z0-9]{14,}")
HEX = re.compile(r"[0-9a-f]{16,}")
#: Base64 whose first byte opens a DER sequence or whose first bytes name an OpenSSH key.
KEY_START = re.compile(r"(?:M[A-P]|b3BlbnNzaC1rZXktdjEA)[A-Za-z0-9+/]{14}")
#: Between lines of base64, which may be indented. Line ends may be escaped, as in JSON.
LINE_END = re.compile(r"(?:(?:\\r)?\\n|\r?\n)[ \t]*")
#: Such a start and all base64 lines after it, which may hold several keys.
BASE64_LINES = re.compile(
    rf"(?:(?<![A-Za-z0-9+/])|(?<=\\n)){KEY_START.pattern}[A-Za-z0-9+/]*(?:{LINE_END.pattern}[A-Za-z0-9+/]+)*"
)
HEX_KEY = re.compile(r"(?<![0-9A-Fa-f])30[0-9A-Fa-f]{62,}")
SIGNED_TOKEN = re.compile(r"(?<![A-Za-z0-9_-])(eyJ[A-Za-z0-9_-]+)\.[A-Za-z0-9_-]+\.[A-Za-z0-9_-]+")
OPENSSH = b"openssh-key-v1\0"
INTEGER, OCTETS, OBJECT_ID, SEQUENCE = 0x02, 0x04, 0x06, 0x30
#: Items that the sequence of a private key has at most (RSA with more than two primes).
MOST_ITEMS = 10


def der_item(data: bytes, at: int) -> tuple[int, int, int] | None:
    """Tag, start and end of the content of the DER item there."""
    if at + 2 > len(data):
        return None
    tag, length, start = data[at], data[at + 1], at + 2
    if length > 0x80:
        size = length & 0x7F
        if size > 4 or start + size > len(data):
            return None
        length, start = int.from_bytes(data[start : start + size]), start + size
    elif length == 0x80:
        return None
    return tag, start, start + length


def der_items(data: bytes, start: int, end: int) -> list[tuple[int, int, int]]:
    """The items that fill the range exactly, else none; none either if there are more than a key has."""
    items = []
    while start < end:
        item = der_item(data, start)
        if item is None or item[2] > end or len(items) == MOST_ITEMS:
            return []
        items.append(item)
        start = item[2]
    return items


def key_length(data: bytes, start: int = 0) -> int:
    """Length of the private key that starts there; 0 if none does."""
    if data.startswith(OPENSSH, start):
        at = start + len(OPENSSH)
        for field in range(6):  # cipher, key derivation, its options, number of keys, public key, private keys
            if at + 4 > len(data):
                return 0
            at += 4 if field == 3 else 4 + int.from_bytes(data[at : at + 4])
        return at - start if at <= len(data) else 0
    whole = der_item(data, start)
    if whole is None or whole[0] != SEQUENCE or whole[2] > len(data):
        return 0
    items = der_items(data, whole[1], whole[2])
    tags = [tag for tag, _, _ in items]
    plain = tags[:1] == [INTEGER] and items[0][2] - items[0][1] == 1 and data[items[0][1]] <= 1
    numbers = plain and len(tags) >= 6 and set(tags[:6]) == {INTEGER}
    curve = plain and tags[1:2] == [OCTETS] and items[1][2] - items[1][1] >= 16
    wrapped = plain and tags[1:3] == [SEQUENCE, OCTETS]
    encrypted = tags == [SEQUENCE, OCTETS]
    if wrapped or encrypted:
        named = der_items(data, *items[-2 if encrypted else 1][1:])
        wrapped = encrypted = bool(named) and named[0][0] == OBJECT_ID
    return whole[2] - start if numbers or curve or wrapped or encrypted else 0


def decoded(letters: str) -> bytes:
    """The bytes of unpadded base64; a single letter left over has none."""
    whole = letters[: len(letters) - (len(letters) % 4 == 1)]
    return base64.b64decode(whole + "=" * (-len(whole) % 4))


def base64_keys(found: str) -> Iterator[tuple[int, int]]:
    """Start and end of each private key in base64 lines. A key starts with a line or right behind another key."""
    lines, at = [], 0
    for end in [*LINE_END.finditer(found), None]:
        lines.append((at, end.start() if end else len(found)))
        at = end.end() if end else at
    letters = "".join(found[start:end] for start, end in lines)
    firsts = [0, *accumulate(end - start for start, end in lines)]

    def place(letter: int) -> int:
        line = bisect_right(firsts, letter) - 1
        return lines[line][0] + letter - firsts[line]

    # Four letters are three bytes, so keys may start in four ways; the letters are decoded once for each.
    data: dict[int, bytes] = {}
    at = 0
    while at < len(letters):
        length = 0
        if KEY_START.match(letters, at):
            if at % 4 not in data:
                data[at % 4] = decoded(letters[at % 4 :])
            length = key_length(data[at % 4], at // 4 * 3)
        if length:
            end = at - (-length * 4 // 3)
            yield place(at), place(end - 1) + 1
            at = end
        else:
            at = firsts[bisect_right(firsts, at)]


def names_algorithm(header: str) -> bool:
    try:
        fields = json.loads(base64.urlsafe_b64decode(header + "=" * (-len(header) % 4)))
    except (ValueError, RecursionError):
        return False
    return isinstance(fields, dict) and isinstance(fields.get("alg"), str)


def secrets_in(text: str) -> Iterator[tuple[int, int, int]]:
    """Start, number of the kind, and end of each secret; those of a kind don't overlap."""
    for m in ASSIGN.finditer(text):
        if m.end(2) - m.start(2) >= 12:
            yield m.start(), 0, m.end()
    for m in ACCESS.finditer(text):
        yield m.start(), 1, m.end()
    for m in HEX.finditer(text):
        yield m.start(), 2, m.end()
    for m in BASE64_LINES.finditer(text):
        for start, end in base64_keys(m[0]):
            yield m.start() + start, 3, m.start() + end
    for m in HEX_KEY.finditer(text):
        if length := key_length(binascii.unhexlify(m[0][: len(m[0]) // 2 * 2])):
            yield m.start(), 3, m.start() + 2 * length
    for m in SIGNED_TOKEN.finditer(text):
        if names_algorithm(m[1]):
            yield m.start(), 4, m.end()


def find_secrets(docs: DataFrame, text: str = "text", keep: list[str] | None = None) -> DataFrame:
    """Adds `secrets` to the kept columns of every row: kind, start and end (code points, end exclusive), in
    the order of start and kind. A null text counts as empty and has none."""

    def compute(texts: pa.Array) -> list:
        return [[[{"kind": KINDS[k], "start": s, "end": e} for s, k, e in sorted(secrets_in(t))] for t in texts.to_pylist()]]

    return extend(docs, [text_of(text)], f"secrets {SPANS}", compute, keep)


def redact_secrets(docs: DataFrame, text: str = "text", mark: str = REDACTED) -> DataFrame:
    """The documents with `mark` in place of each secret; secrets that overlap get one. Nothing else changes."""

    def compute(texts: pa.Array) -> list:
        clean = []
        for whole in texts.to_pylist():
            pieces, at = [], 0
            for start, _, end in sorted(secrets_in(whole)):
                if start >= at:
                    pieces += [whole[at:start], mark]
                at = max(at, end)
            clean.append("".join([*pieces, whole[at:]]) if pieces else None)
        return [clean]

    found = extend(docs, [text_of(text)], "__redacted string", compute)
    return found.withColumn(text, F.coalesce("__redacted", text)).select(*(F.col(f"`{c}`") for c in docs.columns))
