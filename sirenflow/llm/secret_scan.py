"""Secrets in texts: assignments, access ids, hex runs, and encoded keys and tokens.

Patterns alone find the first three kinds. Longer base64 and hex runs are
candidates only: they are reported once they decode to a private key whose
nested lengths add up, or to a signed token with a readable header.
"""

from __future__ import annotations

import base64
import binascii
import json
import re

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sirenflow.llm.storage import batch_of, map_batches

# Kinds in the order in which spans with the same start are listed.
KINDS = ("assign", "access", "hex", "key", "token")
LEAST_VALUE, LEAST_ACCESS, LEAST_HEX = 6, 20, 24

_ASSIGN = re.compile(r"""(?:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([a-z0-9+/_.=-]+)""", re.I | re.A)
_ACCESS = re.compile(r"AKIA[A-Z0-9]+")
_HEX = re.compile(r"[0-9a-f]{%d,}" % LEAST_HEX)
# Private keys are also written in upper-case hex.
_HEX_KEY = re.compile(r"[0-9A-Fa-f]{%d,}" % LEAST_HEX)
# An encoded key begins a run of letters or a line, and may go on over line
# breaks, also written-out ones, and indents.
_KEY_START = re.compile(r"(?:(?<![A-Za-z0-9+/_-])|(?<=\\n))(?=M[A-P]|b3BlbnNzaC1rZXktdjEA)[A-Za-z0-9+/_-]{40}")
_LETTERS = re.compile(r"[A-Za-z0-9+/_-]+")
_BREAK = re.compile(r"(?:\r?\n|(?:\\+r)?\\+n)[ \t]*(?=[A-Za-z0-9+/_-])")
_PADDING = re.compile("={0,2}")
# Matched from the start of a run only, so a long run is read once.
_SIGNED = re.compile(r"(?<![A-Za-z0-9_-])[A-Za-z0-9_-]{8,}+\.[A-Za-z0-9_-]{2,}+\.[A-Za-z0-9_-]{16,}+")
_LONG_RUN = re.compile(r"[A-Za-z0-9+/_-]{40}")
_OPENSSH = b"openssh-key-v1\0"


def _unbase64(text: str) -> bytes:
    """The decoded bytes of standard or URL-safe base64; none if malformed."""
    text = re.sub(r"\s", "", text).rstrip("=").translate({45: "+", 95: "/"})
    try:
        return base64.b64decode(text + "=" * (-len(text) % 4), validate=True)
    except binascii.Error:
        return b""


def _elements(data: bytes) -> list[tuple[int, bytes]] | None:
    """The (tag, value) elements that fill ``data`` exactly (DER), or None."""
    out, i = [], 0
    while i < len(data):
        if i + 2 > len(data):
            return None
        tag, size, i = data[i], data[i + 1], i + 2
        if size > 0x80:
            n = size & 0x7F
            if n > 4 or i + n > len(data):
                return None
            size, i = int.from_bytes(data[i : i + n], "big"), i + n
        elif size == 0x80:
            return None
        if i + size > len(data):
            return None
        out.append((tag, data[i : i + size]))
        i += size
    return out


def _openssh_size(data: bytes) -> int:
    """The bytes that an OpenSSH key takes by its own lengths; more than there are if it is cut short."""

    def number(i: int) -> int:
        return int.from_bytes(data[i : i + 4], "big")

    i = len(_OPENSSH)
    for _ in range(3):  # cipher, key derivation and its options
        i += 4 + number(i)
    keys, i = number(i), i + 4
    for _ in range(keys + 1):  # public keys, then the private part
        if i + 4 > len(data):
            return len(data) + 1
        i += 4 + number(i)
    return i


def _key_size(data: bytes) -> int:
    """The bytes that the structure at the start of ``data`` takes by its own lengths; 0 if it can't be a key."""
    if data.startswith(_OPENSSH):
        return _openssh_size(data)
    if len(data) < 6 or data[0] != 0x30:
        return 0
    n = data[1] & 0x7F if data[1] > 0x80 else 0
    return 2 + n + int.from_bytes(data[2 : 2 + n], "big") if n else 2 + data[1]


def _letters(text: str, at: int, least: int) -> tuple[str, int]:
    """The base64 letters from ``at`` on, by whole lines until there are ``least``, and their end."""
    parts, n = [], 0
    while True:
        run = _LETTERS.match(text, at)
        parts.append(run[0])
        n, at = n + len(run[0]), run.end()
        more = _BREAK.match(text, at) if n < least else None
        if not more:
            return "".join(parts), at
        at = more.end()


def encoded_key_end(text: str, start: int = 0) -> int | None:
    """Where the private key that begins at ``start`` ends, if one does.

    The key is base64 in one or more lines. Without padding it may be
    followed by a line of other words, so its own lengths tell its end.
    """
    head = _unbase64(text[start : start + 40])
    size = _key_size(head)
    if head.startswith(_OPENSSH):
        least, size, data = 512, 1, b""
        while size > len(data):  # its lengths are spread over the key
            least *= 2
            letters, _ = _letters(text, start, least)
            data = _unbase64(letters[: len(letters) - (len(letters) % 4 == 1)])
            size = _openssh_size(data)
            if size > len(data) and len(letters) < least:
                return None
    elif not size or head[2 + (head[1] & 0x7F if head[1] > 0x80 else 0) :][:2] != b"\x02\x01":  # a version comes first
        return None
    letters, end = _letters(text, start, -(-size * 4 // 3))
    # Letters beyond the key on its last line are not part of any key.
    if len(letters) != -(-size * 4 // 3) or not is_private_key(_unbase64(letters)):
        return None
    return _PADDING.match(text, end).end()


def _encoded_keys(text: str) -> list[tuple[str, int, int]]:
    found, at = [], 0
    while start := _KEY_START.search(text, at):
        end = encoded_key_end(text, start.start())
        if end:
            found.append(("key", start.start(), end))
        at = end or start.end()
    return found


def is_private_key(data: bytes) -> bool:
    """Whether ``data`` is a private key: an RSA, EC, DSA or PKCS #8 structure, or OpenSSH's."""
    if data.startswith(_OPENSSH):
        return _openssh_size(data) == len(data)
    outer = _elements(data)
    if not outer or len(outer) != 1 or outer[0][0] != 0x30:
        return False
    inner = _elements(outer[0][1])
    if not inner or inner[0][0] != 0x02 or len(inner[0][1]) != 1:
        return False
    tags = [tag for tag, _ in inner]
    return (
        (len(tags) >= 6 and set(tags[:6]) == {0x02})  # RSA and DSA: whole numbers
        or (len(tags) >= 2 and tags[1] == 0x04)  # EC: an octet string
        or (len(tags) >= 3 and tags[1:3] == [0x30, 0x04] and bool(_elements(inner[1][1])))  # PKCS #8
    )


def is_signed_token(text: str) -> bool:
    """Whether ``text`` is header.payload.signature with an algorithm in its header."""
    head, payload, _ = text.split(".", 2)
    try:
        header, claims = json.loads(_unbase64(head)), json.loads(_unbase64(payload))
    except ValueError:
        return False
    return isinstance(header, dict) and isinstance(header.get("alg"), str) and isinstance(claims, dict)


def find_secrets(text: str | None) -> list[tuple[str, int, int]]:
    """(kind, start, end) of every secret, by start and then kind; ends are exclusive."""
    text = text or ""
    found = [("assign", *m.span()) for m in _ASSIGN.finditer(text) if len(m[1]) >= LEAST_VALUE]
    found += [("access", *m.span()) for m in _ACCESS.finditer(text) if m.end() - m.start() >= LEAST_ACCESS]
    runs = list(_HEX.finditer(text))
    found += [("hex", *m.span()) for m in runs]
    found += [("key", *m.span()) for m in [*runs, *_HEX_KEY.finditer(text)] if len(m[0]) % 2 == 0 and is_private_key(bytes.fromhex(m[0]))]
    if _LONG_RUN.search(text):
        found += _encoded_keys(text)
    if "ey" in text:  # how base64 of an opening brace begins
        found += [("token", *m.span()) for m in _SIGNED.finditer(text) if is_signed_token(m[0])]
    return sorted(set(found), key=lambda s: (s[1], KINDS.index(s[0]), s[2]))


_SPAN = pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())])
_SPANS = pa.schema([("doc_id", pa.int64()), ("secrets", pa.list_(_SPAN))])


def scan_documents(docs: DataFrame) -> DataFrame:
    """``doc_id`` and ``secrets``, an array of (kind, start, end), for every row.

    Positions count code points. A null text has no secrets; other columns
    play no part.
    """

    def spans(batches):
        for batch in batches:
            found = [[dict(zip(("kind", "start", "end"), s)) for s in find_secrets(t)] for t in batch.column(1).to_pylist()]
            yield batch_of(_SPANS, batch.column(0), found)

    rows = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    return map_batches(rows, spans, "doc_id long, secrets array<struct<kind: string, start: long, end: long>>")


def mask(text: str | None, spans: list[tuple[str, int, int]]) -> str | None:
    """``text`` with every span, or run of overlapping spans, replaced by its kind."""
    if not spans:
        return text
    out, at = [], 0
    for kind, start, end in spans:
        if start >= at:
            out += [text[at:start], f"<{kind}>"]
        at = max(at, end)
    return "".join([*out, text[at:]])


def mask_secrets(docs: DataFrame) -> DataFrame:
    """``docs`` with the secrets in ``text`` masked.

    ``n_chars``, where there is such a whole-number column, follows the new
    text; texts without secrets and all other columns stay as they are.
    """
    counted = dict(docs.dtypes).get("n_chars") in ("int", "bigint")

    def masked(batches):
        for batch in batches:
            at = batch.schema.get_field_index("text")
            texts = batch.column(at).to_pylist()
            found = [find_secrets(t) for t in texts]
            if any(found):
                new = [mask(t, f) for t, f in zip(texts, found)]
                batch = batch.set_column(at, batch.schema.field(at), pa.array(new, batch.schema.field(at).type))
                if counted:
                    k = batch.schema.get_field_index("n_chars")
                    sizes = [len(t) if f else n for t, f, n in zip(new, found, batch.column(k).to_pylist())]
                    batch = batch.set_column(k, batch.schema.field(k), pa.array(sizes, batch.schema.field(k).type))
            yield batch

    return map_batches(docs, masked, docs.schema)
