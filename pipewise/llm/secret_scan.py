"""Secrets in texts, also inside nested encodings.

Each text is the first layer.  A layer is scanned for secrets, then unwrapped:
the layer with all its percent, backslash and HTML escapes decoded in place, and
its base64 and compressed parts, are scanned in turn, until nothing new appears.
A layer seen before at the same place is not unwrapped again, which ends cycles.
What is found in a layer is reported at the characters of the original text that
encode it.
"""

from __future__ import annotations

import base64
import bz2
import html
import lzma
import re
import zlib
from bisect import bisect_right
from collections.abc import Callable, Generator, Iterator
from dataclasses import dataclass
from html.entities import html5
from itertools import accumulate

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pipewise.llm.tables import read

KINDS = ("assign", "access", "hex", "opaque")
ASSIGN = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A)
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(r"(?<![0-9a-f])[0-9a-f]{32,}")

ESCAPES = re.compile(
    r"""(?:%[0-9A-Fa-f]{2})+|(?:\\x[0-9A-Fa-f]{2})+|(?:\\u[0-9A-Fa-f]{4})+|\\["'/\\]"""
    r"|&#[0-9]{1,7};|&#[xX][0-9A-Fa-f]{1,6};|&[A-Za-z][A-Za-z0-9]{1,31};")
# Base64 may be wrapped; a line break can also be written as \n, as in JSON.
BREAK = r"[ \t]*(?:\r\n?|\n|(?:\\r)?\\n)[ \t]*"
BASE64 = re.compile(rf"(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/_-]{{16,}}(?:{BREAK}[A-Za-z0-9+/_-]{{16,}})*(?:{BREAK}[A-Za-z0-9+/_-]+)?={{0,2}}")
BREAKS = re.compile(BREAK)
ENCODED = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/_-=%\\&#; \t\r\n"
OVERLAP = 1 << 16
STREAMS = ((b"\x1f\x8b", lambda: zlib.decompressobj(31)), (b"\x78", zlib.decompressobj), (b"BZh", bz2.BZ2Decompressor),
           (b"\xfd7zXZ", lambda: lzma.LZMADecompressor(memlimit=1 << 28)))
MAGIC = tuple(magic for magic, _ in STREAMS)

Span = tuple[str, int, int]


def scan(text: str) -> list[Span]:
    """Secrets written plainly in ``text``: kind, start and end, in order."""
    low = text.lower()
    found = []
    if any(k in low for k in ("passw", "secret", "token", "key")):
        found += [("assign", *m.span()) for m in ASSIGN.finditer(text) if len(m[2]) >= 8]
    if "AKIA" in text:
        found += [("access", *m.span()) for m in ACCESS.finditer(text) if len(m[0]) >= 16]
    found += [("hex", *m.span()) for m in HEX.finditer(text)]
    return sorted(found, key=_order)


def _order(span: Span) -> tuple[int, int, int]:
    return span[1], KINDS.index(span[0]), span[2]


@dataclass
class Layer:
    """Decoded text and the way back: ``where`` maps a span to the original text."""

    text: str
    where: Callable[[int, int], tuple[int, int]]


def _plain(run: str) -> tuple[str, int]:
    """Decoded characters of a run of like escapes, and the length of one escape.

    Bytes become one character each: all that is searched for is ASCII, which no
    part of a longer UTF-8 character can be taken for.
    """
    if run[0] == "&":
        plain = html.unescape(run) if run[1] == "#" else html5.get(run[1:])
        return (run, 1) if plain is None else (plain[:1], len(run))
    if run[0] == "%":
        return bytes.fromhex(run.replace("%", "")).decode("latin-1"), 3
    if run[1] == "x":
        return bytes.fromhex(run.replace("\\x", "")).decode("latin-1"), 4
    if run[1] == "u":
        return "".join(chr(int(unit, 16)) for unit in run.split("\\u")[1:]), 6
    return run[1], 2


def _unescaped(text: str) -> tuple[str, Callable]:
    """``text`` with all escapes decoded in place, and the map of spans back to it."""
    out, at, size = [], 0, 0
    plain_at, coded_at, width = [0], [0], [1]  # pieces: decoded start, encoded start, encoded length of a character
    for m in ESCAPES.finditer(text):
        plain, each = _plain(m[0])
        out += [text[at:m.start()], plain]
        size += m.start() - at
        plain_at += [size, size := size + len(plain)]
        coded_at += [m.start(), at := m.end()]
        width += [each, 1]
    out.append(text[at:])

    def place(i: int) -> tuple[int, int]:
        k = bisect_right(plain_at, i) - 1
        start = coded_at[k] + (i - plain_at[k]) * width[k]
        return start, start + width[k]

    return "".join(out), lambda s, e: (place(s)[0], place(e - 1)[1])


def _inflated(raw: bytes, most: int) -> Generator[bytes, None, int]:
    """Content of all gzip, zlib, bzip2 and xz members at the start of ``raw``, at most ``most`` bytes at a time.

    A damaged or cut stream gives what can be read of it.  Returns how many
    bytes follow the members.
    """
    after = 0
    while make := next((make for magic, make in STREAMS if raw.startswith(magic)), None):
        stream, rest = make(), raw
        try:
            while not stream.eof:
                plain = stream.decompress(rest, most)
                rest = getattr(stream, "unconsumed_tail", b"")
                if plain:
                    yield plain
                elif not rest and not stream.eof:
                    return after
        except (zlib.error, OSError, EOFError, lzma.LZMAError, ValueError):
            return after
        after = len(stream.unused_data)
        raw = stream.unused_data.lstrip(b"\0")
    return after


def _length(raw: bytes) -> int:
    """Bytes of ``raw`` that its compressed members take."""
    parts = _inflated(raw, 1 << 20)
    while True:
        try:
            next(parts)
        except StopIteration as end:
            return len(raw) - end.value


def _blocks(parts: Iterator[bytes], most: int) -> Iterator[str | None]:
    """The parts as texts of about ``most`` characters that overlap; null after an encoded part too long for that.

    A block's last encoded part is repeated whole in the next block.
    """
    held, fresh = "", False
    for part in parts:
        held, fresh = held + part.decode("latin-1"), True
        if len(held) >= most:
            yield held
            whole = len(held.rstrip(ENCODED))
            if whole < len(held) // 2:
                yield None
            held, fresh = held[max(len(held) // 2, min(whole, len(held) - OVERLAP)):], False
    if fresh:
        yield held


def _base64(part: str, most: int) -> Iterator[tuple[int, int, str | None, Callable]]:
    """Decoded texts of base64 lines, like ``_unwrapped``.

    The encoding may begin at any of the lines, as a heading can look like one.
    Beginnings a multiple of four characters apart share one decoding.
    """
    lines = BREAKS.split(part.rstrip("="))
    body = "".join(lines).replace("-", "+").replace("_", "/")
    at, begins = range(len(body)), [0]
    if len(lines) > 1:
        at = [i for a, b in zip([0, *[m.end() for m in BREAKS.finditer(part)]], lines) for i in range(a, a + len(b))]
        begins = [0, *accumulate(map(len, lines[:-1]))]
    for first in {b % 4: b for b in reversed(begins)}.values():
        size = len(body) - first
        size -= size % 4 == 1
        raw = base64.b64decode(body[first:first + size] + "=" * (-size % 4))
        chars = lambda s, e, first=first, size=size: (at[first + s * 4 // 3], at[first + min(size, -(-e * 4 // 3)) - 1] + 1)
        yield 0, len(part), raw.decode("latin-1"), chars
        for b in begins:
            start = (b - first) * 3 // 4
            if b < first or (b - first) % 4 or not raw.startswith(MAGIC, start):
                continue
            packed = raw[start:]
            end = chars(start, start + _length(packed))[1] if len(lines) > 1 else len(part)
            end += len(part[end:end + 2]) - len(part[end:end + 2].lstrip("="))
            for block in _blocks(_inflated(packed, most), most):
                yield at[b], end, block, lambda s, e, n=end - at[b]: (0, n)


def _unwrapped(text: str, most: int) -> Iterator[tuple[int, int, str | None, Callable]]:
    """Encoded parts of ``text``: their span, decoded text (null: not read in one piece) and the map back to the part."""
    if ESCAPES.search(text):
        yield (0, len(text), *_unescaped(text))
    for m in BASE64.finditer(text):
        for start, end, decoded, back in _base64(m[0], most):
            yield m.start() + start, m.start() + end, decoded, back


def find(text: str | None, most: int = 1 << 26) -> tuple[list[Span], list[Span]]:
    """Plain secrets, and all secrets with those of every decoded layer.

    A compressed layer of more than ``most`` bytes is read in overlapping blocks.
    Only where an encoded part inside it fills half a block is the place also
    reported as ``opaque``, for a person to look at.
    """
    text = text or ""
    plain = scan(text)
    found, seen = set(plain), {(hash(text), 0, len(text))}  # hashes, so that blocks read need not be kept
    work = [(Layer(text, lambda s, e: (s, e)), _unwrapped(text, most))]
    while work:
        layer, parts = work[-1]
        start, end, decoded, back = next(parts, (0, 0, "", None))
        if back is None:
            work.pop()
        elif decoded is None:
            found.add(("opaque", *layer.where(start, end)))
        elif decoded:

            def where(s, e, up=layer.where, at=start, back=back):
                a, b = back(s, e)
                return up(at + a, at + b)

            if (key := (hash(decoded), *where(0, len(decoded)))) not in seen:
                seen.add(key)
                found.update((kind, *where(s, e)) for kind, s, e in scan(decoded))
                work.append((Layer(decoded, where), _unwrapped(decoded, most)))
    return plain, sorted(found, key=_order)


RESULT = "plain array<struct<kind:string,start:int,end:int>>, spans array<struct<kind:string,start:int,end:int>>"


def secrets(text: Column) -> Column:
    """Struct of ``plain`` and all ``spans`` (kind, start, end in code points, end exclusive).

    Null and empty texts have none.
    """

    @F.pandas_udf(RESULT)
    def unwrap(texts: pd.Series) -> pd.DataFrame:
        rows = [find(t) for t in texts]
        named = lambda spans: [dict(zip(("kind", "start", "end"), s)) for s in spans]
        return pd.DataFrame({"plain": [named(p) for p, _ in rows], "spans": [named(a) for _, a in rows]})

    return unwrap(text)


def joined(spans: Column) -> Column:
    """Spans as ``kind:start:end``, comma-joined."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def count_kind(spans: Column, kind: str) -> Column:
    return F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("long")


def document_secrets(spark: SparkSession, root: str) -> DataFrame:
    """Secrets of every document: counts and digest of the plain ones, and the list of all."""
    found = read(spark, root, "documents").select("doc_id", secrets(F.col("text")).alias("s"))
    return found.select(
        "doc_id",
        *[count_kind(F.col("s.plain"), k).alias(f"n_{k}") for k in KINDS[:3]],
        F.sha2(joined(F.col("s.plain")), 256).alias("base_sha256"),
        joined(F.col("s.spans")).alias("spans"),
    )
