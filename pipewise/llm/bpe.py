"""Byte-level BPE by a finite-state transducer, and a streaming decoder.

Whether a token may follow another is decided by the two alone, so encoding is
a walk over tokens that agree with their neighbours.  The transducer reads one
byte at a time and knows which tokens end there; the one that agrees with the
token before it is right.  States are made when first reached.
"""

from __future__ import annotations

import base64
import codecs
import os
import re
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pandas as pd
import regex
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pipewise.llm.tables import read

# The split pattern of the vocabulary: contractions, words, numbers, other signs, white space.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

NEVER = 1 << 60
# The same pattern for texts of common Latin characters, on which the faster standard module agrees.
LATIN_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?[^\W\d_]+| ?[0-9]+| ?(?:[^\s\w]|_)+|\s+(?!\S)|\s+"""
NOT_LATIN = re.compile(r"[^\t\n\r\x20-\x7E\xA1-\xB1\xB4-\xB8\xBA\xBB\xBF-\u024F\u2013-\u2026]")


class Merges:
    """The merge rule: how tokens are built, and which may stand side by side."""

    def __init__(self, ranks: dict[bytes, int], halves: dict[bytes, tuple[bytes, bytes]] | None = None):
        self.ranks = ranks
        self.halves = halves or {t: tuple(self.split(t, 2)) for t in ranks if len(t) > 1}

    def split(self, raw: bytes, parts_left: int = 1) -> list[bytes]:
        """Merge neighbours by rank, leftmost first, until none can merge or so many parts are left."""
        ranks, parts = self.ranks, [raw[i:i + 1] for i in range(len(raw))]
        while len(parts) > parts_left:
            rank, at = min((ranks.get(a + b, NEVER), i) for i, (a, b) in enumerate(zip(parts, parts[1:])))
            if rank == NEVER:
                break
            parts[at:at + 2] = [parts[at] + parts[at + 1]]
        return parts

    def side_by_side(self, left: bytes, right: bytes) -> bool:
        """Whether the bytes of both fall into just these two tokens.

        Merges are undone from the last one back.  If the parts that touch
        could have merged before the merge undone last, they would have.
        """
        ranks, halves, before = self.ranks, self.halves, NEVER
        while ranks.get(left + right, NEVER) >= before:
            a = ranks[left] if left in halves else -1
            b = ranks[right] if right in halves else -1
            if a == b == -1:
                return True
            if a > b:
                before, left = a, halves[left][-1]
            else:
                before, right = b + 1, halves[right][0]
        return False


class Transducer:
    """Deterministic bytes-to-tokens machine, built as it is used.

    A state stands for all token beginnings that are open after a byte; they
    are the ends of the longest one, which names the state.  A move lists the
    tokens that end with its byte.  Just one of them may follow the token before
    it, so every position has one last token.  When no beginning older than the
    current byte is open, the tokens up to there are final and are written.  Where
    beginnings stay open, as in long runs of one letter, the tokens that all of them
    share are written after every ``lookahead`` bytes.
    """

    lookahead = 512

    def __init__(self, merges: Merges, remembered: int = 100_000):
        self.merges, self.remembered = merges, remembered
        self.beginnings = {t[:n] for t in merges.ranks for n in range(1, len(t) + 1)}
        self.packed = {t: r.to_bytes(4, "little") for t, r in merges.ranks.items()}
        self.follows: dict[tuple[bytes, bytes], bool] = {}
        self.number, self.names, self.table = {b"": 0}, [b""], [{}]

    def may_follow(self, last: bytes, token: bytes) -> bool:
        if len(self.follows) > self.remembered:
            self.follows.clear()
        known = self.follows[last, token] = not last or self.merges.side_by_side(last, token)
        return known

    def step(self, state: int, byte: int) -> tuple:
        """Add a move: next state, tokens that end here (longest first) with their lengths, the last of them, and
        whether the byte starts the only open beginning."""
        name = self.names[state] + bytes((byte,))
        while name not in self.beginnings:
            name = name[1:]
        if name not in self.number:
            self.number[name] = len(self.names)
            self.names.append(name)
            self.table.append({})
        ended = [name[i:] for i in range(len(name)) if name[i:] in self.packed]
        move = self.table[state][byte] = (self.number[name], [(t, len(t)) for t in ended[:-1]], ended[-1], len(name) == 1)
        return move

    def encode(self, piece: bytes) -> bytes:
        """Ids of one piece as little-endian 32-bit integers."""
        return b"".join(self.stream(piece[at:at + self.lookahead] for at in range(0, len(piece), self.lookahead)))

    def stream(self, parts: Iterable[bytes]) -> Iterator[bytes]:
        """Ids of one piece that comes in parts, each written once no later byte can change it."""
        state, ends = 0, [b""]  # the last token at each position since the last write
        for n, part in enumerate(parts):
            if n:
                at = self._settled(ends, len(self.names[state]))
                if at:
                    yield b"".join(self._back(ends[:at + 1]))
                    ends = ends[at:]
            state, ends, written = self._read(part, state, ends)
            if written:
                yield b"".join(written)
        yield b"".join(self._back(ends))

    @staticmethod
    def _settled(ends: list[bytes], still_open: int) -> int:
        """The last position that the tokens to all positions with an open beginning go through."""
        places = set(range(max(0, len(ends) - 1 - still_open), len(ends)))
        while len(places) > 1:
            last = max(places)
            places.remove(last)
            places.add(last - len(ends[last]))
        return places.pop()

    def _read(self, part: bytes, state: int, ends: list[bytes]) -> tuple[int, list[bytes], list[bytes]]:
        table, follows, written = self.table, self.follows, []
        for byte in part:
            state, longer, token, alone = table[state].get(byte) or self.step(state, byte)
            if alone and len(ends) > 1:
                written += self._back(ends)
                ends = [ends[-1]]
            for t, n in longer:
                last = ends[-n]
                known = follows.get((last, t))
                if known or known is None and self.may_follow(last, t):
                    token = t
                    break
            ends.append(token)
        return state, ends, written

    def _back(self, ends: list[bytes]) -> list[bytes]:
        """Packed tokens that lead to the last position."""
        out, at = [], len(ends) - 1
        while at > 0:
            out.append(self.packed[ends[at]])
            at -= len(ends[at])
        return out[::-1]


class Encoder:
    """Texts to packed ids; pieces seen before are looked up."""

    def __init__(self, merges: Merges, remembered: int = 24_000_000):
        self.transducer, self.remembered, self.held = Transducer(merges), remembered, 0
        self.pieces: dict[str, bytes] = {}  # at most ``remembered`` bytes of pieces and ids
        self.any_script, self.latin = regex.compile(PATTERN), re.compile(LATIN_PATTERN)

    def encode(self, text: str | None) -> bytes:
        text = text or ""
        pieces = (self.any_script if NOT_LATIN.search(text) else self.latin).findall(text)
        known = self.pieces
        if self.held > self.remembered:
            known.clear()
            self.held = 0
        for piece in set(pieces).difference(known):
            ids = known[piece] = self.transducer.encode(piece.encode("utf-8", "replace"))
            self.held += len(piece) + len(ids) + 150  # what Python adds to both
        return b"".join(map(known.__getitem__, pieces))


def decode_stream(ids: np.ndarray, tokens: list[bytes], block: int = 4096) -> Iterator[str]:
    """Text of packed ids in blocks.

    A character may span tokens; the incremental UTF-8 decoder keeps its state
    between blocks and replaces bytes that can never become a character.
    """
    machine = codecs.getincrementaldecoder("utf-8")("replace")
    for at in range(0, len(ids), block):
        yield machine.decode(b"".join(map(tokens.__getitem__, ids[at:at + block].tolist())))
    yield machine.decode(b"", True)


def encoded(text: Column, merges: Broadcast) -> Column:
    """Token ids of a text as little-endian unsigned 32-bit integers; null and empty texts have none."""

    @F.pandas_udf("binary")
    def encode(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        encoder = _kept("encoder", merges, Encoder)
        for texts in batches:
            yield pd.Series([encoder.encode(t) for t in texts], dtype=object)

    return encode(text)


def round_trip(text: Column, merges: Broadcast) -> Column:
    """Token ids of a text and the text that they decode to.

    One worker does both, so the vocabulary is held once.
    """

    @F.pandas_udf("ids binary, decoded string")
    def there_and_back(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        encoder = _kept("encoder", merges, Encoder)
        tokens = _kept("tokens", merges, lambda m: by_id(m.ranks))
        for texts in batches:
            ids = [encoder.encode(t) for t in texts]
            yield pd.DataFrame({"ids": ids, "decoded": ["".join(decode_stream(np.frombuffer(p, "<u4"), tokens)) for p in ids]}, dtype=object)

    return there_and_back(text)


def by_id(ranks: dict[bytes, int]) -> list[bytes]:
    tokens = [b""] * (max(ranks.values()) + 1)
    for token, rank in ranks.items():
        tokens[rank] = token
    return tokens


def _kept(name: str, merges: Broadcast, make: Callable):
    """What a Python worker made from a vocabulary, held with it for the worker's later tasks."""
    held = merges.value
    if name not in held:
        held[name] = make(Merges(held["ranks"], held["halves"]))
    return held[name]


def read_ranks(path: str | None = None) -> dict[bytes, int]:
    """Tokens and ranks from a file of ``<base64> <rank>`` lines.

    By default that is ``byte_bpe_50k.tiktoken`` in the folder that the
    environment variable TOKENIZER_DIR names.  It is read where the program
    starts; executors get the vocabulary by broadcast, as its size is fixed.
    """
    path = path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    with open(path, "rb") as lines:
        return {base64.b64decode(t): int(r) for t, r in map(bytes.split, lines)}


def vocabulary(spark: SparkSession, ranks_path: str | None = None) -> Broadcast:
    """The compiled merges of a rank file, on every executor."""
    merges = Merges(read_ranks(ranks_path))
    return spark.sparkContext.broadcast({"ranks": merges.ranks, "halves": merges.halves})


def document_tokens(spark: SparkSession, root: str, ranks_path: str | None = None) -> DataFrame:
    """Every document encoded and decoded again: token count and digests of both."""
    merges = vocabulary(spark, ranks_path)
    both = read(spark, root, "documents").select("doc_id", round_trip(F.col("text"), merges).alias("both")).select("doc_id", "both.*")
    return both.select(
        "doc_id", F.floor(F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2(F.col("ids"), 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"),
    )
