"""Near-duplicate documents: an n-gram Jaccard join with Bayesian pruning.

Texts are sets of five-word shingles.  Copies of one word sequence are first
folded into one node.  Nodes that agree in a band of their MinHash signature
are candidates.  A candidate pair's signatures are compared a few values at a
time; once the posterior probability that the similarity reaches the threshold
is below the tolerance, the pair is dropped.  The groups that the remaining
pairs form are then verified exactly on the shingles.

Large groups are compared in blocks, so no task holds one whole, and pairs are
only counted inside a task: what leaves it is one row per text.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pipewise.llm.components import components
from pipewise.llm.tables import read, small_side, stored

SHINGLE, THRESHOLD = 5, 0.8
BANDS, ROWS = 24, 4  # a pair at the threshold misses all bands three times in a million
TOLERANCE = 1e-6
BLOCK = 256
WORD = re.compile(r"[^\W_]+")
_RNG = np.random.default_rng(5)
_FACTORS = _RNG.integers(0, 1 << 63, BANDS * ROWS, dtype="uint64") * np.uint64(2) + np.uint64(1)
_PLACES = _RNG.integers(0, 1 << 63, SHINGLE, dtype="uint64") * np.uint64(2) + np.uint64(1)
_MIX = np.uint64(0x9E3779B97F4A7C15)


class Shingler:
    """Texts to 64-bit shingle hashes; word hashes are remembered."""

    def __init__(self, remembered: int = 250_000):
        self.known: dict[str, int] = {}
        self.remembered = remembered

    def __call__(self, text: str | None) -> tuple[str, np.ndarray]:
        """A key of the word sequence, and its shingles.

        Letter case and punctuation do not count.  Fewer than five words are
        one shingle; a text without words has none and is keyed by its characters.
        """
        words = WORD.findall((text or "").lower())
        if not words:
            return "=" + xxhash.xxh3_128_hexdigest((text or "").encode("utf-8", "replace")), np.zeros(0, "uint64")
        if len(self.known) > self.remembered:
            self.known.clear()
        for word in set(words).difference(self.known):
            self.known[word] = xxhash.xxh3_64_intdigest(word.encode("utf-8", "replace"))
        h = np.fromiter(map(self.known.__getitem__, words), "uint64", len(words))
        n = max(1, len(h) - SHINGLE + 1)
        s = np.zeros(n, "uint64")
        for j in range(min(SHINGLE, len(h))):
            s += h[j:j + n] * _PLACES[j]
        s = (s ^ (s >> np.uint64(31))) * _MIX
        return xxhash.xxh3_128_hexdigest(h.tobytes()), s ^ (s >> np.uint64(29))


def signature(shingles: np.ndarray) -> np.ndarray:
    """MinHash values, 16 bits each; four in a row make the key of a band."""
    least = np.full(len(_FACTORS), np.iinfo("uint64").max, "uint64")
    for at in range(0, len(shingles), 512):
        least = np.minimum(least, (shingles[at:at + 512, None] * _FACTORS).min(axis=0))
    return ((least * _MIX) >> np.uint64(48)).astype("<u2")


def least_matches(step: int = 16) -> list[tuple[int, int]]:
    """After how many compared values how many must agree for a pair to stay.

    With a uniform prior the similarity has a Beta posterior; its tail above
    the threshold is integrated on a grid.
    """
    grid = (np.arange(4000) + 0.5) / 4000
    out = []
    for n in range(step, BANDS * ROWS + 1, step):
        for m in range(n + 1):
            log = m * np.log(grid) + (n - m) * np.log1p(-grid)
            weight = np.exp(log - log.max())
            if weight[grid >= THRESHOLD].sum() >= TOLERANCE * weight.sum():
                out.append((n, m))
                break
    return out


def likely(one: np.ndarray, other: np.ndarray, least: list[tuple[int, int]]) -> np.ndarray:
    """Which pairs of signatures survive the incremental comparison."""
    agree, alive, at = np.zeros((len(one), len(other)), "int16"), None, 0
    for n, m in least:
        for k in range(at, n):
            agree += one[:, k, None] == other[None, :, k]
        at, alive = n, agree >= m
        if not alive.any():
            break
    return alive


def similar(sets: list[np.ndarray], n_first: int | None = None) -> np.ndarray:
    """Which pairs of shingle sets reach the threshold exactly, as a square matrix."""
    size = np.array([len(s) for s in sets])
    values, column, count = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    row, shared = np.repeat(np.arange(len(sets)), size), count > 1
    place = np.cumsum(shared) - 1
    keep = shared[column]
    row, column = row[keep], place[column[keep]]
    order = np.argsort(column, kind="stable")
    row, column = row[order], column[order]
    both = np.zeros((len(sets), len(sets)), "float32")
    for low in range(0, int(shared.sum()), 4096):
        a, b = np.searchsorted(column, (low, low + 4096))
        block = np.zeros((len(sets), 4096), "float32")
        block[row[a:b], column[a:b] - low] = 1
        both += block @ block.T
    either = size[:, None] + size[None, :] - both
    return (both >= THRESHOLD * either - 1e-4) & (either > 0)


def _roots(nodes: np.ndarray, linked: np.ndarray) -> np.ndarray:
    """Smallest node that each one is connected with inside the block."""
    root, index = nodes.copy(), np.arange(len(nodes))
    while True:
        new = np.array([min(root[i], root[linked[i]].min(initial=root[i])) for i in index])
        if (new == root).all():
            return root
        root = new


def _groups(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Consecutive rows of equal ``task``, across batches."""
    held: list[pd.DataFrame] = []
    for part in parts:
        task = part["task"].to_numpy()
        cuts = [0, *(np.flatnonzero(task[1:] != task[:-1]) + 1), len(part)]
        for a, b in zip(cuts, cuts[1:]):
            piece = part.iloc[a:b]
            if held and len(piece) and held[0]["task"].iloc[0] != piece["task"].iloc[0]:
                yield pd.concat(held) if len(held) > 1 else held[0]
                held = []
            if len(piece):
                held.append(piece)
    if held:
        yield pd.concat(held) if len(held) > 1 else held[0]


def _in_blocks(members: DataFrame, group: list[str]) -> DataFrame:
    """Send each member of a group (with its size ``m``) to the tasks that compare its block with every other."""
    blocks = F.ceil(F.col("m") / BLOCK).cast("int")
    mine = F.pmod(F.xxhash64("node"), blocks).cast("int")
    pair = F.transform(F.sequence(F.lit(0), blocks - 1), lambda x: F.struct(F.least(x, mine).alias("i"), F.greatest(x, mine).alias("j")))
    spread = members.withColumn("block", mine).withColumn("pair", F.explode(pair))
    task = F.concat_ws(":", *group, "pair.i", "pair.j")
    kept = [c for c in members.columns if c not in (*group, "m")]
    return spread.select(task.alias("task"), "block", *kept).repartition("task").sortWithinPartitions("task")


def _pairs(block: np.ndarray) -> np.ndarray:
    """Pairs to look at in a task: across its two blocks, or within its only one."""
    across = block[:, None] != block[None, :]
    return across if across.any() else ~np.eye(len(block), dtype=bool)


def near_duplicates(docs: DataFrame) -> DataFrame:
    """Class and links of every row of ``docs`` (doc_id, text).

    ``class_id`` is the smallest id among the documents connected by
    similarities of 0.8 or more, ``n_links`` the number of other documents that
    the document itself is that similar to, copies included.  ``text_hash`` tells rows of
    one id apart, and ``component`` classes of one id.  Null texts are empty texts; an id of null can only represent
    a class of such ids.
    """

    def sign(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        shingle = Shingler()
        for part in parts:
            out = []
            for text in part["text"]:
                key, s = shingle(text)
                value = signature(s) if len(s) else np.zeros(0, "<u2")
                out.append((key, value.tobytes(), value.view("<i8")))
            yield pd.concat([part[["doc_id", "text_hash"]].reset_index(drop=True),
                             pd.DataFrame(out, columns=["key", "signature", "bands"])], axis=1)

    docs = docs.select(F.col("doc_id").cast("long"), "text", F.xxhash64("text").alias("text_hash"))
    signed = stored(docs.mapInPandas(sign, "doc_id long, text_hash long, key string, signature binary, bands array<long>"))
    nodes = stored(
        signed.groupBy("key").agg(F.count(F.lit(1)).alias("copies"), F.min("doc_id").alias("first"),
                                  F.any_value(F.struct("text_hash", "signature", "bands")).alias("v"))
        .select("key", "copies", "first", "v.*", F.monotonically_increasing_id().alias("node"))
    )
    banded = nodes.select("node", F.posexplode("bands").alias("band", "value"))
    buckets = banded.groupBy("band", "value").agg(F.count(F.lit(1)).alias("m")).filter("m > 1")
    candidates = banded.join(buckets, ["band", "value"]).join(nodes.select("node", "signature"), "node")
    least = least_matches()

    def prune(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for group in _groups(parts):
            node = group["node"].to_numpy()
            values = np.frombuffer(b"".join(group["signature"]), "<u2").reshape(len(group), -1)
            root = _roots(node, likely(values, values, least) & _pairs(group["block"].to_numpy()))
            moved = root != node
            if moved.any():
                yield pd.DataFrame({"a": node[moved], "b": root[moved]})

    edges = _in_blocks(candidates, ["band", "value"]).mapInPandas(prune, "a long, b long").distinct()
    groups = components(edges)
    sizes = groups.groupBy("component").agg(F.count(F.lit(1)).alias("m"))
    members = stored(groups.join(sizes, "component").join(nodes.select("node", "key", "copies", "text_hash"), "node"))

    def shingles(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        shingle = Shingler()
        for part in parts:
            rows = [shingle(t) for t in part["text"]]
            yield pd.DataFrame({"key": [k for k, _ in rows], "shingles": [np.unique(s).tobytes() for _, s in rows]})

    sets = (
        docs.join(small_side(members.select("text_hash").distinct(), 2_000_000), "text_hash", "left_semi")
        .dropDuplicates(["text_hash"]).select("text").mapInPandas(shingles, "key string, shingles binary").dropDuplicates(["key"])
    )

    def verify(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for group in _groups(parts):
            node = group["node"].to_numpy()
            linked = similar([np.frombuffer(s, "uint64") for s in group["shingles"]]) & _pairs(group["block"].to_numpy())
            yield pd.DataFrame({"node": node, "root": _roots(node, linked), "links": linked @ group["copies"].to_numpy()})

    whole = members.select("component", "node", "copies", "m", "key").join(sets, "key").drop("key")
    verified = stored(_in_blocks(whole, ["component"]).mapInPandas(verify, "node long, root long, links long"))
    classes = components(verified.filter("node != root").select(F.col("node").alias("a"), F.col("root").alias("b")))
    links = verified.groupBy("node").agg(F.sum("links").alias("links"))
    classed = (
        nodes.select("key", "node", "copies", "first").join(links, "node", "left").join(classes, "node", "left")
        .withColumn("component", F.coalesce("component", "node"))
    )
    ids = classed.groupBy("component").agg(F.min("first").alias("class_id"))
    result = classed.join(ids, "component").select("key", "component", "class_id", (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("n_links"))
    return signed.select("doc_id", "text_hash", "key").join(result, "key").select("doc_id", "class_id", "n_links", "text_hash", "component")


def without_near_duplicates(docs: DataFrame) -> DataFrame:
    """One document of each class: the one with the smallest id, null ids last.  All columns are kept.

    The decision is made on ids and hashes.  Texts are only moved where a row
    occurs twice, or where too many rows are left out for their ids to be sent around.
    """
    rows = stored(near_duplicates(docs).select("doc_id", "text_hash", "component"))
    place = F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "text_hash")
    first = rows.groupBy("component").agg(F.min(place).alias("first"))
    out = stored(rows.join(first, "component").filter(~place.eqNullSafe(F.col("first"))).select("doc_id", "text_hash").distinct())
    repeated = stored(rows.groupBy("doc_id", "text_hash").count().filter("count > 1").select("doc_id", "text_hash"))

    def among(listed: DataFrame, how: str, of: DataFrame) -> DataFrame:
        listed = small_side(listed.toDF("listed_id", "listed_hash"), 2_000_000)
        same = of["doc_id"].cast("long").eqNullSafe(listed["listed_id"]) & (F.xxhash64(of["text"]) == listed["listed_hash"])
        return of.join(listed, same, how)

    kept = among(out, "left_anti", docs)
    if not repeated.limit(1).count():
        return kept
    twice = among(repeated, "left_semi", kept).withColumn("__hash", F.xxhash64("text")).dropDuplicates(["doc_id", "__hash"]).drop("__hash")
    return among(repeated, "left_anti", kept).unionByName(twice)


def document_near_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Class and number of links of every document."""
    return near_duplicates(read(spark, root, "documents")).select("doc_id", "class_id", "n_links")
