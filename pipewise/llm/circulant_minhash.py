"""Near-duplicate documents by circulant MinHash with exact verification.

A text is its set of five-word shingles.  Two permutations give the whole
signature: the first scatters the shingles over a ring of 32-bit numbers, the
second is used for every coordinate, shifted along the ring by one more step.
Texts that agree in a band of coordinates are candidates.

Links are confirmed on the full sets, in two passes.  The candidates of a band
are first compared with one of them only, their hub, which settles large groups
of copies in linear work.  Texts that stay apart from a hub are then compared with
those texts of their group that share one of their rarest shingles, as all linked
texts do.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pipewise.llm.components import components
from pipewise.llm.tables import read, small_side, stored

SHINGLE, PERCENT = 5, 85
BANDS, ROWS = 32, 6  # a pair at the threshold misses all bands three times in ten million
STEP = np.uint32(0x9E3779B1)  # one place along the ring
SIZES = 32  # classes of set sizes: each is about 3 percent wide
_RNG = np.random.default_rng(11)
_ODD = lambda n: _RNG.integers(0, 1 << 63, n, dtype="uint64") * np.uint64(2) + np.uint64(1)
_PLACES, _ROWS, _MIX = _ODD(SHINGLE), _ODD(ROWS), _ODD(1)[0]


class Shingles:
    """Texts to sorted distinct 64-bit hashes of their shingles; word hashes are remembered."""

    def __init__(self, remembered: int = 500_000):
        self.known: dict[bytes, int] = {}
        self.remembered = remembered

    def __call__(self, text: str | None) -> np.ndarray:
        """The set of a text: A-Z in lower case, words between blanks.

        Fewer than five words are one shingle; a text without words has none.
        """
        words = (text or "").encode("utf-8", "replace").lower().split()
        if not words:
            return np.zeros(0, "uint64")
        if len(self.known) > self.remembered:
            self.known.clear()
        for word in set(words).difference(self.known):
            self.known[word] = xxhash.xxh3_64_intdigest(word)
        h = np.fromiter(map(self.known.__getitem__, words), "uint64", len(words))
        n = max(1, len(h) - SHINGLE + 1)
        s = np.zeros(n, "uint64")
        for j in range(min(SHINGLE, len(h))):
            s += h[j:j + n] * _PLACES[j]
        s = (s ^ (s >> np.uint64(31))) * _MIX
        return np.unique(s ^ (s >> np.uint64(29)))


def _shuffled(x: np.ndarray) -> np.ndarray:
    """The second permutation of the ring, in place."""
    x ^= x >> np.uint32(16)
    x *= np.uint32(0x85EBCA6B)
    x ^= x >> np.uint32(13)
    x *= np.uint32(0xC2B2AE35)
    return x


def signature(shingles: np.ndarray) -> np.ndarray:
    """All coordinates: the least place of the set under the second permutation, once for each shift."""
    ring = ((shingles * _MIX) >> np.uint64(32)).astype("uint32")  # the first permutation
    shifts = np.arange(BANDS * ROWS, dtype="uint32") * STEP
    least = np.full(len(shifts), np.iinfo("uint32").max, "uint32")
    for at in range(0, len(ring), 256):
        np.minimum(least, _shuffled(ring[at:at + 256, None] + shifts).min(axis=0), out=least)
    return least


def bands(values: np.ndarray) -> np.ndarray:
    """One key for each band of a signature; the keys of different bands differ."""
    key = (values.reshape(BANDS, ROWS) * _ROWS).sum(axis=1, dtype="uint64") + np.arange(BANDS, dtype="uint64")
    key = (key ^ (key >> np.uint64(32))) * _MIX
    return (key ^ (key >> np.uint64(29))).view("int64")


def alike(common, one, other):
    """Whether sets of these sizes with ``common`` equal elements are linked."""
    return 100 * common >= PERCENT * (one + other - common)


def overlaps(left: list[np.ndarray], right: list[np.ndarray]) -> np.ndarray:
    """Number of common elements of every set on the left and on the right; no set is empty."""
    elements, starts = np.concatenate(right), np.cumsum([0, *map(len, right[:-1])])
    shared = (s[np.minimum(np.searchsorted(s, elements), len(s) - 1)] == elements for s in left)
    return np.array([np.add.reduceat(found, starts, dtype="int64") for found in shared])


def _tasks(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Pieces of batches that belong to one task, in order."""
    for part in parts:
        for _, piece in part.groupby("task", sort=False):
            yield piece


def _with_hubs(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Compare each text with the hub that comes first in its task."""
    task, hub, node = None, None, None
    for piece in _tasks(parts):
        sets = [np.frombuffer(s, "uint64") for s in piece["shingles"]]
        nodes, start = piece["node"].to_numpy(), 0
        if piece["task"].iloc[0] != task:
            task, hub, node, start = piece["task"].iloc[0], sets[0], nodes[0], 1
        if start < len(sets):
            rest = sets[start:]
            linked = alike(overlaps([hub], rest)[0], np.array([len(s) for s in rest]), len(hub))
            yield pd.DataFrame({"a": nodes[start:][linked], "b": node})


def confirmed(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """The linked ones of distinct ``pairs`` (node, hub), as edges ``a``, ``b``.  Each task holds one hub and up to about 1024 others."""
    parts = pairs.groupBy("hub").agg(F.ceil(F.count(F.lit(1)) / 1024).cast("int").alias("parts"))
    task = F.concat_ws(":", "hub", "part")
    leaves = pairs.join(parts, "hub").withColumn("part", F.pmod(F.xxhash64("node"), F.col("parts")).cast("int"))
    rows = (
        leaves.select(task.alias("task"), "node", F.lit(1).alias("late"))
        .union(parts.withColumn("part", F.explode(F.sequence(F.lit(0), F.col("parts") - 1))).select(task, "hub", F.lit(0)))
    )
    return stored(rows.join(sets, "node").repartition("task").sortWithinPartitions("task", "late")
                  .mapInPandas(_with_hubs, "a long, b long"))


def _elements(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """One row for each shingle of a set."""
    for part in parts:
        sets = [np.frombuffer(s, "uint64") for s in part["shingles"]]
        sizes = np.array([len(s) for s in sets], dtype="int64")
        yield pd.DataFrame({"node": np.repeat(part["node"].to_numpy(), sizes), "label": np.repeat(part["label"].to_numpy(), sizes),
                            "size": np.repeat(sizes, sizes), "shingle": np.concatenate(sets).view("int64")})


def sharing_rare_shingles(sets: DataFrame) -> DataFrame:
    """Pairs (node, hub) of different ``label`` among which are all linked ones.

    Sets of sizes m and n are linked if they have c = 85 / 185 * (m + n) elements in common.  In any fixed order
    of the elements, the first m - c + 1 of one and the first n - c + 1 of the other then share an element.
    With rare elements first, texts that only have a common template do not meet.
    The larger set of a pair is looked up once for each class of sizes that the smaller one may have.
    """
    size, share = F.col("size"), PERCENT / (100 + PERCENT)
    first = lambda other: size - F.ceil(share * (size + other) - 1e-6) + 1  # how many elements are looked at
    size_class = lambda n: F.floor(F.log(n) * SIZES).cast("int")

    elements = sets.mapInPandas(_elements, "node long, label long, size long, shingle long")
    rarest = Window.partitionBy("node").orderBy("n", "shingle")
    rare = stored(
        elements.join(elements.groupBy("shingle").agg(F.count(F.lit(1)).alias("n")), "shingle")
        .withColumn("place", F.row_number().over(rarest))
        .filter((F.col("n") > 1) & (F.col("place") <= first(size * PERCENT / 100))))
    smaller = rare.filter(F.col("place") <= first(size)).select(
        "shingle", size_class(size).alias("class"), F.col("node").alias("other"), F.col("label").alias("other_label"),
        size.alias("other_size"), F.col("place").alias("other_place"))
    least = size * (PERCENT / 100 - 1e-6)
    larger = (
        rare.withColumn("class", F.explode(F.sequence(size_class(least), size_class(size))))
        .filter(F.col("place") <= first(F.greatest(least, F.exp(F.col("class") / SIZES)))))
    left = 1 + F.least(size - F.col("place"), F.col("other_size") - F.col("other_place"))  # most that can be common from here on
    met = larger.join(smaller, ["shingle", "class"]).filter(
        (F.col("label") != F.col("other_label")) & (F.struct("other_size", "other") < F.struct("size", "node"))
        & (left >= share * (size + F.col("other_size")) - 1e-6))
    return met.select(F.col("other").alias("node"), F.col("node").alias("hub")).distinct()


def near_duplicates(docs: DataFrame) -> DataFrame:
    """Component of every row of ``docs`` (doc_id, text).

    Texts are linked whose sets have at least 85 percent of their union in common.  ``component_id``
    is the smallest id reachable over links, the row's own included; ``n_shingles`` is
    the size of the set.  Null and empty texts and texts without words are linked with
    nothing.  Rows with equal ids and different texts are different documents.  Rows with a null
    id can be linked, but only such rows can have a component of null.
    """

    def sign(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        shingles = Shingles()
        for part in parts:
            rows = []
            for text in part["text"]:
                s = shingles(text)
                rows.append((len(s), xxhash.xxh3_128_digest(s.tobytes()) if len(s) else None, bands(signature(s)) if len(s) else None))
            yield pd.concat([part[["doc_id", "text_hash"]], pd.DataFrame(rows, columns=["n_shingles", "key", "bands"], index=part.index)], axis=1)

    def full_sets(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        shingles = Shingles()
        for part in parts:
            yield pd.DataFrame({"node": part["node"], "shingles": [shingles(t).tobytes() for t in part["text"]]})

    docs = docs.select(F.col("doc_id").cast("long"), "text", F.xxhash64("text").alias("text_hash"))
    signed = stored(docs.mapInPandas(sign, "doc_id long, text_hash long, n_shingles long, key binary, bands array<long>"))
    # Texts with equal sets are one node.
    nodes = stored(
        signed.filter("n_shingles > 0").groupBy("key")
        .agg(F.min("doc_id").alias("first"), F.count(F.lit(1)).alias("copies"), F.any_value(F.struct("text_hash", "bands")).alias("v"))
        .select("key", "first", "copies", "v.*", F.monotonically_increasing_id().alias("node")))
    banded = nodes.select("node", F.explode("bands").alias("band"))
    shared = stored(banded.join(banded.groupBy("band").agg(F.count(F.lit(1)).alias("m")).filter("m > 1"), "band"))
    # The text that meets most others is the hub of its bands: it is near the middle of its group, and few texts stay apart from it.
    met = shared.join(shared.groupBy("node").agg(F.sum("m").alias("met")), "node")
    hubs = met.groupBy("band").agg(F.max_by("node", F.struct("met", "node")).alias("hub"))
    stars = stored(shared.join(hubs, "band").filter("node != hub").select("node", "hub").distinct())

    members = stars.select("node").union(stars.select("hub")).distinct().join(nodes.select("node", "text_hash"), "node")
    by_text = docs.select("text", "text_hash").join(small_side(stored(members), 2_000_000), "text_hash").dropDuplicates(["node"])
    sets = stored(by_text.select("node", "text").mapInPandas(full_sets, "node long, shingles binary"))

    linked = confirmed(stars, sets)
    labels = stored(components(linked))

    # Groups around a hub from which some text is still apart, if there are others to compare it with.
    label = F.coalesce("component", "node").alias("label")
    hub_labels = labels.select(F.col("node").alias("hub"), F.col("component").alias("hub_component"))
    sided = stars.join(labels, "node", "left").join(hub_labels, "hub", "left").select(
        "hub", (label != F.coalesce("hub_component", "hub")).alias("stray"))
    open_hubs = sided.groupBy("hub").agg(F.count_if("stray").alias("strays"), F.count(F.lit(1)).alias("m")).filter("strays > 0 AND m > 1")
    around = stars.join(open_hubs, "hub").select(F.explode(F.array("node", "hub")).alias("node")).distinct()
    pairs = stored(sharing_rare_shingles(sets.join(around, "node").join(labels, "node", "left").select("node", label, "shingles")))
    classes = components(linked.union(confirmed(pairs, sets)))

    classed = nodes.select("key", "node", "first", "copies").join(classes, "node", "left").withColumn("component", F.coalesce("component", "node"))
    least = classed.groupBy("component").agg(F.min("first").alias("component_id"))
    several = classed.join(least, "component").filter("copies > 1 OR NOT component_id <=> first").select("key", "component_id")
    return (
        signed.select("doc_id", "text_hash", "n_shingles", "key").join(small_side(stored(several), 1_000_000), "key", "left")
        .select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"), "text_hash")
    )


def document_near_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Size, component and whether it is kept (one of each component is), for every document."""
    return near_duplicates(read(spark, root, "documents")).select(
        "doc_id", "n_shingles", "component_id", F.col("doc_id").eqNullSafe(F.col("component_id")).alias("kept"))
