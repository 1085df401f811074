"""Hard negatives for contrastive training, found by Fagin's threshold algorithm.

An anchor's positives are the best-scoring rows of its own label.  Its hard
negatives are rows of other labels that score just below a positive.  Scores are
inner products of vectors with integer components.

Candidates are dealt to blocks.  A block keeps one list per dimension, sorted by
component.  An anchor reads every list from the end that its own sign prefers,
and scores each row it meets from the whole vector.  The last components read
bound what an unread row can score; once that bound is strictly below the kth
score that each window still needs, the rest of the block is left unread.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pipewise.llm.tables import stored

LARGEST = 1 << 22  # components are cut off here, so that every score is exact
BLOCK = 65_536


class SortedLists:
    """Candidates of one block with a sorted list per dimension."""

    def __init__(self, ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray):
        self.ids, self.labels = ids, labels
        self.longest = np.sqrt((vectors * vectors).sum(axis=1).max(initial=0))
        self.vectors, self.small = vectors, vectors.astype("float32")
        self.lists = np.argsort(vectors.T, axis=1).astype("int32")
        self.sorted = np.take_along_axis(vectors.T, self.lists, 1)

    def rounds(self, anchor: np.ndarray, first: int = 32) -> Iterator[tuple[np.ndarray, float]]:
        """Scores of the rows read so far (others are minus infinity), and the most an unread row can score.

        The caller sends the score that unread rows must reach to matter; lists
        are then read as deep as that needs.
        """
        n, up, down = len(self.ids), np.flatnonzero(anchor > 0), np.flatnonzero(anchor < 0)
        vectors = self.small if self.longest * np.sqrt(anchor @ anchor) < 1 << 24 else self.vectors
        anchor_as_read, scores, unread = anchor.astype(vectors.dtype), np.full(n, -np.inf), np.ones(n, bool)
        depths = np.unique(np.append(np.geomspace(max(1, n // first), n, 24).astype(int), n))
        bounds = anchor[up] @ self.sorted[up][:, n - depths] + anchor[down] @ self.sorted[down][:, depths - 1]
        at = step = 0
        while True:
            depth = depths[step]
            met = np.zeros(n, bool)
            met[self.lists[up, n - depth:n - at]] = True
            met[self.lists[down, at:depth]] = True
            new = np.flatnonzero(met & unread) if depth < n else np.flatnonzero(unread)
            scores[new] = vectors[new] @ anchor_as_read
            unread[new] = False
            needed = yield scores, bounds[step] if depth < n else -np.inf
            if depth == n:
                return
            at, step = depth, max(step + 1, int(np.searchsorted(-bounds, -needed, "right")))
            step = min(step, len(depths) - 1)


def best(lists: SortedLists, anchor: np.ndarray, allowed: np.ndarray, windows: list[tuple[float, float]], k: int) -> list[np.ndarray]:
    """Places of the ``k`` best allowed rows of each window (lowest and highest score), ties by smaller id."""
    reading = lists.rounds(anchor)
    scores, bound = next(reading)
    floor = min(low for low, _ in windows)
    while True:
        some = np.flatnonzero(allowed & (scores >= floor) & (scores > -np.inf))
        some = some[np.lexsort((lists.ids[some], -scores[some]))]
        ranked, found, needed = -scores[some], [], np.inf
        for low, high in windows:
            a, b = np.searchsorted(ranked, -high, "left"), np.searchsorted(ranked, -low, "right")
            found.append(some[a:min(b, a + k)])
            needed = min(needed, -ranked[a + k - 1] if b - a >= k else low)
        if bound < needed or bound == -np.inf:
            return found
        scores, bound = reading.send(needed)


def _search(candidates: DataFrame, anchors: DataFrame, tasks: int, k: int, windows: Callable, allowed: Callable) -> DataFrame:
    """The best rows of each window of every anchor in every block the anchor was sent to.

    The candidates of a block come first and are held; anchors are read as a stream.
    """

    def run(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held: list[pd.DataFrame] = []
        block, lists = None, None
        for part in parts:
            for name, rows in part.groupby("block", sort=False):
                if name != block:
                    block, held, lists = name, [], None
                fixed = rows["anchor"].isna()
                if fixed.any():
                    held.append(rows[fixed])
                if fixed.all() or not held and lists is None:
                    continue
                if lists is None:
                    whole = pd.concat(held)
                    lists, held = SortedLists(whole["vec_id"].to_numpy(), whole["label"].to_numpy(), np.stack(whole["v"]).astype(float)), []
                out = []
                for row in rows[~fixed].itertuples():
                    mine = allowed(lists, row)
                    if mine.any():
                        for place, found in enumerate(best(lists, np.asarray(row.v, float), mine, windows(row), k)):
                            out.append((row.anchor, place, lists.ids[found], found, row.v))
                yield _flat(lists, out)

    rows = candidates.unionByName(anchors, allowMissingColumns=True)
    return (
        rows.repartitionByRange(tasks, "block").sortWithinPartitions("block", F.col("anchor").asc_nulls_first())
        .mapInPandas(run, "anchor long, place int, vec_id long, score long")
    )


def _flat(lists: SortedLists, found: list[tuple]) -> pd.DataFrame:
    size = [len(f[2]) for f in found]
    return pd.DataFrame({
        "anchor": np.repeat([f[0] for f in found], size).astype("int64"), "place": np.repeat([f[1] for f in found], size).astype("int32"),
        "vec_id": np.concatenate([f[2] for f in found]) if found else np.zeros(0, "int64"),
        "score": np.concatenate([lists.vectors[f[3]] @ np.asarray(f[4], float) for f in found]).astype("int64") if found else np.zeros(0, "int64"),
    })


def usable(rows: DataFrame) -> DataFrame:
    """Rows with a label and a vector of finite components, which become integers: floor(256 x)."""
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    whole = F.transform("embedding", lambda x: F.greatest(F.lit(-LARGEST), F.least(F.lit(LARGEST), F.floor(x.cast("double") * 256))).cast("int"))
    return rows.filter(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & F.coalesce(finite, F.lit(False))).select(
        F.col("vec_id").cast("long"), F.col("label").cast("long"), whole.alias("v"))


def hard_negatives(rows: DataFrame, is_anchor: Column, *, positives: int = 5, negatives: int = 3,
                   low: int = 50, high: int = 95) -> DataFrame:
    """The hardest negatives of each anchor and positive.

    ``rows`` holds vec_id, label and embedding; rows with a null among them or a component
    that is not finite take no part, and shorter vectors count as ending in zeros.
    An anchor has its ``positives`` best other rows of the same label.
    A negative has another label and a score between ``low`` and ``high`` percent
    of the positive's score; the ``negatives`` best are returned.  Higher scores come first, ties by
    smaller id.  Rows that share the anchor's id are never its partners; repeated
    rows are candidates one by one, but one anchor.
    """
    spark = rows.sparkSession
    ready = usable(rows)
    n, width = ready.agg(F.count(F.lit(1)), F.max(F.size("v"))).first()
    width = width or 1
    ready = ready.withColumn("v", F.concat("v", F.array_repeat(F.lit(0), F.lit(width) - F.size("v"))))
    workers = max(spark.sparkContext.defaultParallelism, 1)
    blocks = max(-(-n // BLOCK), min(workers, -(-n // 1024)), 1)
    part = F.pmod(F.xxhash64("vec_id"), F.lit(blocks))
    anchors = stored(ready.filter(is_anchor).distinct().withColumn("anchor", F.monotonically_increasing_id()))
    everywhere = anchors.withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))))
    of_label = lambda at: F.concat_ws(":", "label", at)

    def another(lists, row):
        return lists.ids != row.vec_id

    def other_label(lists, row):
        return (lists.labels != row.label) & (lists.ids != row.vec_id)

    order = Window.partitionBy("anchor").orderBy(F.desc("score"), "vec_id")
    found = _search(ready.withColumn("block", of_label(part)), everywhere.withColumn("block", of_label(F.col("part"))).drop("part"),
                    max(blocks, workers), positives, lambda row: [(-np.inf, np.inf)], another)
    paired = stored(found.withColumn("at", F.row_number().over(order)).filter(F.col("at") <= positives)
                    .select("anchor", "at", F.col("vec_id").alias("positive_id"), F.col("score").alias("positive_score")))

    def windows(row):
        return [(-(-low * int(s) // 100), high * int(s) // 100) for s in row.scores]

    scores = paired.groupBy("anchor").agg(F.array_sort(F.collect_list(F.struct("at", "positive_score"))).alias("s"))
    wanted = everywhere.join(scores.select("anchor", F.col("s.positive_score").alias("scores")), "anchor")
    below = _search(ready.withColumn("block", part), wanted.withColumnRenamed("part", "block").withColumn("block", F.col("block").cast("long")),
                    max(blocks, workers), negatives, windows, other_label)
    per_positive = Window.partitionBy("anchor", "place").orderBy(F.desc("score"), "vec_id")
    return (
        below.withColumn("rank", F.row_number().over(per_positive)).filter(F.col("rank") <= negatives)
        .withColumn("at", F.col("place") + 1).join(paired, ["anchor", "at"])
        .join(anchors.select("anchor", F.col("vec_id").alias("anchor_id")), "anchor")
        .select("anchor_id", "positive_id", "rank", F.col("vec_id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score"))
    )
