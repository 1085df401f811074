"""Fill-in-the-middle documents, cut between tokens by a learned rank index.

A token is a word with the blanks before it.  The boundaries of a text are a
sorted list of offsets.  Straight segments predict the offset of a boundary from
its rank and miss it by at most 126 characters; each miss is stored in one byte.
A cut after k tokens is predicted by the segment of k and corrected by the
stored miss, so it is exact.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pipewise.llm.tables import read

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
ERROR = 126


def boundaries(text: str) -> np.ndarray:
    """Offsets of all token boundaries in code points, both ends of the text included.

    Only space and the control characters 9 to 13 are blanks.  Blanks at the end are
    a token of their own.
    """
    codes = np.frombuffer(text.encode(), "u1") if text.isascii() else np.frombuffer(text.encode("utf-32-le", "replace"), "<u4")
    blank = (codes == 32) | ((codes >= 9) & (codes <= 13))
    ends = np.flatnonzero(~blank[:-1] & blank[1:]) + 1
    return np.concatenate([[0], ends, [len(codes)]]) if len(codes) else np.zeros(1, "int64")


class RankIndex:
    """Offsets by rank: segments of bounded error, and what they miss."""

    def __init__(self, offsets: np.ndarray):
        starts, slopes, at = [], [], 0
        while at < len(offsets):
            slope, end = self._segment(offsets, at)
            starts.append(at)
            slopes.append(slope)
            at = end
        self.starts, self.slopes = np.array(starts), np.array(slopes)
        self.bases = offsets[self.starts]
        self.misses = (offsets - self.predicted(np.arange(len(offsets)))).astype("int8")

    @staticmethod
    def _segment(offsets: np.ndarray, at: int) -> tuple[float, int]:
        """Slope and end of the longest segment from ``at``.

        Each further boundary narrows the range of slopes that stay within the
        error; the segment ends where no slope is left.
        """
        low, high, end, width = 0.0, np.inf, at + 1, 64
        while end < len(offsets):
            ranks = np.arange(end, min(end + width, len(offsets)))
            rise, run = offsets[ranks] - offsets[at], ranks - at
            lows = np.maximum(np.maximum.accumulate((rise - ERROR) / run), low)
            highs = np.minimum(np.minimum.accumulate((rise + ERROR) / run), high)
            fits = int(np.argmax(lows > highs)) if lows[-1] > highs[-1] else len(ranks)
            if fits:
                low, high = lows[fits - 1], highs[fits - 1]
            end, width = end + fits, 2 * width
            if fits < len(ranks):
                break
        return (low + high) / 2 if high < np.inf else 0.0, end

    def predicted(self, rank: np.ndarray) -> np.ndarray:
        segment = np.searchsorted(self.starts, rank, "right") - 1
        return np.rint(self.bases[segment] + self.slopes[segment] * (rank - self.starts[segment])).astype("int64")

    def __getitem__(self, rank: np.ndarray) -> np.ndarray:
        """Exact offsets of the boundaries of these ranks."""
        return self.predicted(rank) + self.misses[rank]


def cuts(text: Column, one: Column, other: Column) -> Column:
    """Tokens ``n`` of a text and two cuts, ``low`` and ``high``, as code point offsets.

    The two draws pick a boundary each, all being equally likely.  Null and empty texts have
    no tokens and are cut at 0.
    """

    @F.pandas_udf("n long, low int, high int")
    def places(batches: Iterator[tuple[pd.Series, pd.Series, pd.Series]]) -> Iterator[pd.DataFrame]:
        for texts, a, b in batches:
            rows = np.zeros((len(texts), 3), "int64")
            for i, (t, *draws) in enumerate(zip(texts, a, b)):
                offsets = boundaries(t or "")
                rows[i, 0] = len(offsets) - 1
                rows[i, 1:] = RankIndex(offsets)[np.sort(np.array(draws) % len(offsets))]
            yield pd.DataFrame(rows, columns=["n", "low", "high"])

    return places(text, one, other)


def draws(key: Column, seed: int) -> list[Column]:
    """Four unsigned 32-bit numbers from a seed and a key."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(key.cast("string"), F.lit(""))), 256)
    return [F.conv(F.substring(digest, 8 * k + 1, 8), 16, 10).cast("long") for k in range(4)]


def fill_in_middle(docs: DataFrame, *, seed: int = 42, share: int = 50, suffix_first: int = 80) -> DataFrame:
    """Turn ``share`` percent of the texts into prefix, suffix and middle.

    ``docs`` holds ``doc_id`` and ``text``; other columns are not looked at.  Of the
    changed texts, ``suffix_first`` percent begin with the suffix (form ``spm``), the others with the
    prefix (``psm``).  Empty texts and those that hold one of the markers stay ``plain``; null texts
    are empty.  The seed and the id decide, so equal ids are treated alike; null ids count as
    one id.  Output: doc_id, n (tokens), form, prefix_chars, middle_chars and output.
    """
    one, other, change, order = draws(F.col("doc_id"), seed)
    text = F.col("text")
    marked = F.contains(text, F.lit(PREFIX)) | F.contains(text, F.lit(SUFFIX)) | F.contains(text, F.lit(MIDDLE))
    cut = (
        docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
        .select("doc_id", "text", cuts(text, one, other).alias("cut"),
                F.when((text == "") | marked | (change % 100 >= share), "plain")
                .when(order % 100 < suffix_first, "spm").otherwise("psm").alias("form"))
        .select("doc_id", "text", "cut.*", "form")
    )
    prefix, middle = F.substring(text, F.lit(1), F.col("low")), F.substring(text, F.col("low") + 1, F.col("high") - F.col("low"))
    suffix = F.substring(text, F.col("high") + 1, F.length("text"))
    begin = F.when(F.col("form") == "psm", F.concat(F.lit(PREFIX), prefix, F.lit(SUFFIX), suffix)).otherwise(
        F.concat(F.lit(SUFFIX), suffix, F.lit(PREFIX), prefix))
    changed = F.col("form") != "plain"
    return cut.select(
        "doc_id", "n", "form", F.when(changed, F.col("low").cast("long")).alias("prefix_chars"),
        F.when(changed, (F.col("high") - F.col("low")).cast("long")).alias("middle_chars"),
        F.when(changed, F.concat(begin, F.lit(MIDDLE), middle)).otherwise(text).alias("output"))


def restored(output: Column, form: Column) -> Column:
    """The text before it was cut and put in another order."""
    second = F.when(form == "psm", F.instr(output, SUFFIX)).otherwise(F.instr(output, PREFIX))
    third = F.instr(output, MIDDLE)
    size = len(PREFIX)
    first_part = F.substring(output, F.lit(size + 1), second - size - 1)
    second_part = F.substring(output, second + size, third - second - size)
    middle = F.substring(output, third + size, F.length(output))
    return (F.when(form == "psm", F.concat(first_part, middle, second_part))
            .when(form == "spm", F.concat(second_part, middle, first_part)).otherwise(output))


def document_fill_in_middle(spark: SparkSession, root: str) -> DataFrame:
    """Every document cut for infilling, with digests of the result and of the text rebuilt from it."""
    return fill_in_middle(read(spark, root, "documents")).select(
        "doc_id", "n", "form", "prefix_chars", "middle_chars", F.sha2("output", 256).alias("output_sha256"),
        F.sha2(restored(F.col("output"), F.col("form")), 256).alias("restored_sha256"))
