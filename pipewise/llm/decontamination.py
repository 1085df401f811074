"""Benchmark passages in training texts, by a distributed positional index.

Every benchmark item is cut into windows of consecutive words.  The two rarest
words of each window, by their count in the training texts, are looked up in
the index of ``(word, text, position)`` postings.  Positions are shifted by the
word's place in the window, so postings of one occurrence meet at the same
start.  Meeting exactly they make a phrase candidate, which is compared word by
word; a candidate that differs in other words, and words that meet a few places
apart, are proximity matches.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pipewise.llm.tables import read, small_side
from pipewise.session import materialize

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
# All ASCII characters but digits and letters separate words.
BETWEEN = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"


def words(text: Column) -> Column:
    """Lower-case words (A-Z only are lowered); null and empty texts have none."""
    return F.array_remove(F.split(F.translate(F.coalesce(text, F.lit("")), UPPER, LOWER), BETWEEN), "")


def count_words(text: Column) -> Column:
    return F.size(F.array_remove(F.split(F.coalesce(text, F.lit("")), BETWEEN), "")).cast("long")


def windows(items: DataFrame, width: int = 10) -> DataFrame:
    """Distinct windows (``phrase``, array of words) with a number and the items that hold them.

    An item shorter than ``width`` is one window; one without words has none.
    """
    last = F.greatest(F.size("w") - width, F.lit(0))
    return (
        items.select(F.coalesce(F.col("item_id").cast("string"), F.lit("")).alias("item"), words(F.col("text")).alias("w"))
        .filter(F.size("w") > 0)
        .select("item", "w", F.explode(F.sequence(F.lit(0), last)).alias("at"))
        .select("item", F.slice("w", F.col("at") + 1, F.lit(width)).alias("phrase"))
        .groupBy("phrase").agg(F.collect_set("item").alias("items"))
        .withColumn("win", F.monotonically_increasing_id())
    )


def rarest(wins: DataFrame, docs: DataFrame) -> DataFrame:
    """The two rarest words of each window that texts have: ``word``, ``win``, ``part`` (1 or 2), ``offset`` and ``parts``.

    ``whole`` tells whether texts have all words of the window; else it can only
    be met nearly.
    """
    terms = wins.select("win", F.posexplode("phrase").alias("offset", "word"))
    vocabulary = materialize(terms.select("word").distinct())
    counts = (
        docs.select(F.explode(words(F.col("text"))).alias("word"))
        .join(small_side(vocabulary), "word").groupBy("word").agg(F.count(F.lit(1)).alias("n"))
    )
    order = Window.partitionBy("win").orderBy("n", "word", "offset")
    return (
        terms.join(counts, "word")
        .withColumn("part", F.row_number().over(order)).withColumn("known", F.count(F.lit(1)).over(Window.partitionBy("win")))
        .join(wins.select("win", F.size("phrase").alias("size")), "win")
        .withColumn("parts", F.least("size", F.lit(2)))
        .filter((F.col("known") >= F.col("parts")) & (F.col("part") <= 2))
        .select("word", "win", "part", "offset", "parts", (F.col("known") == F.col("size")).alias("whole"))
    )


def matches(docs: DataFrame, items: DataFrame, *, width: int = 10, slop: int = 2) -> DataFrame:
    """One row per matched text: ``key``, ``hit`` word positions, ``items`` found and ``n_near``.

    ``key`` is ``text_key`` of the text, so equal rows share one result.
    ``n_near`` counts starts where a window's two rarest words lie as in the
    window, or up to ``slop`` places nearer or farther, but the window does not
    stand there word by word.
    """
    docs = docs.select("text")
    wins = materialize(windows(items, width))
    anchors = materialize(rarest(wins, docs))
    postings = (
        docs.select(text_key(F.col("text")).alias("key"), F.posexplode(words(F.col("text"))).alias("pos", "word"))
        .join(small_side(anchors), "word")
        .select("key", "win", "part", "parts", "whole", (F.col("pos") - F.col("offset")).alias("start"))
    )
    shifts = F.when((F.col("part") == 1) & (F.col("parts") == 2), F.sequence(F.lit(-slop), F.lit(slop))).otherwise(F.array(F.lit(0)))
    met = (
        postings.withColumn("shift", F.explode(shifts))
        .groupBy("key", "win", (F.col("start") + F.col("shift")).alias("start"))
        .agg(
            F.max(F.when(F.col("part") == 1, F.when((F.col("shift") == 0) & F.col("whole"), 2).otherwise(1)).otherwise(0)).alias("first"),
            F.max(F.when(F.col("part") == F.col("parts"), 1).otherwise(0)).alias("last"),
        )
        .filter((F.col("first") > 0) & (F.col("last") == 1))
    )
    found = materialize(met.select("key", "win", "start", ((F.col("first") == 2) & (F.col("start") >= 0)).alias("phrase_start")))
    exact = found.filter("phrase_start").join(small_side(wins), "win")
    starts = exact.groupBy("key").agg(F.collect_list(F.struct("start", "phrase", "items")).alias("starts"))
    texts = (
        docs.withColumn("key", text_key(F.col("text")))
        .join(small_side(found.select("key").distinct(), 2_000_000), "key", "left_semi")
        .dropDuplicates(["key"]).select("key", words(F.col("text")).alias("w"))
    )
    near = found.filter("NOT phrase_start").groupBy("key").agg(F.collect_set("start").alias("near"))
    is_phrase = lambda s: F.slice(F.col("w"), s["start"] + 1, F.size(s["phrase"])) == s["phrase"]
    places = F.transform("hits", lambda s: F.sequence(s["start"], s["start"] + F.size(s["phrase"]) - 1))
    return (
        texts.join(starts, "key", "left").join(near, "key", "left")
        .withColumn("starts", F.coalesce("starts", F.array()))
        .select("key", F.filter("starts", is_phrase).alias("hits"), F.coalesce("near", F.array()).alias("near"),
                F.transform(F.filter("starts", lambda s: ~is_phrase(s)), lambda s: s["start"]).alias("missed"))
        .select("key", F.array_distinct(F.flatten(places)).alias("hit"),
                F.array_sort(F.array_distinct(F.flatten(F.transform("hits", lambda s: s["items"])))).alias("items"),
                F.size(F.array_union("near", "missed")).alias("n_near"))
    )


def text_key(text: Column) -> Column:
    """A key of the text's content: two hashes and the length, so that different texts do not meet."""
    text = F.coalesce(text, F.lit(""))
    return F.concat_ws(":", F.xxhash64(text), F.hash(text), F.octet_length(text))


def without_benchmark_passages(docs: DataFrame, items: DataFrame, *, width: int = 10) -> DataFrame:
    """``docs`` without the rows that hold a window of any item; all columns are kept."""
    dirty = materialize(matches(docs, items, width=width).filter(F.size("hit") > 0).select(F.col("key").alias("__key")))
    return docs.withColumn("__key", text_key(F.col("text"))).join(small_side(dirty), "__key", "left_anti").drop("__key")


def document_contamination(spark: SparkSession, root: str) -> DataFrame:
    """Words of every document that lie in benchmark passages, and the items they come from."""
    docs = read(spark, root, "documents").select("doc_id", "text")
    found = matches(docs, read(spark, root, "benchmark"))
    return (
        docs.select("doc_id", text_key(F.col("text")).alias("key"), count_words(F.col("text")).alias("n_words"))
        .join(found, "key", "left")
        .select(
            "doc_id", "n_words",
            F.coalesce(F.size("hit"), F.lit(0)).cast("long").alias("n_hit"),
            F.coalesce(F.size("items"), F.lit(0)).cast("long").alias("n_items"),
            F.sha2(F.coalesce(F.array_join("items", ","), F.lit("")), 256).alias("items_sha256"),
            F.coalesce(F.size("hit") > 0, F.lit(False)).alias("contaminated"),
            F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
        )
    )
