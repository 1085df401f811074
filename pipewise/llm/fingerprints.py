"""Fingerprints by consistent weighted sampling.

A text is a set of words weighted by their counts.  Each of the fingerprint's
places draws, for every word, two gamma variates and a uniform one from the
word's hash; they turn the weight into a level and a cost, and the word and
level of least cost are the sample.  Two texts draw the same sample with a
probability equal to their generalised Jaccard similarity, so the share of
equal places estimates it.  The cost is a function of word and level alone, so
the least cost stands for the sample.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pipewise.llm.tables import read

PLACES = 64  # of pairs with similarity 0.6, about 4 % then score below 0.5


def _uniform(bits: Column, low: int, width: int) -> Column:
    """A uniform draw in (0, 1) from some bits of a hash."""
    part = F.shiftrightunsigned(bits, low).bitwiseAND(F.lit((1 << width) - 1))
    return (part + F.lit(0.5)) * F.lit(2.0 ** -width)


def sample_cost(word_hash: Column, log_weight: Column, place: int) -> Column:
    """Logarithm of the word's cost at one place.

    With r, c of gamma(2, 1) and b uniform: level = floor(ln w / r + b),
    cost = c / exp(r (level - b) + r).
    """
    one, two = F.xxhash64(word_hash, F.lit(2 * place)), F.xxhash64(word_hash, F.lit(2 * place + 1))
    r = -F.log(_uniform(one, 0, 21) * _uniform(one, 21, 21))
    b = _uniform(one, 42, 21)
    log_c = F.log(-F.log(_uniform(two, 0, 31) * _uniform(two, 31, 31)))
    return log_c - r * (F.floor(log_weight / r + b) - b + F.lit(1.0))


def fingerprints(words: DataFrame, by: list[str], weights: list[str], places: int = PLACES) -> DataFrame:
    """Fingerprints of two weighted word sets: one row per ``by``, one column for each of the two ``weights``.

    ``words`` holds ``by``, ``h`` (hash of the word) and the weights, null for words
    that a set lacks.  Words of equal weight in both are drawn once.  A place
    becomes four hexadecimal digits; an empty set has the places ``0000``.
    """
    one, other = map(F.col, weights)
    side = lambda number, weight: F.struct(F.lit(number).alias("side"), F.log(weight).alias("log_w"))
    drawn = words.select(*by, "h", F.explode(F.when(one.eqNullSafe(other), F.array(side(2, one))).otherwise(
        F.array(side(0, one), side(1, other)))).alias("x")).select(*by, "h", "x.*").filter("log_w IS NOT NULL")
    least = drawn.groupBy(*by, "side").agg(*[F.min(sample_cost(F.col("h"), F.col("log_w"), k)).alias(f"p{k}") for k in range(places)])
    joined = least.groupBy(*by).agg(*[F.min(F.when(F.col("side") != 1 - s, F.col(f"p{k}"))).alias(f"{w}_{k}")
                                     for s, w in enumerate(weights) for k in range(places)])

    def digits(column: str) -> Column:
        value = F.xxhash64(column).bitwiseAND(F.lit(0xFFFF))
        return F.when(F.col(column).isNull(), "0000").otherwise(F.lpad(F.lower(F.hex(value)), 4, "0"))

    return joined.select(*by, *[F.concat(*[digits(f"{w}_{k}") for k in range(places)]).alias(w) for w in weights])


def likeness(one: Column, other: Column, places: int = PLACES) -> Column:
    """Share of equal places of two fingerprints."""
    same = [F.when(F.substring(one, 4 * k + 1, 4) == F.substring(other, 4 * k + 1, 4), 1).otherwise(0) for k in range(places)]
    return sum(same[1:], same[0]) / F.lit(float(places))


def with_next(docs: DataFrame, parts: int) -> DataFrame:
    """Each text with the next one by ascending ``doc_id``; after the last comes the first.

    The ids are cut into ranges of about equal counts, each ordered on its own.
    The first text of a range is also sent to the range before it.  Output:
    ``part``, ``n`` (place in the range), ``doc_id``, ``text``, ``next`` and
    ``guest`` for the rows sent twice.  Null ids come first.
    """
    docs = docs.select(F.col("doc_id"), F.coalesce("text", F.lit("")).alias("text"))
    coarse, fine = min(parts, 1000), -(-parts // 1000)
    cuts = docs.agg(F.percentile_approx("doc_id", [i / coarse for i in range(coarse + 1)], 10_000)).first()[0] or [0]
    cuts = sorted(set(cuts)) + [max(cuts) + 1]
    edges = F.array(*[F.lit(c).cast("long") for c in cuts])
    at = F.greatest(F.lit(1), F.size(F.filter(edges, lambda c: c <= F.col("doc_id"))))
    inner = F.width_bucket(F.col("doc_id").cast("double"), F.element_at(edges, at).cast("double"),
                           F.coalesce(F.try_element_at(edges, at + 1), F.element_at(edges, at) + 1).cast("double"), F.lit(fine))
    part = F.coalesce(at * (fine + 2) + inner, F.lit(-1)).cast("long")
    placed = docs.withColumn("part", part)
    firsts = placed.groupBy("part").agg(F.min("doc_id").alias("first")).orderBy("part").collect()  # one row per range
    before = [(row["first"], firsts[i - 1]["part"], i == 0) for i, row in enumerate(firsts)]
    if not before:
        before = [(None, 0, True)]
    guests = docs.sparkSession.createDataFrame(before, "first long, guest_part long, wraps boolean")
    home = F.struct(F.col("part"), F.lit(0).alias("late"))
    visit = F.struct(F.col("guest_part").alias("part"), F.when(F.col("wraps"), 2).otherwise(1).alias("late"))
    rows = (
        placed.join(F.broadcast(guests), F.col("doc_id").eqNullSafe(F.col("first")), "left")
        .withColumn("to", F.explode(F.when(F.col("guest_part").isNull(), F.array(home)).otherwise(F.array(home, visit))))
        .select("doc_id", "text", "to.part", "to.late")
    )
    order = Window.partitionBy("part").orderBy("late", "doc_id", F.xxhash64("text"))
    return rows.select("part", F.row_number().over(order).alias("n"), "doc_id", "text",
                       F.lead("text").over(order).alias("next"), (F.col("late") > 0).alias("guest"))


def document_fingerprints(spark: SparkSession, root: str, places: int = PLACES) -> DataFrame:
    """Fingerprint of every document and of an edited copy, and their likeness.

    The edit replaces the last quarter of the text by the beginning of the next
    document.
    """
    parts = 4 * int(spark.conf.get("spark.sql.shuffle.partitions"))
    quarter = F.floor(F.length("text") / 4).cast("int")
    edited = F.concat(F.substring(F.col("text"), F.lit(1), F.length("text") - quarter),
                      F.substring(F.coalesce("next", F.lit("")), F.lit(1), quarter))
    docs = with_next(read(spark, root, "documents"), parts)
    facts = docs.select("part", "n", "guest", "doc_id", F.length("text").cast("long").alias("n_chars"),
                        F.sha2(edited, 256).alias("edited_sha256"))
    both = F.array(F.struct(F.lit(0).alias("side"), F.col("text").alias("t")),
                   F.struct(F.lit(1).alias("side"), F.when(~F.col("guest"), edited).alias("t")))
    words = (
        docs.select("part", "n", F.explode(both).alias("v"))
        .select("part", "n", "v.side", F.explode(F.split("v.t", r"\s+")).alias("word"))
        .groupBy("part", "n", F.xxhash64("word").alias("h"))
        .agg(F.sum(1 - F.col("side")).alias("c0"), F.sum("side").alias("c1"))
        .select("part", "n", "h", *[F.when(F.col(c) > 0, F.col(c).cast("double")).alias(to)
                                    for c, to in (("c0", "fingerprint"), ("c1", "edited_fingerprint"))])
    )
    prints = fingerprints(words, ["part", "n"], ["fingerprint", "edited_fingerprint"], places)
    following = F.lead("fingerprint").over(Window.partitionBy("part").orderBy("n"))
    return (
        facts.join(prints, ["part", "n"]).withColumn("following", following).filter(~F.col("guest"))
        .select("doc_id", "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint",
                likeness(F.col("fingerprint"), F.col("edited_fingerprint"), places).alias("near_edited"),
                likeness(F.col("fingerprint"), F.col("following"), places).alias("near_next"))
    )
