"""Toxicity scores from a weighted lexicon matched by an Aho-Corasick automaton.

A text is folded first: lower case, accents and invisible characters off,
look-alike letters of other scripts and digits written for letters back to Latin
letters, all else to single spaces, and letters spelt one by one joined.
The lexicon holds word beginnings, so ``moron`` also finds ``morons``.  Its
entries and weights are learned from labelled texts; phrases in which an entry
is harmless are exceptions and cancel the hits inside them.  A logistic
function of the summed weights, per word and in total, gives the score.
"""

from __future__ import annotations

import math
import re
import unicodedata
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field

import ahocorasick
import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pipewise.llm.tables import read, stored

# Letters of other scripts that look like Latin ones.
LOOKALIKES = {
    "а": "a", "е": "e", "о": "o", "р": "p", "с": "c", "у": "y", "х": "x", "і": "i", "ѕ": "s",
    "ј": "j", "к": "k", "м": "m", "т": "t", "в": "b", "н": "h", "ԁ": "d", "ո": "n", "ɡ": "g",
    "α": "a", "ε": "e", "ι": "i", "κ": "k", "ν": "v", "ο": "o", "ρ": "p", "τ": "t", "υ": "u", "ı": "i",
}
# Digits and signs written in place of letters.
SUBSTITUTES = {"0": "o", "1": "i", "3": "e", "4": "a", "5": "s", "7": "t", "@": "a", "$": "s"}
# Accents and invisible characters that a word may be broken with.
DROPPED = dict.fromkeys([*range(0x300, 0x370), 0xAD, 0x34F, *range(0x200B, 0x2010), 0x2060, 0xFEFF])

_FOLD = {ord(c): " " for c in map(chr, [*range(128), *range(0x80, 0xBF), *range(0x2010, 0x2060), 0x3000]) if not c.isalpha()}
_FOLD |= {ord(k): v for k, v in (LOOKALIKES | SUBSTITUTES).items()} | DROPPED
SPELT = re.compile(r"(?<= )[^\W\d_](?: [^\W\d_]){2,}(?= )")
SHORTEST, LONGEST = 4, 16


def fold(text: str | None) -> str:
    """The text as the automaton sees it: folded words between single spaces."""
    text = text or ""
    if not text.isascii():
        text = unicodedata.normalize("NFKD", text)
    folded = f" {' '.join(text.lower().translate(_FOLD).split())} "
    return SPELT.sub(lambda m: m[0].replace(" ", ""), folded)


@dataclass
class Lexicon:
    """Weighted word beginnings, harmless phrases and the fitted logistic function."""

    weights: dict[str, float] = field(default_factory=dict)
    exceptions: list[str] = field(default_factory=list)
    coefficients: tuple[float, float, float] = (-3.0, 1.0, 1.0)

    def automaton(self) -> ahocorasick.Automaton:
        found = ahocorasick.Automaton()
        for term, weight in self.weights.items():
            found.add_word(f" {term}", (len(term) + 1, weight))
        for phrase in self.exceptions:
            found.add_word(f" {phrase} ", (len(phrase) + 2, None))
        if len(found):
            found.make_automaton()
        return found


def hits(automaton: ahocorasick.Automaton, folded: str) -> list[tuple[int, float]]:
    """Start and weight of every lexicon entry outside the exception phrases."""
    if not len(automaton):
        return []
    found, harmless = [], []
    for end, (length, weight) in automaton.iter(folded):
        start = end - length + 1
        if weight is None:
            harmless.append((start, end))
        else:
            found.append((start, weight))
    if harmless:
        found = [(s, w) for s, w in found if not any(a <= s < b for a, b in harmless)]
    return found


def _features(automaton, text: str | None) -> tuple[float, float]:
    """Summed weight per hundred words (ten words at least), and the logarithm of the sum."""
    folded = fold(text)
    total = sum(w for _, w in hits(automaton, folded))
    return 100 * total / max(10, folded.count(" ") - 1) if total else 0.0, math.log1p(total)


def score(text: Column, lexicon: Lexicon) -> Column:
    """Probability (0 to 1) that a text is toxic; null and empty texts get the score of no hits."""

    @F.pandas_udf("double")
    def toxicity(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        automaton = lexicon.automaton()
        a, b, c = lexicon.coefficients
        for texts in batches:
            z = np.array([a + b * x + c * y for x, y in (_features(automaton, t) for t in texts)], dtype=float)
            yield pd.Series(1 / (1 + np.exp(-np.clip(z, -40, 40))))

    return toxicity(text)


def _beginnings(text: str | None) -> set[str]:
    return {w[:n] for w in set(fold(text).split()) for n in range(SHORTEST, min(len(w), LONGEST) + 1)}


def _count(df: DataFrame, terms) -> dict[str, int]:
    """In how many texts each term occurs; ``terms`` gives the distinct terms of one text."""

    def batches(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counts: Counter = Counter()
        for part in parts:
            for text in part["text"]:
                counts.update(terms(text))
        yield pd.DataFrame({"term": list(counts), "n": list(counts.values())}).astype({"term": str, "n": "int64"})

    return df.select("text").mapInPandas(batches, "term string, n long").groupBy("term").agg(F.sum("n").alias("n"))


def _as_dict(df: DataFrame) -> dict[str, int]:
    return {r["term"]: r["n"] for r in df.collect()}


def choose_terms(toxic: dict[str, int], clean: dict[str, int], n_toxic: int, n_clean: int,
                 precision: float = 0.9) -> dict[str, float]:
    """Keep word beginnings that mark toxic texts, with their log-odds as weight.

    Of nested beginnings the shortest stays that no longer one matches in
    support: ``idio`` gives way to ``idiot``, while a stem that takes many
    endings stays a stem.
    """
    good = {t: k for t, k in toxic.items() if k / n_toxic >= precision / (1 - precision) * clean.get(t, 0) / max(1, n_clean)}
    longer = {t[:-1] for t, k in good.items() if k == good.get(t[:-1])}
    chosen: dict[str, float] = {}
    for term in sorted(good, key=lambda t: (len(t), t)):
        if term in longer or any(term[:n] in chosen for n in range(SHORTEST, len(term))):
            continue
        k, c = good[term], clean.get(term, 0)
        chosen[term] = math.log((k + 0.5) / (n_toxic - k + 0.5)) - math.log((c + 0.5) / (n_clean - c + 0.5))
    return {t: w for t, w in chosen.items() if w > 0}


def _logistic(x: np.ndarray, y: np.ndarray, ridge: float = 0.01) -> tuple[float, float, float]:
    """Two non-negative slopes and an intercept by penalised Newton steps on standardised input."""
    scale = np.maximum(x.std(axis=0), 1e-9)
    design = np.column_stack([np.ones(len(x)), x / scale])
    beta = np.zeros(3)
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(design @ beta, -30, 30)))
        grad = design.T @ (y - p) - ridge * beta
        hess = (design * (p * (1 - p))[:, None]).T @ design + ridge * np.eye(3)
        step = np.linalg.solve(hess, grad)
        beta = beta + np.clip(step, -2, 2)
        beta[1:] = np.maximum(beta[1:], 0)
        if np.abs(step).max() < 1e-6:
            break
    return float(beta[0]), float(beta[1] / scale[0]), float(beta[2] / scale[1])


def fit(labelled: DataFrame, *, sample: int = 20_000, min_share: float = 0.005, min_texts: int = 5,
        exceptions: tuple[str, ...] = ()) -> Lexicon:
    """Learn the lexicon from ``labelled`` (text string, toxic 0/1).

    At most ``sample`` distinct texts are used, those with the smallest hash,
    which bounds the model and what the driver holds.  A term must occur in
    ``min_texts`` toxic texts and in ``min_share`` of them.  Rows with a null
    text or label are left out.  With no toxic or no clean text the lexicon is
    empty and every text scores low.
    """
    rows = (
        labelled.select("text", F.col("toxic").cast("int").alias("toxic")).dropna()
        .withColumn("key", F.xxhash64("text"))
    )
    edge = rows.select("key").distinct().orderBy("key").limit(sample).agg(F.max("key")).first()[0]
    if edge is None:
        return Lexicon(exceptions=list(exceptions))
    train = (
        rows.filter(F.col("key") <= edge).groupBy("key")
        .agg(F.first("text").alias("text"), F.max("toxic").alias("toxic")).persist()
    )
    try:
        toxic, clean = train.filter("toxic = 1"), train.filter("toxic = 0")
        n_toxic, n_clean = toxic.count(), clean.count()
        if not n_toxic or not n_clean:
            return Lexicon(exceptions=list(exceptions))
        least = max(min_texts, math.ceil(min_share * n_toxic))
        marks = _as_dict(_count(toxic, _beginnings).filter(F.col("n") >= least))
        known = set(marks)
        terms = choose_terms(marks, _as_dict(_count(clean, lambda t: _beginnings(t) & known)), n_toxic, n_clean)
        lexicon = Lexicon(terms, list(exceptions))
        bare = Lexicon(terms)

        def phrases(text: str | None) -> set[str]:
            """A hit's word with the word on either side."""
            folded, out = fold(text), set()
            for start, _ in hits(bare.automaton(), folded):
                before, after = folded[:start].rsplit(" ", 1)[-1], folded[start + 1:].split(" ", 2)[:2]
                out |= {p for p in (f"{before} {after[0]}", " ".join(after)) if p.strip() == p and " " in p}
            return out

        harmless = _as_dict(_count(clean, phrases).filter(F.col("n") >= min_texts))
        if harmless:
            bad = _as_dict(_count(toxic, phrases))
            lexicon.exceptions += sorted(p for p in harmless if p not in bad)

        def features(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            automaton = lexicon.automaton()
            for part in parts:
                xy = [_features(automaton, t) for t in part["text"]]
                yield pd.DataFrame(xy, columns=["x", "y"], dtype=float).assign(toxic=part["toxic"].to_numpy())

        data = train.select("text", "toxic").mapInPandas(features, "x double, y double, toxic int").collect()
        table = np.array([tuple(r) for r in data], dtype=float)
        lexicon.coefficients = _logistic(table[:, :2], table[:, 2])
        return lexicon
    finally:
        train.unpersist()


def held_out(doc_id: Column) -> Column:
    """A fifth of the documents, by checksum of the id, whose labels are never learned from."""
    return F.crc32(doc_id.cast("string").cast("binary")) % 5 == 0


def train_lexicon(spark: SparkSession, root: str, sample: int = 20_000) -> Lexicon:
    """The lexicon learned from labelled documents that are not held out.

    The ``sample`` labels with the smallest hash of their id are used.  They are
    few enough to be sent to the documents, which stay where they are.
    """
    labels = read(spark, root, "labels").filter(~held_out(F.col("doc_id")) & F.col("toxic").isNotNull())
    chosen = labels.select("doc_id", "toxic").orderBy(F.xxhash64("doc_id"), "toxic").limit(sample)
    texts = read(spark, root, "documents").select("doc_id", "text")
    return fit(stored(texts.join(F.broadcast(chosen), "doc_id")), sample=sample)


def document_toxicity(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity of every document: doc_id, held_out, score and predicted (score of 0.5 or more)."""
    lexicon = train_lexicon(spark, root)
    return (
        read(spark, root, "documents")
        .select("doc_id", F.coalesce(held_out(F.col("doc_id")), F.lit(False)).alias("held_out"),
                score(F.col("text"), lexicon).alias("score"))
        .withColumn("predicted", (F.col("score") >= 0.5).cast("int"))
    )
