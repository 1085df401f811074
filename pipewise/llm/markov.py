"""A hidden Markov language model over words, trained by Baum-Welch.

A latent state emits a symbol.  A word that makes up at least one part in 2^15
of all training tokens is a symbol of its own; all others share symbols by
their ending.  Within such a class a word has its discounted share of the
class's tokens, and what the discount sets aside is the probability of an
unseen word, which counts as one more word of the class.  So the model's size
is bounded while its word counts grow with the corpus.

The score is the exact log-probability: a scaled forward recursion over the
symbols plus the words' shares.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import xxhash
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pipewise.llm.tables import read, stored

STATES, ROUNDS = 6, 5
CLASSES = 512  # symbols shared by the rarer words
SYMBOL_SHARE = 2.0 ** -15  # so there are at most 2^15 words with a symbol of their own
TABLE_SHARE = 2.0 ** -20  # at most 2^20 word counts travel to the executors, the others are joined
END = b"\n"  # no word holds white space


def words(text: str | None) -> list[bytes]:
    """Words between ASCII white space with A-Z lowered, then the end of the text."""
    found = (text or "").encode("utf-8", "replace").lower().split()
    found.append(END)
    return found


def key_of(word: bytes) -> int:
    return xxhash.xxh3_64_intdigest(word) - (1 << 63)


def class_of(word: bytes) -> int:
    return xxhash.xxh32_intdigest(word.rstrip(b".,;:!?")[-4:]) % CLASSES


def count_words(docs: DataFrame) -> DataFrame:
    """Training counts by word key, with the word's class: ``h``, ``g``, ``c``."""

    def rows(counts: Counter) -> pd.DataFrame:
        return pd.DataFrame({"h": np.fromiter(map(key_of, counts), "int64", len(counts)),
                             "g": np.fromiter(map(class_of, counts), "int32", len(counts)),
                             "c": np.fromiter(counts.values(), "int64", len(counts))})

    def count(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counts: Counter = Counter()
        for part in parts:
            for text in part["text"]:
                counts.update(words(text))
            if len(counts) > 1_000_000:
                yield rows(counts)
                counts = Counter()
        yield rows(counts)

    return docs.select("text").mapInPandas(count, "h long, g int, c long").groupBy("h", "g").agg(F.sum("c").alias("c"))


@dataclass
class Counts:
    """Totals of the training corpus, and what executors need to code words."""

    tokens: int
    distinct: int
    discount: float
    keys: np.ndarray  # sorted keys of the words in the table
    counts: np.ndarray
    symbols: np.ndarray  # a symbol of its own, or -1
    class_tokens: np.ndarray
    class_words: np.ndarray

    @property
    def n_symbols(self) -> int:
        return CLASSES + int(self.symbols.max(initial=-1)) + 1

    def share(self, count: np.ndarray, group: np.ndarray) -> np.ndarray:
        """log10 probability of a word within its class; a count of 0 is an unseen word."""
        total = np.maximum(self.class_tokens[group], 1)
        unseen = np.where(self.class_words[group] > 0, self.discount * self.class_words[group], 1) / total
        return np.log10(np.where(count > 0, np.maximum(count - self.discount, 1e-9) / total, unseen))


def corpus_counts(counts: DataFrame) -> Counts:
    """Collect the totals, and the words above ``TABLE_SHARE``, whose number is bounded by it."""
    total = counts.agg(F.sum("c"), F.count("*"), F.count_if(F.col("c") == 1), F.count_if(F.col("c") == 2)).first()
    n, v, once, twice = (int(x or 0) for x in total)
    table = counts.filter(F.col("c") >= max(1, n * TABLE_SHARE)).toPandas().sort_values("h")
    c = table["c"].to_numpy("int64")
    own = c >= max(2, n * SYMBOL_SHARE)
    symbols = np.where(own, np.cumsum(own) - 1, -1)
    classes = (
        counts.filter(F.col("c") < max(2, n * SYMBOL_SHARE)).groupBy("g").agg(F.sum("c").alias("c"), F.count("*").alias("v")).collect()
    )
    tokens, distinct = np.zeros(CLASSES), np.zeros(CLASSES)
    for row in classes:
        tokens[row["g"]], distinct[row["g"]] = row["c"], row["v"]
    discount = min(0.95, max(0.05, once / (once + 2 * twice))) if once else 0.5
    return Counts(n, v, discount, table["h"].to_numpy("int64"), c, symbols, tokens, distinct)


CODED = ("row string, doc_id long, held_out boolean, symbols binary, n_tokens long, n_known long, base double, share double, "
         "rare array<long>, rare_class array<int>")


def coded(docs: DataFrame, shared) -> DataFrame:
    """Texts as symbols; words outside the broadcast table keep their key for the join."""

    def code(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        known, task, n = Counts(**shared.value), TaskContext.get().partitionId(), 0
        place: dict[bytes, int] = {}
        symbol, base, share, key, group = [], [], [], [], []
        for part in parts:
            out = []
            for doc_id, held_out, text in zip(part["doc_id"].astype(object), part["held_out"], part["text"]):
                found = words(text)
                new = list(set(found).difference(place))
                if new:
                    h = np.fromiter(map(key_of, new), "int64", len(new))
                    g = np.fromiter(map(class_of, new), "int32", len(new))
                    at = np.minimum(np.searchsorted(known.keys, h), max(0, len(known.keys) - 1))
                    hit = known.keys[at] == h if len(known.keys) else np.zeros(len(h), bool)
                    c = np.where(hit, known.counts[at], 0) if len(known.keys) else np.zeros(len(h), "int64")
                    own = np.where(hit, known.symbols[at], -1) if len(known.keys) else np.full(len(h), -1)
                    place.update(zip(new, range(len(symbol), len(symbol) + len(new))))
                    symbol += np.where(own >= 0, own + CLASSES, g).tolist()
                    base += np.log10(c + 1).tolist()
                    share += np.where(own >= 0, 0, known.share(c, g)).tolist()
                    key += np.where(hit, 0, h).tolist()
                    group += np.where(hit, -1, g).tolist()
                at = list(map(place.__getitem__, found))
                rare = [i for i in at if group[i] >= 0]
                n += 1
                out.append((f"{task}:{n}", None if pd.isna(doc_id) else doc_id, held_out, np.array([symbol[i] for i in at], "<u2").tobytes(), len(at), len(at) - len(rare),
                            sum([base[i] for i in at]), sum([share[i] for i in at if group[i] < 0]),
                            [key[i] for i in rare], [group[i] for i in rare]))
                if len(place) > 1_000_000:
                    place.clear()
                    for column in (symbol, base, share, key, group):
                        column.clear()
            yield pd.DataFrame(out, columns=[c.split()[0] for c in CODED.split(", ")]).astype({"doc_id": "Int64"})

    return docs.select("doc_id", "held_out", "text").mapInPandas(code, CODED)


def _batches(symbols: list[bytes], tokens: int = 400_000) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Sequences of like length side by side: their places, lengths (falling) and a time-by-sequence array."""
    lengths = np.array([len(s) // 2 for s in symbols])
    order = np.argsort(-lengths, kind="stable")
    at = 0
    while at < len(order):
        longest = lengths[order[at]]
        take = order[at:at + max(1, tokens // longest)]
        take = take[lengths[take] * 2 >= longest] if longest > 64 else take
        block = np.zeros((longest, len(take)), "int32")
        for j, i in enumerate(take):
            block[:lengths[i], j] = np.frombuffer(symbols[i], "<u2")
        yield take, lengths[take], block
        at += len(take)


@dataclass
class Model:
    """Start, transition and emission probabilities; ``emit`` has a row per symbol."""

    start: np.ndarray
    move: np.ndarray
    emit: np.ndarray

    def forward(self, lengths: np.ndarray, block: np.ndarray, keep: bool = False):
        """log10 likelihoods by the scaled forward recursion; with ``keep`` also all scaled values."""
        steps, n = block.shape
        active = np.searchsorted(-lengths, -np.arange(steps), side="left")
        scale = np.ones((steps, n), "float32")
        alphas = np.zeros((steps, n, len(self.start)), "float32") if keep else None
        alpha = np.broadcast_to(self.start, (n, len(self.start)))
        for t in range(steps):
            m = active[t]
            alpha = (alpha[:m] if t == 0 else alpha[:m] @ self.move) * self.emit[block[t, :m]]
            total = alpha.sum(axis=1)
            alpha = alpha / total[:, None]
            scale[t, :m] = total
            if keep:
                alphas[t, :m] = alpha
        likelihood = np.log10(scale, dtype="float64").sum(axis=0)
        return (likelihood, active, scale, alphas) if keep else likelihood

    def expected(self, lengths: np.ndarray, block: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, float]:
        """Expected starts, moves and emissions of a batch, and its log10 likelihood."""
        likelihood, active, scale, alphas = self.forward(lengths, block, keep=True)
        steps, n, k = alphas.shape
        beta = np.ones((n, k), "float32")
        moves = np.zeros((k, k))
        for t in range(steps - 2, -1, -1):
            m = active[t + 1]
            ahead = beta[:m] * self.emit[block[t + 1, :m]] / scale[t + 1, :m, None]
            moves += alphas[t, :m].T @ ahead
            alphas[t + 1, :m] *= beta[:m]
            beta[:m] = ahead @ self.move.T
        alphas[0] *= beta
        used = np.arange(steps)[:, None] < lengths[None, :]
        flat, weight = block[used], alphas[used]
        emitted = np.stack([np.bincount(flat, weight[:, j], len(self.emit)) for j in range(k)], axis=1)
        return alphas[0].sum(axis=0), moves * self.move, emitted, float(likelihood.sum())


def first_model(n_symbols: int, states: int, seed: int = 7) -> Model:
    """Lasting states with random emissions."""
    rng = np.random.default_rng(seed)
    emit = rng.gamma(0.5, size=(n_symbols, states)) + 0.05
    move = np.full((states, states), 0.05 / max(1, states - 1)) + np.eye(states) * (0.95 - 0.05 / max(1, states - 1))
    return Model(np.full(states, 1 / states, "float32"), (move / move.sum(axis=1, keepdims=True)).astype("float32"),
                 (emit / emit.sum(axis=0)).astype("float32"))


def baum_welch(training: DataFrame, n_symbols: int, states: int = STATES, rounds: int = ROUNDS) -> Model:
    """Train on the column ``symbols``.

    Each task sums the expected counts of its texts by symbol; Spark adds them
    up.  What returns has a row per symbol, whatever the size of the corpus.
    """
    model = first_model(n_symbols, states)
    names = [f"s{j}" for j in range(states)]
    schema = "id int, " + ", ".join(f"{c} double" for c in names)
    for _ in range(rounds):

        def expect(parts: Iterator[pd.DataFrame], model=model) -> Iterator[pd.DataFrame]:
            total = np.zeros((n_symbols + states + 1, states))
            for part in parts:
                for _, lengths, block in _batches(part["symbols"].tolist()):
                    starts, moves, emitted, _ = model.expected(lengths, block)
                    total[:n_symbols] += emitted
                    total[n_symbols:-1] += moves
                    total[-1] += starts
            rows = np.flatnonzero(total.any(axis=1))
            yield pd.DataFrame(total[rows], columns=names).assign(id=rows.astype("int32"))[["id", *names]]

        sums = training.select("symbols").mapInPandas(expect, schema).groupBy("id").agg(*[F.sum(c).alias(c) for c in names]).toPandas()
        total = np.zeros((n_symbols + states + 1, states))
        total[sums["id"].to_numpy()] = sums[names].to_numpy()
        emit = total[:n_symbols]
        overall = emit.sum(axis=1, keepdims=True) + 0.5
        emit = emit + 5 * overall / overall.sum()  # what a state never emitted keeps a little of its overall share
        move, start = total[n_symbols:-1] + 0.1, total[-1] + 0.1
        model = Model((start / start.sum()).astype("float32"), (move / move.sum(axis=1, keepdims=True)).astype("float32"),
                      (emit / emit.sum(axis=0)).astype("float32"))
    return model


def score_texts(docs: DataFrame) -> DataFrame:
    """Score ``docs`` (doc_id, text, held_out), learning from the rows that are not held out.

    Null texts count as empty; an empty text is the end token alone.
    """
    spark = docs.sparkSession
    counts = stored(count_words(docs.filter(~F.col("held_out"))))
    known = corpus_counts(counts)
    table = stored(coded(docs, spark.sparkContext.broadcast(dict(vars(known)))))
    model = baum_welch(table.filter("NOT held_out"), known.n_symbols)

    def forward(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for part in parts:
            score = np.zeros(len(part))
            for places, lengths, block in _batches(part["symbols"].tolist()):
                score[places] = model.forward(lengths, block)
            yield part.drop(columns="symbols").assign(path=score)

    columns = ["row", "doc_id", "held_out", "n_tokens", "n_known", "base", "share"]
    scored = table.select(*columns, "symbols").mapInPandas(
        forward, "row string, doc_id long, held_out boolean, n_tokens long, n_known long, base double, share double, path double")
    classes = spark.createDataFrame(
        [(g, float(max(t, 1)), float(known.share(np.array([0]), np.array([g]))[0])) for g, t in enumerate(known.class_tokens)],
        "g int, class_tokens double, unseen double")
    rare = (
        table.select("row", F.explode(F.arrays_zip("rare", "rare_class")).alias("w"))
        .select("row", F.col("w.rare").alias("h"), F.col("w.rare_class").alias("g"))
        .join(counts.select("h", "c"), "h", "left").join(F.broadcast(classes), "g")
        .groupBy("row").agg(
            F.count("c").alias("rare_known"), F.sum(F.log10(F.coalesce("c", F.lit(0)) + 1)).alias("rare_base"),
            F.sum(F.when(F.col("c").isNull(), F.col("unseen")).otherwise(
                F.log10((F.col("c") - known.discount) / F.col("class_tokens")))).alias("rare_share"))
    )
    zero = lambda c: F.coalesce(c, F.lit(0))
    return scored.join(rare, "row", "left").select(
        "doc_id", "held_out", "n_tokens", (F.col("n_known") + zero("rare_known")).alias("n_known"), F.lit(known.tokens).cast("long").alias("train_tokens"),
        (F.col("base") + zero("rare_base") - F.col("n_tokens") * float(np.log10(known.tokens + known.distinct + 1))).alias("base_score"),
        (F.col("path") + F.col("share") + zero("rare_share")).alias("score"))


def document_scores(spark: SparkSession, root: str) -> DataFrame:
    """Score every document, learning from six sevenths of them by checksum of the id."""
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 7 == 2
    return score_texts(read(spark, root, "documents").select("doc_id", "text", F.coalesce(held_out, F.lit(False)).alias("held_out")))
