"""Personal data in texts, found by weak supervision.

Plain email addresses, IP addresses, card and phone numbers follow fixed
patterns and are always reported.  Looser candidates (national phone numbers,
addresses spelt with ``(at)``, bank accounts) are judged: pattern, gazetteer,
context and checksum labelers vote on every candidate of the corpus,
expectation-maximisation estimates from their agreement how reliable each one
is, and a classifier trained on the resulting probabilities decides.  Only the
table of vote combinations leaves the executors; its size does not depend on
the corpus.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pipewise.llm.tables import read

KINDS = ("email", "ip", "card", "phone", "iban")
LOCAL = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
IP = re.compile(r"(?<![0-9])[0-9]+(?:\.[0-9]+){3}")
CARD = re.compile(r"(?<![0-9])[0-9](?:[\x20-]?[0-9])+")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
DIGIT = re.compile(r"[0-9]")

SPELT_EMAIL = re.compile(
    r"(?<![A-Za-z0-9._%+-])[A-Za-z0-9._%+-]{1,64}\x20?[(\[{<](?:at|AT|arobase)[)\]}>]\x20?[A-Za-z0-9-]{1,63}"
    r"(?:\x20?(?:\.|[(\[{<](?:dot|DOT|point)[)\]}>])\x20?[A-Za-z0-9-]{1,63}){1,6}")
LOCAL_PHONE = re.compile(r"(?<![\w+.-])(?:\([0-9]{2,5}\)|[0-9]{2,5})(?:[\x20./-]{1,2}[0-9]{2,5}){1,5}(?![\w-]|\.[0-9])")
IBAN = re.compile(r"(?<![A-Za-z0-9])[A-Z]{2}[0-9]{2}(?:\x20?[A-Z0-9]{4}){2,7}(?:\x20?[A-Z0-9]{1,3})?(?![A-Za-z0-9])")

# Gazetteers: common top-level domains, calling codes, and account lengths by country.
DOMAINS = set("com org net edu gov io co info biz eu uk fr de es it nl be ch at pl se no dk fi pt ie us ca au nz jp cn in br".split())
CALLING = set("1 7 20 27 30 31 32 33 34 36 39 40 41 43 44 45 46 47 48 49 51 52 54 55 56 57 60 61 62 63 64 65 66 81 82 84 86 90 91 92 351 352 353 358 420".split())
ACCOUNTS = {"AT": 20, "BE": 16, "CH": 21, "DE": 22, "DK": 18, "ES": 24, "FI": 18, "FR": 27, "GB": 22, "IE": 22,
            "IT": 27, "LU": 20, "NL": 18, "NO": 15, "PL": 28, "PT": 25, "SE": 24}
# Words that announce a kind, and words that announce another number.
CONTEXT = {
    "email": ("mail", "contact", "write", "address", "courriel", "correo"),
    "ip": ("ip", "host", "server", "address", "login"),
    "card": ("card", "visa", "payment", "carte", "tarjeta", "karte", "credit"),
    "phone": ("phone", "tel", "call", "mobile", "fax", "contact", "appel", "llam", "ruf"),
    "iban": ("iban", "account", "bank", "compte", "konto", "cuenta", "transfer"),
}
ELSEWHERE = ("version", "order", "invoice", "isbn", "serial", "page", "chapter", "section", "date", "ref")

Span = tuple[str, int, int]


def luhn(digits: str) -> bool:
    values = [int(d) for d in reversed(digits)]
    return sum(values[0::2] + [v * 2 - 9 * (v > 4) for v in values[1::2]]) % 10 == 0


def _digits(text: str) -> str:
    return "".join(DIGIT.findall(text))


def _emails(text: str) -> Iterator[tuple[int, int]]:
    """Leftmost non-overlapping addresses, found from each ``@`` outwards in linear time."""
    free, at = 0, text.find("@")
    while at >= 0:
        start = free + len(text[free:at].rstrip(LOCAL))
        domain = DOMAIN.match(text, at + 1) if start < at else None
        if domain:
            yield start, domain.end()
        free = domain.end() if domain else at + 1
        at = text.find("@", free)


def plain(text: str) -> list[Span]:
    """Spans of the fixed patterns, by start and then kind."""
    found = [("email", s, e) for s, e in _emails(text)]
    if DIGIT.search(text):
        for m in IP.finditer(text):
            if all(len(p.lstrip("0")) <= 3 and int(p[-3:]) <= 255 for p in m[0].split(".")):
                found.append(("ip", *m.span()))
        for m in CARD.finditer(text):
            if m.end() - m.start() >= 12 and 12 <= len(d := _digits(m[0])) <= 19 and luhn(d):
                found.append(("card", *m.span()))
        for m in PHONE.finditer(text):
            if 9 <= len(_digits(m[0])) <= 15:
                found.append(("phone", *m.span()))
    return sorted(found, key=_order)


def _order(span: Span) -> tuple[int, int, int]:
    return span[1], KINDS.index(span[0]), span[2]


def loose(text: str, taken: list[Span]) -> list[Span]:
    """Candidates of the looser patterns that overlap no span already taken."""
    found = []
    if any(b in text for b in ("at)", "at]", "at}", "at>", "AT)", "AT]", "AT}", "AT>", "arobase")):
        found += [("email", *m.span()) for m in SPELT_EMAIL.finditer(text)]
    if DIGIT.search(text):
        found += [("iban", *m.span()) for m in IBAN.finditer(text)]
        found += [("phone", *m.span()) for m in LOCAL_PHONE.finditer(text) if 7 <= len(_digits(m[0])) <= 15]
    out, busy = [], [(s, e) for _, s, e in taken]
    for kind, start, end in found:
        if not any(s < end and start < e for s, e in busy):
            busy.append((start, end))
            out.append((kind, start, end))
    return out


def votes(text: str, span: Span) -> tuple[int, int, int, int]:
    """Pattern, gazetteer, context and checksum labelers: 1 personal, 0 not, -1 no opinion."""
    kind, start, end = span
    found, digits = text[start:end], _digits(text[start:end])
    before = text[max(0, start - 40):start].lower()
    context = 1 if any(w in before for w in CONTEXT[kind]) else 0 if any(w in before for w in ELSEWHERE) else -1
    if kind == "email":
        last = re.findall(r"[A-Za-z0-9-]+", found)[-1].lower()
        return int("@" in found or "(at)" in found.lower() or "[at]" in found.lower()), 1 if last in DOMAINS else -1, context, -1
    if kind == "ip":
        first = int(found.split(".")[0][-3:])
        return 1, int(0 < first < 224), context, -1
    if kind == "card":
        return int(len(digits) in (13, 15, 16)), int(digits[0] in "3456"), context, int(luhn(digits))
    if kind == "iban":
        packed = found.replace(" ", "")
        number = "".join(str(int(c, 36)) for c in packed[4:] + packed[:4])
        return 1, int(ACCOUNTS.get(packed[:2]) == len(packed)), context, int(int(number) % 97 == 1)
    if found[0] == "+":
        return 1, int(any(digits[:n] in CALLING for n in (1, 2, 3))), context, int(9 <= len(digits) <= 15)
    groups = re.findall(r"[0-9]+", found)
    shaped = [len(g) for g in groups] in ([3, 3, 4], [2, 2, 2, 2, 2]) or found[0] == "("
    abroad = digits.startswith("00") and any(digits[2:2 + n] in CALLING for n in (1, 2, 3))
    return int(shaped), 1 if abroad or digits[0] == "0" and len(digits) == 10 else -1, context, int(9 <= len(digits) <= 15)


@dataclass
class SpanClassifier:
    """Labeler reliabilities and the decision learned from them."""

    reliability: np.ndarray = field(default_factory=lambda: np.zeros((4, 2, 3)))
    weights: np.ndarray = field(default_factory=lambda: np.zeros(1 + len(KINDS) + 12))

    def probability(self, kind: str, given: tuple[int, ...]) -> float:
        return float(1 / (1 + np.exp(-np.clip(_row(kind, given) @ self.weights, -30, 30))))


def _row(kind: str, given: tuple[int, ...]) -> np.ndarray:
    row = np.zeros(1 + len(KINDS) + 3 * len(given))
    row[0] = row[1 + KINDS.index(kind)] = 1
    for i, v in enumerate(given):
        row[1 + len(KINDS) + 3 * i + v + 1] = 1
    return row


def learn(patterns: dict[tuple, int], rounds: int = 50) -> SpanClassifier:
    """Expectation-maximisation over ``(kind, votes) -> count``, then a logistic classifier.

    The start is the share of positive votes.  Counts are smoothed towards a
    labeler that is right four times in five, so a rare vote has no extreme
    reliability.  Without candidates nothing is added by the classifier.
    """
    if not patterns:
        return SpanClassifier(weights=np.r_[-1.0, np.zeros(len(KINDS) + 12)])
    keys = list(patterns)
    n = np.array([patterns[k] for k in keys], dtype=float)
    kind = np.array([KINDS.index(k[0]) for k in keys])
    vote = np.array([k[1:] for k in keys]) + 1  # 0 no opinion, 1 against, 2 for
    said = (vote > 0).sum(axis=1)
    good = ((vote == 2).sum(axis=1) + 0.5) / (said + 1)
    prior = np.array([[1.0, 4.0, 1.0], [1.0, 1.0, 4.0]])
    for _ in range(rounds):
        weight = np.stack([n * (1 - good), n * good])
        table = np.stack([[np.bincount(vote[:, j], w, 3) + prior[c] for c, w in enumerate(weight)] for j in range(vote.shape[1])])
        table /= table.sum(axis=2, keepdims=True)
        share = np.array([((n * good)[kind == k].sum() + 1) / (n[kind == k].sum() + 2) for k in range(len(KINDS))])
        odds = np.log(share / (1 - share))[kind]
        for j in range(vote.shape[1]):
            voted = vote[:, j] > 0
            odds = odds + np.where(voted, np.log(table[j, 1, vote[:, j]] / table[j, 0, vote[:, j]]), 0)
        good = 1 / (1 + np.exp(-np.clip(odds, -30, 30)))
    x = np.stack([_row(k[0], k[1:]) for k in keys])
    w, beta = n / n.sum(), np.zeros(x.shape[1])
    for _ in range(60):
        p = 1 / (1 + np.exp(-np.clip(x @ beta, -30, 30)))
        grad = x.T @ (w * (good - p)) - 1e-4 * beta
        hess = (x * (w * p * (1 - p))[:, None]).T @ x + 1e-4 * np.eye(len(beta))
        beta = beta + np.clip(np.linalg.solve(hess, grad), -2, 2)
    return SpanClassifier(table, beta)


def train(docs: DataFrame, text_col: str = "text") -> SpanClassifier:
    """Labelers vote on every candidate of every text; their vote counts train the classifier."""

    def count(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        seen: Counter = Counter()
        for part in parts:
            for text in part["text"].dropna():
                known = plain(text)
                seen.update((s[0], *votes(text, s)) for s in known + loose(text, known))
        yield pd.DataFrame([(*k, n) for k, n in seen.items()], columns=["kind", "a", "b", "c", "d", "n"])

    counts = (
        docs.select(F.col(text_col).alias("text"))
        .mapInPandas(count, "kind string, a int, b int, c int, d int, n long")
        .groupBy("kind", "a", "b", "c", "d").agg(F.sum("n").alias("n"))
    )
    return learn({(r["kind"], r["a"], r["b"], r["c"], r["d"]): r["n"] for r in counts.collect()})


def find(text: str | None, classifier: SpanClassifier) -> tuple[list[Span], list[Span]]:
    """Plain spans, and all spans with the accepted candidates."""
    text = text or ""
    known = plain(text)
    more = [s for s in loose(text, known) if classifier.probability(s[0], votes(text, s)) >= 0.5]
    return known, sorted(known + more, key=_order) if more else known


RESULT = "plain array<struct<kind:string,start:int,end:int>>, spans array<struct<kind:string,start:int,end:int>>"


def personal_data(text: Column, classifier: SpanClassifier) -> Column:
    """Struct of ``plain`` and all ``spans`` (kind, start, end in code points, end exclusive).

    Null and empty texts have none.
    """

    @F.pandas_udf(RESULT)
    def label(texts: pd.Series) -> pd.DataFrame:
        rows = [find(t, classifier) for t in texts]
        named = lambda spans: [dict(zip(("kind", "start", "end"), s)) for s in spans]
        return pd.DataFrame({"plain": [named(p) for p, _ in rows], "spans": [named(a) for _, a in rows]})

    return label(text)


def redacted(text: Column, classifier: SpanClassifier) -> Column:
    """The text with each span of personal data replaced by its kind, as ``<email>``; null stays null."""

    @F.pandas_udf("string")
    def redact(texts: pd.Series) -> pd.Series:
        def clean(text: str | None) -> str | None:
            if text is None:
                return None
            out, at = [], 0
            for kind, start, end in find(text, classifier)[1]:
                if end <= at:
                    continue
                out += [text[at:max(at, start)], f"<{kind}>"]
                at = end
            return "".join(out) + text[at:]

        return pd.Series([clean(t) for t in texts], dtype=object)

    return redact(text)


def joined(spans: Column) -> Column:
    """Spans as ``kind:start:end``, comma-joined."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def document_personal_data(spark: SparkSession, root: str) -> DataFrame:
    """Personal data of every document: counts and digest of the plain spans, and the list of all."""
    docs = read(spark, root, "documents").select("doc_id", "text")
    found = docs.select("doc_id", personal_data(F.col("text"), train(docs)).alias("s"))
    count = lambda kind: F.size(F.filter("s.plain", lambda s: s["kind"] == kind)).cast("long")
    return found.select(
        "doc_id", *[count(k).alias(f"n_{k}") for k in KINDS[:4]],
        F.sha2(joined(F.col("s.plain")), 256).alias("base_sha256"),
        joined(F.col("s.spans")).alias("spans"),
    )
