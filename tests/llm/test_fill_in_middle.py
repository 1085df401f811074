"""Cuts for infilling against plain Python, and the rank index against the offsets it was made from."""

import hashlib
import re

import numpy as np
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from pipewise.llm import fill_in_middle as fim

TOKEN = re.compile(r"[\x20\x09-\x0D]*[^\x20\x09-\x0D]+|[\x20\x09-\x0D]+")


def by_hand(key, text):
    tokens = TOKEN.findall(text)
    digest = hashlib.sha256(f"42:{key}".encode()).hexdigest()
    one, other, change, order = (int(digest[8 * k:8 * k + 8], 16) for k in range(4))
    a, b = sorted((one % (len(tokens) + 1), other % (len(tokens) + 1)))
    prefix, middle, suffix = "".join(tokens[:a]), "".join(tokens[a:b]), "".join(tokens[b:])
    if not text or any(m in text for m in ("<P>", "<S>", "<M>")) or change % 100 >= 50:
        return len(tokens), "plain", None, None, text
    if order % 100 < 80:
        return len(tokens), "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return len(tokens), "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


def test_output_equals_plain_python_and_the_text_comes_back(spark):
    texts = [None, "", " ", "\t\n ", "word", " lead and trail \n", "a <P> marker", "<S>", "x<M>", "odd < P > <p> <", "é 𝒳𝒴 ñ b 中文 字",
             "\x1c\x85 not blanks", "one two three", "w " * 3000 + "x" * 5000 + " end", "many words " * 20_000]
    rows = [(i, t) for i in [None, -3, *range(40)] for t in (texts if i == 5 else [texts[(i or 0) % len(texts)]])]
    docs = spark.createDataFrame([(i, t, 1, "y") for i, t in rows], "doc_id long, text string, n int, form string")
    out = fim.fill_in_middle(docs).withColumn("again", fim.restored(F.col("output"), F.col("form")))
    got = sorted((tuple(r) for r in out.collect()), key=str)
    assert got == sorted(((i, *by_hand("" if i is None else i, t or ""), t or "") for i, t in rows), key=str)
    assert {r[2] for r in got} == {"plain", "spm", "psm"}


def test_no_documents(spark):
    assert fim.fill_in_middle(spark.createDataFrame([], "doc_id long, text string")).count() == 0


@given(st.text(alphabet="ab \t\n\x1c é中𝒳"))
def test_boundaries_are_the_ends_of_tokens(text):
    assert fim.boundaries(text).tolist() == [0, *(m.end() for m in TOKEN.finditer(text))]


@given(st.lists(st.one_of(st.integers(1, 9), st.integers(1, 5000)), max_size=600))
def test_rank_index_is_exact_and_its_segments_are_bounded(lengths):
    offsets = np.concatenate([[0], np.cumsum(lengths)]).astype("int64")
    index = fim.RankIndex(offsets)
    assert index[np.arange(len(offsets))].tolist() == offsets.tolist()
    assert abs(offsets - index.predicted(np.arange(len(offsets)))).max() <= fim.ERROR + 1


def test_even_text_needs_one_segment():
    assert len(fim.RankIndex(np.arange(0, 600_000, 6)).starts) == 1
