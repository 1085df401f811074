"""Corpus jobs on small made-up tables: odd rows, repeated rows, a large group of copies, and no rows at all."""

import random

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from pipewise.llm import (
    bpe, decontamination, fingerprints, markov, near_duplicates, pii, secret_scan, sharding, toxicity, warc,
)

JOBS = [pii.document_personal_data, bpe.document_tokens, fingerprints.document_fingerprints, secret_scan.document_secrets,
        markov.document_scores, sharding.document_shards, toxicity.document_toxicity,
        near_duplicates.document_near_duplicates, decontamination.document_contamination]
WORDS = [a + b + c for a in "bdfglm" for b in "aeiou" for c in ("n", "rt", "sk")]
PASSAGE = "the quick grey heron watched eleven silver trout below an old bridge"


def prose(seed, n=60):
    return " ".join(random.Random(seed).choices(WORDS, k=n))


def write(spark, root, rows, items, pages):
    text = "doc_id long, text string, lang string, source string, n_chars long, key string, shard string"
    spark.createDataFrame([(i, t, "en", None, len(t or ""), "x", "y") for i, t in rows], text).write.parquet(f"{root}/documents.parquet")
    spark.createDataFrame([(i, 1, int(i % 3 == 0)) for i, _ in rows if i is not None], "doc_id long, quality int, toxic int").write.parquet(f"{root}/labels.parquet")
    spark.createDataFrame(items, "item_id long, text string").write.parquet(f"{root}/benchmark.parquet")
    spark.createDataFrame(pages, "page_id long, url string, html string").write.parquet(f"{root}/pages.parquet")
    return str(root)


@pytest.fixture(scope="module")
def odd(spark, tmp_path_factory):
    near = prose(1).split()
    near[30] = "changed"
    rows = [(1, prose(1)), (2, " ".join(near)), (3, None), (4, ""), (5, "!!! ..."), (6, "one"), (7, f"Ab {PASSAGE.upper()} {prose(2)}"),
            (8, prose(3, 20_000)), (9, prose(4)), (9, prose(4)), (None, prose(5)), *[(i, prose(6)) for i in range(20, 50)]]
    pages = [(1, "http://a.example/x", "p" * 200), (2, None, "p" * 200), (3, "http://a.example/x\r\ny", None), (4, "b", "é\r\n\r\nWARC/1.1"), (4, "b", "q")]
    return write(spark, tmp_path_factory.mktemp("odd"), rows, [(1, PASSAGE), (2, None), (3, "")], pages), len(rows)


@pytest.mark.parametrize("job", JOBS, ids=lambda j: j.__name__)
def test_every_row_gets_a_result(spark, odd, job):
    assert job(spark, odd[0]).count() == odd[1]


@pytest.fixture(scope="module")
def empty(spark, tmp_path_factory):
    return write(spark, tmp_path_factory.mktemp("empty"), [], [], [])


@pytest.mark.parametrize("job", [*JOBS, warc.archived_pages], ids=lambda j: j.__name__)
def test_empty_tables_give_empty_results(spark, empty, job):
    assert job(spark, empty).count() == 0


def test_near_copies_share_a_class_and_others_stay_alone(spark, odd):
    got = {r["doc_id"]: r for r in near_duplicates.document_near_duplicates(spark, odd[0]).collect()}
    assert got[2]["class_id"] == 1 and got[1]["n_links"] == 1
    assert got[49]["class_id"] == 20 and got[49]["n_links"] == 29
    assert got[8]["class_id"] == 8 and got[6]["n_links"] == 0


def test_passage_is_found_word_by_word(spark, odd):
    got = {r["doc_id"]: r for r in decontamination.document_contamination(spark, odd[0]).collect()}
    assert got[7]["n_hit"] == 12 and got[7]["n_items"] == 1
    assert sum(r["contaminated"] for r in got.values()) == 1


def test_shards_are_even_and_copies_fill_whole_shards(spark, odd):
    rows = sharding.document_shards(spark, odd[0]).toPandas()
    sizes = rows.groupby("shard").size()
    assert sizes.max() - sizes.min() <= 1 and len(sizes) == 16
    assert all(sorted(s) == list(range(len(s))) for _, s in rows.groupby("shard")["slot"])
    assert rows[rows.doc_id >= 20]["shard"].nunique() <= 12  # 30 copies, 2 or 3 rows a shard


def test_passages_with_a_changed_word_are_near(spark):
    texts = [PASSAGE, PASSAGE.replace("below", "beneath"), "below " * 9, "an old bridge", "nothing of it"]
    docs = spark.createDataFrame([(t,) for t in texts], "text string")
    for item, want in ((PASSAGE, {0: (12, 0), 1: (0, 3)}), (PASSAGE.replace("watched", "unseen"), {0: (0, 3), 1: (0, 3)})):
        items = spark.createDataFrame([(1, item)], "item_id long, text string")
        found = decontamination.matches(docs, items)
        keys = docs.withColumn("key", decontamination.text_key(F.col("text")))
        got = {texts.index(r["text"]): (len(r["hit"]), r["n_near"]) for r in keys.join(found, "key").collect()}
        assert {k: v for k, v in got.items() if k < 2} == want and 2 not in got and 4 not in got


@pytest.mark.parametrize("sizes", [[16] * 20, [2] * 160, [7] * 30 + [3] * 25 + [2] * 10, [90, 40] + [5] * 6 + [1] * 9, [3, 1], [1] * 50])
def test_fewer_groups_are_cut_than_there_are_shards(spark, sizes):
    rows = [(i, f"text {g}") for g, size in enumerate(sizes) for i in range(size)]
    got = sharding.shard_rows(spark.createDataFrame(rows, "doc_id long, g string")).toPandas()
    n = len(rows)
    slots = got.groupby("shard")["slot"].apply(sorted)
    assert len(got) == n and sorted(map(len, slots)) == sorted(n // 16 + (s < n % 16) for s in range(16) if n // 16 + (s < n % 16))
    assert all(s == list(range(len(s))) for s in slots)
    spread = got.groupby("g")["shard"].nunique()
    assert (spread > 1).sum() < 16
    if sizes == [2] * 160:
        assert spread.max() == 1


def cut_pairs(rows, shard):
    """Pairs of linked rows in different shards."""
    pairs = lambda sizes: sum(n * (n - 1) // 2 for n in sizes)
    return pairs(rows.groupby("link").size()) - pairs(rows.groupby(["link", shard]).size())


@pytest.mark.parametrize("alone", [0, 7, 400])
def test_linked_groups_move_together_and_no_more_links_are_cut(spark, alone, monkeypatch):
    pick = random.Random(alone)
    groups = [(f"text {g}", f"opening {pick.randrange(60)}", pick.choice([1, 1, 1, 2, 3, 9])) for g in range(300)]
    groups += [(f"alone {g}", f"alone {g}", 1) for g in range(alone)]
    rows = [(g, link) for g, link, size in groups for _ in range(size)]
    docs = spark.createDataFrame([(i, *r) for i, r in enumerate(rows)], "doc_id long, g string, link string")
    got = sharding.shard_rows(docs).toPandas()
    monkeypatch.setattr(sharding, "propagate", lambda pieces, free: pieces)
    start = sharding.shard_rows(docs).toPandas()
    assert cut_pairs(got, "shard") < cut_pairs(start, "shard")
    assert cut_pairs(got.assign(link=got["g"]), "shard") <= cut_pairs(start.assign(link=start["g"]), "shard")
    for result in (got, start):
        slots = result.groupby("shard")["slot"].apply(sorted)
        assert len(result) == len(rows) and all(s == list(range(len(s))) for s in slots)
        assert max(map(len, slots)) - min(map(len, slots)) <= 1


def test_full_shards_exchange_pieces_of_one_size():
    assert sharding.admitted({(0, 1, 2): 5, (1, 0, 2): 3, (0, 2, 1): 4}, [0, 0, 1]) == {(0, 1, 2): 3, (1, 0, 2): 3, (0, 2, 1): 1}


def test_likeness_follows_the_share_of_common_words(spark, odd):
    rows = fingerprints.document_fingerprints(spark, odd[0]).filter("doc_id >= 20").collect()
    assert len({r["fingerprint"] for r in rows}) == 1
    assert all(r["near_next"] == 1 for r in rows if r["doc_id"] < 49)


def test_few_near_copies_score_low(spark):
    word = F.col("id") % 20  # 12 of 20 words are common
    pairs = spark.range(20 * 1000).select(
        (F.col("id") / 20).cast("long").alias("pair"), F.xxhash64("id").alias("h"),
        F.when(word < 16, 1.0).alias("one"), F.when((word < 12) | (word >= 16), 1.0).alias("other"))
    prints = fingerprints.fingerprints(pairs, ["pair"], ["one", "other"])
    scores = [r[0] for r in prints.select(fingerprints.likeness(F.col("one"), F.col("other"))).collect()]
    assert abs(sum(scores) / 1000 - 0.6) < 0.02
    assert sum(s < 0.5 for s in scores) < 70


def test_archives_round_trip(spark, odd):
    rows = warc.archived_pages(spark, odd[0]).collect()
    assert len(rows) == 5 and all(r["intact"] for r in rows)
    assert [(r["record_type"], r["refers_to"]) for r in rows if r["page_id"] == 2] == [("revisit", 1)]
    keys = [(r["url_key"], r["captured"], r["page_id"]) for r in rows]
    assert keys == sorted(keys)


def test_pipeline_keeps_clean_documents(spark, odd):
    kept = corpus_pipeline.drop_near_duplicates(spark, spark.read.parquet(f"{odd[0]}/documents.parquet"), odd[0])
    kept = corpus_pipeline.drop_benchmark_passages(spark, kept, odd[0])
    ids = {r["doc_id"] for r in kept.select("doc_id").collect()}
    assert ids == {1, 3, 5, 6, 8, 9, 20, None} and "shard" in kept.columns
    assert kept.filter(F.col("doc_id") == 9).count() == 1
