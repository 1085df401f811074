"""Near-duplicate components against a comparison of all pairs, on made-up texts."""

import random

import numpy as np

from pipewise.llm import circulant_minhash as cm

WORDS = [a + b + c for a in "bdfglm" for b in "aeiou" for c in ("n", "rt", "sk")]


def edited(words, seed, n):
    rng, out = random.Random(seed), list(words)
    for i in rng.sample(range(len(out)), n):
        out[i] = rng.choice(WORDS)
    return " ".join(out)


def shingles(text):
    words = (text or "").encode().lower().split()
    return {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def expected(rows):
    """Component of each row by comparing all pairs."""
    sets, root = [shingles(t) for _, t in rows], list(range(len(rows)))
    changed = True
    while changed:
        changed = False
        for i, a in enumerate(sets):
            for j, b in enumerate(sets[:i]):
                if a and b and root[i] != root[j] and 100 * len(a & b) >= 85 * len(a | b):
                    root[i] = root[j] = min(root[i], root[j])
                    changed = True
    ids = {r: min((rows[i][0] for i in range(len(rows)) if root[i] == r and rows[i][0] is not None), default=None) for r in root}
    return sorted(((d, len(s), ids[r]) for (d, _), s, r in zip(rows, sets, root)), key=str)


def test_components_equal_a_comparison_of_all_pairs(spark):
    base, long = random.Random(1).choices(WORDS, k=120), random.Random(2).choices(WORDS, k=6000)
    texts = [" ".join(base), " ".join(base).upper(), *[edited(base, s, s % 4) for s in range(60)], " ".join(long), edited(long, 3, 40),
             None, "", " \t\n", "one", "One", "one two", "\x1cone", "a b c d e f", "ä ö ü", "Ä ö ü", "same " * 50, "same " * 70]
    rows = [(i * 7 % 101, t) for i, t in enumerate(texts)] + [(7, texts[1]), (7, "other text"), (None, texts[0]), (None, "alone here")]
    docs = spark.createDataFrame([(i, t, "x", 1) for i, t in rows], "doc_id long, text string, node string, label int")
    got = [(r["doc_id"], r["n_shingles"], r["component_id"]) for r in cm.near_duplicates(docs).collect()]
    assert sorted(got, key=str) == expected(rows)


def test_large_group_of_near_copies_that_mostly_differ_from_their_hub(spark):
    base = random.Random(5).choices(WORDS, k=100)
    rows = [(i, edited(base, i, 2)) for i in range(400)]
    got = [(r["doc_id"], r["n_shingles"], r["component_id"]) for r in cm.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()]
    assert sorted(got, key=str) == expected(rows)


def test_texts_that_only_have_a_template_in_common_are_not_compared_with_each_other(spark):
    base = random.Random(6).choices(WORDS, k=300)
    sets = [cm.Shingles()(edited(base, i, 7)) for i in range(200)] + [cm.Shingles()(" ".join(base + [w])) for w in ("one", "two")]
    rows = [(i, i, s.tobytes()) for i, s in enumerate(sets)]
    pairs = {frozenset(r) for r in cm.sharing_rare_shingles(spark.createDataFrame(rows, "node long, label long, shingles binary")).collect()}
    linked = {frozenset((i, j)) for i in range(len(sets)) for j in range(i) if cm.alike(len(np.intersect1d(sets[i], sets[j])), len(sets[i]), len(sets[j]))}
    assert frozenset((200, 201)) in linked and linked <= pairs
    assert len(pairs) < 4 * len(sets)  # of 20,301


def test_no_documents(spark):
    assert cm.near_duplicates(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_share_of_equal_coordinates_estimates_the_similarity():
    rng, shares = np.random.default_rng(3), []
    for _ in range(200):
        s = rng.integers(0, 1 << 63, 120, dtype="uint64")
        shares.append((cm.signature(np.sort(s[:100])) == cm.signature(np.sort(s[20:]))).mean())
    assert abs(np.mean(shares) - 80 / 120) < 0.01
    assert np.std(shares) < 1.2 * np.sqrt(2 / 9 / (cm.BANDS * cm.ROWS))


def test_overlaps_count_common_elements():
    sets = [np.unique(np.random.default_rng(i).integers(0, 60, 30).astype("uint64")) for i in range(12)]
    want = [[len(set(a) & set(b)) for b in sets[5:]] for a in sets[:5]]
    assert cm.overlaps(sets[:5], sets[5:]).tolist() == want
