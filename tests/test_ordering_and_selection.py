"""The distributed ranking and selection equal their sequential definitions."""

import random

import numpy as np
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from pipewise.operators.ordering import group_quantiles, rank_within, top_within


def test_rank_within_equals_a_plain_window(spark):
    rng = random.Random(7)
    # A hot group holding most rows, many ties on the sort key, and nulls.
    rows = [("hot" if rng.random() < 0.7 else f"g{rng.randrange(5)}", f"s{i:05d}",
             rng.choice([None, 0.0, 0.5, 1.0, rng.random()]), rng.random() * 10) for i in range(3000)]
    df = spark.createDataFrame(rows, "g string, id string, k double, v double")
    order = [F.col("k").desc_nulls_last(), F.col("id").asc()]
    got = rank_within(df, ["g"], order, sums={"run": F.col("v")}, parts=7)
    w = Window.partitionBy("g").orderBy(*order)
    want = df.withColumn("r", F.row_number().over(w)).withColumn(
        "s", F.sum("v").over(w.rowsBetween(Window.unboundedPreceding, 0)))
    j = got.join(want, ["g", "id"]).collect()
    assert len(j) == 3000
    assert all(r["rank"] == r["r"] for r in j)
    assert all(abs(float(r["run"]) - r["s"]) < 1e-6 for r in j)


def test_quantiles_match_numpy(spark):
    rng = np.random.default_rng(3)
    vals = {"a": rng.random(101).round(2), "b": np.repeat([0.0, 1.0], [70, 3]), "c": np.array([0.3]), "d": rng.random(4),
            "large": rng.random(60_001), "ties": np.concatenate([np.zeros(20_000), rng.random(9_999).round(3)]), "edge": rng.normal(size=10_001)}
    rows = [(g, float(v)) for g, vs in vals.items() for v in vs]
    q = group_quantiles(spark.createDataFrame(rows, "g string, v double"), ["g"], "v", (0.5, 0.75, 0.9, 0.97))
    for r in q.collect():
        want = np.quantile(vals[r["g"]], [0.5, 0.75, 0.9, 0.97])
        assert np.allclose([r["q0"], r["q1"], r["q2"], r["q3"]], want, atol=1e-12)


def _walk(costs, budget):
    left, taken = budget, []
    for i, c in enumerate(costs):
        if c <= left:
            left -= c
            taken.append(i + 1)
    return taken


def test_only_the_first_rows_of_a_group_are_moved(spark):
    rng = random.Random(2)
    rows = [("hot" if rng.random() < 0.7 else "cold", f"s{i:05d}", rng.choice([None, rng.random()])) for i in range(4000)]
    df = spark.createDataFrame(rows, "g string, id string, k double").repartition(5)
    order = [F.col("k").desc_nulls_last(), F.col("id").asc()]
    for most in (7, 1500):
        got = top_within(df, ["g"], order, most)
        want = df.withColumn("rank", F.row_number().over(Window.partitionBy("g").orderBy(*order))).filter(F.col("rank") <= most)
        assert sorted(map(tuple, got.collect()), key=str) == sorted(map(tuple, want.collect()), key=str)
    plan = top_within(df, ["g"], order, 7)._jdf.queryExecution().executedPlan().toString()
    assert "WindowGroupLimit" in plan and "Partial" in plan
