"""Laws of the failure model: no leakage, bounded and monotone probabilities,
attributions that add up, and calibrators equal to their direct definitions."""

import re
from datetime import datetime

import numpy as np
import pandas as pd
import pytest

from pipewise import schemas
from pipewise.operators import features


def _network(spark, n=400, seed=0):
    rng = np.random.default_rng(seed)
    seg = pd.DataFrame({
        "network_id": "N", "segment_id": [f"S{i:04d}" for i in range(n)],
        "material_family": "Fonte", "material": rng.choice(["Fonte grise", "PVC", "PEHD"], n),
        "diameter_mm": rng.choice([80.0, 150.0, 300.0], n), "length_m": rng.uniform(20, 400, n).round(2),
        "install_year": rng.integers(1930, 2020, n).astype("int32"),
        "x1": 0.0, "y1": 0.0, "x2": 0.0, "y2": 0.0,
    })
    rate = np.where(seg["material"] == "Fonte grise", 0.8, 0.1) * (1 + (2018 - seg["install_year"]) / 50)
    fails = []
    for i, r in seg.iterrows():
        for year in range(2005, 2025):
            for _ in range(rng.poisson(rate[i] * r["length_m"] / 1000)):
                fails.append((r["segment_id"], "N", year, 100, "casse", datetime(2020, 1, 1)))
    return (spark.createDataFrame(seg, schemas.SEGMENTS),
            spark.createDataFrame(fails, schemas.FAILURES))


def test_features_ignore_failures_from_the_observation_year_on(spark):
    seg, fails = _network(spark, 50)
    extra = spark.createDataFrame([("S0001", "N", 2018, 1, "casse", datetime(2018, 1, 2)),
                                   ("S0002", "N", 2030, 1, "casse", datetime(2030, 1, 2))], schemas.FAILURES)
    a = features.point_in_time_features(seg, fails, [2018]).orderBy("segment_id").collect()
    b = features.point_in_time_features(seg, fails.unionByName(extra), [2018]).orderBy("segment_id").collect()
    assert a == b
    fa = features.rate_encoding_fit(seg, fails, [2018]).orderBy("material").collect()
    fb = features.rate_encoding_fit(seg, fails.unionByName(extra), [2018]).orderBy("material").collect()
    assert fa == fb


def _isotonic_brute(x, y):
    """Fitted value at each sorted distinct x: max over lower ends of min over upper ends of block means."""
    xs = np.unique(x)
    sums = np.array([y[x == v].sum() for v in xs])
    counts = np.array([(x == v).sum() for v in xs])
    out = []
    for i in range(len(xs)):
        out.append(max(min(sums[lo:hi + 1].sum() / counts[lo:hi + 1].sum() for hi in range(i, len(xs)))
                       for lo in range(i + 1)))
    return xs, np.array(out)
