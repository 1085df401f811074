"""Small hand-built tables for the tests."""

from __future__ import annotations

from pyspark.sql import SparkSession

from pipewise import schemas

# The four-segment network used to derive the expected values of the rules.
FOUR = [
    ("T1", "Fonte", "Fonte grise", 400.0, 500.0, 1955, 0, 0, 0, 0.30),
    ("T2", "Plastique", "PVC", 60.0, 30.0, 1978, 3, 0, 0, 0.25),
    ("T3", "Fonte", "Fonte ductile", 150.0, 200.0, 1995, 40, 2, 1, 0.10),
    ("T4", "Plastique", "PEHD", 110.0, 120.0, 2015, 25, 0, 0, 0.02),
]


def four_segments(spark: SparkSession, network: str = "N1", scores: list | None = None):
    """(segments, subscribers, scores, failures, networks) of the four-segment network."""
    seg = spark.createDataFrame(
        [(network, s, fam, mat, d, l, y, 0.0, 0.0, 0.0, 0.0) for s, fam, mat, d, l, y, *_ in FOUR],
        schemas.SEGMENTS,
    )
    subs = spark.createDataFrame(
        [(s, network, n, ns, nc) for s, _, _, _, _, _, n, ns, nc, _ in FOUR], schemas.SUBSCRIBERS
    )
    sc = scores or [r[-1] for r in FOUR]
    score = spark.createDataFrame([(r[0], network, p, p, p) for r, p in zip(FOUR, sc)], schemas.SCORES)
    failures = spark.createDataFrame([], schemas.FAILURES)
    networks = spark.createDataFrame([(network, "Test", 45.0, 5.0, 13, True)],
                                     "network_id string, name string, center_lat double, center_lon double, "
                                     "zoom int, is_default boolean")
    return seg, subs, score, failures, networks
