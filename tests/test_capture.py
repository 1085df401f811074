"""The capture at a share of length equals its sequential definition, and ranks few rows for it."""

import random

from pipewise.operators import features


def _sequential(rows, share):
    limit, total, run, caught = share * sum(r[2] for r in rows), sum(r[4] for r in rows), 0.0, 0
    for _, _, length, _, y in sorted(rows, key=lambda r: (-r[3], r[1])):
        run += length
        caught += y if run <= limit else 0
    return caught / total if total else 0.0


def test_inputs_of_segments_with_a_history_are_computed_in_place(spark):
    rows = [("N", "A", 1990, 100.0, 500.0, "PVC", [(2010, 2), (2018, 1)]), ("N", "B", 2000, 100.0, 500.0, "PVC", None)]
    histories = spark.createDataFrame(rows, "network_id string, segment_id string, install_year int, diameter_mm double, length_m double, "
                                            "material string, history array<struct<event_year: int, n: long>>")
    at_years = features.features_at(histories, [2010, 2018]).withColumns(features.outcome(3))
    assert "Exchange" not in at_years._jdf.queryExecution().executedPlan().toString()
    got = {(r["segment_id"], r["obs_year"]): (r["past_failures"], r["y"]) for r in at_years.select("*").collect()}
    assert got == {("A", 2010): (0, 2), ("A", 2018): (2, 1), ("B", 2010): (0, 0), ("B", 2018): (0, 0)}
