"""Windows of falling value hold every row once, and sums of parts give a scope's headline figures."""

from pyspark.sql import functions as F
from pipewise.operators import ordering, reports


def test_windows_hold_every_row_once_and_fall(spark, monkeypatch):
    monkeypatch.setattr(ordering, "FIRST_ROWS", 10)
    rows = [("a", i, None if i % 50 == 0 else float(i % 97)) for i in range(400)] + [("b", i, 1.0) for i in range(30)] + [("c", 1, None)]
    df = spark.createDataFrame(rows, "network_id string, id int, v double")
    windows = [[tuple(r) for r in w.collect()] for w in ordering.order_windows(df, ["network_id"], "v")]
    assert len(windows) > 2 and len(windows[0]) < 60
    assert sorted((r[0], r[1]) for w in windows for r in w) == sorted((r[0], r[1]) for r in rows)
    of_a = [[r[2] if r[2] is not None else -1.0 for r in w if r[0] == "a"] for w in windows]
    assert all(min(x) > max(y) for x, y in zip(of_a, of_a[1:]))


def test_figures_from_sums_of_parts_equal_those_of_the_whole_scope(spark):
    rows = [("a", 100.25 * i, i % 5 + 1, None if i % 7 == 0 else 1950 + i, i / 100, 1000.0 * i) for i in range(40)]
    df = spark.createDataFrame(rows, "network_id string, length_m double, grade_h3 int, install_year int, score_h3 double, renewal_cost double")
    groups = spark.createDataFrame([("a",), ("empty",)], "network_id string")
    parts = reports.scope_sums(df, ["network_id", "grade_h3", "install_year"])
    added = parts.groupBy("network_id").agg(*[F.sum(c).alias(c) for c in reports.SUMS])
    got = reports.kpis_of(added, groups).orderBy("network_id").collect()
    assert got == reports.scope_kpis(df, groups).orderBy("network_id").collect()
    assert got[1]["n_segments"] == 0 and got[1]["mean_age"] == 0
