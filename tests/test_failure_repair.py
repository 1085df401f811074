"""Repair of hand-typed failure rows (made up for the test)."""

from datetime import datetime

from pyspark.sql import functions as F

from pipewise import schemas
from pipewise.operators.failure_repair import repair_failures
from pipewise.operators.features import global_rates, rate_encoding_apply, rate_encoding_fit
from pipewise.plans.modelling import with_unmeasured

AT = datetime(2020, 1, 2)


def test_spellings_are_settled_and_repeats_counted_once(spark):
    inventory = spark.createDataFrame([("N", "S1"), ("N", "S1"), ("N", "s2"), ("N", "S2"), ("N", "S3 "), ("M", "S9")], "network_id string, segment_id string")
    rows = [("S1", "N", "casse"), (" s1", "N", "Casse "), ("S1", "N", None), ("S2", "N", "casse"), (" S2", "N", "casse"), ("S3", "N", "fuite"),
            ("S9", "N", "casse"), ("S9", "M", "casse"), ("S9", "M", "casse")]
    failures = spark.createDataFrame([(s, n, 2019, None, t, AT) for s, n, t in rows], schemas.FAILURES)
    repaired, aside = repair_failures(failures, inventory)
    got = {(r["network_id"], r["segment_id"], r["event_type"]): r["n_entries"] for r in repaired.collect()}
    assert got == {("N", "S1", "casse"): 2, ("N", "S1", None): 1, ("N", "S2", "casse"): 1, ("N", "S3 ", "fuite"): 1, ("M", "S9", "casse"): 2}
    assert {(r["segment_id"], r["reason"]) for r in aside.collect()} == {(" S2", "ambiguous"), ("S9", "unknown")}
    again, none = repair_failures(repaired, inventory)
    assert none.count() == 0 and sorted(map(str, again.drop("n_entries").collect())) == sorted(map(str, repaired.drop("n_entries").collect()))


def test_a_network_without_known_materials_gets_its_global_rate(spark):
    seg = spark.createDataFrame([("N", "S1", None, 500.0), ("N", "S2", None, 1500.0)], "network_id string, segment_id string, material string, length_m double")
    failures = spark.createDataFrame([("S1", "N", 2010, 1, "casse", AT)], schemas.FAILURES)
    rows = seg.withColumn("fit_year", F.lit(2018))
    out = rate_encoding_apply(rows, rate_encoding_fit(seg, failures, [2018]), global_rates(seg, failures, [2018]))
    assert [r["material_rate"] for r in out.collect()] == [0.5, 0.5]


def test_segments_without_a_length_have_rows_without_a_probability(spark):
    seg = spark.createDataFrame([("N", "S1", None), ("N", "S2", 10.0)], "network_id string, segment_id string, length_m double")
    scored = spark.createDataFrame([("N", "S2", h, 0.1) for h in (1, 3, 5)], "network_id string, segment_id string, horizon int, p double")
    assert {(r["segment_id"], r["horizon"], r["p"]) for r in with_unmeasured(scored, seg).collect()} == {
        *(("S1", h, None) for h in (1, 3, 5)), *(("S2", h, 0.1) for h in (1, 3, 5))}
