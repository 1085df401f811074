"""Exact values of the risk, grade, cost and renewal rules on small tables."""

import math

import pytest
from pyspark.sql import functions as F

from pipewise import schemas
from pipewise.config import ConsequenceWeights, GradeConfig
from pipewise.functions import risk as R
from pipewise.operators import reports
from pipewise.operators.enrich import enriched_segments, with_consequence, attach_subscribers
from pipewise.operators.grading import with_grades
from pipewise.operators.scope import Scope, scope_filter
from pipewise.sources.tables import conform_segments
from tables import four_segments


def by_id(df, col):
    return {r["segment_id"]: r[col] for r in df.select("segment_id", col).collect()}


@pytest.fixture(scope="module")
def four(spark):
    seg, subs, scores, fails, nets = four_segments(spark)
    return enriched_segments(seg, fails, subs, scores), nets


def test_typology_and_consequence(four):
    e, _ = four
    assert by_id(e, "typology") == {"T1": "transport", "T2": "service", "T3": "distribution", "T4": "distribution"}
    c = by_id(e, "consequence")
    assert c["T1"] == pytest.approx(1.0)
    assert c["T2"] == pytest.approx(0.05225)
    assert c["T3"] == pytest.approx(0.701)
    assert c["T4"] == pytest.approx(0.581667, abs=1e-6)


def test_grades_and_cost(four):
    e, _ = four
    assert by_id(e, "grade_h3") == {"T1": 5, "T2": 1, "T3": 2, "T4": 1}
    assert by_id(e, "renewal_cost") == {"T1": 460000.0, "T2": 6300.0, "T3": 69000.0, "T4": 26400.0}


def test_null_diameter_is_unknown_and_never_scores_one(spark):
    df = spark.createDataFrame([(None, "Fonte"), (None, None), (63.0, None), (63.0, "Plastique")],
                               "d double, fam string")
    rows = df.select(R.typology(F.col("d"), F.col("fam")).alias("t"), R.diameter_score(F.col("d")).alias("s"),
                     R.replacement_cost(F.col("fam"), F.col("d"), F.lit(10.0)).alias("c")).collect()
    assert [r["t"] for r in rows] == ["unknown", "unknown", "distribution", "service"]
    assert rows[0]["s"] == 0.3 and rows[0]["c"] is None


def test_one_base_weight_turns_the_rest_off(spark):
    w = ConsequenceWeights.supplied({"typology": 1.0})
    df = spark.createDataFrame([(400.0, "transport", 100)], "d double, t string, n long")
    v = df.select(R.default_consequence(F.col("d"), F.col("t"), F.col("n"), F.lit(0), F.lit(0), w)).first()[0]
    assert v == pytest.approx(1.0)
    with pytest.raises(ValueError):
        R.consequence({"typology": F.lit(1.0)}, F.lit("x"), ConsequenceWeights(base={"typology": 0.0}))


def test_grade_ramp(spark):
    rows = [("N", f"S{i:03d}", 0.01 * i, 0.5, "distribution") for i in range(100)]
    df = spark.createDataFrame(rows, "network_id string, segment_id string, score_h3 double, "
                                     "consequence double, typology string")
    g = with_grades(df).groupBy("grade_h3").count().collect()
    assert {r["grade_h3"]: r["count"] for r in g} == {1: 50, 2: 25, 3: 15, 4: 7, 5: 3}


def test_service_cap_bites(spark):
    seg, subs, scores, fails, _ = four_segments(spark, scores=[0.001, 0.99, 0.001, 0.001])
    e = enriched_segments(seg, fails, subs, scores)
    assert by_id(e, "grade_h3")["T2"] == 3
    uncapped = enriched_segments(seg, fails, subs, scores, grades=GradeConfig(service_cap=None))
    assert by_id(uncapped, "grade_h3")["T2"] == 5


def test_kpis_of_the_four_segments(four, spark):
    e, nets = four
    k = reports.scope_kpis(scope_filter(e, nets, Scope()), nets.select("network_id")).first()
    # 0.85 km and a mean age of 38.25 round half to even: 0.8 and 38.2.
    assert (k["km"], k["n_segments"], k["km_grade5"], k["mean_age"]) == (0.8, 4, 0.5, 38.2)
    assert k["expected_failures_h3"] == 0.8 and k["total_cost"] == 561700.0


def test_kpis_of_an_empty_scope_are_zero(four):
    e, nets = four
    k = reports.scope_kpis(scope_filter(e, nets, Scope(material="none")), nets.select("network_id")).first()
    assert (k["km"], k["n_segments"], k["total_cost"]) == (0.0, 0, 0.0)


def test_conform_quarantines_conflicting_rows_and_reads_diameters(spark):
    raw = spark.createDataFrame([
        ("A1", "N", "Fonte", "Fonte grise", "150.0", 10.0, 1950, 0.0, 0.0, 1.0, 1.0, None),
        ("A1", "N", "Fonte", "Fonte grise", "150.0", 10.0, 1950, 0.0, 0.0, 1.0, 1.0, None),  # exact repeat
        ("A2", "N", "Fonte", "Fonte grise", "DN150", float("nan"), None, None, None, None, None, None),
        ("A3", "N", "PVC", "PVC", "100", 5.0, 1990, 0.0, 0.0, 1.0, 1.0, None),
        ("A3", "N", "PVC", "PVC", "110", 6.0, 1990, 0.0, 0.0, 1.0, 1.0, None),  # re-surveyed
        ("A4", "N", None, None, "", 0.0, 1890, 0.0, 0.0, 1.0, 1.0, None),
    ], schemas.RAW_SEGMENTS)
    clean, quarantine = conform_segments(raw, with_quarantine=True)
    rows = {r["segment_id"]: r for r in clean.collect()}
    assert set(rows) == {"A1", "A2", "A4"}
    assert rows["A1"]["diameter_mm"] == 150.0
    assert rows["A2"]["diameter_mm"] is None and rows["A2"]["length_m"] is None
    assert rows["A4"]["diameter_mm"] is None and rows["A4"]["length_m"] == 0.0 and rows["A4"]["install_year"] == 1890
    assert [r["segment_id"] for r in quarantine.collect()] == ["A3"]
    with pytest.raises(ValueError, match="install_year"):
        conform_segments(raw.drop("install_year"))


def test_scope_rules(four):
    e, nets = four
    assert scope_filter(e, nets, Scope(grades=(5, 9))).count() == 1
    assert scope_filter(e, nets, Scope(grades=(9,))).count() == 4
    assert scope_filter(e, nets, Scope(material="PVC ")).count() == 0
    assert scope_filter(e, nets, Scope(max_install_year=1990)).count() == 2
    with pytest.raises(ValueError):
        scope_filter(e, nets, Scope(network="nowhere"))
    with pytest.raises(ValueError):
        scope_filter(e, nets, Scope(bbox=(1.0, 2.0, 3.0)))


def test_box_keeps_either_endpoint_and_drops_crossing_segments(spark):
    seg = spark.createDataFrame([
        ("N", "in1", 0.0, 0.0, 500.0, 500.0), ("N", "in2", 500.0, 500.0, 5.0, 5.0),
        ("N", "cross", -500.0, 0.0, 500.0, 0.0), ("N", "none", None, None, None, None),
    ], "network_id string, segment_id string, x1 double, y1 double, x2 double, y2 double")
    seg = seg.withColumn("install_year", F.lit(2000)).withColumn("grade_h3", F.lit(1)).withColumn(
        "material", F.lit("PVC"))
    nets = spark.createDataFrame([("N", 45.0, 5.0)], "network_id string, center_lat double, center_lon double")
    d_lat = 100 / 111320.0
    d_lon = 100 / (111320.0 * math.cos(math.radians(45.0)))
    box = (5.0 + d_lon, 45.0 + d_lat, 5.0 - d_lon, 45.0 - d_lat)  # corners given reversed
    kept = {r["segment_id"] for r in scope_filter(seg, nets, Scope(bbox=box)).collect()}
    assert kept == {"in1", "in2"}
