"""Null inputs and absent score columns, against values worked out by hand."""

import pytest
from pyspark.sql import functions as F

from pipewise.functions.hazard import yearly_rate
from pipewise.operators import reports
from pipewise.operators.enrich import enriched_segments
from pipewise.operators.features import point_in_time_features
from pipewise.sources.tables import Inputs, conform_segments

SEGMENT = ("segment_id string, network_id string, material_family string, material string, diameter_mm double, "
           "length_m double, install_year int, x1 double, y1 double, x2 double, y2 double")
FAILURE = "segment_id string, network_id string, event_year int, day_of_year int, event_type string"


def segments(spark):
    rest = (0.0, 0.0, 1.0, 1.0)
    return spark.createDataFrame([("A", "N", "Fonte", "Fonte grise", 100.0, 1000.0, 1974, *rest),
                                  ("B", "N", "Fonte", "Fonte grise", 100.0, 1000.0, None, *rest),
                                  ("C", "N", "Fonte", "Fonte grise", 100.0, None, 1974, *rest)], SEGMENT)


def test_hazard_needs_an_install_year_and_a_length(spark):
    rate = yearly_rate(F.col("material"), F.lit(2024), F.col("install_year"), F.col("diameter_mm"), F.col("length_m"))
    got = {r["segment_id"]: r["rate"] for r in segments(spark).select("segment_id", rate.alias("rate")).collect()}
    assert got["A"] > 0 and got["B"] is None and got["C"] is None


def test_past_rate_needs_a_length(spark):
    log = spark.createDataFrame([("A", "N", 2010, 1, "casse"), ("C", "N", 2010, 1, "casse")], FAILURE)
    got = {r["segment_id"]: r for r in point_in_time_features(segments(spark), log, [2018]).collect()}
    assert got["A"]["past_rate"] == pytest.approx(1.0) and got["C"]["past_rate"] is None
    assert got["C"]["past_failures"] == 1


def test_absent_score_column_gives_null_grades(spark):
    log = spark.createDataFrame([], FAILURE)
    scores = spark.createDataFrame([("A", "N", 0.1, 0.2)], "segment_id string, network_id string, score_h1 double, score_h3 double")
    row = enriched_segments(segments(spark), log, None, scores).filter("segment_id = 'A'").first()
    assert row["grade_h3"] is not None and row["grade_h5"] is None
    inputs = Inputs(spark, "/nowhere", scores)
    inputs.require_scores([1, 3])
    with pytest.raises(ValueError, match="score_h5"):
        inputs.require_scores([5])


def test_rounding_sees_the_exact_sum(spark):
    lengths = spark.createDataFrame([("N", x, 3, 2000, 0.0, 0.0) for x in (849.7, 0.1, 0.2)],
                                    "network_id string, length_m double, grade_h3 int, install_year int, score_h3 double, renewal_cost double")
    assert reports.scope_kpis(lengths, lengths.select("network_id").distinct()).first()["km"] == 0.8


def test_rows_that_differ_in_a_note_conflict(spark):
    row = segments(spark).filter("segment_id = 'A'")
    raw = row.withColumn("survey_note", F.lit("first")).union(row.withColumn("survey_note", F.lit("second")))
    clean, quarantine = conform_segments(raw, with_quarantine=True)
    assert clean.count() == 0 and quarantine.first()["n_rows"] == 2


def test_a_missing_table_is_absent_and_a_broken_one_is_an_error(spark, tmp_path):
    assert not Inputs(spark, str(tmp_path)).has("risk_scores")
    (tmp_path / "risk_scores.parquet").write_bytes(b"made up for the test: not a Parquet file")
    with pytest.raises(Exception):
        Inputs(spark, str(tmp_path)).has("risk_scores")
