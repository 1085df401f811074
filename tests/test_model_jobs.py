"""The registered model jobs on whole tables: held-out capture, probability bounds and importances."""

import numpy as np
from pyspark.sql import functions as F

from frames import data_dir
from pipewise.plans import modelling, reads


def test_backtest_beats_a_random_ranking_on_held_out_years(spark):
    # Each cut-off's model sees only failures before it and is judged on the years after it.
    root = data_dir("sf0.01")
    bt = modelling.rolling_backtest(spark, root).toPandas()
    n_networks = reads.network_catalog(spark, root).count()
    assert len(bt) == 3 * n_networks
    assert set(bt["cutoff_year"]) == {2014, 2017, 2020}
    assert (bt["capture"] >= bt["baseline"]).all()
    assert bt["capture"].mean() > 0.25


def test_scores_are_probabilities_for_every_measured_segment(spark):
    root = data_dir("sf0.001")
    pdf = modelling.multi_horizon_scores(spark, root).toPandas()
    measured = reads.conform_segments(spark, root).filter(F.col("length_m").isNotNull()).count()
    assert len(pdf) == measured
    assert not pdf[["network_id", "segment_id"]].duplicated().any()
    for h in (1, 3, 5):
        p = pdf[f"score_h{h}"].dropna()
        assert len(p) > 0 and ((p >= 0) & (p <= 1)).all()
