"""Model jobs: train, calibrate, score, explain and backtest per network.

Every network gets its own encoder, model and calibrator, but all networks
(and all cut-off years of a backtest) are fitted in the same passes, keyed
by ``(network_id, cutoff)`` where ``cutoff`` is the training year.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pipewise.config import ModelParams
from pipewise.operators import calibration, features
from pipewise.operators.capture import length_capture_at
from pipewise.operators.enrich import attach_scores
from pipewise.operators.explain import importances, sample_rows
from pipewise.operators.rate_model import FEATURES, fit_rates, fold_of, score_rows
from pipewise.plans.context import Workspace
from pipewise.session import materialize, small_side, stored

KEY = ["network_id", "segment_id"]
GROUP = ["network_id", "cutoff"]
TRAIN_YEAR, HORIZON, SCORE_YEAR = 2018, 3, 2024
BACKTEST_YEARS = (2014, 2017, 2020)


@dataclass
class Encoder:
    """Stored failure rates per material and per network at each cutoff; both tables are small."""

    materials: DataFrame
    networks: DataFrame


def fit_encoder(ws: Workspace, cutoffs: list[int], prior_km: float = 20.0) -> Encoder:
    years = sorted(set(cutoffs))
    return Encoder(materialize(features.rate_encoding_fit(ws.histories, ws.failures, years, prior_km)),
                   materialize(features.global_rates(ws.histories, ws.failures, years)))


def feature_rows(ws: Workspace, pairs: list[tuple[int, int]], encoder: Encoder) -> DataFrame:
    """Model inputs at each (cutoff, year): features at ``year`` with the encoder fitted at ``cutoff``.

    Rows keep their ``history``, so that outcomes need no join.  Nothing large is moved or written.
    """
    feats = features.features_at(ws.histories, sorted({y for _, y in pairs}))
    cutoffs = F.array_compact(F.array(*[F.when(F.col("obs_year") == y, F.lit(c)) for c, y in pairs]))
    rows = feats.withColumn("cutoff", F.explode(cutoffs)).withColumn("fit_year", F.col("cutoff"))
    return features.rate_encoding_apply(rows, small_side(encoder.materials), F.broadcast(encoder.networks)).drop("fit_year")


def training_rows(ws: Workspace, cutoffs: list[int], horizon: int, params: ModelParams, encoder: Encoder) -> DataFrame:
    """Training rows at each cutoff: features, label and exposure; no key or exposure, no row."""
    rows = feature_rows(ws, [(c, c) for c in cutoffs], encoder).withColumns(features.outcome(horizon))
    rows = rows.drop("history").dropna(subset=[*KEY, "exposure"])
    return rows.withColumn("fold", fold_of(params.seed, params.n_folds))


def p_raw(exposure: Column):
    mu = exposure * F.exp(F.col("log_rate"))
    return F.when(mu > 0, F.lit(1.0) - F.exp(-mu)).when(mu <= 0, F.lit(0.0))


@dataclass
class FittedModel:
    encoder: Encoder
    rates: DataFrame
    train: DataFrame
    oof: DataFrame
    choice: DataFrame
    calibrators: calibration.Calibrators


def fit_model(ws: Workspace, cutoffs: list[int], horizon: int = HORIZON, params: ModelParams = ModelParams()) -> FittedModel:
    """Fit final and out-of-fold models and the calibrator for every (network, cutoff)."""
    encoder = fit_encoder(ws, cutoffs, params.prior_km)
    train = training_rows(ws, cutoffs, horizon, params, encoder)
    rates = fit_rates(train, params)
    oof = score_rows(train, rates, F.col("fold")).withColumn("p_raw", p_raw(F.col("exposure")))
    choice = materialize(calibration_choice_of(train, params))
    points = stored(calibration.outcome_points(oof, GROUP, "p_raw", "failed", grid=True))
    platt = calibration.platt_fit(points.join(choice.filter(F.col("method") == "platt").select(*GROUP), GROUP), GROUP)
    iso_points = points.join(choice.filter(F.col("method") == "isotonic").select(*GROUP), GROUP)
    knots = materialize(calibration.isotonic_fit(iso_points, GROUP))
    return FittedModel(encoder, rates, train, oof, choice, calibration.calibrators(choice, platt, knots, GROUP))


def calibration_choice_of(labels: DataFrame, params: ModelParams = ModelParams(), by: list[str] = GROUP) -> DataFrame:
    counts = labels.groupBy(*by).agg(F.count(F.when(F.col("y") > 0, 1)).cast("long").alias("n_failed_segments"))
    return counts.withColumn(
        "method", F.when(F.col("n_failed_segments") >= params.isotonic_min_events, "isotonic").otherwise("platt")
    )


def score_horizons(model: FittedModel, ws: Workspace, pairs: list[tuple[int, int]], horizons=(1, 3, 5)) -> DataFrame:
    """Every segment at each (cutoff, year) with its calibrated probability ``p_h<horizon>`` for each horizon.

    Probabilities are null without a length.  Rows keep ``obs_year``, ``length_m`` and ``history``.
    """
    scored = score_rows(feature_rows(ws, pairs, model.encoder), model.rates)
    scored = scored.select(*KEY, "cutoff", "obs_year", "length_m", "history", "log_rate")
    # As one array: Spark then compiles scoring and calibration apart.  Together they are too long for the JVM to optimise.
    each = F.transform(F.array(*[F.lit(float(h)) for h in horizons]), lambda h: p_raw(F.col("length_m") / 1000.0 * h))
    scored = scored.withColumn("p_raw", each).drop("log_rate")
    return model.calibrators.apply(scored, {f"p_h{h}": F.col("p_raw")[i] for i, h in enumerate(horizons)}).drop("p_raw")


# ----------------------------------------------------------------------- jobs

def point_in_time_features(spark: SparkSession, root: str, year: int = TRAIN_YEAR) -> DataFrame:
    ws = Workspace(spark, root)
    f = features.point_in_time_features(ws.segments, ws.failures, [year])
    return f.select(*KEY, "obs_year", "age", "diameter_mm", "past_failures", "past_rate")


def rate_encoding_fit(spark: SparkSession, root: str, year: int = TRAIN_YEAR) -> DataFrame:
    ws = Workspace(spark, root)
    return features.rate_encoding_fit(ws.segments, ws.failures, [year]).select(
        "network_id", "material", "rate", "global_rate")


def rate_encoding_apply(spark: SparkSession, root: str, year: int = TRAIN_YEAR) -> DataFrame:
    ws = Workspace(spark, root)
    fit = features.rate_encoding_fit(ws.segments, ws.failures, [year])
    rows = ws.segments.select(*KEY, "material").withColumn("fit_year", F.lit(year))
    rates = features.global_rates(ws.segments, ws.failures, [year])
    return features.rate_encoding_apply(rows, fit, rates).select(*KEY, "material_rate")


def horizon_labels(spark: SparkSession, root: str, year: int = TRAIN_YEAR, horizon: int = HORIZON) -> DataFrame:
    ws = Workspace(spark, root)
    return features.horizon_labels(ws.segments, ws.failures, [year], horizon).select(
        *KEY, "y", "exposure", "failed")


def calibration_choice(spark: SparkSession, root: str) -> DataFrame:
    ws = Workspace(spark, root)
    labels = features.horizon_labels(ws.segments, ws.failures, [TRAIN_YEAR], HORIZON)
    return calibration_choice_of(labels, by=["network_id"])


def _score_outcomes(ws: Workspace, year: int = 2021, horizon: int = HORIZON) -> DataFrame:
    """Supplied 3-year scores against the outcome of the following window."""
    labels = features.horizon_labels(ws.segments, ws.failures, [year], horizon)
    scored = attach_scores(ws.segments, ws.scores).filter(F.col("score_h3").isNotNull())
    return scored.select(*KEY, F.col("score_h3").alias("p")).join(labels.select(*KEY, "failed"), KEY)


def platt_calibration(spark: SparkSession, root: str) -> DataFrame:
    rows = _score_outcomes(Workspace(spark, root))
    return calibration.platt_fit(calibration.outcome_points(rows, ["network_id"]), ["network_id"])


def isotonic_calibration(spark: SparkSession, root: str) -> DataFrame:
    rows = _score_outcomes(Workspace(spark, root))
    knots = materialize(calibration.isotonic_fit(calibration.outcome_points(rows, ["network_id"]), ["network_id"]))
    return calibration.isotonic_apply(rows, knots, ["network_id"], "p", "calibrated").select(*KEY, "calibrated")


def poisson_rate_model(spark: SparkSession, root: str) -> DataFrame:
    model = fit_model(Workspace(spark, root), [TRAIN_YEAR])
    scored = score_rows(model.train, model.rates)
    return scored.select(*KEY, F.exp("log_rate").alias("rate"))


def out_of_fold_scores(spark: SparkSession, root: str) -> DataFrame:
    model = fit_model(Workspace(spark, root), [TRAIN_YEAR])
    return model.oof.select(*KEY, "fold", "p_raw", "failed")


def calibrated_probability(spark: SparkSession, root: str) -> DataFrame:
    """Probability of failure per segment and horizon; null where the length is unknown."""
    ws = Workspace(spark, root)
    model = fit_model(ws, [TRAIN_YEAR])
    scored = score_horizons(model, ws, [(TRAIN_YEAR, SCORE_YEAR)])
    each = F.array(*[F.struct(F.lit(h).alias("horizon"), F.col(f"p_h{h}").alias("p")) for h in (1, 3, 5)])
    return with_unmeasured(scored.filter(F.col("length_m").isNotNull()).select(*KEY, F.inline(each)), ws.histories)


def with_unmeasured(scored: DataFrame, segments: DataFrame, horizons=(1, 3, 5)) -> DataFrame:
    """Add a row without a probability for each horizon of every segment without a length."""
    unmeasured = segments.filter(F.col("length_m").isNull()).select(
        *KEY, F.explode(F.array(*map(F.lit, horizons))).alias("horizon"), F.lit(None).cast("double").alias("p"))
    return scored.unionByName(unmeasured)


def observed_failure_rates(spark: SparkSession, root: str, first_year: int = 2005, last_year: int = SCORE_YEAR) -> DataFrame:
    """Failures per km and year by material, age band and diameter class, as observed."""
    ws = Workspace(spark, root)
    return features.observed_rates(ws.segments, ws.failures, first_year, last_year)


def current_scores(model: FittedModel, ws: Workspace) -> DataFrame:
    """The published 1, 3 and 5-year scores of every segment with a length."""
    scored = score_horizons(model, ws, [(TRAIN_YEAR, SCORE_YEAR)]).filter(F.col("length_m").isNotNull())
    return scored.select(*KEY, *[F.bround(F.col(f"p_h{h}"), 5).alias(f"score_h{h}") for h in (1, 3, 5)])


def multi_horizon_scores(spark: SparkSession, root: str) -> DataFrame:
    ws = Workspace(spark, root)
    return current_scores(fit_model(ws, [TRAIN_YEAR]), ws)


def importance_of(model: FittedModel, n_rows: int = 2000, seed: int = 42) -> DataFrame:
    sample = sample_rows(model.train.select(*KEY, "cutoff", *FEATURES), GROUP, n_rows, seed)
    return importances(sample, model.rates, GROUP)


def feature_importance(spark: SparkSession, root: str) -> DataFrame:
    model = fit_model(Workspace(spark, root), [TRAIN_YEAR])
    return importance_of(model).select("network_id", "feature", "importance", "rank")


def backtest_scores(ws: Workspace, years, horizon: int = HORIZON, params: ModelParams = ModelParams()) -> DataFrame:
    """Every segment at each year with ``p``, its probability of a failure within ``horizon`` years, and what happened.

    The model is fitted ``horizon`` years before; ``p`` is null without a length.
    """
    pairs = [(y - horizon, y) for y in years]
    scored = score_horizons(fit_model(ws, [c for c, _ in pairs], horizon, params), ws, pairs, (horizon,)).dropna(subset=KEY)
    labels = features.outcome(horizon)
    return scored.select(*KEY, "cutoff", "obs_year", "length_m", F.col(f"p_h{horizon}").alias("p"),
                         labels["y"].alias("y"), labels["failed"].alias("failed"))


def backtest_of(ws: Workspace, years=BACKTEST_YEARS, horizon: int = HORIZON,
                params: ModelParams = ModelParams()) -> DataFrame:
    # Written once: the capture takes several passes.
    rows = stored(backtest_scores(ws, years, horizon, params).select(*KEY, "cutoff", "length_m", "p", "y"))
    cap = length_capture_at(rows, by=GROUP, score="p", target="y")
    totals = rows.groupBy(*GROUP).agg(F.sum("y").cast("long").alias("n_failures"))
    return cap.join(totals, GROUP).select(
        "network_id", (F.col("cutoff") + horizon).cast("int").alias("cutoff_year"),
        F.lit(horizon).alias("horizon"), "n_failures", F.bround("capture", 3).alias("capture"),
        F.lit(0.20).alias("baseline"),
    )


def rolling_backtest(spark: SparkSession, root: str) -> DataFrame:
    return backtest_of(Workspace(spark, root))


def _one_network(ws: Workspace, network: str) -> Workspace:
    if ws.networks.filter(F.col("network_id") == network).limit(1).count() == 0:
        raise ValueError(f"unknown network: {network!r}")
    one = Workspace(ws.spark, ws.root)
    one.__dict__["segments"] = ws.segments.filter(F.col("network_id") == network)
    one.__dict__["failures"] = ws.failures.filter(F.col("network_id") == network)
    return one
