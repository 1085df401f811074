"""Point-in-time model inputs, smoothed material rates and horizon labels.

For an observation year N, features look only at failures before N and the
label counts failures in [N, N + h).  The material encoder is fitted at the
training year and applied unchanged at later years.  Several observation
years can be handled in one pass: ``obs_year`` is then part of the key.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

KEY = ["network_id", "segment_id"]


def _with_years(df: DataFrame, years: list[int], name: str) -> DataFrame:
    """Repeat each row once per year of a short, fixed list (a column ``name``)."""
    return df.withColumn(name, F.explode(F.array(*[F.lit(int(y)) for y in years])))


def _failures_per_year(failures: DataFrame) -> DataFrame:
    """Failures per segment and year; repeated rows each count, null years drop out."""
    return failures.filter(F.col("event_year").isNotNull()).groupBy(*KEY, "event_year").agg(
        F.count(F.lit(1)).alias("n")
    )


def with_history(segments: DataFrame, failures: DataFrame) -> DataFrame:
    """``segments`` with ``history``, their failures per year as an array (null if none).

    One join then serves any number of observation years.  Segments that have a history are returned as they are.
    """
    if "history" in segments.columns:
        return segments
    history = _failures_per_year(failures).groupBy(*KEY).agg(F.collect_list(F.struct("event_year", "n")).alias("history"))
    return segments.join(history, KEY, "left")


def failures_between(first: Column, end: Column) -> Column:
    """Failures in a segment's ``history`` from year ``first`` on and before year ``end``."""
    counts = F.transform("history", lambda e: F.when((e["event_year"] >= first) & (e["event_year"] < end), e["n"]).otherwise(0))
    return F.coalesce(F.aggregate(counts, F.lit(0).cast("long"), lambda total, n: total + n), F.lit(0)).cast("long")


def failures_before(year: Column) -> Column:
    return failures_between(F.lit(-2 ** 31), year)


def features_at(histories: DataFrame, obs_years: list[int]) -> DataFrame:
    """The columns of ``point_in_time_features`` and ``history``, from segments that have one."""
    rows = _with_years(histories.select(*KEY, "install_year", "diameter_mm", "length_m", "material", "history"), obs_years, "obs_year")
    rows = rows.withColumn("past_failures", failures_before(F.col("obs_year")))
    km = F.col("length_m") / 1000.0
    return rows.select(
        *KEY, "obs_year",
        (F.col("obs_year") - F.col("install_year")).cast("int").alias("age"),
        "diameter_mm", "past_failures",
        (F.col("past_failures") / F.when(km.isNotNull(), F.greatest(km, F.lit(0.01)))).alias("past_rate"),
        "length_m", "material", "history",
    )


def point_in_time_features(segments: DataFrame, failures: DataFrame, obs_years: list[int]) -> DataFrame:
    """Age, diameter, past failures and past failure rate per segment and observation year."""
    return features_at(with_history(segments, failures), obs_years).drop("history")


def global_rates(segments: DataFrame, failures: DataFrame, fit_years: list[int]) -> DataFrame:
    """Failures per km of each whole network before each fit year.

    Every failure of the network counts, unknown segment ids included, over the km
    of the conformed segments.
    """
    per_year = failures.groupBy("network_id", "event_year").agg(F.count(F.lit(1)).alias("n"))
    net_fail = _with_years(per_year, fit_years, "fit_year").filter(F.col("event_year") < F.col("fit_year")).groupBy(
        "network_id", "fit_year").agg(F.sum("n").alias("__nf"))
    net_km = segments.groupBy("network_id").agg((F.sum("length_m") / 1000.0).alias("__km"))
    return _with_years(net_km, fit_years, "fit_year").join(net_fail, ["network_id", "fit_year"], "left").select(
        "network_id", "fit_year",
        F.when(F.col("__km") != 0, F.coalesce(F.col("__nf"), F.lit(0)) / F.col("__km")).alias("global_rate"),
    )


def rate_encoding_fit(segments: DataFrame, failures: DataFrame, fit_years: list[int],
                      prior_km: float = 20.0) -> DataFrame:
    """Smoothed failure rate per material: (failures + prior * global) / (km + prior).

    Global is the rate of the whole network (``global_rates``).
    """
    glob = global_rates(segments, failures, fit_years)
    seg = with_history(segments, failures).filter(F.col("material").isNotNull()).select("network_id", "material", "length_m", "history")
    mats = _with_years(seg, fit_years, "fit_year").groupBy("network_id", "material", "fit_year").agg(
        F.coalesce(F.sum("length_m"), F.lit(0.0)).alias("__len"), F.sum(failures_before(F.col("fit_year"))).alias("__mf"))
    mats = mats.join(glob, ["network_id", "fit_year"])
    rate = (F.coalesce(F.col("__mf"), F.lit(0)) + F.lit(prior_km) * F.col("global_rate")) / (
        F.col("__len") / 1000.0 + F.lit(prior_km))
    return mats.select("network_id", "fit_year", "material", rate.alias("rate"), "global_rate")


def rate_encoding_apply(rows: DataFrame, fit: DataFrame, rates: DataFrame | None = None) -> DataFrame:
    """Add ``material_rate``: the stored rate of the exact material, else the global rate.

    ``rows`` carries ``network_id``, ``material`` and ``fit_year``.  ``rates`` are the stored
    global rates; without them those in ``fit`` are used, which lacks networks
    where no material is known.
    """
    glob = fit.select("network_id", "fit_year", "global_rate").distinct() if rates is None else rates
    mat = fit.select("network_id", "fit_year", "material", F.col("rate").alias("__rate"))
    out = rows.join(glob, ["network_id", "fit_year"], "left").join(mat, ["network_id", "fit_year", "material"], "left")
    return out.withColumn("material_rate", F.coalesce(F.col("__rate"), F.col("global_rate"))).drop(
        "__rate", "global_rate")


def horizon_labels(segments: DataFrame, failures: DataFrame, obs_years: list[int], horizon: int = 3) -> DataFrame:
    """Failures in [N, N + h) per segment (0 if none), exposure km * h and failed flag."""
    rows = _with_years(with_history(segments, failures).select(*KEY, "length_m", "history"), obs_years, "obs_year")
    return rows.select(*KEY, "obs_year", *[c.alias(name) for name, c in outcome(horizon).items()])


def outcome(horizon: int) -> dict[str, Column]:
    """The label columns of a row with ``history``, ``obs_year`` and ``length_m``."""
    y = failures_between(F.col("obs_year"), F.col("obs_year") + horizon)
    return {"y": y, "exposure": F.col("length_m") / 1000.0 * F.lit(float(horizon)), "failed": y > 0}


def observed_rates(segments: DataFrame, failures: DataFrame, first_year: int, last_year: int) -> DataFrame:
    """Observed failures per km and year by network, material, ten-year age band and diameter class.

    A segment is observed from the year it was laid, and moves through the age bands.
    Its years in a band are counted from the overlap of both, so a segment makes one row
    per band and not one per year.  Segments without material, install year or
    length are left out with their failures, as are failures before the install year.
    """
    laid, diameter = F.col("install_year"), F.col("diameter_mm")
    size = (F.when(diameter < 80, "small").when(diameter >= 300, "large").when(diameter.isNotNull(), "medium").otherwise("unknown"))
    seg = segments.filter(F.col("material").isNotNull() & laid.isNotNull() & F.col("length_m").isNotNull()).select(
        *KEY, "material", "install_year", "length_m", size.alias("diameter_class"))
    band = lambda year: (F.floor((year - laid) / 10) * 10).cast("int")
    start = F.greatest(F.lit(first_year), laid)
    exposed = (
        seg.filter(laid <= last_year)
        .withColumn("age_band", F.explode(F.sequence(band(start), band(F.lit(last_year)), F.lit(10))))
        .withColumn("years", F.least(F.lit(last_year), laid + F.col("age_band") + 9) - F.greatest(start, laid + F.col("age_band")) + 1)
    )
    group = ["network_id", "material", "age_band", "diameter_class"]
    km = exposed.groupBy(*group).agg((F.sum(F.col("length_m") * F.col("years")) / 1000.0).alias("km_years"))
    events = (
        _failures_per_year(failures).filter(F.col("event_year").between(first_year, last_year)).join(seg, KEY)
        .filter(F.col("event_year") >= laid).withColumn("age_band", band(F.col("event_year")))
        .groupBy(*group).agg(F.sum("n").alias("n"))
    )
    n = F.coalesce(F.col("n"), F.lit(0)).cast("long")
    return km.join(events, group, "left").select(
        *group, "km_years", n.alias("n_failures"), F.when(F.col("km_years") != 0, n / F.col("km_years")).alias("rate"))
