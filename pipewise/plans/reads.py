"""Jobs over the inventory: conforming, enrichment, grading, scopes and reports.

Each job takes ``(spark, root)``, where ``root`` is a folder holding the
tables as Parquet, and returns a DataFrame with the default parameters.
The operators they call take the parameters explicitly.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pipewise.config import GRADE_LABELS, REFERENCE_YEAR, ConsequenceWeights
from pipewise.functions import geo
from pipewise.functions import hazard as H
from pipewise.functions import risk as R
from pipewise.operators import capture, reports
from pipewise.operators.enrich import (
    attach_scores as _attach_scores,
    attach_subscribers as _attach_subscribers,
    recent_failures as _recent_failures,
    with_consequence,
)
from pipewise.operators.grading import risk_grade as _risk_grade
from pipewise.operators.grading import with_grades
from pipewise.operators.ordering import top_within
from pipewise.operators.grid import segments_in_boxes
from pipewise.operators.scope import Scope
from pipewise.plans.context import Workspace
from pipewise.sources.tables import conform_segments as conform_raw_segments

KEY = ["network_id", "segment_id"]


# ----------------------------------------------------------------- sources

def conform_segments(spark: SparkSession, root: str) -> DataFrame:
    """One clean row per segment; conflicting re-surveyed ids are quarantined."""
    return Workspace(spark, root).segments


def segments_quarantine(spark: SparkSession, root: str) -> DataFrame:
    """Segment ids whose re-surveyed rows still differ, with their row count.

    These ids are left out of the clean inventory; the list tells the data
    owners which records to settle.
    """
    _, quarantine = conform_raw_segments(Workspace(spark, root).raw("pipe_segments"), with_quarantine=True)
    return quarantine.select(*KEY, F.col("n_rows").cast("long"), "reason")


def ingest_failure_log(spark: SparkSession, root: str) -> DataFrame:
    """The failure log read with its schema, every recorded row kept."""
    return Workspace(spark, root).failures


def conform_subscribers(spark: SparkSession, root: str) -> DataFrame:
    """One subscriber-count row per segment that has counts."""
    return Workspace(spark, root).subscribers


def network_catalog(spark: SparkSession, root: str) -> DataFrame:
    """Networks with their map centre; the first stored row is the default."""
    return Workspace(spark, root).networks


# -------------------------------------------------------------- projections

def _with_counts(ws: Workspace) -> DataFrame:
    return _attach_subscribers(ws.segments, ws.subscribers)


def attach_scores(spark: SparkSession, root: str) -> DataFrame:
    ws = Workspace(spark, root)
    return _attach_scores(ws.segments, ws.scores).select(*KEY, "score_h1", "score_h3", "score_h5")


def attach_subscribers(spark: SparkSession, root: str) -> DataFrame:
    ws = Workspace(spark, root)
    return _with_counts(ws).select(*KEY, "n_subscribers", "n_sensitive", "n_critical")


def recent_failures(spark: SparkSession, root: str) -> DataFrame:
    ws = Workspace(spark, root)
    return _recent_failures(ws.segments, ws.failures)


def typology(spark: SparkSession, root: str) -> DataFrame:
    seg = Workspace(spark, root).segments
    return seg.select(*KEY, R.typology(F.col("diameter_mm"), F.col("material_family")).alias("typology"))


def typology_score(spark: SparkSession, root: str) -> DataFrame:
    seg = Workspace(spark, root).segments
    typ = R.typology(F.col("diameter_mm"), F.col("material_family"))
    return seg.select(*KEY, R.typology_score(typ).alias("typology_score"))


def diameter_score(spark: SparkSession, root: str) -> DataFrame:
    seg = Workspace(spark, root).segments
    return seg.select(*KEY, R.diameter_score(F.col("diameter_mm")).alias("diameter_score"))


def subscriber_score(spark: SparkSession, root: str) -> DataFrame:
    df = _with_counts(Workspace(spark, root))
    return df.select(*KEY, R.subscriber_score(F.col("n_subscribers"), F.col("n_sensitive"),
                                               F.col("n_critical")).alias("subscriber_score"))


def consequence(spark: SparkSession, root: str) -> DataFrame:
    return with_consequence(_with_counts(Workspace(spark, root))).select(*KEY, "consequence")


def replacement_cost(spark: SparkSession, root: str) -> DataFrame:
    seg = Workspace(spark, root).segments
    return seg.select(*KEY, R.replacement_cost(F.col("material_family"), F.col("diameter_mm"),
                                               F.col("length_m")).alias("cost"))


def population_served(spark: SparkSession, root: str) -> DataFrame:
    df = _with_counts(Workspace(spark, root))
    return df.select(*KEY, F.coalesce(F.col("n_subscribers"), F.lit(0)).cast("long").alias("population_served"))


def expected_failures(spark: SparkSession, root: str) -> DataFrame:
    ws = Workspace(spark, root)
    df = _attach_scores(ws.segments, ws.scores)
    return df.select(*KEY, *[R.expected_failures(F.col(f"score_h{h}")).alias(f"mu_h{h}") for h in (1, 3, 5)])


def renewal_benefit(spark: SparkSession, root: str, horizon: int = 3) -> DataFrame:
    from pipewise.operators.renewal import renewal_benefit as benefit
    ws = Workspace(spark, root)
    df = with_consequence(_attach_scores(_with_counts(ws), ws.scores))
    return benefit(df, horizon).select(*KEY, "delta_mu", "benefit", "ratio")


def to_wgs84(spark: SparkSession, root: str) -> DataFrame:
    """Endpoints in longitude/latitude, 6 decimals; segments of unknown networks drop out."""
    ws = Workspace(spark, root)
    cen = F.broadcast(ws.networks.select("network_id", "center_lat", "center_lon"))
    df = ws.segments.join(cen, "network_id")
    lat0, lon0 = F.col("center_lat"), F.col("center_lon")
    return df.select(
        *KEY,
        geo.round6(geo.lon_of(F.col("x1"), lat0, lon0)).alias("lon1"),
        geo.round6(geo.lat_of(F.col("y1"), lat0)).alias("lat1"),
        geo.round6(geo.lon_of(F.col("x2"), lat0, lon0)).alias("lon2"),
        geo.round6(geo.lat_of(F.col("y2"), lat0)).alias("lat2"),
    )


def valid_boxes(ws: Workspace) -> DataFrame:
    """Requests with a four-number box on a catalogue network, the box in local metres."""
    from pipewise.operators.scope import local_box
    req = ws.requests.filter(
        F.col("bbox").isNotNull() & (F.size("bbox") == 4)
        & F.forall("bbox", lambda v: v.isNotNull() & ~F.isnan(v))
    )
    cen = F.broadcast(ws.networks.select("network_id", "center_lat", "center_lon"))
    b = F.col("bbox")
    return req.join(cen, "network_id").select(
        F.col("request_id").cast("long"), "network_id",
        *local_box(b[0], b[1], b[2], b[3], F.col("center_lat"), F.col("center_lon")),
    )


def to_local(spark: SparkSession, root: str) -> DataFrame:
    return valid_boxes(Workspace(spark, root))


def bbox_filter(spark: SparkSession, root: str) -> DataFrame:
    """Segments with an endpoint inside each request's box."""
    ws = Workspace(spark, root)
    return segments_in_boxes(ws.segments, valid_boxes(ws)).select("request_id", *KEY)


def parametric_hazard(spark: SparkSession, root: str, first_year: int = 2005,
                      last_year: int = REFERENCE_YEAR) -> DataFrame:
    """Yearly failure rate of every segment and year from material, age, diameter and length."""
    seg = Workspace(spark, root).segments
    years = seg.select("*", F.explode(F.sequence(F.lit(first_year), F.lit(last_year))).alias("year"))
    return years.select(
        *KEY, F.col("year").cast("int"),
        H.yearly_rate(F.col("material"), F.col("year"), F.col("install_year"), F.col("diameter_mm"),
                      F.col("length_m")).alias("rate"),
    )


# ------------------------------------------------------------------ grading

def _graded_base(ws: Workspace) -> DataFrame:
    return with_consequence(_attach_scores(_with_counts(ws), ws.scores), ConsequenceWeights())


def risk_grade(spark: SparkSession, root: str, horizon: int = 3) -> DataFrame:
    return _risk_grade(_graded_base(Workspace(spark, root)), horizon)


def grade_horizons(spark: SparkSession, root: str) -> DataFrame:
    return with_grades(_graded_base(Workspace(spark, root))).select(*KEY, "grade_h1", "grade_h3", "grade_h5")


def enriched_segments(spark: SparkSession, root: str) -> DataFrame:
    return Workspace(spark, root).enriched


CARD_COLUMNS = [
    "material_family", "material", "diameter_mm", "length_m", "install_year", "typology", "consequence",
    "population_served", "recent_failures", "renewal_cost", "score_h1", "score_h3", "score_h5", "grade_h3",
]


def segment_cards(enriched: DataFrame) -> DataFrame:
    labels = F.create_map(*[x for k, v in GRADE_LABELS.items() for x in (F.lit(k), F.lit(v))])
    return enriched.select(
        *KEY, *CARD_COLUMNS,
        (F.lit(REFERENCE_YEAR) - F.col("install_year")).cast("int").alias("age"),
        F.coalesce(F.try_element_at(labels, F.col("grade_h3")), F.lit("unscored")).alias("grade_label"),
    )


def segment_card(spark: SparkSession, root: str) -> DataFrame:
    return segment_cards(Workspace(spark, root).enriched)


def segment_lookup(spark: SparkSession, root: str) -> DataFrame:
    """Look up every segment named in the failure log, ignoring any scope.

    Ids are matched exactly, so misspelt ids in the log find nothing, and an
    id named many times is returned once.
    """
    ws = Workspace(spark, root)
    wanted = ws.failures.select(*KEY).distinct()
    return segment_cards(ws.enriched).join(wanted, KEY, "left_semi")


REQUIRED_FIELDS = ["material_family", "material", "diameter_mm", "length_m", "install_year", "typology",
                   "consequence", "population_served", "recent_failures", "renewal_cost"]


def contract_violations(spark: SparkSession, root: str) -> DataFrame:
    """One row per enriched segment and published-record rule it breaks."""
    e = Workspace(spark, root).enriched
    checks = [F.when(F.col(c).isNull(), F.lit(f"missing_{c}")) for c in REQUIRED_FIELDS]
    checks.append(F.when(~F.col("consequence").between(0, 1), F.lit("consequence_range")))
    checks += [F.when(~F.col(f"score_h{h}").between(0, 1), F.lit(f"score_h{h}_range")) for h in (1, 3, 5)]
    checks.append(F.when(~F.col("grade_h3").between(1, 5), F.lit("grade_range")))
    rules = F.array_compact(F.array(*checks))
    return e.select(*KEY, F.explode(rules).alias("rule"))


# ------------------------------------------------------------------- scopes

def scope_filter(spark: SparkSession, root: str, scope: Scope = Scope()) -> DataFrame:
    return Workspace(spark, root).scoped(scope).select(*KEY)


def failures_in_scope(spark: SparkSession, root: str, scope: Scope = Scope()) -> DataFrame:
    ws = Workspace(spark, root)
    return reports.failures_in_scope(ws.failures, ws.scoped(scope))


def geojson_rows(scoped: DataFrame, networks: DataFrame) -> DataFrame:
    """Map rows: endpoints as two [lon, lat] pairs, grade 1 when unknown."""
    cen = F.broadcast(networks.select("network_id", "center_lat", "center_lon"))
    df = scoped.filter(F.col("x1").isNotNull()).join(cen, "network_id")
    lat0, lon0 = F.col("center_lat"), F.col("center_lon")

    def point(x: str, y: str):
        return F.array(geo.round6(geo.lon_of(F.col(x), lat0, lon0)), geo.round6(geo.lat_of(F.col(y), lat0)))

    return df.select(
        *KEY,
        F.coalesce(F.col("grade_h3"), F.lit(1)).cast("int").alias("grade"),
        "score_h3", "material", "diameter_mm", "install_year",
        F.array(point("x1", "y1"), point("x2", "y2")).alias("coordinates"),
    )


def geojson_features(spark: SparkSession, root: str, scope: Scope = Scope()) -> DataFrame:
    ws = Workspace(spark, root)
    return geojson_rows(ws.scoped(scope), ws.networks)


# ------------------------------------------------------------------ reports

def scope_kpis(spark: SparkSession, root: str, scope: Scope = Scope()) -> DataFrame:
    ws = Workspace(spark, root)
    return reports.scope_kpis(ws.scoped(scope), ws.groups(scope))


def distinct_materials(spark: SparkSession, root: str) -> DataFrame:
    return reports.distinct_materials(Workspace(spark, root).segments)


def grade_histogram(spark: SparkSession, root: str, scope: Scope = Scope()) -> DataFrame:
    ws = Workspace(spark, root)
    return reports.grade_histogram(ws.scoped(scope.without_grades()), ws.groups(scope))


def failures_by_material(spark: SparkSession, root: str, scope: Scope = Scope()) -> DataFrame:
    ws = Workspace(spark, root)
    return reports.failures_by_material(ws.scoped(scope), ws.failures)


def length_by_material(spark: SparkSession, root: str, scope: Scope = Scope()) -> DataFrame:
    return reports.length_by_material(Workspace(spark, root).scoped(scope))


def installs_by_decade(spark: SparkSession, root: str, scope: Scope = Scope()) -> DataFrame:
    return reports.installs_by_decade(Workspace(spark, root).scoped(scope))


def failures_by_year(spark: SparkSession, root: str, scope: Scope = Scope()) -> DataFrame:
    ws = Workspace(spark, root)
    return reports.failures_by_year(ws.scoped(scope), ws.failures, ws.groups(scope))


def capture_curve(spark: SparkSession, root: str, scope: Scope = Scope()) -> DataFrame:
    ws = Workspace(spark, root)
    return capture.capture_curve(ws.scoped(scope), ws.failures, ws.groups(scope))


def curve_capture_at(spark: SparkSession, root: str, scope: Scope = Scope()) -> DataFrame:
    ws = Workspace(spark, root)
    curve = capture.capture_curve(ws.scoped(scope), ws.failures, ws.groups(scope))
    return capture.curve_capture_at(curve, ws.groups(scope))


def length_capture_at(spark: SparkSession, root: str, observation_year: int = 2021,
                      horizon: int = 3) -> DataFrame:
    """Capture at 20 % of length of the supplied 3-year scores against later failures."""
    from pipewise.operators.enrich import failure_counts
    ws = Workspace(spark, root)
    y = failure_counts(ws.failures, observation_year, observation_year + horizon - 1)
    rows = _attach_scores(ws.segments, ws.scores).join(y, KEY, "left").select(
        "network_id", "segment_id", "length_m", F.col("score_h3").alias("score"),
        F.coalesce(F.col("n_failures"), F.lit(0)).alias("y"),
    )
    return capture.length_capture_at(rows)


def top_segments_of(scoped: DataFrame, limit: int, by: list[str] = ["network_id"]) -> DataFrame:
    """The ``limit`` segments (at most 5000) with the highest 3-year score per group."""
    ranked = top_within(scoped.select(*by, *[k for k in KEY if k not in by], "score_h3"), by,
                        [F.col("score_h3").desc_nulls_last(), F.col("segment_id").asc()], limit)
    return ranked.select(*by, "rank", "segment_id", "score_h3")


def clamp_limit(limit: int | None) -> int:
    if limit is None:
        return 300
    if limit < 0:
        raise ValueError("limit must not be negative")
    return min(int(limit), 5000)


def top_segments(spark: SparkSession, root: str, limit: int | None = 300, scope: Scope = Scope()) -> DataFrame:
    return top_segments_of(Workspace(spark, root).scoped(scope), clamp_limit(limit))


def decimal_label(x, scale: int = 4):
    """A share as short text: 0.0006, 0.25, 1.0 (at most ``scale`` decimals)."""
    text = x.cast(f"decimal(20,{scale})").cast("string")
    return F.regexp_replace(F.regexp_replace(text, "0+$", ""), "[.]$", ".0")


def profile_series(scoped: DataFrame, scoped_all_grades: DataFrame, failures: DataFrame,
                   groups: DataFrame, by: list[str] = ["network_id"]) -> DataFrame:
    """The exploratory profile of each group in long form (series, position, key, value)."""
    def s(df: DataFrame, name: str, pos, key, value) -> DataFrame:
        return df.select(*by, F.lit(name).alias("series"), pos.cast("int").alias("position"),
                         key.cast("string").alias("key"), value.cast("double").alias("value"))

    kpi = scoped.groupBy(*by).agg(F.count(F.lit(1)).alias("n"))
    counts = groups.select(*by).join(kpi, by, "left").withColumn("n", F.coalesce(F.col("n"), F.lit(0)))
    nonempty = counts.filter(F.col("n") > 0).select(*by)
    hist = reports.grade_histogram(scoped_all_grades, groups, by)
    fmat = reports.failures_by_material(scoped, failures, by)
    lmat = reports.length_by_material(scoped, by)
    dec = reports.installs_by_decade(scoped, by)
    dec = dec.select(*by, "decade", "n_segments",
                     F.row_number().over(Window.partitionBy(*by).orderBy("decade")).alias("position"))
    fyear = reports.failures_by_year(scoped, failures, groups, by)
    curve = capture.capture_curve(scoped, failures, groups, by)
    at20 = capture.curve_capture_at(curve, groups, by)
    series = [
        s(hist, "grades", F.col("grade"), F.col("grade"), F.col("n_segments")),
        s(fmat, "failures_by_material", F.col("position"), F.col("material"), F.col("n_failures")),
        s(lmat, "length_by_material", F.col("position"), F.col("material"), F.col("km")),
        s(dec, "decades", F.col("position"), F.col("decade"), F.col("n_segments")),
        s(fyear, "failures_by_year", F.col("year") - F.lit(REFERENCE_YEAR - 10), F.col("year"),
          F.col("n_failures")),
        s(curve, "capture_curve", F.col("position") + 1, decimal_label(F.col("x")), F.col("y")),
    ]
    body = series[0]
    for part in series[1:]:
        body = body.unionByName(part)
    body = body.join(nonempty, by, "left_semi")
    head = s(counts, "n_segments", F.lit(1), F.lit(None), F.col("n"))
    tail = s(at20, "capture_at_20", F.lit(1), F.lit(None), F.col("capture"))
    return head.unionByName(body).unionByName(tail)


def scope_profile(spark: SparkSession, root: str, scope: Scope = Scope()) -> DataFrame:
    ws = Workspace(spark, root)
    return profile_series(ws.scoped(scope), ws.scoped(scope.without_grades()), ws.failures, ws.groups(scope))


def profile_highlights(spark: SparkSession, root: str, scope: Scope = Scope()) -> DataFrame:
    """Modal grade, top materials, first and last decade and ten-year failures per network."""
    ws = Workspace(spark, root)
    scoped, groups, by = ws.scoped(scope), ws.groups(scope), ["network_id"]
    hist = reports.grade_histogram(ws.scoped(scope.without_grades()), groups, by)
    modal = hist.filter(F.col("n_segments") > 0).groupBy(*by).agg(
        F.min_by("grade", F.struct((-F.col("n_segments")).alias("n"), F.col("grade").alias("g"))).alias(
            "modal_grade")
    )
    fmat = reports.failures_by_material(scoped, ws.failures, by).groupBy(*by).agg(
        F.max(F.when(F.col("position") == 1, F.col("material"))).alias("top_failure_material_1"),
        F.max(F.when(F.col("position") == 2, F.col("material"))).alias("top_failure_material_2"),
    )
    lmat = reports.length_by_material(scoped, by).groupBy(*by).agg(
        F.max(F.when(F.col("position") == 1, F.col("material"))).alias("top_length_material_1"),
        F.max(F.when(F.col("position") == 2, F.col("material"))).alias("top_length_material_2"),
    )
    dec = reports.installs_by_decade(scoped, by).groupBy(*by).agg(
        F.min("decade").alias("first_decade"), F.max("decade").alias("last_decade"))
    fy = reports.failures_by_year(scoped, ws.failures, groups, by).groupBy(*by).agg(
        F.sum("n_failures").cast("long").alias("failures_10y"))
    out = groups.select(*by)
    for part in (modal, fmat, lmat, dec, fy):
        out = out.join(part, by, "left")
    return out.select(
        *by, F.col("modal_grade").cast("int"), "top_failure_material_1", "top_failure_material_2",
        "top_length_material_1", "top_length_material_2", F.col("first_decade").cast("int"),
        F.col("last_decade").cast("int"), F.coalesce(F.col("failures_10y"), F.lit(0)).cast("long").alias(
            "failures_10y"),
    )


def network_summary(spark: SparkSession, root: str) -> DataFrame:
    ws = Workspace(spark, root)
    return reports.network_summary(ws.segments, ws.failures)


def score_resolution(spark: SparkSession, root: str) -> DataFrame:
    ws = Workspace(spark, root)
    return reports.score_resolution(_attach_scores(ws.segments, ws.scores))


def priority_pipe_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per network: km at grade 4 or 5, its expected 3-year failures and renewal cost."""
    e = Workspace(spark, root).enriched
    prio = F.col("grade_h3").isin(4, 5)
    agg = e.groupBy("network_id").agg(
        F.count(F.when(prio, 1)).alias("n_priority"),
        F.sum(F.when(prio, F.col("length_m"))).alias("__len"),
        F.sum(F.when(prio, R.expected_failures(F.col("score_h3")))).alias("__mu"),
        F.sum(F.when(prio, F.col("renewal_cost"))).alias("__cost"),
    )
    return agg.select(
        "network_id", F.col("n_priority").cast("long"),
        (F.coalesce(F.col("__len"), F.lit(0.0)) / 1000.0).alias("km_priority"),
        F.coalesce(F.col("__mu"), F.lit(0.0)).alias("expected_failures_h3"),
        F.coalesce(F.col("__cost"), F.lit(0.0)).alias("renewal_cost"),
    )
