"""Build the enriched segment table that every read query starts from."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pipewise.config import HORIZONS, REFERENCE_YEAR, ConsequenceWeights, CostParams, GradeConfig
from pipewise.functions import risk as R
from pipewise.operators.grading import with_grades
from pipewise.session import stored

KEY = ["network_id", "segment_id"]
COUNTS = ["n_subscribers", "n_sensitive", "n_critical"]
SCORES = ["score_h1", "score_h3", "score_h5"]

ENRICHED_COLUMNS = [
    "network_id", "segment_id", "material_family", "material", "diameter_mm", "length_m",
    "install_year", "x1", "y1", "x2", "y2", *COUNTS, *SCORES, "typology", "consequence",
    "grade_h1", "grade_h3", "grade_h5", "recent_failures", "population_served", "renewal_cost",
]


def attach_subscribers(segments: DataFrame, subscribers: DataFrame | None) -> DataFrame:
    """Left join of subscriber counts; all null when the table is absent."""
    if subscribers is None:
        return segments.select("*", *[F.lit(None).cast("long").alias(c) for c in COUNTS])
    return segments.join(subscribers.select(*KEY, *COUNTS), KEY, "left")


def attach_scores(segments: DataFrame, scores: DataFrame | None) -> DataFrame:
    """Left join of the 1, 3 and 5-year probabilities; unscored segments stay."""
    if scores is None:
        return segments.select("*", *[F.lit(None).cast("double").alias(c) for c in SCORES])
    present = [c for c in SCORES if c in scores.columns]
    out = segments.join(scores.select(*KEY, *[F.col(c).cast("double") for c in present]), KEY, "left")
    for c in SCORES:
        if c not in present:
            out = out.withColumn(c, F.lit(None).cast("double"))
    return out


def failure_counts(failures: DataFrame, since_year: int | None = None,
                   until_year: int | None = None) -> DataFrame:
    """Failures per segment key (repeats counted), optionally within [since, until]."""
    f = failures
    if since_year is not None:
        f = f.filter(F.col("event_year") >= since_year)
    if until_year is not None:
        f = f.filter(F.col("event_year") <= until_year)
    return f.groupBy(*KEY).agg(F.count(F.lit(1)).alias("n_failures"))


def recent_failures(segments: DataFrame, failures: DataFrame, reference_year: int = REFERENCE_YEAR,
                    window: int = 10) -> DataFrame:
    """Failures per segment with year > reference - window (no upper bound); 0 if none."""
    counts = failure_counts(failures, since_year=reference_year - window + 1)
    return segments.select(*KEY).join(counts, KEY, "left").select(
        *KEY, F.coalesce(F.col("n_failures"), F.lit(0)).cast("long").alias("recent_failures")
    )


def with_consequence(df: DataFrame, w: ConsequenceWeights = ConsequenceWeights()) -> DataFrame:
    """Add typology and consequence (needs the subscriber counts)."""
    typ = R.typology(F.col("diameter_mm"), F.col("material_family"))
    out = df.withColumn("typology", typ)
    return out.withColumn(
        "consequence",
        R.default_consequence(F.col("diameter_mm"), F.col("typology"), F.col("n_subscribers"),
                              F.col("n_sensitive"), F.col("n_critical"), w),
    )


def enriched_segments(segments: DataFrame, failures: DataFrame, subscribers: DataFrame | None,
                      scores: DataFrame | None, weights: ConsequenceWeights = ConsequenceWeights(),
                      grades: GradeConfig = GradeConfig(), cost: CostParams = CostParams(),
                      checkpoint: bool = False) -> DataFrame:
    """Segments with subscribers, scores, typology, consequence, grades, recent
    failures, population served and renewal cost rounded to whole euros (half even).

    Grades are computed over each whole network before any scope is applied.
    With ``checkpoint`` the joined rows are written once, so that the grade
    edges and the final table read them instead of repeating the joins.
    """
    base = attach_scores(attach_subscribers(segments, subscribers), scores)
    base = with_consequence(base, weights)
    recent = failure_counts(failures, since_year=REFERENCE_YEAR - 10 + 1)
    base = base.join(recent, KEY, "left").withColumn(
        "recent_failures", F.coalesce(F.col("n_failures"), F.lit(0)).cast("long")
    ).drop("n_failures")
    if checkpoint:
        base = stored(base)
    scored = [h for h in HORIZONS if scores is not None and f"score_h{h}" in scores.columns]
    graded = with_grades(base, grades, scored=scored)
    return graded.select(
        *[c for c in ENRICHED_COLUMNS if c not in ("population_served", "renewal_cost")],
        F.coalesce(F.col("n_subscribers"), F.lit(0)).cast("long").alias("population_served"),
        F.bround(R.replacement_cost(F.col("material_family"), F.col("diameter_mm"), F.col("length_m"), cost), 0)
        .alias("renewal_cost"),
    )
