"""Figures and series that describe a scope.

Every report takes the scoped enriched rows and ``groups``, the table of
requested groups (one row per network, or per request and network), so that
an empty scope still yields its zero row.  ``by`` names the group columns.
Failures are pre-aggregated per segment before they meet the scope, so a
segment with a long failure history never becomes a hot join key.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pipewise.config import REFERENCE_YEAR
from pipewise.functions import risk as R
from pipewise.operators.ordering import EXACT

KEY = ["network_id", "segment_id"]
NET = ["network_id"]


def _zero(c: str) -> Column:
    return F.coalesce(F.col(c), F.lit(0))


def scope_sums(scoped: DataFrame, by: list[str]) -> DataFrame:
    """Sums from which ``kpis_of`` gets the headline figures; those of parts of a scope may be added up."""
    return scoped.groupBy(*by).agg(
        F.sum(F.col("length_m").cast(EXACT)).alias("__len"),
        F.count(F.lit(1)).alias("__n"),
        F.sum(F.when(F.col("grade_h3") == 5, F.col("length_m").cast(EXACT))).alias("__len5"),
        F.sum(F.lit(REFERENCE_YEAR) - F.col("install_year")).alias("__years"),
        F.count("install_year").alias("__dated"),
        F.sum(R.expected_failures(F.col("score_h3"))).alias("__mu"),
        F.sum("renewal_cost").alias("__cost"),
    )


SUMS = ["__len", "__n", "__len5", "__years", "__dated", "__mu", "__cost"]


def kpis_of(sums: DataFrame, groups: DataFrame, by: list[str] = NET) -> DataFrame:
    """Headline figures of every group from its sums; a group without any has an empty scope."""
    age = F.coalesce(F.try_divide("__years", "__dated"), F.lit(0.0))
    return groups.select(*by).join(sums, by, "left").select(
        *by,
        F.bround(_zero("__len") / 1000, 1).cast("double").alias("km"),
        _zero("__n").cast("long").alias("n_segments"),
        F.bround(_zero("__len5") / 1000, 1).cast("double").alias("km_grade5"),
        F.bround(age, 1).cast("double").alias("mean_age"),
        F.bround(_zero("__mu"), 1).cast("double").alias("expected_failures_h3"),
        F.bround(_zero("__cost"), 0).cast("double").alias("total_cost"),
    )


def scope_kpis(scoped: DataFrame, groups: DataFrame, by: list[str] = NET) -> DataFrame:
    """Km, count, km at grade 5, mean age, expected 3-year failures and total cost.

    Sums are exact before a single half-even rounding (cost to whole euros,
    the rest to one decimal).  An empty scope gives zeros.
    """
    return kpis_of(scope_sums(scoped, by), groups, by)


def distinct_materials(segments: DataFrame) -> DataFrame:
    """Distinct non-null materials per network, numbered in code-point order."""
    mats = segments.filter(F.col("material").isNotNull()).select("network_id", "material").distinct()
    w = Window.partitionBy("network_id").orderBy("material")
    return mats.select("network_id", "material", F.row_number().over(w).cast("int").alias("position"))


def grade_histogram(scoped_all_grades: DataFrame, groups: DataFrame, by: list[str] = NET) -> DataFrame:
    """Segments per 3-year grade 1..5, zero-filled; give it a scope that ignores grades."""
    counts = scoped_all_grades.filter(F.col("grade_h3").between(1, 5)).groupBy(*by, "grade_h3").agg(
        F.count(F.lit(1)).alias("n")
    ).withColumnRenamed("grade_h3", "grade")
    spine = groups.select(*by, F.explode(F.sequence(F.lit(1), F.lit(5))).alias("grade"))
    return spine.join(counts, [*by, "grade"], "left").select(
        *by, F.col("grade").cast("int"), _zero("n").cast("long").alias("n_segments")
    )


def failures_in_scope(failures: DataFrame, scoped: DataFrame) -> DataFrame:
    """Failure rows whose exact (network_id, segment_id) is in the scope."""
    return failures.join(scoped.select(*KEY).distinct(), KEY, "left_semi")


def _ranked_by(df: DataFrame, by: list[str], order: list[Column]) -> Column:
    return F.row_number().over(Window.partitionBy(*by).orderBy(*order)).cast("int")


def failures_by_material(scoped: DataFrame, failures: DataFrame, by: list[str] = NET) -> DataFrame:
    """All-time failures of scoped segments per material, largest first."""
    per_segment = failures.groupBy(*KEY).agg(F.count(F.lit(1)).alias("__f"))
    rows = scoped.filter(F.col("material").isNotNull()).select(*by, *[k for k in KEY if k not in by], "material")
    joined = rows.join(per_segment, KEY)
    mats = joined.groupBy(*by, "material").agg(F.sum("__f").cast("long").alias("n_failures"))
    return mats.select(
        *by, "material", "n_failures",
        _ranked_by(mats, by, [F.col("n_failures").desc(), F.col("material").asc()]).alias("position"),
    )


def length_by_material(scoped: DataFrame, by: list[str] = NET) -> DataFrame:
    """Km per material (2 decimals, half even), ranked by the unrounded km."""
    mats = scoped.filter(F.col("material").isNotNull()).groupBy(*by, "material").agg(
        F.sum(F.col("length_m").cast(EXACT)).alias("__len")
    )
    km = _zero("__len") / 1000
    return mats.select(
        *by, "material",
        F.bround(km, 2).cast("double").alias("km"),
        _ranked_by(mats, by, [km.desc(), F.col("material").asc()]).alias("position"),
    )


def installs_by_decade(scoped: DataFrame, by: list[str] = NET) -> DataFrame:
    """Scoped segments per install decade; decades without segments are absent."""
    decade = (F.floor(F.col("install_year") / 10) * 10).cast("int")
    return scoped.filter(F.col("install_year").isNotNull()).groupBy(*by, decade.alias("decade")).agg(
        F.count(F.lit(1)).alias("n_segments")
    )


def failures_by_year(scoped: DataFrame, failures: DataFrame, groups: DataFrame, by: list[str] = NET,
                     first_year: int = REFERENCE_YEAR - 9, last_year: int = REFERENCE_YEAR) -> DataFrame:
    """Scoped failures per year of the last decade, zero-filled."""
    per_year = failures.filter(F.col("event_year").between(first_year, last_year)).groupBy(
        *KEY, "event_year"
    ).agg(F.count(F.lit(1)).alias("__f"))
    rows = scoped.select(*by, *[k for k in KEY if k not in by])
    counts = rows.join(per_year, KEY).groupBy(*by, F.col("event_year").alias("year")).agg(
        F.sum("__f").alias("n")
    )
    spine = groups.select(*by, F.explode(F.sequence(F.lit(first_year), F.lit(last_year))).alias("year"))
    return spine.join(counts, [*by, "year"], "left").select(
        *by, F.col("year").cast("int"), _zero("n").cast("long").alias("n_failures")
    )


def network_summary(segments: DataFrame, failures: DataFrame, first_year: int = 2005,
                    last_year: int = REFERENCE_YEAR) -> DataFrame:
    """Inventory size, km, mean age, failures and failures per km per year per network."""
    inv = segments.groupBy("network_id").agg(
        F.count(F.lit(1)).alias("n_segments"),
        (F.sum("length_m") / 1000.0).alias("km"),
        F.avg(F.lit(REFERENCE_YEAR) - F.col("install_year")).alias("mean_age"),
    )
    fails = failures.filter(F.col("event_year").between(first_year, last_year)).groupBy("network_id").agg(
        F.count(F.lit(1)).alias("n_failures")
    )
    years = last_year - first_year + 1
    out = inv.join(fails, "network_id", "left").withColumn("n_failures", _zero("n_failures").cast("long"))
    return out.select(
        "network_id", "n_segments", F.col("km").cast("double"), F.col("mean_age").cast("double"), "n_failures",
        F.when(F.col("km") != 0, F.col("n_failures") / F.col("km") / F.lit(float(years))).alias(
            "failures_per_km_year"),
    )


def score_resolution(scored_segments: DataFrame) -> DataFrame:
    """Distinct 3-year scores against the segment count, and ties at the top score."""
    per = scored_segments.groupBy("network_id").agg(
        F.count_distinct("score_h3").alias("n_distinct"),
        F.count(F.lit(1)).alias("n_segments"),
        F.max("score_h3").alias("__top"),
    )
    tops = scored_segments.join(F.broadcast(per.select("network_id", "__top")), "network_id").filter(
        F.col("score_h3") == F.col("__top")
    ).groupBy("network_id").agg(F.count(F.lit(1)).alias("n_top_ties"))
    return per.join(tops, "network_id", "left").select(
        "network_id", F.col("n_distinct").cast("long"), F.col("n_segments").cast("long"),
        _zero("n_top_ties").cast("long").alias("n_top_ties"),
    )
