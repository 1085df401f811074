"""Grade segments 1-5 by where their risk falls in their network's distribution.

Risk is probability x consequence.  The grade edges are exact quantiles of
the whole network's risk, unscored segments included at 0, computed before
any scope filter; a segment's grade is one plus the number of edges its risk
strictly exceeds.  Service lines are capped afterwards.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pipewise.config import HORIZONS, GradeConfig
from pipewise.operators.ordering import group_quantiles
from pipewise.session import materialize

KEY = ["network_id", "segment_id"]


def risk_of(score: Column, consequence: Column) -> Column:
    return F.coalesce(score, F.lit(0.0)) * F.coalesce(consequence, F.lit(0.0))


def grade_edges(df: DataFrame, horizons: list[int], cfg: GradeConfig = GradeConfig()) -> DataFrame:
    """One row per network with edge columns ``e{h}_{i}`` for each horizon ``h``.

    ``df`` holds ``score_h{h}`` and ``consequence`` per segment.  All horizons
    share one ranking pass, keyed by ``(network_id, horizon)``.
    """
    pairs = [F.struct(F.lit(h).alias("horizon"), risk_of(F.col(f"score_h{h}"), F.col("consequence")).alias("risk"))
             for h in horizons]
    stacked = df.select("network_id", F.explode(F.array(*pairs)).alias("r")).select("network_id", "r.horizon", "r.risk")
    q = group_quantiles(stacked, ["network_id", "horizon"], "risk", cfg.quantiles, prefix="e")
    return q.groupBy("network_id").agg(
        *[
            F.max(F.when(F.col("horizon") == h, F.col(f"e{i}"))).alias(f"e{h}_{i}")
            for h in horizons
            for i in range(len(cfg.quantiles))
        ]
    )


def grade_from_edges(risk: Column, edges: list[Column]) -> Column:
    return (F.lit(1) + sum((F.when(risk > e, 1).otherwise(0) for e in edges), F.lit(0))).cast("int")


def with_grades(df: DataFrame, cfg: GradeConfig = GradeConfig(), horizons=HORIZONS,
                typology_col: str = "typology", scored: list[int] | None = None) -> DataFrame:
    """Add ``grade_h1``, ``grade_h3``, ``grade_h5`` (null where the score column is absent).

    ``scored`` names the horizons that the score source covers, where ``df``
    already has null columns for the others.

    Edges come from every segment of ``df``'s networks; the edge table has one
    row per network and is broadcast back.
    """
    present = [h for h in horizons if f"score_h{h}" in df.columns and (scored is None or h in scored)]
    out = df
    if present:
        edges = materialize(grade_edges(df, present, cfg))
        out = df.join(F.broadcast(edges), "network_id", "left")
    n_q = len(cfg.quantiles)
    for h in horizons:
        if h in present:
            g = grade_from_edges(
                risk_of(F.col(f"score_h{h}"), F.col("consequence")),
                [F.col(f"e{h}_{i}") for i in range(n_q)],
            )
            if cfg.service_cap:
                g = F.when(F.col(typology_col) == "service", F.least(g, F.lit(int(cfg.service_cap)))).otherwise(g)
            out = out.withColumn(f"grade_h{h}", g)
        else:
            out = out.withColumn(f"grade_h{h}", F.lit(None).cast("int"))
    return out.drop(*[f"e{h}_{i}" for h in present for i in range(n_q)])


def risk_grade(df: DataFrame, horizon: int = 3, cfg: GradeConfig = GradeConfig()) -> DataFrame:
    """Per segment: risk at ``horizon`` and its uncapped grade."""
    edges = grade_edges(df, [horizon], cfg)
    risk = risk_of(F.col(f"score_h{horizon}"), F.col("consequence"))
    joined = df.join(F.broadcast(edges), "network_id")
    return joined.select(
        *KEY,
        risk.alias("risk"),
        grade_from_edges(risk, [F.col(f"e{horizon}_{i}") for i in range(len(cfg.quantiles))]).alias("grade"),
    )
