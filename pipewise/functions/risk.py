"""Consequence, renewal cost and expected-failure expressions.

Each function returns a ``Column`` so that callers can compose them inside one
projection.  Nulls are guarded before any clip: ``least(NULL, 1)`` is 1 in
Spark, which would invent a value.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from pipewise.config import (
    DEFAULT_TYPOLOGY_SCORE,
    TYPOLOGY_SCORES,
    ConsequenceWeights,
    CostParams,
    RenewalParams,
    TypologyRules,
)


def _lit_map(d: dict) -> Column:
    return F.create_map(*[x for k, v in d.items() for x in (F.lit(k), F.lit(v))])


def typology(diameter: Column, family: Column, rules: TypologyRules = TypologyRules()) -> Column:
    """transport / distribution / service / unknown; the first matching rule wins."""
    is_plastic = F.coalesce(family == F.lit(rules.plastic_family), F.lit(False))
    return (
        F.when(diameter.isNull(), "unknown")
        .when(
            (diameter <= rules.service_max_mm)
            | ((diameter <= rules.service_plastic_max_mm) & is_plastic),
            "service",
        )
        .when(diameter >= rules.transport_min_mm, "transport")
        .otherwise("distribution")
    )


def typology_score(typ: Column) -> Column:
    return F.coalesce(F.try_element_at(_lit_map(TYPOLOGY_SCORES), typ), F.lit(DEFAULT_TYPOLOGY_SCORE))


def diameter_score(diameter: Column, reference_mm: float = 300.0) -> Column:
    """min(d / reference, 1); a missing diameter scores 0.3, never 1."""
    ref = reference_mm if reference_mm else 300.0
    return F.when(diameter.isNull(), F.lit(0.3)).otherwise(F.least(diameter / F.lit(ref), F.lit(1.0)))


def subscriber_score(n: Column, sensitive: Column, critical: Column,
                     w: ConsequenceWeights = ConsequenceWeights()) -> Column:
    """Customers served, sensitive and critical ones weighted up, scaled to [0, 1]."""
    weighted = (
        n
        + F.lit(w.sensitive_extra) * F.coalesce(sensitive, F.lit(0))
        + F.lit(w.critical_extra) * F.coalesce(critical, F.lit(0))
    )
    return F.when(n.isNull(), F.lit(0.0)).otherwise(
        F.least(weighted.cast("double") / F.lit(w.subscriber_scale), F.lit(1.0))
    )


def consequence(components: dict, typ: Column, w: ConsequenceWeights = ConsequenceWeights()) -> Column:
    """Weighted mean of the base components plus the boosts, capped, scaled by typology.

    ``components`` maps a component name to its score column; callers may add
    their own and give them a weight in ``w``.  Components with a weight <= 0
    are left out of the expression altogether.
    """
    base = [(float(wt), components[name]) for name, wt in w.base.items() if wt and wt > 0]
    if not base:
        raise ValueError("consequence needs at least one base component with a positive weight")
    total = sum(wt for wt, _ in base)
    value = sum((F.lit(wt) * c for wt, c in base), F.lit(0.0)) / F.lit(total)
    for name, wt in w.boosts.items():
        if wt and wt > 0:
            value = value + F.lit(float(wt)) * components[name]
    value = F.least(value, F.lit(1.0))
    factor = F.coalesce(F.try_element_at(_lit_map(w.typology_factors), typ), F.lit(1.0))
    return F.greatest(F.least(value * factor, F.lit(1.0)), F.lit(0.0))


def default_consequence(diameter: Column, typ: Column, n: Column, sensitive: Column,
                        critical: Column, w: ConsequenceWeights = ConsequenceWeights()) -> Column:
    comps = {
        "typology": typology_score(typ),
        "diameter": diameter_score(diameter, w.reference_diameter_mm),
        "subscribers": subscriber_score(n, sensitive, critical, w),
    }
    return consequence(comps, typ, w)


def replacement_cost(family: Column, diameter: Column, length_m: Column,
                     p: CostParams = CostParams()) -> Column:
    """Unrounded renewal price; null when diameter or length is unknown."""
    factor = F.coalesce(F.try_element_at(_lit_map(p.family_factors), family), F.lit(1.0))
    scale = F.greatest(F.least(diameter / F.lit(p.reference_diameter_mm), F.lit(p.clip_high)), F.lit(p.clip_low))
    return F.when(diameter.isNotNull() & length_m.isNotNull(), F.lit(p.unit_price) * factor * scale * length_m)


def expected_failures(p: Column, cap: float = RenewalParams().probability_cap) -> Column:
    """Additive expected count mu = -ln(1 - p); null p counts as 0, p clipped to [0, cap]."""
    q = F.greatest(F.least(F.coalesce(p, F.lit(0.0)), F.lit(cap)), F.lit(0.0))
    return -F.log1p(-q)


def failures_avoided(mu: Column, length_m: Column, horizon,
                     rp: RenewalParams = RenewalParams()) -> Column:
    """Expected failures removed by renewing: mu minus the residual rate of a new pipe.

    ``horizon`` is a number of years or a column of them.
    """
    years = horizon.cast("double") if isinstance(horizon, Column) else F.lit(float(horizon))
    residual = F.lit(rp.residual_rate) * (length_m / F.lit(1000.0)) * years
    return F.when(length_m.isNotNull(), F.greatest(mu - residual, F.lit(0.0)))


def benefit_ratio(benefit: Column, cost: Column) -> Column:
    return F.when(cost.isNotNull() & (cost != 0), benefit / cost)
