"""Parameters of the risk, cost and renewal rules, as frozen dataclasses.

The defaults are the values planners use today; every operator takes one of
these objects so that a study can change a weight without touching code.
"""

from __future__ import annotations

from dataclasses import dataclass, field

# Reference year of the inventory: ages, recent-failure windows and report
# years are counted from it.
REFERENCE_YEAR = 2024

# Consequence score of each typology; anything else scores DEFAULT_TYPOLOGY_SCORE.
TYPOLOGY_SCORES = {"transport": 1.0, "distribution": 0.6, "service": 0.2}
DEFAULT_TYPOLOGY_SCORE = 0.3

# Renewal price factor per material family (exact, case-sensitive names).
FAMILY_COST_FACTORS = {"Fonte": 1.15, "Acier": 1.2, "Ciment": 1.3}

# Fragility of each material in the parametric hazard (exact names).
MATERIAL_FRAGILITY = {
    "Fonte grise": 3.0,
    "Fonte ductile": 0.8,
    "PVC collé": 2.2,
    "PVC": 0.9,
    "PEHD": 0.5,
    "Acier": 1.6,
    "Amiante-ciment": 2.5,
}

# Labels shown for each 3-year grade.
GRADE_LABELS = {1: "low", 2: "moderate", 3: "watch", 4: "priority", 5: "critical"}

HORIZONS = (1, 3, 5)


@dataclass(frozen=True)
class TypologyRules:
    """Diameter thresholds (mm) that classify a pipe."""

    service_max_mm: float = 50.0
    service_plastic_max_mm: float = 63.0
    plastic_family: str = "Plastique"
    transport_min_mm: float = 300.0


@dataclass(frozen=True)
class ConsequenceWeights:
    """Weights of the consequence components.

    ``base`` components form a weighted mean, ``boosts`` are added on top.  A
    weight <= 0 or a missing entry switches the component off.
    """

    base: dict = field(default_factory=lambda: {"typology": 0.6, "diameter": 0.4})
    boosts: dict = field(default_factory=lambda: {"subscribers": 0.3})
    typology_factors: dict = field(default_factory=lambda: {"service": 0.25})
    reference_diameter_mm: float = 300.0
    # Extra weight of a sensitive and of a critical subscriber on top of the
    # plain count (a sensitive one counts 3 in all, a critical one 6 over 3).
    sensitive_extra: float = 2.0
    critical_extra: float = 3.0
    subscriber_scale: float = 100.0

    @staticmethod
    def supplied(weights: dict | None) -> "ConsequenceWeights":
        """Weights given by a caller are exhaustive: unnamed components are off.

        Supplying nothing falls back to typology 0.6 and diameter 0.4 with no
        subscriber boost.
        """
        if not weights:
            return ConsequenceWeights(boosts={})
        base = {k: v for k, v in weights.items() if k in ("typology", "diameter")}
        boosts = {k: v for k, v in weights.items() if k not in ("typology", "diameter")}
        return ConsequenceWeights(base=base, boosts=boosts)


@dataclass(frozen=True)
class GradeConfig:
    """Quantiles that split a network's risk into five grades, and the service cap."""

    quantiles: tuple = (0.50, 0.75, 0.90, 0.97)
    service_cap: int | None = 3


@dataclass(frozen=True)
class CostParams:
    """Renewal price: unit price per metre, diameter scaling and family factors."""

    unit_price: float = 300.0
    reference_diameter_mm: float = 150.0
    clip_low: float = 0.7
    clip_high: float = 3.0
    family_factors: dict = field(default_factory=lambda: dict(FAMILY_COST_FACTORS))


@dataclass(frozen=True)
class RenewalParams:
    """Residual failure rate of a renewed pipe (per km per year)."""

    residual_rate: float = 0.02
    probability_cap: float = 0.999999


@dataclass(frozen=True)
class ModelParams:
    """Settings of the Poisson regression of failures; ``penalty`` draws its slopes towards zero."""

    penalty: float = 1.0
    n_folds: int = 3
    seed: int = 42
    prior_km: float = 20.0
    isotonic_min_events: int = 500
