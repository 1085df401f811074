"""Parametric yearly failure rate from material, age, diameter and length."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from pipewise.config import MATERIAL_FRAGILITY


def yearly_rate(material: Column, year: Column, install_year: Column, diameter: Column,
                length_m: Column, base_rate: float = 0.08) -> Column:
    """base * fragility * (0.3 + (age / 50)^1.5) * diameter factor * km.

    Small pipes break more (x1.6 below 80 mm), large ones less (x0.6 from
    300 mm).  An unknown material, install year or length gives null.
    """
    kappa = F.try_element_at(
        F.create_map(*[x for k, v in MATERIAL_FRAGILITY.items() for x in (F.lit(k), F.lit(v))]),
        material,
    )
    years = (year - install_year).cast("double")
    age = F.when(years.isNotNull(), F.greatest(years, F.lit(0.0)))  # greatest alone would skip the null
    g = F.when(diameter < 80, F.lit(1.6)).when(diameter >= 300, F.lit(0.6)).otherwise(F.lit(1.0))
    return F.lit(base_rate) * kappa * (F.lit(0.3) + F.pow(age / F.lit(50.0), F.lit(1.5))) * g * (length_m / F.lit(1000.0))
