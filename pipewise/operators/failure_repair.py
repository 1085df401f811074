"""Repair of the failure log against the pipe inventory.

Ids are typed by hand: some have another letter case or spaces around them, some
name no pipe, and some events are entered twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

KEY = ["network_id", "segment_id"]


def settled_ids(spelt: DataFrame, inventory: DataFrame) -> DataFrame:
    """The inventory's id for every spelling, or the reason why there is none.

    An exact match wins.  Otherwise letter case and outer spaces are ignored; a spelling
    that then fits several segments is ``ambiguous``, one that fits none ``unknown``.
    Output: network_id, segment_id (as spelt), known_id, reason.
    """
    known = inventory.select(*KEY).distinct()
    loose = F.lower(F.trim("segment_id")).alias("loose")
    by_loose = known.groupBy("network_id", loose).agg(F.count(F.lit(1)).alias("n"), F.min("segment_id").alias("only"))
    exact = known.select(*KEY, F.lit(True).alias("exact"))
    matched = (
        spelt.select(*KEY).distinct().join(exact, KEY, "left").withColumn("loose", loose)
        .join(by_loose, ["network_id", "loose"], "left")
    )
    return matched.select(
        *KEY, F.when(F.col("exact"), F.col("segment_id")).when(F.col("n") == 1, F.col("only")).alias("known_id"),
        F.when(F.col("exact") | (F.col("n") == 1), F.lit(None).cast("string")).when(F.col("n") > 1, "ambiguous")
        .otherwise("unknown").alias("reason"))


def repair_failures(failures: DataFrame, inventory: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The repaired log and the rows set aside.

    The log has one row per event with ``n_entries``, the rows behind it.  Event
    types are lower case without outer spaces; nulls and doubtful years stay.  Equal rows are
    counted before ids are settled, so a pipe with a long history is not a hot key.
    """
    columns = [*KEY, "event_year", "day_of_year", "event_type", "recorded_at"]
    entered = failures.select(*columns).groupBy(*columns).agg(F.count(F.lit(1)).alias("n_entries"))
    settled = entered.join(settled_ids(failures, inventory), KEY, "left")
    good = settled.filter("known_id IS NOT NULL").select(
        "network_id", F.col("known_id").alias("segment_id"), "event_year", "day_of_year",
        F.lower(F.trim("event_type")).alias("event_type"), "recorded_at", "n_entries")
    repaired = good.groupBy(*columns).agg(F.sum("n_entries").alias("n_entries"))
    aside = settled.filter("known_id IS NULL").select(*columns, "n_entries", F.coalesce("reason", F.lit("unknown")).alias("reason"))
    return repaired, aside
