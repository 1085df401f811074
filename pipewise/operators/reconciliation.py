"""How well the rows of other sources match the pipe inventory."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

KEY = ["network_id", "segment_id"]


def match_sources(sources: dict[str, DataFrame], inventory: DataFrame) -> DataFrame:
    """Rows per source, network and segment id, with ``status`` matched, other_network or unknown.

    Ids match exactly.  Rows are counted per id before they meet the inventory, so a segment with a
    long history is one row in the joins.
    """
    counted = reduce(DataFrame.unionByName, [
        rows.groupBy(*KEY).agg(F.count(F.lit(1)).alias("n_rows")).withColumn("source", F.lit(name))
        for name, rows in sources.items()])
    known = inventory.select(*KEY).distinct()
    anywhere = known.select("segment_id").distinct().withColumn("elsewhere", F.lit(True))
    joined = counted.join(known.withColumn("here", F.lit(True)), KEY, "left").join(anywhere, "segment_id", "left")
    status = F.when(F.col("here"), "matched").when(F.col("elsewhere"), "other_network").otherwise("unknown")
    return joined.select("source", *KEY, "n_rows", status.alias("status"))


def reconcile(matches: DataFrame, inventory: DataFrame, names: list[str]) -> DataFrame:
    """Per source and network: its rows by status, and the inventory segments it says nothing about."""
    def rows_with(status: str):
        return F.sum(F.when(F.col("status") == status, F.col("n_rows")).otherwise(0))

    found = matches.groupBy("source", "network_id").agg(
        F.sum("n_rows").alias("n_rows"), rows_with("matched").alias("n_matched"),
        rows_with("other_network").alias("n_other_network"), rows_with("unknown").alias("n_unknown"),
        F.count(F.when(F.col("status") == "matched", 1)).alias("n_covered"))
    sizes = inventory.select(*KEY).distinct().groupBy("network_id").agg(F.count(F.lit(1)).alias("n_segments"))
    every = sizes.withColumn("source", F.explode(F.array(*map(F.lit, names))))
    counts = ["n_rows", "n_matched", "n_other_network", "n_unknown", "n_segments", "n_covered"]
    return found.join(every, ["source", "network_id"], "full").na.fill(0, counts).select(
        "source", "network_id", *counts[:-1], (F.col("n_segments") - F.col("n_covered")).alias("n_without"))
