"""Connected components of a graph given by its edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pipewise.session import materialize


def components(edges: DataFrame) -> DataFrame:
    """Smallest node of each component: ``node`` and ``component``, from edges ``a``, ``b`` (long).

    Every node takes the smallest label around it and then the label of its
    label, so long chains shorten by more than half each time.  Labels stay in
    Spark; only the number of changes comes back.
    """
    links = materialize(edges.select("a", "b").union(edges.select(F.col("b").alias("a"), F.col("a").alias("b"))).distinct())
    labels = materialize(links.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("m"))
                         .select("node", F.least("node", "m").alias("component")))
    while True:
        around = (
            links.join(labels, links["b"] == labels["node"]).groupBy(F.col("a").alias("node"))
            .agg(F.min("component").alias("m"))
        )
        nearer = labels.join(around, "node").select("node", F.col("component").alias("old"), F.least("component", "m").alias("component"))
        up = nearer.select(F.col("node").alias("component"), F.col("component").alias("higher"))
        new = materialize(nearer.join(up, "component").select("node", "old", F.least("component", "higher").alias("component")))
        labels = new.select("node", "component")
        if not new.filter("old != component").limit(1).count():
            return labels
