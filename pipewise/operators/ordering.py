"""Exact ranks, running sums and quantiles within groups, without one task per group.

A window partitioned only by network would put a whole network in one task.
Instead the rows are range-partitioned on ``(group, order...)`` so that a
large network spreads over many partitions, each partition is numbered, and
a small table of per-partition totals turns local positions into global ones.
The partitioned rows are written to a table first, so every branch of the plan sees
the same partition numbers even if executors are lost and work is redone.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pipewise.session import materialize, session_setting, stored

# Running sums are kept exact: a "<= budget" test must not depend on the
# order in which partial sums are added.
EXACT = "decimal(30,10)"


def _partitions(df: DataFrame, parts: int | None) -> int:
    if parts:
        return parts
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def rank_within(df: DataFrame, by: list[str], order: list[Column], *,
                sums: dict[str, Column] | None = None, rank_col: str = "rank",
                parts: int | None = None) -> DataFrame:
    """Add a 1-based ``rank_col`` per ``by`` group under ``order`` and inclusive running sums.

    ``order`` must end with a tie-breaker that makes the order total (for
    instance the segment id), otherwise ranks among ties are arbitrary.
    ``sums`` maps an output name to a numeric column; running sums are exact
    decimals (cast them back where a double is wanted).
    """
    sums = sums or {}
    n_parts = _partitions(df, parts)
    tmp = {name: f"__v_{i}" for i, name in enumerate(sums)}
    base = df.select("*", *[c.cast(EXACT).alias(tmp[name]) for name, c in sums.items()])
    ranged = (
        base.repartitionByRange(n_parts, *[F.col(b) for b in by], *order)
        .sortWithinPartitions(*[F.col(b) for b in by], *order)
        .withColumn("__pid", F.spark_partition_id())
        .withColumn("__row", F.monotonically_increasing_id())
    )
    ranged = stored(ranged)

    blocks = ranged.groupBy("__pid", *by).agg(
        F.count(F.lit(1)).alias("__n"),
        F.min("__row").alias("__first"),
        *[F.sum(tmp[name]).alias(f"__b_{tmp[name]}") for name in sums],
    )
    before = Window.partitionBy(*by).orderBy("__pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = blocks.select(
        "__pid", *by, "__first",
        F.coalesce(F.sum("__n").over(before), F.lit(0)).alias("__off"),
        *[F.coalesce(F.sum(f"__b_{tmp[name]}").over(before), F.lit(0)).alias(f"__o_{tmp[name]}")
          for name in sums],
    )
    joined = ranged.join(offsets, ["__pid", *by])
    out = joined.withColumn(rank_col, (F.col("__row") - F.col("__first") + F.col("__off") + 1).cast("long"))
    if sums:
        local = Window.partitionBy("__pid", *by).orderBy("__row").rowsBetween(Window.unboundedPreceding, 0)
        for name in sums:
            out = out.withColumn(name, F.sum(tmp[name]).over(local) + F.col(f"__o_{tmp[name]}"))
    drop = ["__pid", "__row", "__first", "__off", *tmp.values(),
            *[f"__o_{t}" for t in tmp.values()]]
    return out.drop(*drop)


def top_within(df: DataFrame, by: list[str], order: list[Column], most: int, limit: Column | None = None) -> DataFrame:
    """The first ``most`` rows per ``by`` group under ``order``, with their 1-based ``rank``.

    ``limit`` may lower the number row by row.  Each task drops all but its own
    first rows of a group before anything is moved.  Spark only does so up to a
    threshold; for more rows it is raised while the few that stay are written out.
    """
    ranked = df.withColumn("rank", F.row_number().over(Window.partitionBy(*by).orderBy(*order))).filter(F.col("rank") <= most)
    if limit is not None:
        ranked = ranked.filter(F.col("rank") <= limit)
    threshold = "spark.sql.optimizer.windowGroupLimitThreshold"
    if most <= int(df.sparkSession.conf.get(threshold, "1000")):
        return ranked
    with session_setting(df.sparkSession, threshold, str(most)):
        return stored(ranked)


FIRST_ROWS, GROWTH = 4096, 6


def order_windows(df: DataFrame, by: list[str], value: str) -> list[DataFrame]:
    """The rows of ``df`` cut into windows of falling ``value``, each several times as large as the one before.

    For searches that mostly end among the first rows of a group.  The first window holds about
    ``FIRST_ROWS`` rows of the largest group; nulls are in the last one.  Equal values are never
    parted, and nothing is sorted: a mergeable sketch gives the bounds.
    """
    largest = df.groupBy(*by).count().agg(F.max("count")).first()[0] or 0
    shares, rows = [], FIRST_ROWS
    while rows < largest:
        shares.append(1 - rows / largest)
        rows *= GROWTH
    if not shares:
        return [df]
    bounds = materialize(df.groupBy(*by).agg(F.percentile_approx(value, shares, 10_000).alias("__bounds")))
    placed, v = df.join(F.broadcast(bounds), by), F.col(value)
    bound = lambda i: F.col("__bounds")[i]
    parts = [placed.filter(v > bound(0))]
    parts += [placed.filter((v <= bound(i - 1)) & (v > bound(i))) for i in range(1, len(shares))]
    parts.append(placed.filter(v.isNull() | bound(0).isNull() | (v <= bound(len(shares) - 1))))
    return [p.drop("__bounds") for p in parts]


SMALL_GROUP = 10_000  # ranked as a whole
AROUND = 5e-4  # share of a larger group ranked on either side of a quantile; the sketch is off by a fifth of it at most


def group_quantiles(df: DataFrame, by: list[str], value: str, qs: tuple, prefix: str = "q") -> DataFrame:
    """Exact linearly interpolated quantiles of ``value`` per group.

    Position q*(n-1) between order statistics, as pandas ``quantile`` and
    DuckDB ``quantile_cont``.  A mergeable sketch first brackets every quantile; then
    values below the bracket are only counted, and the few inside are ranked, equal ones
    as one row with their multiplicity.  Nothing is sorted as a whole.  Nulls are ignored.  Output: one
    row per group with ``{prefix}0 .. {prefix}k`` and the count ``n``.
    """
    v, places = F.col(value), range(len(qs))
    rows = df.filter(v.isNotNull()).select(*by, value)
    edges = [max(0.0, q - AROUND) for q in qs] + [min(1.0, q + AROUND) for q in qs]
    sketch = rows.groupBy(*by).agg(F.count(F.lit(1)).alias("n"), F.min(v).alias("__min"), F.max(v).alias("__max"),
                                   F.percentile_approx(v, edges, 10_000).alias("__edges"))
    edge = lambda i, end: F.when(F.col("n") <= SMALL_GROUP, F.col(end)).otherwise(F.col("__edges")[i])
    brackets = materialize(sketch.select(
        *by, "n", *[edge(i, "__min").alias(f"__from{i}") for i in places], *[edge(len(qs) + i, "__max").alias(f"__to{i}") for i in places]))
    placed = rows.join(brackets, by)
    below = placed.groupBy(*by, "n").agg(*[F.count_if(v < F.col(f"__from{i}")).alias(f"__below{i}") for i in places])
    inside = F.array_compact(F.array(*[F.when(v.between(F.col(f"__from{i}"), F.col(f"__to{i}")), F.lit(i)) for i in places]))
    ranked = placed.select(*by, value, F.explode(inside).alias("__i")).groupBy(*by, "__i", value).agg(F.count(F.lit(1)).alias("__mult"))
    up_to = Window.partitionBy(*by, "__i").orderBy(v).rowsBetween(Window.unboundedPreceding, 0)
    ranked = ranked.withColumn("__end", F.sum("__mult").over(up_to)).join(below, by)
    aggs = []
    for i, q in enumerate(qs):
        pos = F.lit(float(q)) * (F.col("n") - 1)
        end = F.col("__end") + F.col(f"__below{i}")
        for name, at in (("lo", F.floor(pos)), ("hi", F.ceil(pos))):
            here = (F.col("__i") == i) & (end - F.col("__mult") <= at) & (at < end)
            aggs.append(F.max(F.when(here, v)).alias(f"__{name}{i}"))
    picked = ranked.groupBy(*by, "n").agg(*aggs)
    cols = []
    for i, q in enumerate(qs):
        pos = F.lit(float(q)) * (F.col("n") - 1)
        frac = pos - F.floor(pos)
        cols.append((F.col(f"__lo{i}") + frac * (F.col(f"__hi{i}") - F.col(f"__lo{i}"))).alias(f"{prefix}{i}"))
    return picked.select(*by, "n", *cols)
