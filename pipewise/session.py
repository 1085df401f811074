"""Session helpers: the reliable checkpoint folder and a local session for tools."""

from __future__ import annotations

import tempfile
from contextlib import contextmanager

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def checkpoint_dir(spark: SparkSession) -> str:
    """Return the checkpoint folder of the session.

    The cluster names a shared folder in ``spark.checkpoint.dir``; it is used
    as given.  Only a local session without one gets a fresh private folder.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir()
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; name a folder shared by all executors"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="pipewise-ckpt-"))
    return sc.getCheckpointDir()


def ship_code() -> None:
    """Send this package's functions to Python workers by value.

    Functions run inside tasks (model fitting, scoring, calibration) then
    work on executors where the package is not installed.
    """
    import pipewise
    from pyspark import cloudpickle

    cloudpickle.register_pickle_by_value(pipewise)


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to the reliable checkpoint folder and cut its lineage.

    Used where later steps must see exactly the same rows and partition
    numbers, and where an iterative job must not grow its plan.
    """
    checkpoint_dir(df.sparkSession)
    # Persist first: writing a checkpoint otherwise computes the rows twice.
    held = df.persist(StorageLevel.MEMORY_AND_DISK)
    out = held.checkpoint(eager=True)
    held.unpersist(blocking=False)
    return out


def stored(df: DataFrame) -> DataFrame:
    """Write ``df`` once to a new table in the shared checkpoint folder and read it from there.

    For large tables that several jobs read by column: it takes a fraction of
    the space of a checkpoint.  It also cuts lineage.
    """
    spark = df.sparkSession
    path = f"{checkpoint_dir(spark)}/table-{spark.sql('SELECT uuid()').first()[0]}"
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def small_side(df: DataFrame, max_rows: int = 200_000) -> DataFrame:
    """Hint a broadcast when ``df`` has been counted to be small; else leave the join to Spark.

    ``df`` should be cheap to count (a checkpoint or a written table).
    """
    return F.broadcast(df) if df.limit(max_rows + 1).count() <= max_rows else df


@contextmanager
def session_setting(spark: SparkSession, key: str, value: str):
    """Set one session setting for the duration of a block, then put the old value back."""
    conf = spark.conf
    before = conf.get(key, None)
    conf.set(key, value)
    try:
        yield
    finally:
        if before is None:
            conf.unset(key)
        else:
            conf.set(key, before)


def partition_values_as_text(spark: SparkSession):
    """Keep partition folder values (network codes such as ``007``) as text while listing."""
    return session_setting(spark, "spark.sql.sources.partitionColumnTypeInference.enabled", "false")


def to_pandas(df: DataFrame):
    """Collect a bounded result to pandas through Arrow batches.

    Arrow transfer is switched on for this call only and the session's own
    setting is put back afterwards.
    """
    with session_setting(df.sparkSession, "spark.sql.execution.arrow.pyspark.enabled", "true"):
        return df.toPandas()


def local_session(cores: int = 8, shuffle_partitions: int = 8) -> SparkSession:
    """A local session with the settings the jobs expect (UTC, AQE, no UI)."""
    return (
        SparkSession.builder.master(f"local[{cores}]")
        .appName("pipewise")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.driver.memory", "8g")
        .getOrCreate()
    )
