"""Readers of the corpus tables, stored intermediate tables and a checked broadcast."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pipewise.session import small_side, stored

__all__ = ["read", "small_batches", "small_side", "stored"]


def small_batches(spark: SparkSession, size: str = "4m") -> None:
    """Let the session hand rows to Python workers in batches of about ``size``.

    Spark's own bound of 64 MB is held several times over, by the executor and
    by each of its workers; whole texts reach it.
    """
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", size)


def read(spark: SparkSession, root: str, table: str) -> DataFrame:
    """One table of a corpus folder."""
    return spark.read.parquet(f"{root}/{table}.parquet")
