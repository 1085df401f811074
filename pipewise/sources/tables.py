"""Read the raw tables of a network folder and conform them.

Every table carries ``network_id``; segments are keyed by
``(network_id, segment_id)`` and matched by exact equality of both, so ids
with stray spaces or another case never join.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pipewise import schemas

KEY = ["network_id", "segment_id"]

# Columns without which the inventory cannot be used.
REQUIRED_SEGMENT_COLUMNS = [
    "segment_id", "network_id", "material_family", "diameter_mm", "length_m", "install_year",
]

# A diameter is read only when typed as a plain decimal number.
PLAIN_NUMBER = r"^[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)$"


def read_table(spark: SparkSession, root: str, name: str, schema=None) -> DataFrame:
    """Read table ``name`` stored as Parquet under ``root``."""
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(f"{root.rstrip('/')}/{name}.parquet")


def nan_to_null(c: Column) -> Column:
    return F.when(F.isnan(c), F.lit(None).cast("double")).otherwise(c)


def parse_diameter(c: Column) -> Column:
    """Nominal diameter typed as text -> double; anything but a plain number is null."""
    text = c.cast("string")
    return F.when(text.rlike(PLAIN_NUMBER), text.cast("double"))


def conform_segments(raw: DataFrame, with_quarantine: bool = False):
    """Publish one clean row per segment from the raw inventory.

    Exact repeated rows count once.  An id whose remaining rows still differ
    is quarantined: it is left out of the clean table and reported with the
    number of conflicting versions.  Numbers are coerced (diameter from text,
    NaN length to null); text columns are kept exactly as typed.

    Returns the clean table, or ``(clean, quarantine)`` when asked.
    """
    missing = [c for c in REQUIRED_SEGMENT_COLUMNS if c not in raw.columns]
    if missing:
        raise ValueError(f"pipe inventory lacks required columns: {', '.join(missing)}")
    values = [c for c in schemas.SEGMENT_COLUMNS if c not in KEY]
    # One aggregation per id: the smallest and largest version agree exactly
    # when all rows of the id are repeats of one another.  Columns that are not
    # published, such as notes, count as well.
    others = [c for c in raw.columns if c not in KEY and c not in values]
    projected = raw.select(*KEY, *[F.col(c) if c in raw.columns else F.lit(None).alias(c) for c in values], *others)
    row = F.struct(*[F.col(c) for c in [*values, *others]])
    versions = projected.groupBy(*KEY).agg(
        F.min(row).alias("lo"), F.max(row).alias("hi"), F.count(F.lit(1)).alias("n_rows")
    )
    same = F.col("lo").eqNullSafe(F.col("hi"))
    clean = versions.filter(same).select(
        "network_id",
        "segment_id",
        F.col("lo.material_family").cast("string").alias("material_family"),
        F.col("lo.material").cast("string").alias("material"),
        parse_diameter(F.col("lo.diameter_mm")).alias("diameter_mm"),
        nan_to_null(F.col("lo.length_m").cast("double")).alias("length_m"),
        F.col("lo.install_year").cast("int").alias("install_year"),
        *[F.col(f"lo.{c}").cast("double").alias(c) for c in ("x1", "y1", "x2", "y2")],
    )
    if not with_quarantine:
        return clean
    quarantine = versions.filter(~same).select(
        *KEY, "n_rows", F.lit("conflicting_rows").alias("reason")
    )
    return clean, quarantine


def ingest_failure_log(raw: DataFrame) -> DataFrame:
    """The failure log as recorded: every row kept, nothing trimmed or recased."""
    return raw.select(
        F.col("network_id").cast("string").alias("network_id"),
        F.col("segment_id").cast("string").alias("segment_id"),
        F.col("event_year").cast("int").alias("event_year"),
        F.col("day_of_year").cast("int").alias("day_of_year"),
        F.col("event_type").cast("string").alias("event_type"),
        F.col("recorded_at").cast("timestamp").alias("recorded_at"),
    )


def conform_subscribers(raw: DataFrame) -> DataFrame:
    """One subscriber-count row per segment; repeated or re-entered rows keep the maximum."""
    return raw.groupBy(*KEY).agg(
        *[F.max(F.col(c).cast("long")).alias(c) for c in ("n_subscribers", "n_sensitive", "n_critical")]
    )


def read_networks(spark: SparkSession, root: str) -> DataFrame:
    """The catalogue with the storage position of each row (file, then row)."""
    return read_table(spark, root, "networks").select(
        "*",
        F.struct(
            F.col("_metadata.file_path").alias("file"),
            F.col("_metadata.row_index").alias("row"),
        ).alias("catalog_position"),
    )


def network_catalog(networks: DataFrame) -> DataFrame:
    """One row per network with its map centre; the first stored row is the default."""
    first = networks.agg(F.min("catalog_position").alias("first_position"), F.lit(1).alias("_one"))
    return networks.withColumn("_one", F.lit(1)).join(F.broadcast(first), "_one").select(
        "network_id",
        "name",
        F.col("center_lat").cast("double").alias("center_lat"),
        F.col("center_lon").cast("double").alias("center_lon"),
        F.col("zoom").cast("int").alias("zoom"),
        (F.col("catalog_position") == F.col("first_position")).alias("is_default"),
    )


class Inputs:
    """The tables of one folder, read and conformed once per job.

    ``subscribers`` and ``risk_scores`` are optional: when the folder lacks
    them the dependent columns are simply null.
    """

    def __init__(self, spark: SparkSession, root: str, scores: DataFrame | None = None):
        self.spark = spark
        self.root = root
        self._scores = scores

    def raw(self, name: str, schema=None) -> DataFrame:
        return read_table(self.spark, self.root, name, schema)

    def has(self, name: str) -> bool:
        """Whether the folder holds the table; a table that cannot be read is an error."""
        try:
            self.raw(name).schema
            return True
        except AnalysisException as error:
            if error.getCondition() == "PATH_NOT_FOUND":
                return False
            raise

    @cached_property
    def segments(self) -> DataFrame:
        return conform_segments(self.raw("pipe_segments"))

    @cached_property
    def failures(self) -> DataFrame:
        return ingest_failure_log(self.raw("pipe_failures", schemas.FAILURES))

    @cached_property
    def subscribers(self) -> DataFrame | None:
        if not self.has("subscribers"):
            return None
        return conform_subscribers(self.raw("subscribers"))

    @cached_property
    def scores(self) -> DataFrame | None:
        if self._scores is not None:
            return self._scores
        if not self.has("risk_scores"):
            return None
        return self.raw("risk_scores")

    def require_scores(self, horizons: list[int]) -> None:
        """Raise an error if the score source lacks the column of a horizon."""
        present = self.scores.columns if self.scores is not None else []
        missing = [f"score_h{h}" for h in horizons if f"score_h{h}" not in present]
        if missing:
            raise ValueError(f"the scores lack the columns: {', '.join(missing)}")

    @cached_property
    def networks(self) -> DataFrame:
        return network_catalog(read_networks(self.spark, self.root))

    @cached_property
    def requests(self) -> DataFrame:
        return self.raw("scenario_requests")
