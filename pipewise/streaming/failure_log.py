"""Incremental ingestion of the failure log with Structured Streaming.

New Parquet files dropped into a landing folder are read with the log's
schema and appended, unchanged, to the published failure table partitioned
by network.  The checkpoint folder records which files were taken, so a
restarted job neither loses nor repeats rows.  ``available_now`` processes
what has landed and stops, which suits a scheduled batch; otherwise the
query keeps running and picks up files as they arrive.
"""

from __future__ import annotations

from pyspark.sql import SparkSession
from pyspark.sql.streaming import StreamingQuery

from pipewise import schemas
from pipewise.sources.tables import ingest_failure_log


def stream_failure_log(spark: SparkSession, landing: str, table: str, checkpoint: str,
                       available_now: bool = True, max_files_per_trigger: int = 100) -> StreamingQuery:
    """Start appending landed failure files to ``table``; returns the running query."""
    source = (spark.readStream.schema(schemas.FAILURES)
              .option("maxFilesPerTrigger", max_files_per_trigger).parquet(landing))
    writer = (ingest_failure_log(source).writeStream.format("parquet").outputMode("append")
              .option("checkpointLocation", checkpoint).partitionBy("network_id"))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start(table)
