"""Published tables: per-network overwrite, GeoJSON text and incremental log ingestion."""

import json
import os
import tempfile
from datetime import datetime

from pyspark.sql import functions as F

from pipewise import schemas
from pipewise.plans import reads
from pipewise.streaming.failure_log import stream_failure_log
from frames import data_dir


def test_geojson_of_the_smallest_tables_has_one_feature_per_located_segment(spark):
    root = data_dir("sf0.001")
    rows = reads.geojson_features(spark, root)
    assert rows.count() == rows.select("network_id", "segment_id").distinct().count()
    assert rows.filter(F.size("coordinates") != 2).count() == 0


def test_streamed_failure_log_is_appended_unchanged_and_once(spark):
    base = tempfile.mkdtemp(prefix="pipewise-test-")
    landing, table, ckpt = (os.path.join(base, n) for n in ("landing", "table", "ckpt"))
    # Made-up failure rows for the test.
    rows = [("S1", "N", 2020, 10, "casse", datetime(2020, 1, 11)), ("S1", "N", 2020, 10, "casse", datetime(2020, 1, 11)),
            ("s1 ", "M", None, None, "fuite", datetime(2021, 3, 1))]
    spark.createDataFrame(rows[:2], schemas.FAILURES).write.parquet(os.path.join(landing, "a"))
    spark.createDataFrame(rows[2:], schemas.FAILURES).write.parquet(os.path.join(landing, "b"))
    for _ in range(2):  # a second run finds nothing new
        q = stream_failure_log(spark, os.path.join(landing, "*"), table, ckpt)
        q.awaitTermination()
    got = spark.read.parquet(table)
    assert got.count() == 3
    assert {r["segment_id"] for r in got.collect()} == {"S1", "s1 "}
