"""Explicit schemas of the published tables."""

from pyspark.sql import types as T

S, D, I, L = T.StringType(), T.DoubleType(), T.IntegerType(), T.LongType()


def struct(*fields: tuple) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


RAW_SEGMENTS = struct(
    ("segment_id", S), ("network_id", S), ("material_family", S), ("material", S),
    ("diameter_mm", S), ("length_m", D), ("install_year", I),
    ("x1", D), ("y1", D), ("x2", D), ("y2", D), ("survey_note", S),
)

SEGMENTS = struct(
    ("network_id", S), ("segment_id", S), ("material_family", S), ("material", S),
    ("diameter_mm", D), ("length_m", D), ("install_year", I),
    ("x1", D), ("y1", D), ("x2", D), ("y2", D),
)

FAILURES = struct(
    ("segment_id", S), ("network_id", S), ("event_year", I), ("day_of_year", I),
    ("event_type", S), ("recorded_at", T.TimestampType()),
)

SUBSCRIBERS = struct(
    ("segment_id", S), ("network_id", S), ("n_subscribers", L), ("n_sensitive", L),
    ("n_critical", L),
)

SCORES = struct(
    ("segment_id", S), ("network_id", S), ("score_h1", D), ("score_h3", D), ("score_h5", D),
)

NETWORKS = struct(
    ("network_id", S), ("name", S), ("center_lat", D), ("center_lon", D), ("zoom", I),
    ("angle_deg", I), ("median_install_year", I),
)

REQUESTS = struct(
    ("request_id", L), ("network_id", S), ("grades", T.ArrayType(I)), ("material", S),
    ("max_install_year", I), ("bbox", T.ArrayType(D)), ("budget_eur", D),
    ("horizon_years", I), ("row_limit", I), ("requested_at", T.TimestampType()),
)

SEGMENT_COLUMNS = [f.name for f in SEGMENTS.fields]
FAILURE_COLUMNS = ["network_id", "segment_id", "event_year", "day_of_year", "event_type", "recorded_at"]
