"""Schemas and fixed values shared by every job."""

from pyspark.sql import types as T

# A record of a topic as a stream source delivers it.
MESSAGE = T.StructType([
    T.StructField("topic", T.StringType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
    T.StructField("timestamp", T.TimestampType()),
    T.StructField("key", T.StringType()),
    T.StructField("value", T.StringType()),
])

# A typed drone report, the row layout of the lake.
REPORT = T.StructType([
    T.StructField("id", T.StringType()),
    T.StructField("created", T.TimestampNTZType()),
    T.StructField("latitude", T.FloatType()),
    T.StructField("longitude", T.FloatType()),
    T.StructField("event_type", T.StringType()),
    T.StructField("danger_level", T.IntegerType()),
    T.StructField("survivors", T.IntegerType()),
])
REPORT_COLUMNS = [f.name for f in REPORT.fields]

# A report with the fields that newer drones add; they are null in reports stored before.
EXTENDED_REPORT = T.StructType(REPORT.fields + [
    T.StructField("battery", T.DoubleType()),
    T.StructField("fw", T.StringType()),
    T.StructField("note", T.StringType()),
])

# An alert message (field names as published on the alert topic).
ALERT = T.StructType([
    T.StructField("timestamp", T.TimestampNTZType()),
    T.StructField("dangerLevel", T.IntegerType()),
    T.StructField("survivors", T.IntegerType()),
    T.StructField("latitude", T.FloatType()),
    T.StructField("longitude", T.FloatType()),
    T.StructField("message", T.StringType()),
])
ALERT_COLUMNS = [f.name for f in ALERT.fields]

NOTIFICATION = T.StructType([
    T.StructField("sender", T.StringType()),
    T.StructField("recipient", T.StringType()),
    T.StructField("subject", T.StringType()),
    T.StructField("body", T.StringType()),
])

REJECT_COLUMNS = ["partition", "offset", "value", "reason"]

COMMIT = T.StructType([
    T.StructField("group_id", T.StringType()),
    T.StructField("topic", T.StringType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("committed_offset", T.LongType()),
    T.StructField("commit_time", T.TimestampType()),
])

# An alert of the tracing alert topic: its own position, and that of the report that raised it.
TRACED_ALERT = T.StructType([
    T.StructField("topic", T.StringType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
    T.StructField("timestamp", T.TimestampType()),
    T.StructField("report_partition", T.IntegerType()),
    T.StructField("report_offset", T.LongType()),
])

# The ten event types drones are built to report, in the producers' order.
KNOWN_EVENT_TYPES = (
    "earthquake", "tsunami", "wildfire", "flood", "attack",
    "landslide", "tornado", "drought", "cyclone", "avalanche",
)

# Decode failure reasons, in the order they are tested.
MALFORMED = "malformed"
MISSING_FIELD = "missing_field"
BAD_TIMESTAMP = "bad_timestamp"

NOTIFICATION_SUBJECT = "Drone Alert"

REPORT_TOPIC = "drone-reports"
ALERT_TOPIC = "drone-alerts"
