"""Report and alert messages: decode, quarantine and encode.

A message frame has at least `value` (JSON text); `partition` and
`offset` identify it on its topic when present.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dronewatch.functions.codec import ALERT_FIELDS, EXTRA_REPORT_FIELDS, REPORT_FIELDS, decode, encode_json
from dronewatch.functions.repair import repaired_report
from dronewatch.schemas import ALERT_COLUMNS, REPORT_COLUMNS


def _keep(df: DataFrame, wanted=("topic", "partition", "offset", "timestamp", "key")) -> tuple[str, ...]:
    return tuple(c for c in wanted if c in df.columns)


def decode_reports(messages: DataFrame) -> DataFrame:
    """Every message with its typed report fields and `reason` (null when valid)."""
    return decode(messages, REPORT_FIELDS, keep=_keep(messages))


def decode_extended_reports(messages: DataFrame) -> DataFrame:
    """Like `decode_reports`, with the fields that newer drones add."""
    return decode(messages, REPORT_FIELDS + EXTRA_REPORT_FIELDS, keep=_keep(messages))


def decode_alerts(messages: DataFrame) -> DataFrame:
    """Every alert message with its typed alert fields and `reason` (null when valid).

    The broker's append time is renamed `broker_time`, since an alert has
    its own `timestamp` field.
    """
    if "timestamp" in messages.columns:
        messages = messages.withColumnRenamed("timestamp", "broker_time")
    keep = _keep(messages, ("topic", "partition", "offset", "broker_time", "key"))
    return decode(messages, ALERT_FIELDS, keep=keep)


def valid_reports(messages: DataFrame, extra: tuple[str, ...] = ()) -> DataFrame:
    """Typed reports of the valid messages; `extra` carries topic columns along."""
    return decode_reports(messages).filter(F.col("reason").isNull()).select(*extra, *REPORT_COLUMNS)


def valid_alerts(messages: DataFrame, extra: tuple[str, ...] = ()) -> DataFrame:
    return decode_alerts(messages).filter(F.col("reason").isNull()).select(*extra, *ALERT_COLUMNS)


def rejects(decoded: DataFrame) -> DataFrame:
    """The quarantine rows of a decoded frame: partition, offset, value unchanged, reason."""
    pos = [F.col(c) if c in decoded.columns else F.lit(None).cast(t).alias(c)
           for c, t in (("partition", "int"), ("offset", "bigint"))]
    return decoded.filter(F.col("reason").isNotNull()).select(*pos, "value", "reason")


def report_rejects(messages: DataFrame) -> DataFrame:
    return rejects(decode_reports(messages))


def alert_rejects(messages: DataFrame) -> DataFrame:
    return rejects(decode_alerts(messages))


def mended_reports(messages: DataFrame) -> DataFrame:
    """Undecodable report messages with known producer faults repaired, each topic position once.

    `value` is the repaired message and the report columns are its fields; `reason` says why it still does not
    decode, null where it does. `sent` and `fault` are the message as it came and what was wrong with it.
    """
    rejected = decode_reports(messages).where("reason IS NOT NULL").dropDuplicates(["partition", "offset"])
    tried = rejected.select("partition", "offset", "key", F.col("value").alias("sent"), F.col("reason").alias("fault"),
                            repaired_report(F.col("value")).alias("value"))
    return decode(tried, REPORT_FIELDS, keep=("partition", "offset", "key", "sent", "fault"))


def strict_reports(messages: DataFrame) -> DataFrame:
    """Typed reports; the first invalid message fails the whole job with its reason.

    The guard sits in a filter so the optimizer cannot drop it.
    """
    d = decode_reports(messages)
    guard = F.when(F.col("reason").isNull(), F.lit(True)).otherwise(
        F.raise_error(F.concat(F.lit("undecodable report message ("), F.col("reason"),
                               F.lit(") at partition "), F.coalesce(F.col("partition").cast("string"), F.lit("?")),
                               F.lit(" offset "), F.coalesce(F.col("offset").cast("string"), F.lit("?")))))
    return d.filter(guard).select(*REPORT_COLUMNS)


def encode_reports(reports: DataFrame) -> DataFrame:
    """Report-topic messages: key = id, value = compact JSON of the seven fields in order."""
    return reports.select(F.col("id").alias("key"), encode_json(REPORT_COLUMNS).alias("value"))


def encode_alerts(alerts: DataFrame) -> DataFrame:
    """Alert-topic messages: no key, value = compact JSON of the six alert fields."""
    return alerts.select(F.lit(None).cast("string").alias("key"), encode_json(ALERT_COLUMNS).alias("value"))
