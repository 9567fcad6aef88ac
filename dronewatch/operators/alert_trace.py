"""Reports matched with the alerts that were sent for them, by topic position."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dronewatch.functions.rules import raises_alert
from dronewatch.functions.text import utc_hour_start
from dronewatch.operators.exact_quantiles import exact_quantile
from dronewatch.operators.messages import decode_reports
from dronewatch.sources.workdir import new_run_folder

ALERT_FIELDS = ["created", "latitude", "longitude", "danger_level", "survivors"]


def alerts_by_report(trace: DataFrame) -> DataFrame:
    """(partition, offset) of each report that alerts name, their number and the time of the first.

    An alert recorded twice counts once; an alert that names no report is left out.
    """
    alerts = (trace.where("report_partition IS NOT NULL AND report_offset IS NOT NULL")
              .groupBy("report_partition", "report_offset", "partition", "offset").agg(F.min("timestamp").alias("sent")))
    return (alerts.groupBy(F.col("report_partition").alias("partition"), F.col("report_offset").alias("offset"))
            .agg(F.count(F.lit(1)).alias("alert_count"), F.min("sent").alias("first_sent")))


def judged_reports(messages: DataFrame) -> DataFrame:
    """Position of every report message, whether it needs an alert, and the fields of the alert if so."""
    needs = F.col("reason").isNull() & raises_alert()
    judged = decode_reports(messages).withColumn("needs", F.coalesce(needs, F.lit(False)))
    return judged.select("partition", "offset", "needs", *[F.when(F.col("needs"), F.col(c)).alias(c) for c in ALERT_FIELDS])


def findings(judged: DataFrame, trace: DataFrame) -> DataFrame:
    """Reports with too few, too many or unfounded alerts: partition, offset, finding and alert_count.

    missed: needs an alert and has none; repeated: needs one and has more; unfounded: needs none and has some.
    """
    reports = judged.groupBy("partition", "offset").agg(F.max("needs").alias("needs"))
    count = F.coalesce("alert_count", F.lit(0).cast("long"))
    finding = (F.when(F.col("needs") & (count == 0), "missed").when(F.col("needs") & (count > 1), "repeated")
               .when(~F.col("needs") & (count > 0), "unfounded"))
    return (reports.join(alerts_by_report(trace), ["partition", "offset"], "left")
            .select("partition", "offset", finding.alias("finding"), count.alias("alert_count"))
            .where("finding IS NOT NULL"))


def missed_reports(judged: DataFrame, found: DataFrame) -> DataFrame:
    """The fields of reports found to have missed their alert, each once."""
    missed = found.where("finding = 'missed'").select("partition", "offset")
    return (judged.where("needs").join(missed, ["partition", "offset"], "left_semi")
            .dropDuplicates(["partition", "offset"]).select(*ALERT_FIELDS))


def alert_latency_by_hour(records: DataFrame, trace: DataFrame) -> DataFrame:
    """Per UTC hour in which reports arrived: how long after its arrival the first alert of a report went out.

    Every report with an alert counts once. The 95th percentile is exact: the smallest latency that at
    least 95% of the hour's reports do not exceed. Latencies are seconds, and negative where clocks disagree.
    """
    spark = records.sparkSession
    reports = records.groupBy("partition", "offset").agg(F.min("timestamp").alias("arrived"))
    path = new_run_folder(spark, "alert_latency")
    (reports.join(alerts_by_report(trace), ["partition", "offset"])
     .select(utc_hour_start("arrived").alias("hour_start"),
             (F.unix_micros("first_sent") - F.unix_micros("arrived")).alias("micros")).write.parquet(path))
    latencies = spark.read.parquet(path)
    seconds = 1_000_000.0
    hours = latencies.groupBy("hour_start").agg(
        F.count(F.lit(1)).alias("report_count"), (F.avg("micros") / seconds).alias("avg_latency"),
        (F.max("micros") / seconds).alias("max_latency"))
    p95 = exact_quantile(latencies, "hour_start", "micros", 95).select("hour_start", (F.col("micros") / seconds).alias("p95_latency"))
    return hours.join(p95, "hour_start").select("hour_start", "report_count", "avg_latency", "p95_latency", "max_latency")
