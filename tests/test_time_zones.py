"""Results do not depend on the session time zone or on ANSI mode."""

import pytest

from dronewatch.plans import archive, feeds


@pytest.mark.parametrize("job", [feeds.ingest_delay_stats, feeds.late_reports, feeds.hourly_alert_counts,
                                 archive.daily_type_stats, archive.reports_by_hour_of_day,
                                 feeds.alert_message_audit, feeds.feed_alerts])
def test_same_result_in_any_session_zone(spark, data_dir, job):
    root = f"{data_dir}/odd"
    utc = job(spark, root).collect()
    spark.conf.set("spark.sql.session.timeZone", "Europe/Paris")
    try:
        paris = job(spark, root).collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert sorted(map(repr, utc)) == sorted(map(repr, paris))


@pytest.mark.parametrize("job", [feeds.report_rejects, feeds.alerts_decoded, feeds.feed_alerts])
def test_same_result_with_ansi_mode_off(spark, data_dir, job):
    root = f"{data_dir}/odd"
    ansi = job(spark, root).collect()
    spark.conf.set("spark.sql.ansi.enabled", "false")
    try:
        legacy = job(spark, root).collect()
    finally:
        spark.conf.set("spark.sql.ansi.enabled", "true")
    assert sorted(map(repr, ansi)) == sorted(map(repr, legacy))
