"""The physical plans have the shape the jobs rely on at scale."""

from dronewatch.plans import archive, feeds
from dronewatch.sources.tables import report_lake
from dronewatch.operators import dedup


def _plan(df):
    spark = df.sparkSession
    before = spark.conf.get("spark.sql.maxMetadataStringLength")
    spark.conf.set("spark.sql.maxMetadataStringLength", "100000")
    try:
        return df._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.maxMetadataStringLength", before)


def test_alert_rule_reaches_the_scan(spark, data_dir):
    plan = _plan(archive.alerting_reports(spark, f"{data_dir}/sf0.001"))
    scan = [line for line in plan.split("\n") if "FileScan parquet" in line][0]
    assert "PushedFilters: [Or(And(GreaterThan(danger_level,3),GreaterThan(survivors,0)),GreaterThan(survivors,10))]" in scan


def test_counts_read_one_column_and_aggregate_partially(spark, data_dir):
    plan = _plan(archive.event_type_counts(spark, f"{data_dir}/sf0.001"))
    assert "ReadSchema: struct<event_type:string>" in plan
    assert "partial_count" in plan


def test_latest_per_id_aggregates_before_the_shuffle(spark, data_dir):
    plan = _plan(dedup.latest_per_id(report_lake(spark, f"{data_dir}/sf0.001")))
    assert "partial_min" in plan and "Window" not in plan


def test_resume_broadcasts_the_positions(spark, data_dir):
    from dronewatch.operators import feed
    from dronewatch.sources.tables import consumer_commits, report_feed
    root = f"{data_dir}/sf0.001"
    df = feed.resume_positions(report_feed(spark, root), consumer_commits(spark, root), "alerting", "drone-reports")
    assert "BroadcastHashJoin" in _plan(df)


def test_no_python_in_the_decoding_jobs(spark, data_dir):
    root = f"{data_dir}/sf0.001"
    for df in (feeds.feed_alerts(spark, root), feeds.alerts_decoded(spark, root), feeds.late_reports(spark, root)):
        plan = _plan(df)
        assert "PythonUDF" not in plan and "ArrowEvalPython" not in plan and "BatchEvalPython" not in plan
