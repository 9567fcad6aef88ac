"""The command line runs the archive, alert, notify and stats jobs end to end."""

import os
import subprocess
import sys
import tempfile

import pytest

REPO = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))


def _run(*args):
    env = dict(os.environ, PYTHONPATH=REPO)
    return subprocess.run([sys.executable, "-m", "dronewatch", *args], env=env, capture_output=True, text=True,
                          timeout=600)


@pytest.mark.parametrize("scale", ["sf0.001"])
def test_chain_from_reports_to_outbox(spark, data_dir, scale):
    feed = f"{data_dir}/{scale}/report_feed.parquet{{,/*.parquet}}"
    work = tempfile.mkdtemp(prefix="dronewatch-cli-")
    strict = _run("archive", "--source", feed, "--lake", f"{work}/lake0", "--checkpoint", f"{work}/c0", "--once")
    assert strict.returncode != 0 and "undecodable report message" in strict.stderr
    assert _run("archive", "--source", feed, "--lake", f"{work}/lake", "--rejects", f"{work}/r1",
                "--checkpoint", f"{work}/c1", "--once", "--lenient").returncode == 0
    assert _run("alert", "--source", feed, "--alerts", f"{work}/alerts", "--rejects", f"{work}/r2",
                "--checkpoint", f"{work}/c2", "--once").returncode == 0
    assert _run("notify", "--source", f"{work}/alerts", "--outbox", f"{work}/outbox", "--rejects", f"{work}/r3",
                "--checkpoint", f"{work}/c3", "--sender", "a@example.org", "--recipient", "b@example.org",
                "--once").returncode == 0
    assert _run("stats", "--lake", f"{work}/lake", "--out", f"{work}/stats").returncode == 0
    lake = spark.read.parquet(f"{work}/lake").count()
    alerts = spark.read.parquet(f"{work}/alerts").count()
    outbox = spark.read.parquet(f"{work}/outbox").count()
    assert lake > 0 and 0 < alerts == outbox
    assert spark.read.text(f"{work}/stats").count() > 5


def test_archive_drops_capture_copies(spark, data_dir):
    from dronewatch.operators import messages
    from dronewatch.sources.tables import report_feed
    root = f"{data_dir}/odd"
    work = tempfile.mkdtemp(prefix="dronewatch-cli-")
    done = _run("archive", "--source", f"{root}/report_feed.parquet{{,/*.parquet}}", "--lake", f"{work}/lake",
                "--rejects", f"{work}/rejects", "--checkpoint", f"{work}/c", "--once", "--drop-copies")
    assert done.returncode == 0, done.stderr[-2000:]
    want = messages.valid_reports(report_feed(spark, root).dropDuplicates(["topic", "partition", "offset"]))
    got = spark.read.parquet(f"{work}/lake")
    assert got.count() == want.count()


def test_live_metric(spark, data_dir):
    from dronewatch.operators import analytics, messages
    from dronewatch.sources.tables import report_feed
    from dronewatch.streaming.state_sink import read_current_state
    root = f"{data_dir}/odd"
    work = tempfile.mkdtemp(prefix="dronewatch-cli-")
    done = _run("live", "--metric", "event_type_counts", "--source", f"{root}/report_feed.parquet{{,/*.parquet}}",
                "--out", f"{work}/state", "--checkpoint", f"{work}/c", "--once")
    assert done.returncode == 0, done.stderr[-2000:]
    want = analytics.event_type_counts(messages.valid_reports(report_feed(spark, root)))
    got = read_current_state(spark, f"{work}/state", want.schema)
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0
