"""Time and float text agree with plain-Python formatting on many random values."""

import datetime as dt
import random

import numpy as np
from pyspark.sql import functions as F

from dronewatch.functions.text import float_text, local_datetime_text, ntz_hour_start, ntz_micros

from .test_feed_reference import _java_float, _java_time


def test_times(spark):
    rnd = random.Random(3)
    base = dt.datetime(1900, 1, 1)
    values = []
    for _ in range(3000):
        t = base + dt.timedelta(seconds=rnd.randrange(0, 200 * 365 * 86400))
        roll = rnd.random()
        if roll < 0.25:
            t = t.replace(second=0)
        if roll < 0.15:
            t = t.replace(microsecond=0)
        elif roll < 0.5:
            t = t.replace(microsecond=rnd.randrange(0, 1000) * 1000)
        else:
            t = t.replace(microsecond=rnd.randrange(0, 1_000_000))
        values.append((t,))
    df = spark.createDataFrame(values, "t timestamp_ntz")
    rows = df.select("t", local_datetime_text("t").alias("s"), ntz_hour_start("t").alias("h"),
                     ntz_micros("t").alias("us")).collect()
    epoch = dt.datetime(1970, 1, 1)
    for r in rows:
        assert r["s"] == _java_time(r["t"])
        assert r["h"] == r["t"].replace(minute=0, second=0, microsecond=0)
        assert r["us"] == (r["t"] - epoch) // dt.timedelta(microseconds=1)


def test_floats(spark):
    rng = np.random.default_rng(5)
    coordinates = np.concatenate([rng.uniform(-400, 400, 10000), rng.uniform(-0.002, 0.002, 5000)]).astype(np.float32)
    large = (10.0 ** rng.uniform(7, 38, 5000) * rng.choice([-1, 1], 5000)).astype(np.float32)
    df = spark.createDataFrame([(float(v),) for v in np.concatenate([coordinates, large])], "f float")
    for r in df.select("f", float_text("f").alias("s")).collect():
        assert r["s"] == _java_float(r["f"])
        assert np.float32(r["s"].replace("E", "e")) == np.float32(r["f"])
