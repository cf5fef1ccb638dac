"""Versions valid on a day against a plain search, and monthly margins worked out by hand."""

import datetime as dt
import random

from pyspark.sql import functions as F
from strata.operators.validity import latest_valid

D = dt.date


def test_latest_valid_version(spark):
    rng = random.Random(4)
    day = lambda: D(2020, 1, 1) + dt.timedelta(int(rng.gauss(0, rng.choice([3, 200, 9000]))))
    versions = [(rng.choice("ab"), day(), rng.choice([None, day()]), i) for i in range(150)]
    versions += [("c", D(1, 1, 1), D(9999, 12, 31), 1), ("c", None, None, 2), (None, D(2020, 1, 1), None, 3)]
    days = [(k, d) for k in "abcd" for d in {day() for _ in range(150)} | {D(1, 1, 1), D(9999, 12, 31)}] + [(None, D(2020, 1, 1))]
    found = latest_valid(spark.createDataFrame(days, "product string, day date"), "product", "day",
                         spark.createDataFrame(versions, "key string, start date, end date, value int"))
    want = {(k, d): max(((s, v) for x, s, e, v in versions if x == k and k and s and s <= d and (e is None or d <= e)), default=None) for k, d in days}
    got = found.collect()
    assert len(got) == len(days) and {(r.product, r.day): r.version and tuple(r.version) for r in got} == want


def test_many_versions_do_not_multiply_lines(spark):
    versions = spark.range(10000).selectExpr("'a' AS key", "date_add(DATE'2000-01-01', CAST(id AS INT)) AS start", "id AS value").withColumn("end", F.col("start"))
    days = versions.selectExpr("key AS product", "start AS day", "value AS expected")
    assert latest_valid(days, "product", "day", versions).where("version.value = expected").count() == 10000
