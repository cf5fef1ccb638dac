"""Dense surrogate keys: exactly 1..n, in order, whatever the partitioning."""

from pyspark.sql import functions as F

import pytest

from strata.operators import joins
from strata.operators.keys import dense_keys


def test_keys_dense_and_ordered(spark):
    df = spark.range(0, 5000).select(((F.col("id") * 7919) % 5000).alias("v"), (F.col("id") % 3).alias("g")).repartition(13)
    keyed = dense_keys(df, [F.col("v").asc(), F.col("g").asc()], "k").collect()
    assert sorted(r.k for r in keyed) == list(range(1, 5001))
    by_key = sorted(keyed, key=lambda r: r.k)
    assert [r.v for r in by_key] == sorted(r.v for r in keyed)


def test_keys_with_ties_and_nulls(spark):
    rows = [(None,)] * 3 + [(1,)] * 4 + [(2,)]
    df = spark.createDataFrame(rows, "v INT").repartition(4)
    keyed = sorted(dense_keys(df, [F.col("v").asc_nulls_first()], "k").collect(), key=lambda r: r.k)
    assert [r.k for r in keyed] == list(range(1, 9))
    assert [r.v for r in keyed] == [None, None, None, 1, 1, 1, 1, 2]


def test_empty_input(spark):
    df = spark.createDataFrame([], "v INT")
    assert dense_keys(df, [F.col("v").asc()], "k").count() == 0


def test_large_group_of_copies(spark):
    # A third of the rows are copies of one row; the rest are distinct.
    df = spark.range(0, 3000).select(F.when(F.col("id") % 3 == 0, F.lit(-1)).otherwise(F.col("id")).alias("v"))
    keyed = sorted(dense_keys(df.repartition(7), [F.col("v").asc()], "k").collect(), key=lambda r: r.k)
    assert [r.k for r in keyed] == list(range(1, 3001))
    assert [r.v for r in keyed][:1000] == [-1] * 1000
    assert [r.v for r in keyed][1000:] == sorted(r.v for r in keyed if r.v != -1)


def test_few_copies_stay_in_their_tasks(spark):
    df = spark.createDataFrame([(1,), (1,), (2,)], "v INT")
    keyed = dense_keys(df, [F.col("v").asc()], "k")
    plan = keyed._jdf.queryExecution().optimizedPlan().toString()
    assert "Repartition" not in plan and "_copies" not in plan.split("Join")[0]  # no running sum over copies
    assert sorted((r.k, r.v) for r in keyed.collect()) == [(1, 1), (2, 1), (3, 2)]


@pytest.mark.parametrize("most", [joins.MOST_BLOCKS, 0])
def test_numbers_are_looked_up_like_any_key(spark, monkeypatch, most):
    monkeypatch.setattr(joins, "MOST_BLOCKS", most)
    pairs = [(i, n) for n, i in enumerate([-70, -64, -1, 0, 5, 63, 64, 127], 1)]  # keys in order
    pairs += [(200, 10), (200, 11), (201, 12), (260, 30), (261, 20), (330, None), (None, 40)]  # repeated, out of order, without a value or key
    right = spark.createDataFrame(pairs, "id INT, k BIGINT")
    asked = [None, *range(-130, 400), 5, 200]
    left = spark.createDataFrame([(i,) for i in asked], "own INT")
    found = joins.number_lookup(left, "own", right, "id", "k", ["own"])
    expected = [(i, k) for i in asked for k in [k for id, k in pairs if id == i and i is not None] or [None]]
    assert sorted(map(tuple, found.collect()), key=str) == sorted(expected, key=str)


def test_lines_stay_where_they_are_to_find_customers(spark):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    try:
        right = spark.range(1, 50_001).selectExpr("CAST(id + 10000 AS INT) AS id", "id AS k")
        found = joins.number_lookup(spark.range(20_000).selectExpr("CAST(id AS INT) AS own"), "own", right, "id", "k", ["own"])
        assert "Exchange hashpartitioning" not in found._jdf.queryExecution().executedPlan().toString()
        assert found.where("k IS NOT NULL").agg(F.count("*"), F.sum(F.col("own") - F.col("k"))).first()[:] == (9999, 99_990_000)
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
