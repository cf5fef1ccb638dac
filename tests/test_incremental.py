"""Incremental and streaming jobs: each file once, restarts, replays and batch splits."""

import os

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from strata.plans import incremental
from strata.plans.storage import Warehouse
from strata.sources.raw import read_extract_lines
from strata.streaming.deliveries import SalesStream

from conftest import DATA_DIR

SMALL = os.path.join(DATA_DIR, "sf0.01")


def _sorted(df):
    return sorted(df.collect(), key=lambda r: tuple((v is None, str(v)) for v in r))


@pytest.fixture(scope="module")
def lines(spark):
    return read_extract_lines(spark, SMALL)


def _landing_batches(spark, lines, folder, parts=4):
    """Split the delivered lines into files in delivery order; a delivery may straddle two files."""
    ordered = lines.withColumn("_i", F.row_number().over(Window.orderBy("delivered_at", "file_name", "line_no")))
    n = ordered.count()
    bounds = [n * k // parts for k in range(parts + 1)]
    out = []
    for k in range(parts):
        chunk = ordered.where((F.col("_i") > bounds[k]) & (F.col("_i") <= bounds[k + 1])).drop("_i")
        path = os.path.join(folder, f"part{k}")
        chunk.coalesce(1).write.parquet(path)
        out.append(path)
    return out


def test_sales_stream_batch_replay(spark, lines, workdir):
    stream = SalesStream(spark, workdir)
    stream.process_batch(lines, 0)
    once = _sorted(stream.table())
    stream.process_batch(lines, 0)  # a restart replays the uncommitted batch
    assert _sorted(stream.table()) == once


def test_ingest_job_fails_files_over_the_reject_limit(spark, lines, workdir):
    wh = Warehouse(spark, workdir)
    stored = incremental.ingest_sales_files_job(wh, lines, max_rejects_per_file=5)
    log = spark.read.parquet(f"{workdir}/_log/ingest")
    failed = log.where(F.col("status") == "failed")
    assert failed.count() > 0 and failed.where(F.col("rejected_lines") <= 5).count() == 0
    assert log.where(F.col("status") == "ok").count() > 0
    assert stored.join(failed, ["file_name", "delivered_at"], "left_semi").count() == 0
    ok_good = log.where(F.col("status") == "ok").agg(F.coalesce(F.sum("good_lines"), F.lit(0))).first()[0]
    assert stored.count() == ok_good
    quarantined = spark.read.parquet(f"{workdir}/quarantine/ingest").count()
    assert quarantined == log.agg(F.sum("rejected_lines")).first()[0]


def test_deliveries_reach_the_star_and_its_months(spark, lines, workdir, monkeypatch):
    from strata.operators.star import fact_sales
    from strata.plans import warehouse

    small = os.path.join(DATA_DIR, "sf0.001")
    warehouse.refresh_warehouse(spark, small, workdir, "2024-06-15")
    wh = Warehouse(spark, workdir)
    months = incremental.FactMonthRefresher(wh)
    months.initialise()
    before = set(wh.parts("gold", "fact_by_month"))
    incremental.SalesAppender(wh).apply(lines)
    dimensions = [wh.read("gold", name) for name in ("dim_products", "dim_customers")]
    expected = _sorted(fact_sales(incremental.SalesAppender(wh).table(), *dimensions))

    # A stop after the months are written, before readers are switched to them, loses and doubles nothing.
    def stop(*args, **kwargs):
        raise KeyboardInterrupt("stopped before the switch")

    with monkeypatch.context() as patch:
        patch.setattr(Warehouse, "switch", stop)
        with pytest.raises(KeyboardInterrupt):
            months.apply()
    assert set(wh.parts("gold", "fact_by_month")) == before
    assert months.apply() == 1 and months.apply() == 0
    assert _sorted(months.table()) == expected

    report = warehouse.refresh_from_deliveries(spark, lines, workdir, "2024-06-15")
    assert wh.read("gold", "fact_sales").count() >= len(expected)
    assert report.agg(F.sum("total_sales")).first()[0] > 0
    assert spark.table("silver.crm_sales_details").count() == incremental.SalesAppender(wh).table().count()
