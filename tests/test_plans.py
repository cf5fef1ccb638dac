"""Physical plan shape: no Python UDFs, no nested-loop joins, filters reach the scan."""

import os

import pytest

from strata.plans import from_raw

from conftest import DATA_DIR

FOLDER = os.path.join(DATA_DIR, "sf0.01")
QUERIES = ["sales_by_year", "report_customers", "report_products", "category_share", "monthly_margin",
           "check_references", "top_customers", "country_sales_by_year", "ingest_sales_files"]


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", QUERIES)
def test_plan_is_jvm_only(spark, name):
    plan = _plan(getattr(from_raw, name)(spark, FOLDER))
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    assert "BroadcastNestedLoopJoin" not in plan and "CartesianProduct" not in plan


def test_scan_prunes_columns(spark):
    plan = _plan(from_raw.check_int_dates(spark, FOLDER))
    assert "ReadSchema: struct<sls_order_dt:int,sls_ship_dt:int,sls_due_dt:int>" in plan


def test_fact_lookups_spread_null_keys(spark):
    from strata.operators.star import fact_sales

    sales = spark.createDataFrame(
        [("SO1", None, None, None, None, None, 1, 1, 1)],
        "sls_ord_num STRING, sls_prd_key STRING, sls_cust_id BIGINT, sls_order_dt DATE, sls_ship_dt DATE, "
        "sls_due_dt DATE, sls_sales INT, sls_quantity INT, sls_price INT",
    )
    products = spark.createDataFrame([(1, "P1")], "product_key BIGINT, product_number STRING")
    customers = spark.createDataFrame([(1, 7)], "customer_key BIGINT, customer_id BIGINT")
    df = fact_sales(sales, products, customers)
    plan = df._jdf.queryExecution().optimizedPlan().toString()
    assert "xxhash64" in plan and "coalesce" in plan
    joins = [line for line in plan.splitlines() if "Join LeftOuter" in line]
    assert len(joins) == 2 and not any("isnotnull" in line for line in joins)  # keys are not shuffled beside their copies
    row = df.first()
    assert row.product_key is None and row.customer_key is None


def test_version_successor_is_a_position_join(spark):
    from pyspark.sql import functions as F

    from strata.operators.keys import next_in_order

    df = spark.createDataFrame([("k", 1), ("k", 2), (None, 3)], "key STRING, v INT")
    out = next_in_order(df, "key", [F.col("v").asc()], "v", "next_v")
    plan = out._jdf.queryExecution().optimizedPlan().toString()
    assert "Window" not in plan.split("Join")[0]
    assert sorted((r.v, r.next_v) for r in out.collect()) == [(1, 2), (2, None), (3, None)]


@pytest.mark.parametrize("name", ["category_share", "top_products", "revenue_by_customer", "sales_by_month", "least_active_customers"])
def test_lines_are_summed_before_keys_are_looked_up(spark, name):
    """Above the scan of the sales lines comes an aggregate before any shuffle or shuffled join."""
    plan = _plan(getattr(from_raw, name)(spark, FOLDER)).splitlines()
    scan = next(i for i, line in enumerate(plan) if "FileScan" in line and ("sls_prd_key" in line or "sls_cust_id" in line))
    first = next(line for line in reversed(plan[:scan]) if "Aggregate" in line or "Exchange hash" in line or "SortMergeJoin" in line)
    assert "HashAggregate" in first
