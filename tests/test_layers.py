"""Layers answer from the extracts as they are, and read only what a question needs."""

import os

from strata.plans import from_raw
from strata.plans.layers import star_from_raw
from strata.schemas import BRONZE_TABLES
from strata.sources.extracts import delivery_lateness

from conftest import DATA_DIR

SMALL = os.path.join(DATA_DIR, "sf0.001")


def test_changed_extract_changes_the_answer(spark, workdir):
    for name in BRONZE_TABLES:
        spark.read.parquet(f"{SMALL}/{name}.parquet").write.parquet(f"{workdir}/{name}.parquet")
    before = from_raw.total_sales(spark, workdir).first()[0]
    lines = spark.read.parquet(f"{SMALL}/crm_sales_details.parquet").limit(100)
    lines.write.mode("overwrite").parquet(f"{workdir}/crm_sales_details.parquet")
    assert 0 < from_raw.total_sales(spark, workdir).first()[0] < before


def test_dimension_queries_leave_sales_alone(spark, workdir):
    for name in BRONZE_TABLES:
        if name != "crm_sales_details":  # reading it would fail
            spark.read.parquet(f"{SMALL}/{name}.parquet").write.parquet(f"{workdir}/{name}.parquet")
    os.makedirs(f"{workdir}/crm_sales_details.parquet")
    for query in ("dim_customers", "dim_products", "distinct_countries", "product_hierarchy", "customers_by_country", "customers_by_gender",
                  "products_by_category", "avg_cost_by_category", "customer_age_range", "total_products", "total_customers", "cost_bands"):
        assert getattr(from_raw, query)(spark, workdir).count() > 0, query
    plan = from_raw.distinct_countries(spark, workdir)._jdf.queryExecution().optimizedPlan().toString()
    assert "customer_key" not in plan and "fact_sales" not in vars(star_from_raw(spark, workdir))


def test_header_only_delivery_counts(spark):
    # Made-up deliveries: a header alone, then the file again.
    rows = [("source_crm/sales_details_000000001.csv", 1, "sls_ord_num,...", f"2024-01-0{d} 00:00:00") for d in (1, 2)]
    lines = spark.createDataFrame(rows, "file_name string, line_no long, line string, d string").selectExpr(
        "file_name", "line_no", "line", "CAST(d AS TIMESTAMP) AS delivered_at")
    got = sorted((r.good_lines, r.rejected_lines, r.redelivery) for r in delivery_lateness(lines).collect())
    assert got == [(0, 0, False), (0, 0, True)]
