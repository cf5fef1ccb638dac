"""Stored layers: atomic replacement, counts, resume after a stop, CSV loading, inventory."""

import os
import re

import pytest
from pyspark.sql import functions as F

from strata.plans import from_raw, warehouse
from strata.plans.storage import Warehouse

from conftest import AS_OF, DATA_DIR

SMALL = os.path.join(DATA_DIR, "sf0.001")


def _rows(df, drop=("dwh_create_date",)):
    cols = [c for c in df.columns if c not in drop]
    return sorted(df.select(*cols).collect(), key=lambda r: tuple((v is None, str(v)) for v in r))


def test_refresh_counts_match_queries(spark, workdir):
    out = {(r.layer, r.table_name): r.rows for r in warehouse.refresh_warehouse(spark, SMALL, workdir, AS_OF).collect()}
    assert len(out) == 17
    assert out[("bronze", "crm_sales_details")] == spark.read.parquet(f"{SMALL}/crm_sales_details.parquet").count()
    assert out[("silver", "crm_cust_info")] == from_raw.silver_customers(spark, SMALL).count()
    assert out[("gold", "fact_sales")] == from_raw.fact_sales(spark, SMALL, as_of=AS_OF).count()
    assert out[("gold", "report_customers")] == from_raw.report_customers(spark, SMALL, as_of=AS_OF).count()
    # Stored tables are readable by name and keys agree between fact and dimensions.
    fact = spark.table("gold.fact_sales")
    orphans = fact.where(F.col("customer_key").isNotNull()).join(spark.table("gold.dim_customers"), "customer_key", "left_anti")
    assert orphans.count() == 0
    # Checks counted while writing agree with those that read the tables.
    counted = {(r.check_name, r.target): r.violations for r in Warehouse(spark, workdir).read("quality", "load_checks").collect()}
    full = {(r.check_name, r.target): r.violations for r in from_raw.run_quality_checks(spark, SMALL, as_of=AS_OF).collect()}
    assert len(counted) == 12 and counted == {name: full[name] for name in counted} and sum(counted.values()) > 0
    inv = {(r.layer, r.table_name): r.rows for r in warehouse.table_inventory(spark, workdir).collect()}
    assert inv == out


def test_stored_tables_are_compressed_with_zstd(spark, workdir):
    Warehouse(spark, workdir).store("gold", "numbers", spark.range(3), "one")
    files = [f for f in os.listdir(f"{workdir}/gold/numbers/run=one") if f.endswith(".parquet")]
    assert files and all(f.endswith(".zstd.parquet") for f in files)


def test_resume_after_stop_gives_same_tables(spark, workdir, monkeypatch, tmp_path):
    real = warehouse.dim_products

    def stop(*args, **kwargs):
        raise KeyboardInterrupt("stopped")

    monkeypatch.setattr(warehouse, "dim_products", stop)
    with pytest.raises(BaseException):
        warehouse.refresh_warehouse(spark, SMALL, workdir, AS_OF)
    wh = Warehouse(spark, workdir)
    assert wh.current_version("gold", "dim_products") is None
    bronze_version = wh.current_version("bronze", "crm_sales_details")
    monkeypatch.setattr(warehouse, "dim_products", real)
    warehouse.refresh_warehouse(spark, SMALL, workdir, AS_OF)
    assert wh.current_version("bronze", "crm_sales_details") == bronze_version  # kept, not rebuilt
    other = str(tmp_path / "uninterrupted")
    warehouse.refresh_warehouse(spark, SMALL, other, AS_OF)
    ref = Warehouse(spark, other)
    for layer, table in [("silver", "crm_cust_info"), ("gold", "dim_customers"), ("gold", "fact_sales"), ("gold", "report_products")]:
        assert _rows(wh.read(layer, table)) == _rows(ref.read(layer, table))


def test_failed_store_keeps_previous_version(spark, workdir):
    wh = Warehouse(spark, workdir)
    wh.store("silver", "t", spark.range(3), "run1")
    bad = spark.range(5).select(F.assert_true(F.col("id") < 4).alias("id"))
    with pytest.raises(Exception):
        wh.store("silver", "t", bad, "run2")
    assert wh.read("silver", "t").count() == 3


def test_load_bronze_from_csv(spark, workdir, tmp_path):
    src = tmp_path / "extracts"
    # Made-up extract rows for the test: padded names, an empty field and a malformed row.
    (src / "source_crm").mkdir(parents=True)
    (src / "source_erp").mkdir(parents=True)
    (src / "source_crm" / "cust_info.csv").write_text(
        "cst_id,cst_key,cst_firstname,cst_lastname,cst_marital_status,cst_gndr,cst_create_date\r\n"
        "1,CU01, Ann ,Lee,S,F,2020-01-02\r\n2,CU02,Bo,,M,M,\r\nx,CU03,Cy,Do,S,F,2020-01-02\r\n"
    )
    (src / "source_crm" / "prd_info.csv").write_text("prd_id,prd_key,prd_nm,prd_cost,prd_line,prd_start_dt,prd_end_dt\n7,AB-CD-P1,Lamp,5,M,2020-01-01,\n")
    (src / "source_crm" / "sales_details.csv").write_text(
        "sls_ord_num,sls_prd_key,sls_cust_id,sls_order_dt,sls_ship_dt,sls_due_dt,sls_sales,sls_quantity,sls_price\nSO1,P1,1,20200105,20200106,20200110,10,1,10\n"
    )
    (src / "source_erp" / "CUST_AZ12.CSV").write_text("cid,bdate,gen\nNASCU01,1980-05-05,F\n")
    (src / "source_erp" / "LOC_A101.CSV").write_text("cid,cntry\nCU-01,DE\n")
    (src / "source_erp" / "PX_CAT_G1V2.CSV").write_text("id,cat,subcat,maintenance\nAB_CD,Home,Lamps,Yes\n")
    out = {r.table_name: r.rows_loaded for r in warehouse.load_bronze(spark, str(src), workdir, fmt="csv", max_rejected=1).collect()}
    assert out["crm_cust_info"] == 2 and out["erp_px_cat_g1v2"] == 1
    cust = {r.cst_id: r for r in Warehouse(spark, workdir).read("bronze", "crm_cust_info").collect()}
    assert cust[1].cst_firstname == " Ann " and cust[2].cst_lastname is None and cust[2].cst_create_date is None
    with pytest.raises(RuntimeError, match="crm_cust_info"):
        warehouse.load_bronze(spark, str(src), workdir, fmt="csv")
    rejected = spark.read.parquet(f"{workdir}/quarantine/csv/crm_cust_info")
    assert {(r.line, r.reason) for r in rejected.collect()} == {("x,CU03,Cy,Do,S,F,2020-01-02\r", "cst_id not a valid bigint")}


def test_conforming_load_rejects_overlong_text(spark, workdir):
    folder = os.path.join(DATA_DIR, "odd")
    out = {r.table_name: r.rows_loaded for r in warehouse.load_bronze(spark, folder, workdir, reject_overlong=True).collect()}
    violations = from_raw.schema_violations(spark, folder)
    bad_prd = violations.where(F.col("table_name") == "crm_prd_info").count()
    raw_prd = spark.read.parquet(f"{folder}/crm_prd_info.parquet").count()
    assert bad_prd > 0
    rejected = spark.read.parquet(f"{workdir}/quarantine/bronze/crm_prd_info").count()
    assert out["crm_prd_info"] + rejected == raw_prd and rejected <= bad_prd


def test_load_run_log(spark, workdir):
    log = from_raw.load_run_log(spark, SMALL, workdir, AS_OF).collect()
    assert len(log) == 17 and {r.status for r in log} == {"ok"}
    assert {(r.layer, r.table_name) for r in log} == {
        (r.layer, r.table_name) for r in warehouse.table_inventory(spark, workdir).collect()
    }
    assert all(r.seconds >= 0 and r.rows >= 0 for r in log)


def test_publish_repoints_to_the_new_version(spark, workdir):
    wh = Warehouse(spark, workdir)
    wh.store("gold", "t_publish", spark.range(3), "run1")
    wh.publish(("gold", "t_publish"))
    assert spark.table("gold.t_publish").count() == 3
    wh.store("gold", "t_publish", spark.range(5), "run2")
    wh.publish(("gold", "t_publish"))
    assert spark.table("gold.t_publish").count() == 5


def test_names_switch_together(spark, workdir, monkeypatch):
    wh = Warehouse(spark, workdir)
    names = [("gold", "t_dimension"), ("gold", "t_fact")]

    def by_name():
        return {tuple(r.v for r in spark.table(f"gold.{table}").distinct().collect()) for _, table in names}

    def build(run):
        for layer, table in names:
            wh.write(layer, table, spark.range(2).selectExpr(f"'{run}' AS v"), run)
        wh.switch({name: [f"run={run}"] for name in names})

    build("first")
    wh.publish(*names)
    build("second")
    assert by_name() == {("first",)}
    seen, run_sql = [], type(spark).sql

    def sql_then_look(self, *args, **kwargs):
        out = run_sql(self, *args, **kwargs)
        seen.append(by_name())
        return out

    monkeypatch.setattr(type(spark), "sql", sql_then_look)
    wh.publish(*names)
    assert all(len(values) == 1 for values in seen) and seen[-1] == {("second",)}
    monkeypatch.undo()
    # Only the published run's files are read.
    plan = spark.table("gold.t_fact")._jdf.queryExecution().executedPlan().toString()
    assert re.search(r"PartitionFilters: \[[^\n]*array_contains\(", plan)


def test_scratch_warehouse_is_readable_by_name(spark):
    counts = {r.table_name: r.rows for r in from_raw.build_star(spark, SMALL).collect()}
    assert {name: spark.table(name).count() for name in counts} == counts
