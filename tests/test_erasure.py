"""Erased customers leave every stored table, also after a stop, and later loads and deliveries don't bring them back."""

import os
import warnings

import pytest

from strata.plans import warehouse
from strata.plans.incremental import SalesAppender
from strata.plans.storage import Warehouse
from strata.sources.raw import read_extract_lines

from conftest import AS_OF, DATA_DIR

SMALL = os.path.join(DATA_DIR, "odd")


def test_erase_customers(spark, workdir, monkeypatch):
    warehouse.refresh_warehouse(spark, SMALL, workdir, AS_OF)
    wh = Warehouse(spark, workdir)
    old = {n: wh.read("bronze", n).toPandas() for n in ("crm_cust_info", "crm_sales_details", "erp_cust_az12", "erp_loc_a101")}
    requested = spark.range(0, 10_000_000, 100)
    plain = lambda c: c.str.rstrip(" ").str.upper()
    info = old["crm_cust_info"]
    keys = set(plain(info.cst_key[info.cst_id % 100 == 0]).dropna())
    gone = (info.cst_id % 100 == 0) | (info.cst_id.isna() & plain(info.cst_key).isin(keys))
    erp = old["erp_cust_az12"].cid
    ids = {"crm_cust_info": gone.sum(), "crm_sales_details": (old["crm_sales_details"].sls_cust_id % 100 == 0).sum(),
           "erp_cust_az12": plain(erp.str.replace("^nas", "", case=False, regex=True)).isin(keys).sum(),
           "erp_loc_a101": plain(old["erp_loc_a101"].cid.str.replace("-", "")).isin(keys).sum()}

    real = warehouse._gold_steps
    monkeypatch.setattr(warehouse, "_gold_steps", lambda *a: (_ for _ in ()).throw(KeyboardInterrupt))
    with pytest.raises(KeyboardInterrupt):
        warehouse.erase_customers(spark, workdir, requested, AS_OF)
    monkeypatch.setattr(warehouse, "_gold_steps", real)
    with warnings.catch_warnings():
        warnings.simplefilter("error", UserWarning)  # nothing of the old tables is left
        found = {(r.layer, r.table_name): r for r in warehouse.erase_customers(spark, workdir, requested, AS_OF).collect()}
    assert {n: found["bronze", n].erased_rows for n in ids} == ids and min(ids.values()) > 0
    assert len(found) == 17 and found["gold", "fact_sales"].erased_rows is None and found["silver", "crm_prd_info"].erased_rows == 0
    assert found["bronze", "crm_sales_details"].rows == len(old["crm_sales_details"])
    assert wh.read("gold", "dim_customers").where("customer_id % 100 = 0").isEmpty()

    contents = wh.contents()
    again = warehouse.erase_customers(spark, workdir, requested, AS_OF).collect()
    assert not any(r.erased_rows for r in again)
    assert all(wh.parts(r.layer, r.table_name) == contents[f"{r.layer}.{r.table_name}"] for r in again)

    SalesAppender(wh).apply(read_extract_lines(spark, SMALL))
    assert wh.read("silver", "crm_sales_details").where("sls_cust_id % 100 = 0").isEmpty()
    loaded = {r.table_name: r.rows_loaded for r in warehouse.load_bronze(spark, SMALL, workdir).collect()}
    assert all(loaded[n] == found["bronze", n].rows for n in ids)
