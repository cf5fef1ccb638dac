"""Compaction keeps rows, applied deliveries and the notes of what facts hold; old folders go only after their age."""

import datetime as dt
import os

from strata.plans import from_raw, incremental
from strata.plans.compaction import compact_tables
from strata.plans.storage import Warehouse, new_run_id
from strata.sources.raw import read_extract_lines

from conftest import DATA_DIR

SMALL = os.path.join(DATA_DIR, "odd")


def _rows(df):
    return sorted(map(str, df.collect()))


def test_compaction_changes_no_row(spark, workdir):
    lines = read_extract_lines(spark, SMALL)
    wh = Warehouse(spark, workdir)
    found = {r.table_name: r for r in from_raw.compact_warehouse(spark, SMALL, workdir, runs=3).collect()}
    sales, customers = incremental.SalesAppender(wh), incremental.CustomerMerger(wh)
    assert _rows(sales.table()) == _rows(from_raw.append_sales_deliveries(spark, SMALL))
    assert _rows(customers.table()) == _rows(from_raw.upsert_customer_deliveries(spark, SMALL))
    assert found["crm_sales_details"].files_before > 3 and {r.files_after for r in found.values()} == {1}
    assert found["crm_sales_details"].rows == sales.table().count() and found["crm_cust_info"].rows == customers.table().count()
    assert sales.apply(lines) == customers.apply(lines) == 0


def _add(wh, first):
    """One more delivery of three lines, as a folder of its own with three files."""
    run_id = new_run_id()
    wh.write("silver", "crm_sales_details", wh.spark.range(first, first + 3, numPartitions=3), run_id)
    wh.switch({("silver", "crm_sales_details"): [*wh.parts("silver", "crm_sales_details"), f"run={run_id}"]})


def test_lines_a_fact_lacks_stay_apart(spark, workdir):
    wh = Warehouse(spark, workdir)
    wh.store("silver", "crm_cust_info", spark.range(2).coalesce(1), new_run_id())
    _add(wh, 0)
    _add(wh, 3)
    wh.switch({("held_sales", "fact_sales"): wh.parts("silver", "crm_sales_details")})
    _add(wh, 6)
    open_reader = wh.read("silver", "crm_sales_details")
    compact_tables(wh)
    parts, held = wh.parts("silver", "crm_sales_details"), wh.parts("held_sales", "fact_sales")
    assert len(parts) == 2 and len(held) == 1
    assert _rows(wh.read("silver", "crm_sales_details", held)) == _rows(spark.range(6))
    assert _rows(open_reader) == _rows(wh.read("silver", "crm_sales_details")) == _rows(spark.range(9))
    compact_tables(wh)
    assert wh.parts("silver", "crm_sales_details") == parts  # nothing left to merge
    spark.range(1).write.parquet(f"{workdir}/silver/crm_sales_details/run=other")  # not made by the library
    assert wh.remove_unused(dt.timedelta(days=1)) == [] and len(wh.remove_unused(dt.timedelta(0))) == 3
    assert [path.rsplit("/", 1)[1] for path in wh.unused()] == ["run=other"]
    assert _rows(wh.read("silver", "crm_sales_details")) == _rows(spark.range(9))
