"""CSV extracts: every line after the headers is loaded or set aside."""

import os

import pytest

from strata.plans import warehouse
from strata.plans.storage import Warehouse
from strata.sources.raw import read_csv_lines

# Files made up for the test, with lines that do not fit.
FILES = {
    "crm_cust_info": [
        b"id,key,first,last,marital,gender,created\r\n1,CU01, Ann ,Lee,S,F,2020-01-02\r\n\r\n2,CU02,Bo,,M,M,\r\n",
        b"id,key,first,last,marital,gender,created\n3,CU03," + b"x" * 50 + b",Do,S,F,2020-02-29\n4,CU04," + b"x" * 51 + b",Do,S,F,2020-01-02\n5,CU05,a\rb,Do,S,F,2021-02-29\n",
    ],
    "crm_prd_info": [b"h\n7,AB-CD-P1,Lamp,5,M,2020-01-01,\n7,AB-CD-P1,Lamp, big,5,M,2020-01-01,\n   \n\n"],
    "crm_sales_details": [b"h\nSO1,P1,1,20200105,20200106,20200110,10,1,10\nSO1,P1,1,20200105,20200106,20200110,99999999999,1,10\nSO2,,,,,,,,\n"],
    "erp_cust_az12": [b"cid,bdate,gen"],
    "erp_loc_a101": [b"cid,cntry\ncid,cntry\nCU-01,DE\n", b"", b"cid,cntry\n"],  # the header's text again, as a row
    "erp_px_cat_g1v2": [b"id,cat,subcat,maintenance\nAB_CD,Home,L\xc3\xa4mps,Yes"],
}
#: Table: good lines, others.
EXPECTED = {
    "crm_cust_info": (3, 3), "crm_prd_info": (1, 3), "crm_sales_details": (2, 1), "erp_cust_az12": (0, 0), "erp_loc_a101": (2, 0),
    "erp_px_cat_g1v2": (1, 0),
}


@pytest.fixture()
def extracts(tmp_path):
    for name, files in FILES.items():
        folder = tmp_path / warehouse.SOURCE_FILES[name]
        folder.mkdir(parents=True)
        for i, text in enumerate(files):
            (folder / f"part{i}.csv").write_bytes(text)
    return str(tmp_path)


def test_no_line_is_lost(spark, workdir, extracts):
    out = {r.table_name: (r.data_lines, r.rows_loaded, r.rows_rejected) for r in warehouse.load_csv_extracts(spark, extracts, workdir).collect()}
    assert out == {name: (good + bad, good, bad) for name, (good, bad) in EXPECTED.items()}
    wh = Warehouse(spark, workdir)
    customers = {r.cst_id: r for r in wh.read("bronze", "crm_cust_info").collect()}
    assert customers[1].cst_firstname == " Ann " and customers[2].cst_lastname is None and len(customers[3].cst_firstname) == 50
    aside = spark.read.parquet(f"{workdir}/quarantine/csv/crm_cust_info").collect()
    assert {(os.path.basename(r.file_name), r.reason) for r in aside} == {
        ("part0.csv", "empty line"), ("part1.csv", "cst_firstname over 50 characters"), ("part1.csv", "cst_create_date not a date yyyy-mm-dd")}
    log = {r.table_name: (r.rows, r.rejected) for r in wh.run_log().collect()}
    assert log == EXPECTED

    # Too many rejects fail the load, and the table keeps what it has.
    with pytest.raises(RuntimeError, match="crm_cust_info failed: 3 lines"):
        warehouse.load_csv_extracts(spark, extracts, workdir, max_rejected=2)
    assert wh.read("bronze", "crm_cust_info").count() == 3


def test_files_split_over_tasks(spark, tmp_path):
    texts = ["head", *(f"line {i}" if i % 3 else "" for i in range(200)), "head"]
    for name in "ab":
        (tmp_path / name).write_text("\n".join(texts) + "\n")
    spark.conf.set("spark.sql.files.maxPartitionBytes", 100)
    try:
        lines = read_csv_lines(spark, str(tmp_path))
        assert lines.rdd.getNumPartitions() > 10
        assert sorted(r.line for r in lines.collect()) == sorted(2 * texts[1:])
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
