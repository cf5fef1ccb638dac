"""Parsing delivered CSV lines: good lines, rejects with reasons, lateness."""

import datetime as dt

from strata.sources import extracts

SCHEMA = "file_name STRING, line_no BIGINT, line STRING, delivered_at TIMESTAMP"
T0 = dt.datetime(2020, 3, 10, 23, 30, tzinfo=dt.timezone.utc)
T1 = dt.datetime(2020, 3, 12, 8, 0, tzinfo=dt.timezone.utc)
HEADER = "sls_ord_num,sls_prd_key,sls_cust_id,sls_order_dt,sls_ship_dt,sls_due_dt,sls_sales,sls_quantity,sls_price"


def _lines(spark):
    # Made-up delivered lines for the test, including malformed ones.
    f = "source_crm/sales_details_000000001.csv"
    c = "source_crm/cust_info_000000002.csv"
    rows = [
        (f, 1, HEADER + "\r", T0),
        (f, 2, "SO1,AB-1,11,20200301,20200305,20200310,20,2,10\r", T0),
        (f, 3, " SO2,AB-2,,20200309,,,,1,", T0),
        (f, 4, "SO3,\"AB-3, boxed\",11,20200301,20200305,20200310,20,2,10", T0),
        (f, 5, "SO4,AB-4,n/a,20200301,20200305,20200310,20,2,10", T0),
        (f, 6, "", T0),
        (f, 7, "SO5,AB-5,11,20200301,20200305,20200310,99999999999,2,10", T0),
        (f, 8, "SO6," + "X" * 51 + ",11,20200301,20200305,20200310,20,2,10", T0),
        (f, 9, "SO7,AB-7,11,20200301,20200305,20200310,20,2,10\r\r", T0),
        (f, 1, HEADER, T1),
        (f, 2, "SO1,AB-1,11,20200301,20200305,20200310,20,2,10", T1),
        (c, 1, "cst_id,cst_key,cst_firstname,cst_lastname,cst_marital_status,cst_gndr,cst_create_date", T0),
        (c, 2, "5,CU5, Ann ,Lee,s,F,2020-02-29", T0),
        (c, 3, "6,CU6,Bo,Ek,M,M,2021-02-29", T0),
        (c, 4, "x7,CU7,Bo,Ek,M,M,2021-02-01", T0),
        (c, 5, ",CU8,Bo,Ek,M,M,", T0),
    ]
    return spark.createDataFrame(rows, SCHEMA)


def test_good_sales_lines(spark):
    got = {(r.delivered_at.replace(tzinfo=None) if r.delivered_at.tzinfo else r.delivered_at, r.line_no): r for r in extracts.ingest_sales_files(_lines(spark)).collect()}
    assert len(got) == 3
    first = [r for k, r in got.items() if r.line_no == 3][0]
    assert first.sls_ord_num == " SO2" and first.sls_cust_id is None and first.sls_price is None


def test_rejected_lines_and_reasons(spark):
    rej = {(r.file_name.split("/")[1][:5], r.line_no): r.reason for r in extracts.quarantine_rejected_lines(_lines(spark)).collect()}
    assert rej[("sales", 4)] == "expected 9 fields, found 10"
    assert rej[("sales", 5)] == "sls_cust_id not a valid bigint"
    assert rej[("sales", 6)] == "empty line"
    assert rej[("sales", 7)] == "sls_sales not a valid int"
    assert rej[("sales", 8)] == "sls_prd_key over 50 characters"
    assert rej[("sales", 9)] == "sls_price not a valid int"
    assert rej[("cust_", 3)] == "cst_create_date not a date yyyy-mm-dd"
    assert rej[("cust_", 4)] == "cst_id not a valid bigint"
    assert ("cust_", 2) not in rej and ("cust_", 5) not in rej


def test_delivery_lateness(spark):
    got = sorted(extracts.delivery_lateness(_lines(spark)).collect(), key=lambda r: r.delivered_at)
    assert [(r.good_lines, r.rejected_lines, r.redelivery) for r in got] == [(2, 6, False), (1, 0, True)]
    assert got[0].max_delay_days == 9 and got[0].late_lines == 1  # a 1-day delay is not late
    assert got[1].max_delay_days == 11


def test_first_deliveries(spark):
    good = extracts.ingest_sales_files(_lines(spark))
    assert extracts.first_deliveries(good).count() == 2
