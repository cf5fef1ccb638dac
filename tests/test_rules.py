"""Hand-written cases for every cleansing, star and report rule, including edge values."""

import datetime as dt
import re

from pyspark.sql import functions as F

from strata.functions import int_div, months_between_boundaries, parse_yyyymmdd, percent_text
from strata.operators import  reports
from strata.operators.star import resolve_gender

D = dt.date


def test_parse_int_dates(spark):
    df = spark.createDataFrame([(20000229,), (0,), (20000,), (None,), (20000231,), (-1234567,)], "d INT")
    assert [r[0] for r in df.select(parse_yyyymmdd("d")).collect()] == [D(2000, 2, 29), None, None, None, None, None]


def test_resolve_gender(spark):
    df = spark.createDataFrame([("Male", "Female"), ("n/a", "Female"), ("n/a", None)], "crm STRING, erp STRING")
    assert [r[0] for r in df.select(resolve_gender("crm", "erp")).collect()] == ["Male", "Female", "n/a"]


def test_integer_division_and_months(spark):
    df = spark.createDataFrame([(-7, 2), (7, 2), (7, 0), (None, 2), (10**17 + 1, 3)], "n BIGINT, d BIGINT")
    assert [r[0] for r in df.select(int_div("n", "d")).collect()] == [-3, 3, None, None, (10**17 + 1) // 3]
    months = spark.createDataFrame([(D(2000, 1, 31), D(2000, 2, 1)), (D(2000, 1, 31), D(2001, 1, 1))], "a DATE, b DATE")
    assert [r[0] for r in months.select(months_between_boundaries("a", "b")).collect()] == [1, 12]


def test_percent_text(spark):
    df = spark.createDataFrame([(1, 2), (1, 3), (1, 8), (2, 3), (1, 1), (0, 5), (-1, 3), (1, 0)], "p BIGINT, w BIGINT")
    got = [r[0] for r in df.select(percent_text("p", "w")).collect()]
    assert got == ["50%", "33.33%", "12.5%", "66.67%", "100%", "0%", "-33.33%", None]


def _customer_report(spark, lines, dims, as_of="2002-01-01"):
    fact = spark.createDataFrame(lines, "order_number STRING, product_key BIGINT, customer_key BIGINT, order_date DATE, sales_amount INT, quantity INT")
    dim = spark.createDataFrame(dims, "customer_key BIGINT, customer_number STRING, first_name STRING, last_name STRING, birthdate DATE")
    return {r.customer_key: r for r in reports.report_customers(fact, dim, as_of).collect()}


def test_customer_report_segments_and_ages(spark):
    # Made-up customers and order lines for the test.
    lines = [
        ("o1", 1, 1, D(2000, 1, 31), 3000, 1), ("o2", 1, 1, D(2001, 1, 1), 3000, 1),
        ("o3", 1, 2, D(2000, 1, 31), 2500, 1), ("o4", 1, 2, D(2001, 2, 1), 2500, 1),
        ("o5", 1, 3, D(2000, 1, 31), 2500, 1), ("o6", 1, 3, D(2001, 2, 1), 2501, 1),
        ("o7", 1, None, D(2000, 5, 1), 5, 1), ("o8", 1, None, D(2000, 6, 1), 5, 1),
        ("o9", 1, 4, None, 99, 1),
    ]
    dims = [(1, "C1", "Ann", None, D(1982, 12, 31)), (2, "C2", None, "Lee", D(1952, 6, 1)), (3, "C3", "X", "Y", None), (4, "C4", "Z", "Z", None)]
    rep = _customer_report(spark, lines, dims)
    assert (rep[1].lifespan, rep[1].customer_segment, rep[1].age, rep[1].age_group) == (12, "New", 20, "20-29")
    assert (rep[2].lifespan, rep[2].customer_segment, rep[2].average_monthly_spend) == (13, "Regular", 384)
    assert (rep[3].customer_segment, rep[3].average_monthly_spend, rep[3].age_group) == ("VIP", 384, "Above 50")
    assert rep[2].age == 50 and rep[2].age_group == "Above 50"
    assert rep[None].customer_name == " " and rep[None].customer_number is None
    assert rep[1].customer_name == "Ann " and rep[2].customer_name == " Lee"
    assert 4 not in rep  # only undated lines: no report row


def test_product_segments(spark):
    fact = spark.createDataFrame(
        [(str(k), k, 1, D(2001, 1, 1), s, 2) for k, s in enumerate([9999, 10000, 50000, 50001])] + [("z", 9, 1, D(2001, 1, 1), 7, 0)],
        "order_number STRING, product_key BIGINT, customer_key BIGINT, order_date DATE, sales_amount INT, quantity INT",
    )
    dim = spark.createDataFrame([(k, f"p{k}", "c", "s", 1) for k in range(10)], "product_key BIGINT, product_name STRING, category STRING, subcategory STRING, cost INT")
    got = {r.product_key: r for r in reports.report_products(fact, dim, "2002-01-01").collect()}
    assert [got[k].product_segment for k in range(4)] == ["Low Performer", "Mid Performer", "Mid Performer", "High Performer"]
    assert got[0].avg_selling_price == 4999.5 and got[9].avg_selling_price is None


def test_reports_count_distinct_values_without_repeating_lines(spark):
    # Made-up lines for the test: an order twice, and lines without order, customer or product.
    fact = spark.createDataFrame(
        [("a", 1, 1, D(2001, 1, 1), 5, 1), ("a", 1, 1, D(2001, 1, 1), 5, 1), ("b", 1, 2, D(2001, 2, 1), 5, 1), (None, 1, None, D(2001, 3, 1), 5, 1),
         ("b", None, 2, D(2001, 1, 1), 5, 1), (None, 2, None, D(2001, 1, 1), 5, 1), ("c", 1, 3, None, 5, 1)],
        "order_number STRING, product_key BIGINT, customer_key BIGINT, order_date DATE, sales_amount INT, quantity INT")
    products = spark.createDataFrame([(1, "p", "c", "s", 1)], "product_key BIGINT, product_name STRING, category STRING, subcategory STRING, cost INT")
    customers = spark.createDataFrame([(1, "C1", "A", "B", None)], "customer_key BIGINT, customer_number STRING, first_name STRING, last_name STRING, birthdate DATE")
    by_product, by_customer = reports.report_products(fact, products, "2002-01-01"), reports.report_customers(fact, customers, "2002-01-01")
    assert {r.product_key: (r.total_orders, r.total_customers, r.total_sales) for r in by_product.collect()} == {1: (2, 2, 20), 2: (0, 0, 5), None: (1, 1, 5)}
    assert {r.customer_key: (r.total_orders, r.total_products, r.total_sales) for r in by_customer.collect()} == {1: (1, 1, 10), 2: (1, 1, 10), None: (0, 2, 10)}
    for report in (by_product, by_customer):
        assert "Expand" not in report._jdf.queryExecution().optimizedPlan().toString()


def test_reports_shuffle_lines_by_their_key_only(spark, monkeypatch):
    # Made-up lines for the test: many orders of one product, and lines without a customer.
    lines = spark.range(400).selectExpr(
        "concat('o', id % 150) AS order_number", "CASE WHEN id % 4 = 0 THEN id % 7 ELSE 50 END AS product_key", "nullif(id % 9, 3) AS customer_key",
        "DATE'2001-01-01' AS order_date", "5 AS sales_amount", "1 AS quantity")
    products = spark.createDataFrame([(50, "p", "c", "s", 1)], "product_key BIGINT, product_name STRING, category STRING, subcategory STRING, cost INT")
    expected = {r[0]: tuple(r)[1:] for r in lines.groupBy("product_key").agg(
        F.countDistinct("order_number"), F.countDistinct("customer_key"), F.sum("sales_amount")).collect()}
    report = reports.report_products(lines, products, "2002-01-01")
    dealt_by = re.findall(r"hashpartitioning\(([^)]*)\)", report._jdf.queryExecution().executedPlan().toString())
    assert dealt_by and all(len(columns.split(",")) == 2 for columns in dealt_by)  # one column, and the number of partitions
    monkeypatch.setattr(reports, "CROWDED", 60)
    for rows in (report, reports.report_products(lines, products, "2002-01-01")):
        assert {r.product_key: (r.total_orders, r.total_customers, r.total_sales) for r in rows.collect()} == expected
    customers = spark.createDataFrame([(1, "C1", "A", "B", None)], "customer_key BIGINT, customer_number STRING, first_name STRING, last_name STRING, birthdate DATE")
    monkeypatch.setattr(reports, "CROWDED", 44)  # some customers and the lines without one have more lines, others fewer
    by_customer = {r[0]: tuple(r)[1:] for r in lines.groupBy("customer_key").agg(F.countDistinct("order_number"), F.countDistinct("product_key")).collect()}
    assert {r.customer_key: (r.total_orders, r.total_products) for r in reports.report_customers(lines, customers, "2002-01-01").collect()} == by_customer


def test_column_profile_of_every_raw_table(spark, data_dir):
    import os

    from strata.plans import from_raw

    folder = os.path.join(data_dir, "odd")
    lines = {r.column_name: r for r in from_raw.column_profile(spark, folder, "extract_lines").collect()}
    assert lines["delivered_at"].data_type == "timestamp" and lines["line_no"].position == 2
    cust = {r.column_name: r for r in from_raw.column_profile(spark, folder, "crm_cust_info").collect()}
    raw = spark.read.parquet(f"{folder}/crm_cust_info.parquet")
    assert cust["cst_id"].nulls == raw.where("cst_id IS NULL").count() and cust["cst_create_date"].data_type == "date"
