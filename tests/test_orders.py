"""Cohorts, shipping, late lines, baskets and reconciliation over made-up rows, worked out by hand."""

import datetime as dt

from strata.operators import orders
from strata.schemas import BRONZE, EXTRACT_LINES, GOLD

D = dt.date


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=str)


def fact(spark, lines):
    """Lines of (customer, order date, shipping date, due date, sales)."""
    columns = GOLD["fact_sales"].fieldNames()
    full = [dict(order_number="O", product_key=1, customer_key=c, order_date=o, shipping_date=s, due_date=d, sales_amount=a, quantity=1, price=1)
            for c, o, s, d, a in lines]
    return spark.createDataFrame([tuple(x[c] for c in columns) for x in full], GOLD["fact_sales"])


def test_customer_cohorts(spark):
    lines = [(1, D(2020, 1, 31), None, None, 5), (1, D(2020, 2, 1), None, None, None), (2, D(2020, 1, 2), None, None, 7),
             (2, D(2020, 1, 9), None, None, 1), (3, D(2021, 1, 1), None, None, 2), (None, D(2020, 1, 1), None, None, 9), (1, None, None, None, 9)]
    assert rows(orders.customer_cohorts(fact(spark, lines))) == [
        (D(2020, 1, 1), 0, 2, 2, 1.0, 13), (D(2020, 1, 1), 1, 2, 1, 0.5, None), (D(2021, 1, 1), 0, 1, 1, 1.0, 2)]


def test_shipping_performance(spark):
    day = D(2020, 1, 10)
    lines = [(1, day, D(2020, 1, 12), D(2020, 1, 11), 1), (1, day, D(2020, 1, 13), None, 1), (1, day, D(2020, 1, 9), D(2020, 1, 1), 1),
             (1, day, None, None, 1), (None, day, None, day, 1), (1, None, day, day, 1)]
    customers = spark.createDataFrame([(1, "Germany")], "customer_key long, country string")
    assert rows(orders.shipping_performance(fact(spark, lines), customers)) == [
        (D(2020, 1, 1), "Germany", 4, 1, 1, 1, 2.5, 3), (D(2020, 1, 1), None, 1, 1, 0, 0, None, None)]


def test_late_lines_count_a_files_first_delivery(spark):
    utc = dt.timezone.utc
    line = "SO1,P1,1,20200131,20200201,20200210,10,1,10"
    at = dt.datetime(2020, 2, 1, 0, 30, tzinfo=utc)
    delivered = [("sales_details_1.csv", 1, "header", at), ("sales_details_1.csv", 2, line, at), ("sales_details_1.csv", 3, line, at),
                 ("sales_details_1.csv", 2, line, dt.datetime(2020, 5, 1, tzinfo=utc)),
                 ("sales_details_2.csv", 2, "no sales line", at), ("sales_details_2.csv", 2, line, dt.datetime(2020, 5, 1, tzinfo=utc))]
    values = {"file_name": 0, "line_no": 1, "line": 2, "delivered_at": 3}
    table = spark.createDataFrame([tuple(r[values[c]] for c in EXTRACT_LINES.fieldNames()) for r in delivered], EXTRACT_LINES)
    assert rows(orders.late_lines_by_month(table)) == [(D(2020, 1, 1), 1, 2, 20, 2)]


def sales(spark, lines):
    """Raw lines of (order, product, order date, sales, quantity, price)."""
    return spark.createDataFrame([(o, p, 1, d, d, d, s, q, x) for o, p, d, s, q, x in lines], BRONZE["crm_sales_details"])


def test_products_bought_together(spark):
    raw = sales(spark, [(o, p, 20200101, 1, 1, 1) for o, p in [
        ("1", "a"), ("1", "B "), ("1", "b"), ("2", "A"), ("2", "B"), ("3", "A"), ("4", "C"), (None, "C"), ("4", None)]])
    assert rows(orders.products_bought_together(raw)) == [("A", "B", 2, 3, 2, 2 * 4 / 6)]


def test_reconcile_sales(spark):
    raw = sales(spark, [("1", "a", 20200105, None, 2, 3), ("1", "a", 20200106, 4, 1, 4), ("2", "a", 0, None, None, None)])
    lines = fact(spark, [(1, D(2020, 1, 5), None, None, 6), (1, D(2020, 1, 5), None, None, 6), (None, D(2020, 1, 6), None, None, 4), (1, None, None, None, None)])
    assert rows(orders.reconcile_sales(raw, lines)) == [
        (None, 1, 1, 0, 0, 0, 0, 0, 0), (D(2020, 1, 1), 2, 3, 4, 10, 16, 1, 0, 1)]


def sales_lines(spark, lines):
    """Cleansed lines of (product, order date, units)."""
    return spark.createDataFrame(lines, "sls_prd_key string, sls_order_dt date, sls_quantity int")


def test_forecast_product_demand(spark):
    past = [("a", D(2022, m, 5), 4) for m in range(1, 13)] + [("A ", D(2022, 12, 9), None), ("b", D(2022, 11, 1), 6), ("old", D(2019, 1, 1), 3),
            (None, D(2022, 1, 1), 9), ("a", None, 9)]
    later = [("a", D(2023, 2, 1), 7), ("a", D(2024, 1, 1), 100), ("new", D(2023, 1, 1), 5)]
    found = orders.forecast_product_demand(sales_lines(spark, past + later)).collect()
    by_key = {(r.product_number, r.month): r for r in found}
    assert len(found) == len(by_key) == 36 and {r.product_number for r in found} == {"A", "B", "OLD"}
    assert {r.month for r in found} == {D(2023, m, 1) for m in range(1, 13)}
    # Month by month 4 units were sold, but 10 in November: 54 in all, 4.5 on average.
    assert abs(by_key["A", D(2023, 2, 1)].forecast_units - 4 * 4 / 4.5) < 1e-9
    assert abs(by_key["B", D(2023, 11, 1)].forecast_units - 3 * 10 / 4.5) < 1e-9
    assert by_key["OLD", D(2023, 5, 1)].forecast_units == 0
    assert by_key["A", D(2023, 2, 1)][3:] == (7, 4) and by_key["B", D(2023, 11, 1)][3:] == (0, 6)
    before = orders.forecast_product_demand(sales_lines(spark, past)).collect()
    assert {(r[0], r[1], r[2]) for r in before} == {(r[0], r[1], r[2]) for r in found}
