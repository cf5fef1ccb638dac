"""Approximate distinct counts against the exact counts they stand in for."""

import os

from conftest import DATA_DIR


def test_monthly_matches_exact_rows(spark):
    from strata.plans import from_raw

    folder = os.path.join(DATA_DIR, "sf0.01")
    approx = {r.order_date: r for r in from_raw.approx_customers_by_month(spark, folder).collect()}
    exact = {r.order_date: r for r in from_raw.sales_by_month(spark, folder).collect()}
    assert approx.keys() == exact.keys()
    for k, r in exact.items():
        assert approx[k].total_sales == r.total_sales and approx[k].total_quantity == r.total_quantity
        assert abs(approx[k].approx_customers - r.total_customers) <= 0.05 * r.total_customers
        if r.total_customers < 100:
            assert approx[k].approx_customers == r.total_customers
