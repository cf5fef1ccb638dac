"""Every warehouse query as a function of ``(spark, source_dir)``.

``source_dir`` is a folder holding the raw extracts as Parquet tables named
after the source tables.  Each function reads what it needs, builds the
layers it depends on and returns the query's DataFrame without running it.
Queries that depend on the run date take ``as_of`` (today by default).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.operators import analyses, cleanse, customers, distinct, explore, orders, quality, reports
from strata.operators.star import CUSTOMER, PRODUCT, Star
from strata.plans import compaction, incremental, warehouse
from strata.plans.storage import Warehouse, new_run_id, timed_store
from strata.plans.layers import bronze_layer, run_date, silver_from_raw, star_from_raw
from strata.session import materialize, scratch_path
from strata.sources import extracts
from strata.sources.raw import read_extract_lines, read_raw
from strata.streaming.deliveries import CustomerChangeStream, SalesStream, delivered_lines_stream


# --- silver -----------------------------------------------------------------


def silver_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    return cleanse.silver_customers(read_raw(spark, source_dir, "crm_cust_info"))


def silver_products(spark: SparkSession, source_dir: str) -> DataFrame:
    return silver_from_raw(spark, source_dir)["crm_prd_info"]


def silver_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    return cleanse.silver_sales(read_raw(spark, source_dir, "crm_sales_details"))


def silver_erp_customers(spark: SparkSession, source_dir: str, as_of: dt.date | str | None = None) -> DataFrame:
    return cleanse.silver_erp_customers(read_raw(spark, source_dir, "erp_cust_az12"), run_date(as_of))


def silver_erp_locations(spark: SparkSession, source_dir: str) -> DataFrame:
    return cleanse.silver_erp_locations(read_raw(spark, source_dir, "erp_loc_a101"))


def silver_erp_categories(spark: SparkSession, source_dir: str) -> DataFrame:
    return cleanse.silver_erp_categories(read_raw(spark, source_dir, "erp_px_cat_g1v2"))


# --- star -------------------------------------------------------------------


def dim_customers(spark: SparkSession, source_dir: str, as_of: dt.date | str | None = None) -> DataFrame:
    return star_from_raw(spark, source_dir, as_of).dim_customers


def dim_products(spark: SparkSession, source_dir: str, as_of: dt.date | str | None = None) -> DataFrame:
    return star_from_raw(spark, source_dir, as_of).dim_products


def fact_sales(spark: SparkSession, source_dir: str, as_of: dt.date | str | None = None) -> DataFrame:
    return star_from_raw(spark, source_dir, as_of).fact_sales


# --- exploration ------------------------------------------------------------


def distinct_countries(spark: SparkSession, source_dir: str) -> DataFrame:
    return explore.distinct_countries(star_from_raw(spark, source_dir).customers)


def product_hierarchy(spark: SparkSession, source_dir: str) -> DataFrame:
    return explore.product_hierarchy(star_from_raw(spark, source_dir).products)


def customers_by_country(spark: SparkSession, source_dir: str) -> DataFrame:
    return explore.customers_by_country(star_from_raw(spark, source_dir).customers)


def customers_by_gender(spark: SparkSession, source_dir: str) -> DataFrame:
    return explore.customers_by_gender(star_from_raw(spark, source_dir).customers)


def products_by_category(spark: SparkSession, source_dir: str) -> DataFrame:
    return explore.products_by_category(star_from_raw(spark, source_dir).products)


def avg_cost_by_category(spark: SparkSession, source_dir: str) -> DataFrame:
    return explore.avg_cost_by_category(star_from_raw(spark, source_dir).products)


def customer_age_range(spark: SparkSession, source_dir: str, as_of: dt.date | str | None = None) -> DataFrame:
    return explore.customer_age_range(star_from_raw(spark, source_dir, as_of).customers, run_date(as_of))


def order_date_range(spark: SparkSession, source_dir: str) -> DataFrame:
    return explore.order_date_range(star_from_raw(spark, source_dir).lines)


def ordering_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    return explore.ordering_customers(star_from_raw(spark, source_dir).totals(CUSTOMER))


def total_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    return explore.total_sales(star_from_raw(spark, source_dir).lines)


def total_quantity(spark: SparkSession, source_dir: str) -> DataFrame:
    return explore.total_quantity(star_from_raw(spark, source_dir).lines)


def average_price(spark: SparkSession, source_dir: str) -> DataFrame:
    return explore.average_price(star_from_raw(spark, source_dir).lines)


def total_orders(spark: SparkSession, source_dir: str) -> DataFrame:
    return explore.total_orders(star_from_raw(spark, source_dir).lines)


def total_products(spark: SparkSession, source_dir: str) -> DataFrame:
    return explore.total_products(star_from_raw(spark, source_dir).dim_products)


def total_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    return explore.total_customers(star_from_raw(spark, source_dir).dim_customers)


def key_metrics(spark: SparkSession, source_dir: str) -> DataFrame:
    return explore.key_metrics(star_from_raw(spark, source_dir))


def revenue_by_category(spark: SparkSession, source_dir: str) -> DataFrame:
    s = star_from_raw(spark, source_dir)
    return explore.revenue_by_category(s.totals(PRODUCT), s.dim_products)


def revenue_by_customer(spark: SparkSession, source_dir: str) -> DataFrame:
    s = star_from_raw(spark, source_dir)
    return explore.revenue_by_customer(s.totals(CUSTOMER), s.dim_customers)


def items_by_country(spark: SparkSession, source_dir: str) -> DataFrame:
    s = star_from_raw(spark, source_dir)
    return explore.items_by_country(s.totals(CUSTOMER), s.dim_customers)


def top_products(spark: SparkSession, source_dir: str, n: int = 5) -> DataFrame:
    s = star_from_raw(spark, source_dir)
    return explore.top_products(s.totals(PRODUCT), s.dim_products, n)


def bottom_products(spark: SparkSession, source_dir: str, n: int = 5) -> DataFrame:
    s = star_from_raw(spark, source_dir)
    return explore.bottom_products(s.totals(PRODUCT), s.dim_products, n)


def ranked_products(spark: SparkSession, source_dir: str, n: int = 5) -> DataFrame:
    s = star_from_raw(spark, source_dir)
    return explore.ranked_products(s.totals(PRODUCT), s.dim_products, n)


def top_customers(spark: SparkSession, source_dir: str, n: int = 10) -> DataFrame:
    s = star_from_raw(spark, source_dir)
    return explore.top_customers(s.totals(CUSTOMER), s.dim_customers, n)


def least_active_customers(spark: SparkSession, source_dir: str, n: int = 3) -> DataFrame:
    s = star_from_raw(spark, source_dir)
    return explore.least_active_customers(s.totals(CUSTOMER, by=("order_number",)), s.dim_customers, n)


# --- analyses -----------------------------------------------------------------


def sales_by_year(spark: SparkSession, source_dir: str) -> DataFrame:
    return analyses.sales_by_year(star_from_raw(spark, source_dir).totals(CUSTOMER, "year"))


def sales_by_month(spark: SparkSession, source_dir: str) -> DataFrame:
    return analyses.sales_by_month(star_from_raw(spark, source_dir).totals(CUSTOMER, "month"))


def running_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    return analyses.running_sales(star_from_raw(spark, source_dir).lines)


def product_performance(spark: SparkSession, source_dir: str, label_by: str = "py_sales") -> DataFrame:
    s = star_from_raw(spark, source_dir)
    return analyses.product_performance(s.totals(PRODUCT, "year"), s.dim_products, label_by)


def category_share(spark: SparkSession, source_dir: str) -> DataFrame:
    s = star_from_raw(spark, source_dir)
    return analyses.category_share(s.totals(PRODUCT), s.dim_products)


def cost_bands(spark: SparkSession, source_dir: str) -> DataFrame:
    return analyses.cost_bands(star_from_raw(spark, source_dir).dim_products)


def customer_segments(
    spark: SparkSession, source_dir: str, min_lifespan: int = analyses.SEGMENT_MIN_LIFESPAN,
    vip_spend: int = analyses.SEGMENT_VIP_SPEND,
) -> DataFrame:
    return analyses.customer_segments(star_from_raw(spark, source_dir).totals(CUSTOMER, "month"), min_lifespan, vip_spend)


def category_sales_by_year(spark: SparkSession, source_dir: str) -> DataFrame:
    s = star_from_raw(spark, source_dir)
    return analyses.category_sales_by_year(s.fact_sales, s.dim_products)


def country_sales_by_year(spark: SparkSession, source_dir: str) -> DataFrame:
    s = star_from_raw(spark, source_dir)
    return analyses.country_sales_by_year(s.fact_sales, s.dim_customers)


def monthly_margin(spark: SparkSession, source_dir: str) -> DataFrame:
    return analyses.monthly_margin(silver_sales(spark, source_dir), silver_products(spark, source_dir))


def approx_customers_by_month(spark: SparkSession, source_dir: str) -> DataFrame:
    return analyses.approx_customers_by_month(star_from_raw(spark, source_dir).fact_sales)


def approx_distinct_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    return analyses.approx_distinct_counts(star_from_raw(spark, source_dir).fact_sales)


# --- reports ----------------------------------------------------------------


def _stored_lines(star: Star) -> DataFrame:
    """The fact's columns that reports use, stored once: reports read them several times."""
    return materialize(star.fact_sales.select(*reports.FACT_COLUMNS), "report_lines")


def report_customers(spark: SparkSession, source_dir: str, as_of: dt.date | str | None = None) -> DataFrame:
    s = star_from_raw(spark, source_dir, as_of)
    return reports.report_customers(_stored_lines(s), s.dim_customers, run_date(as_of))


def report_products(spark: SparkSession, source_dir: str, as_of: dt.date | str | None = None) -> DataFrame:
    s = star_from_raw(spark, source_dir, as_of)
    return reports.report_products(_stored_lines(s), s.dim_products, run_date(as_of))


def report_customers_by_segment(spark: SparkSession, source_dir: str, as_of: dt.date | str | None = None) -> DataFrame:
    return reports.customer_report_rollup(report_customers(spark, source_dir, as_of))


# --- quality ----------------------------------------------------------------


def _layers(spark: SparkSession, source_dir: str, as_of: dt.date | str | None = None):
    return bronze_layer(spark, source_dir), silver_from_raw(spark, source_dir, as_of)


def check_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.check_keys(*_layers(spark, source_dir))


def check_whitespace(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.check_whitespace(*_layers(spark, source_dir))


def profile_domain(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.profile_domain(*_layers(spark, source_dir))


def check_cost(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.check_cost(_layers(spark, source_dir)[1])


def check_validity_order(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.check_validity_order(*_layers(spark, source_dir))


def check_references(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.check_references(*_layers(spark, source_dir))


def check_int_dates(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.check_int_dates(bronze_layer(spark, source_dir))


def check_sales_consistency(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.check_sales_consistency(bronze_layer(spark, source_dir))


def check_birthdates(spark: SparkSession, source_dir: str, as_of: dt.date | str | None = None) -> DataFrame:
    return quality.check_birthdates(bronze_layer(spark, source_dir), run_date(as_of))


def profile_countries(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.profile_countries(bronze_layer(spark, source_dir))


def run_quality_checks(
    spark: SparkSession, source_dir: str, as_of: dt.date | str | None = None, root: str | None = None
) -> DataFrame:
    """Violations per check and target, stored as this run's version of ``quality.run_quality_checks``."""
    bronze, silver = _layers(spark, source_dir, as_of)
    wh = Warehouse(spark, root or scratch_path(spark, "warehouse"))
    run_id = new_run_id()
    summary = quality.run_quality_checks(bronze, silver, run_date(as_of))
    timed_store(wh, "quality", "run_quality_checks", lambda: summary, run_id)
    return wh.read("quality", "run_quality_checks")


def dimension_fanout_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.dimension_fanout_keys(_layers(spark, source_dir)[1])


def schema_violations(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.schema_violations(bronze_layer(spark, source_dir))


def duplicate_sales_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.duplicate_sales_lines(read_raw(spark, source_dir, "crm_sales_details"))


def column_profile(spark: SparkSession, source_dir: str, table: str = "crm_sales_details") -> DataFrame:
    """Columns of one raw table (any of the six extracts or ``extract_lines``) with NULL counts."""
    df = read_extract_lines(spark, source_dir) if table == "extract_lines" else read_raw(spark, source_dir, table)
    return quality.column_profile(df)


def customers_by_period(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distinct buying customers per month, quarter and year, from one pass over the lines."""
    months = distinct.monthly_keys(star_from_raw(spark, source_dir).totals(CUSTOMER, "month"))
    return distinct.distinct_by_period(materialize(months, "monthly_keys"))


def customer_cohorts(spark: SparkSession, source_dir: str) -> DataFrame:
    return orders.customer_cohorts(star_from_raw(spark, source_dir).fact_sales)


def shipping_performance(spark: SparkSession, source_dir: str) -> DataFrame:
    s = star_from_raw(spark, source_dir)
    return orders.shipping_performance(s.fact_sales, s.dim_customers)


def forecast_product_demand(spark: SparkSession, source_dir: str, from_month: str = "2023-01-01") -> DataFrame:
    return orders.forecast_product_demand(silver_sales(spark, source_dir), from_month)


def forecast_customer_value(spark: SparkSession, source_dir: str, from_date: str = "2023-01-01") -> DataFrame:
    return customers.forecast_value(silver_sales(spark, source_dir), from_date)


def recommend_products(spark: SparkSession, source_dir: str, from_date: str = "2023-01-01", n: int = 10) -> DataFrame:
    return customers.recommend_products(silver_sales(spark, source_dir), from_date, n)


def find_duplicate_customers(spark: SparkSession, source_dir: str, as_of: dt.date | str | None = None) -> DataFrame:
    return customers.find_duplicates(star_from_raw(spark, source_dir, as_of).dim_customers)


def products_bought_together(spark: SparkSession, source_dir: str) -> DataFrame:
    return orders.products_bought_together(read_raw(spark, source_dir, "crm_sales_details"))


def reconcile_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    return orders.reconcile_sales(read_raw(spark, source_dir, "crm_sales_details"), star_from_raw(spark, source_dir).fact_sales)


def late_lines_by_month(spark: SparkSession, source_dir: str) -> DataFrame:
    return orders.late_lines_by_month(read_extract_lines(spark, source_dir))


# --- delivered files -------------------------------------------------------


def ingest_sales_files(
    spark: SparkSession, source_dir: str, root: str | None = None, max_rejects_per_file: int | None = None
) -> DataFrame:
    """Stores the good lines of every sales delivery, quarantines the rest and logs each delivery."""
    wh = Warehouse(spark, root or scratch_path(spark, "warehouse"))
    return incremental.ingest_sales_files_job(wh, read_extract_lines(spark, source_dir), max_rejects_per_file)


def quarantine_rejected_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    return extracts.quarantine_rejected_lines(read_extract_lines(spark, source_dir))


def quarantine_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    return extracts.quarantine_summary(read_extract_lines(spark, source_dir))


def delivery_lateness(spark: SparkSession, source_dir: str) -> DataFrame:
    return extracts.delivery_lateness(read_extract_lines(spark, source_dir))


# --- load and refresh jobs ---------------------------------------------------
# Each call stores its tables in a fresh warehouse folder under the session's
# shared checkpoint folder; pass ``root`` to load into a chosen warehouse.


def load_bronze(
    spark: SparkSession, source_dir: str, root: str | None = None, fmt: str = "parquet", max_rejected: int | None = 0
) -> DataFrame:
    return warehouse.load_bronze(spark, source_dir, root or scratch_path(spark, "warehouse"), fmt, max_rejected)


def load_silver(spark: SparkSession, source_dir: str, root: str | None = None, as_of: dt.date | str | None = None) -> DataFrame:
    root = root or scratch_path(spark, "warehouse")
    warehouse.load_bronze(spark, source_dir, root)
    return warehouse.load_silver(spark, root, as_of)


def build_star(spark: SparkSession, source_dir: str, root: str | None = None, as_of: dt.date | str | None = None) -> DataFrame:
    root = root or scratch_path(spark, "warehouse")
    warehouse.load_bronze(spark, source_dir, root)
    warehouse.load_silver(spark, root, as_of)
    return warehouse.build_star(spark, root)


def refresh_warehouse(spark: SparkSession, source_dir: str, root: str | None = None, as_of: dt.date | str | None = None) -> DataFrame:
    return warehouse.refresh_warehouse(spark, source_dir, root or scratch_path(spark, "warehouse"), as_of)


def load_run_log(spark: SparkSession, source_dir: str, root: str | None = None, as_of: dt.date | str | None = None) -> DataFrame:
    """Refreshes the warehouse and returns its run log: rows, seconds and status per stored table."""
    root = root or scratch_path(spark, "warehouse")
    warehouse.refresh_warehouse(spark, source_dir, root, as_of)
    return Warehouse(spark, root).run_log().select("run_id", "layer", "table_name", "rows", "seconds", "status", "error")


def load_checks(spark: SparkSession, source_dir: str, root: str | None = None, as_of: dt.date | str | None = None) -> DataFrame:
    """Refreshes the warehouse and returns the violations counted while its tables were written."""
    root = root or scratch_path(spark, "warehouse")
    warehouse.refresh_warehouse(spark, source_dir, root, as_of)
    return Warehouse(spark, root).read("quality", "load_checks")


def table_inventory(spark: SparkSession, source_dir: str, root: str | None = None, as_of: dt.date | str | None = None) -> DataFrame:
    root = root or scratch_path(spark, "warehouse")
    warehouse.refresh_warehouse(spark, source_dir, root, as_of)
    return warehouse.table_inventory(spark, root)


# --- incremental jobs over delivered files -----------------------------------


def append_sales_deliveries(spark: SparkSession, source_dir: str, root: str | None = None) -> DataFrame:
    """Stores silver sales, applies every pending sales file once, returns the resulting table."""
    wh = Warehouse(spark, root or scratch_path(spark, "warehouse"))
    if wh.current_version("silver", "crm_sales_details") is None:
        timed_store(wh, "silver", "crm_sales_details", lambda: silver_sales(spark, source_dir), new_run_id())
    appender = incremental.SalesAppender(wh)
    appender.apply(read_extract_lines(spark, source_dir))
    return appender.table()


def upsert_customer_deliveries(spark: SparkSession, source_dir: str, root: str | None = None) -> DataFrame:
    """Starts from silver customers, merges every pending customer delivery, returns the merged table."""
    wh = Warehouse(spark, root or scratch_path(spark, "warehouse"))
    merger = incremental.CustomerMerger(wh)
    merger.initialise(silver_customers(spark, source_dir))
    merger.apply(read_extract_lines(spark, source_dir))
    return merger.table()


def compact_warehouse(
    spark: SparkSession, source_dir: str, root: str | None = None, target_bytes: int = compaction.TARGET_BYTES,
    min_age: dt.timedelta = compaction.MIN_AGE, runs: int = 4,
) -> DataFrame:
    """Applies sales and customer deliveries in several runs, as they came in, then merges the small files they left."""
    wh = Warehouse(spark, root or scratch_path(spark, "warehouse"))
    if wh.current_version("silver", "crm_sales_details") is None:
        timed_store(wh, "silver", "crm_sales_details", lambda: silver_sales(spark, source_dir), new_run_id())
    sales, merger = incremental.SalesAppender(wh), incremental.CustomerMerger(wh)
    merger.initialise(silver_customers(spark, source_dir))
    lines = read_extract_lines(spark, source_dir)
    ends = lines.agg(F.percentile_approx("delivered_at", [n / runs for n in range(1, runs)])).first()[0] or []
    for arrived in [*(lines.where(F.col("delivered_at") <= F.lit(end)) for end in ends), lines]:
        sales.apply(arrived)
        merger.apply(arrived)
    return compaction.compact_tables(wh, target_bytes, min_age)


def refresh_fact_months(spark: SparkSession, source_dir: str, root: str | None = None, as_of: dt.date | str | None = None) -> DataFrame:
    """Builds the star, stores the fact by month, appends delivered sales and rewrites the months they touch."""
    root = root or scratch_path(spark, "warehouse")
    wh = Warehouse(spark, root)
    if wh.current_version("gold", "fact_sales") is None:
        warehouse.refresh_warehouse(spark, source_dir, root, as_of)
    months = incremental.FactMonthRefresher(wh)
    months.initialise()
    incremental.SalesAppender(wh).apply(read_extract_lines(spark, source_dir))
    months.apply()
    return months.table()


def refresh_from_deliveries(
    spark: SparkSession, source_dir: str, root: str | None = None, as_of: dt.date | str | None = None
) -> DataFrame:
    """Brings the warehouse up to date with delivered sales and customer files; returns the customer report."""
    root = root or scratch_path(spark, "warehouse")
    if Warehouse(spark, root).current_version("gold", "report_customers") is None:
        warehouse.refresh_warehouse(spark, source_dir, root, as_of)
    return warehouse.refresh_from_deliveries(spark, read_extract_lines(spark, source_dir), root, as_of)


# --- streaming ----------------------------------------------------------------
# Each call streams the folder's delivered lines to completion (available-now
# trigger) into a fresh folder, then returns the stream's table.


def _lines_glob(source_dir: str) -> str:
    return f"{source_dir.rstrip('/')}/extract_lines*.parquet"


def stream_sales_ingest(spark: SparkSession, source_dir: str, root: str | None = None) -> DataFrame:
    stream = SalesStream(spark, root or scratch_path(spark, "stream"))
    stream.start(delivered_lines_stream(spark, _lines_glob(source_dir))).awaitTermination()
    return stream.table()


def stream_monthly_sales(spark: SparkSession, source_dir: str, root: str | None = None) -> DataFrame:
    stream = SalesStream(spark, root or scratch_path(spark, "stream"))
    stream.start(delivered_lines_stream(spark, _lines_glob(source_dir))).awaitTermination()
    return stream.stored_monthly()


def stream_customer_changes(spark: SparkSession, source_dir: str, root: str | None = None) -> DataFrame:
    stream = CustomerChangeStream(spark, root or scratch_path(spark, "stream"))
    stream.initialise(silver_customers(spark, source_dir))
    stream.start(delivered_lines_stream(spark, _lines_glob(source_dir))).awaitTermination()
    return stream.table()
