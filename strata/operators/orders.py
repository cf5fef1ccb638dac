"""How orders behave over time: cohorts, shipping, late deliveries, shared baskets, and reconciliation.

Sales lines are aggregated on their keys first; windows run on aggregated rows only.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from strata.functions import date_from_instant_utc, match_key, months_between_boundaries
from strata.operators import cleanse
from strata.operators.analyses import dated
from strata.session import materialize
from strata.sources import extracts


def customer_cohorts(fact: DataFrame) -> DataFrame:
    """Customers by the month of their first order: how many still buy in each later month, and for how much.

    Lines without a customer or an order date are left out, and so are months
    in which nobody of a cohort ordered.
    """
    month = F.trunc("order_date", "month").alias("month")
    active = dated(fact).where(F.col("customer_key").isNotNull()).groupBy("customer_key", month).agg(
        F.sum("sales_amount").alias("sales"))
    first = F.min("month").over(Window.partitionBy("customer_key"))
    per = (
        active.withColumn("cohort_month", first)
        .groupBy("cohort_month", months_between_boundaries("cohort_month", "month").alias("months_since_first"))
        .agg(F.count("*").alias("active_customers"), F.sum("sales").cast("bigint").alias("total_sales"))
    )
    # Everyone of a cohort is active in its month 0.
    everyone = F.max(F.when(F.col("months_since_first") == 0, F.col("active_customers"))).over(Window.partitionBy("cohort_month"))
    return per.withColumn("cohort_customers", everyone).select(
        "cohort_month", "months_since_first", "cohort_customers", "active_customers",
        (F.col("active_customers") / F.col("cohort_customers")).alias("retention"), "total_sales",
    )


def shipping_performance(fact: DataFrame, dim_customers: DataFrame) -> DataFrame:
    """Days to ship and lines shipped after their due date, per order month and customer country.

    Lines shipped before they were ordered are counted as invalid and enter no other measure.
    """
    days = F.datediff("shipping_date", "order_date")
    valid = days >= 0
    count = lambda condition: F.count_if(F.coalesce(condition, F.lit(False)))
    per_customer = dated(fact).groupBy(F.trunc("order_date", "month").alias("order_month"), "customer_key").agg(
        F.count("*").alias("total"), count(F.col("shipping_date").isNull()).alias("unshipped"), count(days < 0).alias("invalid"),
        count(valid & (F.col("shipping_date") > F.col("due_date"))).alias("overdue"), count(valid).alias("shipped"),
        F.sum(F.when(valid, days)).alias("days"), F.max(F.when(valid, days)).alias("longest"),
    )
    return (
        per_customer.join(dim_customers.select("customer_key", "country"), "customer_key", "left")
        .groupBy("order_month", "country")
        .agg(
            *(F.sum(c).cast("bigint").alias(f"{c}_lines") for c in ("total", "unshipped", "invalid", "overdue")),
            F.try_divide(F.sum("days"), F.sum("shipped")).cast("double").alias("avg_days_to_ship"),
            F.max("longest").cast("int").alias("max_days_to_ship"),
        )
    )


def late_lines_by_month(extract_lines: DataFrame) -> DataFrame:
    """Sales lines delivered after their order month closed, per order month and months of delay.

    Shows how far earlier months are restated by late files.  Only a file's
    first delivery counts.
    """
    lines = extracts.classify_sales_lines(extracts.first_deliveries(extract_lines)).where(F.col("reason").isNull())
    cleansed = lines.select("delivered_at", *cleanse.silver_sales_columns())
    late = months_between_boundaries("sls_order_dt", date_from_instant_utc("delivered_at"))
    return (
        cleansed.withColumn("months_late", late).where(F.col("months_late") >= 1)
        .groupBy(F.trunc("sls_order_dt", "month").alias("order_month"), "months_late")
        .agg(
            F.count("*").alias("late_lines"), F.sum("sls_sales").cast("bigint").alias("late_sales"),
            F.sum("sls_quantity").cast("bigint").alias("late_quantity"),
        )
    )


def products_bought_together(sales: DataFrame) -> DataFrame:
    """Pairs of products in the same order, and how much more often than by chance (``lift``).

    Takes raw sales lines.  Product keys compare ignoring case and trailing
    spaces, and a product counts once in an order.
    """
    baskets = materialize(
        sales.select(F.col("sls_ord_num").alias("order"), match_key("sls_prd_key").alias("product")).dropna().distinct(), "baskets")
    orders = baskets.select("order").distinct().count()
    held = baskets.groupBy("product").count()
    pairs = (
        baskets.withColumnRenamed("product", "product_a").join(baskets.withColumnRenamed("product", "product_b"), "order")
        .where(F.col("product_a") < F.col("product_b"))
        .groupBy("product_a", "product_b").agg(F.count("*").alias("orders_together"))
    )
    for side in ("a", "b"):
        pairs = pairs.join(held.select(F.col("product").alias(f"product_{side}"), F.col("count").alias(f"orders_{side}")), f"product_{side}")
    by_chance = F.col("orders_a").cast("double") * F.col("orders_b")
    return pairs.select(
        "product_a", "product_b", "orders_together", "orders_a", "orders_b",
        (F.col("orders_together").cast("double") * F.lit(orders) / by_chance).alias("lift"))


def reconcile_sales(raw_sales: DataFrame, fact: DataFrame) -> DataFrame:
    """Lines and sales per order month in the raw extract, after cleansing, and in the fact.

    Shows where a load repaired, multiplied or failed to match lines.  Lines
    without a valid order date have a row of their own.
    """
    raw = raw_sales.select(F.col("sls_sales").alias("raw_amount"), F.col("sls_price").alias("raw_price"), *cleanse.silver_sales_columns())
    repaired = ~(F.col("raw_amount").eqNullSafe(F.col("sls_sales")) & F.col("raw_price").eqNullSafe(F.col("sls_price")))
    before = raw.groupBy(F.trunc("sls_order_dt", "month").alias("order_month")).agg(
        F.count("*").alias("raw_lines"), F.sum("raw_amount").alias("raw_sales"), F.sum("sls_sales").alias("silver_sales"),
        F.count_if(repaired).alias("repaired_lines"))
    after = fact.groupBy(F.trunc("order_date", "month").alias("order_month")).agg(
        F.count("*").alias("fact_lines"), F.sum("sales_amount").alias("fact_sales"),
        F.count_if(F.col("product_key").isNull()).alias("lines_without_product"),
        F.count_if(F.col("customer_key").isNull()).alias("lines_without_customer"))
    measures = ["raw_lines", "fact_lines", "raw_sales", "silver_sales", "fact_sales", "repaired_lines",
                "lines_without_product", "lines_without_customer"]
    return before.unionByName(after, allowMissingColumns=True).groupBy("order_month").agg(
        *(F.coalesce(F.sum(c), F.lit(0)).cast("bigint").alias(c) for c in measures))


#: Months of sales that a product's usual demand is taken from, and full years that show the seasons.
LEVEL_MONTHS, SEASON_YEARS = 24, 3


def forecast_product_demand(silver_sales: DataFrame, from_month: str = "2023-01-01") -> DataFrame:
    """Units each product will sell in the twelve months from ``from_month``, beside what it did sell.

    The forecast is the product's mean monthly units, over 24 months or since
    its first line if that is later, times how that month of the year usually
    compares with the others over all products.  Only lines dated before
    ``from_month`` enter it.  ``actual_units`` and ``last_year_units`` let the
    forecast be compared with what came and with the year before.
    """
    start = F.lit(from_month).cast("date")
    ago = months_between_boundaries("sls_order_dt", start)
    monthly = (
        silver_sales.where(F.col("sls_order_dt").isNotNull() & F.col("sls_prd_key").isNotNull())
        .where(ago > -12)
        .groupBy(match_key("sls_prd_key").alias("product_number"), ago.alias("ago"))
        .agg(F.coalesce(F.sum("sls_quantity"), F.lit(0)).alias("units"))
    )
    # At most twelve rows: a month's share of all units, 1 where sales are even.
    seasons = (
        monthly.where(F.col("ago").between(1, 12 * SEASON_YEARS))
        .groupBy(F.pmod(-F.col("ago"), F.lit(12)).alias("step"))
        .agg(F.sum("units").alias("units"))
        .select("step", (F.col("units") / F.avg("units").over(Window.partitionBy())).alias("season"))
    )
    entry = F.when(F.col("ago") <= 12, F.struct("ago", "units"))
    products = (
        monthly.groupBy("product_number")
        .agg(
            F.max("ago").alias("age"),
            F.sum(F.when(F.col("ago").between(1, LEVEL_MONTHS), F.col("units"))).alias("sold"),
            F.map_from_entries(F.collect_list(entry)).alias("units"),
        )
        .where("age >= 1")
    )
    level = F.coalesce(F.col("sold"), F.lit(0)) / F.least("age", F.lit(LEVEL_MONTHS))
    units = lambda ago: F.coalesce(F.try_element_at("units", ago.cast("bigint")), F.lit(0)).cast("bigint")
    return (
        products.withColumn("step", F.explode(F.sequence(F.lit(0), F.lit(11))))
        .join(F.broadcast(seasons), "step", "left")
        .select(
            "product_number",
            F.add_months(start, F.col("step")).alias("month"),
            F.greatest(level * F.coalesce("season", F.lit(1.0)), F.lit(0.0)).alias("forecast_units"),
            units(-F.col("step")).alias("actual_units"),
            units(12 - F.col("step")).alias("last_year_units"),
        )
    )
