"""Customer and product reports: one row per customer or product with a dated sale.

Each report aggregates the dated fact on the surrogate key first (two exact
distinct counts, sums and date bounds), then joins the dimension's
attributes to the aggregated rows and derives bands, recency and ratios.
The fact is read several times, for the sums and for the distinct counts, so
it should be a stored table.
"""

from __future__ import annotations

import datetime as dt
from math import ceil

from pyspark.sql import Column, DataFrame, Observation, Window
from pyspark.sql import functions as F

from strata.functions import int_div, months_between_boundaries, round_half_away, years_between
from strata.operators.analyses import dated, segment_customers
from strata.operators.cleanse import as_of_column
from strata.session import materialize

#: What the reports read of the sales fact.
FACT_COLUMNS = ("order_number", "product_key", "customer_key", "order_date", "sales_amount", "quantity")

#: A key with more lines than this is counted by several tasks.
CROWDED = 1_000_000
#: Lines that a task sorts for the other keys, unless that takes more tasks than the session's shuffles have.
LINES_A_TASK = 250_000

#: Product performance thresholds on total sales.
HIGH_PERFORMER_SALES = 50000
MID_PERFORMER_SALES = 10000


def age_group(age: F.Column) -> F.Column:
    """Under 20, 20-29, 30-39, 40-49; anything else, unknown age included, 'Above 50'."""
    return (
        F.when(age < 20, F.lit("Under 20"))
        .when(age.between(20, 29), F.lit("20-29"))
        .when(age.between(30, 39), F.lit("30-39"))
        .when(age.between(40, 49), F.lit("40-49"))
        .otherwise(F.lit("Above 50"))
    )


def _ratio(total: str, den: str, zero_value: F.Column) -> F.Column:
    return F.when(F.col(den) == 0, zero_value).otherwise(int_div(F.col(total), F.col(den)))


def _per_key(lines: DataFrame, key: str, distinct: dict[str, str], *measures: Column) -> DataFrame:
    """``measures`` of the lines of each ``key``, and how many different values some columns have.

    ``distinct`` names each count and its column.  Lines meet the others of
    their key in one task, with the counted columns only, and are sorted there to
    count the first line of each value.  So they are shuffled once for all counts,
    and no task holds the lines it reads.  Keys with more than ``CROWDED`` lines are
    spread over tasks by the values instead, which shuffles them for each count.
    """
    values = lines.select(key, *distinct.values())
    seen = Observation()
    sums = lines.groupBy(key).agg(*measures, F.count("*").alias("_lines")).observe(seen, F.sum("_lines").alias("lines"))
    sums = materialize(sums, "sums_per_key")
    crowded = sums.where(F.col("_lines") > CROWDED).select(F.col(key).alias("_crowded"))
    counts = []
    if not crowded.isEmpty():
        same = F.col(key).eqNullSafe(F.col("_crowded"))
        for name, column in distinct.items():
            pairs = values.join(F.broadcast(crowded), same, "left_semi").select(key, column).where(F.col(column).isNotNull()).distinct()
            counts.append(pairs.groupBy(key).agg(F.count("*").alias(name)))
        values = values.join(F.broadcast(crowded), same, "left_anti")
    # Left to itself, Spark joins partitions up to a compressed size, however many lines that is.
    most = int(lines.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    together = values.repartition(max(1, min(most, ceil((seen.get["lines"] or 0) / LINES_A_TASK))), key)
    for name, column in distinct.items():
        place = F.row_number().over(Window.partitionBy(key, column).orderBy(column))
        together = together.withColumn(name, (place == 1) & F.col(column).isNotNull())
    counts.append(together.groupBy(key).agg(*(F.count_if(name).alias(name) for name in distinct)))
    rows = sums.drop("_lines")
    summed = [name for name in rows.columns if name != key]
    for count in counts:
        rows = rows.unionByName(count, allowMissingColumns=True)
    # Each key has one row with its sums, and one with each count or with all.
    return rows.groupBy(key).agg(*(F.max(name).alias(name) for name in summed), *(F.coalesce(F.sum(name), F.lit(0)).alias(name) for name in distinct))


def report_customers(fact: DataFrame, dim_customers: DataFrame, as_of: dt.date | str | None = None) -> DataFrame:
    """Customer report: age band, order totals, recency, lifespan, segment and spend ratios."""
    day = as_of_column(as_of)
    per = _per_key(
        dated(fact), "customer_key", {"total_orders": "order_number", "total_products": "product_key"},
        F.sum("sales_amount").cast("bigint").alias("total_sales"),
        F.sum("quantity").cast("bigint").alias("total_quantity"),
        F.min("order_date").alias("_first"),
        F.max("order_date").alias("last_order_date"),
    )
    attrs = dim_customers.select("customer_key", "customer_number", "first_name", "last_name", "birthdate")
    joined = per.join(attrs, "customer_key", "left")
    age = years_between("birthdate", day)
    lifespan = months_between_boundaries("_first", "last_order_date")
    base = joined.select(
        "customer_key",
        "customer_number",
        F.concat_ws("", F.col("first_name"), F.lit(" "), F.col("last_name")).alias("customer_name"),
        age.alias("age"),
        "total_orders",
        "total_sales",
        "total_quantity",
        "total_products",
        "last_order_date",
        months_between_boundaries("last_order_date", day).alias("recency"),
        lifespan.alias("lifespan"),
    )
    return base.select(
        "customer_key", "customer_number", "customer_name", "age",
        age_group(F.col("age")).alias("age_group"),
        "total_orders", "total_sales", "total_quantity", "total_products", "last_order_date",
        "recency", "lifespan",
        segment_customers(F.col("lifespan"), F.col("total_sales")).alias("customer_segment"),
        _ratio("total_sales", "total_orders", F.lit(0).cast("bigint")).alias("avg_order_value"),
        _ratio("total_sales", "lifespan", F.col("total_sales")).alias("average_monthly_spend"),
    )


def product_segment(total_sales: F.Column) -> F.Column:
    return (
        F.when(total_sales > HIGH_PERFORMER_SALES, F.lit("High Performer"))
        .when(total_sales >= MID_PERFORMER_SALES, F.lit("Mid Performer"))
        .otherwise(F.lit("Low Performer"))
    )


def report_products(fact: DataFrame, dim_products: DataFrame, as_of: dt.date | str | None = None) -> DataFrame:
    """Product report: recency, performance segment, lifespan, counts and price and revenue ratios."""
    day = as_of_column(as_of)
    unit_price = F.when(F.col("quantity") != 0, F.col("sales_amount") / F.col("quantity"))
    per = _per_key(
        dated(fact), "product_key", {"total_orders": "order_number", "total_customers": "customer_key"},
        F.max("order_date").alias("last_sales_date"),
        F.min("order_date").alias("_first"),
        F.sum("sales_amount").cast("bigint").alias("total_sales"),
        F.sum("quantity").cast("bigint").alias("total_quantity"),
        F.avg(unit_price).alias("_avg_price"),
    )
    attrs = dim_products.select("product_key", "product_name", "category", "subcategory", "cost")
    joined = per.join(attrs, "product_key", "left").withColumn(
        "lifespan", months_between_boundaries("_first", "last_sales_date")
    )
    return joined.select(
        "product_key", "product_name", "category", "subcategory", "cost", "last_sales_date",
        months_between_boundaries("last_sales_date", day).alias("recency_in_months"),
        product_segment(F.col("total_sales")).alias("product_segment"),
        "lifespan", "total_orders", "total_customers", "total_sales", "total_quantity",
        round_half_away("_avg_price", 1).alias("avg_selling_price"),
        _ratio("total_sales", "total_orders", F.lit(0).cast("bigint")).alias("avg_order_value"),
        _ratio("total_sales", "lifespan", F.col("total_sales")).alias("average_monthly_revenue"),
    )


def customer_report_rollup(report: DataFrame) -> DataFrame:
    """The customer report rolled up by segment and age band: customers, sales, orders and the
    whole-number average order value and sales per customer of each cell.  Sales of unknown
    customers count in the totals, not in sales per customer."""
    per = report.groupBy("customer_segment", "age_group").agg(
        F.count("customer_key").alias("customers"),
        F.sum("total_sales").cast("bigint").alias("total_sales"),
        F.sum("total_orders").cast("bigint").alias("total_orders"),
        F.sum(F.when(F.col("customer_key").isNotNull(), F.col("total_sales"))).cast("bigint").alias("_known_sales"),
    )
    return per.select(
        "customer_segment", "age_group", "customers", "total_sales", "total_orders",
        int_div("total_sales", "total_orders").alias("avg_order_value"),
        int_div("_known_sales", "customers").alias("sales_per_customer"),
    ).orderBy("customer_segment", "age_group")
