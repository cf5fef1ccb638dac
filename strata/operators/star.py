"""Silver to gold: customer and product dimensions and the sales fact.

Dimension keys are dense and ordered (see :mod:`strata.operators.keys`) and
computed once per build; the fact swaps business keys for them with two left
joins, keeping every sales line.  Business keys are compared ignoring case
and trailing spaces.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Mapping
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.functions import match_key
from strata.operators.joins import left_lookup, number_lookup
from strata.operators.keys import dense_keys
from strata.session import materialize, warn_if_skew_handling_off

CUSTOMER_KEY_ORDER = [
    "customer_id", "customer_number", "first_name", "last_name", "country",
    "gender", "marital_status", "birthdate", "create_date",
]
PRODUCT_KEY_ORDER = [
    "start_date", "product_number", "product_id", "product_name", "category_id",
    "category", "subcategory", "maintenance", "cost", "product_line",
]


def resolve_gender(crm: str, erp: str) -> F.Column:
    """CRM gender unless it is 'n/a'; then the ERP gender; then 'n/a'."""
    return F.when(F.col(crm) != "n/a", F.col(crm)).otherwise(F.coalesce(F.col(erp), F.lit("n/a")))


def customer_rows(customers: DataFrame, erp_customers: DataFrame, erp_locations: DataFrame) -> DataFrame:
    """Customer dimension rows before numbering: CRM left-joined to ERP details and location."""
    c = customers.select(
        "cst_id", "cst_key", "cst_firstname", "cst_lastname", "cst_marital_status", "cst_gndr",
        "cst_create_date", match_key("cst_key").alias("_k"),
    )
    e = erp_customers.select(match_key("cid").alias("_ek"), "bdate", "gen")
    loc = erp_locations.select(match_key("cid").alias("_lk"), "cntry")
    spread = ["cst_id", "cst_key"]
    joined = left_lookup(left_lookup(c, "_k", e, "_ek", spread), "_k", loc, "_lk", spread)
    return joined.select(
        F.col("cst_id").alias("customer_id"),
        F.col("cst_key").alias("customer_number"),
        F.col("cst_firstname").alias("first_name"),
        F.col("cst_lastname").alias("last_name"),
        F.col("cntry").alias("country"),
        resolve_gender("cst_gndr", "gen").alias("gender"),
        F.col("cst_marital_status").alias("marital_status"),
        F.col("bdate").alias("birthdate"),
        F.col("cst_create_date").alias("create_date"),
    )


def dim_customers(customers: DataFrame, erp_customers: DataFrame, erp_locations: DataFrame) -> DataFrame:
    """Customer dimension numbered 1..n by customer id (remaining columns break ties)."""
    rows = customer_rows(customers, erp_customers, erp_locations)
    return dense_keys(rows, [F.col(c).asc_nulls_first() for c in CUSTOMER_KEY_ORDER], "customer_key", "dim_customers")


def current_versions(products: DataFrame) -> DataFrame:
    """Product versions still open: no end date."""
    return products.where(F.col("prd_end_dt").isNull())


def product_rows(products: DataFrame, categories: DataFrame) -> DataFrame:
    """Current product versions left-joined to their subcategory, before numbering."""
    current = current_versions(products).select(
        "prd_id", "cat_id", "prd_key", "prd_nm", "prd_cost", "prd_line", "prd_start_dt",
        match_key("cat_id").alias("_k"),
    )
    cats = categories.select(match_key("id").alias("_ck"), "cat", "subcat", "maintenance")
    joined = current.join(cats, F.col("_k") == F.col("_ck"), "left")
    return joined.select(
        F.col("prd_id").alias("product_id"),
        F.col("prd_key").alias("product_number"),
        F.col("prd_nm").alias("product_name"),
        F.col("cat_id").alias("category_id"),
        F.col("cat").alias("category"),
        F.col("subcat").alias("subcategory"),
        F.col("maintenance"),
        F.col("prd_cost").alias("cost"),
        F.col("prd_line").alias("product_line"),
        F.col("prd_start_dt").alias("start_date"),
    )


def dim_products(products: DataFrame, categories: DataFrame) -> DataFrame:
    """Product dimension numbered 1..n by start date, then product number."""
    rows = product_rows(products, categories)
    return dense_keys(rows, [F.col(c).asc_nulls_first() for c in PRODUCT_KEY_ORDER], "product_key", "dim_products")


def fact_sales(sales: DataFrame, dim_products: DataFrame, dim_customers: DataFrame) -> DataFrame:
    """Sales lines with surrogate keys; unmatched lines keep NULL keys.

    Only the two narrow key maps are joined.  A business key on several
    dimension rows repeats the line once per match.  Customer ids are numbers
    and their keys follow the same order, so lines need no shuffle to find them (see
    :func:`strata.operators.joins.number_lookup`).  Where a lookup does shuffle lines,
    those with a NULL business key are spread over many partitions instead of
    one, and a hot product or customer is split by adaptive skew-join handling.
    """
    warn_if_skew_handling_off(sales.sparkSession)
    lines = left_lookup(sales_lines(sales), PRODUCT.line_key, _key_map(dim_products, PRODUCT), "_key", LINE_SPREAD).drop("_key")
    lines = number_lookup(lines, CUSTOMER.line_key, dim_customers, CUSTOMER.business_key, CUSTOMER.surrogate_key, LINE_SPREAD)
    return lines.select(
        "order_number", "product_key", "customer_key", "order_date", "shipping_date", "due_date",
        "sales_amount", "quantity", "price",
    )


@dataclass(frozen=True)
class Dimension:
    """How sales lines find a dimension's rows."""

    line_key: str
    business_key: str
    compared_as: Callable[[str], Column]
    surrogate_key: str


PRODUCT = Dimension("_product", "product_number", match_key, "product_key")
CUSTOMER = Dimension("_customer", "customer_id", F.col, "customer_key")

#: Columns that spread lines without a business key over tasks.
LINE_SPREAD = ["order_number", "_product", "_customer", "order_date", "sales_amount", "quantity", "price"]


def sales_lines(sales: DataFrame) -> DataFrame:
    """Cleansed sales lines under the fact's column names, with ``_product`` and ``_customer`` to look up."""
    return sales.select(
        F.col("sls_ord_num").alias("order_number"),
        match_key("sls_prd_key").alias("_product"),
        F.col("sls_cust_id").alias("_customer"),
        F.col("sls_order_dt").alias("order_date"),
        F.col("sls_ship_dt").alias("shipping_date"),
        F.col("sls_due_dt").alias("due_date"),
        F.col("sls_sales").alias("sales_amount"),
        F.col("sls_quantity").alias("quantity"),
        F.col("sls_price").alias("price"),
    )


def _key_map(rows: DataFrame, dimension: Dimension) -> DataFrame:
    return rows.select(dimension.compared_as(dimension.business_key).alias("_key"), dimension.surrogate_key).where(F.col("_key").isNotNull())


class Star:
    """The gold star over the six silver tables (keyed by source table name).

    Each part is built when first asked for.  ``customers`` and ``products``
    are the dimensions' rows without surrogate keys, for questions that need
    none; the fact stays lazy, so a query reads only the columns it uses.

    Most measures need no fact.  ``lines`` has its lines without keys, and
    ``totals`` sums them for each product or customer before any key is looked
    up, so only the sums are shuffled.
    """

    def __init__(self, silver: Mapping[str, DataFrame], as_of: dt.date | str | None = None):
        self._silver, self.as_of = silver, as_of
        self._repeated: dict[Dimension, DataFrame | None] = {}

    @cached_property
    def customers(self) -> DataFrame:
        return customer_rows(*(self._silver[t] for t in ("crm_cust_info", "erp_cust_az12", "erp_loc_a101")))

    @cached_property
    def products(self) -> DataFrame:
        return product_rows(self._silver["crm_prd_info"], self._silver["erp_px_cat_g1v2"])

    @cached_property
    def dim_customers(self) -> DataFrame:
        return dim_customers(*(self._silver[t] for t in ("crm_cust_info", "erp_cust_az12", "erp_loc_a101")))

    @cached_property
    def dim_products(self) -> DataFrame:
        return dim_products(self._silver["crm_prd_info"], self._silver["erp_px_cat_g1v2"])

    @cached_property
    def fact_sales(self) -> DataFrame:
        return fact_sales(self._silver["crm_sales_details"], self.dim_products, self.dim_customers)

    def _repeats(self, dimension: Dimension) -> DataFrame | None:
        """Business keys on several rows of a dimension, with their number, or None: the fact has such lines as often."""
        if dimension not in self._repeated:
            rows = self.products if dimension is PRODUCT else self.customers
            key = dimension.compared_as(dimension.business_key).alias("_key")
            counts = rows.groupBy(key).agg(F.count("*").cast("int").alias("_times")).where("_times > 1 AND _key IS NOT NULL")
            counts = materialize(counts, "repeated_keys")
            self._repeated[dimension] = None if counts.isEmpty() else counts
        return self._repeated[dimension]

    def _lines(self, *repeated_for: Dimension) -> DataFrame:
        """Sales lines, repeated as looking up these dimensions would."""
        lines = sales_lines(self._silver["crm_sales_details"])
        for dimension in repeated_for:
            if (repeats := self._repeats(dimension)) is not None:
                found = left_lookup(lines, dimension.line_key, repeats, "_key", LINE_SPREAD)
                times = F.explode(F.when(F.col("_times").isNull(), F.array(F.lit(1))).otherwise(F.sequence(F.lit(1), "_times")))
                lines = found.withColumn("_time", times).drop("_key", "_times", "_time")
        return lines

    @cached_property
    def lines(self) -> DataFrame:
        """The fact's lines without surrogate keys: no line is looked up or shuffled."""
        return self._lines(PRODUCT, CUSTOMER).drop("_product", "_customer")

    def totals(self, dimension: Dimension, period: str | None = None, by: tuple[str, ...] = ()) -> DataFrame:
        """Sales and units for each surrogate key of one dimension, NULL for lines that match none.

        With a ``period`` ('month' or 'year') also by its first day, as
        ``order_date``, and by more columns of the fact.  Sums over these rows
        equal sums over the fact's lines.
        """
        lines = self._lines(CUSTOMER if dimension is PRODUCT else PRODUCT)
        if period:
            lines, by = lines.withColumn("order_date", F.trunc("order_date", period)), ("order_date", *by)
        sums = lines.groupBy(dimension.line_key, *by).agg(F.sum("sales_amount").alias("sales_amount"), F.sum("quantity").alias("quantity"))
        rows = self.dim_products if dimension is PRODUCT else self.dim_customers
        found = left_lookup(sums, dimension.line_key, _key_map(rows, dimension), "_key", [dimension.line_key, *by])
        return found.select(dimension.surrogate_key, *by, "sales_amount", "quantity")
