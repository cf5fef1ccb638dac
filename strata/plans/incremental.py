"""Incremental jobs over delivered CSV files: append sales, merge customers, refresh fact months.

Each job writes its new folders beside the old ones.  Then one record switches
readers to them and notes the deliveries as applied, both at once, so a job
stopped at any point and started again neither doubles nor loses a file.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from strata import schemas
from strata.operators import cleanse
from strata.operators.erasure import without_erased
from strata.operators.star import fact_sales
from strata.plans.storage import Warehouse, new_run_id
from strata.session import materialize
from strata.sources import extracts

SALES_COLUMNS = [f.name for f in schemas.SILVER["crm_sales_details"].fields if f.name != "dwh_create_date"]
CUSTOMER_COLUMNS = schemas.BRONZE["crm_cust_info"].fieldNames()
FACT_COLUMNS = schemas.GOLD["fact_sales"].fieldNames()

#: Silver sales with the file and line they were delivered in, NULL for those of the extract.
DELIVERED_SALES = StructType(
    [f for f in schemas.SILVER["crm_sales_details"].fields if f.name != "dwh_create_date"]
    + [StructField("source_file", StringType()), StructField("source_line", LongType())]
)


def _applied(wh: Warehouse, table: str) -> DataFrame | None:
    return wh.read("silver_applied", table) if wh.parts("silver_applied", table) else None


def _record_applied(wh: Warehouse, table: str, deliveries: DataFrame, batch: str, parts: list[str]) -> None:
    """Switch a silver table to ``parts`` and note the deliveries it holds now."""
    wh.write("silver_applied", table, deliveries.withColumn("applied_at", F.current_timestamp()), batch)
    applied = [*wh.parts("silver_applied", table), f"run={batch}"]
    wh.switch({("silver", table): parts, ("silver_applied", table): applied})
    wh.publish(("silver", table))


# --- sales ------------------------------------------------------------------


def cleansed_delivered_sales(good_lines: DataFrame) -> DataFrame:
    """Good delivered sales lines cleansed by the silver rules, with their source."""
    return good_lines.select(
        F.col("file_name").alias("source_file"), F.col("line_no").alias("source_line"), *cleanse.silver_sales_columns()
    )


def append_sales_deliveries(silver_sales: DataFrame, extract_lines: DataFrame) -> DataFrame:
    """Final rows, computed in one pass: silver sales plus every file's first delivery, once."""
    base = silver_sales.select(
        *SALES_COLUMNS, F.lit(None).cast("string").alias("source_file"), F.lit(None).cast("bigint").alias("source_line")
    )
    # The first delivery counts even if all its lines are rejected.
    delivered = cleansed_delivered_sales(extracts.ingest_sales_files(extracts.first_deliveries(extract_lines)))
    return base.unionByName(delivered.select(*SALES_COLUMNS, "source_file", "source_line"))


class SalesAppender:
    """Applies pending sales files to the stored silver sales table.

    Each batch adds one folder to the table; rejected lines go to
    ``quarantine/sales/batch=...``.
    """

    TABLE = "crm_sales_details"

    def __init__(self, wh: Warehouse):
        self.wh = wh

    def pending(self, extract_lines: DataFrame) -> DataFrame:
        """First delivery of every sales file not applied yet: (file_name, delivered_at)."""
        files = extract_lines.where(F.col("file_name").contains(extracts.SALES_FILES))
        first = files.groupBy("file_name").agg(F.min("delivered_at").alias("delivered_at"))
        done = _applied(self.wh, self.TABLE)
        return first if done is None else first.join(done.select("file_name"), "file_name", "left_anti")

    def apply(self, extract_lines: DataFrame) -> int:
        """Apply every pending file as one batch; returns the number of files applied."""
        # Freeze the set of files this batch applies, so the log names exactly what was written.
        todo = materialize(self.pending(extract_lines), "sales_pending")
        count = todo.count()
        if not count:
            return 0
        batch = new_run_id()
        lines = extract_lines.join(todo, ["file_name", "delivered_at"], "left_semi")
        classified = extracts.classify_sales_lines(lines)
        good = without_erased(self.TABLE, cleansed_delivered_sales(classified.where(F.col("reason").isNull())), self.wh.erased())
        stamped = good.select(*SALES_COLUMNS, cleanse.load_time_column(None).alias("dwh_create_date"), "source_file", "source_line")
        self.wh.write("silver", self.TABLE, stamped, batch)
        classified.where(F.col("reason").isNotNull()).select(
            "file_name", "delivered_at", "line_no", "line", "reason"
        ).write.mode("overwrite").parquet(f"{self.wh.root}/quarantine/sales/batch={batch}")
        _record_applied(self.wh, self.TABLE, todo, batch, [*self.wh.parts("silver", self.TABLE), f"run={batch}"])
        return count

    def table(self) -> DataFrame:
        return self.wh.read("silver", self.TABLE, schema=DELIVERED_SALES)


def ingest_sales_files_job(wh: Warehouse, extract_lines: DataFrame, max_rejects_per_file: int | None = None) -> DataFrame:
    """Parse every sales delivery, quarantine rejected lines and log each delivery.

    A delivery with more than ``max_rejects_per_file`` rejected lines fails
    as a whole: none of its lines is stored and its log row says so.  Good
    lines go to ``ingest/sales/batch=...``, rejects to
    ``quarantine/ingest/batch=...`` and one row per delivery (good and
    rejected counts, status) to ``_log/ingest``.  Returns the stored good lines.
    """
    batch = new_run_id()
    classified = extracts.classify_sales_lines(extract_lines)
    per_delivery = materialize(
        classified.groupBy("file_name", "delivered_at").agg(
            F.count(F.when(F.col("reason").isNull(), 1)).alias("good_lines"),
            F.count(F.when(F.col("reason").isNotNull(), 1)).alias("rejected_lines"),
        ),
        "ingest_deliveries",
    )
    limit = F.lit(max_rejects_per_file) if max_rejects_per_file is not None else None
    failed = per_delivery.where(F.col("rejected_lines") > limit) if limit is not None else per_delivery.limit(0)
    names = schemas.BRONZE["crm_sales_details"].fieldNames()
    good = classified.where(F.col("reason").isNull()).join(
        failed.select("file_name", "delivered_at"), ["file_name", "delivered_at"], "left_anti"
    )
    out = f"{wh.root}/ingest/sales/batch={batch}"
    good.select("file_name", "delivered_at", "line_no", *names).write.mode("overwrite").parquet(out)
    classified.where(F.col("reason").isNotNull()).select(
        "file_name", "delivered_at", "line_no", "line", "reason"
    ).write.mode("overwrite").parquet(f"{wh.root}/quarantine/ingest/batch={batch}")
    status = F.when(F.col("rejected_lines") > limit, F.lit("failed")) if limit is not None else F.lit(None)
    per_delivery.select(
        F.lit(batch).alias("batch"), "file_name", "delivered_at", "good_lines", "rejected_lines",
        F.coalesce(status, F.lit("ok")).alias("status"),
    ).write.mode("append").parquet(f"{wh.root}/_log/ingest")
    return wh.spark.read.parquet(out)


# --- customers ----------------------------------------------------------------


def cleansed_delivered_customers(good_lines: DataFrame) -> DataFrame:
    """Good delivered customer lines with an id, cleansed as silver customers are."""
    return good_lines.where(F.col("cst_id").isNotNull()).select(
        "cst_id",
        "cst_key",
        cleanse.trim_spaces("cst_firstname").alias("cst_firstname"),
        cleanse.trim_spaces("cst_lastname").alias("cst_lastname"),
        cleanse.decode_marital_status().alias("cst_marital_status"),
        cleanse.decode_crm_gender().alias("cst_gndr"),
        "cst_create_date",
        "file_name",
        "delivered_at",
        "line_no",
    )


PROVENANCE = ["_src", "_at", "_line", "_file"]


def with_provenance(customers: DataFrame) -> DataFrame:
    """Existing customer rows: not delivered, no delivery time, line or file."""
    return customers.select(
        *CUSTOMER_COLUMNS, F.lit(0).alias("_src"), F.lit(None).cast("timestamp").alias("_at"),
        F.lit(None).cast("bigint").alias("_line"), F.lit(None).cast("string").alias("_file"),
    )


def candidates_with_provenance(candidates: DataFrame) -> DataFrame:
    return candidates.select(
        *CUSTOMER_COLUMNS, F.lit(1).alias("_src"), F.col("delivered_at").alias("_at"),
        F.col("line_no").alias("_line"), F.col("file_name").alias("_file"),
    )


def newest_versions(rows: DataFrame) -> DataFrame:
    """One row per id: latest create date (NULL loses), then delivered over existing, later
    delivery, higher line number, and the file name last for a reproducible result."""
    order = [
        F.col("cst_create_date").desc_nulls_last(), F.col("_src").desc(), F.col("_at").desc_nulls_last(),
        F.col("_line").desc_nulls_last(), F.col("_file").desc_nulls_last(),
    ]
    ranked = rows.withColumn("_rank", F.row_number().over(Window.partitionBy("cst_id").orderBy(*order)))
    return ranked.where(F.col("_rank") == 1).drop("_rank")


def upsert_customer_deliveries(silver_customers: DataFrame, extract_lines: DataFrame) -> DataFrame:
    """Final merged customers, computed in one pass over every delivery."""
    candidates = cleansed_delivered_customers(extracts.customer_deliveries(extract_lines))
    rows = with_provenance(silver_customers).unionByName(candidates_with_provenance(candidates))
    return newest_versions(rows).select(*CUSTOMER_COLUMNS)


class CustomerMerger:
    """Merges customer deliveries into the stored silver customer table.

    A merge writes the table anew.  Rows keep the delivery they came with, so
    merging the same deliveries twice, or in parts, gives the same rows.
    """

    TABLE = "crm_cust_info"

    def __init__(self, wh: Warehouse):
        self.wh = wh

    def initialise(self, silver_customers: DataFrame) -> None:
        if not self.wh.parts("silver", self.TABLE):
            self.wh.store("silver", self.TABLE, silver_customers, new_run_id())

    def pending(self, extract_lines: DataFrame) -> DataFrame:
        deliveries = (
            extract_lines.where(F.col("file_name").contains(extracts.CUSTOMER_FILES))
            .select("file_name", "delivered_at")
            .distinct()
        )
        done = _applied(self.wh, self.TABLE)
        return deliveries if done is None else deliveries.join(done, ["file_name", "delivered_at"], "left_anti")

    def apply(self, extract_lines: DataFrame) -> int:
        """Merge all pending deliveries (in one batch); returns how many were applied."""
        todo = materialize(self.pending(extract_lines), "customer_pending")
        count = todo.count()
        if not count:
            return 0
        lines = extract_lines.join(todo, ["file_name", "delivered_at"], "left_semi")
        classified = extracts.classify_customer_lines(lines)
        rejected = classified.where(F.col("reason").isNotNull()).select("file_name", "delivered_at", "line_no", "line", "reason")
        batch = new_run_id()
        rejected.write.mode("overwrite").parquet(f"{self.wh.root}/quarantine/customers/batch={batch}")
        self._write_merged(cleansed_delivered_customers(classified.where(F.col("reason").isNull())), batch)
        _record_applied(self.wh, self.TABLE, todo.select("file_name", "delivered_at"), batch, [f"run={batch}"])
        return count

    def merge(self, candidates: DataFrame) -> None:
        """Merge cleansed lines without noting their delivery, which may not be complete yet."""
        batch = new_run_id()
        self._write_merged(candidates, batch)
        self.wh.switch({("silver", self.TABLE): [f"run={batch}"]})
        self.wh.publish(("silver", self.TABLE))

    def _write_merged(self, candidates: DataFrame, batch: str) -> None:
        candidates = without_erased(self.TABLE, candidates, self.wh.erased())
        existing = self.wh.read("silver", self.TABLE)
        if "_src" not in existing.columns:
            existing = with_provenance(existing)
        merged = newest_versions(existing.select(*CUSTOMER_COLUMNS, *PROVENANCE).unionByName(candidates_with_provenance(candidates)))
        stamp = cleanse.load_time_column(None).alias("dwh_create_date")
        self.wh.write("silver", self.TABLE, merged.select(*CUSTOMER_COLUMNS, stamp, *PROVENANCE), batch)

    def table(self) -> DataFrame:
        return self.wh.read("silver", self.TABLE).select(*CUSTOMER_COLUMNS)


# --- fact months --------------------------------------------------------------


def _month_folder(month: dt.date | None) -> str:
    return f"order_month={month or '__HIVE_DEFAULT_PARTITION__'}"


class FactMonthRefresher:
    """Keeps ``gold.fact_by_month`` in step with the stored silver sales.

    The table has one folder for each order month; undated lines share one.
    New lines are keyed with the dimensions the table started with.  The months
    they fall in are written anew and switched to together with the note of
    which sales the table holds; other months stay as they are.
    """

    TABLE = "fact_by_month"
    DIMENSIONS = ("dim_products", "dim_customers")

    def __init__(self, wh: Warehouse):
        self.wh = wh

    def initialise(self) -> None:
        """Start from the stored fact, unless the table holds some of the current sales already."""
        held, sales = self.wh.parts("held_sales", self.TABLE), self.wh.parts("silver", "crm_sales_details")
        if held and set(held) <= set(sales):
            return
        held = self.wh.parts("held_sales", "fact_sales")
        if not set(held) <= set(sales):
            raise RuntimeError("the stored fact is older than the stored sales: build the star first")
        months = self._write(self.wh.read("gold", "fact_sales"))
        keys = {("keyed_with", name): self.wh.parts("gold", name) for name in self.DIMENSIONS}
        self.wh.switch({("gold", self.TABLE): months, ("held_sales", self.TABLE): held} | keys)

    def apply(self) -> int:
        """Add sales appended since; returns the number of batches added."""
        wh = self.wh
        sales, held = wh.parts("silver", "crm_sales_details"), wh.parts("held_sales", self.TABLE)
        new = [p for p in sales if p not in held]
        if not new:
            return 0
        dimensions = [wh.read("gold", name, wh.parts("keyed_with", name)) for name in self.DIMENSIONS]
        lines = materialize(fact_sales(wh.read("silver", "crm_sales_details", new, DELIVERED_SALES), *dimensions), "fact_lines")
        # One row for each calendar month.
        touched = {_month_folder(r[0]) for r in lines.select(F.trunc("order_date", "month")).distinct().collect()}
        months = wh.parts("gold", self.TABLE)
        old = [p for p in months if p.split("/")[-1] in touched]
        rows = lines.select(*FACT_COLUMNS)
        if old:
            rows = rows.unionByName(self._read(old))
        switched = [p for p in months if p not in old] + self._write(rows)
        wh.switch({("gold", self.TABLE): switched, ("held_sales", self.TABLE): sales})
        return len(new)

    def _write(self, fact: DataFrame) -> list[str]:
        run_id = new_run_id()
        # Rebalancing gives a month few files, and a large month several tasks.
        split = fact.select(*FACT_COLUMNS, F.trunc("order_date", "month").alias("order_month")).hint("rebalance", "order_month")
        self.wh.write("gold", self.TABLE, split, run_id, by=("order_month",))
        return self.wh.split_parts("gold", self.TABLE, run_id)

    def _read(self, parts: list[str]) -> DataFrame:
        return self.wh.read("gold", self.TABLE, parts, schemas.GOLD["fact_sales"]).select(*FACT_COLUMNS)

    def table(self) -> DataFrame:
        months = self.wh.parts("gold", self.TABLE)
        return self._read(months) if months else self.wh.spark.createDataFrame([], schemas.GOLD["fact_sales"]).select(*FACT_COLUMNS)
