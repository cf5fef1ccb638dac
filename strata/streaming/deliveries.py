"""Structured Streaming over delivered CSV lines: cleansed sales, monthly totals, customer changes.

The source is a stream of ``extract_lines`` rows (file, line number, text,
delivery time) arriving in delivery order, for example Parquet files landing
in a folder.  Each micro-batch is handled by ``foreachBatch`` and written so
that replaying a batch (after a restart, Structured Streaming re-runs the
last uncommitted batch with the same id and data) gives the same tables:

* every sink folder is split by ``batch_id`` and a batch overwrites only its
  own part, so a replay replaces rather than appends;
* state a batch depends on (files already accepted, customer versions) is
  read from *earlier* batches only, or is merged idempotently.

Progress lives in the query's checkpoint under the warehouse root, so a
stopped stream resumes where it stood.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from strata import schemas
from strata.plans import incremental
from strata.plans.storage import Warehouse
from strata.session import materialize
from strata.sources import extracts

SALES_OUTPUT = ["source_file", "source_line"] + incremental.SALES_COLUMNS


def delivered_lines_stream(spark: SparkSession, source: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Delivered lines read as a stream from Parquet files at ``source`` (a folder or glob)."""
    reader = spark.readStream.schema(schemas.EXTRACT_LINES)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(source)


def _overwrite_batch(df: DataFrame, path: str, batch_id: int, by: tuple[str, ...] = ()) -> None:
    """Replace this batch's part of ``path`` (split by ``by`` columns, then batch id)."""
    (
        df.withColumn("batch_id", F.lit(batch_id).cast("bigint"))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*by, "batch_id")
        .parquet(path)
    )


def _stored(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """What earlier batches wrote to ``path``, in a declared layout: no batch may have had a row for it yet."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    if not p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(path)


_BATCH = T.StructField("batch_id", T.LongType())
ACCEPTED = T.StructType([T.StructField("file_name", T.StringType()), T.StructField("delivered_at", T.TimestampType()), _BATCH])
SALES = T.StructType([*incremental.DELIVERED_SALES.fields, _BATCH])
MONTH_ORDERS = T.StructType([
    T.StructField("order_month", T.DateType()), T.StructField("sls_ord_num", T.StringType()),
    *(T.StructField(name, T.LongType()) for name in ("sales", "quantity", "lines")), _BATCH,
])
MONTHLY = T.StructType([
    T.StructField("order_month", T.DateType()),
    *(T.StructField(name, T.LongType()) for name in ("total_sales", "total_quantity", "total_orders", "total_lines")),
])


class SalesStream:
    """Cleansed sales of each file's first delivery, plus monthly totals, from a line stream.

    Folders under ``root``: ``sales`` (cleansed lines), ``accepted`` (the
    delivery accepted for each file), ``quarantine`` (rejected lines),
    ``month_orders`` (per month, batch and order: sales, units, lines),
    ``monthly`` (current totals, one folder per month, rewritten only for
    months a batch touched) and ``_checkpoint``.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.sales = f"{self.root}/sales"
        self.accepted = f"{self.root}/accepted"
        self.quarantine = f"{self.root}/quarantine"
        self.month_orders = f"{self.root}/month_orders"
        self.monthly_path = f"{self.root}/monthly"
        self.checkpoint = f"{self.root}/_checkpoint"

    def process_batch(self, batch: DataFrame, batch_id: int) -> None:
        # The micro-batch feeds several writes; keep it cached (it is recomputable from the source).
        lines = batch.where(F.col("file_name").contains(extracts.SALES_FILES)).persist(StorageLevel.MEMORY_AND_DISK)
        try:
            self._process_sales(batch.sparkSession, lines, batch_id)
        finally:
            lines.unpersist()

    def _process_sales(self, spark: SparkSession, lines: DataFrame, batch_id: int) -> None:
        earlier = _stored(spark, self.accepted, ACCEPTED).where(F.col("batch_id") < batch_id)
        firsts = lines.groupBy("file_name").agg(F.min("delivered_at").alias("delivered_at"))
        firsts = materialize(firsts.join(earlier.select("file_name"), "file_name", "left_anti"), "stream_firsts")
        accepted = firsts.unionByName(earlier.select("file_name", "delivered_at"))
        # Lines of an accepted delivery, including lines of it that arrive in later batches.
        mine = lines.join(accepted, ["file_name", "delivered_at"], "left_semi")
        classified = extracts.classify_sales_lines(mine)
        good = classified.where(F.col("reason").isNull())
        cleansed = incremental.cleansed_delivered_sales(good).select(*SALES_OUTPUT).persist(StorageLevel.MEMORY_AND_DISK)
        _overwrite_batch(cleansed, self.sales, batch_id)
        _overwrite_batch(
            classified.where(F.col("reason").isNotNull()).select("file_name", "delivered_at", "line_no", "line", "reason"),
            self.quarantine, batch_id,
        )
        contributions = (
            cleansed.where(F.col("sls_order_dt").isNotNull())
            .groupBy(F.trunc("sls_order_dt", "month").alias("order_month"), "sls_ord_num")
            .agg(
                F.sum("sls_sales").alias("sales"), F.sum("sls_quantity").alias("quantity"),
                F.count(F.lit(1)).alias("lines"),
            )
        )
        # Split by month too, so refreshing a month reads only that month's contributions.
        _overwrite_batch(contributions, self.month_orders, batch_id, ("order_month",))
        self._refresh_months(contributions.select("order_month").distinct())
        cleansed.unpersist()
        _overwrite_batch(firsts, self.accepted, batch_id)

    def _refresh_months(self, touched: DataFrame) -> None:
        """Recompute the months a batch touched from all contributions; other months stay as they are."""
        all_parts = _stored(self.spark, self.month_orders, MONTH_ORDERS)
        touched = materialize(touched, "stream_touched_months")
        monthly = materialize(
            monthly_totals(all_parts.join(F.broadcast(touched), "order_month", "left_semi")), "stream_months"
        )
        monthly.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("order_month").parquet(
            self.monthly_path
        )

    def start(self, lines: DataFrame, available_now: bool = True) -> StreamingQuery:
        writer = lines.writeStream.foreachBatch(self.process_batch).option("checkpointLocation", self.checkpoint)
        writer = writer.trigger(availableNow=True) if available_now else writer
        return writer.start()

    def table(self) -> DataFrame:
        return _stored(self.spark, self.sales, SALES).select(*SALES_OUTPUT)

    def monthly(self) -> DataFrame:
        return monthly_totals(_stored(self.spark, self.month_orders, MONTH_ORDERS))

    def stored_monthly(self) -> DataFrame:
        return _stored(self.spark, self.monthly_path, MONTHLY).select(*MONTHLY.fieldNames())


def monthly_totals(month_orders: DataFrame) -> DataFrame:
    """Monthly totals from per-(month, order) contributions: exact distinct orders, summed lines."""
    return month_orders.groupBy("order_month").agg(
        F.sum("sales").cast("bigint").alias("total_sales"),
        F.sum("quantity").cast("bigint").alias("total_quantity"),
        F.count_distinct("sls_ord_num").alias("total_orders"),
        F.sum("lines").cast("bigint").alias("total_lines"),
    )


class CustomerChangeStream:
    """Applies delivered customer lines, as they stream in, to a merged customer table.

    The silver customer table of the warehouse at ``root`` keeps each row's
    provenance, so the winner per customer is decided the same way whether
    lines of one delivery arrive in one batch or several, and re-merging a
    replayed batch changes nothing.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.merger = incremental.CustomerMerger(Warehouse(spark, root))
        self.quarantine = f"{self.root}/quarantine"
        self.checkpoint = f"{self.root}/_checkpoint"

    def initialise(self, silver_customers: DataFrame) -> None:
        self.merger.initialise(silver_customers)

    def process_batch(self, batch: DataFrame, batch_id: int) -> None:
        lines = batch.where(F.col("file_name").contains(extracts.CUSTOMER_FILES))
        classified = extracts.classify_customer_lines(lines).persist(StorageLevel.MEMORY_AND_DISK)
        try:
            _overwrite_batch(
                classified.where(F.col("reason").isNotNull()).select("file_name", "delivered_at", "line_no", "line", "reason"),
                self.quarantine, batch_id,
            )
            candidates = incremental.cleansed_delivered_customers(classified.where(F.col("reason").isNull()))
            self.merger.merge(candidates)
        finally:
            classified.unpersist()

    def start(self, lines: DataFrame, available_now: bool = True) -> StreamingQuery:
        writer = lines.writeStream.foreachBatch(self.process_batch).option("checkpointLocation", self.checkpoint)
        writer = writer.trigger(availableNow=True) if available_now else writer
        return writer.start()

    def table(self) -> DataFrame:
        return self.merger.table()
