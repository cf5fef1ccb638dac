"""Load and refresh jobs: raw extracts -> bronze -> silver -> gold star -> reports.

Every job stores whole tables through :class:`~strata.plans.storage.Warehouse`,
so each table is replaced atomically, logs one run-log row per table (rows
and seconds) and returns a small DataFrame of row counts.  A failing table
stops the job with an error naming it while its previous version stays
readable.  ``refresh_warehouse`` records its run and, when started again with
the same inputs after a stop, resumes it: tables already committed by that
run are kept and the rest are built with the same load time, so the final
tables equal those of an uninterrupted run.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import warnings
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from functools import partial

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from strata import schemas
from strata.operators import cleanse, quality, reports
from strata.operators.erasure import CUSTOMER_TABLES, erased_keys, mark_erased, without_erased
from strata.operators.star import dim_customers, dim_products, fact_sales
from strata.plans.incremental import CustomerMerger, SalesAppender
from strata.plans.layers import files_state, run_date
from strata.plans.storage import StepResult, Warehouse, new_run_id, timed_store
from strata.sources.extracts import check_lines
from strata.sources.raw import read_csv_lines, read_raw, split_overlong

SOURCE_FILES = {
    "crm_cust_info": "source_crm/cust_info.csv",
    "crm_prd_info": "source_crm/prd_info.csv",
    "crm_sales_details": "source_crm/sales_details.csv",
    "erp_cust_az12": "source_erp/CUST_AZ12.CSV",
    "erp_loc_a101": "source_erp/LOC_A101.CSV",
    "erp_px_cat_g1v2": "source_erp/PX_CAT_G1V2.CSV",
}

GOLD_TABLES = ("dim_customers", "dim_products", "fact_sales")
REPORT_TABLES = ("report_customers", "report_products")


def _counts(spark: SparkSession, results: list[StepResult], with_layer: bool, rows_name: str) -> DataFrame:
    if with_layer:
        return spark.createDataFrame(
            [(r.layer, r.table_name, r.rows) for r in results], f"layer STRING, table_name STRING, {rows_name} BIGINT"
        )
    return spark.createDataFrame([(r.table_name, r.rows) for r in results], f"table_name STRING, {rows_name} BIGINT")


def _at_once(*steps: Callable[[], StepResult]) -> list[StepResult]:
    """Run steps that do not need each other at the same time, as jobs of one session.

    Small tables then fill the executors that a large one leaves idle.  All
    steps end before a failure is raised, so a resumed run keeps what was stored.
    """
    with ThreadPoolExecutor(len(steps)) as pool:
        started = [pool.submit(step) for step in steps]
    return [step.result() for step in started]


def _bronze_steps(
    wh: Warehouse, source_dir: str, run_id: str, fmt: str = "parquet", max_rejected: int | None = 0, reject_overlong: bool = False,
    as_of: dt.date | None = None,
) -> list[StepResult]:
    """Store each extract as delivered, in its declared layout.

    Of CSV files, lines that do not fit go to ``quarantine/csv/<table>``.  Parquet
    rows are stored as they are; with ``reject_overlong``, those with text over
    the declared limit go to ``quarantine/bronze/<table>`` instead.
    """
    folder = source_dir.rstrip("/")

    def parquet(name: str) -> StepResult:
        rows = without_erased(name, read_raw(wh.spark, folder, name), wh.erased())
        if not reject_overlong:
            return timed_store(wh, "bronze", name, lambda: rows, run_id, checks=quality.row_checks("bronze", name, as_of))
        kept, rejected = split_overlong(rows, schemas.BRONZE[name])
        return timed_store(wh, "bronze", name, lambda: kept, run_id, rejects=lambda: wh.set_aside(rejected, f"bronze/{name}", run_id),
                           checks=quality.row_checks("bronze", name, as_of))

    def csv(name: str) -> StepResult:
        return _store_csv(wh, name, f"{folder}/{SOURCE_FILES[name]}", run_id, max_rejected, as_of)

    return _at_once(*(partial(csv if fmt == "csv" else parquet, name) for name in schemas.BRONZE_TABLES))


def _store_csv(wh: Warehouse, name: str, path: str, run_id: str, max_rejected: int | None, as_of: dt.date | None) -> StepResult:
    """Store the good lines of one extract and set the others aside, with file and reason.

    Rejects are counted while the good lines are written, so the files are only
    read again if there are any, or if a resumed run no longer knows.  More
    than ``max_rejected`` fail the table, which then keeps its previous contents.
    """
    checked = check_lines(read_csv_lines(wh.spark, path), schemas.BRONZE[name])
    seen = None if wh.committed("bronze", name, run_id) else Observation()
    bad = F.col("reason").isNotNull()

    def good() -> DataFrame:
        lines = checked if seen is None else checked.observe(seen, F.count_if(bad).alias("rejected"))
        return without_erased(name, lines.where(~bad).select(*schemas.BRONZE[name].fieldNames()), wh.erased())

    def set_aside() -> int:
        if seen is not None and not seen.get["rejected"]:
            return 0
        count = wh.set_aside(checked.where(bad).select("file_name", "line", "reason"), f"csv/{name}", run_id)
        if max_rejected is not None and count > max_rejected:
            raise ValueError(f"{count} lines do not fit the declared layout, see {wh.quarantine_dir(f'csv/{name}', run_id)}")
        return count

    return timed_store(wh, "bronze", name, good, run_id, rejects=set_aside, checks=quality.row_checks("bronze", name, as_of))


def _silver_steps(
    wh: Warehouse, as_of: dt.date, load_time: dt.datetime, run_id: str, bronze_run: str | None = None
) -> list[StepResult]:
    """Cleanse the current bronze tables, or those of one run."""
    stamp = cleanse.load_time_column(load_time)
    parts = [f"run={bronze_run}"] if bronze_run else None

    def builder(name: str, job):
        def build() -> DataFrame:
            if name == "erp_cust_az12":
                return job(wh.read("bronze", name, parts), as_of, stamp)
            return job(wh.read("bronze", name, parts), stamp)

        return build

    return _at_once(*(partial(
        timed_store, wh, "silver", name, builder(name, job), run_id, checks=quality.row_checks("silver", name, as_of)) for name, job in cleanse.SILVER_JOBS.items()))


def _gold_steps(wh: Warehouse, run_id: str, as_of: dt.date | None = None, silver_run: str | None = None) -> list[StepResult]:
    """Build the star from the current silver tables, or those of one run, and with ``as_of`` the reports.

    The fact joins the *stored* dimensions so keys agree, and readers are
    switched to all tables at once, so they never see keys of two builds.
    """
    sales = [f"run={silver_run}"] if silver_run else wh.parts("silver", "crm_sales_details")

    def silver(name: str) -> DataFrame:
        return wh.read("silver", name, [f"run={silver_run}"] if silver_run else None)

    def own(name: str) -> DataFrame:
        return wh.read("gold", name, [f"run={run_id}"])

    def store(name: str, build: Callable[[], DataFrame]) -> Callable[[], StepResult]:
        return partial(timed_store, wh, "gold", name, build, run_id, switch=False)

    results = _at_once(
        store("dim_customers", lambda: dim_customers(silver("crm_cust_info"), silver("erp_cust_az12"), silver("erp_loc_a101"))),
        store("dim_products", lambda: dim_products(silver("crm_prd_info"), silver("erp_px_cat_g1v2"))),
    )
    results += _at_once(store("fact_sales", lambda: fact_sales(
        wh.read("silver", "crm_sales_details", sales), own("dim_products"), own("dim_customers"))))
    if as_of is not None:
        results += _at_once(
            store("report_customers", lambda: reports.report_customers(own("fact_sales"), own("dim_customers"), as_of)),
            store("report_products", lambda: reports.report_products(own("fact_sales"), own("dim_products"), as_of)),
        )
    built = [r.table_name for r in results]
    # The sales folders behind the fact are noted for jobs that bring it up to date.
    wh.switch({("gold", name): [f"run={run_id}"] for name in built} | {("held_sales", "fact_sales"): sales})
    wh.publish(*(("gold", name) for name in built))
    return results


def load_bronze(
    spark: SparkSession, source_dir: str, root: str, fmt: str = "parquet", max_rejected: int | None = 0,
    reject_overlong: bool = False,
) -> DataFrame:
    """Load the six extracts into bronze; returns (table_name, rows_loaded)."""
    results = _bronze_steps(Warehouse(spark, root), source_dir, new_run_id(), fmt, max_rejected, reject_overlong)
    return _counts(spark, results, False, "rows_loaded")


def load_csv_extracts(spark: SparkSession, source_dir: str, root: str, max_rejected: int | None = None) -> DataFrame:
    """Load the six extracts from CSV files into bronze without losing a line.

    Returns for each table the lines after the headers, those loaded and those
    set aside.  A table with more than ``max_rejected`` of the latter fails.
    """
    results = _bronze_steps(Warehouse(spark, root), source_dir, new_run_id(), "csv", max_rejected)
    return spark.createDataFrame([(r.table_name, r.rows + r.rejected, r.rows, r.rejected) for r in results],
                                 "table_name STRING, data_lines BIGINT, rows_loaded BIGINT, rows_rejected BIGINT")


def load_silver(spark: SparkSession, root: str, as_of: dt.date | str | None = None) -> DataFrame:
    """Cleanse the stored bronze tables into silver, one load time per run; returns (table_name, rows_loaded)."""
    load_time = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
    results = _silver_steps(Warehouse(spark, root), run_date(as_of), load_time, new_run_id())
    return _counts(spark, results, False, "rows_loaded")


def build_star(spark: SparkSession, root: str) -> DataFrame:
    """Build and store the gold star from stored silver; returns (table_name, rows)."""
    return _counts(spark, _gold_steps(Warehouse(spark, root), new_run_id()), False, "rows")


def refresh_warehouse(
    spark: SparkSession, source_dir: str, root: str, as_of: dt.date | str | None = None, fmt: str = "parquet",
    max_rejected: int | None = 0,
) -> DataFrame:
    """Full refresh, restartable: bronze, silver, gold star and the two reports.

    Quality checks of single rows are counted as tables are written and stored
    as ``quality.load_checks``.  Every step reads what this run stored, and a stopped run is only resumed
    while the extracts' files are the same.  Returns (layer, table_name, rows)
    for the 17 stored tables.
    """
    wh = Warehouse(spark, root)
    day = run_date(as_of)
    files = [SOURCE_FILES[n] if fmt == "csv" else f"{n}.parquet" for n in schemas.BRONZE_TABLES]
    state = hashlib.sha256(repr(files_state(spark, [f"{source_dir.rstrip('/')}/{f}" for f in files])).encode()).hexdigest()
    record = wh.start_run("refresh_warehouse", {"source_dir": source_dir, "as_of": day.isoformat(), "fmt": fmt, "extracts": state})
    run_id = record["run_id"]
    load_time = dt.datetime.fromisoformat(record["load_time"])
    results = _bronze_steps(wh, source_dir, run_id, fmt, max_rejected, as_of=day)
    results += _silver_steps(wh, day, load_time, run_id, bronze_run=run_id)
    results += _gold_steps(wh, run_id, day, silver_run=run_id)
    violations = [(*name, count) for r in results for name, count in r.violations.items()]
    wh.store("quality", "load_checks", spark.createDataFrame(violations, "check_name STRING, target STRING, violations BIGINT"), run_id)
    wh.finish_run(record)
    return _counts(spark, results, True, "rows")


def refresh_from_deliveries(
    spark: SparkSession, extract_lines: DataFrame, root: str, as_of: dt.date | str | None = None
) -> DataFrame:
    """Apply delivered sales and customer files to the stored silver tables, then rebuild the star and reports.

    Returns the stored customer report.  A delivery is applied once; a run that
    stops after applying it leaves the old star, and the next run builds the new one.
    """
    wh = Warehouse(spark, root)
    SalesAppender(wh).apply(extract_lines)
    CustomerMerger(wh).apply(extract_lines)
    _gold_steps(wh, new_run_id(), run_date(as_of))
    return wh.read("gold", "report_customers")


def erase_customers(spark: SparkSession, root: str, requested: DataFrame, as_of: dt.date | str | None = None) -> DataFrame:
    """Erase customers, given by ``id``, from all stored tables; their sales lines stay without a customer.

    Bronze loses their rows, and silver, star and reports are built anew from
    it, so delivered files count as pending again.  Ids and keys of erased
    customers are kept, and later loads leave them out.  A run that stops is
    resumed when it is started again with the same ids.

    Older versions of the tables are deleted if this process wrote them; a
    warning names the folders of others that are left to delete.  Returns for
    each stored table its rows and how many were erased: rows removed, or sales
    lines that lost their customer; NULL for gold tables.
    """
    wh, day = Warehouse(spark, root), run_date(as_of)
    ids = requested.select(F.col("id").cast("bigint").alias("id")).dropna().distinct()
    digest = ids.agg(F.count("*"), F.sum(F.xxhash64("id").cast("decimal(38,0)"))).first()
    record = wh.start_run("erase_customers", {"as_of": day.isoformat(), "requested": [str(v) for v in digest]})
    run_id, load_time = record["run_id"], dt.datetime.fromisoformat(record["load_time"])
    changing = [(layer, name) for layer in ("bronze", "silver") for name in CUSTOMER_TABLES]
    if f"run={run_id}" not in wh.parts("erased", "customers"):
        erased, earlier = erased_keys(ids, wh.read("bronze", "crm_cust_info")), wh.erased()
        wh.write("erased", "customers", erased if earlier is None else erased.unionByName(earlier).distinct(), run_id)
        # What the tables were before is noted too, so a resumed run still counts from there.
        before = {(f"before_{layer}", name): wh.parts(layer, name) for layer, name in changing}
        wh.switch({("erased", "customers"): [f"run={run_id}"]} | before)
    erased = wh.erased()

    def bronze(name: str) -> StepResult:
        old = wh.read("bronze", name, wh.parts("before_bronze", name))
        return timed_store(wh, "bronze", name, lambda: without_erased(name, old, erased), run_id, switch=False)

    def lost(layer: str, name: str, parts: list[str]) -> int:
        held = F.count("sls_cust_id" if name == "crm_sales_details" else "*")
        old, new = (wh.read(layer, name, p).agg(held).first()[0] for p in (wh.parts(f"before_{layer}", name), parts))
        return old - new

    _at_once(*(partial(bronze, name) for name in CUSTOMER_TABLES))
    counts = {("bronze", name): lost("bronze", name, [f"run={run_id}"]) for name in CUSTOMER_TABLES}
    # Deliveries may have brought customers that bronze never had.
    delivered = (mark_erased(n, wh.read("silver", n), erased).where("erased") for n in ("crm_cust_info", "crm_sales_details"))
    if any(counts.values()) or not all(rows.isEmpty() for rows in delivered):
        by_month = [("gold", "fact_by_month"), ("held_sales", "fact_by_month"), ("keyed_with", "dim_products"), ("keyed_with", "dim_customers")]
        wh.switch({("bronze", name): [f"run={run_id}"] for name in CUSTOMER_TABLES} | {table: [] for table in by_month})
        wh.publish(*(("bronze", name) for name in CUSTOMER_TABLES))
        _silver_steps(wh, day, load_time, run_id)
        _gold_steps(wh, run_id, day)
    counts |= {("silver", name): lost("silver", name, wh.parts("silver", name)) for name in CUSTOMER_TABLES}
    wh.switch({(f"before_{layer}", name): [] for layer, name in changing})
    wh.finish_run(record)
    wh.remove_unused(dt.timedelta(0))
    if left := wh.unused():
        warnings.warn(f"folders that may still hold erased customers: {', '.join(left)}", stacklevel=2)
    rows = [(layer, name, wh.read(layer, name).count(), None if layer == "gold" else counts.get((layer, name), 0))
            for layer in LAYERS for name in wh.tables(layer)]
    return spark.createDataFrame(rows, "layer STRING, table_name STRING, rows BIGINT, erased_rows BIGINT")


LAYERS = ("bronze", "silver", "gold")


def table_inventory(spark: SparkSession, root: str) -> DataFrame:
    """Every stored table by layer with its kind and row count (Parquet footers, no data scan)."""
    wh = Warehouse(spark, root)
    rows = []
    for layer in LAYERS:
        for table in wh.tables(layer):
            rows.append((layer, table, "table", wh.read(layer, table).count()))
    return spark.createDataFrame(rows, "layer STRING, table_name STRING, kind STRING, rows BIGINT")
