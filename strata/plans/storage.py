"""A folder of layered Parquet tables, each replaced atomically and readable by name.

Layout under the warehouse root::

    <root>/<layer>/<table>/run=<run_id>/   what one run wrote
    <root>/_tables/<number>.json           the folders that each table consists of
    <root>/_runs/<run_id>.json             run record (load time, inputs)
    <root>/_log/                           run log rows (Parquet, appended)

Readers follow the record with the highest number.  A job first writes its
folders and then, in one new record, switches one or several tables to them, so
tables that belong together change together and a job that stops before changes
nothing.  An append adds a folder to a table.  One job writes to a warehouse at
a time.  ``remove_unused`` deletes folders that no table uses any more, but only
those that the same process wrote; older ones are left to the operator's
retention policy.

File-system calls go through Hadoop's ``FileSystem`` so the same code works on
local disks, HDFS and object stores.
"""

from __future__ import annotations

import datetime as dt
import json
import threading
import time
import uuid
from collections.abc import Callable
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from strata.session import is_scratch

LOG_SCHEMA = (
    "run_id STRING, layer STRING, table_name STRING, rows BIGINT, rejected BIGINT, seconds DOUBLE, "
    "status STRING, error STRING, finished_at TIMESTAMP"
)


#: Table folders that this process made.
_MADE: set[str] = set()


def new_run_id() -> str:
    """Sortable, unique run id: UTC time to the microsecond plus a random suffix."""
    return dt.datetime.now(dt.timezone.utc).strftime("%Y%m%dT%H%M%S%f") + "-" + uuid.uuid4().hex[:8]


@dataclass
class StepResult:
    layer: str
    table_name: str
    rows: int
    seconds: float
    rejected: int = 0
    #: Rows that fail a check, by check and target.
    violations: dict[tuple[str, str], int] = field(default_factory=dict)


class Warehouse:
    """Layered tables stored under ``root``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        jvm = spark.sparkContext._jvm
        self._Path = jvm.org.apache.hadoop.fs.Path
        self._fs = self._Path(self.root).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
        # One job may write several tables at the same time; records and names change one after the other.
        self._lock = threading.RLock()

    # --- file system -------------------------------------------------------

    def _exists(self, path: str) -> bool:
        return bool(self._fs.exists(self._Path(path)))

    def _children(self, path: str) -> list[str]:
        p = self._Path(path)
        if not self._fs.exists(p):
            return []
        return sorted(str(s.getPath().getName()) for s in self._fs.listStatus(p))

    def _write_text(self, path: str, text: str) -> None:
        tmp = self._Path(f"{path}.{uuid.uuid4().hex}.tmp")
        out = self._fs.create(tmp, True)
        try:
            out.write(bytearray(text.encode("utf-8")))
        finally:
            out.close()
        dst = self._Path(path)
        if self._fs.exists(dst):
            self._fs.delete(dst, False)
        self._fs.rename(tmp, dst)

    def _read_text(self, path: str) -> str:
        stream = self._fs.open(self._Path(path))
        try:
            reader = self.spark.sparkContext._jvm.java.io.BufferedReader(
                self.spark.sparkContext._jvm.java.io.InputStreamReader(stream, "UTF-8")
            )
            lines = []
            line = reader.readLine()
            while line is not None:
                lines.append(line)
                line = reader.readLine()
            return "\n".join(lines)
        finally:
            stream.close()

    # --- versions -------------------------------------------------------------

    def table_dir(self, layer: str, table: str) -> str:
        return f"{self.root}/{layer}/{table}"

    def version_dir(self, layer: str, table: str, run_id: str) -> str:
        return f"{self.table_dir(layer, table)}/run={run_id}"

    def committed(self, layer: str, table: str, run_id: str) -> bool:
        return self._exists(f"{self.version_dir(layer, table, run_id)}/_SUCCESS")

    def _records(self) -> list[str]:
        return [n for n in self._children(f"{self.root}/_tables") if n.endswith(".json")]

    def contents(self) -> dict[str, list[str]]:
        """The folders of every table, named ``layer.table``."""
        records = self._records()
        return json.loads(self._read_text(f"{self.root}/_tables/{records[-1]}")) if records else {}

    def parts(self, layer: str, table: str) -> list[str]:
        return self.contents().get(f"{layer}.{table}", [])

    def switch(self, changes: dict[tuple[str, str], list[str]]) -> None:
        """Make readers see other folders of one or several tables, all at once."""
        new = {f"{layer}.{table}": parts for (layer, table), parts in changes.items()}
        with self._lock:
            records = self._records()
            path = f"{self.root}/_tables/{int(records[-1].split('.')[0]) + 1 if records else 1:012d}.json"
            if self._exists(path):
                raise RuntimeError(f"another job is writing to {self.root}")
            self._write_text(path, json.dumps(self.contents() | new))

    def current_version(self, layer: str, table: str) -> str | None:
        """Newest folder of a table, or None."""
        parts = self.parts(layer, table)
        return f"{self.table_dir(layer, table)}/{parts[-1]}" if parts else None

    def tables(self, layer: str) -> list[str]:
        return sorted(name.split(".", 1)[1] for name, parts in self.contents().items() if parts and name.startswith(f"{layer}."))

    def read(self, layer: str, table: str, parts: list[str] | None = None, schema: StructType | None = None) -> DataFrame:
        """A table's rows, or those of some of its folders.  Without a ``schema``,
        a table of several runs has the columns of all of them."""
        parts = self.parts(layer, table) if parts is None else parts
        if not parts:
            raise FileNotFoundError(f"no committed version of {layer}.{table} under {self.root}")
        base = self.table_dir(layer, table)
        reader = self.spark.read.option("basePath", base)
        if schema is not None:
            reader = reader.schema(schema)
        elif len({p.split("/")[0] for p in parts}) > 1:
            reader = reader.option("mergeSchema", True)
        return reader.parquet(*(f"{base}/{p}" for p in parts)).drop("run")

    def write(self, layer: str, table: str, df: DataFrame, run_id: str, by: tuple[str, ...] = ()) -> int:
        """Write ``df`` to this run's folder, which readers do not see yet, and return its row count.

        Rows are counted while writing (one pass).  When the run already
        committed this table (a resumed run), nothing is rewritten.
        """
        path = self.version_dir(layer, table, run_id)
        if self.committed(layer, table, run_id):
            return self.spark.read.parquet(path).count()
        if not self._exists(path):
            _MADE.add(path)
        seen = Observation(f"rows_{layer}_{table}_{uuid.uuid4().hex[:6]}")
        writer = df.observe(seen, F.count(F.lit(1)).alias("rows")).write.mode("overwrite").option("compression", "zstd")
        (writer.partitionBy(*by) if by else writer).parquet(path)
        return int(seen.get["rows"])

    def split_parts(self, layer: str, table: str, run_id: str) -> list[str]:
        """The folders, one for each value, of a table that a run wrote split by a column."""
        return [f"run={run_id}/{name}" for name in self._children(self.version_dir(layer, table, run_id)) if "=" in name]

    def store(self, layer: str, table: str, df: DataFrame, run_id: str) -> int:
        """Replace a table by ``df`` and return its row count."""
        rows = self.write(layer, table, df, run_id)
        self.replace(layer, table, run_id)
        return rows

    def replace(self, layer: str, table: str, run_id: str) -> None:
        """Make readers see what a run wrote instead of the table's old contents.

        Deliveries that the old contents held are pending again.
        """
        self.switch({(layer, table): [f"run={run_id}"], (f"{layer}_applied", table): []})

    def data_files(self, layer: str, table: str, parts: list[str]) -> tuple[int, int]:
        """Number and total size of the data files in some folders of a table."""
        count = size = 0
        for part in parts:
            files = self._fs.listFiles(self._Path(f"{self.table_dir(layer, table)}/{part}"), True)
            while files.hasNext():
                file = files.next()
                if not file.getPath().getName().startswith(("_", ".")):
                    count, size = count + 1, size + file.getLen()
        return count, size

    def unused(self) -> list[str]:
        """Folders of stored tables that no table uses any more."""
        contents = self.contents()
        used = {part.split("/")[0] for parts in contents.values() for part in parts}
        folders = [self.table_dir(*name.split(".", 1)) for name in contents]
        return [f"{folder}/{run}" for folder in folders for run in self._children(folder) if run.startswith("run=") and run not in used]

    def remove_unused(self, min_age: dt.timedelta) -> list[str]:
        """Delete unused folders that this process wrote and that are older than ``min_age``; returns them."""
        with self._lock:
            oldest = (time.time() - min_age.total_seconds()) * 1000
            removed = []
            for path in self.unused():
                done = self._Path(f"{path}/_SUCCESS")
                if path in _MADE and self._fs.exists(done) and self._fs.getFileStatus(done).getModificationTime() <= oldest:
                    self._fs.delete(self._Path(path), True)
                    _MADE.discard(path)
                    removed.append(path)
            return removed

    def erased(self) -> DataFrame | None:
        """Ids and keys of erased customers, whom no load may bring back; None if there are none."""
        return self.read("erased", "customers") if self.parts("erased", "customers") else None

    def publish(self, *tables: tuple[str, str]) -> None:
        """Make the current contents of tables readable as ``layer.table`` in the session catalog, all at once.

        Each name is a view over all folders of its table that keeps the runs
        listed in ``strata.published``.  Replacing that one small view is a
        single catalog change, so readers never see tables of two builds
        together.  A view has the columns of the table's first folder that its
        oldest version has too.

        A warehouse in the scratch folder shares no names: its tables become
        temporary views of the session, called ``fact_sales`` in the gold layer
        and ``silver_crm_cust_info`` or the like below, where names repeat.
        """
        with self._lock:
            self._publish(tables)

    def _publish(self, tables: tuple[tuple[str, str], ...]) -> None:
        if is_scratch(self.spark, self.root):
            for layer, table in tables:
                self.read(layer, table).createOrReplaceTempView(table if layer == "gold" else f"{layer}_{table}")
            return
        sql, contents = self.spark.sql, self.contents()
        runs = {self.table_dir(*t): [p.removeprefix("run=") for p in contents[".".join(t)]] for t in tables}
        sql("CREATE DATABASE IF NOT EXISTS strata")
        if self.spark.catalog.tableExists("strata.published"):
            runs = {r.folder: r.runs for r in self.spark.table("strata.published").collect()} | runs
        rows = ", ".join(f"({_quoted(folder)}, array({', '.join(map(_quoted, own))}))" for folder, own in runs.items())
        sql(f"CREATE OR REPLACE VIEW strata.published AS SELECT * FROM VALUES {rows} AS t(folder, runs)")
        for layer, table in tables:
            folder = self.table_dir(layer, table)
            known = self.spark.read.parquet(folder).columns
            columns = [c for c in self.spark.read.parquet(f"{folder}/{contents[f'{layer}.{table}'][0]}").columns if c in known]
            view = (f"SELECT {', '.join(f'`{c}`' for c in columns)} FROM parquet.`{folder}` WHERE array_contains("
                    f"(SELECT first(runs) FROM strata.published WHERE folder = {_quoted(folder)}), CAST(run AS STRING))")
            if self._definition(f"{layer}.{table}") != view:
                sql(f"CREATE DATABASE IF NOT EXISTS `{layer}`")
                sql(f"CREATE OR REPLACE VIEW `{layer}`.`{table}` AS {view}")

    def _definition(self, name: str) -> str | None:
        """The query behind a view, or None."""
        if not self.spark.catalog.tableExists(name):
            return None
        rows = self.spark.sql(f"DESCRIBE TABLE EXTENDED {name}").where("col_name = 'View Text'").collect()
        return rows[0].data_type if rows else None

    def quarantine_dir(self, name: str, run_id: str) -> str:
        return f"{self.root}/quarantine/{name}/run={run_id}"

    def set_aside(self, rows: DataFrame, name: str, run_id: str) -> int:
        """Write rows left out of a table to quarantine, once for each run, and count them."""
        path = self.quarantine_dir(name, run_id)
        if not self._exists(f"{path}/_SUCCESS"):
            rows.write.mode("overwrite").parquet(path)
        return self.spark.read.parquet(path).count()

    # --- runs -----------------------------------------------------------------

    def run_record_path(self, run_id: str) -> str:
        return f"{self.root}/_runs/{run_id}.json"

    def start_run(self, job: str, params: dict, resume: bool = True) -> dict:
        """Open a run of ``job`` with ``params``; resume the newest unfinished one with the same inputs."""
        if resume:
            for name in reversed(self._children(f"{self.root}/_runs")):
                if not name.endswith(".json"):
                    continue
                record = json.loads(self._read_text(f"{self.root}/_runs/{name}"))
                if record["job"] == job and record["params"] == params:
                    if record["status"] == "running":
                        return record
                    break
        run_id = new_run_id()
        record = {
            "run_id": run_id,
            "job": job,
            "params": params,
            "load_time": dt.datetime.now(dt.timezone.utc).replace(tzinfo=None).isoformat(),
            "status": "running",
        }
        self._write_text(self.run_record_path(run_id), json.dumps(record))
        return record

    def finish_run(self, record: dict) -> None:
        record = dict(record, status="done")
        self._write_text(self.run_record_path(record["run_id"]), json.dumps(record))

    def log(self, run_id: str, results: list[StepResult], status: str = "ok", error: str | None = None) -> None:
        """Append run-log rows (one per table step)."""
        now = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
        rows = [(run_id, r.layer, r.table_name, r.rows, r.rejected, r.seconds, status, error, now) for r in results]
        if rows:
            with self._lock:
                self.spark.createDataFrame(rows, LOG_SCHEMA).coalesce(1).write.mode("append").parquet(f"{self.root}/_log")

    def logged(self, run_id: str, layer: str, table: str) -> bool:
        """Whether the log has this step of a run as done."""
        mine = (F.col("run_id") == run_id) & (F.col("layer") == layer) & (F.col("table_name") == table) & (F.col("status") == "ok")
        return self._exists(f"{self.root}/_log") and not self.run_log().where(mine).isEmpty()

    def run_log(self) -> DataFrame:
        return self.spark.read.parquet(f"{self.root}/_log")


def _quoted(text: str) -> str:
    """A SQL string literal."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def timed_store(
    wh: Warehouse, layer: str, table: str, build: Callable[[], DataFrame], run_id: str, switch: bool = True,
    rejects: Callable[[], int] | None = None, checks: dict[tuple[str, str], Column] | None = None,
) -> StepResult:
    """Build and store one table and log it as it ends; on failure raise with the table named.

    Without ``switch`` the table is only written, for the caller to switch readers to it.
    ``rejects`` is called once the table is written, before readers see it: it sets
    aside and counts the rows left out, or fails the step.  Rows that meet a
    condition of ``checks`` are counted as they are written.
    """
    start = time.time()
    resumed = wh.committed(layer, table, run_id)
    counts = [F.count_if(bad).alias(" ".join(name)) for name, bad in (checks or {}).items()]
    seen = Observation() if counts and not resumed else None
    found = {}
    try:
        rows = wh.write(layer, table, build().observe(seen, *counts) if seen else build(), run_id)
        if counts:
            found = seen.get if seen else wh.read(layer, table, [f"run={run_id}"]).agg(*counts).first().asDict()
        rejected = rejects() if rejects else 0
        if switch:
            wh.replace(layer, table, run_id)
    except Exception as exc:
        wh.log(run_id, [StepResult(layer, table, 0, round(time.time() - start, 3))], "failed", str(exc))
        raise RuntimeError(f"loading {layer}.{table} failed: {exc}") from exc
    if switch:
        wh.publish((layer, table))
    result = StepResult(layer, table, rows, round(time.time() - start, 3), rejected, {tuple(n.split(" ")): c for n, c in found.items()})
    if not (resumed and wh.logged(run_id, layer, table)):
        wh.log(run_id, [result])
    return result
