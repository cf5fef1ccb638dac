"""Merging the many small files that deliveries leave in the stored silver tables."""

from __future__ import annotations

import datetime as dt
import math

from pyspark.sql import DataFrame

from strata.plans.incremental import CustomerMerger, SalesAppender
from strata.plans.storage import Warehouse, new_run_id

#: Size that files are merged to.
TARGET_BYTES = 128 << 20
#: Folders no table uses are kept this long, so that open readers can finish.
MIN_AGE = dt.timedelta(days=7)


def compact_tables(wh: Warehouse, target_bytes: int = TARGET_BYTES, min_age: dt.timedelta = MIN_AGE) -> DataFrame:
    """Store the silver sales and customers in fewer files, row for row as they were.

    Afterwards a table has at most ``1 + 2 * bytes / target_bytes`` files.
    Readers switch to the new files at once; a job that stops earlier has
    changed nothing and can start again.  Deliveries count as applied as before.
    Of the folders that no table uses any more, those that this process wrote
    are deleted once they are older than ``min_age``.

    Returns for each table its rows, its data files before and after, and
    their size in bytes.
    """
    results = []
    for table in (SalesAppender.TABLE, CustomerMerger.TABLE):
        before, _ = wh.data_files("silver", table, wh.parts("silver", table))
        _compact(wh, table, target_bytes)
        after, size = wh.data_files("silver", table, wh.parts("silver", table))
        results.append((table, wh.read("silver", table).count(), before, after, size))
    wh.remove_unused(min_age)
    return wh.spark.createDataFrame(
        results, "table_name STRING, rows BIGINT, files_before BIGINT, files_after BIGINT, bytes_after BIGINT")


def _compact(wh: Warehouse, table: str, target_bytes: int) -> None:
    """Merge a silver table's folders and switch readers to the result.

    Facts note which folders of the sales they hold.  Folders that a fact lacks
    are merged apart from the others, so that it can still add their lines.
    """
    contents = wh.contents()
    notes = {n: parts for n, parts in contents.items() if n.startswith("held_sales.")} if table == SalesAppender.TABLE else {}
    groups: dict[tuple[str, ...], list[str]] = {}
    for part in contents[f"silver.{table}"]:
        groups.setdefault(tuple(n for n, parts in notes.items() if part in parts), []).append(part)
    merged = {part: new for parts in groups.values() if (new := _merge(wh, table, parts, target_bytes)) for part in parts}
    if merged:
        renamed = lambda parts: list(dict.fromkeys(merged.get(p, p) for p in parts))
        names = [f"silver.{table}", *notes]
        wh.switch({tuple(n.split(".", 1)): renamed(contents[n]) for n in names})
        wh.publish(("silver", table))


def _merge(wh: Warehouse, table: str, parts: list[str], target_bytes: int) -> str | None:
    """Write some folders of a table as one with few files; None if they have few already."""
    files, size = wh.data_files("silver", table, parts)
    new = None
    while files > 1 + 2 * size / target_bytes:
        # Small files shrink when merged, so fewer may do than their size called for.
        wanted = min(files - 1, math.ceil(size / target_bytes))
        run_id = new_run_id()
        rows = wh.read("silver", table, parts)
        # Tasks take over whole input splits, without a shuffle.
        written = wh.write("silver", table, rows.coalesce(max(1, wanted)), run_id)
        if written != rows.count():
            raise RuntimeError(f"merging silver.{table} changed its number of rows")
        new = f"run={run_id}"
        files, size = wh.data_files("silver", table, [new])
    return new
