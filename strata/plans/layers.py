"""Compose the layers from a folder of raw extracts: bronze, silver and the gold star.

Every table is built when it is first asked for, so a query over one dimension
reads only the extracts behind it.  Layers are remembered for the session as
long as the extracts' files stay the same; once a file changes, the next query
builds them again.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Iterator, Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from strata import schemas
from strata.operators import cleanse
from strata.operators.star import Star
from strata.sources.raw import read_raw

#: Per application, folder and run date: the state of the extracts, and what was built from it.
_BUILT: dict[tuple[str, str, str], tuple[tuple, "LazyTables", Star]] = {}


class LazyTables(Mapping):
    """Tables by name, each built once, when first asked for."""

    def __init__(self, builders: dict[str, Callable[[], DataFrame]]):
        self._builders, self._tables = builders, {}

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._tables:
            self._tables[name] = self._builders[name]()
        return self._tables[name]

    def __iter__(self) -> Iterator[str]:
        return iter(self._builders)

    def __len__(self) -> int:
        return len(self._builders)


def run_date(as_of: dt.date | str | None) -> dt.date:
    if as_of is None:
        return dt.date.today()
    return as_of if isinstance(as_of, dt.date) else dt.date.fromisoformat(str(as_of))


def bronze_layer(spark: SparkSession, source_dir: str) -> LazyTables:
    """The six raw extracts in their declared layouts."""
    return LazyTables({name: partial(read_raw, spark, source_dir, name) for name in schemas.BRONZE_TABLES})


def silver_layer(
    bronze: Mapping[str, DataFrame], as_of: dt.date | str | None = None, load_time: dt.datetime | None = None
) -> LazyTables:
    """The six silver tables, all stamped with one load time."""
    stamp = cleanse.load_time_column(load_time)
    day = run_date(as_of)

    def builder(name: str, job: Callable[..., DataFrame]) -> Callable[[], DataFrame]:
        extra = (day,) if name == "erp_cust_az12" else ()
        return lambda: job(bronze[name], *extra, stamp)

    return LazyTables({name: builder(name, job) for name, job in cleanse.SILVER_JOBS.items()})


def files_state(spark: SparkSession, paths: list[str]) -> tuple:
    """Name, size and modification time of every file under some paths."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
    fs = path(paths[0]).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    state = []
    for name in paths:
        files = fs.listFiles(path(name), True)
        while files.hasNext():
            file = files.next()
            state.append((file.getPath().toString(), file.getLen(), file.getModificationTime()))
    return tuple(sorted(state))


def _built(spark: SparkSession, source_dir: str, as_of: dt.date | str | None) -> tuple[tuple, LazyTables, Star]:
    day = run_date(as_of)
    key = (spark.sparkContext.applicationId, source_dir.rstrip("/"), day.isoformat())
    state = files_state(spark, [f"{source_dir.rstrip('/')}/{name}.parquet" for name in schemas.BRONZE_TABLES])
    if key not in _BUILT or _BUILT[key][0] != state:
        silver = silver_layer(bronze_layer(spark, source_dir), day)
        _BUILT[key] = (state, silver, Star(silver, day))
    return _BUILT[key]


def silver_from_raw(spark: SparkSession, source_dir: str, as_of: dt.date | str | None = None) -> LazyTables:
    """Silver layer over the extracts as they are now."""
    return _built(spark, source_dir, as_of)[1]


def star_from_raw(spark: SparkSession, source_dir: str, as_of: dt.date | str | None = None) -> Star:
    """Gold star over the extracts as they are now."""
    return _built(spark, source_dir, as_of)[2]
