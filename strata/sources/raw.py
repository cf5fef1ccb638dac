"""Read the raw CRM and ERP extracts in their declared layouts.

Extracts may arrive as Parquet tables (one folder or file per table) or as
comma-separated files with one header row, read here line by line and checked in
:mod:`strata.sources.extracts`.  Either way fields bind by position to the
declared layout in :mod:`strata.schemas`; types are never inferred.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from strata import schemas


def conform(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Bind columns by position to ``schema``: rename and cast, nothing else."""
    if len(df.columns) != len(schema.fields):
        raise ValueError(
            f"expected {len(schema.fields)} columns, found {len(df.columns)}: {df.columns}"
        )
    return df.select(
        *[F.col(f"`{src}`").cast(field.dataType).alias(field.name) for src, field in zip(df.columns, schema.fields)]
    )


def overlong_text(schema: T.StructType, limit: int = schemas.TEXT_LIMIT) -> Column:
    """True for rows holding a text value longer than the declared limit."""
    cols = [f.name for f in schema.fields if isinstance(f.dataType, T.StringType)]
    return F.exists(F.array(*[F.col(c) for c in cols]), lambda v: F.coalesce(F.length(v) > limit, F.lit(False)))


def split_overlong(df: DataFrame, schema: T.StructType, limit: int = schemas.TEXT_LIMIT) -> tuple[DataFrame, DataFrame]:
    """(rows that fit the declared text limit, rows that do not)."""
    bad = overlong_text(schema, limit)
    return df.where(~bad), df.where(bad)


def table_path(source_dir: str, name: str) -> str:
    return f"{source_dir.rstrip('/')}/{name}.parquet"


def read_raw(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """One raw extract stored as Parquet, conformed to its declared layout."""
    return conform(spark.read.parquet(table_path(source_dir, name)), schemas.BRONZE[name])


def read_extract_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    """Delivered CSV files, one row per physical line."""
    return conform(spark.read.parquet(table_path(source_dir, "extract_lines")), schemas.EXTRACT_LINES)


def read_csv_lines(spark: SparkSession, path: str) -> DataFrame:
    """The lines of comma-separated files after each file's header: ``file_name`` and ``line``.

    Every line is kept, also a blank one.  Lines end at a line feed; a carriage
    return before it stays.  A header is known by its place, the first line of
    a file, whatever it says.  Its number comes from a first scan, which returns
    one row for each file, small enough to send to every task.
    """
    lines = spark.read.option("lineSep", "\n").text(path).select(
        F.col("_metadata.file_path").alias("file_name"), F.col("_metadata.file_block_start").alias("_start"),
        F.monotonically_increasing_id().alias("_line"), F.col("value").alias("line"))
    headers = lines.where("_start = 0").groupBy("file_name").agg(F.min("_line").alias("_line"))
    return lines.join(F.broadcast(headers), ["file_name", "_line"], "left_anti").select("file_name", "line")
