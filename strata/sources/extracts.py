"""Delivered CSV files, one row per physical line: parse, validate and quarantine.

A delivery is one ``(file_name, delivered_at)``; its line 1 is the header.
One trailing carriage return is ignored.  Lines are split at every comma (the
files have no quoting convention) and bound by position to the declared
layout.  A line that does not fit is rejected with a short reason naming the
first failure, so it can be repaired and re-sent.  Everything is a per-line
projection: no shuffle until a caller groups by delivery.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from strata import schemas
from strata.functions import date_from_instant_utc, parse_yyyymmdd

SALES_FILES = "sales_details_"
CUSTOMER_FILES = "cust_info_"

_WHOLE_NUMBER = r"^-?[0-9]+\z"
_ISO_DATE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"


def _text(line: str = "line") -> Column:
    """The line without one trailing carriage return."""
    return F.regexp_replace(F.col(line), "\r\\z", "")


def _fields(text: Column) -> Column:
    return F.split(text, ",", -1)


def _field(fields: Column, i: int) -> Column:
    return F.get(fields, i)


def _value(field: Column) -> Column:
    """Empty fields are NULL; other text is kept as is, spaces included."""
    return F.when(field != "", field)


def _number_ok(field: Column, kind: str) -> Column:
    return (field == "") | (field.rlike(_WHOLE_NUMBER) & field.try_cast(kind).isNotNull())


def _date_ok(field: Column) -> Column:
    return (field == "") | (field.rlike(_ISO_DATE) & F.try_to_date(field, "yyyy-MM-dd").isNotNull())


def _layout_checks(fields: Column, schema: T.StructType) -> list[tuple[Column, Column]]:
    """(field is bad, reason) per declared column, in order."""
    checks = []
    for i, f in enumerate(schema.fields):
        v = _field(fields, i)
        if isinstance(f.dataType, T.StringType):
            bad = F.length(v) > schemas.TEXT_LIMIT
            reason = f"{f.name} over {schemas.TEXT_LIMIT} characters"
        elif isinstance(f.dataType, T.DateType):
            bad = ~_date_ok(v)
            reason = f"{f.name} not a date yyyy-mm-dd"
        else:
            kind = f.dataType.simpleString()
            bad = ~_number_ok(v, kind)
            reason = f"{f.name} not a valid {kind}"
        checks.append((bad, F.lit(reason)))
    return checks


def _reject_reason(text: Column, fields: Column, schema: T.StructType) -> Column:
    """NULL for a good line, else the first failure."""
    n = len(schema.fields)
    out = F.when(text == "", F.lit("empty line")).when(
        F.size(fields) != n, F.concat(F.lit(f"expected {n} fields, found "), F.size(fields).cast("string"))
    )
    for bad, reason in _layout_checks(fields, schema):
        out = out.when(bad, reason)
    return out


def _typed(fields: Column, schema: T.StructType) -> list[Column]:
    cols = []
    for i, f in enumerate(schema.fields):
        v = _value(_field(fields, i))
        if isinstance(f.dataType, T.StringType):
            cols.append(v.alias(f.name))
        elif isinstance(f.dataType, T.DateType):
            cols.append(F.try_to_date(v, "yyyy-MM-dd").alias(f.name))
        else:
            cols.append(v.try_cast(f.dataType).alias(f.name))
    return cols


def _data_lines(extract_lines: DataFrame, marker: str) -> DataFrame:
    return extract_lines.where(F.col("file_name").contains(marker) & (F.col("line_no") != 1))


def check_lines(lines: DataFrame, schema: T.StructType) -> DataFrame:
    """Each ``line`` with its reject reason (NULL when good) and typed fields, after all other columns."""
    text = _text()
    parsed = F.struct(text.alias("t"), _fields(text).alias("f"))
    # The checks read the split fields many times.  Binding them once through a
    # lambda keeps the line split once per row even after the optimizer pushes
    # a filter on ``reason`` below the projection.
    reason = F.transform(F.array(parsed), lambda p: _reject_reason(p["t"], p["f"], schema))[0]
    return lines.withColumn("_parsed", parsed).select(*lines.columns, reason.alias("reason"), *_typed(F.col("_parsed.f"), schema))


def classify_lines(extract_lines: DataFrame, marker: str, schema: T.StructType) -> DataFrame:
    """Every data line of the matching files, checked."""
    return check_lines(_data_lines(extract_lines, marker).select("file_name", "delivered_at", "line_no", "line"), schema)


def classify_sales_lines(extract_lines: DataFrame) -> DataFrame:
    return classify_lines(extract_lines, SALES_FILES, schemas.BRONZE["crm_sales_details"])


def classify_customer_lines(extract_lines: DataFrame) -> DataFrame:
    return classify_lines(extract_lines, CUSTOMER_FILES, schemas.BRONZE["crm_cust_info"])


def ingest_sales_files(extract_lines: DataFrame) -> DataFrame:
    """Good sales lines of every delivery, typed by position; dates stay yyyymmdd integers."""
    names = schemas.BRONZE["crm_sales_details"].fieldNames()
    return classify_sales_lines(extract_lines).where(F.col("reason").isNull()).select(
        "file_name", "delivered_at", "line_no", *names
    )


def customer_deliveries(extract_lines: DataFrame) -> DataFrame:
    """Good customer lines of every delivery, typed by position."""
    names = schemas.BRONZE["crm_cust_info"].fieldNames()
    return classify_customer_lines(extract_lines).where(F.col("reason").isNull()).select(
        "file_name", "delivered_at", "line_no", *names
    )


def quarantine_rejected_lines(extract_lines: DataFrame) -> DataFrame:
    """Every rejected data line of sales and customer files, with the reason."""
    cols = ["file_name", "delivered_at", "line_no", "line", "reason"]
    sales = classify_sales_lines(extract_lines).where(F.col("reason").isNotNull()).select(*cols)
    customers = classify_customer_lines(extract_lines).where(F.col("reason").isNotNull()).select(*cols)
    return sales.unionByName(customers)


def quarantine_summary(extract_lines: DataFrame) -> DataFrame:
    """Rejected data lines per delivered file and reason, to tell senders what to repair."""
    return (
        quarantine_rejected_lines(extract_lines)
        .groupBy("file_name", "reason")
        .agg(
            F.count(F.lit(1)).alias("rejected_lines"),
            F.count_distinct("delivered_at").alias("deliveries"),
            F.min("line_no").alias("first_line_no"),
        )
    )


#: A good line is late when its delivery date is more than this many days after its order date.
LATE_AFTER_DAYS = 1


def delivery_lateness(extract_lines: DataFrame) -> DataFrame:
    """Per sales delivery: good, rejected and late lines, the longest delay, and redelivery.

    A delivery with only a header has no lines but is one row like any other.
    The per-file window runs over one row per delivery.
    """
    lines = classify_sales_lines(extract_lines)
    good = F.col("reason").isNull()
    delay = F.when(good, F.datediff(date_from_instant_utc("delivered_at"), parse_yyyymmdd("sls_order_dt")))
    per = lines.groupBy("file_name", "delivered_at").agg(
        F.count(F.when(good, 1)).alias("good_lines"),
        F.count(F.when(~good, 1)).alias("rejected_lines"),
        F.count(F.when(delay > LATE_AFTER_DAYS, 1)).alias("late_lines"),
        F.max(delay).cast("int").alias("max_delay_days"),
    )
    deliveries = extract_lines.where(F.col("file_name").contains(SALES_FILES)).select("file_name", "delivered_at").distinct()
    first = F.min("delivered_at").over(Window.partitionBy("file_name"))
    return deliveries.join(per, ["file_name", "delivered_at"], "left").select(
        "file_name", "delivered_at",
        *(F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in ("good_lines", "rejected_lines", "late_lines")), "max_delay_days",
        (F.col("delivered_at") > first).alias("redelivery"),
    )


def first_deliveries(lines: DataFrame) -> DataFrame:
    """Keep only lines of each file's earliest delivery (a file counts once however often delivered).

    The earliest delivery per file is a partial aggregate (one row per file),
    semi-joined back, so a very large file is never gathered into one task.
    """
    first = lines.groupBy("file_name").agg(F.min("delivered_at").alias("delivered_at"))
    return lines.join(first, ["file_name", "delivered_at"], "left_semi")
