"""Profiling and data-quality checks over whole tables.

Checks return the offending rows or counts as a ``DataFrame``; nothing is
sampled and nothing is collected.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from churnlens import params
from churnlens.functions.columns import STATE_PATTERN, parse_event_time


def _union(frames: Sequence[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, frames)


def row_counts(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Records per table, repeated rows counted each time."""
    return _union([df.agg(F.count("*").alias("row_count")).select(
        F.lit(name).alias("table_name"), "row_count") for name, df in tables.items()])


def time_range(df: DataFrame, column: str = "date") -> DataFrame:
    """Earliest and latest usable time, and how many rows do not parse."""
    t = parse_event_time(column)
    return df.agg(F.min(t).alias("min_date"), F.max(t).alias("max_date"),
                  F.count_if(t.isNull()).alias("unparsed"))


def anchor_date(df: DataFrame, column: str = "date") -> DataFrame:
    """Latest usable time, its calendar day and that month's last day."""
    latest = df.agg(F.max(parse_event_time(column)).alias("latest"))
    return latest.select("latest", F.to_date("latest").alias("anchor_day"),
                         F.last_day(F.to_date("latest")).alias("anchor_month_end"))


def preview(df: DataFrame, name: str, n: int = 3) -> DataFrame:
    """The first ``n`` rows by the first column, then every other column's text.

    Rows are rendered as JSON with every column named (nulls kept). The limit is
    a per-partition top-n, so the table is never gathered.
    """
    first, *rest = df.columns
    order = [F.col(first).asc_nulls_first()] + [F.col(c).cast("string").asc_nulls_first() for c in rest]
    top = df.orderBy(*order).limit(n)
    rendered = top.select(
        F.lit(name).alias("table_name"),
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("position"),
        F.array(*[F.lit(c) for c in df.columns]).alias("columns"),
        F.to_json(F.struct(*[F.col(c) for c in df.columns]), {"ignoreNullFields": "false"}).alias("rows"))
    return rendered


def _missing(field: T.StructField) -> Column:
    c = F.col(field.name)
    if isinstance(field.dataType, (T.DoubleType, T.FloatType)):
        return c.isNull() | F.isnan(c)
    return c.isNull()


def null_rates(df: DataFrame, name: str, top: int = 10) -> DataFrame:
    """Missing fraction of every column (NaN counts; a struct only when itself null).

    One aggregate computes all rates; the unpivoted result has a row per column,
    so ranking it touches only that many rows.
    """
    rates = df.agg(*[F.avg(_missing(f).cast("double")).alias(f.name) for f in df.schema.fields])
    long = rates.unpivot([], list(df.columns), "column_name", "null_rate")
    ranked = long.withColumn("_rn", F.row_number().over(
        Window.orderBy(F.col("null_rate").desc(), F.col("column_name"))))
    return ranked.filter(F.col("_rn") <= top).select(
        F.lit(name).alias("table_name"), "column_name", F.col("null_rate").cast("double"))


def table_checks(df: DataFrame, name: str, faults: Mapping[str, Column] | None = None, top: int = 0) -> DataFrame:
    """``table_name, check, subject, value``: row count, rows with each fault, and the ``top`` null rates, in one pass."""
    def found(check: str, value: Column, subject: str | None = None) -> Column:
        return F.struct(F.lit(name).alias("table_name"), F.lit(check).alias("check"),
                        F.lit(subject).cast("string").alias("subject"), value.cast("double").alias("value"))

    checks = [found("rows", F.count("*")), *[found(check, F.count_if(fault)) for check, fault in (faults or {}).items()]]
    rates = [found("null_rate", F.avg(_missing(f).cast("double")), f.name) for f in df.schema.fields] if top else []
    rows = df.agg(F.array(*checks, *rates).alias("c")).select(F.explode("c").alias("c")).select("c.*")
    place = F.row_number().over(Window.partitionBy("check").orderBy(F.col("value").desc_nulls_last(), F.col("subject")))
    return rows.withColumn("_rn", place).filter((F.col("check") != "null_rate") | (F.col("_rn") <= top)).drop("_rn")


def invalid_codes(df: DataFrame, column: str = "state", pattern: str = STATE_PATTERN) -> DataFrame:
    """Distinct values not matching ``pattern`` (null included) with their row counts."""
    bad = df.filter(~F.coalesce(F.col(column).rlike(pattern), F.lit(False)))
    return bad.groupBy(column).agg(F.count("*").alias("businesses"))


def range_violations(df: DataFrame, column: str = "stars", lo: float = params.STARS_LO,
                     hi: float = params.STARS_HI) -> DataFrame:
    """Rows whose value is null or outside ``[lo, hi]``."""
    return df.filter(outside(column, lo, hi))


def outside(column: str = "stars", lo: float = params.STARS_LO, hi: float = params.STARS_HI) -> Column:
    """Whether a value is null or outside ``[lo, hi]``."""
    return ~F.coalesce(F.col(column).between(lo, hi), F.lit(False))


def orphan_keys(child: DataFrame, parent: DataFrame, key: str) -> DataFrame:
    """Child rows whose key is null or absent from the parent (an anti join)."""
    return child.join(parent.select(key), key, "left_anti")


def duplicate_ids(df: DataFrame, key: str = "review_id") -> DataFrame:
    """Keys on two or more rows, with their copy count and number of distinct variants."""
    # nulls leave a hash as it is, so which values are null is hashed too
    content = F.xxhash64(*df.columns, *[F.isnull(c) for c in df.columns])
    variants = df.select(key, content.alias("_content")).groupBy(key, "_content").agg(F.count("*").alias("_n"))
    per_key = variants.groupBy(key).agg(F.sum("_n").cast("bigint").alias("copies"),
                                        F.count("*").alias("variants"))
    return (per_key.filter(F.col("copies") >= 2)
            .withColumn("identical", F.col("variants") == 1))


def value_counts(df: DataFrame, column: str, by: Sequence[str] = ()) -> DataFrame:
    """Rows per value of ``column`` (null included), optionally within groups."""
    return df.groupBy(*by, column).count()


def describe_numeric(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Count, mean, sample std, min, exact quartiles and max of each column, one row each."""
    aggs = []
    for c in columns:
        v = F.col(c).cast("double")
        aggs.append(F.struct(
            F.count(v).alias("count"), F.avg(v).alias("mean"), F.stddev_samp(v).alias("std"),
            F.min(v).alias("min"),
            F.percentile(v, F.array(F.lit(0.25), F.lit(0.5), F.lit(0.75))).alias("q"),
            F.max(v).alias("max")).alias(c))
    wide = df.agg(*aggs)
    long = wide.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(c).alias("s")) for c in columns])).alias("r"))
    return long.select(
        F.col("r.column_name").alias("column_name"), F.col("r.s.count").alias("count"),
        F.col("r.s.mean").alias("mean"), F.col("r.s.std").alias("std"), F.col("r.s.min").alias("min"),
        F.col("r.s.q")[0].alias("p25"), F.col("r.s.q")[1].alias("p50"), F.col("r.s.q")[2].alias("p75"),
        F.col("r.s.max").alias("max"))


def leaf_columns(schema: T.StructType, prefix: str = "") -> list[tuple[str, T.DataType]]:
    """Names and types of all columns, with the fields of a struct as ``struct.field``."""
    found = []
    for field in schema.fields:
        if isinstance(field.dataType, T.StructType):
            found += leaf_columns(field.dataType, f"{prefix}{field.name}.")
        else:
            found.append((f"{prefix}{field.name}", field.dataType))
    return found


def column_accounts(df: DataFrame, name: str) -> DataFrame:
    """Rows, nulls and content totals of every column, to compare a table with its copy.

    ``characters`` sums the code points of a string column, ``total`` the values of a
    numeric one. All columns are counted in one pass.
    """
    def account(column: str, kind: T.DataType) -> F.Column:
        text = isinstance(kind, T.StringType)
        content = F.coalesce(F.sum(F.length(column) if text else F.col(column)).cast("double"), F.lit(0.0))
        return F.struct(F.lit(name).alias("table_name"), F.lit(column).alias("column_name"), F.count("*").alias("rows"),
                        F.count_if(F.col(column).isNull()).alias("nulls"),
                        (content if text else F.lit(None)).cast("bigint").alias("characters"),
                        (F.lit(None) if text else content).cast("double").alias("total"))

    accounts = F.array(*[account(*leaf) for leaf in leaf_columns(df.schema)])
    return df.agg(accounts.alias("a")).select(F.explode("a").alias("a")).select("a.*")
