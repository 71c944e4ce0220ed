"""Readers for the raw tables and for the stage outputs the jobs write.

Every reader takes its location as an argument. Raw tables are read with the
declared schemas of ``churnlens.sources.schemas``, so Spark skips schema
inference and a file whose types disagree fails the read instead of silently
producing different columns.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from churnlens.sources.schemas import RAW_TABLES


def table_path(tables_dir: str, name: str) -> str:
    """Location of table ``name`` inside a folder of Parquet exports."""
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def export_path(exports_dir: str, name: str) -> str:
    """Location of table ``name`` inside a folder of JSON-lines exports."""
    return f"{exports_dir.rstrip('/')}/{name}.json"


def missing_path(err: AnalysisException) -> bool:
    return "PATH_NOT_FOUND" in str(err.getCondition() or err)


def read_table(spark: SparkSession, tables_dir: str, name: str,
               schema: T.StructType | None = None) -> DataFrame:
    """Read one raw table with its declared schema: ``name.parquet``, or ``name.json`` where there is no Parquet."""
    schema = schema or RAW_TABLES[name]
    try:
        return spark.read.schema(schema).parquet(table_path(tables_dir, name))
    except AnalysisException as err:
        if not missing_path(err):
            raise
        return read_jsonl(spark, export_path(tables_dir, name), schema)


def read_optional(spark: SparkSession, tables_dir: str, name: str,
                  schema: T.StructType | None = None) -> DataFrame:
    """Read a table that may be missing; a missing one is an empty table.

    Only a missing path is forgiven. Any other failure (wrong types, corrupt
    files) still raises.
    """
    schema = schema or RAW_TABLES[name]
    try:
        return read_table(spark, tables_dir, name, schema)
    except AnalysisException as err:
        if not missing_path(err):
            raise
        return spark.createDataFrame([], schema)


def read_jsonl(spark: SparkSession, path: str, schema: T.StructType,
               columns: Sequence[str] | None = None) -> DataFrame:
    """Read UTF-8 JSON lines with a declared schema, optionally only some columns; a malformed line fails the job."""
    df = spark.read.schema(schema).option("mode", "FAILFAST").json(path)
    return df.select(*columns) if columns else df


def read_csv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Reload a headed CSV report written by ``churnlens.sources.sinks.write_csv``."""
    return (spark.read.schema(schema)
            .option("header", True).option("escape", '"').option("multiLine", True)
            .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
            .option("timestampNTZFormat", "yyyy-MM-dd HH:mm:ss")
            .csv(path))


def read_parquet(spark: SparkSession, path: str, columns: Sequence[str] | None = None) -> DataFrame:
    """Reload a stage output, optionally only some columns (pruned at the scan)."""
    df = spark.read.parquet(path)
    return df.select(*columns) if columns else df


def read_ids(spark: SparkSession, path: str, key: str = "user_id") -> DataFrame:
    """Reload an id list written one id per line."""
    return spark.read.text(path).withColumnRenamed("value", key)
