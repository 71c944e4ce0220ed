"""Writers for stage outputs and reports.

Stages hand tables to each other as Parquet, which keeps types and nulls.
CSV is for exported reports only: an empty string reads back as null there.
All writers overwrite, so rerunning a job over the same input is idempotent.
"""

from __future__ import annotations

from pyspark.sql import DataFrame


def write_parquet(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as Parquet (overwriting) and return the written table."""
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.parquet(path)


def write_csv(df: DataFrame, path: str, single_file: bool = False) -> None:
    """Write a headed CSV report with quotes escaped by doubling.

    ``single_file`` gathers the rows into one file. Use it only for summary
    tables whose size is bounded by their group count, never for entity tables.
    """
    out = df.coalesce(1) if single_file else df
    (out.write.mode("overwrite")
        .option("header", True).option("escape", '"').option("quote", '"')
        .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
        .option("timestampNTZFormat", "yyyy-MM-dd HH:mm:ss")
        .csv(path))


def write_ids(df: DataFrame, key: str, path: str) -> None:
    """Write one id per line, no header."""
    df.select(df[key].cast("string")).write.mode("overwrite").text(path)
