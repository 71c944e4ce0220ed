"""Plumbing shared by the jobs: reading the raw tables and publishing results."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from churnlens.sources.sinks import write_csv, write_parquet
from churnlens.sources.tables import read_optional, read_table
from churnlens.sources.workspace import job_dir


class Tables:
    """Lazy access to the raw tables of one export folder."""

    def __init__(self, spark: SparkSession, tables_dir: str):
        self.spark = spark
        self.dir = tables_dir

    @property
    def review(self) -> DataFrame:
        return read_table(self.spark, self.dir, "review")

    @property
    def reviewer(self) -> DataFrame:
        return read_table(self.spark, self.dir, "reviewer")

    @property
    def business(self) -> DataFrame:
        return read_table(self.spark, self.dir, "business")

    @property
    def checkin(self) -> DataFrame:
        """Check-ins may be missing from an export; then there are none."""
        return read_optional(self.spark, self.dir, "checkin")

    @property
    def tip(self) -> DataFrame:
        return read_table(self.spark, self.dir, "tip")


def output_dir(spark: SparkSession, job: str, tables_dir: str) -> str:
    return job_dir(spark, job, tables_dir)


def publish(df: DataFrame, folder: str, csv: bool = True, single_file: bool = True, order=()) -> DataFrame:
    """Store a result as Parquet under ``folder/table`` and export it as CSV under ``folder/csv``.

    The result is computed once; the CSV is written from the stored table, as one
    file in the given ``order`` if there is one, and the stored table is returned.
    """
    stored = write_parquet(df, f"{folder}/table")
    if csv:
        rows = stored.coalesce(1).sortWithinPartitions(*order) if order else stored
        write_csv(rows, f"{folder}/csv", single_file=single_file)
    return stored
