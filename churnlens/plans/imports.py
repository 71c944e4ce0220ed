"""Bring the site's JSON-lines exports into Parquet."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from churnlens.operators.quality import column_accounts
from churnlens.plans.common import output_dir
from churnlens.sources.schemas import RAW_TABLES
from churnlens.sources.sinks import write_parquet
from churnlens.sources.tables import export_path, read_jsonl, table_path


def import_exports(spark: SparkSession, exports_dir: str, folder: str | None = None) -> DataFrame:
    """Import ``review.json``, ``reviewer.json`` and the others; account for every imported column.

    The exports are read with the declared schemas, and a line that is not a valid
    record fails the import. The tables are written to ``folder`` under the names that
    the other jobs read; the accounts come from the written tables.
    """
    folder = folder or output_dir(spark, "import_exports", exports_dir)
    stored = {name: write_parquet(read_jsonl(spark, export_path(exports_dir, name), schema), table_path(folder, name))
              for name, schema in RAW_TABLES.items()}
    return reduce(DataFrame.unionByName, [column_accounts(df, name) for name, df in stored.items()])
