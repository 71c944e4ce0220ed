"""Cutting lineage through the cluster's shared checkpoint folder."""

from __future__ import annotations

from pyspark.sql import DataFrame

from churnlens.sources.workspace import ensure_checkpoint_dir


def stored(df: DataFrame) -> DataFrame:
    """Compute ``df`` once and keep it in the shared checkpoint folder, so that losing executors loses nothing."""
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint()
