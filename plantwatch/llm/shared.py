"""Cutting lineage in the folder that all executors share."""

from __future__ import annotations

from pyspark.sql import DataFrame

from plantwatch.session import checkpoint_root


def computed(df: DataFrame) -> DataFrame:
    """The frame with its rows computed once and kept under `spark.checkpoint.dir`, whoever fails later."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint()
