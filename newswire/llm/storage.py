"""Intermediate tables in the folder that all executors share."""

from __future__ import annotations

from pyspark.sql import DataFrame

from newswire.session import work_dir


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a fresh Parquet folder and return the written table.

    This cuts the lineage: whatever reads the result, repeatedly or after an
    executor was lost, starts from the files instead of the original plan.
    """
    path = work_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
