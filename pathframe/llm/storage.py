"""Intermediate tables as Parquet in the session's shared folder.

A written table cuts the lineage, survives lost executors and, unlike a
checkpoint, lets later steps read only the columns they use.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from ..session import job_path


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once and continue from the written copy."""
    path = job_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
