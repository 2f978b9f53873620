"""Date-partitioned tables: write with few files per date, read one date cheaply."""

from __future__ import annotations

import datetime as dt

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def write_by_date(df: DataFrame, path: str, order=(), *, date: str = "date", keep_others: bool = False) -> None:
    """Overwrite ``path`` with one folder per date; with ``keep_others``, only the folders of dates in ``df``.

    Rows are range-partitioned on (date, *order) first, so each task writes
    a contiguous slice and a date spreads over few files; the extra columns
    let a very busy date be split across tasks.
    """
    (df.repartitionByRange(F.col(date), *[F.col(c) for c in order])
       .write.mode("overwrite").option("partitionOverwriteMode", "dynamic" if keep_others else "static")
       .partitionBy(date).parquet(path))


def read_by_date(spark: SparkSession, path: str, schema, columns, day: dt.date | str | None = None) -> DataFrame:
    """Read the table back in ``columns`` order; with ``day``, only that folder is listed."""
    df = spark.read.schema(schema).parquet(path)
    if day is not None:
        df = df.where(F.col("date") == F.lit(day).cast("date"))
    return df.select(*columns)


def read_written(spark: SparkSession, path: str, schema) -> DataFrame | None:
    """The table in ``path``, None if nothing has been written there yet."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None
