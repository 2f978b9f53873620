"""One point table for current fixes and older archives."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.times import parse_fix_time
from ..operators.clean import is_clean
from ..session import job_path, materialize
from ..sources.tables import read_written, write_by_date
from .fixes import archive_fixes, data_fixes

FIX = ("plate", "time", "longitude", "latitude", "status")
_POINTS = "plate long, time timestamp_ntz, longitude double, latitude double, status double, date date"


def merge_points(current: DataFrame, archive: DataFrame, path: str) -> DataFrame:
    """Merge the fixes of both tables into the point table at ``path``, each fix once.

    Both have the columns of ``FIX``.  Only dates that gain a fix are rewritten,
    so merging the same fixes again writes nothing, and a run that stopped
    halfway can be repeated.  Returns the fixes of ``current`` and ``archive``
    with ``in_current`` and ``in_archive``.
    """
    spark = current.sparkSession
    held = read_written(spark, path, _POINTS)
    tables = {"in_current": current, "in_archive": archive} | ({} if held is None else {"held": held})
    flags = ("in_current", "in_archive", "held")
    tagged = [table.select(*[F.col(name).cast("double") + 0.0 if name in FIX[2:] else F.col(name) for name in FIX],
                           *[F.lit(flag == name) for flag in flags]).toDF(*FIX, *flags)
              for name, table in tables.items()]
    rows = tagged[0]
    for table in tagged[1:]:
        rows = rows.union(table)
    merged = materialize(rows.groupBy(*FIX).agg(*[F.max(flag).alias(flag) for flag in flags])
                         .withColumn("date", F.to_date("time")))
    gaining = merged.where("not held").select("date").distinct()
    if not gaining.isEmpty():
        write_by_date(merged.join(gaining, "date", "left_semi").select(*FIX, "date"), path, ("plate", "time"),
                      keep_others=True)
    return merged.where("in_current or in_archive").select(*FIX, "in_current", "in_archive")


def backfill_fix_archive(spark: SparkSession, tables: str, out: str | None = None) -> DataFrame:
    """Merge the usable fixes of older archives into the current point table, so that both are one history."""
    current = data_fixes(spark, tables).where(is_clean()).withColumn("time", parse_fix_time(F.col("time")))
    return merge_points(current, archive_fixes(spark, tables).where("usable"), out or job_path(spark, "point_history"))
