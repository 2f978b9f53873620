"""Global trajectory numbering that lets a run continue across groups.

The original numbering compares each point with the previous one over the
whole table ordered by plate, date and time, so a run carries over into the
next plate or day when the status matches.  Rather than one window over the
whole table, per-day run numbers are combined in two small scans: days
within a plate, then plates across the fleet.  Each level is a table of one
row per group (plate-day, then plate).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def _chain(rows: DataFrame, part, order: str, prefix: str) -> DataFrame:
    """Number runs across consecutive segments.

    ``rows`` has one row per segment with ``n_runs``, ``first_status`` and
    ``last_status``.  Adds ``<prefix>merge`` (the segment's first run
    continues the previous segment's last) and ``<prefix>base`` (runs
    numbered before the segment), so that local run r becomes
    base + r - merge.
    """
    c = F.col
    w = (Window.partitionBy(*part) if part else Window).orderBy(order)
    before = w.rowsBetween(Window.unboundedPreceding, -1)
    rows = rows.withColumn(f"{prefix}merge", F.coalesce(
        (F.lag("last_status").over(w) == c("first_status")).cast("long"), F.lit(0)))
    return rows.withColumn(f"{prefix}base", F.coalesce(
        F.sum(c("n_runs") - c(f"{prefix}merge")).over(before), F.lit(0)))


def stitched_offsets(day_runs: DataFrame) -> DataFrame:
    """Per (plate, date): ``offset`` such that trajectory_id = offset + run.

    ``day_runs`` has one row per (plate, date, run) with its status.
    """
    c = F.col
    days = day_runs.groupBy("plate", "date").agg(
        F.max("run").alias("n_runs"),
        F.min_by("status", "run").alias("first_status"),
        F.max_by("status", "run").alias("last_status"))
    days = _chain(days, ["plate"], "date", "d_")
    plates = days.groupBy("plate").agg(
        F.sum(c("n_runs") - c("d_merge")).alias("n_runs"),
        F.min_by("first_status", "date").alias("first_status"),
        F.max_by("last_status", "date").alias("last_status"))
    # One row per plate: the fleet size bounds this serial scan.
    plates = _chain(plates, [], "plate", "p_").select("plate", "p_merge", "p_base")
    out = days.join(plates, "plate")
    return out.select("plate", "date", (c("p_base") - c("p_merge") + c("d_base") - c("d_merge"))
                      .cast("long").alias("offset"))
