"""Per-step motion features and per-trajectory aggregates."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.geodesic import haversine, with_geodesic_distance
from ..functions.times import seconds_between


def add_step_motion(df: DataFrame, *, spherical: bool = False) -> DataFrame:
    """Add distance (m), duration (s) and speed (m/s) from ``prev_*`` columns.

    At a trajectory's first step (no previous point) all three are 0.  Speed
    is distance over duration when the duration is positive, else 0, with no
    upper limit.
    """
    c = F.col
    if spherical:
        df = df.withColumn("distance", haversine(c("prev_latitude"), c("prev_longitude"),
                                                 c("latitude"), c("longitude")))
    else:
        df = with_geodesic_distance(df, "distance", "prev_latitude", "prev_longitude",
                                    "latitude", "longitude")
    df = df.withColumns({
        "distance": F.coalesce(c("distance"), F.lit(0.0)),
        "duration": F.coalesce(seconds_between(c("prev_time"), c("time")), F.lit(0.0)),
    })
    return df.withColumn(
        "speed",
        F.when(c("duration") > 0, c("distance") / F.when(c("duration") > 0, c("duration")))
        .otherwise(F.lit(0.0)))


def trajectory_aggregates(points: DataFrame, key, weight: str | None = "copies",
                          extent: bool = False) -> DataFrame:
    """Per trajectory: status, n_points, total_distance and average_speed.

    ``points`` may be collapsed (a ``weight`` column counting copies from
    ``step`` on, whose extra copies contribute 0 distance and 0 speed) or one row per point
    (``weight=None``).  Average speed is the unweighted mean of step speeds,
    the 0 of the first step included.  Partial aggregation runs before the
    shuffle, so a very long trajectory does not gather in one task.
    """
    n = F.max(F.col("step") + F.col(weight) - 1) if weight else F.count(F.lit(1))
    more = []
    if extent:
        more = [F.min("time").alias("start_time"), F.max("time").alias("end_time"),
                F.min("longitude").alias("min_longitude"), F.max("longitude").alias("max_longitude"),
                F.min("latitude").alias("min_latitude"), F.max("latitude").alias("max_latitude")]
    return (points.groupBy(*key)
            .agg(F.min("status").alias("status"),
                 n.cast("long").alias("n_points"),
                 F.sum("distance").alias("total_distance"),
                 F.sum("speed").alias("__speed_sum"), *more)
            .withColumn("average_speed", F.col("__speed_sum") / F.col("n_points"))
            .drop("__speed_sum"))
