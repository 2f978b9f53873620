"""Trajectory lengths, the length cap and fixed-order feature sequences."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..columns import FEATURES, TRAJECTORY_KEY


def feature_vector(features=FEATURES):
    """The model input of one point: the features as 32-bit floats, in order."""
    return F.array(*[F.col(f).cast("float") for f in features])


def lengths(points: DataFrame, key=TRAJECTORY_KEY) -> DataFrame:
    """Points per trajectory (``length``, BIGINT)."""
    return points.groupBy(*key).agg(F.count(F.lit(1)).alias("length"))


def length_cap(lengths_df: DataFrame, q: float = 0.95, column: str = "length") -> DataFrame:
    """One row: n_trajectories, p95, cap and n_truncated.

    ``percentile`` is exact with linear interpolation; it keeps one counter
    per distinct length, so its memory is bounded by the longest trajectory,
    not by the number of trajectories.  The cap is the percentile rounded to
    6 decimals and floored, so float noise cannot move it by one.
    """
    stats = lengths_df.agg(
        F.count(F.lit(1)).alias("n_trajectories"),
        F.percentile(F.col(column), F.lit(q)).alias("p95"))
    stats = stats.withColumn("cap", F.floor(F.round("p95", 6)).cast("int"))
    trunc = lengths_df.crossJoin(F.broadcast(stats.select("cap"))).agg(
        F.count_if(F.col(column) > F.col("cap")).alias("n_truncated"))
    return stats.crossJoin(trunc).select(
        F.col("n_trajectories").cast("long"), F.col("p95").cast("double"), "cap",
        F.col("n_truncated").cast("long"))


def assemble(points: DataFrame, cap, key=TRAJECTORY_KEY, features=FEATURES,
             label: str | None = "plate") -> DataFrame:
    """One ordered, length-capped sequence per trajectory.

    ``points`` has ``key``, ``step`` and the features; ``cap`` is an int or
    a one-row DataFrame with a ``cap`` column.  Steps beyond the cap are
    filtered before the shuffle, so no group ever collects more than ``cap``
    vectors.  Output: key, label (if given), length, features.
    """
    if isinstance(cap, DataFrame):
        capped = points.crossJoin(F.broadcast(cap.select(F.col("cap").alias("__cap"))))
        capped = capped.where(F.col("step") <= F.col("__cap")).drop("__cap")
    else:
        capped = points.where(F.col("step") <= F.lit(int(cap)))
    item = F.struct(F.col("step").alias("s"), feature_vector(features).alias("v"))
    aggs = [F.array_sort(F.collect_list(item)).alias("__items")]
    if label:
        aggs.append(F.min_by(F.col(label), F.col("step")).alias("label"))
    grouped = capped.groupBy(*key).agg(*aggs)
    out = grouped.select(
        *key, *(["label"] if label else []),
        F.size("__items").cast("int").alias("length"),
        F.transform("__items", lambda e: e["v"]).alias("features"))
    return out


def pad(seq: DataFrame, width: str = "width", dim: int = len(FEATURES)) -> DataFrame:
    """Append zero vectors to ``features`` up to ``width`` vectors."""
    zero = F.array_repeat(F.lit(0.0).cast("float"), dim)
    fill = F.array_repeat(zero, (F.col(width) - F.col("length")).cast("int"))
    return seq.withColumn("padded", F.concat(F.col("features"), fill))
