"""The trajectory pipeline: clean fixes -> ordered steps with motion -> summaries.

Everything downstream (features, sequences, splits, scoring) starts from
:func:`steps`, which returns one row per distinct point with its run, step,
step distance, duration and speed, and a ``copies`` count for repeated rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..columns import DAY_KEY, POINT_ORDER
from ..operators.clean import clean_fixes, zero_out_of_range
from ..operators.motion import add_step_motion, trajectory_aggregates
from ..operators.scan import busy_chunks, collapse_copies, expand_copies, run_scan
from ..operators.sequences import assemble, length_cap, lengths
from ..session import job_path

CHUNK_SECONDS = 3600


def prepared_points(raw: DataFrame, *, keep=()) -> DataFrame:
    """Clean fixes with out-of-range coordinates set to 0."""
    return zero_out_of_range(clean_fixes(raw, keep=keep))


def steps(points: DataFrame, *, keys=DAY_KEY, order=POINT_ORDER, status: str = "status",
          extra=(), chunk_seconds: int = CHUNK_SECONDS, spherical: bool = False,
          max_chunk_rows: int | None = None) -> DataFrame:
    """Collapsed, numbered and measured points.

    ``points`` holds ``keys``, ``order`` (time first), status, longitude and
    latitude, plus ``extra`` columns to carry along.  Returns one row per
    distinct point with ``copies``, ``run``, ``step`` (of the first copy) and
    distance, duration and speed to the previous point of the same run.

    A task orders the points of an entity's time chunk.  With
    ``max_chunk_rows``, busier chunks are divided first, which reads the points
    another time and writes a small table of their borders.
    """
    cols = list(dict.fromkeys([*keys, *order, status, "longitude", "latitude", *extra]))
    distinct = collapse_copies(points.select(*cols), cols)
    busy = None
    if max_chunk_rows:
        written = job_path(points.sparkSession, "busy_chunks")  # written, so that Spark knows its size
        found = busy_chunks(distinct, keys, order[0], max_chunk_rows, chunk_seconds=chunk_seconds)
        found.write.parquet(written)
        busy = points.sparkSession.read.schema(found.schema).parquet(written)
    scanned = run_scan(distinct, keys, order, status=status, carry=("time", "longitude", "latitude"),
                       chunk_seconds=chunk_seconds, busy=busy)
    measured = add_step_motion(scanned, spherical=spherical)
    return measured.drop("prev_time", "prev_longitude", "prev_latitude")


def point_steps(step_rows: DataFrame) -> DataFrame:
    """One row per point again (copies expanded), with an INT ``step``."""
    return expand_copies(step_rows).withColumn("step", F.col("step").cast("int"))


def summary(step_rows: DataFrame, *, keys=DAY_KEY, extent: bool = False) -> DataFrame:
    """Per trajectory: status, n_points, total_distance, average_speed.

    With ``extent``, also start/end time and the bounding box.
    """
    return trajectory_aggregates(step_rows, [*keys, "run"], weight="copies", extent=extent)


def with_aggregates(point_rows: DataFrame, summary_rows: DataFrame, *, keys=DAY_KEY) -> DataFrame:
    """Attach total_distance and average_speed to every point of a trajectory.

    A many-to-one equi-join on the trajectory key; adaptive execution splits
    the partitions of very long trajectories on the point side.
    """
    agg = summary_rows.select(*keys, "run", "total_distance", "average_speed")
    return point_rows.join(agg, on=[*keys, "run"], how="inner")


def feature_points(points: DataFrame, *, keys=DAY_KEY, order=POINT_ORDER, extra=(),
                   chunk_seconds: int = CHUNK_SECONDS) -> DataFrame:
    """Unscaled point table: motion plus trajectory aggregates, one row per point."""
    from ..session import materialize
    st = materialize(steps(points, keys=keys, order=order, extra=extra, chunk_seconds=chunk_seconds))
    return with_aggregates(point_steps(st), summary(st, keys=keys), keys=keys)


def scaled_features(unscaled: DataFrame, bounds: DataFrame | None = None) -> DataFrame:
    """Min-max scale the six features (bounds fitted on the input when not given)
    and add the cyclic time-of-day encoding."""
    from ..operators.scaling import add_time_of_day, apply_bounds, fit_bounds
    if bounds is None:
        bounds = fit_bounds(unscaled)
    return add_time_of_day(apply_bounds(unscaled, bounds))


def capped_sequences(features: DataFrame, cap: DataFrame, *, label: str = "plate") -> DataFrame:
    """One labelled sequence per trajectory, cut at the fitted ``cap``."""
    seq = assemble(features, cap, label=label)
    return seq.withColumn("label", F.col("label").cast(features.schema[label].dataType))


def fitted_sequences(features: DataFrame, *, label: str = "plate") -> tuple[DataFrame, DataFrame]:
    """Sequences capped at the 95th percentile of the input's trajectory lengths.

    Returns (sequences, cap row).
    """
    cap = length_cap(lengths(features))
    return capped_sequences(features, cap, label=label), cap
