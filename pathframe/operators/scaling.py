"""Min-max scaling and time-of-day encoding of point features."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..columns import SCALED
from ..functions.times import cos_time, sin_time


def fit_bounds(df: DataFrame, features=SCALED) -> DataFrame:
    """One row: ``<f>_min`` and ``<f>_max`` of each feature over all rows.

    A single global aggregate; partial aggregation runs on every partition
    and only one row per partition is shuffled.  Empty input gives nulls.
    """
    aggs = []
    for f in features:
        aggs += [F.min(f).cast("double").alias(f"{f}_min"), F.max(f).cast("double").alias(f"{f}_max")]
    return df.agg(*aggs)


def _scaled(x, lo, hi):
    span = hi - lo
    return F.when(span != 0, (x - lo) / F.when(span != 0, span)).otherwise(F.lit(0.0))


def apply_bounds(df: DataFrame, bounds: DataFrame, features=SCALED) -> DataFrame:
    """Scale each feature to (x - min) / (max - min), 0.0 where max = min.

    ``bounds`` is the one-row table of :func:`fit_bounds`; it is joined by
    broadcast, which is safe because it is one row whatever the input size.
    No clipping: values outside the fitted range fall outside [0, 1].
    """
    b = bounds.select(*[F.col(f"{f}_{s}").alias(f"__{f}_{s}") for f in features for s in ("min", "max")])
    x = df.crossJoin(F.broadcast(b))
    x = x.withColumns({f: _scaled(F.col(f), F.col(f"__{f}_min"), F.col(f"__{f}_max"))
                       for f in features})
    return x.drop(*[f"__{f}_{s}" for f in features for s in ("min", "max")])


def apply_stored_bounds(df: DataFrame, mins, maxs, features=SCALED) -> DataFrame:
    """Scale with bounds stored with a model (literals, never refitted)."""
    return df.withColumns({f: _scaled(F.col(f), F.lit(float(lo)), F.lit(float(hi)))
                           for f, lo, hi in zip(features, mins, maxs)})


def add_time_of_day(df: DataFrame, time: str = "time") -> DataFrame:
    """sin_time and cos_time: the cyclic encoding of the time of day."""
    return df.withColumns({"sin_time": sin_time(F.col(time)), "cos_time": cos_time(F.col(time))})
