"""Jobs on trips: the trajectories of occupied taxis."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..columns import TRAJECTORY_KEY
from ..operators.quantiles import exact_quantile
from ..session import materialize
from .fixes import step_table

ZONES = ("from_longitude_zone", "from_latitude_zone", "to_longitude_zone", "to_latitude_zone")


def zone_of(coordinate: Column, degrees: float) -> Column:
    """Zone k holds coordinates from k to below k + 1 times ``degrees``, judged in whole millionths of a degree."""
    return F.floor(F.round(F.round(coordinate, 6) * 1e6) / round(degrees * 1e6)).cast("int")


def trips(steps: DataFrame) -> DataFrame:
    """Where and when each trip starts and ends, and how far it goes, from the numbered steps of all trajectories."""
    place = F.struct("longitude", "latitude")
    return steps.where("status = 1").groupBy(*TRAJECTORY_KEY).agg(
        F.min_by(place, "step").alias("start"), F.max_by(place, "step").alias("end"),
        F.sum("distance").alias("total_distance"),
        F.timestamp_diff("SECOND", F.min("time"), F.max("time")).cast("double").alias("seconds"))


def trip_flows(spark: SparkSession, tables: str, degrees: float = 0.05) -> DataFrame:
    """Number of trips between each pair of zones that occurs, with their median distance and duration.

    Zones are squares of ``degrees``.  Positions that were out of range lie in zone 0.
    """
    found = trips(step_table(spark, tables))
    places = [F.col(f"{end}.{name}") for end in ("start", "end") for name in ("longitude", "latitude")]
    flows = materialize(found.select(*[zone_of(x, degrees).alias(name) for name, x in zip(ZONES, places, strict=True)],
                                     "total_distance", "seconds"))
    counts = flows.groupBy(*ZONES).agg(F.count(F.lit(1)).alias("n_trips"))
    distance = exact_quantile(flows, ZONES, "total_distance", 0.5, width=100.0, out="median_distance")
    seconds = exact_quantile(flows, ZONES, "seconds", 0.5, width=10.0, out="median_seconds")
    return counts.join(distance, list(ZONES)).join(seconds, list(ZONES))
