"""Running totals within groups of any size."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def hash_bucket(order: Column, bits: int = 10) -> Column:
    """The leading bits of a 64-bit hash: buckets of even size, in the order of the (unsigned) hash."""
    return F.shiftrightunsigned(order, 64 - bits)


def running_total(df: DataFrame, group: str, bucket: Column, order: list, value: Column, name: str) -> DataFrame:
    """Add ``name``: the sum of ``value`` over the group's earlier rows.

    Rows are ordered by ``bucket`` and then by ``order``.  Totals per bucket
    are added up first, so a task only orders the rows of one bucket however
    large the group is.  ``group`` must not be null.
    """
    c = F.col
    df = df.withColumns({"__bucket": bucket, "__value": value})
    totals = df.groupBy(group, "__bucket").agg(F.sum("__value").alias("__total"))
    earlier = Window.partitionBy(group).orderBy("__bucket").rowsBetween(Window.unboundedPreceding, -1)
    totals = totals.select(group, "__bucket", F.coalesce(F.sum("__total").over(earlier), F.lit(0)).alias("__base"))
    within = Window.partitionBy(group, "__bucket").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    return (df.join(totals, [group, "__bucket"])
            .withColumn(name, c("__base") + F.coalesce(F.sum("__value").over(within), F.lit(0)))
            .drop("__bucket", "__value", "__base"))
