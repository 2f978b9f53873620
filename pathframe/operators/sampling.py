"""Train/test splits and mini-batch assignment by key hashing.

Membership is a pure function of the key and a seed, so it is identical
under any partitioning and does not change when new data arrives.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..columns import TRAJECTORY_KEY


def _key_text(seed: int, cols) -> Column:
    parts = [F.lit(str(int(seed)))]
    for c in cols:
        if c == "date":
            parts.append(F.date_format(F.col(c), "yyyy-MM-dd"))
        else:
            parts.append(F.col(c).cast("string"))
    return F.concat_ws(":", *parts)


def bucket_of(seed: int, cols, buckets: int = 100) -> Column:
    """First eight hex digits of MD5("seed:k1:k2:..."), modulo ``buckets``."""
    h = F.md5(_key_text(seed, cols))
    return F.pmod(F.conv(F.substring(h, 1, 8), 16, 10).cast("long"), F.lit(buckets))


def split_of(seed: int = 42, cols=TRAJECTORY_KEY, test_percent: int = 20) -> Column:
    """'test' for about ``test_percent``% of keys, else 'train'."""
    return F.when(bucket_of(seed, cols) < test_percent, F.lit("test")).otherwise(F.lit("train"))


def epoch_order(seed: int, epoch: Column, key=TRAJECTORY_KEY, slices: int = 64) -> tuple[Column, Column]:
    """(slice, order): sorted by both and the key, rows stand in a random order of their own for each epoch."""
    order = F.xxhash64(F.lit(int(seed)), epoch, *[F.col(k) for k in key])
    return F.pmod(order, F.lit(slices)), order


def shard_of(seed: int, shards: int, key=TRAJECTORY_KEY) -> Column:
    """The shard of a row, the same in every epoch."""
    return F.pmod(F.xxhash64(F.lit(int(seed)), *[F.col(k) for k in key]), F.lit(shards)).cast("int")


def assign_batches(keys: DataFrame, *, key=TRAJECTORY_KEY, shards: int = 4,
                   batch_size: int = 32, epoch: int = 0, seed: int = 42,
                   sub_buckets: int = 64) -> DataFrame:
    """Deal rows into ``shards`` and batches of ``batch_size`` for one epoch.

    The shard is a hash of the seed and key alone, so it is fixed across
    epochs.  Within a shard, rows are ordered by a hash of (seed, epoch, key),
    which reshuffles every epoch, and numbered consecutively; batch_id is
    that number divided by the batch size.  Numbering is a two-level prefix
    count: rows are numbered inside ``sub_buckets`` slices of each shard by a
    window, and slice offsets come from a table of shards x slices rows, so
    no single task has to number a whole shard.
    """
    key = list(key)
    c = F.col
    part, order = epoch_order(seed, F.lit(int(epoch)), key, sub_buckets)
    x = keys.select(*key).withColumns({"shard": shard_of(seed, shards, key), "__order": order, "__slice": part})
    w = Window.partitionBy("shard", "__slice").orderBy("__order", *key)
    x = x.withColumn("__pos", F.row_number().over(w) - 1)
    sizes = x.groupBy("shard", "__slice").agg(F.count(F.lit(1)).alias("__n"))
    ws = Window.partitionBy("shard").orderBy("__slice").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.withColumn("__off", F.coalesce(F.sum("__n").over(ws), F.lit(0))).drop("__n")
    # shards x sub_buckets rows at most: a size fixed by the parameters.
    x = x.join(F.broadcast(offsets), ["shard", "__slice"])
    x = x.withColumn("batch_id", F.floor((c("__pos") + c("__off")) / F.lit(batch_size)).cast("long"))
    return x.select(*key, "shard", "batch_id")
