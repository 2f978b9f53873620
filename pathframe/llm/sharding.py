"""Place documents on shards by weighted draws down a tree of regions, racks and shards.

At each level a document draws a number for every child, weighted by what the
child holds, and goes to the highest.  Draws do not depend on the other
children, so changing a weight only moves documents into or out of that
subtree.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .running import hash_bucket, running_total


class Shard(NamedTuple):
    region: int
    rack: int
    shard: int
    weight: float = 1.0


def even_tree(shards: int, per_rack: int = 2, racks: int = 2) -> list[Shard]:
    """``shards`` equal shards, filled rack by rack and region by region."""
    return [Shard(s // (per_rack * racks), s // per_rack, s) for s in range(shards)]


def grown(tree: list[Shard], weight: float = 1.0) -> list[Shard]:
    """``tree`` with one more shard in a region of its own, which takes documents only into itself."""
    return [*tree, Shard(1 + max(s.region for s in tree), 1 + max(s.rack for s in tree),
                         1 + max(s.shard for s in tree), weight)]


def _draw(key: Column, level: str, node: int, weight: float) -> Column:
    part = (F.shiftrightunsigned(F.xxhash64(key, F.lit(f"{level} {node}")), 12) + F.lit(0.5)) / F.lit(float(1 << 52))
    return F.ln(part) / F.lit(weight)


def shard_of(key: Column, tree: list[Shard]) -> Column:
    """The shard that ``key`` falls to; null keys all fall to one shard."""
    key = F.coalesce(key.cast("string"), F.lit(""))

    def choose(levels: tuple[str, ...], below: list[Shard]) -> Column:
        if not levels:
            return F.lit(below[0].shard)
        children: dict[int, list[Shard]] = {}
        for s in below:
            children.setdefault(getattr(s, levels[0]), []).append(s)
        if len(children) == 1:
            return choose(levels[1:], below)
        draws = [F.struct(_draw(key, levels[0], n, sum(s.weight for s in inner)).alias("draw"), F.lit(n).alias("node"))
                 for n, inner in children.items()]
        winner, out = F.greatest(*draws)["node"], None
        for n, inner in children.items():
            below_n = choose(levels[1:], inner)
            out = F.when(winner == n, below_n) if out is None else out.when(winner == n, below_n)
        return out

    return choose(("region", "rack", "shard"), [s for s in tree if s.weight > 0]).cast("int")


def numbered(placed: DataFrame, order: Column, shard: str = "shard") -> DataFrame:
    """Add ``slot``: each row's place in its shard, from 0 without gaps, by the hash ``order``."""
    return running_total(placed.withColumn("__order", order), shard, hash_bucket(F.col("__order")),
                         ["__order"], F.lit(1), "slot").drop("__order")
