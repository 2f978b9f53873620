"""Near-duplicate embeddings by sorted projection passes.

Each pass gives every vector a code of concatenated random one-bit hashes and
sorts by it, so that vectors at a small angle mostly stand near each other.
Neighbours within a window are compared by exact cosine, which joins vectors
to groups.  Links are then counted by comparing every two vectors of a group,
in tiles, so a group may be much larger than the window.
"""

from __future__ import annotations

from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .components import connected_components
from .running import hash_bucket, running_total
from .storage import stored


def _coded(batches, passes: int, seed: int):
    """A row for each pass: its code, 64 signs of random projections."""
    for batch in batches:
        ids, rows = batch.column("id"), [np.asarray(v, np.float64) for v in batch.column("vector").to_pylist()]
        codes = np.zeros((len(rows), passes), np.uint64)
        for size in {len(v) for v in rows}:
            at = np.flatnonzero([len(v) == size for v in rows])
            planes = np.random.default_rng([seed, size]).standard_normal((size, passes * 64))
            found = np.stack([rows[i] for i in at])
            signs = (found / np.abs(found).max(1, keepdims=True) @ planes > 0).reshape(len(at), passes, 64)
            codes[at] = np.packbits(signs, axis=2).view(">u8")[..., 0]
        order = np.repeat(np.arange(len(rows)), passes)
        take = pa.array(order)
        turn = np.tile(np.arange(passes), len(rows))
        yield pa.RecordBatch.from_arrays(
            [ids.take(take), batch.column("kind").take(take), pa.array(turn.astype(np.int32)),
             pa.array(codes.ravel().view(np.int64)), batch.column("vector").take(take)],
            ["id", "kind", "pass", "code", "vector"])


def _directions(vectors: pd.Series) -> np.ndarray:
    found = np.stack(vectors.to_numpy()).astype(np.float64)
    found /= np.abs(found).max(1, keepdims=True)
    return found / np.sqrt((found * found).sum(1, keepdims=True))


def _joined(block: pd.DataFrame, threshold: float) -> pd.DataFrame:
    """Ties each vector of a block to one of those it can reach over links."""
    found, ids = _directions(block["vector"]), block["id"].to_numpy()
    near = found @ found.T >= threshold
    np.fill_diagonal(near, False)
    first = np.arange(len(ids))
    left = near.any(1)
    while left.any():
        start = int(left.argmax())
        reached = new = near[start] | (first == start)
        while new.any():
            new = near[new].any(0) & ~reached
            reached = reached | new
        first[reached] = start
        left &= ~reached
    tied = first != np.arange(len(ids))
    return pd.DataFrame({"a": ids[first[tied]], "b": ids[tied]})


def _tile_links(tile: pd.DataFrame, threshold: float) -> pd.DataFrame:
    """How many rows each vector is linked with, of those that its group has in this tile."""
    ids, others = [], []
    for _, group in tile.groupby("root", sort=False):
        found, n, part = _directions(group["vector"]), group["n"].to_numpy(), group["part"].to_numpy()
        one = part == group["i"].iloc[0]
        a, b = np.flatnonzero(one), np.flatnonzero(~one)
        same = group["i"].iloc[0] == group["j"].iloc[0]
        b = a if same else b
        linked = np.zeros(len(group), np.int64)
        for k in range(0, len(a), 512):
            rows = a[k:k + 512]
            near = found[rows] @ found[b].T >= threshold
            if same:
                near[np.arange(len(rows)), np.arange(k, k + len(rows))] = False
            else:
                linked[b] += n[rows] @ near
            linked[rows] += near @ n[b]
        ids.append(group["id"].to_numpy())
        others.append(linked)
    return pd.DataFrame({"a": np.concatenate(ids), "others": np.concatenate(others)})


def _count_links(member: DataFrame, threshold: float, tile: int) -> DataFrame:
    """(a, others) for the vectors of each group: tiles of two parts of a large group, or of several small groups."""
    c = F.col
    sizes = member.groupBy("root").agg(F.count("root").alias("size")).where("size > 1")
    bins = member.count() // tile + 1
    parts = member.join(sizes, "root").withColumn("parts", F.ceil(c("size") / tile)).withColumns({
        "part": F.pmod(F.xxhash64("id"), "parts"),
        "bin": F.when(c("parts") > 1, c("root")).otherwise(F.pmod(F.xxhash64("root"), F.lit(bins)))})
    pairs = F.transform(F.sequence(F.lit(0).cast("long"), c("parts") - 1), lambda k: F.struct(
        F.least("part", k).alias("i"), F.greatest("part", k).alias("j")))
    tiles = parts.withColumn("pair", F.explode(pairs)).select(
        "bin", (c("parts") > 1).alias("large"), "pair.i", "pair.j", "root", "part", "id", "n", "vector")
    return tiles.groupBy("bin", "large", "i", "j").applyInPandas(
        partial(_tile_links, threshold=threshold), "a long, others long").groupBy("a").agg(F.sum("others").alias("others"))


def near_vectors(vectors: DataFrame, *, vec_id: str = "vec_id", vector: str = "embedding", label: str = "label",
                 threshold: float = 0.98, passes: int = 16, window: int = 128, tile: int = 4096,
                 seed: int = 0) -> DataFrame:
    """Link vectors of one label whose cosine, in double precision, is at least ``threshold``.

    Returns for each row ``vec_id``, ``n_links`` (rows linked with it),
    ``component_id`` (the smallest id reachable) and ``kept``.  Equal vectors
    are compared as one and linked with each other.  Vectors that are null,
    empty, zero or hold null or non-finite values, and those without a label,
    link with nothing.  Two groups are joined if any pass puts a link between them
    within ``window`` places; within a group every link counts.  Up to about
    twice ``tile`` vectors are compared by one task at a time.
    """
    c = F.col
    usable = c(label).isNotNull() & F.exists(vector, lambda x: x != 0) & F.forall(
        vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    kind = F.xxhash64(label, F.size(vector))
    rows = vectors.select(c(vec_id).alias("vec_id"), F.when(usable, F.xxhash64(label, vector)).alias("id"),
                          kind.alias("kind"), c(vector).alias("vector"))
    classes = stored(rows.where("id is not null").groupBy("id").agg(
        F.first("kind").alias("kind"), F.first("vector").alias("vector"), F.min("vec_id").alias("first_id"),
        F.count("id").alias("n")), "vector-classes")
    coded = classes.select("id", "kind", "vector").mapInArrow(
        partial(_coded, passes=passes, seed=seed),
        f"id long, kind long, pass int, code long, vector {classes.schema['vector'].dataType.simpleString()}")
    coded = running_total(coded.withColumn("list", F.xxhash64("kind", "pass")), "list", hash_bucket(c("code"), 12),
                          ["code", "id"], F.lit(1), "place")
    block = F.floor(c("place") / (2 * window))
    also_next = c("place") % (2 * window) >= window
    blocks = coded.select("list", "id", "vector", F.explode(
        F.when(also_next, F.array(block, block + 1)).otherwise(F.array(block))).alias("block"))
    links = blocks.groupBy("list", "block").applyInPandas(partial(_joined, threshold=threshold), "a long, b long")
    member = stored(classes.join(connected_components(links), c("id") == c("node"), "left").select(
        "id", "first_id", "n", "vector", F.coalesce("root", "id").alias("root")), "vector-groups")
    linked = _count_links(member, threshold, tile)
    smallest = member.groupBy("root").agg(F.min("first_id").alias("component_id"))
    named = member.join(smallest, "root").join(linked, c("id") == c("a"), "left").select(
        "id", "component_id", (c("n") - 1 + F.coalesce("others", F.lit(0))).alias("n_links"))
    return rows.select("vec_id", "id").join(named, "id", "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
        F.coalesce("component_id", "vec_id").alias("component_id")).withColumn(
        "kept", F.coalesce(c("vec_id") == c("component_id"), F.lit(True)))
