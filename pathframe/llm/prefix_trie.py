"""The prefix trie of many conversations, built by halving their depth.

A node is a sequence of first turns that some conversations share; its name is
its depth and the smallest id among them.  Sequences are cut at half of the
greatest depth.  Equal first halves become one row and give the cut its name;
second halves are told apart by the name of the cut above them.  Both halves
are then cut again, all at once, until every row is a single turn.  Totals are
grafted in the opposite order: what hangs below a cut is added to the nodes
between that cut and the one above it.

The number of steps therefore follows the logarithm of the longest
conversation, and turns that many conversations share are merged early.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .mixing import count_words
from .storage import stored


@dataclass
class Trie:
    """``nodes``: conv_id, depth, parent_conv_id, n_convs, n_children, n_leaves, saved_words and ``ending``.

    ``members``: conv_id and ``ending``, the key of the node at which the
    conversation ends.  A node where none ends has no ``ending``.
    """

    nodes: DataFrame
    members: DataFrame


def sequences(turns: DataFrame, conversations: DataFrame | None = None, *, conv_id: str = "conv_id", turn: str = "turn",
              role: str = "role", text: str = "text") -> DataFrame:
    """(conv_id, turns, e1, e2): the turns of each conversation in order, as hashes and word counts, and a key of them all.

    A null turn number comes first, equal ones stand in a fixed order; a null
    role or text is empty.  ``conversations`` may name conversations without turns.
    """
    c = F.col
    said, by = F.coalesce(c(text), F.lit("")), F.coalesce(c(role), F.lit(""))
    rows = turns.where(c(conv_id).isNotNull()).select(c(conv_id).alias("conv_id"), F.struct(
        c(turn).isNotNull().alias("numbered"), c(turn).alias("turn"), F.xxhash64(by, said).alias("k1"),
        F.xxhash64(F.lit(1), said, by).alias("k2"), count_words(said).alias("words")).alias("said"))
    if conversations is not None:
        rows = rows.unionByName(conversations.where(c(conv_id).isNotNull()).select(c(conv_id).alias("conv_id")),
                                allowMissingColumns=True)
    found = rows.groupBy("conv_id").agg(F.array_sort(F.collect_list("said")).alias("said"))
    plain = F.transform("said", lambda x: F.struct(x["k1"].alias("k1"), x["k2"].alias("k2"), x["words"].alias("words")))
    return found.select("conv_id", plain.alias("turns")).withColumns(
        {"e1": F.xxhash64("turns"), "e2": F.xxhash64(F.lit(1), "turns")})


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None, **columns: str) -> Trie:
    """The trie of all conversations; ``columns`` are the options of ``sequences``.

    The root (depth 0, no parent) stands for all conversations.  ``n_leaves``
    and ``saved_words`` cover a node's whole subtree, itself included; what a
    node saves is the words of its last turn for each conversation but one.
    No conversations give no nodes.
    """
    c = F.col
    found = stored(sequences(turns, conversations, **columns), "sequences")
    members = found.select("conv_id", F.struct("e1", "e2").alias("ending"))
    whole = found.groupBy("turns", "e1", "e2").agg(F.count("conv_id").alias("n"), F.min("conv_id").alias("conv_id"))
    whole = stored(whole.withColumns({"parent": F.lit(None).cast(found.schema["conv_id"].dataType), "above": F.lit(0)}),
                   "trie-pieces")
    turnless = F.size("turns") == 0
    top = whole.agg(F.sum("n").alias("n_convs"), F.min("conv_id").alias("conv_id"), F.max(F.size("turns")).alias("deepest"),
                    F.max(F.when(turnless, F.struct("e1", "e2"))).alias("ending"))
    root = top.first()  # one row
    half = 1 << max((root.deepest or 1) - 1, 1).bit_length() - 1
    deepest = half

    pieces = whole.where(~turnless)
    while half:
        pieces = stored(_cut(pieces, half), "trie-pieces")
        half //= 2
    nodes = pieces.select("conv_id", (c("above") + 1).alias("depth"), c("parent").alias("parent_conv_id"),
                          c("n").alias("n_convs"), c("turns")[0]["words"].alias("words"), "e1", "e2")
    children = nodes.groupBy((c("depth") - 1).alias("depth"), c("parent_conv_id").alias("conv_id")).agg(
        F.count("depth").alias("n_children"))
    nodes = nodes.join(children, ["depth", "conv_id"], "left").withColumn(
        "n_children", F.coalesce("n_children", F.lit(0)).cast("long"))
    nodes = stored(nodes, "trie-nodes")
    totals = _grafted(nodes, deepest)

    nodes = nodes.join(totals.select("depth", "conv_id", "n_leaves", "saved_words"), ["depth", "conv_id"]).select(
        "conv_id", "depth", F.when(c("depth") > 1, c("parent_conv_id")).otherwise(F.lit(root.conv_id)).alias("parent_conv_id"),
        "n_convs", "n_children", "n_leaves", "saved_words", F.when(c("e1").isNotNull(), F.struct("e1", "e2")).alias("ending"))
    first = totals.where("depth = 1").select(F.lit(1).alias("n_children"), "n_leaves", "saved_words")
    first = top.unionByName(first, allowMissingColumns=True).agg(
        F.max("conv_id").alias("conv_id"), F.lit(0).alias("depth"), F.max("n_convs").alias("n_convs"),
        F.coalesce(F.sum("n_children"), F.lit(0)).cast("long").alias("n_children"),
        F.coalesce(F.sum("n_leaves"), F.lit(1)).cast("long").alias("n_leaves"),
        F.coalesce(F.sum("saved_words"), F.lit(0)).cast("long").alias("saved_words"), F.max("ending").alias("ending"))
    return Trie(nodes.unionByName(first.where("n_convs > 0"), allowMissingColumns=True), members)


def _cut(pieces: DataFrame, half: int) -> DataFrame:
    """Cut pieces of ``half`` turns and more, all distinct below their parent, at that length."""
    c = F.col
    size = F.size("turns")
    long = pieces.where(size >= half).withColumns(
        {"head": F.slice("turns", 1, half), "tail": F.slice("turns", half + 1, F.greatest(size - half, F.lit(0)))})
    ends = F.size("tail") == 0
    long = long.withColumns({"h1": F.xxhash64("head"), "h2": F.xxhash64(F.lit(1), "head")})
    # nothing stands above the first cut
    key = ["above", "h1", "h2"]
    upper = long.groupBy("parent", *key, "head").agg(
        F.sum("n").alias("n"), F.min("conv_id").alias("conv_id"), F.max(F.when(ends, c("e1"))).alias("e1"),
        F.max(F.when(ends, c("e2"))).alias("e2"))
    named = upper.select(c("parent").alias("p"), *[c(k).alias(f"u_{k}") for k in key], c("conv_id").alias("cut"))
    same = c("parent").eqNullSafe(c("p"))
    for k in key:
        same = same & (c(k) == c(f"u_{k}"))
    lower = long.where(~ends).join(named, same).select(
        c("tail").alias("turns"), "e1", "e2", "n", "conv_id", c("cut").alias("parent"), (c("above") + half).alias("above"))
    columns = ["turns", "e1", "e2", "n", "conv_id", "parent", "above"]
    return pieces.where(size < half).select(columns).union(
        upper.withColumnRenamed("head", "turns").select(columns)).union(lower.select(columns))


def _grafted(nodes: DataFrame, deepest: int) -> DataFrame:
    """(depth, conv_id, parent, n_leaves, saved_words) of whole subtrees.

    Before each step totals are right within bands of ``height`` levels; the
    step joins bands in pairs.  ``paths`` has, for each node at the bottom of a
    band, the nodes of the band above it, itself last, and ``over``, the
    node of the previous band on which they hang.
    """
    c = F.col
    sums = [F.sum(k).cast("long").alias(k) for k in ("n_leaves", "saved_words")]
    totals = nodes.select("depth", "conv_id", c("parent_conv_id").alias("parent"),
                          (c("n_children") == 0).cast("long").alias("n_leaves"),
                          ((c("n_convs") - 1) * c("words")).alias("saved_words"))
    paths = nodes.select("depth", "conv_id", c("parent_conv_id").alias("over"), F.array("conv_id").alias("path"))
    height = 1
    while height <= deepest:
        below = totals.where((c("depth") - 1) % (2 * height) == height).groupBy(
            (c("depth") - 1).alias("depth"), c("parent").alias("conv_id")).agg(*sums)
        bottom = paths.where(c("depth") % (2 * height) == height)
        added = bottom.join(below, ["depth", "conv_id"]).select(
            "depth", F.posexplode("path").alias("place", "conv_id"), "n_leaves", "saved_words").select(
            (c("depth") - height + 1 + c("place")).alias("depth"), "conv_id", F.lit(None).alias("parent"), "n_leaves", "saved_words")
        totals = stored(totals.union(added).groupBy("depth", "conv_id").agg(F.max("parent").alias("parent"), *sums), "trie-totals")
        upper = bottom.select((c("depth") + height).alias("depth"), c("conv_id").alias("over"), c("over").alias("over_all"),
                              c("path").alias("upper"))
        paths = stored(paths.where(c("depth") % (2 * height) == 0).join(upper, ["depth", "over"]).select(
            "depth", "conv_id", c("over_all").alias("over"), F.concat("upper", "path").alias("path")), "trie-paths")
        height *= 2
    return totals
