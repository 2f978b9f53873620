"""Near-duplicate documents by bottom-k sketches of their word shingles.

1. One hash function turns each text into its set of shingle hashes; the k
   smallest are its sketch.  Texts with equal sets form one class, and only
   classes are compared.
2. A class most of whose smallest values no other class has cannot reach the
   threshold with any.  That leaves out nearly all classes but the near copies,
   also those that only share a common passage.
3. Inverted lists of the ten smallest values bring the others together: two
   classes over the threshold share none of them about once in ten million times.
   Each member first meets the list's most typical member; what that links is
   one component, and only members still in different components are then
   compared with each other.
4. Each class has a signature of 512 bits, the parity of its values in as many
   cells.  Signatures differ in at most as many bits as the sets do in values,
   so pairs further apart than the threshold allows are never written.
5. The sketch of a pair's union estimates its similarity.  Where the sketches
   hold both whole sets this is exact; otherwise pairs that may reach the
   threshold are confirmed on the full sets of both texts.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .components import connected_components
from .storage import stored
from .text_hashes import shingle_sets

#: Smallest values by which all classes are sifted, and by how many the remaining ones are listed.
_SIFTED, _LISTED = 24, 10
_SIGNATURE_WORDS = 8


def least_shared(k: int, threshold: float, chance: float = 1e-7) -> int:
    """How many of the ``k`` smallest values of a union both sets have, if they reach the threshold.

    The values are a random draw from the union; fewer are shared with at most ``chance``.
    """
    below = 0.0
    for n in range(k + 1):
        below += math.comb(k, n) * threshold ** n * (1 - threshold) ** (k - n)
        if below > chance:
            return n
    return k


def signature(values: np.ndarray) -> np.ndarray:
    """The parity of the number of values in each of 512 cells, as eight 64-bit words."""
    bits = 64 * _SIGNATURE_WORDS
    cells = np.bincount((values % np.uint64(bits)).astype(np.int64), minlength=bits)
    return np.packbits((cells & 1).astype(np.uint8)).view(np.int64)


def _sketch_rows(batches, shingle: int, k: int) -> Iterator[pa.RecordBatch]:
    """The id of each text's shingle set, its ``k`` smallest hashes and its signature."""
    for batch in batches:
        sizes, sums, kept, signatures = [], [], [], [np.empty(0, np.int64)]
        for found in shingle_sets(batch.column("text"), shingle):
            sizes.append(len(found))
            sums.append(int(found.sum(dtype=np.uint64) ^ np.uint64(len(found))) if len(found) else 0)
            kept.append(found[:k].view(np.int64))
            signatures.append(signature(found))
        stops = np.cumsum([0, *map(len, kept)], dtype=np.int32)
        words = np.arange(len(sizes) + 1, dtype=np.int32) * _SIGNATURE_WORDS
        yield pa.RecordBatch.from_arrays(
            [batch.column("id"), batch.column("text_hash"), pa.array(sizes, pa.int64()),
             pa.array(np.array(sums, np.uint64).view(np.int64)),
             pa.ListArray.from_arrays(pa.array(stops), pa.array(np.concatenate([*kept, np.empty(0, np.int64)]))),
             pa.ListArray.from_arrays(pa.array(words), pa.array(np.concatenate(signatures)))],
            ["id", "text_hash", "n_shingles", "set_id", "sketch", "signature"])


def _with_partners(classes: DataFrame, k: int, threshold: float) -> DataFrame:
    """The classes that may reach the threshold with another, and the share of their ``k`` smallest values that others have."""
    c = F.col
    alone = (classes.select("set_id", F.explode(F.slice("sketch", 1, k)).alias("value"))
             .groupBy("value").agg(F.count("set_id").alias("holders"), F.min("set_id").alias("set_id"))
             .where("holders = 1").groupBy("set_id").agg(F.count("value").alias("alone")))
    seen = F.least("n_shingles", F.lit(k))
    shared = seen - F.coalesce("alone", F.lit(0))
    whole = F.ceil(threshold * c("n_shingles") - 1e-9)
    # a union of more than k values is seen in part
    needed = F.when(c("n_shingles") <= threshold * k, whole).otherwise(F.least(whole, F.lit(least_shared(k, threshold))))
    return classes.join(alone, "set_id", "left").where(shared >= needed).withColumn("typical", shared / seen).drop("alone")


def _may_link(a: str, b: str, threshold: float) -> Column:
    """Whether sizes and signatures of two classes (column prefixes) leave the threshold within reach."""
    c = F.col
    n_a, n_b = c(f"{a}n_shingles"), c(f"{b}n_shingles")
    apart = sum(F.bit_count(c(f"{a}signature")[i].bitwiseXOR(c(f"{b}signature")[i])) for i in range(_SIGNATURE_WORDS))
    return ((n_a >= threshold * n_b - 1e-9) & (n_b >= threshold * n_a - 1e-9)
            & (apart <= (1 - threshold) / (1 + threshold) * (n_a + n_b) + 1e-6))


def _estimates(batches, k: int, threshold: float) -> Iterator[pa.RecordBatch]:
    """Pairs that may reach the threshold; ``sure`` where the sketches already prove it."""
    slack = 5.0 * math.sqrt(threshold * (1 - threshold) / k)
    for batch in batches:
        keep, sure = [], []
        sketches = [(x.flatten().to_numpy().view(np.uint64), x.offsets.to_numpy() - x.offsets[0].as_py())
                    for x in (batch.column("sketch_a"), batch.column("sketch_b"))]
        (va, oa), (vb, ob) = sketches
        na, nb = batch.column("n_a").to_numpy(), batch.column("n_b").to_numpy()
        for i in range(batch.num_rows):
            both = np.concatenate((va[oa[i]:oa[i + 1]], vb[ob[i]:ob[i + 1]]))
            both.sort()
            twice = both[1:] == both[:-1]
            whole = na[i] <= k and nb[i] <= k
            if whole:
                shared, union = int(twice.sum()), len(both) - int(twice.sum())
            else:  # the k smallest of the union
                last = np.flatnonzero(np.concatenate(([True], ~twice)))
                end = last[k] if len(last) > k else len(both)
                shared, union = int(twice[:end - 1].sum()), min(k, len(last))
            if whole and shared >= threshold * union - 1e-9 or not whole and shared / union >= threshold - slack:
                keep.append(i)
                sure.append(whole)
        yield pa.RecordBatch.from_arrays(
            [batch.column(n).take(pa.array(keep, pa.int64())) for n in ("a", "b", "text_a", "text_b")]
            + [pa.array(sure, pa.bool_())], ["a", "b", "text_a", "text_b", "sure"])


def _confirmed(batches, shingle: int, threshold: float) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        keep = []
        for i, (x, y) in enumerate(zip(shingle_sets(batch.column("x"), shingle),
                                       shingle_sets(batch.column("y"), shingle), strict=True)):
            shared = len(x) + len(y) - len(np.union1d(x, y))
            if shared >= threshold * (len(x) + len(y) - shared) - 1e-9:
                keep.append(i)
        yield pa.RecordBatch.from_arrays(
            [batch.column(n).take(pa.array(keep, pa.int64())) for n in ("a", "b")], ["a", "b"])


def _links(pairs: DataFrame, classes: DataFrame, texts: DataFrame, shingle: int, k: int, threshold: float) -> DataFrame:
    """Those of ``pairs`` (a, b: class ids) whose similarity reaches the threshold."""
    side = lambda n: classes.select(F.col("set_id").alias(n), F.struct("n_shingles", "signature").alias(f"of_{n}"),
                                    F.col("sketch").alias(f"sketch_{n}"), F.col("n_shingles").alias(f"n_{n}"),
                                    F.col("text_hash").alias(f"text_{n}"))
    near = pairs.join(side("a"), "a").join(side("b"), "b").where(_may_link("of_a.", "of_b.", threshold))
    likely = stored(near.drop("of_a", "of_b").mapInArrow(
        partial(_estimates, k=k, threshold=threshold), "a long, b long, text_a long, text_b long, sure boolean"),
        "likely-pairs")
    unsure = likely.where("not sure")
    wanted = unsure.select(F.col("text_a").alias("text_hash")).union(unsure.select("text_b")).distinct()
    found = stored(texts.join(wanted, "text_hash", "leftsemi").groupBy("text_hash").agg(F.first("text").alias("text")),
                   "compared-texts")
    exact = (unsure.join(found.select(F.col("text_hash").alias("text_a"), F.col("text").alias("x")), "text_a")
             .join(found.select(F.col("text_hash").alias("text_b"), F.col("text").alias("y")), "text_b")
             .select("a", "b", "x", "y")
             .mapInArrow(partial(_confirmed, shingle=shingle, threshold=threshold), "a long, b long"))
    return stored(likely.where("sure").select("a", "b").union(exact), "near-links")


def near_duplicates(docs: DataFrame, *, doc_id: str = "doc_id", text: str = "text",
                    threshold: float = 0.8, shingle: int = 5, k: int = 192) -> DataFrame:
    """Group documents whose shingle sets reach a Jaccard similarity of ``threshold``, directly or in chains.

    Returns one row per row of ``docs``: ``doc_id``, ``text_hash`` (xxhash64 of
    the text), ``n_shingles``, ``component_id`` (the smallest id of the group),
    ``group`` (a key of the group) and ``kept`` (whether the row has the smallest id).  Other columns of ``docs`` are
    ignored.  A text of fewer than ``shingle`` words is one shingle; a null
    text or one without words has none and is its own group.  Repeated rows
    get equal results.  A null id never is the smallest of a group that has others.
    """
    c = F.col
    texts = docs.select(F.xxhash64(text).alias("text_hash"), c(text).alias("text"))
    id_type = docs.schema[doc_id].dataType.simpleString()
    rows = lambda k: docs.select(
        c(doc_id).alias("id"), F.xxhash64(text).alias("text_hash"), c(text).alias("text")).mapInArrow(
        partial(_sketch_rows, shingle=shingle, k=k),
        f"id {id_type}, text_hash long, n_shingles long, set_id long, sketch array<long>, signature array<long>")
    sifted = stored(rows(_SIFTED).drop("signature"), "hashed-texts")
    sets = stored(sifted.where("n_shingles > 0").groupBy("set_id").agg(
        F.min("id").alias("first_id"), F.first("n_shingles").alias("n_shingles"), F.first("sketch").alias("sketch")),
        "shingle-sets")
    some = _with_partners(sets, _SIFTED, threshold).select("set_id")
    # hashing the texts again is cheaper than keeping every text's whole sketch
    classes = rows(k).where("n_shingles > 0").groupBy("set_id").agg(
        F.min("text_hash").alias("text_hash"), F.first("n_shingles").alias("n_shingles"),
        F.first("sketch").alias("sketch"), F.first("signature").alias("signature"))
    classes = stored(classes.join(some, "set_id", "leftsemi"), "sketch-classes")
    classes = stored(_with_partners(classes, k, threshold), "linkable-classes")

    listed = classes.select(F.explode(F.slice("sketch", 1, _LISTED)).alias("value"), "set_id", "n_shingles", "signature", "typical")
    heads = (listed.groupBy("value").agg(F.max(F.struct("typical", "set_id")).alias("head"),
                                         F.count("value").alias("members")).where("members > 1"))
    listed = stored(listed.join(heads, "value").withColumn("head", c("head.set_id")).drop("typical", "members"),
                    "inverted-lists")
    verify = partial(_links, classes=classes, texts=texts, shingle=shingle, k=k, threshold=threshold)

    to_head = listed.where("set_id != head").select(c("set_id").alias("a"), c("head").alias("b")).distinct()
    links = verify(to_head)
    roots = stored(connected_components(links), "first-groups")

    grouped = listed.join(roots, c("set_id") == c("node"), "left").select(
        "value", "set_id", "n_shingles", "signature", F.coalesce("root", "set_id").alias("root"))
    open_lists = (grouped.groupBy("value").agg(F.min("root").alias("lo"), F.max("root").alias("hi"))
                  .where("lo != hi").select("value"))
    grouped = stored(grouped.join(open_lists, "value", "leftsemi"), "open-lists")
    a, b = grouped.alias("a"), grouped.alias("b")
    rest = (a.join(b, (c("a.value") == c("b.value")) & (c("a.root") != c("b.root")) & (c("a.set_id") < c("b.set_id"))
                   & _may_link("a.", "b.", threshold))
            .select(c("a.set_id").alias("a"), c("b.set_id").alias("b")).distinct()
            .join(to_head.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")), ["a", "b"], "leftanti"))
    roots = stored(connected_components(links.union(verify(rest))), "groups")

    member = sets.select("set_id", "first_id").join(roots, c("set_id") == c("node"), "left").select(
        "set_id", "first_id", F.coalesce("root", "set_id").alias("root"))
    smallest = member.groupBy("root").agg(F.min("first_id").alias("component_id"))
    named = member.join(smallest, "root").select("set_id", "component_id", c("root").alias("group"))
    out = sifted.select("id", "text_hash", "n_shingles", F.when(c("n_shingles") > 0, c("set_id")).alias("set_id"))
    return out.join(named, "set_id", "left").select(
        c("id").alias("doc_id"), "text_hash", "n_shingles", F.coalesce("component_id", "id").alias("component_id"),
        F.coalesce("group", F.xxhash64("id", "text_hash")).alias("group")
    ).withColumn("kept", F.coalesce(c("doc_id") == c("component_id"), F.lit(True)))


def without_near_duplicates(docs: DataFrame, *, doc_id: str = "doc_id", text: str = "text", **options) -> DataFrame:
    """``docs`` with one row of each near-duplicate group, that with the smallest id; columns stay as they are."""
    c = F.col
    found = near_duplicates(docs, doc_id=doc_id, text=text, **options)
    row = F.struct(c("doc_id").isNull(), "doc_id", "text_hash")
    first = found.groupBy("group").agg(F.min(row).alias("row")).select("row.doc_id", "row.text_hash")
    first = first.withColumnsRenamed({"doc_id": "__id", "text_hash": "__hash"})
    times = found.groupBy("doc_id", "text_hash").agg(F.count("text_hash").alias("__times"))
    first = stored(first.join(times, c("__id").eqNullSafe(c("doc_id")) & (c("__hash") == c("text_hash"))).select(
        "__id", "__hash", "__times"), "kept-documents")
    kept = docs.join(first, docs[doc_id].eqNullSafe(first["__id"]) & (F.xxhash64(docs[text]) == first["__hash"]))
    once = kept.where("__times = 1")
    if not first.where("__times > 1").isEmpty():  # rows that occur several times
        once = once.union(kept.where("__times > 1").dropDuplicates(["__id", "__hash"]))
    return once.drop("__id", "__hash", "__times")
