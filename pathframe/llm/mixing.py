"""Mix sources to target weights on a low-discrepancy schedule.

The mix is a sequence of slots of equally many words.  Slot n looks up the
van der Corput point of n among the sources' cumulative weights, so every
stretch of the sequence holds each source near its share.  A source's slots
are ranked, and its shuffled documents, cut into blocks of a slot's size, fill
them in that order, from the start again when all have been used.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .running import hash_bucket, running_total
from .storage import stored


def count_words(text: Column) -> Column:
    """Runs of anything but ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def source_targets(sources: DataFrame, total: Column, max_repeats: float) -> DataFrame:
    """Add ``target``: ``total`` shared by ``weight``, none above ``max_repeats`` times its ``source_size``.

    What a source cannot take is shared among the others by weight until none
    is above: all rise with their weight up to one level, or to their limit.
    ``sources`` has one row per source.
    """
    c = F.col
    rising = Window.orderBy("limit_at", "position").rowsBetween(Window.unboundedPreceding, -1)
    x = sources.withColumn("limit", c("source_size") * max_repeats).withColumn("limit_at", c("limit") / c("weight"))
    x = x.withColumn("level", (total - F.coalesce(F.sum("limit").over(rising), F.lit(0.0)))
                     / (F.sum("weight").over(Window.partitionBy()) - F.coalesce(F.sum("weight").over(rising), F.lit(0.0))))
    level = F.min_by(F.when(c("limit_at") >= c("level"), c("level")),
                     F.when(c("limit_at") >= c("level"), c("limit_at"))).over(Window.partitionBy())
    return x.withColumn("target", F.coalesce(F.least("limit", level * c("weight")), c("limit"))).drop(
        "limit", "limit_at", "level")


def schedule(sources: DataFrame, cells: int = 10) -> DataFrame:
    """(slot, position, rank): the source of each slot of the mix and how many slots it had before.

    ``sources`` has ``position`` and ``slots``, the number of slots it gets.
    The points of n = 0, 1, 2, ... are n's binary digits reversed, so each is
    met once and every source gets exactly its slots.
    """
    c = F.col
    earlier = Window.orderBy("position").rowsBetween(Window.unboundedPreceding, -1)
    spans = sources.withColumn("low", F.coalesce(F.sum("slots").over(earlier), F.lit(0))).where("slots > 0").withColumn(
        "high", c("low") + c("slots"))
    count = spans.agg(F.max("high")).first()[0] or 0
    digits = max(count - 1, 1).bit_length()
    shift = max(digits - cells, 0)
    point = F.conv(F.reverse(F.lpad(F.bin("slot"), digits, "0")), 2, 10).cast("long")
    slots = sources.sparkSession.range(1 << digits if count else 0).withColumnRenamed("id", "slot").withColumn(
        "point", point).where(c("point") < count).withColumn("cell", F.shiftright("point", shift))
    spans = spans.select("position", "low", "high", F.explode(
        F.sequence(F.shiftright("low", shift), F.shiftright(c("high") - 1, shift))).alias("cell"))
    slots = slots.join(spans, "cell").where((c("point") >= c("low")) & (c("point") < c("high")))
    return running_total(slots.select("slot", "position"), "position", F.shiftright("slot", max(digits - 12, 0)),
                         ["slot"], F.lit(1), "rank")


def mixture(docs: DataFrame, weights: list[float], *, doc_id: str = "doc_id", text: str = "text", source: str = "source",
            total: float = 1.5, max_repeats: float = 2.0, slot_words: int = 8192, seed: int = 0):
    """Mix all documents: ``total`` times their words, shared among sources by weight.

    ``weights`` are given to the sources in code point order, null last, and
    repeat.  Returns three tables: ``rows``, one per row of ``docs`` (doc_id,
    ``row_key``, ``position`` of its source, ``start`` in its source's shuffled words,
    ``size``), ``sources`` (``source_size`` and ``target``) and ``pieces``,
    which words of which document each slot of the mix holds (``slot``,
    ``pass``, position, start, ``from_word``, ``words``).  Texts without words or null
    have size 0 and are in no slot.  The same rows give the same mix.
    """
    c = F.col
    rows, sources = shuffled_sources(docs, weights, doc_id, text, source, total, max_repeats, slot_words, seed)
    slots = schedule(sources.select("position", "slots")).join(
        sources.select("position", "blocks", "words", "source_size"), "position")
    slots = slots.withColumns({"pass": F.floor(c("rank") / c("blocks")), "block": c("rank") % c("blocks")}).withColumn(
        "open", F.least(F.lit(slot_words), c("words") - c("pass") * c("source_size") - c("block") * slot_words))
    cut = rows.where("size > 0").withColumn("block", F.explode(F.sequence(
        F.floor(c("start") / slot_words), F.floor((c("start") + c("size") - 1) / slot_words))))
    begin = F.greatest(c("start"), c("block") * slot_words)
    end = F.least(c("start") + c("size"), c("block") * slot_words + c("open"))
    pieces = slots.join(cut, ["position", "block"]).select(
        "slot", "pass", "position", "start", "size", "row_key", (begin - c("start")).alias("from_word"),
        (end - begin).alias("words")).where("words > 0")
    return rows, sources, pieces


def shuffled_sources(docs: DataFrame, weights: list[float], doc_id: str, text: str, source: str,
                     total: float, max_repeats: float, slot_words: int, seed: int) -> tuple[DataFrame, DataFrame]:
    """The tables ``rows`` and ``sources`` of ``mixture``; the latter also has the ``words`` and ``slots`` of each source."""
    c = F.col
    sized = stored(docs.select(c(doc_id).alias("doc_id"), c(source).alias("source"), count_words(c(text)).alias("size"),
                               F.xxhash64(F.lit(seed), doc_id, text).alias("row_key")), "document-sizes")
    sources = sized.groupBy("source").agg(F.sum("size").alias("source_size"))
    by_code_point = Window.orderBy(c("source").asc_nulls_last())
    sources = sources.withColumn("position", F.row_number().over(by_code_point).cast("long") - 1)
    sources = sources.withColumn("weight", F.get(F.array(*[F.lit(float(w)) for w in weights]),
                                                 (c("position") % len(weights)).cast("int")))
    sources = source_targets(sources, F.sum("source_size").over(Window.partitionBy()) * total, max_repeats)
    blocks = F.ceil(c("source_size") / slot_words)
    whole = F.when(c("source_size") > 0, F.floor(F.round("target") / c("source_size"))).otherwise(0)
    sources = stored(sources.withColumns({"blocks": blocks, "words": F.round("target").cast("long")}).withColumn(
        "slots", (whole * c("blocks") + F.ceil((c("words") - whole * c("source_size")) / slot_words)).cast("long")),
        "source-targets")

    placed = sized.join(sources.select("source", "position"), sized["source"].eqNullSafe(sources["source"])).drop("source")
    rows = stored(running_total(placed, "position", hash_bucket(c("row_key")),
                                ["row_key", "doc_id"], c("size"), "start"),
                  "shuffled-documents")
    return rows, sources


def first_slots(rows: DataFrame, sources: DataFrame, slot_words: int, bits: int = 12) -> DataFrame:
    """The slots in which documents begin, for ranges of their keys.

    One row per source, leading ``bits`` of ``row_key`` and block: documents with
    ``after_key`` < row_key <= ``to_key`` begin in ``first_slots``, one slot for each pass.
    Its size is that of the schedule, whatever the number of documents.
    """
    c = F.col
    blocks = rows.where("size > 0").groupBy("position", hash_bucket(c("row_key"), bits).alias("bucket"), F.floor(
        c("start") / slot_words).alias("block")).agg(F.max("row_key").alias("to_key"))
    blocks = blocks.withColumn("after_key", F.lag("to_key").over(Window.partitionBy("position", "bucket").orderBy("block")))
    slots = schedule(sources.select("position", "slots")).join(sources.select("position", "blocks"), "position")
    # slots of a source stand in the order of its passes; a block has one in each
    slots = slots.groupBy("position", (c("rank") % c("blocks")).alias("block")).agg(
        F.sort_array(F.collect_list("slot")).alias("first_slots"))
    return blocks.join(slots, ["position", "block"]).drop("block")


def mixed_documents(docs: DataFrame, weights: list[float], *, doc_id: str = "doc_id", text: str = "text",
                    source: str = "source", total: float = 1.5, max_repeats: float = 2.0, slot_words: int = 8192,
                    seed: int = 0, slot: str | None = None) -> DataFrame:
    """``docs`` as ``mixture`` schedules them: a row for each pass that takes at least half of its words.

    Each source is passed in its shuffled order, so the number of whole passes
    and the last document of the one left unfinished decide every document's
    copies; texts stay where they are.  Columns stay as they are; ``slot`` names one more
    for the slot of the mix in which the copy begins.  Read in that order, every stretch holds
    the sources near their shares.  Equal rows have equally many copies.  Documents without words are in no mix.
    """
    c = F.col
    rows, sources = shuffled_sources(docs, weights, doc_id, text, source, total, max_repeats, slot_words, seed)
    begins = stored(first_slots(rows, sources, slot_words), "first-slots")
    sources = sources.where("source_size > 0").withColumn("whole", F.floor(c("words") / c("source_size")))
    place = lambda key: F.struct(hash_bucket(key), key)
    rest = c("words") - c("whole") * c("source_size")
    begun = rows.where("size > 0").join(sources, "position").select(
        "position", place(c("row_key")).alias("place"), (2 * (rest - c("start")) >= c("size")).alias("taken"))
    last = begun.where("taken").groupBy("position").agg(F.max("place").alias("last"))
    # of equal rows at that place, either all or none
    last = begun.join(last, "position").where("place = last").groupBy("position", "last").agg(
        (F.avg(c("taken").cast("int")) >= 0.5).alias("with_last"))
    passes = stored(sources.join(last, "position", "left").select(
        c("source").alias("__source"), c("position").alias("__position"), "whole", "last", "with_last"), "source-passes")
    begins = begins.select(*[c(name).alias(f"__{name}") for name in begins.columns])
    key = F.xxhash64(F.lit(seed), docs[doc_id], docs[text])
    once_more = F.coalesce((place(c("__key")) < c("last")) | ((place(c("__key")) == c("last")) & c("with_last")), F.lit(False))
    worded = docs.where(docs[text].rlike(r"[^\x20\x09-\x0D]")).withColumn("__key", key)
    copies = worded.join(F.broadcast(passes), worded[source].eqNullSafe(passes["__source"])).withColumn(
        "__copies", (c("whole") + once_more.cast("int")).cast("int")).withColumn("__at", hash_bucket(c("__key"), 12))
    begun_in = (copies["__position"] == begins["__position"]) & (c("__at") == c("__bucket")) & (
        c("__key") <= c("__to_key")) & (c("__after_key").isNull() | (c("__key") > c("__after_key")))
    return copies.join(F.broadcast(begins), begun_in).withColumn(
        "__slot", F.explode(F.slice("__first_slots", F.lit(1), c("__copies")))).select(
        *[docs[name] for name in docs.columns], *([c("__slot").alias(slot)] if slot else []))
