"""Find benchmark items inside training documents by winnowed fingerprints.

Of every ``window`` consecutive words, the run of ``GRAM`` words with the
smallest hash is kept.  Equal windows keep the same run, so any shared span of
at least a window has a common fingerprint.  Fingerprints carry the words
around them; where two meet, the match is extended to both sides and counts if
it is at least a window long.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .storage import stored

GRAM = 5
#: Fingerprints of all items that are sent to every executor at most (a few hundred bytes each).
BROADCAST_ROWS = 100_000
_WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def lower_ascii(text: Column) -> Column:
    """``text`` with A-Z lowered and every other letter as it is."""
    return F.when(F.octet_length(text) == F.char_length(text), F.lower(text)).otherwise(
        F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"))


def _words(df: DataFrame, text: str, *keys: Column) -> DataFrame:
    found = F.regexp_extract_all(lower_ascii(F.col(text)), F.lit(_WORD), F.lit(0))
    return df.where(F.col(text).isNotNull()).select(*keys, found.alias("words")).withColumn("n", F.size("words"))


def _places(least: int, length: int) -> Column:
    """First words of the runs of ``length`` words; null in texts of fewer than ``least`` words."""
    return F.when(F.col("n") >= least, F.sequence(F.lit(0), F.col("n") - length))


def fingerprints(words: DataFrame, window: int) -> DataFrame:
    """One row per kept run: ``at`` (its first word), ``hash``, the run and up to ``window - GRAM`` words beside it."""
    side = window - GRAM
    at = lambda column, k: F.get(F.col(column), k)
    runs = words.withColumn("word_hashes", F.transform("words", lambda w: F.xxhash64(w))).withColumn(
        "hashes", F.transform(_places(window, GRAM),
                              lambda i: F.xxhash64(*[at("word_hashes", i + k) for k in range(GRAM)])))
    runs = runs.withColumn("smallest", F.transform(
        _places(window, window), lambda i: F.least(*[at("hashes", i + k) for k in range(side + 1)])))
    runs = runs.withColumn("chosen", F.filter(
        _places(window, GRAM),
        lambda i: at("hashes", i) == F.greatest(*[at("smallest", i - k) for k in range(side + 1)])))
    keys = [k for k in words.columns if k not in ("words", "n")]
    # a plain explode would push "chosen is not empty" down as a filter that computes all of it again
    kept = runs.select(*keys, "words", "hashes", F.explode_outer("chosen").alias("at")).where("at is not null")
    return kept.select(
        *keys, "at", at("hashes", F.col("at")).alias("hash"),
        F.slice("words", F.col("at") + 1, F.lit(GRAM)).alias("run"),
        F.reverse(F.slice("words", F.greatest(F.col("at") - side, F.lit(0)) + 1,
                          F.least(F.col("at"), F.lit(side)))).alias("left"),
        F.slice("words", F.col("at") + 1 + GRAM, F.lit(side)).alias("right"))


def _joined(df: DataFrame, column: str, size: int, join) -> DataFrame:
    """Replace each value of an array by ``join`` of it and the ``size - 1`` values after it, in few passes.

    The last places join what is left.
    """
    def pairs(step: int) -> DataFrame:
        return df.withColumn(column, F.zip_with(column, F.slice(column, step + 1, F.greatest("n", F.lit(0))), join))

    width = 1
    while 2 * width <= size:
        df, width = pairs(width), 2 * width
    return pairs(size - width) if width < size else df


def telling_hashes(words: DataFrame, window: int, lengths: list[int]) -> DataFrame:
    """The distinct smallest hashes of a text's windows and those of its runs of ``lengths`` words, one row each.

    Shorter runs at a text's end are hashed too.
    """
    x = words.withColumn("word_hashes", F.transform("words", lambda w: F.xxhash64(w))).withColumn("smallest", F.col("word_hashes"))
    x = _joined(x, "smallest", GRAM, lambda a, b: F.xxhash64(a, b))
    x = _joined(x, "smallest", window - GRAM + 1, lambda a, b: F.least(a, b))
    found = [F.array_distinct("smallest")]
    for length in lengths:
        x = _joined(x.withColumn(f"runs_{length}", F.col("word_hashes")), f"runs_{length}", length, lambda a, b: F.xxhash64(a, b))
        found.append(F.col(f"runs_{length}"))
    keys = [k for k in words.columns if k != "words"]
    return x.select(*keys, F.explode_outer(F.concat(*found)).alias("hash"))


def _common(a: str, b: str) -> Column:
    """How many leading words two arrays share."""
    first_other = F.array_position(
        F.zip_with(a, b, lambda x, y: F.coalesce(x == y, F.lit(False))), False)
    return F.when(first_other > 0, first_other - 1).otherwise(F.least(F.size(a), F.size(b))).cast("int")


def _meet(docs: DataFrame, items: DataFrame, on: list[str], how: str = "inner") -> DataFrame:
    """Join against the items, sent to every executor only if there are few enough."""
    return docs.join(F.broadcast(items) if items.count() <= BROADCAST_ROWS else items, on, how)


def contamination(docs: DataFrame, items: DataFrame, *, text: str = "text", item_id: str = "item_id",
                  item_text: str = "text", window: int = 10) -> DataFrame:
    """Words of each text that lie in a window of some item.

    A window is ``window`` consecutive words of an item, or all of a shorter
    item.  Returns one row per distinct text of ``docs`` that is not null:
    ``text_hash`` (xxhash64), ``n_words``, ``n_hit`` and ``items`` (sorted ids,
    as strings).  Texts without words never match; an item
    without an id marks words but is not listed.
    """
    c = F.col
    texts = docs.select(F.xxhash64(text).alias("text_hash"), c(text).alias("text"))
    docs = _words(texts, "text", c("text_hash"))
    items = stored(_words(items, item_text, c(item_id).cast("string").alias("item")).where("n > 0"), "item-words")
    known = stored(fingerprints(items, window).drop("at").distinct(), "item-fingerprints")
    known = known.select("item", "hash", "run", c("left").alias("item_left"), c("right").alias("item_right"))
    short = items.where(c("n") < window).select("item", c("words").alias("run"), "n")
    lengths = sorted(r.n for r in short.select("n").distinct().collect())
    # texts that share a telling hash with an item; only these are matched word by word
    item_hashes = telling_hashes(items.where(c("n") >= window).select("words", "n"), window, []).select("hash")
    for length in lengths:
        runs = telling_hashes(items.where(c("n") == length).select("words", "n"), window, [length])
        item_hashes = item_hashes.union(runs.select("hash"))
    item_hashes = stored(item_hashes.where("hash is not null").distinct().withColumn("known", F.lit(True)), "item-hashes")
    sizes = stored(_meet(telling_hashes(docs, window, lengths), item_hashes, ["hash"], "left").groupBy("text_hash").agg(
        F.max("n").alias("n_words"), F.coalesce(F.max("known"), F.lit(False)).alias("near")), "text-sizes")
    near = sizes.where("near").select("text_hash")
    docs = _words(_meet(texts, near, ["text_hash"]), "text", c("text_hash"))
    met = _meet(fingerprints(docs.withColumn("n_words", c("n")), window), known, ["hash", "run"]).select(
        "text_hash", "n_words", "item", "at",
        _common("left", "item_left").alias("before"), _common("right", "item_right").alias("after"))
    hits = met.where(c("before") + GRAM + c("after") >= window).select(
        "text_hash", "n_words", "item", (c("at") - c("before")).alias("first"),
        (c("at") + GRAM - 1 + c("after")).alias("last"))
    # shorter items are one window each: met as whole runs of their length
    for length in lengths:
        runs = docs.select("text_hash", c("n").alias("n_words"), "words",
                           F.explode_outer(_places(length, length)).alias("first")).where("first is not null")
        runs = runs.select("text_hash", "n_words", "first", F.slice("words", c("first") + 1, F.lit(length)).alias("run"))
        hits = hits.unionByName(_meet(runs, short.where(c("n") == length).drop("n"), ["run"]).select(
            "text_hash", "n_words", "item", "first", (c("first") + length - 1).alias("last")))
    spans = F.transform("spans", lambda s: F.sequence(s["first"], s["last"]))
    hits = hits.groupBy("text_hash").agg(
        F.collect_set(F.struct("first", "last")).alias("spans"), F.sort_array(F.collect_set("item")).alias("items")
    ).select("text_hash", F.size(F.array_distinct(F.flatten(spans))).alias("n_hit"), "items")
    return sizes.join(hits, "text_hash", "left").select(
        "text_hash", "n_words", F.coalesce("n_hit", F.lit(0)).alias("n_hit"),
        F.coalesce("items", F.array().cast("array<string>")).alias("items"))


def without_contaminated(docs: DataFrame, items: DataFrame, *, text: str = "text", **options) -> DataFrame:
    """``docs`` without those that hold a window of an item; columns stay as they are."""
    found = stored(contamination(docs, items, text=text, **options).where("n_hit > 0").select("text_hash"), "contaminated-texts")
    return docs.join(found, F.xxhash64(docs[text]) == found["text_hash"], "leftanti")
