"""Score texts by the cross-entropy difference of two matched language models.

A target and a background model count words and word pairs, with the same
smoothing, so a text's loss under one less its loss under the other only tells
which texts it resembles.

The counts have no size limit.  Texts are dealt by their ids into blocks of some
megabytes, in one shuffle that counting and scoring share.  Each block counts its
own words and pairs and sends every distinct one once to the range of hashes that
adds it up over all blocks; the totals return in the same order, without the hashes.
"""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .byte_planes import hash_ranges, hashes_of, pieces, unpacked
from .text_hashes import mix, text_groups, word_bounds, word_hashes

BLOCK_BYTES = 16 << 20
_U = np.uint64
_SUMS = ["words", "target_words", "distinct"]


def _grams(texts) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Number of words of each text; each word, the word before it (0 for a text's first) and their pair.

    The lowest bit tells words (1) from pairs (0).
    """
    sizes, words, previous = [np.zeros(0, np.int64)], [np.zeros(0, _U)], [np.zeros(0, _U)]
    for _, data, offsets in text_groups(texts):
        starts, ends, before = word_bounds(data, offsets)
        found = word_hashes(data, starts, ends) | _U(1)
        last = np.concatenate((np.zeros(1, _U), found[:-1]))[:len(found)]
        last[before[:-1][before[:-1] < before[1:]]] = 0
        sizes.append(np.diff(before))
        words.append(found)
        previous.append(last)
    words, previous = np.concatenate(words), np.concatenate(previous)
    return np.concatenate(sizes), words, previous, mix(previous * _U(3) + words) & ~_U(1)


def _counted(sizes, words, pairs, target) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The distinct words and pairs in order, how often each occurs in all and in target texts, and where each is."""
    grams, at = np.unique(np.concatenate((words, pairs)), return_inverse=True)
    chosen = np.tile(np.repeat(target, sizes), 2)
    return grams, np.bincount(at, minlength=len(grams)), np.bincount(at[chosen], minlength=len(grams)), at


def _block_counts(rows: pa.Table, bits: int) -> pa.Table:
    """The counts of one block, a row for each range of hashes."""
    sizes, words, _, pairs = _grams(rows["text"])
    grams, n, in_target, _ = _counted(sizes, words, pairs, rows["target"].to_numpy())
    return hash_ranges(rows["block"][0], grams, bits, n=n, in_target=in_target)


def _totals(rows: pa.Table) -> pa.Table:
    """Add up one range over all blocks; each block gets the totals in the order of its own words and pairs, and the range's sums."""
    grams = hashes_of(rows)
    edges = np.cumsum([0, *map(len, grams)])
    distinct, at = np.unique(np.concatenate(grams), return_inverse=True)
    total, target_total = (np.bincount(at, np.concatenate([unpacked(x) for x in rows[name]]), len(distinct)).astype(np.int64)
                           for name in ("n", "in_target"))
    word = (distinct & _U(1)).astype(bool)
    sums = [total[word].sum(), target_total[word].sum(), word.sum()]
    return pa.table([rows["block"], rows["range"], *pieces(edges, total[at], target_total[at]),
                     *(pa.repeat(pa.scalar(int(x), pa.int64()), len(rows)) for x in sums)],
                    ["block", "range", "n", "in_target", *_SUMS])


def _own_counts(owner: np.ndarray, at: np.ndarray, size: int) -> np.ndarray:
    """For each word or pair, how often it occurs in its own text."""
    _, place, times = np.unique(owner * size + at, return_inverse=True, return_counts=True)
    return times[place]


def _losses(word, context, pair, total, distinct: int, pair_share: float) -> np.ndarray:
    """Per word, minus the log of its smoothed probability after the word before it, from the counts of others' texts."""
    alone = 0.99 * word / np.maximum(total, 1) + 0.01 / max(distinct, 1)
    after = pair / np.maximum(np.maximum(context, pair), 1)
    return -np.log(pair_share * after + (1 - pair_share) * alone)


def _scores(texts: pa.Table, counts: pa.Table, pair_share: float) -> pa.Table:
    sizes, words, previous, pairs = _grams(texts["text"])
    target = texts["target"].to_numpy()
    grams, _, _, at = _counted(sizes, words, pairs, target)
    counts = counts.sort_by("range")
    of_word, of_pair = at[:len(words)], at[len(words):]
    owner = np.repeat(np.arange(len(sizes)), sizes)
    own_word, own_pair = (_own_counts(owner, x, len(grams) + 1) for x in (of_word, of_pair))
    distinct, later = pc.sum(counts["distinct"]).as_py() or 0, previous != 0
    less = np.zeros(len(words))
    for name, all_words, sign, part in (("in_target", "target_words", 1, target), ("n", "words", -1, np.ones(len(sizes), bool))):
        n = np.concatenate([*map(unpacked, counts[name]), [0]])
        own = part[owner]  # whether the model has learned from the text itself
        word, pair = n[of_word] - own * own_word, n[of_pair] - own * own_pair
        context = np.where(later, np.concatenate(([0], word))[:len(word)], 0)
        total = (pc.sum(counts[all_words]).as_py() or 0) - own * sizes[owner]
        less += sign * _losses(word, context, pair, total, distinct, pair_share)
    sums = np.concatenate(([0.0], np.cumsum(less)))
    ends = np.cumsum(sizes)
    score = (sums[ends] - sums[ends - sizes]) / np.maximum(sizes, 1)
    return pa.table([texts["row"], pa.array(sizes), pa.array(score, mask=sizes == 0)], ["row", "n_words", "relevance"])


def _dealt(rows: DataFrame, target: Column | DataFrame, blocks: int) -> DataFrame:
    """``rows`` (id, row, text) with ``target``, shuffled into blocks by their ids, equal ids together."""
    c = F.col
    block = F.pmod(F.when(c("id").isNull(), F.xxhash64("text")).otherwise(F.xxhash64("id")), F.lit(blocks))
    if isinstance(target, Column):
        return rows.withColumn("block", block).repartition("block")
    ids = target.select(c(target.columns[0]).cast(rows.schema["id"].dataType).alias("id"), F.lit(True).alias("target"))
    rows = rows.drop("target").unionByName(ids.where("id is not null"), allowMissingColumns=True)
    marked = F.max("target").over(Window.partitionBy("block", "id"))
    return rows.withColumn("block", block).repartition("block").withColumn(
        "target", F.coalesce(marked, F.lit(False))).where("row is not null")


def score_relevance(docs: DataFrame, target: Column | DataFrame, *, doc_id: str = "doc_id", text: str = "text",
                    pair_share: float = 0.7, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """``docs`` without the text, with ``n_words`` and ``relevance``: mean loss per word under the target less the background model.

    ``target`` marks the rows whose texts make the target model, or is a table
    whose first column lists their ids, which saves a join with the texts; all texts make
    the background.  A text's own words and pairs are left out of both models
    when it is scored, so its mark does not show in its score.  Lower is closer to the target.  Every word and word pair
    of every text has its own count; about ``block_bytes`` of text are scored at a
    time and do not change the result.  Texts that are null or have no words
    score null.  Columns named as the new ones are replaced.  ``docs`` may be
    read more than once and must give the same rows each time.
    """
    kept = [c for c in docs.columns if c not in ("n_words", "relevance")]
    marked = F.coalesce(target, F.lit(False)) if isinstance(target, Column) else F.lit(False)
    rows = docs.select(F.col(doc_id).alias("id"), F.struct(*[F.col(c) for c in kept if c != text] or [F.lit(0)]).alias("row"),
                       F.col(text).alias("text"), marked.alias("target"))
    row = f"row {rows.schema['row'].dataType.simpleString()}"
    size = docs.agg(F.sum(F.octet_length(text))).first()[0] or 0
    texts = _dealt(rows, target, 1 + size // block_bytes).select("block", "row", "text", "target")
    bits = (size // block_bytes).bit_length()

    def counted(rows: pa.Table) -> pa.Table:
        return _block_counts(rows, bits)

    counts = texts.groupBy("block").applyInArrow(
        counted, "block long, range long, start long, steps binary, n binary, in_target binary")
    totals = counts.groupBy("range").applyInArrow(
        _totals, "block long, range long, n binary, in_target binary, " + ", ".join(f"{name} long" for name in _SUMS))
    return texts.groupBy("block").cogroup(totals.groupBy("block")).applyInArrow(
        partial(_scores, pair_share=pair_share), f"{row}, n_words long, relevance double").select("row.*", "n_words", "relevance")
