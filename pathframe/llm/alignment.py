"""Align the tokens that two tokenizers make of the same text.

Where tokens of both end at the same byte, the text can be cut.  A stretch of
text is cut at such an end near its middle, found by bisection, and both halves
are cut again; a stretch without one is a group, the smallest unit in which the
tokens of both can be compared.  Two tokens whose bytes overlap are linked, and
a pair of ids is counted over all documents, so that for each id of the second
vocabulary the closest ids of the first become visible.

Documents are handled in blocks.  A block keeps its pairs once, with their
number, and only those travel when pairs are counted over all blocks.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .storage import stored
from .vocabularies import byte_encoding, read_ranks, sent_vocabulary

#: Bytes of text that are cut together, and that share one list of pairs.
GROUP_BYTES, BLOCK_BYTES = 1 << 20, 1 << 23
#: In a pair of ids as one number, the first id stands above so many bits.
PAIR_BITS = 20


def shared_ends(ends_a: np.ndarray, ends_b: np.ndarray, low: np.ndarray, high: np.ndarray) -> np.ndarray:
    """All places, in order, at which a token of a and one of b end together.

    A place is the number of tokens of a before it.  ``low`` and ``high`` are
    shared places between which the others are looked for, all stretches at once.
    """
    found = [low, high]
    while len(low):
        wide = high - low > 1
        low, high = low[wide], high[wide]
        cut, last = _near_middle(ends_a, ends_b, low, high)
        some = cut > 0
        low, high, cut, last = low[some], high[some], cut[some], last[some]
        found.append(cut)
        low, high = np.concatenate((low, cut[~last])), np.concatenate((cut, high[~last]))
    return np.unique(np.concatenate(found))


def _near_middle(ends_a, ends_b, low, high):
    """A shared place inside each stretch, 0 if there is none, and whether it is known to be the stretch's last."""
    middle = (low + high) // 2
    cut, last = np.zeros_like(low), np.zeros(len(low), bool)
    at = np.searchsorted(ends_b, ends_a[middle - 1])
    hit = ends_b[at] == ends_a[middle - 1]
    cut[hit] = middle[hit]
    # Upwards from the middle, each side skips to the other's next end ...
    left = np.flatnonzero(~hit)
    where, at_b = left, at[left]
    while len(where):
        place = np.searchsorted(ends_a, ends_b[at_b]) + 1
        inside = place < high[where]
        where, place = where[inside], place[inside]
        at_b = np.searchsorted(ends_b, ends_a[place - 1])
        hit = ends_b[at_b] == ends_a[place - 1]
        cut[where[hit]] = place[hit]
        where, at_b = where[~hit], at_b[~hit]
    # ... and downwards where nothing was found.
    where = left[cut[left] == 0]
    last[where] = True
    at_b = at[where] - 1
    while len(where):
        place = np.searchsorted(ends_a, ends_b[at_b], "right")
        inside = (at_b >= 0) & (place > low[where])
        where, place = where[inside], place[inside]
        at_b = np.searchsorted(ends_b, ends_a[place - 1], "right") - 1
        hit = (at_b >= 0) & (ends_b[at_b] == ends_a[place - 1])
        cut[where[hit]] = place[hit]
        where, at_b = where[~hit], at_b[~hit]
    return cut, last


class Vocabularies:
    """Both tokenizers and the bytes of their ids."""

    def __init__(self, ranks: bytes, pieces: bytes):
        import sentencepiece

        tokens = read_ranks(ranks)
        self.a = byte_encoding(tokens)
        self.b = sentencepiece.SentencePieceProcessor(model_proto=pieces)
        size = self.b.get_piece_size()
        self.bytes_b = [_piece_bytes(self.b.id_to_piece(k)) for k in range(size)]
        self.size_a = np.zeros(max(tokens.values()) + 1, np.int64)
        self.size_a[list(tokens.values())] = [len(t) for t in tokens]
        self.size_b = np.array([len(t) for t in self.bytes_b], np.int64)

    def encode(self, texts: list[str]) -> Stream:
        """Tokens of a space and each text; none for texts that the tokens don't give back byte by byte."""
        ids_a, ids_b, whole = [], [], []
        for text, ids in zip(texts, self.b.encode(texts, num_threads=1)):
            plain = b" " + text.encode()
            if text and b"".join(map(self.bytes_b.__getitem__, ids)) == plain:
                found = self.a.encode_to_numpy(" " + text, disallowed_special=()).astype(np.int64)
                if int(self.size_a[found].sum()) == len(plain):
                    ids_a.append(found)
                    ids_b.append(np.array(ids, np.int64))
                    whole.append(True)
                    continue
            ids_a.append(np.empty(0, np.int64))
            ids_b.append(np.empty(0, np.int64))
            whole.append(False)
        first_a, first_b = (np.cumsum([0, *map(len, ids)]) for ids in (ids_a, ids_b))
        ids_a, ids_b = np.concatenate(ids_a), np.concatenate(ids_b)
        ends_a, ends_b = np.cumsum(self.size_a[ids_a]), np.cumsum(self.size_b[ids_b])
        full = np.array(whole, bool)
        cuts = shared_ends(ends_a, ends_b, first_a[:-1][full], first_a[1:][full])
        cuts_b = np.zeros_like(cuts)
        cuts_b[cuts > 0] = np.searchsorted(ends_b, ends_a[cuts[cuts > 0] - 1]) + 1
        return Stream(ids_a, ids_b, ends_a, ends_b, first_a, first_b, cuts, cuts_b)


def _piece_bytes(piece: str) -> bytes:
    byte = re.fullmatch("<0x([0-9A-F]{2})>", piece)
    return bytes([int(byte[1], 16)]) if byte else piece.replace("▁", " ").encode()


@dataclass
class Stream:
    """The tokens of several texts in a row: ids, ends in bytes, each text's first token, and the shared places."""

    ids_a: np.ndarray
    ids_b: np.ndarray
    ends_a: np.ndarray
    ends_b: np.ndarray
    first_a: np.ndarray
    first_b: np.ndarray
    cuts_a: np.ndarray
    cuts_b: np.ndarray

    def links(self) -> tuple[np.ndarray, np.ndarray]:
        """The tokens of a and of b of each overlap: every end of either closes exactly one."""
        over = np.searchsorted(self.ends_b, self.ends_a)
        alone = np.ones(len(self.ids_b), bool)
        alone[self.cuts_b[self.cuts_b > 0] - 1] = False
        alone = np.flatnonzero(alone)
        return (np.concatenate((np.arange(len(self.ids_a)), np.searchsorted(self.ends_a, self.ends_b[alone]))),
                np.concatenate((over, alone)))

    def written_groups(self) -> Iterator[bytes]:
        """Each text's groups as ``a1,a2|b1;a3|b2``, in decimal ids."""
        size_a, size_b = np.diff(self.cuts_a), np.diff(self.cuts_b)
        out = np.empty(len(self.ids_a) + len(self.ids_b), np.uint64)
        for ids, sizes, other, close in ((self.ids_a, size_a, self.cuts_b[:-1], b"|"), (self.ids_b, size_b, self.cuts_a[1:], b";")):
            ends = np.zeros(len(ids), bool)
            ends[np.cumsum(sizes)[sizes > 0] - 1] = True
            out[np.arange(len(ids)) + np.repeat(other, sizes)] = np.where(ends, _decimals(close)[ids], _decimals(b",")[ids])
        first = self.first_a + self.first_b
        for k in range(len(first) - 1):
            yield out[first[k]:first[k + 1]].tobytes().translate(None, b"\0")[:-1]


_written: dict[bytes, np.ndarray] = {}


def _decimals(close: bytes) -> np.ndarray:
    """Numbers below a million as eight bytes: digits, ``close`` and zeros."""
    if close not in _written:
        digits = np.char.add(np.arange(1 << PAIR_BITS).astype("S7"), close).astype("S8")
        _written[close] = digits.view(np.uint64)
    return _written[close]


def alignment_blocks(docs: DataFrame, *, doc_id: str = "doc_id", text: str = "text", ranks: str = "byte_bpe_50k.tiktoken",
                     pieces: str = "piece_bpe_32k.model", folder: str | None = None) -> DataFrame:
    """Align all documents and keep the result by blocks, for ``pair_links`` and ``document_links``.

    ``ranks`` is a byte-level vocabulary and ``pieces`` a sentence-piece model
    in ``folder``.  The first encodes a space and the text, as the second adds
    one itself; strings of special tokens are plain text.  Null and empty texts
    have no tokens, nor have texts that a tokenizer changes.
    """
    spark = docs.sparkSession
    sent_a, sent_b = sent_vocabulary(spark, ranks, folder), sent_vocabulary(spark, pieces, folder)

    def align(batches) -> Iterator[pa.RecordBatch]:
        both, made = Vocabularies(sent_a.value, sent_b.value), 0
        for batch in batches:
            block = _Block()
            for first, texts in _runs(batch.column("text")):
                block.add(batch.column("doc_id").slice(first, len(texts)), both.encode(texts), sum(map(len, texts)))
                if block.size >= BLOCK_BYTES:
                    yield block.row((TaskContext.get().partitionId() << 32) + made)
                    block, made = _Block(), made + 1
            if block.ids:
                yield block.row((TaskContext.get().partitionId() << 32) + made)
                made += 1

    rows = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))
    kind = rows.schema["doc_id"].dataType.simpleString()
    return stored(rows.mapInArrow(align, (
        f"block long, doc_id array<{kind}>, n_a array<long>, n_b array<long>, n_groups array<long>, n_links array<long>, "
        "groups_sha256 array<string>, n_pairs array<long>, pair_at binary, pair_times binary, pairs array<long>, "
        "pair_links array<long>")), "aligned-blocks")


def _runs(texts: pa.Array) -> Iterator[tuple[int, list[str]]]:
    """(first row, texts) of about GROUP_BYTES, or a single longer text; null is empty."""
    first, held, size = 0, [], 0
    for row, value in enumerate(texts):
        held.append(value.as_py() or "")
        size += len(held[-1])
        if size >= GROUP_BYTES:
            yield first, held
            first, held, size = row + 1, [], 0
    if held:
        yield first, held


class _Block:
    """Aligned documents and the pairs of ids that they link."""

    def __init__(self):
        self.size, self.ids, self.columns, self.pairs, self.times = 0, [], [], [], []

    def add(self, doc_ids: pa.Array, stream: Stream, size: int) -> None:
        count = len(doc_ids)
        of_a, of_b = stream.links()
        row = np.repeat(np.arange(count), np.diff(stream.first_a))[of_a]
        keys = np.sort((row << 2 * PAIR_BITS) | (stream.ids_a[of_a] << PAIR_BITS) | stream.ids_b[of_b])
        new = np.flatnonzero(np.concatenate(([True], keys[1:] != keys[:-1]))) if len(keys) else np.empty(0, np.int64)
        groups = np.diff(np.searchsorted(stream.cuts_a, stream.first_a))
        self.size += size
        self.ids.append(doc_ids)
        self.pairs.append(keys[new] & ((1 << 2 * PAIR_BITS) - 1))
        self.times.append(np.diff(np.append(new, len(keys))))
        self.columns.append([np.diff(stream.first_a), np.diff(stream.first_b), groups, np.bincount(row, minlength=count),
                             [hashlib.sha256(g).hexdigest() if g else "" for g in stream.written_groups()],
                             np.bincount(keys[new] >> 2 * PAIR_BITS, minlength=count)])

    def row(self, number: int) -> pa.RecordBatch:
        pairs, times = np.concatenate(self.pairs), np.concatenate(self.times)
        kept = np.unique(pairs)
        at = np.searchsorted(kept, pairs)
        total = np.bincount(at, weights=times, minlength=len(kept)).astype(np.int64)
        lists = [pa.concat_arrays(self.ids), *[pa.array(np.concatenate(c)) for c in zip(*self.columns)]]
        one = [pa.ListArray.from_arrays([0, len(x)], x) for x in [*lists, pa.array(kept), pa.array(total)]]
        binary = [pa.array([x.astype("<u4").tobytes()], pa.binary()) for x in (at, times)]
        return pa.RecordBatch.from_arrays([pa.array([number], pa.int64()), *one[:-2], *binary, *one[-2:]], [
            "block", "doc_id", "n_a", "n_b", "n_groups", "n_links", "groups_sha256", "n_pairs", "pair_at", "pair_times", "pairs",
            "pair_links"])


def _block_pairs(blocks: DataFrame) -> DataFrame:
    return blocks.select("block", F.inline(F.arrays_zip(F.col("pairs").alias("pair"), F.col("pair_links").alias("n"))))


def pair_links(blocks: DataFrame) -> DataFrame:
    """(a_id, b_id, pair, links, best): how often each pair of ids is linked, and whether no other pair of b_id is more often."""
    c = F.col
    total = _block_pairs(blocks).groupBy("pair").agg(F.sum("n").alias("links")).withColumn(
        "b_id", c("pair").bitwiseAND((1 << PAIR_BITS) - 1))
    most = total.groupBy("b_id").agg(F.max("links").alias("most"))
    return total.join(most, "b_id").select(F.shiftright("pair", PAIR_BITS).alias("a_id"), "b_id", "pair", "links",
                                           (c("links") == c("most")).alias("best"))


def document_links(blocks: DataFrame, pairs: DataFrame) -> DataFrame:
    """One row per document: its tokens, groups and links, and how common its links' pairs are in ``pairs``.

    ``n_best`` are the links whose pair is the most common one of its second id, ``count_sum`` adds up the pairs' counts.
    """
    found = _block_pairs(blocks).join(pairs.select("pair", "links", "best"), "pair").groupBy("block").agg(
        F.array_sort(F.collect_list(F.struct("pair", "links", "best"))).alias("known"))
    known = found.select("block", F.col("known.links").alias("links"), F.col("known.best").alias("best"))
    kind = blocks.schema["doc_id"].dataType.elementType.simpleString()
    counts = ["n_a", "n_b", "n_groups", "n_links"]

    def add_up(batches) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k in range(len(batch)):
                value = lambda name: batch.column(name)[k]
                at, times = (np.frombuffer(value(n).as_py(), "<u4").astype(np.int64) for n in ("pair_at", "pair_times"))
                links, best = (value(n).values for n in ("links", "best"))
                sums = []
                if links is None:  # no document of the block has tokens
                    sums = [np.zeros(len(value("doc_id")), np.int64)] * 2
                else:
                    until = np.concatenate(([0], np.cumsum(value("n_pairs").values.to_numpy())))
                    for each in (best.to_numpy(zero_copy_only=False).astype(np.int64), links.to_numpy()):
                        running = np.concatenate(([0], np.cumsum(times * each[at])))
                        sums.append(np.diff(running[until]))
                yield pa.RecordBatch.from_arrays(
                    [value("doc_id").values, *[value(n).values for n in counts], *map(pa.array, sums), value("groups_sha256").values],
                    ["doc_id", *counts, "n_best", "count_sum", "groups_sha256"])

    return blocks.drop("pairs", "pair_links").join(known, "block", "left").mapInArrow(add_up, (
        f"doc_id {kind}, n_a long, n_b long, n_groups long, n_links long, n_best long, count_sum long, groups_sha256 string"))
