"""Remove long passages that already occurred earlier, keeping their first occurrence.

All strings of ``length`` bytes are sorted, equal ones by their position, so
each of them but the first repeats an earlier passage.

The order is built in parts.  Every ``length``-byte string is sent to
the part named by its smallest ``GRAM``-byte hash, so equal strings meet, and
only parts with more than one source are sorted.  A large part is sorted in
pieces, and the first copy of each string in a piece is then compared with
those of the other pieces.

Texts are dealt into blocks of some megabytes in one shuffle, which all steps
share.  To learn which parts have several sources, a block sends the hashes of
its parts, packed, to the ranges of hashes that count them over all blocks.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .byte_planes import hash_ranges, hashes_of, pieces, unpacked
from .text_hashes import mix, power_tables

GRAM = 32
PIECE_ROWS = 4096
BLOCK_BYTES = 8 << 20
_PART_BYTES = 8 << 20
_U = np.uint64


def _rolling(data: np.ndarray, length: int) -> np.ndarray:
    """A 64-bit hash of each string of ``length`` bytes."""
    up, down = power_tables(len(data) + 1)
    sums = np.zeros(len(data) + 1, _U)
    np.cumsum((data.astype(_U) + _U(1)) * up[:len(data)], out=sums[1:])
    return mix((sums[length:] - sums[:-length]) * down[:len(data) - length + 1])


def _smallest(values: np.ndarray, span: int) -> np.ndarray:
    """The place of the smallest of each ``span`` neighbouring values, the first of equal ones; windows double in width."""
    at, width = np.arange(len(values), dtype=np.int32), 1
    while width < span:
        step = min(width, span - width)
        at = np.where(values[step:] < values[:-step], at[step:], at[:-step])
        values = np.minimum(values[step:], values[:-step])
        width += step
    return at


def _parts(data: np.ndarray, length: int):
    """(hash, first start, last start) of the runs of strings that share their smallest gram."""
    grams, starts = _rolling(data, GRAM), len(data) - length + 1
    at = _smallest(grams, length - GRAM + 1)
    first = np.flatnonzero(np.concatenate(([True], at[1:] != at[:-1])))
    return grams[at[first]].view(np.int64), first, np.append(first[1:], starts) - 1


def _block_parts(texts: pa.Table, length: int):
    """The parts of each text, as ``_parts`` gives them; the block's distinct ones in order, and which of them each is."""
    none = np.zeros(0, np.int64)
    found = [_parts(np.frombuffer(text, np.uint8), length) if text.size >= length else (none, none, none)
             for text in (x.as_buffer() for x in texts["text"])]
    return found, *np.unique(np.concatenate([keys for keys, _, _ in found]).view(_U), return_inverse=True)


def _part_totals(rows: pa.Table) -> pa.Table:
    """Add up one range over all blocks; each block gets the number of sources in the order of its own parts, 0 for a single one."""
    keys = hashes_of(rows)
    _, at = np.unique(np.concatenate(keys), return_inverse=True)
    total = np.bincount(at, np.concatenate([unpacked(n) for n in rows["n"]])).astype(np.int64)
    total[total == 1] = 0
    return pa.table([rows["block"], rows["range"], *pieces(np.cumsum([0, *map(len, keys)]), total[at])], ["block", "range", "n"])


def _shared_parts(texts: pa.Table, counts: pa.Table, length: int, piece_rows: int) -> pa.Table:
    """The bytes of a block's parts that have other sources."""
    found, _, at = _block_parts(texts, length)
    n = np.concatenate([*map(unpacked, counts.sort_by("range")["n"]), np.zeros(0, np.int64)])[at]
    keys = np.concatenate([keys for keys, _, _ in found])
    stops = np.cumsum([0, *(len(keys) for keys, _, _ in found)])

    def listed(chosen, values):
        return pa.ListArray.from_arrays(pa.array(np.append(0, np.cumsum(chosen))[stops].astype(np.int32)), values)

    large = n > piece_rows
    split = pa.StructArray.from_arrays([pa.array(keys[large]), pa.array(-(-n[large] // piece_rows))], ["part", "pieces"])
    texts = texts.select(["text", "text_hash", "owner"]).combine_chunks()
    batch = pa.RecordBatch.from_arrays(
        [*(x.combine_chunks() for x in texts.columns), listed(n > 1, pa.array(keys[n > 1])), listed(large, split)],
        ["text", "text_hash", "owner", "parts", "large"])
    return pa.Table.from_batches(_part_texts([batch], length, found)).combine_chunks()


def _part_texts(batches, length: int, found: list | None = None) -> Iterator[pa.RecordBatch]:
    """The bytes of those runs whose part has other sources; ``whole`` names the part if it is sorted in pieces.

    ``found`` holds the parts of each text of a single batch, if they are known.
    """
    for batch in batches:
        for row in range(batch.num_rows):
            text = batch.column("text")[row].as_buffer()
            keys, first, last = found[row] if found else _parts(np.frombuffer(text, np.uint8), length)
            shared = np.flatnonzero(np.isin(keys, batch.column("parts")[row].values.to_numpy()))
            data = memoryview(text)
            part, split = keys[shared], np.zeros(len(shared), bool)
            text_hash = _U(batch.column("text_hash")[row].as_py() % (1 << 64))
            for large in batch.column("large")[row].as_py():
                at = keys[shared] == large["part"]
                piece = mix(text_hash + first[shared[at]].astype(_U)) % _U(large["pieces"])
                part[at] = mix(part[at].view(_U) + piece + _U(1)).view(np.int64)
                split |= at
            yield pa.RecordBatch.from_arrays(
                [pa.array(part), pa.array(keys[shared], mask=~split), pa.repeat(batch.column("text_hash")[row], len(shared)),
                 pa.repeat(batch.column("owner")[row], len(shared)), pa.array(first[shared]),
                 pa.array([bytes(data[first[i]:last[i] + length]) for i in shared], pa.binary())],
                ["part", "whole", "text_hash", "owner", "first", "bytes"])


def _in_order(data: np.ndarray, at: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """An order of the strings that start ``at`` places of ``data`` with equal ones together, as they were, and which equal the one before.

    Strings are ordered by a hash and then compared; if two different ones
    share a hash, all are ordered by their bytes.
    """
    eight = np.ascontiguousarray(np.lib.stride_tricks.sliding_window_view(data, 8)).view(_U)[:, 0]
    places = [*range(0, length - 8, 8), length - 8]
    hashes = _rolling(data, length)[at]
    order = np.argsort(hashes, kind="stable")
    same = hashes[order[1:]] == hashes[order[:-1]]
    left, right = at[order[:-1][same]], at[order[1:][same]]
    if any((eight[left + k] != eight[right + k]).any() for k in places):
        words = [eight[at + k] for k in places]
        order = np.lexsort(words)
        same = np.logical_and.reduce([w[order[1:]] == w[order[:-1]] for w in words])
    return order, same


def _repeats(rows: pa.Table, length: int) -> pa.RecordBatch:
    """Runs of starts whose strings equal an earlier one.

    Of parts sorted in pieces, also the first copy of each string, with ``whole``.
    """
    rows = rows.sort_by([("owner", "ascending"), ("text_hash", "ascending"), ("first", "ascending")])
    texts = [x.as_buffer() for x in rows["bytes"].combine_chunks()]
    counts = np.array([len(x) - length + 1 for x in texts])
    data = np.frombuffer(b"".join(texts), np.uint8)
    row = np.repeat(np.arange(len(texts)), counts)
    within = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)
    at = within + np.repeat(np.cumsum(counts + length - 1) - counts - length + 1, counts)
    order, same = _in_order(data, at, length)
    repeated = np.zeros(len(order), bool)
    repeated[order[1:][same]] = True
    edge = repeated & ~np.concatenate(([False], repeated[:-1] & (row[1:] == row[:-1])))
    stop = repeated & ~np.concatenate((repeated[1:] & (row[1:] == row[:-1]), [False]))
    a, b = np.flatnonzero(edge), np.flatnonzero(stop)
    copy = np.flatnonzero(~repeated & rows["whole"].is_valid().to_numpy()[row])
    string = _rolling(data, length)[at[copy]] if len(copy) else np.zeros(0, _U)
    a, b = np.concatenate((a, copy)), np.concatenate((b, copy))
    offset, at = rows["first"].to_numpy(), pa.array(row[a])
    first_copy = np.arange(len(a)) >= len(a) - len(copy)
    return pa.RecordBatch.from_arrays(
        [rows["text_hash"].combine_chunks().take(at), pa.array(offset[row[a]] + within[a]),
         pa.array(offset[row[b]] + within[b] + length), rows["owner"].combine_chunks().take(at),
         pa.array(rows["whole"].fill_null(0).to_numpy()[row[a]], mask=~first_copy),
         pa.array(np.concatenate((np.zeros(len(a) - len(copy), _U), string)).view(np.int64))],
        ["text_hash", "begin", "end", "owner", "whole", "string"])


def _sorted_parts(batches, length: int) -> Iterator[pa.RecordBatch]:
    """Work through the sorted parts of a task, some megabytes of whole parts at a time."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        part = batch.column("part").to_numpy()
        if held and sum(x.nbytes for x in held) > _PART_BYTES:
            cut = int(np.argmax(part != held[-1].column("part")[-1].as_py())) if len(part) else 0
            if len(part) and part[cut] != held[-1].column("part")[-1].as_py():
                yield _repeats(pa.Table.from_batches([*held, batch.slice(0, cut)]), length)
                held, batch = [], batch.slice(cut)
        if batch.num_rows:
            held.append(batch)
    if held:
        yield _repeats(pa.Table.from_batches(held), length)


def _cut(batches, length: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        out = []
        for text, copy, spans in zip(*(batch.column(n) for n in ("text", "copy", "spans")), strict=True):
            data = text.as_py().encode()
            spans = sorted((s["begin"], s["end"]) for s in spans.as_py() or ())
            if copy.as_py():
                spans = [(0, len(data))] if len(data) >= length else []
            kept, done, removed, runs = [], 0, 0, 0
            for a, b in spans:
                if a > done or not runs:
                    kept.append(data[done:a])
                    runs += 1
                    removed += b - a
                else:
                    removed += max(b - done, 0)
                done = max(done, b)
            kept = b"".join(kept) + data[done:]
            out.append((len(data), removed, runs, hashlib.sha256(kept).hexdigest(), kept))
        columns = list(zip(*out)) or [()] * 5
        types = [pa.int64(), pa.int64(), pa.int64(), pa.string(), pa.binary()]
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *map(pa.array, columns, types)],
                                         ["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256", "kept"])


def _without_spans(texts: pa.Table, spans: pa.Table, length: int) -> pa.Table:
    """Cut the ``spans`` out of a block's first copies."""
    spans = spans.sort_by("text_hash")
    hashes, wanted = spans["text_hash"].to_numpy(), texts["text_hash"].to_numpy()
    lo, hi = np.searchsorted(hashes, wanted), np.searchsorted(hashes, wanted, "right")
    stops = np.cumsum([0, *(hi - lo)])
    at = np.arange(stops[-1]) + np.repeat(lo - stops[:-1], hi - lo)
    places = pa.StructArray.from_arrays([pa.array(spans[n].to_numpy()[at]) for n in ("begin", "end")], ["begin", "end"])
    batch = pa.RecordBatch.from_arrays(
        [texts["doc_id"].combine_chunks(), texts["text"].combine_chunks(), pa.repeat(False, len(texts)),
         pa.ListArray.from_arrays(pa.array(stops.astype(np.int32)), places)], ["doc_id", "text", "copy", "spans"])
    return pa.Table.from_batches(_cut([batch], length))


def without_repeats(docs: DataFrame, *, doc_id: str = "doc_id", text: str = "text", length: int = 100,
                    piece_rows: int = PIECE_ROWS, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Remove every byte covered by a ``length``-byte string that also starts earlier.

    Earlier is a smaller id, or an earlier byte of the same text; a null id
    comes last.  Returns per row ``doc_id``, ``n_bytes``, ``n_removed``,
    ``n_spans`` (maximal removed runs), ``kept_sha256`` and ``kept`` (bytes,
    which may begin or end within a character).  A null text is empty.  Rows
    equal in id and text get equal results.  ``piece_rows`` is about how many
    places that share a gram are sorted together, and ``block_bytes`` how much
    text a task holds; they do not change the result.
    """
    c = F.col
    blocks = 1 + (docs.agg(F.sum(F.octet_length(text))).first()[0] or 0) // block_bytes
    bits = int(blocks - 1).bit_length()
    block = F.pmod("text_hash", F.lit(blocks)).alias("block")
    rows = docs.select(c(doc_id).alias("doc_id"), F.coalesce(text, F.lit("")).alias("text")).withColumn(
        "text_hash", F.xxhash64("text")).withColumn("order", F.coalesce(c("doc_id").cast("long"), F.lit((1 << 63) - 1)))
    copies = Window.partitionBy("block", "text_hash").orderBy("order").rowsBetween(Window.unboundedPreceding, 0)
    # every step reads all columns, so that Spark can use this one shuffle for all of them
    texts = rows.select("*", block).repartition("block").withColumn("owner", F.min("order").over(copies))
    first = texts.where(c("order") <= c("owner"))

    def part_counts(texts: pa.Table) -> pa.Table:
        _, keys, at = _block_parts(texts, length)
        return hash_ranges(texts["block"][0], keys, bits, n=np.bincount(at, minlength=len(keys)))

    counts = first.groupBy("block").applyInArrow(part_counts, "block long, range long, start long, steps binary, n binary")
    totals = counts.groupBy("range").applyInArrow(_part_totals, "block long, range long, n binary")
    parts = first.groupBy("block").cogroup(totals.groupBy("block")).applyInArrow(
        partial(_shared_parts, length=length, piece_rows=piece_rows),
        "part long, whole long, text_hash long, owner long, first long, bytes binary")
    marked = parts.repartition("part").sortWithinPartitions("part").mapInArrow(
        partial(_sorted_parts, length=length),
        "text_hash long, begin long, end long, owner long, whole long, string long")
    # of a part sorted in pieces, the first copies but the earliest are repeats too; all others already are
    place = F.struct("owner", "text_hash", "begin")
    string = F.when(c("whole").isNull(), F.xxhash64("text_hash", "begin")).otherwise(c("string"))
    spans = marked.withColumn("earliest", F.min(place).over(Window.partitionBy("whole", string))).where(
        c("whole").isNull() | (place != c("earliest"))).select(block, "text_hash", "begin", "end")
    id_type = rows.schema["doc_id"].dataType.simpleString()
    result = f"doc_id {id_type}, n_bytes long, n_removed long, n_spans long, kept_sha256 string, kept binary"
    none = F.array().cast("array<struct<begin:long,end:long>>")
    later = texts.where(c("order") > c("owner")).select("doc_id", "text", F.lit(True).alias("copy"), none.alias("spans"))
    return first.groupBy("block").cogroup(spans.groupBy("block")).applyInArrow(
        partial(_without_spans, length=length), result).union(later.mapInArrow(partial(_cut, length=length), result))
