"""Cut documents into training sequences whose lengths are powers of two.

A document's tokens, with an end token, are cut into as many pieces of the
longest length as fit and then into one piece for each binary digit of the
rest.  Every piece is a sequence of its own: none needs padding and none mixes
documents.  Sequences of equal length form a bucket, from which a trainer draws
batches; sequence ids run through the buckets, longest first, and in random
order within each.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .running import hash_bucket, running_total
from .storage import stored
from .vocabularies import byte_encoding, read_ranks, sent_vocabulary

#: Tokens that a task holds before it passes them on.
FLUSH_TOKENS = 1 << 21


def binary_lengths(tokens: int, longest: int) -> list[int]:
    """The lengths, largest first, into which so many tokens are cut; ``longest`` is a power of two."""
    whole, rest = divmod(tokens, longest)
    return [longest] * whole + [1 << k for k in reversed(range(rest.bit_length())) if rest >> k & 1]


def cut_documents(docs: DataFrame, *, doc_id: str = "doc_id", text: str = "text", longest: int = 2048, end_id: int = 1,
                  vocabulary: str = "byte_bpe_50k.tiktoken", marks: dict[str, int] | None = None,
                  folder: str | None = None) -> DataFrame:
    """(doc_id, start, length, doc_tokens, ids): the pieces of each row of ``docs``.

    ``start`` counts the document's tokens before the piece, ``doc_tokens``
    all of them, the end token included.  ``ids`` are little-endian unsigned
    32-bit numbers.  A null or empty text has only its end token; equal rows
    give equal pieces.  ``marks`` are strings of the vocabulary that stand for one id each.
    """
    if longest < 1 or longest & (longest - 1):
        raise ValueError("the longest length must be a power of two")
    sent = sent_vocabulary(docs.sparkSession, vocabulary, folder)

    def cut(batches) -> Iterator[pa.RecordBatch]:
        encoding = byte_encoding(read_ranks(sent.value), marks)
        for batch in batches:
            rows, found, held = [], [], 0
            for row, value in enumerate(batch.column("text")):
                ids = encoding.encode_to_numpy(value.as_py() or "", allowed_special="all")
                rows.append(row)
                found.append(np.append(ids, np.uint32(end_id)).astype("<u4"))
                held += len(found[-1])
                if held >= FLUSH_TOKENS:
                    yield _pieces(batch.column("doc_id"), rows, found, longest)
                    rows, found, held = [], [], 0
            if rows:
                yield _pieces(batch.column("doc_id"), rows, found, longest)

    rows = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))
    kind = rows.schema["doc_id"].dataType.simpleString()
    return rows.mapInArrow(cut, f"doc_id {kind}, start long, length long, doc_tokens long, ids binary")


def _pieces(doc_ids: pa.Array, rows: list[int], found: list[np.ndarray], longest: int) -> pa.RecordBatch:
    cuts = [binary_lengths(len(ids), longest) for ids in found]
    lengths = np.concatenate(cuts).astype(np.int64)
    per_row = np.array([len(c) for c in cuts])
    tokens = np.array([len(ids) for ids in found], np.int64)
    ends = np.cumsum(lengths)
    before = np.repeat(np.cumsum(tokens) - tokens, per_row)
    ids = pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(lengths), [
        None, pa.py_buffer(np.concatenate(([0], ends * 4))), pa.py_buffer(np.concatenate(found))])
    return pa.RecordBatch.from_arrays(
        [doc_ids.take(pa.array(np.repeat(rows, per_row))), pa.array(ends - lengths - before), pa.array(lengths),
         pa.array(np.repeat(tokens, per_row)), ids.cast(pa.binary())],
        ["doc_id", "start", "length", "doc_tokens", "ids"])


def bucket_sequences(pieces: DataFrame, seed: int = 0) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` (always 0) to pieces of ``cut_documents``; other columns may vary.

    Ids have no gaps.  Each length has a range of its own, so a batch of equal
    lengths is a range of ids; the order within a length depends only on
    ``seed`` and the rows.
    """
    c = F.col
    mixed = F.xxhash64(F.lit(seed), "doc_id", "start")
    pieces = stored(pieces.withColumns({"__order": mixed, "__all": F.lit(0)}), "pieces")
    bucket = F.struct((-c("length")).alias("length"), hash_bucket(c("__order")).alias("part"))
    return running_total(pieces, "__all", bucket, ["__order", "doc_id", "start"], F.lit(1), "sequence_id").withColumn(
        "offset", F.lit(0).cast("long")).drop("__order", "__all")


def pack_documents(docs: DataFrame, *, seed: int = 0, **options) -> DataFrame:
    """The training sequences of all documents, with their ``ids``; ``options`` are those of ``cut_documents``.

    Written with ``partitionBy("length")``, each bucket has a folder of its own.
    """
    return bucket_sequences(cut_documents(docs, **options), seed)
