"""Token totals kept up to date by signed changes.

Every inserted document adds its tokens, every deleted one takes them away and
a revised one does both.  Changes are summed per batch and appended to a
ledger; totals are sums over the ledger, whatever the order of its batches.
"""

from __future__ import annotations

import base64
import os
import time
import uuid
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..sources.tables import read_written

#: How the tokenizer cuts a text before merging bytes.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
KEYS = ["source", "lang", "tokenizer"]
_LEDGER = ("source string, lang string, tokenizer string, tokens long, documents long, attempt_rows long, attempt string, "
           "batch string")


def count_tokens(docs: DataFrame, vocabulary: str = "byte_bpe_50k.tiktoken", *, folder: str | None = None,
                 doc_id: str = "doc_id", text: str = "text", source: str = "source", lang: str = "lang") -> DataFrame:
    """(doc_id, source, lang, tokenizer, tokens) of each row; a null text has no tokens.

    ``vocabulary`` is a rank file in ``folder`` (by default that in the
    environment variable TOKENIZER_DIR) and names the tokenizer version.
    """
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], vocabulary), "rb") as file:
        ranks = file.read()
    sent = docs.sparkSession.sparkContext.broadcast(ranks)  # one vocabulary, a few MB

    def count(batches) -> Iterator[pa.RecordBatch]:
        import tiktoken

        merges = {base64.b64decode(a): int(b) for a, b in map(bytes.split, sent.value.splitlines())}
        encoding = tiktoken.Encoding("ranks", pat_str=PATTERN, mergeable_ranks=merges, special_tokens={})
        for batch in batches:
            found = [len(encoding.encode_ordinary(x.as_py() or "")) for x in batch.column("text")]
            kept = [n for n in batch.schema.names if n != "text"]
            yield pa.RecordBatch.from_arrays([*map(batch.column, kept), pa.array(found, pa.int64())], [*kept, "tokens"])

    rows = docs.select(F.col(doc_id).alias("doc_id"), F.col(source).alias("source"), F.col(lang).alias("lang"),
                       F.lit(vocabulary).alias("tokenizer"), F.col(text).alias("text"))
    kept = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in rows.drop("text").schema)
    return rows.mapInArrow(count, f"{kept}, tokens long")


def changes(inserted: DataFrame, deleted: DataFrame | None = None) -> DataFrame:
    """Signed sums per source, language and tokenizer; a revised document is in both tables, with its old and new count."""
    signed = inserted.select(*KEYS, "tokens", F.lit(1).alias("documents"))
    if deleted is not None:
        signed = signed.union(deleted.select(*KEYS, -F.col("tokens"), F.lit(-1)))
    return signed.groupBy(*KEYS).agg(F.sum("tokens").alias("tokens"), F.sum("documents").alias("documents"))


def commit(spark: SparkSession, ledger: str, batch: str, changed: DataFrame) -> bool:
    """Append a batch of changes, unless it is in the ledger already; returns whether it was appended.

    The first whole attempt of a batch counts, whatever is committed under its
    name later.  Each attempt carries how many rows it has, so a half-written
    one is never counted.  Of attempts at the same time, the one begun first counts.
    """
    found = _whole_attempts(read_written(spark, ledger, _LEDGER))
    if found is not None and not found.where(F.col("batch") == batch).isEmpty():
        return False
    rows = F.count(F.lit(1)).over(Window.partitionBy())
    attempt = f"{time.time_ns():020d}-{uuid.uuid4().hex}"
    (changed.select("*", rows.alias("attempt_rows"), F.lit(attempt).alias("attempt"), F.lit(batch).alias("batch"))
     .write.mode("append").parquet(ledger))
    return True


def _whole_attempts(found: DataFrame | None) -> DataFrame | None:
    if found is None:
        return None
    whole = found.groupBy("batch", "attempt").agg(F.count("batch").alias("n"), F.max("attempt_rows").alias("rows"))
    return whole.where("n = rows")


def totals(spark: SparkSession, ledger: str) -> DataFrame:
    """(source, lang, tokenizer, tokens, documents) over all batches; groups that have become empty are left out."""
    found = spark.read.schema(_LEDGER).parquet(ledger)
    chosen = _whole_attempts(found).groupBy("batch").agg(F.min("attempt").alias("attempt"))
    return found.join(chosen, ["batch", "attempt"]).groupBy(*KEYS).agg(
        F.sum("tokens").alias("tokens"), F.sum("documents").alias("documents")).where("tokens != 0 or documents != 0")
