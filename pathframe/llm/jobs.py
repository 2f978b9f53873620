"""Jobs over a folder of tables: each applies one operator to a whole table."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import groupby

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import job_path
from . import (alignment, archives, decontamination, languages, mixing, packing, prefix_trie, relevance, repeated_text, sharding,
               tokens, vectors)
from .near_duplicates import near_duplicates


def read(spark: SparkSession, tables: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables}/{name}.parquet")


def near_duplicate_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Group documents that share at least 85% of their five-word shingles; the smallest id stays."""
    return near_duplicates(read(spark, tables, "documents"), threshold=0.85).drop("text_hash")


def benchmark_contamination(spark: SparkSession, tables: str) -> DataFrame:
    """How many words of each document lie in ten consecutive words of a benchmark item, and of which items."""
    c = F.col
    docs = read(spark, tables, "documents")
    hits = decontamination.contamination(docs, read(spark, tables, "benchmark"))
    rows = docs.select("doc_id", F.when(c("text").isNotNull(), F.xxhash64("text")).alias("text_hash"))
    listed = F.coalesce("items", F.array().cast("array<string>"))
    return rows.join(hits, "text_hash", "left").select(
        "doc_id", F.coalesce("n_words", F.lit(0)).cast("long").alias("n_words"),
        F.coalesce("n_hit", F.lit(0)).cast("long").alias("n_hit"),
        F.size(listed).cast("long").alias("n_items"), F.sha2(F.array_join(listed, ","), 256).alias("items_sha256"),
        F.coalesce(c("n_hit") > 0, F.lit(False)).alias("contaminated"))


#: Weights of the sources in code point order, repeating.
SOURCE_WEIGHTS = [3, 1, 2]


def source_mixture(spark: SparkSession, tables: str) -> DataFrame:
    """How many words of each document a mix of all sources takes, half as large again as the documents."""
    rows, sources, pieces = mixing.mixture(read(spark, tables, "documents"), SOURCE_WEIGHTS)
    taken = pieces.groupBy("position", "start").agg(F.sum("words").alias("taken"))
    rows = rows.withColumn("at", F.when(F.col("size") > 0, F.col("start")))
    taken = taken.withColumnRenamed("start", "at")
    return rows.join(taken, ["position", "at"], "left").join(
        sources.select("position", "source_size", "target"), "position").select(
        "doc_id", "size", "source_size", "target", F.coalesce("taken", F.lit(0)).cast("long").alias("taken"))


def shard_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Place every document on one of eight shards by its id, and where it would go with a ninth."""
    c = F.col
    tree = sharding.even_tree(8)
    docs = read(spark, tables, "documents").select(
        "doc_id", (F.coalesce(F.octet_length("text"), F.lit(0)) + 1).cast("long").alias("size"),
        F.crc32("text").alias("text_crc32"), F.lit("key").alias("law"),
        sharding.shard_of(c("doc_id"), tree).alias("shard"),
        sharding.shard_of(c("doc_id"), sharding.grown(tree)).alias("grown_shard"))
    return sharding.numbered(docs, F.xxhash64("doc_id", "text_crc32")).select(
        "doc_id", "size", "text_crc32", "law", "shard", c("slot").cast("long"), "grown_shard")


def predicted_languages(spark: SparkSession, tables: str) -> DataFrame:
    """Predict every document's language with a model that a fifth of the documents, by id, never enter."""
    c = F.col
    docs = read(spark, tables, "documents")
    held_out = F.coalesce(F.crc32(c("doc_id").cast("string")) % 5 == 0, F.lit(False))
    model = languages.fit_languages(docs.where(~held_out))
    return languages.label_languages(docs, model, c("doc_id"), held_out.alias("held_out")).select(
        "doc_id", "held_out", "lang_pred", "score", "span_langs", "span_words")


def archive_pages(spark: SparkSession, tables: str) -> DataFrame:
    """Write all pages as WARC archives, equal payloads once, and list the records read back from them."""
    path = job_path(spark, "archives")
    archives.write_archives(archives.resolve_revisits(read(spark, tables, "pages")), path)
    c = F.col
    kept = c("record_type") == "response"
    return archives.read_archives(spark, path).select(
        "page_id", F.when(kept, F.octet_length("payload")).otherwise(c("payload_bytes")).cast("long").alias("payload_bytes"),
        F.when(kept, F.sha1("payload")).otherwise(c("payload_digest")).alias("payload_digest"), "record_type", "refers_to")


def near_duplicate_vectors(spark: SparkSession, tables: str) -> DataFrame:
    """Link embeddings of one label with a cosine of 0.98 or more; the smallest id of each group stays."""
    return vectors.near_vectors(read(spark, tables, "embeddings"))


def token_totals(spark: SparkSession, tables: str) -> DataFrame:
    """Commit every document to a new token ledger and return its totals by source, language and tokenizer."""
    counted = tokens.count_tokens(read(spark, tables, "documents"))
    ledger = job_path(spark, "token-ledger")
    tokens.commit(spark, ledger, "all-documents", tokens.changes(counted))
    return tokens.totals(spark, ledger)


def quality_relevance(spark: SparkSession, tables: str) -> DataFrame:
    """Score every document by how much more it reads like the texts labelled as good than like all texts."""
    good = read(spark, tables, "labels").groupBy("doc_id").agg(F.max("quality").alias("quality")).where("quality = 1")
    return relevance.score_relevance(read(spark, tables, "documents").select("doc_id", "text"), good)


def repeated_passages(spark: SparkSession, tables: str) -> DataFrame:
    """How much of each document repeats 100 bytes or more of an earlier place, and a digest of the rest."""
    return repeated_text.without_repeats(read(spark, tables, "documents")).drop("kept")


def packed_sequences(spark: SparkSession, tables: str) -> DataFrame:
    """Cut all documents into training sequences of 1 to 2048 tokens, powers of two, and list them with a checksum."""
    pieces = packing.cut_documents(read(spark, tables, "documents"), marks={"<|endoftext|>": 50256})
    return packing.bucket_sequences(pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids")).select(
        "doc_id", "start", "length", "ids_crc32", "doc_tokens", F.col("sequence_id").cast("long"), "offset")


def conversation_trie(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """Which first turns conversations share, what a cache of them saves, and a digest of the ids that end at each node."""
    c = F.col
    trie = prefix_trie.prefix_trie(turns, conversations)
    digests = id_digests(trie.members.select(c("ending.e1").alias("e1"), c("ending.e2").alias("e2"), "conv_id"))
    nodes = trie.nodes.withColumns({"e1": c("ending.e1"), "e2": c("ending.e2")})
    return nodes.join(digests, ["e1", "e2"], "left").select(
        "conv_id", c("depth").cast("long").alias("depth"), "parent_conv_id", "n_convs", "n_children", "n_leaves",
        c("saved_words").alias("saved_tokens"), F.coalesce("digest", F.sha2(F.lit(""), 256)).alias("ends_sha256"))


def id_digests(members: DataFrame, block: int = 4096) -> DataFrame:
    """(e1, e2, digest): SHA-256 of each group's ids (``conv_id``, whole numbers) in order, joined by commas.

    Ids are joined block by block on all tasks; the digest then runs over the
    blocks in order, so no group is held in memory.
    """
    listed = F.array_join(F.array_sort(F.collect_list("conv_id")), ",").alias("ids")
    blocks = members.groupBy("e1", "e2", F.floor(F.col("conv_id") / block).alias("block")).agg(listed)

    def digest(batches) -> Iterator[pa.RecordBatch]:
        key, running = None, None
        for batch in batches:
            e1, e2, ids = (batch.column(k).to_pylist() for k in ("e1", "e2", "ids"))
            done = []
            for found, rows in groupby(zip(e1, e2, ids), key=lambda r: r[:2]):
                if found != key:
                    done += [(*key, running.hexdigest())] if key else []
                    key, running = found, hashlib.sha256()
                    running.update(next(rows)[2].encode())
                for row in rows:
                    running.update(f",{row[2]}".encode())
            yield _digest_rows(done)
        if key:
            yield _digest_rows([(*key, running.hexdigest())])

    return blocks.repartition("e1", "e2").sortWithinPartitions("e1", "e2", "block").select("e1", "e2", "ids").mapInArrow(
        digest, "e1 long, e2 long, digest string")


def _digest_rows(rows: list[tuple]) -> pa.RecordBatch:
    columns = list(zip(*rows)) or [[], [], []]
    return pa.RecordBatch.from_arrays([pa.array(columns[0], pa.int64()), pa.array(columns[1], pa.int64()),
                                       pa.array(columns[2], pa.string())], ["e1", "e2", "digest"])


def aligned_tokens(spark: SparkSession, tables: str) -> DataFrame:
    """Align two vocabularies on all documents: groups, links, and how common each document's links are."""
    blocks = alignment.alignment_blocks(read(spark, tables, "documents"))
    return alignment.document_links(blocks, alignment.pair_links(blocks))
