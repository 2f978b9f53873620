"""Packed sequences against the tokenizer's own ids on small made-up texts."""

from __future__ import annotations

import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from pathframe.llm import jobs
from pathframe.llm.packing import binary_lengths, pack_documents

SCHEMA = "doc_id long, text string, start string, length string, ids string"
TEXTS = [None, "", " ", "one two three", "ünï 漢字 🙂\n\n  x", "word " * 700, "a" * 5000, "<|endoftext|> in a text", "tie", "tie"]


def documents(spark):
    rows = [(k, t, "x", "y", "z") for k, t in enumerate(TEXTS)]
    return spark.createDataFrame(rows + rows[3:4] + [(None, "no id", "x", "y", "z")], SCHEMA)


def plain_ids(text):
    from tokenizers import Tokenizer

    reader = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    return reader.encode(text or "", add_special_tokens=False).ids + [1]


@pytest.mark.parametrize("tokens", [1, 2, 63, 64, 65, 1000])
def test_lengths_are_the_binary_digits_of_the_rest(tokens):
    lengths = binary_lengths(tokens, 64)
    assert sum(lengths) == tokens and lengths == sorted(lengths, reverse=True)
    assert all(n & (n - 1) == 0 and n <= 64 for n in lengths)
    assert all(lengths.count(n) == 1 for n in lengths if n < 64)


def test_pieces_hold_every_token_once_and_in_order(spark):
    rows = pack_documents(documents(spark), longest=64, marks={"<|endoftext|>": 50256}).collect()
    found = {}
    for r in sorted(rows, key=lambda r: (r.doc_id or -1, r.start)):
        found.setdefault(r.doc_id, []).append(r)
    assert len(found) == len(TEXTS) + 1
    for doc_id, pieces in found.items():
        want = plain_ids("no id" if doc_id is None else TEXTS[doc_id])
        copies = 2 if doc_id == 3 else 1
        assert len(pieces) == copies * len(binary_lengths(len(want), 64))
        for p in pieces:
            assert list(np.frombuffer(p.ids, "<u4")) == want[p.start:p.start + p.length]
            assert (p.doc_tokens, p.offset) == (len(want), 0)
        assert sum(p.length for p in pieces) == copies * len(want)


def test_sequence_ids_are_gapless_and_run_through_equal_lengths(spark):
    packed = pack_documents(documents(spark), longest=64)
    rows = sorted((r.sequence_id, r.length) for r in packed.collect())
    assert [k for k, _ in rows] == list(range(len(rows)))
    assert [n for _, n in rows] == sorted((n for _, n in rows), reverse=True)
    again = pack_documents(documents(spark).repartition(5), longest=64)
    columns = ["doc_id", "start", "sequence_id", "ids"]
    different = packed.where("doc_id != 3").select(columns).exceptAll(again.select(columns))
    assert different.count() == 0


def test_no_documents_give_no_sequences(spark):
    assert pack_documents(documents(spark).where("false")).count() == 0


def test_the_packing_job_lists_checksums_of_the_ids(spark, tmp_path):
    import zlib

    documents(spark).where("doc_id is not null").dropDuplicates(["doc_id"]).write.parquet(f"{tmp_path}/documents.parquet")
    rows = jobs.packed_sequences(spark, str(tmp_path)).collect()
    assert {r.doc_id for r in rows} == set(range(len(TEXTS)))
    for r in rows:
        ids = plain_ids(TEXTS[r.doc_id])
        assert r.ids_crc32 == zlib.crc32(np.array(ids[r.start:r.start + r.length], "<u4").tobytes())
        assert r.doc_tokens == len(ids)


def test_lengths_must_be_powers_of_two(spark):
    with pytest.raises(ValueError):
        pack_documents(documents(spark).withColumn("start", F.lit(1)), longest=100)
