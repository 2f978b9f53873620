"""Removed passages against a search of every 100-byte string (texts invented)."""

from __future__ import annotations

import hashlib
import random
import re

import pyarrow as pa

from pathframe.llm import repeated_text
from pathframe.llm.repeated_text import without_repeats


def by_search(rows, length=100):
    seen, out = set(), {}
    for k, text in sorted(rows):
        data = (text or "").encode()
        gone = bytearray(len(data))
        for i in range(len(data) - length + 1):
            if data[i:i + length] in seen:
                gone[i:i + length] = b"\1" * length
            seen.add(data[i:i + length])
        kept = bytes(x for x, g in zip(data, gone, strict=True) if not g)
        out[k] = (len(data), sum(gone), len(re.findall(b"\1+", gone)), hashlib.sha256(kept).hexdigest())
    return out


def test_removed_bytes_equal_a_search(spark):
    rng = random.Random(2)
    plain = lambda n: "".join(rng.choice("abcdé f") for _ in range(n))
    passages = [plain(n) for n in (99, 100, 101, 140, 300, 700)]
    texts = [None, "", "x" * 99, "x" * 350, "ab" * 200, passages[4], passages[4], passages[0], passages[0]]
    for _ in range(60):
        texts.append("".join(rng.choice([plain(rng.randrange(150)), rng.choice(passages)[rng.randrange(40):]])
                             for _ in range(rng.randrange(1, 6))))
    rows = list(zip(rng.sample(range(1000), len(texts)), texts, strict=True))
    got = {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, r.kept_sha256)
           for r in without_repeats(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert got == by_search(rows) and sum(r[1] for r in got.values()) > 10_000


def test_a_passage_in_many_texts_is_sorted_in_pieces(spark):
    rng = random.Random(3)
    plain = lambda n: "".join(rng.choice("abcdefgh ") for _ in range(n))
    passage = plain(180)
    rows = [(k, plain(rng.randrange(90)) + passage + plain(rng.randrange(90))) for k in range(300)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, r.kept_sha256)
           for r in without_repeats(docs, piece_rows=20).collect()}
    assert got == by_search(rows)
    text = pa.array([x for _, x in rows])
    keys = repeated_text._parts(repeated_text.np.frombuffer(passage.encode(), "uint8"), 100)[0]
    large = [[{"part": int(k), "pieces": 15} for k in keys]] * len(rows)
    batch = pa.RecordBatch.from_arrays(
        [text, pa.array(range(300)), pa.array(range(300)), pa.array([keys.tolist()] * 300), pa.array(large)],
        ["text", "text_hash", "owner", "parts", "large"])
    sizes = pa.Table.from_batches(repeated_text._part_texts([batch], 100))["part"].value_counts().field("counts")
    assert max(sizes.to_pylist()) < 60


def test_blocks_share_one_shuffle_of_the_texts(spark):
    rng = random.Random(4)
    plain = lambda n: "".join(rng.choice("abcdefgh ") for _ in range(n))
    passages = [plain(250) for _ in range(5)]
    rows = [(k, plain(rng.randrange(200)) + rng.choice(passages)) for k in range(120)]
    rows += [(k + 500, rows[k][1]) for k in range(20)]
    found = without_repeats(spark.createDataFrame(rows, "doc_id long, text string"), piece_rows=15, block_bytes=3_000)
    assert {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, r.kept_sha256) for r in found.collect()} == by_search(rows)
    assert found._jdf.queryExecution().executedPlan().toString().count("ReusedExchange") >= 3


def test_strings_that_share_a_hash_are_told_apart(monkeypatch):
    data = repeated_text.np.frombuffer(b"0123456789x0123456789y0123456789", "uint8")
    at = repeated_text.np.arange(len(data) - 9)
    for same_hash in (False, True):
        if same_hash:
            monkeypatch.setattr(repeated_text, "_rolling", lambda data, n: repeated_text.np.zeros(len(data) - n + 1, "uint64"))
        order, same = repeated_text._in_order(data, at, 10)
        assert [(int(a), int(b)) for a, b, s in zip(order[:-1], order[1:], same, strict=True) if s] == [(0, 11), (11, 22)]


def test_no_rows(spark):
    assert without_repeats(spark.createDataFrame([], "doc_id long, text string")).count() == 0
