"""Aligned tokens against a plain comparison of every token's bytes, on small made-up texts."""

from __future__ import annotations

import hashlib
import os
import re
from collections import Counter

import numpy as np
import pytest

from pathframe.llm import alignment, jobs

TEXTS = [None, "", "plain words here", "Straße 漢字 🙂 naïve coöperation", "antidisestablishmentarianism " * 40, "x" * 3000, "1234567 890,12",
         "a  b\t\tc\n\n d ", "mark ▁ changes", "<|endoftext|><s>", "tie", "tie"]


@pytest.fixture(scope="module")
def readers():
    import sentencepiece
    from tokenizers import Tokenizer

    folder = os.environ["TOKENIZER_DIR"]
    first = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    first.encode_special_tokens = True
    return first, sentencepiece.SentencePieceProcessor(model_file=os.path.join(folder, "piece_bpe_32k.model"))


def spans(tokens: list[bytes]) -> list[tuple[int, int]]:
    ends = np.cumsum([0, *map(len, tokens)]).tolist()
    return list(zip(ends, ends[1:]))


def plain_alignment(readers, texts):
    """Per text: ids of both, groups as text, and all overlapping pairs."""
    first, second = readers
    kept = [b for b in range(256) if 33 <= b < 127 or 161 <= b < 173 or b > 173]
    byte_of = {chr(b): b for b in kept} | {chr(256 + n): b for n, b in enumerate(b for b in range(256) if b not in kept)}
    for text in texts:
        a = first.encode(f" {text}", add_special_tokens=False).ids if text else []
        b = second.encode(text) if text else []
        bytes_a = [bytes(byte_of[c] for c in first.id_to_token(k)) for k in a]
        pieces = [second.id_to_piece(k) for k in b]
        bytes_b = [bytes([int(p[3:5], 16)]) if re.fullmatch("<0x..>", p) else p.replace("▁", " ").encode() for p in pieces]
        if not text or b"".join(bytes_b) != f" {text}".encode():
            yield [], [], [], []
            continue
        at_a, at_b = spans(bytes_a), spans(bytes_b)
        groups, low = [], 0
        for high in sorted({e for _, e in at_a} & {e for _, e in at_b}):
            groups.append("|".join(",".join(str(k) for k, (s, e) in zip(ids, at) if low <= s and e <= high)
                                   for ids, at in ((a, at_a), (b, at_b))))
            low = high
        yield a, b, groups, [(x, y) for x, (s, e) in zip(a, at_a) for y, (u, v) in zip(b, at_b) if s < v and u < e]


def test_documents_equal_a_plain_comparison(spark, tmp_path, readers):
    spark.createDataFrame([(k, t, "x", "y") for k, t in enumerate(TEXTS)], "doc_id long, text string, block string, n_a string"
                          ).write.parquet(f"{tmp_path}/documents.parquet")
    plain = list(plain_alignment(readers, TEXTS))
    total = Counter(pair for *_, links in plain for pair in links)
    most = {b: max(n for (_, y), n in total.items() if y == b) for _, b in total}
    want = {(k, len(a), len(b), len(groups), len(links), sum(total[p] == most[p[1]] for p in links), sum(total[p] for p in links),
             hashlib.sha256(";".join(groups).encode()).hexdigest() if groups else "")
            for k, (a, b, groups, links) in enumerate(plain)}
    assert {tuple(r) for r in jobs.aligned_tokens(spark, str(tmp_path)).collect()} == want
    assert sum(row[1] == 0 for row in want) == 3  # null, empty and the one with a character that the pieces change


def test_pairs_are_counted_over_all_blocks(spark, readers):
    texts = ["the cat sat", "the dog", "the unbelievable cat"] * 3
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(4)
    pairs = alignment.pair_links(alignment.alignment_blocks(docs)).collect()
    total = Counter(pair for *_, links in plain_alignment(readers, texts) for pair in links)
    assert {(r.a_id, r.b_id): r.links for r in pairs} == total
    assert all(r.best == (r.links == max(n for (_, b), n in total.items() if b == r.b_id)) for r in pairs)


def test_no_documents(spark):
    blocks = alignment.alignment_blocks(spark.createDataFrame([], "doc_id long, text string"))
    assert alignment.document_links(blocks, alignment.pair_links(blocks)).count() == 0


def test_shared_ends_are_those_of_both():
    draw = np.random.default_rng(3)
    for share in (0.02, 0.3, 0.9):
        a, b = (np.append(np.flatnonzero(draw.random(4000) < share), 4000) for _ in range(2))
        both = np.flatnonzero(np.isin(a, b)) + 1
        found = alignment.shared_ends(a, b, np.array([0]), np.array([len(a)]))
        assert found.tolist() == [0, *both.tolist()]
