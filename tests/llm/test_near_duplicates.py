"""Grouping of near copies against all pairs of small made-up texts."""

from __future__ import annotations

import random

import numpy as np

from pathframe.llm import near_duplicates as module
from pathframe.llm.near_duplicates import near_duplicates, signature


def by_all_pairs(rows, threshold, size=5):
    """doc_id -> (set size, smallest id reachable), comparing every pair."""
    sets = []
    for _, text in rows:
        words = (text or "").encode().lower().split()
        n = min(size, len(words))
        sets.append({tuple(words[i:i + n]) for i in range(len(words) - n + 1)} if words else set())
    root = list(range(len(rows)))

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for i in range(len(rows)):
        for j in range(i):
            if sets[i] and sets[j] and len(sets[i] & sets[j]) >= threshold * len(sets[i] | sets[j]) - 1e-9:
                root[find(i)] = find(j)
    smallest = {}
    for i, (k, _) in enumerate(rows):
        smallest[find(i)] = min(k, smallest.get(find(i), k))
    return {k: (len(sets[i]), smallest[find(i)]) for i, (k, _) in enumerate(rows)}


def made_up_texts(seed: int = 5):
    """Families of edited copies, a passage many texts share, and odd texts (all invented)."""
    rng = random.Random(seed)
    word = lambda: "w%d" % rng.randrange(4000)
    passage = [word() for _ in range(60)]
    texts = [None, "", " \n", "one two", "One  TWO", "a b c d e", "é É x y z"]
    for length in (30, 120, 300, 900):
        for _ in range(6):
            base = [word() for _ in range(length)]
            for _ in range(rng.choice((1, 2, 8, 15))):
                copy = [word() if rng.random() < rng.choice((0, 0.005, 0.02)) else w for w in base]
                texts.append(" ".join(copy + (passage if rng.random() < 0.3 else [])))
    texts += [" ".join(passage + [word() for _ in range(40)]) for _ in range(30)]
    ids = rng.sample(range(10_000), len(texts))
    return list(zip(ids, texts, strict=True))


def test_groups_equal_all_pairs(spark):
    rows = made_up_texts()
    docs = spark.createDataFrame([(*r, "x") for r in rows], "doc_id long, text string, n_shingles string")
    for threshold in (0.8, 0.85):
        want = by_all_pairs(rows, threshold)
        got = {r.doc_id: r for r in near_duplicates(docs, threshold=threshold).collect()}
        assert len(got) == len(rows)
        assert {k: (r.n_shingles, r.component_id) for k, r in got.items()} == want
        assert all(r.kept == (r.component_id == k) for k, r in got.items())


def test_repeated_rows_and_no_rows(spark):
    schema = "doc_id long, text string"
    text = "the same six words once more"
    rows = [(3, text), (3, text), (5, text), (None, text), (None, None)]
    got = near_duplicates(spark.createDataFrame(rows, schema)).collect()
    assert sorted((r.doc_id or 0, r.component_id or 0) for r in got) == [(0, 0), (0, 3), (3, 3), (3, 3), (5, 3)]
    assert near_duplicates(spark.createDataFrame([], schema)).count() == 0


def test_copies_too_far_apart_are_not_compared_pair_by_pair(spark, monkeypatch):
    rng = random.Random(3)
    base = ["b%d" % n for n in range(130)]  # made-up text, and copies of it with three words of their own
    rows = []
    for i in range(300):
        copy = list(base)
        for place in rng.sample(range(8, 122, 6), 3):
            copy[place] = "own%d-%d" % (i, place)
        rows.append((i, " ".join(copy)))
    compared, links = [], module._links

    def counted(pairs, **options):
        compared.append(pairs.count())
        return links(pairs, **options)

    monkeypatch.setattr(module, "_links", counted)
    got = near_duplicates(spark.createDataFrame(rows, "doc_id long, text string"), threshold=0.85).collect()
    assert {r.doc_id: r.component_id for r in got} == {k: root for k, (_, root) in by_all_pairs(rows, 0.85).items()}
    assert sum(compared) < 10 * len(rows)


def test_signatures_differ_in_at_most_as_many_bits_as_sets_in_values():
    rng = np.random.default_rng(4)
    for size in (1, 30, 400, 5000):
        values = rng.integers(0, 1 << 63, 2 * size, dtype=np.uint64)
        a, b = values[:size + size // 2], values[size // 2:]
        bits = sum(int(x).bit_count() for x in (signature(a) ^ signature(b)).view(np.uint64))
        assert 0 < bits <= len(np.setxor1d(a, b))
