"""Benchmark windows in documents against a word-by-word search (all texts invented)."""

from __future__ import annotations

import random
import re

from pathframe.llm.decontamination import contamination

WORD = re.compile("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+")


def words(text):
    return WORD.findall("".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or ""))


def by_search(text, items, window=10):
    found, hit, ids = words(text), set(), set()
    for item, item_text in items:
        other = words(item_text)
        size = min(window, len(other))
        windows = {tuple(other[i:i + size]) for i in range(len(other) - size + 1)} if other else set()
        for i in range(len(found) - size + 1):
            if tuple(found[i:i + size]) in windows:
                hit.update(range(i, i + size))
                ids |= {str(item)} - {"None"}
    return len(found), len(hit), sorted(ids)


def test_hits_equal_a_search(spark):
    rng = random.Random(3)
    word = lambda: rng.choice(["a", "B", "é", "É", "c3", "x", "Yy", "zz", "w%d" % rng.randrange(30)])
    run = lambda n: rng.choice([" ", ", ", "-"]).join(word() for _ in range(n))
    items = [(i, run(n)) for i, n in enumerate([3, 3, 9, 10, 11, 14, 25, 60, 60])]
    items += [(20, None), (21, " ?! "), (None, run(12)), (7, run(12)), (30, "a a a a a a a a a a a a")]
    texts = [None, "", "a", "a " * 40]
    for _ in range(120):
        parts = [run(rng.randrange(12))]
        for _ in range(rng.randrange(4)):
            other = words(rng.choice(items)[1])
            cut = rng.randrange(len(other) + 1)
            parts += [" ".join(other[cut:cut + rng.randrange(9, 30)]).replace("a", "A").replace("w", "W"), run(rng.randrange(6))]
        texts.append(" ".join(parts))
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r.text_hash: r for r in contamination(
        docs, spark.createDataFrame(items, "item_id long, text string")).collect()}
    rows = docs.selectExpr("*", "xxhash64(text) h").collect()
    some = 0
    for r in rows:
        n, hit, ids = by_search(r.text, items)
        got = found.get(r.h)
        assert (n, hit, ids) == ((got.n_words, got.n_hit, got["items"]) if got else (0, 0, [])), r.text
        assert (got is None) == (r.text is None)
        some += hit > 0
    assert some > 30


def test_no_rows(spark):
    none = spark.createDataFrame([], "doc_id long, item_id long, text string")
    one = spark.createDataFrame([(1, 1, "a b c")], none.schema)
    assert contamination(none, one).count() == 0
    assert [(r.n_words, r.n_hit, r["items"]) for r in contamination(one, none).collect()] == [(3, 0, [])]
    assert [r.n_hit for r in contamination(one, one).collect()] == [3]
