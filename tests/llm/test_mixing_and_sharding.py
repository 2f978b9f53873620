"""Laws of the source mix and of the shard tree on small made-up documents."""

from __future__ import annotations

from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from pathframe.llm.mixing import mixed_documents, mixture, schedule
from pathframe.llm.sharding import Shard, even_tree, grown, numbered, shard_of

SCHEMA = "doc_id long, text string, source string, position string, size string"


def documents(spark, n=600):
    rows = [(i, "w " * (i * 7 % 90), f"s{i % 3 + (i % 7 == 0)}" if i % 5 else None, "x", "y") for i in range(n)]
    return spark.createDataFrame(rows + rows[:3] + [(n, None, "s1", "x", "y")], SCHEMA)


def even_targets(sizes, weights, total, most):
    """Share by weight, cap, and share the excess again until none is above."""
    out, open_, left = {}, set(sizes), total
    while open_:
        unit = left / sum(weights[s] for s in open_)
        over = {s for s in open_ if unit * weights[s] > most * sizes[s]}
        if not over:
            return out | {s: unit * weights[s] for s in open_}
        out |= {s: most * sizes[s] for s in over}
        left, open_ = left - sum(most * sizes[s] for s in over), open_ - over
    return out


@pytest.mark.parametrize("slot_words", [16, 8192])
def test_each_source_takes_its_target(spark, slot_words):
    rows, sources, pieces = mixture(documents(spark), [3, 1, 2], slot_words=slot_words)
    sources = {r.position: r for r in sources.collect()}
    assert [sources[k].source for k in range(5)] == ["s0", "s1", "s2", "s3", None]
    sizes = {k: r.source_size for k, r in sources.items()}
    want = even_targets(sizes, {k: [3, 1, 2][k % 3] for k in sizes}, 1.5 * sum(sizes.values()), 2)
    taken, per_doc, per_slot = Counter(), Counter(), Counter()
    for r in pieces.collect():
        taken[r.position] += r.words
        per_doc[r.position, r.start] += r.words
        per_slot[r.slot] += r.words
        assert 0 <= r.from_word < r.from_word + r.words <= r.size
    for k, r in sources.items():
        assert r.target == pytest.approx(want[k]) and abs(taken[k] - r.target) <= 0.5
    assert max(per_slot.values()) <= slot_words
    size = {(r.position, r.start): r.size for r in rows.where("size > 0").collect()}
    assert len(size) == rows.where("size > 0").count()
    assert all(n <= 2 * size[k] for k, n in per_doc.items())


def test_every_stretch_of_the_schedule_is_near_the_shares(spark):
    slots = {0: 500, 1: 1, 2: 0, 3: 250, 4: 249}
    order = schedule(spark.createDataFrame(list(slots.items()), "position long, slots long")).orderBy("slot").collect()
    assert Counter(r.position for r in order) == Counter({k: n for k, n in slots.items() if n})
    seen = Counter()
    for i, r in enumerate(order, 1):
        assert r["rank"] == seen[r.position]
        seen[r.position] += 1
        assert all(abs(seen[k] - n * i / 1000) < 8 for k, n in slots.items())


def test_mixed_documents_keep_their_columns(spark):
    docs = documents(spark)
    mixed = mixed_documents(docs, [3, 1, 2])
    assert mixed.columns == docs.columns
    got = Counter(r.doc_id for r in mixed.collect())
    assert max(got.values()) <= 4 and mixed.where("text is null").count() == 0
    assert got == Counter(r.doc_id for r in mixed_documents(docs.repartition(3), [3, 1, 2]).collect())
    assert mixed_documents(docs.limit(0), [3]).count() == 0
    assert mixed_documents(docs.where("size(split(text, 'w')) = 1"), [3]).count() == 0


@pytest.mark.parametrize("total", [0.4, 1.5, 1.9])
def test_copies_are_the_passes_of_the_schedule(spark, total):
    docs = documents(spark).dropDuplicates(["doc_id"])
    rows, _, pieces = mixture(docs, [3, 1, 2], total=total, slot_words=64)
    ids = {(r.position, r.start): (r.doc_id, r.size) for r in rows.where("size > 0").collect()}
    words = Counter()
    for r in pieces.collect():
        words[(*ids[r.position, r.start], r["pass"])] += r.words
    want = Counter(doc_id for (doc_id, size, _), n in words.items() if 2 * n >= size)
    assert Counter(r.doc_id for r in mixed_documents(docs, [3, 1, 2], total=total).collect()) == want


@pytest.mark.parametrize("total", [0.4, 1.9])
def test_copies_begin_in_their_slots_of_the_schedule(spark, total):
    docs = documents(spark).dropDuplicates(["doc_id"])
    rows, _, pieces = mixture(docs, [3, 1, 2], total=total, slot_words=64)
    ids = {(r.position, r.start): (r.doc_id, r.size) for r in rows.where("size > 0").collect()}
    words, begins = Counter(), {}
    for r in pieces.collect():
        copy = (*ids[r.position, r.start], r["pass"])
        words[copy] += r.words
        if r.from_word == 0:
            begins[copy] = r.slot
    want = Counter((copy[0], begins[copy]) for copy, n in words.items() if 2 * n >= copy[1])
    mixed = mixed_documents(docs, [3, 1, 2], total=total, slot_words=64, slot="slot")
    assert mixed.columns == [*docs.columns, "slot"]
    assert Counter((r.doc_id, r.slot) for r in mixed.collect()) == want


def test_changed_weights_move_rows_only_across_that_subtree(spark):
    ids = spark.range(20_000)
    at = lambda tree: {r.id: r.s for r in ids.select("id", shard_of(F.col("id"), tree).alias("s")).collect()}
    tree = even_tree(8)
    before = at(tree)
    assert all(abs(n - 2500) < 250 for n in Counter(before.values()).values())
    after = at(grown(tree))
    moved = {k for k in before if before[k] != after[k]}
    assert {after[k] for k in moved} == {8} and abs(len(moved) - 20_000 / 9) < 250
    heavier = [s._replace(weight=3.0) if s.shard == 1 else s for s in tree]
    places = {s.shard: s for s in tree}
    for k, s in at(heavier).items():
        old, new = places[before[k]], places[s]
        assert s == before[k] or new.region == 0 and (old.region != 0 or new.rack == 0)
    assert set(at([Shard(0, 0, 5)]).values()) == {5}


def test_slots_have_no_gaps(spark):
    rows = spark.createDataFrame([(i % 50 or None, i % 3) for i in range(500)], "doc_id long, shard int")
    slots = defaultdict(list)
    for r in numbered(rows, F.xxhash64("doc_id")).collect():
        slots[r.shard].append(r.slot)
    assert all(sorted(x) == list(range(len(x))) for x in slots.values()) and len(slots) == 3
    assert numbered(rows.limit(0), F.xxhash64("doc_id")).count() == 0
