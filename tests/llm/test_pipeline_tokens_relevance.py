"""Token ledger, relevance scores and the whole pipeline on small rows."""

from __future__ import annotations

import math
import random
from collections import Counter
from itertools import pairwise

import corpus_pipeline
from pathframe.llm import tokens
from pathframe.llm.near_duplicates import without_near_duplicates
from pathframe.llm.relevance import score_relevance
from pathframe.session import job_path


def test_ledger_counts_each_batch_once(spark):
    schema = "doc_id long, text string, source string, lang string"
    first = spark.createDataFrame([(1, "two words", "a", "en"), (2, None, "a", "en"), (3, "x", None, None)], schema)
    later = spark.createDataFrame([(1, "now three words", "b", "en")], schema)
    count = tokens.count_tokens
    ledger = job_path(spark, "ledger-test")
    found = lambda: {(r.source, r.lang): (r.tokens, r.documents) for r in tokens.totals(spark, ledger).collect()}
    for _ in range(2):
        tokens.commit(spark, ledger, "one", tokens.changes(count(first)))
    assert found() == {("a", "en"): (2, 2), (None, None): (1, 1)}
    tokens.commit(spark, ledger, "two", tokens.changes(count(later), count(first.where("doc_id != 2"))))
    assert found() == {("a", "en"): (0, 1), ("b", "en"): (3, 1)}


def test_the_first_whole_attempt_of_a_batch_stays(spark):
    row = lambda n: spark.createDataFrame([("a", "en", "v1", n, 1)], "source string, lang string, tokenizer string, tokens long, documents long")
    for _ in range(3):
        ledger = job_path(spark, "ledger-test")
        assert [tokens.commit(spark, ledger, "one", row(n)) for n in (5, 9, 7)] == [
            True, False, False]
        assert [r.tokens for r in tokens.totals(spark, ledger).collect()] == [5]


def test_ledger_equals_a_recount_after_deletions_and_revisions(spark):
    draw = random.Random(8)
    schema = "doc_id long, text string, source string, lang string"
    make = lambda k: (k, "word " * draw.randrange(9), draw.choice("abc"), draw.choice(["en", None]))
    now = {k: make(k) for k in range(60)}
    ledger, count = job_path(spark, "ledger-test"), lambda rows: tokens.count_tokens(spark.createDataFrame(rows, schema))
    tokens.commit(spark, ledger, "0", tokens.changes(count(list(now.values()))))
    for batch in range(1, 4):
        gone, revised, new = range(batch, 60, 9), range(batch + 3, 60, 9), range(100 * batch, 100 * batch + 5)
        old = [now.pop(k) for k in (*gone, *revised) if k in now]
        fresh = {k: make(k) for k in (*revised, *new)}
        now |= fresh
        tokens.commit(spark, ledger, str(batch), tokens.changes(count(list(fresh.values())), count(old)))
    want = tokens.changes(count(list(now.values())))
    assert {tuple(r) for r in tokens.totals(spark, ledger).collect()} == {tuple(r) for r in want.collect()}


def test_coin_toss_labels_do_not_show_in_the_scores(spark):
    draw = random.Random(3)
    rows = [(k, " ".join(f"w{int(3000 * draw.random() ** 2)}" for _ in range(60)), draw.random() < 0.5) for k in range(1500)]
    df = spark.createDataFrame(rows, "doc_id long, text string, good boolean")
    found = sorted((r.relevance, r.good) for r in score_relevance(df, df.good).select("relevance", "good").collect())
    marked = [k for k, (_, good) in enumerate(found) if good]
    others = len(found) - len(marked)
    auc = 1 - (sum(marked) - len(marked) * (len(marked) - 1) / 2) / (len(marked) * others)
    assert 0.42 < auc < 0.58


def test_relevance_separates_kinds_of_text(spark):
    good, other = "a clear sentence about rivers and hills", "buy now cheap offer click here today"
    rows = [(i, (good if i % 2 else other) + f" w{i % 9}", i % 2 == 1 and i < 40, "x") for i in range(80)]
    rows += [(100, None, True, "x"), (101, " ", False, "x"), (102, "rivers", False, "x")]
    df = spark.createDataFrame(rows, "doc_id long, text string, good boolean, n_words string")
    got = {r.doc_id: r for r in score_relevance(df, df.good).collect()}
    assert max(got[i].relevance for i in range(41, 80, 2)) < min(got[i].relevance for i in range(0, 80, 2))
    assert [got[i].relevance for i in (100, 101)] == [None, None] and got[102].n_words == 1
    assert score_relevance(df.limit(0), df.good).count() == 0


def test_every_word_and_pair_has_its_own_count(spark):
    rng = random.Random(5)
    texts = [" ".join(f"w{int(40_000 * rng.random() ** 3)}" for _ in range(rng.randrange(1, 120))) for _ in range(1_000)]
    rows = [(i, x, i % 3 == 0) for i, x in enumerate(texts)]

    def counted(chosen):
        words, pairs = Counter(), Counter()
        for x in chosen:
            words.update(x.split())
            pairs.update(pairwise([None, *x.split()]))
        return words, pairs, words.total()

    models = [counted([x for _, x, good in rows if good]), counted(texts)]
    distinct = len(models[1][0])

    def loss(model, own, before, word):
        (words, pairs, total), (own_words, own_pairs, own_total) = model, own
        pair, context = pairs[before, word] - own_pairs[before, word], words[before] - own_words[before]
        after = pair / max(context, pair, 1)
        return -math.log(0.7 * after + 0.3 * (0.99 * (words[word] - own_words[word]) / (total - own_total)
                                              + 0.01 / distinct))

    df = spark.createDataFrame(rows, "doc_id long, text string, good boolean")
    for block_bytes in (1 << 24, 20_000):
        got = {r.doc_id: r.relevance for r in score_relevance(df, df.good, block_bytes=block_bytes).collect()}
        for i, x, good in rows:
            steps, own, none = list(pairwise([None, *x.split()])), counted([x]), counted([])
            want = sum(loss(models[0], own if good else none, *s) - loss(models[1], own, *s) for s in steps) / len(steps)
            assert abs(got[i] - want) < 1e-9


def test_targets_by_id_share_one_shuffle_of_the_texts(spark):
    rows = [(i, f"w{i % 7} w{i % 5} w{i % 3} common", i % 4 == 0) for i in range(200)] + [(None, "w1 w2", False), (3, "w1 w9", False)]
    df = spark.createDataFrame(rows, "doc_id long, text string, good boolean")
    ids = spark.createDataFrame([(str(i),) for i in range(0, 200, 4)] * 2 + [(None,), ("999",)], "id string")
    found = [sorted(((r.doc_id, r.n_words, round(r.relevance, 9)) for r in x.collect()), key=str)
             for x in (score_relevance(df, df.good, block_bytes=500), score_relevance(df, ids, block_bytes=500))]
    assert found[0] == found[1] and len(found[0]) == len(rows)
    scored = score_relevance(df, ids)
    scored.collect()
    assert "ReusedExchange" in scored._jdf.queryExecution().executedPlan().toString()


def test_repeated_rows_stay_once(spark):
    text = "the same six words once more"
    rows = [(3, text, "k"), (3, text, "k"), (5, text, "k"), (None, "other text", "k"), (None, None, "k"), (7, None, "k")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, kept string")
    kept = without_near_duplicates(docs)
    assert kept.columns == docs.columns
    assert Counter((r.doc_id, r.text) for r in kept.collect()) == {
        (3, text): 1, (None, "other text"): 1, (None, None): 1, (7, None): 1}


def test_pipeline_over_the_smallest_tables(spark, data_dir):
    tables = f"{data_dir}/sf0.001"
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    out = corpus_pipeline.run(spark, tables)
    assert out.columns == [*docs.columns, "slot", "shard"]
    assert 0 < out.select("doc_id").distinct().count() < docs.count()
