"""Splits and mini-batches: pure functions of the key and seed."""

import datetime as dt


from pathframe.operators.sampling import assign_batches, split_of


def _keys(spark, n=500):
    d = dt.date(2016, 9, 7)
    rows = [(1001000 + i % 37, d + dt.timedelta(days=i % 11), i // 400 + 1 + i % 3) for i in range(n)]
    return spark.createDataFrame(rows, "plate long, date date, run long").distinct()


def test_split_text_and_stability(spark):
    df = spark.createDataFrame([(1001007, dt.date(2016, 9, 7), 3)], "plate long, date date, run long")
    import hashlib
    h = hashlib.md5(b"42:1001007:2016-09-07:3").hexdigest()
    want = "test" if int(h[:8], 16) % 100 < 20 else "train"
    assert df.select(split_of(42).alias("s")).first()["s"] == want
    k = _keys(spark)
    a = k.select("*", split_of(42).alias("s"))
    b = k.repartition(7).select("*", split_of(42).alias("s"))
    assert a.exceptAll(b).count() == 0


def test_batch_laws(spark):
    k = _keys(spark)
    n = k.count()
    e1 = assign_batches(k, shards=4, batch_size=32, epoch=1, seed=42)
    e2 = assign_batches(k.repartition(5), shards=4, batch_size=32, epoch=2, seed=42)
    rows = e1.collect()
    assert len(rows) == n and len({(r["plate"], r["date"], r["run"]) for r in rows}) == n
    sizes = e1.groupBy("shard", "batch_id").count().collect()
    by_shard = {}
    for r in sizes:
        by_shard.setdefault(r["shard"], []).append((r["batch_id"], r["count"]))
    for shard, bs in by_shard.items():
        bs.sort()
        assert [b for b, _ in bs] == list(range(len(bs)))
        assert all(c == 32 for _, c in bs[:-1]) and bs[-1][1] <= 32
    j = e1.join(e2, ["plate", "date", "run"])
    assert j.where(e1.shard != e2.shard).count() == 0
    assert j.where(e1.batch_id != e2.batch_id).count() > 0
    again = assign_batches(k.repartition(3), shards=4, batch_size=32, epoch=1, seed=42)
    assert e1.exceptAll(again).count() == 0
