"""The chunked two-level run scan equals one window per group."""

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from pathframe.operators.scan import collapse_copies, run_scan, run_window

ORDER = ["time", "longitude", "latitude", "status"]
COLS = ["plate", "date", *ORDER]


def _frame(spark, rows):
    base = dt.datetime(2020, 1, 1)
    data = [(p, base.date(), base + dt.timedelta(seconds=s), float(x), 22.5, st_)
            for p, s, x, st_ in rows]
    df = spark.createDataFrame(data, "plate long, date date, time timestamp_ntz, longitude double, "
                                     "latitude double, status int")
    return collapse_copies(df, COLS)


def _same(spark, rows, chunk_seconds):
    d = _frame(spark, rows)
    keys = ["plate", "date"]
    a = run_window(d, keys, ORDER).select(*COLS, "copies", "run", "step", "prev_time", "prev_longitude")
    b = run_scan(d, keys, ORDER, chunk_seconds=chunk_seconds).select(*a.columns)
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


rows_strategy = st.lists(
    st.tuples(st.integers(0, 2), st.integers(0, 400), st.integers(0, 3), st.integers(0, 1)),
    min_size=1, max_size=60)


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=rows_strategy, chunk=st.sampled_from([7, 30, 100, 3600]))
def test_chunked_scan_matches_window(spark, rows, chunk):
    _same(spark, rows, chunk)


def test_long_run_across_many_chunks(spark):
    # One run spanning many chunks, with a repeated row in the middle.
    rows = [(0, s, 1, 1) for s in range(0, 300, 3)] + [(0, 150, 1, 1)] * 3 + [(0, 301, 2, 0)]
    _same(spark, rows, 10)


def test_busy_chunks_are_divided_without_changing_runs(spark):
    from pyspark.sql import functions as F

    from pathframe.operators.scan import busy_chunks
    # Entity 0 has most of its points within a minute, many of them in one second.
    rows = [(0, 100 + k % 40, k // 40, (k % 40) // 7 % 2) for k in range(800)] + [(0, 120, 100 + k, 0) for k in range(60)]
    rows += [(0, s, 1, 1) for s in range(0, 3600, 300)] + [(1, s, 1, s // 50 % 2) for s in range(0, 400, 9)]
    d, keys = _frame(spark, rows), ["plate", "date"]
    busy = busy_chunks(d, keys, "time", 100, chunk_seconds=600)
    cuts = busy.collect()
    assert [r["plate"] for r in cuts] == [0]
    begins = cuts[0]["__begins"]
    seconds = d.where("plate = 0").select(F.minute("time") * 60 + F.second("time")).toPandas().iloc[:, 0]
    inside = seconds[seconds < 600]
    parts = [int(((inside >= a) & (inside < b)).sum()) for a, b in zip(begins, [*begins[1:], 600])]
    assert sum(parts) == len(inside) and max(parts) <= 100 + inside.value_counts().max()
    a = run_window(d, keys, ORDER).select(*COLS, "copies", "run", "step", "prev_time", "prev_longitude")
    b = run_scan(d, keys, ORDER, chunk_seconds=600, busy=busy).select(*a.columns)
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_a_setting_bounds_chunks_of_all_jobs(spark, data_dir):
    from pathframe.plans import fixes
    want = fixes.trajectory_labels(spark, f"{data_dir}/sf0.001")
    spark.conf.set("spark.pathframe.maxChunkRows", "20")
    try:
        found = fixes.trajectory_labels(spark, f"{data_dir}/sf0.001")
    finally:
        spark.conf.unset("spark.pathframe.maxChunkRows")
    assert found.count() == want.count() and found.exceptAll(want).count() == 0


def test_expanding_large_copy_groups_in_blocks(spark):
    from pathframe.operators.scan import expand_copies
    df = spark.createDataFrame([(1, 5, 7, 2.0), (2, 1, 1, 3.0)], "k int, step long, copies long, distance double")
    out = expand_copies(df, block=3).orderBy("k", "step").collect()
    assert [(r["k"], r["step"], r["distance"]) for r in out] == (
        [(1, s, 2.0 if s == 5 else 0.0) for s in range(5, 12)] + [(2, 1, 3.0)])


def test_exact_quantile_matches_numpy(spark):
    import numpy as np

    from pathframe.operators.quantiles import exact_quantile
    rng = np.random.default_rng(2)
    rows = [(g, float(v)) for g in range(4) for v in rng.exponential(50.0, 10 + 37 * g)]
    rows += [(9, 5.0), (9, 5.0), (9, 5.5), *[(10, 1.0)] * 500, *[(10, 1.25)] * 499]
    df = spark.createDataFrame(rows, "g int, v double")
    for q in (0.5, 0.95, 0.0, 1.0):
        got = {r["g"]: r["quantile"] for r in exact_quantile(df, ["g"], "v", q, width=3.0).collect()}
        for g in {r[0] for r in rows}:
            want = np.quantile([v for k, v in rows if k == g], q)
            assert abs(got[g] - want) < 1e-9
