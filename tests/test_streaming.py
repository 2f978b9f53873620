"""Stream jobs over files landed by the test: stop, restart, no loss, no duplicates."""

import datetime as dt

from pyspark.sql import functions as F

from pathframe.operators.clean import clean_fixes
from pathframe.plans import trajectories as tj
from pathframe.sources.fixes import FIX_TABLE_SCHEMA
from pathframe.streaming import fixes as sf


def _batch(spark, day, late_day=None, base=0):
    # Fixes made up for the test: one taxi, six points a day, one unusable row.
    rows = []
    for i in range(6):
        t = dt.datetime(2016, 7, day, 8, 0, 0) + dt.timedelta(minutes=i)
        rows.append((1, 114.0 + 0.001 * i, 22.5, t.strftime("%Y-%m-%d %H:%M:%S"), float(i // 3),
                     f"d/2016_07_{day:02d}.csv", t + dt.timedelta(seconds=30)))
    if late_day:
        # A fix recorded on an earlier day, delivered late: it changes that day's runs.
        t = dt.datetime(2016, 7, late_day, 8, 1, 30)
        rows.append((1, 114.0, 22.5, t.strftime("%Y-%m-%d %H:%M:%S"), 1.0,
                     f"d/2016_07_{day:02d}.csv", dt.datetime(2016, 7, day, 9, 0, 0)))
    rows.append((None, 1.0, 1.0, "bad", 1.0, f"d/2016_07_{day:02d}.csv", dt.datetime(2016, 7, day, 9, 0)))
    return spark.createDataFrame(rows, FIX_TABLE_SCHEMA)


def test_ingest_and_summary_survive_restart(spark, tmp_path):
    landing, root = str(tmp_path / "landing"), str(tmp_path / "out")
    b1, b2 = _batch(spark, 1), _batch(spark, 2, late_day=1)
    b1.coalesce(1).write.mode("append").parquet(landing)
    sf.ingest_fixes(spark, landing, f"{root}/clean", f"{root}/ck_ingest")
    sf.summary_upserts(spark, landing, f"{root}/s", f"{root}/ck_summary")
    b2.coalesce(1).write.mode("append").parquet(landing)
    # Restart both queries on the same checkpoints.
    sf.ingest_fixes(spark, landing, f"{root}/clean", f"{root}/ck_ingest")
    sf.summary_upserts(spark, landing, f"{root}/s", f"{root}/ck_summary")
    # And once more with nothing new: nothing may be added twice.
    sf.ingest_fixes(spark, landing, f"{root}/clean", f"{root}/ck_ingest")
    allraw = b1.unionByName(b2)
    want = clean_fixes(allraw)
    got = sf.read_clean_table(spark, f"{root}/clean")
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0
    pts = tj.prepared_points(allraw)
    want_s = tj.summary(tj.steps(pts)).select(*sf.read_summary(spark, f"{root}/s").columns)
    got_s = sf.read_summary(spark, f"{root}/s")

    def r(df):
        return df.select([F.round(c, 6).alias(c) if t == "double" else F.col(c) for c, t in df.dtypes])

    assert r(got_s).exceptAll(r(want_s)).count() == 0 and r(want_s).exceptAll(r(got_s)).count() == 0
    # The late fix split day 1 (statuses 0 0 1 0 1 1 1 once it is in) into four runs.
    assert got_s.where(F.col("date") == dt.date(2016, 7, 1)).count() == 4


def test_a_clock_in_the_future_hides_no_hour(spark, tmp_path):
    # Fixes made up for the test: the second file's tracker is months ahead, the third is on time again.
    def fix(plate, time, received):
        return (plate, 114.0, 22.5, time, 1.0, "d/2016_07_01.csv", dt.datetime.fromisoformat(received))

    landing, table, ck = (str(tmp_path / n) for n in ("landing", "counts", "ck"))
    for rows in ([fix(1, "2016-07-01 08:10:00", "2016-07-01 08:10:05")],
                 [fix(2, "2016-12-01 00:00:00", "2016-07-01 08:20:00")],
                 [fix(1, "2016-07-01 08:30:00", "2016-07-01 08:30:05"),
                  fix(1, "2016-07-01 11:59:59", "2016-07-01 12:00:00"),
                  fix(1, "2016-07-01 08:40:00", "2016-07-01 11:00:00")]):  # the last one is late
        spark.createDataFrame(rows, FIX_TABLE_SCHEMA).coalesce(1).write.mode("append").parquet(landing)
        sf.hourly_counts(spark, landing, table, ck)

    def hours(**options):
        return sorted((r["plate"], str(r["window_start"]), r["n_fixes"])
                      for r in sf.read_hourly_counts(spark, table, **options).collect())

    first = (1, "2016-07-01 08:00:00", 2)
    assert hours() == [first, (1, "2016-07-01 11:00:00", 1), (2, "2016-12-01 00:00:00", 1)]
    assert hours(closed_after=7200) == [first]
