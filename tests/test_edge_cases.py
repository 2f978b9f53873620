"""Hand-built fixes exercising cleaning, ordering, runs, motion and the cap."""

import pytest
from pyspark.sql import functions as F

from pathframe.operators.clean import clean_fixes, drop_reason, zero_out_of_range
from pathframe.operators.sequences import length_cap
from pathframe.operators.stitch import stitched_offsets
from pathframe.plans import trajectories as tj

RAW = "plate bigint, longitude double, latitude double, time string, status double, file_name string"

# Fixes made up for the test, one per rule or ordering case.
ROWS = [
    (0, 114.000, 22.500, "2020-01-01 23:59:00", 1.0, "d/2020_01_01.csv"),
    (0, 114.001, 22.500, "2020-01-01 23:59:10", 1.0, "d/2020_01_01.csv"),
    (0, 114.001, 22.501, "2020-01-01 23:59:10", 1.0, "d/2020_01_01.csv"),
    (0, 114.001, 0.0, "2020-01-01 23:59:20", 0.0, "d/2020_01_01.csv"),
    (0, 114.001, 22.502, "2020-01-01 23:59:30", 1.0, "d/2020_01_01.csv"),
    (0, 114.001, 22.502, "2020-01-02 00:00:05", 1.0, "d/2020_01_02.csv"),
    (1, 114.100, 22.600, "2020-01-01 08:00:00", 1.0, "d/2020_01_01.csv"),
    (1, 114.100, 95.0, "2020-01-01 08:00:10", 1.0, "d/2020_01_01.csv"),
    (1, 114.100, 22.600, "2020-01-01 08:00:20", None, "d/2020_01_01.csv"),
    (1, 114.100, 22.600, "2020-01-01 08:00:30", 0.0, "d/2020_01_01.csv"),
]


@pytest.fixture
def raw(spark):
    return spark.createDataFrame(ROWS, RAW)


def test_trajectories_lengths_and_motion(raw):
    st = tj.steps(tj.prepared_points(raw))
    pts = tj.point_steps(st).orderBy("plate", "date", "run", "step").collect()
    lengths = {}
    for p in pts:
        key = (p["plate"], str(p["date"]), p["run"])
        lengths[key] = lengths.get(key, 0) + 1
    assert sorted(lengths.values()) == [1, 1, 2, 4]
    first = [p for p in pts if p["plate"] == 0 and str(p["date"]) == "2020-01-01"]
    assert [round(p["distance"], 3) for p in first] == [0.0, 102.896, 110.737, 110.737]
    assert [round(p["speed"], 3) for p in first] == [0.0, 10.29, 0.0, 5.537]
    jump = [p for p in pts if p["plate"] == 1 and p["step"] == 2][0]
    assert round(jump["distance"], 3) == 2500241.088
    summ = {(r["plate"], str(r["date"]), r["run"]): r for r in tj.summary(st).collect()}
    t = summ[(0, "2020-01-01", 1)]
    assert round(t["total_distance"], 2) == 324.37
    assert round(t["average_speed"], 3) == 3.957
    cap = length_cap(tj.summary(st).select(F.col("n_points").alias("length"))).first()
    assert cap["cap"] == 3 and cap["n_truncated"] == 1


def test_stitched_runs(raw):
    st = tj.steps(tj.prepared_points(raw))
    offs = stitched_offsets(tj.summary(st).select("plate", "date", "run", "status"))
    pts = tj.point_steps(st).join(offs, ["plate", "date"])
    ids = [r["i"] for r in pts.select((F.col("offset") + F.col("run")).alias("i")).collect()]
    assert sorted({i: ids.count(i) for i in ids}.items()) == [(1, 7), (2, 1)]


def test_time_parsing_and_reasons(spark):
    # Made-up tracker strings covering the accepted layout and common faults.
    rows = [
        (1, 1.0, 1.0, " 2016-09-07 08:00:00\t", 1.0, "f.csv"),
        (1, 1.0, 1.0, "2016-02-30 08:00:00", 1.0, "f.csv"),
        (1, 1.0, 1.0, "2016-09-07 24:00:00", 1.0, "f.csv"),
        (1, 1.0, 1.0, "2016-09-07 08:00", 1.0, "f.csv"),
        (1, 1.0, 1.0, "07/09/2016 08:00:00", 1.0, "f.csv"),
        (1, 1.0, 1.0, "1473235200", 1.0, "f.csv"),
        (1, 1.0, 1.0, "NaT", 1.0, "f.csv"),
        (1, 1.0, 1.0, "", 1.0, "f.csv"),
        (1, float("nan"), 1.0, "2016-09-07 08:00:00", 1.0, "f.csv"),
        (1, 1.0, -0.0, "2016-09-07 08:00:00", 1.0, "f.csv"),
        (None, 1.0, 1.0, "2016-09-07 08:00:00", 1.0, "f.csv"),
    ]
    df = spark.createDataFrame(rows, RAW)
    reasons = [r["r"] for r in df.select(drop_reason().alias("r")).collect()]
    assert reasons == ["kept"] + ["bad_time"] * 7 + ["nan_coordinate", "zero_latitude", "null_field"]
    kept = clean_fixes(df).collect()
    assert len(kept) == 1 and str(kept[0]["time"]) == "2016-09-07 08:00:00"
    assert kept[0]["status"] == 1


def test_bounds_are_kept_and_out_of_range_zeroed(spark):
    df = spark.createDataFrame([(90.0, 180.0), (-90.0, -180.0), (90.5, 180.5), (-95.0, 1.0)],
                               "latitude double, longitude double")
    got = [(r["latitude"], r["longitude"], r["c"]) for r in zero_out_of_range(df, flag="c").collect()]
    assert got == [(90.0, 180.0, False), (-90.0, -180.0, False), (0.0, 0.0, True), (0.0, 1.0, True)]


def test_empty_input_gives_no_sequences(spark, raw):
    empty = raw.limit(0)
    pts = tj.feature_points(tj.prepared_points(empty))
    seq, cap = tj.fitted_sequences(tj.scaled_features(pts))
    assert seq.count() == 0
    assert cap.first()["cap"] is None
