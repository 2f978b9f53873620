"""Trip flows, drivers of taxi-days and merged archives against plain Python over the same rows."""

import datetime as dt
import math
import os
import statistics
from collections import defaultdict
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from pathframe.plans import fixes, models
from pathframe.plans.history import FIX, backfill_fix_archive, merge_points
from pathframe.plans.trips import ZONES, trip_flows, zone_of


@pytest.fixture(scope="module")
def tables(data_dir):
    return os.path.join(data_dir, "sf0.001")


def test_zone_borders(spark):
    values = [113.95, -0.01, 0.0, 0.05, 0.0499999, 0.04999996, -0.05, 22.55, 179.95]
    rows = spark.createDataFrame([(v,) for v in values], "v double").select("v", zone_of(F.col("v"), 0.05).alias("k"))
    want = {v: math.floor(round(Decimal(str(v)), 6) / Decimal("0.05")) for v in values}
    assert {r.v: r.k for r in rows.collect()} == want and want[113.95] == 2279 and want[-0.01] == -1


@pytest.mark.parametrize("degrees", ["0.05", "2"])
def test_flows_equal_a_plain_count_of_trips(spark, tables, degrees):
    trips = defaultdict(list)
    for r in fixes.point_table(spark, tables).where("status = 1").orderBy("step").collect():
        trips[r.plate, r.date, r.run].append(r)
    want = defaultdict(list)
    zone = lambda v: math.floor(round(Decimal(repr(v)), 6) / Decimal(degrees))
    for steps in trips.values():
        ends = steps[0], steps[-1]
        want[tuple(zone(x) for e in ends for x in (e.longitude, e.latitude))].append(
            (sum(s.distance for s in steps), (ends[1].time - ends[0].time).total_seconds()))
    got = {tuple(r[z] for z in ZONES): r for r in trip_flows(spark, tables, float(degrees)).collect()}
    assert got.keys() == want.keys() and max(map(len, want.values())) > 1
    for k, found in want.items():
        assert got[k].n_trips == len(found)
        assert got[k].median_distance == pytest.approx(statistics.median(x for x, _ in found), abs=1e-6)
        assert got[k].median_seconds == statistics.median(x for _, x in found)


def test_days_add_up_the_evidence_of_their_trajectories(spark, tables):
    labels = models.stored_model(spark, tables, "gru_small_v2").labels
    days = defaultdict(list)
    for r in models.scored_trajectories(spark, tables, "gru_small_v2", known_only=True).collect():
        total = math.log(sum(map(math.exp, r.logits)))
        days[r.plate, r.date].append([x - total for x in r.logits])
    got = models.predict_taxi_day_drivers(spark, tables).collect()
    assert {(r.plate, r.date) for r in got} == days.keys() and len(got) == len(days)
    for r in got:
        sums = [sum(x) for x in zip(*days[r.plate, r.date])]
        assert r.n_trajectories == len(days[r.plate, r.date]) and r.driver == labels[sums.index(max(sums))]
        assert r.probability == pytest.approx(1 / sum(math.exp(s - max(sums)) for s in sums))
        assert r.same_driver == (r.driver == r.plate)


def test_merged_points_hold_each_fix_once(spark, tmp_path):
    # fixes made up for the test: repeats, both zeros, another status for the same second
    at = lambda day, s: dt.datetime(2016, 7, day, 8, 0, s)
    schema = "plate long, time timestamp_ntz, longitude double, latitude double, status double"
    a, b = (1, at(1, 0), 0.0, 22.5, 1.0), (1, at(1, 0), 0.0, 22.5, 0.0)
    c, d = (2, at(2, 5), 114.0, 22.5, 1.0), (3, at(3, 5), 500.0, 22.5, 1.0)
    current = spark.createDataFrame([a, a, c], schema)
    archive = spark.createDataFrame([(1, at(1, 0), -0.0, 22.5, 1.0), b, d, d], schema)
    path = str(tmp_path / "points")
    merge_points(current, current.limit(0), path)
    files = lambda: {str(f) for f in (tmp_path / "points").rglob("*.parquet")}
    before = files()
    got = {tuple(r[:5]): tuple(r[5:]) for r in merge_points(current, archive, path).collect()}
    assert got == {a: (True, True), b: (False, True), c: (True, False), d: (False, True)}
    kept = {f for f in before if "date=2016-07-02" in f}
    assert kept and before & files() == kept
    after = files()
    merge_points(current, archive, path)
    merge_points(archive, current.limit(0), path)
    assert files() == after
    assert sorted(tuple(r) for r in spark.read.parquet(path).select(*FIX).collect()) == sorted(got)


def test_archive_and_current_fixes_are_one_history(spark, tables, tmp_path):
    got = backfill_fix_archive(spark, tables, str(tmp_path / "history"))
    assert got.count() == got.select(*FIX).distinct().count()
    current = fixes.clean_fixes_job(spark, tables, str(tmp_path / "clean")).select(*FIX).distinct()
    archive = fixes.import_fix_archive(spark, tables, str(tmp_path / "archive")).where("usable").select(*FIX).distinct()
    assert got.where("in_current").count() == current.count() and got.where("in_archive").count() == archive.count() > 0
