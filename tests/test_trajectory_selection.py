"""Selecting points by a list of trajectory keys."""

import os

import pytest
from pyspark.sql import functions as F

from pathframe.columns import TRAJECTORY_KEY
from pathframe.plans import fixes, models

KEY = list(TRAJECTORY_KEY)


@pytest.fixture(scope="module")
def tables(data_dir):
    return os.path.join(data_dir, "sf0.001")


def test_listed_keys_give_all_their_points_once(spark, tables):
    every = fixes.order_points(spark, tables)
    some = [tuple(r) for r in every.select(*KEY).distinct().where("run % 3 = 1").orderBy(*KEY).limit(60).collect()]
    unknown = (some[0][0], some[0][1], 99999)
    listed = spark.createDataFrame([*some, *some[:5], unknown], "plate long, date date, run long")
    found = fixes.listed_trajectory_points(fixes.clean_points(spark, tables), listed)
    want = every.join(listed.distinct(), KEY).select(*found.columns)
    assert found.count() == want.count() > len(some)
    assert found.exceptAll(want).count() == 0


def test_days_are_picked_out_before_the_first_shuffle(spark, tables, tmp_path):
    spark.createDataFrame([(1, "2016-10-18", 1)], "plate long, date string, run long").select(
        "plate", F.to_date("date").alias("date"), "run").write.parquet(f"{tmp_path}/listed")
    listed = spark.read.parquet(f"{tmp_path}/listed")
    plan = fixes.listed_trajectory_points(fixes.clean_points(spark, tables), listed)
    lines = plan._jdf.queryExecution().executedPlan().toString().splitlines()
    scan = next(k for k in reversed(range(len(lines))) if "taxi_fixes.parquet" in lines[k])
    above = [line for line in lines[:scan] if "Exchange hashpartitioning" in line or "BroadcastHashJoin" in line]
    assert "BroadcastHashJoin" in above[-1] and "LeftSemi" in above[-1]


def test_misclassified_points_are_those_of_wrong_predictions(spark, tables):
    wrong = models.scored_trajectories(spark, tables, "gru_small_v2", known_only=True, test_only=True).where(
        F.col("prediction") != F.col("plate")).select(*KEY, F.col("prediction").cast("long").alias("prediction"))
    found = models.misclassified_trajectory_points(spark, tables)
    want = fixes.order_points(spark, tables).join(wrong, KEY).select(*found.columns)
    assert found.exceptAll(want).count() == want.exceptAll(found).count() == 0
    assert found.select(*KEY).distinct().count() == wrong.count()
