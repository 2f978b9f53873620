"""Jobs against their reference SQL in DuckDB, on the sf0.01 tables."""

import os

import pytest
from pyspark.sql import functions as F

from compare import assert_same, duck
from pathframe.plans import fixes, fixes_sql


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def tables(request, data_dir):
    path = os.path.join(data_dir, request.param)
    if request.param == "odd" and not os.path.isdir(path):
        path = os.path.join(os.path.dirname(data_dir.rstrip("/")), "odd")
    if not os.path.isdir(path):
        pytest.skip(f"no tables at {path}")
    return path


def test_arrival_lag_matches_sql(spark, tables):
    assert_same(fixes.arrival_lag_by_file(spark, tables), duck(tables),
                fixes_sql.ARRIVAL_LAG_BY_FILE_SQL, digits=4)


def test_summary_point_counts_match_sql(spark, tables):
    got = fixes.trajectory_summary(spark, tables).select("plate", "date", "run", "status", "n_points")
    assert_same(got, duck(tables), fixes_sql.TRAJECTORY_POINT_COUNTS_SQL)


def test_approximate_quantiles_within_rank_error(spark, tables):
    exact = sorted(r["length"] for r in fixes.trajectory_lengths(spark, tables).collect())
    r = fixes.approx_length_quantiles(spark, tables).first()
    n = len(exact)
    assert r["n"] == n
    for p, q in ((0.25, r["q25"]), (0.5, r["q50"]), (0.75, r["q75"]), (0.95, r["q95"])):
        below = sum(1 for v in exact if v < q)
        at_or_below = sum(1 for v in exact if v <= q)
        assert below <= (p + 0.01) * n and at_or_below >= (p - 0.01) * n


def test_approximate_distinct_within_ten_percent(spark, tables):
    got = {r["date"]: r["n_taxis"] for r in fixes.approx_distinct_taxis_per_day(spark, tables).collect()}
    from pathframe.operators.clean import clean_fixes
    exact = clean_fixes(fixes.raw_fixes(spark, tables)).groupBy("date").agg(
        F.count_distinct("plate").alias("n")).collect()
    for r in exact:
        assert abs(got[r["date"]] - r["n"]) <= 0.1 * r["n"] and got[r["date"]] >= 1
