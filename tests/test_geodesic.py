"""Known WGS-84 distances, the Arrow UDF against the unrolled columns, the sphere."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from pathframe.functions.geodesic import (haversine, vincenty_numpy, with_geodesic_distance,
                                          with_geodesic_distance_columns)

KNOWN = [
    (22.5, 114.0, 22.5, 114.0, 0.0),
    (0.0, 0.0, 0.0, 1.0, 111319.491),
    (0.0, 179.5, 0.0, -179.5, 111319.491),
    (0.0, 0.0, 90.0, 0.0, 10001965.729),
    (22.5, 114.0, 22.5, 114.001, 102.896),
    (22.5, 114.001, 22.501, 114.001, 110.737),
    (22.6, 114.1, 0.0, 114.1, 2500241.088),
]


def test_known_distances(spark):
    df = spark.createDataFrame([k[:4] for k in KNOWN], "a double, b double, c double, d double")
    got = [r["x"] for r in with_geodesic_distance(df, "x", "a", "b", "c", "d").collect()]
    for (_, _, _, _, want), g in zip(KNOWN, got):
        assert abs(g - want) < 1e-3


def test_near_antipodal_is_finite(spark):
    df = spark.createDataFrame([(0.0, 0.0, 0.5, 179.7)], "a double, b double, c double, d double")
    g = with_geodesic_distance(df, "x", "a", "b", "c", "d").first()["x"]
    assert math.isfinite(g) and 19_900_000 < g < 20_100_000


def test_null_input_gives_null(spark):
    df = spark.createDataFrame([(None, 0.0, 1.0, 1.0)], "a double, b double, c double, d double")
    assert with_geodesic_distance(df, "x", "a", "b", "c", "d").first()["x"] is None


def test_udf_matches_unrolled_columns_and_sphere_bound(spark):
    rng = np.random.default_rng(7)
    n = 2000
    pts = np.column_stack([rng.uniform(-89, 89, n), rng.uniform(-180, 180, n),
                           rng.uniform(-89, 89, n), rng.uniform(-180, 180, n)])
    # Short steps as well as long ones.
    pts[: n // 2, 2] = pts[: n // 2, 0] + rng.uniform(-0.01, 0.01, n // 2)
    pts[: n // 2, 3] = pts[: n // 2, 1] + rng.uniform(-0.01, 0.01, n // 2)
    df = spark.createDataFrame([tuple(map(float, r)) for r in pts], "a double, b double, c double, d double")
    a = with_geodesic_distance(df, "udf", "a", "b", "c", "d")
    a = with_geodesic_distance_columns(a, "cols", "a", "b", "c", "d")
    a = a.withColumn("sph", haversine(F.col("a"), F.col("b"), F.col("c"), F.col("d")))
    rows = a.collect()
    ref = vincenty_numpy(pts[:, 0], pts[:, 1], pts[:, 2], pts[:, 3])
    for r, want in zip(rows, ref):
        near_antipodal = abs(abs(r["b"] - r["d"]) - 180) < 1 and abs(r["a"] + r["c"]) < 1
        if near_antipodal:
            continue
        assert abs(r["udf"] - want) <= max(1e-3, 1e-6 * want)
        assert abs(r["cols"] - want) <= max(1e-3, 1e-6 * want)
        assert abs(r["sph"] - want) <= max(1.0, 0.006 * want)


@pytest.mark.parametrize("lat", [0.0, 45.0, 89.9])
def test_numpy_solver_symmetry(lat):
    d1 = vincenty_numpy([lat], [10.0], [lat - 0.3], [10.2])[0]
    d2 = vincenty_numpy([lat - 0.3], [10.2], [lat], [10.0])[0]
    assert abs(d1 - d2) < 1e-6
