"""Distances between (latitude, longitude) pairs.

The ellipsoidal distance is the inverse method of Vincenty (1975) on WGS-84.
It is iterative, so it runs as a vectorised Arrow UDF: each Arrow batch is
solved with NumPy, every pair iterating until its own convergence.  Where
the iteration does not settle (pairs close to antipodal) the spherical
distance is used.  ``with_geodesic_distance_columns`` is the same method
unrolled into native columns; it stays inside the JVM but its generated code
is too large for the JIT, so it measured slower than the Arrow UDF.
The spherical (haversine) distance is a plain native expression.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# WGS-84 ellipsoid: semi-major axis in metres and flattening.
WGS84_A = 6378137.0
WGS84_F = 1 / 298.257223563
WGS84_B = WGS84_A * (1 - WGS84_F)
# Mean Earth radius (2a + b) / 3 in metres, for the spherical approximation.
MEAN_RADIUS = (2 * WGS84_A + WGS84_B) / 3

_RAD = math.pi / 180.0


def _safe_div(num: Column, den: Column) -> Column:
    return F.when(den != 0, num / F.when(den != 0, den)).otherwise(F.lit(0.0))


def haversine(lat1: Column, lon1: Column, lat2: Column, lon2: Column,
              radius: float = MEAN_RADIUS) -> Column:
    """Great-circle distance in metres on a sphere of the given radius."""
    p1 = lat1 * _RAD
    p2 = lat2 * _RAD
    dp = (lat2 - lat1) * _RAD
    dl = (lon2 - lon1) * _RAD
    h = F.pow(F.sin(dp / 2), 2) + F.cos(p1) * F.cos(p2) * F.pow(F.sin(dl / 2), 2)
    h = F.least(F.greatest(h, F.lit(0.0)), F.lit(1.0))
    return F.lit(2.0 * radius) * F.asin(F.sqrt(h))


def vincenty_numpy(lat1, lon1, lat2, lon2, *, tolerance: float = 1e-12,
                   max_iterations: int = 200):
    """Vincenty's inverse distance in metres for NumPy arrays (NaN for missing)."""
    f = WGS84_F
    lat1, lon1, lat2, lon2 = (np.asarray(v, dtype=np.float64) for v in (lat1, lon1, lat2, lon2))
    L = np.radians(np.mod(lon2 - lon1 + 540.0, 360.0) - 180.0)
    U1 = np.arctan2((1 - f) * np.sin(np.radians(lat1)), np.cos(np.radians(lat1)))
    U2 = np.arctan2((1 - f) * np.sin(np.radians(lat2)), np.cos(np.radians(lat2)))
    sU1, cU1, sU2, cU2 = np.sin(U1), np.cos(U1), np.sin(U2), np.cos(U2)
    lam = L.copy()
    active = np.isfinite(L) & np.isfinite(U1) & np.isfinite(U2)
    ss = np.zeros_like(L); cs = np.ones_like(L); sg = np.zeros_like(L)
    ca = np.ones_like(L); cm = np.zeros_like(L)
    done = ~active
    with np.errstate(invalid="ignore", divide="ignore"):
        for _ in range(max_iterations):
            i = ~done
            if not i.any():
                break
            sl, cl = np.sin(lam[i]), np.cos(lam[i])
            ss_i = np.sqrt((cU2[i] * sl) ** 2 + (cU1[i] * sU2[i] - sU1[i] * cU2[i] * cl) ** 2)
            cs_i = sU1[i] * sU2[i] + cU1[i] * cU2[i] * cl
            sg_i = np.arctan2(ss_i, cs_i)
            sa_i = np.where(ss_i != 0, cU1[i] * cU2[i] * sl / np.where(ss_i != 0, ss_i, 1.0), 0.0)
            ca_i = 1.0 - sa_i * sa_i
            cm_i = np.where(ca_i != 0, cs_i - 2 * sU1[i] * sU2[i] / np.where(ca_i != 0, ca_i, 1.0), 0.0)
            C = f / 16 * ca_i * (4 + f * (4 - 3 * ca_i))
            new = L[i] + (1 - C) * f * sa_i * (sg_i + C * ss_i * (cm_i + C * cs_i * (-1 + 2 * cm_i ** 2)))
            ss[i], cs[i], sg[i], ca[i], cm[i] = ss_i, cs_i, sg_i, ca_i, cm_i
            settled = np.abs(new - lam[i]) <= tolerance
            lam[i] = new
            idx = np.flatnonzero(i)
            done[idx[settled]] = True
        u2 = ca * (WGS84_A ** 2 - WGS84_B ** 2) / WGS84_B ** 2
        A = 1 + u2 / 16384 * (4096 + u2 * (-768 + u2 * (320 - 175 * u2)))
        B = u2 / 1024 * (256 + u2 * (-128 + u2 * (74 - 47 * u2)))
        ds = B * ss * (cm + B / 4 * (cs * (-1 + 2 * cm ** 2)
                                     - B / 6 * cm * (-3 + 4 * ss ** 2) * (-3 + 4 * cm ** 2)))
        dist = WGS84_B * A * (sg - ds)
        # Not settled: fall back to the sphere.
        p1, p2 = np.radians(lat1), np.radians(lat2)
        h = (np.sin((p2 - p1) / 2) ** 2
             + np.cos(p1) * np.cos(p2) * np.sin(np.radians(lon2 - lon1) / 2) ** 2)
        hav = 2 * MEAN_RADIUS * np.arcsin(np.sqrt(np.clip(h, 0.0, 1.0)))
    dist = np.where(done, dist, hav)
    dist = np.where(active & (ss == 0), 0.0, dist)
    return np.where(active, dist, np.nan)


def _vincenty_batch(lat1: pd.Series, lon1: pd.Series, lat2: pd.Series, lon2: pd.Series) -> pd.Series:
    d = vincenty_numpy(lat1.to_numpy(dtype=float, na_value=np.nan),
                       lon1.to_numpy(dtype=float, na_value=np.nan),
                       lat2.to_numpy(dtype=float, na_value=np.nan),
                       lon2.to_numpy(dtype=float, na_value=np.nan))
    return pd.Series(d)


_UDF = {}


def geodesic(lat1: Column, lon1: Column, lat2: Column, lon2: Column) -> Column:
    """WGS-84 geodesic metres (Arrow-batched NumPy); null when an input is null."""
    if "vincenty" not in _UDF:
        _UDF["vincenty"] = F.pandas_udf(_vincenty_batch, "double")
    any_null = lat1.isNull() | lon1.isNull() | lat2.isNull() | lon2.isNull()
    return F.when(~any_null, _UDF["vincenty"](lat1, lon1, lat2, lon2))


def with_geodesic_distance(df: DataFrame, out: str, lat1: str, lon1: str,
                           lat2: str, lon2: str) -> DataFrame:
    """Add column ``out``: WGS-84 geodesic metres between two points."""
    c = F.col
    return df.withColumn(out, geodesic(c(lat1), c(lon1), c(lat2), c(lon2)))


def with_geodesic_distance_columns(df: DataFrame, out: str, lat1: str, lon1: str,
                                   lat2: str, lon2: str, *, iterations: int = 10,
                                   tolerance: float = 1e-12) -> DataFrame:
    """Add column ``out``: WGS-84 geodesic metres between two points.

    Null inputs give null.  Coincident points give 0.  Pairs on which the
    iteration does not settle within ``tolerance`` radians fall back to the
    spherical distance, which is within 0.6% of the geodesic.
    """
    f = WGS84_F
    p = "__geo_"
    c = F.col
    # Longitude difference normalised to [-180, 180) so the antimeridian is short.
    dlon = F.pmod(c(lon2) - c(lon1) + F.lit(540.0), F.lit(360.0)) - F.lit(180.0)
    cols = {
        p + "L": dlon * _RAD,
        p + "U1": F.atan2((1 - f) * F.sin(c(lat1) * _RAD), F.cos(c(lat1) * _RAD)),
        p + "U2": F.atan2((1 - f) * F.sin(c(lat2) * _RAD), F.cos(c(lat2) * _RAD)),
    }
    df = df.withColumns(cols)
    df = df.withColumns({
        p + "sU1": F.sin(c(p + "U1")), p + "cU1": F.cos(c(p + "U1")),
        p + "sU2": F.sin(c(p + "U2")), p + "cU2": F.cos(c(p + "U2")),
        p + "lam0": c(p + "L"),
    })
    sU1, cU1, sU2, cU2, L = (c(p + n) for n in ("sU1", "cU1", "sU2", "cU2", "L"))

    def sigma_cols(k: int) -> None:
        nonlocal df
        lam = c(f"{p}lam{k}")
        df = df.withColumns({f"{p}sl{k}": F.sin(lam), f"{p}cl{k}": F.cos(lam)})
        sl, cl = c(f"{p}sl{k}"), c(f"{p}cl{k}")
        df = df.withColumns({
            f"{p}ss{k}": F.sqrt(F.pow(cU2 * sl, 2) + F.pow(cU1 * sU2 - sU1 * cU2 * cl, 2)),
            f"{p}cs{k}": sU1 * sU2 + cU1 * cU2 * cl,
        })
        ss, cs = c(f"{p}ss{k}"), c(f"{p}cs{k}")
        df = df.withColumns({
            f"{p}sg{k}": F.atan2(ss, cs),
            f"{p}sa{k}": _safe_div(cU1 * cU2 * sl, ss),
        })
        sa = c(f"{p}sa{k}")
        df = df.withColumn(f"{p}ca{k}", F.lit(1.0) - sa * sa)
        ca = c(f"{p}ca{k}")
        df = df.withColumn(f"{p}cm{k}", F.when(ca != 0, cs - _safe_div(2 * sU1 * sU2, ca))
                           .otherwise(F.lit(0.0)))

    for k in range(iterations):
        sigma_cols(k)
        sg, ss, cs, sa, ca, cm = (c(f"{p}{n}{k}") for n in ("sg", "ss", "cs", "sa", "ca", "cm"))
        C = F.lit(f / 16) * ca * (F.lit(4.0) + F.lit(f) * (F.lit(4.0) - 3 * ca))
        df = df.withColumn(f"{p}C{k}", C)
        C = c(f"{p}C{k}")
        nxt = L + (1 - C) * F.lit(f) * sa * (
            sg + C * ss * (cm + C * cs * (F.lit(-1.0) + 2 * cm * cm)))
        df = df.withColumn(f"{p}lam{k + 1}", nxt)

    last = iterations
    sigma_cols(last)
    sg, ss, cs, ca, cm = (c(f"{p}{n}{last}") for n in ("sg", "ss", "cs", "ca", "cm"))
    u2 = ca * F.lit((WGS84_A ** 2 - WGS84_B ** 2) / WGS84_B ** 2)
    df = df.withColumn(p + "u2", u2)
    u2 = c(p + "u2")
    A = 1 + u2 / 16384 * (4096 + u2 * (-768 + u2 * (320 - 175 * u2)))
    B = u2 / 1024 * (256 + u2 * (-128 + u2 * (74 - 47 * u2)))
    df = df.withColumns({p + "A": A, p + "B": B})
    A, B = c(p + "A"), c(p + "B")
    ds = B * ss * (cm + B / 4 * (cs * (-1 + 2 * cm * cm)
                                 - B / 6 * cm * (-3 + 4 * ss * ss) * (-3 + 4 * cm * cm)))
    ellipsoidal = F.lit(WGS84_B) * A * (sg - ds)
    converged = F.abs(c(f"{p}lam{last}") - c(f"{p}lam{last - 1}")) <= F.lit(tolerance)
    dist = (F.when(c(lat1).isNull() | c(lon1).isNull() | c(lat2).isNull() | c(lon2).isNull(),
                   F.lit(None).cast("double"))
            .when(ss == 0, F.lit(0.0))
            .when(converged, ellipsoidal)
            .otherwise(haversine(c(lat1), c(lon1), c(lat2), c(lon2))))
    df = df.withColumn(out, dist)
    return df.drop(*[n for n in df.columns if n.startswith(p)])
