"""Distance-based jobs against a plain pandas/NumPy re-computation."""

import os
import re

import numpy as np
import pandas as pd
import pytest

from pathframe.functions.geodesic import vincenty_numpy
from pathframe.plans import fixes

TIME = re.compile(r"[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}")


def _parse(s):
    if s is None:
        return pd.NaT
    s = s.strip(" \t")
    if not TIME.fullmatch(s):
        return pd.NaT
    return pd.to_datetime(s, format="%Y-%m-%d %H:%M:%S", errors="coerce")


def brute_summary(raw: pd.DataFrame) -> pd.DataFrame:
    df = raw[raw["file_name"].str.endswith(".csv")].copy()
    df = df.dropna(subset=["plate", "longitude", "latitude", "status"])
    df = df[(df["latitude"] != 0)]
    df["t"] = df["time"].map(_parse)
    df = df[df["t"].notna()].copy()
    df.loc[df["latitude"].abs() > 90, "latitude"] = 0.0
    df.loc[df["longitude"].abs() > 180, "longitude"] = 0.0
    df["date"] = df["t"].dt.date
    df["status"] = df["status"].astype(int)
    df = df.sort_values(["plate", "date", "t", "longitude", "latitude", "status"], kind="mergesort")
    out = []
    for (plate, date), g in df.groupby(["plate", "date"], sort=False):
        st = g["status"].to_numpy()
        run = 1 + np.concatenate([[0], np.cumsum(st[1:] != st[:-1])])
        g = g.assign(run=run)
        for r, h in g.groupby("run", sort=False):
            lat, lon = h["latitude"].to_numpy(), h["longitude"].to_numpy()
            t = h["t"].to_numpy().astype("datetime64[us]").astype(np.int64) / 1e6
            d = np.zeros(len(h))
            s = np.zeros(len(h))
            if len(h) > 1:
                d[1:] = vincenty_numpy(lat[:-1], lon[:-1], lat[1:], lon[1:])
                dt = np.diff(t)
                s[1:] = np.where(dt > 0, d[1:] / np.where(dt > 0, dt, 1), 0.0)
            out.append((int(plate), date, int(r), int(h["status"].iloc[0]), len(h), d.sum(), s.mean()))
    return pd.DataFrame(out, columns=["plate", "date", "run", "status", "n_points", "total_distance",
                                      "average_speed"])


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_trajectory_summary_matches_brute_force(spark, data_dir, sf):
    tables = os.path.join(data_dir, sf)
    raw = pd.read_parquet(os.path.join(tables, "taxi_fixes.parquet"))
    want = brute_summary(raw)
    got = fixes.trajectory_summary(spark, tables).toPandas()
    m = want.merge(got, on=["plate", "date", "run"], suffixes=("_w", "_g"), how="outer", indicator=True)
    assert (m["_merge"] == "both").all()
    assert (m["n_points_w"] == m["n_points_g"]).all() and (m["status_w"] == m["status_g"]).all()
    assert np.allclose(m["total_distance_w"], m["total_distance_g"], rtol=1e-6, atol=1e-3)
    assert np.allclose(m["average_speed_w"], m["average_speed_g"], rtol=1e-6, atol=1e-6)


def fixes_by_id(pdf):
    return {int(r["request_id"]): r for _, r in pdf.iterrows()}
