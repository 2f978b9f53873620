"""Evaluation and training-set jobs against plain NumPy over the same sequences."""

import os

import numpy as np
import pytest

from pathframe.columns import FEATURES, SCALED, TRAJECTORY_KEY
from pathframe.operators.recurrent import forward
from pathframe.operators.sampling import split_of
from pathframe.plans import fixes, models

MODEL = "gru_small_v2"


@pytest.fixture(scope="module")
def tables(data_dir):
    return os.path.join(data_dir, "sf0.01")


@pytest.fixture(scope="module")
def points(spark, tables):
    """Unscaled points of the labelled taxis, with their split."""
    cols = [*TRAJECTORY_KEY, "step", "time", "status", *SCALED]
    pts = fixes.unscaled_points(spark, tables, fixes.LABELLED_PLATES).withColumn("split", split_of())
    return pts.select(*cols, "split").toPandas().sort_values([*TRAJECTORY_KEY, "step"])


def sequences(points, lows, highs, cap):
    """{key: steps x 9 array}, scaled and cut at the cap."""
    x = points.copy()
    for name, lo, hi in zip(SCALED, lows, highs, strict=True):
        x[name] = (x[name] - lo) / (hi - lo) if hi != lo else 0.0
    day = (x["time"] - x["time"].dt.normalize()).dt.total_seconds() / 86400
    x["sin_time"], x["cos_time"] = np.sin(2 * np.pi * day), np.cos(2 * np.pi * day)
    return {k: g[list(FEATURES)].to_numpy(np.float32)[:cap] for k, g in x.groupby(list(TRAJECTORY_KEY))}


def test_evaluation_and_feature_importance(spark, tables, points):
    m = models.stored_model(spark, tables, MODEL)
    found = sequences(points[points["split"] == "test"], m.scaler_min, m.scaler_max, m.cap)
    middle = np.median(np.concatenate(list(found.values())).astype(np.float64), axis=0)

    def measures(altered=None):
        right, losses = [], []
        for (plate, *_), seq in found.items():
            x = seq.astype(np.float64)
            if altered is not None:
                x[:, altered] = np.float32(middle[altered])
            logits = forward(m.cell, m.layers, m.fc_weight, m.fc_bias, x[None], np.array([len(x)]))[0]
            right.append(m.labels[int(np.argmax(logits))] == plate)
            losses.append(np.log(np.exp(logits).sum()) - logits[m.labels.index(plate)])
        return [np.mean(right), np.mean(losses)]

    got = {r["feature"]: list(r)[1:] for r in models.feature_importance(spark, tables, MODEL).collect()}
    assert set(got) == set(FEATURES)
    for i, name in enumerate(FEATURES):
        assert np.allclose(got[name], measures(i) + measures(), atol=1e-6), name
    months = models.model_drift_by_month(spark, tables, MODEL).collect()
    whole = models.evaluate_stored_model(spark, tables, MODEL).first()
    assert whole["n_test"] == len(found) and np.isclose(whole["accuracy"], measures()[0])
    assert sum(r["n_test"] for r in months) == whole["n_test"]
    assert sum(r["n_correct"] for r in months) == whole["n_correct"]
    assert all(r["month"].day == 1 for r in months)
