"""Recurrent scoring against a step-by-step loop, model tables and their checks."""

import os

import numpy as np
import pytest
from pathframe.sources.models import (load_model, model_frame, read_model_table,
                                      save_model_table, validate_models)


def _sig(x):
    return 1.0 / (1.0 + np.exp(-x))


def loop_logits(cell, layers, fc_w, fc_b, seq):
    """One sequence, one step at a time, written straight from the cell equations."""
    inp = [np.asarray(v, dtype=float) for v in seq]
    for w_ih, w_hh, b_ih, b_hh in layers:
        H = w_hh.shape[1]
        h = np.zeros(H)
        c = np.zeros(H)
        outs = []
        for x in inp:
            a = w_ih @ x + b_ih
            u = w_hh @ h + b_hh
            if cell == "gru":
                r = _sig(a[:H] + u[:H])
                z = _sig(a[H:2 * H] + u[H:2 * H])
                n = np.tanh(a[2 * H:] + r * u[2 * H:])
                h = (1 - z) * n + z * h
            else:
                g = a + u
                i, f, gg, o = _sig(g[:H]), _sig(g[H:2 * H]), np.tanh(g[2 * H:3 * H]), _sig(g[3 * H:])
                c = f * c + i * gg
                h = o * np.tanh(c)
            outs.append(h)
        inp = outs
    return fc_w @ inp[-1] + fc_b


@pytest.fixture(scope="module")
def params_table(spark, data_dir):
    return spark.read.parquet(os.path.join(data_dir, "sf0.001", "model_params.parquet"))


def test_validation(params_table):
    got = {r["model_id"]: r for r in validate_models(params_table).collect()}
    assert got["gru_small_v1"]["valid"] is False
    for mid, cell, layers, hidden in (("gru_small_v2", "gru", 2, 16), ("lstm_small_v1", "lstm", 2, 12),
                                      ("gru_tiny_v1", "gru", 1, 8)):
        r = got[mid]
        assert (r["valid"], r["cell"], r["layers"], r["hidden"], r["classes"]) == (True, cell, layers, hidden, 5)
    assert got["gru_small_v2"]["n_params"] == 48 * 9 + 48 * 16 * 3 + 48 * 4 + 5 * 16 + 5


def test_incomplete_model_is_refused(params_table):
    with pytest.raises(ValueError):
        load_model(params_table, "gru_small_v1")


def test_model_table_round_trip(spark, params_table, tmp_path):
    model = load_model(params_table, "gru_small_v2")
    path = str(tmp_path / "model")
    save_model_table(model_frame(spark, model), path)
    back = load_model(read_model_table(spark, path), "gru_small_v2")
    assert back.cap == model.cap and back.labels == model.labels
    assert back.scaler_min == model.scaler_min
    for a, b in zip(model.layers, back.layers):
        for x, y in zip(a, b):
            assert np.array_equal(x, y)
