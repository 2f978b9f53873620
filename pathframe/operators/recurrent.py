"""Stacked GRU and LSTM classifiers: NumPy forward passes run inside Spark tasks.

Spark has no recurrent model, so scoring is a ``mapInArrow`` stage: each
Arrow batch of sequences becomes a padded NumPy tensor (sorted by length to
keep padding short), every row's state is frozen once its own length is
reached, and the top layer's last real state goes through the linear head.
The weights travel once per executor as a broadcast variable whose size is
checked when the model is loaded.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from ..sources.models import StoredModel


def sigmoid(x):
    return 0.5 * (1.0 + np.tanh(0.5 * x))


def gru_layer(x, lengths, w_ih, w_hh, b_ih, b_hh):
    """One GRU layer over a padded batch ``x`` [B, T, D]; returns [B, T, H]."""
    B, Tn, _ = x.shape
    H = w_hh.shape[1]
    a = x @ w_ih.T + b_ih
    h = np.zeros((B, H), dtype=x.dtype)
    out = np.zeros((B, Tn, H), dtype=x.dtype)
    for t in range(Tn):
        u = h @ w_hh.T + b_hh
        at = a[:, t]
        r = sigmoid(at[:, :H] + u[:, :H])
        z = sigmoid(at[:, H:2 * H] + u[:, H:2 * H])
        n = np.tanh(at[:, 2 * H:] + r * u[:, 2 * H:])
        hn = (1.0 - z) * n + z * h
        live = (t < lengths)[:, None]
        h = np.where(live, hn, h)
        out[:, t] = h
    return out


def lstm_layer(x, lengths, w_ih, w_hh, b_ih, b_hh):
    """One LSTM layer (gate blocks i, f, g, o) over a padded batch."""
    B, Tn, _ = x.shape
    H = w_hh.shape[1]
    a = x @ w_ih.T + b_ih
    h = np.zeros((B, H), dtype=x.dtype)
    cs = np.zeros((B, H), dtype=x.dtype)
    out = np.zeros((B, Tn, H), dtype=x.dtype)
    for t in range(Tn):
        g_all = a[:, t] + h @ w_hh.T + b_hh
        i = sigmoid(g_all[:, :H])
        f = sigmoid(g_all[:, H:2 * H])
        g = np.tanh(g_all[:, 2 * H:3 * H])
        o = sigmoid(g_all[:, 3 * H:])
        cn = f * cs + i * g
        hn = o * np.tanh(cn)
        live = (t < lengths)[:, None]
        cs = np.where(live, cn, cs)
        h = np.where(live, hn, h)
        out[:, t] = h
    return out


def forward(cell: str, layers, fc_w, fc_b, x, lengths):
    """Logits [B, C] of a stacked recurrent classifier, without dropout."""
    step = gru_layer if cell == "gru" else lstm_layer
    h = x
    for w_ih, w_hh, b_ih, b_hh in layers:
        h = step(h, lengths, w_ih, w_hh, b_ih, b_hh)
    idx = np.maximum(lengths - 1, 0)
    last = h[np.arange(h.shape[0]), idx]
    return last @ fc_w.T + fc_b


def _sequence_arrays(col: pa.ChunkedArray | pa.Array, dim: int):
    arr = col.combine_chunks() if isinstance(col, pa.ChunkedArray) else col
    inner = arr.flatten()
    values = inner.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    seq_off = arr.offsets.to_numpy() - arr.offsets[0].as_py()
    return values, seq_off


def score_sequences(seq: DataFrame, model: StoredModel, *, keys, features: str = "features",
                    dim: int = 9, chunk: int = 256) -> DataFrame:
    """Add ``logits`` (ARRAY<DOUBLE>) and ``prediction`` (the label of the top class).

    ``seq`` holds ``keys``, ``length`` and ``features`` (ARRAY<ARRAY<FLOAT>>,
    already scaled and capped).  Ties between logits go to the lowest index.
    """
    spark = seq.sparkSession
    labels = model.labels or list(range(model.fc_weight.shape[0]))
    payload = (model.cell, [tuple(np.asarray(a) for a in layer) for layer in model.layers],
               np.asarray(model.fc_weight), np.asarray(model.fc_bias), list(labels))
    bc = spark.sparkContext.broadcast(payload)
    keys = list(keys)
    in_cols = [*keys, "length", features]
    base = seq.select(*in_cols)
    out_fields = [base.schema[k] for k in keys] + [
        T.StructField("length", T.IntegerType()),
        T.StructField("logits", T.ArrayType(T.DoubleType())),
        T.StructField("prediction", T.LongType())]
    out_schema = T.StructType(out_fields)

    def run(batches):
        cell, layers, fc_w, fc_b, labs = bc.value
        labs = np.asarray(labs, dtype=np.int64)
        for rb in batches:
            if rb.num_rows == 0:
                continue
            values, step_off = _sequence_arrays(rb.column(features), dim)
            lengths_all = np.diff(step_off)
            order = np.argsort(lengths_all, kind="stable")
            logits = np.zeros((rb.num_rows, fc_w.shape[0]))
            steps = values.reshape(-1, dim)
            for s in range(0, len(order), chunk):
                idx = order[s:s + chunk]
                ln = lengths_all[idx]
                Tn = max(int(ln.max()), 1)
                x = np.zeros((len(idx), Tn, dim))
                for j, b in enumerate(idx):
                    n = ln[j]
                    if n:
                        x[j, :n] = steps[step_off[b]:step_off[b + 1]]
                logits[idx] = forward(cell, layers, fc_w, fc_b, x, ln)
            pred = labs[np.argmax(logits, axis=1)]
            cols = [rb.column(k) for k in keys]
            cols.append(pa.array(lengths_all.astype(np.int32), pa.int32()))
            cols.append(pa.array(list(logits), pa.list_(pa.float64())))
            cols.append(pa.array(pred, pa.int64()))
            yield pa.RecordBatch.from_arrays(cols, schema=pa.schema(
                [pa.field(f.name, _arrow_type(f.dataType)) for f in out_fields]))

    return base.mapInArrow(run, out_schema)


def _arrow_type(dt):
    from pyspark.sql.pandas.types import to_arrow_type
    return to_arrow_type(dt)

