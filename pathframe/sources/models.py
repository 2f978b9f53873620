"""Stored classifier models: a table of named tensors and settings.

A model is a set of rows ``(model_id, name, shape, values)``: the recurrent
layers' ``<cell>.weight_ih_l<k>``, ``weight_hh``, ``bias_ih`` and
``bias_hh`` tensors (gate blocks stacked r, z, n for a GRU and i, f, g, o
for an LSTM), the linear head ``fc.weight`` and ``fc.bias``, and the
settings needed to prepare inputs: ``scaler.min`` and ``scaler.max`` over
the six scaled features, the sequence length ``cap`` and the ``labels``
that map class indices to plates.
"""

from __future__ import annotations

import re
from dataclasses import dataclass, field

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

MODEL_SCHEMA = T.StructType([
    T.StructField("model_id", T.StringType()),
    T.StructField("name", T.StringType()),
    T.StructField("shape", T.ArrayType(T.IntegerType())),
    T.StructField("values", T.ArrayType(T.DoubleType())),
])

# Gate blocks per cell type.
GATES = {"gru": 3, "lstm": 4}

# Upper bound on the values of one model brought to the driver and broadcast.
MAX_MODEL_VALUES = 64_000_000

_LAYER = re.compile(r"^(gru|lstm)\.(weight_ih|weight_hh|bias_ih|bias_hh)_l([0-9]+)$")


@dataclass
class StoredModel:
    """A loaded model: weight tensors plus the settings stored with it."""

    model_id: str
    cell: str
    layers: list = field(default_factory=list)   # [(W_ih, W_hh, b_ih, b_hh), ...]
    fc_weight: np.ndarray | None = None
    fc_bias: np.ndarray | None = None
    scaler_min: list | None = None
    scaler_max: list | None = None
    cap: int | None = None
    labels: list | None = None

    @property
    def hidden(self) -> int:
        return int(self.layers[0][1].shape[1])

    def n_values(self) -> int:
        n = sum(a.size for layer in self.layers for a in layer)
        return n + self.fc_weight.size + self.fc_bias.size


def load_model(params: DataFrame, model_id: str, *, max_values: int = MAX_MODEL_VALUES) -> StoredModel:
    """Bring one model's tensors to the driver, after checking their size.

    Rows repeated for the same name are copies and count once.  Raises
    ``ValueError`` for a model that is missing tensors or whose tensors do
    not match their shapes.
    """
    rows = (params.where(F.col("model_id") == model_id)
            .dropDuplicates(["model_id", "name"]))
    size = rows.agg(F.coalesce(F.sum(F.size("values")), F.lit(0)).alias("n")).first()["n"]
    if size == 0:
        raise ValueError(f"model {model_id!r} not found")
    if size > max_values:
        raise ValueError(f"model {model_id!r} has {size} values, above the limit {max_values}")
    tensors = {}
    for r in rows.collect():
        vals = np.asarray(r["values"], dtype=np.float64)
        shape = tuple(int(s) for s in r["shape"])
        if int(np.prod(shape)) != vals.size:
            raise ValueError(f"{model_id}: {r['name']} has {vals.size} values for shape {shape}")
        tensors[r["name"]] = vals.reshape(shape)
    return model_from_tensors(model_id, tensors)


def model_from_tensors(model_id: str, tensors: dict) -> StoredModel:
    layer_parts: dict[int, dict[str, np.ndarray]] = {}
    cell = None
    for name, arr in tensors.items():
        m = _LAYER.match(name)
        if m:
            cell = m.group(1)
            layer_parts.setdefault(int(m.group(3)), {})[m.group(2)] = arr
    if cell is None:
        raise ValueError(f"{model_id}: no recurrent layers")
    layers = []
    for k in range(len(layer_parts)):
        parts = layer_parts.get(k, {})
        missing = {"weight_ih", "weight_hh", "bias_ih", "bias_hh"} - parts.keys()
        if missing:
            raise ValueError(f"{model_id}: layer {k} lacks {sorted(missing)}")
        layers.append((parts["weight_ih"], parts["weight_hh"], parts["bias_ih"], parts["bias_hh"]))
    for need in ("fc.weight", "fc.bias"):
        if need not in tensors:
            raise ValueError(f"{model_id}: missing {need}")

    def flat(name):
        return None if name not in tensors else [float(v) for v in tensors[name].ravel()]

    cap = flat("cap")
    labels = flat("labels")
    return StoredModel(
        model_id=model_id, cell=cell, layers=layers,
        fc_weight=tensors["fc.weight"], fc_bias=tensors["fc.bias"],
        scaler_min=flat("scaler.min"), scaler_max=flat("scaler.max"),
        cap=None if cap is None else int(cap[0]),
        labels=None if labels is None else [int(v) for v in labels])


def model_rows(model: StoredModel) -> list[tuple]:
    """The table rows of a model, settings included; only those, if it has no weights."""
    out = []

    def add(name, arr):
        a = np.asarray(arr, dtype=np.float64)
        out.append((model.model_id, name, [int(s) for s in a.shape], [float(v) for v in a.ravel()]))

    for k, (wih, whh, bih, bhh) in enumerate(model.layers):
        add(f"{model.cell}.weight_ih_l{k}", wih)
        add(f"{model.cell}.weight_hh_l{k}", whh)
        add(f"{model.cell}.bias_ih_l{k}", bih)
        add(f"{model.cell}.bias_hh_l{k}", bhh)
    if model.fc_weight is not None:
        add("fc.weight", model.fc_weight)
        add("fc.bias", model.fc_bias)
    if model.scaler_min is not None:
        add("scaler.min", model.scaler_min)
        add("scaler.max", model.scaler_max)
    if model.cap is not None:
        add("cap", [model.cap])
    if model.labels is not None:
        add("labels", model.labels)
    return out


def model_frame(spark: SparkSession, model: StoredModel) -> DataFrame:
    return spark.createDataFrame(model_rows(model), MODEL_SCHEMA)


def save_model_table(df: DataFrame, path: str) -> None:
    """Write model rows; overwriting keeps one copy of each model."""
    df.select(*MODEL_SCHEMA.names).write.mode("overwrite").parquet(path)


def read_model_table(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(MODEL_SCHEMA).parquet(path)


def validate_models(params: DataFrame) -> DataFrame:
    """Per model_id: cell, layers, hidden, classes, n_params and validity.

    Written as aggregates over the parameter rows, so it runs on a table of
    any number of models.  Values that cannot be derived are null; ``valid``
    is false whenever any check fails or cannot be made.
    """
    c = F.col
    r = params.dropDuplicates(["model_id", "name"]).select(
        "model_id", "name", "shape",
        F.size("values").alias("n"),
        F.aggregate("shape", F.lit(1).cast("long"), lambda a, x: a * x).alias("prod"),
        F.regexp_extract("name", _LAYER.pattern, 1).alias("cell"),
        F.regexp_extract("name", _LAYER.pattern, 2).alias("kind"),
        F.regexp_extract("name", _LAYER.pattern, 3).alias("layer"))
    r = r.withColumns({
        "cell": F.when(c("cell") != "", c("cell")),
        "kind": F.when(c("kind") != "", c("kind")),
        "layer": F.when(c("layer") != "", c("layer").cast("int")),
        "is_tensor": (c("name").rlike(_LAYER.pattern) | c("name").isin("fc.weight", "fc.bias")),
    })
    G = F.when(c("cell") == "gru", 3).when(c("cell") == "lstm", 4)

    def shape_of(name):
        return F.max(F.when(c("name") == name, c("shape")))

    def n_of(name):
        return F.max(F.when(c("name") == name, c("n")))

    m = r.groupBy("model_id").agg(
        F.max("cell").alias("cell"),
        F.count_distinct("layer").cast("int").alias("layers"),
        F.max("layer").alias("max_layer"),
        F.count_distinct("cell").alias("n_cells"),
        F.max(F.when((c("kind") == "weight_hh") & (c("layer") == 0), c("shape")[0])).alias("hh_rows"),
        shape_of("fc.weight").alias("fc_w"), shape_of("fc.bias").alias("fc_b"),
        n_of("scaler.min").alias("n_smin"), n_of("scaler.max").alias("n_smax"),
        n_of("cap").alias("n_cap"), n_of("labels").alias("n_labels"),
        F.sum(F.when(c("is_tensor"), c("n"))).cast("long").alias("n_params"),
        F.bool_and(c("n") == c("prod")).alias("consistent"),
        F.count_if(c("kind").isNotNull()).alias("n_layer_tensors"))
    m = m.withColumns({"G": G})
    m = m.withColumns({
        "hidden": F.when(c("G").isNotNull() & (c("hh_rows") % c("G") == 0),
                         (c("hh_rows") / c("G")).cast("int")),
        "classes": c("fc_w")[0].cast("int"),
    })
    # Per-layer shape checks against the model's derived sizes.
    lay = r.where(c("kind").isNotNull()).join(
        m.select("model_id", F.col("G").alias("mG"), F.col("hidden").alias("mH")), "model_id")
    gh = c("mG") * c("mH")
    want = (F.when(c("kind") == "weight_ih",
                   F.array(gh, F.when(c("layer") == 0, F.lit(9)).otherwise(c("mH"))))
            .when(c("kind") == "weight_hh", F.array(gh, c("mH")))
            .otherwise(F.array(gh)))
    lay_ok = lay.groupBy("model_id").agg(
        F.bool_and(F.coalesce(c("shape") == want, F.lit(False))).alias("layers_ok"))
    m = m.join(lay_ok, "model_id", "left")
    checks = [
        c("consistent"), c("layers_ok"), c("n_cells") == 1, c("hidden").isNotNull(),
        c("max_layer") == c("layers") - 1, c("n_layer_tensors") == 4 * c("layers"),
        c("fc_w") == F.array(c("classes"), c("hidden")), c("fc_b") == F.array(c("classes")),
        c("n_smin") == 6, c("n_smax") == 6, c("n_cap") == 1, c("n_labels") == c("classes"),
    ]
    valid = F.lit(True)
    for ch in checks:
        valid = valid & F.coalesce(ch, F.lit(False))
    return m.select("model_id", "cell", "layers", "hidden", "classes", "n_params",
                    valid.alias("valid"))
