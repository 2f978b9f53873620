"""The driver classifier as a ``pyspark.ml`` Estimator and Model.

``SequenceClassifier().fit(points)`` fits the scaler bounds and the length
cap on the given labelled points, assembles sequences and trains a stacked
GRU or LSTM; the resulting model's ``transform(points)`` scores every
trajectory of an unscaled point table (keyed by plate, date, run and step)
with the stored bounds and cap.  ``points`` is the unscaled point table of
:func:`pathframe.plans.trajectories.feature_points`.
"""

from __future__ import annotations

from pyspark.ml import Estimator, Model
from pyspark.ml.param.shared import Param, Params, TypeConverters
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .columns import SCALED, TRAJECTORY_KEY
from .operators.recurrent import score_sequences
from .operators.scaling import add_time_of_day, apply_stored_bounds, fit_bounds
from .operators.sequences import assemble, length_cap
from .plans import training as tr
from .sources.models import StoredModel, load_model, model_frame, read_model_table, save_model_table


class _Params(Params):
    cell = Param(Params._dummy(), "cell", "gru or lstm", TypeConverters.toString)
    hidden = Param(Params._dummy(), "hidden", "units per layer", TypeConverters.toInt)
    layers = Param(Params._dummy(), "layers", "stacked layers", TypeConverters.toInt)
    dropout = Param(Params._dummy(), "dropout", "dropout between layers and before the head",
                    TypeConverters.toFloat)
    learningRate = Param(Params._dummy(), "learningRate", "Adam step size", TypeConverters.toFloat)
    batchSize = Param(Params._dummy(), "batchSize", "sequences per batch", TypeConverters.toInt)
    epochs = Param(Params._dummy(), "epochs", "passes over the data", TypeConverters.toInt)
    shards = Param(Params._dummy(), "shards", "parallel shards averaged after every few epochs",
                   TypeConverters.toInt)
    seed = Param(Params._dummy(), "seed", "seed of initial weights, shuffling and dropout",
                 TypeConverters.toInt)
    labels = Param(Params._dummy(), "labels", "plates to learn, class order ascending",
                   TypeConverters.toListInt)


class SequenceClassifier(Estimator, _Params):
    def __init__(self, cell: str = "gru", hidden: int = 256, layers: int = 3, dropout: float = 0.2,
                 learningRate: float = 0.0005, batchSize: int = 32, epochs: int = 250,
                 shards: int = 4, seed: int = 42, labels=(1, 2, 3, 4, 5)):
        super().__init__()
        self._set(cell=cell, hidden=hidden, layers=layers, dropout=dropout,
                  learningRate=learningRate, batchSize=batchSize, epochs=epochs, shards=shards,
                  seed=seed, labels=list(labels))

    def config(self) -> tr.TrainConfig:
        g = self.getOrDefault
        return tr.TrainConfig(cell=g(self.cell), learning_rate=g(self.learningRate),
                              batch_size=g(self.batchSize), epochs=g(self.epochs),
                              hidden=g(self.hidden), layers=g(self.layers), dropout=g(self.dropout),
                              shards=g(self.shards), seed=g(self.seed))

    def _fit(self, dataset: DataFrame) -> "SequenceClassifierModel":
        labels = sorted(self.getOrDefault(self.labels))
        pts = dataset.where(F.col("plate").isin(*labels))
        b = fit_bounds(pts).first()
        mins = [b[f"{f}_min"] for f in SCALED]
        maxs = [b[f"{f}_max"] for f in SCALED]
        lengths = pts.groupBy(*TRAJECTORY_KEY).agg(F.count(F.lit(1)).alias("length"))
        cap = int(length_cap(lengths).first()["cap"])
        seq = assemble(add_time_of_day(apply_stored_bounds(pts, mins, maxs)), cap, label="plate")
        idx = F.array_position(F.array(*[F.lit(v).cast("long") for v in labels]),
                               F.col("label").cast("long")) - 1
        train = seq.withColumn("y", idx.cast("int"))
        cfg = self.config()
        params, curve = tr.fit(train, cfg, n_in=9, classes=len(labels))
        prep = tr.Prepared(train, None, (mins, maxs), cap, labels)
        model = SequenceClassifierModel(tr.to_model(f"{cfg.cell}_model", cfg, params, prep))
        model.loss_curve = curve
        return model


class SequenceClassifierModel(Model):
    def __init__(self, stored: StoredModel):
        super().__init__()
        self.stored = stored
        self.loss_curve = []

    def save(self, path: str) -> None:
        """Write weights, bounds, cap and labels as a model table, replacing an earlier one."""
        save_model_table(model_frame(SparkSession.active(), self.stored), path)

    @classmethod
    def load(cls, path: str) -> "SequenceClassifierModel":
        table = read_model_table(SparkSession.active(), path)
        return cls(load_model(table, table.select("model_id").first()["model_id"]))

    def _transform(self, dataset: DataFrame) -> DataFrame:
        m = self.stored
        pts = add_time_of_day(apply_stored_bounds(dataset, m.scaler_min, m.scaler_max))
        seq = assemble(pts, m.cap, label=None)
        return score_sequences(seq, m, keys=TRAJECTORY_KEY)
