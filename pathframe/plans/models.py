"""Jobs that score, evaluate, store and check recurrent driver models."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..columns import FEATURES, TRAJECTORY_KEY
from ..operators.quantiles import exact_quantile
from ..operators.recurrent import score_sequences
from ..operators.sampling import split_of
from ..operators.scaling import add_time_of_day, apply_stored_bounds
from ..operators.sequences import assemble
from ..session import job_path, materialize
from ..sources.models import (StoredModel, load_model, read_model_table, save_model_table,
                              validate_models)
from .fixes import clean_points, listed_trajectory_points, unscaled_points


def model_params(spark: SparkSession, tables: str) -> DataFrame:
    return spark.read.parquet(f"{tables}/model_params.parquet")


def stored_model(spark: SparkSession, tables: str, model_id: str) -> StoredModel:
    return load_model(model_params(spark, tables), model_id)


def model_inputs(points: DataFrame, model: StoredModel, key=TRAJECTORY_KEY) -> DataFrame:
    """Scale unscaled points with the model's bounds and assemble capped sequences."""
    pts = add_time_of_day(apply_stored_bounds(points, model.scaler_min, model.scaler_max))
    return assemble(pts, model.cap, key=key, label=None)


def scored_trajectories(spark: SparkSession, tables: str, model_id: str, *,
                        known_only: bool = False, test_only: bool = False, seed: int = 42) -> DataFrame:
    """Logits and prediction per trajectory under a stored model.

    Only the model's plates are read if ``known_only``; the test split is a
    hash of the trajectory key and filters the points once they have one.
    """
    model = stored_model(spark, tables, model_id)
    pts = unscaled_points(spark, tables, model.labels if known_only else None)
    if test_only:
        pts = pts.where(split_of(seed) == "test")
    return score_sequences(model_inputs(pts, model), model, keys=TRAJECTORY_KEY)


def score_sequences_gru(spark: SparkSession, tables: str, model_id: str = "gru_small_v2") -> DataFrame:
    return scored_trajectories(spark, tables, model_id)


def score_sequences_lstm(spark: SparkSession, tables: str, model_id: str = "lstm_small_v1") -> DataFrame:
    return scored_trajectories(spark, tables, model_id)


def accuracy(pred: DataFrame, *by) -> DataFrame:
    """n_test, n_correct and their ratio (null when there is nothing to count), per ``by`` if given."""
    return pred.groupBy(*by).agg(
        F.count(F.lit(1)).alias("n_test"),
        F.count_if(F.col("prediction") == F.col("plate")).alias("n_correct")).withColumn(
        "accuracy", F.try_divide(F.col("n_correct"), F.col("n_test")).cast("double"))


def evaluate_stored_model(spark: SparkSession, tables: str, model_id: str = "gru_small_v2") -> DataFrame:
    return accuracy(scored_trajectories(spark, tables, model_id, known_only=True, test_only=True))


def model_drift_by_month(spark: SparkSession, tables: str, model_id: str = "gru_small_v2") -> DataFrame:
    """Held-out accuracy per calendar month, which falls as a model ages."""
    s = scored_trajectories(spark, tables, model_id, known_only=True, test_only=True)
    return accuracy(s, F.trunc("date", "month").alias("month"))


def confusion_matrix(spark: SparkSession, tables: str, model_id: str = "gru_small_v2") -> DataFrame:
    s = scored_trajectories(spark, tables, model_id, known_only=True, test_only=True)
    return s.groupBy(F.col("plate").alias("label"), "prediction").agg(F.count(F.lit(1)).alias("n"))


def misclassified_trajectory_points(spark: SparkSession, tables: str, model_id: str = "gru_small_v2",
                                    out: str | None = None) -> DataFrame:
    """All points of the held-out trajectories whose driver the model gets wrong, with the driver it names.

    The list of these trajectories is written under ``out``.
    """
    scored = scored_trajectories(spark, tables, model_id, known_only=True, test_only=True)
    wrong = scored.where("prediction != plate").select(*TRAJECTORY_KEY, F.col("prediction").cast("long").alias("prediction"))
    out = out or job_path(spark, "misclassified_trajectories")
    wrong.write.mode("overwrite").parquet(out)
    listed = spark.read.schema(wrong.schema).parquet(out)
    return listed_trajectory_points(clean_points(spark, tables), listed).join(listed, list(TRAJECTORY_KEY)).select(
        *TRAJECTORY_KEY, "step", "time", "longitude", "latitude", "status", "prediction")


def cross_entropy(logits, target_index):
    """ln(sum(exp(logits))) - logits[target], computed stably."""
    mx = F.array_max(logits)
    lse = mx + F.log(F.aggregate(logits, F.lit(0.0), lambda acc, v: acc + F.exp(v - mx)))
    return lse - F.element_at(logits, target_index + 1)


def trajectory_loss(model: StoredModel):
    """Cross-entropy of a scored trajectory against its plate."""
    labels = F.array(*[F.lit(int(v)).cast("long") for v in model.labels])
    idx = (F.array_position(labels, F.col("plate").cast("long")) - 1).cast("int")
    return cross_entropy(F.col("logits"), idx)


def cross_entropy_loss(spark: SparkSession, tables: str, model_id: str = "gru_small_v2") -> DataFrame:
    s = scored_trajectories(spark, tables, model_id, known_only=True)
    loss = trajectory_loss(stored_model(spark, tables, model_id))
    return s.agg(F.count(F.lit(1)).alias("n"), F.avg(loss).alias("loss"))


def predict_taxi_day_drivers(spark: SparkSession, tables: str, model_id: str = "gru_small_v2") -> DataFrame:
    """Who drove each known taxi on each day, by all trajectories of the day together.

    Each trajectory adds its log-probability of every driver, whatever its
    length.  ``same_driver`` is false where someone other than the taxi's own
    driver seems to have been at the wheel.
    """
    c = F.col
    labels = stored_model(spark, tables, model_id).labels
    scored = scored_trajectories(spark, tables, model_id, known_only=True)
    days = scored.groupBy("plate", "date").agg(
        F.count(F.lit(1)).alias("n_trajectories"),
        F.array(*[F.sum(-cross_entropy(c("logits"), F.lit(i))) for i in range(len(labels))]).alias("sums"))
    best = F.array_max("sums")
    others = F.aggregate("sums", F.lit(0.0), lambda total, x: total + F.exp(x - best))
    names = F.array(*[F.lit(int(v)).cast("long") for v in labels])
    return days.withColumns({"driver": F.get(names, (F.array_position("sums", best) - 1).cast("int")),
                             "probability": 1 / others}).select(
        "plate", "date", "n_trajectories", "driver", "probability", (c("driver") == c("plate")).alias("same_driver"))


def feature_importance(spark: SparkSession, tables: str, model_id: str = "gru_small_v2", seed: int = 42) -> DataFrame:
    """Held-out accuracy and loss when one feature at a time is replaced by its median.

    The nine altered copies of a sequence and the original are scored in one
    pass.  Without test trajectories the measures are null.
    """
    c = F.col
    model = stored_model(spark, tables, model_id)
    test = unscaled_points(spark, tables, model.labels).where(split_of(seed) == "test")
    inputs = materialize(model_inputs(test, model))
    values = inputs.select(F.explode("features").alias("step")).select(F.posexplode("step").alias("altered", "value"))
    found = exact_quantile(values, ["altered"], "value", 0.5, width=1e-4, out="median").collect()  # nine rows
    medians = {r["altered"]: r["median"] for r in found}
    filled = F.array(*[F.lit(float(medians.get(i, 0.0))).cast("float") for i in range(len(FEATURES))])

    copies = inputs.withColumn("altered", F.explode(F.sequence(F.lit(-1), F.lit(len(FEATURES) - 1))))
    copies = copies.withColumn("features", F.transform("features", lambda step: F.transform(
        step, lambda v, i: F.when(i == c("altered"), F.get(filled, i)).otherwise(v))))
    scored = score_sequences(copies, model, keys=[*TRAJECTORY_KEY, "altered"])
    measures = materialize(scored.groupBy("altered").agg(
        F.avg((c("prediction") == c("plate")).cast("double")).alias("accuracy"),
        F.avg(trajectory_loss(model)).alias("loss")))
    base = measures.where("altered = -1").agg(F.max("accuracy").alias("base_accuracy"), F.max("loss").alias("base_loss"))
    names = spark.createDataFrame(list(enumerate(FEATURES)), "altered int, feature string")
    return names.join(measures, "altered", "left").crossJoin(F.broadcast(base)).select(
        "feature", "accuracy", "loss", "base_accuracy", "base_loss")


def export_predictions(spark: SparkSession, tables: str, model_id: str = "gru_small_v2",
                       out: str | None = None) -> DataFrame:
    """Write held-out predictions and targets as CSV with a header; return them read back."""
    s = scored_trajectories(spark, tables, model_id, known_only=True, test_only=True)
    res = s.select(*TRAJECTORY_KEY, F.col("prediction").alias("predictions"),
                   F.col("plate").cast("long").alias("targets"))
    out = out or job_path(spark, "predictions")
    res.write.mode("overwrite").option("header", True).csv(out)
    return spark.read.schema(res.schema).option("header", True).csv(out)


def model_table_roundtrip(spark: SparkSession, tables: str, model_id: str = "gru_small_v2",
                          out: str | None = None) -> DataFrame:
    rows = model_params(spark, tables).where(F.col("model_id") == model_id).dropDuplicates(
        ["model_id", "name"])
    out = out or job_path(spark, "model_table")
    save_model_table(rows, out)
    return read_model_table(spark, out)


def validate_model_table(spark: SparkSession, tables: str) -> DataFrame:
    return validate_models(model_params(spark, tables))


def per_driver_accuracy(spark: SparkSession, tables: str, model_id: str = "gru_small_v2") -> DataFrame:
    """Held-out recall per known driver: test trajectories, correct ones, share."""
    s = scored_trajectories(spark, tables, model_id, known_only=True, test_only=True)
    return accuracy(s, F.col("plate").alias("label"))
