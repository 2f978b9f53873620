"""Scoring submitted tracks as a stream, once per request."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..plans.tracks import predict_requests
from ..sources.models import StoredModel

POINT = T.StructType([
    T.StructField("longitude", T.DoubleType()),
    T.StructField("latitude", T.DoubleType()),
    T.StructField("time", T.StringType()),
    T.StructField("status", T.IntegerType()),
])

REQUEST_SCHEMA = T.StructType([
    T.StructField("request_id", T.LongType()),
    T.StructField("submitted_at", T.TimestampNTZType()),
    T.StructField("source", T.StringType()),
    T.StructField("points", T.ArrayType(POINT)),
])


def score_request_stream(spark: SparkSession, landing: str, table: str, checkpoint: str,
                         model: StoredModel, *, files_per_batch: int = 1, available_now: bool = True):
    """Predict each request once, however late it or a retry (an equal copy) comes.

    A micro-batch leaves out the ids that earlier batches have written.  Its
    predictions are written under its batch id, so a replay replaces them.
    """
    req = (spark.readStream.schema(REQUEST_SCHEMA).option("maxFilesPerTrigger", files_per_batch)
           .parquet(landing))

    def score(batch: DataFrame, batch_id: int) -> None:
        if batch_id:
            scored = spark.read.parquet(table).where(F.col("batch_id") < batch_id).select("request_id")
            batch = batch.join(scored, "request_id", "leftanti")
        predict_requests(batch, model).write.mode("overwrite").parquet(f"{table}/batch_id={batch_id}")

    w = req.writeStream.foreachBatch(score).option("checkpointLocation", checkpoint)
    q = w.trigger(availableNow=True).start() if available_now else w.start()
    if available_now:
        q.awaitTermination()
    return q


def read_predictions(spark: SparkSession, table: str) -> DataFrame:
    return spark.read.parquet(table).select("request_id", "n_points", "logits", "prediction")
