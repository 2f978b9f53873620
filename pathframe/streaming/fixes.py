"""Structured Streaming jobs over fixes as they land.

Fix files arrive in a landing folder in arrival order.  Every job reads them
with a declared schema through the file source, so progress (which files
were read) lives in the query's checkpoint and a restarted query resumes
where it stopped.  Sinks are written so that a micro-batch replayed after a
failure replaces its own earlier output instead of adding to it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.times import seconds_between
from ..operators import clean as cl
from ..plans import trajectories as tj
from ..session import materialize
from ..sources.fixes import FIX_TABLE_SCHEMA
from .tables import StreamTable


def read_fix_stream(spark: SparkSession, landing: str, *, files_per_batch: int = 1) -> DataFrame:
    """Landed fix files (parquet) as a stream, oldest files first."""
    return (spark.readStream.schema(FIX_TABLE_SCHEMA)
            .option("maxFilesPerTrigger", files_per_batch)
            .option("latestFirst", "false")
            .parquet(landing)
            .where(F.col("file_name").endswith(".csv")))


def _run(writer, available_now: bool = True):
    q = writer.trigger(availableNow=True).start() if available_now else writer.start()
    if available_now:
        q.awaitTermination()
    return q


CLEAN_SCHEMA = T.StructType([T.StructField(name, kind) for name, kind in (
    ("plate", T.LongType()), ("longitude", T.DoubleType()), ("latitude", T.DoubleType()), ("time", T.TimestampNTZType()),
    ("date", T.DateType()), ("status", T.IntegerType()), ("file_name", T.StringType()))])

#: Micro-batches after which a stream merges the small files that they left.
COMPACT_EVERY = 50


def _store(table: StreamTable, fixes: DataFrame, batch_id: int, compact_every: int = COMPACT_EVERY) -> None:
    if batch_id and batch_id % compact_every == 0:
        table.compact()
    table.append(fixes, batch_id)


def ingest_fixes(spark: SparkSession, landing: str, table: str, checkpoint: str,
                 *, files_per_batch: int = 1, available_now: bool = True, compact_every: int = COMPACT_EVERY):
    """Append clean fixes to a date-partitioned table, exactly once.

    A batch replayed after a restart replaces what it wrote before.  Small
    files are merged every ``compact_every`` batches; see ``StreamTable``.
    """
    clean = StreamTable(spark, table, CLEAN_SCHEMA)
    raw = read_fix_stream(spark, landing, files_per_batch=files_per_batch)
    w = raw.writeStream.foreachBatch(lambda batch, batch_id: _store(clean, cl.clean_fixes(batch), batch_id, compact_every))
    return _run(w.option("checkpointLocation", checkpoint), available_now)


def read_clean_table(spark: SparkSession, table: str) -> DataFrame:
    return StreamTable(spark, table, CLEAN_SCHEMA).read()


def compact_clean_table(spark: SparkSession, table: str, rows_per_file: int = 1_000_000) -> DataFrame:
    """Merge the small files of an ingested table; per date, its rows and the files a reader opens before and after."""
    clean = StreamTable(spark, table, CLEAN_SCHEMA)
    before = materialize(clean.files().select("date", F.col("n_files").alias("files_before")))
    clean.compact(rows_per_file)
    return clean.files().join(before, "date").select("date", "n_rows", "files_before", F.col("n_files").alias("files_after"))


def split_late(clean: DataFrame, max_lag_seconds: float = 7200.0) -> tuple[DataFrame, DataFrame]:
    """(late, on_time) clean fixes by arrival lag; ``clean`` keeps received_at."""
    lag = seconds_between(F.col("time"), F.col("received_at"))
    x = clean.withColumn("lag_seconds", lag)
    return x.where(F.col("lag_seconds") > max_lag_seconds), x.where(F.col("lag_seconds") <= max_lag_seconds)


def quarantine_late(raw: DataFrame, quarantine: str, clean_table: str,
                    max_lag_seconds: float = 7200.0) -> None:
    """Write late clean fixes to a quarantine table and the rest to the clean table."""
    clean = cl.clean_fixes(raw, keep=("file_name", "received_at"))
    late, on_time = split_late(clean, max_lag_seconds)
    late.select("plate", "time", "status", "file_name", "received_at", "lag_seconds") \
        .write.mode("overwrite").parquet(quarantine)
    on_time.drop("lag_seconds", "received_at").write.mode("overwrite").partitionBy("date") \
        .parquet(clean_table)


def hourly_counts(spark: SparkSession, landing: str, table: str, checkpoint: str, *,
                  max_lag_seconds: float = 7200.0, files_per_batch: int = 1,
                  available_now: bool = True):
    """Clean, on-time fixes per plate and event-time hour.

    Each micro-batch writes its own counts under its id, so a replay replaces
    them, and :func:`read_hourly_counts` adds them up.  Event times never
    close a window: one tracker with a clock in the future would close it for
    all others.  The arrival times stored with the counts do.
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        _, on_time = split_late(cl.clean_fixes(batch, keep=("received_at",)), max_lag_seconds)
        hour = F.col("time") - F.make_dt_interval(mins=F.minute("time"), secs=F.second("time"))
        on_time.groupBy("plate", hour.alias("window_start")).agg(
            F.count(F.lit(1)).alias("n_fixes"), F.max("received_at").alias("last_received")) \
            .write.mode("overwrite").parquet(f"{table}/batch_id={batch_id}")

    raw = read_fix_stream(spark, landing, files_per_batch=files_per_batch)
    w = raw.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint)
    return _run(w, available_now)


def read_hourly_counts(spark: SparkSession, table: str, *, closed_after: float | None = None) -> DataFrame:
    """Fixes per plate and hour so far.

    With ``closed_after``, the allowed lag in seconds, only hours that no
    on-time fix can still reach: arrivals have passed their end by that lag.
    """
    rows = spark.read.parquet(table)
    counts = rows.groupBy("plate", "window_start").agg(F.sum("n_fixes").cast("long").alias("n_fixes"))
    if closed_after is None:
        return counts
    newest = rows.agg(F.max("last_received").alias("newest"))
    open_for = seconds_between(F.col("window_start"), F.col("newest"))
    return counts.crossJoin(F.broadcast(newest)).where(open_for > 3600 + closed_after).drop("newest")


def summary_upserts(spark: SparkSession, landing: str, root: str, checkpoint: str, *,
                    files_per_batch: int = 1, available_now: bool = True):
    """Keep the per-trajectory summary current as fixes (late ones too) arrive.

    Each micro-batch's clean fixes are stored under the batch id (a replay
    overwrites them) and merged from time to time.  A late fix can split or extend a run anywhere in its
    day, so every date the batch touches is recomputed from all clean fixes
    of that date and its summary partitions are overwritten; other dates are
    not touched.
    """
    clean, summary_root = StreamTable(spark, f"{root}/clean", CLEAN_SCHEMA), f"{root}/summary"

    def upsert(batch: DataFrame, batch_id: int) -> None:
        fixes = cl.clean_fixes(batch).persist()
        try:
            dates = [r["date"] for r in fixes.select("date").distinct().collect()]
            if not dates:
                return
            _store(clean, fixes, batch_id)
            pts = cl.zero_out_of_range(clean.read(dates).select(
                "plate", "longitude", "latitude", "time", "date", "status"))
            summ = tj.summary(tj.steps(pts))
            (summ.select("plate", "date", "run", "status", "n_points", "total_distance",
                         "average_speed")
             .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
             .partitionBy("date").parquet(summary_root))
        finally:
            fixes.unpersist()

    raw = read_fix_stream(spark, landing, files_per_batch=files_per_batch)
    w = raw.writeStream.foreachBatch(upsert).option("checkpointLocation", checkpoint)
    return _run(w, available_now)


def read_summary(spark: SparkSession, root: str) -> DataFrame:
    s = spark.read.parquet(f"{root}/summary")
    return s.select("plate", "date", "run", "status", "n_points", "total_distance", "average_speed")


def feature_partition_upserts(spark: SparkSession, landing: str, root: str, checkpoint: str,
                              scaler_min, scaler_max, *, files_per_batch: int = 1,
                              available_now: bool = True):
    """Keep a date-partitioned feature table current with fixed (stored) bounds.

    Because the bounds are fixed, new data never rescales old rows: only the
    dates a micro-batch touches are recomputed and their partitions replaced.
    """
    from ..columns import POINT_KEY
    from ..operators.scaling import add_time_of_day, apply_stored_bounds
    clean, feat_root = StreamTable(spark, f"{root}/clean", CLEAN_SCHEMA), f"{root}/features"

    def upsert(batch: DataFrame, batch_id: int) -> None:
        fixes = cl.clean_fixes(batch).persist()
        try:
            dates = [r["date"] for r in fixes.select("date").distinct().collect()]
            if not dates:
                return
            _store(clean, fixes, batch_id)
            pts = cl.zero_out_of_range(clean.read(dates).select(
                "plate", "longitude", "latitude", "time", "date", "status"))
            feats = add_time_of_day(apply_stored_bounds(tj.feature_points(pts), scaler_min, scaler_max))
            (feats.select(*POINT_KEY, "longitude", "latitude", "status", "distance", "speed",
                          "total_distance", "average_speed", "sin_time", "cos_time")
             .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
             .partitionBy("date").parquet(feat_root))
        finally:
            fixes.unpersist()

    raw = read_fix_stream(spark, landing, files_per_batch=files_per_batch)
    w = raw.writeStream.foreachBatch(upsert).option("checkpointLocation", checkpoint)
    return _run(w, available_now)


def read_features(spark: SparkSession, root: str) -> DataFrame:
    f = spark.read.parquet(f"{root}/features")
    return f.select("plate", "date", "run", "step", "longitude", "latitude", "status", "distance",
                    "speed", "total_distance", "average_speed", "sin_time", "cos_time")


def late_fix_quarantine(spark: SparkSession, tables: str, max_lag_seconds: float = 7200.0,
                        out: str | None = None) -> DataFrame:
    """Quarantine late clean fixes of the fix table; returns the quarantine as written."""
    from ..session import job_path
    from ..sources.fixes import read_fix_table
    out = out or job_path(spark, "late_fixes")
    quarantine_late(read_fix_table(spark, f"{tables}/taxi_fixes.parquet"), f"{out}/quarantine",
                    f"{out}/clean", max_lag_seconds)
    return spark.read.parquet(f"{out}/quarantine")
