"""Jobs over the landed taxi fix table.

Each job takes the Spark session and the folder holding the tables
(``taxi_fixes.parquet``, ``landing_files.parquet``, ...) and returns a
DataFrame.  They share one definition of cleaning, ordering, runs and motion
(:mod:`pathframe.plans.trajectories`), so every report agrees with the
feature and sequence tables that models are trained on.
"""

from __future__ import annotations

import itertools

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..columns import DAY_KEY, FEATURES, POINT_KEY, POINT_ORDER, TRAJECTORY_KEY
from ..functions.times import (cos_time, day_fraction, parse_fix_time, seconds_between,
                               seconds_since_midnight, sin_time)
from ..operators import clean as cl
from ..operators.clean import convert_numeric
from ..operators.quantiles import exact_quantile
from ..operators.sampling import assign_batches, split_of
from ..operators.scaling import apply_stored_bounds, fit_bounds
from ..operators.scan import collapse_copies, run_scan
from ..operators.sequences import feature_vector, length_cap, lengths, pad
from ..operators.stitch import stitched_offsets
from ..session import job_path, materialize
from ..sources.fixes import DATA_FILE_SUFFIX, csv_records, data_files, named_value, parse_fix_files, read_fix_table
from ..sources.tables import read_by_date, write_by_date
from . import trajectories as tj

LABELLED_PLATES = (1, 2, 3, 4, 5)


# ---------------------------------------------------------------- inputs

def raw_fixes(spark: SparkSession, tables: str) -> DataFrame:
    return read_fix_table(spark, f"{tables}/taxi_fixes.parquet")


def data_fixes(spark: SparkSession, tables: str) -> DataFrame:
    """Raw fixes that came in data files, the ones that cleaning starts from."""
    return raw_fixes(spark, tables).where(F.col("file_name").endswith(DATA_FILE_SUFFIX))


def import_fix_archive(spark: SparkSession, tables: str, out: str | None = None) -> DataFrame:
    """Read older CSV files, each by its own header, and write the usable fixes as clean points by date."""
    fixes = archive_fixes(spark, tables)
    write_by_date(fixes.where("usable").drop("usable").withColumn("date", F.to_date("time")),
                  out or job_path(spark, "archive_points"), ("plate", "time"))
    return fixes


def archive_fixes(spark: SparkSession, tables: str) -> DataFrame:
    """All fixes of the older CSV files, with parsed time and whether they are ``usable``."""
    c = F.col
    files = spark.read.parquet(f"{tables}/archive_files.parquet").where(c("path").endswith(DATA_FILE_SUFFIX))
    fixes = parse_fix_files(files.select("file_id", "content")).withColumn("time", parse_fix_time(c("time")))
    complete = c("latitude") != 0
    for name in ("plate", "longitude", "latitude", "time", "status"):
        complete = complete & c(name).isNotNull()
    return fixes.withColumn("usable", F.coalesce(complete, F.lit(False)))


def convert_numeric_columns(spark: SparkSession, tables: str, out: str | None = None) -> DataFrame:
    """Turn the text columns of older CSV files into numbers where the whole column allows it.

    Writes one table with a typed column per column name of the files and
    returns each value: as ``number``, or as ``text`` if the column holds
    anything else.  Empty values, NaN and those that a line lacks are null in both.
    """
    c = F.col
    files = spark.read.parquet(f"{tables}/archive_files.parquet").where(c("path").endswith(DATA_FILE_SUFFIX))
    records = materialize(csv_records(files.select("file_id", "content")))
    names = sorted(r[0] for r in records.select(F.explode("names")).distinct().collect())  # as many as the files have columns

    def value(name):
        text = F.btrim(named_value(name), F.lit(" \t"))
        return F.when((text != "") & (text != "NaN"), text)

    columns, taken = {}, {"file_id", "record"}  # names that differ only in case cannot stand in one table
    for name in names:
        columns[name] = next(n for k in itertools.count(1) if (n := name if k == 1 else f"{name}_{k}").lower() not in taken)
        taken.add(columns[name].lower())
    wide = records.select("file_id", "record", *[value(F.lit(name)).alias(column) for name, column in columns.items()])
    typed, numeric = convert_numeric(wide, keep=("file_id", "record"))
    typed.write.mode("overwrite").parquet(out or job_path(spark, "converted_archive"))

    chosen = spark.createDataFrame([(n, numeric[columns[n]]) for n in names], "column_name string, numeric boolean")
    cells = records.withColumn("column_name", F.explode(F.array_distinct("names"))).select(
        "file_id", "record", "column_name", value(c("column_name")).alias("text"))
    return cells.join(F.broadcast(chosen), "column_name").select(  # one row per column
        "file_id", "record", "column_name", F.when(c("numeric"), c("text")).try_cast("double").alias("number"),
        F.when(~c("numeric"), c("text")).alias("text"))


def clean_points(spark: SparkSession, tables: str, keep=()) -> DataFrame:
    """Clean fixes with coordinates zeroed: the input of every trajectory job."""
    return tj.prepared_points(data_fixes(spark, tables), keep=keep)


def step_table(spark: SparkSession, tables: str, *, spherical: bool = False, plates=None) -> DataFrame:
    """The step table of all taxis, or of ``plates``, chosen before anything is shuffled.

    The session setting ``spark.pathframe.maxChunkRows`` bounds the points of a taxi that one task orders.
    """
    points = clean_points(spark, tables)
    if plates is not None:
        points = points.where(F.col("plate").isin(*plates))
    most = spark.conf.get("spark.pathframe.maxChunkRows", None)
    return tj.steps(points, spherical=spherical, max_chunk_rows=int(most) if most else None)


def point_table(spark: SparkSession, tables: str, *, spherical: bool = False) -> DataFrame:
    """One row per clean point with run, step and motion (copies expanded)."""
    return tj.point_steps(step_table(spark, tables, spherical=spherical))


# ---------------------------------------------------------------- cleaning

def clean_fixes_job(spark: SparkSession, tables: str, out: str | None = None) -> DataFrame:
    """Write the clean point table partitioned by date and return it as read back."""
    clean = cl.clean_fixes(data_fixes(spark, tables))
    out = out or job_path(spark, "clean_fixes")
    write_by_date(clean, out, ("plate", "time"))
    return read_by_date(spark, out, clean.schema, clean.columns)


def deduplicate_fixes(spark: SparkSession, tables: str, out: str | None = None) -> DataFrame:
    """Write each clean fix once, with how often and when it was received.

    Trackers send the same fix again, maybe into a later file; rows equal in
    taxi, time, position and status are one fix.  It keeps the file of its
    first arrival.
    """
    clean = cl.clean_fixes(data_fixes(spark, tables), keep=("file_name", "received_at"))
    fixes = clean.groupBy("date", "plate", "time", "longitude", "latitude", "status").agg(
        F.count(F.lit(1)).alias("n_received"),
        F.min("received_at").alias("first_received"), F.max("received_at").alias("last_received"),
        F.min(F.struct("received_at", "file_name"))["file_name"].alias("file_name"))
    out = out or job_path(spark, "deduplicated_fixes")
    write_by_date(fixes, out, ("plate", "time"))
    return read_by_date(spark, out, fixes.schema, [c for c in fixes.columns if c != "date"])


def drop_incomplete_fixes(spark: SparkSession, tables: str) -> DataFrame:
    return cl.drop_incomplete(raw_fixes(spark, tables))


def drop_zero_latitude(spark: SparkSession, tables: str) -> DataFrame:
    return cl.drop_zero_latitude(raw_fixes(spark, tables))


def zero_out_of_range_coordinates(spark: SparkSession, tables: str) -> DataFrame:
    return clean_points(spark, tables, keep=("file_name",))


def parse_fix_times(spark: SparkSession, tables: str) -> DataFrame:
    times = raw_fixes(spark, tables).select("time").distinct()
    parsed = parse_fix_time(F.col("time"))
    return times.select("time", parsed.alias("parsed"), F.to_date(parsed).alias("date"))


def numeric_column_check(spark: SparkSession, tables: str) -> DataFrame:
    return cl.numeric_columns(spark.read.parquet(f"{tables}/taxi_fixes.parquet"))


def load_audit(spark: SparkSession, tables: str) -> DataFrame:
    """Rows read, kept, dropped and with bad times per data file of the listing."""
    listing = data_files(spark.read.parquet(f"{tables}/landing_files.parquet")).select("path")
    raw = raw_fixes(spark, tables)
    bad_time = F.col("time").isNotNull() & parse_fix_time(F.col("time")).isNull()
    counts = raw.groupBy(F.col("file_name").alias("path")).agg(
        F.count(F.lit(1)).alias("rows_read"),
        F.count_if(cl.is_clean()).alias("rows_kept"),
        F.count_if(bad_time).alias("bad_time"))
    j = listing.join(counts, "path", "left")

    def z(n):
        return F.coalesce(F.col(n), F.lit(0)).cast("long")

    return j.select("path", z("rows_read").alias("rows_read"), z("rows_kept").alias("rows_kept"),
                    (z("rows_read") - z("rows_kept")).alias("rows_dropped"),
                    z("bad_time").alias("bad_time"))


def cleaning_breakdown(spark: SparkSession, tables: str) -> DataFrame:
    raw = raw_fixes(spark, tables)
    return (raw.groupBy("file_name", cl.drop_reason().alias("reason"))
            .agg(F.count(F.lit(1)).alias("n_rows")))


def repeated_fix_keys(spark: SparkSession, tables: str) -> DataFrame:
    clean = cl.clean_fixes(data_fixes(spark, tables))
    g = clean.groupBy("plate", "time").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_distinct("longitude", "latitude", "status").alias("n_versions"),
        F.count_distinct("file_name").alias("n_files"))
    return g.where(F.col("n_rows") > 1)


def arrival_lag_by_file(spark: SparkSession, tables: str) -> DataFrame:
    raw = raw_fixes(spark, tables)
    t = parse_fix_time(F.col("time"))
    x = raw.select("file_name", t.alias("t"), "received_at").where(F.col("t").isNotNull())
    x = x.withColumn("lag", seconds_between(F.col("t"), F.col("received_at")))
    file_day = F.try_to_date(F.regexp_extract("file_name", r"([0-9]{4}_[0-9]{2}_[0-9]{2})\.csv$", 1),
                             "yyyy_MM_dd")
    stats = x.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_if(F.col("lag") > 3600).alias("n_late"),
        F.count_if(F.to_date("t") < file_day).alias("n_earlier_day"),
        F.max("lag").alias("max_lag"))
    median = exact_quantile(x, ["file_name"], "lag", 0.5, out="median_lag")
    return stats.join(median, "file_name")


def occupancy_by_hour(spark: SparkSession, tables: str) -> DataFrame:
    clean = cl.clean_fixes(data_fixes(spark, tables))
    g = clean.groupBy(F.hour("time").alias("hour")).agg(
        F.count(F.lit(1)).alias("n_fixes"),
        F.count_if(F.col("status") == 1).alias("occupied"),
        F.count_distinct("plate").alias("n_taxis"))
    return g.select("hour", "n_fixes", "occupied",
                    (F.col("occupied") / F.col("n_fixes")).alias("occupied_share"), "n_taxis")


def busiest_taxis_per_day(spark: SparkSession, tables: str, k: int = 3) -> DataFrame:
    clean = cl.clean_fixes(data_fixes(spark, tables))
    per = clean.groupBy("date", "plate").agg(F.count(F.lit(1)).alias("n_fixes"))
    w = Window.partitionBy("date").orderBy(F.desc("n_fixes"), "plate")
    day = Window.partitionBy("date")
    ranked = per.withColumns({"rank": F.row_number().over(w),
                              "share": F.col("n_fixes") / F.sum("n_fixes").over(day)})
    return ranked.where(F.col("rank") <= k).select(
        "date", F.col("rank").cast("int"), "plate", "n_fixes", "share")


def approx_distinct_taxis_per_day(spark: SparkSession, tables: str) -> DataFrame:
    clean = cl.clean_fixes(data_fixes(spark, tables))
    return clean.groupBy("date").agg(
        F.count(F.lit(1)).alias("n_fixes"),
        F.greatest(F.approx_count_distinct("plate", rsd=0.02), F.lit(1)).cast("long").alias("n_taxis"))


def time_of_day_features(spark: SparkSession, tables: str) -> DataFrame:
    times = cl.clean_fixes(data_fixes(spark, tables)).select("time").distinct()
    t = F.col("time")
    return times.select("time", seconds_since_midnight(t).alias("seconds_since_midnight"),
                        day_fraction(t).alias("day_fraction"),
                        sin_time(t).alias("sin_time"), cos_time(t).alias("cos_time"))


# ---------------------------------------------------------------- trajectories

def segment_status_runs(spark: SparkSession, tables: str) -> DataFrame:
    pts = point_table(spark, tables)
    return pts.select("plate", "date", "run", "time", "longitude", "latitude", "status")


def order_points(spark: SparkSession, tables: str) -> DataFrame:
    pts = point_table(spark, tables)
    return pts.select(*POINT_KEY, "time", "longitude", "latitude", "status")


def step_distance(spark: SparkSession, tables: str) -> DataFrame:
    return point_table(spark, tables).select(*POINT_KEY, "distance")


def spherical_step_distance(spark: SparkSession, tables: str) -> DataFrame:
    return point_table(spark, tables, spherical=True).select(*POINT_KEY, "distance")


def step_motion(spark: SparkSession, tables: str) -> DataFrame:
    return point_table(spark, tables).select(*POINT_KEY, "duration", "speed")


def trajectory_summary(spark: SparkSession, tables: str) -> DataFrame:
    s = tj.summary(step_table(spark, tables))
    return s.select(*TRAJECTORY_KEY, "status", "n_points", "total_distance", "average_speed")


def trajectory_extent(spark: SparkSession, tables: str) -> DataFrame:
    s = tj.summary(step_table(spark, tables), extent=True)
    return s.select(*TRAJECTORY_KEY, "start_time", "end_time",
                    F.timestamp_diff("SECOND", "start_time", "end_time").cast("long")
                    .alias("duration_seconds"),
                    "min_longitude", "max_longitude", "min_latitude", "max_latitude")


def daily_taxi_summary(spark: SparkSession, tables: str) -> DataFrame:
    s = tj.summary(step_table(spark, tables), extent=True)
    d = s.groupBy("plate", "date").agg(
        F.sum("n_points").cast("long").alias("n_points"),
        F.count(F.lit(1)).alias("n_trajectories"),
        F.count_if(F.col("status") == 1).alias("n_occupied"),
        (F.sum("total_distance") / 1000.0).alias("distance_km"),
        F.min("start_time").alias("first_time"),
        F.max("end_time").alias("last_time"))
    return d.withColumn("active_seconds",
                        F.timestamp_diff("SECOND", "first_time", "last_time").cast("long"))


def implausible_steps(spark: SparkSession, tables: str, max_speed: float = 70.0) -> DataFrame:
    st = step_table(spark, tables)
    return st.groupBy("plate").agg(
        F.sum("copies").cast("long").alias("n_steps"),
        F.count_if(F.col("speed") > max_speed).alias("n_implausible"),
        F.max("speed").alias("max_speed"),
        F.max("distance").alias("max_distance"))


def trajectory_gaps(spark: SparkSession, tables: str, min_seconds: float = 600) -> DataFrame:
    """Silences of more than ``min_seconds`` between consecutive fixes of a taxi and day.

    ``run`` is the trajectory of the fix before the gap; ``same_run`` tells
    whether the fix after belongs to it too, so that one trajectory spans the gap.
    """
    c = F.col
    cols = [*DAY_KEY, *POINT_ORDER]
    points = collapse_copies(clean_points(spark, tables).select(*cols), cols)
    x = run_scan(points, DAY_KEY, POINT_ORDER, carry=("time",), before_run=("time",))
    same = c("prev_time").isNotNull()
    return x.select(
        *DAY_KEY, c("before_time").alias("gap_start"), c("time").alias("gap_end"),
        F.timestamp_diff("SECOND", "before_time", "time").cast("long").alias("gap_seconds"),
        (c("run") - F.when(same, 0).otherwise(1)).cast("long").alias("run"), same.alias("same_run"),
    ).where(c("gap_seconds") > min_seconds)


def stitched_points(spark: SparkSession, tables: str) -> DataFrame:
    """Every clean point with the globally stitched trajectory_id."""
    st = materialize(step_table(spark, tables))
    runs = tj.summary(st).select("plate", "date", "run", "status")
    offs = stitched_offsets(runs)
    pts = tj.point_steps(st).join(offs, ["plate", "date"])
    return pts.withColumn("trajectory_id", F.col("offset") + F.col("run")).drop("offset")


def stitched_trajectory_ids(spark: SparkSession, tables: str) -> DataFrame:
    return stitched_points(spark, tables).select(
        "plate", "date", "time", "longitude", "latitude", "status", "trajectory_id")


def trajectory_labels(spark: SparkSession, tables: str) -> DataFrame:
    pts = stitched_points(spark, tables)
    first = F.struct("plate", "date", "time", "longitude", "latitude", "status")
    return pts.groupBy("trajectory_id").agg(
        F.min_by("plate", first).alias("label"),
        F.count(F.lit(1)).alias("n_points"),
        F.count_distinct("plate").alias("n_plates"),
        F.min("time").alias("first_time"),
        F.max("time").alias("last_time"))


# ---------------------------------------------------------------- features

def unscaled_points(spark: SparkSession, tables: str, plates=None) -> DataFrame:
    """Every point (of ``plates`` if given) with motion and its trajectory's aggregates, unscaled.

    The step table feeds both the points and the aggregates joined back, so
    it is materialised once.
    """
    st = materialize(step_table(spark, tables, plates=plates))
    return tj.with_aggregates(tj.point_steps(st), tj.summary(st))


def attach_trajectory_aggregates(spark: SparkSession, tables: str) -> DataFrame:
    return unscaled_points(spark, tables).select(
        *POINT_KEY, "distance", "speed", "total_distance", "average_speed")


def fit_scaler_bounds(spark: SparkSession, tables: str, out: str | None = None) -> DataFrame:
    """Fit the scaler over all points and store it as a one-row table."""
    bounds = fit_bounds(unscaled_points(spark, tables))
    out = out or job_path(spark, "scaler_bounds")
    bounds.write.mode("overwrite").parquet(out)
    return spark.read.schema(bounds.schema).parquet(out)


def apply_stored_scaler(spark: SparkSession, tables: str, model_id: str = "gru_small_v2") -> DataFrame:
    from ..sources.models import load_model
    m = load_model(spark.read.parquet(f"{tables}/model_params.parquet"), model_id)
    pts = apply_stored_bounds(unscaled_points(spark, tables), m.scaler_min, m.scaler_max)
    return pts.select(*POINT_KEY, "longitude", "latitude", "status", "distance", "speed",
                      "total_distance", "average_speed")


FEATURE_TABLE_COLUMNS = (*POINT_KEY, *FEATURES)


def feature_table(spark: SparkSession, tables: str) -> DataFrame:
    """Scaled nine-feature point table; the unscaled table is persisted because
    the bounds and the scaled rows both read it."""
    pts = unscaled_points(spark, tables).select(
        *POINT_KEY, "time", "longitude", "latitude", "status", "distance", "speed",
        "total_distance", "average_speed").persist(StorageLevel.MEMORY_AND_DISK)
    return tj.scaled_features(pts).select(*FEATURE_TABLE_COLUMNS)


def export_feature_table(spark: SparkSession, tables: str, out: str | None = None) -> DataFrame:
    """Write the feature table with one folder per date and return it read back.

    Keys and step are stored because file order carries no meaning; a rerun
    to the same place replaces the earlier copy, and a filter on one date
    lists only that date's folder.
    """
    ft = feature_table(spark, tables)
    out = out or job_path(spark, "feature_table", fresh=False)
    write_by_date(ft, out, ("plate", "run", "step"))
    return read_by_date(spark, out, ft.schema, ft.columns)


def feature_vectors(spark: SparkSession, tables: str) -> DataFrame:
    ft = feature_table(spark, tables)
    return ft.select(*POINT_KEY, feature_vector().alias("vector"))


# ---------------------------------------------------------------- lengths

def trajectory_lengths(spark: SparkSession, tables: str) -> DataFrame:
    s = tj.summary(step_table(spark, tables))
    return s.select(*TRAJECTORY_KEY, F.col("n_points").alias("length"))


def length_cap_job(spark: SparkSession, tables: str) -> DataFrame:
    return length_cap(trajectory_lengths(spark, tables))


def length_profile(spark: SparkSession, tables: str) -> DataFrame:
    L = F.col("length")
    return trajectory_lengths(spark, tables).agg(
        F.count(F.lit(1)).alias("n"), F.avg(L).alias("mean"), F.stddev_samp(L).alias("std"),
        F.min(L).alias("min"),
        F.percentile(L, F.lit(0.25)).alias("q1"), F.percentile(L, F.lit(0.5)).alias("median"),
        F.percentile(L, F.lit(0.75)).alias("q3"), F.max(L).alias("max"))


def length_histogram(spark: SparkSession, tables: str) -> DataFrame:
    return trajectory_lengths(spark, tables).groupBy("length").agg(
        F.count(F.lit(1)).alias("n_trajectories"))


def approx_length_quantiles(spark: SparkSession, tables: str, accuracy: int = 10000) -> DataFrame:
    """Rank error at most 1/accuracy, from a mergeable sketch in one pass."""
    L = F.col("length")
    q = F.percentile_approx(L, [0.25, 0.5, 0.75, 0.95], accuracy)
    r = trajectory_lengths(spark, tables).agg(F.count(F.lit(1)).alias("n"), q.alias("q"))
    return r.select("n", *[F.col("q")[i].cast("long").alias(n)
                           for i, n in enumerate(("q25", "q50", "q75", "q95"))])


# ---------------------------------------------------------------- sequences

def sequence_table(spark: SparkSession, tables: str, out: str | None = None) -> DataFrame:
    """Sequences with the cap fitted on all trajectories; the cap is stored beside them."""
    features = feature_table(spark, tables)
    out = out or job_path(spark, "sequence_table")
    cap = length_cap(lengths(features))
    cap.write.mode("overwrite").parquet(f"{out}/cap")
    seq = tj.capped_sequences(features, spark.read.schema(cap.schema).parquet(f"{out}/cap"))
    seq.write.mode("overwrite").parquet(f"{out}/sequences")
    return spark.read.schema(seq.schema).parquet(f"{out}/sequences")


# ---------------------------------------------------------------- sampling

def train_test_split(spark: SparkSession, tables: str, seed: int = 42) -> DataFrame:
    s = tj.summary(step_table(spark, tables))
    return s.select(*TRAJECTORY_KEY, split_of(seed).alias("split"))


def row_train_test_split(spark: SparkSession, tables: str, seed: int = 42) -> DataFrame:
    pts = point_table(spark, tables)
    return pts.select(*POINT_KEY, split_of(seed, POINT_KEY).alias("split"))


def test_split_points(spark: SparkSession, tables: str, seed: int = 42) -> DataFrame:
    """Points of test trajectories; membership is a hash of the key, so no join."""
    pts = unscaled_points(spark, tables).where(split_of(seed) == "test")
    return pts.select(*POINT_KEY, "distance", "speed", "total_distance", "average_speed")


def listed_trajectory_points(fixes: DataFrame, listed: DataFrame) -> DataFrame:
    """All points of the trajectories whose keys (plate, date, run) are in ``listed``, numbered as in ``order_points``.

    ``fixes`` are clean points.  Runs can only be numbered over whole days, so
    the days of the listed taxis are picked out first, before anything is
    shuffled if the list is small, and the runs afterwards.  A key listed
    twice gives its points once, an unknown one none.
    """
    days = fixes.join(listed.select(*DAY_KEY).distinct(), list(DAY_KEY), "left_semi")
    points = tj.point_steps(tj.steps(days)).join(listed.select(*TRAJECTORY_KEY), list(TRAJECTORY_KEY), "left_semi")
    return points.select(*POINT_KEY, "time", "longitude", "latitude", "status")


def training_keys(spark: SparkSession, tables: str, labels=LABELLED_PLATES, seed: int = 42) -> DataFrame:
    s = tj.summary(step_table(spark, tables))
    return s.where(F.col("plate").isin(*labels) & (split_of(seed) == "train")).select(*TRAJECTORY_KEY)


def assign_minibatches(spark: SparkSession, tables: str, shards: int = 4, batch_size: int = 32,
                       epoch: int = 0, seed: int = 42) -> DataFrame:
    return assign_batches(training_keys(spark, tables, seed=seed), shards=shards,
                          batch_size=batch_size, epoch=epoch, seed=seed)


def pad_batches(spark: SparkSession, tables: str, shards: int = 4, batch_size: int = 32,
                epoch: int = 0, seed: int = 42) -> DataFrame:
    batches = assign_minibatches(spark, tables, shards, batch_size, epoch, seed)
    seq = sequence_table(spark, tables)
    j = batches.join(seq.select(*TRAJECTORY_KEY, "length", "features"), list(TRAJECTORY_KEY))
    # A batch holds at most batch_size rows, so this window is small per group.
    j = j.withColumn("width", F.max("length").over(Window.partitionBy("shard", "batch_id")))
    return pad(j).select(*TRAJECTORY_KEY, "shard", "batch_id", "length", "width", "padded")


def driver_feature_profile(spark: SparkSession, tables: str, labels=LABELLED_PLATES) -> DataFrame:
    """Per labelled driver: trajectories, points and the spread of unscaled features.

    Shows whether the drivers differ in where and how they drive before a
    classifier is trained on them.
    """
    pts = unscaled_points(spark, tables, labels)
    aggs = [F.count_distinct("date", "run").alias("n_trajectories"),
            F.count(F.lit(1)).alias("n_points"),
            F.avg(F.col("status").cast("double")).alias("occupied_share")]
    for f in ("longitude", "latitude", "distance", "speed"):
        aggs += [F.avg(f).alias(f"{f}_mean"), F.stddev_samp(f).alias(f"{f}_std")]
    return pts.groupBy("plate").agg(*aggs)
