"""Cleaning rules for raw GPS fixes.

Raw fixes carry nulls, NaN coordinates, latitude 0 (the tracker's mark for
"no position"), out-of-range coordinates and unparsable times.  The rules
here are plain column predicates, so Catalyst pushes the null checks into
the scan and fuses the rest into one generated stage.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.times import parse_fix_time

REQUIRED = ("plate", "longitude", "latitude", "time", "status")


def is_complete(df: DataFrame, columns=None) -> Column:
    """No null in the given columns (default all) and no NaN coordinate."""
    columns = list(columns or df.columns)
    cond = F.lit(True)
    for name in columns:
        cond = cond & F.col(name).isNotNull()
    for name in ("longitude", "latitude"):
        if name in columns:
            cond = cond & ~F.isnan(F.col(name))
    return cond


def drop_incomplete(df: DataFrame, columns=None) -> DataFrame:
    """Keep rows without a null in any column and without NaN coordinates."""
    return df.where(is_complete(df, columns))


def drop_zero_latitude(df: DataFrame, latitude: str = "latitude") -> DataFrame:
    """Drop rows whose latitude equals 0 (0.0 and -0.0); null and NaN stay."""
    lat = F.col(latitude)
    return df.where(lat.isNull() | F.isnan(lat) | (lat != 0))


def drop_reason(time: str = "time") -> Column:
    """The first rule a raw fix fails, or ``kept``."""
    nulls = F.lit(False)
    for name in REQUIRED:
        nulls = nulls | F.col(name).isNull()
    return (F.when(nulls, F.lit("null_field"))
            .when(F.isnan("longitude") | F.isnan("latitude"), F.lit("nan_coordinate"))
            .when(F.col("latitude") == 0, F.lit("zero_latitude"))
            .when(parse_fix_time(F.col(time)).isNull(), F.lit("bad_time"))
            .otherwise(F.lit("kept")))


def is_clean(time: str = "time") -> Column:
    """Predicate of a usable fix: complete, real position, parsable time."""
    cond = F.lit(True)
    for name in REQUIRED:
        cond = cond & F.col(name).isNotNull()
    return (cond & ~F.isnan("longitude") & ~F.isnan("latitude")
            & (F.col("latitude") != 0) & parse_fix_time(F.col(time)).isNotNull())


def clean_fixes(raw: DataFrame, *, keep=("file_name",)) -> DataFrame:
    """Usable fixes with parsed time, calendar date and integer status.

    Output columns: plate, longitude, latitude, time (TIMESTAMP_NTZ), date,
    status (INT), followed by the ``keep`` columns.  Coordinates are left as
    they are; repeated rows are kept.
    """
    parsed = parse_fix_time(F.col("time"))
    cond = F.lit(True)
    for name in ("plate", "longitude", "latitude", "status"):
        cond = cond & F.col(name).isNotNull()
    cond = cond & ~F.isnan("longitude") & ~F.isnan("latitude") & (F.col("latitude") != 0)
    x = raw.where(cond).select(F.col("plate"), F.col("longitude"), F.col("latitude"),
                               parsed.alias("time"), F.col("status").cast("int").alias("status"),
                               *[F.col(k) for k in keep])
    x = x.where(F.col("time").isNotNull())
    return x.select("plate", "longitude", "latitude", "time", F.to_date("time").alias("date"),
                    "status", *keep)


def zero_out_of_range(df: DataFrame, *, latitude: str = "latitude",
                      longitude: str = "longitude", flag: str | None = None) -> DataFrame:
    """Set latitude outside [-90, 90] and longitude outside [-180, 180] to 0.

    The two are judged independently and values on a bound stay.  With
    ``flag`` set, a boolean column of that name marks rows where a
    coordinate was replaced.
    """
    lat_bad = F.abs(F.col(latitude)) > 90
    lon_bad = F.abs(F.col(longitude)) > 180
    if flag:
        df = df.withColumn(flag, F.coalesce(lat_bad | lon_bad, F.lit(False)))
    return df.withColumns({
        latitude: F.when(lat_bad, F.lit(0.0)).otherwise(F.col(latitude)),
        longitude: F.when(lon_bad, F.lit(0.0)).otherwise(F.col(longitude)),
    })


def numeric_columns(df: DataFrame) -> DataFrame:
    """For each column, whether the column as a whole can be read as numeric.

    Integer and floating columns are numeric; timestamps and other types are
    not; a text column is numeric only when every non-null trimmed value is a
    decimal number.  One aggregate pass checks all text columns at once, and
    nothing is dropped or changed.
    """
    from pyspark.sql.types import NumericType, StringType

    pattern = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"
    text = [f.name for f in df.schema.fields if isinstance(f.dataType, StringType)]
    bad = {}
    if text:
        quoted = [F.col("`" + n.replace("`", "``") + "`") for n in text]
        row = df.agg(*[F.count_if(x.isNotNull() & ~F.trim(x).rlike(pattern)) for x in quoted]).first()
        bad = dict(zip(text, row))
    rows = []
    for f in df.schema.fields:
        if isinstance(f.dataType, NumericType):
            rows.append((f.name, True))
        elif f.name in bad:
            rows.append((f.name, bad[f.name] == 0))
        else:
            rows.append((f.name, False))
    spark = df.sparkSession
    return spark.createDataFrame(rows, "column_name string, numeric boolean")


def convert_numeric(df: DataFrame, keep=()) -> tuple[DataFrame, dict[str, bool]]:
    """``df`` with each text column as DOUBLE if all its values are numbers, and which columns are numeric.

    One pass picks the columns (see ``numeric_columns``); the conversion itself
    is part of whatever reads the result.  Columns in ``keep`` stay as they are.
    """
    chosen = {r["column_name"]: r["numeric"] for r in numeric_columns(df.drop(*keep)).collect()}  # one row per column
    text = [name for name, kind in df.dtypes if kind == "string" and chosen.get(name)]
    quoted = lambda name: F.col("`" + name.replace("`", "``") + "`")
    return df.withColumns({name: F.trim(quoted(name)).cast("double") for name in text}), chosen
