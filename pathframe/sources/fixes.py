"""Readers for raw fixes: the landed fix table and folders of daily CSV files."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..session import job_path

# Columns of a daily fix file, as the trackers write them.  Status is read
# as a double because the files hold 1.0 / 0.0; time stays text so that bad
# values can be counted instead of failing the read.
CSV_SCHEMA = T.StructType([
    T.StructField("plate", T.LongType()),
    T.StructField("longitude", T.DoubleType()),
    T.StructField("latitude", T.DoubleType()),
    T.StructField("time", T.StringType()),
    T.StructField("status", T.DoubleType()),
])

# The landed fix table: file rows plus the file they came in and arrival time.
FIX_TABLE_SCHEMA = T.StructType(CSV_SCHEMA.fields + [
    T.StructField("file_name", T.StringType()),
    T.StructField("received_at", T.TimestampNTZType()),
])

DATA_FILE_SUFFIX = ".csv"


#: A record and a field of CSV text: runs of plain characters and quoted parts.
_RECORD = r'(?:[^"\n]++|"[^"]*+")++'
_FIELD = r'((?:[^",]++|"[^"]*+")*+),'
_NUMBER = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\z"


def read_fix_table(spark: SparkSession, path: str) -> DataFrame:
    """The landed fix table (parquet), every row of it."""
    return spark.read.schema(FIX_TABLE_SCHEMA).parquet(path)


def csv_records(files: DataFrame, content: str = "content") -> DataFrame:
    """One row per record of each CSV text: its number ``record``, and the arrays ``names`` and ``values``.

    The first line names the columns.  Blank lines give no row and do not
    count; numbers start at 1.  Other columns of ``files`` stay.  A text is
    split by the task that holds it, so files should be of a daily file's size.
    """
    c = F.col
    fields = lambda record: F.transform(
        F.regexp_extract_all(F.concat(F.rtrim(record, F.lit("\r")), F.lit(",")), F.lit(_FIELD), F.lit(1)),
        lambda x: F.replace(F.regexp_replace(x, '^[ \t]*"|"[ \t]*$', ""), F.lit('""'), F.lit('"')))
    kept = [n for n in files.columns if n != content]
    x = files.select(*kept, F.regexp_extract_all(content, F.lit(_RECORD), F.lit(0)).alias("__records"))
    rest = F.filter(F.slice("__records", 2, F.greatest(F.size("__records") - 1, F.lit(0))), lambda r: r.rlike(r"\S"))
    x = x.select(*kept, fields(F.get("__records", F.lit(0))).alias("names"), F.posexplode(rest).alias("record", "__text"))
    return x.select(*kept, (c("record") + 1).cast("long").alias("record"), "names", fields(c("__text")).alias("values"))


def named_value(name: Column) -> Column:
    """A record's text in the first column of that name; null if its file has none or its line is too short."""
    return F.get("values", F.array_position("names", name).cast("int") - 1)


def parse_fix_files(files: DataFrame, content: str = "content") -> DataFrame:
    """One row per record of each CSV text, with the columns that its own first line names.

    Adds plate, longitude, latitude, time (as text) and status to the other
    columns of ``files``.  Other named columns are ignored.  Absent columns,
    short lines, empty text and unreadable numbers give null; see ``csv_records``.
    """
    return csv_records(files, content).select(
        *[n for n in files.columns if n != content], *_typed(lambda name: named_value(F.lit(name))))


def _typed(text) -> list[Column]:
    """The five fix columns from their text, which ``text`` gives for a column name."""
    value = lambda name: F.btrim(text(name), F.lit(" \t"))
    number = lambda name: F.when(value(name).rlike(_NUMBER), value(name).try_cast("double"))
    whole = F.when(number("plate") == F.floor(number("plate")), value("plate").try_cast("decimal(38,6)").try_cast("long"))
    return [whole.alias("plate"), number("longitude").alias("longitude"), number("latitude").alias("latitude"),
            F.nullif(value("time"), F.lit("")).alias("time"), number("status").alias("status")]


#: How fix files are written: quoted parts double their quotes, and blanks around a value don't count.
_CSV = {"escape": '"', "ignoreLeadingWhiteSpace": "true", "ignoreTrailingWhiteSpace": "true"}


def read_fix_files(spark: SparkSession, folder: str, *, recursive: bool = True) -> DataFrame:
    """Every ``*.csv`` file under ``folder`` as raw fixes, whatever the order of its columns.

    Spark's CSV reader splits large files among tasks; only a file in which a
    quoted value spans lines is read by a single one.  Values count as in
    :func:`parse_fix_files`.  Each file is read twice, the first time for the
    line that names its columns.  Other files in the folder (notes, partial
    uploads, backups) are ignored.  ``file_name`` is the path relative to ``folder``.
    """
    c = F.col
    found = {"pathGlobFilter": "*" + DATA_FILE_SUFFIX, "recursiveFileLookup": str(recursive).lower()}
    path = c("_metadata.file_path").alias("path")
    lines = spark.read.options(**found).text(folder).select("value", path, c("_metadata.file_block_start").alias("start"))
    lines = lines.withColumn("at", F.when((c("start") == 0) & (F.trim("value") != ""), F.monotonically_increasing_id()))
    # One row per file, written so that Spark knows its size and can broadcast it while it is small.
    written = job_path(spark, "csv_headers")
    lines.groupBy("path").agg(
        F.min_by("value", "at").alias("header"), F.bool_or(F.regexp_count("value", F.lit('"')) % 2 == 1).alias("spans")
    ).write.parquet(written)
    files = spark.read.schema("path string, header string, spans boolean").parquet(written)
    size = files.agg(F.max(F.size(F.split("header", ","))).alias("width"), F.bool_or("spans").alias("spans")).first()
    columns = [f"_c{k}" for k in range(size.width or 1)]
    schema = ", ".join(f"{n} string" for n in columns)
    parsed = F.from_csv("header", schema, _CSV)
    names = F.array(*[parsed[n] for n in columns])
    headers = files.where("not spans").select(
        "path", *[(F.array_position(names, n).cast("int") - 1).alias(f"{n}_at") for n in CSV_SCHEMA.names])
    rows = spark.read.schema(schema).options(header="true", **found, **_CSV).csv(folder)
    rows = rows.select(F.array(*columns).alias("values"), path).join(headers, "path")
    rows = rows.select(*_typed(lambda name: F.get("values", c(f"{name}_at"))), "path")
    if size.spans:
        whole = spark.read.options(**found).text(folder, wholetext=True).select(path, c("value").alias("content"))
        rows = rows.unionByName(parse_fix_files(whole.join(files.where("spans").select("path"), "path")))
    root = folder.rstrip("/").split("://")[-1].lstrip("/")
    return rows.select(*CSV_SCHEMA.names, F.regexp_replace("path", r"^.*?" + _quote(root) + "/", "").alias("file_name"))


def _quote(text: str) -> str:
    import re
    return re.escape(text)


def list_data_files(spark: SparkSession, folder: str) -> DataFrame:
    """Paths (relative to ``folder``) and sizes of the ``*.csv`` files in it.

    Listing through ``binaryFile`` with content left unread is distributed
    and sees files that hold no rows.
    """
    df = (spark.read.format("binaryFile")
          .options(pathGlobFilter="*" + DATA_FILE_SUFFIX, recursiveFileLookup="true")
          .load(folder)
          .select("path", "length", "modificationTime"))
    root = folder.rstrip("/").split("://")[-1].lstrip("/")
    return df.select(
        F.regexp_replace("path", r"^.*?" + _quote(root) + "/", "").alias("path"),
        F.col("length").alias("size_bytes"),
        F.col("modificationTime").cast("timestamp_ntz").alias("modified_at"))


def data_files(listing: DataFrame) -> DataFrame:
    """Rows of a landing listing that are data files (case-sensitive ``.csv``)."""
    return listing.where(F.col("path").endswith(DATA_FILE_SUFFIX))


def union_fix_tables(*tables: DataFrame) -> DataFrame:
    """Stack fix tables by column name, keeping duplicates.

    A column missing from one table is null in its rows, so those rows fail
    the completeness rule when cleaned.
    """
    out = tables[0]
    for t in tables[1:]:
        out = out.unionByName(t, allowMissingColumns=True)
    return out
