"""Reading a folder of daily CSV files and listing it."""

from pyspark.sql import functions as F

from pathframe.operators.clean import clean_fixes
from pathframe.sources.fixes import list_data_files, read_fix_files


def test_csv_folder(spark, tmp_path):
    # A landing folder made up for the test, with a header-only file and non-data files.
    d = tmp_path / "landing" / "depot_00001"
    d.mkdir(parents=True)
    (d / "2016_10_18.csv").write_text(
        "plate,longitude,latitude,time,status\n"
        "1,114.0,22.5,2016-10-18 00:00:06,1.0\n"
        "1,114.1,22.6,2016-10-18 00:00:16,0.0\n"
        "2,abc,22.6,2016-10-18 00:00:16,0.0\n")
    (d / "2016_12_17.csv").write_text("plate,longitude,latitude,time,status\n")
    (d / "README.txt").write_text("not data\n")
    (d / "2016_10_19.csv.part").write_text("plate,longitude,latitude,time,status\n9,1,1,x,1\n")
    folder = str(tmp_path / "landing")
    raw = read_fix_files(spark, folder)
    rows = raw.orderBy("plate", "time").collect()
    assert len(rows) == 3
    assert {r["file_name"] for r in rows} == {"depot_00001/2016_10_18.csv"}
    assert rows[2]["longitude"] is None
    assert clean_fixes(raw).count() == 2
    listing = {r["path"]: r["size_bytes"] for r in list_data_files(spark, folder).collect()}
    assert set(listing) == {"depot_00001/2016_10_18.csv", "depot_00001/2016_12_17.csv"}


def test_empty_folder_listing(spark, tmp_path):
    d = tmp_path / "empty"
    d.mkdir()
    (d / "x.csv").write_text("plate,longitude,latitude,time,status\n")
    assert read_fix_files(spark, str(d)).where(F.col("plate").isNotNull()).count() == 0


def test_date_partitioned_round_trip(spark, tmp_path):
    import datetime as dt

    from pathframe.sources.tables import read_by_date, write_by_date
    rows = [(p, dt.date(2016, 7, 1 + d), s, float(p * s)) for p in range(3) for d in range(4) for s in range(5)]
    df = spark.createDataFrame(rows, "plate long, date date, step int, x double")
    path = str(tmp_path / "t")
    write_by_date(df, path, ("plate", "step"))
    write_by_date(df, path, ("plate", "step"))
    back = read_by_date(spark, path, df.schema, df.columns)
    assert back.exceptAll(df).count() == 0 and df.exceptAll(back).count() == 0
    one = read_by_date(spark, path, df.schema, df.columns, "2016-07-02")
    assert one.count() == 15
    plan = one._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(date" in plan


def test_columns_are_found_by_each_files_header(spark, tmp_path):
    # Files made up for the test: reordered, quoted and missing columns, CRLF, blank and short lines.
    (tmp_path / "a.csv").write_bytes(
        b'time,latitude,extra,longitude,status,plate\r\n"2016-10-18 00:00:06",22.5,"x, ""y""\n",114.0,1.0,2.0\r\n'
        b" \t\r\n2016-10-18 00:00:07, 2.25e1 ,,NaN\r\n")
    (tmp_path / "b.csv").write_text("plate,longitude,latitude,time\n3,1f,0.5,,9\n2.5,-.5,x,t")
    got = sorted((tuple(r) for r in read_fix_files(spark, str(tmp_path)).collect()), key=str)
    assert got == sorted([
        (2, 114.0, 22.5, "2016-10-18 00:00:06", 1.0, "a.csv"), (None, None, 22.5, "2016-10-18 00:00:07", None, "a.csv"),
        (3, None, 0.5, None, None, "b.csv"), (None, -0.5, None, "t", None, "b.csv")], key=str)


def test_final_line_break_is_not_a_time(spark):
    from pathframe.functions.times import parse_fix_time
    rows = spark.createDataFrame([("2016-10-18 00:00:06\n",), (" 2016-10-18 00:00:06\t",)], "t string")
    assert [r.t is None for r in rows.select(parse_fix_time(F.col("t")).alias("t")).collect()] == [True, False]


def test_large_files_are_read_by_several_tasks_with_the_same_rows(spark, tmp_path, data_dir):
    from pathframe.sources.fixes import parse_fix_files

    archive = spark.read.parquet(f"{data_dir}/sf0.01/archive_files.parquet").where("path like '%.csv'")
    folder = tmp_path / "archive"
    for r in archive.collect():
        (folder / r.path).parent.mkdir(parents=True, exist_ok=True)
        (folder / r.path).write_bytes(r.content.encode())
    want = parse_fix_files(archive.select("content", F.col("path").alias("file_name")))
    # One more file, made up for the test, that is larger than a split.
    lines = [f"{k % 9},2016-10-18 00:00:{k % 60:02d},114.{k:05d},22.5,1.0" for k in range(20000)]
    (folder / "large.csv").write_text("\n".join(["plate,time,longitude,latitude,status", *lines]))
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "64k")
    try:
        found = read_fix_files(spark, str(folder))
        large = found.where("file_name = 'large.csv'")
        assert large.select(F.spark_partition_id()).distinct().count() > 5
        assert large.count() == large.distinct().count() == 20000
        small = found.where("file_name != 'large.csv'").select(*want.columns)
        assert small.count() == want.count() and small.exceptAll(want).count() == 0
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
