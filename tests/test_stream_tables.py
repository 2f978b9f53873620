"""A stream's table keeps its rows through compaction, crashes and replays."""

import datetime as dt

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, LongType, StringType, StructType

from pathframe.streaming.tables import StreamTable

SCHEMA = StructType().add("plate", LongType()).add("note", StringType()).add("date", DateType())


def batch(spark, k):
    """Rows made up for the test: two dates each, one shared by all batches, and a repeated row."""
    rows = [(k, "a", dt.date(2016, 7, 1)), (k, "b", dt.date(2016, 7, 2 + k)), (k, "b", dt.date(2016, 7, 2 + k))]
    return spark.createDataFrame(rows, SCHEMA)


def state(table):
    return sorted((r.plate, r.note, str(r.date)) for r in table.read().collect())


def rows_of(count):
    return sorted(x for k in range(count) for x in [(k, "a", "2016-07-01")] + 2 * [(k, "b", f"2016-07-{2 + k:02d}")])


def test_rows_stay_the_same_through_compaction_and_replay(spark, tmp_path):
    table = StreamTable(spark, str(tmp_path / "t"), SCHEMA)
    assert state(table) == [] and not table.compact()
    for k in range(5):
        table.append(batch(spark, k).repartition(3), k)
    before = {r.date: r.n_files for r in table.files().collect()}
    assert table.compact() and state(table) == rows_of(5)
    assert {r.date: r.n_files for r in table.files().collect()} == dict.fromkeys(before, 1) and max(before.values()) >= 5
    assert not table.compact()
    table.append(batch(spark, 4), 4)  # a replay of a batch that is already merged
    assert state(table) == rows_of(5)
    table.append(batch(spark, 5), 5)
    table.append(batch(spark, 5), 5)
    assert state(table) == rows_of(6)
    assert state(table) == rows_of(6) and table.compact() and state(table) == rows_of(6)
    assert table.read([dt.date(2016, 7, 1)]).count() == 6
    assert [r.date for r in table.replaced().collect()] == [dt.date(2016, 7, 1)]  # other dates were not rewritten


def test_a_crash_before_the_switch_loses_nothing(spark, tmp_path, monkeypatch):
    table = StreamTable(spark, str(tmp_path / "t"), SCHEMA)
    for k in range(3):
        table.append(batch(spark, k), k)
    with monkeypatch.context() as broken:
        broken.setattr(StreamTable, "_publish", lambda *a: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            table.compact()
    assert state(table) == rows_of(3)
    assert table.compact() and state(table) == rows_of(3)


def test_readers_that_started_before_a_compaction_finish(spark, tmp_path):
    table = StreamTable(spark, str(tmp_path / "t"), SCHEMA)
    for k in range(3):
        table.append(batch(spark, k), k)
    reader = table.read()
    table.compact()
    assert reader.count() == table.read().count() == 9


def test_large_dates_get_several_files_but_never_more_than_before(spark, tmp_path):
    table = StreamTable(spark, str(tmp_path / "t"), SCHEMA)
    for k in range(4):
        table.append(spark.range(500).select((F.col("id") + 500 * k).alias("plate"), F.lit("x").alias("note"),
                                             F.lit(dt.date(2016, 7, 1)).alias("date")), k)
    files = table.files().first().n_files
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")  # tasks this small would be joined
    try:
        table.compact(rows_per_file=900)
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    found = table.files().first()
    assert found.n_rows == 2000 and 1 < found.n_files <= min(3, files)
