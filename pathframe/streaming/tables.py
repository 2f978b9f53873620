"""A date-partitioned table that a stream appends to and that can be compacted while it is read.

Each micro-batch has a folder of its own, so a replayed one replaces itself.
Compaction rewrites the dates that new batches touched into few files and then
publishes a new version: one small file that names, for each date, the folder
that holds it.  Readers use the latest version and the batches after it, so they
see every row once at any moment, also when a compaction stops half-way.

One process at a time appends or compacts.  Replaced folders stay, for readers
that still use them; ``replaced`` lists them for a clean-up job.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, LongType, StringType, StructField, StructType

from ..sources.tables import read_written

_VERSION = StructType().add("version", LongType()).add("last_batch", LongType()).add("date", DateType()).add("folder", StringType())
_BATCH, _FILE = StructField("batch_id", LongType()), StructField("file", StringType())


@dataclass
class StreamTable:
    """``path`` is the table's folder and ``schema`` its columns, ``date`` among them."""

    spark: SparkSession
    path: str
    schema: StructType

    def _versions(self) -> DataFrame:
        found = read_written(self.spark, f"{self.path}/versions", _VERSION)
        return self.spark.createDataFrame([], _VERSION) if found is None else found

    def _latest(self) -> tuple[int, int, dict]:
        """(version, last batch it includes, folder of each date)."""
        found = self._versions()
        newest = found.agg(F.max("version")).first()[0]
        if newest is None:
            return 0, -1, {}
        rows = found.where(F.col("version") == newest).collect()  # one row per date
        return newest, rows[0]["last_batch"], {r["date"]: r["folder"] for r in rows if r["date"]}

    def append(self, rows: DataFrame, batch_id: int) -> None:
        """Store a micro-batch; one that a compaction has already taken in is left alone."""
        version, last_batch, _ = self._latest()
        if batch_id > last_batch:
            rows.select(*self.schema.names).write.mode("overwrite").partitionBy("date").parquet(
                f"{self.path}/batches={version}/batch_id={batch_id}")

    def read(self, dates: list | None = None) -> DataFrame:
        """All rows, or those of some dates, whose folders alone are then listed."""
        return self._rows(dates).select(*self.schema.names)

    def _rows(self, dates: list | None = None) -> DataFrame:
        """Rows with their file and, for those not compacted yet, their ``batch_id``."""
        version, _, folders = self._latest()
        file = F.col("_metadata.file_path").alias("file")
        new = read_written(self.spark, f"{self.path}/batches={version}", StructType([*self.schema.fields, _BATCH]))
        rows = self.spark.createDataFrame([], StructType([*self.schema.fields, _BATCH, _FILE])) if new is None else (
            new.select(*self.schema.names, "batch_id", file))
        if dates is not None:
            rows = rows.where(F.col("date").isin(dates))
            folders = {d: f for d, f in folders.items() if d in set(dates)}
        if not folders:
            return rows
        merged = self.spark.read.schema(self.schema).option("basePath", self.path).parquet(
            *[f"{self.path}/merged={f}/date={d}" for d, f in sorted(folders.items())])
        return rows.unionByName(merged.select(*self.schema.names, file), allowMissingColumns=True)

    def files(self) -> DataFrame:
        """(date, n_rows, n_files): what a reader of each date opens."""
        return self._rows().groupBy("date").agg(F.count("file").alias("n_rows"), F.count_distinct("file").alias("n_files"))

    def compact(self, rows_per_file: int = 1_000_000) -> bool:
        """Rewrite each date that new batches touched into one file for every ``rows_per_file`` rows begun.

        Never makes more files than there were.  Returns whether there was anything to do.
        """
        version, _, folders = self._latest()
        touched = self._rows().where("batch_id is not null").groupBy("date").agg(F.max("batch_id").alias("last")).collect()
        if not touched:
            return False
        dates = [r["date"] for r in touched]  # one row per date
        rows = self._rows(dates)
        sizes = rows.groupBy("date").agg(F.least(
            F.floor(F.count("file") / rows_per_file) + 1, F.count_distinct("file")).alias("parts"))
        part = F.pmod(F.xxhash64(*[c for c in self.schema.names if c != "date"]), F.col("parts"))
        folder = uuid.uuid4().hex
        (rows.join(F.broadcast(sizes), "date").repartition("date", part).select(*self.schema.names)
         .write.partitionBy("date").parquet(f"{self.path}/merged={folder}"))
        self._publish(version + 1, max(r["last"] for r in touched), folders | dict.fromkeys(dates, folder))
        return True

    def _publish(self, version: int, last_batch: int, folders: dict) -> None:
        """Switch readers to a new version: a single file, which appears whole or not at all."""
        rows = [(version, last_batch, date, folder) for date, folder in folders.items()]
        self.spark.createDataFrame(rows, _VERSION).coalesce(1).write.mode("append").parquet(f"{self.path}/versions")

    def replaced(self) -> DataFrame:
        """(date, folder) of merged dates that newer versions no longer use."""
        newest, _, _ = self._latest()
        used = self._versions().where(F.col("version") == newest).select("date", "folder")
        return self._versions().select("date", "folder").distinct().exceptAll(used)
