"""Converted archive columns against Python's csv module."""

import csv
import io
import re

import pytest

from pathframe.plans.fixes import convert_numeric_columns

NUMBER = re.compile(r"[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?")

#: Files made up for the test: columns that are numeric in one file only, odd names, short and blank lines, quotes.
MADE_UP = [
    (1, "a/1.csv", 'plate,Plate,note,n.1\r\n1, x ,"a, ""b""",1e3\r\n \t\r\n2.0,,,\r\n3,NaN'),
    (2, "a/2.csv", "note,plate,plate,record\n7,+4.5,zz,1\n\n,.5,1,2\n"),
    (3, "a/3.csv", "plate,empty\n"),
    (4, "a/readme.txt", "plate\nx\n"),
]


def plain(files):
    cells = []
    for file_id, path, content in files:
        if not path.endswith(".csv"):
            continue
        names, *records = [r for r in csv.reader(io.StringIO(content)) if "".join(r).strip(" \t") or len(r) > 1]
        for number, record in enumerate(records, 1):
            for at, name in enumerate(names):
                if names.index(name) == at:
                    text = record[at].strip(" \t") if at < len(record) else ""
                    cells.append((file_id, number, name, None if text in ("", "NaN") else text))
    other = {name for *_, name, text in cells if text is not None and not NUMBER.fullmatch(text)}
    return {(f, r, name, None if name in other or text is None else float(text), text if name in other else None)
            for f, r, name, text in cells}


def test_made_up_files(spark, tmp_path):
    spark.createDataFrame(MADE_UP, "file_id long, path string, content string").write.parquet(f"{tmp_path}/archive_files.parquet")
    rows = convert_numeric_columns(spark, str(tmp_path), f"{tmp_path}/out").collect()
    assert len(rows) == len(set(rows)) and {tuple(r) for r in rows} == plain(MADE_UP)
    kinds = dict(spark.read.parquet(f"{tmp_path}/out").dtypes)
    assert kinds == {"file_id": "bigint", "record": "bigint", "Plate": "string", "plate_2": "double", "note": "string",
                     "n.1": "double", "record_2": "double"}


@pytest.mark.parametrize("folder", ["sf0.01"])
def test_archive_table(spark, data_dir, tmp_path, folder):
    files = [tuple(r) for r in spark.read.parquet(f"{data_dir}/{folder}/archive_files.parquet").select(
        "file_id", "path", "content").collect()]
    rows = convert_numeric_columns(spark, f"{data_dir}/{folder}", f"{tmp_path}/out").collect()
    assert len(rows) == len(set(rows)) and {tuple(r) for r in rows} == plain(files)
