"""The Estimator/Model pair learns a separable toy task end to end."""

import datetime as dt

import numpy as np
from pyspark.sql import functions as F

from pathframe.classifier import SequenceClassifier, SequenceClassifierModel
from pathframe.sources.fixes import union_fix_tables


def test_fit_and_transform(spark, tmp_path):
    # Two made-up drivers half a degree of longitude apart.
    rng = np.random.default_rng(0)
    rows = []
    for plate in (1, 2):
        for run in range(1, 25):
            for step in range(1, 6):
                lon = 114.0 + (0.5 if plate == 2 else 0.0) + rng.normal(0, 0.01)
                rows.append((plate, dt.date(2016, 7, 1), run, step, lon, 22.5, 1, 10.0, 1.0, 50.0, 1.0,
                             dt.datetime(2016, 7, 1, 8, 0, step)))
    schema = ("plate long, date date, run long, step int, longitude double, latitude double, status int, "
              "distance double, speed double, total_distance double, average_speed double, time timestamp_ntz")
    pts = spark.createDataFrame(rows, schema)
    est = SequenceClassifier(hidden=8, layers=1, epochs=40, learningRate=0.02, dropout=0.0, labels=[1, 2])
    model = est.fit(pts)
    assert model.loss_curve[-1][1] < model.loss_curve[0][1]
    model.save(str(tmp_path / "model"))
    out = SequenceClassifierModel.load(str(tmp_path / "model")).transform(pts)
    assert sorted(out.collect()) == sorted(model.transform(pts).collect())
    truth = out.join(pts.select("plate", "date", "run").distinct(), ["plate", "date", "run"])
    acc = truth.agg(F.avg((F.col("prediction") == F.col("plate")).cast("double"))).first()[0]
    assert acc > 0.9


def test_union_by_name(spark):
    a = spark.createDataFrame([(1, 2.0)], "plate long, longitude double")
    b = spark.createDataFrame([(3.0, 2)], "longitude double, plate long")
    c = spark.createDataFrame([(4,)], "plate long")
    rows = union_fix_tables(a, b, c).orderBy("plate").collect()
    assert [(r["plate"], r["longitude"]) for r in rows] == [(1, 2.0), (2, 3.0), (4, None)]
