"""Ordinal severity on held-out labels and on texts made up for the test."""

import numpy as np
from pyspark.sql import functions as F

from tidewater.llm import toxicity as t


def test_held_out_labels(spark, data_dir):
    sf = data_dir.replace("sf0.01", "sf0.1")
    docs = spark.read.parquet(f"{sf}/documents.parquet")
    grades = spark.read.parquet(f"{sf}/labels.parquet").selectExpr("doc_id", "toxic AS grade")
    learned = grades.where("pmod(xxhash64(doc_id, 1), 4) > 0")
    model = t.fit_severity(docs, learned)
    held_out = (docs.join(grades.join(learned, "doc_id", "anti"), "doc_id")
                .select("grade", t.severity("text", model).alias("severity")).toPandas())
    toxic, found = held_out.grade > 0, held_out.severity >= 0.3
    assert len(held_out) > 800 and found[toxic].mean() > 0.9 and found[~toxic].mean() < 0.01
    assert held_out.severity.between(0, 1).all()


def test_grades_are_ordered():
    rng = np.random.default_rng(0)
    grades = rng.integers(0, 4, 3000)
    # features 1 to 9, more of them at higher grades, and noise
    features = [np.r_[rng.choice(np.arange(1, 10), int(min(9, 3 * g)), replace=False),
                      100 + rng.integers(0, 300, 20)] for g in grades]
    model = t.SeverityModel.fit(features, grades)
    scores = [sum(model.weights.get(int(f), 0) for f in set(x.tolist())) for x in features]
    expected = model.severity(np.array(scores))
    means = [expected[grades == g].mean() for g in range(4)]
    assert means == sorted(means) and means[3] - means[0] > 2
    assert (np.diff(model.thresholds) >= 0).all()


def test_odd_rows(spark):
    rows = [(i, f"fine day {i % 7}" if i % 3 else f"vile day {i % 7}", 5) for i in range(90)]
    rows += [(None, "vile", 5), (1, "vile", 5), (200, None, 5), (201, "", 5), (202, "vile " * 50_000, 5)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, severity int")
    labels = [(i, int(i % 3 == 0)) for i in range(90)] + [(3, 0), (4, None), (None, 1)]
    grades = spark.createDataFrame(labels, "doc_id long, grade int")
    got = docs.select("text", t.severity("text", t.fit_severity(docs, grades)).alias("s")).collect()
    assert len(got) == len(rows) and all((r.s > 0.4) == ("vile" in (r.text or "")) for r in got)
    for none in (grades.where("false"), grades.where("grade = 0")):
        model = t.fit_severity(docs, none)
        assert docs.where(t.severity("text", model) > 0).count() == 0
    assert docs.where("false").select(F.sum(t.severity("text", model))).first()[0] is None
