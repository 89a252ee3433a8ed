"""Hand-written rows whose results can be worked out on paper."""

from __future__ import annotations

import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from labelflow.operators.metrics import regression_metrics, residuals, round_half_up
from labelflow.operators.naive_bayes import fit_naive_bayes, predict_naive_bayes
from labelflow.operators.text import prepare_dictionary, segment_long
from labelflow.plans import districts, reviews, vectors
from labelflow.sources.parsers import parse_libsvm_lines, with_libsvm_width
from tests import brute


def _table(spark, folder, name, rows, schema):
    spark.createDataFrame(rows, schema).write.parquet(f"{folder}/{name}.parquet")


def test_long_and_nested_dictionary_words(spark):
    pick = random.Random(1)
    letters = [chr(0x4E00 + i) for i in range(6)]
    text = lambda n: "".join(pick.choice(letters) for _ in range(n))
    texts = [text(pick.randrange(40)) + pick.choice(["", " ", "a1", "B"]) + text(pick.randrange(400)) for _ in range(60)] + [None, "", letters[0]]
    words = {text(n) for n in (1, 2, 2, 3, 3, 4, 7, 8, 9)} | {t[5:n] for t, n in zip(texts, (14, 15, 60, 300), strict=False)}
    words = {w for w in words if w and w.isalpha() and w.isascii() is False}
    found = segment_long(spark.createDataFrame(list(enumerate(texts)), "id long, text string"), "id", "text", prepare_dictionary(spark.createDataFrame([(w,) for w in words], "word string")))
    got = {i: [] for i in range(len(texts))}
    for r in found.orderBy("id", "ridx", "start", "neg_len").collect():
        got[r["id"]] += [] if r["token"] is None else [r["token"]]
    known = {brute.fold(w) for w in words}
    assert got == {i: brute.segment_all(t, known) for i, t in enumerate(texts)}


def test_ten_thousand_classes(spark):
    long = spark.range(20_000).select("id", (F.col("id") % 10_000).cast("double").alias("label"), F.col("id").cast("int").alias("bucket"), F.lit(1.0).alias("value"))
    model = fit_naive_bayes(long, long, num_features=20_001)
    assert predict_naive_bayes(long, model, ("id", "label")).where("label <> prediction").count() == 0
    # Known by nothing but priors, which are equal: the smallest label.
    rare = spark.createDataFrame([(1, None, None), (2, 20_000, 3.0)], "id long, bucket int, value double")
    assert [r["prediction"] for r in predict_naive_bayes(rare, model).collect()] == [0.0, 0.0]


def test_each_task_segments_a_bounded_amount_of_text(spark, monkeypatch):
    words = prepare_dictionary(spark.createDataFrame([("北京",), ("京大",)], "word string"))
    rows = [(i, "北京大学 abc" * 20) for i in range(100)] + [(100, None), (101, ""), (7, "大")]
    texts = spark.createDataFrame(rows, "id long, text string").coalesce(1)
    tokens = lambda: segment_long(texts, "id", "text", words).withColumn("task", F.spark_partition_id()).collect()
    before = tokens()
    monkeypatch.setattr("labelflow.operators.text.CHARACTERS_PER_TASK", 800)
    after = tokens()
    assert sorted(map(str, (r[:-1] for r in before))) == sorted(map(str, (r[:-1] for r in after)))
    places = {(r.id, r.task) for r in after}
    documents = Counter(task for _, task in places)
    # 16,001 characters in 21 tasks or one for each core, and no document in two of them.
    assert len(places) == 102 and len(documents) > 8 and max(documents.values()) < 25


def test_sparse_lines_and_why_they_are_rejected(spark):
    lines = {
        "1 1:2.5  7:-1": None, " 3 ": None, "": "skipped", " # note": "skipped", "x 1:1": "bad label", "nan 1:1": "bad label", "1 a:1": "bad index", "1 1": "bad index",
        "1 1:x": "bad value", "1 1:inf": "bad value", "1 0:1": "index below 1", "1 2:1 2:1": "indices not ascending", "1 3:1 2:1": "indices not ascending",
    }
    rows = spark.createDataFrame([(i, "a", t) for i, t in enumerate(lines)], "line_id long, dataset string, line string")
    valid, rejected, skipped = parse_libsvm_lines(rows)
    assert {r["line"]: r["reason"] for r in rejected.collect()} == {t: w for t, w in lines.items() if w not in (None, "skipped")}
    assert {r["line"] for r in skipped.collect()} == {"", " # note"}
    got = {r["line_id"]: (r["label"], r["width"], r["indices"], r["values"]) for r in with_libsvm_width(valid).collect()}
    assert got == {0: (1.0, 7, [0, 6], [2.5, -1.0]), 1: (3.0, 7, [], [])}


def test_sparse_pieces_with_odd_numbers(spark):
    """Made-up pieces: which texts count as an integer index and a finite decimal."""
    pieces = {
        "+1:+2.5": (0, 2.5), "01:.5": (0, 0.5), "1:\t5.\r": (0, 5.0), "1:1E+2": (0, 100.0), "2147483647:1": (2147483646, 1.0),
        "2147483648:1": "bad index", ":1": "bad index", "1:2:3": "bad index", "1:2\t2:3": "bad index", "\t1:2": "bad index", "１:2": "bad index", "-1:2": "index below 1",
        "1:": "bad value", "1:2d": "bad value", "1:0x1p3": "bad value", "1:1e999": "bad value", "1:nan": "bad value", "1:2\x85": "bad value", "1:x 2:3 y:4": "bad index",
    }
    rows = [(i, None if i % 2 else "a", f"0 {t} ") for i, t in enumerate(pieces)] + [(99, "a", None)]
    valid, rejected, skipped = parse_libsvm_lines(spark.createDataFrame(rows, "line_id long, dataset string, line string"))
    got = {r["line_id"]: (r["indices"][0], r["values"][0]) for r in valid.collect()} | {r["line_id"]: r["reason"] for r in rejected.collect()}
    assert got == dict(enumerate(pieces.values())) and skipped.count() == 0


def test_sparse_lines_are_parsed_once_for_the_result(spark):
    rows = spark.createDataFrame([(1, "a", "0 1:2 4:1"), (2, "b", "0 2:1"), (3, None, "0 1:1")], "line_id long, dataset string, line string")
    table = with_libsvm_width(parse_libsvm_lines(rows)[0])
    assert {r["line_id"]: r["width"] for r in table.collect()} == {1: 4, 2: 2}
    plan = table._jdf.queryExecution().optimizedPlan().toString()
    # The widths are stored, and each line is split in one place.
    assert plan.count("split(") == 1


def test_district_features_in_order(spark, tmp_path):
    names = ["population", "income", "illiteracy", "life_exp", "murder", "hs_grad", "frost", "area"]
    rows = [(1, *range(1, 9)), (2, *range(1, 5), None, *range(6, 9)), (3, None, *range(2, 9))]
    _table(spark, tmp_path, "district_stats", rows, "district_id long, " + ", ".join(f"{n} int" for n in names))
    typed = {r["district_id"]: tuple(r)[1:] for r in districts.numeric_table(spark, str(tmp_path)).collect()}
    assert typed == {i: tuple(None if v is None else float(v) for v in row) for i, *row in rows}
    packed = {r["district_id"]: (r["label"], r["features"]) for r in districts.assemble_features(spark, str(tmp_path)).where("district_id = 1").collect()}
    assert packed == {1: (5.0, [1.0, 2.0, 3.0, 4.0, 6.0, 7.0, 8.0])}


def test_training_report(spark, data_root):
    report = districts.training_report(spark, f"{data_root}/sf0.001").orderBy("iteration").collect()
    values = [r["objective"] for r in report]
    # Without any weight, half the variance of the standardised label is left.
    assert values[0] == pytest.approx(0.5, abs=0.02) and values == sorted(values, reverse=True)
    assert [r["iteration"] for r in report] == list(range(len(report))) and 1 < len(report) <= 11
    assert {tuple(r)[3:6] for r in report} == {(0.3, 0.8, 10)}


def test_first_twenty_held_out_predictions(spark, tmp_path):
    rows = [(i, "classes", f"{i % 2},{9 * (i % 2) + 1} 1 {9 - 9 * (i % 2)}") for i in range(200, 0, -1)]
    _table(spark, tmp_path, "vector_lines", rows, "line_id long, dataset string, line string")
    whole = sorted(tuple(r) for r in vectors.classify_vectors(spark, str(tmp_path)).collect())
    assert [tuple(r) for r in vectors.preview_predictions(spark, str(tmp_path)).collect()] == whole[:20] and len(whole) > 20


def test_ratings_are_counted_as_written(spark, tmp_path):
    lines = ["5,a", "5.0,b", "5,c", "1,d"]
    rows = [(i, 1, i, t) for i, t in enumerate(lines)]
    _table(spark, tmp_path, "review_lines", rows, "line_id long, shop_id long, line_no int, line string")
    assert {r["rating"]: r["reviews"] for r in reviews.class_counts(spark, str(tmp_path)).collect()} == {"5": 2, "5.0": 1, "1": 1}


def test_residuals_and_halves(spark):
    scored = spark.createDataFrame([(1.0, 0.25), (2.0, 2.75), (3.0, -0.25)], "label double, prediction double")
    got = residuals(scored).select("residual", round_half_up("prediction", 1).alias("rounded")).collect()
    assert [tuple(r) for r in got] == [(0.75, 0.3), (-0.75, 2.8), (3.25, -0.2)]
    assert regression_metrics(scored).first()["mse"] == pytest.approx((0.75**2 * 2 + 3.25**2) / 3)
