"""Balancing, labelling and splitting on small rows built by the tests."""

from __future__ import annotations

from pyspark.sql import functions as F

from labelflow.operators.prepare import balance_classes, decode_labels, label_sentiment, split_rows


def _reviews(spark, rows):
    return spark.createDataFrame(rows, "line_id long, rating string, text string")


def _brute_balance(rows):
    pos = [r for r in rows if r[1] == "5"]
    neg = sorted([r for r in rows if r[1] in ("1", "2", "3")], key=lambda r: (r[1], r[0]))
    return {r[0] for r in pos} | {r[0] for r in neg[: len(pos)]}


def test_balance_keeps_harshest_negatives(spark):
    # More negatives than positives, odd ratings ('4', '5.0', ' 5') that are dropped.
    rows = [(i, ["5", "1", "2", "3", "3", "4", "5.0", " 5"][i % 8], "t") for i in range(200)]
    df = label_sentiment(_reviews(spark, rows))
    for ranges in (4096, 3):
        got = {r["line_id"] for r in balance_classes(df, "label", 0, 1, ["rating", "line_id"], "line_id", ranges).collect()}
        assert got == _brute_balance(rows)


def test_balance_with_hot_rating(spark):
    # One rating holds most negative rows; its cut-off id is found in 7 ranges at a time.
    rows = [(i, "5" if i % 5 == 0 else ("1" if i % 3 else "2"), "t") for i in range(500)]
    df = label_sentiment(_reviews(spark, rows))
    got = balance_classes(df, "label", 0, 1, ["rating", "line_id"], "line_id", 7).collect()
    assert {r["line_id"] for r in got} == _brute_balance(rows)
    assert len(got) == 2 * sum(1 for r in rows if r[1] == "5")


def test_balance_with_few_negatives_or_no_positives(spark):
    rows = [(1, "5", "a"), (2, "5", "b"), (3, "1", "c")]
    df = label_sentiment(_reviews(spark, rows))
    assert {r["line_id"] for r in balance_classes(df, "label", 0, 1, ["rating", "line_id"], "line_id").collect()} == {1, 2, 3}
    rows = [(1, "1", "a"), (2, "2", "b")]
    df = label_sentiment(_reviews(spark, rows))
    assert balance_classes(df, "label", 0, 1, ["rating", "line_id"], "line_id").count() == 0


def test_decode_labels_and_split(spark):
    df = spark.createDataFrame([(1, 1.0), (2, 0.0), (3, None), (4, 2.0)], "id long, prediction double")
    got = {r["id"]: r["verdict"] for r in decode_labels(df, {1.0: "recruitment"}, "normal").collect()}
    assert got == {1: "recruitment", 2: "normal", 3: "normal", 4: "normal"}
    sides = split_rows(spark.range(1000).withColumnRenamed("id", "k"), "k", (0.6, 0.4), ("a", "b"))
    counts = {r["side"]: r["count"] for r in sides.groupBy("side").count().collect()}
    assert sum(counts.values()) == 1000 and set(counts) == {"a", "b"}
    assert sides.where(F.col("side").isNull()).count() == 0
