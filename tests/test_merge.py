"""Versioned upsert: update, insert, nothing deleted, identical batch is a no-op."""

from __future__ import annotations

from labelflow.plans.mail import latest_version, merge_into

SCHEMA = "line_id long, mailbox_id long, prediction double"


def test_merge_updates_inserts_and_is_idempotent(spark, tmp_path):
    path = str(tmp_path / "predictions")
    assert latest_version(spark, path) is None
    first = spark.createDataFrame([(1, 10, 0.0), (2, 10, 1.0), (3, None, 1.0)], SCHEMA)
    v1 = merge_into(spark, path, first, "line_id")
    batch = spark.createDataFrame([(2, 10, 0.0), (3, None, 1.0), (4, 11, 1.0)], SCHEMA)
    v2 = merge_into(spark, path, batch, "line_id")
    assert v2 != v1 and latest_version(spark, path) == v2
    rows = {r["line_id"]: (r["mailbox_id"], r["prediction"]) for r in spark.read.parquet(v2).collect()}
    assert rows == {1: (10, 0.0), 2: (10, 0.0), 3: (None, 1.0), 4: (11, 1.0)}
    # The same batch again changes nothing, so no new version is written.
    assert merge_into(spark, path, batch, "line_id") == v2
    # A batch whose rows are all present already (a null included) is a no-op too.
    same = spark.createDataFrame([(3, None, 1.0)], SCHEMA)
    assert merge_into(spark, path, same, "line_id") == v2


def test_unfinished_version_is_passed_over(spark, tmp_path):
    path = str(tmp_path / "predictions")
    merge_into(spark, path, spark.range(10).selectExpr("id as line_id", "1L as mailbox_id", "0D as prediction"), "line_id")
    broken = tmp_path / "predictions" / "v2"
    spark.createDataFrame([(99, 1, 1.0)], SCHEMA).write.parquet(str(broken))
    (broken / "_SUCCESS").unlink()
    current = merge_into(spark, path, spark.createDataFrame([(10, 1, 1.0)], SCHEMA), "line_id")
    assert current.endswith("/v3") and latest_version(spark, path) == current
    assert sorted(r["line_id"] for r in spark.read.parquet(current).collect()) == list(range(11))
