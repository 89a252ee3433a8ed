"""Physical plans: no Python evaluation, filters and projections at the scan."""

from __future__ import annotations

import contextlib
import io
import os

from pyspark.sql import functions as F

from labelflow.plans import chinese_mail, mail, topics


def _plan(df, mode: str = "formatted") -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode)
    return out.getvalue()


def test_no_python_evaluation_in_feature_and_scoring_plans(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    for df in (
        mail.hashing_tf_query(spark, folder),
        topics.tfidf_features(spark, folder),
        chinese_mail.remove_stopwords(spark, folder),
    ):
        plan = _plan(df)
        assert "EvalPython" not in plan and "PythonUDF" not in plan


def test_mail_scan_is_filtered_and_pruned(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    plan = _plan(mail.hashing_tf_query(spark, folder))
    scan = [line for line in plan.splitlines() if line.startswith("ReadSchema")]
    assert scan and all("received_at" not in s and "file_name" not in s for s in scan)
    assert "PushedFilters: [IsNotNull(lang), EqualTo(lang,en)]" in plan


def test_per_document_steps_reuse_the_dedup_partitioning(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    plan = _plan(mail.hashing_tf_query(spark, folder), "simple")
    exchanges = [line for line in plan.splitlines() if "Exchange " in line]
    # One exchange on line_id for deduplication; counting and regrouping reuse it.
    assert len(exchanges) == 1 and "hashpartitioning(line_id" in exchanges[0]


def test_token_table_reads_and_shuffles_mail_once(spark, data_root):
    plan = _plan(chinese_mail.segment_mail_corpus(spark, os.path.join(data_root, "sf0.001")), "simple")
    assert plan.count("Exchange hashpartitioning(line_id") == 1
    assert plan.count("mail_lines.parquet") == 1


def test_hot_replayed_key_is_collapsed_before_the_shuffle(spark):
    from labelflow.sources.tables import once_per_key

    # One key copied 30,000 times beside 1,000 single keys.
    hot = spark.range(30000).select(F.lit(7).cast("long").alias("line_id"), F.lit("same").alias("body"))
    rest = spark.range(1000, 2000).select(F.col("id").alias("line_id"), F.lit("x").alias("body"))
    df = once_per_key(hot.unionByName(rest).repartition(16))
    plan = _plan(df, "simple")
    below = plan.split("Exchange hashpartitioning(line_id")[1]
    assert "partial_first" in below
    assert df.count() == 1001


def test_tokens_are_counted_inside_their_document(spark, tmp_path):
    lines = [(1, "en", "normal", "a b a"), (1, "en", "normal", "a b a"), (2, "en", "inbox", None), (3, "en", "spam", "  ")]
    spark.createDataFrame(lines, "line_id long, lang string, folder string, body string").write.parquet(str(tmp_path / "mail_lines.parquet"))
    counted = mail.hashing_tf_query(spark, str(tmp_path))
    assert "Generate" not in _plan(counted, "simple")  # no table row per token
    assert {r["line_id"]: sorted(r["counts"]) for r in counted.collect()} == {1: [1.0, 2.0], 2: [1.0], 3: []}
    long = mail.mail_counts(mail.mail_lines(spark, str(tmp_path), "en", columns=["line_id", "body"]))
    assert "explode" not in _plan(long, "simple")
    assert sorted((r["id"], r["value"] or 0.0) for r in long.collect()) == [(1, 1.0), (1, 2.0), (2, 1.0), (3, 0.0)]
