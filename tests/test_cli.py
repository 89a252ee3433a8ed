"""The batch entry point writes the result and the side tables."""

from __future__ import annotations

import os

from labelflow.plans.cli import main


def test_batch_run_writes_result_and_quarantine(spark, data_root, tmp_path):
    out = str(tmp_path / "vectors")
    assert main(["classify_vectors", "--input", os.path.join(data_root, "sf0.001"), "--output", out]) == 0
    result = spark.read.parquet(f"{out}/result")
    assert result.columns == ["line_id", "label", "prediction"]
    assert result.count() > 0
    assert spark.read.parquet(f"{out}/quarantine").columns == ["line_id", "dataset", "line", "reason"]
    assert spark.read.parquet(f"{out}/accuracy").first()["test_rows"] == result.count()


def test_token_table_is_partitioned_by_folder(spark, data_root, tmp_path):
    out = str(tmp_path / "zh")
    assert main(["segment_mail_corpus", "--input", os.path.join(data_root, "sf0.001"), "--output", out]) == 0
    parts = sorted(p for p in os.listdir(f"{out}/result") if p.startswith("folder="))
    assert parts == ["folder=inbox", "folder=normal", "folder=spam"]
