"""The news topic classifier on a folder of ``category,text`` files instead of a table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from labelflow.operators.metrics import accuracy_by
from labelflow.plans import JobOutput, topics
from labelflow.sources.parsers import parse_topic_lines
from labelflow.sources.text_files import read_lines


def _place(line_id: Column) -> list[Column]:
    """File and line number of an id ``file:number``."""
    number = F.substring_index(line_id, ":", -1)
    return [line_id.substr(F.lit(1), F.length(line_id) - F.length(number) - 1).alias("source_file"), number.cast("int").alias("line_no")]


def train_on_files(spark: SparkSession, path: str, model_path: str | None = None, file_column: str | None = None) -> JobOutput:
    """Train on 80% of the lines below ``path`` and predict the others.

    A line is known by its file and number, which also decide its side of the
    split, so equal lines are separate documents.  ``file_column`` names the
    partition column of a folder with one partition per file; without it, files
    are known by their path.  The result has ``source_file, line_no, label,
    prediction``; the quarantine lists lines without a category or text by file
    and number.  With ``model_path`` the model is stored there.
    """
    lines = read_lines(spark, path, file_column)
    file = F.coalesce(F.col(f"`{file_column or 'file'}`"), F.lit(""))
    valid, rejected = parse_topic_lines(lines.select(F.concat(file, F.lit(":"), "line_no").alias("line_id"), F.col("text").alias("line")))
    features = topics.TopicFeatures(valid)
    model = topics.fit_topic_model(features)
    if model_path:
        topics.save_topic_model(model, features.idf, features.num_train, model_path)
    scored = topics.score_topics(features, model).select(*_place(F.col("line_id")), "label", "prediction")
    quarantine = rejected.select(*_place(F.col("line_id")), "line", "reason")
    return JobOutput(scored, {"quarantine": quarantine, "model": model.table(), "idf": features.idf, "per_topic": accuracy_by(scored, "label")})
