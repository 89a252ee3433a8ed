"""Batch entry point: run one job on a folder of input tables.

    python -m labelflow.plans.cli JOB --input IN_DIR --output OUT_DIR

The job's result is written as Parquet to ``OUT_DIR/result`` and each side
table it reports (quarantined lines, model tables, metrics) to
``OUT_DIR/<name>``; existing output is overwritten, so a rerun replaces it.

Some jobs store a model in one run and others score with it later:

    python -m labelflow.plans.cli train_spam_filter --input IN_DIR --model MODEL_DIR
    python -m labelflow.plans.cli score_inbox --input IN_DIR --model MODEL_DIR --output OUT_DIR
"""

from __future__ import annotations

import argparse
import json
import sys

from pyspark.sql import SparkSession

from labelflow.plans import JobOutput, chinese_mail, districts, file_jobs, ingest, mail, reviews, sparse, stored_models, topic_files, topics, vectors


def _jobs() -> dict:
    return {
        "classify_vectors": vectors.classify_vectors_job,
        "regression_error": vectors.regression_error_job,
        "predict_prices": vectors.predict_prices_job,
        "load_vector_examples": vectors.load_vector_examples_job,
        "classify_topics": topics.classify_topics_job,
        "tfidf_features": topics.tfidf_features_job,
        "load_topic_corpus": topics.load_topic_corpus_job,
        "filter_spam": mail.filter_spam_job,
        "fit_logistic_gd": mail.fit_logistic_gd_job,
        "merge_mail_predictions": mail.merge_mail_predictions_job,
        "filter_segmented_mail": chinese_mail.filter_segmented_mail_job,
        "segment_mail_corpus": chinese_mail.segment_mail_corpus_job,
        "sentiment_features": reviews.sentiment_features_job,
        "load_rated_reviews": reviews.load_rated_reviews_job,
        "classify_multiclass": sparse.classify_multiclass_job,
        "regress_sparse": sparse.regress_sparse_job,
        "load_libsvm_examples": sparse.load_libsvm_examples_job,
        "regress_table": districts.regress_table_job,
        "ingest_mail_lines": ingest.ingest_mail_lines_job,
    }


def _filter_spam_below(spark: SparkSession, path: str, model_path: str) -> JobOutput:
    """The spam filter on the text files in ``path``'s folders ``normal``, ``spam`` and ``inbox``."""
    return file_jobs.filter_spam_in_files(spark, *[f"{path}/{name}" for name in ("normal", "spam", "inbox")], model_path)


def _model_jobs() -> dict:
    """Jobs that also take a model folder; training alone has no other output."""
    return {
        "train_spam_filter": mail.train_and_save,
        "score_inbox": mail.score_saved,
        "train_murder_rates": stored_models.train_murder_rates,
        "fill_missing_murder_rates": stored_models.fill_murder_rates_with,
        "train_sentiment": stored_models.train_sentiment,
        "score_unlabelled_reviews": stored_models.score_reviews_with,
        "compare_topic_models": stored_models.compare_topic_models_job,
        "train_topics_from_files": topic_files.train_on_files,
        "train_topics": stored_models.train_topics,
        "complete_news_topics": stored_models.complete_topics_with,
        "train_sparse_classes": stored_models.train_sparse_classes,
        "score_sparse_examples": stored_models.score_sparse_with,
        "train_vectors_from_files": file_jobs.classify_vectors_in_files,
        "filter_spam_in_files": _filter_spam_below,
    }


def write_output(out: JobOutput, path: str) -> None:
    """Store the result and every side table under ``path``."""
    partition_by = out.notes.get("partition_by")
    writer = out.result.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(f"{path}/result")
    for name, table in out.tables.items():
        table.write.mode("overwrite").parquet(f"{path}/{name}")
    spark = out.result.sparkSession
    notes = {k: v for k, v in out.notes.items() if isinstance(v, (int, float, str, bool, list, type(None)))}
    spark.createDataFrame([(json.dumps(notes),)], "notes string").coalesce(1).write.mode("overwrite").json(f"{path}/notes")


def main(argv: list[str] | None = None) -> int:
    jobs, model_jobs = _jobs(), _model_jobs()
    parser = argparse.ArgumentParser(description="Run a labelflow batch job.")
    parser.add_argument("job", choices=sorted({*jobs, *model_jobs}))
    parser.add_argument("--input", required=True, help="folder holding the input tables or text files")
    parser.add_argument("--model", help="folder that a training job stores its model in and a scoring job reads it from")
    parser.add_argument("--output", help="folder to write the result and side tables to; only training jobs go without")
    args = parser.parse_args(argv)
    if args.job in model_jobs and not args.model:
        parser.error(f"{args.job} needs --model")
    if not args.output and not (args.job.startswith("train_") and args.job in model_jobs):
        parser.error(f"{args.job} needs --output")
    spark = SparkSession.builder.appName(f"labelflow-{args.job}").getOrCreate()
    out = model_jobs[args.job](spark, args.input, args.model) if args.job in model_jobs else jobs[args.job](spark, args.input)
    if out is not None and args.output:
        write_output(out if isinstance(out, JobOutput) else JobOutput(out), args.output)
    return 0


if __name__ == "__main__":
    sys.exit(main())
