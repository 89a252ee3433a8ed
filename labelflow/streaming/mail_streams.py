"""Continuous mail jobs: ingestion, hourly volume and inbox scoring.

Each job reads arriving mail files from a landing folder as a stream, keeps
bounded state (an event-time watermark of five days on ``received_at``),
checkpoints its progress and writes to an exactly-once sink, so a stopped
job restarts where it left off without losing or repeating rows.

Every job function runs its stream until the files present have been
processed (``availableNow``), which is also how a scheduled run of a
continuous job behaves.  Calling it again with the same checkpoint folder
resumes from the recorded offsets.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from labelflow.operators.linear import LinearModel
from labelflow.plans.ingest import MAIL_COLUMNS, MAIL_PARTITIONS
from labelflow.plans.mail import labelled_mail, score_lines, train_spam_filter
from labelflow.session import scratch_path
from labelflow.sources.tables import read_table

WATERMARK = "5 days"
HOUR = 3600
# From a window's end until the end of the hour of a line five days past it.
OPEN_FOR = "121 hours"
WINDOW_KEYS = ["closes", "folder", "lang"]
WINDOW_SCHEMA = "closes timestamp, folder string, lang string, messages long"


@dataclass
class StreamPaths:
    """Where a streaming job keeps its checkpoint and its output table."""

    checkpoint: str
    output: str

    @classmethod
    def fresh(cls, spark: SparkSession, name: str) -> "StreamPaths":
        base = scratch_path(spark, name)
        return cls(f"{base}/checkpoint", f"{base}/table")


def mail_stream(spark: SparkSession, landing: str, pattern: str = "*.parquet", max_files: int | None = None) -> DataFrame:
    """Mail lines arriving as Parquet in ``landing``, in files or folders of files named like ``pattern``.

    The braces make every name a pattern, because a stream takes a single file
    only by a pattern.
    """
    path = f"{landing.rstrip('/')}/{{{pattern}}}"
    reader = spark.readStream.schema(spark.read.parquet(path).schema)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", int(max_files))
    return reader.parquet(path)


def deduplicated(stream: DataFrame) -> DataFrame:
    """Drop replayed line ids, keeping state for five days of event time.

    A replay repeats an earlier line within a few days, so each id's state
    can be dropped once the watermark has passed it by five days.
    """
    return stream.withWatermark("received_at", WATERMARK).dropDuplicatesWithinWatermark(["line_id"])


def _run(writer) -> dict | None:
    query = writer.trigger(availableNow=True).start()
    query.awaitTermination()
    return query.lastProgress


def ingest_stream(stream: DataFrame, paths: StreamPaths) -> dict | None:
    """Append each new line once to the clean table, partitioned by language and folder."""
    writer = (
        deduplicated(stream.select(*MAIL_COLUMNS))
        .writeStream.format("parquet")
        .option("checkpointLocation", paths.checkpoint)
        .option("path", paths.output)
        .partitionBy(*MAIL_PARTITIONS)
        .outputMode("append")
    )
    return _run(writer)


def ingest_mail_stream(spark: SparkSession, folder: str) -> DataFrame:
    """The clean mail table built by the ingestion stream (run, then restarted)."""
    paths = StreamPaths.fresh(spark, "mail-stream")
    for _ in range(2):
        ingest_stream(mail_stream(spark, folder, "mail_lines.parquet"), paths)
    return spark.read.parquet(paths.output).select(*MAIL_COLUMNS)


def _closing_time(received: Column) -> Column:
    """End of the UTC hour that ``received`` lies in."""
    return F.timestamp_seconds((F.floor(F.unix_seconds(received) / HOUR) + 1) * HOUR)


def volume_stream(stream: DataFrame, paths: StreamPaths) -> dict | None:
    """Count distinct lines per hour, folder and language; a window is emitted once final.

    The watermark runs on the windows' ends, so a line counts as long as its
    window is open: until the newest line is five days past the window's end.
    Spark drops lines that come later.  Every micro-batch therefore also stores
    which windows its lines belong to, and :func:`correct_windows` finds the late
    ones there.  A batch writes its own folder, so that a batch repeated after a
    failure replaces its rows.
    """
    lines = stream.select("line_id", "folder", "lang", _closing_time(F.col("received_at")).alias("closes"))
    emitted = (
        lines.withWatermark("closes", OPEN_FOR)
        .dropDuplicates(["line_id", "closes"])
        .groupBy("closes", "folder", "lang")
        .agg(F.count(F.lit(1)).alias("messages"))
    )
    seen = lines.select(F.lit(False).alias("final"), *WINDOW_KEYS, F.lit(1).cast("long").alias("messages"))
    both = emitted.select(F.lit(True).alias("final"), *WINDOW_KEYS, "messages").unionByName(seen)

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        windows = batch.groupBy("final", *WINDOW_KEYS).agg(F.sum("messages").alias("messages"))
        windows.write.mode("overwrite").parquet(f"{paths.output}/batches/batch={batch_id}")

    return _run(both.writeStream.foreachBatch(write_batch).option("checkpointLocation", paths.checkpoint))


def _stored_windows(spark: SparkSession, paths: StreamPaths) -> DataFrame:
    """Windows per micro-batch: emitted ones (``final``), and those that the batch's lines belong to."""
    return spark.read.schema(f"final boolean, {WINDOW_SCHEMA}, batch long").parquet(f"{paths.output}/batches")


def _corrections(spark: SparkSession, paths: StreamPaths) -> DataFrame:
    schema = f"{WINDOW_SCHEMA}, batch long"
    try:
        return spark.read.schema(schema).parquet(f"{paths.output}/corrected")
    except AnalysisException:  # nothing corrected so far
        return spark.createDataFrame([], schema)


def _recount(source: DataFrame, windows: DataFrame) -> DataFrame:
    """Distinct lines of ``windows``, read from the part of ``source`` that they span."""
    ends = F.unix_seconds("closes")
    low, high = windows.agg(F.min(ends), F.max(ends)).first()
    received = F.col("received_at")
    inside = F.lit(False) if low is None else (received >= F.timestamp_seconds(F.lit(low - HOUR))) & (received < F.timestamp_seconds(F.lit(high)))
    lines = source.where(inside).select("line_id", "folder", "lang", _closing_time(received).alias("closes"))
    return lines.join(windows, WINDOW_KEYS, "left_semi").groupBy(*WINDOW_KEYS).agg(F.count_distinct("line_id").alias("messages"))


def correct_windows(source: DataFrame, paths: StreamPaths) -> None:
    """Count windows again that got lines after they were final, and store the new counts.

    Only batches since the last correction are looked at.  ``source`` holds all
    lines that have arrived.
    """
    spark = source.sparkSession
    stored = _stored_windows(spark, paths)
    newest = stored.where("not final").groupBy("batch").agg(F.max("closes").alias("newest"))
    # One row per micro-batch: the newest window that earlier batches had seen.
    earlier = Window.orderBy("batch").rowsBetween(Window.unboundedPreceding, -1)
    newest = newest.select("batch", F.max("newest").over(earlier).alias("newest"))
    last = stored.agg(F.max("batch")).first()[0]
    done = _corrections(spark, paths).agg(F.max("batch")).first()[0]
    late = stored.where("not final").where(F.col("batch") > F.lit(-1 if done is None else done)).join(newest, "batch")
    late = late.where(F.col("closes") <= F.col("newest") - F.expr(f"INTERVAL {OPEN_FOR}")).select(*WINDOW_KEYS).distinct()
    if not late.isEmpty():
        _recount(source, late).write.mode("overwrite").parquet(f"{paths.output}/corrected/batch={last}")


def final_volume(source: DataFrame, paths: StreamPaths) -> DataFrame:
    """``window_start, folder, lang, messages`` once the input has ended.

    These are the emitted windows, the corrected ones in place of their earlier
    rows, and the windows still open, counted from ``source``.
    """
    spark = source.sparkSession
    stored = _stored_windows(spark, paths)
    written = stored.where("final").select(*WINDOW_KEYS, "messages", F.struct("batch", F.lit(0).alias("corrected")).alias("version"))
    corrected = _corrections(spark, paths).select(*WINDOW_KEYS, "messages", F.struct("batch", F.lit(1).alias("corrected")).alias("version"))
    closed = written.unionByName(corrected).groupBy(*WINDOW_KEYS).agg(F.max_by("messages", "version").alias("messages"))
    still_open = stored.where("not final").select(*WINDOW_KEYS).distinct().join(closed, WINDOW_KEYS, "left_anti")
    start = F.col("closes") - F.expr("INTERVAL 1 HOUR")
    return closed.unionByName(_recount(source, still_open)).select(start.alias("window_start"), "folder", "lang", "messages")


def mail_volume_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Hourly mail volume per folder and language over the whole stream."""
    paths = StreamPaths.fresh(spark, "mail-volume")
    source = read_table(spark, folder, "mail_lines")
    for _ in range(2):
        volume_stream(mail_stream(spark, folder, "mail_lines.parquet"), paths)
        correct_windows(source, paths)
    return final_volume(source, paths)


def score_stream(stream: DataFrame, model: LinearModel, paths: StreamPaths) -> dict | None:
    """Score English inbox lines on arrival and append them to the sink table.

    Each micro-batch is scored as a normal DataFrame (hashed counts joined
    with the broadcast weights) and written under its batch id with
    overwrite, so a batch replayed after a failure replaces its own output
    instead of adding to it.
    """
    inbox = deduplicated(
        stream.where((F.col("lang") == "en") & (F.col("folder") == "inbox")).select(
            "line_id", "mailbox_id", "received_at", "body"
        )
    )

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        scored = score_lines(batch, model).select("line_id", "mailbox_id", "received_at", "prediction")
        scored.write.mode("overwrite").parquet(f"{paths.output}/batch={batch_id}")

    writer = inbox.writeStream.foreachBatch(write_batch).option("checkpointLocation", paths.checkpoint)
    return _run(writer)


def score_mail_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Inbox predictions written by the scoring stream, model trained beforehand."""
    model = train_spam_filter(labelled_mail(spark, folder))
    paths = StreamPaths.fresh(spark, "mail-scores")
    for _ in range(2):
        score_stream(mail_stream(spark, folder, "mail_lines.parquet"), model, paths)
    out = spark.read.schema(
        "line_id long, mailbox_id long, received_at timestamp, prediction double, batch int"
    ).parquet(paths.output)
    return out.select("line_id", "mailbox_id", "received_at", "prediction")
