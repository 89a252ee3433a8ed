"""Streams over several arriving files, stopped and restarted in between."""

from __future__ import annotations

import datetime as dt
import os
import shutil
import tempfile

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from labelflow.streaming.mail_streams import (
    StreamPaths,
    correct_windows,
    final_volume,
    ingest_mail_stream,
    ingest_stream,
    mail_stream,
    mail_volume_stream,
    score_mail_stream,
    volume_stream,
)
from tests.compare import duck


def _land(data_root, parts: int) -> str:
    """Copy sf0.01 mail lines into ``parts`` files in their row order."""
    rows = pq.read_table(os.path.join(data_root, "sf0.01", "mail_lines.parquet"))
    landing = tempfile.mkdtemp(prefix="landing-")
    step = -(-rows.num_rows // parts)
    for i in range(parts):
        pq.write_table(rows.slice(i * step, step), os.path.join(landing, f"part-{i:03d}.parquet"))
    return landing


def test_ingest_stream_exactly_once_across_restart(spark, data_root):
    rows = pq.read_table(os.path.join(data_root, "sf0.01", "mail_lines.parquet"))
    landing = tempfile.mkdtemp(prefix="landing-")
    step = -(-rows.num_rows // 6)
    for i in range(3):
        pq.write_table(rows.slice(i * step, step), os.path.join(landing, f"part-{i:03d}.parquet"))
    base = tempfile.mkdtemp(prefix="stream-")
    paths = StreamPaths(f"{base}/ck", f"{base}/out")
    ingest_stream(mail_stream(spark, landing, "part-*.parquet", max_files=1), paths)
    first_run = spark.read.parquet(paths.output).count()
    for i in range(3, 6):
        pq.write_table(rows.slice(i * step, step), os.path.join(landing, f"part-{i:03d}.parquet"))
    ingest_stream(mail_stream(spark, landing, "part-*.parquet", max_files=1), paths)
    ingest_stream(mail_stream(spark, landing, "part-*.parquet", max_files=1), paths)
    out = spark.read.parquet(paths.output)
    con = duck(os.path.join(data_root, "sf0.01"))
    assert out.count() == con.sql("SELECT count(DISTINCT line_id) FROM mail_lines").fetchall()[0][0]
    assert out.select("line_id").distinct().count() == out.count()
    assert 0 < first_run < out.count()


def test_late_mail_corrects_emitted_windows(spark, tmp_path):
    base = dt.datetime(2026, 3, 1, tzinfo=dt.timezone.utc)
    schema = "line_id long, folder string, lang string, received_at timestamp"
    landing, paths = str(tmp_path / "landing"), StreamPaths(str(tmp_path / "ck"), str(tmp_path / "out"))
    landed, results = [], []
    # (line id, hours after the first of March), one file per list; a None ends a run.
    arrivals = [
        [(1, 0.5), (2, 0.9), (3, 30)],
        [(4, 200)],  # hours 0 and 30 become final
        None,
        [(5, 0.2), (1, 0.5), (6, 10.0)],  # a late line, a late copy, a late window of its own
        None,
        None,  # a restart without news
        [(7, 79.5), (8, 80.0), (9, 0.0), (10, 400)],  # hour 79 is five days behind hour 200, hour 80 is not
        [(2, 0.9), (11, 200.5)],
        None,
    ]
    for rows in arrivals:
        if rows is not None:
            landed += rows
            moments = [(i, "inbox", "en", base + dt.timedelta(hours=h)) for i, h in rows]
            spark.createDataFrame(moments, schema).coalesce(1).write.mode("append").parquet(landing)
            continue
        source = spark.read.schema(schema).parquet(landing)
        volume_stream(mail_stream(spark, landing, max_files=1), paths)
        correct_windows(source, paths)
        seconds = F.unix_seconds("window_start") - int(base.timestamp())
        results.append({(r["s"] // 3600, r["messages"]) for r in final_volume(source, paths).select(seconds.alias("s"), "messages").collect()})
        assert results[-1] == {(h, len({i for i, x in landed if int(x) == h})) for h in {int(x) for _, x in landed}}
    assert (0, 3) in results[1] and (10, 1) in results[1] and results[1] == results[2] and (0, 4) in results[3]
    emitted = spark.read.parquet(f"{paths.output}/batches").where("final")
    assert emitted.groupBy("closes").count().where("count > 1").isEmpty()


@pytest.mark.parametrize("parts", [None, 3])
def test_streams_take_a_table_in_one_file_or_in_a_folder(spark, tmp_path, parts):
    moment = dt.datetime(2026, 3, 1, 12, 30, tzinfo=dt.timezone.utc)
    # Messages made up for the test.
    texts = [("normal", "see you soon"), ("spam", "win a prize"), ("inbox", "see you"), ("inbox", "a prize")]
    lines = [(i, 1, folder, "en", "f", i, body, moment) for i, (folder, body) in enumerate(texts)]
    schema = "line_id long, mailbox_id long, folder string, lang string, file_name string, line_no int, body string, received_at timestamp"
    spark.createDataFrame(lines, schema).repartition(parts or 1).write.parquet(str(tmp_path / "written"))
    table = tmp_path / "tables" / "mail_lines.parquet"
    if parts:
        shutil.copytree(tmp_path / "written", table)
    else:
        table.parent.mkdir()
        shutil.copy(next((tmp_path / "written").glob("part-*")), table)
    folder = str(table.parent)
    assert sorted(r["line_id"] for r in ingest_mail_stream(spark, folder).collect()) == [0, 1, 2, 3]
    assert {(r["folder"], r["messages"]) for r in mail_volume_stream(spark, folder).collect()} == {("normal", 1), ("spam", 1), ("inbox", 2)}
    assert {(r["line_id"], r["prediction"]) for r in score_mail_stream(spark, folder).collect()} == {(2, 1.0), (3, 0.0)}
