"""Session-level helpers: shared scratch locations and reliable materialisation."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def shared_dir(spark: SparkSession) -> str:
    """Root folder shared by all executors, taken from ``spark.checkpoint.dir``.

    A cluster names a shared folder there.  Only a local session without the
    setting gets a fresh temporary folder, which is then also made the
    checkpoint folder, so checkpoints and scratch tables live together.
    """
    base = spark.conf.get("spark.checkpoint.dir", None)
    if not base:
        base = spark.sparkContext.getCheckpointDir()
    if not base:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
        base = tempfile.mkdtemp(prefix="labelflow-")
        spark.sparkContext.setCheckpointDir(base)
    return base.rstrip("/")


def scratch_path(spark: SparkSession, name: str) -> str:
    """A new, unique folder path under the shared folder for one run of a job."""
    return f"{shared_dir(spark)}/labelflow/{name}-{uuid.uuid4().hex[:12]}"


# Target rows per partition of a re-partitioned checkpoint (narrow rows of a
# few ids and numbers, so about 40 MB each).
ROWS_PER_PARTITION = 1_000_000


def materialize(df: DataFrame, partition_by: str | None = None, sort_by: list[str] | None = None) -> DataFrame:
    """Cut the lineage of ``df`` and keep it in memory for repeated passes.

    The rows are written once to the checkpoint folder, so a lost executor
    re-reads them instead of recomputing the whole plan, and then cached.
    A checkpoint forgets how rows were partitioned, so with ``partition_by``
    the cached copy is hash-partitioned by that column and sorted by
    ``sort_by`` inside each partition: per-key windows and aggregations over
    it then need neither an exchange nor a sort.  The partition count is
    explicit, so later stages can rely on it: one per core, and more when that
    leaves over ``ROWS_PER_PARTITION`` rows each.
    """
    spark = df.sparkSession
    shared_dir(spark)
    out = df.checkpoint(eager=True)
    if partition_by:
        cores = spark.sparkContext.defaultParallelism
        n = max(cores, -(-out.count() // ROWS_PER_PARTITION))
        out = out.repartition(n, F.col(partition_by))
        out = out.sortWithinPartitions(*(sort_by or [partition_by]))
    out = out.persist()
    out.count()
    return out
