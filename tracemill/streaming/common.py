"""Shared pieces of the streaming jobs: where state lives and how batches run.

State (stream checkpoints, batch outputs) lives below the cluster's shared
checkpoint folder, ``spark.checkpoint.dir``. Only a local session without that
setting gets a fresh temporary folder, which is then registered as the
session's checkpoint folder so every job of the session shares it.
"""

from __future__ import annotations

import hashlib
import os
import tempfile
from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The session's shared checkpoint folder; a temporary one only for a local session without it."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if root:
        return root.rstrip("/")
    master = spark.sparkContext.master
    if not master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a shared folder before running streaming jobs")
    root = tempfile.mkdtemp(prefix="tracemill-state-")
    spark.sparkContext.setCheckpointDir(root)
    return spark.sparkContext.getCheckpointDir().rstrip("/")


# Layout of the state a job keeps; a new layout starts from fresh state.
STATE_VERSION = 3


def job_location(spark: SparkSession, job: str, source: str) -> str:
    """Folder of one job over one input: checkpoint and outputs live below it."""
    name = source if "://" in source else os.path.abspath(source)
    key = hashlib.sha1(name.encode()).hexdigest()[:12]
    return f"{checkpoint_root(spark)}/{job}/v{STATE_VERSION}/{key}"


def as_glob(path: str) -> str:
    """A glob that matches exactly ``path``.

    The file stream source takes a folder or a glob; written as a glob, a
    table that is a single Parquet file streams as well as a folder of parts.
    """
    p = path.rstrip("/")
    return p[:-1] + "[" + p[-1] + "]"


#: Bytes of files taken into one micro-batch, which has fixed costs however little it holds.
BATCH_BYTES = 1 << 30


def file_stream(spark: SparkSession, path: str, max_files: int | None = None, schema: str | None = None) -> DataFrame:
    """The Parquet files that land at ``path``; without a ``schema``, a file has to be there already.

    A micro-batch takes ``max_files`` files, or as many as ``BATCH_BYTES`` hold.
    """
    known = schema or spark.read.parquet(path).schema
    limit = ("maxFilesPerTrigger", max_files) if max_files else ("maxBytesPerTrigger", BATCH_BYTES)
    return spark.readStream.schema(known).option(*limit).parquet(as_glob(path))


def run_available(
    stream: DataFrame, checkpoint: str, process: Callable[[DataFrame, int], None], name: str | None = None
) -> None:
    """Process everything available now in micro-batches, then stop.

    ``process(batch, batch_id)`` must be idempotent for a given ``batch_id``:
    after a failure the same batch is replayed from the checkpoint. Progress is
    committed only after ``process`` returns.
    """
    writer = stream.writeStream.foreachBatch(process).option("checkpointLocation", checkpoint).trigger(availableNow=True)
    if name:
        writer = writer.queryName(name)
    query = writer.start()
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def read_if_present(spark: SparkSession, path: str) -> DataFrame | None:
    """The Parquet table at ``path``, or None when nothing has been written there yet."""
    try:
        return spark.read.parquet(path)
    except AnalysisException:
        return None


def by_folder(df: DataFrame, partition_by: list[str]) -> DataFrame:
    """Rows dealt so that each partition folder gets one file, written by a fixed number of tasks."""
    return df.repartition(int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), *partition_by)


def write_batch(df: DataFrame, table: str, batch_id: int, partition_by: list[str] | None = None) -> None:
    """Write one batch's rows to ``table/batch_id=<id>``, replacing an earlier attempt of the same batch."""
    writer = (by_folder(df, partition_by) if partition_by else df).write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(f"{table}/batch_id={batch_id}")
