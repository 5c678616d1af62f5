"""Backfill helpers that replay a table through a streaming job."""

import math
import time

from pyspark.sql import DataFrame
from pyspark.sql.functions import xxhash64

from starlode import scratch
from starlode.sources.filesystem import HadoopPath
from starlode.sources.formats import natural_order
from starlode.streaming.base import StreamingJob


def replay(
    job: StreamingJob, rows: DataFrame, arrival_col: str, n_batches: int = 2
) -> DataFrame:
    """Stream ``rows`` through a job in ``arrival_col`` order and return the job's result."""
    landing_dir = scratch.new_scratch_path(job.spark, "landing")
    _partition_by_arrival(rows, arrival_col, n_batches).write.parquet(landing_dir)
    reader = job.spark.readStream.schema(rows.schema)
    max_files = _prepare_landing_files(job, landing_dir, n_batches)
    return _run_job(
        job, reader.option("maxFilesPerTrigger", max_files).parquet(landing_dir)
    )


def replay_lines(job: StreamingJob, lines: DataFrame, n_batches: int = 2) -> DataFrame:
    """Like :func:`replay`, but stream ``file_name, raw_line`` rows as text files."""
    landing_dir = scratch.new_scratch_path(job.spark, "landing")
    _partition_by_arrival(lines, "file_name", n_batches).select("raw_line").write.text(
        landing_dir
    )
    max_files = _prepare_landing_files(job, landing_dir, n_batches)
    return _run_job(
        job,
        job.spark.readStream.option("maxFilesPerTrigger", max_files).text(landing_dir),
    )


def _partition_by_arrival(
    rows: DataFrame, arrival_col: str, n_batches: int
) -> DataFrame:
    """Range-partition by ``arrival_col`` plus a row hash, so a skewed value can span partitions."""
    n_files = max(n_batches, rows.sparkSession.sparkContext.defaultParallelism)
    return rows.repartitionByRange(n_files, arrival_col, xxhash64(*rows.columns))


def _prepare_landing_files(job: StreamingJob, landing_dir: str, n_batches: int) -> int:
    """Set modification times so Spark reads files in name order; return ``maxFilesPerTrigger``."""
    folder = HadoopPath(job.spark.sparkContext, landing_dir)
    file_names = sorted(folder.names(), key=natural_order)
    for mtime_seconds, name in enumerate(
        file_names, start=int(time.time()) - len(file_names)
    ):
        (folder / name).set_modified(1000 * mtime_seconds)
    return max(1, math.ceil(len(file_names) / n_batches))


def _run_job(job: StreamingJob, stream: DataFrame) -> DataFrame:
    job.start(stream).awaitTermination()
    return job.result()
