"""Spark session setup and management of the shared directory for intermediate results."""

from __future__ import annotations

import atexit
import math
import re
import shutil
import tempfile
import uuid
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

_BYTES_TO_FILL_A_CORE = 32 << 20

# Number of rows a task can sort and aggregate within a few hundred MB of memory.
ROWS_PER_TASK = 500_000

_SCOPE_FOLDER: ContextVar[str | None] = ContextVar("scope_folder", default=None)

SESSION_DEFAULTS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    # Reduce per-query overhead from call-site capture, plan descriptions and repeated codegen compilation.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.ui.explainMode": "simple",
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.sql.codegen.useIdInClassName": "false",
}


def build_session(
    name: str = "tickerloom", settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session. Master and resources come from ``spark-submit`` or ``settings``."""
    return (
        SparkSession.builder.appName(name)
        .config(map={**SESSION_DEFAULTS, **(settings or {})})
        .getOrCreate()
    )


def get_shared_dir(spark: SparkSession) -> str:
    """This application's folder under ``spark.checkpoint.dir``, which every executor can reach.

    Only a single-machine session may go without the setting; it gets a temporary folder.
    """
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(
            spark.conf.get(SHARED_FOLDER_SETTING, None)
            or _get_local_temp_dir(sc.master)
        )
    return sc.getCheckpointDir()


def _get_local_temp_dir(master: str) -> str:
    if not master.startswith("local"):
        raise RuntimeError(
            f"Set {SHARED_FOLDER_SETTING} to a folder that every executor of {master} can reach"
        )
    temp_dir = tempfile.mkdtemp(prefix="tickerloom-")
    atexit.register(shutil.rmtree, temp_dir, ignore_errors=True)
    return temp_dir


def new_scratch_path(spark: SparkSession, purpose: str) -> str:
    """Return a unique scratch path under the shared directory."""
    return f"{_SCOPE_FOLDER.get() or get_shared_dir(spark)}/{purpose}-{uuid.uuid4().hex[:12]}"


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Write the block's scratch data to a new directory and delete it on exit.

    DataFrames created inside the block cannot be used after it exits.
    """
    scope_dir = new_scratch_path(spark, "scope")
    token = _SCOPE_FOLDER.set(scope_dir)
    try:
        yield
    finally:
        _SCOPE_FOLDER.reset(token)
        path = spark._jvm.org.apache.hadoop.fs.Path(scope_dir)
        path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(path, True)


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's shuffle partition count, used as a proxy for cluster and data size."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def estimate_task_count(
    spark: SparkSession, n_rows: int, rows_per_task: int | None = None
) -> int:
    """Return a task count that uses all cores with at most ``rows_per_task`` (default ``ROWS_PER_TASK``) rows each."""
    return max(
        spark.sparkContext.defaultParallelism,
        math.ceil(n_rows / (rows_per_task or ROWS_PER_TASK)),
    )


def estimate_task_count_if_large(spark: SparkSession, n_rows: int) -> int | None:
    """Return ``estimate_task_count`` above ``ROWS_PER_TASK`` rows, otherwise None to let Spark decide."""
    return estimate_task_count(spark, n_rows) if n_rows > ROWS_PER_TASK else None


def materialize(df: DataFrame) -> DataFrame:
    """Write a DataFrame to Parquet in the shared directory and read it back, so it survives executor loss.

    This truncates the lineage, enables column pruning downstream, and gives the planner
    accurate size statistics.
    """
    path = new_scratch_path(df.sparkSession, "stage")
    df.write.parquet(path)
    materialized_df = df.sparkSession.read.schema(df.schema).parquet(path)
    return materialized_df.coalesce(1) if is_tiny(materialized_df) else materialized_df


def repartition_across_cores(df: DataFrame, *keys: str) -> DataFrame:
    """Repartition a small DataFrame across all cores before expensive per-key work.

    Adaptive query execution (AQE) sizes tasks by bytes, which underestimates the cost of rolling
    windows and parsing. A DataFrame already large enough to use all cores is left to AQE.
    """
    n_cores = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(n_cores, *keys)
        if _estimate_size_in_bytes(df) < n_cores * _BYTES_TO_FILL_A_CORE
        else df
    )


def is_tiny(df: DataFrame) -> bool:
    """Return whether a DataFrame is smaller than the minimum shuffle partition size (1 MB by default).

    AQE would coalesce every shuffle of such a DataFrame into a single partition, so the shuffles
    can be skipped.
    """
    return _estimate_size_in_bytes(df) < _get_conf_bytes(
        df, "spark.sql.adaptive.coalescePartitions.minPartitionSize"
    )


def fits_broadcast(df: DataFrame) -> bool:
    """Return whether a DataFrame is within the session's broadcast join threshold."""
    return _estimate_size_in_bytes(df) <= _get_conf_bytes(
        df, "spark.sql.autoBroadcastJoinThreshold"
    )


def _estimate_size_in_bytes(df: DataFrame) -> int:
    """Return Spark's size estimate before optimisation: the input file size, or more after a join."""
    return int(df._jdf.queryExecution().analyzed().stats().sizeInBytes())


def _get_conf_bytes(df: DataFrame, name: str) -> int:
    number, unit = re.fullmatch(
        r"(-?[0-9]+)([kmgtp]?)b?", df.sparkSession.conf.get(name).strip().lower()
    ).groups()
    return int(number) * 1024 ** ["", "k", "m", "g", "t", "p"].index(unit)
