"""Staging of intermediate results in the cluster's shared checkpoint directory.

A staged result is a Parquet table. Unlike a cache, it survives executor loss, lets downstream reads prune columns,
and gives Spark accurate size statistics, so a join broadcasts it only when it really is small.
"""

from __future__ import annotations

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from lintel.sources.files import TemporaryFolder

_scope: ContextVar[list[TemporaryFolder] | None] = ContextVar(
    "scratch_scope", default=None
)


def create_scratch_folder(spark: SparkSession, purpose: str) -> str:
    """Create an empty folder that is deleted when the enclosing ``scratch_scope`` or the application exits."""
    folder = TemporaryFolder(spark, _get_shared_root(spark), purpose)
    if (scoped_folders := _scope.get()) is not None:
        scoped_folders.append(folder)
    return folder.path


def stage(rows: DataFrame, spark: SparkSession | None = None) -> DataFrame:
    """Materialize ``rows`` to scratch storage and read them back with ``spark`` (default: their own session)."""
    spark = spark or rows.sparkSession
    path = create_scratch_folder(spark, "stage")
    rows.write.mode("append").option(
        "mapreduce.fileoutputcommitter.marksuccessfuljobs", False
    ).parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


def coalesce_small_output(rows: DataFrame) -> DataFrame:
    """Avoid writing a small shuffle output as one tiny file per shuffle partition.

    AQE handles this when partition coalescing is enabled. Otherwise, repartition to one partition per core.
    """
    spark = rows.sparkSession
    aqe_prefix = "spark.sql.adaptive"
    if (
        spark.conf.get(f"{aqe_prefix}.enabled")
        == spark.conf.get(f"{aqe_prefix}.coalescePartitions.enabled")
        == "true"
    ):
        return rows
    return rows.repartition(spark.sparkContext.defaultParallelism)


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Delete data staged within this context on exit. Intended for jobs that finish by writing their result."""
    scoped_folders: list[TemporaryFolder] = []
    token = _scope.set(scoped_folders)
    try:
        yield
    finally:
        _scope.reset(token)
        for folder in scoped_folders:
            folder.remove()


def _get_shared_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that every executor can reach."
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="lintel-"))
    return sc.getCheckpointDir()
