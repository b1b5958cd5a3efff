"""Shared storage for job outputs and for intermediate results that must survive executor loss."""

from __future__ import annotations

import atexit
import itertools
import logging
import shutil
import tempfile
import uuid
from collections.abc import Iterator, Mapping
from contextlib import AbstractContextManager, contextmanager
from typing import Any
from urllib.parse import urlparse

from pyspark.sql import Column, DataFrame, Observation, SparkSession

log = logging.getLogger(__name__)

_SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def shared_folder(spark: SparkSession) -> str:
    """This application's folder under ``spark.checkpoint.dir``.

    Only a session that runs in a single process may leave that setting out. It then gets a
    temporary folder, which is removed when the program ends.
    """
    sc = spark.sparkContext
    configured_dir = spark.conf.get("spark.checkpoint.dir", None)
    current_dir = sc.getCheckpointDir()
    if configured_dir and (
        current_dir is None or urlparse(configured_dir).path not in current_dir
    ):
        sc.setCheckpointDir(configured_dir)
    elif current_dir is None:
        if sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors can reach"
            )
        temp_dir = tempfile.mkdtemp(prefix="scoresheet-")
        atexit.register(shutil.rmtree, temp_dir, ignore_errors=True)
        sc.setCheckpointDir(temp_dir)
    return sc.getCheckpointDir()


def job_folder(spark: SparkSession, output: str | None, job_name: str) -> str:
    """Return a job's output directory: ``output`` if given, else a new one in shared storage.

    Jobs write only to their own named subdirectories and leave other contents untouched.
    """
    output_dir = output or f"{shared_folder(spark)}/{job_name}-{uuid.uuid4().hex[:12]}"
    log.info("%s writes to %s", job_name, output_dir)
    return output_dir


@contextmanager
def using_settings(spark: SparkSession, values: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override session configuration, restoring it on exit."""
    previous_values = {key: spark.conf.get(key, None) for key in values}
    try:
        for key, value in values.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in previous_values.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def shuffle_cleanup(spark: SparkSession) -> AbstractContextManager[None]:
    """Temporarily make Spark delete each action's shuffle files as soon as it completes."""
    return using_settings(spark, {_SHUFFLE_CLEANUP: "true"})


def override_shuffle_partitions(
    spark: SparkSession, num_partitions: int
) -> AbstractContextManager[None]:
    """Temporarily run joins and aggregations with ``num_partitions`` shuffle partitions.

    Disables AQE partition coalescing, which relies on compressed size, a poor proxy for memory use.
    """
    return using_settings(
        spark,
        {
            "spark.sql.shuffle.partitions": str(num_partitions),
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
        },
    )


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Eagerly cache ``rows``, preserving partitioning, and unpersist on exit."""
    try:
        # The planner only knows a cache's partitioning once it is materialized.
        rows.cache().count()
        yield rows
    finally:
        rows.unpersist()


def materialize(rows: DataFrame) -> DataFrame:
    """Compute ``rows`` once into a reliable checkpoint, truncating the lineage.

    Shuffle files upstream of a checkpoint are never needed again, so they are deleted immediately
    instead of waiting for garbage collection.
    """
    shared_folder(rows.sparkSession)
    with shuffle_cleanup(rows.sparkSession):
        return rows.select("*").checkpoint()


def observe_metrics(
    rows: DataFrame, **metrics: Column
) -> tuple[DataFrame, Observation]:
    """Attach named aggregate metrics that the next action computes without an extra pass."""
    observation = Observation()
    metric_exprs = [metric.alias(name) for name, metric in metrics.items()]
    return rows.observe(observation, *metric_exprs), observation


def materialize_with_metrics(
    rows: DataFrame, **metrics: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Materialize ``rows`` and return the result with its observed metrics."""
    rows, observation = observe_metrics(rows, **metrics)
    return materialize(rows), observation.get


def write_table(
    rows: DataFrame, path: str, *partition_by: str, replace: bool = True
) -> DataFrame:
    """Write ``rows`` as Parquet and return a DataFrame over the written files.

    Overwrites existing output by default. If ``replace`` is false, an existing path is an error.
    """
    mode = "overwrite" if replace else "errorifexists"
    rows.write.mode(mode).option("partitionOverwriteMode", "static").parquet(
        path, partitionBy=list(partition_by)
    )
    return (
        rows.sparkSession.read.schema(rows.schema).parquet(path).select(*rows.columns)
    )


def _hadoop_path(spark: SparkSession, location: str) -> tuple[Any, Any]:
    path = spark._jvm.org.apache.hadoop.fs.Path(location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path


def qualify_path(spark: SparkSession, location: str) -> str:
    """Return ``location`` as a fully qualified URI that resolves identically on every node."""
    fs, path = _hadoop_path(spark, location)
    return fs.makeQualified(path).toUri().toASCIIString()


def find_files(spark: SparkSession, pattern: str) -> list[str]:
    """Return the sorted paths matching a glob on any file system that Spark can read."""
    fs, path = _hadoop_path(spark, pattern)
    return sorted(status.getPath().toString() for status in fs.globStatus(path) or [])


class ScratchTables:
    """Temporary tables that persist an iterative job's state between iterations.

    A checkpoint inherits its plan's size estimate, which grows without bound under repeated
    self-joins, whereas a written table is planned with its actual size. The tables are stored in
    a new directory in shared storage, which is deleted when the ``with`` block exits.
    """

    def __init__(self, spark: SparkSession) -> None:
        self._spark = spark
        self._folder = f"{shared_folder(spark)}/scratch-{uuid.uuid4().hex}"
        self._names = itertools.count()

    def __enter__(self) -> ScratchTables:
        return self

    def __exit__(self, *_: object) -> None:
        fs, path = _hadoop_path(self._spark, self._folder)
        fs.delete(path, True)

    def new_path(self) -> str:
        """Return an unused path in the scratch directory."""
        return f"{self._folder}/{next(self._names)}"

    def save(self, rows: DataFrame, *partition_by: str) -> DataFrame:
        """Write ``rows`` to a new scratch table and return a DataFrame over it."""
        return write_table(rows, self.new_path(), *partition_by)

    def save_measuring(
        self, rows: DataFrame, **metrics: Column
    ) -> tuple[DataFrame, dict[str, Any]]:
        """Save ``rows`` and return the result with its observed metrics."""
        rows, observation = observe_metrics(rows, **metrics)
        return self.save(rows), observation.get
