"""Helpers for micro-batch processing and cross-batch deduplication."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scoresheet.functions.dates import DAY, time_bucket
from scoresheet.sources.storage import materialize_with_metrics
from scoresheet.sources.versioned import LogTable


def for_each_batch(
    stream_df: DataFrame,
    output: str,
    process_batch: Callable[[DataFrame, int], object],
    mode: str = "append",
    every: str | None = None,
) -> None:
    """Call ``process_batch`` with each micro-batch and its ID, checkpointing under ``output``.

    Returns once all available input is processed, or runs until stopped if given a trigger interval
    such as ``every="1 minute"``. After a failure, the last batch is replayed with the same ID, so
    ``process_batch`` must be idempotent, deriving each table version from the earlier versions.
    """
    trigger = {"processingTime": every} if every else {"availableNow": True}
    writer = (
        stream_df.writeStream.outputMode(mode)
        .foreachBatch(process_batch)
        .trigger(**trigger)
    )
    writer.option(
        "checkpointLocation", f"{output}/checkpoint"
    ).start().awaitTermination()


class DeduplicatedBatch(NamedTuple):
    """A batch's new rows, the logged rows it was deduplicated against, and the days it covers."""

    unseen: DataFrame
    earlier: DataFrame
    days: list[int]


class DeduplicationLog:
    """An append-only log that deduplicates rows regardless of how late duplicates arrive.

    Rows are sorted by the day of their ``time`` column, which must match across duplicates. Each
    batch is therefore compared only with the days it covers rather than the full history.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        keys: Sequence[str],
        time: str,
    ) -> None:
        self._log = LogTable(spark, path, f"{schema}, day bigint", order=["day", time])
        self._keys, self._time = list(keys), time

    def admit(
        self, batch_df: DataFrame, version: int, reach_days: int = 0
    ) -> DeduplicatedBatch:
        """Append new rows, deduplicating against the batch's days plus or minus ``reach_days``."""
        day = time_bucket(F.col(self._time), DAY)
        dated_df = batch_df.withColumn("day", day).select(*self._log.columns)
        distinct_df, metrics = materialize_with_metrics(
            dated_df.distinct(), days=F.collect_set("day")
        )
        scan_days = {
            day + offset
            for day in metrics["days"]
            for offset in range(-reach_days, reach_days + 1)
        }
        history_df = self._log.read(before=version).filter(
            F.col("day").isin(sorted(scan_days))
        )
        new_df = distinct_df.join(
            history_df, self._keys, "left_anti"
        ).sortWithinPartitions("day")
        return DeduplicatedBatch(
            self._log.append(version, new_df), history_df, metrics["days"]
        )

    def read(self) -> DataFrame:
        """Read all logged rows."""
        return self._log.read().drop("day")
