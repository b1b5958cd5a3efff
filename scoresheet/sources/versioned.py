"""Versioned Parquet tables with atomic, idempotent writes.

Each write goes to a ``version=N`` directory that becomes visible only once Spark commits it. A
failed job therefore leaves the table unchanged, and a retry rebuilds its own directory from the
earlier versions. Streams use the batch ID as the version. Concurrent writers are not supported.
Superseded versions remain until the storage retention policy removes them.
"""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.types import StructType

from scoresheet.operators.ranking import max_row_per_key
from scoresheet.sources.storage import find_files
from scoresheet.sources.tables import create_local_table

COMPACT_EVERY = 32
MERGE_EVERY = 4


class VersionedTable:
    """Base class for log, snapshot and keyed tables."""

    def __init__(self, spark: SparkSession, path: str, schema: str) -> None:
        self.spark = spark
        self.path = path
        self.schema = schema
        self.columns = StructType.fromDDL(schema).names

    def versions(self) -> list[int]:
        """List all committed versions in order. Reads that pass ``before`` skip this listing."""
        markers = find_files(self.spark, f"{self.path}/version=*/_SUCCESS")
        return sorted(
            int(re.search(r"(\d+)/_SUCCESS$", marker)[1]) for marker in markers
        )

    def next_version(self) -> int:
        """Return the latest committed version plus one, or 0 if there is none."""
        return max(self.versions(), default=-1) + 1

    def _is_committed(self, folder: str) -> bool:
        return bool(find_files(self.spark, f"{self.path}/{folder}/_SUCCESS"))

    def _newest(self, before: int | None) -> int:
        """Return the latest committed version (below ``before``, if given), or -1 if none."""
        candidates = reversed(range(self.next_version() if before is None else before))
        return next((v for v in candidates if self._is_committed(f"version={v}")), -1)

    def _commit(
        self, folder: str, df: DataFrame, partition_by: Sequence[str] = ()
    ) -> None:
        options = {
            "mapreduce.fileoutputcommitter.marksuccessfuljobs": "true",
            "partitionOverwriteMode": "static",
        }
        df.select(*self.columns).write.options(**options).parquet(
            f"{self.path}/{folder}", mode="overwrite", partitionBy=list(partition_by)
        )

    def _write(
        self, version: int, df: DataFrame, partition_by: Sequence[str] = ()
    ) -> DataFrame:
        self._commit(f"version={version}", df, partition_by)
        return self._read([version]).drop("version")

    def _read(self, versions: Sequence[int]) -> DataFrame:
        schema = f"{self.schema}, version bigint"
        if not versions:
            return create_local_table(self.spark, [], schema)
        paths = [f"{self.path}/version={version}" for version in versions]
        df = (
            self.spark.read.schema(schema).option("basePath", self.path).parquet(*paths)
        )
        return df.select(*self.columns, "version")


class LogTable(VersionedTable):
    """An append-only table with tiered compaction.

    Every ``merge_every`` finalized versions are copied into one run sorted by ``order``, and every
    ``merge_every`` runs of equal length into a longer run. Reads open a few directories per tier.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        order: Sequence[str] = (),
        merge_every: int | None = MERGE_EVERY,
    ) -> None:
        super().__init__(spark, path, schema)
        self.order = list(order)
        self.merge_every = merge_every

    def append(self, version: int, df: DataFrame, *partition_by: str) -> DataFrame:
        """Append ``df`` and return the written rows. All earlier versions must be final."""
        for length in self._run_lengths(version):
            if not self._is_committed(run_dir := self._run(version, length)):
                merged_df = self._read_range(version - length, version)
                self._commit(
                    run_dir, merged_df.orderBy(*(self.order or self.columns[:1]))
                )
        return self._write(version, df, partition_by)

    def added(self, version: int) -> DataFrame:
        """Return the rows appended in ``version``."""
        return self._read([version]).drop("version")

    def read(self, before: int | None = None) -> DataFrame:
        """Read all rows, or only those appended in versions below ``before``."""
        return self._read_range(0, self.next_version() if before is None else before)

    @staticmethod
    def _run(end: int, length: int) -> str:
        return f"_merged/{end - length}-{end - 1}"

    def _run_lengths(self, end: int) -> list[int]:
        """Return the lengths of the runs ending at version ``end`` (exclusive), shortest first."""
        lengths, length = [], self.merge_every
        while length and end and end % length == 0:
            lengths.append(length)
            length *= self.merge_every
        return lengths

    def _read_range(self, start: int, end: int) -> DataFrame:
        runs, versions = [], []
        while end > start:
            valid_lengths = (
                n for n in reversed(self._run_lengths(end)) if n <= end - start
            )
            length = next(
                (n for n in valid_lengths if self._is_committed(self._run(end, n))), 1
            )
            if length > 1:
                runs.append(f"{self.path}/{self._run(end, length)}")
            elif self._is_committed(f"version={end - 1}"):
                versions.append(end - 1)
            end -= length
        df = self._read(versions).drop("version")
        return (
            df.union(self.spark.read.schema(self.schema).parquet(*runs)) if runs else df
        )


class SnapshotTable(VersionedTable):
    """A small table, such as a report, where each version is a full snapshot."""

    def replace(self, version: int, df: DataFrame) -> DataFrame:
        """Replace the table's contents with ``df`` and return the written rows."""
        return self._write(version, df)

    def read(self, before: int | None = None) -> DataFrame:
        """Read the latest snapshot, or the latest one below version ``before``."""
        latest_version = self._newest(before)
        return self._read([latest_version] if latest_version >= 0 else []).drop(
            "version"
        )


class KeyedTable(VersionedTable):
    """A large merge-on-read table with one row per key, where versions store only changed rows.

    The table is fully rewritten every ``compact_every`` versions to bound the number of deltas
    that a read merges. Versions must be consecutive from 0, and keys must be non-null.
    With ``sort_keys``, files are range-partitioned by key.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        keys: Sequence[str],
        compact_every: int = COMPACT_EVERY,
        sort_keys: bool = False,
    ) -> None:
        super().__init__(spark, path, schema)
        self.keys = list(keys)
        self.compact_every = compact_every
        self.sort_keys = sort_keys

    def upsert(self, version: int, changes_df: DataFrame) -> None:
        """Upsert ``changes_df``, which must have at most one row per key."""
        if version % self.compact_every == 0:
            changes_df = self._overlay(self.read(before=version), changes_df)
        self._write(
            version, changes_df.orderBy(*self.keys) if self.sort_keys else changes_df
        )

    def read(
        self, before: int | None = None, where: Column | str = "true"
    ) -> DataFrame:
        """Read the latest row for each key, using only versions below ``before`` if given.

        ``where`` is pushed down to the scans so that Parquet statistics can skip most of the
        table. It must be monotonic: once true for a key's row, it stays true for its later rows.
        """
        latest = self._newest(before)
        versions = range(
            max(latest, 0) // self.compact_every * self.compact_every, latest + 1
        )
        base_df = self._read(versions[:1]).filter(where).drop("version")
        if len(versions) <= 1:
            return base_df
        changes_df = self._read(versions[1:]).filter(where)
        return self._overlay(base_df, max_row_per_key(changes_df, self.keys, "version"))

    def _overlay(self, base_df: DataFrame, changes_df: DataFrame) -> DataFrame:
        unchanged_df = base_df.join(changes_df, self.keys, "left_anti")
        return changes_df.select(*self.columns).unionByName(unchanged_df)
