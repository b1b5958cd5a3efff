"""Ingest archives and existing exports into layouts that downstream jobs can read in parallel."""

from __future__ import annotations

import logging
from dataclasses import replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from scoresheet.errors import CountMismatchError
from scoresheet.functions.dates import parse_date, parse_timestamp, utc_date
from scoresheet.functions.tags import (
    extract_first_tag_value,
    header_value,
    is_game_start,
)
from scoresheet.operators.headers import has_required_fields, with_game_fields
from scoresheet.operators.lookup import join_lookup
from scoresheet.operators.projection import with_columns_no_pushdown
from scoresheet.operators.records import EXPORT_FIELDS, EXPORT_HEADER
from scoresheet.sources import decoding
from scoresheet.sources.archives import (
    CHECKED_PART_SCHEMA,
    Archives,
    is_corrupt,
    load_archives,
)
from scoresheet.sources.csv_files import has_cell_count, split_raw_cells, unquote
from scoresheet.sources.game_text import UNDATED, read_game_lines, write_game_text
from scoresheet.sources.listing import list_files
from scoresheet.sources.storage import (
    job_folder,
    materialize,
    materialize_with_metrics,
    write_table,
)
from scoresheet.sources.tables import load_table
from scoresheet.sources.versioned import LogTable

log = logging.getLogger(__name__)

ACCEPTED = "accepted"
QUARANTINED = "quarantined"
STAGED_GAME_SCHEMA = (
    "file_id bigint, game_number bigint, site string, white_player string, black_player string, "
    "white_elo int, black_elo int, result string, time_control string, opening string, "
    "started_at timestamp"
)
_FILE_STATE = ["file_id", "size_bytes", "modified_ns"]


class StagedGames:
    """A typed game table, partitioned by month of play, that ingests each archive file once.

    Unreadable files and games missing a required field go to the ``status=quarantined``
    partition; quarantined games keep their raw header. A load logs its files first and is
    committed only once its games are also written, so a partial load is never visible to
    readers and is overwritten by the next one.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        schema = f"{STAGED_GAME_SCHEMA}, header string, status string, month string"
        self._spark = spark
        # Loads never read previously loaded games, so compaction would have no benefit.
        self._games = LogTable(spark, f"{folder}/games", schema, merge_every=None)
        self._files = LogTable(
            spark, f"{folder}/files", f"{CHECKED_PART_SCHEMA}, status string"
        )

    def next_version(self) -> int:
        """Return the version number of the next load."""
        return self._games.next_version()

    def load(self, archives: Archives, version: int | None = None) -> DataFrame:
        """Append and return the games from uploads whose IDs are not yet in the file log."""
        version = self.next_version() if version is None else version
        # Compare IDs only, then filter the binary data by the smaller set (new or seen IDs).
        seen_ids = self._files.read(before=version).select(
            "file_id", F.lit(True).alias("seen")
        )
        incoming_ids = (
            archives.parts.select("file_id")
            .join(seen_ids, "file_id", "left")
            .distinct()
        )
        ids, metrics = materialize_with_metrics(
            incoming_ids, all=F.count("file_id"), seen=F.count("seen")
        )
        use_semi_join = 2 * metrics["seen"] > metrics["all"]
        lookup_ids = ids.filter(F.col("seen").isNull() == use_semi_join).select(
            "file_id"
        )
        new_parts = join_lookup(
            archives.parts,
            lookup_ids,
            "file_id",
            "left_semi" if use_semi_join else "left_anti",
        )
        return self._add(replace(archives, parts=new_parts), version)

    def load_path(self, path: str) -> DataFrame:
        """Append and return the games from new files in a directory or glob.

        An unreadable or empty file is retried once its size or modification time changes. A file
        modified after a successful load is not reloaded, but triggers a warning on every run.
        """
        version = self.next_version()
        attempts = self._attempts(version)
        loaded_files = attempts.filter("loaded").select("file_id", "loaded")
        changed_files = list_files(self._spark, path).join(
            attempts, _FILE_STATE, "left_anti"
        )
        changed_files = materialize(changed_files.join(loaded_files, "file_id", "left"))
        for file in changed_files.filter("loaded").select("path").toLocalIterator():
            log.warning("%s has changed since its games were loaded", file.path)
        pending_files = changed_files.filter(F.col("loaded").isNull())
        if pending_files.isEmpty():
            return self.games().drop("month").limit(0)
        return self._add(Archives.listed(pending_files), version)

    def _attempts(self, before: int) -> DataFrame:
        """Return each attempted file state (ID, size, mtime) with a ``loaded`` success flag."""
        is_loaded = F.bool_and(F.col("status") == ACCEPTED) & ~F.col(
            "size_bytes"
        ).eqNullSafe(0)
        return (
            self._files.read(before)
            .groupBy(*_FILE_STATE)
            .agg(is_loaded.alias("loaded"))
        )

    def _add(self, archives: Archives, version: int) -> DataFrame:
        def append_file_log(checked_parts: DataFrame) -> DataFrame:
            return self._files.append(
                version, _with_validation_status(checked_parts, ~is_corrupt()), "status"
            )

        readable = archives.screen_into(append_file_log, counting=decoding.GAMES)
        # Deduplicating shuffles all file contents, so check the file log for duplicates first.
        keys = ["file_id", "part_start"]
        if (
            not self._files.added(version)
            .groupBy(*keys)
            .count()
            .filter("count > 1")
            .isEmpty()
        ):
            readable = replace(readable, parts=readable.parts.dropDuplicates(keys))
        # Rebalance to avoid small files without writing a skewed month in a single task.
        games = _parse_games(readable.records()).hint("rebalance", "status", "month")
        self._games.append(version, games, "status", "month")
        return self.added(version)

    def added(self, version: int) -> DataFrame:
        """Return the games accepted in the given load version."""
        return _filter_by_status(self._games.added(version), ACCEPTED).drop(
            "header", "month"
        )

    def games(self) -> DataFrame:
        """Return all accepted games, including ``month`` (yyyy-MM) for partition pruning."""
        return _filter_by_status(self._games.read(), ACCEPTED).drop("header")

    def quarantined_games(self) -> DataFrame:
        """Return the ``file_id``, ``game_number`` and raw ``header`` of quarantined games."""
        quarantined = _filter_by_status(self._games.read(), QUARANTINED)
        return quarantined.select("file_id", "game_number", "header")

    def quarantined_files(self) -> DataFrame:
        """Return the truncated or corrupt files from which no games were loaded."""
        version = self.next_version()
        quarantined = _filter_by_status(self._files.read(before=version), QUARANTINED)
        return quarantined.join(
            self._attempts(version).filter("loaded"), "file_id", "left_anti"
        )


def _with_validation_status(df: DataFrame, is_valid: Column) -> DataFrame:
    return df.withColumn("status", F.when(is_valid, ACCEPTED).otherwise(QUARANTINED))


def _filter_by_status(df: DataFrame, status: str) -> DataFrame:
    return df.filter(F.col("status") == status).drop("status")


def _parse_games(records: DataFrame) -> DataFrame:
    header = F.col("header")
    is_valid = has_required_fields()
    tags = {
        "site": "Site",
        "white_player": "White",
        "black_player": "Black",
        "date": "UTCDate",
        "time": "UTCTime",
    }
    month = F.substring(utc_date(F.col("started_at")).cast("string"), 1, 7)
    return (
        _with_validation_status(with_game_fields(records.drop("movetext")), is_valid)
        .withColumns({name: header_value(header, tag) for name, tag in tags.items()})
        .withColumn("started_at", parse_timestamp(F.col("date"), F.col("time")))
        .withColumn("month", F.coalesce(month, F.lit(UNDATED)))
        .withColumn("header", F.when(~is_valid, header))
        .drop("date", "time")
    )


def resplit_by_day(archives: Archives, output: str) -> DataFrame:
    """Rewrite archives as splittable text under ``game_text``, partitioned by the Date tag.

    Returns daily game, line and byte counts computed from the written output. Raises
    ``CountMismatchError`` if the source and output game counts differ.
    """
    spark = archives.parts.sparkSession
    path = f"{output}/game_text"
    line = F.col("raw_pgn_line")
    games = archives.game_texts().withColumn(
        "date", extract_first_tag_value(F.col("game_text"), "Date")
    )
    write_game_text(games.withColumn("game_date", parse_date(F.col("date"))), path)
    daily_counts, metrics = materialize_with_metrics(
        read_game_lines(spark, path)
        .groupBy("game_date")
        .agg(
            F.count_if(is_game_start(line)).alias("games"),
            F.count("*").alias("text_lines"),
            F.sum(F.octet_length(line) + 1).alias("text_bytes"),
        ),
        games=F.sum("games"),
    )
    source_count = archives.game_counts().agg(F.sum("games")).first()[0]
    if (source_count or 0) != (metrics["games"] or 0):
        raise CountMismatchError(
            f"{source_count} games were read, but {metrics['games']} written"
        )
    return daily_counts


def load_exports(lines: DataFrame, output: str) -> DataFrame:
    """Load the ``csv_line`` rows of seven-column game exports, validating each independently.

    Valid lines become typed rows in ``exports/status=ok``; invalid lines keep their raw text in
    ``exports/status=malformed``. Empty lines and header lines are skipped.
    """
    line, cells = F.col("csv_line"), F.col("cells")
    data_lines = lines.filter(~line.isin("", ",".join(EXPORT_HEADER)))
    split_lines = with_columns_no_pushdown(
        data_lines,
        cells=F.when(has_cell_count(line, len(EXPORT_FIELDS)), split_raw_cells(line)),
    )
    parsed_rows = (
        split_lines.select(
            "line_id",
            F.when(cells.isNull(), "malformed").otherwise("ok").alias("status"),
            *(
                unquote(cells[index]).alias(name)
                for index, name in enumerate(EXPORT_FIELDS)
            ),
            F.when(cells.isNull(), line).alias("csv_line"),
        )
        .withColumn("date", parse_date(F.col("date")))
        .withColumnRenamed("date", "game_date")
    )
    return write_table(parsed_rows, f"{output}/exports", "status").drop("csv_line")


def run_stage_games_table(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Incrementally load archive files into a typed game table, and return the table."""
    table = StagedGames(spark, job_folder(spark, output, "stage"))
    table.load(load_archives(spark, data_dir))
    return table.games().drop("month")


def run_resplit_archives_by_day(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Rewrite archive files as splittable game text, partitioned by day."""
    output = job_folder(spark, output, "resplit")
    return resplit_by_day(load_archives(spark, data_dir).screen(output), output)


def run_load_game_exports(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Load existing CSV game exports into a typed table, quarantining malformed lines."""
    lines = load_table(spark, data_dir, "export_lines")
    return load_exports(lines, job_folder(spark, output, "exports"))
