"""Streaming jobs over raw archive content: whole files, blocks and lines."""

from __future__ import annotations

import time
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scoresheet.functions.outcomes import OUTCOME_SCHEMA, count_outcomes, sum_outcomes
from scoresheet.operators.headers import block_features, game_features
from scoresheet.operators.ranking import max_row_per_key
from scoresheet.operators.rating_pairs import extract_rating_pairs, rating_tags
from scoresheet.plans.loading import StagedGames
from scoresheet.plans.reports import MIN_BRACKET_GAMES, outcome_counts
from scoresheet.sources.archives import Archives
from scoresheet.sources.storage import job_folder, materialize
from scoresheet.sources.tables import ANY_FILE_AGE, stream_table
from scoresheet.sources.versioned import KeyedTable, LogTable, SnapshotTable
from scoresheet.streaming.batches import for_each_batch


def _category_totals(spark: SparkSession, output: str) -> SnapshotTable:
    schema = f"time_category string, {OUTCOME_SCHEMA}"
    return SnapshotTable(spark, f"{output}/category_totals", schema)


def _update_totals(totals: SnapshotTable, games: DataFrame, version: int) -> None:
    new_counts_df = game_features(games).groupBy("time_category").agg(*count_outcomes())
    counts_df = new_counts_df.union(totals.read(before=version))
    totals.replace(version, counts_df.groupBy("time_category").agg(*sum_outcomes()))


def ingest_archives(
    files_df: DataFrame, output: str, every: str | None = None
) -> DataFrame:
    """Load a stream of uploads into ``StagedGames``, updating and returning per-category totals."""
    spark = files_df.sparkSession
    staged_games = StagedGames(spark, output)
    totals = _category_totals(spark, output)

    def process_batch(batch_df: DataFrame, version: int) -> None:
        _update_totals(
            totals, staged_games.load(Archives.of(batch_df), version), version
        )

    for_each_batch(files_df, output, process_batch, every=every)
    return totals.read()


def watch_archives(
    spark: SparkSession, path: str, output: str, every: timedelta | None = None
) -> DataFrame:
    """Ingest a directory like ``ingest_archives``, once or by polling at interval ``every``.

    Each poll lists the directory again. A file stream would process each path only once and
    miss uploads that are completed or repaired later.
    """
    staged_games = StagedGames(spark, output)
    totals = _category_totals(spark, output)
    while True:
        staged_games.load_path(path)
        for version in range(totals.next_version(), staged_games.next_version()):
            _update_totals(totals, staged_games.added(version), version)
        if every is None:
            return totals.read()
        time.sleep(every.total_seconds())


def stream_bracket_outcomes(
    blocks: DataFrame,
    output: str,
    min_games: int = MIN_BRACKET_GAMES,
    every: str | None = None,
) -> DataFrame:
    """Publish outcome totals per rating bracket after each batch of raw blocks, and return them."""
    schema = f"elo_bracket int, {OUTCOME_SCHEMA}, reportable boolean"
    totals = SnapshotTable(blocks.sparkSession, f"{output}/bracket_totals", schema)
    counts_df = outcome_counts(block_features(blocks), "elo_bracket")
    counts_df = counts_df.withColumn("reportable", F.col("total_games") > min_games)
    for_each_batch(
        counts_df,
        output,
        lambda df, version: totals.replace(version, df),
        "complete",
        every,
    )
    return totals.read()


def stream_rating_pairs(
    lines: DataFrame, output: str, every: str | None = None
) -> DataFrame:
    """Append the rating pairs of finished games to a table as lines arrive, and return it.

    The stream fails if an archive's lines arrive out of order. Batch boundaries may fall anywhere.
    """
    return _stream_pairs_from_tags(rating_tags(lines, strict=True), output, every)


def backfill_rating_pairs(lines: DataFrame, output: str) -> DataFrame:
    """Extract rating pairs like ``stream_rating_pairs`` from a backlog of unordered lines.

    The backlog is first filtered to its rating tags in bounded, separately committed batches.
    Only those tags, a small fraction of the input, are then sorted together.
    """
    tags_df = rating_tags(lines, strict=True)
    path = f"{output}/rating_tags"
    writer = tags_df.writeStream.trigger(availableNow=True)
    writer.start(
        path, "parquet", checkpointLocation=f"{path}_checkpoint"
    ).awaitTermination()
    staged_df = (
        lines.sparkSession.readStream.schema(tags_df.schema)
        .options(**ANY_FILE_AGE)
        .parquet(path)
    )
    return _stream_pairs_from_tags(staged_df, output)


def _stream_pairs_from_tags(
    stream_df: DataFrame, output: str, every: str | None = None
) -> DataFrame:
    """Extract rating pairs from a stream of ``rating_tags``.

    The latest line per archive and tag is stored and prepended to that archive's next batch, to
    complete headers split across batches. Unlike per-archive streaming state, this lets multiple
    tasks process one large archive in parallel.
    """
    spark = stream_df.sparkSession
    keys = ["archive_id", "tag"]
    pairs_table = LogTable(
        spark,
        f"{output}/rating_pairs",
        "archive_id bigint, line_pos bigint, result string, white_elo int, black_elo int, "
        "average_elo double",
        merge_every=None,
    )
    last_tags_table = KeyedTable(
        spark,
        f"{output}/last_tags",
        "archive_id bigint, line_pos bigint, tag string, value string",
        keys,
    )

    def process_batch(batch_df: DataFrame, version: int) -> None:
        tags_df = materialize(batch_df)
        offsets_df = tags_df.groupBy("archive_id").agg(
            F.min("line_pos").alias("resumes_at")
        )
        previous_df = last_tags_table.read(before=version).join(
            offsets_df, "archive_id"
        )
        if out_of_order := previous_df.filter(
            F.col("line_pos") >= F.col("resumes_at")
        ).first():
            raise ValueError(
                f"lines of archive {out_of_order.archive_id} arrived out of order"
            )
        pairs_table.append(
            version,
            extract_rating_pairs(
                tags_df.unionByName(previous_df.drop("resumes_at")), strict=True
            ),
        )
        carryover_df = tags_df.filter(F.col("tag") != "BlackElo")
        last_tags_table.upsert(version, max_row_per_key(carryover_df, keys, "line_pos"))

    for_each_batch(stream_df, output, process_batch, every=every)
    return pairs_table.read()


def run_stream_archive_ingest(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Ingest archive files as they arrive and update the time-category totals."""
    files_df = stream_table(spark, data_dir, "archive_files")
    return ingest_archives(files_df, job_folder(spark, output, "ingest"))


def run_stream_bracket_outcomes(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Maintain the rating-bracket totals from a stream of raw blocks."""
    blocks = stream_table(spark, data_dir, "pgn_blocks")
    return stream_bracket_outcomes(blocks, job_folder(spark, output, "brackets"))


def run_stream_rating_pairs(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Extract results and rating pairs from archive lines that arrive in batches."""
    lines = stream_table(spark, data_dir, "pgn_lines")
    return backfill_rating_pairs(lines, job_folder(spark, output, "rating-pairs"))
