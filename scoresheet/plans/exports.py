"""CSV exports of archives: full games, rating samples and line previews."""

from __future__ import annotations

import logging
import math
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from scoresheet.errors import NoGamesError
from scoresheet.functions.movetext import strip_annotations
from scoresheet.functions.ratings import elo_bracket
from scoresheet.operators.compare import diff_signed
from scoresheet.operators.headers import is_reportable
from scoresheet.operators.ordering import validate_limit, group_offsets, with_row_number
from scoresheet.operators.ranking import top_k_per_group
from scoresheet.operators.rating_pairs import (
    PAIR_COLUMNS,
    extract_first_rating_pairs,
    extract_rating_pairs,
    rating_tags,
)
from scoresheet.operators.records import (
    EXPORT_FIELDS,
    EXPORT_HEADER,
    assemble_games_by_record_and_line,
    assemble_games,
    extract_export_fields,
    line_order,
)
from scoresheet.sources.archives import Archives, load_archives
from scoresheet.sources.csv_files import write_csv
from scoresheet.sources.storage import job_folder, materialize
from scoresheet.sources.tables import load_table

log = logging.getLogger(__name__)

# The spreadsheet row limit, minus one row for the header.
SPREADSHEET_ROWS = 1_048_575
GAMES_PER_FILE = 50
PREVIEW_LINES = 10_050_000
PREVIEW_WIDTH = 200
GAMES_PER_BRACKET = 200


class Export(NamedTuple):
    """The DataFrame, output directory and row count of a CSV export."""

    rows: DataFrame
    path: str
    written: int


def _write(
    df: DataFrame,
    path: str,
    order: Sequence[str],
    columns: Sequence[Column] | None = None,
) -> Export:
    row_count = write_csv(df, path, order, columns)
    log.info("wrote %d rows to %s", row_count, path)
    return Export(df, path, row_count)


def _export(
    df: DataFrame,
    path: str,
    order: Sequence[str],
    columns: Sequence[Column] | None = None,
) -> Export:
    # Sorting adds a scan to sample range boundaries, so materialize to avoid parsing twice.
    return _write(materialize(df), path, order, columns)


def _export_games(
    games: DataFrame, source_id_col: str, output: str, bare_moves: bool
) -> Export:
    if bare_moves:
        games = games.withColumn("moves", strip_annotations(F.col("moves")))
    columns = [
        F.col(field).alias(name) for field, name in zip(EXPORT_FIELDS, EXPORT_HEADER)
    ]
    return _export(
        games, f"{output}/games_csv", [source_id_col, "game_number"], columns
    )


def convert_by_record(
    archives: Archives, output: str, bare_moves: bool = False
) -> Export:
    """Write every game as a seven-column CSV row, splitting records at each Event line.

    Invalid bytes are dropped. ``bare_moves`` strips comments from the Moves column.
    """
    games = extract_export_fields(archives.records(errors="ignore"))
    return _export_games(games, "file_id", output, bare_moves)


def convert_by_line(lines: DataFrame, output: str, bare_moves: bool = False) -> Export:
    """Write the games CSV from ordered lines, for archives that lack empty lines or Event tags."""
    return _export_games(assemble_games(lines), "archive_id", output, bare_moves)


def converter_disagreements(lines: DataFrame) -> DataFrame:
    """Return games whose counts differ between the converters, which indicates malformed input."""
    sign = F.when(F.col("by_record"), 1).otherwise(-1)
    games = (
        assemble_games_by_record_and_line(lines)
        .withColumn("sign", sign)
        .drop("by_record")
    )
    return diff_signed(games, "sign", sides=("record", "line"))


def sample_ratings(
    lines: DataFrame, output: str, limit: int = SPREADSHEET_ROWS, strict: bool = False
) -> Export:
    """Write the first ``limit`` rating pairs across all archives, in archive ID order."""
    validate_limit(limit)
    pairs = materialize(extract_rating_pairs(rating_tags(lines, strict), strict))
    pair_counts = pairs.groupBy("archive_id").agg(F.count("*").alias("pairs"))
    game_number = F.col("offset") + F.col("place")
    sample = (
        with_row_number(pairs, line_order(), "place")
        .filter(F.col("place") <= limit)
        .join(group_offsets(pair_counts, "archive_id", "pairs"), "archive_id")
        .filter(game_number <= limit)
        .select(game_number.alias("game_number"), *PAIR_COLUMNS)
    )
    return _export(sample, f"{output}/ratings_csv", ["game_number"])


def sample_ratings_per_file(
    archives: Archives,
    output: str,
    limit: int = GAMES_PER_FILE,
    max_lines: float = math.inf,
) -> Export:
    """Write the rating pairs of each file's first ``limit`` finished games.

    ``max_lines``, from ``Archives.lines_needed``, avoids scanning the rest of each file.
    Raises ``NoGamesError`` if no game qualifies, leaving any existing export intact.
    """
    validate_limit(limit)
    pairs = materialize(
        extract_first_rating_pairs(archives.stretches(max_lines), max(limit, 1))
    )
    if pairs.isEmpty():
        raise NoGamesError("no finished game with two numeric ratings was found")
    sample = pairs.filter(F.col("game_number") <= limit)
    path = f"{output}/ratings_csv"
    return _write(sample, path, ["file_id", "game_number"])


def preview_lines(
    archives: Archives,
    output: str,
    limit: int = PREVIEW_LINES,
    width: int = PREVIEW_WIDTH,
) -> Export:
    """Write the first ``limit`` lines across all files, each truncated to ``width`` characters."""
    validate_limit(limit)
    if width < 0:
        raise ValueError(f"the width must not be negative, but is {width}")
    preview = archives.first_lines(limit).select(
        F.col("line_number").alias("source_line_number"),
        F.substring("raw_pgn_line", 1, width).alias("raw_pgn_preview"),
    )
    return _write(preview, f"{output}/preview_csv", order=())


def sample_brackets(
    games: DataFrame, output: str, size: int = GAMES_PER_BRACKET, seed: int = 0
) -> Export:
    """Write a stratified sample of ``size`` finished games per rating bracket, with weights.

    Selects the games with the smallest hash of ID and ``seed``, so the sample is uniform, has
    exactly the requested size and does not depend on row order or parallelism.
    """
    game_id = F.col("game_id")
    eligible_games = games.filter(is_reportable()).select(
        game_id,
        elo_bracket(F.col("white_elo")).alias("elo_bracket"),
        "white_elo",
        "result",
    )
    order = [F.xxhash64(F.lit(seed), game_id), game_id]
    sampled_games = top_k_per_group(
        eligible_games,
        ["elo_bracket"],
        order,
        size,
        spread_by=F.shiftright(game_id, 16),
    )
    weight = F.count("*") / F.least(F.count("*"), F.lit(max(size, 1)))
    weights = eligible_games.groupBy("elo_bracket").agg(weight.alias("weight"))
    sample = sampled_games.join(weights, "elo_bracket").select(
        *eligible_games.columns, "weight"
    )
    return _export(sample, f"{output}/sample_csv", ["elo_bracket", "game_id"])


def run_convert_archives_by_record(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Convert archive files to a CSV of games, splitting records at each Event line."""
    output = job_folder(spark, output, "convert")
    return convert_by_record(load_archives(spark, data_dir).screen(output), output).rows


def run_convert_archives_by_line(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Assemble ordered archive lines into a CSV of games."""
    lines = load_table(spark, data_dir, "pgn_lines")
    return convert_by_line(lines, job_folder(spark, output, "convert")).rows


def run_converter_disagreements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the games on which the record-based and line-based converters disagree."""
    return converter_disagreements(load_table(spark, data_dir, "pgn_lines"))


def run_rating_sample_lenient(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    limit: int = SPREADSHEET_ROWS,
) -> DataFrame:
    """Export the first games that have a result and two ratings, sized for a spreadsheet."""
    lines = load_table(spark, data_dir, "pgn_lines")
    return sample_ratings(lines, job_folder(spark, output, "ratings"), limit).rows


def run_rating_sample_strict(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    limit: int = GAMES_PER_FILE,
) -> DataFrame:
    """Export each archive file's first finished games that have two ratings."""
    output = job_folder(spark, output, "ratings")
    return sample_ratings_per_file(
        load_archives(spark, data_dir).screen(output), output, limit
    ).rows


def run_line_preview_export(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    limit: int = PREVIEW_LINES,
    width: int = PREVIEW_WIDTH,
) -> DataFrame:
    """Export numbered, truncated archive lines for inspection."""
    output = job_folder(spark, output, "preview")
    return preview_lines(
        load_archives(spark, data_dir).screen(output), output, limit, width
    ).rows


def run_stratified_game_sample(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Export a reproducible sample of games, stratified by rating bracket, with weights."""
    games = load_table(spark, data_dir, "games")
    return sample_brackets(games, job_folder(spark, output, "sample")).rows
