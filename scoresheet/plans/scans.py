"""Jobs that load raw archives as lines, blocks, records and typed games."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scoresheet.functions.text import decode_utf8, remove_replacement_chars
from scoresheet.operators.headers import (
    GAME_FIELDS,
    game_features,
    header_blocks,
    parse_games,
    register_view,
)
from scoresheet.sources.archives import Archives, load_archives
from scoresheet.sources.storage import job_folder
from scoresheet.sources.tables import load_table


def repair_invalid_text(archives: Archives) -> DataFrame:
    """Decode each invalid UTF-8 line two ways: bad bytes replaced with U+FFFD, and dropped."""
    replaced = decode_utf8(F.col("line_bytes"))
    return archives.invalid_lines().select(
        "file_id",
        "line_number",
        replaced.alias("replaced_line"),
        remove_replacement_chars(replaced).alias("ignored_line"),
    )


def _load_readable_archives(
    spark: SparkSession, data_dir: str, output: str | None
) -> Archives:
    return load_archives(spark, data_dir).screen(job_folder(spark, output, "scan"))


def run_scan_archive_lines(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Return all lines from readable archive files, with per-file line numbers."""
    return _load_readable_archives(spark, data_dir, output).lines()


def run_scan_header_blocks(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Split archive files on empty lines and return the game header blocks."""
    return _load_readable_archives(spark, data_dir, output).header_blocks()


def run_scan_game_records(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Return the raw header and movetext of every game in the readable archive files."""
    return _load_readable_archives(spark, data_dir, output).records()


def run_repair_invalid_text(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Return archive lines with invalid UTF-8, repaired by replacing and by dropping bad bytes."""
    return repair_invalid_text(_load_readable_archives(spark, data_dir, output))


def run_parse_game_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse raw header blocks into typed game records, including unfinished games."""
    headers = header_blocks(load_table(spark, data_dir, "pgn_blocks"))
    return parse_games(headers).select("block_id", *GAME_FIELDS)


def run_game_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add bracket, time category and outcome flags to finished games, and register a SQL view."""
    games = load_table(spark, data_dir, "games").select("game_id", *GAME_FIELDS)
    return register_view(game_features(games))
