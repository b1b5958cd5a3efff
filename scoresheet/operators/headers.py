"""Parse raw header text into typed game records and derive the features used by reports."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scoresheet.functions.outcomes import is_finished, outcome_flags
from scoresheet.functions.pace import base_seconds, time_category
from scoresheet.functions.ratings import elo_bracket
from scoresheet.functions.tags import header_integer, header_value, is_game_start
from scoresheet.operators.projection import with_columns_no_pushdown

# Schema of a parsed game: field name -> (data type, source header tag).
GAME_FIELDS = {
    "white_elo": ("int", "WhiteElo"),
    "black_elo": ("int", "BlackElo"),
    "result": ("string", "Result"),
    "time_control": ("string", "TimeControl"),
    "opening": ("string", "Opening"),
}
REQUIRED_FIELDS = ("white_elo", "result")

GAMES_VIEW = "games"


def header_blocks(blocks: DataFrame) -> DataFrame:
    """Filter to game header blocks and rename ``block_text`` to ``header``."""
    return blocks.filter(is_game_start(F.col("block_text"))).withColumnRenamed(
        "block_text", "header"
    )


def header_field(name: str) -> Column:
    """Extract one of ``GAME_FIELDS`` from the ``header`` column; null if missing or malformed."""
    data_type, tag = GAME_FIELDS[name]
    parser = header_integer if data_type == "int" else header_value
    return parser(F.col("header"), tag)


def with_game_fields(headers: DataFrame) -> DataFrame:
    """Add ``GAME_FIELDS`` to every row. Optional fields are only parsed if used downstream."""
    fields = {name: header_field(name) for name in GAME_FIELDS}
    required = {name: fields.pop(name) for name in REQUIRED_FIELDS}
    parsed_df = with_columns_no_pushdown(headers, **required).withColumns(fields)
    return parsed_df.select(*headers.columns, *GAME_FIELDS)


def has_required_fields() -> Column:
    """Check that White's rating and the result are non-null. The game may be unfinished."""
    return F.col("white_elo").isNotNull() & F.col("result").isNotNull()


def is_reportable() -> Column:
    """Check that a game qualifies for reports: it has White's rating and is finished."""
    return F.col("white_elo").isNotNull() & is_finished(F.col("result"))


def parse_games(headers: DataFrame) -> DataFrame:
    """Replace ``header`` with ``GAME_FIELDS``, dropping games that lack a required field."""
    return with_game_fields(headers).filter(has_required_fields()).drop("header")


def with_time_category(games: DataFrame) -> DataFrame:
    """Add ``base_seconds`` and ``time_category`` columns derived from ``time_control``."""
    df = games.withColumn("base_seconds", base_seconds(F.col("time_control")))
    return df.withColumn("time_category", time_category(F.col("base_seconds")))


def game_features(games: DataFrame) -> DataFrame:
    """Return reportable games with rating bracket, base time, time category and outcome flags."""
    reportable_games = games.filter(is_reportable()).withColumn(
        "elo_bracket", elo_bracket(F.col("white_elo"))
    )
    return with_time_category(reportable_games).withColumns(
        outcome_flags(F.col("result"))
    )


def block_features(blocks: DataFrame) -> DataFrame:
    """Parse the game headers in raw blocks and compute their ``game_features``."""
    return game_features(parse_games(header_blocks(blocks)))


def register_view(features: DataFrame, name: str = GAMES_VIEW) -> DataFrame:
    """Register ``features`` as a temporary SQL view and return the view."""
    features.createOrReplaceTempView(name)
    return features.sparkSession.table(name)
