"""Player-level transformations of games. Name matching is exact and case-sensitive."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from scoresheet.functions.dates import MINUTE, seconds_between, time_bucket
from scoresheet.functions.outcomes import is_finished, white_score

SESSION_GAP_SECONDS = 30 * MINUTE


def filter_contested_games(games: DataFrame) -> DataFrame:
    """Return finished games between two different named players."""
    players_differ = F.col("white_player") != F.col("black_player")
    return games.filter(is_finished(F.col("result")) & players_differ)


def with_player_pair(games: DataFrame) -> DataFrame:
    """Add ``player_a`` and ``player_b``: both names in code point order, regardless of colour."""
    name_cols = ("white_player", "black_player")
    return games.withColumns(
        {"player_a": F.least(*name_cols), "player_b": F.greatest(*name_cols)}
    )


def explode_sides(df: DataFrame) -> DataFrame:
    """Explode each row into one row per side, adding ``is_white`` and that side's ``player``."""
    sides = df.withColumn("is_white", F.explode(F.array(F.lit(True), F.lit(False))))
    return sides.withColumn(
        "player", value_for_side(F.col("white_player"), F.col("black_player"))
    )


def value_for_side(white_value: Column, black_value: Column) -> Column:
    """Select the value for the row's side in the output of ``explode_sides``."""
    return F.when(F.col("is_white"), white_value).otherwise(black_value)


def get_player_appearances(games: DataFrame) -> DataFrame:
    """Return one row per game and named player, excluding games with one player on both sides.

    Adds ``player``, ``is_white``, ``opponent``, ``elo``, ``opponent_elo``, ``rating_diff`` and
    ``score``, which is null unless the game is finished.
    """
    white = F.col("white_player")
    black = F.col("black_player")
    white_points = white_score(F.col("result"))
    sides = explode_sides(games.filter(~white.eqNullSafe(black))).filter(
        F.col("player").isNotNull()
    )
    return sides.withColumns(
        {
            "opponent": value_for_side(black, white),
            "elo": value_for_side(F.col("white_elo"), F.col("black_elo")),
            "opponent_elo": value_for_side(F.col("black_elo"), F.col("white_elo")),
            "rating_diff": value_for_side(
                F.col("white_rating_diff"), F.col("black_rating_diff")
            ),
            "score": value_for_side(white_points, 1 - white_points),
        }
    )


def pairings(games: DataFrame, *keys: Column) -> DataFrame:
    """Aggregate contested games to ``games`` and ``white_points`` by ``keys``, White and Black."""
    return (
        filter_contested_games(games)
        .groupBy(*keys, "white_player", "black_player")
        .agg(
            F.count("*").alias("games"),
            F.sum(white_score(F.col("result"))).alias("white_points"),
        )
    )


def aggregate_player_pairings(pairs: DataFrame) -> DataFrame:
    """Count ``games`` and ``pairings`` per ``player`` from the output of ``pairings``."""
    by_player = explode_sides(pairs).groupBy("player")
    return by_player.agg(F.sum("games").alias("games"), F.count("*").alias("pairings"))


def build_partial_sessions(
    starts: DataFrame, gap_seconds: int = SESSION_GAP_SECONDS
) -> DataFrame:
    """Aggregate ``started_at`` into one partial session per ``player`` and ``gap_seconds`` bucket.

    Games in the same time bucket always share a session. This limits skew: however many games a
    bot plays, it produces at most one row per bucket.
    """
    bucket = time_bucket(F.col("started_at"), gap_seconds).alias("slot")
    partial_sessions = starts.groupBy("player", bucket).agg(
        F.min("started_at").alias("first_start"),
        F.max("started_at").alias("last_start"),
        F.count("*").alias("games"),
    )
    return partial_sessions.drop("slot")


def merge_sessions(
    sessions: DataFrame, gap_seconds: int = SESSION_GAP_SECONDS
) -> DataFrame:
    """Merge a player's partial or full sessions that overlap or are within ``gap_seconds``."""
    window = Window.partitionBy("player").orderBy("first_start")
    prev_last_start = F.max("last_start").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    elapsed_seconds = seconds_between(prev_last_start, F.col("first_start"))
    return (
        sessions.withColumn("opens", elapsed_seconds > gap_seconds)
        .withColumn("session", F.count_if("opens").over(window))
        .groupBy("player", "session")
        .agg(
            F.min("first_start").alias("first_start"),
            F.max("last_start").alias("last_start"),
            F.sum("games").alias("games"),
        )
        .drop("session")
    )
