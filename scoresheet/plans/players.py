"""Per-player and head-to-head statistics.

One bot can account for a large share of all games. To avoid skew, these jobs never shuffle all of
a player's games to one partition: they aggregate in stages or sort within time buckets.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from scoresheet.functions.dates import HOUR, time_bucket, utc_date
from scoresheet.functions.outcomes import DRAW, WHITE_WIN, is_finished, white_score
from scoresheet.operators.ordering import RowOrder, with_running_total
from scoresheet.operators.players import (
    get_player_appearances,
    filter_contested_games,
    with_player_pair,
)
from scoresheet.sources.tables import load_table


def player_colour_summary(games: DataFrame) -> DataFrame:
    """Return each player's games and score by colour, opponent count and top opening as White."""
    appearances = get_player_appearances(games.filter(is_finished(F.col("result"))))
    colour_conditions = {"white": F.col("is_white"), "black": ~F.col("is_white")}
    by_opponent = appearances.groupBy("player", "opponent").agg(
        *(
            F.count_if(condition).alias(f"{colour}_games")
            for colour, condition in colour_conditions.items()
        ),
        *(
            F.sum(F.when(condition, F.col("score"))).alias(f"{colour}_points")
            for colour, condition in colour_conditions.items()
        ),
    )
    scores = by_opponent.groupBy("player").agg(
        F.sum("white_games").alias("white_games"),
        F.try_divide(F.sum("white_points"), F.sum("white_games")).alias("white_score"),
        F.sum("black_games").alias("black_games"),
        F.try_divide(F.sum("black_points"), F.sum("black_games")).alias("black_score"),
        F.count("opponent").alias("opponents"),
    )
    opening_counts = (
        appearances.filter(F.col("is_white") & F.col("opening").isNotNull())
        .groupBy("player", "opening")
        .count()
    )
    top_opening = F.min_by("opening", F.struct(-F.col("count"), "opening")).alias(
        "usual_opening"
    )
    return scores.join(
        opening_counts.groupBy("player").agg(top_opening), "player", "left"
    )


def player_rating_history(games: DataFrame) -> DataFrame:
    """Return each player's daily first, last, min and max rating, plus the running maximum."""
    rated_appearances = get_player_appearances(games).filter(
        F.col("started_at").isNotNull() & F.col("elo").isNotNull()
    )
    sort_key = F.struct("started_at", "game_id")
    daily_ratings = rated_appearances.groupBy(
        "player", utc_date(F.col("started_at")).alias("game_date")
    ).agg(
        F.count("*").alias("games"),
        F.min_by("elo", sort_key).alias("first_elo"),
        F.max_by("elo", sort_key).alias("last_elo"),
        F.min("elo").alias("low_elo"),
        F.max("elo").alias("high_elo"),
        F.zeroifnull(F.sum("rating_diff")).alias("rating_change"),
    )
    running_window = Window.partitionBy("player").orderBy("game_date")
    return daily_ratings.withColumn(
        "peak_so_far", F.max("high_elo").over(running_window)
    )


def player_win_streaks(games: DataFrame) -> DataFrame:
    """Return each player's longest win streak, its first game, and their current streak.

    Uses gaps and islands: wins with the same running count of draws and losses form one streak.
    """
    started_at = F.col("started_at")
    won = F.col("won")
    streak = F.col("streak")
    appearances = get_player_appearances(
        games.filter(is_finished(F.col("result")) & started_at.isNotNull())
    ).select("player", started_at, "game_id", (F.col("score") == 1).alias("won"))
    order = RowOrder(
        ("player",), ("started_at", "game_id"), time_bucket(started_at, HOUR)
    )
    streaks = (
        with_running_total(appearances, order, "setbacks", ~won)
        .groupBy("player", "setbacks")
        .agg(
            F.count("*").alias("games"),
            F.count_if(won).alias("streak"),
            F.min(F.when(won, F.struct(started_at, "game_id")))["game_id"].alias(
                "first_game_id"
            ),
        )
    )
    return streaks.groupBy("player").agg(
        F.sum("games").alias("games"),
        F.max(streak).alias("longest_streak"),
        F.min_by("first_game_id", F.struct(-streak, "setbacks")).alias("first_game_id"),
        F.max_by(streak, "setbacks").alias("current_streak"),
    )


def head_to_head(games: DataFrame) -> DataFrame:
    """Return the head-to-head record of each pair of opponents, across both colours."""
    a_is_white = F.col("player_a") == F.col("white_player")
    white_points = white_score(F.col("result"))
    a_score = F.when(a_is_white, white_points).otherwise(1 - white_points)
    return (
        with_player_pair(filter_contested_games(games))
        .groupBy("player_a", "player_b")
        .agg(
            F.count("*").alias("games"),
            F.count_if(a_score == 1).alias("a_wins"),
            F.count_if(a_score == 0).alias("b_wins"),
            F.count_if(F.col("result") == DRAW).alias("draws"),
            F.count_if(a_is_white).alias("a_white_games"),
            F.count_if(F.col("result") == WHITE_WIN).alias("white_wins"),
            F.max("started_at").alias("last_played"),
        )
    )


def run_player_colour_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each player's score by colour and their most frequent opening as White."""
    return player_colour_summary(load_table(spark, data_dir, "games"))


def run_player_rating_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each player's daily rating history across both colours."""
    return player_rating_history(load_table(spark, data_dir, "games"))


def run_player_win_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each player's longest and current win streaks."""
    return player_win_streaks(load_table(spark, data_dir, "games"))


def run_head_to_head(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the head-to-head record of each pair of opponents."""
    return head_to_head(load_table(spark, data_dir, "games"))
