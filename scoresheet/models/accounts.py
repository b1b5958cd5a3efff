"""Anomaly detection for automated or manipulated accounts, and their impact on reports.

Each signal is scaled like a z-score, and an account's anomaly score is the maximum of:

* ``volume``: a peak daily game count far above that of other accounts.
* ``sleepless``: too many active hours in one day to allow for sleep.
* ``results``: scoring far above or below what the ratings predict.
* ``feeding``: the same over- or underperformance against a single opponent.
* ``metronome``: far less variation in thinking time per move than other accounts.

A high score warrants review but is not proof of cheating.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from scoresheet.functions.dates import HOUR, time_bucket
from scoresheet.functions.outcomes import WHITE_WIN, percent
from scoresheet.functions.ratings import expected_score, is_plausible_rating, rating_gap
from scoresheet.operators.headers import game_features
from scoresheet.operators.lookup import LookupJoin
from scoresheet.operators.players import get_player_appearances
from scoresheet.plans.moves import thinking_times
from scoresheet.sources.storage import materialize, materialize_with_metrics
from scoresheet.sources.tables import load_table

ANOMALY_THRESHOLD = 4.0
MIN_TIMED_PLIES = 10
# Plausible daily active hours for a keen human player; twice this reaches the anomaly threshold.
_LONG_DAY_HOURS = 8
# The interquartile range of a normal distribution, in standard deviations.
_NORMAL_IQR = 1.349
# Floor on the z-score scale, so small differences in a low-variance population are not outliers.
_MIN_LOG_SPREAD = 0.25


def _activity_features(appearances: DataFrame) -> DataFrame:
    hourly = appearances.groupBy(
        "player", time_bucket(F.col("started_at"), HOUR).alias("hour")
    ).count()
    daily = hourly.groupBy("player", F.floor(F.col("hour") / 24).alias("day")).agg(
        F.sum("count").alias("games"), F.count("hour").alias("hours")
    )
    has_date = F.col("day").isNotNull()
    return daily.groupBy("player").agg(
        F.sum("games").alias("games"),
        F.max(F.when(has_date, F.col("games"))).alias("peak_daily_games"),
        F.max(F.when(has_date, F.col("hours"))).alias("peak_daily_hours"),
    )


def _result_features(appearances: DataFrame) -> DataFrame:
    elo = F.col("elo")
    opponent_elo = F.col("opponent_elo")
    score = F.col("score")
    expected = expected_score(rating_gap(elo, opponent_elo))
    opponent_stats = (
        appearances.filter(
            score.isNotNull()
            & is_plausible_rating(elo)
            & is_plausible_rating(opponent_elo)
        )
        .groupBy("player", "opponent")
        .agg(
            F.sum(score - expected).alias("surplus"),
            F.sum(expected * (1 - expected)).alias("variance"),
        )
    )
    # Add 1 to the variance so that a single upset does not produce a high z-score.
    opponent_z_score = F.when(
        F.col("opponent").isNotNull(), F.abs("surplus") / F.sqrt(F.col("variance") + 1)
    )
    return opponent_stats.groupBy("player").agg(
        (F.sum("surplus") / F.sqrt(F.sum("variance") + 1)).alias("result_surprise"),
        F.max(opponent_z_score).alias("rival_surprise"),
    )


def _timing_features(moves: DataFrame, games: DataFrame) -> DataFrame:
    player = F.when(F.col("ply") % 2 == 1, F.col("white_player")).otherwise(
        F.col("black_player")
    )
    timing_stats = (
        thinking_times(moves, games)
        .groupBy("game_id", player.alias("player"))
        .agg(
            F.count("*").alias("plies"),
            F.avg("seconds").alias("mean"),
            F.stddev("seconds").alias("spread"),
        )
    )
    # Clocks have one-second resolution, so variation cannot be measured for sub-second moves.
    reliable_stats = timing_stats.filter(
        (F.col("plies") >= MIN_TIMED_PLIES) & (F.col("mean") >= 1)
    )
    return reliable_stats.groupBy("player").agg(
        F.avg(F.col("spread") / F.col("mean")).alias("timing_variation")
    )


def _robust_z_score(value: Column, quartiles: list[float] | None) -> Column:
    q1, median, q3 = quartiles or (0.0, 0.0, 0.0)
    return (value - median) / max((q3 - q1) / _NORMAL_IQR, _MIN_LOG_SPREAD)


def score_accounts(
    games: DataFrame, moves: DataFrame, threshold: float = ANOMALY_THRESHOLD
) -> DataFrame:
    """Compute each account's features, ``anomaly_score``, ``main_signal`` and ``flagged``."""
    appearances = get_player_appearances(games)
    log_features = {
        "volume": F.log("peak_daily_games"),
        "metronome": -F.log(F.col("timing_variation") + 0.05),
    }
    accounts, quartiles = materialize_with_metrics(
        _activity_features(appearances)
        .join(_result_features(appearances), "player", "left")
        .join(_timing_features(moves, games), "player", "left"),
        **{
            name: F.percentile_approx(value, [0.25, 0.5, 0.75])
            for name, value in log_features.items()
        },
    )
    signals = {
        name: _robust_z_score(value, quartiles[name])
        for name, value in log_features.items()
    }
    signals |= {
        "sleepless": (F.col("peak_daily_hours") - _LONG_DAY_HOURS) / 2,
        "results": F.abs("result_surprise"),
        "feeding": F.col("rival_surprise"),
    }
    top_signal = F.greatest(
        *(
            F.struct(F.zeroifnull(value).alias("score"), F.lit(name).alias("signal"))
            for name, value in signals.items()
        )
    )
    return accounts.withColumns(
        {
            "anomaly_score": top_signal["score"],
            "main_signal": F.when(top_signal["score"] > 0, top_signal["signal"]),
            "flagged": top_signal["score"] >= threshold,
        }
    )


def outcomes_without_flagged_accounts(
    games: DataFrame, accounts: DataFrame
) -> DataFrame:
    """Compute White's win rate per rating bracket with and without flagged accounts' games."""
    flagged = materialize(accounts.filter("flagged").select("player", "flagged"))
    features = game_features(games).select(
        "game_id", "white_player", "black_player", "elo_bracket", "result"
    )
    lookup = LookupJoin.between(features, flagged, "white_player", "black_player")
    games_with_flags = lookup.join_sides(features, flagged, "flagged")
    is_clean = F.coalesce("white_flagged", "black_flagged").isNull()
    white_won = F.col("result") == WHITE_WIN
    clean_games = F.count_if(is_clean)
    clean_rate = F.when(
        clean_games > 0, percent(F.count_if(white_won & is_clean), clean_games)
    )
    return games_with_flags.groupBy("elo_bracket").agg(
        F.count("*").alias("total_games"),
        percent(F.count_if(white_won), F.count("*")).alias("white_win_pct"),
        clean_games.alias("clean_games"),
        clean_rate.alias("clean_white_win_pct"),
    )


def run_unusual_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score accounts whose volume, results or move timing look automated or manipulated."""
    games = load_table(spark, data_dir, "games")
    moves = load_table(spark, data_dir, "game_moves")
    return score_accounts(games, moves)


def run_outcomes_without_unusual_accounts(
    spark: SparkSession, data_dir: str
) -> DataFrame:
    """Report the impact of anomalous accounts on White's win rate in each rating bracket."""
    accounts = run_unusual_accounts(spark, data_dir)
    return outcomes_without_flagged_accounts(
        load_table(spark, data_dir, "games"), accounts
    )
