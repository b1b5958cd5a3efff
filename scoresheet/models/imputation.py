"""Imputation of White's missing ratings, so that games can be assigned to a rating bracket.

Ratings drift slowly, so the preferred estimate is the player's average rating in the same week,
followed by their latest known rating. Unseen players fall back to a regression on the opponent's
rating, since pairings are made by rating. The final fallback is the population median.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from scoresheet.functions.dates import DAY, time_bucket
from scoresheet.functions.ratings import (
    MAX_PLAUSIBLE_ELO,
    MIN_PLAUSIBLE_ELO,
    is_plausible_rating,
)
from scoresheet.models.holdout import TRAIN_BEFORE, Predictions, evaluate, starts_before
from scoresheet.operators.lookup import join_lookup
from scoresheet.operators.players import get_player_appearances
from scoresheet.sources.storage import job_folder, write_table
from scoresheet.sources.tables import load_table


def _week() -> Column:
    return time_bucket(F.col("started_at"), 7 * DAY)


def _player_week_key(player: Column, week: Column) -> Column:
    return F.concat(week.cast("string"), F.lit(" "), player).alias("player_week")


@dataclass(frozen=True)
class RatingModel:
    """Average ratings per player and week, plus a single row of population statistics."""

    weeks: DataFrame
    population: DataFrame

    @classmethod
    def fit(cls, training: DataFrame) -> RatingModel:
        """Fit the model on games that have a start time and a plausible ``white_elo``."""
        weekly_ratings = (
            get_player_appearances(training)
            .filter(is_plausible_rating(F.col("elo")))
            .groupBy("player", _week().alias("week"))
            .agg(F.avg("elo").alias("elo"))
        )
        opponent_elo = F.when(
            is_plausible_rating(F.col("black_elo")), F.col("black_elo")
        )
        population_stats = training.agg(
            F.percentile_approx("white_elo", 0.5).alias("median"),
            F.regr_intercept("white_elo", opponent_elo).alias("intercept"),
            F.regr_slope("white_elo", opponent_elo).alias("slope"),
        )
        return cls(weekly_ratings, population_stats)

    def save(self, path: str) -> None:
        """Write the model's two tables."""
        write_table(self.weeks, f"{path}/weeks")
        write_table(self.population, f"{path}/population")

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> RatingModel:
        """Read a saved model."""
        return cls(
            spark.read.parquet(f"{path}/weeks"),
            spark.read.parquet(f"{path}/population"),
        )

    def predict(self, games: DataFrame) -> DataFrame:
        """Add ``estimated_elo``. Returns no rows if the training set was empty."""
        median, intercept, slope = (
            F.lit(value).cast("double") for value in self.population.first()
        )
        regression_estimate = F.when(
            is_plausible_rating(F.col("black_elo")),
            intercept + slope * F.col("black_elo"),
        )
        raw_estimate = F.coalesce(
            "weekly_elo", "latest_elo", regression_estimate, median
        )
        estimate = F.least(
            F.greatest(raw_estimate, F.lit(MIN_PLAUSIBLE_ELO)), F.lit(MAX_PLAUSIBLE_ELO)
        )
        weekly_ratings = self.weeks.select(
            _player_week_key(F.col("player"), F.col("week")),
            F.col("elo").alias("weekly_elo"),
        )
        latest_ratings = self.weeks.groupBy(F.col("player").alias("white_player")).agg(
            F.max_by("elo", "week").alias("latest_elo")
        )
        keyed_games = games.filter(median.isNotNull()).select(
            "*", _player_week_key(F.col("white_player"), _week())
        )
        joined = join_lookup(
            join_lookup(keyed_games, weekly_ratings, "player_week"),
            latest_ratings,
            "white_player",
        )
        return joined.select(*games.columns, estimate.alias("estimated_elo"))


def impute_ratings(
    games: DataFrame, output: str, cutoff: datetime = TRAIN_BEFORE
) -> Predictions:
    """Estimate White's rating where it is missing and for the test set (games from ``cutoff`` on).

    The model is saved to ``rating_model`` and reloaded for prediction. The evaluation metric is
    ``median_error``, the median absolute error on the test set.
    """
    rating = F.col("white_elo")
    path = f"{output}/rating_model"
    RatingModel.fit(
        games.filter(starts_before(cutoff) & is_plausible_rating(rating))
    ).save(path)
    games_to_predict = games.filter(rating.isNull() | ~starts_before(cutoff)).select(
        "game_id", "started_at", "white_player", "white_elo", "black_elo"
    )
    role = F.when(rating.isNull(), "missing").otherwise("test")
    predictions = RatingModel.load(games.sparkSession, path).predict(games_to_predict)
    return evaluate(
        path,
        predictions.select("game_id", role.alias("role"), rating, "estimated_elo"),
        median_error=F.percentile_approx(F.abs(rating - F.col("estimated_elo")), 0.5),
    )


def run_impute_missing_ratings(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Impute White's rating where it is missing."""
    games = load_table(spark, data_dir, "games")
    return impute_ratings(games, job_folder(spark, output, "imputation")).rows
