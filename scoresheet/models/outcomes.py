"""Logistic regression models that predict a game's result from pre-game features.

Games with identical inputs are aggregated into one weighted row before fitting, so the cost of
each optimiser iteration is bounded by the range of ratings rather than the number of games.
"""

from __future__ import annotations

import math
from datetime import datetime

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from scoresheet.errors import NotConvergedError
from scoresheet.functions.outcomes import (
    BLACK_WIN,
    DRAW,
    WHITE_WIN,
    is_decisive,
    is_finished,
)
from scoresheet.functions.ratings import (
    ELO_SCALE,
    INITIAL_ELO,
    average_elo,
    is_plausible_rating,
    rating_gap,
)
from scoresheet.models.holdout import TRAIN_BEFORE, Predictions, evaluate, starts_before
from scoresheet.operators.headers import with_time_category
from scoresheet.sources.storage import job_folder, materialize_with_metrics
from scoresheet.sources.tables import load_table, create_local_table

# One-hot encoded time categories; Blitz is the reference category.
CATEGORY_TERMS = ("Bullet", "Rapid", "Classical", "Unknown")
PROBABILITY_COLUMNS = {"p_white": WHITE_WIN, "p_black": BLACK_WIN, "p_draw": DRAW}
MAX_PASSES = 500


def _filter_plausible_ratings(games: DataFrame) -> DataFrame:
    return with_time_category(
        games.filter(
            is_plausible_rating(F.col("white_elo"))
            & is_plausible_rating(F.col("black_elo"))
        )
    )


def _regression_terms(white: Column, black: Column) -> dict[str, Column]:
    return {
        "rating_gap": rating_gap(white, black) / ELO_SCALE,
        "rating_level": (average_elo(white, black) - INITIAL_ELO) / ELO_SCALE,
        **{
            name: (F.col("time_category") == name).cast("double")
            for name in CATEGORY_TERMS
        },
    }


def _with_features(df: DataFrame, terms: dict[str, Column]) -> DataFrame:
    return df.withColumn("features", array_to_vector(F.array(*terms.values())))


def _fit(
    regression: LogisticRegression, train_df: DataFrame
) -> LogisticRegressionModel:
    model = regression.setMaxIter(MAX_PASSES).fit(train_df)
    if model.summary.totalIterations >= MAX_PASSES:
        raise NotConvergedError(
            f"the regression has not settled after {MAX_PASSES} passes"
        )
    return model


def white_win_regression(games: DataFrame) -> DataFrame:
    """Estimate the odds ratios of White winning a decisive game.

    Ratios are per 400 points of rating gap or rating level, and per time category. All terms
    except the intercept have a unit ridge penalty. Returns an empty DataFrame unless both colours
    have at least one win.
    """
    terms = _regression_terms(F.col("white_elo"), F.col("black_elo"))
    label = (F.col("result") == WHITE_WIN).cast("double").alias("label")
    decisive_games = _filter_plausible_ratings(games).filter(
        is_decisive(F.col("result"))
    )
    weighted_df, metrics = materialize_with_metrics(
        decisive_games.groupBy(
            "white_elo", "black_elo", "time_category", label
        ).count(),
        games=F.sum("count"),
        both_results=F.min("label") < F.max("label"),
    )
    rows = []
    if metrics["both_results"]:
        regression = LogisticRegression(
            weightCol="count",
            standardization=False,
            regParam=1 / metrics["games"],
            tol=0.0,
        )
        model = _fit(regression, _with_features(weighted_df, terms))
        coefficients = zip(
            ["intercept", *terms], [model.intercept, *model.coefficients.toArray()]
        )
        rows = [(term, math.exp(coef), metrics["games"]) for term, coef in coefficients]
    return create_local_table(
        games.sparkSession, rows, "term string, odds_ratio double, games bigint"
    )


def _prepare_forecast_inputs(games: DataFrame) -> DataFrame:
    """Filter to plausible ratings, bin them into 20-point buckets and add the result ``label``."""
    binned_elos = {
        name: F.floor(F.col(name) / 20) * 20 + 10 for name in ("white_elo", "black_elo")
    }
    label = (
        F.array_position(F.lit(list(PROBABILITY_COLUMNS.values())), F.col("result")) - 1
    )
    return _filter_plausible_ratings(games).withColumns(
        {**binned_elos, "label": label.cast("int")}
    )


def forecast_outcomes(
    games: DataFrame, output: str, cutoff: datetime = TRAIN_BEFORE
) -> Predictions:
    """Train on games before ``cutoff`` and predict outcome probabilities for those at or after it.

    The model is saved to ``outcome_model`` and reloaded for scoring. The metrics are its
    ``log_loss`` and the ``baseline_log_loss`` of always predicting the training class frequencies.
    """
    spark = games.sparkSession
    input_df = _prepare_forecast_inputs(games)
    label = F.col("label")
    terms = _regression_terms(F.col("white_elo"), F.col("black_elo"))
    terms["mismatch"] = F.abs(terms["rating_gap"])
    train_df = input_df.filter(starts_before(cutoff) & is_finished(F.col("result")))
    weighted_df, counts = materialize_with_metrics(
        train_df.groupBy("white_elo", "black_elo", "time_category", label).count(),
        **{
            name: F.zeroifnull(F.sum(F.when(label == i, F.col("count"))))
            for i, name in enumerate(PROBABILITY_COLUMNS)
        },
    )
    total = sum(counts.values())
    if not total:
        null_columns = (
            F.lit(None).cast("double").alias(name) for name in PROBABILITY_COLUMNS
        )
        return Predictions(
            games.select("game_id", "result", *null_columns).limit(0), {}
        )

    # Add one evenly matched game per result as a prior, so no class gets zero probability.
    prior = spark.range(0, len(PROBABILITY_COLUMNS), 1, 1).select(
        F.lit(INITIAL_ELO), F.lit(INITIAL_ELO), F.lit("Blitz"), "id", F.lit(1)
    )
    regression = LogisticRegression(
        family="multinomial", weightCol="count", regParam=1 / total
    )
    path = f"{output}/outcome_model"
    _fit(
        regression, _with_features(weighted_df.union(prior), terms)
    ).write().overwrite().save(path)

    test_df = _with_features(input_df.filter(~starts_before(cutoff)), terms)
    scored_df = LogisticRegressionModel.load(path).transform(test_df)
    probabilities = (
        vector_to_array("probability")[i].alias(name)
        for i, name in enumerate(PROBABILITY_COLUMNS)
    )
    predictions, metrics = evaluate(
        path,
        scored_df.select("game_id", "result", label, *probabilities),
        log_loss=F.avg(-F.log(F.get(F.array(*PROBABILITY_COLUMNS), label))),
        baseline_log_loss=F.avg(
            -F.log(
                F.get(
                    F.lit(
                        [max(counts[name], 1) / total for name in PROBABILITY_COLUMNS]
                    ),
                    label,
                )
            )
        ),
    )
    return Predictions(predictions.drop("label"), metrics)


def run_white_win_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Model White's odds of winning by rating gap, rating level and time category."""
    return white_win_regression(load_table(spark, data_dir, "games"))


def run_outcome_forecast(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Train on earlier games and forecast outcome probabilities for later ones."""
    games = load_table(spark, data_dir, "games")
    return forecast_outcomes(games, job_folder(spark, output, "forecast")).rows
