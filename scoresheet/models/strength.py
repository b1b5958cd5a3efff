"""Player strength estimation from game results alone, ignoring the recorded ratings."""

from __future__ import annotations

import math
from collections import deque

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scoresheet.errors import NotConvergedError
from scoresheet.functions.dates import utc_date
from scoresheet.functions.ratings import ELO_SCALE, INITIAL_ELO, expected_score
from scoresheet.operators.lookup import LookupJoin
from scoresheet.operators.pair_grid import PairGrid
from scoresheet.operators.players import (
    value_for_side,
    aggregate_player_pairings,
    pairings,
    explode_sides,
)
from scoresheet.sources.storage import (
    ScratchTables,
    shuffle_cleanup,
    materialize,
    observe_metrics,
)
from scoresheet.sources.tables import load_table

MAX_PASSES = 1000
# Convergence threshold on the largest preconditioned gradient; about 0.00002 Elo points.
TOLERANCE = 1e-7

# Weekly rating gain per point scored above expectation, and the cap on the weekly change.
K_FACTOR = 20
MAX_WEEKLY_RATING_CHANGE = 400


def fit_strengths(games: DataFrame) -> DataFrame:
    """Fit a Bradley-Terry model with one strength per player and a global advantage for White.

    White's predicted score is the logistic function of White's strength minus Black's, plus the
    advantage. A unit ridge penalty makes the solution unique and keeps unbeaten players' strengths
    finite. Strengths always stay distributed and are never collected to the driver. Raises
    ``NotConvergedError`` if the fit does not converge.
    """
    spark = games.sparkSession
    with ScratchTables(spark) as scratch:
        pairs = scratch.save(pairings(games))
        players = scratch.save(aggregate_player_pairings(pairs))
        grid = PairGrid.sized(spark, players.count(), pairs.count())
        players = scratch.save(grid.seated(players))
        indexed_pairs = LookupJoin.measure(players, "player", "pairings").join_sides(
            pairs, players, "seat"
        )
        # Materialize first, so the cached tiles do not keep the lookup's broadcast alive.
        indexed_pairs = scratch.save(indexed_pairs.drop("white_player", "black_player"))
        with grid.laid_out(indexed_pairs) as tiles, shuffle_cleanup(spark):
            params, edge = _gradient_descent(
                tiles, players.select("seat"), grid, scratch
            )
        fitted_df = players.join(params.hint("merge"), "seat")
        elo = INITIAL_ELO + F.col("strength") * ELO_SCALE / math.log(10)
        even_score = F.lit(1 / (1 + math.exp(-edge)))
        return materialize(
            fitted_df.select(
                "player",
                "games",
                elo.alias("fitted_elo"),
                even_score.alias("even_white_score"),
            )
        )


def _compute_gradients(
    pairs: DataFrame, params: DataFrame, edge: float, grid: PairGrid
) -> DataFrame:
    """Compute the loss, gradients and Newton-scaled gradients (``pull``) at ``params``.

    White's advantage, ``edge``, is treated as an extra player with a null ``seat`` index.
    """
    logit = F.col("white_strength") - F.col("black_strength") + F.col("edge")
    num_games = F.col("games")
    points = F.col("white_points")
    predicted = 1 / (1 + F.exp(-logit))
    loss = (
        num_games * (F.greatest(logit, F.lit(0.0)) + F.log1p(F.exp(-F.abs(logit))))
        - points * logit
    )
    gradient = num_games * predicted - points
    param_indices = F.array("white_seat", "black_seat", F.lit(None))
    terms = (
        grid.join_sides(pairs, params, "strength", edge=edge)
        .select("*", F.posexplode(param_indices).alias("role", "seat"))
        .select(
            "seat",
            F.when(F.col("role") == 1, -gradient).otherwise(gradient).alias("gradient"),
            (num_games * predicted * (1 - predicted)).alias("curvature"),
            (loss / 3).alias("loss"),
        )
    )
    strength = F.col("strength")
    penalties = params.withColumns(
        {"gradient": strength, "curvature": F.lit(1.0), "loss": strength**2 / 2}
    )
    return (
        penalties.unionByName(terms, allowMissingColumns=True)
        .groupBy("seat")
        .agg(
            *(F.sum(name).alias(name) for name in ("strength", "gradient", "loss")),
            F.sum("pull").alias("last_pull"),
            (F.sum("gradient") / F.sum("curvature")).alias("pull"),
        )
    )


def _gradient_descent(
    pairs: DataFrame, players: DataFrame, grid: PairGrid, scratch: ScratchTables
) -> tuple[DataFrame, float]:
    """Run preconditioned gradient descent with Barzilai-Borwein step sizes.

    Each iteration scans ``pairs`` once.
    """
    strength = F.zeroifnull("strength")
    direction = F.col("pull")
    is_edge = F.col("seat").isNull()

    def evaluate(params: DataFrame, edge: float) -> tuple[DataFrame, dict[str, float]]:
        metric_exprs = {
            "loss": F.sum("loss"),
            "descent": F.sum(F.col("gradient") * direction),
            "descent_left": F.sum(F.col("gradient") * F.col("last_pull")),
            "largest_pull": F.max(F.abs(direction)),
            "edge_pull": F.sum(F.when(is_edge, direction)),
        }
        null_safe_exprs = {
            name: F.zeroifnull(expr) for name, expr in metric_exprs.items()
        }
        return scratch.save_measuring(
            _compute_gradients(pairs, params, edge, grid), **null_safe_exprs
        )

    edge, step_size = 0.0, 1.0
    params, metrics = evaluate(
        players.withColumns({"strength": F.lit(0.0), "pull": F.lit(0.0)}), edge
    )
    recent_losses = deque([metrics["loss"]], maxlen=10)
    for _ in range(MAX_PASSES):
        if metrics["largest_pull"] < TOLERANCE:
            return params.filter(~is_edge), edge
        next_edge = edge - step_size * metrics["edge_pull"]
        next_params, next_metrics = evaluate(
            params.withColumn("strength", strength - step_size * direction), next_edge
        )
        if next_metrics["loss"] > max(recent_losses) * (1 + 1e-12):
            step_size /= 4
            continue
        slope_change = metrics["descent"] - next_metrics["descent_left"]
        step_size = (
            step_size * metrics["descent"] / slope_change if slope_change > 0 else 1.0
        )
        params, metrics, edge = next_params, next_metrics, next_edge
        recent_losses.append(metrics["loss"])
    raise NotConvergedError(
        f"strengths still move by {metrics['largest_pull']:g} after {MAX_PASSES} passes"
    )


def replay_ratings(games: DataFrame) -> DataFrame:
    """Recompute Elo ratings from scratch in weekly batches, using start-of-week ratings.

    Games are aggregated once by week and pairing. Each update then reads only its week's partition.
    """
    week = F.trunc(utc_date(F.col("started_at")), "week")
    dated_games = games.filter(F.col("started_at").isNotNull())
    with ScratchTables(games.sparkSession) as scratch, shuffle_cleanup(
        games.sparkSession
    ):
        pairs, observation = observe_metrics(
            pairings(dated_games, F.unix_date(week).alias("week")),
            weeks=F.collect_set("week"),
        )
        pairs = scratch.save(pairs, "week")
        players = scratch.save(aggregate_player_pairings(pairs))
        lookup = LookupJoin.for_passes(players, "player", "pairings")
        ratings = players.select(
            "player",
            "games",
            F.lit(0).alias("active_weeks"),
            F.lit(float(INITIAL_ELO)).alias("elo"),
            F.lit(None).cast("double").alias("peak_elo"),
        )
        for week_start in sorted(observation.get["weeks"]):
            ratings = scratch.save(
                _apply_weekly_update(
                    ratings, pairs.filter(F.col("week") == week_start), lookup
                )
            )
        return materialize(ratings.withColumnRenamed("elo", "final_elo"))


def _apply_weekly_update(
    ratings: DataFrame, pairs: DataFrame, lookup: LookupJoin
) -> DataFrame:
    expected = F.col("games") * expected_score(F.col("white_elo") - F.col("black_elo"))
    residual = F.col("white_points") - expected
    results = explode_sides(lookup.join_sides(pairs, ratings, "elo")).select(
        "player",
        F.col("games").alias("played"),
        value_for_side(residual, -residual).alias("surplus"),
    )
    is_active = F.sum("played").isNotNull()
    delta = F.least(
        F.lit(K_FACTOR), MAX_WEEKLY_RATING_CHANGE / F.sum("played")
    ) * F.sum("surplus")
    elo = F.max("elo") + F.zeroifnull(delta)
    return (
        ratings.unionByName(results, allowMissingColumns=True)
        .groupBy("player")
        .agg(
            F.max("games").alias("games"),
            (F.max("active_weeks") + is_active.cast("int")).alias("active_weeks"),
            elo.alias("elo"),
            F.greatest(F.max("peak_elo"), F.when(is_active, elo)).alias("peak_elo"),
        )
    )


def run_player_strength_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Jointly estimate player strengths and White's advantage from results alone."""
    return fit_strengths(load_table(spark, data_dir, "games"))


def run_rating_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recompute all ratings week by week from results alone."""
    return replay_ratings(load_table(spark, data_dir, "games"))
