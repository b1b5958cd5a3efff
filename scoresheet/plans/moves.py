"""Movetext jobs: moves, game lengths, the opening tree and clock usage.

Movetext is the bulk of an archive. Each job extracts only the values it needs before joining
to the game headers, so the text itself is never shuffled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scoresheet.functions import movetext
from scoresheet.functions.outcomes import (
    count_outcomes,
    is_finished,
    is_result,
    sum_outcomes,
)
from scoresheet.functions.pace import (
    TIME_FORFEIT,
    base_seconds,
    increment_seconds,
    is_valid_time_control,
)
from scoresheet.operators.projection import with_columns_no_pushdown
from scoresheet.operators.tiers import label_tiers
from scoresheet.sources.storage import job_folder, write_table
from scoresheet.sources.tables import load_table

PLIES_PER_STAGE = 20


def strip_annotations(moves: DataFrame) -> DataFrame:
    """Return each game's numbered ``moves``, without comments or Black's repeated move numbers."""
    return moves.select(
        "game_id", movetext.strip_annotations(F.col("movetext")).alias("moves")
    )


def build_move_table(moves: DataFrame) -> DataFrame:
    """Return one typed row per ply, with the clock and evaluation parsed from its comments."""
    text, ply = F.col("text"), F.col("at") + 1
    plies = moves.select(
        "game_id",
        F.posexplode(movetext.annotated_plies(F.col("movetext"))).alias("at", "text"),
    )
    return plies.withColumn("clock", movetext.ply_clock(text)).select(
        "game_id",
        ply.alias("ply"),
        movetext.ply_side(ply).alias("side"),
        movetext.ply_move(text).alias("move"),
        movetext.clock_seconds(F.col("clock")).alias("clock_seconds"),
        movetext.ply_evaluation(text).alias("eval_pawns"),
    )


def movetext_result_check(moves: DataFrame, games: DataFrame) -> DataFrame:
    """Return a ``verdict`` on whether each movetext matches a game and ends with its result."""
    token = F.col("closing_token")
    closing_tokens = moves.select(
        "game_id", movetext.closing_token(F.col("movetext")).alias("closing_token")
    )
    headers = games.select(
        "game_id", F.col("result").alias("header_result"), F.lit(True).alias("known")
    )
    verdict = (
        F.when(F.col("known").isNull(), "no_game")
        .when(token.isNull(), "no_text")
        .when(~is_result(token), "no_result")
        .when(token == F.col("header_result"), "ok")
        .otherwise("mismatch")
    )
    return (
        closing_tokens.join(headers, "game_id", "left")
        .withColumn("verdict", verdict)
        .drop("known")
    )


def opening_tree(
    moves: DataFrame, games: DataFrame, max_depth: int = 10, min_games: int = 5
) -> DataFrame:
    """Aggregate outcomes for each opening move sequence played in at least ``min_games`` games.

    ``continuations`` counts all distinct next plies, including those below ``min_games``.
    """
    plies, depth = F.col("plies"), F.col("depth")
    opening_plies = with_columns_no_pushdown(
        moves, plies=F.slice(movetext.plies(F.col("movetext")), 1, max_depth + 1)
    )
    return (
        opening_plies.filter(F.size(plies) > 0)
        .join(games.filter(is_finished(F.col("result"))), "game_id")
        .withColumn(
            "depth",
            F.explode(F.sequence(F.lit(1), F.least(F.size(plies), F.lit(max_depth)))),
        )
        .groupBy(
            F.array_join(F.slice(plies, 1, depth), " ").alias("move_line"),
            depth,
            F.get(plies, depth).alias("next_ply"),
        )
        .agg(*count_outcomes())
        .groupBy("move_line", depth)
        .agg(*sum_outcomes(), F.count("next_ply").alias("continuations"))
        .filter(F.col("total_games") >= min_games)
    )


def game_length_by_tier(
    moves: DataFrame, games: DataFrame, tiers: DataFrame
) -> DataFrame:
    """Compute mean, exact median and max plies, and checkmate counts, by skill tier and result."""
    plies, game_count = F.col("plies"), F.col("games")
    lengths = with_columns_no_pushdown(
        moves, moves=movetext.plies(F.col("movetext"))
    ).select(
        "game_id",
        F.size("moves").alias("plies"),
        F.try_element_at("moves", F.lit(-1)).endswith("#").alias("mated"),
    )
    histogram = (
        lengths.filter(plies > 0)
        .join(games.filter(is_finished(F.col("result"))), "game_id")
        .groupBy("white_elo", "result", plies)
        .agg(F.count("*").alias("games"), F.count_if("mated").alias("checkmates"))
    )
    return (
        label_tiers(histogram, tiers, "white_elo", how="inner")
        .groupBy("tier_label", "result")
        .agg(
            F.sum(game_count).alias("games"),
            (F.sum(plies * game_count) / F.sum(game_count)).alias("mean_plies"),
            F.percentile(plies, 0.5, game_count).alias("median_plies"),
            F.max(plies).alias("max_plies"),
            F.sum("checkmates").alias("checkmates"),
        )
    )


def _clock_readings(moves: DataFrame) -> DataFrame:
    """Return ``game_id`` and a ``clocks`` array for games with clock annotations."""
    timed_moves = moves.filter(F.col("movetext").contains("[%clk"))
    return timed_moves.select(
        "game_id", movetext.clocks(F.col("movetext")).alias("clocks")
    )


def thinking_times(moves: DataFrame, games: DataFrame) -> DataFrame:
    """Return the ``games`` columns with each timed ``ply`` and the ``seconds`` spent on it.

    Time spent is the player's previous clock minus the current one, plus the increment, floored at 0.
    """
    ply_index = F.col("at")
    clock = F.col("clock")
    previous_clock = F.get("clocks", F.col("at") - 2)
    timed_games = with_columns_no_pushdown(
        _clock_readings(moves).join(
            games.filter(is_valid_time_control(F.col("time_control"))), "game_id"
        ),
        increment=increment_seconds(F.col("time_control")),
    )
    seconds_spent = (
        F.col("increment").cast("long")
        + movetext.clock_seconds(previous_clock)
        - movetext.clock_seconds(clock)
    )
    return (
        timed_games.select("*", F.posexplode_outer("clocks").alias("at", "clock"))
        .filter((clock != "") & (previous_clock != ""))
        .select(
            *games.columns,
            (ply_index + 1).alias("ply"),
            F.greatest(seconds_spent, F.lit(0)).alias("seconds"),
        )
    )


def clock_usage(moves: DataFrame, games: DataFrame) -> DataFrame:
    """Aggregate thinking time per move by time control, colour and ten-move stage."""
    ply = F.col("ply")
    from_move = (
        F.floor((ply - 1) / PLIES_PER_STAGE) * (PLIES_PER_STAGE // 2) + 1
    ).cast("int")
    return (
        thinking_times(moves, games)
        .groupBy(
            "time_control",
            movetext.ply_side(ply).alias("side"),
            from_move.alias("from_move"),
        )
        .agg(
            F.count("*").alias("timed_plies"),
            F.avg("seconds").alias("mean_seconds"),
            F.max("seconds").alias("max_seconds"),
        )
    )


def time_trouble_outcomes(moves: DataFrame, games: DataFrame) -> DataFrame:
    """Aggregate outcomes by whether White, Black or both fell below 10% of their base time."""
    side = movetext.ply_side(F.col("at") + 1)
    seconds = movetext.clock_seconds(F.col("clock"))
    min_clocks = (
        _clock_readings(moves)
        .select("game_id", F.posexplode_outer("clocks").alias("at", "clock"))
        .groupBy("game_id")
        .agg(
            *(
                F.min(F.when(side == colour, seconds)).alias(colour)
                for colour in ("white", "black")
            )
        )
    )
    threshold = base_seconds(F.col("time_control")) / 10
    return (
        min_clocks.dropna()
        .join(
            games.filter(
                is_valid_time_control(F.col("time_control"))
                & is_finished(F.col("result"))
            ),
            "game_id",
        )
        .groupBy(
            "time_control",
            (F.col("white") < threshold).alias("white_in_trouble"),
            (F.col("black") < threshold).alias("black_in_trouble"),
        )
        .agg(
            *count_outcomes(),
            F.count_if(F.col("termination") == TIME_FORFEIT).alias("time_forfeits"),
        )
    )


def _load_moves_and_games(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return load_table(spark, data_dir, "game_moves"), load_table(
        spark, data_dir, "games"
    )


def run_strip_annotations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Strip annotations from movetext, leaving only numbered moves."""
    return strip_annotations(load_table(spark, data_dir, "game_moves"))


def run_move_table(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write a table with one row per half-move, and return it."""
    plies = build_move_table(load_table(spark, data_dir, "game_moves"))
    return write_table(plies, f"{job_folder(spark, output, 'moves')}/moves")


def run_movetext_result_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect truncated, orphaned and mismatched movetext by checking its final result token."""
    return movetext_result_check(*_load_moves_and_games(spark, data_dir))


def run_opening_tree(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build an opening tree with the outcomes of each common opening move sequence."""
    return opening_tree(*_load_moves_and_games(spark, data_dir))


def run_game_length_by_tier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute game length statistics and checkmate counts by skill tier and result."""
    tiers = load_table(spark, data_dir, "skill_tiers")
    return game_length_by_tier(*_load_moves_and_games(spark, data_dir), tiers)


def run_clock_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate thinking time per move by time control, colour and game stage."""
    return clock_usage(*_load_moves_and_games(spark, data_dir))


def run_time_trouble_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate outcomes by whether White, Black or both were in time trouble."""
    return time_trouble_outcomes(*_load_moves_and_games(spark, data_dir))
