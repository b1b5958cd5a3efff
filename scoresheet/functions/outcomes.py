"""Predicates, scores, count aggregates and percentages for game results."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# The four results that PGN defines.
WHITE_WIN = "1-0"
BLACK_WIN = "0-1"
DRAW = "1/2-1/2"
UNFINISHED = "*"

OUTCOME_COLUMNS = ("white_wins", "black_wins", "draws", "total_games")
OUTCOME_SCHEMA = ", ".join(f"{name} bigint" for name in OUTCOME_COLUMNS)


def is_decisive(result: Column) -> Column:
    """Return whether either side won."""
    return result.isin(WHITE_WIN, BLACK_WIN)


def is_finished(result: Column) -> Column:
    """Return whether the game ended in a win or a draw."""
    return result.isin(WHITE_WIN, BLACK_WIN, DRAW)


def is_result(text: Column) -> Column:
    """Return whether ``text`` is a valid PGN result, including '*' for an unfinished game."""
    return text.isin(WHITE_WIN, BLACK_WIN, DRAW, UNFINISHED)


def white_score(result: Column) -> Column:
    """Return White's score (1, 0.5 or 0), or null if the game is not finished."""
    return (
        F.when(result == WHITE_WIN, 1.0)
        .when(result == DRAW, 0.5)
        .when(result == BLACK_WIN, 0.0)
    )


def outcome_flags(result: Column) -> dict[str, Column]:
    """Return the 0/1 indicator columns ``white_win``, ``black_win`` and ``draw``."""
    results = {"white_win": WHITE_WIN, "black_win": BLACK_WIN, "draw": DRAW}
    return {
        name: result.eqNullSafe(value).cast("int") for name, value in results.items()
    }


def count_outcomes() -> list[Column]:
    """Return aggregates that compute ``OUTCOME_COLUMNS`` from the ``result`` of finished games."""
    counts = [
        F.count_if(F.col("result") == value) for value in (WHITE_WIN, BLACK_WIN, DRAW)
    ]
    return [
        count.alias(name)
        for count, name in zip([*counts, F.count("*")], OUTCOME_COLUMNS)
    ]


def sum_outcomes() -> list[Column]:
    """Return aggregates that roll up ``OUTCOME_COLUMNS`` from a finer grain."""
    return [F.sum(name).alias(name) for name in OUTCOME_COLUMNS]


def percent(part: Column, total: Column) -> Column:
    """Return ``part`` as a percentage of ``total``, rounded half up to two decimals.

    Uses integer arithmetic because doubles can misround ties: 23 of 160 is 14.38, not 14.37.
    """
    return F.call_function("div", part.cast("long") * 20000 + total, total * 2) / 100


def wilson_lower_bound(wins: Column, games: Column, z: float = 1.96) -> Column:
    """Return the lower bound of the Wilson confidence interval for a win rate (95% by default)."""
    margin = z * F.sqrt(wins.cast("double") * (games - wins) / games + z * z / 4)
    return (wins + z * z / 2 - margin) / (games + z * z)
