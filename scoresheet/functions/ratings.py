"""Arithmetic on Elo ratings."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# A lead of ELO_SCALE points means odds of ten to one; new players start at INITIAL_ELO.
ELO_SCALE = 400
INITIAL_ELO = 1500

# The statistical models treat ratings outside this range as data errors.
MIN_PLAUSIBLE_ELO = 1
MAX_PLAUSIBLE_ELO = 4000


def elo_bracket(rating: Column, width: int = 100) -> Column:
    """Truncate ``rating`` toward zero to a multiple of ``width``: 1599 -> 1500, -50 -> 0."""
    return rating - rating % width


def floor_to(value: Column, width: int) -> Column:
    """Round ``value`` down to a multiple of ``width``, as a bigint."""
    return F.floor(value / width) * width


def average_elo(white_elo: Column, black_elo: Column) -> Column:
    """Return the exact mean of two ratings."""
    return (white_elo.cast("long") + black_elo) / 2


def rating_gap(rating: Column, opponent_rating: Column) -> Column:
    """Return ``rating`` minus ``opponent_rating``, as a bigint to avoid overflow."""
    return rating.cast("long") - opponent_rating


def expected_score(rating_diff: Column) -> Column:
    """Return the Elo expected score for a player rated ``rating_diff`` above the opponent."""
    return 1 / (1 + F.pow(F.lit(10.0), -rating_diff / ELO_SCALE))


def is_plausible_rating(rating: Column) -> Column:
    """Return whether ``rating`` is within the plausible Elo range."""
    return rating.between(MIN_PLAUSIBLE_ELO, MAX_PLAUSIBLE_ELO)
