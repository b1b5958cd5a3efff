"""Parse time controls (``base+increment`` in seconds) and classify them into time categories."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from scoresheet.functions.text import as_integer, matches

# Time categories from fastest to slowest, and their exclusive upper bounds in base seconds.
TIME_CATEGORIES = ("Bullet", "Blitz", "Rapid", "Classical")
CATEGORY_THRESHOLDS = (180, 600, 1800)
UNKNOWN_CATEGORY = "Unknown"

# The Termination tag value when a player runs out of time.
TIME_FORFEIT = "Time forfeit"


def base_seconds(time_control: Column) -> Column:
    """Parse the integer before the first '+', returning null for values like '-', '300', 'x+1'."""
    return F.when(
        time_control.contains("+"), as_integer(F.substring_index(time_control, "+", 1))
    )


def increment_seconds(time_control: Column) -> Column:
    """Parse the integer after the last '+', returning null if it is missing or invalid."""
    return F.when(
        time_control.contains("+"), as_integer(F.substring_index(time_control, "+", -1))
    )


def is_valid_time_control(time_control: Column) -> Column:
    """Return whether the time control is exactly ``base+increment``, each of one to six digits."""
    return matches(time_control, r"\d{1,6}\+\d{1,6}")


def time_category(base: Column) -> Column:
    """Classify a game by its ``base`` time in seconds, ignoring the increment."""
    category = F.when(base.isNull(), UNKNOWN_CATEGORY)
    for name, threshold in zip(TIME_CATEGORIES, CATEGORY_THRESHOLDS):
        category = category.when(base < threshold, name)
    return category.otherwise(TIME_CATEGORIES[-1])
