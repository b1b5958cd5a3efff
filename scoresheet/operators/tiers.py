"""Skill tiers: named, half-open ranges of ratings."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from scoresheet.sources.tables import SCHEMAS, create_local_table

# Default tiers as (inclusive lower bound, exclusive upper bound, label).
STANDARD_TIERS = (
    (0, 800, "Beginner"),
    (800, 1200, "Novice"),
    (1200, 1600, "Intermediate"),
    (1600, 2000, "Advanced"),
    (2000, 2400, "Expert"),
    (2400, 9999, "Master"),
)


def standard_tiers(spark: SparkSession) -> DataFrame:
    """Return ``STANDARD_TIERS`` as a DataFrame."""
    return create_local_table(spark, STANDARD_TIERS, SCHEMAS["skill_tiers"])


def _band(rating: Column) -> Column:
    """Bin a rating into 32-point bands, clamped so that no tier spans more than 128 bands."""
    return F.least(F.greatest(F.shiftright(rating, 5), F.lit(0)), F.lit(127))


def label_tiers(
    df: DataFrame, tiers: DataFrame, rating_col: str, how: str = "left"
) -> DataFrame:
    """Add the ``tier_label`` whose range contains the value of ``rating_col``.

    Unmatched rows get a null label, or are dropped with ``how="inner"``. Each tier is exploded
    into the rating bands it overlaps, which turns the range join into a hash join. Callers
    aggregate by rating first to keep the join input small.
    """
    tier_min = F.col("tier_min")
    tier_max = F.col("tier_max")
    rating = F.col(rating_col)
    tier_bands = tiers.withColumn(
        "_band", F.explode(F.sequence(_band(tier_min), _band(tier_max)))
    )
    join_condition = (
        (_band(rating) == F.col("_band")) & (tier_min <= rating) & (rating < tier_max)
    )
    return df.join(tier_bands, join_condition, how).select(*df.columns, "tier_label")
