"""Opening statistics: family rollups, reliability and popularity trends.

Games are pre-aggregated by opening, so window functions never run over individual games.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from scoresheet.functions.dates import utc_date
from scoresheet.functions.outcomes import (
    OUTCOME_COLUMNS,
    count_outcomes,
    is_finished,
    sum_outcomes,
    wilson_lower_bound,
)
from scoresheet.functions.tags import opening_family
from scoresheet.operators.ranking import top_k_per_group
from scoresheet.operators.tiers import label_tiers
from scoresheet.sources.tables import load_table


def _filter_finished_with_opening(games: DataFrame) -> DataFrame:
    return games.filter(is_finished(F.col("result")) & F.col("opening").isNotNull())


def opening_family_rollup(games: DataFrame) -> DataFrame:
    """Roll up outcomes by opening, family and grand total, with each row's share of its parent."""
    grain = F.element_at(
        F.lit(["opening", "family", "total"]), F.bit_count(F.grouping_id()) + 1
    )
    rollup = (
        _filter_finished_with_opening(games)
        .groupBy("opening")
        .agg(*count_outcomes())
        .withColumn("family", opening_family(F.col("opening")))
        .rollup("family", "opening")
        .agg(grain.alias("grain"), *sum_outcomes())
    )
    parent_window = Window.partitionBy(
        "grain", F.when(F.col("grain") == "opening", F.col("family"))
    )
    share = F.when(
        F.col("grain") != "total",
        F.col("total_games") / F.sum("total_games").over(parent_window),
    )
    return rollup.select(
        "grain", "family", "opening", *OUTCOME_COLUMNS, share.alias("parent_share")
    )


def reliable_openings_by_tier(
    games: DataFrame, tiers: DataFrame, k: int = 5
) -> DataFrame:
    """Return White's top ``k`` openings per tier by Wilson lower bound, to discount small samples."""
    counts_by_rating = (
        _filter_finished_with_opening(games)
        .groupBy("white_elo", "opening")
        .agg(*count_outcomes())
    )
    counts_by_tier = (
        label_tiers(counts_by_rating, tiers, "white_elo", how="inner")
        .groupBy("tier_label", "opening")
        .agg(
            F.sum("total_games").alias("games_played"),
            F.sum("white_wins").alias("white_wins"),
        )
        .filter(F.col("white_wins") > 0)
        .withColumn(
            "win_lower_bound",
            wilson_lower_bound(F.col("white_wins"), F.col("games_played")),
        )
    )
    order = [F.desc("win_lower_bound"), F.desc("games_played"), "opening"]
    return top_k_per_group(counts_by_tier, ["tier_label"], order, k).select(
        "tier_label", "rank", "opening", "games_played", "white_wins", "win_lower_bound"
    )


def monthly_opening_shift(games: DataFrame) -> DataFrame:
    """Return each opening's monthly share and rank, with the previous calendar month's values."""
    month = F.col("month_start")
    counts = (
        games.filter(F.col("started_at").isNotNull() & F.col("opening").isNotNull())
        .groupBy(
            F.trunc(utc_date(F.col("started_at")), "month").alias("month_start"),
            "opening",
        )
        .agg(F.count("*").alias("games"))
    )
    month_window = Window.partitionBy(month)
    opening_window = Window.partitionBy("opening").orderBy(month)
    has_previous_month = F.lag(month).over(opening_window) == F.add_months(month, -1)
    return counts.withColumns(
        {
            "share": F.col("games") / F.sum("games").over(month_window),
            "popularity_rank": F.rank().over(month_window.orderBy(F.desc("games"))),
        }
    ).withColumns(
        {
            "previous_share": F.when(
                has_previous_month, F.lag("share").over(opening_window)
            ),
            "previous_rank": F.when(
                has_previous_month, F.lag("popularity_rank").over(opening_window)
            ),
        }
    )


def run_opening_family_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up outcomes from individual openings to families and a grand total."""
    return opening_family_rollup(load_table(spark, data_dir, "games"))


def run_reliable_openings_by_tier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each skill tier's five most reliable openings for White."""
    games = load_table(spark, data_dir, "games")
    tiers = load_table(spark, data_dir, "skill_tiers")
    return reliable_openings_by_tier(games, tiers)


def run_monthly_opening_shift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each opening's popularity month over month."""
    return monthly_opening_shift(load_table(spark, data_dir, "games"))
