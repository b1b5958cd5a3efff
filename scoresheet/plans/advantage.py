"""Analyse White's first-move advantage by rating gap, time control, termination and date.

Every job reads typed games and reduces them to a small table in its first aggregation.
Windows and joins are applied only after that step.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from scoresheet.functions.dates import (
    HOUR,
    MINUTE,
    seconds_between,
    time_bucket,
    utc_date,
)
from scoresheet.functions.outcomes import (
    BLACK_WIN,
    OUTCOME_COLUMNS,
    WHITE_WIN,
    count_outcomes,
    is_finished,
    percent,
    sum_outcomes,
    white_score,
)
from scoresheet.functions.pace import TIME_CATEGORIES, TIME_FORFEIT
from scoresheet.functions.ratings import (
    ELO_SCALE,
    average_elo,
    elo_bracket,
    expected_score,
    floor_to,
    rating_gap,
)
from scoresheet.operators.headers import game_features, with_time_category
from scoresheet.operators.players import filter_contested_games, with_player_pair
from scoresheet.operators.tiers import label_tiers
from scoresheet.sources.tables import load_table

REMATCH_SECONDS = 30 * MINUTE


def _filter_finished(games: DataFrame) -> DataFrame:
    return games.filter(is_finished(F.col("result")))


def _filter_rated(games: DataFrame) -> DataFrame:
    """Keep games with both ratings, adding White's lead as ``gap`` and the mean as ``rating``."""
    white = F.col("white_elo")
    black = F.col("black_elo")
    rated = games.filter(white.isNotNull() & black.isNotNull())
    return rated.withColumns(
        {"gap": rating_gap(white, black), "rating": average_elo(white, black)}
    )


def event_label_crosscheck(games: DataFrame) -> DataFrame:
    """Count games by the time category in the event name and the one derived from the clock."""
    matches = [
        F.when(F.col("event_name").contains(name), name) for name in TIME_CATEGORIES
    ]
    label = F.coalesce(*matches, F.lit("Other")).alias("event_label")
    counts = (
        with_time_category(games)
        .groupBy(label, "time_category")
        .agg(F.count("*").alias("games"))
    )
    label_total = F.sum("games").over(Window.partitionBy("event_label"))
    return counts.withColumn("label_pct", percent(F.col("games"), label_total))


def rating_distribution(games: DataFrame) -> DataFrame:
    """Compute exact, interpolated percentiles of the two players' mean rating per time category.

    Percentiles come from a histogram, so a task holds only distinct ratings, not individual games.
    """
    histogram = (
        with_time_category(_filter_rated(games))
        .groupBy("time_category", "rating")
        .count()
    )
    ranks = (25, 50, 75, 99)
    percentiles = F.percentile("rating", [rank / 100 for rank in ranks], F.col("count"))
    return histogram.groupBy("time_category").agg(
        F.sum("count").alias("games"),
        (F.sum(F.col("rating") * F.col("count")) / F.sum("count")).alias("mean_elo"),
        F.min("rating").alias("min_elo"),
        *(percentiles[index].alias(f"p{rank}") for index, rank in enumerate(ranks)),
        F.max("rating").alias("max_elo"),
    )


def outcomes_by_tier_and_time(games: DataFrame, tiers: DataFrame) -> DataFrame:
    """Count outcomes by skill tier and time category, labelling subtotals and the total 'All'."""
    keys = ("tier_label", "time_category")
    by_rating = (
        game_features(games)
        .groupBy("white_elo", "time_category")
        .agg(*count_outcomes())
    )
    labels = [
        F.when(F.grouping(key) == 1, "All").otherwise(F.col(key)).alias(f"_{key}")
        for key in keys
    ]
    cube = (
        label_tiers(by_rating, tiers, "white_elo")
        .cube(*keys)
        .agg(*labels, *sum_outcomes())
    )
    return cube.select(
        *(F.col(f"_{key}").alias(key) for key in keys),
        *OUTCOME_COLUMNS,
        percent(F.col("white_wins"), F.col("total_games")).alias("white_win_pct"),
    )


def outcomes_by_rating_gap(games: DataFrame, width: int = 50) -> DataFrame:
    """Aggregate outcomes and White's mean score by White's rating lead, in bins of ``width``."""
    by_gap = _filter_rated(_filter_finished(games)).groupBy(
        floor_to(F.col("gap"), width).alias("gap_from")
    )
    return by_gap.agg(
        *count_outcomes(), F.avg(white_score(F.col("result"))).alias("white_score")
    )


def even_match_white_edge(
    games: DataFrame, max_gap: int = 50, width: int = 200
) -> DataFrame:
    """Compute White's mean score in evenly rated games, its standard error and Elo equivalent."""
    even_games = with_time_category(_filter_rated(_filter_finished(games))).filter(
        F.abs("gap") <= max_gap
    )
    points = white_score(F.col("result"))
    score = F.col("white_score")
    scores = even_games.groupBy(
        floor_to(F.col("rating"), width).alias("level"), "time_category"
    ).agg(
        F.count("*").alias("games"),
        F.avg(points).alias("white_score"),
        (F.stddev_samp(points) / F.sqrt(F.count("*"))).alias("standard_error"),
    )
    elo_advantage = F.when(
        (score > 0) & (score < 1), ELO_SCALE * F.log10(score / (1 - score))
    )
    return scores.withColumn("edge_elo", elo_advantage)


def score_against_expectation(games: DataFrame) -> DataFrame:
    """Compare White's actual score with the Elo expected score in each rating bracket."""
    actual = white_score(F.col("result"))
    expected = expected_score(F.col("gap"))
    by_bracket = _filter_rated(_filter_finished(games)).groupBy(
        elo_bracket(F.col("white_elo")).alias("elo_bracket")
    )
    return by_bracket.agg(
        F.count("*").alias("games"),
        F.avg(actual).alias("actual_score"),
        F.avg(expected).alias("expected_score"),
        F.avg((actual - expected) ** 2).alias("squared_error"),
        F.avg("black_elo").alias("mean_opponent_elo"),
    )


def outcome_dependence_test(games: DataFrame) -> DataFrame:
    """Compute Pearson's chi-square and Cramer's V for result vs. Elo bracket and time category."""
    factors = ("elo_bracket", "time_category")
    outcomes = OUTCOME_COLUMNS[:3]
    factor = F.when(F.grouping(factors[0]) == 0, factors[0]).otherwise(factors[1])
    counts = game_features(games).groupBy(*factors).agg(*count_outcomes())
    contingency_tables = counts.groupingSets(
        [[name] for name in factors], *factors
    ).agg(factor.alias("factor"), *sum_outcomes())
    factor_window = Window.partitionBy("factor")
    row_share = F.col("total_games") / F.sum("total_games").over(factor_window)
    expected = {name: row_share * F.sum(name).over(factor_window) for name in outcomes}
    terms = [
        F.try_divide((F.col(name) - count) ** 2, count)
        for name, count in expected.items()
    ]
    num_rows = F.count("*")
    num_cols = sum((F.sum(name) > 0).cast("long") for name in outcomes)
    chi_square = F.sum("term")
    total = F.sum("total_games")
    max_chi_square = total * (F.least(num_rows, num_cols) - 1)
    return (
        contingency_tables.withColumn("term", sum(F.zeroifnull(term) for term in terms))
        .groupBy("factor")
        .agg(
            total.alias("games"),
            chi_square.alias("chi_square"),
            ((num_rows - 1) * (num_cols - 1)).alias("degrees_of_freedom"),
            F.sqrt(F.try_divide(chi_square, max_chi_square)).alias("cramers_v"),
        )
    )


def termination_by_time_control(games: DataFrame) -> DataFrame:
    """Count finished games per exact time control by termination, and time forfeits by colour."""
    reasons = {
        "normal": "Normal",
        "time_forfeit": TIME_FORFEIT,
        "abandoned": "Abandoned",
    }
    counts = {
        name: F.count_if(F.col("termination") == value)
        for name, value in reasons.items()
    }
    is_time_forfeit = F.col("termination") == TIME_FORFEIT
    result = F.col("result")
    return (
        _filter_finished(games)
        .groupBy("time_control")
        .agg(
            F.count("*").alias("total_games"),
            *(count.alias(name) for name, count in counts.items()),
            (F.count("*") - sum(counts.values())).alias("other_ending"),
            F.count_if(is_time_forfeit & (result == BLACK_WIN)).alias(
                "white_lost_on_time"
            ),
            F.count_if(is_time_forfeit & (result == WHITE_WIN)).alias(
                "black_lost_on_time"
            ),
        )
    )


def daily_outcome_trend(games: DataFrame) -> DataFrame:
    """Compute daily game counts and White's rolling 7-calendar-day win rate per time category."""
    dated = with_time_category(_filter_finished(games)).filter(
        F.col("started_at").isNotNull()
    )
    daily = dated.groupBy(
        "time_category", utc_date(F.col("started_at")).alias("game_date")
    ).agg(
        F.count("*").alias("games"),
        F.count_if(F.col("result") == WHITE_WIN).alias("white_wins"),
    )
    window_7d = (
        Window.partitionBy("time_category")
        .orderBy(F.unix_date("game_date"))
        .rangeBetween(-6, 0)
    )
    games_7d = F.sum("games").over(window_7d)
    wins_7d = F.sum("white_wins").over(window_7d)
    return daily.withColumns(
        {"games_7d": games_7d, "white_win_pct_7d": percent(wins_7d, games_7d)}
    )


def rematch_colour_swap(
    games: DataFrame, within_seconds: int = REMATCH_SECONDS
) -> DataFrame:
    """Count immediate rematches with colours swapped, by time category and both games' results.

    Each pair's games are partitioned into time buckets of a few hours, to avoid skew when two bots
    play each other all month. A game near the end of a bucket is replicated into the next one,
    where it can precede a rematch but is not counted as one.
    """
    start = F.col("started_at")
    bucket_seconds = max(2 * HOUR, 4 * within_seconds)
    start_bucket = time_bucket(start, bucket_seconds)
    end_bucket = time_bucket(
        start + F.make_dt_interval(secs=F.lit(within_seconds)), bucket_seconds
    )
    bucketed = with_player_pair(
        filter_contested_games(games).filter(start.isNotNull())
    ).withColumn("slot", F.explode(F.sequence(start_bucket, end_bucket)))
    pair_window = Window.partitionBy("player_a", "player_b", "slot").orderBy(
        start, "game_id"
    )
    previous_game = F.lag(F.struct("white_player", "started_at", "result")).over(
        pair_window
    )
    rematches = bucketed.withColumn("previous", previous_game).filter(
        (F.col("slot") == start_bucket)
        & (F.col("previous.white_player") == F.col("black_player"))
        & (seconds_between(F.col("previous.started_at"), start) <= within_seconds)
    )
    return (
        with_time_category(rematches)
        .groupBy(
            "time_category",
            F.col("previous.result").alias("first_result"),
            F.col("result").alias("second_result"),
        )
        .agg(F.count("*").alias("rematches"))
    )


def run_event_label_crosscheck(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the time category in the event name with the one derived from the clock."""
    return event_label_crosscheck(load_table(spark, data_dir, "games"))


def run_rating_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact percentiles of the players' mean rating per time category."""
    return rating_distribution(load_table(spark, data_dir, "games"))


def run_outcomes_by_tier_and_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count outcomes by skill tier and time category, with subtotals and a grand total."""
    games = load_table(spark, data_dir, "games")
    tiers = load_table(spark, data_dir, "skill_tiers")
    return outcomes_by_tier_and_time(games, tiers)


def run_outcomes_by_rating_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count outcomes by White's rating lead over Black."""
    return outcomes_by_rating_gap(load_table(spark, data_dir, "games"))


def run_even_match_white_edge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute White's advantage in evenly rated games by rating level and time category."""
    return even_match_white_edge(load_table(spark, data_dir, "games"))


def run_score_against_expectation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare White's actual and expected scores in each rating bracket."""
    return score_against_expectation(load_table(spark, data_dir, "games"))


def run_outcome_dependence_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure whether outcomes depend more on White's rating or on the time category."""
    return outcome_dependence_test(load_table(spark, data_dir, "games"))


def run_termination_by_time_control(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count termination reasons per time control."""
    return termination_by_time_control(load_table(spark, data_dir, "games"))


def run_daily_outcome_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily game counts and White's rolling seven-day win rate per time category."""
    return daily_outcome_trend(load_table(spark, data_dir, "games"))


def run_rematch_colour_swap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare results across colour-swapped rematches to separate colour and player effects."""
    return rematch_colour_swap(load_table(spark, data_dir, "games"))
