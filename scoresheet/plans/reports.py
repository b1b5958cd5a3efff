"""The four outcome reports: White's results by rating, skill tier, opening and time category.

Each report reads game features (see ``operators.headers``) and only sums their outcome flags,
so it also accepts pre-aggregated features.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from functools import partial, reduce

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from scoresheet.functions.outcomes import percent
from scoresheet.operators.headers import (
    block_features,
    game_features,
    parse_games,
    register_view,
)
from scoresheet.operators.ranking import top_k_per_group
from scoresheet.operators.tiers import label_tiers, standard_tiers
from scoresheet.sources.archives import Archives, load_archives
from scoresheet.sources.storage import job_folder, materialize, write_table
from scoresheet.sources.tables import load_table

# Exclusive thresholds: a group is reported only if its game count is strictly greater.
MIN_BRACKET_GAMES = 1000
MIN_OPENING_GAMES = 500

_FLAGS = {"white_win": "white_wins", "black_win": "black_wins", "draw": "draws"}
_RATES = {
    "white_win_pct": "white_wins",
    "black_win_pct": "black_wins",
    "draw_pct": "draws",
}
_STACKED_COLUMNS = (
    "elo_bracket",
    "tier_label",
    "time_category",
    "opening",
    "total_games",
    *_RATES,
)


def outcome_counts(features: DataFrame, *keys: str) -> DataFrame:
    """Aggregate ``white_wins``, ``black_wins``, ``draws`` and ``total_games`` by ``keys``."""
    counts = features.groupBy(*keys).agg(
        *(F.sum(flag).alias(name) for flag, name in _FLAGS.items())
    )
    return counts.withColumn(
        "total_games", F.col("white_wins") + F.col("black_wins") + F.col("draws")
    )


def _with_rates(counts: DataFrame) -> DataFrame:
    total = F.col("total_games")
    return counts.withColumns(
        {rate: percent(F.col(name), total) for rate, name in _RATES.items()}
    )


def outcomes_by_elo(
    features: DataFrame, min_games: int = MIN_BRACKET_GAMES
) -> DataFrame:
    """Return outcome counts and rates for each 100-point bracket of White's rating."""
    counts = outcome_counts(features, "elo_bracket").filter(
        F.col("total_games") > min_games
    )
    return _with_rates(counts).orderBy("elo_bracket")


def outcomes_with_tier(
    features: DataFrame, tiers: DataFrame, min_games: int = MIN_BRACKET_GAMES
) -> DataFrame:
    """Return the ``outcomes_by_elo`` rates with each bracket's skill tier, if any."""
    labelled = label_tiers(outcomes_by_elo(features, min_games), tiers, "elo_bracket")
    columns = ("elo_bracket", "tier_label", *_RATES, "total_games")
    return labelled.select(*columns).orderBy("elo_bracket")


def top_openings(
    features: DataFrame, k: int = 3, min_games: int = MIN_OPENING_GAMES
) -> DataFrame:
    """Return the top ``k`` openings by White's win rate in each time category.

    Ranking uses the published rate, rounded to two decimals; ties go to the higher game count.
    """
    # A predicate on opening alone would be pushed down, evaluating the parser twice.
    opening_games = F.when(F.col("opening").isNotNull(), F.col("total_games"))
    counts = outcome_counts(features, "time_category", "opening").filter(
        opening_games > min_games
    )
    rates = _with_rates(counts).select(
        "time_category",
        "opening",
        F.col("total_games").alias("games_played"),
        "white_wins",
        "white_win_pct",
    )
    order = [F.desc("white_win_pct"), F.desc("games_played"), "opening"]
    return top_k_per_group(rates, ["time_category"], order, k).orderBy(
        "time_category", "rank"
    )


def outcomes_by_time_category(features: DataFrame) -> DataFrame:
    """Return White's win rate and the draw rate per time category, by descending game count."""
    return (
        _with_rates(outcome_counts(features, "time_category"))
        .select("time_category", "total_games", "white_win_pct", "draw_pct")
        .orderBy(F.desc("total_games"), "time_category")
    )


@dataclass(frozen=True, eq=False)
class Report:
    """A named report DataFrame with its sort order and display row limit."""

    name: str
    rows: DataFrame
    order: tuple[Column | str, ...]
    print_limit: int = 30

    def publish(self, output: str) -> Report:
        """Write all rows to the report's directory and return a report that reads from it."""
        stored = write_table(self.rows, f"{output}/{self.name}")
        return Report(self.name, stored, self.order, self.print_limit)

    def show(self) -> None:
        """Print the first ``print_limit`` rows without truncating values."""
        print(self.name)
        self.rows.orderBy(*self.order).show(self.print_limit, truncate=False)

    def stackable(self) -> DataFrame:
        """Return union-ready rows with ``report``, 1-based ``row_position`` and ``total_games``."""
        position = F.row_number().over(Window.orderBy(*self.order))
        numbered = self.rows.withColumns(
            {"report": F.lit(self.name), "row_position": position}
        )
        return numbered.withColumnRenamed("games_played", "total_games")


def publish_reports(
    features: DataFrame,
    tiers: DataFrame,
    output: str,
    min_bracket_games: int = MIN_BRACKET_GAMES,
    min_opening_games: int = MIN_OPENING_GAMES,
) -> DataFrame:
    """Write and print all four reports, and return the union of their rows.

    Games are scanned once and pre-aggregated by bracket, time category and opening. The aggregate
    does not grow with the number of games, and no game-level rows are cached or shuffled.
    """
    totals = materialize(
        register_view(features)
        .groupBy("elo_bracket", "time_category", "opening")
        .agg(*(F.sum(flag).alias(flag) for flag in _FLAGS))
    )
    reports = [
        Report(
            "outcomes_by_elo",
            outcomes_by_elo(totals, min_bracket_games),
            ("elo_bracket",),
        ),
        Report(
            "outcomes_with_tier",
            outcomes_with_tier(totals, tiers, min_bracket_games),
            ("elo_bracket",),
        ),
        Report(
            "top_openings",
            top_openings(totals, min_games=min_opening_games),
            ("time_category", "rank"),
        ),
        Report(
            "outcomes_by_time_category",
            outcomes_by_time_category(totals),
            (F.desc("total_games"), "time_category"),
            print_limit=20,
        ),
    ]
    # The reports are small and independent, so write them concurrently to reduce latency.
    with ThreadPoolExecutor(len(reports)) as pool:
        tasks = (
            inheritable_thread_target(features.sparkSession)(report.publish)
            for report in reports
        )
        published = list(pool.map(lambda publish: publish(output), tasks))
    for report in published:
        report.show()
    union_by_name = partial(DataFrame.unionByName, allowMissingColumns=True)
    combined = reduce(union_by_name, (report.stackable() for report in published))
    return combined.select("report", "row_position", *_STACKED_COLUMNS)


def archive_features(archives: Archives, by: str = "record") -> DataFrame:
    """Extract game features directly from archives.

    By default, games are split on Event lines. With ``by="block"``, a header must follow exactly
    one empty line, as in well-formed PGN with LF line endings; CRLF or extra empty lines cause
    it to be skipped.
    """
    if by not in ("block", "record"):
        raise ValueError(f"by must be 'block' or 'record', not {by!r}")
    if by == "block":
        return block_features(archives.header_blocks(numbered=False))
    return game_features(parse_games(archives.headers()))


def report_on_archives(
    spark: SparkSession, path: str, output: str, by: str = "record", **thresholds: int
) -> DataFrame:
    """Run ``publish_reports`` with standard tiers on plain or Zstandard archives at ``path``."""
    features = archive_features(Archives.at(spark, path).screen(output), by)
    return publish_reports(features, standard_tiers(spark), output, **thresholds)


def _load_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return block_features(load_table(spark, data_dir, "pgn_blocks"))


def run_outcome_reports_job(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Parse the raw blocks once, then write, print and return all four outcome reports."""
    tiers = load_table(spark, data_dir, "skill_tiers")
    output = job_folder(spark, output, "reports")
    return publish_reports(_load_features(spark, data_dir), tiers, output)


def run_outcome_reports_from_archives(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Publish the four reports directly from archive files, regardless of line endings."""
    output = job_folder(spark, output, "reports")
    features = archive_features(load_archives(spark, data_dir).screen(output))
    return publish_reports(features, load_table(spark, data_dir, "skill_tiers"), output)


def run_outcomes_by_elo(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return wins, losses and draws for each 100-point bracket of White's rating."""
    return outcomes_by_elo(_load_features(spark, data_dir))


def run_outcomes_with_tier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return outcome rates per rating bracket, labelled with skill tiers."""
    tiers = load_table(spark, data_dir, "skill_tiers")
    return outcomes_with_tier(_load_features(spark, data_dir), tiers)


def run_top_openings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top three openings by White's win rate in each time category."""
    return top_openings(_load_features(spark, data_dir))


def run_outcomes_by_time_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return win and draw rates per time category, and register the games as a SQL view."""
    return outcomes_by_time_category(register_view(_load_features(spark, data_dir)))
