"""Incrementally update stored games and totals from a feed of new and corrected games.

Both jobs are idempotent, and any part of the feed can be replayed in any order: a delivery is
applied only if it is newer than the game's last applied one. Each run writes only changed games.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scoresheet.functions.outcomes import OUTCOME_SCHEMA, count_outcomes, sum_outcomes
from scoresheet.functions.ratings import elo_bracket
from scoresheet.operators.deliveries import (
    COUNTED_VERSION_SCHEMA,
    DELIVERY_ORDER,
    filter_to_delivered_games,
    latest_versions,
    negate_counts,
    get_latest_revisions,
)
from scoresheet.operators.headers import is_reportable
from scoresheet.sources.storage import job_folder, materialize
from scoresheet.sources.tables import SCHEMAS, load_table
from scoresheet.sources.versioned import KeyedTable, SnapshotTable


def merged_games(spark: SparkSession, output: str) -> KeyedTable:
    """Return the table that ``upsert_deliveries`` maintains under ``output``."""
    schema = f"{SCHEMAS['games']}, received_at timestamp, delivery_id bigint, change_kind string"
    return KeyedTable(spark, f"{output}/merged_games", schema, ["game_id"])


def upsert_deliveries(
    games: DataFrame, deliveries: DataFrame, output: str
) -> DataFrame:
    """Upsert deliveries into a copy of ``games`` stored under ``output``, and return that table.

    A delivery replaces the entire row. ``change_kind`` is relative to the original ``games``.
    """
    table = merged_games(games.sparkSession, output)
    if not table.versions():
        initial_games = games.withColumn("change_kind", F.lit("unchanged"))
        table.upsert(
            0, table.read().unionByName(initial_games, allowMissingColumns=True)
        )
    applied = (
        table.read()
        .select("game_id", *DELIVERY_ORDER)
        .filter(F.col("delivery_id").isNotNull())
    )
    game = F.struct(*games.columns)
    originals = filter_to_delivered_games(games, deliveries).select(
        "game_id", game.alias("original")
    )
    change_kind = (
        F.when(F.col("original").isNull(), "inserted")
        .when(F.col("original") == game, "unchanged")
        .otherwise("updated")
    )
    changes = get_latest_revisions(applied, deliveries).join(
        originals, "game_id", "left"
    )
    table.upsert(table.next_version(), changes.withColumn("change_kind", change_kind))
    return table.read().select(
        *games.columns, F.col("delivery_id").alias("last_delivery_id"), "change_kind"
    )


def _bracket_counts(games: DataFrame) -> DataFrame:
    bracket = elo_bracket(F.col("white_elo")).alias("elo_bracket")
    return games.filter(is_reportable()).groupBy(bracket).agg(*count_outcomes())


def refresh_bracket_totals(
    games: DataFrame, deliveries: DataFrame, output: str
) -> DataFrame:
    """Update the outcome totals per rating bracket stored under ``output``, and return them.

    The first run aggregates all ``games``. Later runs process only delivered games, subtracting
    each replaced version from the totals and adding the new one.
    """
    spark = games.sparkSession
    totals = SnapshotTable(
        spark,
        f"{output}/bracket_totals",
        f"elo_bracket int, games_before bigint, {OUTCOME_SCHEMA}",
    )
    applied = KeyedTable(
        spark, f"{output}/applied_deliveries", COUNTED_VERSION_SCHEMA, ["game_id"]
    )
    if not totals.versions():
        totals.replace(
            0, _bracket_counts(games).withColumn("games_before", F.col("total_games"))
        )
    # The totals are written last and act as the commit: refresh n writes totals version n + 1.
    refresh_id = totals.next_version() - 1
    known_versions = applied.read(before=refresh_id).unionByName(
        games.select("game_id", "white_elo", "result"), allowMissingColumns=True
    )
    current = latest_versions(filter_to_delivered_games(known_versions, deliveries))
    changes = materialize(
        get_latest_revisions(current, deliveries.select(*applied.columns))
    )
    applied.upsert(refresh_id, changes)
    count_deltas = _bracket_counts(changes).union(
        negate_counts(_bracket_counts(changes.select("replaced.*")))
    )
    updated_totals = (
        totals.read()
        .unionByName(count_deltas, allowMissingColumns=True)
        .groupBy("elo_bracket")
        .agg(F.zeroifnull(F.sum("games_before")).alias("games_before"), *sum_outcomes())
        .filter((F.col("games_before") > 0) | (F.col("total_games") > 0))
    )
    return totals.replace(refresh_id + 1, updated_totals)


def run_upsert_game_deliveries(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Upsert new and corrected games from the feed into the stored games."""
    games = load_table(spark, data_dir, "games")
    feed = load_table(spark, data_dir, "game_feed")
    return upsert_deliveries(games, feed, job_folder(spark, output, "upsert"))


def run_refresh_bracket_totals(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Incrementally refresh stored totals per rating bracket without recounting unchanged games."""
    games = load_table(spark, data_dir, "games")
    feed = load_table(spark, data_dir, "game_feed")
    return refresh_bracket_totals(games, feed, job_folder(spark, output, "totals"))
