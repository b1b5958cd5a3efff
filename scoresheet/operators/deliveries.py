"""Upsert helpers for a feed of new and corrected games, with out-of-order and duplicate records."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scoresheet.functions.outcomes import OUTCOME_COLUMNS
from scoresheet.operators.ranking import max_row_per_key

DELIVERY_ORDER = ("received_at", "delivery_id")
# Per-game state needed to retract a game from the outcome totals later.
COUNTED_VERSION_SCHEMA = "game_id bigint, received_at timestamp, delivery_id bigint, white_elo int, result string"


def latest_versions(deliveries: DataFrame) -> DataFrame:
    """Return the latest delivery for each game.

    A version that did not come from the feed has null ordering columns and is treated as oldest.
    """
    return max_row_per_key(deliveries, ["game_id"], *DELIVERY_ORDER)


def filter_to_delivered_games(
    existing_df: DataFrame, deliveries: DataFrame
) -> DataFrame:
    """Return existing rows for games in the feed. A small feed avoids shuffling the large table."""
    return existing_df.join(
        deliveries.select("game_id").distinct(), "game_id", "left_semi"
    )


def get_latest_revisions(current: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Return each game's latest delivery if it is newer than the game's row in ``current``.

    The existing row is added as the ``replaced`` struct, which is null for a new game. Duplicate
    and stale deliveries produce no revision, so applying a feed is idempotent.
    """
    existing_df = filter_to_delivered_games(current, deliveries).select(
        "game_id", F.struct("*").alias("replaced")
    )
    existing_version = F.struct(*(F.col(f"replaced.{name}") for name in DELIVERY_ORDER))
    candidates = latest_versions(deliveries).join(existing_df, "game_id", "left")
    return candidates.filter(F.struct(*DELIVERY_ORDER) > existing_version)


def negate_counts(counts: DataFrame) -> DataFrame:
    """Negate outcome counts so they can be retracted from an aggregate."""
    return counts.withColumns({name: -F.col(name) for name in OUTCOME_COLUMNS})
