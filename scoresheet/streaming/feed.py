"""Streaming jobs over the at-least-once game feed, whose messages may be late or out of order."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scoresheet.functions.dates import DAY, HOUR, seconds_between, time_bucket_start
from scoresheet.functions.outcomes import (
    OUTCOME_SCHEMA,
    count_outcomes,
    is_finished,
    sum_outcomes,
)
from scoresheet.operators.deliveries import (
    COUNTED_VERSION_SCHEMA,
    DELIVERY_ORDER,
    latest_versions,
    negate_counts,
    get_latest_revisions,
)
from scoresheet.operators.headers import is_reportable
from scoresheet.operators.ordering import build_range_filter
from scoresheet.operators.players import (
    get_player_appearances,
    merge_sessions,
    build_partial_sessions,
)
from scoresheet.operators.ranking import top_k_per_group
from scoresheet.operators.tiers import label_tiers
from scoresheet.sources.storage import job_folder, materialize
from scoresheet.sources.tables import SCHEMAS, load_table, stream_table
from scoresheet.sources.versioned import KeyedTable, SnapshotTable
from scoresheet.streaming.batches import DeduplicationLog, for_each_batch

LATE_AFTER_SECONDS = DAY
TREND_DAYS = 7


def log_deliveries(
    feed_df: DataFrame, output: str, every: str | None = None
) -> DataFrame:
    """Append deduplicated messages to a log, labeled with their ``timeliness``, and return it."""
    schema = f"{SCHEMAS['game_feed']}, timeliness string"
    log = DeduplicationLog(
        feed_df.sparkSession,
        f"{output}/deliveries",
        schema,
        ["delivery_id"],
        "received_at",
    )
    delay_seconds = seconds_between(F.col("started_at"), F.col("received_at"))
    timeliness = (
        F.when(delay_seconds.isNull(), "undated")
        .when(delay_seconds < 0, "early")
        .when(delay_seconds > LATE_AFTER_SECONDS, "late")
        .otherwise("on_time")
    )
    for_each_batch(
        feed_df.withColumn("timeliness", timeliness), output, log.admit, every=every
    )
    return log.read()


def stream_hourly_outcomes(
    feed_df: DataFrame, output: str, every: str | None = None
) -> DataFrame:
    """Maintain and return counts of distinct reported results by game start hour.

    A late report updates its event-time hour. A corrected result counts as an additional report.
    """
    spark = feed_df.sparkSession
    reports_log = DeduplicationLog(
        spark,
        f"{output}/reports",
        "game_id bigint, started_at timestamp, result string",
        ["game_id", "started_at", "result"],
        "started_at",
    )
    hourly_table = SnapshotTable(
        spark, f"{output}/hourly_outcomes", f"hour_start timestamp, {OUTCOME_SCHEMA}"
    )

    def process_batch(batch_df: DataFrame, version: int) -> None:
        new_df = reports_log.admit(batch_df, version).unseen
        by_hour = new_df.groupBy(
            time_bucket_start(F.col("started_at"), HOUR).alias("hour_start")
        )
        counts_df = by_hour.agg(*count_outcomes()).union(
            hourly_table.read(before=version)
        )
        hourly_table.replace(
            version, counts_df.groupBy("hour_start").agg(*sum_outcomes())
        )

    finished_df = feed_df.filter(
        F.col("started_at").isNotNull() & is_finished(F.col("result"))
    )
    for_each_batch(finished_df, output, process_batch, every=every)
    return hourly_table.read().withColumnRenamed("total_games", "reports")


def _explode_windows(df: DataFrame) -> DataFrame:
    """Return ``game_id``, ``opening`` and ``window_start`` for every window containing each row."""
    start_days = F.sequence(F.col("day") - (TREND_DAYS - 1), "day")
    window_start = F.timestamp_seconds(F.col("day") * DAY).alias("window_start")
    return df.withColumn("day", F.explode(start_days)).select(
        "game_id", "opening", window_start
    )


def stream_trending_openings(
    feed_df: DataFrame, output: str, k: int = 3, every: str | None = None
) -> DataFrame:
    """Publish the ``k`` most played openings of each sliding seven-day window, and return them.

    A game counts once per window and opening, even if corrections change its start time.
    """
    spark = feed_df.sparkSession
    keys = ["window_start", "opening"]
    openings_log = DeduplicationLog(
        spark,
        f"{output}/sightings",
        "game_id bigint, opening string, started_at timestamp",
        ["game_id", "opening", "day"],
        "started_at",
    )
    counts_table = SnapshotTable(
        spark,
        f"{output}/window_counts",
        "window_start timestamp, opening string, games bigint",
    )
    ranking_table = SnapshotTable(
        spark,
        f"{output}/ranking",
        "window_start timestamp, rank int, opening string, games bigint",
    )

    def process_batch(batch_df: DataFrame, version: int) -> None:
        new_df, history_df, _ = openings_log.admit(
            batch_df, version, reach_days=TREND_DAYS - 1
        )
        # Repartition by game before the sevenfold explode to avoid shuffling the exploded rows.
        windowed_df = _explode_windows(new_df.repartition("game_id")).distinct()
        counted_df = _explode_windows(
            history_df.join(new_df, ["game_id", "opening"], "left_semi")
        )
        delta_df = (
            windowed_df.join(counted_df, windowed_df.columns, "left_anti")
            .groupBy(*keys)
            .count()
        )
        totals_df = (
            counts_table.read(before=version)
            .union(delta_df)
            .groupBy(*keys)
            .agg(F.sum("games").alias("games"))
        )
        stored_df = counts_table.replace(version, totals_df)
        ranking_table.replace(
            version,
            top_k_per_group(
                stored_df, ["window_start"], [F.desc("games"), "opening"], k
            ),
        )

    valid_df = feed_df.filter(
        F.col("started_at").isNotNull() & F.col("opening").isNotNull()
    )
    for_each_batch(valid_df, output, process_batch, every=every)
    return ranking_table.read()


def stream_tier_outcomes(
    feed_df: DataFrame, tiers_df: DataFrame, output: str, every: str | None = None
) -> DataFrame:
    """Publish outcome totals per skill tier over each game's latest version, and return them."""
    spark = feed_df.sparkSession
    latest_table = KeyedTable(
        spark,
        f"{output}/latest_versions",
        COUNTED_VERSION_SCHEMA,
        ["game_id"],
        sort_keys=True,
    )
    totals_table = SnapshotTable(
        spark, f"{output}/tier_totals", f"tier_label string, {OUTCOME_SCHEMA}"
    )

    def count_by_rating(games_df: DataFrame) -> DataFrame:
        return (
            games_df.filter(is_reportable()).groupBy("white_elo").agg(*count_outcomes())
        )

    def process_batch(batch_df: DataFrame, version: int) -> None:
        incoming_df = materialize(latest_versions(batch_df))
        current_df = latest_table.read(
            version, where=build_range_filter(incoming_df, "game_id")
        )
        changes_df = materialize(get_latest_revisions(current_df, incoming_df))
        latest_table.upsert(version, changes_df)
        retractions_df = negate_counts(count_by_rating(changes_df.select("replaced.*")))
        delta_df = label_tiers(
            count_by_rating(changes_df).union(retractions_df), tiers_df, "white_elo"
        )
        counts_df = delta_df.select(*totals_table.columns).union(
            totals_table.read(before=version)
        )
        updated_df = counts_df.groupBy("tier_label").agg(*sum_outcomes())
        totals_table.replace(version, updated_df.filter(F.col("total_games") > 0))

    for_each_batch(
        feed_df.select(*latest_table.columns), output, process_batch, every=every
    )
    return totals_table.read()


def stream_player_sessions(
    feed_df: DataFrame, output: str, every: str | None = None
) -> DataFrame:
    """Maintain a table of player sessions, split on gaps of more than 30 minutes.

    A late game may extend a session or merge two. If a session is merged into another or its start
    moves earlier, its old row becomes a tombstone (0 games) and is excluded from the result.
    """
    spark = feed_df.sparkSession
    keys = ["player", "first_start"]
    appearances_log = DeduplicationLog(
        spark,
        f"{output}/appearances",
        "player string, game_id bigint, started_at timestamp",
        ["player", "game_id", "started_at"],
        "started_at",
    )
    sessions_table = KeyedTable(
        spark,
        f"{output}/sessions",
        "player string, first_start timestamp, last_start timestamp, games bigint",
        keys,
    )

    def process_batch(batch_df: DataFrame, version: int) -> None:
        deduped = appearances_log.admit(batch_df, version)
        # This batch cannot affect sessions that ended more than a day before its earliest day.
        cutoff = F.timestamp_seconds(F.lit((min(deduped.days, default=0) - 1) * DAY))
        stored_df = sessions_table.read(
            version, where=F.col("last_start") >= cutoff
        ).filter(F.col("games") > 0)
        existing_df = stored_df.join(
            deduped.unseen.select("player").distinct(), "player", "left_semi"
        )
        merged_df = merge_sessions(
            existing_df.unionByName(build_partial_sessions(deduped.unseen))
        )
        joined_df = merged_df.join(
            existing_df.toDF(*keys, "last_before", "games_before"), keys, "full"
        )
        changes_df = joined_df.fillna(0).filter(F.col("games") != F.col("games_before"))
        last_start = F.coalesce("last_start", "last_before")
        sessions_table.upsert(version, changes_df.withColumn("last_start", last_start))

    appearances_df = get_player_appearances(
        feed_df.filter(F.col("started_at").isNotNull())
    )
    for_each_batch(
        appearances_df.select("player", "game_id", "started_at"),
        output,
        process_batch,
        every=every,
    )
    return sessions_table.read().filter(F.col("games") > 0)


def stream_latest_ratings(
    feed_df: DataFrame, output: str, every: str | None = None
) -> DataFrame:
    """Maintain and return a table of each player's rating after their latest game."""
    schema = "player string, game_id bigint, started_at timestamp, current_elo bigint"
    ratings_table = KeyedTable(
        feed_df.sparkSession, f"{output}/ratings", schema, ["player"]
    )
    rated_df = get_player_appearances(feed_df).filter(
        F.col("started_at").isNotNull() & F.col("elo").isNotNull()
    )
    current_elo = (F.col("elo").cast("long") + F.zeroifnull("rating_diff")).alias(
        "current_elo"
    )
    latest = F.max(
        F.struct("started_at", "game_id", *DELIVERY_ORDER, current_elo)
    ).alias("newest")
    changes_df = rated_df.groupBy("player").agg(latest).select("player", "newest.*")

    def process_batch(batch_df: DataFrame, version: int) -> None:
        # Evaluating a batch commits the streaming state, so materialize it to evaluate only once.
        ratings_table.upsert(version, materialize(batch_df))

    for_each_batch(changes_df, output, process_batch, "update", every)
    return ratings_table.read()


def run_stream_unique_deliveries(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Ingest the feed into a deduplicated log, flagging late messages."""
    feed_df = stream_table(spark, data_dir, "game_feed")
    deliveries_df = log_deliveries(feed_df, job_folder(spark, output, "deliveries"))
    return deliveries_df.select(
        "delivery_id", "received_at", "game_id", "result", "timeliness"
    )


def run_stream_hourly_outcomes(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Count reported results by game start hour, including reports that arrive days late."""
    feed_df = stream_table(spark, data_dir, "game_feed")
    return stream_hourly_outcomes(feed_df, job_folder(spark, output, "hourly"))


def run_stream_trending_openings(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Track the three most played openings in each sliding seven-day window."""
    feed_df = stream_table(spark, data_dir, "game_feed")
    return stream_trending_openings(feed_df, job_folder(spark, output, "trending"))


def run_stream_tier_outcomes(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Maintain outcome totals per skill tier, retracting results superseded by corrections."""
    feed_df = stream_table(spark, data_dir, "game_feed")
    tiers_df = load_table(spark, data_dir, "skill_tiers")
    return stream_tier_outcomes(feed_df, tiers_df, job_folder(spark, output, "tiers"))


def run_stream_player_sessions(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Group each player's games into playing sessions."""
    feed_df = stream_table(spark, data_dir, "game_feed")
    return stream_player_sessions(feed_df, job_folder(spark, output, "sessions"))


def run_stream_latest_ratings(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Maintain each player's most recent rating from an out-of-order feed."""
    feed_df = stream_table(spark, data_dir, "game_feed")
    return stream_latest_ratings(feed_df, job_folder(spark, output, "latest-ratings"))
