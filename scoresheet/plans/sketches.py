"""Approximate aggregations whose memory use and shuffle size do not grow with cardinality."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from scoresheet.functions.dates import utc_date
from scoresheet.functions.movetext import plies
from scoresheet.operators.players import explode_sides
from scoresheet.operators.projection import with_columns_no_pushdown
from scoresheet.plans.profiling import tag_values
from scoresheet.sources.storage import job_folder, write_table
from scoresheet.sources.tables import load_table

# 2**14 registers: at most 16 kB per sketch and a standard error of 0.8 percent.
SKETCH_PRECISION = 14
QUANTILE_ACCURACY = 1000
ACTIVE_PERIODS = (1, 7, 30)
_SEQUENCE_BUCKETS = 1 << 14


def _sketch_key(value: Column) -> Column:
    """Hash values so that HLL sketches do not skip empty strings. Nulls are preserved."""
    return F.when(value.isNotNull(), F.xxhash64(value))


def approx_tag_cardinality(blocks: DataFrame) -> DataFrame:
    """Return the exact line count and approximate distinct value count for each tag."""
    lines = blocks.select(F.explode(F.split("block_text", "\n")).alias("raw_pgn_line"))
    hashed = with_columns_no_pushdown(
        tag_values(lines), value=_sketch_key(F.col("tag_value"))
    )
    return hashed.groupBy("tag").agg(
        F.count("*").alias("tag_lines"),
        F.hll_sketch_estimate(F.hll_sketch_agg("value", SKETCH_PRECISION)).alias(
            "distinct_values"
        ),
    )


def daily_player_sketches(games: DataFrame) -> DataFrame:
    """Return a ``games`` count and a mergeable HLL sketch of ``players`` per ``game_date``."""
    sides = explode_sides(games.filter(F.col("started_at").isNotNull()))
    return sides.groupBy(utc_date(F.col("started_at")).alias("game_date")).agg(
        F.count_if("is_white").alias("games"),
        F.hll_sketch_agg(_sketch_key(F.col("player")), SKETCH_PRECISION).alias(
            "players"
        ),
    )


def active_players(
    sketches: DataFrame, periods: tuple[int, ...] = ACTIVE_PERIODS
) -> DataFrame:
    """Merge daily sketches to estimate distinct players over trailing calendar-day windows."""
    age = F.col("age")
    exploded = sketches.withColumn(
        "age", F.explode(F.sequence(F.lit(0), F.lit(max(periods) - 1)))
    )
    unions = {
        days: F.hll_union_agg(F.when(age < days, F.col("players")), True)
        for days in periods
    }
    estimates = [
        F.hll_sketch_estimate(unions[days]).alias(f"players_{days}d")
        for days in periods
    ]
    return (
        exploded.groupBy(F.date_add("game_date", age).alias("game_date"))
        .agg(F.sum(F.when(age == 0, F.col("games"))).alias("games"), *estimates)
        .filter(F.col("games").isNotNull())
    )


def approx_rating_quantiles(games: DataFrame) -> DataFrame:
    """Estimate the 10th, 50th and 90th percentiles of White's rating for each opening."""
    percentiles = (10, 50, 90)
    quantiles = F.percentile_approx(
        "white_elo", [p / 100 for p in percentiles], QUANTILE_ACCURACY
    )
    rated = games.filter(F.col("opening").isNotNull() & F.col("white_elo").isNotNull())
    return rated.groupBy("opening").agg(
        F.count("*").alias("games"),
        *(quantiles[i].alias(f"p{p}") for i, p in enumerate(percentiles)),
    )


def frequent_sequences(
    moves: DataFrame, length: int = 3, min_share: float = 0.0005
) -> DataFrame:
    """Return the n-grams of ``length`` plies with a relative frequency of at least ``min_share``.

    The first pass counts n-grams in a fixed number of hash buckets. A bucket's count is an upper
    bound for each of its n-grams, so the second pass computes exact counts only for the few
    buckets that meet the threshold. The long tail of rare n-grams is never shuffled.
    """
    start = F.col("at")
    ngram = [F.get("plies", F.col("at") + offset) for offset in range(length)]
    ngrams = (
        with_columns_no_pushdown(moves, plies=plies(F.col("movetext")))
        .filter(F.size("plies") >= length)
        .withColumn("at", F.explode(F.sequence(F.lit(0), F.size("plies") - length)))
        .select(
            "plies",
            start,
            F.pmod(F.hash(*ngram), F.lit(_SEQUENCE_BUCKETS)).alias("bucket"),
        )
    )
    bucket_counts = dict(ngrams.groupBy("bucket").count().collect())
    total = sum(bucket_counts.values())
    candidates = [
        bucket for bucket, count in bucket_counts.items() if count / total >= min_share
    ]
    return (
        ngrams.filter(F.col("bucket").isin(candidates))
        .groupBy(F.concat_ws(" ", *ngram).alias("move_sequence"))
        .agg(F.count("*").alias("occurrences"))
        .withColumn("all_occurrences", F.lit(total).cast("long"))
        .filter(F.try_divide("occurrences", "all_occurrences") >= min_share)
    )


def run_approx_tag_cardinality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate how many distinct values each header tag has."""
    return approx_tag_cardinality(load_table(spark, data_dir, "pgn_blocks"))


def run_approx_active_players(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write daily sketches and use them to estimate daily, weekly and monthly active players."""
    sketches = daily_player_sketches(load_table(spark, data_dir, "games"))
    path = f"{job_folder(spark, output, 'active-players')}/daily_players"
    return active_players(write_table(sketches, path))


def run_approx_rating_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate rating percentiles for each opening."""
    return approx_rating_quantiles(load_table(spark, data_dir, "games"))


def run_approx_frequent_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the most frequent three-ply sequences anywhere in the movetext."""
    return frequent_sequences(load_table(spark, data_dir, "game_moves"))
