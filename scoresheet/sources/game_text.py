"""Splittable game text: plain UTF-8 PGN with LF line endings, partitioned by day.

Spark's native text source reads this layout in parallel at any file size, without Python workers,
and a filter on ``game_date`` prunes partitions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scoresheet.functions.tags import GAME_START

UNDATED = "undated"


def write_game_text(games: DataFrame, path: str) -> None:
    """Write each ``game_text`` intact, partitioned by date, overwriting existing output."""
    day = F.coalesce(F.col("game_date").cast("string"), F.lit(UNDATED))
    # Rebalance so that small partitions get one file and large ones are split across tasks.
    rebalanced_df = games.select("game_text", day.alias("day")).hint("rebalance", "day")
    writer = rebalanced_df.write.mode("overwrite").option(
        "partitionOverwriteMode", "static"
    )
    writer.partitionBy("day").text(path, lineSep="\n")


def _read(spark: SparkSession, path: str, separator: str) -> DataFrame:
    df = spark.read.text(path, lineSep=separator)
    day = (F.col("day") if "day" in df.columns else F.lit(UNDATED)).cast("string")
    return df.withColumn("game_date", F.when(day != UNDATED, day.cast("date")))


def read_game_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read one row per line: ``game_date`` and ``raw_pgn_line``."""
    return _read(spark, path, "\n").select(
        "game_date", F.col("value").alias("raw_pgn_line")
    )


def read_game_text(spark: SparkSession, path: str) -> DataFrame:
    """Read ``game_date`` and ``game_text`` per game; a file's last game keeps its trailing LF."""
    # The reader aligns splits on the separator and strips it, so restore the game prefix. Only a
    # file's first game has no preceding separator and still has its prefix.
    text = F.col("value")
    game = F.when(text.startswith(GAME_START), text).otherwise(
        F.concat(F.lit(GAME_START), text)
    )
    return _read(spark, path, f"\n{GAME_START}").select(
        "game_date", game.alias("game_text")
    )
