"""Archive profiling: sizes, first and last lines, and tag usage.

These jobs count raw lines without checking whether they belong to a valid game.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from scoresheet.functions.outcomes import percent
from scoresheet.functions.tags import (
    is_tag_line,
    is_unknown,
    extract_tag_name,
    line_value,
    is_game_start,
)
from scoresheet.functions.text import as_decimal
from scoresheet.operators.headers import header_blocks
from scoresheet.operators.projection import with_columns_no_pushdown
from scoresheet.operators.ranking import top_k_per_group
from scoresheet.operators.records import line_order
from scoresheet.sources.archives import Archives, load_archives
from scoresheet.sources.storage import job_folder, materialize_with_metrics
from scoresheet.sources.tables import load_table


def profile_archives(archives: Archives) -> DataFrame:
    """Return each file's size, line and game counts, mean White rating and most common opening.

    All metrics are computed in a single pass, without materializing the text. Non-numeric
    ratings count as 0 in the mean.
    """
    line = F.col("raw_pgn_line")
    opening = F.col("opening")
    is_rating = is_tag_line(line, "WhiteElo")
    by_opening = (
        archives.unordered_lines()
        .withColumn("opening", F.when(is_tag_line(line, "Opening"), line_value(line)))
        .groupBy("file_id", "size_bytes", "opening")
        .agg(
            F.count(line).alias("lines"),
            F.count_if(is_game_start(line)).alias("games"),
            F.count_if(is_rating).alias("ratings"),
            F.sum(F.when(is_rating, F.zeroifnull(as_decimal(line_value(line))))).alias(
                "points"
            ),
        )
    )
    top_opening = F.max(F.when(opening.isNotNull(), F.struct("lines", "opening")))
    return by_opening.groupBy("file_id", "size_bytes").agg(
        F.sum("lines").alias("total_lines"),
        F.sum("games").alias("total_games"),
        F.try_divide(F.sum("points"), F.sum("ratings")).alias("avg_white_elo"),
        top_opening["opening"].alias("top_opening"),
        top_opening["lines"].alias("top_opening_games"),
    )


def tag_values(lines: DataFrame, *tags: str) -> DataFrame:
    """Return tag lines with ``tag`` and ``tag_value`` columns, filtered to ``tags`` if given."""
    line = F.col("raw_pgn_line")
    if tags:
        tag_name = F.coalesce(
            *(F.when(is_tag_line(line, tag), tag) for tag in tags), F.lit("")
        )
    else:
        tag_name = extract_tag_name(line)
    tag_lines = with_columns_no_pushdown(
        lines.filter(line.startswith("[")), tag=tag_name
    )
    return tag_lines.filter(F.col("tag") != "").withColumn(
        "tag_value", line_value(line)
    )


def tag_frequencies(lines: DataFrame, *tags: str) -> DataFrame:
    """Count lines per tag and value, filtered to ``tags`` if given."""
    return (
        tag_values(lines, *tags)
        .groupBy("tag", "tag_value")
        .agg(F.count("*").alias("line_count"))
    )


def top_tag_values(lines: DataFrame, tag: str, k: int = 10) -> DataFrame:
    """Return ``rank``, ``tag_value`` and ``line_count`` for a tag's ``k`` most frequent values."""
    order = [F.desc("line_count"), F.desc("tag_value")]
    top_values = tag_frequencies(lines, tag).orderBy(*order).limit(k)
    return top_values.select(
        F.row_number().over(Window.orderBy(*order)).alias("rank"),
        "tag_value",
        "line_count",
    )


def tag_means(
    lines: DataFrame, tags: Sequence[str] = ("WhiteElo", "BlackElo")
) -> DataFrame:
    """Average each tag per archive, both treating non-numeric values as 0 and excluding them."""
    parsed_values = tag_values(lines, *tags).withColumn(
        "number", as_decimal(F.col("tag_value"))
    )
    return parsed_values.groupBy("archive_id", "tag").agg(
        F.count("*").alias("tag_lines"),
        F.count("number").alias("numeric_lines"),
        F.avg(F.zeroifnull("number")).alias("mean_all"),
        F.avg("number").alias("mean_numeric"),
    )


def _head_or_tail_lines(lines: DataFrame, n: int, last: bool = False) -> DataFrame:
    """Return the first or last ``n`` lines of each archive, with their ``rank`` from that end."""
    order = F.desc("line_pos") if last else F.asc("line_pos")
    return top_k_per_group(
        lines, ["archive_id"], [order], n, spread_by=line_order().chunk
    )


def head_lines(lines: DataFrame, n: int = 30) -> DataFrame:
    """Return the first ``n`` lines of each archive with their line numbers."""
    line_number = F.col("rank").cast("long")
    return _head_or_tail_lines(lines, n).select(
        "archive_id", line_number.alias("line_number"), "raw_pgn_line"
    )


def tail_lines(lines: DataFrame, n: int = 30) -> DataFrame:
    """Return the last ``n`` lines of each archive, deriving line numbers from its line count."""
    line_counts = lines.groupBy("archive_id").agg(F.count("*").alias("lines"))
    line_number = F.col("lines") - F.col("rank") + 1
    return (
        _head_or_tail_lines(lines, n, last=True)
        .join(line_counts, "archive_id", "left")
        .select("archive_id", line_number.alias("line_number"), "raw_pgn_line")
    )


def peek_tag(lines: DataFrame, tag: str = "Termination", n: int = 20) -> DataFrame:
    """Return the first ``n`` values of a tag in each archive, including duplicates."""
    first_values = _head_or_tail_lines(tag_values(lines, tag), n)
    return first_values.select(
        "archive_id", F.col("rank").alias("occurrence"), "tag_value"
    )


def tag_coverage(blocks: DataFrame) -> DataFrame:
    """For each tag, count the headers that contain or duplicate it, and its unknown values."""
    # Sorting a header makes lines with the same tag adjacent. Checking the previous two elements
    # then identifies a tag's first and second occurrence without shuffling the lines.
    headers = header_blocks(blocks).select(
        F.sort_array(F.split("header", "\n")).alias("lines")
    )
    lines = headers.select(
        "lines", F.posexplode_outer("lines").alias("at", "line")
    ).withColumns(
        {"tag": extract_tag_name(F.col("line")), "value": line_value(F.col("line"))}
    )
    matches_lag_1, matches_lag_2 = (
        F.get("lines", F.col("at") - offset)
        .startswith(F.concat(F.lit("["), "tag", F.lit(" ")))
        .eqNullSafe(True)
        for offset in (1, 2)
    )
    tag_stats = lines.groupBy("tag").agg(
        F.count_if(~matches_lag_1).alias("headers_with"),
        F.count_if(matches_lag_1 & ~matches_lag_2).alias("headers_repeating"),
        F.count_if(is_unknown(F.col("value"))).alias("unknown_values"),
        F.max(F.length("value")).alias("longest_value"),
    )
    headers_with_tag = F.col("headers_with")
    total_headers = F.sum(F.when(F.col("tag") == "Event", headers_with_tag))
    tag_stats, metrics = materialize_with_metrics(tag_stats, headers=total_headers)
    coverage = percent(headers_with_tag, F.lit(metrics["headers"]).cast("long"))
    return tag_stats.filter(F.col("tag") != "").withColumn("coverage_pct", coverage)


def run_profile_archives(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Return each file's size, line and game counts, mean White rating and most common opening."""
    output = job_folder(spark, output, "profile")
    return profile_archives(load_archives(spark, data_dir).screen(output))


def run_tag_frequencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the lines for each distinct value of every tag."""
    return tag_frequencies(load_table(spark, data_dir, "pgn_lines"))


def run_most_played_openings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most frequent Opening values across all archives."""
    top_openings = top_tag_values(load_table(spark, data_dir, "pgn_lines"), "Opening")
    return top_openings.toDF("rank", "opening", "games")


def run_mean_rating_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Average raw ratings per archive, both treating non-numeric values as 0 and excluding them."""
    return tag_means(load_table(spark, data_dir, "pgn_lines"))


def run_archive_head_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first 30 lines of each archive."""
    return head_lines(load_table(spark, data_dir, "pgn_lines"))


def run_archive_tail_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the last 30 lines of each archive, with their original line numbers."""
    return tail_lines(load_table(spark, data_dir, "pgn_lines"))


def run_peek_termination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first 20 Termination values of each archive."""
    return peek_tag(load_table(spark, data_dir, "pgn_lines"))


def run_tag_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each tag's header coverage and how often it is duplicated or unknown."""
    return tag_coverage(load_table(spark, data_dir, "pgn_blocks"))
