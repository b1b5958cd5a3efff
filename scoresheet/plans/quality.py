"""Data quality checks for archives and the reports derived from them."""

from __future__ import annotations

import logging
import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from scoresheet.errors import CountMismatchError
from scoresheet.functions.outcomes import is_result
from scoresheet.functions.tags import (
    GAME_START,
    TAG_NAME_PATTERN,
    header_value,
    is_unknown,
    is_game_start,
)
from scoresheet.functions.text import matches
from scoresheet.operators.compare import diff_results
from scoresheet.operators.headers import (
    block_features,
    has_required_fields,
    header_blocks,
    header_field,
    is_reportable,
    with_game_fields,
)
from scoresheet.operators.projection import with_columns_no_pushdown
from scoresheet.plans.reports import outcome_counts, outcomes_by_time_category
from scoresheet.sources.archives import Archives, load_archives
from scoresheet.sources.storage import (
    job_folder,
    materialize,
    materialize_with_metrics,
    override_shuffle_partitions,
    write_table,
)
from scoresheet.sources.tables import load_table

log = logging.getLogger(__name__)

# Target bytes per deduplication task, including header text and hash table overhead.
TASK_BYTES = 128 << 20
_HEADER_OVERHEAD_BYTES = 512


def _digest(text: Column) -> Column:
    """Hash long text to reduce shuffle size. The risk of a SHA-256 collision is negligible."""
    return F.unhex(F.sha2(text, 256))


def check_integrity(archives: Archives, output: str) -> DataFrame:
    """Report each file's detected codec, readability, encoding and any upload it duplicates.

    Unreadable files do not fail the check; they are listed under ``output``.
    """
    all_readable = F.bool_and("readable")
    aggs = {
        "text_bytes": F.sum,
        "valid_utf8": F.bool_and,
        "has_bom": F.bool_or,
        "has_crlf": F.bool_or,
    }
    part_digests = F.sort_array(F.collect_list(F.struct("part_start", "digest")))[
        "digest"
    ]
    files, metrics = materialize_with_metrics(
        archives.inspect()
        .groupBy("file_id", "file_name", "compressed")
        .agg(
            all_readable.alias("readable"),
            *(
                F.when(all_readable, agg_fn(name)).alias(name)
                for name, agg_fn in aggs.items()
            ),
            _digest(F.array_join(part_digests, "")).alias("digest"),
        ),
        unreadable=F.count_if(~F.col("readable")),
    )
    quarantine = f"{output}/unreadable_files"
    write_table(
        files.filter(~F.col("readable")).select("file_id", "file_name"), quarantine
    )
    if metrics["unreadable"]:
        log.warning(
            "unreadable archive files: %d, listed in %s",
            metrics["unreadable"],
            quarantine,
        )
    originals = files.groupBy("digest").agg(F.min("file_id").alias("original"))
    return files.join(originals, "digest").select(
        "file_id",
        F.when(F.col("compressed"), "zstd").otherwise("plain").alias("codec"),
        (F.col("compressed") != F.col("file_name").endswith(".zst")).alias("misnamed"),
        "readable",
        *aggs,
        F.nullif("original", "file_id").alias("copy_of"),
    )


def reconcile_counts(blocks: DataFrame) -> DataFrame:
    """Reconcile each archive's raw game count with the number of games in the reports.

    ``buried_games`` counts headers that start mid-block because of missing or extra empty lines.
    Raises ``CountMismatchError`` if total ``kept_games`` differs from the time-category report.
    """
    text = F.col("block_text")
    mid_block_games = F.regexp_count(text, F.lit(rf"\n\Q{GAME_START}\E"))
    parsed = with_game_fields(
        blocks.select(
            "archive_id",
            mid_block_games.alias("buried"),
            F.when(is_game_start(text), text).alias("header"),
        )
    )
    header_count = F.count("header")
    complete_count = F.count_if(has_required_fields())
    reportable_count = F.count_if(is_reportable())
    counts, metrics = materialize_with_metrics(
        parsed.groupBy("archive_id").agg(
            (header_count + F.sum("buried")).alias("raw_games"),
            F.sum("buried").alias("buried_games"),
            (header_count - complete_count).alias("missing_fields"),
            (complete_count - reportable_count).alias("unfinished"),
            reportable_count.alias("kept_games"),
        ),
        kept=F.sum("kept_games"),
    )
    reported = (
        outcomes_by_time_category(block_features(blocks))
        .agg(F.sum("total_games"))
        .first()[0]
    )
    if (metrics["kept"] or 0) != (reported or 0):
        raise CountMismatchError(
            f"{metrics['kept']} games were kept, but {reported} are reported"
        )
    return counts


def diff_report_runs(blocks: DataFrame) -> DataFrame:
    """Diff the baseline bracket counts against a repartitioned run and a deduplicated run.

    The 'respread' run must match the baseline; 'distinct' shows the effect of duplicate games.
    """

    def count_by_bracket(features: DataFrame) -> DataFrame:
        return outcome_counts(features, "elo_bracket").drop("total_games")

    text = F.col("block_text")
    baseline = materialize(count_by_bracket(block_features(blocks)))
    repartitioned = blocks.repartition(
        2 * blocks.rdd.getNumPartitions() + 1, "block_id"
    )
    runs = {
        "respread": block_features(repartitioned),
        "distinct": block_features(blocks.withColumn("digest", _digest(text)))
        .select("digest", "elo_bracket", "white_win", "black_win", "draw")
        .distinct(),
    }
    repartitioned_diff, deduplicated_diff = (
        diff_results(
            baseline, count_by_bracket(features), sides=("base", "other")
        ).select(F.lit(name).alias("run_name"), "side", *baseline.columns)
        for name, features in runs.items()
    )
    return repartitioned_diff.union(deduplicated_diff)


def _failed_rules() -> Column:
    """Return an array of the names of the validation rules that the ``header`` column fails."""
    lines = F.concat(F.lit("\n"), "header")
    tag_names = F.regexp_extract_all(
        lines, F.lit(rf"(?d)\n\[({TAG_NAME_PATTERN}) .*"), 1
    )
    rules = {
        "white_elo": header_field("white_elo").isNotNull(),
        "black_elo": header_field("black_elo").isNotNull(),
        "result": is_result(header_field("result")),
        "time_control": matches(header_field("time_control"), r"-|\d+\+\d+"),
        "opening": ~is_unknown(header_field("opening")),
        "repeated_tag": F.size(F.array_distinct(tag_names)) == F.size(tag_names),
        "malformed_line": matches(lines, rf'(?d)(?:\n\[{TAG_NAME_PATTERN} ".*"\])*+'),
    }
    empty_array = F.array().cast("array<string>")
    return F.concat(
        *(
            F.when(ok, empty_array).otherwise(F.array(F.lit(rule)))
            for rule, ok in rules.items()
        )
    )


def quarantine_headers(blocks: DataFrame, output: str) -> DataFrame:
    """Validate headers and write to ``headers/verdict=clean`` or ``headers/verdict=quarantine``.

    A single partitioned write puts each header in exactly one partition. Returns one row per
    quarantined header and failed rule.
    """
    checked = with_columns_no_pushdown(
        header_blocks(blocks), broken_rules=_failed_rules()
    )
    verdict = F.when(F.size("broken_rules") == 0, "clean").otherwise("quarantine")
    stored = write_table(
        checked.withColumn("verdict", verdict), f"{output}/headers", "verdict"
    )
    return stored.filter(F.col("verdict") == "quarantine").select(
        "block_id", F.explode("broken_rules").alias("rule_name"), "archive_id"
    )


def _estimate_num_partitions(headers: DataFrame) -> int:
    """Estimate a partition count: at least one per core, each up to about ``TASK_BYTES``."""
    row_bytes = F.octet_length("header").cast("long") + _HEADER_OVERHEAD_BYTES
    (total,) = headers.agg(F.zeroifnull(F.sum(row_bytes))).first()
    return max(
        headers.sparkSession.sparkContext.defaultParallelism,
        math.ceil(total / TASK_BYTES),
    )


def deduplicate_games(blocks: DataFrame, output: str) -> DataFrame:
    """Write the latest header of each game to ``unique_headers`` and return duplicate counts.

    Site is the deduplication key; each header without a Site is treated as a distinct game.
    The partition count scales with uncompressed header size to keep per-task memory bounded.
    """
    headers = header_blocks(blocks)
    header = F.col("header")
    site = F.col("site")
    num_partitions = _estimate_num_partitions(headers)
    # Repartition first, or each task would hold aggregation state for its entire file split.
    header_keys = headers.select(
        "block_id",
        "archive_id",
        F.nullif(header_value(header, "Site"), F.lit("")).alias("site"),
        _digest(header).alias("version"),
    ).repartition(num_partitions, "block_id")
    games = header_keys.groupBy(
        site, F.when(site.isNull(), F.col("block_id")).alias("lone")
    ).agg(
        F.max("block_id").alias("block_id"),
        F.count("*").alias("copies"),
        F.count_distinct("version").alias("versions"),
        F.count_distinct("archive_id").alias("archives"),
    )
    # Force a sort-merge join: the text compresses so well that Spark's file-based size estimate
    # could trigger a broadcast.
    deduplicated = headers.join(games.hint("merge"), "block_id").select(
        "block_id",
        "site",
        "archive_id",
        header_value(header, "Result").alias("result"),
        "copies",
        "versions",
        "archives",
        "header",
    )
    with override_shuffle_partitions(blocks.sparkSession, num_partitions):
        return write_table(deduplicated, f"{output}/unique_headers").drop("header")


def run_archive_integrity_check(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Check archive files for wrong extensions, corruption, invalid text and duplicate uploads."""
    return check_integrity(
        load_archives(spark, data_dir), job_folder(spark, output, "integrity")
    )


def run_reconcile_game_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile raw and reported game counts for each archive."""
    return reconcile_counts(load_table(spark, data_dir, "pgn_blocks"))


def run_diff_report_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Show how repartitioning and deduplication affect the bracket report."""
    return diff_report_runs(load_table(spark, data_dir, "pgn_blocks"))


def run_quarantine_bad_headers(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Validate every header, quarantine the invalid ones and list the rules they fail."""
    blocks = load_table(spark, data_dir, "pgn_blocks")
    return quarantine_headers(blocks, job_folder(spark, output, "quarantine"))


def run_deduplicate_archive_games(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Deduplicate archived games, keeping the latest header of each."""
    blocks = load_table(spark, data_dir, "pgn_blocks")
    return deduplicate_games(blocks, job_folder(spark, output, "deduplicate"))
