"""Test the outcome reports, their publishing job and the related data quality checks."""

import re

import pytest
from pyspark.sql import functions as F

from scoresheet.catalog import load_reference_queries
from scoresheet.errors import CountMismatchError
from scoresheet.operators.headers import block_features
from scoresheet.operators.tiers import standard_tiers
from scoresheet.plans import quality, reports
from scoresheet.sources.tables import load_table
from tests import whole_files
from tests.samples import header
from tests.support import (
    assert_same_rows,
    executed_plans,
    make_df,
    read_rows,
    run_sql,
    write_tables,
)

TOTALS_SCHEMA = (
    "elo_bracket int, time_category string, opening string, "
    "white_win bigint, black_win bigint, draw bigint"
)


def test_minimum_game_thresholds_are_exclusive(spark):
    totals = make_df(
        spark,
        TOTALS_SCHEMA,
        [(100, "Blitz", None, 500, 0, 0), (100, "Blitz", "A", 500, 0, 0)]
        + [(200, "Blitz", None, 500, 0, 0), (200, "Blitz", "", 0, 500, 1)],
    )
    assert_same_rows(
        reports.outcomes_by_elo(totals), [(200, 500, 500, 1, 1001, 49.95, 49.95, 0.1)]
    )
    assert_same_rows(reports.top_openings(totals), [("Blitz", "", 501, 0, 0.0, 1)])


def test_top_openings_tie_on_rounded_win_rate(spark):
    records = {
        "higher": (33334, 66666),
        "popular": (100000, 200000),
        "b": (1000, 2000),
        "a": (1000, 2000),
    }
    totals = make_df(
        spark,
        TOTALS_SCHEMA,
        [(0, "Rapid", name, won, lost, 0) for name, (won, lost) in records.items()],
    )
    assert [row.opening for row in reports.top_openings(totals).collect()] == [
        "popular",
        "higher",
        "a",
    ]


def test_publish_reports_scans_once_and_limits_only_printed_rows(
    spark, tmp_path, capsys
):
    name = "A name far too long for a cut cell " * 3
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(batch.num_rows)
            yield batch

    blocks = make_df(
        spark,
        "pgn_blocks",
        [(n, 1, header(3, WhiteElo=100 * n, Opening=name)) for n in range(40)],
    )
    features = block_features(blocks.mapInArrow(count_rows, blocks.schema))
    reports_df = reports.publish_reports(
        features, standard_tiers(spark), str(tmp_path), 0, 0
    )
    assert reports_df.count() == 40 + 40 + 1 + 1 and rows_read.value == 40
    stdout = capsys.readouterr().out
    assert name in stdout and "|2900 " in stdout and "|3000 " not in stdout
    assert spark.sql("SELECT count(*) FROM games WHERE white_win = 1").first()[0] == 40
    assert spark.read.parquet(f"{tmp_path}/outcomes_by_elo").count() == 40
    reports.publish_reports(features, standard_tiers(spark), str(tmp_path))
    assert spark.read.parquet(f"{tmp_path}/outcomes_by_elo").count() == 0


def test_reports_from_archives_match_reports_from_headers(spark, folders, tmp_path):
    data_dir = folders["sf0.01"]
    records = whole_files.scan_game_records(read_rows(data_dir, "archive_files"))
    blocks = [
        (block_id, file_id, text)
        for block_id, (file_id, _, text, _) in enumerate(records)
    ]
    tables_dir = write_tables(
        tmp_path, pgn_blocks=blocks, skill_tiers=read_rows(data_dir, "skill_tiers")
    )
    expected = run_sql(tables_dir, load_reference_queries()["outcome_reports_job"])
    assert_same_rows(
        reports.run_outcome_reports_from_archives(spark, data_dir), expected
    )


def test_reconciliation_raises_when_report_drops_games(spark, folders, monkeypatch):
    monkeypatch.setattr(
        quality,
        "block_features",
        lambda blocks: block_features(blocks).filter("draw = 0"),
    )
    with pytest.raises(CountMismatchError):
        quality.run_reconcile_game_counts(spark, folders["sf0.001"])


def test_every_header_is_either_clean_or_quarantined(spark, folders, tmp_path):
    blocks = load_table(spark, folders["awkward"], "pgn_blocks")
    invalid_ids = (
        quality.quarantine_headers(blocks, str(tmp_path)).select("block_id").distinct()
    )
    clean, quarantined = (
        spark.read.parquet(f"{tmp_path}/headers/verdict={name}")
        for name in ("clean", "quarantine")
    )
    headers = blocks.filter(F.col("block_text").startswith("[Event ")).select(
        "block_id", "block_text"
    )
    assert_same_rows(clean.union(quarantined).select("block_id", "header"), headers)
    assert_same_rows(quarantined.select("block_id"), invalid_ids)


def test_deduplication_is_idempotent(spark, folders, tmp_path):
    first = quality.run_deduplicate_archive_games(
        spark, folders["awkward"], str(tmp_path)
    )
    deduplicated_df = spark.read.parquet(f"{tmp_path}/unique_headers").selectExpr(
        "block_id", "archive_id", "header AS block_text"
    )
    second = quality.deduplicate_games(deduplicated_df, f"{tmp_path}/again")
    assert_same_rows(
        second.select("block_id", "copies"), first.select("block_id", F.lit(1))
    )


def test_deduplication_bounds_partition_size(spark, tmp_path, monkeypatch):
    # Synthetic headers of about 4 kB each: a third share one Site value, and a third have none.
    count = 60 * spark.sparkContext.defaultParallelism
    texts = [
        header(n, Site=("?", None, f"game {n}")[n % 3], Note="x" * 4000)
        for n in range(count)
    ]
    data_dir = write_tables(
        tmp_path, pgn_blocks=[(n, n % 5, text) for n, text in enumerate(texts)]
    )
    monkeypatch.setattr(quality, "TASK_BYTES", 100_000)
    original_conf = spark.conf.getAll
    with executed_plans(spark) as plans:
        deduplicated_df = quality.run_deduplicate_archive_games(
            spark, data_dir, f"{tmp_path}/out"
        )
    assert spark.conf.getAll == original_conf
    partition_counts = re.findall(r"hashpartitioning\(.*, (\d+)\)", "\n".join(plans))
    assert min(map(int, partition_counts)) * 100_000 >= sum(map(len, texts))
    rows_per_task = deduplicated_df.groupBy(F.input_file_name()).count()
    assert rows_per_task.agg(F.max("count")).first()[0] * 4000 <= 2 * 100_000
    assert_same_rows(
        deduplicated_df,
        run_sql(data_dir, load_reference_queries()["deduplicate_archive_games"]),
    )
