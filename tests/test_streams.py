"""Streaming results must match batch results across micro-batches, restarts and commit failures."""

import os
import random

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from scoresheet.catalog import load_reference_queries, jobs
from scoresheet.plans.loading import StagedGames
from scoresheet.sources.tables import stream_table
from scoresheet.sources.versioned import SnapshotTable
from scoresheet.streaming import archives, batches, feed
from tests import whole_files
from tests.samples import make_delivery, played
from tests.support import arrow_table, assert_same_rows, at, read_rows, run_sql

STREAM_SOURCE_TABLES = {
    "stream_bracket_outcomes": "pgn_blocks",
    "stream_rating_pairs": "pgn_lines",
    "stream_unique_deliveries": "game_feed",
    "stream_hourly_outcomes": "game_feed",
    "stream_trending_openings": "game_feed",
    "stream_tier_outcomes": "game_feed",
    "stream_player_sessions": "game_feed",
    "stream_latest_ratings": "game_feed",
}


class StreamHarness:
    """Write a source table one file at a time and run a streaming job against it."""

    def __init__(self, spark, folder, table, job):
        self.spark = spark
        self.folder = folder
        self.table = table
        self.job = jobs()[job]
        self.output = str(folder / "output")
        self.files = 0
        (folder / f"{table}.parquet").mkdir()

    def deliver(self, rows):
        self.files += 1
        path = self.folder / f"{self.table}.parquet" / f"{self.files}.parquet"
        pq.write_table(arrow_table(self.table, rows), path)
        return path

    def run(self):
        return self.job(self.spark, str(self.folder), self.output)

    def run_and_crash(self, monkeypatch):
        """Inject a failure after a micro-batch writes its tables, before the checkpoint commit."""

        def failing_for_each_batch(stream_df, output, apply_batch, *args, **kwargs):
            def apply_and_fail(batch_df, version):
                apply_batch(batch_df, version)
                raise RuntimeError("made-up crash")

            batches.for_each_batch(stream_df, output, apply_and_fail, *args, **kwargs)

        with monkeypatch.context() as patch, pytest.raises(
            StreamingQueryException, match="made-up crash"
        ):
            for module in (archives, feed):
                patch.setattr(module, "for_each_batch", failing_for_each_batch)
            self.run()

    def run_through(self, first_batch, second_batch, third_batch, monkeypatch):
        self.deliver(first_batch)
        self.run()
        self.deliver(second_batch)
        self.run_and_crash(monkeypatch)
        self.deliver(third_batch)
        return self.run()


def split_into_batches(table, rows):
    if table == "pgn_lines":
        rows = sorted(rows, key=lambda row: (row["line_pos"], row["archive_id"]))
        header_indices = [
            i
            for i, row in enumerate(rows)
            if row["raw_pgn_line"].startswith("[BlackElo")
        ]
        first_split = header_indices[len(header_indices) // 3]
        second_split = header_indices[len(header_indices) // 2]
        return rows[:first_split], rows[first_split:second_split], rows[second_split:]
    random.Random(7).shuffle(rows)
    duplicate_rows = rows[:60] if table != "pgn_blocks" else []
    return rows[0::3], rows[1::3], rows[2::3] + duplicate_rows


@pytest.mark.parametrize("name", STREAM_SOURCE_TABLES)
def test_stream_matches_batch_result_after_restarts(
    spark, folders, tmp_path, monkeypatch, name
):
    folder = folders["sf0.01"]
    table = STREAM_SOURCE_TABLES[name]
    pq.write_table(
        arrow_table("skill_tiers", read_rows(folder, "skill_tiers")),
        tmp_path / "skill_tiers.parquet",
    )
    harness = StreamHarness(spark, tmp_path, table, name)
    result = harness.run_through(
        *split_into_batches(table, read_rows(folder, table)), monkeypatch
    )
    assert_same_rows(result, run_sql(folder, load_reference_queries()[name]))


def test_each_archive_file_is_ingested_exactly_once(
    spark, folders, tmp_path, monkeypatch
):
    files = read_rows(folders["awkward"], "archive_files")
    harness = StreamHarness(spark, tmp_path, "archive_files", "stream_archive_ingest")
    totals_df = harness.run_through(
        *split_into_batches("archive_files", files), monkeypatch
    )
    assert_same_rows(totals_df, whole_files.stream_archive_ingest(files))
    staged = StagedGames(spark, harness.output)
    assert_same_rows(staged.games().drop("month"), whole_files.stage_games_table(files))
    assert staged.quarantined_files().count() == len(files) - len(
        whole_files.readable(files)
    )


def test_totals_are_published_after_every_batch(spark, folders, tmp_path):
    harness = StreamHarness(spark, tmp_path, "pgn_blocks", "stream_bracket_outcomes")
    for rows in split_into_batches(
        "pgn_blocks", read_rows(folders["sf0.001"], "pgn_blocks")
    ):
        harness.deliver(rows)
    archives.stream_bracket_outcomes(
        stream_table(spark, str(tmp_path), "pgn_blocks", batch_bytes=1), harness.output
    )
    totals = SnapshotTable(
        spark, f"{harness.output}/bracket_totals", "total_games bigint"
    )
    first, second, third = (
        totals.read(before=n).groupBy().sum().first()[0] for n in (1, 2, 3)
    )
    assert 0 < first < second < third


def test_reads_file_with_old_modification_time(spark, tmp_path):
    harness = StreamHarness(spark, tmp_path, "game_feed", "stream_unique_deliveries")
    for delivery_id in (1, 2):
        harness.deliver([make_delivery(delivery_id, played(delivery_id))])
        harness.run()
    os.utime(harness.deliver([make_delivery(3, played(3))]), (10**9, 10**9))
    assert harness.run().count() == 3


def test_out_of_order_lines_fail_the_stream(spark, tmp_path):
    harness = StreamHarness(spark, tmp_path, "pgn_lines", "stream_rating_pairs")
    harness.deliver([(1, 20, '[WhiteElo "1500"]')])
    harness.run()
    harness.deliver([(1, 10, '[Result "1-0"]')])
    with pytest.raises(StreamingQueryException, match="out of order"):
        harness.run()


def test_late_arriving_game_merges_two_sessions(spark, tmp_path):
    harness = StreamHarness(spark, tmp_path, "game_feed", "stream_player_sessions")

    def ingest_games_at(*minutes):
        harness.deliver(
            [
                make_delivery(n, played(n, black=None, started_at=at(minutes=n)))
                for n in minutes
            ]
        )
        return harness.run()

    def session(start_minute, end_minute, game_count):
        return "ann", at(minutes=start_minute), at(minutes=end_minute), game_count

    assert_same_rows(
        ingest_games_at(0, 60, 91),
        [session(0, 0, 1), session(60, 60, 1), session(91, 91, 1)],
    )
    assert_same_rows(ingest_games_at(30, 60), [session(0, 60, 3), session(91, 91, 1)])
    assert_same_rows(ingest_games_at(-30), [session(-30, 60, 4), session(91, 91, 1)])


def test_game_redelivered_with_new_start_time_counts_once_per_window(spark, tmp_path):
    harness = StreamHarness(spark, tmp_path, "game_feed", "stream_trending_openings")
    for i, day in enumerate([10, 16, 3]):
        harness.deliver(
            [make_delivery(i, played(1, started_at=at(days=day), opening="A"))]
        )
        ranking_df = harness.run()
    assert_same_rows(ranking_df, [(at(days=day), 1, "A", 1) for day in range(-3, 17)])
