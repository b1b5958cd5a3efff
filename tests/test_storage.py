"""Test crash recovery and idempotency of tables and the jobs that maintain them."""

import random
from types import SimpleNamespace

import pytest

from scoresheet.catalog import load_reference_queries
from scoresheet.errors import CountMismatchError
from scoresheet.plans import corrections, loading
from scoresheet.sources.archives import Archives, load_archives
from scoresheet.sources.game_text import read_game_text, write_game_text
from scoresheet.sources.storage import ScratchTables, find_files, shared_folder
from scoresheet.sources.tables import load_table
from scoresheet.sources.versioned import KeyedTable, LogTable, VersionedTable
from tests import whole_files
from tests.samples import make_delivery, played
from tests.support import assert_same_rows, make_df, read_rows, run_sql, settings


def inject_write_failure(monkeypatch, table_name):
    original_write = VersionedTable._write

    def failing_write(table, *args):
        if table.path.endswith(table_name):
            raise RuntimeError("made-up crash")
        return original_write(table, *args)

    monkeypatch.setattr(VersionedTable, "_write", failing_write)


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        shared_folder(SimpleNamespace(sparkContext=context, conf={}))


def test_scratch_tables_use_shared_folder_and_are_deleted_on_exit(spark):
    pattern = f"{spark.conf.get('spark.checkpoint.dir')}/*/scratch-*"
    with ScratchTables(spark) as scratch:
        assert scratch.save(spark.range(3)).count() == 3
        assert len(find_files(spark, pattern)) == 1
    assert find_files(spark, pattern) == []


def test_uncommitted_version_is_ignored(spark, tmp_path):
    log = LogTable(spark, str(tmp_path), "id bigint")
    log.append(0, spark.range(2))
    spark.range(9).write.option(
        "mapreduce.fileoutputcommitter.marksuccessfuljobs", False
    ).parquet(f"{tmp_path}/version=1")
    assert (log.next_version(), log.read().count()) == (1, 2)
    log.append(1, spark.range(3))
    assert (log.read().count(), log.read(before=1).count()) == (5, 2)


def test_input_file_count_per_batch_is_bounded(spark, tmp_path):
    log = LogTable(spark, str(tmp_path), "id bigint")
    file_counts = []
    for version in range(40):
        log.append(version, spark.range(version, version + 1, numPartitions=1))
        file_counts.append(len(log.read(before=version).inputFiles()))
    assert max(file_counts) <= 7 and max(file_counts[32:]) <= max(file_counts[:16])
    log.append(39, spark.range(39, 41))
    for before, expected_count in ((None, 41), (39, 39), (30, 30)):
        assert_same_rows(log.read(before), [(n,) for n in range(expected_count)])


def test_staging_does_not_shuffle_file_bytes(
    spark, folders, tmp_path, monkeypatch, capsys
):
    staged = loading.StagedGames(spark, str(tmp_path))
    staged.load(load_archives(spark, folders["sf0.001"]))
    monkeypatch.setattr(staged, "_add", lambda archives, _: archives.parts.explain())
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": -1}):
        staged.load(load_archives(spark, folders["sf0.01"]))
    plan = capsys.readouterr().out
    assert "file_bytes" in plan and "hashpartitioning" not in plan


def test_keyed_table_preserves_upserts_across_compactions(spark, tmp_path):
    table = KeyedTable(
        spark, str(tmp_path), "key int, value int", ["key"], compact_every=3
    )
    expected = {}
    for version in range(6):
        changes = dict.fromkeys([version, 2 * version % 5], version or None)
        table.upsert(version, make_df(spark, table.schema, list(changes.items())))
        assert_same_rows(table.read(before=version), expected.items())
        expected |= changes
    assert_same_rows(table.read(), expected.items())
    assert not any("version=2" in path for path in table.read().inputFiles())


@pytest.mark.parametrize(
    ("apply_feed", "name"),
    [
        (corrections.upsert_deliveries, "upsert_game_deliveries"),
        (corrections.refresh_bracket_totals, "refresh_bracket_totals"),
    ],
)
def test_feed_is_order_independent_and_idempotent(
    spark, folders, tmp_path, apply_feed, name
):
    data_dir = folders["sf0.01"]
    games = load_table(spark, data_dir, "games")
    feed = read_rows(data_dir, "game_feed")
    random.Random(2).shuffle(feed)
    apply_feed(games, make_df(spark, "game_feed", feed[::2]), str(tmp_path))
    for batch in (feed[1::2], feed[::2]):
        result = apply_feed(games, make_df(spark, "game_feed", batch), str(tmp_path))
        assert_same_rows(result, run_sql(data_dir, load_reference_queries()[name]))


def test_refresh_recovers_from_partial_failure(spark, tmp_path, monkeypatch):
    games = make_df(spark, "games", [played(1)])
    feed = make_df(
        spark, "game_feed", [make_delivery(1, played(1, result="0-1", white_elo=900))]
    )
    corrections.refresh_bracket_totals(games, feed.limit(0), str(tmp_path))
    with monkeypatch.context() as patch, pytest.raises(RuntimeError):
        inject_write_failure(patch, "bracket_totals")
        corrections.refresh_bracket_totals(games, feed, str(tmp_path))
    totals = corrections.refresh_bracket_totals(games, feed, str(tmp_path))
    assert_same_rows(totals, [(1500, 1, 0, 0, 0, 0), (900, 0, 0, 1, 0, 1)])


def test_staging_loads_each_file_exactly_once_after_failure(
    spark, folders, tmp_path, monkeypatch
):
    files = read_rows(folders["awkward"], "archive_files")
    staged = loading.StagedGames(spark, str(tmp_path))
    all_archives = load_archives(spark, folders["awkward"])
    initial_count = staged.load(
        Archives.of(make_df(spark, "archive_files", files[:2]))
    ).count()
    with monkeypatch.context() as patch, pytest.raises(RuntimeError):
        inject_write_failure(patch, "games")
        staged.load(all_archives)
    assert staged.games().count() == initial_count
    staged.load(all_archives)
    assert staged.load(all_archives).isEmpty()
    assert_same_rows(staged.games().drop("month"), whole_files.stage_games_table(files))
    assert staged.games().count() + staged.quarantined_games().dropna().count() == len(
        list(whole_files.enumerate_games(files))
    )
    assert {"month=2024-01", "month=2024-02", "month=undated"} <= {
        path.name for path in tmp_path.glob("games/*/*/*")
    }


def test_resplit_text_round_trips_whole_games_with_small_splits(
    spark, folders, tmp_path
):
    loading.run_resplit_archives_by_day(spark, folders["sf0.001"], str(tmp_path))
    loading.run_resplit_archives_by_day(spark, folders["awkward"], str(tmp_path))
    games = whole_files.enumerate_games(read_rows(folders["awkward"], "archive_files"))
    with settings(spark, {"spark.sql.files.maxPartitionBytes": 9973}):
        texts = [
            row.game_text.rstrip("\n")
            for row in read_game_text(spark, f"{tmp_path}/game_text").collect()
        ]
    assert sorted(texts) == sorted("\n".join(game).rstrip("\n") for _, _, game in games)


def test_resplit_raises_on_game_count_mismatch(spark, folders, monkeypatch):
    monkeypatch.setattr(
        loading,
        "write_game_text",
        lambda games, path: write_game_text(games.limit(3), path),
    )
    with pytest.raises(CountMismatchError):
        loading.run_resplit_archives_by_day(spark, folders["awkward"])


def test_malformed_export_lines_preserve_raw_text(spark, tmp_path):
    loading.load_exports(
        make_df(spark, "export_lines", [(1, "a,b"), (2, ",,,,,,")]), str(tmp_path)
    )
    assert_same_rows(
        spark.read.parquet(f"{tmp_path}/exports/status=malformed").select(
            "line_id", "csv_line"
        ),
        [(1, "a,b")],
    )
    assert_same_rows(
        spark.read.parquet(f"{tmp_path}/exports/status=ok").select("line_id", "event"),
        [(2, "")],
    )
