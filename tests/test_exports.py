"""Test the output files written by the export jobs."""

import csv
from collections import defaultdict
from pathlib import Path
from statistics import mean

import pytest
from pyspark.errors import PySparkException

from scoresheet.operators import records
from scoresheet.operators.records import EXPORT_HEADER
from scoresheet.plans import exports
from scoresheet.sources import archives as archives_module
from scoresheet.sources.archives import load_archives
from scoresheet.sources.csv_files import read_csv, write_csv
from scoresheet.sources.tables import load_table
from tests import whole_files
from tests.samples import game
from tests.support import assert_same_rows, make_df, read_rows, to_sorted_rows, settings


def read_csv_parts(path):
    return [
        part.read_bytes().decode().split("\n")[:-1]
        for part in sorted(Path(path).glob("part-*"))
    ]


def test_csv_fields_are_quoted_only_for_commas_and_quotes(spark, tmp_path):
    cases = {
        "#1": "#1",
        " a ": " a ",
        "": "",
        "a,b": '"a,b"',
        'q"r': '"q""r"',
        "\\": "\\",
        "NULL": "NULL",
    }
    df = make_df(
        spark,
        "text string, place int",
        [(value, index) for index, value in enumerate(cases)],
    )
    assert write_csv(df, f"{tmp_path}/out", ["place"]) == len(cases)
    assert read_csv_parts(f"{tmp_path}/out") == [
        [
            "text,place",
            *(f"{field},{index}" for index, field in enumerate(cases.values())),
        ]
    ]
    assert_same_rows(read_csv(spark, f"{tmp_path}/out", "text string, place int"), df)


@pytest.mark.parametrize(
    "job",
    [exports.run_convert_archives_by_record, exports.run_convert_archives_by_line],
)
def test_export_preserves_order_and_overwrites_previous_run(
    spark, folders, tmp_path, job
):
    (tmp_path / "notes.txt").write_text("not the job's to remove")
    job(spark, folders["sf0.001"], str(tmp_path))
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": False}):
        games = [
            list(row[2:])
            for row in sorted(job(spark, folders["awkward"], str(tmp_path)).collect())
        ]
    parts = [list(csv.reader(part)) for part in read_csv_parts(tmp_path / "games_csv")]
    assert len(parts) > 1 and all(part[0] == list(EXPORT_HEADER) for part in parts)
    assert [row for part in parts for row in part[1:]] == games
    assert (tmp_path / "notes.txt").exists()


def test_converters_agree_on_well_formed_games_and_can_strip_comments(spark, tmp_path):
    text = "".join(game(number) for number in range(20))
    lines_df = make_df(
        spark,
        "pgn_lines",
        [(1, index << 17, line) for index, line in enumerate(text.split("\n"))],
    )
    assert exports.converter_disagreements(lines_df).isEmpty()
    export = exports.convert_by_line(lines_df, str(tmp_path), bare_moves=True)
    assert export.written == 20 and {row.moves for row in export.rows.collect()} == {
        "1. e4 e5 1-0"
    }


@pytest.mark.parametrize("limit", [0, 100])
def test_rating_sample_writes_first_n_rows(spark, folders, tmp_path, limit):
    lines_df = load_table(spark, folders["sf0.01"], "pgn_lines")
    all_rows = sorted(exports.sample_ratings(lines_df, str(tmp_path)).rows.collect())
    export = exports.sample_ratings(lines_df, str(tmp_path), limit)
    header = "game_number,result,white_elo,black_elo,average_elo"
    assert export.written == limit
    assert read_csv_parts(export.path) == [
        [header, *(",".join(map(str, row)) for row in all_rows[:limit])]
    ]


def test_preview_limit_applies_across_files(spark, folders, tmp_path):
    archives = load_archives(spark, folders["awkward"]).screen(str(tmp_path))
    export = exports.preview_lines(archives, str(tmp_path), limit=1000, width=12)
    expected = whole_files.line_preview_export(
        read_rows(folders["awkward"], "archive_files")
    )[:1000]
    [part] = read_csv_parts(export.path)
    assert list(csv.reader(part[1:])) == [
        [str(number), line[:12]] for number, line in expected
    ]


def test_preview_preserves_order_across_partitions(
    spark, folders, tmp_path, monkeypatch
):
    monkeypatch.setattr(archives_module, "LINES_PER_TASK", 700)
    archives = load_archives(spark, folders["awkward"]).screen(str(tmp_path))
    export = exports.preview_lines(archives, str(tmp_path), width=0)
    parts = read_csv_parts(export.path)
    assert len(parts) > 3
    rows = [row for part in parts for row in part[1:]]
    assert rows == [f"{n + 1}," for n in range(export.written)]


def test_multiline_csv_field_round_trips(spark, tmp_path):
    schema = "text string, place int"
    df = make_df(spark, schema, [("two\nlines", 1), ('"a"\n\nb,', 2), ("plain", 3)])
    write_csv(df, f"{tmp_path}/out", ["place"])
    assert_same_rows(read_csv(spark, f"{tmp_path}/out", schema), df)


def test_oversized_game_raises_instead_of_truncating(spark, monkeypatch):
    monkeypatch.setattr(records, "MAX_GAME_BYTES", 100)
    lines_df = make_df(
        spark, "pgn_lines", [(7, n << 20, ' [Indented "tag"]') for n in range(20)]
    )
    with pytest.raises(
        PySparkException, match="archive 7 has a game of over 100 bytes"
    ):
        records.assemble_games(lines_df).collect()


def test_strict_sample_materializes_only_sampled_rows(
    spark, folders, tmp_path, monkeypatch
):
    materialized_counts = []
    monkeypatch.setattr(
        exports, "materialize", lambda df: materialized_counts.append(df.count()) or df
    )
    sample_df = exports.run_rating_sample_strict(
        spark, folders["sf0.01"], str(tmp_path), limit=2
    )
    assert materialized_counts == [sample_df.count()]


def test_negative_limit_raises(spark, tmp_path):
    with pytest.raises(ValueError, match="negative"):
        exports.sample_ratings(make_df(spark, "pgn_lines", []), str(tmp_path), -1)


def test_stratified_sample_is_exact_size_unbiased_and_deterministic(
    spark, folders, tmp_path
):
    games_df = load_table(spark, folders["sf0.01"], "games")
    ids_by_bracket = defaultdict(list)
    samples_by_bracket = defaultdict(list)
    for row in read_rows(folders["sf0.01"], "games"):
        if (
            row["white_elo"] is not None
            and row["result"] in whole_files.FINISHED_RESULTS
        ):
            ids_by_bracket[int(row["white_elo"] / 100) * 100].append(row["game_id"])
    sample_df = exports.sample_brackets(games_df, str(tmp_path)).rows
    for row in sample_df.collect():
        samples_by_bracket[row.elo_bracket].append(row)
    for bracket, ids in ids_by_bracket.items():
        assert len(
            {row.game_id for row in samples_by_bracket[bracket]} & set(ids)
        ) == min(len(ids), 200)
        assert sum(row.weight for row in samples_by_bracket[bracket]) == pytest.approx(
            len(ids)
        )
        lower_half_ids = set(sorted(ids)[: len(ids) // 2])
        assert mean(
            row.game_id in lower_half_ids for row in samples_by_bracket[bracket]
        ) == pytest.approx(len(lower_half_ids) / len(ids), abs=0.12)
    assert_same_rows(
        exports.sample_brackets(games_df.repartition(5), str(tmp_path)).rows, sample_df
    )
    assert to_sorted_rows(
        exports.sample_brackets(games_df, str(tmp_path), seed=1).rows
    ) != to_sorted_rows(sample_df)
