"""Test archive scans and jobs against pure-Python, whole-file reference implementations."""

import random
from dataclasses import replace

import pyarrow as pa
import pytest
import zstandard
from hypothesis import given
from hypothesis import strategies as st
from pyspark.errors import PythonException

from scoresheet.catalog import jobs
from scoresheet.plans.profiling import profile_archives
from scoresheet.plans.quality import check_integrity
from scoresheet.sources import archives as archives_module
from scoresheet.sources import decoding
from scoresheet.sources.archives import Archives
from tests import whole_files
from tests.samples import ARCHIVES, compress_frames, game, skippable_frame
from tests.support import assert_same_rows, make_df, read_rows, settings

ARCHIVE_JOBS = [
    "scan_archive_lines",
    "scan_header_blocks",
    "scan_game_records",
    "repair_invalid_text",
    "line_preview_export",
    "profile_archives",
    "convert_archives_by_record",
    "rating_sample_strict",
    "archive_integrity_check",
    "stage_games_table",
    "stream_archive_ingest",
    "resplit_archives_by_day",
]


def as_listed_files(contents):
    """Build file rows sorted by name with sequential IDs, matching a directory listing."""
    numbered_files = enumerate(sorted(contents.items()), 1)
    return [
        {"file_id": file_id, "file_name": name, "file_bytes": data}
        for file_id, (name, data) in numbered_files
    ]


def assert_scans_match(archives, files):
    assert_same_rows(archives.lines(), whole_files.scan_archive_lines(files))
    assert_same_rows(archives.blocks(), whole_files.blocks(files))
    assert_same_rows(archives.header_blocks(), whole_files.scan_header_blocks(files))
    expected_records = list(whole_files.scan_game_records(files))
    assert_same_rows(archives.records(), expected_records)
    assert_same_rows(archives.headers(), [(row[0], row[2]) for row in expected_records])


@pytest.fixture(scope="module")
def archive_folder(tmp_path_factory):
    folder = tmp_path_factory.mktemp("archives")
    for name, data in ARCHIVES.items():
        (folder / name).write_bytes(data)
    return str(folder)


@pytest.mark.parametrize("name", ARCHIVE_JOBS)
@pytest.mark.parametrize("data", ["sf0.01", "awkward"])
def test_job_matches_reference_implementation(spark, folders, data, name):
    expected = getattr(whole_files, name)(read_rows(folders[data], "archive_files"))
    assert_same_rows(jobs()[name](spark, folders[data]), expected)


@pytest.mark.parametrize("part_bytes", [None, 613])
def test_scan_results_are_independent_of_split_size(
    spark, archive_folder, tmp_path, part_bytes
):
    archives = Archives.at(spark, archive_folder, part_bytes)
    assert_scans_match(archives.screen(str(tmp_path)), as_listed_files(ARCHIVES))
    integrity_df = check_integrity(archives, str(tmp_path / "check"))
    assert_same_rows(
        integrity_df, whole_files.archive_integrity_check(as_listed_files(ARCHIVES))
    )


def test_compressed_file_splits_on_frame_boundaries(spark, archive_folder):
    assert Archives.at(spark, f"{archive_folder}/club*", 613).parts.count() > 10
    assert (
        Archives.at(spark, f"{archive_folder}/packed.pgn.zst", 613).parts.count() == 1
    )


def test_frame_magic_inside_compressed_data_is_not_a_split_point(spark, tmp_path):
    rng = random.Random(1)
    data = b"".join(
        rng.randbytes(300) + bytes.fromhex(decoding.FRAME_MAGIC) for _ in range(200)
    )
    (tmp_path / "noise.zst").write_bytes(zstandard.compress(data))
    assert Archives.at(spark, str(tmp_path), 1000).parts.count() == 1


@pytest.mark.parametrize("part_bytes", [97, 1000, 5000])
def test_frames_nested_in_skippable_frame_are_ignored(spark, tmp_path, part_bytes):
    text = "".join(map(game, range(30))).encode()
    nested_frames = compress_frames(game().encode() * 20, 300)
    chunks = [
        compress_frames(text, 900),
        skippable_frame(nested_frames + b"junk"),
        compress_frames(text, 9999),
        skippable_frame(nested_frames),
    ]
    files = as_listed_files(
        {"indexed.zst": b"".join(chunks) + compress_frames(text, 900)}
    )
    (tmp_path / "indexed.zst").write_bytes(files[0]["file_bytes"])
    archives = Archives.at(spark, str(tmp_path), part_bytes)
    assert archives.parts.count() >= 3
    validated_archives = archives.screen(str(tmp_path / "out"), decoding.GAMES)
    assert_same_rows(validated_archives.records(), whole_files.scan_game_records(files))


def test_uncompressed_files_are_read_natively_across_splits(spark, tmp_path, capsys):
    names = [
        "plain.pgn",
        "windows.pgn",
        "old mac.pgn",
        "bad bytes.pgn",
        "hidden start.pgn",
    ]
    files = as_listed_files({f"[é] {name}": ARCHIVES[name] for name in names})
    for file in files:
        (tmp_path / file["file_name"]).write_bytes(file["file_bytes"])
    file_archives = Archives.at(spark, str(tmp_path))
    table_archives = Archives.of(make_df(spark, "archive_files", files))
    with settings(spark, {"spark.sql.files.maxPartitionBytes": 4999}):
        for scan in (
            Archives.lines,
            lambda archives: archives.records("ignore"),
            profile_archives,
        ):
            (df := scan(file_archives)).explain()
            assert "Arrow" not in capsys.readouterr().out
            assert_same_rows(df, scan(table_archives))


def test_scan_with_precomputed_counts_decompresses_once(
    spark, archive_folder, tmp_path, capsys
):
    archives = Archives.at(spark, f"{archive_folder}/club*", 613)
    lines_df = archives.screen(str(tmp_path), decoding.LINES).lines()
    lines_df.explain()
    assert capsys.readouterr().out.count("MapInArrow") == 1
    assert_same_rows(lines_df, archives.lines())


def test_listing_does_not_silently_skip_files(spark, tmp_path, caplog):
    contents = {"empty.pgn": "", "_jan.pgn": game(), "feb.pgn": game(), ".part": "x"}
    for name, text in contents.items():
        (tmp_path / name).write_text(text, "utf-8")
    profiles_df = profile_archives(Archives.at(spark, str(tmp_path)))
    assert_same_rows(
        profiles_df.select("file_id", "total_games"), [(1, 1), (2, 0), (3, 1)]
    )
    assert f"{tmp_path}/.part" in caplog.text


def test_large_file_is_distributed_across_tasks(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(archives_module, "MIN_SPREAD_BYTES", 1 << 20)
    text = "".join(game(number) for number in range(9000)).encode()
    files = as_listed_files(
        {"large.zst": zstandard.compress(text), "small.pgn": game().encode()}
    )
    archives = Archives.of(make_df(spark, "archive_files", files)).screen(str(tmp_path))
    assert len(text) > 2 * decoding.SEGMENT_BYTES
    assert archives.spread == (spark.sparkContext.defaultParallelism > 1)
    assert_scans_match(replace(archives, spread=True), files)


def test_unreadable_files_are_recorded_and_logged(
    spark, archive_folder, tmp_path, caplog
):
    Archives.at(spark, archive_folder).screen(str(tmp_path))
    unreadable_files = {
        row.file_name
        for row in spark.read.parquet(f"{tmp_path}/unreadable_files").collect()
    }
    assert unreadable_files == {
        name for name, data in ARCHIVES.items() if whole_files.content(data) is None
    }
    assert len(unreadable_files) == 5 and "unreadable archive parts: 5" in caplog.text


def test_scan_raises_on_unvalidated_corrupt_file(spark, archive_folder):
    with pytest.raises(PythonException, match="ends inside a Zstandard frame"):
        Archives.at(spark, f"{archive_folder}/truncated.pgn.zst").lines().count()


def test_missing_input_path_raises(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        Archives.at(spark, str(tmp_path / "absent"))


def read_segments(text, part_bytes, unit):
    for start in range(0, len(text), part_bytes):
        end = min(start + part_bytes, len(text))
        part = {
            "part_start": start,
            "part_end": end,
            "size_bytes": len(text),
            "compressed": False,
        }
        yield from decoding.segments(pa.BufferReader(text), part, unit, counted=True)


@given(
    pieces=st.lists(st.sampled_from([b"\n", b"\n\n", b"\r", b"[Event ", b"x", b"[Ev"])),
    part_bytes=st.integers(1, 30),
)
def test_splits_cover_input_exactly_once_and_keep_records_intact(pieces, part_bytes):
    text = b"".join(pieces)
    for unit in (decoding.LINES, decoding.GAMES, decoding.BLOCKS):
        assert (
            b"".join(row["data"] for row in read_segments(text, part_bytes, unit))
            == text
        )
    records_by_unit = {
        decoding.LINES: text.splitlines(),
        decoding.GAMES: [
            line for line in text.splitlines() if line.startswith(b"[Event ")
        ],
        decoding.HEADER_BLOCKS: [
            b for b in text.split(b"\n\n") if b.startswith(b"[Event ")
        ],
    }
    for unit, expected in records_by_unit.items():
        assert sum(
            row["records"] for row in read_segments(text, part_bytes, unit)
        ) == len(expected)
