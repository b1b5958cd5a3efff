"""End-to-end CLI tests, from archive files on disk to written output."""

import pytest

from scoresheet.cli import main
from scoresheet.plans.loading import StagedGames
from tests.samples import compress_frames, game


@pytest.fixture
def archives(tmp_path):
    """Write 20 compressed games mislabeled as .pgn, 10 uncompressed games and a truncated file."""
    folder = tmp_path / "archives"
    folder.mkdir()
    compressed = compress_frames("".join(map(game, range(20))).encode(), 1000)
    (folder / "a.pgn").write_bytes(compressed)
    (folder / "b c.pgn").write_bytes("".join(map(game, range(20, 30))).encode())
    (folder / "cut.pgn.zst").write_bytes(compressed[:-20])
    return folder


@pytest.fixture
def run(spark, capsys):
    def run_command(*args, status=0):
        assert main([str(arg) for arg in args]) == status
        return capsys.readouterr().out.replace(" ", "")

    return run_command


@pytest.mark.parametrize(
    ("command", "options", "printed", "folder"),
    [
        (
            "report",
            ["--min-bracket", 10],
            "|1400|Intermediate|33.33|33.33|33.33|15|",
            "top_openings",
        ),
        ("convert", [], "30gameswritten", "games_csv"),
        ("convert", ["--by", "line", "--bare-moves"], "30gameswritten", "games_csv"),
        ("sample", [25], "25gameswritten", "ratings_csv"),
        ("sample", [12, "--strict"], "22gameswritten", "ratings_csv"),
        ("preview", ["--limit", 333], "333lineswritten", "preview_csv"),
        ("check", [], "|3|zstd|false|false|NULL|", "integrity"),
        ("resplit", [], "|2024-01-02|10|160|", "game_text/day=2024-01-02"),
    ],
)
def test_command_writes_output_files(
    run, archives, tmp_path, command, options, printed, folder
):
    assert printed in run(command, archives, tmp_path / "out", *options)
    assert list((tmp_path / "out" / folder).glob("part-*"))


@pytest.mark.parametrize(
    ("command", "options", "printed"),
    [
        ("profile", [], "|320|20|1466.5|PawnGame:Line3,Main|5|"),
        ("head", ["-n", 1], '|1|1|[Event"ClubBlitz"]|a.pgn|\n|2|1|'),
        ("reconcile", [], "|1|20|0|0|0|20|"),
        ("tail", ["-n", 2], "|2|160||"),
        ("tag", ["Result", "--top", 1], "|1|1/2-1/2|10|"),
        ("tag", ["White", "--first", 1], "|2|1|white20|"),
        ("tag", ["BlackElo", "--mean"], "|20|20|1501.0|1501.0|"),
        ("sql", ["SELECT sum(draw), count(*) FROM games", "--by", "record"], "|10|30|"),
        ("sql", ["SELECT sum(draw), count(*) FROM games", "--by", "block"], "|10|30|"),
    ],
)
def test_command_prints_expected_output(run, archives, command, options, printed):
    assert printed in run(command, archives / "*.pgn", *options).replace(
        f"file:{archives}/", ""
    )


@pytest.mark.parametrize(
    ("command", "first", "second"),
    [
        ("stage", "30gamesadded", "1gamesadded"),
        ("watch", "|Bullet|2|2|2|6|", "|Bullet|3|2|2|7|"),
    ],
)
def test_only_new_files_are_loaded(run, archives, tmp_path, command, first, second):
    assert first in run(command, archives, tmp_path / "out")
    (archives / "0 sorts first.pgn").write_bytes(game(30).encode())
    assert f"\n{second}" in "\n" + run(command, archives, tmp_path / "out")


@pytest.mark.parametrize("command", ["stage", "watch"])
def test_completed_upload_is_loaded_exactly_once(
    spark, run, archives, tmp_path, caplog, command
):
    staged = StagedGames(spark, str(tmp_path / "out"))
    (archives / "empty.pgn").write_bytes(b"")
    run(command, archives, tmp_path / "out")
    assert (staged.games().count(), staged.quarantined_files().count()) == (30, 1)
    (archives / "cut.pgn.zst").write_bytes((archives / "a.pgn").read_bytes())
    (archives / "empty.pgn").write_bytes(game(50).encode())
    (archives / "b c.pgn").write_bytes(game(51).encode())
    for _ in range(2):
        run(command, archives, tmp_path / "out")
        assert (staged.games().count(), staged.quarantined_files().count()) == (51, 0)
    assert caplog.text.count("b c.pgn has changed") == 2


def test_report_counts_all_games_in_crlf_archives(run, tmp_path):
    text = "".join(map(game, range(30))).replace("\n", "\r\n").encode()
    (tmp_path / "plain.pgn").write_bytes(text)
    (tmp_path / "packed.pgn").write_bytes(compress_frames(text, 1000))
    assert "|Bullet|12|" in run("report", tmp_path / "*.pgn", tmp_path / "out")


def test_convert_and_load_round_trip(run, archives, tmp_path):
    run("convert", archives, tmp_path / "out")
    stdout = run("load", tmp_path / "out" / "games_csv", tmp_path / "out")
    assert "|ok|30|" in stdout and "malformed" not in stdout


def test_no_check_preview_stops_before_corrupt_data(run, tmp_path):
    (tmp_path / "cut.zst").write_bytes(
        compress_frames(game().encode() * 20000, 1 << 20)[:-20]
    )
    command = ("preview", tmp_path / "cut.zst", tmp_path / "out", "--limit", 5)
    assert run(*command, "--no-check").startswith("5lineswritten")
    assert run(*command).startswith("0lineswritten")


def test_no_check_tag_and_sample_stop_reading_at_limit(run, tmp_path):
    text = game(WhiteElo=None) * 100 + game() * 20000
    (truncated_path := tmp_path / "cut.zst").write_bytes(
        compress_frames(text.encode(), 1 << 20)[:-20]
    )
    assert "|1|2|1407|" in run(
        "tag", truncated_path, "WhiteElo", "--first", 2, "--no-check"
    )
    for options in ([], ["--strict"]):
        assert run(
            "sample", truncated_path, tmp_path / "out", 5, "--no-check", *options
        ).startswith("5games")


def test_jobs_are_listed_and_run_by_name(spark, run, folders, tmp_path):
    assert "most_played_openings" in run("jobs")
    run("run", "most_played_openings", folders["sf0.001"], "--output", tmp_path)
    assert spark.read.parquet(f"{tmp_path}/result").count() == 10


def test_failures_return_expected_exit_codes(run, tmp_path):
    (tmp_path / "unfinished.pgn").write_bytes(game(Result="*").encode())
    run("sample", tmp_path / "absent.pgn", tmp_path / "out", 5, status=1)
    run(
        "sample", tmp_path / "unfinished.pgn", tmp_path / "out", 5, "--strict", status=2
    )
    with pytest.raises(SystemExit, match="1"):
        run("sample", tmp_path / "unfinished.pgn", tmp_path / "out", -5)
