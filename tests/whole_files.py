"""Plain Python reference implementations of the archive jobs that load whole files into memory."""

import re
from collections import Counter
from datetime import datetime, timezone

import pyarrow as pa

WHITESPACE = " \t\n\v\f\r"
FINISHED_RESULTS = ("1-0", "0-1", "1/2-1/2")


def is_zstd(raw_bytes):
    return bool(re.match(rb"\x28\xb5\x2f\xfd|[\x50-\x5f]\x2a\x4d\x18", raw_bytes))


def content(raw_bytes):
    """Return uncompressed bytes, or None if corrupt. Uses Arrow's codec, unlike the library."""
    try:
        return (
            pa.CompressedInputStream(pa.BufferReader(raw_bytes), "zstd").read()
            if is_zstd(raw_bytes)
            else raw_bytes
        )
    except OSError:
        return None


def readable(files):
    """Return ``(file_id, content)`` for each readable file, sorted by ID with any BOM removed."""
    contents = sorted((file["file_id"], content(file["file_bytes"])) for file in files)
    return [
        (file_id, data.removeprefix(b"\xef\xbb\xbf"))
        for file_id, data in contents
        if data is not None
    ]


def decode_lines(data):
    return [line.decode(errors="replace") for line in data.splitlines()]


def split_games(lines):
    starts = [i for i, line in enumerate(lines) if line.startswith("[Event ")]
    return [lines[start:end] for start, end in zip(starts, [*starts[1:], None])]


def split_header_and_movetext(game):
    blank_index = [*game, ""].index("")
    return game[:blank_index], "\n".join(game[blank_index:]).strip(WHITESPACE)


def enumerate_games(files):
    for file_id, data in readable(files):
        for game_number, game in enumerate(split_games(decode_lines(data)), 1):
            yield file_id, game_number, game


def values(lines, tag):
    return [(line + '"').split('"')[1] for line in lines if line.startswith(f"[{tag} ")]


def get_last_tag_value(header, tag, convert=lambda value: value):
    tag_values = map(convert, values([line for line in header if '"' in line], tag))
    return next(
        (value for value in reversed(list(tag_values)) if value is not None), None
    )


def integer(text, pattern=r"\s*[+-]?\d+\s*"):
    is_int32 = re.fullmatch(pattern, text, re.ASCII) and -(2**31) <= int(text) < 2**31
    return int(text) if is_int32 else None


def parse_utc_timestamp(text):
    match = re.fullmatch(
        r"(\d{4})\.(\d\d)\.(\d\d) (\d\d):(\d\d):(\d\d)", text, re.ASCII
    )
    try:
        return match and datetime(*map(int, match.groups()), tzinfo=timezone.utc)
    except ValueError:
        return None


def scan_archive_lines(files):
    return [
        (file_id, *numbered_line)
        for file_id, data in readable(files)
        for numbered_line in enumerate(decode_lines(data), 1)
    ]


def blocks(files):
    texts = (
        (file_id, data.decode(errors="replace")) for file_id, data in readable(files)
    )
    return [
        (file_id, block)
        for file_id, text in texts
        for block in text.split("\n\n")
        if block
    ]


def scan_header_blocks(files):
    for file_id, data in readable(files):
        blocks = data.decode(errors="replace").split("\n\n")
        for numbered in enumerate(
            (block for block in blocks if block.startswith("[Event ")), 1
        ):
            yield file_id, *numbered


def scan_game_records(files):
    for file_id, game_number, game in enumerate_games(files):
        header, movetext = split_header_and_movetext(game)
        yield file_id, game_number, "\n".join(header), movetext


def repair_invalid_text(files):
    for file_id, data in readable(files):
        for line_number, (raw, line) in enumerate(
            zip(data.splitlines(), decode_lines(data)), 1
        ):
            if line.encode() != raw:
                yield file_id, line_number, line, line.replace("\ufffd", "")


def line_preview_export(files):
    return [
        (number, line[:200])
        for number, (_, _, line) in enumerate(scan_archive_lines(files), 1)
    ]


def profile_archives(files):
    sizes = {file["file_id"]: len(file["file_bytes"]) for file in files}
    for file_id, data in readable(files):
        lines = decode_lines(data)
        ratings = values(lines, "WhiteElo")
        elo_sum = sum(
            float(text)
            for text in ratings
            if re.fullmatch(r" *[+-]?\d+(\.\d+)? *", text, re.ASCII)
        )
        openings = [
            (count, name) for name, count in Counter(values(lines, "Opening")).items()
        ]
        count, opening = max(openings, default=(None, None))
        mean_elo = elo_sum / len(ratings) if ratings else None
        yield file_id, sizes[file_id], len(lines), len(
            split_games(lines)
        ), mean_elo, opening, count


def convert_archives_by_record(files):
    for file_id, data in readable(files):
        lines = [line.replace("\ufffd", "") for line in decode_lines(data)]
        for game_number, game in enumerate(split_games(lines), 1):
            header, movetext = split_header_and_movetext(game)
            tags = dict(
                re.findall(r'\[(\w+)\s+"([^"]*)"\]', "\n".join(header), re.ASCII)
            )
            fields = (
                tags.get(tag, "")
                for tag in ("Event", "Site", "Date", "White", "Black", "Result")
            )
            yield file_id, game_number, *fields, movetext.replace("\n", " ")


def rating_sample_strict(files):
    def get_current_tag(lines, tag):
        line = next(
            (
                line
                for line in reversed(lines)
                if line.startswith((f'[{tag} "', '[Event "'))
            ),
            "",
        )
        return (
            line.partition('"')[2].rpartition('"')[0]
            if line.startswith(f"[{tag} ")
            else ""
        )

    for file_id, data in readable(files):
        lines = [line.lstrip("\ufeff").strip(WHITESPACE) for line in decode_lines(data)]
        prefixes = (
            lines[: i + 1]
            for i, line in enumerate(lines)
            if line.startswith('[BlackElo "')
        )
        candidates = (
            (
                get_current_tag(prefix, "Result"),
                *(
                    integer(get_current_tag(prefix, tag), r"\d+")
                    for tag in ("WhiteElo", "BlackElo")
                ),
            )
            for prefix in prefixes
        )
        valid_rows = [
            row for row in candidates if row[0] in FINISHED_RESULTS and None not in row
        ]
        for row_number, (result, white_elo, black_elo) in enumerate(valid_rows[:50], 1):
            yield file_id, row_number, result, white_elo, black_elo, (
                white_elo + black_elo
            ) / 2


def archive_integrity_check(files):
    for file in files:
        raw_bytes, data, stats = (
            file["file_bytes"],
            content(file["file_bytes"]),
            [None] * 4,
        )
        if data is not None:
            is_valid_utf8 = data.decode(errors="replace").encode() == data
            stats = [
                len(data),
                is_valid_utf8,
                data.startswith(b"\xef\xbb\xbf"),
                b"\r\n" in data,
            ]
        dup_ids = [
            other["file_id"]
            for other in files
            if other["file_bytes"] == raw_bytes and other["file_id"] < file["file_id"]
        ]
        misnamed = is_zstd(raw_bytes) != file["file_name"].endswith(".zst")
        codec = "zstd" if is_zstd(raw_bytes) else "plain"
        yield file["file_id"], codec, misnamed, data is not None, *stats, min(
            dup_ids, default=None
        )


def stage_games_table(files):
    for file_id, game_number, game in enumerate_games(files):
        header = split_header_and_movetext(game)[0]
        site, white, black, result, time_control, opening, date, time = (
            get_last_tag_value(header, tag)
            for tag in (
                "Site",
                "White",
                "Black",
                "Result",
                "TimeControl",
                "Opening",
                "UTCDate",
                "UTCTime",
            )
        )
        ratings = [
            get_last_tag_value(header, tag, integer) for tag in ("WhiteElo", "BlackElo")
        ]
        if None not in (ratings[0], result):
            yield (
                file_id,
                game_number,
                site,
                white,
                black,
                *ratings,
                result,
                time_control,
                opening,
                parse_utc_timestamp(f"{date} {time}"),
            )


def category(clock):
    base = integer(clock.split("+")[0]) if "+" in (clock or "") else None
    labels = ["Bullet", "Blitz", "Rapid", "Classical"]
    return (
        "Unknown"
        if base is None
        else labels[sum(base >= limit for limit in (180, 600, 1800))]
    )


def stream_archive_ingest(files):
    counts = Counter(
        (category(row[8]), row[7])
        for row in stage_games_table(files)
        if row[7] in FINISHED_RESULTS
    )
    for time_category in {time_category for time_category, _ in counts}:
        outcome_counts = [counts[time_category, result] for result in FINISHED_RESULTS]
        yield time_category, *outcome_counts, sum(outcome_counts)


def resplit_archives_by_day(files):
    games_by_day = {}
    for _, _, game in enumerate_games(files):
        tag_parts = next(
            (line for line in game if line.startswith("[Date ")), ""
        ).split('"')
        day_start = (
            parse_utc_timestamp(f"{tag_parts[1]} 00:00:00")
            if len(tag_parts) > 2
            else None
        )
        games_by_day.setdefault(day_start and day_start.date(), []).append(game)
    for day, games in games_by_day.items():
        lines = [line for game in games for line in game]
        yield day, len(games), len(lines), sum(len(line.encode()) + 1 for line in lines)
