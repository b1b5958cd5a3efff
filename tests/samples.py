"""Small synthetic test inputs covering edge cases. All names, games and corruption are made up."""

import zstandard

from tests.support import at

BOM = "\ufeff"
INT_MAX, INT_MIN = 2**31 - 1, -(2**31)


def header(number=1, **changes):
    """Build a well-formed PGN header, omitting any tag set to None."""
    tags = {
        "Event": "Club Blitz",
        "Site": f"https://games.example/{number}",
        "Date": f"2024.01.{number % 3 + 1:02}",
        "White": f"white{number}",
        "Black": f"blåck{number}",
        "Result": ("1-0", "0-1", "1/2-1/2")[number % 3],
        "UTCDate": f"2024.{number % 2 + 1:02}.28",
        "UTCTime": "23:59:59",
        "WhiteElo": 1400 + number * 7 % 300,
        "BlackElo": 1501,
        "Opening": f"Pawn Game: Line {number % 4}, Main",
        "TimeControl": ("60+0", "180+2", "600+5", "1800+0", "-")[number % 5],
        "Termination": "Normal",
        **changes,
    }
    return "\n".join(
        f'[{tag} "{value}"]' for tag, value in tags.items() if value is not None
    )


def game(number=1, moves="1. e4 { [%clk 0:03:00] } 1... e5 1-0", **changes):
    """Build a well-formed PGN game, including its trailing blank line."""
    return f"{header(number, **changes)}\n\n{moves}\n\n"


def compress_frames(data, chunk_size):
    """Compress ``data`` as one Zstandard frame per ``chunk_size`` bytes, ignoring line breaks."""
    compress = zstandard.ZstdCompressor(write_checksum=True).compress
    return b"".join(
        compress(data[start : start + chunk_size])
        for start in range(0, len(data), chunk_size)
    )


def skippable_frame(payload=b"index"):
    """Build a Zstandard skippable frame, which decoders ignore."""
    return b"\x5a\x2a\x4d\x18" + len(payload).to_bytes(4, "little") + payload


EDGE_CASE_HEADERS = [
    *(
        header(number, WhiteElo=rating)
        for number, rating in enumerate(
            [
                "?",
                "",
                "-50",
                "-150",
                "01500",
                " 1712\t",
                "+9",
                "15x",
                "1500.5",
                "1_500",
                "١٥٠٠",
            ]
            + [INT_MAX, INT_MAX + 1, INT_MIN, INT_MIN - 1, "0" * 30 + "7", "1\x1f"]
        )
    ),
    *(header(20, Result=result) for result in ["*", "", "1-0 ", "½-½", None]),
    *(
        header(21, TimeControl=time_control)
        for time_control in ["300", "x+1", "+5", "60+0+0", " 60 +1", "-5+0", None]
    ),
    *(
        header(22, Opening=name)
        for name in ["", "?", 'The \\"Best\\" Line', "a\u2028b\x85", None]
    ),
    *(
        header(23, Date=day, UTCDate=day)
        for day in ["2024.02.30", "2024.1.1", "????.??.??", "0000.01.01", "1475.01.01"]
    ),
    *(header(24, UTCTime=time) for time in ["24:00:00", "1:00:00", "23:59:60", None]),
    header(25, Site=""),
    header(25, Site=""),
    header(25, Site=None, Event="#1, the first", White=" padded ", BlackElo="?"),
    header(26)
    + '\n[WhiteElo "?"]\n[BlackElo "1600"]\n[Result 0-1]\n[Opening "unclosed',
    header(27)
    + '\n  [Result "0-1"]\n[whiteelo "900"]\n[White  "two spaces"]  \n[Black "]',
    '[Event unquoted]\n[BlackElo "1700"]\n[Result "1-0"]\n[WhiteElo "1800"]\n'
    '[Date 2024.01.05]\n[Date "2024.01.06"]',
    '[Event "one line"] [Site "same line"]\n[Date "2024.01.07',
]

EDGE_CASE_TEXT = "".join(
    [
        "; a note before the first game\n\n",
        *(
            f'{text}\n\n1. d4 {{ said "well, maybe" }} d5 *\n\n'
            for text in EDGE_CASE_HEADERS
        ),
        game(30) + "\n" + game(31) + "\n\n",
        header(32) + "\n\n",
        game(33).rstrip("\n") + "\n",
        game(34, "1. e4 {\n[%clk 0:01:00] } e5  \n \n  2. Nf3 0-1"),
        header(35) + "\n \n1. c4 1-0\n\n",
        BOM + game(36),
        game(37, "1. e4 { " + "long 𝄞 " * 8000 + "} 1-0"),
        '[Event "cut off"]\n[Result "1-0"]\n[WhiteElo "15',
    ]
)

_EDGE_CASE_BYTES = EDGE_CASE_TEXT.encode()
_VALID_BYTES = (game(1) + game(2)).encode()
ARCHIVES = {
    "plain.pgn": _EDGE_CASE_BYTES,
    "packed.pgn.zst": zstandard.compress(_EDGE_CASE_BYTES),
    "club night 100%.pgn": compress_frames(_EDGE_CASE_BYTES, 997),
    "plain after all.pgn.zst": _EDGE_CASE_BYTES,
    "indexed.pgn.zst": skippable_frame()
    + compress_frames(BOM.encode() + _VALID_BYTES, 2)
    + skippable_frame(b""),
    "windows.pgn": BOM.encode() + _EDGE_CASE_BYTES.replace(b"\n", b"\r\n"),
    "old mac.pgn": _VALID_BYTES.replace(b"\n", b"\r"),
    "mixed ends.pgn": b"a\r\r\nb\n\rc\r",
    "bad bytes.pgn": _VALID_BYTES.replace(b"white1", b"a\x93b\xe2\x82")
    + b"\xff\n\xed\xa0\x80\r\nreal \xef\xbf\xbd\n\xf0\x9f",
    "hidden start.pgn": _VALID_BYTES
    + b"\x93"
    + _VALID_BYTES.replace(b"\n\n1.", b"\n\x93\n1.")
    + b"\r\x93\nx",
    "empty.pgn": b"",
    "only a mark.pgn": BOM.encode(),
    "only a line end.pgn": b"\n",
    "only an index.pgn.zst": skippable_frame(),
    "empty frame.pgn.zst": zstandard.compress(b""),
    "truncated.pgn.zst": compress_frames(_EDGE_CASE_BYTES, 5000)[:-9],
    "truncated index.pgn.zst": zstandard.compress(_VALID_BYTES)
    + skippable_frame()[:-1],
    "trailing junk.pgn.zst": zstandard.compress(_VALID_BYTES) + b"junk at the end",
    "trailing byte.pgn.zst": zstandard.compress(_VALID_BYTES) + b"\x28",
    "bad checksum.pgn": compress_frames(_VALID_BYTES, 9999)[:-4] + b"\0\0\0\0",
}

MOVETEXTS = [
    None,
    "",
    " \n ",
    "{ only a comment }",
    "1-0",
    "1. e4 { x } 1... e5 1-0",
    "{ [%clk 0:09:09] } 1. e4!{[%clk 0:03:00]}e5?! "
    "{[%eval #3] [%eval -0.5] [%clk\n0:02:59]} 2. Qh5# $1 { [%clk 0:00:05] }",
    "1. e4 { [%clk 0:03:0] } { [%clk 1:00:00] [%clk 0:00:01] } e5 [%clk 0:00:02] "
    "2. d4 { [%clk 10:00:00] } 0-1 { Nf3 1-0 }",
    "1. e4 { { nested [%clk 0:00:18] } } e5 { [%clk 0:00:17] } 2.d4 2...d5 12{}... 1234.... *",
    "1. e4 { [%clk 0:03:00] } 1... e5 { [%clk 0:03:00] } "
    "2. d4 { [%clk 0:03:09] } 2... d5 { [%clk 0:02:",
    "1. e4 e5 2. Nf3 1/2-1/2 { " + "very long " * 20000,
    "1. e4 " + "$1 { } " * 20000 + "e5 1-0",
    *(
        " ".join(
            f"{n}. a{n} {{ [%clk 0:02:{59 - n:02}] }} b{min(n, 5 + variation)}"
            for n in range(1, 30)
        )
        for variation in range(9)
    ),
]


def played(
    game_id, white="ann", black="bob", result="1-0", started_at=at(), **overrides
):
    """Build a row for the ``games`` table."""
    return {
        "game_id": game_id,
        "started_at": started_at,
        "event_name": "Club Blitz",
        "white_player": white,
        "black_player": black,
        "white_elo": 1500,
        "black_elo": 1500,
        "result": result,
        "time_control": "180+2",
        "opening": "Pawn Game: Main Line",
        "termination": "Normal",
        **overrides,
    }


def make_delivery(delivery_id, row, received_at=at(hours=1)):
    """Build a row for the ``game_feed`` table."""
    return {"delivery_id": delivery_id, "received_at": received_at, **row}


def _edge_case_games():
    ratings = [
        (INT_MAX, INT_MIN),
        (INT_MIN, INT_MAX),
        (INT_MAX, INT_MAX),
        (-50, -1),
        (799, 849),
        (800, 851),
    ]
    ratings += [(9998, 9999), (9999, None), (None, 1500)]
    player_pairs = [
        ("ann", "ann"),
        ("Ann", "ann "),
        (None, "ann"),
        ("bob", None),
        (None, None),
        ("", "\uffff"),
        ("𝄞", "\uffff"),
    ]
    start_times = [
        None,
        at(days=-20000, seconds=-1),
        at(seconds=-1),
        at(days=6),
        at(days=7),
        at(days=62),
    ]
    edge_cases = [
        *(
            {"white_elo": white, "black_elo": black, "white_rating_diff": INT_MAX}
            for white, black in ratings
        ),
        *({"white": white, "black": black} for white, black in player_pairs),
        *({"result": result} for result in [None, "", "*", "1-0 ", "0-1", "1/2-1/2"]),
        *(
            {"time_control": time_control}
            for time_control in [
                None,
                "",
                "-",
                "179+60",
                "599+0",
                "1799+0",
                "1800+0",
                "\t60\n+1",
                "9999999999+0",
            ]
        ),
        *(
            {"opening": name}
            for name in [None, "", "?", ": x", " Pawn Game : a: b", "𝄞", "\uffff"]
        ),
        *(
            {"started_at": start, "termination": None, "event_name": None}
            for start in start_times
        ),
        {
            "event_name": "Rapid or Bullet",
            "termination": "Time forfeit",
            "result": "0-1",
        },
    ]
    # Rematches exactly at and just over the maximum gap, spanning midnight.
    rematch_start_times = [
        at(days=3, minutes=-15),
        at(days=3, minutes=15),
        at(days=3, minutes=45, seconds=1),
        at(days=3, minutes=45, seconds=1),
    ]
    rematches = [
        dict(zip(("white", "black"), ("cy", "di")[:: (-1) ** n]), started_at=start)
        for n, start in enumerate(rematch_start_times)
    ]
    movetext_cases = [{} for _ in MOVETEXTS]
    return [
        played(game_id, **overrides)
        for game_id, overrides in enumerate(movetext_cases + edge_cases + rematches)
    ]


def _edge_case_feed(games):
    duplicate_delivery = make_delivery(1, played(0, result="0-1"))
    return [
        duplicate_delivery,
        make_delivery(2, games[1]),
        make_delivery(4, played(2, white_elo=None), at(hours=2)),
        make_delivery(5, played(2, white_elo=2500), at(hours=1)),
        make_delivery(6, played(900, result="*"), at(hours=24)),
        make_delivery(7, played(900, result="0-1", white_elo=700), at(hours=24)),
        make_delivery(8, played(901, white_elo=2100), at(hours=24, microseconds=1)),
        make_delivery(9, played(901, started_at=at(days=3), result=None), at(days=2)),
        *(
            make_delivery(
                100 + row["game_id"], {**row, "game_id": 1000 + row["game_id"]}
            )
            for row in games
        ),
        duplicate_delivery,
    ]


def edge_case_tables():
    """Return edge-case rows for every input table, keyed by table name."""
    games = _edge_case_games()
    archive_texts = {
        -5: EDGE_CASE_TEXT,
        3: "\n\n",
        2**40: game(1) + '[Round "1"]',
        2**40 + 1: '[BlackElo "1500"]\n1. e4',
    }
    lines = [
        # The large stride gives chunks of one to three lines, and positions start below zero.
        (archive_id, index * 400_000 - 10**7, line)
        for archive_id, text in archive_texts.items()
        for index, line in enumerate(text.split("\n"))
    ]
    blocks = [
        (archive_id, block)
        for archive_id, text in archive_texts.items()
        for block in (text + "\n\n" + game(1)).split("\n\n")
    ]
    csv_lines = [
        "",
        "Event,Site,Date,White,Black,Result,Moves",
        ",,,,,,",
        "a,b,c",
        "a,b,c,d,e,f,g,h",
        '"a,b,c,d,e,f,g',
    ]
    csv_lines += [
        '"x, ""y""",NULL,"2024.02.29", p ,\\,"",#',
        'a"b,b,c,d,e,f,g',
        '"a" ,b,c,d,e,f,g',
        "a,b,2023.02.29,d,e,f,g",
    ]
    csv_lines += ['a,b,c,d,e,f,"' + 'q"" ' * 20000 + '"']
    return {
        "archive_files": [
            (2**33 - 7 * n, name, at(), data)
            for n, (name, data) in enumerate(ARCHIVES.items())
        ],
        "pgn_lines": lines[::-1],
        "pgn_blocks": [
            (number, *block)
            for number, block in enumerate([*blocks, (4, "no games here")])
        ],
        "export_lines": list(enumerate(csv_lines)),
        "games": games,
        "game_moves": [*enumerate(MOVETEXTS), (-1, "1. e4 1-0")],
        "game_feed": _edge_case_feed(games),
        "skill_tiers": [(0, 800, "Low"), (800, 2400, "Middle"), (2400, 9999, "High")],
    }
