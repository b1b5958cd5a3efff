"""Test column functions on known values and fuzz the movetext parsers with random text."""

import random
import re
from datetime import date
from decimal import ROUND_HALF_UP, Decimal

import pytest
from pyspark.sql import functions as F

from scoresheet.functions import dates, movetext, outcomes, pace, ratings, tags, text
from tests.support import at, make_df


def apply_column_function(spark, column_fn, data_type, values):
    return (
        make_df(spark, f"value {data_type}", [(value,) for value in values])
        .select(column_fn(F.col("value")))
        .toArrow()[0]
        .to_pylist()
    )


CASES = {
    "bracket": (
        ratings.elo_bracket,
        "int",
        {799: 700, 800: 800, 1599: 1500, -50: 0, -150: -100, None: None},
    ),
    "floor": (
        lambda value: ratings.floor_to(value, 50),
        "int",
        {-1: -50, 49: 0, 50: 50},
    ),
    "category": (
        lambda value: pace.time_category(pace.base_seconds(value)),
        "string",
        {
            **dict.fromkeys(["0+1", "179+60", "60+0+0"], "Bullet"),
            **dict.fromkeys(["180+0", "599+0", "180+"], "Blitz"),
            **dict.fromkeys(["600+0", "1799+0"], "Rapid"),
            "1800+0": "Classical",
            **dict.fromkeys(
                ["-", "300", "x+1", "+5", "99999999999+0", "", None], "Unknown"
            ),
        },
    ),
    "integer": (
        text.as_integer,
        "string",
        {"\v+07\n": 7, "1.0": None, "1\x1f": None, "2147483648": None},
    ),
    "natural": (
        text.as_natural,
        "string",
        {"007": 7, "+7": None, "7\n": None, "": None},
    ),
    "decimal": (
        text.as_decimal,
        "string",
        {" -1.5 ": -1.5, "1e3": None, "NaN": None, "15x": None},
    ),
    "clean line": (
        text.clean_line,
        "string",
        {"\ufeff\ufeff\t a \r": "a", " \ufeffa": "\ufeffa"},
    ),
    "invalid bytes": (
        text.decode_utf8,
        "binary",
        {b"a\x93b": "a\ufffdb", b"\xe2\x82": "\ufffd"},
    ),
    "line value": (
        tags.line_value,
        "string",
        {'[A "x\\"y"]': "x\\", '[A "open': "open", "[A x]": "", '"': ""},
    ),
    "outer value": (
        tags.outer_value,
        "string",
        {'[A "x\\"y"]': 'x\\"y', '[A "open': ""},
    ),
    "sliced value": (
        lambda line: tags.slice_tag_value(line, "A"),
        "string",
        {'[A "x\\"y"]': 'x\\"y', '[A "open': "op", '[A "': "", '[A  "x"]': None},
    ),
    "closed value": (
        lambda header: tags.extract_complete_tag_value(header, "A"),
        "string",
        {'[A "x\\"y"]': "", '[A "1"] [A\t"2"]': "2", '[AB "1"]': ""},
    ),
    "event value": (
        lambda header: tags.header_value(header, "Event"),
        "string",
        {
            '[Event "x"]': "x",
            "[Event x]": None,
        },
    ),
    "header integer": (
        lambda header: tags.header_integer(header, "A"),
        "string",
        {
            '\n[A "1500"]\n[A "?"]': 1500,
            '\n[A "1"]\n[A "2147483648"]': 1,
            '\n[A "-2147483648': -(2**31),
            '\n[A "\n5"]': None,
        },
    ),
    "date": (
        dates.parse_date,
        "string",
        {"2024.02.29": date(2024, 2, 29), "2023.02.29": None, "2024.2.9": None},
    ),
    "utc date": (
        dates.utc_date,
        "timestamp",
        {at(microseconds=-1): date(2023, 12, 31), at(): date(2024, 1, 1)},
    ),
    "bare moves": (
        movetext.strip_annotations,
        "string",
        {"1. e4 { x } 1... e5 1-0": "1. e4 e5 1-0", "": "", None: None},
    ),
    "clock": (
        movetext.clock_seconds,
        "string",
        {"1:02:03": 3723, "": None, "99999999999:00:00": None},
    ),
}


@pytest.mark.parametrize("name", CASES)
def test_known_values(spark, name):
    column_fn, data_type, cases = CASES[name]
    assert (
        dict(zip(cases, apply_column_function(spark, column_fn, data_type, cases)))
        == cases
    )


def test_integer_pattern_matches_exact_int32_range():
    boundary_values = [
        sign * 2**31 + step * 10**power
        for sign in (1, -1)
        for step in range(-9, 10)
        for power in range(10)
    ]
    for number in boundary_values:
        assert bool(re.fullmatch(text.INT32_PATTERN, str(number))) == (
            -(2**31) <= number < 2**31
        )


def test_percentages_round_half_up(spark):
    pairs = [
        (part, total) for total in (160, 800, 4000) for part in range(total + 1)
    ] + [(10**13, 3 * 10**13)]
    actual_df = make_df(spark, "part bigint, total bigint", pairs).select(
        outcomes.percent(F.col("part"), F.col("total"))
    )
    expected = [
        (Decimal(100 * part) / total).quantize(Decimal("0.01"), ROUND_HALF_UP)
        for part, total in pairs
    ]
    assert [value for (value,) in actual_df.collect()] == list(map(float, expected))


def test_movetext_parsers_match_reference_tokenizer(spark):
    def parse_with_tokenizer(moves):
        plies, last_token = [], None
        for token in re.findall(r"\{[^}]*\}?|[^\s{]+", moves, re.ASCII):
            last_token = last_token if token[0] == "{" else token
            if re.match("[A-Za-z]", token):
                plies.append([token.rstrip("!?"), "", ""])
            elif (
                token[0] == "{"
                and plies
                and (clock_match := re.search(r"\[%clk\s+(\d+:\d\d:\d\d)\]", token))
            ):
                plies[-1][1] = plies[-1][1] or clock_match[1]
                if re.match("[A-Za-z]", last_token):
                    plies[-1][2] = plies[-1][2] or clock_match[1]
        san_moves, clocks, adjacent_clocks = (
            [ply[field] for ply in plies] for field in range(3)
        )
        stripped = re.sub(r"\d+\.\.\.", " ", re.sub(r"\{[^}]*\}?", " ", moves))
        return [
            san_moves,
            san_moves,
            adjacent_clocks,
            clocks,
            last_token,
            " ".join(stripped.split()),
        ]

    def parse_with_spark(moves):
        annotated_plies = movetext.annotated_plies(moves)
        return F.struct(
            movetext.plies(moves),
            F.transform(annotated_plies, movetext.ply_move),
            movetext.clocks(moves),
            F.transform(annotated_plies, movetext.ply_clock),
            movetext.closing_token(moves),
            movetext.strip_annotations(moves),
        )

    fragments = [
        " ",
        " ",
        "\n",
        "\v",
        "{",
        "}",
        "e4",
        "N",
        "é",
        "!",
        "?",
        "1",
        ".",
        "...",
        "$2",
        "[%clk 0:00:01]",
        "[%clk\n1:02:03]",
        "[%clk 0:0",
    ]
    rng = random.Random(11)
    texts = ["".join(rng.choices(fragments, k=rng.randrange(25))) for _ in range(20000)]
    for moves, actual in zip(
        texts, apply_column_function(spark, parse_with_spark, "string", texts)
    ):
        assert list(actual.values()) == parse_with_tokenizer(moves), repr(moves)
