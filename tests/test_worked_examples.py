"""Test reports on a small synthetic set of games against hand-calculated expected rows."""

import math
from datetime import date

import pytest

from scoresheet.operators.tiers import standard_tiers
from scoresheet.plans import advantage, moves, openings, players
from tests.samples import played
from tests.support import assert_same_rows, at, make_df

DRAW = "1/2-1/2"
RATING_MISMATCH_FIELDS = {"white_elo": 1900, "time_control": "60+0", "opening": "B"}
# Three equally rated blitz games in one session, then two bullet games with a higher-rated player.
GAMES = [
    played(1, "ann", "bob", "1-0", at(), opening="A: x", white_rating_diff=8),
    played(
        2,
        "bob",
        "ann",
        "0-1",
        at(minutes=10),
        opening="A: x",
        termination="Time forfeit",
    ),
    played(3, "ann", "bob", DRAW, at(minutes=20), opening="A: y"),
    played(
        4,
        "cy",
        "ann",
        "0-1",
        at(days=30),
        **RATING_MISMATCH_FIELDS,
        termination="Abandoned"
    ),
    played(
        5, "cy", "bob", "1-0", at(days=31), **RATING_MISMATCH_FIELDS, termination=None
    ),
]
JAN_1 = date(2024, 1, 1)
JAN_31 = date(2024, 1, 31)
FEB_1 = date(2024, 2, 1)
# Observed outcome counts are 1-1-1 and 1-1-0; expected counts are 1.2-1.2-0.6 and 0.8-0.8-0.4.
EXPECTED_CHI_SQUARE = 2 * 0.04 / 1.2 + 0.16 / 0.6 + 2 * 0.04 / 0.8 + 0.16 / 0.4

EXPECTED = {
    advantage.event_label_crosscheck: [
        ("Blitz", "Blitz", 3, 60.0),
        ("Blitz", "Bullet", 2, 40.0),
    ],
    advantage.rating_distribution: [
        ("Blitz", 3, *[1500.0] * 7),
        ("Bullet", 2, *[1700.0] * 7),
    ],
    advantage.outcomes_by_rating_gap: [(0, 1, 1, 1, 3, 0.5), (400, 1, 1, 0, 2, 0.5)],
    advantage.even_match_white_edge: [(1400, "Blitz", 3, 0.5, 0.5 / math.sqrt(3), 0.0)],
    advantage.score_against_expectation: [
        (1500, 3, 0.5, 0.5, 1 / 6, 1500.0),
        (1900, 2, 0.5, 10 / 11, (100 + 1) / 121 / 2, 1500.0),
    ],
    advantage.outcome_dependence_test: [
        (factor, 5, EXPECTED_CHI_SQUARE, 2, math.sqrt(EXPECTED_CHI_SQUARE / 5))
        for factor in ("elo_bracket", "time_category")
    ],
    advantage.termination_by_time_control: [
        ("180+2", 3, 2, 1, 0, 0, 1, 0),
        ("60+0", 2, 0, 0, 1, 1, 0, 0),
    ],
    advantage.daily_outcome_trend: [
        ("Blitz", JAN_1, 3, 1, 3, 33.33),
        ("Bullet", JAN_31, 1, 0, 1, 0.0),
        ("Bullet", FEB_1, 1, 1, 2, 50.0),
    ],
    advantage.rematch_colour_swap: [
        ("Blitz", "1-0", "0-1", 1),
        ("Blitz", "0-1", DRAW, 1),
    ],
    openings.opening_family_rollup: [
        ("opening", "A", "A: x", 1, 1, 0, 2, 2 / 3),
        ("opening", "A", "A: y", 0, 0, 1, 1, 1 / 3),
        ("opening", "B", "B", 1, 1, 0, 2, 1.0),
        ("family", "A", None, 1, 1, 1, 3, 0.6),
        ("family", "B", None, 1, 1, 0, 2, 0.4),
        ("total", None, None, 2, 2, 1, 5, None),
    ],
    openings.monthly_opening_shift: [
        (JAN_1, "A: x", 2, 0.5, 1, None, None),
        (JAN_1, "A: y", 1, 0.25, 2, None, None),
        (JAN_1, "B", 1, 0.25, 2, None, None),
        (FEB_1, "B", 1, 1.0, 1, 0.25, 2),
    ],
    players.player_colour_summary: [
        ("ann", 2, 0.75, 2, 1.0, 2, "A: x"),
        ("bob", 1, 0.0, 3, 0.5 / 3, 2, "A: x"),
        ("cy", 2, 0.5, 0, None, 2, "B"),
    ],
    players.player_rating_history: [
        ("ann", JAN_1, 3, *[1500] * 4, 8, 1500),
        ("ann", JAN_31, 1, *[1500] * 4, 0, 1500),
        ("bob", JAN_1, 3, *[1500] * 4, 0, 1500),
        ("bob", FEB_1, 1, *[1500] * 4, 0, 1500),
        ("cy", JAN_31, 1, *[1900] * 4, 0, 1900),
        ("cy", FEB_1, 1, *[1900] * 4, 0, 1900),
    ],
    players.player_win_streaks: [
        ("ann", 4, 2, 1, 1),
        ("bob", 4, 0, None, 0),
        ("cy", 2, 1, 5, 1),
    ],
    players.head_to_head: [
        ("ann", "bob", 3, 2, 0, 1, 2, 1, at(minutes=20)),
        ("ann", "cy", 1, 1, 0, 0, 0, 0, at(days=30)),
        ("bob", "cy", 1, 0, 1, 0, 0, 1, at(days=31)),
    ],
}
EXPECTED_BY_TIER = {
    advantage.outcomes_by_tier_and_time: [
        ("Intermediate", "Blitz", 1, 1, 1, 3, 33.33),
        ("Intermediate", "All", 1, 1, 1, 3, 33.33),
        ("All", "Blitz", 1, 1, 1, 3, 33.33),
        ("Advanced", "Bullet", 1, 1, 0, 2, 50.0),
        ("Advanced", "All", 1, 1, 0, 2, 50.0),
        ("All", "Bullet", 1, 1, 0, 2, 50.0),
        ("All", "All", 2, 2, 1, 5, 40.0),
    ],
    # The lower bound of the 95% Wilson score interval for one win in two games is 0.094529.
    openings.reliable_openings_by_tier: [
        ("Intermediate", 1, "A: x", 2, 1, 0.094529),
        ("Advanced", 1, "B", 2, 1, 0.094529),
    ],
}


@pytest.mark.parametrize("report", EXPECTED)
def test_report_matches_expected_rows(spark, report):
    assert_same_rows(report(make_df(spark, "games", GAMES)), EXPECTED[report])


@pytest.mark.parametrize("report", EXPECTED_BY_TIER)
def test_tier_report_matches_expected_rows(spark, report):
    result_df = report(make_df(spark, "games", GAMES), standard_tiers(spark))
    assert_same_rows(result_df, EXPECTED_BY_TIER[report], tolerance=1e-6)


def test_only_move_table_parses_clocks_after_annotations(spark):
    movetext = (
        "1. e4 { [%clk 0:03:00] } e5 { note } { [%clk 0:03:00] } "
        "2. d4 $1 { [%clk 0:00:05] } d5 { [%clk 0:02:50] } 1-0"
    )
    moves_df = make_df(spark, "game_moves", [(1, movetext)])
    games_df = make_df(spark, "games", GAMES)
    assert_same_rows(
        moves.build_move_table(moves_df).select("move", "clock_seconds"),
        [("e4", 180), ("e5", 180), ("d4", 5), ("d5", 170)],
    )
    assert_same_rows(
        moves.clock_usage(moves_df, games_df), [("180+2", "black", 1, 1, 12.0, 12)]
    )
    assert_same_rows(
        moves.time_trouble_outcomes(moves_df, games_df),
        [("180+2", False, False, 1, 0, 0, 1, 0)],
    )
