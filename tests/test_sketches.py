"""Test sketch-based estimates against exact results."""

import re
from bisect import bisect_left, bisect_right
from collections import defaultdict

import pytest

from scoresheet.plans import sketches
from tests.support import read_rows

pytestmark = pytest.mark.parametrize("data", ["sf0.1", "awkward"])


def close_to(count):
    return pytest.approx(count, rel=0.03)


def test_tag_cardinality(spark, folders, data):
    tags = defaultdict(list)
    for block in read_rows(folders[data], "pgn_blocks"):
        for tag, rest in re.findall(
            r"^\[(\w+) (.*)", block["block_text"], re.ASCII | re.MULTILINE
        ):
            tags[tag].append((rest + '"').split('"')[1])
    expected = [
        (tag, len(tags[tag]), close_to(len(set(tags[tag])))) for tag in sorted(tags)
    ]
    assert (
        sorted(sketches.run_approx_tag_cardinality(spark, folders[data]).collect())
        == expected
    )


def test_active_players(spark, folders, data):
    by_day = defaultdict(list)
    for game in read_rows(folders[data], "games"):
        if game["started_at"]:
            by_day[game["started_at"].date()] += [
                game["white_player"],
                game["black_player"],
            ]

    def count_active_players(end, num_days):
        return len(
            set().union(
                *(
                    names
                    for day, names in by_day.items()
                    if 0 <= (end - day).days < num_days
                )
            )
            - {None}
        )

    estimates = sketches.run_approx_active_players(spark, folders[data])
    expected = [
        (
            day,
            len(by_day[day]) // 2,
            *(close_to(count_active_players(day, n)) for n in (1, 7, 30)),
        )
        for day in sorted(by_day)
    ]
    assert sorted(estimates.collect()) == expected
    assert all("daily_players" in path for path in estimates.inputFiles())


def test_rating_quantiles(spark, folders, data):
    ratings_by_opening = defaultdict(list)
    for game in read_rows(folders[data], "games"):
        if None not in (game["opening"], game["white_elo"]):
            ratings_by_opening[game["opening"]].append(game["white_elo"])
    for opening, num_games, *estimates in sketches.run_approx_rating_quantiles(
        spark, folders[data]
    ).collect():
        ratings = sorted(ratings_by_opening.pop(opening))
        assert num_games == len(ratings)
        for quantile, estimate in zip((0.1, 0.5, 0.9), estimates):
            ranks = range(
                bisect_left(ratings, estimate) + 1, bisect_right(ratings, estimate) + 1
            )
            assert any(
                abs(rank - quantile * num_games) <= 0.005 * num_games + 1
                for rank in ranks
            )
    assert not ratings_by_opening
