"""Test that operators that split skewed groups match a single pass over each group."""

import random
from itertools import accumulate

import pytest
from pyspark.sql import functions as F

from scoresheet.operators import lookup, pair_grid
from scoresheet.operators.compare import diff_results
from scoresheet.operators.ordering import (
    RowOrder,
    forward_fill,
    build_range_filter,
    group_offsets,
    with_global_row_number,
    with_running_total,
)
from scoresheet.operators.ranking import top_k_per_group
from scoresheet.operators.tiers import label_tiers, standard_tiers
from tests.support import assert_same_rows, make_df, settings


@pytest.fixture(
    params=[10**3, 10**7, 2**62 - 1],
    ids=["two chunks", "many chunks", "a chunk per row"],
)
def groups(request):
    rng = random.Random(request.param)
    return {
        name: [
            (position, rng.choice([None] * 9 + [position % 100]))
            for position in sorted(
                rng.sample(range(-request.param, request.param), size)
            )
        ]
        for name, size in (("hot", 400), ("small", 5), ("single", 1))
    }


@pytest.fixture
def rows(spark, groups):
    records = [
        (name, *row) for name, group_rows in groups.items() for row in group_rows
    ]
    return make_df(spark, "name string, place bigint, value int", records[::-1])


def test_running_total(groups, rows):
    totals_df = with_running_total(
        rows, RowOrder.by_position("place", "name"), "total", F.zeroifnull("value")
    )
    expected = [
        (name, *row, total)
        for name, group_rows in groups.items()
        for row, total in zip(
            group_rows, accumulate(value or 0 for _, value in group_rows)
        )
    ]
    assert_same_rows(totals_df, expected)


def test_forward_fill(groups, rows):
    filled_df = forward_fill(
        rows, RowOrder.by_position("place", "name"), earlier=F.col("value")
    )
    expected = [
        (
            name,
            *row,
            [None, *(value for _, value in group_rows[:i] if value is not None)][-1],
        )
        for name, group_rows in groups.items()
        for i, row in enumerate(group_rows)
    ]
    assert_same_rows(filled_df, expected)


def test_salted_top_k(groups, rows):
    top_k_df = top_k_per_group(rows, ["name"], ["place"], 7, spread_by=F.col("place"))
    assert_same_rows(
        top_k_df,
        [
            (name, *row, rank)
            for name, group_rows in groups.items()
            for rank, row in enumerate(group_rows[:7], 1)
        ],
    )


def test_group_offsets_and_global_row_number_by_string_key(spark):
    sizes = make_df(spark, "id bigint, size int", [(2**50, 1), (-3, 4), (7, 0), (8, 2)])
    assert_same_rows(
        group_offsets(sizes, "id", "size"), [(-3, 0), (7, 4), (8, 4), (2**50, 6)]
    )
    names = make_df(spark, "name string", [("b",), ("",), ("a",)])
    assert_same_rows(
        with_global_row_number(names, "name", "number"), [("", 1), ("a", 2), ("b", 3)]
    )


def test_tier_intervals_are_half_open(spark):
    labels = {
        700: "Beginner",
        800: "Novice",
        2400: "Master",
        9900: "Master",
        9999: None,
        -100: None,
        None: None,
    }
    brackets = make_df(spark, "bracket int", [(bracket,) for bracket in labels])
    assert_same_rows(
        label_tiers(brackets, standard_tiers(spark), "bracket"), labels.items()
    )


def test_diff_counts_duplicates_and_is_null_safe(spark):
    left = make_df(spark, "value int", [(1,), (1,), (1,), (None,), (2,)])
    right = make_df(spark, "value int", [(1,), (None,), (2,), (3,)])
    assert_same_rows(diff_results(left, right), [(1, "left", 2), (3, "right", 1)])


@pytest.mark.parametrize("schema", ["value bigint", "other int"])
def test_diff_raises_on_schema_mismatch(spark, schema):
    with pytest.raises(ValueError, match="cannot compare"):
        diff_results(make_df(spark, "value int", []), make_df(spark, schema, []))


def test_lookup_salts_hot_keys_when_too_large_to_broadcast(spark, monkeypatch):
    keys = ["hot"] * 600 + ["cold", "unknown", None]
    df = make_df(spark, "id int, key string", list(enumerate(keys)))
    lookup_df = make_df(spark, "key string, uses int", [("hot", 600), ("cold", 1)])
    assert lookup.LookupJoin.measure(lookup_df, "key", "uses").broadcast
    monkeypatch.setattr(lookup, "BROADCAST_BYTES", 100)
    strategy = lookup.LookupJoin.measure(lookup_df, "key", "uses")
    assert strategy == lookup.LookupJoin(broadcast=False, hot_keys=("hot",))
    expected = [
        (key, row_id, {"hot": 600, "cold": 1}.get(key))
        for row_id, key in enumerate(keys)
    ]
    assert_same_rows(strategy.join(df, lookup_df, "key"), expected)


@pytest.mark.parametrize(
    "value",
    [
        "map_from_arrays(sequence(1, 500), sequence(1, 500))",
        "array(struct(repeat('x', 5000)))",
        "cast(repeat('x', 5000) AS binary)",
    ],
)
def test_large_nested_values_are_not_broadcast(spark, monkeypatch, value):
    monkeypatch.setattr(lookup, "BROADCAST_BYTES", 100_000)
    assert lookup.fits_in_broadcast(
        spark.range(10).selectExpr("id", f"{value} AS value")
    )
    assert not lookup.fits_in_broadcast(
        spark.range(100).selectExpr("id", f"{value} AS value")
    )


def test_prepartitioned_rows_are_not_reshuffled(spark, capsys):
    df = spark.range(100).selectExpr("id", "id % 3 AS key")
    lookup_df = spark.range(2).selectExpr("id AS key", "7 AS value")
    strategy = lookup.LookupJoin(broadcast=False, hot_keys=(0,))
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": -1}):
        with strategy.laid_out(df, "key") as partitioned_df:
            joined = strategy.join(partitioned_df, lookup_df, "key")
            joined.explain()
            assert_same_rows(
                joined, [(n % 3, n, 7 if n % 3 < 2 else None) for n in range(100)]
            )
    assert capsys.readouterr().out.count("ENSURE_REQUIREMENTS") == 1


@pytest.mark.parametrize(("count", "blocks"), [(40, 1), (40, 3), (2, 4)])
def test_grid_joins_both_players_values_and_preserves_partitioning(
    spark, count, blocks
):
    grid = pair_grid.PairGrid(blocks)
    ratings = [(f"p{n}", 1500.0 + n) for n in range(count)]
    players = grid.seated(
        make_df(spark, "player string, elo double", ratings)
    ).collect()
    pairs = [(white, black) for white in players for black in players if white != black]
    seats = [(white.seat, black.seat) for white, black in pairs]
    values = [(None, 0.0), *((row.seat, row.elo) for row in reversed(players))]
    with grid.laid_out(
        make_df(spark, "white_seat bigint, black_seat bigint", seats)
    ) as tiles:
        joined = grid.join_sides(
            tiles, make_df(spark, "seat bigint, elo double", values), "elo", edge=0.5
        )
        assert_same_rows(
            joined,
            [
                (white.seat, black.seat, white.elo, black.elo, 0.5)
                for white, black in pairs
            ],
        )
        placement_cols = ("white_seat", "black_seat", F.spark_partition_id())
        assert_same_rows(joined.select(*placement_cols), tiles.select(*placement_cols))


@pytest.mark.parametrize(
    ("players", "pairs"), [(0, 0), (10**6, 10**10), (10**8, 10**8)]
)
def test_tile_and_block_sizes_are_bounded(spark, players, pairs):
    num_blocks = pair_grid.PairGrid.sized(spark, players, pairs).blocks
    assert pairs / num_blocks**2 <= pair_grid.TILE_PAIRS
    assert players / num_blocks <= pair_grid.BLOCK_PLAYERS


def test_range_filter_excludes_wide_gaps(spark):
    ids = [-(2**63), 7, *range(10**18, 10**18 + 50), 2**63 - 1]
    range_filter = build_range_filter(
        make_df(spark, "id bigint", [(n,) for n in ids]), "id"
    )
    candidates_df = make_df(
        spark, "id bigint", [(n,) for n in (*ids, -5, 10**9, 10**18 + 50)]
    )
    assert_same_rows(candidates_df.filter(range_filter), [(n,) for n in ids])
