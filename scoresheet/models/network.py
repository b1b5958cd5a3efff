"""Player graph analysis: connected components of pairings and PageRank on the win graph."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from scoresheet.functions.outcomes import is_decisive
from scoresheet.operators.components import connected_components
from scoresheet.operators.lookup import LookupJoin
from scoresheet.operators.players import (
    value_for_side,
    aggregate_player_pairings,
    pairings,
    explode_sides,
)
from scoresheet.sources.storage import ScratchTables, shuffle_cleanup, materialize
from scoresheet.sources.tables import load_table

DAMPING = 0.85
PAGERANK_ITERATIONS = 20
_CHECKPOINT_INTERVAL = 5
_HUB_NODE = ""


def find_player_pools(games: DataFrame) -> DataFrame:
    """Return each player's pool (connected component) with its player and game counts.

    A pool is identified by the player name that sorts first.
    """
    with ScratchTables(games.sparkSession) as scratch:
        pairs = scratch.save(pairings(games))
        components = connected_components(
            pairs.select("white_player", "black_player"), scratch
        )
        members = materialize(
            aggregate_player_pairings(pairs).join(
                components.toDF("player", "component"), "player"
            )
        )
    pools = members.groupBy("component").agg(
        F.min("player").alias("pool"),
        F.count("*").alias("pool_players"),
        F.shiftright(F.sum("games"), 1).alias("pool_games"),
    )
    lookup = LookupJoin.measure(pools, "component", "pool_players")
    return lookup.join(members.select("player", "component"), pools, "component").drop(
        "component"
    )


def _player_node_id(name: Column) -> Column:
    """Build a node id from a player name, prefixed to avoid colliding with ``_HUB_NODE``."""
    return F.concat(F.lit("@"), name)


def _build_transition_edges(
    matchups: DataFrame, players: DataFrame, num_players: int, lookup: LookupJoin
) -> DataFrame:
    """Build edges weighted by the ``share`` of rank that each ``node`` sends to each ``target``.

    Unbeaten players are dangling nodes, whose rank is distributed evenly to all players. To avoid
    an edge from each of them to every player, an extra hub node mirrors their incoming edges. It
    therefore holds their total rank, which it redistributes.
    """
    loss_edges = lookup.join(
        matchups.filter(F.col("lost") > 0), players, "node"
    ).select(
        "node",
        F.col("opponent").alias("target"),
        (F.col("lost") / F.col("losses")).alias("share"),
    )
    edges = loss_edges.union(
        players.select(F.lit(_HUB_NODE), "node", F.lit(1 / num_players))
    )
    targets = players.select(F.col("node").alias("target"), "losses")
    target_and_hub = F.array("target", F.lit(_HUB_NODE))
    target_only = F.array("target")
    return (
        lookup.join(edges, targets, "target")
        .withColumn(
            "target",
            F.explode(
                F.when(F.col("losses") == 0, target_and_hub).otherwise(target_only)
            ),
        )
        .groupBy("node", "target")
        .agg(F.sum("share").alias("share"))
    )


def win_graph_rank(
    games: DataFrame, passes: int = PAGERANK_ITERATIONS, damping: float = DAMPING
) -> DataFrame:
    """Compute PageRank on a graph with one loser-to-winner edge per decisive game."""
    white_wins = F.col("white_points").cast("long")
    num_games = F.col("games")
    wins = value_for_side(white_wins, num_games - white_wins)
    with ScratchTables(games.sparkSession) as scratch:
        pairs = scratch.save(pairings(games.filter(is_decisive(F.col("result")))))
        matchups = explode_sides(pairs).select(
            _player_node_id(F.col("player")).alias("node"),
            _player_node_id(
                value_for_side(F.col("black_player"), F.col("white_player"))
            ).alias("opponent"),
            wins.alias("won"),
            (num_games - wins).alias("lost"),
        )
        players, metrics = scratch.save_measuring(
            matchups.groupBy("node").agg(
                F.sum("won").alias("wins"),
                F.sum("lost").alias("losses"),
                F.count("*").alias("pairings"),
            ),
            players=F.greatest(F.count("node"), F.lit(1)),
            unbeaten=F.count_if(F.col("losses") == 0),
        )
        base_lookup = LookupJoin.measure(players, "node", "pairings")
        lookup = LookupJoin(base_lookup.broadcast, (*base_lookup.hot_keys, _HUB_NODE))
        edges = scratch.save(
            _build_transition_edges(matchups, players, metrics["players"], lookup)
        )
        uniform_rank = (
            F.when(F.col("node") == _HUB_NODE, metrics["unbeaten"]).otherwise(1)
            / metrics["players"]
        )
        incoming_rank = F.zeroifnull(F.sum(F.col("prestige") * F.col("share")))
        ranks = (
            edges.select("node")
            .union(players.select("node"))
            .distinct()
            .withColumn("prestige", uniform_rank)
        )
        iteration_lookup = LookupJoin.for_passes(players, "node", "pairings", _HUB_NODE)
        with iteration_lookup.laid_out(edges, "node") as edges_by_node, shuffle_cleanup(
            games.sparkSession
        ):
            for iteration in range(1, passes + 1):
                ranks = (
                    iteration_lookup.join(edges_by_node, ranks, "node")
                    .select(F.col("target").alias("node"), "prestige", "share")
                    .groupBy("node")
                    .agg(
                        ((1 - damping) * uniform_rank + damping * incoming_rank).alias(
                            "prestige"
                        )
                    )
                )
                if iteration % _CHECKPOINT_INTERVAL == 0 or iteration == passes:
                    ranks = scratch.save(ranks)
        player_name = F.substr("node", F.lit(2)).alias("player")
        return materialize(
            players.join(ranks, "node").select(
                player_name, "wins", "losses", "prestige"
            )
        )


def run_player_pools(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pools of players connected by games. Ratings are only comparable within a pool."""
    return find_player_pools(load_table(spark, data_dir, "games"))


def run_win_graph_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank players with PageRank, giving more weight to wins over highly ranked opponents."""
    return win_graph_rank(load_table(spark, data_dir, "games"))
