"""Join per-player values that change every iteration onto both sides of each pairing.

Players are hashed into blocks, and pairings are partitioned into tiles by (White's block, Black's
block). Tiles stay cached, so each iteration only shuffles two blocks of values to each tile.
Bots need no salting: there is one row per opponent and colour, and opponents span the blocks.
"""

from __future__ import annotations

import math
from contextlib import AbstractContextManager
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from scoresheet.sources.storage import cached

TILE_PAIRS = 1 << 20
BLOCK_PLAYERS = 1 << 19
# Approximate minimum tile size when shrinking tiles to use all available cores.
_SMALL_TILE_PAIRS = 1 << 16
_SIDES = ("white", "black")


@dataclass(frozen=True)
class PairGrid:
    """A ``blocks`` x ``blocks`` tile grid. ``seat`` encodes a player's block and offset in it."""

    blocks: int

    @classmethod
    def sized(cls, spark: SparkSession, num_players: int, num_pairs: int) -> PairGrid:
        """Size a grid for at most about ``TILE_PAIRS`` per tile and ``BLOCK_PLAYERS`` per block."""
        parallelism = min(
            spark.sparkContext.defaultParallelism, num_pairs / _SMALL_TILE_PAIRS
        )
        num_tiles = max(num_pairs / TILE_PAIRS, parallelism, 1)
        return cls(math.ceil(max(math.sqrt(num_tiles), num_players / BLOCK_PLAYERS)))

    def seated(self, players: DataFrame) -> DataFrame:
        """Assign each ``player`` a unique ``seat`` index, with contiguous offsets in each block."""
        block = F.pmod(F.xxhash64("player"), F.lit(self.blocks))
        offset = F.row_number().over(Window.partitionBy(block).orderBy("player")) - 1
        return players.withColumn("seat", offset.cast("long") * self.blocks + block)

    def laid_out(self, pairs: DataFrame) -> AbstractContextManager[DataFrame]:
        """Partition ``pairs`` by tile and cache them. Requires ``white_seat`` and ``black_seat``."""
        tile_id = self._tile(*(F.col(f"{side}_seat") % self.blocks for side in _SIDES))
        return cached(self._by_tile(pairs.withColumn("_tile", tile_id)))

    def join_sides(
        self,
        tiled_pairs: DataFrame,
        players: DataFrame,
        value_col: str,
        **constants: float,
    ) -> DataFrame:
        """Add ``white_<value_col>``, ``black_<value_col>`` and ``constants`` to ``laid_out`` pairs.

        ``players`` must contain every seat exactly once; null seats are ignored. Constants are
        joined in with the values, as literals would recompile the pairs' code every iteration.
        """
        sorted_values = F.sort_array(F.collect_list(F.struct("seat", value_col)))[
            value_col
        ]
        blocks = (
            players.filter(F.col("seat").isNotNull())
            .groupBy((F.col("seat") % self.blocks).alias("block"))
            .agg(sorted_values.alias("values"))
        )
        block = F.col("block")
        other_block = F.col("other")
        target_tiles = F.array(
            self._tile(block, other_block), self._tile(other_block, block)
        )
        replicated_blocks = blocks.withColumn(
            "other", F.explode(F.sequence(F.lit(0), F.lit(self.blocks - 1)))
        ).select("values", F.posexplode(target_tiles).alias("side", "_tile"))
        side_aggs = (
            F.first(F.when(F.col("side") == index, F.col("values")), True).alias(
                f"_{side}"
            )
            for index, side in enumerate(_SIDES)
        )
        tile_values = (
            self._by_tile(replicated_blocks)
            .groupBy("_tile")
            .agg(
                *side_aggs,
                *(F.first(F.lit(constants[name])).alias(name) for name in constants),
            )
        )
        side_values = (
            F.col(f"_{side}")[self._place(f"{side}_seat")].alias(f"{side}_{value_col}")
            for side in _SIDES
        )
        joined = tiled_pairs.join(tile_values.hint("shuffle_hash"), "_tile")
        return joined.select(
            *tiled_pairs.drop("_tile").columns, *side_values, *constants
        )

    def _place(self, seat_col: str) -> Column:
        return (F.col(seat_col) / self.blocks).cast("int")

    def _tile(self, white_block: Column, black_block: Column) -> Column:
        return (white_block * self.blocks + black_block).cast("int")

    def _by_tile(self, df: DataFrame) -> DataFrame:
        return df.repartitionById(self.blocks**2, "_tile")
