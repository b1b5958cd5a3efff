"""Partition hash buckets into bounded comparison tasks without enumerating candidate pairs.

Similar items share many buckets, so comparing per bucket would shuffle and compare the same items
repeatedly. Overlapping buckets are therefore merged into *cells*, and an item is sent once to each
of its few cells. A cell too large for one task is split into *tiles*.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F

from scoresheet.operators.components import connected_components
from scoresheet.operators.lookup import join_lookup
from scoresheet.sources.storage import ScratchTables, materialize

# Target number of items per tile side.
TILE_ITEMS = 1024


def cells(items: DataFrame) -> DataFrame:
    """Return ``id``, ``home`` and ``cells`` for items that share any of their ``buckets``.

    ``home`` is an item's largest bucket. Each bucket is assigned to the cell keyed by the most
    frequent ``home`` among its items, so two items that share a bucket also share a cell.
    """
    members = items.select("id", F.explode("buckets").alias("bucket"))
    shared_buckets = members.groupBy("bucket").count().filter(F.col("count") > 1)
    item_buckets = materialize(
        join_lookup(members, shared_buckets, "bucket", "inner")
        .groupBy("id")
        .agg(
            F.max(F.struct("count", "bucket")).alias("home"),
            F.collect_set("bucket").alias("buckets"),
        )
    )
    members = item_buckets.select("id", "home", F.explode("buckets").alias("bucket"))
    # Each home is at least as large as the bucket, so mode sees few distinct values in large ones.
    assigned_cell = F.mode("home", deterministic=True)["bucket"].alias("cell")
    return (
        join_lookup(
            members, members.groupBy("bucket").agg(assigned_cell), "bucket", "inner"
        )
        .groupBy("id", F.col("home.bucket").alias("home"))
        .agg(F.collect_set("cell").alias("cells"))
    )


def group_into_tiles(members: DataFrame) -> GroupedData:
    """Group rows into tiles so that each ``lead`` item is paired with every member of its cell.

    Expects columns ``cell``, ``id``, ``lead`` and ``load``, the fraction of a tile side that an
    item occupies. For each lead and each member of its cell, exactly one group has the lead marked
    ``left`` and the member marked ``right``.
    """
    lead, load = F.col("lead"), F.col("load")
    grid_sizes = members.groupBy("cell").agg(
        F.ceil(F.sum(load * lead.cast("int"))).alias("rows"),
        F.ceil(F.sum(load)).alias("columns"),
    )
    with_grid = join_lookup(members, grid_sizes.filter(F.col("columns") > 1), "cell")
    with_grid = with_grid.fillna(1, ["rows", "columns"]).filter(F.col("rows") > 0)
    item_row = F.pmod(F.xxhash64("id", F.lit("row")), "rows")
    item_col = F.pmod(F.xxhash64("id", F.lit("column")), "columns")

    def tile_key(row: Column, column: Column) -> Column:
        return F.struct(row.alias("row"), column.alias("column"))

    col_tiles = F.transform(
        F.sequence(F.lit(0), F.col("rows") - 1), lambda i: tile_key(i, item_col)
    )
    row_tiles = F.transform(
        F.sequence(F.lit(0), F.col("columns") - 1), lambda j: tile_key(item_row, j)
    )
    replicated = with_grid.select(
        "*",
        F.inline(
            F.when(lead, F.array_union(col_tiles, row_tiles)).otherwise(col_tiles)
        ),
    )
    side_flags = {
        "left": lead & (F.col("row") == item_row),
        "right": F.col("column") == item_col,
    }
    return replicated.withColumns(side_flags).groupBy("cell", "row", "column")


def local_connected_components(
    count: int, src: np.ndarray, dst: np.ndarray
) -> np.ndarray:
    """Label each of a tile's ``count`` nodes with the smallest node in its connected component."""
    parents = np.arange(count)
    while (unmerged := parents[src] != parents[dst]).any():
        src = parents[src[unmerged]]
        dst = parents[dst[unmerged]]
        np.minimum.at(parents, np.maximum(src, dst), np.minimum(src, dst))
        while (parents[parents] != parents).any():
            parents = parents[parents]
    return parents


def assign_component_ids(links: DataFrame) -> DataFrame:
    """Return ``id`` and ``component_id`` (the smallest reachable id) for each node in ``links``."""
    with ScratchTables(links.sparkSession) as scratch:
        components = materialize(connected_components(links, scratch))
    min_ids = components.groupBy("component").agg(F.min("node").alias("component_id"))
    labelled = join_lookup(components, min_ids, "component")
    return labelled.select(F.col("node").alias("id"), "component_id")
