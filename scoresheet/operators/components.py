"""Connected components by randomised contraction (Bögeholz, Brand and Todor, ICDE 2020)."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scoresheet.operators.lookup import LookupJoin
from scoresheet.sources.storage import ScratchTables

# Early iterations order nodes by name, contracting a star centred on its smallest node in one step.
_NAME_ORDERED_ITERATIONS = 3


def _min_neighbour_labels(edges: DataFrame, seed: int) -> DataFrame:
    """Label each ``node`` with the minimum of itself and its neighbours under a seeded ordering."""

    def sort_key(name: str) -> Column:
        priority = (
            F.lit(0)
            if seed < _NAME_ORDERED_ITERATIONS
            else F.xxhash64(F.lit(seed), name)
        )
        return F.struct(priority.alias("priority"), F.col(name).alias("name"))

    directions = [
        F.struct(F.col(src).alias("node"), F.col(dst).alias("neighbour"))
        for src, dst in ("ab", "ba")
    ]
    label = F.least(F.min(sort_key("neighbour")), sort_key("node"))["name"]
    directed_edges = edges.select(F.inline(F.array(*directions)))
    return directed_edges.groupBy("node").agg(
        label.alias("label"), F.count("*").alias("degree")
    )


def _normalize_edges(edges: DataFrame, src: str, dst: str) -> DataFrame:
    """Return deduplicated undirected edges ``a``, ``b`` with self-loops removed."""
    canonical_edges = edges.select(
        F.least(src, dst).alias("a"), F.greatest(src, dst).alias("b")
    )
    return canonical_edges.filter(F.col("a") != F.col("b")).distinct()


def connected_components(edges: DataFrame, scratch: ScratchTables) -> DataFrame:
    """Return the ``component`` of each ``node`` in a two-column edge list, ignoring self-loops.

    Each iteration labels every node with its own ID or a neighbour's, then merges nodes that share
    a label. This removes a constant fraction of the nodes regardless of topology, so even a long
    chain needs only O(log n) iterations, each over less data than the last.
    The component ID is an arbitrary node from that component.
    """
    edges = scratch.save(_normalize_edges(edges, *edges.columns))
    levels = []
    lookup = LookupJoin(broadcast=False)
    has_edges = True
    while has_edges:
        labels = scratch.save(_min_neighbour_labels(edges, seed=len(levels)))
        lookup = lookup.narrowed(labels, "node", "degree")
        labels = labels.drop("degree")
        levels.append((labels, lookup))
        for endpoint in "ab":
            edges = lookup.join(
                edges, labels.toDF(endpoint, f"{endpoint}_label"), endpoint
            )
        edges, metrics = scratch.save_measuring(
            _normalize_edges(edges, "a_label", "b_label"), edges=F.count("a")
        )
        has_edges = metrics["edges"] > 0

    components = levels.pop()[0].toDF("node", "component")
    for labels, lookup in reversed(levels):
        lookup = lookup.narrowed(labels.groupBy("label").count(), "label", "count")
        joined_df = lookup.join(labels, components.toDF("label", "component"), "label")
        components = joined_df.select(
            "node", F.coalesce("component", "label").alias("component")
        )
    return components
