"""Select the top rows per group without shuffling an entire group to one task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_NUM_SALT_BUCKETS = 64


def top_k_per_group(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column | str],
    k: int,
    rank_col: str = "rank",
    spread_by: Column | None = None,
) -> DataFrame:
    """Return the first ``k`` rows per group by ``order``, with a 1-based rank in ``rank_col``.

    For small ``k``, Spark keeps only ``k`` rows per group in each task before the shuffle, which
    is enough for aggregated input. For raw rows, pass ``spread_by`` to salt each group by that
    column across several tasks; only the top ``k`` per salt bucket reach the final ranking.
    """
    if spread_by is not None:
        salted = df.withColumn(
            "_salt", F.pmod(F.xxhash64(spread_by), F.lit(_NUM_SALT_BUCKETS))
        )
        df = top_k_per_group(salted, [*keys, "_salt"], order, k, rank_col).drop(
            "_salt", rank_col
        )
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return df.withColumn(rank_col, row_number).filter(F.col(rank_col) <= k)


def max_row_per_key(
    df: DataFrame, keys: Sequence[str], *order: Column | str
) -> DataFrame:
    """Return the last row by ``order`` per key. Partial aggregation reduces hot keys map-side."""
    value_cols = [name for name in df.columns if name not in keys]
    max_row = F.max_by(F.struct(*value_cols), F.struct(*order)).alias("_row")
    return df.groupBy(*keys).agg(max_row).select(*keys, "_row.*").select(*df.columns)
