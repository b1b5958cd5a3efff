"""Ordered window calculations that scale to groups of any size.

A standard window processes an entire group, such as an archive or a bot's games, in one task.
These operators split each group into ordered chunks and run the window within each chunk. One
aggregate row per chunk then carries over the state from preceding chunks.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from scoresheet.sources.storage import materialize

CHUNK_BITS = 20
_CHUNK = "_chunk"


@dataclass(frozen=True, eq=False)
class RowOrder:
    """A row ordering, partitioned by ``keys`` and sorted by ``columns``, all of them non-null.

    ``chunk`` must be non-decreasing in that order, and should assign a bounded number of rows to
    each chunk.
    """

    keys: tuple[str, ...]
    columns: tuple[str, ...]
    chunk: Column

    @classmethod
    def by_position(cls, position_col: str, *keys: str) -> RowOrder:
        """Order by an integer column unique within its group, so a chunk has at most 2**20 rows."""
        return cls(
            keys,
            (position_col,),
            F.shiftright(F.col(position_col).cast("long"), CHUNK_BITS),
        )

    @property
    def chunk_keys(self) -> list[str]:
        """The columns that identify a chunk."""
        return [*self.keys, _CHUNK]

    def chunked(self, df: DataFrame) -> DataFrame:
        """Add the chunk ID column if missing. Operators chained on the result share one shuffle."""
        return df if _CHUNK in df.columns else df.withColumn(_CHUNK, self.chunk)

    def earlier_rows(self) -> WindowSpec:
        """Return a window over the preceding rows in the same chunk."""
        window = Window.partitionBy(*self.chunk_keys).orderBy(*self.columns)
        return window.rowsBetween(Window.unboundedPreceding, -1)

    def earlier_chunks(self) -> WindowSpec:
        """Return a window over the preceding chunk aggregates in the same group."""
        window = Window.partitionBy(*self.keys).orderBy(_CHUNK)
        return window.rowsBetween(Window.unboundedPreceding, -1)


def with_running_total(
    df: DataFrame, order: RowOrder, name: str, value: Column
) -> DataFrame:
    """Add column ``name`` with the inclusive running total of an integer or boolean ``value``."""
    chunked_df = order.chunked(df).withColumn(name, value.cast("long"))
    chunk_offsets = chunked_df.groupBy(*order.chunk_keys).agg(
        F.sum(F.sum(name)).over(order.earlier_chunks()).alias("_carried")
    )
    preceding_sum = F.zeroifnull("_carried") + F.zeroifnull(
        F.sum(name).over(order.earlier_rows())
    )
    totals = chunked_df.join(chunk_offsets, order.chunk_keys, "left").withColumn(
        name, preceding_sum + F.col(name)
    )
    return totals.select(*df.columns, name)


def forward_fill(df: DataFrame, order: RowOrder, **values: Column) -> DataFrame:
    """Add a column per named expression with its last non-null value before the current row."""
    chunked_df = order.chunked(df).withColumns(values)
    sort_key = F.struct(*order.columns)
    last_values = {
        name: F.max_by(name, F.when(F.col(name).isNotNull(), sort_key))
        for name in values
    }
    carryover_df = chunked_df.groupBy(*order.chunk_keys).agg(
        *(
            F.last(last_values[name], True)
            .over(order.earlier_chunks())
            .alias(f"_{name}")
            for name in values
        )
    )
    filled_columns = [
        F.coalesce(F.last(name, True).over(order.earlier_rows()), f"_{name}").alias(
            name
        )
        for name in values
    ]
    return chunked_df.join(carryover_df, order.chunk_keys, "left").select(
        *df.columns, *filled_columns
    )


def with_row_number(df: DataFrame, order: RowOrder, name: str) -> DataFrame:
    """Add column ``name`` with consecutive 1-based row numbers within each group."""
    return with_running_total(df, order, name, F.lit(1))


def with_global_row_number(df: DataFrame, sort_col: str, name: str) -> DataFrame:
    """Add column ``name`` with global 1-based row numbers, ordered by a column of any type."""
    # Generated IDs follow the sort order, but are only stable once materialized.
    indexed_df = materialize(
        df.orderBy(sort_col).withColumn("_place", F.monotonically_increasing_id())
    )
    return with_row_number(indexed_df, RowOrder.by_position("_place"), name).drop(
        "_place"
    )


def group_offsets(sizes: DataFrame, group_col: str, size_col: str) -> DataFrame:
    """Return each group's ``offset``: the total size of all groups with a smaller integer ID."""
    totals = with_running_total(
        sizes, RowOrder.by_position(group_col), "_through", F.col(size_col)
    )
    return totals.select(
        group_col, (F.col("_through") - F.col(size_col)).alias("offset")
    )


def build_range_filter(df: DataFrame, column: str, max_ranges: int = 64) -> Column:
    """Build a predicate of up to ``max_ranges`` ranges covering all values of an integer column.

    The ranges exclude the widest gaps, enabling data skipping on a table sorted by that column.
    """
    value = F.col(column)
    low, high = df.agg(F.min(value), F.max(value)).first()
    if low is None:
        return F.lit(False)
    bucket = F.floor(value / ((high - low) / (max_ranges - 1) + 1))
    ranges = df.groupBy(bucket).agg(F.min(value), F.max(value)).collect()
    return reduce(or_, (value.between(start, end) for _, start, end in sorted(ranges)))


def validate_limit(limit: int) -> None:
    """Raise ``ValueError`` if the row limit is negative."""
    if limit < 0:
        raise ValueError(f"the limit must not be negative, but is {limit}")
