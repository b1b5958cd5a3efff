"""Prevent repeated evaluation of expensive expressions."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def with_columns_no_pushdown(df: DataFrame, **columns: Column) -> DataFrame:
    """Add columns behind a predicate pushdown barrier so later filters do not recompute them.

    Catalyst pushes a filter below a projection by inlining the projected expressions, which
    would re-evaluate each regular expression once per condition. A single-row generator
    blocks the pushdown without breaking whole-stage code generation.
    """
    fields = F.struct(*(column.alias(name) for name, column in columns.items()))
    return df.select("*", F.inline(F.array(fields)))
