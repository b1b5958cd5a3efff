"""Row-level comparison of two DataFrames as multisets."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def diff_results(
    left: DataFrame, right: DataFrame, sides: tuple[str, str] = ("left", "right")
) -> DataFrame:
    """Return each distinct row whose count differs between the two DataFrames.

    ``side`` names the input with more copies and ``surplus`` is the difference. The comparison is
    null-safe. A single signed count covers both directions, so each input is scanned only once.
    Raises ``ValueError`` if the column names or types differ.
    """
    if left.dtypes != right.dtypes:
        raise ValueError(
            f"cannot compare results with schemas {left.dtypes} and {right.dtypes}"
        )
    signed_df = left.withColumn("_sign", F.lit(1)).union(
        right.withColumn("_sign", F.lit(-1))
    )
    return diff_signed(signed_df, "_sign", sides)


def diff_signed(df: DataFrame, sign_col: str, sides: tuple[str, str]) -> DataFrame:
    """Like ``diff_results``, for a union of both inputs marked 1 or -1 in ``sign_col``."""
    columns = df.drop(sign_col).columns
    count_diff = F.col("_balance")
    side = F.when(count_diff > 0, sides[0]).otherwise(sides[1])
    return (
        df.groupBy(*columns)
        .agg(F.sum(sign_col).alias("_balance"))
        .filter(count_diff != 0)
        .select(*columns, side.alias("side"), F.abs(count_diff).alias("surplus"))
    )
