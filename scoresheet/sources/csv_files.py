"""Read and write ordered, minimally quoted CSV exports that round-trip exactly."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from scoresheet.functions.text import matches
from scoresheet.sources.storage import observe_metrics

# By default, Spark trims cells, escapes with backslashes, and quotes cells that
# are empty or start with '#'.
_WRITE_OPTIONS = {
    "header": "true",
    "escape": '"',
    "emptyValue": "",
    "comment": "\n",
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}
_CELL_PATTERN = r'(?:"(?:[^"]++|"")*+"|[^",]*+)'


def write_csv(
    df: DataFrame,
    path: str,
    order: Sequence[str],
    columns: Sequence[Column | str] | None = None,
) -> int:
    """Write ``df`` as CSV, overwriting existing output, and return the row count.

    Each part file has a header line. Read in file name order, rows are sorted by ``order``, or
    keep their input order if it is empty. Only cells with a comma, quote or line break are quoted.
    """
    ordered_df = (df.orderBy(*order) if order else df).select(*(columns or df.columns))
    observed_df, observation = observe_metrics(ordered_df, written=F.count(F.lit(1)))
    observed_df.write.mode("overwrite").options(**_WRITE_OPTIONS).csv(path)
    return observation.get["written"]


def read_csv(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read the output of ``write_csv``. Empty string cells are read as '', not null."""
    df = spark.read.csv(
        path, schema, header=True, escape='"', multiLine=True, mode="FAILFAST"
    )
    return df.fillna("")


def has_cell_count(line: Column, count: int) -> Column:
    """Check that ``line`` has ``count`` cells, each fully quoted or free of quotes and commas."""
    return matches(line, ",".join([_CELL_PATTERN] * count))


def split_raw_cells(line: Column) -> Column:
    """Split a well-formed CSV line into an array of cells, preserving quotes."""
    return F.regexp_extract_all(
        F.concat(F.lit(","), line), F.lit(f",({_CELL_PATTERN})"), 1
    )


def unquote(cell: Column) -> Column:
    """Strip a raw cell's enclosing quotes, if any, and unescape doubled quotes."""
    unescaped = F.replace(
        cell.substr(F.lit(2), F.length(cell) - 2), F.lit('""'), F.lit('"')
    )
    return F.when(cell.startswith('"'), unescaped).otherwise(cell)
