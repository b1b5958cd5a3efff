"""Read uncompressed archives with Spark's text source and file splits, without Python workers.

``files`` is a DataFrame with ``file_id``, ``path`` and ``size_bytes`` columns.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from scoresheet.functions.tags import GAME_START, is_game_start
from scoresheet.functions.text import remove_replacement_chars, normalize_line_endings
from scoresheet.operators.lookup import join_lookup, fits_in_broadcast
from scoresheet.sources.storage import materialize

# File names that the text source would skip, or treat as compressed regardless of content.
_UNSUPPORTED_NAME_PATTERN = r"(?i)^_|:|\.(bz2|deflate|gz|gzip|lz4|snappy|zst|zstd)$"


def is_text_source_compatible() -> Column:
    """Return whether Spark's text source can read a file as is, given its detected format."""
    return (
        ~F.col("compressed")
        & ~F.col("blank")
        & ~F.col("file_name").rlike(_UNSUPPORTED_NAME_PATTERN)
    )


def _escaped_paths(files: DataFrame) -> list[str]:
    """Collect the file paths, escaping glob metacharacters."""
    return [
        re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", row.path)
        for row in files.select("path").collect()
    ]


def _read(files: DataFrame, separator: str | None = None) -> DataFrame:
    """Read ``file_path``, ``split`` and ``text`` per line or ``separator``-delimited record."""
    return files.sparkSession.read.text(
        _escaped_paths(files), lineSep=separator
    ).select(
        "_metadata.file_path",
        F.col("_metadata.file_block_start").alias("split"),
        F.make_valid_utf8("value").alias("text"),
    )


def _file_metadata_by_path(files: DataFrame) -> DataFrame:
    """Return ``file_id`` and ``size_bytes`` keyed by the ``file_path`` that Spark scans report."""
    listing = files.sparkSession.read.load(_escaped_paths(files), "binaryFile")
    metadata = files.select("path", "file_id", "size_bytes")
    return (
        listing.select("path", "_metadata.file_path")
        .join(metadata, "path")
        .drop("path")
    )


def _with_record_numbers(
    records: DataFrame, files: DataFrame, first_number: Column
) -> DataFrame:
    """Add ``file_id`` and ``number``, which starts at ``first_number`` in each file.

    Generated row IDs are consecutive within a split. An initial scan computes each split's first
    ID and record offset, which avoids shuffling the text itself.
    """
    keys = ["file_path", "split"]
    row_id = F.col("place")
    indexed = records.withColumn("place", F.monotonically_increasing_id())
    file_window = Window.partitionBy("file_path").orderBy("split")
    offset = F.sum(F.count(row_id)).over(file_window) - F.count(row_id)
    splits = indexed.groupBy(*keys).agg(
        F.min(row_id).alias("low"),
        F.max(row_id).alias("high"),
        (F.first(F.min_by(first_number, row_id)).over(file_window) + offset).alias(
            "from_number"
        ),
    )
    splits = materialize(splits.join(_file_metadata_by_path(files), "file_path"))
    indexed = indexed.join(
        F.broadcast(splits) if fits_in_broadcast(splits) else splits, keys, "left"
    )
    min_id = F.col("low")
    error = F.raise_error(F.lit("a file or its splits changed between scans"))
    number = F.when(
        row_id.between(min_id, F.col("high")), row_id - min_id + F.col("from_number")
    )
    is_first = (F.col("split") == 0) & (row_id == min_id)
    return indexed.withColumns(
        {"number": number.otherwise(error), "is_first": is_first}
    )


def unordered_lines(files: DataFrame) -> DataFrame:
    """Read lines with the same output as ``Archives.unordered_lines``."""
    df = join_lookup(_read(files), _file_metadata_by_path(files), "file_path")
    return df.select("file_id", "size_bytes", F.col("text").alias("raw_pgn_line"))


def lines(files: DataFrame, ignore_errors: bool) -> DataFrame:
    """Read numbered lines with the same output as ``Archives.lines``."""
    line = remove_replacement_chars(F.col("text")) if ignore_errors else F.col("text")
    return _with_record_numbers(_read(files), files, F.lit(1)).select(
        "file_id", F.col("number").alias("line_number"), line.alias("raw_pgn_line")
    )


def game_texts(files: DataFrame, ignore_errors: bool) -> DataFrame:
    """Read games like ``Archives.game_texts``, but a game may keep its trailing line ending."""
    text = F.col("text")
    normalized = (
        remove_replacement_chars(normalize_line_endings(text))
        if ignore_errors
        else normalize_line_endings(text)
    )
    # Split again to find games that follow a bare CR or an invalid byte.
    records = _read(files, f"\n{GAME_START}").select(
        "file_path",
        "split",
        F.explode(F.split(normalized, r"\n\[Event ")).alias("text"),
    )
    # Only a file's first record has no separator stripped. It is game 1, or a preamble numbered 0.
    game = F.when(F.col("is_first"), text).otherwise(F.concat(F.lit(GAME_START), text))
    return (
        _with_record_numbers(records, files, is_game_start(text).cast("int"))
        .filter(F.col("number") > 0)
        .select(
            "file_id", F.col("number").alias("game_number"), game.alias("game_text")
        )
    )
