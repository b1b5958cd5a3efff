"""Schemas and readers for input tables, each a file or directory named ``<table>.parquet``."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

_GAME = (
    "game_id bigint, started_at timestamp, event_name string, white_player string, "
    "black_player string, white_elo int, black_elo int, white_rating_diff int, "
    "black_rating_diff int, result string, time_control string, eco string, opening string, "
    "termination string"
)

SCHEMAS = {
    "archive_files": "file_id bigint, file_name string, arrived_at timestamp, file_bytes binary",
    "pgn_lines": "archive_id bigint, line_pos bigint, raw_pgn_line string",
    "pgn_blocks": "block_id bigint, archive_id bigint, block_text string",
    "export_lines": "line_id bigint, csv_line string",
    "games": _GAME,
    "game_moves": "game_id bigint, movetext string",
    "game_feed": f"delivery_id bigint, received_at timestamp, {_GAME}",
    "skill_tiers": "tier_min int, tier_max int, tier_label string",
}

# By default, a file stream ignores files more than a week older than the newest one it has seen.
ANY_FILE_AGE = {"maxFileAge": "36500d"}
# Process a backlog in batches of this size to limit reprocessing after a failure.
BATCH_BYTES = 256 << 30


def load_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def create_local_table(
    spark: SparkSession, rows: Iterable[Sequence[object]], schema: str
) -> DataFrame:
    """Create a small local DataFrame that has size statistics and needs no Python worker."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    records = [dict(zip(arrow_schema.names, row)) for row in rows]
    return spark.createDataFrame(pa.Table.from_pylist(records, arrow_schema))


def stream_table(
    spark: SparkSession, data_dir: str, name: str, batch_bytes: int = BATCH_BYTES
) -> DataFrame:
    """Read a table as a file stream with its declared schema, oldest files first.

    Each micro-batch is capped at ``batch_bytes`` but always includes at least one file.
    """
    reader = spark.readStream.schema(SCHEMAS[name])
    reader = reader.options(**ANY_FILE_AGE, maxBytesPerTrigger=batch_bytes)
    # A file stream requires a directory or a glob. The braces turn the name into a glob, so
    # single-file tables can be streamed too.
    return reader.parquet(f"{data_dir}/{{{name}.parquet}}")
