"""Assemble games from lines and parse them into the seven export fields.

Line input has the columns ``archive_id``, ``line_pos`` and ``raw_pgn_line``, in any row order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from scoresheet.functions.tags import (
    extract_complete_tag_value,
    slice_tag_value,
    is_game_start,
)
from scoresheet.functions.text import strip, strip_trailing_whitespace
from scoresheet.operators.ordering import RowOrder

# Tags to export. Each field name is the lowercased tag name.
EXPORT_TAGS = ("Event", "Site", "Date", "White", "Black", "Result")
EXPORT_HEADER = (*EXPORT_TAGS, "Moves")
EXPORT_FIELDS = tuple(name.lower() for name in EXPORT_HEADER)
# A game must fit in one row in one task. Larger games fail the job and are never truncated.
MAX_GAME_BYTES = 64 << 20


def line_order() -> RowOrder:
    """Return the ordering of lines within each archive."""
    return RowOrder.by_position("line_pos", "archive_id")


def as_archive_lines(file_lines: DataFrame) -> DataFrame:
    """Rename the columns of an archive scan's numbered lines to match the line input schema."""
    return file_lines.withColumnsRenamed(
        {"file_id": "archive_id", "line_number": "line_pos"}
    )


def split_records(games: DataFrame) -> DataFrame:
    """Replace ``game_text`` with ``header`` and ``movetext``, split at the first empty line."""
    # Append two LFs so that every game contains an empty line to split on.
    sections = F.split(F.concat("game_text", F.lit("\n\n")), "\n\n", 2)
    return (
        games.withColumn("_halves", sections)
        .withColumns(
            {"header": F.col("_halves")[0], "movetext": strip(F.col("_halves")[1])}
        )
        .drop("game_text", "_halves")
    )


def _record_fields() -> dict[str, Column]:
    fields = {
        tag.lower(): extract_complete_tag_value(F.col("header"), tag)
        for tag in EXPORT_TAGS
    }
    return {**fields, "moves": F.replace("movetext", F.lit("\n"), F.lit(" "))}


def extract_export_fields(records: DataFrame) -> DataFrame:
    """Replace ``header`` and ``movetext`` with ``EXPORT_FIELDS``, using '' for missing values."""
    return records.withColumns(_record_fields()).drop("header", "movetext")


def _concat_in_order(line: Column, separator: str) -> Column:
    """Build an aggregate that concatenates a game's non-null ``line`` values in file order."""
    indexed_line = F.when(line.isNotNull(), F.struct("line_pos", line.alias("text")))
    return F.array_join(F.sort_array(F.collect_list(indexed_line))["text"], separator)


def _last_in_order(value: Column) -> Column:
    """Build an aggregate for a game's last non-null ``value`` in file order, defaulting to ''."""
    return F.coalesce(
        F.max_by(value, F.when(value.isNotNull(), F.col("line_pos"))), F.lit("")
    )


def assign_game_numbers(lines: DataFrame) -> DataFrame:
    """Add the stripped ``line``, ``is_tag`` (null if blank), ``game_number`` and ``record_number``.

    ``game_number`` increments at an archive's first non-blank line and at each line starting with
    '[' that follows one that does not, so it requires neither empty lines nor Event tags.
    ``record_number`` increments at each Event line. Both are 0 before their first boundary.

    Lines are partitioned by chunk and numbered locally. A per-chunk summary, joined back once,
    supplies the number of preceding games and whether the chunk's first line starts a new one.
    """
    order = line_order()
    is_tag = F.col("is_tag")
    line_pos = F.col("line_pos")
    follows_tag = F.col("follows_tag")
    line = F.col("line")
    flagged_lines = (
        order.chunked(lines.select("archive_id", line_pos, "raw_pgn_line"))
        .withColumn("line", strip_trailing_whitespace(F.col("raw_pgn_line")))
        .withColumn("is_tag", F.when(line != "", line.startswith("[")))
        .withColumn("bytes", F.octet_length("raw_pgn_line") + 1)
        .withColumn("opens_record", is_game_start(F.col("raw_pgn_line")))
        .withColumn("follows_tag", F.last(is_tag, True).over(order.earlier_rows()))
        .withColumn("opens_game", is_tag & ~follows_tag)
    )
    non_blank_pos = F.when(is_tag.isNotNull(), line_pos)
    prev_ends_with_tag = F.last(F.max_by(is_tag, non_blank_pos), True).over(
        order.earlier_chunks()
    )
    starts_with_tag = F.min_by(is_tag, non_blank_pos)
    starts_new_game = F.when(
        prev_ends_with_tag.isNull(), starts_with_tag.isNotNull()
    ).otherwise(starts_with_tag & ~prev_ends_with_tag)
    chunk_stats = flagged_lines.groupBy(*order.chunk_keys).agg(
        F.sum("bytes").alias("bytes"),
        F.count_if("opens_game").alias("games"),
        F.count_if("opens_record").alias("records"),
        F.zeroifnull(starts_new_game.cast("int")).alias("opens"),
    )

    def sum_preceding_chunks(count: Column) -> Column:
        return F.zeroifnull(F.sum(count).over(order.earlier_chunks()))

    def offset_with_size_check(count_col: str) -> Column:
        game_window = Window.partitionBy("archive_id", f"{count_col}_before")
        continuation_bytes = F.sum(F.when(F.col(count_col) == 0, F.col("bytes"))).over(
            game_window
        )
        error_message = F.format_string(
            f"archive %s has a game of over {MAX_GAME_BYTES} bytes", "archive_id"
        )
        size_check = F.when(
            continuation_bytes > MAX_GAME_BYTES, F.raise_error(error_message)
        )
        return size_check.otherwise(F.col(f"{count_col}_before")).alias(
            f"{count_col}_before"
        )

    offsets = {
        "games_before": sum_preceding_chunks(F.col("games") + F.col("opens"))
        + F.col("opens"),
        "records_before": sum_preceding_chunks(F.col("records")),
    }
    chunk_stats = chunk_stats.withColumns(offsets).select(
        *order.chunk_keys,
        offset_with_size_check("games"),
        offset_with_size_check("records"),
    )
    window = order.earlier_rows().rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    return flagged_lines.join(chunk_stats, order.chunk_keys, "left").select(
        "archive_id",
        line_pos,
        "raw_pgn_line",
        line,
        is_tag,
        (F.col("games_before") + F.count_if("opens_game").over(window)).alias(
            "game_number"
        ),
        (F.col("records_before") + F.count_if("opens_record").over(window)).alias(
            "record_number"
        ),
    )


def _line_values() -> dict[str, Column]:
    """Map each of ``EXPORT_FIELDS`` to its value in an ``assign_game_numbers`` line, or null."""
    values = {tag.lower(): slice_tag_value(F.col("line"), tag) for tag in EXPORT_TAGS}
    return {**values, "moves": F.when(~F.col("is_tag"), F.col("line"))}


def _line_field_aggregates() -> list[Column]:
    """Build the aggregates that combine a game's ``_line_values`` into ``EXPORT_FIELDS``."""
    last_values = [
        _last_in_order(F.col(name)).alias(name) for name in EXPORT_FIELDS[:-1]
    ]
    return [*last_values, _concat_in_order(F.col("moves"), " ").alias("moves")]


def assemble_games(lines: DataFrame) -> DataFrame:
    """Aggregate ``EXPORT_FIELDS`` by ``archive_id`` and ``game_number`` (``assign_game_numbers``)."""
    line_values = assign_game_numbers(lines).withColumns(_line_values())
    has_export_field = F.coalesce(*EXPORT_FIELDS).isNotNull()
    games = line_values.filter(has_export_field).groupBy("archive_id", "game_number")
    # Only an archive's last game can lack moves, so dropping blank games leaves no numbering gaps.
    return games.agg(*_line_field_aggregates()).filter(F.concat(*EXPORT_FIELDS) != "")


def assemble_games_by_record_and_line(lines: DataFrame) -> DataFrame:
    """Return ``archive_id``, ``by_record`` and ``EXPORT_FIELDS`` under both numbering schemes.

    Rows with ``by_record`` set match ``extract_export_fields``; the rest match ``assemble_games``.
    """
    by_record = F.col("by_record")
    line_values = {
        name: F.when(~by_record, value) for name, value in _line_values().items()
    }
    group_number = F.when(by_record, F.col("record_number")).otherwise(
        F.col("game_number")
    )
    games = (
        assign_game_numbers(lines)
        .withColumn("by_record", F.explode(F.lit([True, False])))
        .withColumns(
            {**line_values, "game_text": F.when(by_record, F.col("raw_pgn_line"))}
        )
        .filter(
            (group_number > 0) & F.coalesce("game_text", *EXPORT_FIELDS).isNotNull()
        )
        .groupBy("archive_id", by_record, group_number)
        .agg(
            *_line_field_aggregates(),
            _concat_in_order(F.col("game_text"), "\n").alias("game_text"),
        )
        .filter(by_record | (F.concat(*EXPORT_FIELDS) != ""))
    )
    fields = (
        F.when(by_record, field).otherwise(F.col(name)).alias(name)
        for name, field in _record_fields().items()
    )
    return split_records(games).select("archive_id", by_record, *fields)
