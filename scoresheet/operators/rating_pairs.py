"""Extract results and rating pairs directly from ordered lines, without assembling games.

Within an archive, the latest Result and WhiteElo are forward-filled until an Event line resets
them, and every BlackElo line completes a pair.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scoresheet.functions.outcomes import is_finished
from scoresheet.functions.ratings import average_elo
from scoresheet.functions.tags import is_quoted_tag_line, outer_value
from scoresheet.functions.text import as_natural, clean_line
from scoresheet.operators.ordering import forward_fill
from scoresheet.operators.projection import with_columns_no_pushdown
from scoresheet.operators.ranking import top_k_per_group
from scoresheet.operators.records import line_order

PAIR_COLUMNS = ("result", "white_elo", "black_elo", "average_elo")
_TAGS = ("Event", "Result", "WhiteElo", "BlackElo")
# Prefix allowed before a tag in strict mode: byte order marks, then whitespace.
_LINE_START = r"\n\uFEFF*+[^\S\n]*+"


def rating_tags(lines: DataFrame, strict: bool) -> DataFrame:
    """Return ``archive_id``, ``line_pos``, ``tag`` and ``value`` for lines that affect a pair.

    Strict mode first strips byte order marks and whitespace from each line.
    """
    line = F.col("raw_pgn_line")
    if strict:
        # Trailing whitespace follows the last quote, so it cannot affect the value.
        lines = with_columns_no_pushdown(
            lines, line=F.when(line.startswith("["), line).otherwise(clean_line(line))
        )
        line = F.col("line")
    tag = F.coalesce(*(F.when(is_quoted_tag_line(line, name), name) for name in _TAGS))
    value = F.when(is_quoted_tag_line(line, "Event"), "").otherwise(outer_value(line))
    return lines.filter(tag.isNotNull()).select(
        "archive_id", "line_pos", tag.alias("tag"), value.alias("value")
    )


def _tag_update(tag: str) -> Column:
    return F.when(F.col("tag").isin("Event", tag), F.col("value"))


def extract_rating_pairs(tags: DataFrame, strict: bool) -> DataFrame:
    """Return ``archive_id``, ``line_pos`` and ``PAIR_COLUMNS`` for lines that complete a pair.

    Both ratings must contain only digits. Strict mode requires a finished game; lenient mode
    accepts any non-empty result.
    """
    result = F.col("result")
    white_elo = F.col("white_elo")
    black_elo = F.col("black_elo")
    filled_tags = forward_fill(
        tags,
        line_order(),
        result=_tag_update("Result"),
        white_elo=_tag_update("WhiteElo"),
    )
    return (
        filled_tags.filter(
            (F.col("tag") == "BlackElo")
            & (is_finished(result) if strict else result != "")
        )
        .withColumns(
            {
                "white_elo": as_natural(white_elo),
                "black_elo": as_natural(F.col("value")),
            }
        )
        .filter(white_elo.isNotNull() & black_elo.isNotNull())
        .withColumn("average_elo", average_elo(white_elo, black_elo))
        .select("archive_id", "line_pos", *PAIR_COLUMNS)
    )


def extract_first_rating_pairs(segments: DataFrame, limit: int) -> DataFrame:
    """Return ``file_id``, ``game_number`` and ``PAIR_COLUMNS`` for each file's first strict pairs.

    An Event line resets the parser state, so each game in ``Archives.stretches`` is parsed
    independently in its partition. No lines are shuffled, and each task emits only its first pairs.
    """
    games = F.split(F.concat(F.lit("\n"), "text"), rf'{_LINE_START}\[Event "')
    tags = F.regexp_extract_all(
        "game", F.lit(rf'{_LINE_START}(\[(?:Result|WhiteElo|BlackElo) "[^\n]*)'), 1
    )

    def update_state(state: Column, line: Column) -> Column:
        result = state["result"]
        white_elo = state["white_elo"]
        value = outer_value(line)
        elo = as_natural(value)
        pair = F.struct(
            result.alias("result"), white_elo.alias("white_elo"), elo.alias("black_elo")
        )
        is_complete = is_finished(result) & white_elo.isNotNull() & elo.isNotNull()
        return (
            F.when(is_quoted_tag_line(line, "Result"), state.withField("result", value))
            .when(
                is_quoted_tag_line(line, "WhiteElo"), state.withField("white_elo", elo)
            )
            .when(
                (F.size(state["pairs"]) < limit) & is_complete,
                state.withField("pairs", F.array_append(state["pairs"], pair)),
            )
            .otherwise(state)
        )

    initial_state = F.struct(F.lit(None), F.lit(None), F.array()).cast(
        "struct<result: string, white_elo: int, "
        "pairs: array<struct<result: string, white_elo: int, black_elo: int>>>"
    )
    pairs = (
        segments.select(
            "file_id", "place", F.posexplode(games).alias("game_place", "game")
        )
        .select(
            "*",
            F.posexplode(F.aggregate(tags, initial_state, update_state)["pairs"]).alias(
                "at", "pair"
            ),
        )
        .select("file_id", "place", "game_place", "at", "pair.*")
        .withColumn("average_elo", average_elo(F.col("white_elo"), F.col("black_elo")))
    )
    order = ["place", "game_place", "at"]
    part_start = F.col("place.part_start")
    ranked = top_k_per_group(pairs, ["file_id"], order, limit, spread_by=part_start)
    return ranked.select(
        "file_id", F.col("rank").cast("long").alias("game_number"), *PAIR_COLUMNS
    )
