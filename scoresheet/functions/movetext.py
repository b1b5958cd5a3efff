"""Parse PGN movetext: plies, their clock and evaluation comments, and the final result.

A comment runs from '{' to the next '}' or the end of the text, and delimits tokens like
whitespace. A ply, or half-move, is a token outside comments that starts with a letter. Moves
are not checked for legality. Repeated groups are possessive, so matching takes linear
time and constant stack space, regardless of game or comment length.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from scoresheet.functions.text import DECIMAL_PATTERN, last_match

_COMMENT = r"\{[^}]*\}?"
_LETTER = r"\p{Alpha}"
_REST_OF_TOKEN = r"[^ \t\n\x0B\f\r{]*"
_UP_TO_NEXT_PLY = rf"(?:(?!{_LETTER}){_REST_OF_TOKEN}\s*(?:{_COMMENT}\s*)?)*+"
_CLOCK = r"\d+:\d\d:\d\d"
_MOVE = rf"{_LETTER}{_REST_OF_TOKEN}(?<![!?])"


def strip_comments(movetext: Column) -> Column:
    """Replace each comment in ``movetext`` with a space."""
    return F.regexp_replace(movetext, _COMMENT, " ")


def strip_annotations(movetext: Column) -> Column:
    """Bare numbered moves: '1. e4 { x } 1... e5 1-0' becomes '1. e4 e5 1-0'."""
    return F.trim(
        F.regexp_replace(movetext, rf"(?:\s++|{_COMMENT}|(?<!\d)\d++\.\.\.)++", " ")
    )


def closing_token(movetext: Column) -> Column:
    """Return the last token outside comments (the result, in a complete game), or null if none."""
    # Fast path: no comment is open after the last '}', so search that suffix for a final token
    # preceded by whitespace. Scan the full text only in the rare case that there is none.
    suffix = F.substring_index(movetext, "}", -1)
    pattern = r"(?s)\A.*\s(\S+)"
    candidates = (suffix, F.concat(F.lit(" "), movetext))
    return F.coalesce(
        *(last_match(strip_comments(text), pattern) for text in candidates)
    )


def plies(movetext: Column) -> Column:
    """Extract an ordered array of both sides' moves, without trailing '!' and '?'."""
    return F.regexp_extract_all(movetext, F.lit(rf"\G{_UP_TO_NEXT_PLY}({_MOVE})"), 1)


def annotated_plies(movetext: Column) -> Column:
    """Extract an array of plies, each including all text up to the next ply."""
    pattern = rf"\G{_UP_TO_NEXT_PLY}({_LETTER}{_REST_OF_TOKEN}{_UP_TO_NEXT_PLY})"
    return F.regexp_extract_all(movetext, F.lit(pattern), 1)


def ply_move(annotated_ply: Column) -> Column:
    """Extract the move from an annotated ply, without trailing '!' and '?'."""
    return F.regexp_extract(annotated_ply, rf"\A{_MOVE}", 0)


def _extract_command_argument(
    annotated_ply: Column, name: str, arg_pattern: str
) -> Column:
    """Return the argument of the first complete ``[%name argument]`` in a ply's comments, or ''."""
    argument = F.regexp_extract(
        annotated_ply, rf"\{{[^{{}}]*?\[%{name}\s+({arg_pattern})\]", 1
    )
    return F.when(annotated_ply.contains(f"[%{name}"), argument).otherwise("")


def ply_clock(annotated_ply: Column) -> Column:
    """Return the first complete clock value (H:MM:SS) in a ply's comments, or ''."""
    return _extract_command_argument(annotated_ply, "clk", _CLOCK)


def ply_evaluation(annotated_ply: Column) -> Column:
    """Return the first decimal ``[%eval x]`` in a ply's comments in pawns, skipping mate scores."""
    return F.nullif(
        _extract_command_argument(annotated_ply, "eval", DECIMAL_PATTERN), F.lit("")
    ).cast("double")


def clocks(movetext: Column) -> Column:
    """Extract an array of the first clock in the comments directly after each ply ('' if none).

    Unlike ``ply_clock``, this stops at the first annotation glyph, move number or other token.
    """
    clock = rf"\[%clk\s+({_CLOCK})\]"
    before_clock = rf"\s*+(?:(?!\{{[^}}]*?{clock}){_COMMENT}\s*)*+"
    clock_comment = rf"\{{[^}}]*?{clock}[^}}]*\}}?"
    pattern = rf"\G{_UP_TO_NEXT_PLY}{_LETTER}{_REST_OF_TOKEN}{before_clock}(?:{clock_comment})?"
    return F.regexp_extract_all(movetext, F.lit(pattern), 2)


def clock_seconds(clock: Column) -> Column:
    """Convert an H:MM:SS clock value to seconds, returning null for ''."""
    hours = F.substring_index(clock, ":", 1).try_cast("int").cast("long")
    minutes, seconds = (F.substring(clock, start, 2).cast("int") for start in (-5, -2))
    return F.when(clock != "", (hours * 3600 + minutes * 60 + seconds).try_cast("int"))


def ply_side(ply: Column) -> Column:
    """Return 'white' or 'black' for a 1-based ply number."""
    return F.when(ply % 2 == 1, "white").otherwise("black")
