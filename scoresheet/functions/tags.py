"""Parse ``[Tag "Value"]`` pairs from single lines and from whole game headers.

All parsers agree on well-formed tags. They differ on malformed ones and edge cases such as a
value with an escaped quote, so each job states which parser it uses.
"""

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

from scoresheet.functions.text import INT32_PATTERN, last_match

GAME_START = "[Event "
TAG_NAME_PATTERN = r"\w+"


def is_game_start(text: Column) -> Column:
    """Return whether a line or block starts a game."""
    return text.startswith(GAME_START)


def is_tag_line(line: Column, tag: str) -> Column:
    """Return whether ``line`` is a ``tag`` line. The space stops White from matching WhiteElo."""
    return line.startswith(f"[{tag} ")


def is_quoted_tag_line(line: Column, tag: str) -> Column:
    """Return whether ``line`` is a ``tag`` line with one space and a quote after the name."""
    return line.startswith(f'[{tag} "')


def extract_tag_name(line: Column) -> Column:
    """Return the tag name in ``line``, or '' if it is not a tag line."""
    return F.regexp_extract(line, rf"\A\[({TAG_NAME_PATTERN}) ", 1)


def line_value(line: Column) -> Column:
    """Return the text from the first quote to the next quote or end of line, or '' if unquoted."""
    value = F.substring_index(F.substring_index(line, '"', 2), '"', -1)
    return F.when(line.contains('"'), value).otherwise("")


def outer_value(line: Column) -> Column:
    """Return all text between the first and last quotes, or '' if there are fewer than two."""
    return F.regexp_extract(line, r'(?s)"(.*)"', 1)


def slice_tag_value(line: Column, tag: str) -> Column:
    """Strip a quoted tag line's prefix and last two characters; return null for other lines."""
    prefix_len = len(f'[{tag} "')
    value = line.substr(F.lit(prefix_len + 1), F.length(line) - (prefix_len + 2))
    return F.when(is_quoted_tag_line(line, tag), value)


def _extract_after_first_quote(header: Column, tag: str, value_pattern: str) -> Column:
    # A literal prefix lets the regex engine skip ahead, which is several times faster than a
    # line anchor. Only the Event line has no preceding LF.
    text = F.concat(F.lit("\n"), header) if tag == "Event" else header
    return last_match(text, rf'\n\[{re.escape(tag)} [^"\n]*"{value_pattern}')


def header_value(header: Column, tag: str) -> Column:
    """Return the value on the last ``tag`` line with a quote, up to the next quote, or null."""
    return _extract_after_first_quote(header, tag, r'([^"\n]*)')


def header_integer(header: Column, tag: str) -> Column:
    """Return the last 32-bit integer value of ``tag``, so 1500 followed by '?' returns 1500."""
    padding = r"[^\S\n]*"
    value_pattern = rf'{padding}({INT32_PATTERN}){padding}(?![^"\n])'
    return _extract_after_first_quote(header, tag, value_pattern).cast("int")


def extract_complete_tag_value(header: Column, tag: str) -> Column:
    """Return the last quote-free value of a complete ``[tag "value"]`` at any position, or ''."""
    return F.coalesce(
        last_match(header, rf'\[{re.escape(tag)}\s+"([^"]*)"\]'), F.lit("")
    )


def extract_first_tag_value(game: Column, tag: str) -> Column:
    """Return the first quoted string on a game's first ``tag`` line after Event, or ''."""
    return F.regexp_extract(game, rf'\n\[{re.escape(tag)} (?:[^"\n]*"([^"\n]*)")?', 1)


def opening_family(opening: Column) -> Column:
    """Return the part of an Opening value before the first colon, with spaces trimmed."""
    return F.trim(F.substring_index(opening, ":", 1))


def is_unknown(value: Column) -> Column:
    """Return whether a tag value is null or a PGN placeholder for an unknown value."""
    return value.isNull() | value.isin("", "?")
