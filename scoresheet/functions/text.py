"""Text cleaning and numeric parsing. Malformed input returns null instead of raising an error."""

from pyspark.sql import Column
from pyspark.sql import functions as F

WHITESPACE = " \t\n\x0b\f\r"
BYTE_ORDER_MARK = "\ufeff"
REPLACEMENT_CHARACTER = "\ufffd"


def _bounded_uint_pattern(limit: int) -> str:
    """Build a regex for unsigned integers from 0 to ``limit``, allowing leading zeros."""
    digits = str(limit)
    shorter = rf"\d{{1,{len(digits) - 1}}}"
    smaller = [
        rf"{digits[:index]}[0-{int(digit) - 1}]\d{{{len(digits) - index - 1}}}"
        for index, digit in enumerate(digits)
        if digit != "0"
    ]
    return f"0*(?:{'|'.join([shorter, *smaller, digits])})"


INT32_PATTERN = (
    rf"(?:\+?{_bounded_uint_pattern(2**31 - 1)}|-{_bounded_uint_pattern(2**31)})"
)
DECIMAL_PATTERN = r"[+-]?\d+(?:\.\d+)?"


def matches(text: Column, pattern: str) -> Column:
    """Return whether ``text`` fully matches. Unlike ``$``, a trailing newline is not ignored."""
    return text.rlike(rf"\A(?:{pattern})\z")


def last_match(text: Column, pattern: str) -> Column:
    """Return the first capture group of the last match of ``pattern``, or null if none."""
    return F.try_element_at(F.regexp_extract_all(text, F.lit(pattern), 1), F.lit(-1))


def strip(text: Column) -> Column:
    """Strip leading and trailing whitespace. Spark's default ``trim`` removes only spaces."""
    return F.trim(text, F.lit(WHITESPACE))


def strip_trailing_whitespace(text: Column) -> Column:
    """Strip trailing whitespace from ``text``."""
    return F.rtrim(text, F.lit(WHITESPACE))


def clean_line(line: Column) -> Column:
    """Strip leading byte order marks, then leading and trailing whitespace."""
    return strip(F.ltrim(line, F.lit(BYTE_ORDER_MARK)))


def decode_utf8(data: Column) -> Column:
    """Decode bytes as UTF-8, replacing each maximal invalid sequence with U+FFFD."""
    return F.make_valid_utf8(data.cast("string"))


def remove_replacement_chars(text: Column) -> Column:
    """``text`` without U+FFFD, which amounts to ignoring the invalid bytes behind it."""
    return F.replace(text, F.lit(REPLACEMENT_CHARACTER), F.lit(""))


def normalize_line_endings(text: Column) -> Column:
    """Convert CRLF and lone CR line endings to LF."""
    return F.when(
        text.contains("\r"), F.regexp_replace(text, r"\r\n?", "\n")
    ).otherwise(text)


def as_integer(text: Column) -> Column:
    """Parse a 32-bit integer, allowing a sign and surrounding whitespace."""
    return F.when(matches(text, r"\s*[+-]?\d+\s*"), text.try_cast("int"))


def as_natural(text: Column) -> Column:
    """Parse a digits-only string as a 32-bit integer."""
    return F.when(matches(text, r"\d+"), text.try_cast("int"))


def as_decimal(text: Column) -> Column:
    """Parse a number as a double, allowing a sign, a fractional part and surrounding spaces."""
    return F.when(matches(text, f" *{DECIMAL_PATTERN} *"), text.try_cast("double"))
