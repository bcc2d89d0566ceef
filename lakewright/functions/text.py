"""Unicode-aware text expressions. Spark's built-in ``trim`` treats only U+0020 as whitespace."""

from pyspark.sql import Column
from pyspark.sql import functions as F

WHITESPACE = r"\p{IsWhite_Space}"
NON_WHITESPACE = r"\P{IsWhite_Space}"


def utf8_text(content: Column) -> Column:
    """Decode bytes as UTF-8, returning null if they are invalid."""
    return F.try_validate_utf8(content.cast("string"))


def empty_to_null(text: Column) -> Column:
    """Replace empty strings with null."""
    return F.nullif(text, F.lit(""))


def has_content(text: Column) -> Column:
    """Check whether the text contains a non-whitespace character."""
    return text.rlike(NON_WHITESPACE)


def strip(text: Column) -> Column:
    """Remove leading and trailing whitespace."""
    return F.regexp_replace(
        text, rf"\A{WHITESPACE}++|(?<!{WHITESPACE}){WHITESPACE}++\z", ""
    )


def normalize_space(text: Column) -> Column:
    """Strip the text and collapse each run of whitespace to one space. The regex skips single spaces."""
    return F.trim(
        F.regexp_replace(text, rf"{WHITESPACE}(?:{WHITESPACE}++|(?<! ))", " ")
    )


def words(text: Column) -> Column:
    """Lowercase the text and split it into words on whitespace."""
    return F.regexp_extract_all(F.lower(text), F.lit(f"{NON_WHITESPACE}+"), 0)


def remove_suffix(text: Column, suffix: str) -> Column:
    """Remove a literal suffix from the text, if present."""
    return F.when(
        text.endswith(suffix), F.left(text, F.length(text) - len(suffix))
    ).otherwise(text)


def escape_regex(text: str) -> str:
    """Escape text so that a regex matches it literally. The result is also safe inside a character class."""
    return "".join(rf"\x{{{ord(char):x}}}" for char in text)


def split_on_literal(text: Column, delimiter: str) -> Column:
    """Split the text on non-overlapping occurrences of a literal delimiter, from left to right."""
    return F.split(text, escape_regex(delimiter))


def percent_decode(text: Column) -> Column:
    """Decode percent escapes such as ``%20`` in a path, preserving plus signs."""
    return F.url_decode(F.replace(text, F.lit("+"), F.lit("%2B")))


def url_to_object_name(url: Column, max_length: int = 250) -> Column:
    """Convert a URL to a flat ``.txt`` object name with no scheme and only letters, numbers, ``_``, ``-`` and ``.``."""
    address = F.regexp_replace(url, r"\Ahttps?://", "")
    return F.concat(
        F.substring(F.regexp_replace(address, r"[^\p{L}\p{N}_.-]", "_"), 1, max_length),
        F.lit(".txt"),
    )
