"""Strict string parsing: values that are not valid for the target type become null instead of raising.

Spark's casts alone are too lenient for raw files. They accept ``1d`` as a number and ``2024`` as a date.
"""

import secrets
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DataType,
    DecimalType,
    FractionalType,
    IntegralType,
    StringType,
)

from lakewright.functions.numbers import finite_or_null
from lakewright.functions.text import empty_to_null

_NUMBER_PATTERN = (
    r"(?i)\A *[+-]?(?:(?:\d++\.?\d*|\.\d+)(?:e[+-]?\d+)?|inf|infinity) *\z"
)
_INTEGER_PATTERN = r"\A *[+-]?\d+ *\z"
_DATE_PATTERN = r"(?!0000)\d{4}-\d\d-\d\d"
_TIME_PATTERN = r"(?:[01]\d|2[0-3]):[0-5]\d:[0-5]\d"
_TIMESTAMP_PATTERN = rf"{_DATE_PATTERN}[ T]{_TIME_PATTERN}(?:\.\d{{1,6}}0*)?"
_TYPE_PATTERNS = {
    "boolean": "(?i)true|false",
    "date": _DATE_PATTERN,
    "timestamp_ntz": _TIMESTAMP_PATTERN,
    "timestamp": rf"{_TIMESTAMP_PATTERN}(?:Z|[+-]\d\d:\d\d)?",
}

# The JSON parser rejects field names over this many bytes, and the limit is not configurable. The pattern matches every
# string to keep quotes correctly paired, and its capture groups truncate a valid field name to 10,000 characters.
_MAX_FIELD_NAME_LENGTH = 50_000
_JSON_CHAR_PATTERN = r'(?:[^"\\\x00-\x1f]|\\["\\/bfnrt]|\\u\p{XDigit}{4})'
_STRING_OR_LONG_NAME = rf'("{_JSON_CHAR_PATTERN}{{10000}}+){_JSON_CHAR_PATTERN}++("\s*+:)|("(?:[^"\\]++|\\.)*+"?)'

# Accept standard JSON only, and lift the parser's limits on string length, number length and nesting depth.
_LENIENT_OPTIONS = "allowSingleQuotes", "allowNonNumericNumbers"
_LIMIT_OPTIONS = "maxStringLen", "maxNumLen", "maxNestingDepth"
_JSON_OPTIONS = dict.fromkeys(_LENIENT_OPTIONS, "false") | dict.fromkeys(
    _LIMIT_OPTIONS, str(2**31 - 1)
)


def parse_double(text: Column) -> Column:
    """Parse a number in decimal or scientific notation, or an infinity. Surrounding spaces are allowed."""
    return F.when(text.rlike(_NUMBER_PATTERN), text.try_cast("double"))


def parse_finite(text: Column) -> Column:
    """Parse a finite number. Surrounding spaces are allowed."""
    return finite_or_null(parse_double(text))


def parse_whole(text: Column, as_type: str = "bigint") -> Column:
    """Parse an integer within the range of ``as_type``. Surrounding spaces are allowed."""
    return F.when(text.rlike(_INTEGER_PATTERN), text.try_cast(as_type))


def parse_date(text: Column) -> Column:
    """Parse a valid calendar date in yyyy-MM-dd format."""
    return F.when(text.rlike(rf"\A{_DATE_PATTERN}\z"), text.try_cast("date"))


def parse_timestamp(text: Column) -> Column:
    """Parse a valid timestamp in yyyy-MM-dd HH:mm:ss format, without a time zone."""
    return F.when(
        text.rlike(rf"\A{_DATE_PATTERN} {_TIME_PATTERN}\z"),
        text.try_cast("timestamp_ntz"),
    )


_PARSERS: dict[str, Callable[[Column], Column]] = {
    "string": empty_to_null,
    "int": lambda text: parse_whole(text, "int"),
    "bigint": parse_whole,
    "double": parse_finite,
    "date": parse_date,
    "timestamp_ntz": parse_timestamp,
}


def parse_as(text: Column, type_name: str) -> Column:
    """Parse text as the named Spark type. Empty and unparseable values become null."""
    if type_name not in _PARSERS:
        raise ValueError(
            f"cannot parse text as {type_name}; choose from {', '.join(_PARSERS)}"
        )
    return _PARSERS[type_name](text)


def parse_lossless(text: Column, data_type: DataType) -> Column:
    """Parse text as ``data_type``, returning null if it is invalid or the cast would drop digits or a time of day."""
    if isinstance(data_type, StringType):
        return text
    if isinstance(data_type, IntegralType):
        pattern = _INTEGER_PATTERN
    elif isinstance(data_type, DecimalType):
        pattern = rf" *[+-]?(?=\.?\d)\d*+(?:\.\d{{0,{data_type.scale}}}0*)? *"
    elif isinstance(data_type, FractionalType):
        pattern = f"{_NUMBER_PATTERN}|nan"
    elif (pattern := _TYPE_PATTERNS.get(data_type.simpleString())) is None:
        raise ValueError(f"cannot parse text as {data_type.simpleString()}")
    return F.when(text.rlike(rf"\A(?:{pattern})\z"), text.try_cast(data_type))


def _truncate_long_field_names(text: Column) -> Column:
    truncated = F.regexp_replace(text, _STRING_OR_LONG_NAME, "$1$2$3")
    return F.when(F.octet_length(text) > _MAX_FIELD_NAME_LENGTH, truncated).otherwise(
        text
    )


def is_json(text: Column) -> Column:
    """Check whether the text is exactly one valid JSON value, of any size.

    Spark's parser stops after the first value and ignores trailing content. To detect that, the text is embedded both
    as an object field and as an array element, since only a single complete value is valid in both positions. The
    parser must skip both copies, without materializing them, to reach a final sentinel field. The sentinel is random,
    so the input cannot spoof it.
    """
    duplicated = F.array_join(
        F.array_repeat(_truncate_long_field_names(text), 2), ',"array":['
    )
    sentinel = secrets.token_hex(12)
    wrapped = F.concat(
        F.lit('{"member":'), duplicated, F.lit(f'],"last":"{sentinel}"}}')
    )
    return F.from_json(wrapped, "last string", _JSON_OPTIONS)["last"].eqNullSafe(
        sentinel
    )


def extract_json_fields(json_text: Column, schema: str) -> Column:
    """Extract the fields in ``schema`` from already validated JSON. Missing or mismatched fields are null.

    A non-string value in a string field is returned as JSON text, in which field names may be truncated to 10,000
    characters.
    """
    return F.from_json(_truncate_long_field_names(json_text), schema, _JSON_OPTIONS)


def parse_json(text: Column, schema: str) -> Column:
    """Parse valid JSON with ``extract_json_fields``, returning null for invalid JSON."""
    return F.when(is_json(text), extract_json_fields(text, schema))
