"""Strict parsers for staged strings. Malformed dates and numbers become null.

Spark's built-in casts are too lenient for sensor data: they parse `7F` as 7, `2024-05` as a date and
`inf` as a number. Each parser therefore validates the format before casting.
"""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

# Tokens that represent a missing value in source CSV files; the same set that pandas uses by default.
NULL_TOKENS = (
    "",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
)

_DATE = r"\A *(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2} *\z"
# When input is limited to these characters, the casts accept only standard numeric notation. Searching
# for any other character is faster than matching the full grammar.
_NON_NUMERIC_CHAR = r"[^0-9.eE+\- ]"
_NON_INTEGER_CHAR = r"[^0-9+\- ]"


def quoted_name(name: str) -> str:
    """Quote `name` as a Spark identifier so that dots and spaces are treated literally."""
    return "`" + name.replace("`", "``") + "`"


def null_if_token(text: Column) -> Column:
    """Replace exact matches of `NULL_TOKENS` with null, leaving other values unchanged."""
    tokens = F.split(F.lit(",".join(NULL_TOKENS)), ",")
    return F.when(~F.array_contains(tokens, text), text)


def parse_date(text: Column) -> Column:
    """Parse a `yyyy-MM-dd` date in year 1 or later. Leading and trailing spaces are allowed."""
    return F.when(text.rlike(_DATE), text.try_cast("date"))


def parse_number(text: Column) -> Column:
    """Parse a finite double in decimal or scientific notation. Leading and trailing spaces are allowed."""
    number = F.when(~text.rlike(_NON_NUMERIC_CHAR), text.try_cast("double"))
    # Unlike a conditional on the parsed number, nullif evaluates the cast only once.
    return F.nullif(F.nullif(number, F.lit(math.inf)), F.lit(-math.inf))


def parse_whole_number(text: Column) -> Column:
    """Parse a 64-bit integer with no decimal point or exponent. Leading and trailing spaces are allowed."""
    return F.when(~text.rlike(_NON_INTEGER_CHAR), text.try_cast("bigint"))


def matches_any_word(text: Column, *words: str) -> Column:
    """Check whether the untrimmed text is one of `words`, ignoring ASCII case. Words are not regex-escaped."""
    return text.rlike(rf"\A(?i:{'|'.join(words)})\z")


def normalise_name(name: Column) -> Column:
    """Trim and lowercase a location name and collapse repeated spaces, so that variants compare equal."""
    return F.lower(F.regexp_replace(F.trim(name), " +", " "))
