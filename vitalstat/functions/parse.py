"""Rules that read raw feed text into typed values.

Every rule is a plain Spark column expression, so it stays inside whole-stage
code generation and is pushed through projections by the optimizer. A rule
never raises on bad input: text that does not follow the rule gives null.

The rules are strict on purpose. Spark's own casts accept a few extra forms
(``'1d'`` or ``'0x1p3'`` as a double, a sign and up to seven digits in a year),
so each rule first checks the text's shape with a regular expression and only
then casts.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Shapes of accepted text, surrounding white space allowed (the casts trim
# it). ``\z`` anchors at the very end, so a trailing line break never slips
# through the way it does with ``$``. Checking the shape with one anchored
# match and leaving the trimming to the cast is much cheaper than rewriting
# every value first.
DATE_SHAPE = r"(?s)\A\s*[0-9]{4}(-[0-9]{1,2}(-[0-9]{1,2}([T ].*)?)?)?\s*\z"
WHOLE_NUMBER_SHAPE = r"\A\s*[+-]?[0-9]+\s*\z"
# A decimal or exponent number, ``Inf``, ``Infinity`` or ``NaN``, each with an
# optional sign; letters in any case. Possessive quantifiers and groups that capture
# nothing keep the match short: it runs on 19 fields of every daily row.
NUMBER_SHAPE = (
    r"\A\s*+[+-]?+(?:(?:[0-9]++(?:\.[0-9]*+)?+|\.[0-9]++)(?:[eE][+-]?+[0-9]++)?+|(?i:inf(?:inity)?+|nan))\s*+\z"
)
THREE_CAPITALS_SHAPE = r"\A[A-Z]{3}\z"

# Leading and trailing white space (space, tab, line breaks, form feed).
_OUTER_WHITESPACE = r"^\s+|\s+$"


def as_column(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_whitespace(c: Column | str) -> Column:
    """Remove surrounding white space of any kind."""
    return F.regexp_replace(as_column(c), _OUTER_WHITESPACE, "")


def trim_spaces(c: Column | str) -> Column:
    """Remove leading and trailing U+0020 spaces only; other characters stay."""
    return F.trim(as_column(c))


def normalize_code(c: Column | str) -> Column:
    """Country code as stored: spaces trimmed, then upper-cased."""
    return F.upper(F.trim(as_column(c)))


def parse_date(c: Column | str) -> Column:
    """Read ``yyyy-M-d`` text, optionally followed by ``T`` or a space and
    anything, or ``yyyy-M`` or ``yyyy`` alone (first day implied).

    Surrounding white space is ignored. Impossible days (``2021-02-30``) and
    every other form (``2021/03/04``, ``04/03/2021``) give null.
    """
    text = as_column(c)
    return F.when(text.rlike(DATE_SHAPE), text.try_cast("date"))


def parse_bigint(c: Column | str) -> Column:
    """Whole-number text with an optional sign; ``'123.0'`` and ``'n/a'`` give null."""
    text = as_column(c)
    return F.when(text.rlike(WHOLE_NUMBER_SHAPE), text.try_cast("bigint"))


def parse_double(c: Column | str) -> Column:
    """Decimal or exponent text as a double, plus ``NaN``, ``Inf`` and
    ``Infinity`` in any case, each with an optional sign. Comma decimals
    (``'1,5'``) and type suffixes give null.

    Of texts with an accepted shape, the cast refuses only a NaN with a sign.
    """
    text = as_column(c)
    return F.when(text.rlike(NUMBER_SHAPE), F.coalesce(text.try_cast("double"), F.lit(float("nan"))))


def nan_if_unusual(columns: list[Column | str]) -> Column:
    """NaN where one of a row's texts has a character that plain decimal and exponent
    numbers lack, else null. One match covers all texts of the row."""
    return F.when(F.concat_ws(",", *map(as_column, columns)).rlike("[^-+.,0-9eE]"), F.lit(float("nan")))


def parse_checked_double(c: Column | str, unusual: Column | str) -> Column:
    """``parse_double`` of a text that ``nan_if_unusual`` covers, given its result.

    Only unusual rows need the shape of each text: of usual characters, the cast takes
    nothing but decimal and exponent numbers.
    """
    text, nan = as_column(c), as_column(unusual)
    return F.when(nan.isNull() | text.rlike(NUMBER_SHAPE), F.coalesce(text.try_cast("double"), nan))


def parse_int(c: Column | str) -> Column:
    """Whole-number text, white space ignored, as a 32-bit integer."""
    text = as_column(c)
    return F.when(text.rlike(WHOLE_NUMBER_SHAPE), text.try_cast("int"))


def parse_boolean_word(c: Column | str) -> Column:
    """``'true'`` or ``'false'`` in any case; anything else gives null."""
    word = F.lower(as_column(c))
    return F.when(word == "true", F.lit(True)).when(word == "false", F.lit(False))


def parse_iso_timestamp(c: Column | str) -> Column:
    """ISO-8601 text such as ``2020-05-01T10:11:12.345Z`` as a UTC instant."""
    text = strip_whitespace(c)
    shape = r"\A[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,9})?(Z|[+-][0-9]{2}:?[0-9]{2})\z"
    return F.when(
        text.rlike(shape),
        F.try_to_timestamp(
            F.regexp_replace(text, "Z$", "+00:00"),
            F.lit("yyyy-MM-dd'T'HH:mm:ss[.SSSSSSSSS][.SSSSSS][.SSS]XXX"),
        ),
    )


def is_three_capitals(c: Column | str) -> Column:
    """Exactly three ASCII capital letters, nothing before or after; null is false."""
    return F.coalesce(as_column(c).rlike(THREE_CAPITALS_SHAPE), F.lit(False))


def is_below_zero(c: Column | str) -> Column:
    """True for a value below zero; false for null, NaN, zero and ``-0.0``."""
    return F.coalesce(as_column(c) < 0, F.lit(False))


def is_number(c: Column | str) -> Column:
    """Neither null nor NaN."""
    col = as_column(c)
    return col.isNotNull() & ~F.isnan(col)


def number_or_null(c: Column | str) -> Column:
    """The value, or null when it is NaN; handy inside sums and averages."""
    col = as_column(c)
    return F.when(~F.isnan(col), col)


def finite_or_null(c: Column | str) -> Column:
    """The number, or null for NaN and infinity."""
    col = as_column(c)
    return F.when(~F.isnan(col) & (F.abs(col) < float("inf")), col)


def utc_date(ts: Column | str) -> Column:
    """Calendar date of an instant in UTC, whatever the session time zone."""
    seconds = F.unix_seconds(as_column(ts))
    return F.date_from_unix_date(F.floor(seconds / F.lit(86400)).cast("int"))
