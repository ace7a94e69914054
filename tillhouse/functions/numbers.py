"""Numeric parsing for raw strings. Malformed, non-finite and out-of-range values become null."""

from __future__ import annotations

import math
from collections.abc import Mapping
from typing import Literal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, coalesce, lit, regexp_replace, replace, when

from tillhouse.functions.text import recode

NumberType = Literal["int", "bigint", "float", "double"]

# A plain cast is too permissive: it accepts "NaN", "5d", "0x1p3" and control characters as padding.
# It is also slow on invalid input, as each failure throws an exception, so validate with these patterns first.
_INTEGER_PATTERN = r"\A\s*+[+-]?+[0-9]++\s*+\z"
_DECIMAL_PATTERN = (
    r"\A\s*+[+-]?+(?:[0-9]++\.?+[0-9]*+|\.[0-9]++)(?:[eE][+-]?+[0-9]++)?+\s*+\z"
)
# Fast path for the common case: values too short to overflow are parsed only once.
_PLAIN_DECIMAL_PATTERN = r"\A[0-9]{1,30}+(?:\.[0-9]*+)?+\z"
_INT_LIMIT = 2**31
_BIGINT_LIMIT = 2.0**63


def _parse_integer(text: Column, kind: NumberType) -> Column:
    number = text.try_cast("bigint")
    if kind == "int":
        number = when(
            (number >= -_INT_LIMIT) & (number < _INT_LIMIT), number.cast("int")
        )
    return when(text.rlike(_INTEGER_PATTERN), number)


def _parse_decimal(text: Column, kind: NumberType) -> Column:
    number = text.try_cast(kind)
    finite_number = when(F.abs(number) < math.inf, number)
    return when(text.rlike(_PLAIN_DECIMAL_PATTERN), number).when(
        text.rlike(_DECIMAL_PATTERN), finite_number
    )


def parse_number(
    text: Column,
    kind: NumberType,
    *,
    strip: str = "",
    decimal: str = ".",
    words: Mapping[str, int] | None = None,
) -> Column:
    """Parse ASCII digits with an optional sign, surrounding whitespace and, for decimals, an exponent.

    ``words`` maps exact matches such as "Two" to numbers, every occurrence of ``strip`` (a unit or
    currency symbol) is removed, and ``decimal`` is accepted as a decimal separator in addition to ".".
    """
    if words:
        text = recode(text, {word: str(number) for word, number in words.items()})
    if strip:
        text = replace(text, lit(strip))
    if decimal != ".":
        text = replace(text, lit(decimal), lit("."))
    return (
        _parse_integer(text, kind)
        if kind in ("int", "bigint")
        else _parse_decimal(text, kind)
    )


def extract_number(text: Column) -> Column:
    """Keep only digits, decimal points and minus signs and parse them as a double: "VAT 3" gives 3.0."""
    return parse_number(regexp_replace(text, r"[^0-9.\-]", ""), "double")


def magnitude(
    number: Column, *, kind: NumberType = "bigint", default: int | None = None
) -> Column:
    """Return the absolute value of a 32-bit integer, or ``default`` if it is null or overflows ``kind``."""
    abs_value = F.abs(number.cast("bigint")).try_cast(kind)
    return abs_value if default is None else coalesce(abs_value, lit(default))


def round_up(number: Column) -> Column:
    """Round a double towards positive infinity; return null where a plain ``ceil`` would clamp to 64 bits."""
    return when((number >= -_BIGINT_LIMIT) & (number < _BIGINT_LIMIT), ceil(number))
