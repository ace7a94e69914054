"""String cleaning and flag expressions. Nulls propagate unless documented otherwise."""

from __future__ import annotations

from collections.abc import Collection, Mapping
from typing import Literal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    initcap,
    lit,
    lower,
    regexp_replace,
    upper,
    when,
)

_CASE_FUNCTIONS = {"upper": upper, "lower": lower, "title": initcap}


def normalize(
    text: Column,
    *,
    trim: bool = False,
    case: Literal["upper", "lower", "title"] | None = None,
) -> Column:
    """Trim leading and trailing spaces (U+0020 only, not tabs), change the case, or both."""
    if trim:
        text = F.trim(text)
    return _CASE_FUNCTIONS[case](text) if case else text


def alnum_only(text: Column) -> Column:
    """Remove all characters except ASCII letters and digits."""
    return regexp_replace(text, "[^A-Za-z0-9]", "")


def digits_only(text: Column) -> Column:
    """Remove all characters except ASCII digits."""
    return regexp_replace(text, "[^0-9]", "")


def recode(value: Column, replacements: Mapping[str, str]) -> Column:
    """Replace values that match exactly. Other values pass through, and replacements do not chain."""
    recoded = value
    for old, new in replacements.items():
        recoded = when(value == old, new).otherwise(recoded)
    return recoded


def flag_in(value: Column, members: Collection[str]) -> Column:
    """Return 1 if the value is in ``members``, otherwise 0 (including for null)."""
    return coalesce(value.isin(*members), lit(False)).cast("int")


def flag_present(value: Column) -> Column:
    """Return 1 for any non-null value, including an empty string, otherwise 0."""
    return value.isNotNull().cast("int")
