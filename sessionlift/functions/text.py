"""String expressions for parsing numbers and booleans, grouping categories and building feature crosses."""

from __future__ import annotations

import operator
from collections.abc import Collection, Sequence
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F

# Placeholder for a missing category where a non-null string is required.
MISSING_TEXT = "nan"

_PLAIN_DIGITS_PATTERN = r"\A[0-9]{1,15}\z"
NUMBER_OR_BOOLEAN_PATTERN = (
    r"\A(?:[+-]?[0-9]++(?:\.[0-9]++)?(?:[eE][+-]?[0-9]++)?|true|false)\z"
)


class CategoryRule(NamedTuple):
    """Rule that maps a string containing one of ``texts`` (or equal to one, if ``whole``) to the category ``family``.

    If ``family`` is None, the matched string itself is used as the category.
    """

    texts: Sequence[str]
    family: str | None = None
    whole: bool = False


def quoted(name: str) -> str:
    """Quote a column name as a SQL identifier."""
    return "`" + name.replace("`", "``") + "`"


def literal(text: str) -> str:
    """Escape and quote a string as a SQL literal."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def string_array_literal(texts: Sequence[str]) -> Column:
    """Build an array literal from the given strings."""
    return F.expr(f"array({', '.join(map(literal, texts))})")


def is_plain_digits(text: Column) -> Column:
    """Check whether the string consists of 1 to 15 ASCII digits."""
    return text.rlike(_PLAIN_DIGITS_PATTERN)


def whole_number(text: Column) -> Column:
    """Parse a string of 1 to 15 ASCII digits as a bigint; return null for anything else."""
    return F.when(is_plain_digits(text), text).cast("long")


def flag(text: Column) -> Column:
    """Parse exactly ``true`` or ``false`` as a boolean; return null for anything else."""
    return F.when(text == "true", True).when(text == "false", False)


def parse_number_or_boolean(text: Column) -> Column:
    """Parse a decimal number as a double, with ``true`` as 1 and ``false`` as 0; return null for anything else."""
    return F.when(
        text.rlike(NUMBER_OR_BOOLEAN_PATTERN),
        F.coalesce(flag(text).cast("double"), text.try_cast("double")),
    )


def family(
    text: Column, rules: Sequence[CategoryRule], default: str = "others"
) -> Column:
    """Return the category from the first matching rule, or ``default`` if no rule matches."""
    cases = []
    for rule in rules:
        matches = (
            text.isin(*rule.texts) if rule.whole else contains_any(text, rule.texts)
        )
        cases.append(F.when(matches, text if rule.family is None else rule.family))
    return F.coalesce(*cases, F.lit(default))


def contains_any(text: Column, substrings: Collection[str]) -> Column:
    """Check whether the string contains any of the literal substrings."""
    return (
        reduce(operator.or_, map(text.contains, substrings))
        if substrings
        else F.lit(False)
    )


def cross_name(operands: Sequence[str]) -> str:
    """Return the column name of a feature cross, such as ``source_x_country``."""
    return "_x_".join(operands)


def cross_features(
    operands: Sequence[str], fill_null_cols: Collection[str] = ()
) -> Column:
    """Build a feature cross by concatenating the columns as strings, separated by ``_``.

    Nulls in ``fill_null_cols`` are replaced with :data:`MISSING_TEXT`. A null in any other column gives a null result.
    """
    exprs = {name: f"string({quoted(name)})" for name in operands}
    exprs |= {
        name: f"coalesce({exprs[name]}, '{MISSING_TEXT}')"
        for name in operands
        if name in fill_null_cols
    }
    return F.expr(" || '_' || ".join(exprs[name] for name in operands))
