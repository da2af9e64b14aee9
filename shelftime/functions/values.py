"""Casts, masks and arithmetic on scalar columns. All of them run inside the JVM."""

import operator
from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, DataType, DoubleType, FloatType, StringType

# Placeholder for missing values in text, treated downstream as an ordinary category or token.
MISSING_TEXT = "nan"

INTEGER_PATTERN = r"[+-]?[0-9]++"
DECIMAL_PATTERN = r"[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?"


def nan_to_null(value: Column) -> Column:
    """Replace NaN with null so that aggregates and ``coalesce`` skip it."""
    return F.nanvl(value, F.lit(None))


def as_text(value: Column, data_type: DataType) -> Column:
    """Cast to a non-null string: 'nan' if missing, 'True' or 'False', or '38.0' for a double."""
    if isinstance(data_type, BooleanType):
        value = F.when(value, "True").when(~value, "False")
    elif isinstance(data_type, (DoubleType, FloatType)):
        value = F.when(~F.isnan(value), value.cast("string"))
    elif not isinstance(data_type, StringType):
        value = value.cast("string")
    return F.coalesce(value, F.lit(MISSING_TEXT))


def _is_decimal(text: Column) -> Column:
    return text.rlike(rf"^\s*+{DECIMAL_PATTERN}\s*+\z")


def numeric_parse_status(text: Column) -> Column:
    """Return 'missing' for null or empty text, 'ok' for an ASCII decimal, otherwise 'bad'."""
    is_missing = text.isNull() | (text == "")
    return F.when(is_missing, "missing").when(_is_decimal(text), "ok").otherwise("bad")


def to_number(text: Column, strict: bool = False) -> Column:
    """Parse an ASCII decimal. Malformed text returns null, or fails the job if ``strict``."""
    number = F.when(_is_decimal(text), text.try_cast("double"))
    if strict:
        return number.when(
            text != "", F.raise_error(F.format_string("Not a number: '%s'", text))
        )
    return number


def keep_if_matches(text: Column, patterns: Sequence[str]) -> Column:
    """Return the text if it is not blank and contains a match for any Java regex, else null."""
    has_match = reduce(
        operator.or_, (text.rlike(pattern) for pattern in patterns), F.lit(False)
    )
    return F.when(has_match & text.rlike(r"\S"), text)


def keep_if_numeric(text: Column) -> Column:
    """Return the text if it contains only Unicode numerals, else ''. Nulls are preserved."""
    return F.when(text.rlike(r"^\p{N}++\z"), text).when(text.isNotNull(), "")


def replace_values(value: Column, mapping: Mapping) -> Column:
    """Replace exact matches in one pass using a literal mapping; other values pass through."""
    if not mapping:
        return value
    replacements = F.create_map(
        *(F.lit(item) for pair in mapping.items() for item in pair)
    )
    return F.when(
        value.isin(*mapping), F.try_element_at(replacements, value)
    ).otherwise(value)


def row_product(*factors: Column) -> Column:
    """Multiply the factors, skipping null and NaN. Return 1 if none remain."""
    one = F.lit(1.0)
    return reduce(
        operator.mul, (F.coalesce(nan_to_null(factor), one) for factor in factors), one
    )


def log_plus_one(value: Column) -> Column:
    """Return ln(value + 1): negative infinity at -1, and null below -1 or for a missing value."""
    return F.when(value == -1, float("-inf")).otherwise(F.log1p(nan_to_null(value)))


def seeded_hash(seed: int, *keys: Column | str) -> Column:
    """Return a uniform 64-bit hash per key, independent of row order, partitioning and retries."""
    return F.xxhash64(F.lit(f"seed {seed}"), *keys)
