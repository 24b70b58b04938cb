"""Encode a string as a digit mask and a number, so aggregates can compare strings without a sort.

Strings with the same mask sort in the same order as their numbers. Timestamps in the same format
share a mask, regardless of the format.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_join,
    concat_ws,
    lit,
    lpad,
    regexp_replace,
    size,
    split,
    translate,
    try_validate_utf8,
    when,
    zip_with,
)

# Spark's maximum decimal precision.
_MAX_DIGITS = 38


def extract_digits(text: Column) -> Column:
    """Concatenate the digits of ``text`` into a single decimal.

    Return null if it has no digits, has too many, or is not valid UTF-8.
    """
    digits = regexp_replace(try_validate_utf8(text), "[^0-9]+", "")
    return digits.try_cast(f"decimal({_MAX_DIGITS},0)")


def mask_digits(text: Column, number: Column) -> Column:
    """Replace each digit in ``text`` with 0, unless ``number`` (from ``extract_digits``) is null."""
    return when(number.isNull(), text).otherwise(
        translate(text, "123456789", "000000000")
    )


def restore_digits(mask: Column, number: Column) -> Column:
    """Rebuild the original string from the outputs of ``mask_digits`` and ``extract_digits``."""
    separators = split(mask, "0")
    digits = split(lpad(number.cast("string"), size(separators) - 1, lit("0")), "")
    parts = zip_with(separators, digits, lambda sep, digit: concat_ws("", sep, digit))
    return when(number.isNull(), mask).otherwise(array_join(parts, ""))
