"""Column expressions for text processing. Null text is treated as an empty string."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    coalesce,
    lit,
    regexp_extract_all,
    size,
    split,
    transform,
)

# In Java regexes, whitespace is the space and the ASCII controls from tab to carriage return.
WORD_PATTERN = r"\S+"


def matches(text: Column, pattern: str) -> Column:
    """Return all matches of ``pattern``, in order."""
    return regexp_extract_all(coalesce(text, lit("")), lit(pattern), 0)


def count_matches(text: Column, pattern: str) -> Column:
    return size(matches(text, pattern)).cast("long")


def words(text: Column) -> Column:
    """Split ``text`` into words on ASCII whitespace."""
    return matches(text, WORD_PATTERN)


def word_count(text: Column) -> Column:
    return count_matches(text, WORD_PATTERN)


def lines(text: Column) -> Column:
    return split(coalesce(text, lit("")), "\n")


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once and pass it to ``body``, to avoid recomputing it per array element."""
    return transform(array(value), body)[0]
