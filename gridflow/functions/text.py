"""Column expressions for tokenization, word matching and one-line summaries."""

import re
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    concat,
    concat_ws,
    greatest,
    lit,
    lower,
    regexp_extract_all,
    size,
    zip_with,
)

_WORD_CHAR_PATTERN = r"[\p{L}\p{N}_]"


def is_not_blank(text: Column) -> Column:
    """Check whether ``text`` contains any character other than Unicode whitespace."""
    return text.rlike(r"\P{IsWhite_Space}")


def tokens(text: Column, min_length: int = 1) -> Column:
    """Split ``text`` into lowercase tokens of Unicode letters, digits and underscores."""
    return regexp_extract_all(
        lower(text), lit(f"{_WORD_CHAR_PATTERN}{{{min_length},}}"), 0
    )


def contains_any_word(text: Column, words: Sequence[str]) -> Column:
    """Check whether ``text`` contains any of the lowercase ``words`` as a whole token."""
    alternation = "|".join(map(re.escape, words))
    return lower(text).rlike(
        f"(?<!{_WORD_CHAR_PATTERN})(?:{alternation})(?!{_WORD_CHAR_PATTERN})"
    )


def append_bigrams(words: Column) -> Column:
    """Return ``words`` followed by its bigrams, each joined with a space."""
    bigram_count = greatest(size(words) - 1, lit(0))
    bigrams = zip_with(
        F.slice(words, 1, bigram_count),
        F.slice(words, 2, bigram_count),
        lambda first, second: concat_ws(" ", first, second),
    )
    return concat(words, bigrams)


def format_summary_line(*parts: Column) -> Column:
    """Join the parts of a feed entry with a pipe delimiter. Nulls become empty strings."""
    return concat_ws(" | ", *(coalesce(part, lit("")) for part in parts))
