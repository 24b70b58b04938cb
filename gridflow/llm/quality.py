"""Quality rules, applied as a short-circuit cascade ordered by rejection rate per unit of cost.

The ordering follows Hellerstein and Stonebraker, "Predicate migration" (1993). Rules are
built-in column expressions, so the corpus is evaluated in a single pass without a shuffle.
"""

import time
from collections.abc import Callable, Mapping
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    avg,
    coalesce,
    col,
    concat_ws,
    flatten,
    get,
    greatest,
    length,
    lit,
    octet_length,
    sequence,
    shiftleft,
    shiftright,
    size,
    sort_array,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
)

from gridflow.llm.text import WORD_PATTERN, count_matches, let, lines, word_count, words
from gridflow.session import cached

SYMBOL_PATTERN = r"[#*$%&|<>]"
SAMPLE_ROWS = 1_000

# Minimum rule cost, as a fraction of the baseline scan time. Timings below this are noise.
_MIN_RULE_COST = 0.05


@dataclass(frozen=True)
class RuleEstimate:
    """A rule's rejection rate and evaluation time in seconds, measured on a sample."""

    name: str
    rejection_rate: float
    seconds: float


def apply_quality_rules(
    docs: DataFrame,
    rules: Mapping[str, Column] | None = None,
    sample_rows: int = SAMPLE_ROWS,
    seed: int = 0,
) -> DataFrame:
    """Add a ``kept`` flag and ``rejected_by``, the name of the first rule to reject the document.

    ``rules`` maps names to predicates that are true for a bad document, and defaults to
    :func:`default_quality_rules`. A predicate that evaluates to null does not reject. The sample
    only determines the rule order, so ``kept`` is deterministic, whereas ``rejected_by`` may be any
    of the rules that a document fails. Each row is evaluated independently, regardless of its id.
    Null text is treated as empty and is therefore too short.
    """
    rules = default_quality_rules() if rules is None else rules
    rule_order = [
        estimate.name for estimate in rank_rules(docs, rules, sample_rows, seed)
    ]
    reasons = [when(rules[name], lit(name)) for name in rule_order]
    flagged_df = docs.withColumn(
        "rejected_by", coalesce(*reasons, lit(None).cast("string"))
    )
    return flagged_df.withColumn("kept", col("rejected_by").isNull())


def rank_rules(
    docs: DataFrame,
    rules: Mapping[str, Column],
    sample_rows: int = SAMPLE_ROWS,
    seed: int = 0,
) -> list[RuleEstimate]:
    """Rank rules by descending rejection rate per second, on up to ``sample_rows`` random rows."""
    fraction = sample_rows / max(docs.count(), 1)
    uniform_hash = xxhash64(lit(seed), "doc_id") / 2.0**64 + 0.5
    with cached(docs.filter(uniform_hash <= fraction).limit(sample_rows)) as sample_df:
        sample_df.count()
        baseline = _profile_rule(sample_df, "scan", octet_length("text") < 0).seconds
        profiles = [
            _profile_rule(sample_df, name, rule) for name, rule in rules.items()
        ]
    estimates = [
        replace(p, seconds=max(p.seconds - baseline, _MIN_RULE_COST * baseline))
        for p in profiles
    ]
    return sorted(
        estimates, key=lambda rule: (-rule.rejection_rate / rule.seconds, rule.seconds)
    )


def _profile_rule(sample_df: DataFrame, name: str, rule: Column) -> RuleEstimate:
    rate_df = sample_df.agg(avg(when(rule, 1).otherwise(0)))
    start_time = time.perf_counter()
    ((rejection_rate,),) = rate_df.collect()
    return RuleEstimate(name, rejection_rate or 0.0, time.perf_counter() - start_time)


def default_quality_rules(
    metrics: Mapping[str, Column] | None = None,
) -> dict[str, Column]:
    """Return rules that reject short, repetitive and non-prose text.

    Based on Rae et al., "Gopher" (2021). Each rule computes its own inputs, so expensive metrics
    are skipped once a document is rejected. If the results of :func:`compute_text_metrics` already
    exist as columns, pass those as ``metrics``.
    """
    text = col("text")
    metrics = metrics or compute_text_metrics(text)
    n_words = metrics["n_words"]
    word_chars = metrics["word_chars"]
    n_lines = size(_non_blank_lines(text))
    n_non_alpha_words = count_matches(text, r"(?<!\S)[^\s\p{L}]++(?!\S)")
    return {
        "too_short": n_words < 50,
        "repeated_words": 2 * metrics["n_repeat_words"] > n_words,
        "repeated_lines": metrics["n_dup_lines"] > 0.4 * n_lines,
        "symbols": metrics["n_symbols"] > 0.1 * n_words,
        "word_length": ~try_divide(word_chars, n_words).between(3, 10),
        "few_letters": n_non_alpha_words > 0.2 * n_words,
        "capitals": count_matches(text, r"\p{Lu}") > 0.25 * length(text),
        "cut_lines": count_matches(text, r"(?:\.\.\.|…)(?:\n|\z)") > 0.3 * n_lines,
        "placeholder": text.contains("orem ipsum"),
    }


def compute_text_metrics(text: Column) -> dict[str, Column]:
    """Count words, word characters, symbols, duplicate lines and words in repeated trigrams."""
    n_dup_lines = let(
        _non_blank_lines(text), lambda arr: size(arr) - size(array_distinct(arr))
    )
    return {
        "n_words": word_count(text),
        "word_chars": length(concat_ws("", words(text))).cast("long"),
        "n_symbols": count_matches(text, SYMBOL_PATTERN),
        "n_dup_lines": n_dup_lines.cast("long"),
        "n_repeat_words": let(words(text), _count_words_in_repeated_trigrams).cast(
            "long"
        ),
    }


def _non_blank_lines(text: Column) -> Column:
    return F.filter(lines(text), lambda line: line.rlike(WORD_PATTERN))


def _count_words_in_repeated_trigrams(tokens: Column) -> Column:
    """Count the words covered by a trigram that occurs more than once.

    Duplicates are found by sorting. Integers sort much faster than strings, so each trigram's hash
    and position are first packed into a long and sorted. Only trigrams with a duplicate hash are
    then sorted by their text.
    """

    def trigram_at(pos: Column) -> list[Column]:
        return [get(tokens, pos + offset) for offset in range(3)]

    def pack_hash(_: Column, pos: Column) -> Column:
        return shiftleft(F.hash(*trigram_at(pos)).cast("long"), 32) + pos

    def unpack_trigram(entry: Column) -> Column:
        pos = entry.bitwiseAND(2**32 - 1).cast("int")
        return struct(concat_ws(" ", *trigram_at(pos)).alias("words"), pos.alias("at"))

    starts = F.slice(tokens, 1, greatest(size(tokens) - 2, lit(0)))
    candidates = _keep_duplicate_entries(
        transform(starts, pack_hash), lambda entry: shiftright(entry, 32)
    )
    duplicates = _keep_duplicate_entries(
        transform(candidates, unpack_trigram), lambda entry: entry.words
    )
    covered = flatten(
        transform(duplicates, lambda entry: sequence(entry.at, entry.at + 2))
    )
    return size(array_distinct(covered))


def _keep_duplicate_entries(entries: Column, key: Callable[[Column], Column]) -> Column:
    """Return the entries whose ``key`` occurs more than once. Entries must sort by ``key`` first."""

    def keep_adjacent_duplicates(sorted_entries: Column) -> Column:
        return F.filter(
            sorted_entries,
            lambda entry, i: (key(entry) == key(get(sorted_entries, i - 1)))
            | (key(entry) == key(get(sorted_entries, i + 1))),
        )

    return let(sort_array(entries), keep_adjacent_duplicates)
