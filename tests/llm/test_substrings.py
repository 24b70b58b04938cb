import random
from collections import Counter

import pytest

from gridflow.llm.substrings import DIFFERENCE_COVERS, remove_repeated_passages
from tests.llm.corpus import (
    documents,
    preserves_extra_columns,
    make_random_text,
    split_words,
)


def brute_force_substring_dedup(rows: list[tuple], window: int) -> list[tuple]:
    """Return each row's ID, remaining words and removed word count."""

    def get_ngrams(words: list[str]) -> list[tuple]:
        return [tuple(words[i : i + window]) for i in range(len(words) - window + 1)]

    min_doc_id = {}
    for doc_id, text in sorted(
        (row for row in rows if row[0] is not None), key=lambda r: -r[0]
    ):
        min_doc_id.update(dict.fromkeys(get_ngrams(split_words(text)), doc_id))
    results = []
    for doc_id, text in rows:
        words = split_words(text)
        starts = [
            i
            for i, ngram in enumerate(get_ngrams(words))
            if doc_id and min_doc_id[ngram] < doc_id
        ]
        removed_positions = {
            start + offset for start in starts for offset in range(window)
        }
        kept_words = tuple(
            word for i, word in enumerate(words) if i not in removed_positions
        )
        results.append((doc_id, kept_words, len(removed_positions)))
    return results


def assert_matches_brute_force(spark, rows: list[tuple], window: int) -> list:
    deduped_rows = remove_repeated_passages(documents(spark, rows), window).collect()
    actual = [
        (row.doc_id, tuple(split_words(row.text)), row.n_removed)
        for row in deduped_rows
    ]
    assert Counter(actual) == Counter(brute_force_substring_dedup(rows, window))
    return deduped_rows


def test_difference_covers_generate_every_residue():
    for period, cover in DIFFERENCE_COVERS.items():
        assert {(a - b) % period for a in cover for b in cover} == set(range(period))


def test_detects_full_window_at_every_alignment_and_ignores_shorter_matches(
    spark, many_partitions
):
    rng = random.Random(4)
    texts = []
    for first_offset in range(31):
        for length in (49, 50):
            passage = make_random_text(rng, length)
            texts += [
                f"{make_random_text(rng, offset)} {passage} {make_random_text(rng, rng.randrange(3))}"
                for offset in (first_offset, *range(31))
            ]

    assert_matches_brute_force(spark, list(enumerate(texts)), 50)


@pytest.mark.parametrize("window", [1, 12])
def test_matches_brute_force_with_overlapping_repeats_and_edge_cases(
    spark, many_partitions, window
):
    rng = random.Random(5)
    texts = [" ".join(rng.choices("ab", k=rng.randrange(60))) for _ in range(150)]
    texts += [texts[7]] * 80 + [
        "a b",
        "a b",
        "",
        " \n",
        None,
        None,
        "z " * 30_000,
        "z " * 29_000,
    ]
    rows = [
        *enumerate(texts),
        (None, texts[3]),
        (5, texts[5]),
        (90, texts[2]),
        (90, "é " * 20),
    ]

    assert preserves_extra_columns(assert_matches_brute_force(spark, rows, window))


def test_preserves_remaining_whitespace_and_reports_removed_spans(spark):
    rows = [(1, "a b c"), (2, " One\n\ntwo\ta  b\nc three\n"), (3, None)]

    first, second, third = sorted(
        remove_repeated_passages(documents(spark, rows), 3).collect()
    )

    assert (first.text, first.removed) == ("a b c", [])
    assert (second.text, second.removed) == (" One\n\ntwo\tthree\n", [(2, 5)])
    assert (third.text, third.n_removed) == (None, 0)


def test_empty_corpus_returns_no_rows(spark):
    assert remove_repeated_passages(documents(spark, [])).collect() == []
