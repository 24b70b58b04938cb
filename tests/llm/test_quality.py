import random
from collections import Counter

from pyspark.sql.functions import col, length, repeat, sha2

from gridflow.llm.quality import (
    apply_quality_rules,
    rank_rules,
    default_quality_rules,
    compute_text_metrics,
)
from tests.llm.corpus import (
    documents,
    preserves_extra_columns,
    make_random_text,
    uses_python_udf,
    split_words,
)


def measured(text: str | None) -> tuple[int, ...]:
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    repeated_positions = {
        i + n for i, gram in enumerate(trigrams) if counts[gram] > 1 for n in range(3)
    }
    n_symbols = sum(char in "#*$%&|<>" for char in text or "")
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def test_text_metrics_match_python_reference(spark):
    rng = random.Random(2)
    fragments = [
        "a",
        "b",
        "é😀",
        "#",
        "<",
        " ",
        " ",
        " ",
        "\n",
        "\t",
        "\r",
        "\v",
        " ",
        "\x1c",
    ]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(120))) for _ in range(300)]
    texts += [
        None,
        "",
        "a a a a",
        "a b",
        "x y z " * 40_000 + make_random_text(rng, 40_000),
    ]

    metrics_df = documents(spark, enumerate(texts)).select(
        "text", *compute_text_metrics(col("text")).values()
    )

    for text, *counts in metrics_df.collect():
        assert tuple(counts) == measured(text)


def test_each_rule_rejects_low_quality_text_and_keeps_prose(spark):
    rng = random.Random(3)
    failing_text_by_rule = {
        "too_short": make_random_text(rng, 49),
        "repeated_words": f"{make_random_text(rng, 5)} " * 20,
        "repeated_lines": make_random_text(rng, 80) + "\nhome" * 5,
        "symbols": make_random_text(rng, 80).replace(" ", "# "),
        "word_length": " ".join(
            make_random_text(rng, 3).replace(" ", "") for _ in range(60)
        ),
        "few_letters": make_random_text(rng, 60).replace(" ", " 1234 "),
        "capitals": make_random_text(rng, 80).upper(),
        "cut_lines": "\n".join(f"{make_random_text(rng, 20)}..." for _ in range(4)),
        "placeholder": f"Lorem ipsum {make_random_text(rng, 80)}",
    }
    prose = make_random_text(rng, 50)
    rows = [(1, text, rule) for rule, text in failing_text_by_rule.items()]
    rows += [
        (2, None, "too_short"),
        (3, "", "too_short"),
        (None, prose, None),
        (4, prose, None),
    ] * 2
    result_df = apply_quality_rules(documents(spark, rows))

    results = result_df.collect()

    assert failing_text_by_rule.keys() == default_quality_rules().keys()
    assert len(results) == len(rows)
    assert all(
        (row.rejected_by, row.kept) == (row.source, row.source is None)
        for row in results
    )
    assert preserves_extra_columns(results)
    assert not uses_python_udf(result_df)


def test_ranks_cheap_and_selective_rules_first(spark):
    docs_df = documents(spark, [(doc_id, "word " * 20) for doc_id in range(200)])
    expensive_expr = length(sha2(repeat("text", 20_000), 512))
    rules = {
        "idle": col("doc_id") < 0,
        "costly": col("doc_id") + expensive_expr < 128 + 110,
        "cheap": col("doc_id") < 100,
    }

    ranked_rules = rank_rules(docs_df, rules)

    assert [(rule.name, rule.rejection_rate) for rule in ranked_rules] == [
        ("cheap", 0.5),
        ("costly", 0.55),
        ("idle", 0.0),
    ]


def test_empty_corpus_returns_no_rows(spark):
    assert apply_quality_rules(documents(spark, [])).collect() == []
