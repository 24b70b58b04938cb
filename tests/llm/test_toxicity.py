import random

import pytest

from gridflow.llm.lexicon import FuzzyLexicon, max_edit_distance
from gridflow.llm.toxicity import fit_toxicity, score_toxicity
from tests.llm.corpus import (
    documents,
    mutate_text,
    preserves_extra_columns,
    make_random_text,
)

# These insults and the abusive sentences below are synthetic test data.
INSULTS = ("blockhead", "dimwit", "numbskull")


def levenshtein(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for char_a in a:
        prev_row, row = row, [row[0] + 1]
        for j, char_b in enumerate(b):
            row.append(
                min(row[-1] + 1, prev_row[j + 1] + 1, prev_row[j] + (char_a != char_b))
            )
    return row[-1]


def labels(spark, rows):
    return spark.createDataFrame(rows, "doc_id long, toxic int").coalesce(1)


def fit_toxicity_model(spark, clean: list[str], toxic: list[str]):
    label_rows = list(enumerate([0] * len(clean) + [1] * len(toxic)))
    return fit_toxicity(
        documents(spark, enumerate(clean + toxic)), labels(spark, label_rows)
    )


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(12)
    clean = [
        f"{make_random_text(rng, 80)} {rng.choice(['', 'blockheat'])}"
        for _ in range(300)
    ]
    toxic = [
        f"{make_random_text(rng, 80)} {' '.join(rng.choices(INSULTS, k=2))}"
        for _ in range(60)
    ]
    toxic += [f"{mutate_text(rng, toxic[0], 1)} dimwit" for _ in range(30)]
    texts = [*clean, *toxic, None, "unlabelled"]
    label_rows = [
        *enumerate([0] * len(clean) + [1] * len(toxic) + [0, None]),
        (None, 1),
        (0, 0),
    ]
    return fit_toxicity(documents(spark, enumerate(texts)), labels(spark, label_rows))


def test_fuzzy_lexicon_matches_brute_force_levenshtein():
    rng = random.Random(13)
    terms = sorted(
        {"".join(rng.choices("abcé", k=rng.randint(2, 9))) for _ in range(40)}
    )
    lexicon = FuzzyLexicon(terms)

    for _ in range(1_000):
        word = "".join(rng.choices("abcéx", [5, 5, 5, 5, 1], k=rng.randint(1, 10)))
        distances = [
            (levenshtein(word, term), index) for index, term in enumerate(terms)
        ]
        matches = [
            pair for pair in distances if pair[0] <= max_edit_distance(terms[pair[1]])
        ]
        assert lexicon.match(word) == min(matches, default=None)


def test_flags_misspelled_abuse_but_not_quotes_or_benign_words(spark, model):
    rng = random.Random(14)
    filler = make_random_text(rng, 60)
    abusive = [
        f"{filler} dimwit numbskull",
        f"{filler} you DIMW1T and bl0ckhead",
        f"{filler} you nmbskul, you dim*it",
        make_random_text(rng, 30_000) + " you dimwit" * 30,
    ]
    benign = [
        f'{filler} "you dimwit, you numbskull" stood on the wall',
        f"{filler}\n> dimwit blockhead\nplease stay polite",
        f"{filler} blockheat blockheat blockheat",
        filler,
        "",
        None,
    ]
    rows = [(1, text, "abusive") for text in abusive] + [
        (None, text, None) for text in benign
    ]

    scored = score_toxicity(documents(spark, rows * 2), model).collect()

    assert len(scored) == 2 * len(rows)
    assert [row.toxicity >= 0.5 for row in scored] == [
        row.source is not None for row in scored
    ]
    assert preserves_extra_columns(scored)


def test_near_duplicates_do_not_add_spurious_terms(model):
    assert sorted(model.terms) == sorted(INSULTS)


def test_near_duplicates_of_long_toxic_text_do_not_displace_terms(spark):
    rng = random.Random(15)
    clean = [make_random_text(rng, 80) for _ in range(300)]
    toxic = [
        f"{make_random_text(rng, 80)} {insult} {insult}" for insult in INSULTS * 20
    ]
    long_toxic_text = make_random_text(rng, 3_000) + " dimwit" * 20

    fitted_model = fit_toxicity_model(
        spark, clean, toxic + [mutate_text(rng, long_toxic_text, 1) for _ in range(150)]
    )

    assert sorted(fitted_model.terms) == sorted(INSULTS)
    unseen = [
        f"{make_random_text(rng, 80)} {word} {word}" for word in (*INSULTS, "friend")
    ]
    scored = (
        score_toxicity(documents(spark, enumerate(unseen)), fitted_model)
        .sort("doc_id")
        .collect()
    )
    assert [row.toxicity >= 0.5 for row in scored] == [True, True, True, False]


def test_learns_all_terms_of_large_lexicon(spark):
    rng = random.Random(16)
    # Synthetic numbered placeholders for insults.
    insults = [f"insult{n}" for n in range(1_200)]
    benign_words = make_random_text(rng, 100).split()
    clean = [" ".join(rng.sample(benign_words, 60)) for _ in range(1_500)]
    toxic = [
        " ".join(
            rng.sample(insults[start : start + 10] + rng.sample(benign_words, 5), 15)
        )
        for start in range(0, len(insults), 10)
        for _ in range(4)
    ]

    assert sorted(fit_toxicity_model(spark, clean, toxic).terms) == sorted(insults)


def test_model_without_training_data_predicts_non_toxic(spark):
    empty_df = documents(spark, [])

    empty_model = fit_toxicity(empty_df, labels(spark, []))

    assert score_toxicity(empty_df, empty_model).collect() == []
    assert (
        0
        < score_toxicity(documents(spark, [(1, "dimwit")]), empty_model)
        .first()
        .toxicity
        < 0.5
    )
