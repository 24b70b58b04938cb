import random
import re
import textwrap
from fractions import Fraction

import pytest

from gridflow.llm.licenses import match_templates, scan_licenses
from tests.llm.corpus import documents, preserves_extra_columns, uses_python_udf


@pytest.mark.parametrize("threshold", ["0.5", "0.7"])
def test_template_matches_equal_brute_force_join(spark, threshold):
    rng = random.Random(1)
    vocabulary = [f"w{index}" for index in range(24)]
    templates = {
        " ".join(rng.sample(vocabulary, size)): f"l{size}" for size in range(1, 13)
    }

    def make_block() -> str:
        return " ".join(
            rng.choices([*vocabulary, "other"], range(1, 26), k=rng.randrange(16))
        )

    rows = [(doc_id, "\n".join(make_block() for _ in range(4))) for doc_id in range(80)]

    matches = match_templates(
        documents(spark, rows), templates, float(threshold)
    ).collect()

    expected = [
        (doc_id, block_index, template, float(ratio))
        for doc_id, text in rows
        for block_index, line in enumerate(text.split("\n"))
        for template in templates
        for tokens in [set(template.split())]
        if (ratio := Fraction(len(tokens & set(line.split())), len(tokens)))
        >= Fraction(threshold)
    ]
    actual = [
        (row.document.doc_id, row.block, row.template, row.containment)
        for row in matches
    ]
    assert sorted(actual) == sorted(expected)


def test_labels_notices_and_phrases_in_edge_case_rows(spark):
    cases = [
        (1, "Intro.\nRELEASED under the\tMIT -- license.", ["mit"], [2]),
        (2, "Licensed under CC BY-NC 4.0.", ["cc-by-nc"], [2]),
        (
            3,
            "It is licensed under the GNU General Public License, version 3.",
            ["gpl-3"],
            [],
        ),
        (4, "Released under the BSD License.\nall my rights\nreserved", [], []),
        (5, "éunder the mit license, under the mİt license, cc by ncx", [], []),
        (
            6,
            "filler " * 50_000 + "cc_by\nnc apache license version 2",
            ["apache-2", "cc-by-nc"],
            [50_000, 50_003],
        ),
        (7, None, [], []),
        (8, "", [], []),
        (9, "All rights reserved.", ["all-rights-reserved"], []),
        (9, "All rights reserved.", ["all-rights-reserved"], []),
        (9, "Another text under the same id", [], []),
        (None, "all rights are reserved", ["all-rights-reserved"], []),
    ]
    scanned_df = scan_licenses(documents(spark, [case[:2] for case in cases]))

    rows = scanned_df.collect()

    actual = [
        (r.doc_id, r.text, r.labels, [phrase.word for phrase in r.phrases])
        for r in rows
    ]
    assert sorted(actual, key=repr) == sorted(cases, key=repr)
    for row in rows:
        assert row.score == bool(row.labels)
        assert row.n_words == len(re.findall(r"[^\W_]+", row.text or ""))
    assert preserves_extra_columns(rows)
    assert not uses_python_udf(scanned_df)


def test_hard_wrapped_notice_is_detected_once_at_any_width(spark):
    # The standard LGPL header. The other texts are synthetic test data.
    header = (
        "This library is free software; you can redistribute it and/or\n"
        "modify it under the terms of the GNU Lesser General Public\n"
        "License as published by the Free Software Foundation; either\n"
        "version 2.1 of the License, or (at your option) any later version."
    )
    cases = [(header, ["lgpl"])]
    for width in range(1, 100):
        lines = textwrap.wrap(header, width, break_long_words=False)
        cases.append(("\r\n * ".join(lines), ["lgpl"]))
    cases += [
        (
            "Creative Commons\nAttribution-\nShareAlike\n\n4.0 International",
            ["cc-by-sa"],
        ),
        (
            "All rights\nreserved. Text.\nAll\nrights reserved.",
            ["all-rights-reserved"] * 2,
        ),
        ("All guests are welcome.\nKnow your rights.\nThis table is reserved.", []),
    ]

    scanned_df = scan_licenses(documents(spark, enumerate(text for text, _ in cases)))

    rows = scanned_df.sort("doc_id").collect()
    assert [
        (row.text, [notice.label for notice in row.notices]) for row in rows
    ] == cases
    assert (rows[0].notices, rows[0].labels) == ([(1, "lgpl", 1.0)], ["lgpl"])


def test_empty_corpus_returns_no_rows(spark):
    assert scan_licenses(documents(spark, [])).collect() == []
