"""Test the corpus jobs on full tables against brute-force results or held-out labels."""

import hashlib
import re
import zlib

import numpy as np
import pandas as pd
import pytest
from tokenizers import Tokenizer

from gridflow.llm import queries
from gridflow.llm.license_notices import LICENSE_PHRASES
from gridflow.llm.tokens import TOKEN_ID_DTYPE, resolve_tokenizer_path
from tests.llm import test_jaccard, test_lines, test_substrings
from tests.llm.corpus import split_words
from tests.llm.test_neighbours import measure_recall
from tests.llm.test_packing import assert_sequences_are_contiguous
from tests.llm.test_quality import measured
from tests.llm.test_sharding import assert_shards_balanced_and_contiguous


@pytest.fixture(scope="module")
def docs(small_data):
    return (
        pd.read_parquet(f"{small_data}/documents.parquet")
        .set_index("doc_id")
        .sort_index()
    )


@pytest.fixture(scope="module")
def labels(small_data):
    return pd.read_parquet(f"{small_data}/labels.parquet")


def test_license_scan(spark, small_data, docs):
    rows = sorted(queries.license_scan(spark, small_data).collect())

    for row, text in zip(rows, docs.text, strict=True):
        words = re.findall(
            r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", text.encode().lower().decode()
        )
        matches = {
            start: label
            for phrase, label in LICENSE_PHRASES.items()
            for phrase_words in [phrase.split()]
            for start in range(len(words))
            if words[start : start + len(phrase_words)] == phrase_words
        }
        bounds = min(matches, default=None), max(matches, default=None)
        assert row[1:6] == (
            len(words),
            len(matches),
            *bounds,
            ",".join(sorted({*matches.values()})),
        )
        assert set(matches.values()) <= set(row.labels.split(","))
        assert ("gpl-3" in row.labels) == ("General Public License, version 3" in text)


def test_quality_rules(spark, small_data, docs, labels):
    result_pdf = (
        queries.quality_rules(spark, small_data).toPandas().sort_values("doc_id")
    )

    assert list(result_pdf.iloc[:, 1:6].itertuples(index=False)) == list(
        map(measured, docs.text)
    )
    assert not (result_pdf.base_failed & result_pdf.kept).any()
    labelled_pdf = result_pdf[~result_pdf.base_failed].merge(labels)
    assert (labelled_pdf.kept == labelled_pdf.quality).mean() >= 0.99


def test_substring_dedup(spark, small_data, docs):
    expected = [
        (
            doc_id,
            len(words) + n_removed,
            n_removed,
            hashlib.sha256(" ".join(words).encode()).hexdigest(),
        )
        for doc_id, words, n_removed in test_substrings.brute_force_substring_dedup(
            list(docs.text.items()), 50
        )
    ]

    assert sorted(queries.substring_dedup(spark, small_data).collect()) == expected


def test_source_mix(spark, small_data, docs):
    mixed_pdf = queries.source_mix(spark, small_data).toPandas().join(docs, on="doc_id")

    by_source = mixed_pdf.groupby("source")
    assert list(mixed_pdf["size"]) == [
        len(split_words(text)) for text in mixed_pdf.text
    ]
    assert (mixed_pdf.taken <= 2 * mixed_pdf["size"]).all()
    assert by_source.target.first().sum() == pytest.approx(
        1.5 * mixed_pdf["size"].sum()
    )
    target_errors = (by_source.taken.sum() - by_source.target.first()).abs()
    assert (target_errors <= by_source["size"].max() / 2 + 1).all()


def test_line_dedup(spark, small_data, docs):
    cleaned_df = queries.line_dedup(spark, small_data).drop("n_lines")

    rows = list(docs[["text", "source"]].itertuples())
    assert sorted(cleaned_df.collect()) == test_lines.brute_force_line_removal(
        rows, 0.02, 3
    )


def test_jaccard_join(spark, small_data, docs):
    expected = test_jaccard.brute_force_clusters(list(docs.text.items()))

    assert sorted(queries.jaccard_join(spark, small_data).collect()) == expected


def test_nearest_neighbours(spark, small_data):
    embeddings_pdf = pd.read_parquet(f"{small_data}/embeddings.parquet").sort_values(
        "vec_id"
    )
    vectors = np.stack(embeddings_pdf.embedding).astype(float)

    results = queries.nearest_neighbours(spark, small_data).collect()

    assert measure_recall(results, vectors, range(0, len(vectors), 20), 20) >= 0.95


def test_toxicity_scores(spark, small_data, labels):
    scored_pdf = queries.toxicity_scores(spark, small_data).toPandas()

    assert list(scored_pdf.held_out) == [
        zlib.crc32(b"%d" % n) % 5 == 0 for n in scored_pdf.doc_id
    ]
    test_pdf = scored_pdf[scored_pdf.held_out].merge(labels)
    assert (
        (test_pdf.predicted == test_pdf.toxic).mean()
        >= 0.95
        > (test_pdf.toxic == 0).mean()
    )


def test_packing(spark, small_data, docs):
    tokenizer = Tokenizer.from_file(
        str(resolve_tokenizer_path(queries.TOKENIZER_FILENAME))
    )
    encodings = tokenizer.encode_batch(list(docs.text), add_special_tokens=False)
    tokens_by_doc = {
        n: np.array([*enc.ids, 2], TOKEN_ID_DTYPE)
        for n, enc in zip(docs.index, encodings, strict=True)
    }

    chunks = queries.packing(spark, small_data).collect()

    assert sorted(chunk[:5] for chunk in chunks) == [
        (doc_id, start, len(chunk_tokens), zlib.crc32(chunk_tokens), len(doc_tokens))
        for doc_id, doc_tokens in tokens_by_doc.items()
        for start in range(0, len(doc_tokens), 4_096)
        for chunk_tokens in [doc_tokens[start : start + 4_096]]
    ]
    assert assert_sequences_are_contiguous(chunks, 4_096) * 4_096 < 1.01 * sum(
        map(len, tokens_by_doc.values())
    )


def test_sharding(spark, small_data, docs):
    rows = sorted(queries.sharding(spark, small_data).collect())

    assert_shards_balanced_and_contiguous(rows, 24)
    payloads = map(str.encode, docs.text)
    assert [row[1:4] for row in rows] == [
        (len(data) + 8, zlib.crc32(data), "rows") for data in payloads
    ]
