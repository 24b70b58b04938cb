import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from gridflow.llm.packing import WindowSegmentTree, assemble_sequences, pack_sequences
from gridflow.llm.tokens import TOKEN_ID_DTYPE, resolve_tokenizer_path, with_token_ids
from tests.llm.corpus import documents, preserves_extra_columns, make_random_text


def assert_sequences_are_contiguous(chunks: list, window: int) -> int:
    """Assert that each sequence is contiguous and fits the window; return the sequence count."""
    sequence_lengths = Counter()
    for chunk in sorted(chunks, key=lambda chunk: chunk.offset):
        assert chunk.offset == sequence_lengths[chunk.sequence_id]
        sequence_lengths[chunk.sequence_id] += chunk.length
    assert max(sequence_lengths.values()) <= window
    return len(sequence_lengths)


@pytest.mark.parametrize("window", [1, 37, 64])
def test_segment_tree_selects_best_fit_window(window):
    rng = random.Random(15)
    tree = WindowSegmentTree(window)
    used = Counter()

    for length in sorted((rng.randint(1, window) for _ in range(500)), reverse=True):
        best_offset = max(
            (size for size in used.values() if size + length <= window), default=0
        )
        window_id, offset = tree.place(length)
        assert offset == used[window_id] == best_offset
        used[window_id] += length


@pytest.mark.parametrize(
    ("name", "word_by_word"),
    [("word_bpe_49k.json", True), ("byte_bpe_50k.json", False)],
)
def test_token_ids_match_reference_tokenizer(spark, name, word_by_word):
    rng = random.Random(16)
    path = resolve_tokenizer_path(name)
    fragments = [
        "It",
        "'s",
        " ",
        " ",
        "\n",
        "é",
        "́",
        "ΣΑΣ",
        " ",
        "\x1c",
        "42",
        "?!",
        "😀",
    ]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(30))) for _ in range(300)]
    latin_chars = [*map(chr, range(33, 256)), *"theTHE .,;:!?    " * 10]
    texts += ["".join(rng.choices(latin_chars, k=200)) for _ in range(100)]
    texts += [None, "", "a ~ b~ ~~", "x<|endoftext|> y", make_random_text(rng, 20_000)]

    rows = with_token_ids(
        documents(spark, enumerate(texts)), path, 2, word_by_word
    ).collect()

    tokenizer = Tokenizer.from_file(str(path))
    for row in rows:
        expected = tokenizer.encode(row.text or "", add_special_tokens=False).ids
        assert np.frombuffer(row.ids, TOKEN_ID_DTYPE).tolist() == [*expected, 2]
    assert preserves_extra_columns(rows)


def test_word_cache_returns_correct_token_ids_on_large_input(spark):
    rng = random.Random(20)
    path = resolve_tokenizer_path("word_bpe_49k.json")
    shared_text = make_random_text(rng, 50)
    phrases = [f"{make_random_text(rng, 50)} {shared_text} " for _ in range(8)]
    docs_df = documents(spark, enumerate(phrase * 1_000 for phrase in phrases), parts=1)

    rows = (
        with_token_ids(docs_df, path, 2, word_by_word=True)
        .select("doc_id", "ids")
        .collect()
    )

    encodings = Tokenizer.from_file(str(path)).encode_batch(
        phrases, add_special_tokens=False
    )
    expected = (
        np.array([*enc.ids * 1_000, 2], TOKEN_ID_DTYPE).tobytes() for enc in encodings
    )
    assert dict(rows) == dict(enumerate(expected))


def test_documents_round_trip_through_packed_sequences(spark, many_partitions):
    rng = random.Random(17)
    lengths = [rng.randint(1, 150) for _ in range(600)] + [64, 128, 129, 20_000]
    rows = [(n, rng.randbytes(4 * length)) for n, length in enumerate(lengths)]
    rows += [(None, rng.randbytes(40)), (700, b""), (701, None)]
    schema = "doc_id long, ids binary, start int, pool int"
    docs_df = spark.createDataFrame(
        [(*row, -1, -1) for row in [*rows, rows[600]]], schema
    )

    packed_df = pack_sequences(docs_df, window=64, documents_per_pool=200)

    chunks = packed_df.collect()
    sequences = {
        row.sequence_id: row.ids for row in assemble_sequences(packed_df).collect()
    }
    restored = defaultdict(dict)
    for chunk in sorted(chunks, key=lambda chunk: chunk.start):
        chunk_bytes = sequences[chunk.sequence_id][4 * chunk.offset :][
            : 4 * chunk.length
        ]
        assert chunk.length == min(64, chunk.doc_tokens - chunk.start)
        restored[chunk.doc_id][chunk.start] = chunk_bytes
    assert {key: b"".join(parts.values()) for key, parts in restored.items()} == dict(
        rows[:-2]
    )
    assert sum(chunk.doc_id == 600 for chunk in chunks) == 2
    assert assert_sequences_are_contiguous(chunks, 64) * 64 < 1.02 * sum(lengths)


def test_empty_corpus_returns_no_rows(spark):
    docs_df = with_token_ids(
        documents(spark, []), resolve_tokenizer_path("word_bpe_49k.json"), 2
    )

    assert pack_sequences(docs_df, 8).collect() == []
