"""Text tokenization. Token ids are stored as little-endian uint32 values in a binary column."""

import os
from collections.abc import Iterator, Sequence
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, coalesce, concat, lit
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import WhitespaceSplit

from gridflow.llm.workers import add_library_to_worker_path, release_memory

TOKEN_ID_DTYPE = np.dtype("<u4")

_MAX_CACHE_BYTES = 2**25
_WORDS_PER_BATCH = 1_024
_BYTES_PER_BATCH = 2**21
_SEPARATOR = b" ~ "

# A plain word is a sequence of Latin-1 letters with one optional trailing punctuation mark.
_LETTERS = "".join(filter(str.isalpha, map(chr, range(256))))
_PUNCTUATION = ".,;:!?"


def resolve_tokenizer_path(name: str, tokenizer_dir: str | None = None) -> Path:
    """Return the path of a tokenizer file in ``tokenizer_dir`` (default: ``$TOKENIZER_DIR``)."""
    tokenizer_dir = tokenizer_dir or os.environ.get("TOKENIZER_DIR")
    if not tokenizer_dir:
        raise ValueError(
            "Give the folder of the tokenizer files, or set TOKENIZER_DIR."
        )
    return Path(tokenizer_dir, name)


def with_token_ids(
    docs: DataFrame,
    tokenizer_path: Path | str,
    eos_token_id: int,
    word_by_word: bool = False,
) -> DataFrame:
    """Add an ``ids`` column with the token ids of ``text``, followed by ``eos_token_id``.

    Null text is treated as empty. The tokenizer file is read on the driver and broadcast, so
    executors need no local copy. ``word_by_word`` caches token ids per word, which is several times
    faster. It produces the same ids only if the tokenizer discards whitespace and no token spans it.
    """
    add_library_to_worker_path(docs.sparkSession)
    definition = docs.sparkSession.sparkContext.broadcast(
        Path(tokenizer_path).read_text("utf-8")
    )

    @arrow_udf("binary")
    def token_ids(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder = _get_encoder(definition.value, word_by_word)
        for texts in batches:
            for chunk in _iter_text_batches(texts):
                release_memory()
                yield encoder.encode(chunk)
        release_memory()

    ids = token_ids(coalesce("text", lit("")).cast("binary"))
    return docs.withColumn("ids", concat(ids, lit(_serialize_ids([eos_token_id]))))


def _iter_text_batches(texts: pa.Array) -> Iterator[pa.Array]:
    """Batch whole texts by total byte size, to limit memory use when texts are long."""
    batch_ids = pc.binary_length(texts).to_numpy().cumsum() // _BYTES_PER_BATCH
    _, starts, counts = np.unique(batch_ids, return_index=True, return_counts=True)
    return map(texts.slice, starts.tolist(), counts.tolist())


def _serialize_ids(ids: Sequence[int]) -> bytes:
    return np.array(ids, TOKEN_ID_DTYPE).tobytes()


class _TextEncoder:
    def __init__(self, tokenizer: Tokenizer):
        self._tokenizer = tokenizer

    def encode(self, texts: pa.Array) -> pa.Array:
        return pa.array(
            (_serialize_ids(self._ids(text.as_py())) for text in texts), pa.binary()
        )

    def _ids(self, text: bytes) -> list[int]:
        decoded = [text.decode(errors="replace")]
        return self._tokenizer.encode_batch_fast(decoded, add_special_tokens=False)[
            0
        ].ids


class _PlainWordEncoder:
    """Fast path for plain words that bypasses the tokenizer's regexes.

    Requires a model with an end-of-word suffix.
    """

    def __init__(self, tokenizer: Tokenizer):
        self._model = Tokenizer(tokenizer.model)
        self._model.pre_tokenizer = WhitespaceSplit()
        normalize = tokenizer.normalizer.normalize_str
        pre_tokenize = tokenizer.pre_tokenizer.pre_tokenize_str
        self._spelling = {
            ord(letter): pre_tokenize(normalize(letter))[0][0] for letter in _LETTERS
        }
        self._spelling |= {ord(punct): f" {punct}" for punct in _PUNCTUATION} | {
            ord(" "): " "
        }
        vocabulary = tokenizer.get_vocab()
        suffix = tokenizer.model.end_of_word_suffix
        self._is_end = np.zeros(max(vocabulary.values()) + 1, bool)
        self._is_end[list(vocabulary.values())] = [
            token.endswith(suffix) for token in vocabulary
        ]

    @classmethod
    def if_faithful(cls, tokenizer: Tokenizer) -> "_PlainWordEncoder | None":
        """Return an encoder if it matches the tokenizer on all letters and punctuation, else None."""
        suffix = getattr(tokenizer.model, "end_of_word_suffix", None)
        if (
            not suffix
            or tokenizer.normalizer is None
            or tokenizer.pre_tokenizer is None
        ):
            return None
        probes = pa.array(
            [
                f"{char}an{char}{punct}"
                for char in _LETTERS
                for punct in ("", *_PUNCTUATION)
            ]
        )
        encoder = cls(tokenizer)
        expected = _TextEncoder(tokenizer).encode(probes.view("binary"))
        return encoder if encoder.encode(probes).equals(expected) else None

    def encode(self, words: pa.Array) -> pa.Array:
        words = words.view(pa.string())
        (text,) = pc.binary_join(pa.ListArray.from_arrays([0, len(words)], words), " ")
        normalized = text.as_py().translate(self._spelling)
        ids = np.array(
            self._model.encode_batch_fast([normalized])[0].ids, TOKEN_ID_DTYPE
        )
        has_punct = pc.not_equal(words, pc.ascii_rtrim(words, _PUNCTUATION))
        last_part_indices = (1 + has_punct.to_numpy(zero_copy_only=False)).cumsum() - 1
        end_offsets = (
            np.flatnonzero(self._is_end[ids])[last_part_indices] + 1
        ) * TOKEN_ID_DTYPE.itemsize
        buffers = map(pa.py_buffer, (np.append(0, end_offsets).astype(np.int32), ids))
        return pa.Array.from_buffers(pa.binary(), len(words), [None, *buffers])


class _CachingWordEncoder(_TextEncoder):
    """Caches token ids per word, without eviction: the first words seen are mostly the common ones."""

    def __init__(self, tokenizer: Tokenizer):
        super().__init__(tokenizer)
        self._words = self._word_ids = pa.array([], pa.binary())
        self._separator = self._ids(_SEPARATOR)
        fast_encoder = _PlainWordEncoder.if_faithful(tokenizer)
        self._encode_plain = fast_encoder.encode if fast_encoder else self._encode_words

    def encode(self, texts: pa.Array) -> pa.Array:
        word_lists = pc.ascii_split_whitespace(
            texts.cast(pa.binary()).view(pa.string())
        )
        dict_encoded = word_lists.flatten().view(pa.binary()).dictionary_encode()
        ids = self._look_up(dict_encoded.dictionary).take(dict_encoded.indices)
        return pc.binary_join(
            pa.ListArray.from_arrays(word_lists.offsets, ids), pa.scalar(b"")
        )

    def _look_up(self, words: pa.Array) -> pa.Array:
        """Return the token ids of the distinct ``words``, encoding any cache misses.

        Hash tables are built only from ``words``, never from the whole cache.
        """
        hit_mask = pc.is_in(self._words, words)
        hits = self._words.filter(hit_mask)
        hit_ids = self._word_ids.filter(hit_mask)
        misses = words.filter(pc.invert(pc.is_in(words, hits)))
        is_plain = pc.match_substring_regex(
            misses.view(pa.string()), f"^[{_LETTERS}]+[{_PUNCTUATION}]?$"
        )
        plain_words = misses.filter(is_plain)
        other_words = misses.filter(pc.invert(is_plain))
        misses = pa.concat_arrays([plain_words, other_words])
        miss_ids = [
            encode(group.slice(offset, _WORDS_PER_BATCH))
            for group, encode in (
                (plain_words, self._encode_plain),
                (other_words, self._encode_words),
            )
            for offset in range(0, len(group), _WORDS_PER_BATCH)
        ]
        if self._words.nbytes + self._word_ids.nbytes < _MAX_CACHE_BYTES:
            self._words = pa.concat_arrays([self._words, misses])
            self._word_ids = pa.concat_arrays([self._word_ids, *miss_ids])
        indices = pc.index_in(words, pa.concat_arrays([hits, misses]))
        return pa.concat_arrays([hit_ids, *miss_ids]).take(indices)

    def _encode_words(self, words: pa.Array) -> pa.Array:
        """Encode all words in one call, falling back to one at a time if the separator is ambiguous."""
        ids = np.array(
            self._ids(_SEPARATOR.join([*words.to_pylist(), b""])), TOKEN_ID_DTYPE
        )
        ends = (
            np.flatnonzero(np.isin(ids, self._separator)) * TOKEN_ID_DTYPE.itemsize
        ).tolist()
        if len(self._separator) != 1 or len(ends) != len(words):
            return super().encode(words)
        id_bytes = ids.tobytes()
        starts = [0, *(end + TOKEN_ID_DTYPE.itemsize for end in ends[:-1])]
        return pa.array(
            [id_bytes[start:end] for start, end in zip(starts, ends, strict=True)]
        )


@lru_cache(maxsize=1)
def _get_encoder(definition: str, word_by_word: bool) -> _TextEncoder:
    """Return this worker's encoder, which is reused so that its word cache persists across tasks."""
    # Spark already runs one task per core, so tokenizer threads are unnecessary.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return _CachingWordEncoder(tokenizer) if word_by_word else _TextEncoder(tokenizer)
