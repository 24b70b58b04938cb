"""MinHash signatures of word n-gram sets, with LSH banding tuned to a target recall."""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from xxhash import xxh3_128_digest

from gridflow.llm.fingerprints import odd_factors, hash_ngrams, hash_words
from gridflow.llm.workers import release_memory

_NGRAM_BATCH_SIZE = 1_024


@dataclass(frozen=True)
class Banding:
    """LSH parameters. Two sets are candidates if all ``rows`` MinHash values match in any band."""

    bands: int
    rows: int

    @classmethod
    def for_recall(
        cls, threshold: float, recall: float, max_hashes: int = 160
    ) -> "Banding":
        """Choose the most rows per band that ``max_hashes`` allows, to minimize false positives."""
        if not (0 < threshold <= 1 and 0 < recall < 1):
            raise ValueError("threshold must be in (0, 1] and recall in (0, 1)")

        def required_bands(rows: int) -> int:
            if threshold == 1:
                return 1
            return math.ceil(math.log1p(-recall) / math.log1p(-(threshold**rows)))

        rows = 1
        while (rows + 1) * required_bands(rows + 1) <= max_hashes:
            rows += 1
        return cls(required_bands(rows), rows)

    def recall(self, similarity: float) -> float:
        """Return the probability that a pair with this Jaccard similarity becomes a candidate."""
        return 1 - (1 - similarity**self.rows) ** self.bands

    def band_hashes(self, ngrams: np.ndarray) -> np.ndarray:
        factors = odd_factors(self.bands * self.rows)
        # The n-gram hashes are already well mixed, so an odd multiplier suffices as a permutation.
        permutations = (factors >> 32 | 1).astype(np.uint32)[:, None]
        values = (ngrams >> 16).astype(np.uint32)
        min_hashes = np.full(len(factors), np.iinfo(np.uint32).max, np.uint32)
        for start in range(0, len(values), _NGRAM_BATCH_SIZE):
            permuted = permutations * values[start : start + _NGRAM_BATCH_SIZE]
            np.minimum(min_hashes, permuted.min(axis=1), out=min_hashes)
        return (min_hashes * factors).reshape(self.bands, self.rows).sum(axis=1)


def hash_ngram_set(text: bytes, n: int) -> np.ndarray:
    """Return sorted, distinct word n-gram hashes. A text under ``n`` words is a single n-gram."""
    word_hashes = hash_words(text)
    if not len(word_hashes):
        return word_hashes
    width = min(n, len(word_hashes))
    hashes = np.sort(
        hash_ngrams(word_hashes, np.arange(len(word_hashes) - width + 1), width)[:, 0]
    )
    return hashes[np.append(True, hashes[1:] != hashes[:-1])]


def compute_signatures(texts: DataFrame, n: int, banding: Banding) -> DataFrame:
    """Compute the digest, size and band hashes of each row's n-gram set.

    Expects a ``key`` column and a binary ``text`` column. Rows without any words are dropped.
    """
    output_fields = {
        "key": pa.int64(),
        "digest": pa.binary(),
        "size": pa.int64(),
        "bands": pa.list_(pa.int64()),
    }

    def hash_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            release_memory()
            ngram_sets = (
                hash_ngram_set(text.as_py() or b"", n) for text in batch["text"]
            )
            rows = [
                (key, xxh3_128_digest(ngrams), len(ngrams), banding.band_hashes(ngrams))
                for key, ngrams in zip(
                    batch["key"].to_pylist(), ngram_sets, strict=True
                )
                if len(ngrams)
            ]
            yield pa.RecordBatch.from_struct_array(
                pa.array(rows, pa.struct(output_fields))
            )

    return texts.mapInArrow(
        hash_batches, "key long, digest binary, size long, bands array<long>"
    )
