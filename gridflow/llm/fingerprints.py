"""Hashes of words and of runs of words, for use inside tasks."""

from functools import cache

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view
from xxhash import xxh3_64_intdigest

_NGRAM_BATCH_SIZE = 8_192


def hash_words(text: bytes) -> np.ndarray:
    """One hash for each run of bytes between ASCII white space."""
    words = text.split()
    return np.fromiter(map(xxh3_64_intdigest, words), np.uint64, len(words)).view(
        np.int64
    )


def hash_ngrams(
    words: np.ndarray, starts: np.ndarray, width: int, lanes: int = 1
) -> np.ndarray:
    """A row of ``lanes`` independent 64-bit hashes for the ``width`` words from each start."""
    factors = odd_factors(lanes * width).reshape(lanes, width).T
    hashes = np.empty((len(starts), lanes), np.int64)
    for first in range(0, len(starts), _NGRAM_BATCH_SIZE):
        part = slice(first, first + _NGRAM_BATCH_SIZE)
        hashes[part] = sliding_window_view(words, width)[starts[part]] @ factors
    return hashes


@cache
def odd_factors(count: int) -> np.ndarray:
    """Random odd multipliers that are the same in every process."""
    numbers = b" ".join(b"factor%d" % index for index in range(count))
    return hash_words(numbers) | 1
