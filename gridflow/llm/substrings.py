"""Substring deduplication with difference-cover anchors.

A difference cover guarantees that, for any two positions, some shift smaller than its period maps
both into the cover (Burkhardt and Kaerkkaeinen, "Fast lightweight suffix array construction and
checking", 2003). Two identical windows therefore share an *anchor*: a shorter n-gram that starts at
a cover position in both documents. Only anchors are hashed across the whole corpus (about a fifth
of all positions for 50-word windows), and only shared anchors are extended to full windows.
"""

import re
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_contains,
    arrow_udf,
    coalesce,
    col,
    collect_list,
    collect_set,
    lit,
    struct,
    when,
    xxhash64,
)

from gridflow.llm.fingerprints import hash_ngrams, hash_words
from gridflow.llm.frames import unique_column_name, with_lookup
from gridflow.llm.workers import add_library_to_worker_path
from gridflow.operators.joins import lookup_join
from gridflow.session import reliable_checkpoint

# Perfect difference sets by period: every non-zero residue is the difference of exactly one pair.
DIFFERENCE_COVERS = {
    1: (0,),
    3: (0, 1),
    7: (0, 1, 3),
    13: (0, 1, 3, 9),
    21: (0, 1, 4, 14, 16),
    31: (0, 1, 3, 8, 12, 18),
    57: (0, 1, 3, 13, 32, 36, 43, 52),
    73: (0, 1, 3, 7, 15, 31, 36, 54, 63),
}

_HASHES_PER_BATCH = 2**20
_PADDED_WORD_PATTERN = re.compile(rb"\s*\S+\s*")
_SPANS_TYPE = "array<struct<start:bigint,end:bigint>>"


def remove_repeated_passages(docs: DataFrame, window: int = 50) -> DataFrame:
    """Remove from ``text`` every ``window``-word sequence found in a document with a smaller id.

    Adds ``removed``, the removed word spans (zero-based, end-exclusive), and ``n_removed``, their
    total length. Sequences are compared on the original input, using 128-bit hashes of their exact
    words. Remaining words keep their trailing whitespace.

    Repeats within a single text are retained, and rows with the same id are not deduplicated
    against each other. Rows with a null id or null text are ignored and returned unchanged.
    """
    if window < 1:
        raise ValueError("window must be at least 1")
    add_library_to_worker_path(docs.sparkSession)
    hasher = AnchorHasher(window)
    doc_id = col("doc_id")
    duplicate_col = unique_column_name(docs, "copied")
    # All joins use doc_id as the join key, so they can reuse a single shuffle of the text data.
    docs = with_lookup(
        docs,
        doc_id,
        _find_exact_duplicates(docs),
        lambda match: {
            duplicate_col: match.isNotNull()
            & array_contains(match.digests, _text_digest())
        },
    )
    text_bytes = when(doc_id.isNotNull(), col("text").cast("binary"))
    originals_df = docs.select(
        "doc_id", when(~col(duplicate_col), text_bytes).alias("text")
    )

    anchors_df = _find_hash_occurrences(originals_df, hasher.anchor_hashes, ["hash"])
    candidates_df = with_lookup(
        originals_df,
        doc_id,
        _collect_hashes_by_document(anchors_df.filter("shared")),
        lambda match: {"anchors": match.hashes},
    ).filter(col("anchors").isNotNull())
    windows_df = _find_hash_occurrences(
        candidates_df, hasher.extended_hashes, ["hash", "check"]
    )

    def remove_matches(match: Column) -> dict[str, Column]:
        affected_text = when(col(duplicate_col) | match.isNotNull(), text_bytes)
        return {
            "removed": _make_cut_passages_udf(hasher)(
                affected_text, match.hashes, col(duplicate_col)
            )
        }

    spans = coalesce("removed.spans", array().cast(_SPANS_TYPE))
    n_removed = aggregate(
        spans, lit(0).cast("long"), lambda acc, span: acc + span.end - span.start
    )
    deduped_text = coalesce(col("removed.text").cast("string"), "text")
    return (
        with_lookup(
            docs,
            doc_id,
            _collect_hashes_by_document(windows_df.filter("later")),
            remove_matches,
        )
        .withColumns({"text": deduped_text, "removed": spans, "n_removed": n_removed})
        .drop(duplicate_col)
    )


@dataclass(frozen=True)
class AnchorHasher:
    """Per-document hashing and passage removal for windows of ``window`` words."""

    window: int

    @property
    def period(self) -> int:
        """The largest period whose anchors span at least a third of a window, to limit false hits."""
        return max(
            period
            for period in DIFFERENCE_COVERS
            if period == 1 or 3 * period <= 2 * self.window
        )

    def anchors(self, word_hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        period = self.period
        width = self.window - period + 1
        starts = np.add.outer(
            np.arange(0, len(word_hashes), period), DIFFERENCE_COVERS[period]
        ).ravel()
        starts = starts[starts + width <= len(word_hashes)]
        return starts, hash_ngrams(word_hashes, starts, width)

    def anchor_hashes(self, text: bytes) -> np.ndarray:
        word_hashes = hash_words(text)
        return self.anchors(
            word_hashes if len(word_hashes) >= self.window else word_hashes[:0]
        )[1]

    def extended_hashes(self, text: bytes, shared_anchors: list[int]) -> np.ndarray:
        """Return the hashes of all windows that contain one of the ``shared_anchors``."""
        word_hashes = hash_words(text)
        starts, hashes = self.anchors(word_hashes)
        starts = starts[np.isin(hashes[:, 0], shared_anchors)]
        is_candidate = _coverage_mask(
            starts - self.period + 1, starts + 1, len(word_hashes) - self.window + 1
        )
        return hash_ngrams(
            word_hashes, np.flatnonzero(is_candidate), self.window, lanes=2
        )

    def cut(
        self, text: bytes, repeated_hashes: list[int] | None, is_duplicate: bool
    ) -> dict:
        """Remove the windows in ``repeated_hashes``, or all windows if the text is a duplicate."""
        word_hashes = hash_words(text)
        starts = np.arange(len(word_hashes) - self.window + 1)
        if not is_duplicate:
            starts = starts[
                np.isin(
                    hash_ngrams(word_hashes, starts, self.window)[:, 0], repeated_hashes
                )
            ]
        is_removed = _coverage_mask(starts, starts + self.window, len(word_hashes))
        spans = np.flatnonzero(
            np.diff(is_removed, prepend=False, append=False)
        ).reshape(-1, 2)
        if len(spans):
            padded_words = (
                [] if is_removed.all() else _PADDED_WORD_PATTERN.findall(text)
            )
            text = b"".join(compress(padded_words, (~is_removed).tolist()))
        return {"text": text, "spans": list(map(tuple, spans.tolist()))}


def _coverage_mask(starts: np.ndarray, ends: np.ndarray, size: int) -> np.ndarray:
    """Return a boolean mask of length ``size`` marking positions in any ``[start, end)`` range."""
    size = max(size, 0)
    start_counts, end_counts = (
        np.bincount(pos.clip(0, size), minlength=size + 1) for pos in (starts, ends)
    )
    return (start_counts - end_counts).cumsum()[:size] > 0


def _text_digest() -> Column:
    return struct(xxhash64("text").alias("high"), xxhash64(lit(1), "text").alias("low"))


def _find_exact_duplicates(docs: DataFrame) -> DataFrame:
    """Return, per id, the digests of texts that also appear in full under a smaller id.

    These exact duplicates can skip the substring search.
    """
    digests_df = reliable_checkpoint(
        docs.select("doc_id", _text_digest().alias("digest"))
    )
    first_ids_df = digests_df.groupBy("digest").agg(F.min("doc_id").alias("first_id"))
    duplicates_df = lookup_join(digests_df, first_ids_df, ["digest"]).filter(
        col("doc_id") > col("first_id")
    )
    return duplicates_df.groupBy(col("doc_id").alias("key")).agg(
        collect_set("digest").alias("digests")
    )


def _find_hash_occurrences(
    texts: DataFrame, hash_fn: Callable[..., np.ndarray], keys: list[str]
) -> DataFrame:
    """Return each document's hashes, flagged ``shared`` and ``later``.

    A hash is ``shared`` if it also occurs under another id, and ``later`` if under a smaller one.

    Duplicates are first resolved within each batch, and only the first document with a given hash
    is compared across batches. The others are salted with their own ids to avoid skew, so even a
    passage found in every document sends only one row per batch to its task.
    """

    def hash_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer, buffer_size = [], 0
        for batch in batches:
            for doc_id, *inputs in zip(*batch.columns, strict=True):
                if inputs[0].is_valid:
                    buffer.append(
                        (doc_id.as_py(), hash_fn(*(value.as_py() for value in inputs)))
                    )
                    buffer_size += 1 + len(buffer[-1][1])
                if buffer_size >= _HASHES_PER_BATCH:
                    yield _deduplicate_batch(buffer, keys)
                    buffer, buffer_size = [], 0
        if buffer:
            yield _deduplicate_batch(buffer, keys)

    schema = ", ".join(f"{key} long" for key in keys)
    # A retried task must produce the same batches, or a row could change partition and be lost.
    sorted_df = texts.sortWithinPartitions("doc_id", "text")
    hashes_df = sorted_df.mapInArrow(
        hash_partition, f"{schema}, doc_id long, shared boolean, later boolean"
    )
    window_spec = Window.partitionBy(*keys, "salt")
    first_id = F.min("doc_id").over(window_spec)
    last_id = F.max("doc_id").over(window_spec)
    return hashes_df.withColumn("salt", when(col("later"), col("doc_id"))).select(
        "doc_id",
        "hash",
        (col("shared") | (first_id < last_id)).alias("shared"),
        (col("later") | (first_id < col("doc_id"))).alias("later"),
    )


def _deduplicate_batch(
    doc_hashes: list[tuple[int, np.ndarray]], keys: list[str]
) -> pa.RecordBatch:
    ids = np.repeat(
        [doc_id for doc_id, _ in doc_hashes], [len(hashes) for _, hashes in doc_hashes]
    )
    rows = np.column_stack([np.concatenate([hashes for _, hashes in doc_hashes]), ids])
    rows = rows[np.lexsort(rows.T[::-1])]
    rows = rows[~_equals_previous(rows)]
    is_repeat = _equals_previous(rows[:, :-1])
    columns = [*rows.T, is_repeat | np.roll(is_repeat, -1), is_repeat]
    return pa.record_batch(columns, names=[*keys, "doc_id", "shared", "later"])


def _equals_previous(rows: np.ndarray) -> np.ndarray:
    mask = np.zeros(len(rows), bool)
    mask[1:] = (rows[1:] == rows[:-1]).all(axis=1)
    return mask


def _collect_hashes_by_document(occurrences: DataFrame) -> DataFrame:
    by_id = occurrences.groupBy(col("doc_id").alias("key"))
    return by_id.agg(collect_list("hash").alias("hashes"))


def _make_cut_passages_udf(hasher: AnchorHasher) -> Callable[..., Column]:
    span_type = pa.struct({"start": pa.int64(), "end": pa.int64()})
    result_type = pa.struct({"text": pa.binary(), "spans": pa.list_(span_type)})

    @arrow_udf(f"struct<text:binary,spans:{_SPANS_TYPE}>")
    def cut_passages(
        texts: pa.Array, repeated_hashes: pa.Array, is_duplicate: pa.Array
    ) -> pa.Array:
        results = [
            hasher.cut(*(value.as_py() for value in row)) if row[0].is_valid else None
            for row in zip(texts, repeated_hashes, is_duplicate, strict=True)
        ]
        return pa.array(results, result_type)

    return cut_passages
