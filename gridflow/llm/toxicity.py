"""Toxicity scoring with a learned lexicon and fuzzy matching that tolerates misspellings.

:mod:`gridflow.llm.lexicon` matches terms and weights them by context, so a quoted or reported
insult scores lower and one directed at the reader scores higher. The terms, their weights and the
allowlist of similar but benign words are learned from labelled documents. A score depends only on
the model and the text.
"""

import math
from collections import Counter
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import lru_cache

import pyarrow as pa
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.linalg import Matrices, SparseVector, VectorUDT
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    arrow_udf,
    broadcast,
    coalesce,
    col,
    count,
    desc,
    exp,
    get,
    greatest,
    inline,
    lit,
    log,
    sqrt,
    transform,
    udf,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_type

from gridflow.llm.jaccard import find_duplicate_groups
from gridflow.llm.lexicon import FuzzyLexicon, tokenize_lowercase
from gridflow.llm.text import let
from gridflow.llm.workers import add_library_to_worker_path, release_memory
from gridflow.operators.joins import broadcast_if_small, lookup_join
from gridflow.session import cached, reliable_checkpoint

MAX_EXAMPLES = 40_000
MAX_ALLOWLIST_WORDS = 100_000

# Multiplier applied to a hit per edit, and smoothing constant added to each text's word count.
EDIT_DISCOUNT = 0.7
LENGTH_SMOOTHING = 50

_TEXTS_PER_BATCH = 256
_EXAMPLES_PER_TASK = 20_000
_L2_PENALTY = 0.02
# A candidate term must be more than _MIN_LIFT times as frequent in toxic texts as in clean ones,
# and its log-likelihood ratio must exceed _MIN_SIGNIFICANCE * log(vocabulary size).
_MIN_LIFT = 5
_MIN_SIGNIFICANCE = 0.6
# A term is kept only if its weight exceeds this fraction of the maximum weight.
_MIN_WEIGHT = 0.05
_HIT_TYPE = pa.struct(
    {
        "position": pa.int64(),
        "word": pa.string(),
        "term": pa.int32(),
        "edits": pa.int32(),
        "context": pa.float64(),
    }
)
_SCAN_RESULT_TYPE = pa.struct({"n_words": pa.int64(), "hits": pa.list_(_HIT_TYPE)})


@dataclass(frozen=True)
class ToxicityModel:
    """Lowercase ``terms``, their ``weights`` and the ``intercept`` (log odds with no hits).

    ``innocent`` is an allowlist of words that resemble a term but are not misspellings of it.
    """

    terms: tuple[str, ...]
    weights: tuple[float, ...]
    intercept: float
    innocent: frozenset[str] = frozenset()


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add ``toxic_hits`` (the terms matched in ``text``) and a ``toxicity`` score from 0 to 1.

    Rows are scored independently, regardless of id, in a single pass with no shuffle. Null or
    empty text has no hits and gets the same score as any other text without hits.
    """
    add_library_to_worker_path(docs.sparkSession)
    weights = lit(list(model.weights)).cast("array<double>")
    log_odds = aggregate(
        "toxic_hits",
        lit(float(model.intercept)),
        lambda acc, hit: acc + get(weights, hit.term) * hit.evidence,
    )
    hits_df = docs.withColumn("toxic_hits", _weighted_hits(model.terms, model.innocent))
    return hits_df.withColumn("toxicity", 1 / (1 + exp(-log_odds)))


def fit_toxicity(
    docs: DataFrame, labels: DataFrame, max_examples: int = MAX_EXAMPLES
) -> ToxicityModel:
    """Fit a model on a random sample of up to ``max_examples`` labels (``doc_id``, ``toxic``).

    Null labels and ids are ignored. Examples are deduplicated by id and by text, and are toxic if
    any duplicate is. Near-duplicates with the same label share the weight of one example.
    If either class is missing, the model has no terms and predicts the smoothed base rate.
    """
    add_library_to_worker_path(docs.sparkSession)
    examples = _with_sample_weights(
        reliable_checkpoint(_sample_examples(docs, labels, max_examples))
    )
    num_examples = examples.count()
    with cached(_count_words_by_label(examples)) as word_counts:
        terms = _prune_redundant_terms(
            examples, num_examples, _select_candidate_terms(word_counts)
        )
        if not terms:
            totals = Counter(dict(examples.groupBy("toxic").sum("share").collect()))
            return ToxicityModel(
                (), (), math.log((totals[True] + 0.5) / (totals[False] + 1))
            )
        allowlist = _build_allowlist(word_counts, terms)
    hits = _weighted_hits(terms, allowlist)
    weights, intercept = _fit_weights(
        examples, num_examples, hits, len(terms), alike=True
    )
    return ToxicityModel(terms, weights, intercept, allowlist)


def _prune_redundant_terms(
    examples: DataFrame, num_examples: int, terms: tuple[str, ...]
) -> tuple[str, ...]:
    """Drop candidates that only co-occur with toxic terms, e.g. in a frequently quoted passage."""
    if not terms:
        return ()
    weights, _ = _fit_weights(
        examples, num_examples, _weighted_hits(terms, exact=True), len(terms)
    )
    threshold = _MIN_WEIGHT * max(weights)
    return tuple(
        term for term, weight in zip(terms, weights, strict=True) if weight > threshold
    )


def _fit_weights(
    examples: DataFrame,
    num_examples: int,
    hits: Column,
    terms: int,
    alike: bool = False,
) -> tuple[tuple[float, ...], float]:
    """Fit a logistic regression on per-term evidence; return non-negative weights and intercept.

    L2 regularisation shrinks the weights towards 0 or, if ``alike`` is set, towards a shared
    weight, so that a term with few examples is weighted similarly to the others.
    """

    @udf(VectorUDT(), useArrow=False)
    def vectorize_hits(doc_hits: list[Row]) -> SparseVector:
        evidence: Counter[int] = Counter()
        for hit in doc_hits:
            evidence[hit.term] += hit.evidence
        return SparseVector(terms + 1, {**evidence, terms: alike * evidence.total()})

    label = col("toxic").cast("double").alias("label")
    hits_df = examples.select(label, "share", hits.alias("hits"))
    hits_df = reliable_checkpoint(
        hits_df.repartition(math.ceil(num_examples / _EXAMPLES_PER_TASK))
    )
    regression = LogisticRegression(
        regParam=_L2_PENALTY / num_examples,
        standardization=False,
        maxIter=60,
        tol=1e-4,
        weightCol="share",
    )
    if not alike:
        regression.setLowerBoundsOnCoefficients(
            Matrices.dense(1, terms + 1, [0.0] * (terms + 1))
        )
    features = reliable_checkpoint(
        hits_df.select("label", "share", vectorize_hits("hits").alias("features"))
    )
    model = regression.fit(features)
    *term_weights, shared_weight = model.coefficients.toArray().tolist()
    return (
        tuple(max(shared_weight + weight, 0.0) for weight in term_weights),
        model.intercept,
    )


def _sample_examples(
    docs: DataFrame, labels: DataFrame, max_examples: int
) -> DataFrame:
    sampled_labels = (
        labels.select("doc_id", col("toxic").cast("boolean"))
        .dropna()
        .groupBy("doc_id")
        .agg(F.max("toxic").alias("toxic"))
        .orderBy(xxhash64("doc_id"))
        .limit(max_examples)
    )
    texts = docs.select("doc_id", _text_as_binary().alias("text")).join(
        broadcast(sampled_labels), "doc_id"
    )
    return texts.groupBy("text").agg(F.max("toxic").alias("toxic"))


def _with_sample_weights(examples: DataFrame) -> DataFrame:
    """Add the sample weight ``share``: 1 / the size of the example's near-duplicate group.

    Groups are split by label, since two near-duplicates may differ only by an insult.
    """
    hashed = examples.withColumn("text_hash", xxhash64("text"))
    groups = find_duplicate_groups(
        hashed.select(col("text_hash").alias("doc_id"), "text")
    )
    members = reliable_checkpoint(hashed.drop("text").join(groups, "text_hash"))
    group_sizes = members.groupBy("group", "toxic").count()
    duplicate_counts = lookup_join(members, group_sizes, ["group", "toxic"]).select(
        "text_hash", "count"
    )
    return hashed.join(
        broadcast_if_small(duplicate_counts), "text_hash", "left"
    ).select("text", "toxic", (1 / coalesce("count", lit(1))).alias("share"))


def _count_words_by_label(examples: DataFrame) -> DataFrame:
    """Return each ``word``'s weighted document frequency in ``toxic`` and ``clean`` examples."""

    def count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = pa.struct(
            {"word": pa.string(), "toxic": pa.float64(), "clean": pa.float64()}
        )
        for batch in batches:
            release_memory()
            toxic, clean = Counter(), Counter()
            labels = batch["toxic"].to_pylist()
            weights = batch["share"].to_pylist()
            for text, label, weight in zip(batch["text"], labels, weights, strict=True):
                counter = toxic if label else clean
                counter.update(
                    dict.fromkeys(tokenize_lowercase(_decode_text(text)), weight)
                )
            rows = [
                (word, toxic[word], clean[word]) for word in toxic.keys() | clean.keys()
            ]
            yield pa.RecordBatch.from_struct_array(pa.array(rows, schema))

    counts = examples.mapInArrow(
        count_words, "word string, toxic double, clean double"
    ).groupBy("word")
    # Round so that a group's weights sum to exactly 1 regardless of summation order.
    return counts.agg(
        *(F.round(F.sum(name), 6).alias(name) for name in ("toxic", "clean"))
    )


def _select_candidate_terms(word_counts: DataFrame) -> tuple[str, ...]:
    """Return all words that are significantly overrepresented in toxic texts."""
    vocab_size, toxic_total, clean_total = word_counts.agg(
        count("*"), F.sum("toxic"), F.sum("clean")
    ).first()
    if not toxic_total or not clean_total:
        return ()
    toxic, clean = col("toxic"), col("clean")

    def log_likelihood_term(observed: Column, total: int) -> Column:
        expected = (toxic + clean) * (total / (toxic_total + clean_total))
        return when(observed > 0, observed * log(observed / expected)).otherwise(0)

    candidates = (
        word_counts.where(toxic / toxic_total > _MIN_LIFT * clean / clean_total)
        .withColumn(
            "surprise",
            log_likelihood_term(toxic, toxic_total)
            + log_likelihood_term(clean, clean_total),
        )
        .where(col("surprise") > _MIN_SIGNIFICANCE * math.log(vocab_size))
        .orderBy(desc("surprise"), "word")
    )
    return tuple(row.word for row in candidates.collect())


def _build_allowlist(word_counts: DataFrame, terms: tuple[str, ...]) -> frozenset[str]:
    """Return the most frequent words that fuzzy-match a term but occur mainly in clean examples."""
    clean_words = word_counts.where(col("clean") > greatest("toxic", lit(1)))
    hits = clean_words.select("clean", col("word").alias("text")).select(
        "clean", inline(_weighted_hits(terms))
    )
    fuzzy_hits = hits.where(col("edits") > 0).orderBy(desc("clean"), "word")
    return frozenset(
        row.word for row in fuzzy_hits.select("word").take(MAX_ALLOWLIST_WORDS)
    )


def _weighted_hits(
    terms: Sequence[str], innocent: frozenset[str] = frozenset(), exact: bool = False
) -> Column:
    """Return the hits in ``text``, with ``evidence`` based on context, edits and text length."""

    @arrow_udf(from_arrow_type(_SCAN_RESULT_TYPE))
    def scan_for_terms(texts: pa.Array) -> pa.Array:
        lexicon = _get_lexicon(tuple(terms), innocent, exact)
        results = []
        for offset in range(0, len(texts), _TEXTS_PER_BATCH):
            results += lexicon.scan(
                [_decode_text(text) for text in texts.slice(offset, _TEXTS_PER_BATCH)]
            )
        release_memory()
        return pa.array(results, _SCAN_RESULT_TYPE)

    def add_evidence(scan: Column) -> Column:
        # With sqrt normalisation, one abusive paragraph flags a long text but one hit does not.
        length_norm = 10 / sqrt(scan.n_words + LENGTH_SMOOTHING)
        return transform(
            scan.hits,
            lambda hit: hit.withField(
                "evidence",
                hit.context * F.pow(lit(EDIT_DISCOUNT), hit.edits) * length_norm,
            ),
        )

    return let(scan_for_terms(_text_as_binary()), add_evidence)


@lru_cache(maxsize=1)
def _get_lexicon(
    terms: tuple[str, ...], innocent: frozenset[str], exact: bool
) -> FuzzyLexicon:
    """Return the lexicon, cached per worker so its automaton's transitions are computed once."""
    return FuzzyLexicon(terms, innocent, exact)


def _text_as_binary() -> Column:
    return coalesce("text", lit("")).cast("binary")


def _decode_text(text: pa.Scalar) -> str:
    return text.as_py().decode(errors="replace")
