"""TF-IDF features and the news category classifier."""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property

import numpy as np
from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import (
    CountVectorizerModel,
    ElementwiseProduct,
    IndexToString,
    Normalizer,
    StringIndexerModel,
)
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    arrays_zip,
    coalesce,
    col,
    count,
    count_if,
    desc,
    inline,
    lit,
    struct,
    try_divide,
    unwrap_udt,
)

from gridflow.functions.labels import constant_array
from gridflow.functions.text import tokens, append_bigrams
from gridflow.models.holdout import (
    count_by_class,
    get_test_rows,
    repartition_for_training,
    is_test_row,
)
from gridflow.operators.joins import scalar_aggregate
from gridflow.operators.news import compute_term_frequencies
from gridflow.session import reliable_checkpoint

VOCABULARY_SIZE = 3_000
MIN_TOKEN_LENGTH = 2
L2_PENALTY = 1.0
MAX_ITERATIONS = 1_000

_TOLERANCE = 1e-4
_MIN_TEXTS_PER_TASK = 2_500


def with_terms(documents: DataFrame) -> DataFrame:
    """Add a ``terms`` column with the unigrams and bigrams of the full ``text``."""
    tokenized = documents.withColumn("terms", tokens(col("text"), MIN_TOKEN_LENGTH))
    return tokenized.withColumn("terms", append_bigrams(col("terms")))


@dataclass(frozen=True)
class TfIdf:
    """A vocabulary and its document frequencies in a corpus of ``item_count`` documents."""

    terms: Sequence[str]
    document_counts: Sequence[int]
    item_count: int

    @classmethod
    def fit(
        cls, documents: DataFrame, item_count: int, size: int = VOCABULARY_SIZE
    ) -> "TfIdf":
        """Select the ``size`` most frequent terms, breaking ties by code point order."""
        frequencies = compute_term_frequencies(with_terms(documents), col("terms"))
        top_terms = frequencies.orderBy(desc("occurrences"), "term").take(size)
        if not top_terms:
            # Vectors need at least one dimension. The empty term never matches a document.
            return cls([""], [0], item_count)
        terms, _, document_counts = map(list, zip(*top_terms, strict=True))
        return cls(terms, document_counts, item_count)

    @cached_property
    def pipeline(self) -> PipelineModel:
        """Pipeline that maps ``terms`` to ``counts`` and the normalized TF-IDF vector ``unit``."""
        # Add 1 so that terms present in every document still get a nonzero weight.
        idf = np.log((1 + self.item_count) / (1 + np.array(self.document_counts))) + 1
        stages = [
            CountVectorizerModel.from_vocabulary(list(self.terms), "terms", "counts"),
            ElementwiseProduct(scalingVec=idf, inputCol="counts", outputCol="raw"),
            Normalizer(inputCol="raw", outputCol="unit"),
        ]
        return PipelineModel(stages)

    def transform(self, documents: DataFrame) -> DataFrame:
        """Add vocabulary indices (``slots``), term ``counts`` and L2-normalized ``values``."""
        return self.pipeline.transform(with_terms(documents)).select(
            *documents.columns,
            unwrap_udt("counts")["indices"].alias("slots"),
            unwrap_udt("counts")["values"].alias("counts"),
            unwrap_udt("unit")["values"].alias("values"),
        )

    def weights(self, documents: DataFrame) -> DataFrame:
        """Return one row per document and vocabulary term it contains, without a shuffle."""
        entries = inline(arrays_zip("slots", "counts", "values"))
        term_index = col("slot")
        return (
            self.transform(documents)
            .select("seq", entries.alias("slot", "count", "weight"))
            .select(
                "seq",
                constant_array(self.terms, "string")[term_index].alias("term"),
                col("count").cast("bigint").alias("term_count"),
                constant_array(self.document_counts, "bigint")[term_index].alias(
                    "document_count"
                ),
                "weight",
            )
        )


# Maps ``terms`` to ``probability`` and ``predicted_category``.
NewsClassifier = PipelineModel


def fit_classifier(documents: DataFrame) -> NewsClassifier | None:
    """Fit a logistic regression of ``category`` on ``text``. Return None for empty input."""
    class_counts = dict(count_by_class(documents, "category").collect())
    if not class_counts:
        return None
    categories = sorted(class_counts)
    item_count = sum(class_counts.values())
    tfidf = TfIdf.fit(documents, item_count).pipeline
    repartitioned = repartition_for_training(
        documents, ["seq"], item_count, _MIN_TEXTS_PER_TASK
    )
    indexer = StringIndexerModel.from_labels(categories, "category", "label")
    examples = indexer.transform(tfidf.transform(with_terms(repartitioned))).select(
        "unit", "label"
    )
    regression = LogisticRegression(
        featuresCol="unit",
        regParam=L2_PENALTY / item_count,
        standardization=False,
        maxIter=MAX_ITERATIONS,
        tol=_TOLERANCE,
    ).fit(reliable_checkpoint(examples))
    decoder = IndexToString(
        inputCol="prediction", outputCol="predicted_category", labels=categories
    )
    return PipelineModel([*tfidf.stages, regression, decoder])


def classify_news(documents: DataFrame, classifier: NewsClassifier | None) -> DataFrame:
    """Add ``predicted_category`` and its probability, ``confidence``. Supports streaming input.

    Return an empty DataFrame if ``classifier`` is None.
    """
    if classifier is None:
        return documents.limit(0).selectExpr(
            "*", "'' AS predicted_category", "0D AS confidence"
        )
    confidence = array_max(vector_to_array(col("probability"))).alias("confidence")
    predictions = classifier.transform(with_terms(documents))
    return predictions.select(*documents.columns, "predicted_category", confidence)


def compute_class_metrics(
    split: DataFrame, classifier: NewsClassifier | None
) -> DataFrame:
    """Compute per-category counts and test set F1, plus overall accuracy and weighted F1."""
    is_correct = col("category") == col("predicted_category")
    prediction_counts = (
        classify_news(get_test_rows(split), classifier)
        .groupBy("predicted_category")
        .agg(
            count("*").alias("predicted_count"),
            count_if(is_correct).alias("correct_count"),
        )
        .withColumnRenamed("predicted_category", "category")
    )
    f1 = try_divide(2 * col("correct_count"), col("support") + col("predicted_count"))
    class_metrics = reliable_checkpoint(
        split.groupBy("category")
        .agg(count("*").alias("class_size"), count_if(is_test_row()).alias("support"))
        .join(prediction_counts, "category", "left")
        .fillna(0)
        .withColumn("class_f1", coalesce(f1, lit(0.0)))
    )
    weighted_f1_sum = F.sum(col("class_f1") * col("support"))
    totals = struct(
        F.sum("class_size").alias("total_rows"),
        try_divide(F.sum("correct_count"), F.sum("support")).alias("accuracy"),
        try_divide(weighted_f1_sum, F.sum("support")).alias("f1_score"),
    )
    return class_metrics.withColumn(
        "totals", scalar_aggregate(class_metrics, totals)
    ).select(
        "category",
        "class_size",
        "totals.total_rows",
        "support",
        "predicted_count",
        "correct_count",
        "class_f1",
        "totals.accuracy",
        "totals.f1_score",
    )
