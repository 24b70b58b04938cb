"""Random forests and gradient-boosted trees for district load.

Categorical features are target-encoded with the training set mean. Ordering categories by that mean
lets a regression tree find the optimal split, and needs one feature instead of one per district.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.ml import Estimator, Transformer
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GBTRegressor, RandomForestRegressor
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, floor, greatest, least, lit

from gridflow.functions.exact import exact_mean
from gridflow.models.features import (
    CATEGORICAL_FEATURES,
    NUMERIC_FEATURES,
    TARGET_COLUMN,
    CategoryLevels,
)
from gridflow.models.holdout import (
    SEED,
    repartition_for_training,
    num_training_partitions,
)
from gridflow.operators.consumption import DISTRICT_KEY
from gridflow.session import reliable_checkpoint

FOREST_TREES = 80
FOREST_DEPTH = 8
BOOSTING_STAGES = 100
BOOSTING_DEPTH = 3
LEARNING_RATE = 0.1

_QUANTILE_BINS = 128
# Memory for split statistics in each running task. MLlib's default exhausts a small heap.
_MAX_MEMORY_MB = 32

# A random forest makes a few expensive passes over the data; boosting makes hundreds of cheap ones.
_FOREST_ROWS_WORTH_A_TASK = 5_000
_MIN_BOOSTING_ROWS_PER_TASK = 50_000

# MLlib's quantile binning groups the few very large districts, which account for most of the
# variance, with ordinary ones. To separate them, size features also get equal-width buckets.
_SIZE_FEATURES = ("district_level", "total_meters")
_NUM_SIZE_BUCKETS = 32


@dataclass(frozen=True)
class TreeEncoder:
    """Encodes feature rows into the vector column ``features``."""

    levels: Sequence[CategoryLevels]
    size_ranges: Mapping[str, Sequence[float]]
    band_count: int

    @classmethod
    def fit(cls, train: DataFrame, row_count: int) -> "TreeEncoder":
        target_mean = exact_mean(col(TARGET_COLUMN))
        encodings = [
            CategoryLevels.fit(train, category, target_mean)
            for category in CATEGORICAL_FEATURES
        ]
        range_exprs = (
            array(F.min(name), F.max(name)).alias(name) for name in _SIZE_FEATURES
        )
        size_ranges = (
            _with_target_encodings(train, encodings).agg(*range_exprs).first().asDict()
        )
        # MLlib rejects a feature that has more categories than there are rows.
        return cls(encodings, size_ranges, min(_NUM_SIZE_BUCKETS, row_count))

    def encode(self, rows: DataFrame) -> DataFrame:
        buckets = {f"{name}_band": self._band(name) for name in self.size_ranges}
        nominal_metadata = {"ml_attr": {"type": "nominal", "num_vals": self.band_count}}
        encoded = _with_target_encodings(rows, self.levels).select(
            "*",
            *(
                bucket.alias(name, metadata=nominal_metadata)
                for name, bucket in buckets.items()
            ),
        )
        input_cols = [
            *(f"{category}_level" for category in CATEGORICAL_FEATURES),
            *NUMERIC_FEATURES,
            *buckets,
        ]
        assembler = VectorAssembler(inputCols=input_cols, outputCol="features")
        return assembler.transform(encoded).select(*rows.columns, "features")

    def _band(self, name: str) -> Column:
        low, high = self.size_ranges[name]
        scaled = (col(name) - low) / ((high - low) or 1) * self.band_count
        clamped = least(greatest(scaled, lit(0)), lit(self.band_count - 1))
        return floor(clamped).cast("double")


@dataclass(frozen=True)
class TreeLoadModel:
    encoder: TreeEncoder
    trees: Transformer

    def predict(self, rows: DataFrame) -> DataFrame:
        predictions = self.trees.transform(self.encoder.encode(rows))
        return predictions.select(*rows.columns, col("prediction").alias("predicted"))


@dataclass(frozen=True)
class TreeExamples:
    """Training data that is encoded and repartitioned once, then reused across tree models."""

    encoder: TreeEncoder
    vectors: DataFrame
    row_count: int

    @classmethod
    def of(cls, train: DataFrame) -> "TreeExamples":
        row_count = train.count()
        encoder = TreeEncoder.fit(train, row_count)
        vectors = encoder.encode(train).select(*DISTRICT_KEY, "features", TARGET_COLUMN)
        repartitioned = repartition_for_training(
            vectors, DISTRICT_KEY, row_count, _FOREST_ROWS_WORTH_A_TASK
        )
        return cls(encoder, reliable_checkpoint(repartitioned), row_count)

    def fit_forest(
        self, trees: int = FOREST_TREES, depth: int = FOREST_DEPTH
    ) -> TreeLoadModel:
        """Fit a random forest that considers all features at every split."""
        forest = RandomForestRegressor(
            numTrees=trees, maxDepth=depth, featureSubsetStrategy="all"
        )
        return self._fit(forest, self.vectors)

    def fit_boosted(self, stages: int = BOOSTING_STAGES) -> TreeLoadModel:
        """Fit gradient-boosted trees with squared error loss."""
        gbt = GBTRegressor(
            maxIter=stages, maxDepth=BOOSTING_DEPTH, stepSize=LEARNING_RATE
        )
        return self._fit(gbt, self._laid_out(_MIN_BOOSTING_ROWS_PER_TASK))

    def _laid_out(self, min_rows_per_task: int) -> DataFrame:
        """Reuse the checkpointed partitioning unless the data is small enough for fewer tasks."""
        if (
            num_training_partitions(self.row_count, min_rows_per_task)
            == self.vectors.rdd.getNumPartitions()
        ):
            return self.vectors
        return repartition_for_training(
            self.vectors, DISTRICT_KEY, self.row_count, min_rows_per_task
        )

    def _fit(self, estimator: Estimator, vectors: DataFrame) -> TreeLoadModel:
        estimator.setParams(
            labelCol=TARGET_COLUMN,
            maxBins=_QUANTILE_BINS,
            maxMemoryInMB=_MAX_MEMORY_MB,
            seed=SEED,
        )
        return TreeLoadModel(self.encoder, estimator.fit(vectors))


def _with_target_encodings(
    rows: DataFrame, encodings: Sequence[CategoryLevels]
) -> DataFrame:
    for encoding in encodings:
        rows = encoding.attach(rows, f"{encoding.category}_level")
    return rows
