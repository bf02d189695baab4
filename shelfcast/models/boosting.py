"""A global gradient-boosted tree model of daily unit sales across all series, scored and persisted with MLlib.

MLlib also trains the model on up to ``MLLIB_ROWS`` rows. It uses several hundred bytes per row, so larger datasets are
binned and trained with ``fit_trees``, which uses the same algorithm and settings but different row and feature samples.
"""

import math
import re
from collections import Counter
from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.ml import PipelineModel
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GBTRegressionModel, GBTRegressor
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.concurrency import map_concurrently
from shelfcast.models.growing import fit_trees, fit_trees_by_rate
from shelfcast.models.matrix import (
    BinnedMatrix,
    binned_matrix,
    count_training_rows,
    feature_array,
)
from shelfcast.models.mllib_format import to_mllib_model
from shelfcast.schemas import BOOSTED, FORECAST_COLUMNS, SERIES_DATE_KEY
from shelfcast.settings import ModelSettings
from shelfcast.sources.scratch import checkpoint

MLLIB_ROWS = 1_000_000

_VECTOR = "input_vector"
_RAW_PREDICTION = "raw_prediction"

# Every task sends a full set of histograms for each level of each tree, which costs about as much as processing this
# many rows. The number of tasks therefore scales with the square root of the row count.
_TASK_OVERHEAD_ROWS = 12_000


def training_matrix(
    train: DataFrame, inputs: Sequence[str], bins: int = ModelSettings.bins
) -> DataFrame | BinnedMatrix:
    """Return a binned matrix for large datasets, or else labels and feature vectors checkpointed in deterministic order.

    Row sampling is positional. With a fixed order, the same rows and seed produce the same model regardless of
    storage layout, core count or executor loss.
    """
    num_rows = count_training_rows(train)
    if num_rows > MLLIB_ROWS:
        return binned_matrix(train, inputs, bins)
    num_partitions = max(math.isqrt(num_rows // _TASK_OVERHEAD_ROWS), 1)
    keyed = train.select(
        F.xxhash64(*SERIES_DATE_KEY).alias("row_hash"),
        "units_sold",
        feature_array(inputs).alias("values"),
    )
    ordered = keyed.repartition(num_partitions, "row_hash").sortWithinPartitions(
        "row_hash", "units_sold", "values"
    )
    return checkpoint(
        ordered.select("units_sold", array_to_vector(F.col("values")).alias(_VECTOR))
    )


def build_estimator(settings: ModelSettings = ModelSettings()) -> GBTRegressor:
    return GBTRegressor(
        featuresCol=_VECTOR,
        labelCol="units_sold",
        predictionCol=_RAW_PREDICTION,
        lossType="squared",
        maxIter=settings.trees,
        stepSize=settings.learning_rate,
        maxDepth=settings.max_depth,
        minInstancesPerNode=settings.min_leaf_rows,
        subsamplingRate=settings.row_sample,
        featureSubsetStrategy=str(float(settings.column_sample)),
        maxBins=settings.bins,
        seed=settings.seed,
    )


@dataclass(frozen=True)
class DemandModel:
    """A fitted tree ensemble and the ordered list of features it was trained on."""

    inputs: list[str]
    trees: GBTRegressionModel

    @classmethod
    def fit(
        cls,
        train: DataFrame,
        inputs: Sequence[str],
        settings: ModelSettings = ModelSettings(),
    ) -> "DemandModel":
        """Fit a model of ``units_sold`` on all rows of ``train``, using squared error loss."""
        return cls.fit_matrix(training_matrix(train, inputs), inputs, settings)

    @classmethod
    def fit_matrix(
        cls,
        matrix: DataFrame | BinnedMatrix,
        inputs: Sequence[str],
        settings: ModelSettings,
    ) -> "DemandModel":
        """Fit on the output of ``training_matrix``, which can be reused across fits."""
        if isinstance(matrix, BinnedMatrix):
            trees = fit_trees(matrix, settings)
            return cls(
                list(inputs),
                to_mllib_model(
                    matrix.spark, trees, len(inputs), build_estimator(settings)
                ),
            )
        return cls(list(inputs), build_estimator(settings).fit(matrix))

    @classmethod
    def fit_rates(
        cls,
        matrix: DataFrame | BinnedMatrix,
        inputs: Sequence[str],
        settings: ModelSettings,
        learning_rates: Sequence[float],
    ) -> list["DemandModel"]:
        """Fit one model per learning rate, as ``fit_matrix`` would. On binned data, they share one pass per tree level."""
        variants = [replace(settings, learning_rate=rate) for rate in learning_rates]
        if not isinstance(matrix, BinnedMatrix):
            return map_concurrently(
                matrix.sparkSession,
                lambda variant: cls.fit_matrix(matrix, inputs, variant),
                variants,
            )
        return [
            cls(
                list(inputs),
                to_mllib_model(
                    matrix.spark, trees, len(inputs), build_estimator(variant)
                ),
            )
            for trees, variant in zip(
                fit_trees_by_rate(matrix, settings, learning_rates),
                variants,
                strict=True,
            )
        ]

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "DemandModel":
        assembler, trees = PipelineModel.read().session(spark).load(path).stages
        return cls(assembler.getInputCols(), trees)

    def save(self, path: str) -> None:
        """Overwrite ``path`` with a standard MLlib pipeline, whose first stage holds the feature list."""
        assembler = VectorAssembler(inputCols=self.inputs, outputCol=_VECTOR)
        PipelineModel([assembler, self.trees]).write().overwrite().save(path)

    def predict(self, rows: DataFrame, name: str = "predicted_units") -> DataFrame:
        """Score each row on its own features and add the prediction as column ``name``, floored at 0."""
        scored = self.trees.transform(
            rows.withColumn(_VECTOR, array_to_vector(feature_array(self.inputs)))
        )
        return scored.withColumn(name, F.greatest(_RAW_PREDICTION, F.lit(0.0))).drop(
            _VECTOR, _RAW_PREDICTION
        )

    def first_trees(self, count: int) -> "DemandModel":
        """Return the model truncated to its first ``count`` trees, as if training had stopped there."""
        jvm = SparkSession.active()._jvm
        java_model = self.trees._java_obj
        truncated = jvm.org.apache.spark.ml.regression.GBTRegressionModel(
            java_model.uid(),
            java_model.trees()[:count],
            java_model.treeWeights()[:count],
        )
        trees = (
            GBTRegressionModel(truncated)
            .setFeaturesCol(_VECTOR)
            .setPredictionCol(_RAW_PREDICTION)
        )
        return DemandModel(self.inputs, trees)

    def split_counts(self, spark: SparkSession) -> DataFrame:
        """Return the number of splits on each feature, in descending order. Unused features have a count of 0."""
        splits = Counter(
            int(index)
            for index in re.findall(r"If \(feature (\d+) ", self.trees.toDebugString)
        )
        counts = [(name, splits[index]) for index, name in enumerate(self.inputs)]
        return spark.createDataFrame(
            counts, "feature string, importance bigint"
        ).orderBy(F.desc("importance"), "feature")


def to_forecast_schema(scored: DataFrame, train_cutoff: Column) -> DataFrame:
    """Convert scored rows to the forecast schema shared by all models."""
    metadata_cols = {
        "forecast_date": F.col("date"),
        "model_name": F.lit(BOOSTED),
        "train_cutoff": train_cutoff,
    }
    return scored.withColumns(metadata_cols).select(*FORECAST_COLUMNS)
