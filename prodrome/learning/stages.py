"""Feature selection stages that can precede an estimator in a pipeline."""

from collections.abc import Callable, Sequence
from itertools import islice

from pyspark.ml import Estimator, Model, Transformer
from pyspark.ml.param import TypeConverters
from pyspark.ml.param.shared import HasInputCol, HasLabelCol, HasOutputCol
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from prodrome.functions.numeric import mean
from prodrome.functions.vectors import sparse_vector, vector_entries, vector_size
from prodrome.learning.base import Stage, declare_param


def _filter_vector(vector: Column, predicate: Callable[[Column], Column]) -> Column:
    indices, values = vector_entries(vector)
    selected = F.filter(
        F.arrays_zip(indices.alias("index"), values.alias("value")),
        lambda x: predicate(x["index"]),
    )
    return sparse_vector(vector_size(vector), selected["index"], selected["value"])


class FeatureRange(Stage, Transformer, HasInputCol, HasOutputCol):
    """Zero out features outside ``indexRange``, or pass vectors through unchanged if it is unset.

    Vector size and indices are preserved, so model weights still align with the feature dictionary. Each
    event source occupies one contiguous index range.
    """

    indexRange = declare_param(
        "indexRange", "first index to keep and first to drop", TypeConverters.toListInt
    )
    defaults = {"inputCol": "features", "outputCol": "features"}

    def _transform(self, dataset: DataFrame) -> DataFrame:
        vector = F.col(self.getInputCol())
        if self.isSet(self.indexRange):
            start, stop = self.getOrDefault(self.indexRange)
            vector = _filter_vector(
                vector, lambda index: index.between(start, stop - 1)
            )
        return dataset.withColumn(self.getOutputCol(), vector)


class FeatureSubset(Stage, Model, HasInputCol, HasOutputCol):
    """Zero out features not listed in ``indices``, preserving vector size and indices."""

    indices = declare_param(
        "indices", "the features to keep, ascending", TypeConverters.toListInt
    )
    defaults = FeatureRange.defaults

    def getIndices(self) -> list[int]:
        return self.getOrDefault(self.indices)

    def _transform(self, dataset: DataFrame) -> DataFrame:
        filtered_vector = _filter_vector(
            F.col(self.getInputCol()), lambda index: index.isin(self.getIndices())
        )
        return dataset.withColumn(self.getOutputCol(), filtered_vector)


class TopFeatures(Stage, Estimator, HasInputCol, HasOutputCol, HasLabelCol):
    """Select the ``numFeatures`` features that best separate cases from controls, or all if there are fewer.

    A feature's score is the sum of two chi-squared statistics: one for its presence, and one for the correlation of
    its values with the label where it is present. Values are log-transformed to limit the effect of outliers. Ties
    go to the lower index.
    """

    numFeatures = declare_param(
        "numFeatures", "number of features to keep", TypeConverters.toInt
    )
    defaults = FeatureRange.defaults | {"numFeatures": 100}

    def _fit(self, dataset: DataFrame) -> FeatureSubset:
        return self.subsets(dataset, [self.getOrDefault(self.numFeatures)])[0]

    def subsets(
        self, dataset: DataFrame, feature_counts: Sequence[int]
    ) -> list[FeatureSubset]:
        """Return a fitted selector for each feature count, ranking the features only once."""
        if min(feature_counts) < 0:
            raise ValueError("The number of features to keep can't be negative.")
        ranking = self._ranking(dataset, max(feature_counts))
        return [
            self._copyValues(FeatureSubset(indices=sorted(ranking[:count])))
            for count in feature_counts
        ]

    def _ranking(self, dataset: DataFrame, k: int) -> list[int]:
        input_col = self.getInputCol()
        label = F.col(self.getLabelCol()).cast("double").alias("y")
        num_rows, case_rate, dim = dataset.agg(
            F.count("*"), F.avg(label), F.max(vector_size(input_col))
        ).first()
        indices, values = vector_entries(input_col)
        entries_df = dataset.select(
            label, F.inline(F.arrays_zip(indices.alias("index"), values.alias("x")))
        )
        x, y, n = F.col("x"), F.col("y"), F.col("n")
        moments = {"x": x, "xx": x * x, "xy": x * y, "y": y}
        stats = entries_df.withColumn("x", F.signum(x) * F.log1p(F.abs(x))).groupBy(
            "index"
        )
        stats = stats.agg(
            F.count("*").alias("n"),
            *(mean(value).alias(name) for name, value in moments.items())
        )

        def chi_squared(covariance: Column, variance_product: Column) -> Column:
            return F.when(
                variance_product > 1e-12, n * covariance**2 / variance_product
            ).otherwise(0.0)

        prevalence = F.lit(case_rate).cast("double")
        presence_score = chi_squared(
            y - prevalence, prevalence * (1 - prevalence) * (1 - n / max(num_rows, 1))
        )
        value_score = chi_squared(
            F.col("xy") - x * y, (F.col("xx") - x * x) * y * (1 - y)
        )
        top_indices = [
            row["index"]
            for row in stats.orderBy(
                (presence_score + value_score).desc(), "index"
            ).take(k)
        ]
        seen = set(top_indices)
        return [
            *top_indices,
            *islice(
                (index for index in range(dim or 0) if index not in seen),
                k - len(top_indices),
            ),
        ]
