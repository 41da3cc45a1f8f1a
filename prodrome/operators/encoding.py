"""Index features and encode each patient's values as a sparse vector."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from prodrome.functions.vectors import sparse_vector, vector_entries, vector_size
from prodrome.operators.cohort import history_label
from prodrome.operators.features import FEATURE_NAME, join_feature_lookup
from prodrome.operators.ordering import index_distinct_rows

VECTOR_COLUMNS = ["vector_size", "feature_indices", "feature_values"]


@dataclass(frozen=True)
class FeatureSpace:
    """A feature ``dictionary`` (``event_source, feature, feature_index``) and its number of entries."""

    dictionary: DataFrame
    size: int

    @classmethod
    def of(cls, features: DataFrame) -> "FeatureSpace":
        """Index the distinct features, ordered by source and name so that indices are deterministic."""
        indexed, size = index_distinct_rows(
            features.select(FEATURE_NAME), "feature_index"
        )
        return cls(
            indexed.withColumn("feature_index", F.col("feature_index").cast("int")),
            size,
        )

    def encode(self, features: DataFrame, *extra_aggs: Column) -> DataFrame:
        """Return one row per patient with the vector columns, an ``unknown_features`` count and ``extra_aggs``.

        Indices are sorted ascending, explicit zeros are kept, and features outside this space get no index.
        The input has one row per patient and feature, so array lengths are bounded by the dictionary size.
        """
        index = F.col("feature_index")
        entry = F.when(index.isNotNull(), F.struct(index, "feature_value"))
        patients = (
            join_feature_lookup(features, self.dictionary)
            .groupBy("patient_id")
            .agg(
                F.sort_array(F.collect_list(entry)).alias("entries"),
                F.count_if(index.isNull()).alias("unknown_features"),
                *extra_aggs,
            )
        )
        return patients.select(
            "patient_id",
            F.lit(self.size).alias("vector_size"),
            F.col("entries.feature_index").alias("feature_indices"),
            F.col("entries.feature_value").alias("feature_values"),
            *patients.drop("patient_id", "entries").columns,
        )


def build_labelled_vectors(
    history_features: DataFrame, space: FeatureSpace, labels: DataFrame | None = None
) -> DataFrame:
    """Build the training input: ``label`` and ``features`` for every diagnosed patient with a non-empty history.

    Labels are derived from the features by default. If any diagnoses were filtered out, ``labels`` is required.
    """
    if labels is None:
        patients = space.encode(history_features, history_label()).where(
            "label IS NOT NULL"
        )
    else:
        patients = space.encode(history_features).join(labels, "patient_id")
    return arrays_to_vectors(patients).select("patient_id", "label", "features")


def arrays_to_vectors(patients: DataFrame) -> DataFrame:
    """Replace the size and array columns from ``encode`` with a Spark ML vector column, ``features``."""
    return patients.withColumn(
        "features", sparse_vector(*map(F.col, VECTOR_COLUMNS))
    ).drop(*VECTOR_COLUMNS)


def vectors_to_arrays(patients: DataFrame) -> DataFrame:
    """Replace the ``features`` vector with size and array columns that can be read without Spark ML."""
    vector_exprs = (vector_size("features"), *vector_entries("features"))
    return patients.withColumns(dict(zip(VECTOR_COLUMNS, vector_exprs))).drop(
        "features"
    )
