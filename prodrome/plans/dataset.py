"""Build the model input from events: one label and one sparse feature vector per patient."""

from collections.abc import Callable
from dataclasses import dataclass
from functools import cache

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from prodrome.concurrency import run_concurrently
from prodrome.operators import cohort, loading
from prodrome.operators.encoding import (
    FeatureSpace,
    vectors_to_arrays,
    build_labelled_vectors,
)
from prodrome.operators.features import history_features, filter_by_candidate_lists
from prodrome.operators.loading import EventLog
from prodrome.settings import DEFAULT_TARGET, Target
from prodrome.sources.exports import CandidateList, ExportFormat, read_exports
from prodrome.sources.job_folder import JobFolder
from prodrome.sources.layouts import export_names
from prodrome.sources.scratch import materialize_as_parquet


@dataclass(frozen=True)
class Dataset:
    """Labelled ``patients`` with vectors in ``space``, and the long-format ``features`` of all patients."""

    patients: DataFrame
    space: FeatureSpace
    features: DataFrame

    @classmethod
    def of(cls, features: DataFrame) -> "Dataset":
        """Build a dataset from a long-format feature table, which is read twice and should be materialized."""
        space = FeatureSpace.of(features)
        return cls(build_labelled_vectors(features, space), space, features)

    def preview(self, num_rows: int = 5) -> DataFrame:
        """Return the first patients ordered by id, for inspecting the model input."""
        return vectors_to_arrays(self.patients.orderBy("patient_id").limit(num_rows))


def build_dataset(event_log: EventLog, target: Target = DEFAULT_TARGET) -> Dataset:
    """Build a dataset for use within the current Spark application.

    Features are materialized as Parquet. A checkpoint would repeat the id and names in every row, and require
    a full scan for each of the dictionary, the labels and the vectors.
    """
    return Dataset.of(
        materialize_as_parquet(history_features(event_log, target), "features")
    )


def store_dataset(
    folder: JobFolder,
    get_event_log: Callable[[], EventLog],
    target: Target,
    candidates: CandidateList | None = None,
    all_features: DataFrame | None = None,
) -> Dataset:
    """Write the ``features``, ``dictionary`` and ``dataset`` stages.

    Events are loaded lazily because a rerun may not need them. A candidate list includes either all events of a
    feature or none, so multiple lists can filter the same stored ``all_features``.
    """
    get_event_log = cache(get_event_log)
    candidate_entries = candidates.entries(folder.spark) if candidates else None

    def build_features() -> DataFrame:
        if candidates and all_features is not None:
            return filter_by_candidate_lists(all_features, candidate_entries).drop(
                "list_name"
            )
        return history_features(get_event_log(), target, candidate_entries)

    features = folder.table("features", build_features)
    dictionary = folder.table(
        "dictionary", lambda: FeatureSpace.of(features).dictionary
    )
    space = FeatureSpace(dictionary, dictionary.count())

    def build_patient_vectors() -> DataFrame:
        labels = (
            cohort.label_patients(get_event_log().where(F.lit(True)), target.code)
            if candidates
            else None
        )
        return build_labelled_vectors(features, space, labels)

    return Dataset(folder.table("dataset", build_patient_vectors), space, features)


def read_dataset(spark: SparkSession, job_dir: str) -> Dataset:
    """Read the dataset from the output folder of a dataset job or a study."""
    patients, dictionary, features = (
        spark.read.parquet(f"{job_dir}/{stage}")
        for stage in ("dataset", "dictionary", "features")
    )
    return Dataset(patients, FeatureSpace(dictionary, dictionary.count()), features)


def run_dataset(
    spark: SparkSession,
    data_dir: str,
    output_dir: str,
    target: Target = DEFAULT_TARGET,
    include_outpatient: bool = True,
    stored_as: ExportFormat = ExportFormat.CSV,
    candidates: CandidateList | None = None,
) -> Dataset:
    """Build and store the dataset for a data folder, writing rejected rows to ``quarantine``.

    If ``candidates`` is not given, all features are included.
    """
    names = export_names(include_outpatient)
    exports = loading.validate_exports(read_exports(spark, data_dir, names, stored_as))
    input_paths = stored_as.paths(data_dir, names) + (
        [candidates.path] if candidates else []
    )
    folder = JobFolder(spark, output_dir, input_paths, (stored_as, target, candidates))
    stages = {
        "quarantine": lambda: folder.table(
            "quarantine", lambda: loading.quarantine(exports)
        ),
        "dataset": lambda: store_dataset(
            folder, lambda: EventLog.of_exports(exports), target, candidates
        ),
    }
    return run_concurrently(spark, stages)["dataset"]
