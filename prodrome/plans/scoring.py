"""Score the patients in a data folder with a stored model."""

from pyspark.sql import DataFrame, SparkSession

from prodrome.learning.logistic import MAJORITY_VOTE, MEAN_MARGIN, MEAN_PROBABILITY
from prodrome.operators import loading
from prodrome.operators.features import history_features
from prodrome.operators.forest_scoring import score_with_forest
from prodrome.operators.scoring import StoredEnsemble
from prodrome.settings import DEFAULT_TARGET, DEFAULT_THRESHOLD, Target
from prodrome.sources.exports import ExportFormat, read_exports
from prodrome.sources.job_folder import JobFolder
from prodrome.sources.layouts import export_names

ENSEMBLE_RULES = {
    MEAN_MARGIN: StoredEnsemble.by_mean_margin,
    MEAN_PROBABILITY: StoredEnsemble.by_mean_probability,
    MAJORITY_VOTE: StoredEnsemble.by_majority_vote,
}


def run_scoring(
    spark: SparkSession,
    data_dir: str,
    model_path: str,
    output_dir: str,
    rule: str = MEAN_MARGIN,
    threshold: float = DEFAULT_THRESHOLD,
    target: Target = DEFAULT_TARGET,
    include_outpatient: bool = True,
    stored_as: ExportFormat = ExportFormat.CSV,
) -> DataFrame:
    """Score patients with a forest or a logistic ensemble and write the ``scores`` stage.

    ``rule`` and ``threshold`` apply only to logistic ensembles.
    """
    names = export_names(include_outpatient)
    model = spark.read.parquet(model_path)
    exports = loading.validate_exports(read_exports(spark, data_dir, names, stored_as))
    input_paths = [model_path, *stored_as.paths(data_dir, names)]

    def compute_scores() -> DataFrame:
        features = history_features(loading.EventLog.of_exports(exports), target)
        if "tree_id" in model.columns:
            return score_with_forest(features, model)
        return ENSEMBLE_RULES[rule](StoredEnsemble(model), features, threshold)

    return JobFolder(
        spark, output_dir, input_paths, (stored_as, target, rule, threshold)
    ).table("scores", compute_scores)
