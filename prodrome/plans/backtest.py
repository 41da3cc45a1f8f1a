"""Out-of-time validation: train on data received before a cutoff and evaluate against later diagnoses."""

from datetime import datetime

from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from prodrome.functions.constants import create_literal_df
from prodrome.learning import TrainingSet, plain_logistic
from prodrome.operators import cohort, loading, metrics
from prodrome.plans.dataset import build_dataset
from prodrome.settings import DEFAULT_TARGET, Target
from prodrome.sources.scratch import pin


def backtest(
    exports: loading.Exports, past_ends: datetime, target: Target = DEFAULT_TARGET
) -> dict[str, DataFrame]:
    """Fit a logistic model on data received before ``past_ends`` and score the controls as of that cutoff.

    Returns two tables. ``patients`` has each risk score with the ``later_label`` and ``onset_time`` from the full
    data, and is empty if the training data is missing a class. ``quality`` has the confusion counts, rates and
    ``score_auroc``, the AUROC of the probabilities. Later data affects neither the model nor who is scored.
    """
    past_exports = {
        name: export.where(F.col("received_at") < past_ends)
        for name, export in exports.items()
    }
    training = TrainingSet.of(
        build_dataset(loading.EventLog.of_exports(past_exports), target).patients
    )
    if training.has_both_classes:
        scored = (
            plain_logistic()
            .fit(training.rows)
            .transform(training.rows.where("label = 0"))
        )
        probability = vector_to_array(F.col("probability"))[1].alias("probability")
        risks = scored.select(
            "patient_id", probability, F.col("prediction").cast("int")
        )
    else:
        risks = create_literal_df(
            training.rows.sparkSession,
            [],
            "patient_id string, probability double, prediction int",
        )

    outcomes = cohort.label_patients(
        loading.events(loading.load_preaggregated_tables(exports)), target.code
    )
    patients = pin(risks.join(outcomes, "patient_id"))
    eval_df = patients.withColumns(
        {"model": F.lit("logistic"), "score": F.col("probability")}
    )
    groups = ["model"]
    auroc_df = metrics.area_under_roc(
        metrics.count_labels_by_score(eval_df, groups), groups
    )
    quality_report = metrics.build_quality_report(
        metrics.compute_confusion_counts(eval_df, groups)
    )
    return {
        "patients": patients.withColumnRenamed("label", "later_label"),
        "quality": quality_report.join(
            auroc_df.selectExpr("model", "auroc AS score_auroc"), groups
        ),
    }
