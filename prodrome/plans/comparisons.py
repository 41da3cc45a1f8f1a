"""Compare classifiers, event sources or prediction gaps on a single split, without hyperparameter tuning."""

from collections.abc import Sequence
from functools import partial, reduce

from pyspark.ml import Transformer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from prodrome.concurrency import map_concurrently, run_concurrently
from prodrome.functions.constants import typed_literal
from prodrome.learning import (
    FeatureRange,
    GradientDescentLogistic,
    TrainingSet,
    VotingForest,
    evaluate,
    plain_logistic,
)
from prodrome.operators import metrics, sampling
from prodrome.operators.cohort import with_onsets
from prodrome.operators.features import aggregate_per_gap
from prodrome.operators.loading import EVENT_SOURCES
from prodrome.operators.summaries import fill_missing_groups
from prodrome.plans.dataset import Dataset
from prodrome.plans.training import SEARCH_ITERATIONS, TREE_COUNTS
from prodrome.reporting import log_summary
from prodrome.settings import DEFAULT_GAP_MS, DEFAULT_SEED, HEART_FAILURE, YEAR_GAP_MS

_QUALITY_COLUMNS = [*metrics.CONFUSION_CELLS, "accuracy", "auroc"]


def _evaluate_on_test_set(
    models: dict[str, Transformer | None], split: DataFrame
) -> DataFrame:
    counts = evaluate(models, split.where("in_test"))
    return metrics.with_rates(fill_missing_groups(counts, "model", models))


def _fit_quick_logistic(
    training: TrainingSet, stage: FeatureRange
) -> Transformer | None:
    if not training.has_both_classes:
        return None
    return plain_logistic(maxIter=SEARCH_ITERATIONS).fit(stage.transform(training.rows))


def compare_classifiers(
    patients: DataFrame,
    tree_counts: Sequence[int] = TREE_COUNTS,
    seed: int = DEFAULT_SEED,
) -> dict[str, DataFrame]:
    """Compare gradient descent logistic regression with small forests on any ``patient_id, label, features`` table.

    Returns the test ``errors`` per model (empty if the training set is missing a class) and the ``subset_sizes``.
    """
    split = sampling.balanced_test_split(patients, seed=seed)
    sizes = sampling.subset_sizes(split)
    log_summary("Patients", sizes)
    training = TrainingSet.of(split.where("in_train"))
    models = dict.fromkeys(
        ["logistic_descent", *(f"forest_{n_trees}" for n_trees in tree_counts)]
    )
    if training.has_both_classes:
        estimators = [
            GradientDescentLogistic(),
            *(VotingForest(numTrees=n_trees, seed=seed) for n_trees in tree_counts),
        ]
        fitted = map_concurrently(
            patients.sparkSession,
            lambda estimator: estimator.fit(training.rows),
            estimators,
        )
        models = dict(zip(models, fitted))
    errors = _evaluate_on_test_set(models, split).selectExpr(
        "model",
        f"{training.cases + training.controls}L AS train_rows",
        "pairs AS test_rows",
        "errors",
        "error_rate",
    )
    return {
        "subset_sizes": sizes,
        "errors": errors.where(F.lit(training.has_both_classes)),
    }


def compare_sources(dataset: Dataset, seed: int = DEFAULT_SEED) -> DataFrame:
    """Return test metrics for logistic models trained on each event source separately and on ``all`` sources."""
    source_stats = dataset.space.dictionary.groupBy("event_source").agg(
        F.min("feature_index"), F.count("*")
    )
    ranges = dict.fromkeys(EVENT_SOURCES, (0, 0)) | {"all": (0, dataset.space.size)}
    ranges |= {
        source: (start, start + count)
        for source, start, count in source_stats.collect()
    }

    split = sampling.case_control_split(dataset.patients, seed=seed)
    training = TrainingSet.of(split.where("in_train"))
    # Features excluded from training get zero weight, so each model can be evaluated on the full vectors.
    tasks = {
        name: partial(_fit_quick_logistic, training, FeatureRange(indexRange=span))
        for name, span in ranges.items()
    }
    results = _evaluate_on_test_set(run_concurrently(split.sparkSession, tasks), split)
    sizes = typed_literal(
        {name: stop - start for name, (start, stop) in ranges.items()},
        "map<string, bigint>",
    )
    return results.select(
        F.col("model").alias("feature_set"),
        sizes[F.col("model")].alias("features"),
        *_QUALITY_COLUMNS,
    )


def compare_gaps(
    events: DataFrame,
    gaps_ms: Sequence[int] = (DEFAULT_GAP_MS, YEAR_GAP_MS),
    code: str = HEART_FAILURE,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Return class counts and logistic model test metrics for each gap between patient history and onset."""
    features_by_gap = aggregate_per_gap(with_onsets(events, code), gaps_ms)

    def evaluate_gap(gap_ms: int) -> DataFrame:
        split = sampling.case_control_split(
            Dataset.of(features_by_gap[gap_ms]).patients, seed=seed
        )
        sizes = sampling.subset_sizes(split).where("subset = 'all'").first()
        model = _fit_quick_logistic(
            TrainingSet.of(split.where("in_train")), FeatureRange()
        )
        return _evaluate_on_test_set({"logistic": model}, split).selectExpr(
            f"{gap_ms}L AS gap_ms",
            f"{sizes.cases}L AS cases",
            f"{sizes.controls}L AS controls",
            *_QUALITY_COLUMNS,
        )

    return reduce(
        DataFrame.unionByName,
        map_concurrently(events.sparkSession, evaluate_gap, gaps_ms),
    )
