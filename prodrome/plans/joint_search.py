"""Jointly tune the number of features and each estimator's hyperparameters."""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial, reduce

from pyspark.ml import Pipeline, PipelineModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from prodrome.concurrency import run_concurrently
from prodrome.learning import (
    BaggedLogisticRegression,
    TopFeatures,
    TrainingSet,
    VotingForest,
    evaluate,
    grid_search,
)
from prodrome.operators import metrics, sampling
from prodrome.plans.training import (
    BAG_COUNTS,
    PENALTIES,
    SEARCH_ITERATIONS,
    TREE_COUNTS,
)
from prodrome.settings import DEFAULT_SEED
from prodrome.sources.scratch import pin

FEATURE_COUNTS = (10, 100, 190)


@dataclass(frozen=True)
class JointSearchResult:
    """The refitted ``models`` and a ``report`` with the ``search``, ``quality`` and ``roc_points`` tables.

    The models take full feature vectors as input.
    """

    models: dict[str, PipelineModel | None]
    report: dict[str, DataFrame]


def run_joint_search(
    patients: DataFrame,
    feature_counts: Sequence[int] = FEATURE_COUNTS,
    penalties: Sequence[float] = PENALTIES,
    bag_counts: Sequence[int] = BAG_COUNTS,
    tree_counts: Sequence[int] = TREE_COUNTS,
    num_folds: int = sampling.DEFAULT_FOLDS,
    seed: int = DEFAULT_SEED,
) -> JointSearchResult:
    """Cross-validate a pipeline of ``TopFeatures`` and each estimator on the balanced training set.

    Feature selection is refitted for each fold, excluding its validation patients. The search table's ``setting``
    column holds the regularization penalty or the number of trees. Ties are broken in favour of fewer features.
    """
    split = sampling.case_control_split(patients, seed=seed)
    training = TrainingSet.of(split.where("in_train"))
    logistic = BaggedLogisticRegression(maxIter=SEARCH_ITERATIONS, seed=seed)
    forest = VotingForest(seed=seed)
    grids = {
        "bagged_logistic": (
            logistic,
            {logistic.regParam: penalties, logistic.numBags: bag_counts},
        ),
        "forest": (forest, {forest.numTrees: tree_counts}),
    }
    selector, tasks = TopFeatures(), {}
    for name, (estimator, grid) in grids.items():
        joint_grid = {selector.numFeatures: sorted(feature_counts)} | grid
        tasks[name] = partial(
            grid_search,
            Pipeline(stages=[selector, estimator]),
            joint_grid,
            training,
            num_folds,
            seed,
        )
    searches = run_concurrently(patients.sparkSession, tasks)

    tables = (
        search.table.withColumn("model", F.lit(name))
        for name, search in searches.items()
    )
    results = reduce(
        partial(DataFrame.unionByName, allowMissingColumns=True), tables
    ).selectExpr(
        "model",
        "numFeatures AS feature_count",
        "coalesce(regParam, double(numTrees)) AS setting",
        "numBags AS bags",
        *(
            "fold",
            "kept_indices",
            "train_rows",
            "validation_rows",
            "auroc",
            "mean_auroc",
            "chosen",
        ),
    )
    models = {name: search.model for name, search in searches.items()}
    counts = pin(
        evaluate(models, sampling.explode_subsets(split), ["subset"]).where(
            F.lit(training.has_both_classes)
        )
    )
    roc_points = metrics.compute_prediction_roc_points(counts, ["model", "subset"])
    return JointSearchResult(
        models,
        {
            "search": results,
            "quality": metrics.build_quality_report(counts),
            "roc_points": roc_points,
        },
    )
