"""Cross-validation and evaluation for any Spark ML classifier with the default column names.

Unlike ``CrossValidator``, the grid search fits folds concurrently, reports per-fold metrics, computes
unbinned AUROC for all models in one pass, and handles folds with a missing class.
"""

from collections import Counter
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass
from functools import reduce
from itertools import product
from statistics import fmean
from typing import Any

from pyspark.ml import Estimator, Pipeline, PipelineModel, Transformer
from pyspark.ml.functions import vector_to_array
from pyspark.ml.param import Param
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from prodrome.concurrency import map_concurrently
from prodrome.functions.constants import create_literal_df
from prodrome.learning.stages import TopFeatures
from prodrome.learning.training_set import TrainingSet
from prodrome.operators.metrics import (
    area_under_roc,
    compute_confusion_counts_per_model,
    count_labels_by_score,
)
from prodrome.operators.sampling import DEFAULT_FOLDS, with_folds
from prodrome.settings import DEFAULT_SEED
from prodrome.sources.scratch import pin

_SQL_TYPES = {
    bool: "boolean",
    int: "int",
    float: "double",
    str: "string",
    list: "array<int>",
}
_FOLD_SCHEMA = "fold int, train_rows bigint, validation_rows bigint, auroc double, mean_auroc double, chosen boolean"


class _Folds:
    """A k-fold split of a training set, with class counts per fold."""

    def __init__(self, training: TrainingSet, count: int, seed: int):
        self.spark = training.rows.sparkSession
        self.numbers = range(count)
        self._rows = with_folds(training.rows, count, seed)
        self._totals = (training.controls, training.cases)
        class_counts = self._rows.groupBy("fold", "label").count().collect()
        self._sizes = Counter(
            {(fold, label): size for fold, label, size in class_counts}
        )

    def inside(self, fold: int) -> DataFrame:
        return self._rows.where(f"fold = {fold}")

    def outside(self, fold: int) -> DataFrame:
        return self._rows.where(f"fold != {fold}")

    def classes_inside(self, fold: int) -> list[int]:
        return [self._sizes[fold, label] for label in (0, 1)]

    def classes_outside(self, fold: int) -> list[int]:
        return [
            total - held_out
            for total, held_out in zip(self._totals, self.classes_inside(fold))
        ]


@dataclass(frozen=True)
class Search:
    """Grid search result: a metrics ``table``, the ``chosen`` parameters, and the refitted ``model``.

    The table has one row per param map and fold, and includes each fold's ``kept_indices`` if the estimator is a
    pipeline that starts with ``TopFeatures``. The model is ``None`` if the training set is missing a class.
    """

    table: DataFrame
    chosen: dict[str, Any]
    model: Transformer | None


def grid_search(
    learner: Estimator,
    grid: Mapping[Param, Sequence],
    training: TrainingSet,
    folds: int = DEFAULT_FOLDS,
    seed: int = DEFAULT_SEED,
) -> Search:
    """Select the combination of ``grid`` values with the best mean AUROC, then refit on all rows.

    AUROC is computed from raw predictions on held-out folds, which all param maps share. It is null for a
    fold whose training or validation split is missing a class. Ties go to the earlier param map.
    """
    param_values = [
        [param.typeConverter(value) for value in values]
        for param, values in grid.items()
    ]
    param_maps = [dict(zip(grid, values)) for values in product(*param_values)]
    if not param_maps:
        raise ValueError("Every searched parameter needs at least one value.")
    splits = _Folds(training, folds, seed)
    aurocs, fold_models = _cross_validate(learner, param_maps, splits)
    mean_aurocs = [
        fmean(fold_aurocs.values()) if fold_aurocs else None for fold_aurocs in aurocs
    ]
    best_index = max(
        range(len(param_maps)), key=lambda index: mean_aurocs[index] or 0.0
    )

    named_params = [
        {param.name: value for param, value in param_map.items()}
        for param_map in param_maps
    ]
    rows = [
        {
            **named_params[index],
            "fold": fold,
            "train_rows": sum(splits.classes_outside(fold)),
            "validation_rows": sum(splits.classes_inside(fold)),
            "auroc": aurocs[index].get(fold),
            "mean_auroc": mean_aurocs[index],
            "chosen": index == best_index,
        }
        for index in range(len(param_maps))
        for fold in splits.numbers
    ]
    param_fields = [
        f"{name} {_SQL_TYPES[type(value)]}" for name, value in named_params[0].items()
    ]
    if isinstance(learner, Pipeline) and isinstance(
        selector := learner.getStages()[0], TopFeatures
    ):
        param_fields.append("kept_indices array<int>")
        for row, (index, fold) in zip(
            rows, product(range(len(param_maps)), splits.numbers)
        ):
            model = fold_models.get((index, fold))
            subset = (
                model.stages[0]
                if model
                else selector.fit(splits.outside(fold), param_maps[index])
            )
            row["kept_indices"] = subset.getIndices()
    metrics_df = create_literal_df(
        splits.spark, rows, ", ".join([*param_fields, _FOLD_SCHEMA])
    )
    model = (
        learner.fit(training.rows, param_maps[best_index])
        if training.has_both_classes
        else None
    )
    return Search(metrics_df, named_params[best_index], model)


def _fit_all(
    learner: Estimator, param_maps: list[dict], train_df: DataFrame
) -> dict[int, Transformer]:
    """Fit one model per param map and return the models keyed by param map index."""
    if isinstance(learner, Pipeline) and isinstance(
        selector := learner.getStages()[0], TopFeatures
    ):
        if [param for param in param_maps[0] if param.parent == selector.uid] == [
            selector.numFeatures
        ]:
            return _fit_per_feature_count(learner, param_maps, train_df)
    models = learner.fitMultiple(train_df, param_maps)
    return dict(
        map_concurrently(
            train_df.sparkSession, lambda _param_map: next(models), param_maps
        )
    )


def _fit_per_feature_count(
    learner: Pipeline, param_maps: list[dict], train_df: DataFrame
) -> dict[int, Transformer]:
    """Fit one pipeline per param map, ranking features once and filtering vectors once per feature count."""
    selector, *later_stages = learner.getStages()
    feature_counts = sorted(
        {param_map[selector.numFeatures] for param_map in param_maps}
    )
    subsets = selector.subsets(train_df, feature_counts)
    subset_dfs = map_concurrently(
        train_df.sparkSession, lambda subset: pin(subset.transform(train_df)), subsets
    )

    def fit_pipeline(param_map: dict) -> PipelineModel:
        index = feature_counts.index(param_map[selector.numFeatures])
        return PipelineModel(
            [
                subsets[index],
                *Pipeline(stages=later_stages).fit(subset_dfs[index], param_map).stages,
            ]
        )

    return dict(
        enumerate(map_concurrently(train_df.sparkSession, fit_pipeline, param_maps))
    )


def _cross_validate(
    learner: Estimator, param_maps: list[dict], splits: _Folds
) -> tuple[list[dict[int, float]], dict[tuple[int, int], Transformer]]:
    """Return each param map's AUROC per valid fold, and the models keyed by (param map index, fold)."""
    fold_models = {}

    def score_fold(fold: int) -> DataFrame:
        models = _fit_all(learner, param_maps, splits.outside(fold))

        def score_model(index: int) -> DataFrame:
            model = fold_models[index, fold] = models[index]
            score = vector_to_array(F.col("rawPrediction"))[1].alias("score")
            return model.transform(splits.inside(fold)).select(
                F.lit(index).alias("setting"), "fold", "label", score
            )

        return _union(
            map_concurrently(splits.spark, score_model, range(len(param_maps)))
        )

    aurocs = [{} for _ in param_maps]
    valid_folds = [
        fold
        for fold in splits.numbers
        if all(splits.classes_inside(fold) + splits.classes_outside(fold))
    ]
    if valid_folds:
        group_cols = ["setting", "fold"]
        scores_df = _union(map_concurrently(splits.spark, score_fold, valid_folds))
        for row in area_under_roc(
            count_labels_by_score(scores_df, group_cols), group_cols
        ).collect():
            aurocs[row.setting][row.fold] = row.auroc
    return aurocs, fold_models


def out_of_fold(
    learner: Estimator,
    training: TrainingSet,
    folds: int = DEFAULT_FOLDS,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Return each patient's ``fold`` and out-of-fold ``probability`` and ``prediction``.

    Both outputs are null when the fold's training split is missing a class.
    """
    splits = _Folds(training, folds, seed)

    def score_fold(fold: int) -> DataFrame:
        validation_df = splits.inside(fold)
        probability = F.lit(None)
        prediction = F.lit(None)
        if all(splits.classes_outside(fold)):
            validation_df = learner.fit(splits.outside(fold)).transform(validation_df)
            probability = vector_to_array(F.col("probability"))[1]
            prediction = F.col("prediction")
        output_cols = probability.cast("double").alias("probability"), prediction.cast(
            "int"
        ).alias("prediction")
        return validation_df.select("patient_id", "label", "fold", *output_cols)

    return _union(map_concurrently(splits.spark, score_fold, splits.numbers))


def evaluate(
    models: Mapping[str, Transformer | None],
    df: DataFrame,
    group_cols: Sequence[str] = (),
) -> DataFrame:
    """Compute confusion counts per ``model`` and group in one pass. A ``None`` model always predicts 0."""
    columns = df.columns
    for name, model in models.items():
        scored_df = (
            model.transform(df) if model else df.withColumn("prediction", F.lit(0.0))
        )
        df = scored_df.select(*columns, F.col("prediction").alias(name))
        columns = [*columns, name]
    return compute_confusion_counts_per_model(df, list(models), group_cols)


def _union(dfs: Iterable[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, dfs)
