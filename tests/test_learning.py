"""Tests for the Spark ML stages, using synthetic patients whose label depends on the first two features."""

import numpy as np
import pytest
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.linalg import Vectors
from pyspark.ml.tuning import CrossValidator, ParamGridBuilder
from pyspark.sql import functions as F

from prodrome.learning import (
    BaggedLogisticRegression,
    FeatureRange,
    GradientDescentLogistic,
    LogisticEnsembleModel,
    TopFeatures,
    TrainingSet,
    VotingForest,
    grid_search,
    plain_logistic,
)
from prodrome.operators.sampling import draw_bootstrap_samples, with_folds
from tests.numpy_models import run_gradient_descent, minimise_logistic_objective
from tests.support import pairwise_auroc


@pytest.fixture(scope="module")
def training(spark):
    """Build a training set with six features: two informative, two noise, one constant and one all-zero."""
    rng = np.random.default_rng(0)
    matrix = rng.normal(size=(600, 4)) * [1, 5, 1, 1] * (rng.random((600, 4)) < 0.8)
    labels = matrix @ [2, -0.4, 0, 0] + rng.normal(size=600) > 0
    rows = [
        (
            f"P{patient_no}",
            int(label),
            Vectors.sparse(
                6, {i: value for i, value in enumerate([*row, 3.0]) if value}
            ),
        )
        for patient_no, (row, label) in enumerate(zip(matrix, labels))
    ]
    return TrainingSet.of(
        spark.createDataFrame(rows, ["patient_id", "label", "features"])
    )


def to_numpy_arrays(patients_df):
    rows = patients_df.orderBy("patient_id").collect()
    return np.array([row.features.toArray() for row in rows]), np.array(
        [row.label for row in rows]
    )


def test_each_bag_minimises_objective_on_its_bootstrap_sample(training):
    model = BaggedLogisticRegression(numBags=3, regParam=0.05, seed=7).fit(
        training.rows
    )
    matrix, labels = to_numpy_arrays(training.rows)
    for bag_id, weights in enumerate(model.getWeights()):
        copies = [
            row.copies
            for row in draw_bootstrap_samples(training.rows, [bag_id], 7)
            .orderBy("patient_id")
            .collect()
        ]
        expected_weights = minimise_logistic_objective(
            matrix.repeat(copies, axis=0), labels.repeat(copies), 0.05
        )
        assert weights == pytest.approx(expected_weights, abs=1e-3)
        assert weights[4:] == [0, 0]
        assert model.getSampleSizes()[bag_id] == sum(copies)


def test_bagging_handles_empty_and_single_class_bags(training):
    model = BaggedLogisticRegression(numBags=12, maxIter=5).fit(
        training.rows.where("patient_id IN ('P0', 'P1')")
    )
    assert 0 in model.getSampleSizes()
    assert np.isfinite(model.getWeights()).all()


def test_gradient_descent_matches_numpy_reference(training):
    (weights,) = GradientDescentLogistic(maxIter=7).fit(training.rows).getWeights()
    assert weights == pytest.approx(
        run_gradient_descent(*to_numpy_arrays(training.rows), steps=7), abs=1e-9
    )


@pytest.mark.parametrize(
    ("params", "probability", "prediction"),
    [
        ({}, 0.582570, 1),
        ({"threshold": 0.6}, 0.582570, 0),
        ({"probabilityCol": ""}, None, 1),
        ({"rawPredictionCol": ""}, 0.545293, 1),
        ({"rawPredictionCol": "", "probabilityCol": ""}, None, 0),
        (
            {"rawPredictionCol": "", "probabilityCol": "", "rule": "mean_margin"},
            None,
            1,
        ),
        ({"rule": "majority_vote"}, 1 / 3, 0),
    ],
)
def test_outputs_follow_ensemble_rule(spark, params, probability, prediction):
    patient_df = spark.createDataFrame([(Vectors.dense(1.0),)], ["features"])
    scored = (
        LogisticEnsembleModel(weights=[[2.0], [-0.5], [-0.5]], **params)
        .transform(patient_df)
        .first()
        .asDict()
    )
    assert scored["prediction"] == prediction
    assert scored.get("probability", [None, None])[1] == pytest.approx(
        probability, abs=1e-6
    )
    assert list(scored.get("rawPrediction", [])) == pytest.approx(
        [] if "rawPredictionCol" in params else [0, 1 / 3]
    )


def test_model_without_output_columns_warns_and_returns_input(training):
    model = LogisticEnsembleModel(
        weights=[[0.0] * 6], rawPredictionCol="", probabilityCol="", predictionCol=""
    )
    with pytest.warns(UserWarning, match="switched off"):
        assert model.transform(training.rows) is training.rows


def test_forest_matches_majority_vote_of_mllib_trees(training):
    mllib_model = RandomForestClassifier(numTrees=4, maxDepth=10, seed=3).fit(
        training.rows
    )
    votes = sum(
        tree.transform(training.rows).select("prediction").toPandas().prediction
        for tree in mllib_model.trees
    )
    scored = (
        VotingForest(numTrees=4, seed=3)
        .fit(training.rows)
        .transform(training.rows)
        .collect()
    )
    assert (votes == 2).any()
    assert [row.prediction for row in scored] == list(votes > 2)
    for row in scored:
        assert (
            list(row.probability)
            == list(row.rawPrediction)
            == [1 - row.prediction, row.prediction]
        )


def test_seeded_forest_is_deterministic_regardless_of_row_order(training):
    shuffled = TrainingSet.of(
        training.rows.repartition(5).sortWithinPartitions(F.desc("patient_id"))
    )
    nodes = VotingForest().fit(training.rows).getNodes()
    assert VotingForest().fit(shuffled.rows).getNodes() == nodes
    assert VotingForest(seed=1).fit(training.rows).getNodes() != nodes


def test_forest_from_param_grid_matches_standalone_fit(training):
    forest = VotingForest(maxDepth=3)
    small_model, large_model = forest.fit(
        training.rows, [{forest.numTrees: 2}, {forest.numTrees: 5}]
    )
    assert {node.tree_id for node in large_model.getNodes()} == set(range(5))
    assert small_model.getNodes() == forest.setNumTrees(2).fit(training.rows).getNodes()


def test_informative_features_are_selected_first(training):
    model = TopFeatures(numFeatures=2).fit(training.rows)
    assert model.getIndices() == [0, 1]
    assert (
        list(model.transform(training.rows).first().features)
        == [*training.rows.first().features][:2] + [0] * 4
    )
    assert TopFeatures(numFeatures=50).fit(training.rows).getIndices() == list(range(6))


@pytest.mark.parametrize(
    ("learner_class", "params"),
    [
        (BaggedLogisticRegression, {"numBags": 2, "maxIter": 5}),
        (VotingForest, {"maxDepth": 4}),
    ],
)
def test_estimators_work_with_feature_selector_in_cross_validator(
    training, tmp_path, learner_class, params
):
    selector = FeatureRange(outputCol="chosen_features")
    cross_validator = CrossValidator(
        estimator=Pipeline(
            stages=[selector, learner_class(featuresCol="chosen_features", **params)]
        ),
        estimatorParamMaps=ParamGridBuilder()
        .addGrid(selector.indexRange, [[2, 6], [0, 2]])
        .build(),
        evaluator=BinaryClassificationEvaluator(),
        numFolds=2,
        parallelism=2,
        seed=1,
    )
    cv_model = cross_validator.fit(training.rows)
    assert cv_model.avgMetrics[0] < 0.6 and cv_model.avgMetrics[1] > 0.75

    cv_model.bestModel.save(str(tmp_path / "model"))
    loaded_model = PipelineModel.load(str(tmp_path / "model"))
    assert (
        loaded_model.transform(training.rows).collect()
        == cv_model.transform(training.rows).collect()
    )


def test_grid_search_evaluates_held_out_folds_and_refits_best_model(training):
    estimator = plain_logistic()
    search = grid_search(
        estimator, {estimator.regParam: [50, 0.01]}, training, folds=2, seed=5
    )
    folds_df = with_folds(training.rows, 2, 5)
    rows = search.table.collect()
    for row in rows:
        held_out, labels = to_numpy_arrays(folds_df.where(f"fold = {row.fold}"))
        weights = minimise_logistic_objective(
            *to_numpy_arrays(folds_df.where(f"fold != {row.fold}")), row.regParam
        )
        assert (row.train_rows, row.validation_rows) == (600 - len(labels), len(labels))
        assert row.auroc == pytest.approx(
            pairwise_auroc(held_out @ weights, labels), abs=5e-4
        )
        fold_aurocs = [other.auroc for other in rows if other.regParam == row.regParam]
        assert row.mean_auroc == pytest.approx(np.mean(fold_aurocs))
        assert row.chosen == (row.mean_auroc == max(other.mean_auroc for other in rows))
    assert len(rows) == 4
    expected_weights = minimise_logistic_objective(
        *to_numpy_arrays(training.rows), search.chosen["regParam"]
    )
    assert search.model.getWeights()[0] == pytest.approx(expected_weights, abs=1e-3)


def test_grid_search_falls_back_to_first_params_when_no_fold_can_be_evaluated(training):
    case_id = training.rows.where("label = 1").first().patient_id
    single_case_training = TrainingSet.of(
        training.rows.where(f"label = 0 OR patient_id = '{case_id}'")
    )
    forest = VotingForest()
    search = grid_search(forest, {forest.numTrees: [3, 9]}, single_case_training)
    assert {
        (row.numTrees, row.auroc, row.mean_auroc, row.chosen)
        for row in search.table.collect()
    } == {
        (3, None, None, True),
        (9, None, None, False),
    }
    assert search.model is not None
