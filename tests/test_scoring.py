import numpy as np
import pandas as pd
import pytest

from prodrome.operators.features import FEATURE_SCHEMA
from prodrome.operators.forest_scoring import score_with_forest
from prodrome.operators.scoring import StoredEnsemble
from prodrome.queries.inputs import load_history_features
from prodrome.sources.exports import read_table
from prodrome.sources.layouts import BAG_WEIGHTS, FOREST_NODES, TABLE_SCHEMAS
from prodrome.sources.scratch import pin
from tests.numpy_models import sigmoid
from tests.support import assert_same_rows, collect_rows, stated


@pytest.fixture(scope="module")
def features(spark, odd_data):
    return pin(load_history_features(spark, odd_data))


@pytest.fixture(scope="module")
def weights(spark, odd_data):
    return read_table(spark, odd_data, BAG_WEIGHTS)


def test_output_columns_and_threshold_are_configurable(odd_data, features, weights):
    scored = StoredEnsemble(weights).by_mean_margin(features, 0.9, None, None, "alarm")
    risks = collect_rows(stated("score_mean_margin", odd_data))
    expected = [(pid, int(probability > 0.9)) for pid, _, probability, _ in risks]
    assert scored.columns == ["patient_id", "alarm"]
    assert_same_rows(scored, expected)


def test_scoring_warns_and_returns_input_when_all_outputs_are_disabled(
    features, weights
):
    with pytest.warns(UserWarning, match="switched off"):
        assert (
            StoredEnsemble(weights).by_mean_margin(features, 0.5, None, None, None)
            is features
        )


def test_scoring_rules_agree_for_single_bag(features, weights):
    agreement = (
        StoredEnsemble(weights.where("bag_id = 0")).rule_agreement(features).collect()
    )
    assert agreement and all(
        row.by_margin == row.by_probability == row.by_vote for row in agreement
    )


def test_empty_ensemble_returns_no_rows(features, weights):
    model = StoredEnsemble(weights.where("bag_id = 99"))
    rules = model.by_mean_margin, model.by_mean_probability, model.by_majority_vote
    for score_fn in (*rules, model.rule_agreement, model.highest_risks):
        assert score_fn(features).collect() == []


def test_empty_forest_predicts_zero_for_all_patients(
    spark, empty_data, odd_data, features
):
    patient_ids = stated("patient_vectors", odd_data)["patient_id"].to_pylist()
    scored = score_with_forest(features, read_table(spark, empty_data, FOREST_NODES))
    assert_same_rows(scored, [(pid, 0, 0, 0) for pid in patient_ids])


def test_forest_scores_are_unchanged_above_max_embedded_nodes(
    spark, odd_data, features
):
    scored = score_with_forest(
        features, read_table(spark, odd_data, FOREST_NODES), max_embedded_nodes=10
    )
    assert_same_rows(scored, stated("score_forest_vote", odd_data))


def test_large_ensemble_matches_numpy_for_all_scoring_rules(spark):
    rng = np.random.default_rng(0)
    feature_keys = [("lab", "a"), ("lab", "b"), ("intercept", "")]
    matrix = rng.normal(size=(5000, 3)) * (rng.random((5000, 3)) < [0.5, 0.9, 1])
    weights = pd.DataFrame(
        [
            (bag_id, *feature_keys[i], matrix[bag_id, i])
            for bag_id, i in zip(*np.nonzero(matrix))
        ]
    )
    model = StoredEnsemble(spark.createDataFrame(weights, TABLE_SCHEMAS[BAG_WEIGHTS]))
    rows = [
        ("P0", "lab", "a", 2.0),
        ("P1", "lab", "a", -1.0),
        ("P1", "lab", "b", 3.0),
        ("P2", "lab", "unknown", 9.0),
    ]
    features_df = spark.createDataFrame(rows, FEATURE_SCHEMA)
    patient_ids = ["P0", "P1", "P2"]
    margins = np.array([[2, 0, 1], [-1, 3, 1], [0, 0, 1]]) @ matrix.T
    expected = [
        margins.mean(axis=1),
        sigmoid(margins).mean(axis=1),
        (margins > 0).sum(axis=1),
    ]
    for rule, values in zip(
        [model.by_mean_margin, model.by_mean_probability, model.by_majority_vote],
        expected,
    ):
        assert_same_rows(
            [row[:2] for row in collect_rows(rule(features_df))],
            list(zip(patient_ids, values.tolist())),
        )


def test_margin_sign_is_preserved_on_intermediate_overflow(spark):
    weights = [
        (bag_id, "lab", name, weight)
        for bag_id in (0, 1)
        for name, weight in (("a", 2.0), ("b", -3.0))
    ]
    model = StoredEnsemble(spark.createDataFrame(weights, TABLE_SCHEMAS[BAG_WEIGHTS]))
    # Synthetic lab results with sentinel values near the maximum double.
    rows = [
        (pid, "lab", name, 1.7e308)
        for pid, name in (("low", "a"), ("low", "b"), ("high", "a"))
    ]
    features_df = spark.createDataFrame(rows, FEATURE_SCHEMA)
    expected = [("high", 1.0, 1), ("low", 0.0, 0)]
    assert_same_rows(model.by_mean_margin(features_df).drop("margin"), expected)
    assert_same_rows(model.by_mean_probability(features_df), expected)
    assert_same_rows(
        model.by_majority_vote(features_df), [("high", 2, 2, 1), ("low", 0, 2, 0)]
    )
    assert model.mean_margins(features_df).where(
        "patient_id = 'low'"
    ).first().margin == pytest.approx(-1.7e308)
