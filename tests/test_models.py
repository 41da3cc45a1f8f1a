"""Test model queries against reference implementations or by their performance on held-out patients."""

import math

import numpy as np
import pandas as pd
import pytest

from prodrome.queries import jobs, models
from prodrome.queries.catalog import QUERIES
from prodrome.queries.features import patient_features
from tests import made_up
from tests.numpy_models import (
    run_gradient_descent,
    minimise_logistic_objective,
    logistic_objective,
    sigmoid,
)
from tests.support import (
    assert_plausible_sample_size,
    load_dense_dataset,
    pairwise_auroc,
    collect_rows,
    run_queries_concurrently,
    stated,
)


@pytest.fixture(scope="module")
def sample_result(spark, medium_data):
    queries = [
        query for query in QUERIES.values() if query.__module__ == models.__name__
    ]
    return run_queries_concurrently(spark, queries, medium_data)


def weight_vector(rows, columns):
    weights = {(row.event_source, row.feature): row.weight for row in rows}
    assert len(rows) == len(columns)
    return np.array([weights[name] for name in sorted(columns, key=columns.get)])


@pytest.mark.parametrize("data", ["medium_data", "odd_data"])
def test_logistic_fit_minimises_objective(spark, request, data):
    data_dir = request.getfixturevalue(data)
    _, matrix, labels, columns = load_dense_dataset(data_dir)
    weights = weight_vector(models.logistic_fit(spark, data_dir).collect(), columns)
    minimum = logistic_objective(
        minimise_logistic_objective(matrix, labels, 0.1), matrix, labels, 0.1
    )
    assert logistic_objective(weights, matrix, labels, 0.1) == pytest.approx(
        minimum, rel=1e-4
    )


@pytest.mark.parametrize(
    "data", ["medium_data", "odd_data", "data_without_cases", "empty_data"]
)
def test_gradient_descent_fit(spark, request, data):
    data_dir = request.getfixturevalue(data)
    _, matrix, labels, columns = load_dense_dataset(data_dir)
    weights = weight_vector(
        models.gradient_descent_logistic_fit(spark, data_dir).collect(), columns
    )
    assert weights == pytest.approx(
        run_gradient_descent(matrix, labels, 20), rel=1e-9, abs=1e-9
    )


def test_bagged_models_are_distinct_and_each_has_high_auroc(sample_result, medium_data):
    _, matrix, labels, columns = load_dense_dataset(medium_data)
    rows = sample_result(models.bagged_logistic_fit)
    bag_weights = [
        weight_vector([row for row in rows if row.bag_id == bag_id], columns)
        for bag_id in range(10)
    ]
    assert len({tuple(weights) for weights in bag_weights}) == 10
    assert all(
        pairwise_auroc(matrix @ weights, labels) > 0.85 for weights in bag_weights
    )
    assert all(
        abs(row.sample_size - len(labels)) <= 5 * math.sqrt(len(labels)) + 1
        for row in rows
    )


def test_stored_forest_is_well_formed_and_predictive(sample_result, medium_data):
    _, matrix, labels, columns = load_dense_dataset(medium_data)
    nodes = {
        (row.tree_id, row.node_no): row
        for row in sample_result(models.random_forest_fit)
    }
    for (tree_id, node_no), node in nodes.items():
        is_split = node.vote is None
        assert node_no < 2**11 and (
            node_no == 1 or nodes[tree_id, node_no // 2].vote is None
        )
        assert {
            (tree_id, 2 * node_no) in nodes,
            (tree_id, 2 * node_no + 1) in nodes,
        } == {is_split}
        assert {
            (node.event_source, node.feature) in columns,
            node.threshold is not None,
        } == {is_split}

    def predict_tree(vector, node):
        while node.vote is None:
            above_threshold = (
                vector[columns[node.event_source, node.feature]] > node.threshold
            )
            node = nodes[node.tree_id, 2 * node.node_no + above_threshold]
        return node.vote

    predictions = np.array(
        [
            sum(predict_tree(vector, nodes[tree, 1]) for tree in range(9)) > 4
            for vector in matrix
        ]
    )
    assert pairwise_auroc(predictions.astype(int), labels) > 0.65


@pytest.mark.parametrize(
    ("query", "settings", "least_area"),
    [
        (models.bagged_logistic_grid_search, (0.01, 0.1), 0.68),
        (models.forest_grid_search, (3, 9), 0.6),
    ],
)
def test_grid_searches(
    spark, sample_result, data_without_cases, query, settings, least_area
):
    rows = sorted(sample_result(query))
    assert [row[:2] for row in rows] == [
        (setting, fold) for setting in settings for fold in range(3)
    ]
    assert {row.train_rows + row.validation_rows for row in rows} == {
        sum(row.validation_rows for row in rows[:3])
    }
    assert all(row.mean_auroc > least_area for row in rows)
    assert {row[0] for row in rows if row.chosen} == {
        max(rows, key=lambda row: row.mean_auroc)[0]
    }

    single_class_rows = query(spark, data_without_cases).collect()
    assert [row.mean_auroc for row in single_class_rows] == [None] * 6
    assert {row[0] for row in single_class_rows if row.chosen} in ({0.1}, {3})


def test_out_of_fold_risks_match_models_trained_on_other_folds(
    sample_result, medium_data
):
    patient_ids, matrix, labels, _ = load_dense_dataset(medium_data)
    risks = pd.DataFrame(row.asDict() for row in sample_result(models.out_of_fold_risk))
    risks = risks.set_index("patient_id").loc[patient_ids]
    assert list(risks.label) == list(labels)
    for fold in range(3):
        in_fold = (risks.fold == fold).to_numpy()
        expected = sigmoid(
            matrix[in_fold]
            @ minimise_logistic_objective(matrix[~in_fold], labels[~in_fold], 0.1)
        )
        assert risks.probability[in_fold].to_numpy() == pytest.approx(
            expected, abs=0.02
        )
    assert (risks.prediction == (risks.probability > 0.5)).all()
    assert pairwise_auroc(risks.probability, labels) > 0.78


def test_basic_classifier_comparison(spark, sample_result, medium_data):
    rows = sorted(sample_result(models.basic_classifier_comparison))
    assert [row.model for row in rows] == ["forest_3", "forest_9", "logistic_descent"]
    assert len({(row.train_rows, row.test_rows) for row in rows}) == 1
    assert all(row.error_rate == row.errors / row.test_rows for row in rows)
    assert all(row.error_rate < 0.45 for row in rows[:2])
    assert (
        sorted(models.basic_classifier_comparison(spark, medium_data).collect()) == rows
    )


def test_single_source_comparison(sample_result, medium_data):
    _, _, labels, columns = load_dense_dataset(medium_data)
    rows = {
        row.feature_set: row for row in sample_result(models.single_source_comparison)
    }
    assert set(rows) == {"diagnosis", "lab", "medication", "vital", "all"}
    assert all(
        row.features == sum(name in (source, "all") for source, _ in columns)
        for name, row in rows.items()
    )
    assert len({(row.tn + row.fp, row.fn + row.tp) for row in rows.values()}) == 1
    assert_plausible_sample_size(rows["all"].fn + rows["all"].tp, labels.sum(), 0.2)
    assert all(rows[name].auroc > 0.6 for name in ("all", "diagnosis", "medication"))


def test_prediction_window_comparison(sample_result, medium_data):
    _, _, labels, _ = load_dense_dataset(medium_data)
    short_gap, long_gap = sorted(sample_result(models.prediction_window_comparison))
    assert (short_gap.gap_ms, long_gap.gap_ms) == (1_471_228_928, 31_536_000_000)
    assert long_gap.cases < short_gap.cases == labels.sum()
    assert long_gap.controls == short_gap.controls == (1 - labels).sum()
    assert min(short_gap.auroc, long_gap.auroc) > 0.62


@pytest.mark.parametrize("data", ["data_without_cases", "empty_data"])
def test_no_model_is_trained_without_both_classes(spark, request, data):
    data_dir = request.getfixturevalue(data)
    fit_queries = [
        models.bagged_logistic_fit,
        models.random_forest_fit,
        models.basic_classifier_comparison,
    ]
    comparisons = {
        models.single_source_comparison: 5,
        models.prediction_window_comparison: 2,
    }
    get_result = run_queries_concurrently(
        spark, [*fit_queries, *comparisons, models.out_of_fold_risk], data_dir
    )
    assert [get_result(query) for query in fit_queries] == [[], [], []]
    risks = [
        (row.probability, row.prediction) for row in get_result(models.out_of_fold_risk)
    ]
    assert risks == [(None, None)] * len(load_dense_dataset(data_dir)[0])
    for query, row_count in comparisons.items():
        assert [(row.fp, row.tp, row.auroc) for row in get_result(query)] == [
            (0, 0, None)
        ] * row_count


def test_models_handle_tiny_single_source_dataset_with_identical_features(
    spark, tmp_path
):
    # Synthetic patients with the same single diagnosis; half of them develop heart failure years later.
    encounters = [(f"P{i}", "2009", "401.1") for i in range(8)]
    encounters += [(f"P{i}", "2013", "428.0") for i in range(0, 8, 2)]
    rows = [
        {
            "encounter_id": pid + year,
            "patient_id": pid,
            "date_text": f"{year}-01-01T00:00:00Z",
            "icd9_code": code,
        }
        for pid, year, code in encounters
    ]
    data_dir = made_up.write_tables(tmp_path, {"encounter": rows, "encounter_dx": rows})
    assert [
        row.weight for row in models.bagged_logistic_fit(spark, data_dir).collect()
    ] == [0] * 10
    assert [
        row.node_no for row in models.random_forest_fit(spark, data_dir).collect()
    ] == [1] * 9
    assert {
        (row.fp, row.tp)
        for row in models.single_source_comparison(spark, data_dir).collect()
    } == {(0, 0)}
    assert models.forest_grid_search(spark, data_dir).count() == 6


def test_huge_sentinel_values_do_not_overflow_means_or_break_training(spark, tmp_path):
    tables = made_up.generate_edge_case_tables()
    # Synthetic lab results from an analyser that reports a failed test as a sentinel near the maximum double.
    failed_lab = {
        "date_text": "2000-01-01T00:00:00Z",
        "lab_name": "failing",
        "value_text": "1.7e308",
    }
    tables["lab_results"] += [
        failed_lab | {"patient_id": f"P{i}"} for i in range(20)
    ] * 3
    data_dir = made_up.write_tables(tmp_path, tables)
    gradient_descent_fit = models.gradient_descent_logistic_fit
    fit_queries = [
        models.logistic_fit,
        models.random_forest_fit,
        models.out_of_fold_risk,
        gradient_descent_fit,
    ]
    get_result = run_queries_concurrently(
        spark, [patient_features, *fit_queries], data_dir
    )
    means = [
        row.feature_value
        for row in get_result(patient_features)
        if row.feature == "failing"
    ]
    assert means == pytest.approx([1.7e308] * 20)
    for query in (models.logistic_fit, gradient_descent_fit):
        weights = [row.weight for row in get_result(query)]
        assert np.isfinite(weights).all() and np.any(weights)
    assert all(0 <= row.probability <= 1 for row in get_result(models.out_of_fold_risk))
    assert {row.tree_id for row in get_result(models.random_forest_fit)} == set(
        range(9)
    )


def test_joint_search_evaluates_all_combinations_and_selects_best(
    sample_result, medium_data
):
    rows = sample_result(models.joint_feature_model_search)
    num_features = len(load_dense_dataset(medium_data)[3])
    assert len({row[:4] for row in rows}) == len(rows) == 36
    assert all(
        row.kept_indices == sorted(set(row.kept_indices) & set(range(num_features)))
        for row in rows
    )
    assert all(
        len(row.kept_indices) == min(row.feature_count, num_features) for row in rows
    )
    assert (
        len({tuple(row.kept_indices) for row in rows if row.feature_count == 100}) == 3
    )
    for model, min_auroc in {"bagged_logistic": 0.68, "forest": 0.6}.items():
        model_rows = [row for row in rows if row.model == model]
        assert [row.mean_auroc for row in model_rows if row.chosen] == [
            max(row.mean_auroc for row in model_rows)
        ] * 3
        assert np.mean([row.auroc for row in model_rows if row.chosen]) > min_auroc


def test_backtest_scores_controls_with_model_trained_only_on_pre_cutoff_data(
    sample_result, medium_data
):
    patient_ids, matrix, labels, _ = load_dense_dataset(
        medium_data, "2014-01-01 00:00:00Z"
    )
    expected_risks = dict(
        zip(
            patient_ids,
            sigmoid(matrix @ minimise_logistic_objective(matrix, labels, 0.1)),
        )
    )
    later_labels = dict(collect_rows(stated("patient_labels", medium_data)))
    rows = sample_result(models.prospective_backtest)
    assert sorted(row.patient_id for row in rows) == sorted(
        pid for pid, label in zip(patient_ids, labels) if not label
    )
    assert (
        np.mean(
            [
                abs(row.probability - expected_risks[row.patient_id]) < 0.02
                for row in rows
            ]
        )
        >= 0.99
    )
    assert all(
        row.later_label == later_labels[row.patient_id] == (row.onset_time is not None)
        for row in rows
    )
    assert all(row.prediction == (row.probability > 0.5) for row in rows) and any(
        row.later_label for row in rows
    )


def test_models_reach_high_auroc_on_large_dataset(spark, large_data):
    searches = {
        models.bagged_logistic_grid_search: 0.85,
        models.forest_grid_search: 0.7,
    }
    other_queries = [
        models.joint_feature_model_search,
        models.prospective_backtest,
        jobs.candidate_list_study,
    ]
    get_result = run_queries_concurrently(
        spark, [*other_queries, *searches, jobs.heart_failure_study], large_data
    )
    for search, min_auroc in searches.items():
        assert (
            min(row.mean_auroc for row in get_result(search) if row.chosen) > min_auroc
        )
    joint_aurocs = {
        row.model: row.mean_auroc
        for row in get_result(models.joint_feature_model_search)
        if row.chosen
    }
    assert joint_aurocs["bagged_logistic"] > 0.85 and joint_aurocs["forest"] > 0.7
    assert (
        min(
            row.auroc
            for row in get_result(jobs.heart_failure_study)
            + get_result(jobs.candidate_list_study)
        )
        > 0.7
    )
    risks = [
        (row.probability, row.later_label)
        for row in get_result(models.prospective_backtest)
    ]
    assert pairwise_auroc(*zip(*risks)) > 0.7


def test_comparisons_meet_stricter_thresholds_on_large_dataset(spark, large_data):
    basic_query = models.basic_classifier_comparison
    source_query = models.single_source_comparison
    get_result = run_queries_concurrently(
        spark,
        [basic_query, source_query, models.prediction_window_comparison],
        large_data,
    )
    error_rates = {row.model: row.error_rate for row in get_result(basic_query)}
    assert error_rates["forest_3"] < 0.3 and error_rates["forest_9"] < 0.3
    assert (
        min(row.auroc for row in get_result(source_query) if row.feature_set != "vital")
        > 0.6
    )
    short_gap, long_gap = sorted(get_result(models.prediction_window_comparison))
    assert short_gap.cases >= 2000 and short_gap.auroc > 0.78
    assert long_gap.auroc > (0.78 if long_gap.cases >= 2000 else 0.62)
