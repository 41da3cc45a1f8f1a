import zlib
from collections import Counter

import numpy as np
import pytest

from prodrome.llm import quality, queries
from prodrome.llm.quality import Training, fit_quality_model
from tests.llm.corpus import (
    make_corpus_df,
    numeric_gradient,
    make_edge_case_rows,
    generate_text,
    read_sample_rows,
    collect_retained_rows,
)

FAST_TRAINING = Training(steps=200)


def document(number):
    """Return a (doc_id, text) row with six passages. Odd IDs have one synthetic spam passage at a varying position."""
    passages = [
        generate_text(f"{number} {index}", quality.PASSAGE_WORDS) for index in range(6)
    ]
    if number % 2:
        passages[number // 2 % 6] = passages[0].upper().replace(" ", "!! ")
    return number, " ".join(passages)


def make_labels_df(spark, labels):
    return spark.createDataFrame(labels, "doc_id long, quality int")


@pytest.fixture(scope="module")
def model(spark):
    labels = [(i, 1 - i % 2) for i in range(120)] + [
        (0, 1),
        (None, 1),
        (3, None),
        (4, 7),
        (9001, 0),
        (5000, 1),
    ]
    return fit_quality_model(
        make_corpus_df(spark, [*map(document, range(120)), *make_edge_case_rows()]),
        make_labels_df(spark, labels),
        FAST_TRAINING,
    )


def test_attention_identifies_spam_passage_using_only_document_labels(spark, model):
    scored_rows = model.score(
        make_corpus_df(spark, list(map(document, range(200, 260))))
    ).collect()
    assert all((row.score < quality.THRESHOLD) == row.doc_id % 2 for row in scored_rows)
    assert all(
        np.argmax(row.attention) == row.doc_id // 2 % 6
        for row in scored_rows
        if row.doc_id % 2
    )
    assert all(sum(row.attention) == pytest.approx(1) for row in scored_rows)


def test_scores_and_filters_edge_case_rows(spark, model):
    rows = [*make_edge_case_rows(), document(201)]
    docs_df = make_corpus_df(spark, rows)
    scored_rows = model.score(docs_df).collect()
    assert Counter(row.doc_id for row in scored_rows) == Counter(
        doc_id for doc_id, _ in rows
    )
    assert [row[1:] for row in scored_rows if row.doc_id in (9001, 9002, 9003)] == [
        (0.0, [])
    ] * 3
    retained_counts = Counter(
        doc_id
        for doc_id, _ in collect_retained_rows(
            model.keep_good(docs_df), docs_df
        ).elements()
    )
    assert retained_counts == Counter(
        row.doc_id for row in scored_rows if row.score >= quality.THRESHOLD
    )
    assert (
        retained_counts[9004] == 2
        and retained_counts[9006] == 1
        and retained_counts[201] == 0
    )


def test_handles_empty_labels_and_empty_corpus(spark, model):
    docs_df = make_corpus_df(spark, [(1, "some words"), (2, None)])
    untrained_model = fit_quality_model(docs_df, make_labels_df(spark, []))
    assert {
        row.doc_id: row.score for row in untrained_model.score(docs_df).collect()
    } == {1: 0.5, 2: 0.0}
    assert (
        model.score(make_corpus_df(spark, [])).collect()
        == model.keep_good(make_corpus_df(spark, [])).collect()
        == []
    )


def test_capped_training_sample_is_independent_of_row_order(spark):
    rows = list(map(document, range(60)))
    labels = [(i, 1 - i % 2) for i in range(60)]
    config = Training(max_documents=30, max_passages=100, steps=5)
    baseline_model = fit_quality_model(
        make_corpus_df(spark, rows), make_labels_df(spark, labels), config
    )
    reordered_model = fit_quality_model(
        make_corpus_df(spark, rows[::-1], partitions=5),
        make_labels_df(spark, labels[::-1]),
        config,
    )
    assert all(
        np.array_equal(baseline_model.weights[name], reordered_model.weights[name])
        for name in baseline_model.weights
    )


def test_held_out_labels_are_excluded_from_training(spark):
    held_out_ids = [i for i in range(100) if zlib.crc32(str(i).encode()) % 5 == 0]
    docs_df = make_corpus_df(spark, list(map(document, held_out_ids)))
    model = queries.quality_model(
        docs_df, make_labels_df(spark, [(i, 1 - i % 2) for i in held_out_ids])
    )
    assert {row.score for row in model.score(docs_df).collect()} == {0.5}


def test_analytic_gradients_match_numeric_gradients():
    weights = {
        name: value.astype(float)
        for name, value in quality.initial_weights(Training()).items()
    }
    passage_features = np.random.default_rng(0).normal(size=(9, quality.NUM_FEATURES))
    offsets = np.array([0, 1, 5, 9])
    targets = np.array([1.0, 0.0, 1.0])

    def compute_loss():
        return -np.log(
            np.abs(
                1 - targets - quality.forward(weights, passage_features, offsets).score
            )
        ).mean()

    for name, gradient in quality.gradients(
        weights, passage_features, offsets, targets
    ).items():
        expected = numeric_gradient(compute_loss, weights[name])
        assert {index: gradient.flat[index] for index in expected} == pytest.approx(
            expected, abs=1e-7
        )


def test_query_is_accurate_on_held_out_documents(spark, medium_data):
    labels = dict(read_sample_rows(medium_data, "labels", ["doc_id", "quality"]))
    scored_rows = queries.quality_scores(spark, medium_data).collect()
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 5 == 0)
        for row in scored_rows
    )
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.3)
        for row in scored_rows
    )
    held_out_rows = [
        row for row in scored_rows if row.held_out and row.doc_id in labels
    ]
    assert (
        np.mean([row.predicted == labels[row.doc_id] for row in held_out_rows]) > 0.93
    )
