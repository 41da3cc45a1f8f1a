import math
import random
import re
import statistics
from collections import Counter

import numpy as np
import pytest

from prodrome.llm import queries
from prodrome.llm.pseudo_likelihood import (
    MaskedModelConfig,
    fit_masked_model,
    gradients,
    log_probabilities,
)
from tests.llm.corpus import (
    make_corpus_df,
    numeric_gradient,
    make_edge_case_rows,
    read_sample_rows,
)


def float64_weights():
    return {
        name: value.astype(float)
        for name, value in MaskedModelConfig().initial_weights().items()
    }


def test_prediction_uses_bidirectional_context_and_masks_target_token():
    weights = float64_weights()
    target = np.array([3])
    window = np.arange(1, 6)
    baseline = log_probabilities(weights, window, target)
    changed = [
        log_probabilities(weights, np.where(window == i, 99, window), target)
        != baseline
        for i in window
    ]
    assert np.concatenate(changed).tolist() == [True, True, False, True, True]
    class_log_probs = [
        log_probabilities(weights, window, np.array([i]))
        for i in range(MaskedModelConfig().classes)
    ]
    assert np.exp(class_log_probs).sum() == pytest.approx(1)


def test_analytic_gradients_match_numeric_gradients():
    weights = float64_weights()
    rng = np.random.default_rng(0)
    weights["embedding"] = weights["embedding"][:, :6].copy()
    input_ids = rng.integers(6, size=24)
    targets = rng.integers(-1, 5, size=20)

    def compute_loss():
        return -(log_probabilities(weights, input_ids, targets) * (targets >= 0)).mean()

    for name, gradient in gradients(weights, input_ids, targets).items():
        expected = numeric_gradient(compute_loss, weights[name])
        assert {index: gradient.flat[index] for index in expected} == pytest.approx(
            expected, abs=1e-7
        )


@pytest.mark.parametrize(
    "frequent_tokens", [20, 1 << 18], ids=["mostly joined", "all broadcast"]
)
def test_untrained_model_uses_unigram_probabilities(spark, frequent_tokens):
    rows = [
        (1, "The cat, the dog... the end"),
        *(row for row in make_edge_case_rows() if row[0] != 9007),
    ]
    unseen_row = (2, "unheard of")

    def tokenize(text):
        return re.findall(r"\w+|[,.]+", (text or "").lower())

    counts = Counter(token for _, text in rows for token in tokenize(text))
    total = counts.total() + 1
    model = fit_masked_model(
        make_corpus_df(spark, rows),
        MaskedModelConfig(frequent_tokens=frequent_tokens, epochs=0),
    )
    actual = sorted(
        model.score(make_corpus_df(spark, [*rows, unseen_row])).collect(),
        key=lambda row: row.log_likelihood,
    )
    expected = sorted(
        sum(math.log(max(counts[t], 1) / total) for t in tokenize(text))
        for _, text in [*rows, unseen_row]
    )
    assert [row.log_likelihood for row in actual] == pytest.approx(expected, rel=1e-5)
    assert Counter(row[:2] for row in actual) == Counter(
        (i, len(tokenize(text))) for i, text in [*rows, unseen_row]
    )
    assert {row.doc_id for row in actual if row.perplexity is None} == {
        9001,
        9002,
        9003,
    }


def test_training_learns_word_order(spark):
    rng = random.Random(0)

    def generate_tokens():
        return [
            f"{prefix}{topic}"
            for topic in rng.choices(range(12), k=30)
            for prefix in ("open", "middle", "close")
        ]

    train_df = make_corpus_df(
        spark, [(i, " ".join(generate_tokens())) for i in range(600)]
    )
    model = fit_masked_model(train_df, MaskedModelConfig(batch_tokens=128))
    tokens = generate_tokens()
    test_df = make_corpus_df(
        spark, [(0, " ".join(tokens)), (1, " ".join(rng.sample(tokens, len(tokens))))]
    )
    perplexity = {row.doc_id: row.perplexity for row in model.score(test_df).collect()}
    assert perplexity[0] < 2 and perplexity[1] > 36


def test_handles_empty_corpus(spark):
    docs_df = make_corpus_df(spark, [])
    assert fit_masked_model(docs_df).score(docs_df).collect() == []


def test_query_outperforms_unigram_baseline(spark, medium_data):
    docs_df = queries.read_table(spark, medium_data, "documents")
    trained_scores = queries.language_model_scores(spark, medium_data).collect()
    baseline_scores = (
        fit_masked_model(docs_df, MaskedModelConfig(epochs=0)).score(docs_df).collect()
    )
    assert sorted(row.doc_id for row in trained_scores) == sorted(
        doc_id for doc_id, _ in read_sample_rows(medium_data)
    )
    medians = [
        statistics.median(row.perplexity for row in rows)
        for rows in (trained_scores, baseline_scores)
    ]
    assert medians[0] < 0.85 * medians[1]
