"""Test that results are independent of input row order, partitioning and join strategy."""

import random
from fractions import Fraction

import pytest
from pyspark.sql import functions as F

from prodrome.functions.numeric import mean
from prodrome.queries import features, models, sampling
from tests import made_up
from tests.support import run_queries_concurrently, session_settings, without_broadcasts


def test_means_are_exact_regardless_of_row_order(spark):
    rng = random.Random(0)
    groups = {
        "decimals": [0.1, 0.2, 0.3] * 50,
        "spread": [rng.uniform(-1, 1) * 10 ** rng.randint(-6, 15) for _ in range(300)],
        "cancelling": [1e16, 0.1, -1e16],
        "placeholders": [1.7e308, 1.1e308, 4.2] * 7,
        "tiny": [1e-200, 3e-201] * 5,
        "single": [5.123456789012345],
    }
    rows = [
        (name, value) for name, values in groups.items() for value in [*values, None]
    ]
    results = []
    for num_partitions in (1, 7):
        df = spark.createDataFrame(
            rng.sample(rows, len(rows)), "name string, value double"
        ).repartition(num_partitions)
        results.append(
            dict(df.groupBy("name").agg(mean(F.col("value")).alias("mean")).collect())
        )
    expected = {
        name: float(sum(map(Fraction, values)) / len(values))
        for name, values in groups.items()
    }
    assert results[0] == results[1] == pytest.approx(expected, rel=1e-15, abs=0)
    assert results[0]["single"] == expected["single"]


def test_features_splits_and_forests_are_identical_for_reordered_exports(
    spark, odd_data, tmp_path
):
    shuffled = {
        name: random.Random(0).sample(rows, len(rows))
        for name, rows in made_up.generate_edge_case_tables().items()
    }
    queries = [
        features.patient_features,
        sampling.balanced_test_split,
        models.random_forest_fit,
        models.basic_classifier_comparison,
    ]
    get_baseline_result = run_queries_concurrently(spark, queries, odd_data)
    with without_broadcasts(spark), session_settings(
        spark, {"spark.sql.shuffle.partitions": "3"}
    ):
        get_reordered_result = run_queries_concurrently(
            spark, queries, made_up.write_tables(tmp_path, shuffled)
        )
    for query in queries:
        assert (
            sorted(get_baseline_result(query), key=repr)
            == sorted(get_reordered_result(query), key=repr)
            != []
        )
