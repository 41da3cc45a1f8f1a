"""Results must be recoverable from shared storage alone, since executor loss drops shuffle files and cached blocks."""

import pytest
from py4j.protocol import Py4JJavaError

from prodrome.llm import queries
from tests.support import assert_same_rows, run_queries_concurrently

# Queries that materialize intermediate results between Spark jobs.
STAGED_QUERIES = [
    queries.near_duplicates,
    queries.repeated_passages,
    queries.token_round_trip,
    queries.language_model_scores,
    queries.exact_copies,
    queries.benchmark_leaks,
    queries.quality_scores,
    queries.url_verdicts,
]


def simulate_executor_loss(spark):
    """Unregister all shuffle output and remove all cached blocks in a local session."""
    java_context = spark.sparkContext._jsc
    env = java_context.sc().env()
    env.mapOutputTracker().removeOutputsOnExecutor(env.executorId())
    for rdd_id in java_context.getPersistentRDDs():
        env.blockManager().master().removeRdd(rdd_id, True)


@pytest.fixture(scope="module")
def results(spark, small_data):
    return run_queries_concurrently(
        spark, STAGED_QUERIES, small_data, lambda df: (df, df.collect())
    )


@pytest.mark.parametrize("query", STAGED_QUERIES)
def test_result_is_recomputed_after_executor_loss(spark, results, query):
    df, expected = results(query)
    simulate_executor_loss(spark)
    assert expected
    assert_same_rows(df.collect(), expected)


def test_simulated_executor_loss_forces_recomputation_from_source(spark, tmp_path):
    (tmp_path / "lines.txt").write_text("one line")
    df = spark.read.text(str(tmp_path / "lines.txt")).repartition(2)
    df.collect()
    (tmp_path / "lines.txt").unlink()
    assert df.collect() == [("one line",)]
    simulate_executor_loss(spark)
    with pytest.raises(Py4JJavaError, match="FILE_NOT_EXIST"):
        df.collect()
