"""Intermediate results, stored in the cluster's shared checkpoint directory so that they survive executor loss."""

import tempfile
from collections.abc import Callable
from queue import Empty, SimpleQueue
from threading import Thread
from typing import Any, TypeVar
from uuid import uuid4

from pyspark.sql import Column, DataFrame, Observation, SparkSession

Result = TypeVar("Result")

_OBSERVATION_WAIT_SECONDS = 60


def _get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the checkpoint directory, setting it if needed. Only local mode falls back to a temp directory."""
    context = spark.sparkContext
    if context.getCheckpointDir() is None:
        configured_dir = spark.conf.get("spark.checkpoint.dir", None)
        if not configured_dir and context.master.partition("[")[0] != "local":
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that every executor can reach."
            )
        context.setCheckpointDir(configured_dir or tempfile.mkdtemp(prefix="prodrome-"))
    return context.getCheckpointDir()


def scratch_path(spark: SparkSession, purpose: str) -> str:
    """Return a unique path in the shared checkpoint directory."""
    return f"{_get_checkpoint_dir(spark)}/{purpose}-{uuid4().hex}"


def pin(rows: DataFrame) -> DataFrame:
    """Materialize a DataFrame as a reliable checkpoint, preserving its partitioning and row order."""
    _get_checkpoint_dir(rows.sparkSession)
    # toDF assigns new expression IDs, which avoids ambiguous columns when joining back to the source DataFrame.
    return rows.toDF(*rows.columns).checkpoint()


def materialize_as_parquet(rows: DataFrame, purpose: str) -> DataFrame:
    """Materialize a DataFrame as Parquet, which supports column pruning, unlike a checkpoint."""
    path = scratch_path(rows.sparkSession, purpose)
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def measure(rows: DataFrame, **metrics: Column) -> dict[str, Any]:
    """Compute the named aggregate metrics and return them as a dict."""
    return (
        rows.agg(*(metric.alias(name) for name, metric in metrics.items()))
        .first()
        .asDict()
    )


def run_with_metrics(
    action: Callable[[DataFrame], Result], rows: DataFrame, **metrics: Column
) -> tuple[Result, dict[str, Any]]:
    """Run an action on a DataFrame and compute aggregate metrics in the same pass."""
    aggregates = [metric.alias(name) for name, metric in metrics.items()]
    observation = Observation()
    result = action(rows.observe(observation, *aggregates))
    # Observed metrics arrive via Spark's listener bus, which drops events when overloaded, so recompute on timeout.
    metrics_queue = SimpleQueue()
    Thread(target=lambda: metrics_queue.put(observation.get), daemon=True).start()
    try:
        return result, metrics_queue.get(timeout=_OBSERVATION_WAIT_SECONDS)
    except Empty:
        return result, measure(rows, **metrics)


def checkpoint_with_metrics(
    rows: DataFrame, **metrics: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Checkpoint a DataFrame and compute aggregate metrics in the same pass."""
    return run_with_metrics(pin, rows, **metrics)
