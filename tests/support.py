"""Helpers for comparing query output with independently computed reference results."""

import math
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager, redirect_stdout
from datetime import datetime, timezone
from functools import cache
from io import StringIO
from unittest.mock import patch

import duckdb
import numpy as np
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame

from prodrome.queries import statements
from prodrome.sources.files import Location
from prodrome.sources.layouts import EXPORT_COLUMNS, OUTPATIENT, TABLE_SCHEMAS


@cache
def stated(name, data_dir, received_before="infinity", outpatient=True):
    """Run the named SQL statement in DuckDB on ``data_dir``, optionally filtering exports, and return an Arrow table."""
    with duckdb.connect() as connection:
        for table in (*EXPORT_COLUMNS, *TABLE_SCHEMAS):
            condition = (
                f"received_at < '{received_before}'"
                if table in EXPORT_COLUMNS
                else "true"
            )
            if table == OUTPATIENT and not outpatient:
                condition = "false"
            connection.sql(
                f"CREATE VIEW {table} AS FROM '{data_dir}/{table}.parquet' WHERE {condition}"
            )
        return connection.sql(statements.load_statement(name)).arrow().read_all()


def run_queries_concurrently(spark, queries, data_dir, action=lambda df: df.collect()):
    """Run queries concurrently and return a function that looks up each query's result.

    A single query leaves most cores idle. A failed query raises only when its result is requested.
    """
    with ThreadPoolExecutor(5) as pool:
        futures = {
            query: pool.submit(lambda query: action(query(spark, data_dir)), query)
            for query in queries
        }
    return lambda query: futures[query].result()


def _normalize_value(value):
    if isinstance(value, datetime) and value.tzinfo:
        return value.astimezone(timezone.utc).replace(tzinfo=None)
    return tuple(map(_normalize_value, value)) if isinstance(value, list) else value


def collect_rows(table):
    """Return the rows of a DataFrame, Arrow table or list as tuples, with timestamps in UTC."""
    if isinstance(table, DataFrame):
        table = table.toArrow()
    rows = (
        table
        if isinstance(table, list)
        else [row.values() for row in table.to_pylist()]
    )
    return [tuple(map(_normalize_value, row)) for row in rows]


def _sort_key(row):
    exact_values = [
        repr(value) for value in row if not isinstance(value, float | tuple)
    ]
    return exact_values, [
        float(f"{value:.7g}") for value in row if isinstance(value, float)
    ]


def _is_close(actual, expected):
    if isinstance(actual, tuple) and isinstance(expected, tuple):
        return len(actual) == len(expected) and all(map(_is_close, actual, expected))
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-9)
    return actual == expected


def assert_same_rows(actual, expected):
    """Assert that the rows are equal as multisets, allowing for floating-point rounding error."""
    actual = sorted(collect_rows(actual), key=_sort_key)
    expected = sorted(collect_rows(expected), key=_sort_key)
    for actual_row, expected_row in zip(actual, expected):
        assert _is_close(actual_row, expected_row), f"{actual_row} != {expected_row}"
    assert len(actual) == len(expected)


def assert_plausible_sample_size(sample_size, population_size, fraction):
    assert (
        abs(sample_size - population_size * fraction)
        <= 5 * math.sqrt(population_size * fraction * (1 - fraction)) + 1
    )


def load_dense_dataset(data_dir, received_before="infinity"):
    """Return the patient IDs, feature matrix, labels and feature-to-column-index mapping for ``data_dir``."""
    patients = stated("labelled_dataset", data_dir, received_before).to_pylist()
    feature_dictionary = collect_rows(
        stated("feature_dictionary", data_dir, received_before)
    )
    index_by_feature = {
        (source, name): index for source, name, index in feature_dictionary
    }
    features = np.zeros((len(patients), len(index_by_feature)))
    for row, patient in zip(features, patients):
        row[patient["feature_indices"]] = patient["feature_values"]
    labels = np.array([patient["label"] for patient in patients])
    return (
        [patient["patient_id"] for patient in patients],
        features,
        labels,
        index_by_feature,
    )


def pairwise_auroc(scores, labels):
    scores = np.asarray(scores)
    labels = np.asarray(labels)
    return float(
        np.mean(
            (np.sign(scores[labels == 1, None] - scores[None, labels == 0]) + 1) / 2
        )
    )


@contextmanager
def session_settings(spark, settings):
    original_settings = {key: spark.conf.get(key) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_settings.items():
            spark.conf.set(key, value)


def without_coalescing(spark):
    """Disable AQE partition coalescing to simulate data large enough to fill every shuffle partition."""
    return session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    )


def without_broadcasts(spark):
    """Disable automatic broadcast joins to simulate data that is too large to broadcast."""
    return session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"})


class SimulatedCrash(Exception):
    """Raised to simulate an application crash."""


@contextmanager
def stopping(at, after=False):
    """Simulate a crash just before or after a job publishes the directory whose path ends in ``at``."""
    original_publish = Location.publish

    def publish_or_crash(location, write):
        if not location.path.endswith(at):
            return original_publish(location, write)

        def write_and_crash(path):
            write(path)
            raise SimulatedCrash(at)

        original_publish(location, write if after else write_and_crash)
        raise SimulatedCrash(at)

    with patch.object(Location, "publish", publish_or_crash), pytest.raises(
        (SimulatedCrash, StreamingQueryException), match=at
    ):
        yield


def get_file_mtimes(directory):
    """Return the modification time of every file under ``directory``, keyed by relative path."""
    return {
        str(file.relative_to(directory)): file.stat().st_mtime_ns
        for file in directory.rglob("*")
        if file.is_file()
    }


def get_physical_plan(df):
    """Return the formatted physical plan, including the final AQE plan if ``df`` has been collected."""
    with redirect_stdout(StringIO()) as buffer:
        df.explain("formatted")
    return buffer.getvalue()
