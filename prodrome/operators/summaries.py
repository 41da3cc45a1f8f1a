"""Aggregation helpers for small summary tables."""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from prodrome.functions.constants import create_literal_df


def total(column: Column | str) -> Column:
    """Return a sum aggregate that yields 0 instead of null for empty input."""
    return F.coalesce(F.sum(column), F.lit(0))


def count_events(condition: Column | None = None) -> Column:
    """Return an aggregate that counts events by summing ``copies``, optionally filtered by ``condition``."""
    return total("copies" if condition is None else F.when(condition, F.col("copies")))


def fill_missing_groups(
    summary: DataFrame, group_col: str, keys: Iterable[str]
) -> DataFrame:
    """Add a row for each of ``keys`` missing from ``group_col`` and fill null counts with 0."""
    expected_groups = create_literal_df(
        summary.sparkSession, [{group_col: key} for key in keys], f"{group_col} string"
    )
    aggs = [
        F.max(column).alias(column) for column in summary.columns if column != group_col
    ]
    return (
        expected_groups.unionByName(summary, allowMissingColumns=True)
        .groupBy(group_col)
        .agg(*aggs)
        .fillna(0)
    )
