"""Embed Python values, such as model parameters, in a query plan as literals."""

import json
from collections.abc import Iterable, Mapping
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def typed_literal(value: Any, data_type: str) -> Column:
    """Convert a nested list or dict to a single literal of the given DDL type.

    ``lit`` would create one expression per element, whereas Catalyst constant-folds this into a single value.
    """
    return F.from_json(F.lit(json.dumps(value)), data_type, {"mode": "FAILFAST"})


def create_literal_df(
    spark: SparkSession, rows: Iterable[Mapping[str, Any]], schema: str
) -> DataFrame:
    """Create a small DataFrame without the Python workers that ``createDataFrame`` requires."""
    return spark.range(1, numPartitions=1).select(
        F.inline(typed_literal(list(rows), f"array<struct<{schema}>>"))
    )
