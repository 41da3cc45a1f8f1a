"""Running totals and row numbering for groups too large for a single task.

A window partitioned only by the group would sort a whole file, or all of a tool's scores, in one
task. Instead, each group is split into consecutive slices. Tasks compute running totals within a
slice, and only the per-slice totals are accumulated across the group.
"""

import math
from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from prodrome.functions.constants import typed_literal
from prodrome.sources.scratch import pin, checkpoint_with_metrics

SLICE = "_slice"
_INNER_SLICE = "_inner_slice"
ROWS_PER_SLICE = 1_000_000
# monotonically_increasing_id() stores a row's position within its partition in the low 33 bits.
_POSITION_MASK = 2**33 - 1


def with_range_slices(df: DataFrame, *order_by: Column | str) -> DataFrame:
    """Range-partition by ``order_by`` into slices of roughly equal size and add the partition id as ``SLICE``.

    Range boundaries are sampled, so the result is materialized to give all consumers the same slices.
    """
    return pin(
        df.repartitionByRange(*order_by).withColumn(SLICE, F.spark_partition_id())
    )


def with_running_totals(
    df: DataFrame,
    groups: Sequence[str],
    order_by: Column | str,
    sum_cols: Sequence[str],
    many_slices: bool = False,
) -> DataFrame:
    """Add an inclusive ``running_<col>`` and the group's ``total_<col>`` for each of ``sum_cols``.

    ``df`` must have a ``SLICE`` column that is non-decreasing along ``order_by`` within a group, and
    ``order_by`` must be unique within a slice. Set ``many_slices`` if a group can have about as many slices
    as rows; the per-slice totals are then accumulated in slices too.
    """
    slice_keys = [*groups, SLICE]
    slice_totals = df.groupBy(slice_keys).agg(
        *(F.sum(name).alias(name) for name in sum_cols)
    )
    if many_slices:
        sliced = with_range_slices(
            slice_totals.withColumnRenamed(SLICE, _INNER_SLICE), *groups, _INNER_SLICE
        )
        cumulative = with_running_totals(
            sliced, groups, _INNER_SLICE, sum_cols
        ).withColumnRenamed(_INNER_SLICE, SLICE)
    else:
        group_window = Window.partitionBy(*groups)
        cumulative = slice_totals.select(
            "*",
            *(
                F.sum(name)
                .over(_cumulative_window(groups, SLICE))
                .alias(f"running_{name}")
                for name in sum_cols
            ),
            *(
                F.sum(name).over(group_window).alias(f"total_{name}")
                for name in sum_cols
            ),
        )
    slice_offsets = cumulative.select(
        *slice_keys,
        *(
            (F.col(f"running_{name}") - F.col(name)).alias(f"_before_{name}")
            for name in sum_cols
        ),
        *(f"total_{name}" for name in sum_cols),
    )
    slice_window = _cumulative_window(slice_keys, order_by)
    running_cols = {
        f"running_{name}": F.col(f"_before_{name}") + F.sum(name).over(slice_window)
        for name in sum_cols
    }
    temp_cols = [SLICE, *(f"_before_{name}" for name in sum_cols)]
    return df.join(slice_offsets, slice_keys).withColumns(running_cols).drop(*temp_cols)


def _cumulative_window(keys: Sequence[str], order_by: Column | str) -> WindowSpec:
    return (
        Window.partitionBy(*keys)
        .orderBy(order_by)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )


def index_distinct_rows(
    df: DataFrame, index_col: str, rows_per_slice: int = ROWS_PER_SLICE
) -> tuple[DataFrame, int]:
    """Return the distinct rows, indexed from 0 in ascending order, and their count."""
    sort_cols = df.columns
    distinct_df, metrics = checkpoint_with_metrics(df.distinct(), count=F.count("*"))
    num_slices = math.ceil(metrics["count"] / rows_per_slice)
    position = F.monotonically_increasing_id().bitwiseAND(_POSITION_MASK)
    if num_slices <= 1:
        return (
            distinct_df.coalesce(1)
            .sortWithinPartitions(sort_cols)
            .withColumn(index_col, position),
            metrics["count"],
        )

    sliced = distinct_df.repartitionByRange(
        num_slices, *sort_cols
    ).sortWithinPartitions(sort_cols)
    sliced = pin(
        sliced.withColumns({SLICE: F.spark_partition_id(), index_col: position})
    )
    slice_sizes = dict(sliced.groupBy(SLICE).count().collect())
    offsets = list(
        accumulate(
            (slice_sizes.get(slice_id, 0) for slice_id in range(num_slices)), initial=0
        )
    )
    offset = typed_literal(offsets, "array<bigint>")[F.col(SLICE)]
    return (
        sliced.withColumn(index_col, offset + F.col(index_col)).drop(SLICE),
        offsets[-1],
    )
