"""Column expressions shared by the text operators."""

import string
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once for reuse in ``body``; Catalyst does no subexpression elimination inside lambdas."""
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute an array's inclusive prefix scan, e.g. running sums or maxima. ``combine`` must have identity 0.

    The stride doubles at every step, so this takes O(n log n) operations where appending would take O(n^2).
    """

    def scan_step(acc: Column, step: Column) -> Column:
        stride = F.pow(2, step).cast("int")
        return F.transform(
            acc, lambda x, i: combine(x, F.coalesce(F.get(acc, i - stride), F.lit(0)))
        )

    return let(
        values,
        lambda xs: F.aggregate(
            F.sequence(F.lit(0), F.log2(F.size(xs) + 1).cast("int")), xs, scan_step
        ),
    )


def ascii_lower(text: Column) -> Column:
    """Lowercase only the letters A to Z, using the much faster ``lower`` when the text is all ASCII."""
    translated = F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
    return F.when(F.length(text) == F.octet_length(text), F.lower(text)).otherwise(
        translated
    )
