"""Aggregate the predictions of an ensemble. ``margins`` is an array with one margin per base model."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from prodrome.functions.numeric import clamp_to_finite, sigmoid


def binarize(probability: Column, threshold: float) -> Column:
    """Return 1 if the probability is strictly above the threshold, otherwise 0."""
    return (probability > threshold).cast("int")


def majority_vote(positive_votes: Column, num_models: int) -> Column:
    """Return 1 if more than half of the models predict class 1, otherwise 0 (including ties)."""
    return (positive_votes * 2 > num_models).cast("int")


def mean_margin(margins: Column | str) -> Column:
    return clamp_to_finite(
        F.aggregate(
            margins, F.lit(0.0), lambda acc, margin: acc + margin / F.size(margins)
        )
    )


def mean_probability(margins: Column | str) -> Column:
    return F.aggregate(
        margins, F.lit(0.0), lambda acc, margin: acc + sigmoid(margin)
    ) / F.size(margins)


def count_votes(margins: Column | str, threshold: float) -> Column:
    """Count the models whose predicted probability is above the threshold."""
    return F.size(F.filter(margins, lambda margin: sigmoid(margin) > threshold))
