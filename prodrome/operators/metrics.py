"""Measure binary classifiers, many at once.

``groups`` names the columns that tell the classifiers apart, such as a tool, or a model and a
subset. Rows carry a 0/1 ``label`` and a 0/1 ``prediction`` or a ``score``. A rate whose divisor is
zero is null.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from prodrome.operators.joins import lookup_join
from prodrome.operators.ordering import with_range_slices, with_running_totals
from prodrome.settings import DEFAULT_THRESHOLD
from prodrome.sources.scratch import pin

# The cells of a confusion matrix, by label and prediction.
CONFUSION_CELLS = {"tn": (0, 0), "fp": (0, 1), "fn": (1, 0), "tp": (1, 1)}


def join_scores_with_labels(
    scores: DataFrame, labels: DataFrame, threshold: float = DEFAULT_THRESHOLD
) -> DataFrame:
    """Pair outside scores with their patients' labels, and predict 1 strictly above ``threshold``.

    Scores that are no probability, and patients without a label, can't be evaluated.
    """
    usable = scores.where(F.col("score").between(0.0, 1.0) & F.isnotnull("patient_id"))
    pairs = lookup_join(usable, labels, ["patient_id"])
    return pairs.withColumn("prediction", (F.col("score") > threshold).cast("int"))


def get_misclassifications(predictions: DataFrame) -> DataFrame:
    """The wrong predictions, with the kind of ``mistake``."""
    mistake = F.when(F.col("label") == 1, "false_negative").otherwise("false_positive")
    return predictions.where("prediction != label").withColumn("mistake", mistake)


def _confusion_cell_sums(weight: str) -> list[Column]:
    return [
        F.expr(
            f"sum(if(label = {label} AND prediction = {prediction}, {weight}, 0))"
        ).alias(cell)
        for cell, (label, prediction) in CONFUSION_CELLS.items()
    ]


def compute_confusion_counts(
    predictions: DataFrame, groups: Sequence[str]
) -> DataFrame:
    """``tn, fp, fn, tp`` per group."""
    return predictions.groupBy(*groups).agg(*_confusion_cell_sums(weight="1"))


def compute_confusion_counts_per_model(
    patients: DataFrame, models: Sequence[str], groups: Sequence[str] = ()
) -> DataFrame:
    """Confusion counts per ``model`` and group, of rows that have a column of predictions for each model."""
    predictions = patients.unpivot(
        [*groups, "label"], list(models), "model", "prediction"
    )
    return compute_confusion_counts(predictions, ["model", *groups])


def build_confusion_matrix(counts: DataFrame, groups: Sequence[str]) -> DataFrame:
    """Lay confusion counts out with one row per label and one column per prediction."""
    return counts.selectExpr(
        *groups, "stack(2, 0, tn, fp, 1, fn, tp) AS (label, predicted_0, predicted_1)"
    )


def with_rates(counts: DataFrame) -> DataFrame:
    """Add ``pairs, errors, accuracy, error_rate, tpr, fpr`` and ``auroc`` to confusion counts.

    This ``auroc`` is that of the 0/1 predictions. It can't be compared with ``area_under_roc`` of scores.
    """
    return counts.selectExpr(
        "*",
        "tn + fp + fn + tp AS pairs",
        "fp + fn AS errors",
        "try_divide(tp + tn, pairs) AS accuracy",
        "try_divide(errors, pairs) AS error_rate",
        "try_divide(tp, tp + fn) AS tpr",
        "try_divide(fp, fp + tn) AS fpr",
        "(tpr + 1 - fpr) / 2 AS auroc",
    )


def build_quality_report(counts: DataFrame) -> DataFrame:
    """Confusion counts with the four rates that reports give."""
    return with_rates(counts).select(*counts.columns, "accuracy", "tpr", "fpr", "auroc")


def compute_prediction_roc_points(
    counts: DataFrame, groups: Sequence[str]
) -> DataFrame:
    """The ``roc_curve`` of 0/1 predictions, which their confusion counts already determine."""
    points = """array_compact(array(
        struct(double(NULL) AS threshold, 0D AS fpr, 0D AS tpr),
        if(tp + fp > 0, struct(1D AS threshold, fpr, tpr), NULL),
        if(tn + fn > 0, struct(0D AS threshold, 1D AS fpr, 1D AS tpr), NULL),
        struct(double(NULL) AS threshold, 1D AS fpr, 1D AS tpr)))"""
    curves = with_rates(counts).where("auroc IS NOT NULL")
    numbered = curves.selectExpr(*groups, f"posexplode({points}) AS (point_no, point)")
    return numbered.selectExpr(*groups, "bigint(point_no) AS point_no", "point.*")


def sweep_thresholds(
    scores: DataFrame, groups: Sequence[str], step_percent: int = 5
) -> DataFrame:
    """Confusion counts per group at every ``threshold_percent`` from 0 to 100.

    Scores are first counted by the highest threshold that they exceed, and only that histogram is
    repeated per threshold.
    """
    percents = list(range(0, 101, step_percent))
    steps = " ".join(
        f"WHEN score > {percent / 100}D THEN {percent}"
        for percent in reversed(percents)
    )
    histogram = scores.groupBy(
        *groups, "label", F.expr(f"CASE {steps} ELSE -1 END").alias("exceeded")
    ).count()
    return (
        histogram.withColumn("threshold_percent", F.explode(F.lit(percents)))
        .withColumn("prediction", F.expr("int(exceeded >= threshold_percent)"))
        .groupBy(*groups, "threshold_percent")
        .agg(*_confusion_cell_sums(weight="count"))
    )


def count_labels_by_score(scores: DataFrame, groups: Sequence[str]) -> DataFrame:
    """The ``positives`` and ``negatives`` per group and distinct score. ROC measures start from this."""
    return scores.groupBy(*groups, "score").agg(
        F.expr("count_if(label = 1)").alias("positives"),
        F.expr("count_if(label = 0)").alias("negatives"),
    )


def _with_cumulative_counts(tallies: DataFrame, groups: Sequence[str]) -> DataFrame:
    """Accumulate tallies from each group's highest score down, over as many tasks as that takes."""
    highest_first = F.desc("score")
    sliced = with_range_slices(
        tallies.withColumn("scores", F.lit(1)), *groups, highest_first
    )
    return with_running_totals(
        sliced, groups, highest_first, ["positives", "negatives", "scores"]
    )


def _with_roc_rates(ranked: DataFrame) -> DataFrame:
    return ranked.where("total_positives > 0 AND total_negatives > 0").selectExpr(
        "*",
        "running_negatives / total_negatives AS fpr",
        "running_positives / total_positives AS tpr",
    )


def area_under_roc(tallies: DataFrame, groups: Sequence[str]) -> DataFrame:
    """The exact share of positive-negative combinations that the scores rank right; ties count half."""
    ranked_right = F.expr("sum(negatives * (running_positives - positives / 2))")
    return (
        _with_cumulative_counts(tallies, groups)
        .groupBy(*groups)
        .agg(
            F.sum("positives").alias("positives"),
            F.sum("negatives").alias("negatives"),
            F.try_divide(
                ranked_right, F.sum("positives").cast("double") * F.sum("negatives")
            ).alias("auroc"),
        )
    )


def roc_curve(tallies: DataFrame, groups: Sequence[str]) -> DataFrame:
    """One point per distinct score, between the end points (0, 0) and (1, 1), which have no threshold.

    A group that lacks a label has no curve.
    """

    def point(number: str, threshold: str, fpr: str, tpr: str) -> Column:
        return F.expr(
            f"struct({number} AS point_no, {threshold} AS threshold, {fpr} AS fpr, {tpr} AS tpr)"
        )

    points = F.array(
        F.when(F.expr("running_scores = 1"), point("0L", "double(NULL)", "0D", "0D")),
        point("running_scores", "score", "fpr", "tpr"),
        F.when(
            F.expr("running_scores = total_scores"),
            point("total_scores + 1", "double(NULL)", "1D", "1D"),
        ),
    )
    return _with_roc_rates(_with_cumulative_counts(tallies, groups)).select(
        *groups, F.inline(F.array_compact(points))
    )


def _bin_scores(scores: DataFrame, groups: Sequence[str], cuts: int) -> DataFrame:
    """Replace scores by the number of their bin. Groups without positives are left out.

    The edges are ``cuts`` sketched quantiles of a group's positives. Each edge is a bin of its own, between the
    open stretches below and above it.
    """
    scores = pin(scores.select(*groups, "label", "score"))
    quantiles = F.percentile_approx(
        "score", [cut / (cuts + 1) for cut in range(1, cuts + 1)]
    )
    edges = scores.where("label = 1").groupBy(*groups).agg(quantiles.alias("edges"))
    placed = lookup_join(scores, edges, groups).withColumn("below", F.lit(0))
    below = F.col("below")
    # A binary search, unrolled so that it stays in generated code.
    for step in (1 << bit for bit in reversed(range(cuts.bit_length()))):
        is_passed = F.get("edges", below + step - 1) < F.col("score")
        placed = placed.withColumn(
            "below", F.when(is_passed, below + step).otherwise(below)
        )
    return placed.withColumn(
        "score",
        2 * below + F.get("edges", below).eqNullSafe(F.col("score")).cast("int"),
    )


def compute_downsampled_roc_curve(
    scores: DataFrame, groups: Sequence[str], max_points: int = 200
) -> DataFrame:
    """Each group's curve as lists ``fpr`` and ``tpr`` of at most ``max_points`` of its exact points.

    Scores are counted in bins instead of being sorted. Jumps from tied scores stay exact, and no other step raises
    ``tpr`` by much more than ``2 / max_points``. So ``auroc``, the area under the points, is off by at most half
    of that: about 0.005 for 200 points. Which points are kept can depend on the order of the rows.
    """
    group = Window.partitionBy(*groups)
    frames = {"total": group, "running": group.orderBy(F.desc("score"))}
    sums = {
        f"{kind}_{name}": F.sum(name).over(frames[kind])
        for kind in frames
        for name in ("positives", "negatives")
    }
    bins = count_labels_by_score(
        _bin_scores(scores, groups, cuts=max_points // 2 - 1), groups
    )
    points = _with_roc_rates(bins.withColumns(sums))
    kept = F.sort_array(F.collect_list(F.struct("fpr", "tpr")))
    curves = points.groupBy(*groups).agg(
        F.sum("positives").alias("positives"),
        F.sum("negatives").alias("negatives"),
        F.array_prepend(kept["fpr"], 0.0).alias("fpr"),
        F.array_prepend(kept["tpr"], 0.0).alias("tpr"),
    )
    trapezoid = "(fpr[i] - fpr[i - 1]) * (tpr[i] + tpr[i - 1]) / 2"
    return curves.withColumn(
        "auroc",
        F.expr(
            f"aggregate(sequence(1, size(fpr) - 1), 0D, (area, i) -> area + {trapezoid})"
        ),
    )
