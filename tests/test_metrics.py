import numpy as np
import pytest

from prodrome.functions.constants import create_literal_df
from prodrome.operators import metrics
from tests.support import (
    assert_same_rows,
    pairwise_auroc,
    collect_rows,
    without_coalescing,
)

# Known results of heart-failure studies: tn, fp, fn, tp, accuracy and AUROC.
KNOWN_RESULTS = [
    (3723, 2, 88, 57, 0.9767441860465116, 0.6962832677620922),
    (5854, 2, 175, 70, 0.9709883625635142, 0.6426863778298204),
    (3881, 2, 19, 161, 0.9948314053654935, 0.9469646893867857),
    (5695, 3, 26, 218, 0.9951194883877482, 0.9464580612121596),
    (3756, 3, 21, 125, 0.993854033290653, 0.9276831494823383),
    (5820, 2, 25, 253, 0.9955737704918033, 0.9548642089420186),
    (94, 3, 0, 97, 0.9845360824742269, 0.9845360824742269),
    (331, 3, 0, 327, 0.9954614220877458, 0.9955089820359281),
    (92, 4, 1, 87, 0.9728260869565217, 0.9734848484848486),
    (322, 1, 3, 333, 0.9939301972685888, 0.9939877266696152),
    (79, 0, 0, 73, 1.0, 1.0),
    (367, 3, 0, 351, 0.9958391123439667, 0.9959459459459459),
    (9114, 128, 0, 78, 0.9862660944206009, 0.9930750919714347),
    (319, 1, 0, 325, 0.9984496124031008, 0.9984375),
    (8977, 265, 2, 76, 0.9713519313304722, 0.9728427635265983),
    (314, 6, 11, 314, 0.9736434108527132, 0.9737019230769229),
]
COUNTS_SCHEMA = "tn bigint, fp bigint, fn bigint, tp bigint"


@pytest.fixture(scope="module")
def scores(spark):
    """Scores for three tools: fine-grained in a narrow range, heavily tied, and limited to three distinct values."""
    return spark.range(9_000).selectExpr(
        "array('fine', 'tied', 'coarse')[int(id % 3)] AS tool",
        "int(pmod(hash(id), 4) = 0) AS label",
        "pmod(hash(id, 1), 1000000) / 1e6 + 0.3D * label AS risk",
        "CASE tool WHEN 'fine' THEN risk / 1e9 WHEN 'tied' THEN greatest(risk, 0.7D) ELSE floor(2 * risk) END AS score",
    )


@pytest.mark.parametrize(
    ("cells", "rates"),
    [
        ((90, 10, 5, 15), (0.875, 0.125, 0.75, 0.1, 0.825)),
        ((7, 0, 0, 3), (1.0, 0.0, 1.0, 0.0, 1.0)),
        ((3, 1, 0, 0), (0.75, 0.25, None, 0.25, None)),
        ((0, 0, 0, 0), (None,) * 5),
    ],
)
def test_computes_rates_from_confusion_counts(spark, cells, rates):
    counts = create_literal_df(
        spark, [dict(zip(metrics.CONFUSION_CELLS, cells))], COUNTS_SCHEMA
    )
    actual = (
        metrics.with_rates(counts)
        .select("accuracy", "error_rate", "tpr", "fpr", "auroc")
        .first()
    )
    assert tuple(actual) == pytest.approx(rates)


def test_reproduces_known_results(spark):
    counts = create_literal_df(
        spark,
        [dict(zip(metrics.CONFUSION_CELLS, result)) for result in KNOWN_RESULTS],
        COUNTS_SCHEMA,
    )
    assert_same_rows(
        metrics.with_rates(counts).select(
            *metrics.CONFUSION_CELLS, "accuracy", "auroc"
        ),
        KNOWN_RESULTS,
    )
    points = (
        metrics.compute_prediction_roc_points(counts.where("tn = 94"), [])
        .orderBy("point_no")
        .select("fpr", "tpr")
    )
    assert collect_rows(points) == [(0, 0), (3 / 97, 1), (1, 1), (1, 1)]


def test_roc_curve_and_auroc_are_exact_across_partitions(spark, scores):
    with without_coalescing(spark):
        label_counts = metrics.count_labels_by_score(scores, ["tool"])
        aurocs = {
            row.tool: row.auroc
            for row in metrics.area_under_roc(label_counts, ["tool"]).collect()
        }
        curves = (
            metrics.roc_curve(label_counts, ["tool"]).toPandas().sort_values("point_no")
        )
    for tool, tool_scores in scores.toPandas().groupby("tool"):
        curve = curves[curves.tool == tool]
        assert list(curve.point_no) == list(range(tool_scores.score.nunique() + 2))
        assert list(curve.threshold[1:-1]) == sorted(
            set(tool_scores.score), reverse=True
        )
        assert aurocs[tool] == pytest.approx(
            pairwise_auroc(tool_scores.score, tool_scores.label)
        )
        assert aurocs[tool] == pytest.approx(np.trapezoid(curve.tpr, curve.fpr))


def assert_valid_downsampled_curves(curves, exact_points, exact_aurocs):
    assert {curve.tool for curve in curves} == {point[0] for point in exact_points}
    for curve in curves:
        points = list(zip(curve.fpr, curve.tpr, strict=True))
        assert len(points) <= 200 and points[0] == (0, 0) and points[-1] == (1, 1)
        assert curve.fpr == sorted(curve.fpr) and curve.tpr == sorted(curve.tpr)
        assert set(points) <= {
            (fpr, tpr) for tool, _, _, fpr, tpr in exact_points if tool == curve.tool
        }
        assert curve.auroc == pytest.approx(np.trapezoid(curve.tpr, curve.fpr))
        assert (
            curve.tool,
            curve.positives,
            curve.negatives,
            pytest.approx(curve.auroc, abs=0.006),
        ) in exact_aurocs


def test_downsampled_curves_use_exact_points_and_preserve_auroc(scores):
    label_counts = metrics.count_labels_by_score(scores, ["tool"])
    exact = (
        collect_rows(metric(label_counts, ["tool"]))
        for metric in (metrics.roc_curve, metrics.area_under_roc)
    )
    assert_valid_downsampled_curves(
        metrics.compute_downsampled_roc_curve(scores, ["tool"]).collect(), *exact
    )


def test_downsampled_auroc_is_accurate_when_all_negatives_fall_in_one_bin(spark):
    scores = spark.range(20_000).selectExpr(
        "'hiding' AS tool",
        "int(id < 10000) AS label",
        "if(label = 1, id / 1e4, 0.50025D + id / 1e12) AS score",
    )
    (curve,) = metrics.compute_downsampled_roc_curve(scores, ["tool"]).collect()
    assert len(curve.fpr) == 200 and curve.auroc == pytest.approx(0.4997, abs=0.0052)
