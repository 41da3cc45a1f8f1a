"""Tests that approximate aggregations stay within tolerance of the exact results."""

from bisect import bisect_left, bisect_right
from collections import defaultdict

import pytest

from prodrome.queries.cohort import approx_source_cardinalities
from prodrome.queries.features import approx_feature_bin_edges
from tests.support import collect_rows, stated


@pytest.fixture(params=["medium_data", "odd_data", "empty_data"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def test_approx_cardinalities_are_within_tolerance(spark, data_dir):
    events = [
        (patient, source, name)
        for patient, _, source, name, _ in collect_rows(
            stated("uncut_events", data_dir)
        )
    ]
    estimates = approx_source_cardinalities(spark, data_dir).collect()
    assert sorted(row.event_source for row in estimates) == [
        "all",
        "diagnosis",
        "lab",
        "medication",
        "vital",
    ]
    for row in estimates:
        source_events = [
            event for event in events if row.event_source in (event[1], "all")
        ]
        exact = (
            len({e[0] for e in source_events}),
            len({e[1:] for e in source_events}),
            len(set(source_events)),
        )
        assert row.event_count == len(source_events)
        assert (row.patients, row.features, row.feature_rows) == pytest.approx(
            exact, rel=0.05, abs=2
        )


def test_approx_bin_edges_are_within_rank_tolerance(spark, data_dir):
    values = defaultdict(list)
    edges = defaultdict(list)
    for _, source, name, value in collect_rows(stated("patient_features", data_dir)):
        values[source, name].append(value)
    for source, name, edge_no, edge in sorted(
        approx_feature_bin_edges(spark, data_dir).collect()
    ):
        edges[source, name].append(edge)
        sorted_values = sorted(values[source, name])
        target_rank = len(sorted_values) * edge_no / 32
        tolerance = 0.01 * len(sorted_values) + 1
        min_rank = bisect_left(sorted_values, edge - 1e-9) + 1
        max_rank = bisect_right(sorted_values, edge + 1e-9)
        assert (
            min_rank <= max_rank
            and min_rank <= target_rank + tolerance
            and max_rank >= target_rank - tolerance
        )
    assert edges.keys() == values.keys()
    assert all(
        len(feature_edges) == 31 and feature_edges == sorted(feature_edges)
        for feature_edges in edges.values()
    )
