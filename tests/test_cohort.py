"""Boundary tests for the patient history cutoff, using a few synthetic patients."""

from datetime import datetime, timedelta

import pytest

from prodrome.functions.constants import create_literal_df
from prodrome.operators import cohort
from prodrome.operators.encoding import vectors_to_arrays
from prodrome.operators.features import history_features
from prodrome.operators.loading import EventLog
from prodrome.plans.dataset import build_dataset
from prodrome.settings import DEFAULT_GAP_MS, YEAR_GAP_MS, Target
from tests.support import assert_same_rows

ONSET = datetime(2012, 3, 20)
CUT_OFF = ONSET - timedelta(milliseconds=DEFAULT_GAP_MS)
ONE_MILLISECOND = timedelta(milliseconds=1)
SCHEMA = "patient_id string, event_time timestamp, event_source string, feature string"


@pytest.fixture(scope="module")
def events(spark):
    rows = [
        ("case", ONSET + timedelta(days=400), "diagnosis", "428.0"),
        ("case", ONSET, "diagnosis", "428.0"),
        ("case", CUT_OFF, "lab", "at the cut-off"),
        ("case", CUT_OFF - ONE_MILLISECOND, "lab", "just in time"),
        (
            "case",
            CUT_OFF - ONE_MILLISECOND - timedelta(days=1825),
            "medication",
            "five years earlier",
        ),
        (
            "case",
            CUT_OFF - 2 * ONE_MILLISECOND - timedelta(days=1825),
            "medication",
            "older",
        ),
        ("sudden case", ONSET, "diagnosis", "428.0"),
        ("control", ONSET, "diagnosis", "428.00"),
        ("control", ONSET, "lab", "428.0"),
        ("undiagnosed", ONSET, "vital", "BMI"),
    ]
    column_names = [column.split()[0] for column in SCHEMA.split(", ")]
    rows = [
        (patient_id, event_time.isoformat(timespec="milliseconds") + "Z", *rest)
        for patient_id, event_time, *rest in rows
    ]
    return create_literal_df(
        spark, [dict(zip(column_names, row)) for row in rows], SCHEMA
    ).selectExpr(
        "*",
        "0D AS event_value",
        "1L AS copies",
        "if(event_source = 'diagnosis', feature, NULL) AS icd9_code",
    )


def get_patient_features(patient_id, history_df):
    return {row.feature for row in history_df.collect() if row.patient_id == patient_id}


def test_history_ends_strictly_before_first_onset_minus_gap(events):
    assert get_patient_features("case", cohort.get_history(events)) == {
        "just in time",
        "five years earlier",
        "older",
    }
    assert get_patient_features(
        "case", cohort.get_history(events, Target(gap_ms=YEAR_GAP_MS))
    ) == {"five years earlier", "older"}


def test_history_is_truncated_only_for_patients_with_target_code(events):
    history_df = cohort.get_history(events, Target("428.00"))
    assert get_patient_features("control", history_df) == set()
    assert get_patient_features("sudden case", history_df) == {"428.0"}


def test_observation_window_bounds_are_inclusive(events):
    features_df = history_features(EventLog.of(events), days=1825)
    assert get_patient_features("case", features_df) == {
        "just in time",
        "five years earlier",
    }


def test_dataset_indexes_features_of_all_patients_but_includes_only_labelled_patients(
    events,
):
    patients_df = vectors_to_arrays(build_dataset(EventLog.of(events)).patients)
    assert_same_rows(
        patients_df,
        [
            ("case", 1, 6, [2, 3, 4], [0.0, 1.0, 1.0]),
            ("control", 0, 6, [0, 1], [1.0, 0.0]),
        ],
    )
    assert_same_rows(cohort.members(events), [("case", 1), ("control", 0)])


def test_attrition_reports_exclusion_reasons(events):
    assert_same_rows(
        cohort.attrition(events),
        [
            ("case", "case", 6, 3),
            ("control", "control", 2, 2),
            ("sudden case", "history_cut_away", 1, 0),
            ("undiagnosed", "no_diagnosis", 1, 1),
        ],
    )


def test_rejects_negative_gap():
    with pytest.raises(ValueError, match="negative gap"):
        Target(gap_ms=-1)
