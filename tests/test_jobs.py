import json
from collections import Counter
from datetime import datetime, timezone

import pyarrow.parquet as pq
import pytest
from prodrome.operators.forest_scoring import score_with_forest
from prodrome.operators.metrics import CONFUSION_CELLS, compute_confusion_counts
from prodrome.operators.scoring import StoredEnsemble
from prodrome.plans.dataset import run_dataset
from prodrome.plans.ingest import run_ingest
from prodrome.plans.refresh import run_refresh
from prodrome.plans.repair import repair_in_place
from prodrome.plans.study import StudySettings, run_study
from prodrome.queries import jobs
from prodrome.sources.exports import CandidateList, ExportFormat, repair_location
from prodrome.sources.layouts import export_names
from tests import made_up
from tests.support import (
    assert_plausible_sample_size,
    assert_same_rows,
    get_file_mtimes,
    collect_rows,
    run_queries_concurrently,
    stated,
    stopping,
)

PARQUET = ExportFormat.PARQUET
GAP_MS = 1_471_228_928
STUDIES = [
    (jobs.heart_failure_study, "bagged_logistic", False, False),
    (jobs.heart_failure_study_unbagged, "logistic", False, False),
    (jobs.heart_failure_study_outpatient, "bagged_logistic", True, False),
    (jobs.repair_and_study, "bagged_logistic", True, True),
]


def expected_class_sizes(data_dir, outpatient, repaired):
    """Compute the expected case and control counts from each patient's events."""
    other_events = [
        row[:2]
        for row in collect_rows(stated("uncut_events", data_dir))
        if row[2] != "diagnosis"
    ]
    diagnoses = collect_rows(stated("load_diagnoses", data_dir, outpatient=outpatient))
    if repaired:
        diagnoses += [
            row[1:]
            for row in collect_rows(stated("diagnoses_from_broken_exports", data_dir))
        ]
    first_event = dict(
        sorted([*other_events, *(row[:2] for row in diagnoses)], reverse=True)
    )
    onsets = dict(
        sorted((row[:2] for row in diagnoses if row[2] == "428.0"), reverse=True)
    )
    cases = sum(
        (onset - first_event[patient]).total_seconds() * 1000 > GAP_MS
        for patient, onset in onsets.items()
    )
    return cases, len({row[0] for row in diagnoses} - set(onsets))


@pytest.fixture(scope="module")
def report_of(spark, medium_data):
    return run_queries_concurrently(
        spark, [study for study, *_ in STUDIES], medium_data
    )


@pytest.mark.parametrize(("study", "logistic", "outpatient", "repaired"), STUDIES)
def test_studies_split_expected_cohort_and_beat_chance(
    report_of, medium_data, study, logistic, outpatient, repaired
):
    rows = {(row.model, row.subset): row for row in report_of(study)}
    assert set(rows) == {
        (model, subset)
        for model in (logistic, "forest")
        for subset in ("train", "test")
    }
    for (model, subset), row in rows.items():
        forest_row = rows["forest", subset]
        assert (row.tp + row.fn, row.tn + row.fp) == (
            forest_row.tp + forest_row.fn,
            forest_row.tn + forest_row.fp,
        )
        assert row.chosen in ((3, 9) if model == "forest" else (0.1, 0.01))
        assert row.accuracy == pytest.approx(
            (row.tp + row.tn) / (row.tp + row.tn + row.fp + row.fn)
        )
        assert row.auroc == pytest.approx(
            (row.tp / (row.tp + row.fn) + row.tn / (row.tn + row.fp)) / 2
        )
        assert row.auroc > 0.55

    train = rows["forest", "train"]
    test = rows["forest", "test"]
    cases, controls = expected_class_sizes(medium_data, outpatient, repaired)
    assert train.tp + train.fn + test.tp + test.fn == cases
    assert_plausible_sample_size(test.tp + test.fn, cases, 0.2)
    assert_plausible_sample_size(
        train.tn + train.fp, controls, (train.tp + train.fn) / controls
    )
    assert_plausible_sample_size(
        test.tn + test.fp, controls, 1 - (train.tp + train.fn) / controls
    )


@pytest.mark.parametrize("data", ["data_without_cases", "empty_data"])
def test_study_without_cases_reports_no_models(spark, request, data):
    assert jobs.repair_and_study(spark, request.getfixturevalue(data)).collect() == []


def test_interrupted_study_resumes_with_consistent_outputs(spark, odd_data, tmp_path):
    def run_job():
        return run_study(
            spark, odd_data, str(tmp_path), StudySettings(outpatient=True), PARQUET
        )

    with stopping("dataset"):
        run_job()
    with stopping("models/forest"):
        run_job()
    mtimes_before = get_file_mtimes(tmp_path)
    report = run_job()
    assert mtimes_before.items() <= get_file_mtimes(tmp_path).items()
    new_stages = {
        "/".join(name.split("/")[:2])
        for name in get_file_mtimes(tmp_path).keys() - mtimes_before.keys()
    }
    assert new_stages == {"models/forest", "report/quality", "report/roc_points"}

    dataset = sorted(collect_rows(stated("labelled_dataset", odd_data)))
    expected_counts = stated("history_cut_profile", odd_data).select(
        ["event_source", "loaded_rows", "kept_rows"]
    )
    assert_same_rows(report["preview"], dataset[:5])
    assert_same_rows(report["row_counts"].drop("rejected"), expected_counts)
    assert_same_rows(report["overview"], stated("heart_disease_overview", odd_data))
    assert_same_rows(report["heart_codes"], stated("heart_code_counts", odd_data))
    assert sum(report["subset_sizes"].where("subset = 'all'").first()[1:]) == len(
        dataset
    )
    roc_points = set(
        collect_rows(report["roc_points"].select("model", "subset", "fpr", "tpr"))
    )
    assert (
        set(
            collect_rows(
                report["quality"].select("model", "subset", "fpr", "tpr").dropna()
            )
        )
        <= roc_points
    )

    def read_stage(name):
        return spark.read.parquet(str(tmp_path / name))

    scores_by_model = {
        "bagged_logistic": StoredEnsemble(
            read_stage("models/bagged_logistic/model")
        ).by_mean_margin(read_stage("features")),
        "forest": score_with_forest(
            read_stage("features"), read_stage("models/forest/model")
        ),
    }
    for model, scores_df in scores_by_model.items():
        reported_df = (
            report["quality"]
            .where(f"model = '{model}' AND subset = 'train'")
            .select(*CONFUSION_CELLS)
        )
        assert_same_rows(
            compute_confusion_counts(
                scores_df.join(read_stage("split").where("in_train"), "patient_id"), []
            ),
            reported_df,
        )


def test_resumed_ingest_writes_each_row_exactly_once(spark, odd_data, tmp_path):
    with stopping("lab"):
        run_ingest(spark, odd_data, str(tmp_path), stored_as=PARQUET)
    ingested = run_ingest(spark, odd_data, str(tmp_path), stored_as=PARQUET)
    suffixes = {
        "diagnosis": "diagnoses",
        "lab": "lab_results",
        "medication": "medications",
        "vital": "vital_signs",
    }
    for source, suffix in suffixes.items():
        assert_same_rows(
            spark.read.parquet(str(tmp_path / source)),
            stated(f"load_{suffix}", odd_data),
        )
    assert_same_rows(
        ingested.quarantine.drop("raw_row"), stated("rejected_rows", odd_data)
    )

    def get_text_fields(row):
        return frozenset(
            (name, value)
            for name, value in row.items()
            if value is not None and name != "received_at"
        )

    codes = made_up.generate_edge_case_tables()["encounter_dx"]
    quarantined = [
        json.loads(row.raw_row)
        for row in ingested.quarantine.where("table_name = 'encounter_dx'").collect()
    ]
    expected_rejected = [row for row in codes if not row["encounter_id"]]
    assert Counter(map(get_text_fields, quarantined)) == Counter(
        map(get_text_fields, expected_rejected)
    )
    assert spark.sql("SELECT * FROM encounter_dx").count() == len(codes)


@pytest.mark.parametrize("data", ["medium_data", "odd_data", "empty_data"])
def test_incremental_refresh_returns_diff_of_old_and_new_features(spark, request, data):
    data_dir = request.getfixturevalue(data)
    old = {
        row[:3]: row[3]
        for row in collect_rows(
            stated("patient_features", data_dir, "2014-01-01 00:00:00Z")
        )
    }
    new = {
        row[:3]: row[3] for row in collect_rows(stated("patient_features", data_dir))
    }
    expected = [
        (
            *key,
            "added" if key not in old else "both" if key in new else "removed",
            old.get(key),
            new.get(key),
        )
        for key in old | new
    ]
    assert data == "empty_data" or {row[3] for row in expected} == {
        "added",
        "both",
        "removed",
    }
    assert_same_rows(jobs.incremental_feature_refresh(spark, data_dir), expected)


def test_refresh_removes_stale_features_and_updates_only_affected_patients(
    spark, tmp_path
):
    early, late = (datetime(year, 1, 1, tzinfo=timezone.utc) for year in (2013, 2015))
    # Two synthetic patients; the first has a late-arriving diagnosis code for an old visit.
    results = [
        ("P1", "2010", "Zinc", "1"),
        ("P1", "2012", "Zinc", "3"),
        ("P1", "2012", "Iron", "5"),
    ]
    results += [("P2", "2012", "Zinc", "7")]
    tables = {
        "lab_results": [
            {
                "patient_id": patient,
                "date_text": f"{year}-01-01T00:00:00Z",
                "lab_name": lab_name,
                "value_text": value,
            }
            for patient, year, lab_name, value in results
        ],
        "encounter": [
            {
                "encounter_id": "E1",
                "patient_id": "P1",
                "date_text": "2011-01-01T00:00:00Z",
            }
        ],
        "encounter_dx": [
            {"encounter_id": "E1", "icd9_code": "428.0", "received_at": late}
        ],
    }
    tables = {
        name: [{"received_at": early} | row for row in rows]
        for name, rows in tables.items()
    }
    data_dir = made_up.write_tables(tmp_path, tables)
    output_dir = tmp_path / "output"

    run_refresh(spark, data_dir, str(output_dir), late)
    with stopping("000001"):
        run_refresh(spark, data_dir, str(output_dir))
    table = run_refresh(spark, data_dir, str(output_dir))
    assert_same_rows(
        table.read(), [("P1", "lab", "Zinc", 1.0), ("P2", "lab", "Zinc", 7.0)]
    )
    assert_same_rows(table.changes(table.versions()[-1]), [("P1", "lab", "Zinc", 1.0)])

    mtimes_before = get_file_mtimes(output_dir)
    run_refresh(spark, data_dir, str(output_dir))
    run_refresh(spark, data_dir, str(output_dir), late)
    assert get_file_mtimes(output_dir) == mtimes_before


def test_refresh_picks_up_tables_that_arrive_out_of_order(spark, odd_data, tmp_path):
    tables = made_up.generate_edge_case_tables()
    output_dir = str(tmp_path / "output")
    lagging_tables = {
        "medication_fulfillment": [],
        "encounter_dx": tables["encounter_dx"][::2],
    }
    run_refresh(
        spark, made_up.write_tables(tmp_path, tables | lagging_tables), output_dir
    )
    assert_same_rows(
        run_refresh(spark, odd_data, output_dir).read(),
        stated("patient_features", odd_data),
    )


def write_broken_folder(folder):
    """Write synthetic CSV exports with two visit records deliberately split across lines."""
    folder.mkdir()
    csv_bodies = {
        "encounter": "Exact,E1,P1,x,x,x,2011-01-\r\n  01T00:00:00Z,note\nExact,E3,cut short\n",
        "encounter_outpatient": "Exact,E2,P\n2,x,x,2012-01-01T00:00:00Z,note\n",
        "encounter_dx": "Exact,401.1,x,x,x,E1\nExact,402.0,x,x,x,E2\n",
    }
    for name in export_names():
        (folder / f"{name}.csv").write_text(f"header\n{csv_bodies.get(name, '')}")
    return str(folder)


@pytest.mark.parametrize("outpatient", [False, True])
def test_downstream_jobs_read_output_of_resumed_in_place_repair(
    spark, tmp_path, outpatient
):
    data_dir = write_broken_folder(tmp_path / "exports")
    for stop_after in (False, True):
        with stopping(repair_location(spark, data_dir, "encounter").path, stop_after):
            repair_in_place(spark, data_dir, outpatient)
    repair_in_place(spark, data_dir, outpatient)

    ingested = run_ingest(spark, data_dir, str(tmp_path / "ingest"), outpatient)
    diagnoses = [("P1", "401.1"), ("P2", "402.0")][: 1 + outpatient]
    assert_same_rows(ingested.tables["diagnosis"].drop("event_time"), diagnoses)
    assert [row.encounter_id for row in ingested.quarantine.collect()] == ["E3"]
    report = run_study(
        spark, data_dir, str(tmp_path / "study"), StudySettings(outpatient=outpatient)
    )
    assert report["heart_codes"].count() == 1 + outpatient

    (tmp_path / "exports/encounter.csv").write_text("a new delivery")
    with pytest.raises(ValueError, match="Repair it again"):
        run_ingest(spark, data_dir, str(tmp_path / "stale"), outpatient)


def test_outpatient_flag_applies_to_additional_broken_exports(spark, tmp_path):
    broken_dir = write_broken_folder(tmp_path / "broken")
    codes = [
        {"encounter_id": "E1", "icd9_code": "401.1"},
        {"encounter_id": "E2", "icd9_code": "402.0"},
    ]
    data_dir = made_up.write_tables(tmp_path, {"encounter_dx": codes})
    report = run_study(
        spark,
        data_dir,
        str(tmp_path / "study"),
        stored_as=PARQUET,
        broken_exports=broken_dir,
    )
    assert [row.icd9_code for row in report["heart_codes"].collect()] == ["401.1"]


def test_repair_in_place_study_counts_only_inpatient_records(
    spark, medium_data, tmp_path
):
    tables = {
        name: pq.read_table(f"{medium_data}/{name}.parquet").to_pylist()
        for name in export_names()[2:]
    }
    lines = pq.read_table(f"{medium_data}/encounter_export_lines.parquet").to_pylist()
    tables["encounter_export_lines"] = [
        line for line in lines if "outpatient" not in line["file_path"]
    ]
    inpatient_dir = made_up.write_tables(tmp_path, tables)
    expected = (
        len(stated("diagnoses_from_broken_exports", inpatient_dir)),
        *expected_class_sizes(inpatient_dir, False, True),
    )
    assert [
        row[2:5] for row in jobs.repair_in_place_study(spark, medium_data).collect()
    ] == [expected] * 4


def test_candidate_lists_filter_features_without_changing_labels(
    spark, small_data, tmp_path
):
    candidate_rows = collect_rows(stated("candidate_list_features", small_data))
    labels = dict(collect_rows(stated("patient_labels", small_data)))
    expected = {}
    for list_name in {row[0] for row in candidate_rows}:
        feature_rows = [row[1:] for row in candidate_rows if row[0] == list_name]
        class_counts = Counter(
            labels.get(patient) for patient in {row[0] for row in feature_rows}
        )
        expected[
            list_name,
            len({row[1:3] for row in feature_rows}),
            class_counts[1],
            class_counts[0],
        ] = 4
    assert (
        Counter(
            (row[0], *row[3:6])
            for row in jobs.candidate_list_study(spark, small_data).collect()
        )
        == expected
    )

    candidates = CandidateList(f"{small_data}/candidate_features.parquet", list_name)
    dataset = run_dataset(
        spark, small_data, str(tmp_path), stored_as=PARQUET, candidates=candidates
    )
    assert_same_rows(dataset.features.drop("is_case", "events"), feature_rows)


@pytest.mark.parametrize("data", ["odd_data", "empty_data"])
def test_row_counts_exclude_outpatient_visits(spark, request, data):
    data_dir = request.getfixturevalue(data)
    ingest_counts = stated("ingest_clinical_exports", data_dir, outpatient=False)
    cutoff_counts = stated("history_cut_profile", data_dir, outpatient=False)
    expected = ingest_counts.select(["event_source", "rejected"]).join(
        cutoff_counts, "event_source"
    )
    result_df = jobs.study_row_counts(spark, data_dir)
    assert_same_rows(
        result_df,
        expected.select(["event_source", "rejected", "loaded_rows", "kept_rows"]),
    )


def test_studies_return_no_rows_for_empty_tables(spark, empty_data):
    assert jobs.repair_in_place_study(spark, empty_data).count() == 0
    assert jobs.candidate_list_study(spark, empty_data).count() == 0
