"""Test record repair on text files containing synthetic, deliberately malformed records."""

import json
import random
import textwrap
from pathlib import Path
from unittest.mock import patch

import pytest

from prodrome.plans.repair import run_diagnosis_recovery, run_repair
from prodrome.plans.study import run_study
from prodrome.queries import jobs
from prodrome.sources.exports import ExportFormat, read_exports
from prodrome.sources.layouts import EXPORT_LINES, INPATIENT
from tests import made_up
from tests.support import SimulatedCrash, assert_same_rows, session_settings, stopping


def read_output_text(output_dir, export_name):
    (partition_dir,) = (output_dir / "repaired").glob(f"export=*{export_name}-*")
    return "".join(part.read_text() for part in sorted(partition_dir.glob("part-*")))


def test_repairs_single_file(spark, tmp_path):
    (tmp_path / "visits.csv").write_bytes(
        b"Id,Enc,Pat\r\nExact1,E1,\r\n P1\r\nExact2,E2,\rP2\n\nExact3,E3\n Exact,P3"
    )
    records = run_repair(spark, str(tmp_path / "visits.csv"), str(tmp_path / "output"))
    expected = ["Id,Enc,Pat", "Exact1,E1,P1", "Exact2,E2,P2", "Exact3,E3Exact,P3"]
    assert_same_rows(
        records,
        [("visits.csv", record_no, text) for record_no, text in enumerate(expected)],
    )
    assert read_output_text(tmp_path / "output", "visits.csv").splitlines() == expected


def test_preserves_records_and_order_when_files_span_partitions(spark, tmp_path):
    rng = random.Random(0)
    notes = ["n" * rng.choice([5, 50, 3000]) for _ in range(150)]
    files = {
        "batch 1/large+1%.csv": [
            "header",
            *(f"Exact,{i},{note}" for i, note in enumerate(notes)),
        ],
        "batch=2/headless.csv": [None, "Exact,1", "Exact,1"],
        "blank.csv": ["", "Exact,2"],
    }
    for name, records in files.items():
        lines = [textwrap.fill(record, 40) for record in records if record is not None]
        (tmp_path / "landing" / name).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / "landing" / name).write_text("\n".join(lines) + "\n")

    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": "2000"}):
        assert_same_rows(
            run_repair(spark, str(tmp_path / "landing"), str(tmp_path / "output")),
            [
                (f"landing/{name}", record_no, record)
                for name, records in files.items()
                for record_no, record in enumerate(records)
                if record is not None
            ],
        )
    assert (
        read_output_text(tmp_path / "output", "large_1_.csv").splitlines()
        == files["batch 1/large+1%.csv"]
    )


def test_quarantines_invalid_records_with_source_location(spark, tmp_path):
    records = {
        'Exact,"E1",P1,D1,"East, Wing",2010-01-01T00:00:00Z,"never closed': None,
        "Exact,E1,P1,D1,Ward": "too_short",
        "Exact,,P1,D1,Ward,2010-01-01T00:00:00Z": "missing_encounter_id",
        'Exact,E1,"",D1,Ward,2010-01-01T00:00:00Z': "missing_patient_id",
        "Exact,E1,P1,D1,Ward,": "invalid_date",
    }
    (tmp_path / "outpatient.csv").write_text("\n".join(records))
    (tmp_path / "encounter_dx.csv").write_text(
        "a,b,c,d,e,f\nExact,428.0,,,,E1\nExact,401.1,,,,E2\n"
    )
    diagnoses = run_diagnosis_recovery(
        spark, str(tmp_path / "outpatient.csv"), str(tmp_path), str(tmp_path / "output")
    )
    assert_same_rows(diagnoses.drop("event_time"), [("E1", "P1", "428.0")])
    assert_same_rows(
        spark.read.parquet(str(tmp_path / "output/quarantine")),
        [
            ("outpatient.csv", i, reason, text)
            for i, (text, reason) in enumerate(records.items(), 1)
            if reason
        ],
    )


def write_many_small_exports(data_dir, num_files):
    """Write exports that each have a header and one invalid-date record, both split across lines."""
    lines = [
        {"file_path": f"batch,{i}/encounter.csv", "line_no": line_no, "line_text": text}
        for i in range(num_files)
        for line_no, text in enumerate(
            ["hea", "der", f"Exact,E{i},P", f" {i},x,x,x,never"], 1
        )
    ]
    return made_up.write_tables(data_dir, {EXPORT_LINES: lines})


def test_small_exports_are_compacted_without_repair(spark, tmp_path):
    with patch.object(
        jobs, "run_study", side_effect=SimulatedCrash
    ) as mock_run_study, pytest.raises(SimulatedCrash):
        jobs.repair_in_place_study(spark, write_many_small_exports(tmp_path, 60))
    export_dir = mock_run_study.call_args.args[1]
    files = list(
        Path(export_dir.removeprefix("file:"), "encounter.csv").rglob("part-*")
    )
    assert len(files) <= 8
    assert sum(len(file.read_text().splitlines()) for file in files) == 4 * 60
    encounters = read_exports(spark, export_dir, [INPATIENT])[INPATIENT].select(
        "encounter_id", "patient_id", "date_text"
    )
    assert_same_rows(encounters, [(f"E{i}", f"P{i}", "never") for i in range(60)])


def test_study_compacts_repaired_records_and_preserves_source_location(spark, tmp_path):
    data_dir = write_many_small_exports(tmp_path, 60)
    output_dir = tmp_path / "output"
    parquet = ExportFormat.PARQUET
    for stage in ("repaired_index", "quarantine"):
        with stopping(stage, after=True):
            broken_exports_path = parquet.path(data_dir, EXPORT_LINES)
            run_study(
                spark,
                data_dir,
                str(output_dir),
                stored_as=parquet,
                broken_exports=broken_exports_path,
            )
    files = list((output_dir / "repaired").rglob("part-*"))
    assert len(files) <= 8
    assert sum(len(file.read_text().splitlines()) for file in files) == 2 * 60
    quarantined = [
        json.loads(row.raw_row)
        for row in spark.read.parquet(str(output_dir / "quarantine")).collect()
    ]
    assert_same_rows(
        [
            (row["file_path"], row["record_no"], row["record_text"])
            for row in quarantined
        ],
        [
            (f"batch,{i}/encounter.csv", 1, f"Exact,E{i},P{i},x,x,x,never")
            for i in range(60)
        ],
    )
