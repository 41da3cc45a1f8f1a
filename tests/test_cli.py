import logging

import pytest

from prodrome import cli
from prodrome.sources.exports import ExportFormat
from tests.support import assert_same_rows, stated


@pytest.fixture
def prodrome(spark, capsys):
    """Yield a function that runs a CLI command and returns its stdout."""

    def run_cli(*args):
        cli.main(list(map(str, args)), spark)
        return capsys.readouterr().out

    yield run_cli
    cli.logger.setLevel(logging.NOTSET)


def test_only_study_command_excludes_outpatient_visits_by_default():
    study_args, dataset_args = (
        cli.parse_arguments([command, "data", "output"])
        for command in ("study", "dataset")
    )
    assert (study_args.outpatient, study_args.bagging, study_args.format) == (
        False,
        True,
        ExportFormat.CSV,
    )
    assert dataset_args.outpatient


def test_study_command_prints_report(prodrome, small_data, tmp_path):
    study_options = "--no-bagging --disjoint-controls --penalties 0.5 --tree-counts 2 --folds 2 --gap-days 365".split()
    stdout = prodrome(
        "study", small_data, tmp_path, "--format", "parquet", *study_options
    )
    expected_titles = {
        "row_counts",
        "overview",
        "heart_codes",
        "preview",
        "subset_sizes",
        "quality",
        "roc_points",
    }
    assert expected_titles <= set(stdout.splitlines())
    compact_stdout = stdout.replace(" ", "")
    assert (
        "|logistic|test|0.5|" in compact_stdout
        and "|forest|train|2.0|" in compact_stdout
        and "|both|0|0|" in compact_stdout
    )


def test_builds_dataset_trains_and_scores_end_to_end(
    prodrome, spark, small_data, tmp_path
):
    prodrome("dataset", small_data, tmp_path / "job", "--format", "parquet")
    assert "logistic_descent" in prodrome("compare", tmp_path / "job/dataset")
    prodrome(
        "train-logistic",
        tmp_path / "job",
        tmp_path / "logistic",
        "--bags",
        3,
        "--iterations",
        10,
    )
    prodrome(
        "train-forest",
        tmp_path / "job",
        tmp_path / "forest",
        "--trees",
        5,
        "--feature-subset",
        "all",
    )
    labels_df = spark.read.parquet(str(tmp_path / "job/dataset"))
    for model in ("logistic", "forest"):
        output_dir = tmp_path / f"{model}-scores"
        prodrome(
            "score",
            small_data,
            tmp_path / model,
            output_dir,
            "--format",
            "parquet",
            "--rule",
            "majority_vote",
        )
        scores_df = spark.read.parquet(str(output_dir / "scores")).join(
            labels_df, "patient_id"
        )
        assert scores_df.where("prediction = label").count() > 0.9 * labels_df.count()


def test_query_command_writes_result_to_parquet(prodrome, spark, odd_data, tmp_path):
    prodrome("query", "onset_dates", odd_data, "--output", tmp_path / "onsets")
    assert_same_rows(
        spark.read.parquet(str(tmp_path / "onsets")), stated("onset_dates", odd_data)
    )


@pytest.mark.parametrize(
    ("command", "result"),
    [
        ("repair {data}/encounter_export_lines.parquet {output}", "repaired"),
        ("ingest {data} {output} --format parquet --no-outpatient", "diagnosis"),
        ("refresh {data} {output} --received-before 2013-12-01", "features"),
        ("stream-events {data} {output} --format parquet", "events"),
        ("stream-onsets {data} {output} --format parquet --target-code 428", "onsets"),
        ("stream-lab-means {data} {output} --format parquet", "lab_means"),
        ("stream-heart-codes {data} {output} --format parquet", "monthly_heart_codes"),
        (
            "stream-risks {data} {data}/bag_weights.parquet {output} --format parquet",
            "risks",
        ),
    ],
)
def test_jobs_write_output_files(prodrome, odd_data, tmp_path, command, result):
    prodrome(*(arg.format(data=odd_data, output=tmp_path) for arg in command.split()))
    assert any((tmp_path / result).rglob("part-*"))
