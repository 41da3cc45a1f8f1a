"""Tests for shuffles, partitioning, output layout and redundant computation in the jobs."""

import gzip
import math
import re
from unittest.mock import patch

import pyarrow.parquet as pq
import pytest
from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import functions as F

from prodrome.learning import TopFeatures, TrainingSet, grid_search, plain_logistic
from prodrome.operators import features, joins, loading
from prodrome.operators.joins import Lookup
from prodrome.operators.scoring import StoredEnsemble
from prodrome.plans.dataset import build_dataset, store_dataset
from prodrome.plans.ingest import run_ingest
from prodrome.queries import scoring
from prodrome.queries.features import lab_mean_features
from prodrome.settings import DEFAULT_TARGET
from prodrome.sources.exports import (
    CandidateList,
    ExportFormat,
    read_exports,
    write_csv_exports,
)
from prodrome.sources.job_folder import JobFolder
from prodrome.sources.layouts import CODES, export_schema
from prodrome.sources.scratch import pin
from tests import made_up
from tests.support import (
    assert_same_rows,
    get_physical_plan,
    stated,
    without_broadcasts,
)


def test_screened_exports_are_not_partitioned_by_accepted_flag(spark, tmp_path):
    # Two synthetic lab results, one with a missing date.
    results = [
        {"patient_id": "P1", "date_text": "2010-01-01T00:00:00Z"},
        {"patient_id": "P2"},
    ]
    data_dir = made_up.write_tables(tmp_path, {"lab_results": results})
    output_dir = tmp_path / "output"
    ingested = run_ingest(
        spark, data_dir, str(output_dir), stored_as=ExportFormat.PARQUET
    )
    assert not list(output_dir.glob("screened/*/accepted=*"))
    assert_same_rows(ingested.tables["lab"].select("patient_id"), [("P1",)])
    assert_same_rows(
        ingested.quarantine.select("patient_id", "reason"), [("P2", "invalid_date")]
    )


def get_shuffle_keys(df):
    """Return the key columns of each shuffle whose keys include ``patient_id``."""
    shuffles = [
        re.findall(r"(\w+)#", keys)
        for keys in re.findall(r"hashpartitioning\((.*)", get_physical_plan(df))
    ]
    return [keys for keys in shuffles if "patient_id" in keys]


def make_lab_events(spark, count, patient_id_expr):
    """Build synthetic lab events that alternate between two lab tests."""
    return spark.range(count, numPartitions=2).selectExpr(
        f"string({patient_id_expr}) AS patient_id",
        "timestamp_seconds(id) AS event_time",
        "'lab' AS event_source",
        "string(id % 2) AS feature",
        "double(id) AS event_value",
        "1L AS copies",
        "string(NULL) AS icd9_code",
    )


def test_features_and_downstream_aggregation_share_one_shuffle_with_broadcast_onsets(
    spark,
):
    features_df = features.history_features(
        loading.EventLog.of(make_lab_events(spark, 8, "id div 4"))
    )
    totals_df = features_df.groupBy("patient_id").sum("feature_value")
    assert get_shuffle_keys(totals_df) == [["patient_id"]]
    assert_same_rows(totals_df, [("0", 3.0), ("1", 11.0)])


@pytest.fixture(scope="module")
def ensemble(spark):
    columns = (
        "id AS bag_id",
        "'diagnosis' AS event_source",
        "'0' AS feature",
        "id - 0.5D AS weight",
    )
    return StoredEnsemble(spark.range(3, numPartitions=1).selectExpr(*columns))


@pytest.fixture(scope="module")
def scattered(spark):
    """Return two features of one synthetic patient, each in its own partition."""
    columns = (
        "'P1' AS patient_id",
        "'diagnosis' AS event_source",
        "string(id) AS feature",
        "2D AS feature_value",
    )
    return pin(spark.range(2, numPartitions=2).selectExpr(*columns, "true AS is_case"))


def test_all_rules_avoid_shuffling_per_bag_rows(ensemble, scattered):
    scored_df = ensemble.by_all_rules(scattered)
    assert get_shuffle_keys(scored_df) == [["patient_id"]]
    assert_same_rows(scored_df, [("P1", 1, 1, 1, 1)])


def test_rule_agreement_avoids_shuffling_per_bag_rows(ensemble, scattered):
    agreement_df = ensemble.rule_agreement(scattered)
    assert get_shuffle_keys(agreement_df) == [["patient_id"]]
    assert_same_rows(agreement_df, [(1, 1, 1, 1, 1)])


def test_mean_probability_avoids_shuffling_per_bag_rows(ensemble, scattered):
    scored_df = ensemble.by_mean_probability(scattered)
    assert get_shuffle_keys(scored_df) == [["patient_id"]]
    assert_same_rows(
        scored_df,
        [("P1", sum(1 / (1 + math.exp(-margin)) for margin in (-1, 1, 3)) / 3, 1)],
    )


def test_majority_vote_avoids_shuffling_per_bag_rows(ensemble, scattered):
    scored_df = ensemble.by_majority_vote(scattered)
    assert get_shuffle_keys(scored_df) == [["patient_id"]]
    assert_same_rows(scored_df, [("P1", 2, 3, 1)])


def test_patient_filter_aggregation_and_diff_share_partitioning_without_broadcasts(
    spark,
):
    event_log = loading.EventLog.of(make_lab_events(spark, 8, "id div 4"))
    columns = (
        "'1' AS patient_id",
        "'lab' AS event_source",
        "string(id) AS feature",
        "9D AS feature_value",
    )
    stored_df = pin(spark.range(1, 3, numPartitions=2).selectExpr(*columns))
    with without_broadcasts(spark):
        affected_patients = Lookup(
            stored_df.select("patient_id").distinct(), ["patient_id"]
        )
        diff_df = features.diff_features(
            stored_df, features.history_features(event_log, among=affected_patients)
        )
        assert get_shuffle_keys(diff_df) == [["patient_id"]] * 3
        expected = [
            ("0", "added", None, 5.0),
            ("1", "both", 9.0, 6.0),
            ("2", "removed", 9.0, None),
        ]
        assert_same_rows(diff_df, [("1", "lab", *row) for row in expected])


def test_candidate_list_filters_stored_features_without_aggregating_events(
    spark, scattered, tmp_path
):
    entries = [{"list_name": "short", "event_source": "diagnosis", "feature": "1"}] * 2
    data_dir = made_up.write_tables(tmp_path, {"candidate_features": entries})
    candidates = CandidateList(f"{data_dir}/candidate_features.parquet", "short")
    folder = JobFolder(spark, str(tmp_path / "output"))
    event_log = loading.EventLog.of(make_lab_events(spark, 2, "id"))
    dataset = store_dataset(
        folder, lambda: event_log, DEFAULT_TARGET, candidates, scattered
    )
    assert_same_rows(dataset.features, [("P1", "diagnosis", "1", 2.0, True)])


def test_csv_exports_are_split_into_gzip_files_for_parallel_reads(spark, tmp_path):
    # Synthetic code records with the row number in every field.
    fields = [f"string(id) AS {name}" for name in export_schema(CODES).names]
    write_csv_exports(
        spark,
        {CODES: spark.range(250_001, numPartitions=1).selectExpr(fields)},
        str(tmp_path),
    )
    files = list(tmp_path.glob("*/part-*"))
    assert len(files) == 2
    assert all(
        gzip.decompress(file.read_bytes()).startswith(b"source_system,")
        for file in files
    )
    assert read_exports(spark, str(tmp_path), [CODES])[CODES].count() == 250_001


def make_labelled_rows(spark, num_partitions):
    """Build synthetic patients whose second feature determines the label."""
    vector = array_to_vector(F.expr("array(double(id % 7), id % 2 - 0.5D)")).alias(
        "features"
    )
    ids_df = spark.range(60, numPartitions=num_partitions)
    return pin(
        ids_df.select(
            F.expr("string(id) AS patient_id"), F.expr("int(id % 2) AS label"), vector
        )
    )


def test_pipeline_grid_search_ranks_features_once_per_fold_and_once_for_refit(spark):
    selector = TopFeatures()
    estimator = plain_logistic(maxIter=1)
    training = TrainingSet(make_labelled_rows(spark, 1), 30, 30)
    with patch.object(
        TopFeatures, "_ranking", autospec=True, side_effect=TopFeatures._ranking
    ) as ranking_spy:
        search = grid_search(
            Pipeline(stages=[selector, estimator]),
            {selector.numFeatures: [1, 2]},
            training,
            folds=2,
        )
    assert ranking_spy.call_count == 3
    assert_same_rows(
        search.table.select("numFeatures", "kept_indices"), [(1, [1]), (2, [0, 1])] * 2
    )


def test_logistic_fit_caps_partitions_at_core_count(spark):
    num_cores = spark.sparkContext.defaultParallelism
    with patch.object(
        LogisticRegression, "_fit", autospec=True, side_effect=LogisticRegression._fit
    ) as fit_spy:
        model = plain_logistic(maxIter=1).fit(make_labelled_rows(spark, num_cores + 3))
    assert fit_spy.call_args.args[1].rdd.getNumPartitions() == num_cores
    assert model.getWeights()[0][1] > 0


def test_lab_means_are_aggregated_after_shuffle(spark, odd_data):
    assert get_shuffle_keys(lab_mean_features(spark, odd_data))[0] == ["patient_id"]


def test_skewed_patient_is_aggregated_before_shuffle(spark):
    agg_df = features.aggregate_full_records(
        loading.EventLog.of(make_lab_events(spark, 10_000, "least(id, 1)"))
    )
    assert sum("feature" in keys for keys in get_shuffle_keys(agg_df)) == 1
    assert_same_rows(
        agg_df.drop("event_source"),
        [("0", "0", 1, 0.0), ("1", "0", 4999, 5e3), ("1", "1", 5000, 5e3)],
    )


def get_shuffle_partition_counts(df, key):
    """Return the partition count of each shuffle whose only key is ``key``."""
    return [
        int(count)
        for count in re.findall(
            rf"hashpartitioning\({key}#\w+, (\d+)\)", get_physical_plan(df)
        )
    ]


@pytest.fixture
def small_tasks(monkeypatch):
    """Lower ``ROWS_PER_TASK`` so a few thousand rows need as many tasks as a large table."""
    monkeypatch.setattr(joins, "ROWS_PER_TASK", 200, raising=False)


@pytest.mark.parametrize("days", [None, 100])
def test_history_aggregation_partitions_scale_with_event_count(
    spark, small_tasks, days
):
    def get_partition_count(event_count):
        code = F.expr("if(event_value = 0, '428.0', NULL)")
        events_df = make_lab_events(spark, event_count, "id div 4").withColumn(
            "icd9_code", code
        )
        with without_broadcasts(spark):
            features_df = features.history_features(
                loading.EventLog.of(events_df), days=days
            )
            event_partitions, onset_partitions = get_shuffle_partition_counts(
                features_df, "patient_id"
            )
            assert (
                event_partitions == onset_partitions
                and features_df.count() == event_count / 2 - 2
            )
        return event_partitions

    assert get_partition_count(12_000) > 2 * get_partition_count(3_000)


def assert_scored_in_sized_tasks(spark, data_dir, query_name):
    scored_df = getattr(scoring, query_name)(spark, data_dir)
    (num_partitions,) = set(get_shuffle_partition_counts(scored_df, "patient_id"))
    assert num_partitions > int(spark.conf.get("spark.sql.shuffle.partitions"))
    assert_same_rows(scored_df, stated(query_name, data_dir))


def test_rule_agreement_partitions_scale_with_event_count(
    spark, small_data, small_tasks
):
    assert_scored_in_sized_tasks(spark, small_data, "ensemble_rule_agreement")


def test_mean_probability_partitions_scale_with_event_count(
    spark, small_data, small_tasks
):
    assert_scored_in_sized_tasks(spark, small_data, "score_mean_probability")


def test_majority_vote_partitions_scale_with_event_count(
    spark, small_data, small_tasks
):
    assert_scored_in_sized_tasks(spark, small_data, "score_majority_vote")


def test_diagnosis_join_partitions_scale_with_row_count(spark, small_tasks):
    # Synthetic visits with a skewed join key: the first visit has half of all codes.
    visits_df = spark.range(3000).selectExpr(
        "string(id) AS encounter_id", "'P1' AS patient_id", "id AS event_time"
    )
    codes_df = spark.range(-3000, 3000).selectExpr(
        "string(greatest(id, 0)) AS encounter_id", "'1' AS icd9_code"
    )
    with without_broadcasts(spark):
        joined_df = loading.join_diagnoses(visits_df, codes_df)
        assert (
            min(get_shuffle_partition_counts(joined_df, "encounter_id"), default=0) > 20
        )
        assert_same_rows(
            joined_df,
            [(str(max(i, 0)), "P1", max(i, 0), "1") for i in range(-3000, 3000)],
        )


def test_ingest_writes_zstd_and_shuffles_only_ids_to_count_patients(
    spark, odd_data, tmp_path
):
    summary_df = run_ingest(
        spark, odd_data, str(tmp_path), stored_as=ExportFormat.PARQUET
    ).account()
    column_counts = re.findall(
        r"Input \[(\d+)\]: .*\nArguments: hashpartitioning\(.*patient_id",
        get_physical_plan(summary_df),
    )
    assert set(column_counts) == {"1"}
    largest_file = max(
        tmp_path.glob("lab/part-*"), key=lambda file: file.stat().st_size
    )
    assert pq.read_metadata(largest_file).row_group(0).column(0).compression == "ZSTD"
    assert_same_rows(summary_df, stated("ingest_clinical_exports", odd_data))


def test_reading_dataset_labels_prunes_feature_columns(spark):
    events_df = make_lab_events(spark, 8, "id div 4").withColumn(
        "event_source", F.lit("diagnosis")
    )
    labels_df = build_dataset(loading.EventLog.of(events_df)).patients.select(
        "patient_id", "label"
    )
    (read_schema,) = re.findall(r"ReadSchema: (.*)", get_physical_plan(labels_df))
    assert "feature" not in read_schema
    assert_same_rows(labels_df, [("0", 0), ("1", 0)])
