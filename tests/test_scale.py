"""Test scalability properties that small results don't reveal: scan pruning, broadcast joins and skew handling."""

import re

import pytest
from pyspark.sql import functions as F

from prodrome.operators import loading
from prodrome.operators.encoding import FeatureSpace
from prodrome.operators.features import history_features
from prodrome.operators.joins import get_broadcast_threshold, lookup_join, salted_join
from prodrome.operators.ordering import index_distinct_rows
from prodrome.operators.repair import LINES_PER_BLOCK, with_running_line_count
from prodrome.queries import cohort, features, inputs, sampling
from prodrome.sources.keyed_table import KeyedTable
from tests.support import (
    assert_same_rows,
    get_physical_plan,
    session_settings,
    without_broadcasts,
    without_coalescing,
)

BROADCAST_THRESHOLD_KEY = "spark.sql.autoBroadcastJoinThreshold"


def largest_task_share(df):
    sizes = [
        size
        for _, size in df.select(F.spark_partition_id().alias("task"))
        .groupBy("task")
        .count()
        .collect()
    ]
    return max(sizes) / sum(sizes)


def find_plan_nodes(df, pattern):
    nodes = [df._jdf.queryExecution().executedPlan()]
    for node in nodes:
        nodes.extend(node.children().apply(i) for i in range(node.children().size()))
    return [node for node in nodes if re.match(pattern, node.simpleString(25))]


@pytest.fixture(scope="module")
def lopsided(spark):
    """Skewed data: a third of the rows are identical, and another sixth share a key missing from the lookup table."""
    return spark.range(60_000, numPartitions=24).selectExpr(
        "CASE WHEN id % 3 = 0 THEN 0 WHEN id % 6 = 1 THEN -1 ELSE id % 5000 END AS key",
        "if(key = 0, 0, id) AS detail",
    )


@pytest.fixture(scope="module")
def lookup(spark):
    return spark.range(4000).selectExpr("id AS key", "concat('value ', id) AS value")


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(spark, lopsided, lookup, how):
    with without_broadcasts(spark):
        assert_same_rows(
            salted_join(lopsided, lookup, ["key"], how),
            lopsided.join(lookup, "key", how),
        )


def test_salting_spreads_hot_keys(spark, lopsided, lookup):
    many_partitions = session_settings(spark, {"spark.sql.shuffle.partitions": "32"})
    with without_broadcasts(spark), without_coalescing(spark), many_partitions:
        assert largest_task_share(lopsided.join(lookup, "key", "left")) > 1 / 3
        assert (
            largest_task_share(lookup_join(lopsided, lookup, ["key"], "left")) < 1 / 10
        )


@pytest.mark.parametrize(("limit", "is_salted"), [("1m", False), ("100k", True)])
def test_lookup_is_broadcast_only_when_measured_size_is_within_threshold(
    spark, lopsided, lookup, limit, is_salted
):
    with session_settings(spark, {BROADCAST_THRESHOLD_KEY: limit}):
        assert (
            "_salt" in get_physical_plan(lookup_join(lopsided, lookup, ["key"]))
        ) == is_salted


def test_parses_broadcast_threshold_units(spark):
    for setting, expected_bytes in {
        "-1": -1,
        "512": 512,
        "10485760b": 10 * 2**20,
        "64MB": 64 * 2**20,
        "1g": 2**30,
    }.items():
        with session_settings(spark, {BROADCAST_THRESHOLD_KEY: setting}):
            assert get_broadcast_threshold(spark) == expected_bytes


def test_diagnosis_join_spreads_hot_encounter_across_partitions(
    spark, lopsided, lookup
):
    codes = lopsided.selectExpr("key AS encounter_id", "string(detail) AS icd9_code")
    encounters = lookup.selectExpr(
        "key AS encounter_id",
        "value AS patient_id",
        "timestamp_seconds(key) AS event_time",
    )
    many_partitions = session_settings(spark, {"spark.sql.shuffle.partitions": "32"})
    with without_broadcasts(spark), without_coalescing(spark), many_partitions:
        assert largest_task_share(loading.join_diagnoses(encounters, codes)) < 1 / 10


def test_hot_key_on_both_sides_uses_skew_join_without_row_explosion(spark):
    ids = spark.range(60_000, numPartitions=8).selectExpr(
        "if(id % 3 = 0, 'hot', string(id)) AS encounter_id", "id"
    )
    encounters = ids.selectExpr(
        "encounter_id",
        "md5(string(id)) AS patient_id",
        "timestamp_seconds(id) AS event_time",
    )
    codes = ids.selectExpr("encounter_id", "string(id % 2) AS icd9_code")
    skew_join_conf = {
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "64k",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "64k",
    }
    with without_broadcasts(spark), session_settings(spark, skew_join_conf):
        diagnoses = loading.join_diagnosis_counts(encounters, codes)
        per_patient = diagnoses.groupBy("patient_id").agg(
            F.sum("copies").alias("copies")
        )
        total = per_patient.agg(F.sum("copies"))
        assert total.collect()[0][0] == 20_000**2 + 40_000
        assert "skew=true" in get_physical_plan(total)


def test_running_line_count_spreads_large_file_across_partitions(spark):
    num_lines = 40 * LINES_PER_BLOCK
    lines = spark.range(1, num_lines + 1).selectExpr(
        "'huge.csv' AS file_path", "id AS line_no"
    )
    with without_coalescing(spark):
        numbered = with_running_line_count(
            lines, F.expr("line_no % 3 = 0"), "thirds"
        ).where("thirds = line_no div 3")
        assert numbered.count() == num_lines
        assert largest_task_share(numbered) < 1 / 3


def test_running_line_count_avoids_single_window_partition_for_sparse_line_numbers(
    spark,
):
    gap = 3 * LINES_PER_BLOCK
    lines = spark.range(1, 20_001).selectExpr(
        "'sparse.csv' AS file_path", f"id * {gap} AS line_no"
    )
    with session_settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        numbered = with_running_line_count(lines, F.lit(True), "position").where(
            f"position = line_no div {gap}"
        )
        assert len(numbered.collect()) == 20_000
    file_exchanges = find_plan_nodes(
        numbered, r"Exchange hashpartitioning\(file_path#\d+, \d"
    )
    assert file_exchanges and all(
        node.metrics().apply("shuffleRecordsWritten").value() <= 8
        for node in file_exchanges
    )


def test_distinct_rows_are_indexed_in_order_across_slices(spark):
    names = spark.range(3000).selectExpr("string(id % 1000) AS name")
    indexed_df, distinct_count = index_distinct_rows(names, "index", rows_per_slice=150)
    assert distinct_count == 1000
    assert_same_rows(
        indexed_df,
        [(name, index) for index, name in enumerate(sorted(map(str, range(1000))))],
    )


def test_scans_prune_unused_columns(spark, small_data):
    plan = get_physical_plan(features.lab_mean_features(spark, small_data))
    assert (
        "ReadSchema: struct<patient_id:string,date_text:string,lab_name:string,value_text:string>"
        in plan
    )
    assert "Not(EqualTo(patient_id,))" in plan
    assert "as timestamp" not in plan


def test_target_code_filter_is_pushed_down(spark, small_data):
    assert "EqualTo(icd9_code,428.0)" in get_physical_plan(
        cohort.onset_dates(spark, small_data)
    )


def test_sources_share_one_aggregation_without_rejoining_diagnoses(spark, small_data):
    plan = get_physical_plan(features.patient_features(spark, small_data))
    assert plan.count("ReadSchema") == 3 and "encounter_id" not in plan
    assert plan.count("hashpartitioning(patient_id") == 1


def test_label_only_splits_do_not_read_feature_columns(spark, small_data):
    plan = get_physical_plan(sampling.cross_validation_folds(spark, small_data))
    assert not any(
        column in plan for column in ("value_text", "lab_name", "medicine#", "height")
    )


@pytest.mark.parametrize("days", [None, 100])
def test_regular_patients_are_shuffled_once_and_hot_patients_are_preaggregated(
    spark, lopsided, days
):
    events = lopsided.selectExpr(
        "string(key) AS patient_id",
        "timestamp_seconds(detail * 1000) AS event_time",
        "'lab' AS event_source",
        "string(detail % 7) AS feature",
        "detail / 10 AS event_value",
        "1L AS copies",
        "if(detail % 11 = 5, '428.0', NULL) AS icd9_code",
    )
    event_log = loading.EventLog.of(events)
    feature_space = FeatureSpace.of(events)
    expected = sorted(
        feature_space.encode(history_features(event_log, days=days)).collect()
    )
    with without_broadcasts(spark):
        vectors = feature_space.encode(history_features(event_log, days=days))
        regular_plan, hot_key_plan = (
            vectors._jdf.queryExecution()
            .executedPlan()
            .toString()
            .split("REPARTITION_BY_COL")
        )
        assert (
            "Exchange hash" not in regular_plan[: regular_plan.index("SortMergeJoin")]
        )
        assert "SortMergeJoin" not in hot_key_plan and "Window" not in hot_key_plan
        assert sorted(vectors.collect()) == expected
    log_without_hot_keys = loading.EventLog(
        events.where, event_log.patient_ids.limit(0)
    )
    assert (
        sorted(
            feature_space.encode(
                history_features(log_without_hot_keys, days=days)
            ).collect()
        )
        == expected
    )


def test_hot_patient_detection_does_not_read_dates(spark, small_data):
    assert "date_text" not in get_physical_plan(
        inputs.load_event_log(spark, small_data).patient_ids
    )


def test_single_key_lookup_reads_only_pages_in_its_bucket(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), "id bigint, value bigint", ["id"])
    table.merge(0, spark.range(2_000_000).withColumn("value", F.col("id") * 2))
    bucket_df = table.read(near=spark.range(7, 8))
    assert (7, 14) in bucket_df.collect()
    scan = bucket_df._jdf.queryExecution().executedPlan().collectLeaves().head()
    assert 0 < scan.metrics().apply("numOutputRows").value() < 200_000
