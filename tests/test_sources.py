from types import SimpleNamespace
from unittest.mock import Mock

import pytest
from pyspark.sql import functions as F

from prodrome.functions.constants import create_literal_df
from prodrome.operators import loading
from prodrome.sources import scratch
from prodrome.sources.exports import read_exports, register_csv, write_csv_exports
from prodrome.sources.job_folder import JobFolder
from prodrome.sources.keyed_table import KeyedTable
from prodrome.sources.layouts import CODES, MEDICATIONS, export_schema
from tests.support import assert_same_rows, collect_rows, stopping

# Synthetic field values that CSV writers and readers often corrupt.
EDGE_CASE_FIELDS = [
    "a,b",
    '"',
    '""',
    '"a"',
    'a"b',
    '",',
    "\\",
    '\\"',
    "a\\",
    " a ",
    " ",
    "\t",
    "#a",
    "é💊",
    "",
    "null",
]
EDGE_CASE_FIELDS += ["\ufeffa", "a\x00b", "\x00", ' "a" ', "x" * 50_000]


@pytest.mark.parametrize(
    "more_fields", [[], ["a\nb", "a\r\nb", "a\rb", "\n", "\r", '"\n"']]
)
def test_csv_round_trip_preserves_fields_and_marks_only_multiline_exports(
    spark, tmp_path, more_fields
):
    rows = [(field,) * 6 for field in [*more_fields, *EDGE_CASE_FIELDS, None]]
    codes_df = spark.createDataFrame(rows, export_schema(CODES))
    medications_df = spark.createDataFrame([("x",) * 8], export_schema(MEDICATIONS))
    write_csv_exports(
        spark, {CODES: codes_df, MEDICATIONS: medications_df}, str(tmp_path)
    )
    assert [marker.parent.stem for marker in tmp_path.glob("*/_multiline")] == [
        CODES
    ] * bool(more_fields)
    assert_same_rows(
        read_exports(spark, str(tmp_path), [CODES])[CODES].fillna(""),
        codes_df.fillna(""),
    )


def test_csv_columns_are_read_by_position(spark, tmp_path):
    # A synthetic export with unexpected column names, one row with too many fields and one with too few.
    (tmp_path / "medication_fulfillment.csv").write_bytes(
        b"A,B,C,D,E,F,G,H\r\nx,x,P1,x,x,x,2010-01-01T00:00:00Z,Zinc,more\r\nx,x,P2\r\n"
    )
    exports = loading.validate_exports(
        read_exports(spark, str(tmp_path), [MEDICATIONS])
    )
    assert collect_rows(
        loading.medications(exports[MEDICATIONS]).drop("event_time")
    ) == [("P1", "Zinc")]
    assert collect_rows(loading.quarantine(exports).select("patient_id", "reason")) == [
        ("P2", "invalid_date")
    ]


def test_register_csv_creates_view_with_default_or_explicit_name(spark, tmp_path):
    (tmp_path / "old-wards.csv").write_text("ward,beds\nEast,012\n")
    register_csv(spark, str(tmp_path / "old-wards.csv"))
    register_csv(spark, str(tmp_path / "old-wards.csv"), "beds")
    assert (
        collect_rows(spark.sql("SELECT * FROM wards UNION ALL SELECT * FROM beds"))
        == [("East", "012")] * 2
    )


def test_job_folder_reuses_only_completed_stages(spark, tmp_path):
    with stopping("numbers"):
        JobFolder(spark, str(tmp_path)).table("numbers", lambda: spark.range(1))
    assert (
        JobFolder(spark, str(tmp_path)).table("numbers", lambda: spark.range(2)).count()
        == 2
    )
    assert (
        JobFolder(spark, str(tmp_path)).table("numbers", lambda: spark.range(3)).count()
        == 2
    )


def test_job_folder_rejects_changed_settings_or_inputs(spark, tmp_path):
    input_path = tmp_path / "input.txt"
    output_dir = str(tmp_path / "output")
    input_path.write_text("a")
    JobFolder(spark, output_dir, [str(input_path)], settings=1)
    with pytest.raises(ValueError, match="other inputs or settings"):
        JobFolder(spark, output_dir, [str(input_path)], settings=2)
    input_path.write_text("ab")
    with pytest.raises(ValueError, match="other inputs or settings"):
        JobFolder(spark, output_dir, [str(input_path)], settings=1)


def test_job_folder_rejects_directory_with_unrelated_table(spark, tmp_path):
    (tmp_path / "dataset").mkdir()
    with pytest.raises(ValueError, match="Choose a new folder"):
        JobFolder(spark, str(tmp_path))


def test_next_merge_writes_snapshot_after_interrupted_snapshot(spark, tmp_path):
    table = KeyedTable(
        spark, str(tmp_path), "id bigint, value int", ["id"], snapshot_every=2
    )
    table.merge(0, spark.range(3).withColumn("value", F.lit(0)))
    with stopping("snapshots/1"):
        table.merge(1, spark.range(2).withColumn("value", F.lit(1)))
    table.merge(2, spark.range(1).withColumn("value", F.lit(2)))
    assert all("/snapshots/2/" in path for path in table.read().inputFiles())
    assert_same_rows(table.read(), [(0, 2), (1, 1), (2, 0)])


def test_keyed_table_supports_upserts_deletes_and_time_travel(spark, tmp_path):
    table = KeyedTable(
        spark, str(tmp_path), "key string, value int", ["key"], snapshot_every=3
    )
    assert table.read().count() == 0
    tombstone = object()
    changes_by_version = {
        0: {"a": 1, "b": 2},
        2: {"a": None, "c": 3},
        5: {"b": tombstone},
        6: {},
        9: {"b": 4, "c": tombstone},
        10: {"a": 5, "unknown": tombstone},
        11: {"c": 6},
    }
    expected_states, state = {}, {}
    for version, changes in changes_by_version.items():
        rows = [
            (
                {"key": key, "deleted": True}
                if value is tombstone
                else {"key": key, "value": value}
            )
            for key, value in changes.items()
        ]
        table.merge(
            version,
            create_literal_df(spark, rows, "key string, value int, deleted boolean"),
        )
        state = expected_states[version] = {
            key: value
            for key, value in (state | changes).items()
            if value is not tombstone
        }

    stale_changes_df = create_literal_df(
        spark, [{"key": "a", "value": 99}], "key string, value int"
    )
    table.merge(11, stale_changes_df)
    with pytest.raises(ValueError, match="before the stored version"):
        table.merge(7, stale_changes_df)
    for version, state in expected_states.items():
        assert_same_rows(table.read(version), list(state.items()))
    assert {path.rsplit("/", 2)[1] for path in table.read().inputFiles()} == {
        "10",
        "11",
    }


def test_checkpoint_with_metrics_uses_reliable_checkpoint(spark):
    checkpointed_df, metrics = scratch.checkpoint_with_metrics(
        spark.range(10), total=F.sum("id")
    )
    assert metrics == {"total": 45}
    assert "ReliableCheckpointRDD" in checkpointed_df.rdd.toDebugString().decode()


def test_metrics_are_recomputed_when_observation_event_is_lost(spark, monkeypatch):
    monkeypatch.setattr(scratch, "_OBSERVATION_WAIT_SECONDS", 0)
    monkeypatch.setattr(scratch, "Thread", Mock())
    assert scratch.checkpoint_with_metrics(spark.range(10), total=F.sum("id"))[1] == {
        "total": 45
    }


@pytest.mark.parametrize(
    "master", ["yarn", "spark://master:7077", "local-cluster[2,1,1024]"]
)
def test_scratch_path_requires_checkpoint_dir_on_cluster(master):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.scratch_path(SimpleNamespace(sparkContext=context, conf={}), "anything")
