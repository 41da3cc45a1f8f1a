"""Incrementally refresh a stored feature table from new deliveries, recomputing only the affected patients.

Adding new events to existing aggregates isn't enough: a late-arriving diagnosis code can introduce a new or
earlier onset, which removes previously counted events from a patient's history.
"""

from datetime import datetime, timedelta, timezone
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from prodrome.functions.constants import create_literal_df
from prodrome.operators import features, loading
from prodrome.operators.features import FEATURE_COLUMNS, FEATURE_KEY, FEATURE_SCHEMA
from prodrome.operators.joins import KeyGroup, Lookup, lookup_join
from prodrome.settings import DAY_MS, DEFAULT_TARGET, Target
from prodrome.sources.exports import ExportFormat, read_exports
from prodrome.sources.files import Location
from prodrome.sources.job_folder import JobFolder
from prodrome.sources.keyed_table import DELETED_COLUMN, KeyedTable
from prodrome.sources.layouts import CODES, export_names

_EPOCH = datetime(1970, 1, 1, tzinfo=timezone.utc)
_DAY_MICROS = 1000 * DAY_MS
_DAY_OF_DELIVERY = (
    f"unix_micros(received_at) - pmod(unix_micros(received_at), {_DAY_MICROS})"
)
_LEDGER_SCHEMA = "export string, day bigint, rows bigint, until bigint"

# Row counts keyed by export and delivery day (the start of the day in epoch microseconds).
Ledger = dict[tuple[str, int], int]


def run_refresh(
    spark: SparkSession,
    data_dir: str,
    output_dir: str,
    received_before: datetime | None = None,
    target: Target = DEFAULT_TARGET,
    include_outpatient: bool = True,
) -> KeyedTable:
    """Merge unprocessed deliveries from a Parquet data folder into the feature table.

    ``received_before`` must be timezone-aware and defaults to just after the latest delivery. Values below the
    previous high-water mark are raised to it. Each merge creates one table version. A ledger then records the row
    count per export and delivery day, and the next run merges every day whose count has changed. The tables of a
    delivery may therefore arrive in any order and in parts. Merges are idempotent.
    """
    exports = loading.validate_exports(
        read_exports(
            spark, data_dir, export_names(include_outpatient), ExportFormat.PARQUET
        )
    )
    folder = JobFolder(spark, output_dir, settings=(target, include_outpatient))
    table = folder.keyed_table("features", FEATURE_SCHEMA, FEATURE_KEY)
    merged_counts, high_water_mark = _read_latest_ledger(folder)
    if received_before is not None:
        cutoff = max(
            (received_before - _EPOCH) // timedelta(microseconds=1), high_water_mark
        )
        exports = {
            name: export.where(f"received_at < timestamp_micros({cutoff})")
            for name, export in exports.items()
        }
    ledger_rows = _summarize_deliveries(exports).collect()
    changed_days = {
        (row.export, row.day)
        for row in ledger_rows
        if merged_counts.get((row.export, row.day)) != row.rows
    }
    versions = table.versions()
    if versions and not changed_days:
        return table

    if versions:
        affected = Lookup(
            _find_affected_patients(
                exports, _filter_by_delivery_days(exports, changed_days)
            ),
            ["patient_id"],
        )
        # Each patient has one stored row per feature, so there are no skewed join keys.
        existing = KeyGroup(affected.keys, F.lit(True)).join(
            table.read(near=affected.table), affected, "left_semi"
        )
        feature_diff = features.diff_features(
            existing, _compute_patient_features(affected, exports, target)
        )
        changes = feature_diff.where("old_value IS DISTINCT FROM new_value").selectExpr(
            *FEATURE_KEY,
            "new_value AS feature_value",
            f"presence = 'removed' AS {DELETED_COLUMN}",
        )
    else:
        changes = features.history_features(
            loading.EventLog.of_exports(exports), target
        ).select(FEATURE_COLUMNS)
    version = max([max(versions, default=-1) + 1, *(row.until for row in ledger_rows)])
    table.merge(version, changes)
    folder.table(
        f"ledger/{version}",
        lambda: create_literal_df(
            spark, (row.asDict() for row in ledger_rows), _LEDGER_SCHEMA
        ),
    )
    return table


def _summarize_deliveries(exports: loading.Exports) -> DataFrame:
    """Compute one ledger row per export and delivery day, scanning only the ``received_at`` column."""
    delivery_times = (
        export.select(F.lit(name).alias("export"), "received_at")
        for name, export in exports.items()
    )
    grouped = reduce(DataFrame.union, delivery_times).groupBy(
        "export", F.expr(_DAY_OF_DELIVERY).alias("day")
    )
    return grouped.agg(
        F.count("*").alias("rows"),
        (F.unix_micros(F.max("received_at")) + 1).alias("until"),
    )


def _read_latest_ledger(folder: JobFolder) -> tuple[Ledger, int]:
    """Return the merged row counts and the high-water mark, the time just after the latest merged delivery."""
    versions = [
        name
        for name in Location(folder.spark, folder.path("ledger")).names()
        if name.isdigit()
    ]
    if not versions:
        return {}, 0
    rows = (
        folder.spark.read.schema(_LEDGER_SCHEMA)
        .parquet(folder.path(f"ledger/{max(versions, key=int)}"))
        .collect()
    )
    return {(row.export, row.day): row.rows for row in rows}, max(
        (row.until for row in rows), default=0
    )


def _filter_by_delivery_days(
    exports: loading.Exports, export_days: set[tuple[str, int]]
) -> dict[str, DataFrame]:
    """Filter each export to its given delivery days.

    The lower bound lets Parquet predicate pushdown skip older deliveries.
    """

    def build_predicate(name: str) -> Column:
        days = [day for export, day in export_days if export == name]
        return F.expr(
            f"received_at >= timestamp_micros({min(days, default=0)})"
        ) & F.expr(_DAY_OF_DELIVERY).isin(days)

    return {
        name: export.where(build_predicate(name)) for name, export in exports.items()
    }


def _find_affected_patients(
    exports: loading.Exports, new_exports: loading.Exports
) -> DataFrame:
    """Return the ids of patients with a new row, or with a new diagnosis code for any of their visits."""
    encounter_ids = (
        loading.load_diagnosis_codes(new_exports[CODES])
        .select("encounter_id")
        .distinct()
    )
    patient_dfs = [
        lookup_join(
            loading.load_visits(exports), encounter_ids, ["encounter_id"], "left_semi"
        )
    ]
    patient_dfs += [
        export.where("accepted")
        for name, export in new_exports.items()
        if name != CODES
    ]
    return reduce(
        DataFrame.union, (df.select("patient_id") for df in patient_dfs)
    ).distinct()


def _compute_patient_features(
    patients: Lookup, exports: loading.Exports, target: Target
) -> DataFrame:
    """Compute features for the given patients.

    For a small patient set, visits are filtered first so that only their diagnosis codes are aggregated.
    """
    if patients.is_small:
        exports = {
            name: df if name == CODES else patients.join(df, "left_semi")
            for name, df in exports.items()
        }
        encounter_ids = loading.load_visits(exports).select("encounter_id").distinct()
        codes = loading.essentials(exports[CODES]).where("accepted")
        exports[CODES] = lookup_join(
            codes, encounter_ids, ["encounter_id"], "left_semi"
        )
        return features.history_features(loading.EventLog.of_exports(exports), target)
    return features.history_features(
        loading.EventLog.of_exports(exports), target, among=patients
    )
