"""Validate raw string-typed exports and convert their accepted rows to typed tables.

Ids, codes and names are never trimmed, case-folded or merged, and duplicate rows are kept. Validation and
the single-export loaders also support streaming DataFrames.
"""

from collections.abc import Callable, Mapping
from dataclasses import dataclass
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from prodrome.functions.clinical import (
    body_mass_index,
    height_in_metres,
    weight_in_kilograms,
)
from prodrome.functions.fields import (
    is_valid_timestamp,
    is_present,
    parse_number_or_zero,
    null_to_empty,
    parse_timestamp,
)
from prodrome.operators.joins import (
    KeyGroup,
    salted_join,
    split_keys_with_partition_sizing,
)
from prodrome.sources.layouts import (
    CODES,
    INPATIENT,
    LABS,
    MEDICATIONS,
    OUTPATIENT,
    VITALS,
)
from prodrome.sources.scratch import pin

DIAGNOSIS, LAB, MEDICATION, VITAL = EVENT_SOURCES = (
    "diagnosis",
    "lab",
    "medication",
    "vital",
)
EVENT_COLUMNS = ["patient_id", "event_time", "event_source", "feature", "event_value"]
# Exports whose rows have their own patient id and timestamp, keyed by event source.
PATIENT_EXPORTS = {LAB: LABS, MEDICATION: MEDICATIONS, VITAL: VITALS}

REPAIRED = "repaired_encounter"
VISIT_SETTINGS = {
    INPATIENT: "inpatient",
    OUTPATIENT: "outpatient",
    REPAIRED: "repaired",
}

_VALIDATED_COLUMNS = ("encounter_id", "patient_id", "date_text")
_UNCONVERTED_VITALS = (
    "systolic_bp",
    "diastolic_bp",
    "pulse",
    "respiration",
    "temperature",
)
_LOADED_COLUMNS = {
    *_VALIDATED_COLUMNS,
    *("icd9_code", "medicine", "lab_name", "loinc_code", "value_text"),
    *("height", "height_unit", "weight", "weight_unit", *_UNCONVERTED_VITALS),
}

Exports = Mapping[str, DataFrame]


def validate_export(export: DataFrame) -> DataFrame:
    """Flag each row as ``accepted``, or add a rejection ``reason`` and the original row as JSON in ``raw_row``.

    An encounter id, a patient id and a valid date are each required if the export has that column.
    """
    columns = export.columns
    id_columns = [name for name in ("encounter_id", "patient_id") if name in columns]
    checks = [is_present(name) for name in id_columns] + (
        [is_valid_timestamp("date_text")] if "date_text" in columns else []
    )
    missing_id_clauses = " ".join(
        f"WHEN coalesce({name}, '') = '' THEN 'missing_{name}'" for name in id_columns
    )
    return export.withColumn("accepted", reduce(and_, checks)).selectExpr(
        "*",
        f"CASE WHEN accepted THEN NULL {missing_id_clauses} ELSE 'invalid_date' END AS reason",
        f"if(accepted, NULL, to_json(struct({', '.join(columns)}), map('timeZone', 'UTC'))) AS raw_row",
    )


def validate_exports(exports: Exports) -> dict[str, DataFrame]:
    """Validate every export. The functions below expect validated exports."""
    return {name: validate_export(export) for name, export in exports.items()}


def essentials(screened: DataFrame) -> DataFrame:
    """Select only the columns required by the typed tables and the quarantine table."""
    loaded_columns = [name for name in screened.columns if name in _LOADED_COLUMNS]
    return screened.select(*loaded_columns, "accepted", "reason", "raw_row")


def quarantine(exports: Exports) -> DataFrame:
    """Return every rejected row with its export name, rejection reason, validated fields and raw JSON."""

    def select_rejected(name: str, screened: DataFrame) -> DataFrame:
        columns = screened.columns
        fields = [
            null_to_empty(field) if field in columns else F.lit("").alias(field)
            for field in _VALIDATED_COLUMNS
        ]
        return screened.where("NOT accepted").select(
            F.lit(name).alias("table_name"), "reason", *fields, "raw_row"
        )

    return reduce(
        DataFrame.unionByName,
        (select_rejected(name, screened) for name, screened in exports.items()),
    )


def rejected_event_source() -> Column:
    """Map a quarantined row's ``table_name`` to its ``event_source``."""
    sources = [
        F.when(F.col("table_name") == name, source)
        for source, name in PATIENT_EXPORTS.items()
    ]
    return F.coalesce(*sources, F.lit(DIAGNOSIS)).alias("event_source")


def _parse_event_time() -> Column:
    return parse_timestamp("date_text").alias("event_time")


def medications(screened: DataFrame) -> DataFrame:
    """Load prescription fills as ``patient_id, event_time, medicine``."""
    return screened.where("accepted").select(
        "patient_id", _parse_event_time(), null_to_empty("medicine")
    )


def lab_results(screened: DataFrame) -> DataFrame:
    """Load lab results with a numeric ``lab_value``; non-numeric results default to 0."""
    return screened.where("accepted").select(
        "patient_id",
        _parse_event_time(),
        null_to_empty("lab_name"),
        null_to_empty("loinc_code"),
        parse_number_or_zero("value_text").alias("lab_value"),
    )


def vital_signs(screened: DataFrame) -> DataFrame:
    """Load vital signs in metres and kilograms, with ``bmi``; unparseable values and unknown units yield 0."""
    readings = screened.where("accepted").select(
        "patient_id",
        _parse_event_time(),
        height_in_metres(parse_number_or_zero("height"), "height_unit").alias(
            "height_m"
        ),
        weight_in_kilograms(parse_number_or_zero("weight"), "weight_unit").alias(
            "weight_kg"
        ),
        *(parse_number_or_zero(name).alias(name) for name in _UNCONVERTED_VITALS),
    )
    return readings.withColumn(
        "bmi", body_mass_index(F.col("height_m"), F.col("weight_kg"))
    )


def load_visits(exports: Exports) -> DataFrame:
    """Union the visits from all encounter exports in ``exports``, tagging each with its ``setting``."""
    visit_dfs = [
        exports[name]
        .where("accepted")
        .select(
            "encounter_id",
            "patient_id",
            _parse_event_time(),
            F.lit(setting).alias("setting"),
        )
        for name, setting in VISIT_SETTINGS.items()
        if name in exports
    ]
    return reduce(DataFrame.unionByName, visit_dfs)


def load_diagnosis_codes(screened: DataFrame) -> DataFrame:
    """Load diagnosis codes as ``encounter_id, icd9_code``; the code may be null."""
    return screened.where("accepted").select("encounter_id", "icd9_code")


def _classify_encounter_keys(*tables: DataFrame) -> list[KeyGroup]:
    """Split encounter ids into key groups for joining these tables; an id may be hot in any of them."""
    encounter_ids = reduce(
        DataFrame.union, (table.select("encounter_id") for table in tables)
    )
    return split_keys_with_partition_sizing(
        encounter_ids.where("length(encounter_id) > 0"), ["encounter_id"]
    )


def join_diagnoses(visits: DataFrame, codes: DataFrame) -> DataFrame:
    """Join diagnosis codes to visits on encounter id to add the patient id and event time.

    Duplicate keys on either side fan out. Hot keys in the codes are salted. Hot keys in the visits are
    split by adaptive query execution, since nothing downstream relies on the join's partitioning.
    All other keys are joined in partitions small enough to sort in memory.
    """

    def join_key_group(group: KeyGroup) -> DataFrame:
        group_codes = group.pick(codes)
        group_visits = group.pick(visits)
        return (
            salted_join(group_codes, group_visits, group.keys)
            if group.is_hot
            else group_codes.join(group_visits, group.keys)
        )

    joined = reduce(
        DataFrame.union, map(join_key_group, _classify_encounter_keys(visits, codes))
    )
    return joined.select(
        "encounter_id", "patient_id", "event_time", null_to_empty("icd9_code")
    )


def join_diagnosis_counts(visits: DataFrame, codes: DataFrame) -> DataFrame:
    """Like ``join_diagnoses``, but collapse a visit's duplicate codes into one row with a ``copies`` count.

    This bounds each visit's fan-out by the number of distinct codes, however many rows share its encounter
    id. Missing codes stay null so that filters on the code can be pushed down to the scan.
    """
    code_counts = codes.groupBy("encounter_id", "icd9_code").agg(
        F.count("*").alias("copies")
    )
    return visits.join(code_counts, "encounter_id").select(
        "patient_id", "event_time", "icd9_code", "copies"
    )


def typed_table(exports: Exports, source: str) -> DataFrame:
    """Load the typed table for an event source, with one row per event."""
    if source == DIAGNOSIS:
        return join_diagnoses(
            load_visits(exports), load_diagnosis_codes(exports[CODES])
        ).drop("encounter_id")
    loader = {LAB: lab_results, MEDICATION: medications, VITAL: vital_signs}[source]
    return loader(exports[PATIENT_EXPORTS[source]])


def load_patient_tables(exports: Exports) -> dict[str, DataFrame]:
    """Load the typed tables for the ``PATIENT_EXPORTS`` present in ``exports``, keyed by event source."""
    return {
        source: typed_table(exports, source)
        for source, name in PATIENT_EXPORTS.items()
        if name in exports
    }


def load_preaggregated_tables(exports: Exports) -> dict[str, DataFrame]:
    """Load the typed tables available from ``exports``, with diagnoses pre-aggregated to reduce aggregation cost."""
    tables = load_patient_tables(exports)
    if CODES in exports:
        tables[DIAGNOSIS] = join_diagnosis_counts(
            load_visits(exports), load_diagnosis_codes(exports[CODES])
        )
    return tables


def events(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Union typed tables as ``EVENT_COLUMNS``, so that all sources share one cutoff filter and one aggregation.

    Two extra columns are included: ``copies`` is the number of identical events a row represents, and
    ``icd9_code`` is null except for diagnoses, so steps that only need codes can skip the other feature names.
    """
    exprs_by_source = {
        DIAGNOSIS: ("coalesce(icd9_code, '')", "1D", "icd9_code"),
        LAB: ("lab_name", "lab_value", "string(NULL)"),
        MEDICATION: ("medicine", "1D", "string(NULL)"),
        VITAL: ("'BMI'", "bmi", "string(NULL)"),
    }

    def select_event_columns(source: str, table: DataFrame) -> DataFrame:
        feature, value, code = exprs_by_source[source]
        return table.selectExpr(
            "patient_id",
            "event_time",
            f"'{source}' AS event_source",
            f"{feature} AS feature",
            f"{value} AS event_value",
            "copies" if "copies" in table.columns else "1L AS copies",
            f"{code} AS icd9_code",
        )

    return reduce(
        DataFrame.union,
        (select_event_columns(source, table) for source, table in tables.items()),
    )


def build_reusable_events(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Build ``events`` for steps that read them more than once, such as the history cutoff.

    Diagnoses are materialised so that visits and codes are joined only once. The other sources
    are plain scans.
    """
    return events({**tables, DIAGNOSIS: pin(tables[DIAGNOSIS])})


@dataclass(frozen=True)
class EventLog:
    """Reusable events that can be filtered and counted by patient before date validation runs.

    ``where`` takes a predicate on ``patient_id``, and ``patient_ids`` has approximately one row per event.
    """

    where: Callable[[Column], DataFrame]
    patient_ids: DataFrame

    @classmethod
    def of(cls, stored_events: DataFrame) -> "EventLog":
        return cls(stored_events.where, stored_events.select("patient_id"))

    @classmethod
    def of_exports(cls, exports: Exports) -> "EventLog":
        key_groups = _classify_encounter_keys(
            *(exports[name] for name in (*VISIT_SETTINGS, CODES) if name in exports)
        )
        diagnosis_dfs = (
            join_diagnosis_counts(
                group.pick(load_visits(exports)),
                group.pick(load_diagnosis_codes(exports[CODES])),
            )
            for group in key_groups
        )
        diagnoses = pin(reduce(DataFrame.union, diagnosis_dfs))
        patient_exports = {name: exports[name] for name in PATIENT_EXPORTS.values()}

        def filter_events(condition: Column) -> DataFrame:
            filtered_exports = {
                name: export.where(condition)
                for name, export in patient_exports.items()
            }
            return events(
                {
                    **load_patient_tables(filtered_exports),
                    DIAGNOSIS: diagnoses.where(condition),
                }
            )

        return cls(
            filter_events,
            reduce(
                DataFrame.union,
                (
                    df.select("patient_id")
                    for df in (diagnoses, *patient_exports.values())
                ),
            ),
        )
