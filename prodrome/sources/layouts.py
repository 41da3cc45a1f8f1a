"""Explicit schemas for all inputs. Schemas are never inferred from the data."""

from pyspark.sql.types import StringType, StructField, StructType

INPATIENT = "encounter"
OUTPATIENT = "encounter_outpatient"
CODES = "encounter_dx"
LABS = "lab_results"
MEDICATIONS = "medication_fulfillment"
VITALS = "vital_sign"

# The columns of each export in file order. Header rows are skipped; columns are matched by position.
EXPORT_COLUMNS = {
    INPATIENT: "source_system encounter_id patient_id provider_id clinic encounter_type date_text note",
    OUTPATIENT: "source_system encounter_id patient_id provider_id clinic date_text note",
    CODES: "source_system icd9_code vocabulary description severity encounter_id",
    LABS: (
        "source_system patient_id date_text order_ref lab_section panel panel_code lab_name "
        "urgency specimen loinc_code analyzer result_status remark value_text value_unit"
    ),
    MEDICATIONS: "source_system order_ref patient_id pharmacy quantity days_supply date_text medicine",
    VITALS: (
        "source_system patient_id date_text height height_unit weight weight_unit "
        "systolic_bp diastolic_bp pulse respiration temperature"
    ),
}

EXPORT_LINES = "encounter_export_lines"
SCREENING_SCORES = "screening_scores"
CANDIDATE_FEATURES = "candidate_features"
BAG_WEIGHTS = "bag_weights"
FOREST_NODES = "forest_nodes"

# Auxiliary Parquet tables stored alongside the exports.
TABLE_SCHEMAS = {
    EXPORT_LINES: "file_path string, line_no bigint, line_text string",
    SCREENING_SCORES: "tool string, patient_id string, score double",
    CANDIDATE_FEATURES: "list_name string, event_source string, feature string",
    BAG_WEIGHTS: "bag_id bigint, event_source string, feature string, weight double",
    FOREST_NODES: (
        "tree_id bigint, node_no bigint, event_source string, feature string, threshold double, vote int"
    ),
}


def export_schema(name: str) -> StructType:
    """Return an export's schema, with every column typed as a string."""
    return StructType(
        [StructField(column, StringType()) for column in EXPORT_COLUMNS[name].split()]
    )


def visit_export_names(outpatient: bool = True) -> list[str]:
    """Return the names of the visit exports, optionally including the outpatient export."""
    return [INPATIENT, OUTPATIENT] if outpatient else [INPATIENT]


def export_names(outpatient: bool = True) -> list[str]:
    """Return the names of all exports that a job reads."""
    return [*visit_export_names(outpatient), CODES, LABS, MEDICATIONS, VITALS]
