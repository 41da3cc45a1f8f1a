"""Audit data that loading silently zero-fills, drops or duplicates. Input exports must already be validated."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from prodrome.functions.clinical import HEIGHT_UNITS, WEIGHT_UNITS
from prodrome.functions.fields import null_to_empty, try_parse_number
from prodrome.functions.numeric import mean


def audit_unknown_units(vital_export: DataFrame) -> DataFrame:
    """Count the affected readings and patients for each measure and unknown unit."""
    unit_structs = []
    for measure, known_units in {
        "height": HEIGHT_UNITS,
        "weight": WEIGHT_UNITS,
    }.items():
        unit = null_to_empty(f"{measure}_unit")
        unit_structs.append(
            F.struct(
                F.lit(measure).alias("measure"),
                unit.alias("unit_text"),
                unit.isin(*known_units).alias("known"),
            )
        )
    return (
        vital_export.where("accepted")
        .select("patient_id", F.inline(F.array(*unit_structs)))
        .where("NOT known")
        .groupBy("measure", "unit_text")
        .agg(
            F.count("*").alias("readings"),
            F.count_distinct("patient_id").alias("patients"),
        )
    )


def audit_unparseable_lab_values(lab_export: DataFrame) -> DataFrame:
    """Count unparseable results per lab test, and compute the mean with them zero-filled and with them excluded."""
    return (
        lab_export.where("accepted")
        .select(
            null_to_empty("lab_name"), try_parse_number("value_text").alias("number")
        )
        .groupBy("lab_name")
        .agg(
            F.count("*").alias("results"),
            F.count_if(F.isnull("number")).alias("unreadable"),
            mean(F.coalesce("number", F.lit(0.0))).alias("mean_with_zeros"),
            mean(F.col("number")).alias("mean_readable"),
        )
    )


def audit_encounter_links(visits: DataFrame, codes: DataFrame) -> DataFrame:
    """Find encounter ids that have no visit, no code, or multiple visits.

    Both inputs are unioned and counted in one aggregation, which avoids join fan-out.
    """
    combined = visits.select("encounter_id", "patient_id").unionByName(
        codes.select("encounter_id"), allowMissingColumns=True
    )
    encounter_counts = combined.groupBy("encounter_id").agg(
        F.count("patient_id").alias("visit_rows"),
        F.count_if(F.isnull("patient_id")).alias("code_rows"),
        F.count_distinct("patient_id").alias("patients"),
    )
    finding = (
        F.when(F.col("visit_rows") == 0, "no_visit")
        .when(F.col("code_rows") == 0, "no_code")
        .when(F.col("patients") > 1, "several_patients")
        .when(F.col("visit_rows") > 1, "repeated_visit")
    )
    findings = encounter_counts.select(
        "encounter_id", finding.alias("finding"), "visit_rows", "code_rows", "patients"
    )
    return findings.where("finding IS NOT NULL")
