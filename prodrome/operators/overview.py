"""Summary statistics for profiling events before running a study."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from prodrome.functions.clinical import is_heart_code
from prodrome.functions.times import utc_month
from prodrome.operators.loading import DIAGNOSIS, EVENT_SOURCES
from prodrome.operators.summaries import count_events, total, fill_missing_groups

# 2^14 registers give a HyperLogLog sketch a standard error of 0.8%.
_SKETCH_PRECISION = 14


def _filter_diagnoses(events: DataFrame) -> DataFrame:
    return events.where(F.col("event_source") == DIAGNOSIS).withColumn(
        "is_heart", is_heart_code("icd9_code")
    )


def _aggregate_diagnoses_per_patient(events: DataFrame) -> DataFrame:
    return (
        _filter_diagnoses(events)
        .groupBy("patient_id")
        .agg(
            count_events().alias("diagnoses"),
            count_events(F.col("is_heart")).alias("heart_diagnoses"),
            F.min("event_time").alias("first_time"),
            F.max("event_time").alias("last_time"),
        )
    )


def count_diagnoses_per_patient(events: DataFrame) -> DataFrame:
    """Count total and heart-related diagnoses for each diagnosed patient."""
    return _aggregate_diagnoses_per_patient(events).select(
        "patient_id", "diagnoses", "heart_diagnoses"
    )


def heart_overview(events: DataFrame) -> DataFrame:
    """Return one row with diagnosis and diagnosed patient counts, total and heart-related, and the time range."""
    return _aggregate_diagnoses_per_patient(events).agg(
        total("diagnoses").alias("diagnosis_rows"),
        total("heart_diagnoses").alias("heart_rows"),
        F.count("*").alias("patients"),
        F.count_if(F.col("heart_diagnoses") > 0).alias("heart_patients"),
        F.min("first_time").alias("first_time"),
        F.max("last_time").alias("last_time"),
    )


def heart_codes(events: DataFrame, *by: Column) -> DataFrame:
    """Count heart-related diagnoses, grouped by the exact code string and any ``by`` columns."""
    return (
        _filter_diagnoses(events)
        .where("is_heart")
        .groupBy(*by, "icd9_code")
        .agg(count_events().alias("diagnoses"))
    )


def monthly_heart_codes(events: DataFrame) -> DataFrame:
    """Count diagnoses per UTC month and heart code."""
    return heart_codes(events, utc_month("event_time").alias("event_month"))


def compute_monthly_totals(event_table: DataFrame) -> DataFrame:
    """Compute control totals (events, patients, value sum) per source and UTC month. Expects one row per event."""
    return event_table.groupBy(
        "event_source", utc_month("event_time").alias("event_month")
    ).agg(
        F.count("*").alias("event_count"),
        F.count_distinct("patient_id").alias("patients"),
        F.sum("event_value").alias("value_sum"),
    )


def estimate_cardinalities(events: DataFrame) -> DataFrame:
    """Count events and estimate distinct patients, features and feature rows, per source and for ``all``.

    Builds per-source HyperLogLog sketches in one pass. Only sketches are shuffled, and ``all`` is their union.
    """
    distinct_keys = {
        "patients": ["patient_id"],
        "features": ["event_source", "feature"],
        "feature_rows": ["patient_id", "event_source", "feature"],
    }
    sketches = events.groupBy("event_source").agg(
        count_events().alias("event_count"),
        *(
            F.hll_sketch_agg(F.xxhash64(*keys), _SKETCH_PRECISION).alias(name)
            for name, keys in distinct_keys.items()
        ),
    )
    estimates = sketches.rollup("event_source").agg(
        F.sum("event_count").alias("event_count"),
        *(
            F.hll_sketch_estimate(F.hll_union_agg(name)).alias(name)
            for name in distinct_keys
        ),
    )
    return fill_missing_groups(
        estimates.fillna({"event_source": "all"}),
        "event_source",
        [*EVENT_SOURCES, "all"],
    )
