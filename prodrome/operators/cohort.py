"""Label patients as cases or controls and select the events available for prediction.

A case's onset is their first diagnosis that exactly matches the target code. Their history is cut off at onset
minus the prediction gap. All other patients retain every event, and are controls if they have any diagnosis.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql import functions as F

from prodrome.functions.clinical import is_heart_code
from prodrome.functions.times import subtract_millis
from prodrome.operators.joins import lookup_join
from prodrome.operators.loading import DIAGNOSIS, EVENT_SOURCES
from prodrome.operators.summaries import count_events, total, fill_missing_groups
from prodrome.settings import DEFAULT_GAP_MS, DEFAULT_TARGET, HEART_FAILURE, Target
from prodrome.sources.scratch import checkpoint_with_metrics


def _is_diagnosis() -> Column:
    return F.col("event_source") == DIAGNOSIS


def _has_code(code: str) -> Column:
    return F.col("icd9_code") == code


def is_before_cutoff(time_col: str, gap_ms: int) -> Column:
    """Check whether ``time_col`` is more than ``gap_ms`` before ``onset_time``, or ``onset_time`` is null."""
    return F.isnull("onset_time") | (
        F.col(time_col) < subtract_millis("onset_time", gap_ms)
    )


def get_onsets(events: DataFrame, code: str = HEART_FAILURE) -> DataFrame:
    """Return each case's ``onset_time``."""
    return (
        events.where(_has_code(code))
        .groupBy("patient_id")
        .agg(F.min("event_time").alias("onset_time"))
    )


def label_patients(events: DataFrame, code: str = HEART_FAILURE) -> DataFrame:
    """Return the ``label`` (1 for cases, 0 for controls) and ``onset_time`` of every diagnosed patient."""
    onset = F.min(F.when(_has_code(code), F.col("event_time")))
    return (
        events.where(_is_diagnosis())
        .groupBy("patient_id")
        .agg(F.isnotnull(onset).cast("int").alias("label"), onset.alias("onset_time"))
    )


def members(events: DataFrame, target: Target = DEFAULT_TARGET) -> DataFrame:
    """Return the cohort: labelled patients who still have history once the cutoff is applied.

    A patient has history if and only if their first event precedes the cutoff, so a single
    aggregation is enough, with no join or feature computation.
    """
    patients = events.groupBy("patient_id").agg(
        F.min("event_time").alias("first_time"),
        F.min(F.when(_has_code(target.code), F.col("event_time"))).alias("onset_time"),
        F.bool_or(_is_diagnosis()).alias("diagnosed"),
    )
    return patients.where(
        F.col("diagnosed") & is_before_cutoff("first_time", target.gap_ms)
    ).select("patient_id", F.isnotnull("onset_time").cast("int").alias("label"))


def with_onsets(events: DataFrame, code: str = HEART_FAILURE) -> DataFrame:
    """Add the patient's ``onset_time`` to every event; it is null unless they are a case."""
    return lookup_join(events, get_onsets(events, code), ["patient_id"], "left")


def apply_cutoff(
    events_with_onsets: DataFrame, gap_ms: int = DEFAULT_GAP_MS
) -> DataFrame:
    """Filter to events strictly before the patient's cutoff and add an ``is_case`` flag."""
    retained_events = events_with_onsets.where(is_before_cutoff("event_time", gap_ms))
    return retained_events.withColumn("is_case", F.isnotnull("onset_time")).drop(
        "onset_time"
    )


def get_history(events: DataFrame, target: Target = DEFAULT_TARGET) -> DataFrame:
    """Return the events available for predicting ``target``, with an ``is_case`` flag."""
    return apply_cutoff(with_onsets(events, target.code), target.gap_ms)


def history_label(window: WindowSpec | None = None) -> Column:
    """Aggregate a patient's history or feature rows into a label; null if they have no diagnosis.

    The cutoff only drops events for cases, so controls retain all their diagnoses and no join is needed.
    """
    is_case = F.bool_or("is_case")
    has_diagnosis = F.bool_or(_is_diagnosis())
    if window is not None:
        is_case = is_case.over(window)
        has_diagnosis = has_diagnosis.over(window)
    return F.when(is_case, 1).when(has_diagnosis, 0).alias("label")


def _count_retained_events(events: DataFrame, target: Target, *keys: str) -> DataFrame:
    return (
        with_onsets(events, target.code)
        .groupBy(*keys)
        .agg(
            count_events().alias("loaded_events"),
            count_events(is_before_cutoff("event_time", target.gap_ms)).alias(
                "kept_events"
            ),
            F.bool_or(_is_diagnosis()).alias("diagnosed"),
            F.bool_or(F.isnotnull("onset_time")).alias("is_case"),
        )
    )


def profile_cutoff(events: DataFrame, target: Target = DEFAULT_TARGET) -> DataFrame:
    """Count events and patients per source, before and after applying the history cutoff."""
    profile = (
        _count_retained_events(events, target, "event_source", "patient_id")
        .groupBy("event_source")
        .agg(
            F.sum("loaded_events").alias("loaded_rows"),
            F.count("*").alias("loaded_patients"),
            F.sum("kept_events").alias("kept_rows"),
            F.count_if(F.col("kept_events") > 0).alias("kept_patients"),
        )
    )
    return fill_missing_groups(profile, "event_source", EVENT_SOURCES)


def attrition(events: DataFrame, target: Target = DEFAULT_TARGET) -> DataFrame:
    """Return each patient's ``outcome``: case, control, or the reason for exclusion."""
    outcome = (
        F.when(~F.col("diagnosed"), "no_diagnosis")
        .when(F.col("kept_events") == 0, "history_cut_away")
        .when(F.col("is_case"), "case")
        .otherwise("control")
    )
    patients = _count_retained_events(events, target, "patient_id")
    return patients.select(
        "patient_id", outcome.alias("outcome"), "loaded_events", "kept_events"
    )


def gap_sweep(
    events: DataFrame, gaps_ms: Sequence[int], code: str = HEART_FAILURE
) -> DataFrame:
    """Summarise the case history retained for each prediction gap. All gaps are counted in one pass."""
    gap_by_column = {f"kept_{gap}": gap for gap in gaps_ms}
    per_feature = (
        lookup_join(events, get_onsets(events, code), ["patient_id"])
        .groupBy("patient_id", "event_source", "feature")
        .agg(
            *(
                count_events(is_before_cutoff("event_time", gap)).alias(name)
                for name, gap in gap_by_column.items()
            )
        )
    )
    per_case = per_feature.groupBy("patient_id").agg(
        *(F.sum(name).alias(name) for name in gap_by_column),
        *(
            F.count_if(F.col(name) > 0).alias(f"features_{name}")
            for name in gap_by_column
        ),
    )
    per_gap = [
        F.struct(
            F.lit(gap).cast("bigint").alias("gap_ms"),
            F.count("*").alias("cases"),
            F.count_if(F.col(name) > 0).alias("cases_with_history"),
            total(name).alias("kept_events"),
            total(f"features_{name}").alias("feature_rows"),
        )
        for name, gap in gap_by_column.items()
    ]
    return per_case.agg(F.array(*per_gap).alias("gaps")).select(F.inline("gaps"))


def target_feasibility(events: DataFrame, gap_ms: int = DEFAULT_GAP_MS) -> DataFrame:
    """Count cases, cases with remaining history, and controls for each heart code as a candidate target.

    Events are pre-aggregated to one row per patient and heart code, plus one for the patient's other
    events, before being collected into a list per patient.
    """
    heart_code = F.when(is_heart_code("icd9_code"), F.col("icd9_code"))
    onsets = events.groupBy("patient_id", heart_code.alias("icd9_code")).agg(
        F.min("event_time").alias("onset_time"),
        F.bool_or(_is_diagnosis()).alias("diagnosed"),
    )
    patients = onsets.groupBy("patient_id").agg(
        F.min("onset_time").alias("first_time"),
        F.bool_or("diagnosed").alias("diagnosed"),
        F.collect_list(F.struct("icd9_code", "onset_time")).alias("onsets"),
    )
    # Count each patient only at array position 0 so the same aggregation also yields the total patient count.
    per_code = (
        patients.where("diagnosed")
        .select("first_time", F.posexplode("onsets").alias("position", "onset"))
        .select("first_time", "position", "onset.*")
        .groupBy("icd9_code")
        .agg(
            F.count("*").alias("cases"),
            F.count_if(is_before_cutoff("first_time", gap_ms)).alias("usable_cases"),
            F.count_if(F.col("position") == 0).alias("patients_counted_here"),
        )
    )
    per_code, totals = checkpoint_with_metrics(
        per_code, diagnosed=total("patients_counted_here")
    )
    controls = totals["diagnosed"] - F.col("cases")
    return per_code.where("icd9_code IS NOT NULL").select(
        "icd9_code", "cases", "usable_cases", controls.alias("controls")
    )
