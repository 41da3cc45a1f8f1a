"""The long-format feature table: one ``feature_value`` per patient, ``event_source`` and ``feature``.

A feature is identified by its source and exact name, so a lab test and a medication with the same name
are distinct features. A missing name is treated like any other feature.
"""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from prodrome.functions.numeric import mean
from prodrome.functions.times import subtract_millis
from prodrome.operators.cohort import (
    is_before_cutoff,
    apply_cutoff,
    history_label,
    get_onsets,
)
from prodrome.operators.joins import KeyGroup, Lookup, split_keys_with_partition_sizing
from prodrome.operators.loading import (
    DIAGNOSIS,
    EVENT_SOURCES,
    MEDICATION,
    VITAL,
    EventLog,
)
from prodrome.operators.summaries import total, fill_missing_groups
from prodrome.settings import DAY_MS, DEFAULT_TARGET, Target
from prodrome.sources.scratch import pin, checkpoint_with_metrics

FEATURE_NAME = ["event_source", "feature"]
FEATURE_KEY = ["patient_id", *FEATURE_NAME]
FEATURE_COLUMNS = [*FEATURE_KEY, "feature_value"]
FEATURE_SCHEMA = (
    "patient_id string, event_source string, feature string, feature_value double"
)

_COUNTED_SOURCES = (DIAGNOSIS, MEDICATION)
_AVERAGED_VITALS = (
    "bmi",
    "height_m",
    "weight_kg",
    "systolic_bp",
    "diastolic_bp",
    "pulse",
    "respiration",
)
# The relative rank error of an approximate quantile is at most 1 / accuracy.
_QUANTILE_ACCURACY = 1000
# Tables keyed by feature don't grow with the patient count, so broadcast them up to this measured size.
_VOCABULARY_BROADCAST_BYTES = 64 * 2**20


def _feature_value(weight: Column) -> Column:
    is_counted = F.col("event_source").isin(*_COUNTED_SOURCES)
    return F.when(is_counted, F.sum(weight)).otherwise(
        mean(F.col("event_value"), weight)
    )


def aggregate(events: DataFrame) -> DataFrame:
    """Count diagnoses and prescription fills, and average lab results and body-mass index.

    The result also includes the ``events`` count for each value, and ``is_case`` if present in the
    input. With map-side partial aggregation, each task shuffles at most one row per patient and
    feature, regardless of how many events the patient has.
    """
    keys = [name for name in (*FEATURE_KEY, "is_case") if name in events.columns]
    return events.groupBy(keys).agg(
        F.sum("copies").alias("events"),
        _feature_value(F.col("copies")).alias("feature_value"),
    )


def aggregate_full_records(log: EventLog) -> DataFrame:
    """Apply ``aggregate`` to each patient's full record. Only hot keys are aggregated map-side."""
    key_groups = split_keys_with_partition_sizing(log.patient_ids, ["patient_id"])
    return reduce(
        DataFrame.union,
        (group.grouped(log.where(group.holds), aggregate) for group in key_groups),
    )


def history_features(
    log: EventLog,
    target: Target = DEFAULT_TARGET,
    candidates: DataFrame | None = None,
    days: int | None = None,
    among: Lookup | None = None,
) -> DataFrame:
    """Apply ``aggregate`` to each patient's history, shuffling the events at most once.

    ``days`` limits events to a lookback window of that many 24-hour days from the last event in the history.
    ``candidates`` holds the entries of a single candidate list and limits events to those it allows. Neither
    filter affects onset times. ``among`` limits the result to the patients it contains.

    Non-hot keys are partitioned by patient id, and the cutoff, the aggregation and later per-patient steps reuse
    that partitioning. Hot keys are filtered by the cutoff and aggregated map-side.
    """
    onsets = Lookup(get_onsets(log.where(F.lit(True)), target.code), ["patient_id"])

    def build_group_features(group: KeyGroup) -> DataFrame:
        events = log.where(group.holds)
        if among is not None:
            events = group.join(events, among)
        events = apply_cutoff(group.join(events, onsets, "left"), target.gap_ms)
        if days is not None:
            events = group.with_aggregates(events, last_time=F.max("event_time"))
            events = events.where(
                F.col("event_time") >= subtract_millis("last_time", days * DAY_MS)
            )
        return group.grouped(
            (
                events
                if candidates is None
                else filter_by_candidate_lists(events, candidates)
            ),
            aggregate,
        )

    return reduce(
        DataFrame.union,
        map(
            build_group_features,
            split_keys_with_partition_sizing(log.patient_ids, onsets.keys),
        ),
    )


def aggregate_per_gap(
    events_with_onsets: DataFrame, gaps_ms: Sequence[int]
) -> dict[int, DataFrame]:
    """Compute the history features for each gap in a single pass over the events."""
    values = [
        _feature_value(F.when(is_before_cutoff("event_time", gap), F.col("copies")))
        for gap in gaps_ms
    ]
    is_case = F.isnotnull("onset_time").alias("is_case")
    per_gap = pin(
        events_with_onsets.groupBy(*FEATURE_KEY, is_case).agg(
            F.array(*values).alias("by_gap")
        )
    )
    return {
        gap: per_gap.where(f"by_gap[{i}] IS NOT NULL")
        .withColumn("feature_value", F.col("by_gap")[i])
        .drop("by_gap")
        for i, gap in enumerate(gaps_ms)
    }


def merge_aggregates(earlier: DataFrame, later: DataFrame) -> DataFrame:
    """Merge the aggregates of two event batches into a single aggregate."""
    event_exprs = [*FEATURE_KEY, "events AS copies", "feature_value AS event_value"]
    return aggregate(
        earlier.selectExpr(event_exprs).union(later.selectExpr(event_exprs))
    )


def vital_means(vital_signs: DataFrame) -> DataFrame:
    """Return the reading count and the mean of each vital sign per patient.

    Temperature is excluded because the exports mix Celsius and Fahrenheit without recording the unit.
    """
    means = [mean(F.col(name)).alias(name) for name in _AVERAGED_VITALS]
    return vital_signs.groupBy("patient_id").agg(F.count("*").alias("readings"), *means)


def build_feature_lookup(
    table: DataFrame, keys: Sequence[str] = tuple(FEATURE_NAME)
) -> Lookup:
    return Lookup(table, keys, allowance=_VOCABULARY_BROADCAST_BYTES)


def join_feature_lookup(
    features: DataFrame, table: DataFrame, keys: Sequence[str] = tuple(FEATURE_NAME)
) -> DataFrame:
    """Left join a lookup table with one row per feature, such as a feature dictionary."""
    return build_feature_lookup(table, keys).join(features, "left")


def filter_by_candidate_lists(features: DataFrame, candidates: DataFrame) -> DataFrame:
    """Return each feature row once per ``list_name`` that allows it.

    A candidate list allows the features it contains, all features from sources for which it has no
    entries, and all vital signs.
    """
    entries = candidates.select("list_name", *FEATURE_NAME)
    is_filterable = F.col("event_source") != VITAL
    lists_by_feature = (
        entries.where(is_filterable)
        .groupBy(FEATURE_NAME)
        .agg(F.collect_set("list_name").alias("naming"))
    )
    restricted_sources = F.collect_set(F.when(is_filterable, F.col("event_source")))
    unrestricted_lists = (
        entries.groupBy("list_name")
        .agg(
            F.array_except(F.lit(list(EVENT_SOURCES)), restricted_sources).alias(
                "sources"
            )
        )
        .select("list_name", F.explode("sources").alias("event_source"))
        .groupBy("event_source")
        .agg(F.collect_set("list_name").alias("open"))
    )
    joined = join_feature_lookup(
        join_feature_lookup(features, lists_by_feature),
        unrestricted_lists,
        ["event_source"],
    )
    matching_lists = F.concat(
        F.coalesce("naming", F.array()), F.coalesce("open", F.array())
    )
    return joined.select(
        F.explode(matching_lists).alias("list_name"), *features.columns
    )


def source_profile(features: DataFrame) -> DataFrame:
    """Count each source's rows, patients, feature names, and names shared with another source."""
    # Grouping sets give a row per (source, name) and per (source, patient) in one pass; the unused key is null.
    by_name = FEATURE_NAME
    by_patient = ["event_source", "patient_id"]
    totals = features.groupingSets([by_name, by_patient], *FEATURE_KEY).agg(
        F.count("*").alias("rows")
    )
    is_feature_total = F.isnull("patient_id")
    source_count = F.count("*").over(Window.partitionBy("feature", "patient_id"))
    profile = (
        totals.withColumn("shared", source_count > 1)
        .groupBy("event_source")
        .agg(
            F.sum(F.when(is_feature_total, F.col("rows"))).alias("feature_rows"),
            F.count("patient_id").alias("patients"),
            F.count_if(is_feature_total).alias("features"),
            F.count_if(is_feature_total & F.col("shared")).alias("shared_names"),
        )
    )
    return fill_missing_groups(profile, "event_source", EVENT_SOURCES)


def compare_classes(features: DataFrame) -> DataFrame:
    """Return the patient count, prevalence and mean value of each history feature for cases and controls.

    Labels are computed over a per-patient window, whose size is bounded by the number of distinct features.
    """
    patient_window = Window.partitionBy("patient_id")
    # Flag one row per patient so that the same aggregation can also compute the class sizes.
    is_first_row = F.row_number().over(patient_window.orderBy("patient_id")) == 1
    labelled = features.select(
        *FEATURE_NAME,
        "feature_value",
        history_label(patient_window),
        is_first_row.alias("first_row"),
    ).where("label IS NOT NULL")

    classes = {"case": F.col("label") == 1, "control": F.col("label") == 0}
    agg_exprs = []
    for name, is_member in classes.items():
        agg_exprs += [
            F.count_if(is_member).alias(f"{name}s_with"),
            mean(F.when(is_member, F.col("feature_value"))).alias(f"{name}_mean"),
            F.count_if(is_member & F.col("first_row")).alias(f"{name}s_counted_here"),
        ]
    stats, class_sizes = checkpoint_with_metrics(
        labelled.groupBy(FEATURE_NAME).agg(*agg_exprs),
        **{name: total(f"{name}s_counted_here") for name in classes},
    )
    shares = [
        F.try_divide(f"{name}s_with", F.lit(class_sizes[name])).alias(f"{name}_share")
        for name in classes
    ]
    return stats.select(
        *FEATURE_NAME,
        "cases_with",
        "controls_with",
        *shares,
        "case_mean",
        "control_mean",
    )


def compute_bin_edges(features: DataFrame, bins: int = 32) -> DataFrame:
    """Compute approximate equal-frequency bin edges for each feature, with ``edge_no`` starting at 1.

    Each task builds a mergeable quantile sketch of its own rows, which avoids sorting all of a
    feature's values in a single task.
    """
    probabilities = F.lit([edge_no / bins for edge_no in range(1, bins)])
    edges = F.percentile_approx(
        "feature_value", probabilities, _QUANTILE_ACCURACY
    ).alias("edges")
    exploded = (
        features.groupBy(FEATURE_NAME)
        .agg(edges)
        .select(*FEATURE_NAME, F.posexplode("edges"))
    )
    return exploded.selectExpr(*FEATURE_NAME, "pos + 1 AS edge_no", "col AS edge")


def diff_features(old: DataFrame, new: DataFrame) -> DataFrame:
    """Return the old and new value of each feature row, marked as ``added``, ``removed`` or in ``both``.

    The tables are co-partitioned by patient. Unlike a full-key join, this avoids reshuffling inputs partitioned that way.
    """
    before = old.selectExpr(*FEATURE_KEY, "feature_value AS old_value").repartition(
        "patient_id"
    )
    after = new.selectExpr(*FEATURE_KEY, "feature_value AS new_value").repartition(
        "patient_id"
    )
    values = [F.max(name).alias(name) for name in ("old_value", "new_value")]
    merged = (
        before.unionByName(after, allowMissingColumns=True)
        .groupBy(FEATURE_KEY)
        .agg(*values)
    )
    presence = (
        F.when(F.isnull("old_value"), "added")
        .when(F.isnull("new_value"), "removed")
        .otherwise("both")
    )
    return merged.select(
        *FEATURE_KEY, presence.alias("presence"), "old_value", "new_value"
    )
