"""Current risk score per patient, recomputed as lab results and medication fills arrive."""

from pyspark.sql import DataFrame

from prodrome.operators import cohort, loading
from prodrome.operators.features import (
    FEATURE_COLUMNS,
    FEATURE_KEY,
    FEATURE_SCHEMA,
    aggregate,
    merge_aggregates,
)
from prodrome.operators.joins import Lookup
from prodrome.operators.loading import DIAGNOSIS
from prodrome.operators.scoring import StoredEnsemble
from prodrome.settings import DEFAULT_TARGET, DEFAULT_THRESHOLD, Target
from prodrome.sources.keyed_table import KeyedTable
from prodrome.sources.layouts import (
    BAG_WEIGHTS,
    CODES,
    LABS,
    MEDICATIONS,
    TABLE_SCHEMAS,
    VITALS,
    visit_export_names,
)
from prodrome.streaming.landing import Landing

_RISK_SCHEMA = "patient_id string, margin double, probability double, prediction int"


def maintain_risks(
    landing: Landing,
    model_path: str,
    output_dir: str,
    target: Target = DEFAULT_TARGET,
    outpatient: bool = True,
    threshold: float = DEFAULT_THRESHOLD,
) -> KeyedTable:
    """Upsert the scores of patients with new events into the ``risks`` table.

    Diagnoses and vital signs are static inputs that produce version 0 of ``risks`` and of ``features``,
    the job's state table. Each micro-batch then derives the next version of both from the previous
    one, so the job can safely restart after a failure between the two writes.
    """
    static_names = [*visit_export_names(outpatient), CODES, VITALS]
    job_folder = landing.output(
        output_dir,
        [model_path, *landing.paths(static_names)],
        ("risks", target, threshold),
    )
    features = job_folder.keyed_table(
        "features", f"{FEATURE_SCHEMA}, events bigint", FEATURE_KEY
    )
    risks = job_folder.keyed_table("risks", _RISK_SCHEMA, ["patient_id"])
    model = StoredEnsemble(
        landing.spark.read.schema(TABLE_SCHEMAS[BAG_WEIGHTS]).parquet(model_path)
    )
    tables = loading.load_preaggregated_tables(landing.at_rest(static_names))
    static_events = loading.events(
        {**tables, DIAGNOSIS: job_folder.table(DIAGNOSIS, lambda: tables[DIAGNOSIS])}
    )
    onsets = Lookup(cohort.get_onsets(static_events, target.code), ["patient_id"])

    def merge_features(incoming: DataFrame, existing: DataFrame) -> DataFrame:
        return merge_aggregates(
            existing.join(incoming, "patient_id", "left_semi"), incoming
        ).select(*FEATURE_COLUMNS, "events")

    def process_batch(events: DataFrame, version: int) -> None:
        if version not in features.versions():
            batch_features = aggregate(
                cohort.apply_cutoff(onsets.join(events, "left"), target.gap_ms)
            )
            if version > 0:
                features.update(version, batch_features, merge_features)
            else:
                features.merge(
                    version, batch_features.select(*FEATURE_COLUMNS, "events")
                )
        if version not in risks.versions():
            risks.merge(
                version, model.by_mean_margin(features.changes(version), threshold)
            )

    process_batch(static_events, 0)
    event_stream = loading.events(
        loading.load_patient_tables(landing.arriving([LABS, MEDICATIONS]))
    )
    landing.run(
        job_folder,
        risks=event_stream.writeStream.foreachBatch(
            lambda df, batch_id: process_batch(df, batch_id + 1)
        ),
    )
    return risks
