"""Heart diagnosis counts per month and code, updated with late-arriving codes."""

from pyspark.sql import DataFrame

from prodrome.functions.clinical import is_heart_code
from prodrome.operators import loading
from prodrome.operators.overview import monthly_heart_codes
from prodrome.sources.buckets import cluster_by_bucket, build_bucket_filter
from prodrome.sources.keyed_table import KeyedTable
from prodrome.sources.layouts import CODES, visit_export_names
from prodrome.streaming.landing import Landing, build_upsert_writer

_SCHEMA = "event_month string, icd9_code string, diagnoses bigint"


def maintain_monthly_heart_codes(
    landing: Landing, output_dir: str, outpatient: bool = True
) -> KeyedTable:
    """Count incoming codes by visit month and add them to the ``monthly_heart_codes`` table.

    Visits are static, so they are validated and bucketed once. Codes are joined to the matching visit buckets
    inside each micro-batch, where they can be pre-aggregated and a skewed encounter id can be split; a join in a
    stateful stream would allow neither.
    """
    job_folder = landing.output(
        output_dir, landing.paths(visit_export_names(outpatient)), "monthly_heart_codes"
    )
    table = job_folder.keyed_table(
        "monthly_heart_codes", _SCHEMA, ["event_month", "icd9_code"]
    )
    static_visits = loading.load_visits(landing.at_rest(visit_export_names(outpatient)))
    visits = job_folder.table(
        "visits", lambda: cluster_by_bucket(static_visits, "encounter_id")
    )

    def count_codes(codes: DataFrame) -> DataFrame:
        diagnoses = loading.join_diagnosis_counts(
            visits.where(build_bucket_filter(codes, "encounter_id")), codes
        )
        return monthly_heart_codes(loading.events({loading.DIAGNOSIS: diagnoses}))

    def merge_counts(incoming: DataFrame, existing: DataFrame) -> DataFrame:
        joined = incoming.join(
            existing.withColumnRenamed("diagnoses", "earlier"), table.keys, "left"
        )
        return joined.selectExpr(
            *table.keys, "diagnoses + coalesce(earlier, 0) AS diagnoses"
        )

    code_stream = loading.load_diagnosis_codes(landing.arriving([CODES])[CODES]).where(
        is_heart_code("icd9_code")
    )
    landing.run(
        job_folder,
        monthly_heart_codes=build_upsert_writer(
            code_stream, table, count_codes, merge_counts
        ),
    )
    return table
