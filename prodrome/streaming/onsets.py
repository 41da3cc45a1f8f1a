"""Onset time per patient, maintained from separate streams of visits and diagnosis codes."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from prodrome.operators import loading
from prodrome.settings import HEART_FAILURE
from prodrome.sources.keyed_table import KeyedTable
from prodrome.sources.layouts import CODES, visit_export_names
from prodrome.streaming.landing import Landing, build_upsert_writer

DEFAULT_SALTS = 8
# Streaming deduplication happens only after the shuffle, so each id's codes are first deduplicated in this many groups.
_CODE_PARTS = 1024


def maintain_onsets(
    landing: Landing,
    output_dir: str,
    code: str = HEART_FAILURE,
    outpatient: bool = True,
    salts: int = DEFAULT_SALTS,
) -> KeyedTable:
    """Upsert new and earlier onsets into the ``onsets`` table.

    A visit and its code may arrive in either order and with any delay, so both stay in the stream-stream
    join state indefinitely. On the code side, the state holds only each encounter id's first row
    with the target code, so the join never emits more rows than there are visits.

    The join key is salted: each encounter id's visits are spread over ``salts`` state keys, and each id with the target
    code is replicated once per salt. Increase ``salts`` if a shared placeholder id causes heavy skew. It does not
    affect results, but a job can only be resumed with the value it was started with.
    """
    if salts < 1:
        raise ValueError("salts must be at least 1.")
    job_folder = landing.output(
        output_dir, settings=("onsets", code, outpatient, salts)
    )
    table = job_folder.keyed_table(
        "onsets", "patient_id string, onset_time timestamp", ["patient_id"]
    )
    exports = landing.arriving([*visit_export_names(outpatient), CODES])

    salt = F.pmod(F.hash("patient_id", "event_time"), F.lit(salts))
    visits = loading.load_visits(exports).drop("setting").withColumn("salt", salt)
    target_codes = loading.load_diagnosis_codes(exports[CODES]).where(
        F.col("icd9_code") == code
    )
    partially_deduped = target_codes.select(
        "encounter_id", (F.spark_partition_id() % _CODE_PARTS).alias("part")
    ).distinct()
    target_encounter_ids = partially_deduped.select("encounter_id").distinct()
    target_visits = visits.join(
        target_encounter_ids.withColumn("salt", F.explode(F.lit(list(range(salts))))),
        ["encounter_id", "salt"],
    )

    def get_batch_onsets(batch_df: DataFrame) -> DataFrame:
        return batch_df.groupBy("patient_id").agg(
            F.min("event_time").alias("onset_time")
        )

    def filter_new_or_earlier(incoming: DataFrame, existing: DataFrame) -> DataFrame:
        joined = incoming.join(
            existing.withColumnRenamed("onset_time", "known"), "patient_id", "left"
        )
        return joined.where("known IS NULL OR onset_time < known").drop("known")

    landing.run(
        job_folder,
        onsets=build_upsert_writer(
            target_visits, table, get_batch_onsets, filter_new_or_earlier
        ),
    )
    return table
