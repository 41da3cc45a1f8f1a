"""Running mean per patient and lab test."""

from pyspark.sql import functions as F

from prodrome.functions.numeric import mean
from prodrome.operators import loading
from prodrome.sources.keyed_table import KeyedTable
from prodrome.sources.layouts import LABS
from prodrome.streaming.landing import Landing, build_upsert_writer

_SCHEMA = "patient_id string, feature string, results bigint, feature_value double"


def maintain_lab_means(landing: Landing, output_dir: str) -> KeyedTable:
    """Upsert the means affected by incoming lab results into the ``lab_means`` table.

    Spark's state store holds a sum and a count per patient and test, so a micro-batch never reads the
    table and its cost is proportional to its input size.
    """
    job_folder = landing.output(output_dir, settings="lab_means")
    table = job_folder.keyed_table("lab_means", _SCHEMA, ["patient_id", "feature"])
    means = (
        loading.lab_results(landing.arriving([LABS])[LABS])
        .groupBy("patient_id", F.col("lab_name").alias("feature"))
        .agg(
            F.count("*").alias("results"),
            mean(F.col("lab_value")).alias("feature_value"),
        )
    )
    landing.run(
        job_folder, lab_means=build_upsert_writer(means, table).outputMode("update")
    )
    return table
