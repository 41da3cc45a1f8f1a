"""Recommended Spark session settings. The CLI applies them; they do not affect results."""

from pyspark.sql import SparkSession

RECOMMENDED_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    # This threshold applies to runtime statistics. The one for size estimates keeps its default,
    # since the exports compress so well that file sizes underestimate the data size.
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "64m",
    # Validating rows costs far more than opening files, so even a small export is worth splitting.
    "spark.sql.files.openCostInBytes": "256k",
    # Split skewed join partitions even if that requires an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Streaming state grows with the number of patients, so keep it off the heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def with_recommended_settings(spark: SparkSession) -> SparkSession:
    """Apply the recommended settings without overriding any that were set at application startup."""
    startup_conf = spark.sparkContext.getConf()
    for key, value in RECOMMENDED_SETTINGS.items():
        if not startup_conf.contains(key):
            spark.conf.set(key, value)
    return spark
