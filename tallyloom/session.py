"""SparkSession setup for the CLI and tests."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import SparkSession

STARTUP_SETTINGS = {
    "spark.ui.enabled": "false",
    # Clean up intermediate checkpoints once they are no longer referenced.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
}

# Defaults that apply only when neither the cluster nor the caller sets a value.
PREFERRED_SETTINGS = {
    # Split skewed join partitions even if the next stage then needs an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Per-customer streaming state never expires, so it would outgrow the executor heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def build_session(settings: Mapping[str, str] | None = None) -> SparkSession:
    """Get or create a SparkSession. Results do not depend on its settings, so any session works."""
    merged_settings = {**STARTUP_SETTINGS, **(settings or {})}
    spark = (
        SparkSession.builder.appName("tallyloom")
        .config(map=merged_settings)
        .getOrCreate()
    )
    spark_conf = spark.sparkContext.getConf()
    for key, value in PREFERRED_SETTINGS.items():
        if key not in merged_settings and not spark_conf.contains(key):
            spark.conf.set(key, value)
    return spark
