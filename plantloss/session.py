"""SparkSession setup for the CLI. The library itself runs on any classic (non-Connect) session."""

from __future__ import annotations

from pyspark.sql import SparkSession

_DEFAULT_SPARK_CONF = {
    "spark.sql.session.timeZone": "UTC",
    # Optimize skewed joins even if that introduces an extra shuffle downstream.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
}


def get_session(app_name: str = "plantloss") -> SparkSession:
    """Get or create a SparkSession, applying defaults for options not set at submit time."""
    spark = (
        SparkSession.builder.appName(app_name)
        .config("spark.ui.enabled", "false")
        .config("spark.cleaner.referenceTracking.cleanCheckpoints", "true")
        .getOrCreate()
    )
    submit_conf = spark.sparkContext.getConf()
    for key, value in _DEFAULT_SPARK_CONF.items():
        if not submit_conf.contains(key):
            spark.conf.set(key, value)
    return spark
