"""SparkSession setup for the CLI. The library itself works with any caller-provided session."""

from __future__ import annotations

from pyspark.sql import SparkSession

# Adaptive query execution handles skewed joins and output file sizing. Configure everything else (master, checkpoint
# directory, shuffle partitions, object store) through spark-submit or the cluster.
REQUIRED_SETTINGS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
}


def get_session(app_name: str) -> SparkSession:
    """Get or create a SparkSession with the settings the jobs rely on at scale."""
    return (
        SparkSession.builder.appName(app_name)
        .config(map=REQUIRED_SETTINGS)
        .getOrCreate()
    )
