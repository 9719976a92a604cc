"""Create a Spark session with the project's default configuration."""

import re

from pyspark.sql import SparkSession

PREFERRED_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
}


def is_local(spark: SparkSession) -> bool:
    """Return whether the session runs in local mode rather than on a cluster."""
    return bool(re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master))


def build_session(app_name: str = "chainwright") -> SparkSession:
    """Get or create a session without overriding cluster or ``spark-submit`` settings."""
    spark = SparkSession.builder.appName(app_name).getOrCreate()
    spark_conf = spark.sparkContext.getConf()
    for key, value in PREFERRED_SETTINGS.items():
        if not spark_conf.contains(key):
            spark.conf.set(key, value)
    return spark
