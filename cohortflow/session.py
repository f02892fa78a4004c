"""Build a SparkSession with this library's defaults. Any other Spark 4.1 session also works."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

SHUFFLE_PARTITIONS = "spark.sql.shuffle.partitions"
DEFAULT_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    # Recording the Python call site of each expression costs a dozen calls into the JVM.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session. ``master`` defaults to the value set by spark-submit."""
    builder = SparkSession.builder.appName("cohortflow")
    if master:
        builder = builder.master(master)
    spark = builder.config(map={**DEFAULT_SETTINGS, **(settings or {})}).getOrCreate()
    sc = spark.sparkContext
    # Streaming keeps one state store per shuffle partition; the default 200 is too many locally.
    if sc.master.startswith("local") and not spark.conf.get(SHUFFLE_PARTITIONS, None):
        spark.conf.set(SHUFFLE_PARTITIONS, sc.defaultParallelism)
    return spark
