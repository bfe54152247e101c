"""SparkSession setup for the CLI."""

from pyspark.sql import SparkSession


def build_session(app_name: str) -> SparkSession:
    """Get or create a session. ``spark-submit`` sets the master, resources and shared directory."""
    return (
        SparkSession.builder.appName(app_name)
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.cleaner.referenceTracking.cleanCheckpoints", "true")
        # Capturing each column's call site adds overhead when plans are rebuilt for every batch.
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .config("spark.ui.enabled", "false")
        .getOrCreate()
    )
