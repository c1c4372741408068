"""SparkSession setup for command-line jobs."""

from pyspark.sql import SparkSession

DEFAULT_SETTINGS = {
    "spark.app.name": "ledgersift",
    "spark.ui.enabled": "false",
    # Clean up unreferenced checkpoints, which would otherwise accumulate in streaming jobs.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Capturing the Python call site of every column operation doubles the time to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def get_or_create_session() -> SparkSession:
    """Return the active session, or create one with ``DEFAULT_SETTINGS``."""
    active_session = SparkSession.getActiveSession()
    return (
        active_session
        or SparkSession.builder.config(map=DEFAULT_SETTINGS).getOrCreate()
    )
