"""Spark configuration keys used by the library, and a session builder with recommended settings."""

from typing import NamedTuple

from pyspark.sql import SparkSession

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"


class SizeThreshold(NamedTuple):
    """A size at which an operator switches execution strategy. It does not affect results."""

    setting: str
    default: int

    def value(self, spark: SparkSession) -> int:
        """Return the threshold configured for the session, or the default."""
        return int(spark.conf.get(self.setting, str(self.default)))


# Maximum size in bytes of a lookup table that is broadcast to executors.
BROADCAST_BYTES = SizeThreshold("spark.zonelab.maxBroadcastBytes", 128 << 20)

# Maximum number of weighted points per group to cluster in a single task.
POINTS_PER_TASK = SizeThreshold("spark.zonelab.maxPointsPerTask", 100_000)

SIZE_THRESHOLDS = (BROADCAST_BYTES, POINTS_PER_TASK)

# None of these settings is required for correctness.
RECOMMENDED_SETTINGS = {
    # Iterative jobs reuse more generated classes than fit in the default 100-entry codegen cache.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Recording the Python call site of every column expression slows down plan construction.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Delete checkpoint files once no DataFrame references them.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.ui.enabled": "false",
}


def session_builder(app_name: str = "zonelab") -> SparkSession.Builder:
    """Return a session builder with the recommended settings, which callers can extend."""
    return SparkSession.builder.appName(app_name).config(map=RECOMMENDED_SETTINGS)
