"""Session settings, tunable limits and the shared folder for intermediate results."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Mapping
from dataclasses import dataclass
from functools import cache

from pyspark.sql import SparkSession

# Settings required for correct results. These override existing session values.
REQUIRED_SETTINGS = {
    # File names, dates and windows all use UTC.
    "spark.sql.session.timeZone": "UTC",
    # Keep the last value of a duplicate JSON key; by default Spark rejects the whole document.
    "spark.sql.variant.allowDuplicateKeys": "true",
}

# Performance-only settings. Existing session values take precedence.
PREFERRED_SETTINGS = {
    # The default, INT96, has no statistics, which prevents data skipping on timestamp filters.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Split a skewed join key even if that adds a shuffle after the join.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Also acts as the minimum split size. Documents are repetitive and compress so well that
    # the 4 MB default can put a whole day's parsing on one core.
    "spark.sql.files.openCostInBytes": "256k",
    # The JVM won't JIT-compile methods above this size, and the validation rules generate some.
    "spark.sql.codegen.hugeMethodLimit": "8000",
    # Above the default of 32 paths, Spark launches one listing task per path, up to 10,000 tasks.
    "spark.sql.sources.parallelPartitionDiscovery.threshold": "1000",
    "spark.sql.sources.parallelPartitionDiscovery.parallelism": "100",
}

# Settings that can only be applied at session startup. They don't affect results.
STARTUP_SETTINGS = {
    # Jobs run unattended, so don't open a port for the Spark UI unless requested.
    "spark.ui.enabled": "false",
    # Let Spark clean up its unreferenced checkpoints; streaming jobs create many.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # A single micro-batch compiles more classes than the default codegen cache holds.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Recording the Python call site of every column expression doubles the time to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


@dataclass(frozen=True)
class IntSetting:
    """A library-specific integer Spark setting and its default."""

    key: str
    default: int

    def of(self, spark: SparkSession) -> int:
        """Return the session's configured value, or the default if unset."""
        return int(spark.conf.get(self.key, str(self.default)))


# Maximum measured size at which an intermediate table is broadcast.
BROADCAST_BYTES = IntSetting("spark.stormstock.broadcastBytes", 64 * 1024 * 1024)
# Approximate number of rows of one group that a task handles before the group is split.
SLICE_ROWS = IntSetting("spark.stormstock.sliceRows", 200_000)
# Target bytes per sort task, and therefore per output file, for a ranked report.
PIECE_BYTES = IntSetting("spark.stormstock.pieceBytes", 64 * 1024 * 1024)


def build_session(
    app_name: str = "stormstock", settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session. Master and resources are left to ``spark-submit``."""
    builder = SparkSession.builder.appName(app_name)
    return configure(
        builder.config(map={**STARTUP_SETTINGS, **(settings or {})}).getOrCreate()
    )


def configure(spark: SparkSession) -> SparkSession:
    """Apply the library's settings to a session, which may have been created externally."""
    for key, value in REQUIRED_SETTINGS.items():
        spark.conf.set(key, value)
    for key, value in PREFERRED_SETTINGS.items():
        spark.conf.set(key, spark.conf.get(key, value))
    return spark


@cache
def _get_local_temp_dir() -> tempfile.TemporaryDirectory:
    return tempfile.TemporaryDirectory(prefix="stormstock-", ignore_cleanup_errors=True)


def get_shared_folder(spark: SparkSession) -> str:
    """Return the folder shared by all executors, making it the checkpoint directory if unset.

    The path comes from ``spark.checkpoint.dir``. Only a local session may omit it, falling back
    to a temporary directory that lasts for the lifetime of the process.
    """
    context = spark.sparkContext
    shared_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    )
    if not shared_dir:
        if not context.master.startswith("local"):
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that all executors share."
            )
        shared_dir = _get_local_temp_dir().name
    if context.getCheckpointDir() is None:
        context.setCheckpointDir(shared_dir)
    return shared_dir.rstrip("/")


def new_output_path(spark: SparkSession, label: str) -> str:
    """Generate a unique path in the shared folder for a job with no output directory."""
    return f"{get_shared_folder(spark)}/stormstock/{label}-{uuid.uuid4().hex}"
