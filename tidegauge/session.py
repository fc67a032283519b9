"""SparkSession configuration and the size limits that control partitioning and broadcasting."""

from pyspark.sql import SparkSession

from tidegauge.core.files import Folder
from tidegauge.core.workspace import ensure_checkpoint_dir
from tidegauge.sources.tables import SCHEMAS

MAX_GROUP_ROWS = "spark.tidegauge.maxGroupRows"
MAX_BROADCAST_BYTES = "spark.tidegauge.maxBroadcastBytes"
ROWS_PER_SORT = "spark.tidegauge.rowsPerSort"

_INITIAL_PARTITIONS = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"
_INPUT_BYTES_PER_PARTITION = 4 << 20

# Stored timestamps are in UTC.
TIME_ZONE_SETTINGS = {"spark.sql.session.timeZone": "UTC"}

# Defaults, applied only if not already set on the session.
TUNING_SETTINGS = {
    # Split skewed join partitions even if this introduces an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Metrics compress so well that one megabyte holds many rows, so split small inputs into more partitions.
    "spark.sql.files.openCostInBytes": "256k",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "128k",
    # Spark sizes partitions by compressed bytes, but labelled points are about 40x larger during a sort.
    "spark.sql.files.maxPartitionBytes": "8m",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "8m",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "32m",
}

STARTUP_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.checkpoint.compress": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # No job adds classes to its session, and isolation makes executors request classes from the driver during codegen.
    "spark.sql.artifact.isolation.enabled": "false",
    # A single iteration of a model fit generates more classes than the default codegen cache holds.
    "spark.sql.codegen.cache.maxEntries": "3000",
}


def build_session(
    master: str | None = None, settings: dict[str, str] | None = None
) -> SparkSession:
    """Build a configured SparkSession. ``master`` defaults to the one passed to ``spark-submit``."""
    builder = SparkSession.builder.appName("tidegauge")
    if master:
        builder = builder.master(master)
    return configure(
        builder.config(map=STARTUP_SETTINGS | (settings or {})).getOrCreate()
    )


def configure(spark: SparkSession, data_dir: str | None = None) -> SparkSession:
    """Apply the settings required by the jobs to an existing session.

    If ``data_dir`` is given, scale the initial shuffle partition count to the size of its tables.
    """
    defaults = {
        name: value
        for name, value in TUNING_SETTINGS.items()
        if spark.conf.get(name, None) is None
    }
    for name, value in (TIME_ZONE_SETTINGS | defaults).items():
        spark.conf.set(name, value)
    if data_dir:
        _tune_shuffle_partitions(spark, data_dir)
    ensure_checkpoint_dir(spark)
    return spark


def _tune_shuffle_partitions(spark: SparkSession, data_dir: str) -> None:
    """Raise the initial shuffle partition count to match the input size.

    AQE coalesces small partitions, but can't split large ones in a sort or an aggregation.
    The count is never lowered, since an earlier job's lazy result may not have been evaluated yet.
    """
    input_bytes = sum(
        Folder(spark, f"{data_dir}/{name}.parquet").size() for name in SCHEMAS
    )
    partitions = input_bytes // _INPUT_BYTES_PER_PARTITION
    if partitions > int(
        spark.conf.get(_INITIAL_PARTITIONS, None)
        or spark.conf.get("spark.sql.shuffle.partitions")
    ):
        spark.conf.set(_INITIAL_PARTITIONS, partitions)


def max_group_rows(spark: SparkSession) -> int:
    """Return the maximum rows per group in a single task. Larger groups are split into blocks."""
    return int(spark.conf.get(MAX_GROUP_ROWS, "100000"))


def rows_per_sort(spark: SparkSession) -> int:
    """Return the target number of rows per task when sorting groups."""
    return int(spark.conf.get(ROWS_PER_SORT, "200000"))


def max_broadcast_bytes(spark: SparkSession) -> int:
    """Return the maximum measured size, in bytes, at which a table is broadcast instead of shuffled."""
    return int(spark.conf.get(MAX_BROADCAST_BYTES, str(64 << 20)))


def core_count(spark: SparkSession) -> int:
    """Return the number of tasks that the cluster can run concurrently."""
    return spark.sparkContext.defaultParallelism
