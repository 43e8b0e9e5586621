"""Spark session setup and helpers for the shared folder that stores intermediate results."""

import tempfile
import uuid
from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from datetime import UTC, datetime, timedelta

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from shelflift.sources.files import Folder

CHECKPOINT_SETTING = "spark.checkpoint.dir"
_RUN_TIMESTAMP_FORMAT = "%Y%m%dT%H%M%S"

# Results do not depend on these settings. They only affect speed and memory.
RECOMMENDED_SETTINGS = {
    # Optimize skewed joins even if that adds a shuffle for the next operator.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Use a shuffled hash join to skip the sort when all partitions of one side are small at runtime.
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m",
    # Feed rows are about 20x larger in a sort or hash table than in Parquet, and 10x larger
    # than in a shuffle. Tasks would spill at Spark's default partition sizes.
    "spark.sql.files.maxPartitionBytes": "16m",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16m",
    # The JVM does not JIT-compile methods larger than this, so avoid generating them.
    "spark.sql.codegen.hugeMethodLimit": "8000",
    # Streams keep state for every performance id, which is too large for the JVM heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def get_session(app_name: str = "shelflift") -> SparkSession:
    """Return a session with the recommended settings."""
    return apply_recommended_settings(
        SparkSession.builder.appName(app_name).getOrCreate()
    )


def apply_recommended_settings(spark: SparkSession) -> SparkSession:
    """Apply the recommended settings without overriding any already set on the session."""
    for key, value in RECOMMENDED_SETTINGS.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
    return spark


def get_shared_folder(spark: SparkSession) -> str:
    """Return the folder that every executor can reach, as named by ``spark.checkpoint.dir``.

    Only a local session may leave the setting out; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if checkpoint_dir is None:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                f"Set {CHECKPOINT_SETTING} to a folder that all executors share."
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="shelflift-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir.rstrip("/")


def new_run_folder(spark: SparkSession) -> str:
    """Return a unique path in the shared folder. Its name starts with a UTC timestamp."""
    name = f"{datetime.now(UTC):{_RUN_TIMESTAMP_FORMAT}}-{uuid.uuid4().hex}"
    return f"{get_shared_folder(spark)}/shelflift/{name}"


def list_expired_run_folders(spark: SparkSession, max_age: timedelta) -> list[str]:
    """List the ``new_run_folder`` paths older than ``max_age``, for use by a retention job."""
    runs_folder = Folder(spark, f"{get_shared_folder(spark)}/shelflift")
    cutoff = f"{datetime.now(UTC) - max_age:{_RUN_TIMESTAMP_FORMAT}}"
    return [
        f"{runs_folder.path}/{name}"
        for name in runs_folder.matches("*T*-*")
        if name < cutoff
    ]


def materialize(df: DataFrame) -> DataFrame:
    """Checkpoint a DataFrame to the shared folder so it is computed once and survives executor loss."""
    get_shared_folder(df.sparkSession)
    return df.checkpoint()


def run_in_parallel(spark: SparkSession, func: Callable, items: Iterable) -> list:
    """Call ``func`` on each item concurrently, running its Spark jobs in the caller's job group."""
    with ThreadPoolExecutor() as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(func), item) for item in items
        ]
    return [future.result() for future in futures]
