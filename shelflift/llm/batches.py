"""Helpers for running Python UDFs on size-limited Arrow batches."""

import os
from collections.abc import Callable, Sequence
from pathlib import Path

import pyarrow as pa
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"
# Keep batches small: words stored as Python objects use about 20x the memory of the raw text.
BATCH_BYTES = "2m"


def configure_workers(spark: SparkSession) -> None:
    """Set the Arrow batch size limit if unset, and add this library to local workers' path."""
    if spark.conf.get(BATCH_BYTES_CONF, None) is None:
        spark.conf.set(BATCH_BYTES_CONF, BATCH_BYTES)
    environment = spark.sparkContext.environment
    root = str(Path(__file__).parents[2])
    paths = [
        path for path in environment.get("PYTHONPATH", "").split(os.pathsep) if path
    ]
    if root not in paths:
        environment["PYTHONPATH"] = os.pathsep.join([*paths, root])


def apply_batch_udf(
    spark: SparkSession,
    batch_fn: Callable[[pa.Array], pa.Array | Sequence],
    input_col: Column,
    return_type: str,
) -> Column:
    """Apply ``batch_fn`` to a column as an Arrow UDF. It must return one result per input value.

    The function is broadcast, so each worker deserializes its model once and reuses it across
    tasks.
    """
    configure_workers(spark)
    broadcast_fn = spark.sparkContext.broadcast(batch_fn)
    spark_type = DataType.fromDDL(return_type)
    arrow_type = to_arrow_type(spark_type)

    def apply(batch: pa.Array) -> pa.Array:
        results = broadcast_fn.value(batch)
        return (
            results if isinstance(results, pa.Array) else pa.array(results, arrow_type)
        )

    return F.arrow_udf(apply, spark_type)(input_col)
