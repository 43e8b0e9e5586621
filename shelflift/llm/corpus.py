"""Shared helpers for corpus operators: column expressions, materialization and size-aware joins."""

import os
from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelflift.session import new_run_folder

BROADCAST_BYTES_CONF = "spark.shelflift.broadcastBytes"
DEFAULT_BROADCAST_BYTES = 32 * 1024 * 1024
ROW_OVERHEAD_BYTES = 64
NUM_FOLDS = 5


def read_table(spark: SparkSession, input_dir: str, table: str) -> DataFrame:
    """Read ``<table>.parquet`` from ``input_dir``."""
    return spark.read.parquet(f"{input_dir}/{table}.parquet")


def get_tokenizer_path(name: str) -> str:
    """Return the path of a vocabulary file under ``TOKENIZER_DIR``."""
    if "TOKENIZER_DIR" not in os.environ:
        raise RuntimeError(
            f"Pass the path of {name}, or set TOKENIZER_DIR to its folder."
        )
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def valid_utf8_text(col_name: str = "text") -> Column:
    """Return a text column as valid UTF-8, replacing nulls with empty strings."""
    return F.coalesce(F.make_valid_utf8(F.col(col_name).cast("string")), F.lit(""))


def row_key() -> Column:
    """Return a key that handles null or duplicate ids. Copies under other ids get distinct keys."""
    return F.struct("doc_id", F.xxhash64("text").alias("text_hash"))


def is_held_out() -> Column:
    """Return true for the 20% of ids held out from training, or null if the id is null."""
    return F.crc32(F.col("doc_id").cast("string")) % NUM_FOLDS == 0


def evaluate_once(value: Column, fn: Callable[[Column], Column]) -> Column:
    """Return ``fn(value)``, evaluating ``value`` once per row even if a lambda references it."""
    return F.transform(F.array(value), fn)[0]


def materialize(df: DataFrame) -> DataFrame:
    """Write a DataFrame to shared storage and read it back, so it survives executor loss."""
    spark = df.sparkSession
    path = new_run_folder(spark)
    void_cols = [name for name, dtype in df.dtypes if dtype == "void"]
    typed_df = df.withColumns(dict.fromkeys(void_cols, F.lit(None).cast("string")))
    typed_df.write.parquet(path)
    return spark.read.schema(typed_df.schema).parquet(path)


def get_broadcast_limit(spark: SparkSession) -> int:
    """Return the maximum measured data size, in bytes, that an operator may broadcast."""
    return int(spark.conf.get(BROADCAST_BYTES_CONF, str(DEFAULT_BROADCAST_BYTES)))


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Add a broadcast hint to a materialized DataFrame if its measured size is within the limit.

    Larger tables fall back to a shuffle join, where Spark splits skewed keys.
    """
    remaining_bytes = (
        get_broadcast_limit(df.sparkSession) - ROW_OVERHEAD_BYTES * df.count()
    )
    if remaining_bytes <= 0:
        return df
    data_bytes = df.select(F.sum(F.octet_length(F.to_json(F.struct("*"))))).first()[0]
    return F.broadcast(df) if (data_bytes or 0) <= remaining_bytes else df


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any existing column."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def filter_by_keys(
    docs: DataFrame, key: Column, keys_df: DataFrame, how: str
) -> DataFrame:
    """Filter documents with a ``semi`` or ``anti`` join against a materialized ``key`` column."""
    key_name = unique_column_name(docs, "listed_key")
    lookup_df = broadcast_if_small(keys_df.select(F.col("key").alias(key_name)))
    return docs.join(lookup_df, key == F.col(key_name), how)


def join_findings(
    docs: DataFrame,
    key: Column,
    findings: DataFrame,
    build_columns: Callable[[Column], Mapping[str, Column]],
) -> DataFrame:
    """Add columns by left joining a materialized table with at most one row per ``key``.

    Args:
        build_columns: Builds the new columns from a document's findings struct (null if unmatched).
    """
    key_name = unique_column_name(docs, "finding_key")
    struct_name = unique_column_name(docs, "finding")
    details = F.struct(*findings.drop("key").columns)
    lookup_df = broadcast_if_small(
        findings.select(F.col("key").alias(key_name), details.alias(struct_name))
    )
    joined_df = docs.join(lookup_df, key == F.col(key_name), "left")
    return joined_df.withColumns(dict(build_columns(F.col(struct_name)))).drop(
        key_name, struct_name
    )
