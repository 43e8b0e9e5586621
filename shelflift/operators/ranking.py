"""Exact ranking within groups of any size.

A window function sorts a whole group in one task. Here the rows are range-partitioned and numbered
within each partition, so only the per-partition totals are combined in a single task.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelflift.operators.joins import join_table
from shelflift.session import materialize


def add_row_number(
    df: DataFrame,
    group_cols: Sequence[str],
    order_by: Sequence[Column],
    output_col: str,
    weight: str = "1",
) -> DataFrame:
    """Add a row number within each group: 1 plus the total weight of the preceding rows.

    Args:
        order_by: Sort columns that leave no ties within a group.
        weight: SQL expression for the number of positions that a row occupies.
    """
    # Range boundaries are sampled. Materialize so that both uses below see the same partitions.
    partitioned = materialize(
        df.repartitionByRange(*group_cols, *order_by).withColumn(
            "_slice", F.spark_partition_id()
        )
    )
    partition_keys = [*group_cols, "_slice"]
    offset_window = Window.partitionBy(*group_cols).orderBy("_slice")
    offsets = (
        partitioned.groupBy(*partition_keys)
        .agg(F.sum(F.expr(weight)).alias("_size"))
        .select(
            *partition_keys,
            (F.sum("_size").over(offset_window) - F.col("_size")).alias("_offset"),
        )
    )
    cumulative_window = (
        Window.partitionBy(*partition_keys)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    row_number = F.sum(F.expr(weight)).over(cumulative_window) + F.expr(
        f"_offset + 1 - {weight}"
    )
    return (
        join_table(partitioned, offsets, partition_keys, nulls_match=True)
        .withColumn(output_col, row_number)
        .drop("_slice", "_offset")
    )


def rank_descending(
    df: DataFrame, group_cols: Sequence[str], value_col: str, output_col: str
) -> DataFrame:
    """Rank each distinct non-null value as 1 plus the number of higher-valued rows in its group.

    Ties are aggregated before ranking, so even a very frequent value becomes a single row.
    """
    value_counts = (
        df.dropna(subset=value_col)
        .groupBy(*group_cols, value_col)
        .agg(F.count("*").alias("_ties"))
    )
    return add_row_number(
        value_counts, group_cols, [F.desc(value_col)], output_col, weight="_ties"
    ).drop("_ties")
