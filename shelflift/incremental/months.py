"""Log tables partitioned by month, so that updates read only the affected partitions."""

from collections import Counter

from pyspark.sql import DataFrame

from shelflift.operators.reshape import union_all
from shelflift.sources.store import CommitMetadata, TableStore, month_partition_expr

MAX_PIECES = 32


def get_month_partitions(df: DataFrame, date_col: str) -> set[str]:
    """Return the distinct month partitions of ``df``. The calendar bounds these to under 100,000."""
    return {
        month
        for (month,) in df.select(month_partition_expr(date_col)).distinct().collect()
    }


def append_by_month(
    store: TableStore,
    table: str,
    df: DataFrame,
    date_col: str,
    metadata: CommitMetadata,
    *,
    gather: bool = True
) -> None:
    """Append rows idempotently, skipping the write if the table already has the commit metadata.

    Existing files are rewritten only to compact partitions fragmented by repeated appends.

    Args:
        gather: Repartition by month even when no compaction is needed, to write fewer files.
    """
    if store.has(table, metadata):
        return
    fragment_counts = Counter(store.latest(table).months)
    fragmented = [
        month for month, count in fragment_counts.items() if count >= MAX_PIECES
    ]
    if fragmented:
        df = union_all([store.read(table, fragmented), df])
    store.replace_months(
        table, df, date_col, fragmented, metadata, gather=gather or bool(fragmented)
    )
