"""Versioned Parquet tables with atomic commits.

Each write goes to a new folder, and a small commit file then lists the folders that make up the
table. Readers use the latest commit, so they never see a partial write, and an interrupted job
leaves the previous version intact. Each table supports one writer at a time::

    <root>/<table>/_commits/0000000001.json
    <root>/<table>/data-<id>/[month=<yyyy-MM>/]part-....parquet

An upsert writes only the changed rows and their keys, as a patch that is merged on read. Patches
are periodically compacted into the table.

This module never deletes data; ``superseded_folders`` lists what a retention job may remove.
"""

import json
import uuid
from collections.abc import Collection, Mapping
from dataclasses import asdict, dataclass, field, replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from shelflift.functions.calendar import year_month
from shelflift.operators.joins import join_table, with_join_hint
from shelflift.operators.reshape import union_all
from shelflift.session import run_in_parallel, new_run_folder
from shelflift.sources.files import Folder

UNDATED_PARTITION = "undated"
MAX_PATCHES = 32

CommitMetadata = Mapping[str, str]


class MissingTableError(LookupError):
    """Raised when a required table has not been built."""


@dataclass(frozen=True)
class Commit:
    """One version of a table.

    Attributes:
        marks: Commit metadata recorded by writers, such as the ids of applied batches.
        day: The date column used to partition the table by month, if any.
        patches: The folders written by upserts since the last full rewrite.
        patch_keys: The key columns on which patches replace rows.
        key_counts: The number of keys in each patch. Patches from earlier releases have no count.
    """

    version: int = 0
    schema: dict = field(default_factory=dict)
    folders: list[str] = field(default_factory=list)
    marks: dict[str, str] = field(default_factory=dict)
    day: str | None = None
    patches: list[str] = field(default_factory=list)
    patch_keys: list[str] = field(default_factory=list)
    key_counts: list[int] = field(default_factory=list)

    @property
    def months(self) -> list[str]:
        """The month of each folder, for a table partitioned by month."""
        return [_parse_partition_month(folder) for folder in self.folders]


class TableStore:
    """Manages the tables under a root folder, which defaults to a new run folder."""

    def __init__(self, spark: SparkSession, root: str | None = None):
        self.spark = spark
        self._folder = Folder(spark, root or new_run_folder(spark))
        self.root = self._folder.path

    def latest(self, table: str) -> Commit:
        """Return the table's latest commit, or version 0 if it has never been written."""
        file_name = self._folder.last_match(f"{table}/_commits/*.json")
        return (
            self._load(table, int(file_name.removesuffix(".json")))
            if file_name
            else Commit()
        )

    def has(self, table: str, marks: CommitMetadata | None = None) -> bool:
        """Return whether the table exists and its commit metadata includes all of ``marks``."""
        commit = self.latest(table)
        return commit.version > 0 and (marks or {}).items() <= commit.marks.items()

    def read(
        self,
        table: str,
        months: Collection[str] | None = None,
        *,
        version: int | None = None,
    ) -> DataFrame:
        """Read a snapshot of the table. Later writes do not affect the returned DataFrame.

        Args:
            months: Read only these month partitions of a table written by ``replace_months``.
            version: Read this version instead of the latest.
        """
        commit = self._load(table, version) if version else self.latest(table)
        if commit.version == 0:
            raise MissingTableError(f"Table {table} has not been built in {self.root}.")
        folders = [
            name
            for name in commit.folders
            if months is None or _parse_partition_month(name) in months
        ]
        df = self._scan(table, commit.schema, folders)
        if not commit.patches:
            return df
        df = self._patched(table, commit, df)
        return (
            df
            if months is None
            else df.filter(month_partition_expr(commit.day).isin(list(months)))
        )

    def read_appended(
        self, table: str, after_version: int, end_version: int
    ) -> DataFrame:
        """Read the rows added to an append-only table in versions ``(after_version, end_version]``."""
        commit = self._load(table, end_version)
        return self._scan(table, commit.schema, commit.folders[after_version:])

    def replace(
        self, table: str, df: DataFrame, marks: CommitMetadata | None = None
    ) -> DataFrame:
        """Overwrite the table and its commit metadata, and return the stored table."""
        previous = Commit(version=self.latest(table).version)
        self._commit(table, previous, df, [self._write(table, df)], marks)
        return self.read(table)

    def replace_all(self, tables: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
        """Overwrite several tables in parallel, each in its own commit, and return them."""
        stored_dfs = run_in_parallel(
            self.spark, lambda table: self.replace(table, tables[table]), tables
        )
        return dict(zip(tables, stored_dfs))

    def append(
        self, table: str, df: DataFrame, marks: CommitMetadata | None = None
    ) -> None:
        """Append rows to the table, unless its commit metadata already includes the given ``marks``."""
        if marks and self.has(table, marks):
            return
        previous = self.latest(table)
        self._commit(
            table, previous, df, [*previous.folders, self._write(table, df)], marks
        )

    def upsert(
        self,
        table: str,
        df: DataFrame,
        keys_df: DataFrame,
        marks: CommitMetadata | None = None,
    ) -> None:
        """Replace the rows matching ``keys_df`` with ``df``, deleting keys that have no rows in ``df``.

        Rows with unlisted keys are inserted, so new keys may be omitted from ``keys_df``. The upsert
        is idempotent if no keys are omitted. Do not mix upserts and appends on the same table.

        Args:
            keys_df: Key values to replace, using a subset of the table's columns. Matching is null-safe.
        """
        previous = self.latest(table)
        if previous.version == 0:
            self.replace(table, df, marks)
            return
        if len(previous.patches) >= MAX_PATCHES or previous.patch_keys not in (
            [],
            keys_df.columns,
        ):
            self.compact(table)
            previous = self.latest(table)
        patch_df = union_all(
            [df, keys_df.distinct().withColumn("_is_key", F.lit(True))]
        )
        numbered_patch_df = patch_df.withColumn(
            "_patch", F.lit(len(previous.patches) + 1)
        )
        patches = [*previous.patches, self._write(table, numbered_patch_df)]
        stored_keys_df = self._scan(
            table, patch_df.schema.jsonValue(), patches[-1:]
        ).filter("_is_key")
        key_counts = [*previous.key_counts, stored_keys_df.count()]
        patched_commit = replace(
            previous, patches=patches, patch_keys=keys_df.columns, key_counts=key_counts
        )
        self._commit(table, patched_commit, df, previous.folders, marks)

    def compact(self, table: str) -> None:
        """Rewrite a table with its patches merged, preserving rows, partitioning and commit metadata."""
        commit, df = self.latest(table), self.read(table)
        if commit.day:
            self.replace_months(table, df, commit.day, marks=commit.marks)
        else:
            self.replace(table, df, commit.marks)

    def replace_months(
        self,
        table: str,
        df: DataFrame,
        date_col: str,
        months: Collection[str] | None = None,
        marks: CommitMetadata | None = None,
        *,
        gather: bool = True,
    ) -> None:
        """Overwrite the given month partitions (all by default), leaving the others untouched.

        Args:
            df: The complete new contents of those partitions.
            date_col: The date column that determines a row's month. Nulls go to ``UNDATED_PARTITION``.
            gather: Shuffle the rows by month. Otherwise each task writes one file per month it holds.
        """
        previous = self.latest(table)
        if months is None:
            previous = Commit(version=previous.version)
        retained_folders = [
            folder
            for folder in previous.folders
            if _parse_partition_month(folder) not in months
        ]
        # Rebalancing coalesces a small month into one file and splits a large one across tasks.
        partitioned_df = df.withColumn("month", month_partition_expr(date_col))
        if gather:
            partitioned_df = partitioned_df.hint("rebalance", "month")
        folder = self._write(table, partitioned_df, partition_by="month")
        new_folders = [
            f"{folder}/{name}"
            for name in self._folder.matches(f"{table}/{folder}/month=*")
        ]
        self._commit(
            table,
            replace(previous, day=date_col),
            df,
            retained_folders + new_folders,
            marks,
        )

    def superseded_folders(self, table: str) -> list[str]:
        """List data folders not referenced by the latest version, including any still being written."""
        commit = self.latest(table)
        active_folders = commit.folders + commit.patches
        partition_roots = {
            folder.partition("/")[0] for folder in active_folders if "/" in folder
        }
        folders = []
        for name in self._folder.matches(f"{table}/data-*"):
            if name in partition_roots:
                folders += [
                    f"{name}/{m}"
                    for m in self._folder.matches(f"{table}/{name}/month=*")
                ]
            else:
                folders.append(name)
        return [
            f"{self.root}/{table}/{folder}"
            for folder in folders
            if folder not in active_folders
        ]

    def _load(self, table: str, version: int) -> Commit:
        return Commit(
            **json.loads(self._folder.read_text(_commit_file(table, version)))
        )

    def _scan(
        self, table: str, schema: dict, folders: list[str], **extra_columns: str
    ) -> DataFrame:
        read_schema = StructType.fromJson(schema)
        for name, dtype in extra_columns.items():
            read_schema.add(name, dtype)
        paths = [f"{self.root}/{table}/{folder}" for folder in folders]
        return self.spark.read.schema(read_schema).parquet(*paths)

    def _patched(self, table: str, commit: Commit, base_df: DataFrame) -> DataFrame:
        """Merge the commit's patches into ``base_df``, dropping rows superseded by a later patch."""
        patches_df = self._scan(
            table, commit.schema, commit.patches, _is_key="boolean", _patch="integer"
        )
        keys_df = patches_df.filter("_is_key").selectExpr(
            *commit.patch_keys, "_patch AS _replaced_in"
        )
        has_key_counts = len(commit.key_counts) == len(commit.patches)
        keys_df = with_join_hint(
            keys_df, sum(commit.key_counts) if has_key_counts else None
        )
        combined_df = union_all(
            [
                base_df.withColumn("_patch", F.lit(0)),
                patches_df.filter("_is_key IS NULL"),
            ]
        )
        is_older = "_patch < _replaced_in"
        current_df = join_table(
            combined_df,
            keys_df,
            commit.patch_keys,
            "anti",
            nulls_match=True,
            where=is_older,
        )
        return current_df.drop("_is_key", "_patch")

    def _write(self, table: str, df: DataFrame, partition_by: str | None = None) -> str:
        folder = f"data-{uuid.uuid4().hex}"
        path = f"{self.root}/{table}/{folder}"
        df.write.parquet(path, partitionBy=partition_by, compression="zstd")
        return folder

    def _commit(
        self,
        table: str,
        previous: Commit,
        df: DataFrame,
        folders: list[str],
        marks: CommitMetadata | None,
    ) -> None:
        version = previous.version + 1
        merged_metadata = {**previous.marks, **(marks or {})}
        schema = df.schema.jsonValue()
        commit = replace(
            previous,
            version=version,
            schema=schema,
            folders=folders,
            marks=merged_metadata,
        )
        self._folder.create_text(
            _commit_file(table, version), json.dumps(asdict(commit))
        )


def month_partition_expr(date_col: str) -> Column:
    """Return the expression that computes a row's month partition."""
    return F.coalesce(year_month(date_col), F.lit(UNDATED_PARTITION))


def _commit_file(table: str, version: int) -> str:
    return f"{table}/_commits/{version:010}.json"


def _parse_partition_month(folder: str) -> str:
    _, separator, month = folder.partition("/month=")
    if not separator:
        raise ValueError(
            "The table was written whole, so it cannot be read or changed by month."
        )
    return month
