"""Check that table writes are atomic, preserve version history and never delete files."""

from datetime import date, timedelta
from pathlib import Path
from unittest.mock import Mock

import pytest
from pyspark.sql import functions as F

from shelflift.incremental.months import append_by_month
from shelflift.session import list_expired_run_folders, get_shared_folder
from shelflift.sources.files import Folder
from shelflift.sources.store import MissingTableError, TableStore
from tests.compare import values
from tests.inputs import table

JAN_1 = date(2024, 1, 1)
JAN_2 = date(2024, 1, 2)
FEB_1 = date(2024, 2, 1)


def test_failed_write_leaves_table_unchanged(spark, store):
    store.replace("t", spark.range(2))
    failing_df = spark.range(8).filter(
        F.assert_true(F.col("id") < 7, "made to fail").isNull()
    )
    with pytest.raises(Exception, match="made to fail"):
        store.replace("t", failing_df)
    assert values(store.read("t")) == [(0,), (1,)]


def test_reader_keeps_snapshot_when_table_is_replaced(spark, store):
    snapshot_df = store.replace("t", spark.range(1))
    store.replace("t", snapshot_df.selectExpr("id + 5 AS id"))
    assert values(snapshot_df) == values(store.read("t", version=1)) == [(0,)]
    assert values(store.read("t")) == [(5,)]


def test_append_with_batch_marker_is_idempotent(spark, store):
    for batch_id in ("1", "1", "2"):
        store.append("t", spark.range(1), {"batch": batch_id})
    assert store.read("t").count() == 2


def test_replace_months_preserves_other_partitions(spark, store):
    initial_df = table(
        spark, "day date, n int", [(JAN_1, 1), (JAN_2, 2), (FEB_1, 3), (None, 4)]
    )
    store.replace_months("t", initial_df, "day")
    february_files = store.read("t", ["2024-02"]).inputFiles()

    updated_df = table(spark, "day date, n int", [(JAN_1, 9), (JAN_2, 2)])
    store.replace_months("t", updated_df, "day", ["2024-01", "undated"])

    assert values(store.read("t")) == [(JAN_1, 9), (JAN_2, 2), (FEB_1, 3)]
    assert store.read("t", ["2024-02"]).inputFiles() == february_files
    superseded = [Path(folder) for folder in store.superseded_folders("t")]
    assert [folder.name for folder in superseded] == ["month=2024-01", "month=undated"]
    assert all(folder.exists() for folder in superseded)


def test_append_by_month_compacts_fragmented_partition(spark, store, monkeypatch):
    monkeypatch.setattr("shelflift.incremental.months.MAX_PIECES", 2)
    rows = [(JAN_1, 0), (JAN_2, 1), (FEB_1, 2)]
    for row in [*rows, rows[-1]]:
        append_by_month(
            store,
            "t",
            table(spark, "day date, n int", [row]),
            "day",
            {"n": str(row[1])},
        )
    assert values(store.read("t")) == rows
    assert store.latest("t").months == ["2024-01", "2024-02"]


def test_upsert_replaces_and_deletes_by_key_and_compacts_patches(
    spark, store, monkeypatch
):
    def upsert(rows, *keys):
        store.upsert(
            "t",
            table(spark, "day date, n int", rows),
            table(spark, "day date", zip(keys)),
        )

    monkeypatch.setattr("shelflift.sources.store.MAX_PATCHES", 2)
    initial_df = table(
        spark, "day date, n int", [(JAN_1, 1), (JAN_1, 1), (JAN_2, 2), (None, 4)]
    )
    store.replace_months("t", initial_df, "day", marks={"note": "kept"})
    upsert([(JAN_1, 5), (FEB_1, 6)], JAN_1, FEB_1, None)
    upsert([(JAN_1, 7), (JAN_1, 7)], JAN_1)
    assert values(store.read("t")) == [(JAN_1, 7), (JAN_1, 7), (JAN_2, 2), (FEB_1, 6)]
    assert values(store.read("t", ["2024-02"])) == [(FEB_1, 6)]
    assert store.superseded_folders("t") == []

    upsert([], JAN_1)
    assert values(store.read("t")) == [(JAN_2, 2), (FEB_1, 6)]
    commit = store.latest("t")
    assert (len(commit.patches), len(commit.months), commit.marks) == (
        1,
        2,
        {"note": "kept"},
    )


def test_run_folders_past_retention_are_listed_as_expired(spark):
    scratch_store = TableStore(spark)
    scratch_store.replace("t", spark.range(1))
    assert scratch_store.root not in list_expired_run_folders(spark, timedelta(hours=1))
    assert scratch_store.root in list_expired_run_folders(spark, timedelta(hours=-1))


def test_empty_table_preserves_schema(spark, store):
    store.replace_months("t", table(spark, "day date, n int", []), "day")
    assert store.read("t").dtypes == [("day", "date"), ("n", "int")]
    assert store.read("t").count() == 0


def test_reading_missing_table_raises(store):
    with pytest.raises(MissingTableError, match="nothing"):
        store.read("nothing")


def test_commit_file_is_never_overwritten(spark, tmp_path):
    folder = Folder(spark, str(tmp_path))
    folder.create_text("commit", "first")
    with pytest.raises(FileExistsError):
        folder.create_text("commit", "second")
    assert folder.read_text("commit") == "first"


def test_store_root_defaults_to_unique_path_in_shared_folder(spark):
    first_root = TableStore(spark).root
    second_root = TableStore(spark).root
    assert first_root.startswith(spark.conf.get("spark.checkpoint.dir"))
    assert first_root != second_root


def test_checkpoint_dir_is_optional_only_in_local_mode():
    mock_spark = Mock()
    mock_spark.conf.get.return_value = None
    mock_spark.sparkContext.getCheckpointDir.return_value = None
    mock_spark.sparkContext.master = "local[2]"
    assert Path(get_shared_folder(mock_spark)).is_dir()
    mock_spark.sparkContext.master = "yarn"
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(mock_spark)
