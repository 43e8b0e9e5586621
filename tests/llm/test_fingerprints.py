"""Tests that sketch peeling recovers the exact paragraph set difference between two documents."""

import random

import pyarrow as pa
import pytest
import xxhash

from shelflift.llm.fingerprints import (
    DEFAULT_SKETCH_WIDTH,
    compare_fingerprints,
    compare_versions,
    fingerprint_documents,
)
from tests.llm.documents import table

PAIR_COLUMNS = {"old": pa.string(), "new": pa.string()}


def make_paragraphs(numbers):
    return "\n".join(f"Paragraph {number}." for number in numbers)


def generate_random_pairs():
    rng = random.Random(5)
    for _ in range(150):
        yield tuple(
            make_paragraphs(rng.sample(range(80), rng.randrange(60))) for _ in range(2)
        )


PAIRS = [
    (None, ""),
    (None, "text"),
    (" a\r\n\n\nb\na", "b\na"),
    ("a\nb\nc", "a\nb\nd"),
    ("a\nb\nc", "a\nb\nd"),
    (make_paragraphs(range(20_000)), make_paragraphs(range(2, 20_003))),
    (make_paragraphs(range(3000)), make_paragraphs(range(2000, 6000))),
    *generate_random_pairs(),
]


def reference_diff(old, new):
    def hash_paragraphs(text):
        lines = {line.strip() for line in (text or "").split("\n")} - {""}
        return {
            int.from_bytes(xxhash.xxh64_digest(line.encode(), 42), signed=True)
            for line in lines
        }

    before = hash_paragraphs(old)
    after = hash_paragraphs(new)
    jaccard = len(before & after) / len(before | after) if before | after else 1.0
    return sorted(before - after), sorted(after - before), pytest.approx(jaccard)


@pytest.fixture(scope="module")
def compared(spark):
    pairs = table(spark, PAIRS, PAIR_COLUMNS, extra=["comparison", "work"])
    return (
        compare_versions(pairs, "old", "new")
        .select("old", "new", "work", "comparison.*")
        .toArrow()
    )


def test_differences_of_any_size_are_recovered(compared):
    assert len(compared) == len(PAIRS)
    for row in compared.to_pylist():
        expected = reference_diff(row["old"], row["new"])
        assert (row["removed"], row["added"], row["likeness"]) == expected
        assert (row["old_fingerprint"] == row["new_fingerprint"]) == (
            row["likeness"] == 1
        )


def test_sketch_width_scales_with_diff_size_not_text_size(compared):
    widths = {(row["old"], row["new"]): row["width"] for row in compared.to_pylist()}
    assert (widths[PAIRS[5]], widths[PAIRS[6]]) == (DEFAULT_SKETCH_WIDTH, 4096)


def test_stored_fingerprints_recover_small_diffs_and_return_null_for_large_diffs(
    spark, compared
):
    stored_df = spark.createDataFrame(compared)
    rows = compare_fingerprints(
        stored_df, "old_fingerprint", "new_fingerprint"
    ).collect()
    for row in rows:
        expected = (
            reference_diff(row.old, row.new)
            if row.width == DEFAULT_SKETCH_WIDTH
            else (None, None, None)
        )
        assert (row.removed, row.added, row.likeness, row.work) == (*expected, "mine")


def test_standalone_fingerprint_matches_pairwise_fingerprint(spark, compared):
    expected = dict(
        zip(compared["old"].to_pylist(), compared["old_fingerprint"].to_pylist())
    )
    docs = table(spark, [(None, text) for text in expected], extra=["fingerprint"])
    assert {
        row.text: row.fingerprint for row in fingerprint_documents(docs).collect()
    } == expected


def test_empty_table(spark):
    assert compare_versions(table(spark, [], PAIR_COLUMNS), "old", "new").isEmpty()
