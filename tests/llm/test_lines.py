"""Tests that perfect-hash line deduplication matches a count-based reference implementation."""

from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest

from shelflift.llm.lines import build_line_index, dedupe_lines, drop_repeated_lines
from shelflift.llm.perfect_hash import PerfectHash
from shelflift.llm.queries import REPEATED_LINES_SQL, repeated_lines
from tests.llm.documents import (
    DOCUMENT_COLUMNS,
    NO_BROADCASTS,
    generate_text,
    run_reference_sql,
    table,
)

NOTICE = "All rights reserved by the made-up company."
DOCS = [
    *[
        (n, f"{NOTICE}\n{'é' * 39}\n{generate_text(n % 9, 12)}\n{'é' * 40}\n")
        for n in range(40)
    ],
    (90, f"{NOTICE}\nkept twice\n{NOTICE}"),
    (-5, f"\t{NOTICE.upper()} \r\n{'É' * 40}\n{NOTICE}"),
    (None, NOTICE),
    *[(60, generate_text("one document in six rows", 12))] * 6,
    (61, None),
    (62, ""),
    (63, "\n".join(generate_text(n, 12) for n in range(8000))),
]


def reference_line_dedup():
    def normalize(line):
        return line.encode().strip().lower().decode()

    doc_ids_by_line = defaultdict(set)
    for doc_id, text in DOCS:
        for line in (text or "").split("\n"):
            doc_ids_by_line[normalize(line)].add(doc_id)
    canonical_doc_ids = {
        key: max(ids - {None})
        for key, ids in doc_ids_by_line.items()
        if len(key) >= 40 and len(ids) >= 5
    }
    for doc_id, text in DOCS:
        lines = (text or "").split("\n")
        retained_lines = [
            line
            for line in lines
            if canonical_doc_ids.get(normalize(line), doc_id) == doc_id
        ]
        yield doc_id, len(lines), len(lines) - len(retained_lines), "\n".join(
            retained_lines
        )


@pytest.mark.parametrize("size", [1, 2, 63, 50_000])
def test_hash_is_minimal_perfect_and_compact(size):
    keys = np.random.default_rng(size).integers(-(2**63), 2**63, (size, 2))
    keys[: size // 2, 0] = 7
    perfect_hash = PerfectHash.build(keys)
    assert sorted(perfect_hash.slots(keys)) == list(range(size))
    assert 8 * len(perfect_hash.bits) <= 4 * size + 256


@pytest.mark.parametrize(
    "settings", [{}, NO_BROADCASTS], ids=["index_travels", "probes_travel"]
)
def test_deduplication_matches_reference_on_edge_cases(spark, configure, settings):
    configure(settings)
    docs = table(spark, DOCS, extra=["dropped_lines", "key", "line", "finding"])
    rows = dedupe_lines(
        docs, index=build_line_index(docs, lines_per_task=500)
    ).collect()
    actual = [
        (row.doc_id, row.n_lines, len(row.dropped_lines), row.kept_text) for row in rows
    ]
    assert Counter(actual) == Counter(reference_line_dedup())
    assert {(row.key, row.line, row.finding) for row in rows} == {("mine",) * 3}


def test_drop_repeated_lines_updates_n_chars(spark):
    rows = [*[(n, f"Own.\n{NOTICE}", 48) for n in range(5)], (9, None, None)]
    docs = table(
        spark, rows, DOCUMENT_COLUMNS | {"n_chars": pa.int64()}, extra=["work"]
    )
    expected = [*[(n, "Own.", 4) for n in range(4)], *rows[4:]]
    assert sorted(drop_repeated_lines(docs).collect()) == [
        (*row, "mine") for row in expected
    ]


def test_empty_table(spark):
    assert dedupe_lines(table(spark, [])).isEmpty()


def test_report_matches_reference_sql(spark, sample_dir):
    expected = run_reference_sql(REPEATED_LINES_SQL, sample_dir)
    assert any(row[2] for row in expected)
    assert Counter(map(tuple, repeated_lines(spark, sample_dir).collect())) == Counter(
        expected
    )
