"""Tests that winnowing finds the same matches as a brute-force comparison of all windows."""

import re
from collections import Counter

import pytest

from shelflift.llm.decontamination import drop_contaminated, flag_contamination
from shelflift.llm.queries import BENCHMARK_OVERLAP_SQL, benchmark_overlap
from tests.llm.documents import (
    BENCHMARK_COLUMNS,
    NO_BROADCASTS,
    generate_text,
    run_reference_sql,
    table,
)

QUESTION = generate_text("question", 14)
ITEMS = [
    (10, QUESTION),
    (9, QUESTION),
    (9, QUESTION),
    (2, "Élan, vital"),
    (3, "solo"),
    (4, "one two three four five six seven"),
    (5, "la " * 12),
    (6, None),
    (7, "?!"),
    (None, "nobody owns this item"),
    # A two-word vocabulary forces repeated k-grams and ties within a window.
    *[(20 + n, generate_text(n, 9 + n, vocabulary=2)) for n in range(6)],
]
DOCS = [
    (1, f"Before. {QUESTION.upper().replace(' ', ' - ')}; after"),
    (2, " ".join(QUESTION.split()[:9]) + " broken " + " ".join(QUESTION.split()[5:])),
    (3, "élan vital"),
    (4, "Élan VITAL solo"),
    (4, "Élan VITAL solo"),
    (4, "same id but clean"),
    (5, "la " * 47 + "end"),
    (6, None),
    (7, ""),
    (None, "one two three four five six seven"),
    (None, "one two three four five six"),
    (8, f"{generate_text(8, 30_000)} nobody owns this item {QUESTION}"),
    *[(20 + n, generate_text(-n, 300, vocabulary=2)) for n in range(1, 25)],
]


def reference_contamination(text):
    def tokenize(raw_text):
        return re.findall(
            r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+",
            (raw_text or "").encode().lower().decode(),
        )

    words = tokenize(text)
    hit_positions = set()
    item_ids = set()
    for item_id, item_text in ITEMS:
        item_words = tokenize(item_text)
        width = min(10, len(item_words))
        windows = {
            tuple(item_words[n : n + width]) for n in range(len(item_words) - width + 1)
        } - {()}
        for start in range(len(words)):
            if tuple(words[start : start + width]) in windows:
                hit_positions.update(range(start, start + width))
                item_ids.add(item_id)
    return len(words), sorted(hit_positions), sorted(item_ids - {None})


@pytest.mark.parametrize("gram, settings", [(5, {}), (2, NO_BROADCASTS)])
def test_finds_all_matching_windows(spark, configure, gram, settings):
    configure(settings)
    docs = table(spark, DOCS, extra=["key", "finding", "hits", "n_hit"])
    rows = flag_contamination(
        docs, table(spark, ITEMS, BENCHMARK_COLUMNS), gram=gram
    ).collect()
    assert Counter((row.doc_id, row.text) for row in rows) == Counter(DOCS)
    for row in rows:
        hit_positions = [
            position for span in row.hit_spans for position in range(*span)
        ]
        assert (row.n_words, hit_positions, row.item_ids) == reference_contamination(
            row.text
        )
        assert (row.n_hit, row.contaminated) == (
            len(hit_positions),
            bool(hit_positions),
        )
        assert row.key == row.finding == row.hits == "mine"


def test_only_contaminated_rows_are_dropped(spark):
    clean_df = drop_contaminated(
        table(spark, DOCS), table(spark, ITEMS, BENCHMARK_COLUMNS)
    )
    expected = [doc for doc in DOCS if not reference_contamination(doc[1])[1]]
    assert Counter(map(tuple, clean_df.collect())) == Counter(expected)


def test_empty_tables(spark):
    empty_benchmark = table(spark, [], BENCHMARK_COLUMNS)
    assert drop_contaminated(table(spark, DOCS), empty_benchmark).count() == len(DOCS)
    assert flag_contamination(table(spark, []), empty_benchmark).isEmpty()


def test_report_matches_reference_sql(spark, sample_dir):
    expected = run_reference_sql(BENCHMARK_OVERLAP_SQL, sample_dir)
    assert any(row[-1] for row in expected)
    assert Counter(
        map(tuple, benchmark_overlap(spark, sample_dir).collect())
    ) == Counter(expected)
