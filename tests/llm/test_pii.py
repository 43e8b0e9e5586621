"""Test PII detection and revealing-term detection against regex and count-based references."""

import math
import random
import re
from collections import Counter

import pytest

from shelflift.llm.pii import sanitise
from shelflift.llm.queries import personal_data_findings
from tests.llm.documents import NO_BROADCASTS, generate_text, sha256, table

# All names, addresses and numbers in this file are synthetic test data.
FRAGMENTS = [
    "a",
    "@b.c",
    ".",
    "1.",
    "25.",
    "256",
    "007",
    "-",
    " ",
    "+1",
    "(",
    "_",
    "4111 1111",
    "11111111",
    "😀",
]
DOCS = [
    *[(n, f"the {generate_text(n, 20, 60)}") for n in range(200)],
    *[
        (300 + n, f"😀 Quill of Elmwick: the jq@example.org {generate_text(n, 9, 60)}")
        for n in range(4)
    ],
    (310, "Elmwick is a village"),
    *[(320 + n, "Copied often, Brack 10.0.0.1") for n in range(5)],
    *[
        (330, f"Box 77 x@example.org y@example.org {generate_text(n, 2, 60)}")
        for n in (1, 2, 3, 3)
    ],
    (None, "Call +4111 1111 1111 1111 or +44 (20) 7946-0000."),
    (340, "+1 10.20.30.40"),
    (341, None),
    (342, ""),
    (343, f"{'a' * 200_000} {'7' * 200_000} {'b.' * 50_000} end@example.org"),
]


def reference_entities(text):
    def extract_digits(value):
        return [int(digit) for digit in re.findall("[0-9]", value)]

    def is_valid_card(value):
        luhn_sum = sum(
            sum(divmod(d * (1 + n % 2), 10))
            for n, d in enumerate(extract_digits(value)[::-1])
        )
        return 16 <= len(extract_digits(value)) <= 19 and luhn_sum % 10 == 0

    detectors = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
        "ip": (
            r"[0-9]+(\.[0-9]+){3}",
            lambda value: max(map(int, value.split("."))) <= 255,
        ),
        "card": (r"[0-9]([ -]?[0-9])+", is_valid_card),
        "phone": (
            r"\+[0-9][ ().0-9-]+[0-9]",
            lambda value: 8 <= len(extract_digits(value)) <= 15,
        ),
    }
    return [
        (kind, *match.span())
        for kind, (pattern, is_valid) in detectors.items()
        for match in re.finditer(pattern, text)
        if is_valid(match[0])
    ]


def reference_revealing_terms(texts, threshold):
    terms = [set(re.findall(r"[^\W_]+", text.lower())) for text in texts]
    entities = [
        {text[start:end] for _, start, end in reference_entities(text)}
        for text in texts
    ]

    def reveals_entity(term, entity):
        matching_texts = [
            text
            for text, doc_terms, doc_entities in zip(texts, terms, entities)
            if term in doc_terms and entity in doc_entities
        ]
        p_entity = sum(entity in doc_entities for doc_entities in entities) / len(texts)
        p_entity_given_term = len(matching_texts) / sum(
            term in doc_terms for doc_terms in terms
        )
        return len(set(matching_texts)) >= 3 and math.log(
            p_entity_given_term / p_entity
        ) >= -threshold * math.log(p_entity)

    return [
        {
            term
            for term in doc_terms & set(text.split())
            if any(reveals_entity(term, entity) for entity in doc_entities)
        }
        for text, doc_terms, doc_entities in zip(texts, terms, entities)
    ]


@pytest.fixture(scope="module")
def sanitised(spark):
    rows = sanitise(table(spark, DOCS, extra=["key", "finding", "pii_spans"])).collect()
    assert Counter((row.doc_id, row.text, row.key) for row in rows) == Counter(
        (*doc, "mine") for doc in DOCS
    )
    return {row.doc_id: row for row in rows}


def test_removes_identifying_name_and_generalises_correlated_place(sanitised):
    assert sanitised[300].pii_spans == [
        ("email", 24, 38),
        ("generalised", 11, 18),
        ("removed", 2, 7),
        ("removed", 8, 10),
    ]
    assert (
        sanitised[300].sanitised_text
        == f"😀   [NAME]: the [EMAIL] {generate_text(0, 9, 60)}"
    )
    assert sanitised[330].sanitised_text.startswith("  [EMAIL] [EMAIL] ")


def test_duplicate_texts_do_not_make_a_term_revealing(sanitised):
    assert sanitised[320].sanitised_text == "Copied often, Brack [IP]"


def test_documents_without_entities_are_not_redacted(sanitised):
    for doc_id in (*range(200), 310, 341, 342):
        row = sanitised[doc_id]
        assert (row.pii_spans, row.sanitised_text) == ([], row.text or "")


def test_handles_overlapping_entities_and_long_character_runs(sanitised):
    assert sanitised[None].sanitised_text == "Call +[CARD] or [PHONE]."
    assert sanitised[340].pii_spans == [("ip", 3, 14), ("phone", 0, 14)]
    assert sanitised[340].sanitised_text == "[PHONE]"
    assert sanitised[343].sanitised_text == sanitised[343].text.replace(
        "end@example.org", "[EMAIL]"
    )


def test_spans_match_reference_without_broadcast_joins(spark, configure):
    configure(NO_BROADCASTS)
    rng = random.Random(2)
    texts = ["".join(rng.choices(FRAGMENTS, k=rng.randrange(40))) for _ in range(1500)]
    prose_start = len(texts)
    texts += [f"{generate_text(n, 30, 300)} 9.9.9.{n % 6}" for n in range(90)]
    rows = (
        sanitise(table(spark, enumerate(texts)), generalise_from=0.83)
        .orderBy("doc_id")
        .collect()
    )

    is_term = {"generalised", "removed"}.__contains__
    entities = [
        [span for span in row.pii_spans if not is_term(span.kind)] for row in rows
    ]
    assert entities == list(map(reference_entities, texts))
    assert {span.kind for spans in entities for span in spans} == {
        "email",
        "ip",
        "card",
        "phone",
    }
    terms = [
        {row.text[start:end] for kind, start, end in row.pii_spans if is_term(kind)}
        for row in rows
    ]
    assert terms[prose_start:] == reference_revealing_terms(texts, 0.83)[prose_start:]
    assert any(terms[prose_start:])


def test_handles_empty_input(spark):
    assert sanitise(table(spark, [])).isEmpty()


def test_report_hashes_and_counts_entity_spans(spark, sample_dir):
    docs_df = spark.read.parquet(f"{sample_dir}/documents.parquet")
    for row in (
        personal_data_findings(spark, sample_dir).join(docs_df, "doc_id").collect()
    ):
        spans = reference_entities(row.text)
        assert row.base_sha256 == sha256(
            ",".join(":".join(map(str, span)) for span in spans)
        )
        assert row.n_email + row.n_ip + row.n_card + row.n_phone == len(spans)
