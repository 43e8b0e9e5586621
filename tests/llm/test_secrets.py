"""Test that secret scanning flags known patterns and random keys, but not hashes or identifiers."""

import random
import re
import string

import pytest

from shelflift.llm.queries import secret_findings
from shelflift.llm.secrets import scan_secrets
from tests.llm.documents import generate_text, sha256, table

# All credentials in this file are synthetic test data.
RANDOM_KEY = "q7Zk2VxJ9mWb4RtY8nLc3HfD"
NON_SECRETS = [
    "AbstractSingletonProxyFactoryBean2",
    "get_user_by_id_or_fail_v_2",
    "convertUtf8ToBase64String",
    "src/main/java/org/example/App",
    "Donaudampfschifffahrtsgesellschaft",
    "123e4567-e89b-12d3-a456-426614174000",
    "01ARZ3NDEKTSV4RRFFQ69G5FAV",
    "D41D8CD98F00B204E9800998ECF8427E",
    "sha256-47DEQpj8HBSa+/TImW+5JCeuQeRkm5NMpJWZG3hSuFU=",
    "-" * 60,
    "DONAUDAMPFSCHIFFFAHRTSGESELLSCHAFT",
    "lentokonesuihkuturbiinimoottori",
    "GATTACACGTCGATCGGCTAGCTTACGCGTA",
    "x9" * 15,
    "docs/releases/123e4567-e89b-12d3-a456-426614174000/notes",
]
FRAGMENTS = [
    "token",
    "API_KEY",
    "paſſword",
    "to\u212aen",
    "=",
    ":",
    " ",
    '"',
    "AKIA",
    "ABCDEFGH",
    "0123abcd",
    "ab",
    "😀",
]


def scan_texts(spark, texts):
    rows = scan_secrets(
        table(spark, enumerate(texts), extra=["secrets", "spans"])
    ).collect()
    return sorted(rows, key=lambda row: row.doc_id)


def reference_base_spans(text):
    assignment_pattern = r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""
    spans = [
        ("assign", *match.span())
        for match in re.finditer(assignment_pattern, text)
        if len(match[2]) >= 6
    ]
    for kind, pattern, min_length in (
        ("access", "AKIA[A-Z0-9]+", 20),
        ("hex", "[0-9a-f]+", 24),
    ):
        spans += [
            (kind, *match.span())
            for match in re.finditer(pattern, text)
            if len(match[0]) >= min_length
        ]
    return sorted(spans, key=lambda span: span[1])


def test_known_secret_formats_match_reference_regexes(spark):
    rng = random.Random(0)
    texts = ["".join(rng.choices(FRAGMENTS, k=400)) for _ in range(200)]
    actual = [
        [span for span in row.secrets if span.kind != "random"]
        for row in scan_texts(spark, texts)
    ]
    assert actual == list(map(reference_base_spans, texts))
    assert {span.kind for spans in actual for span in spans} == {
        "assign",
        "access",
        "hex",
    }


@pytest.mark.parametrize(
    "alphabet", [string.ascii_letters + "+/", string.ascii_lowercase]
)
def test_detects_random_strings_by_tokenization(spark, alphabet):
    rng = random.Random(1)
    keys = ["".join(rng.choices(alphabet + string.digits, k=32)) for _ in range(300)]
    rows = scan_texts(spark, [f"Use {key} here." for key in keys])
    assert sum(row.secrets == [("random", 4, 36)] for row in rows) >= 0.9 * len(keys)


@pytest.mark.parametrize("alphabet", [string.ascii_lowercase, string.ascii_uppercase])
def test_detects_random_single_case_letter_strings(spark, alphabet):
    rng = random.Random(2)
    rows = scan_texts(spark, ["".join(rng.choices(alphabet, k=24)) for _ in range(300)])
    assert sum(row.secrets == [("random", 0, 24)] for row in rows) >= 0.85 * len(rows)


def test_redacts_keys_embedded_in_paths_and_identifiers(spark):
    templates = [
        "😀 https://hooks.example.com/services/incoming/notifications/production/{}/status",
        "international_production_environment_configuration_authentication_{}",
        "international/" * 4 + "123e4567-e89b-12d3-a456-426614174000/production/{}",
    ]
    rows = scan_texts(spark, [template.format(RANDOM_KEY) for template in templates])
    assert [row.redacted_text for row in rows] == [
        template.format("[SECRET]") for template in templates
    ]


def test_ignores_hashes_identifiers_and_prose(spark):
    rows = scan_texts(spark, [*NON_SECRETS, generate_text(0, 500)])
    assert [
        row.text for row in rows if row.secrets or row.redacted_text != row.text
    ] == []


def test_redaction_handles_edge_cases(spark):
    long_text = "x" * 300_000
    texts = [
        None,
        "",
        f"😀 {RANDOM_KEY}!",
        f"😀 {RANDOM_KEY}!",
        f"{long_text} token={'ab' * 12}",
    ]
    rows = scan_texts(spark, texts)
    assert [row.redacted_text for row in rows] == [
        "",
        "",
        *["😀 [SECRET]!"] * 2,
        f"{long_text} [SECRET]",
    ]
    assert (rows[2].secrets, rows[2].spans) == ([("random", 2, 26)], "mine")
    assert scan_secrets(table(spark, [(None, None)])).first().secrets == []
    assert scan_texts(spark, []) == []


def test_report_hashes_and_counts_known_format_spans(spark, sample_dir):
    docs_df = spark.read.parquet(f"{sample_dir}/documents.parquet")
    for row in secret_findings(spark, sample_dir).join(docs_df, "doc_id").collect():
        spans = reference_base_spans(row.text)
        assert row.base_sha256 == sha256(
            ",".join(":".join(map(str, span)) for span in spans)
        )
        assert row.n_assign + row.n_access + row.n_hex == len(spans)
