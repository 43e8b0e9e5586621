"""Tests that the trie encoder and the decoder match the ``tokenizers`` library."""

import random
import sys

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from shelflift.llm import bpe
from shelflift.llm.corpus import get_tokenizer_path
from shelflift.llm.queries import token_round_trip
from shelflift.llm.vocabulary import DEFAULT_VOCABULARY, read_vocabulary
from tests.llm.documents import generate_text, sha256, table


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(get_tokenizer_path(DEFAULT_VOCABULARY))


@pytest.fixture(scope="module")
def encoder():
    return bpe.TrieEncoder(read_vocabulary(get_tokenizer_path(DEFAULT_VOCABULARY)))


def assert_same_ids(encoder, library, texts):
    expected = [
        encoding.ids
        for encoding in library.encode_batch(texts, add_special_tokens=False)
    ]
    assert [ids.tolist() for ids in encoder(pa.array(texts, pa.string()))] == expected


@settings(deadline=None, database=None)
@given(
    texts=st.lists(st.text() | st.text(" \n\t\x1c\x85'stdalemo.-=!01é😀", max_size=60))
)
def test_token_ids_match_library_for_arbitrary_text(encoder, library, texts):
    assert_same_ids(encoder, library, texts)


def test_repeated_characters_merge_left_to_right(encoder, library):
    assert_same_ids(
        encoder, library, [char * n for char in "a-=.0 \n" for n in range(1, 140)]
    )


def test_concatenated_tokens_are_retokenized(encoder, library):
    rng = random.Random(1)
    concatenated = [
        "".join(library.decode([rng.randrange(50_000)]).strip() for _ in range(4))
        for _ in range(20_000)
    ]
    assert_same_ids(encoder, library, concatenated)


def test_word_boundaries_match_library_across_unicode(encoder, library):
    code_points = [
        *range(0xD800),
        *range(0xE000, 0x34000, 3),
        *range(0x34000, sys.maxunicode, 997),
    ]
    assert_same_ids(
        encoder, library, [f"a{chr(cp)}'s {chr(cp)}1" for cp in code_points]
    )


def test_word_cache_eviction_does_not_change_token_ids(encoder, library, monkeypatch):
    monkeypatch.setattr(bpe, "REMEMBERED_WORD_BYTES", 10)
    for seed in range(3):
        assert_same_ids(encoder, library, [generate_text(seed, 200) + "<|endoftext|>"])


def test_edge_case_rows_round_trip(spark, library):
    texts = [
        None,
        "",
        "a <|endoftext|><|endoftext|> b",
        "ab" * 60_000,
        generate_text(0, 50_000),
        "x",
        "x",
    ]
    docs = table(spark, [(None, text) for text in texts], extra=["token_ids", "a.b"])
    rows = bpe.decode(bpe.encode(docs)).collect()
    assert len(rows) == len(texts)
    for row in rows:
        assert (
            row.token_ids
            == library.encode(row.text or "", add_special_tokens=False).ids
        )
        assert (row.decoded_text, row["a.b"]) == (row.text or "", "mine")
    assert bpe.decode(bpe.encode(table(spark, []))).isEmpty()


def test_decoding_malformed_token_ids_matches_library(spark, library):
    truncated_ids = library.encode("a😀").ids[:-1]
    df = table(
        spark,
        [(truncated_ids,), ([64, None, -1, 99_999, 65],), (None,)],
        {"token_ids": pa.list_(pa.int32())},
    )
    assert {row.decoded_text for row in bpe.decode(df).collect()} == {
        library.decode(truncated_ids),
        "ab",
        "",
    }


def test_rejects_non_byte_level_vocabulary():
    with pytest.raises(ValueError, match="byte-level"):
        read_vocabulary(get_tokenizer_path("word_bpe_49k.json"))


def test_report_encodes_each_document_once(spark, sample_dir, library):
    report = token_round_trip(spark, sample_dir)
    expected = set()
    for doc in pq.read_table(f"{sample_dir}/documents.parquet").to_pylist():
        ids = library.encode(doc["text"], add_special_tokens=False).ids
        expected.add(
            (
                doc["doc_id"],
                len(ids),
                sha256(",".join(map(str, ids))),
                sha256(doc["text"]),
            )
        )
    assert set(map(tuple, report.collect())) == expected
    assert report._jdf.queryExecution().optimizedPlan().toString().count("apply(") == 1
