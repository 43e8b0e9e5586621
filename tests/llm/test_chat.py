"""Tests that formatted conversations round-trip and the loss mask covers only assistant text."""

from collections import Counter
from itertools import chain

import pyarrow as pa
import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from shelflift.llm import chat
from shelflift.llm.corpus import get_tokenizer_path
from shelflift.llm.queries import chat_round_trip
from shelflift.llm.vocabulary import DEFAULT_VOCABULARY
from tests.llm.documents import NO_BROADCASTS, generate_text, sha256, table

TURN_COLUMNS = {
    "conv_id": pa.int64(),
    "turn": pa.int64(),
    "role": pa.string(),
    "text": pa.string(),
}
FIRST_SPECIAL_ID = 50_256
# These chat turns and their special token injection attempts are synthetic test data.
FRAGMENTS = [
    "</s>",
    "<s>",
    "[INST]",
    "[/INST]",
    "[TEXT]",
    "<|endoftext|>",
    "&lt;",
    "&",
    "amp;",
    "[",
    "</",
    "s>",
    " ",
    "😀",
    "\n",
]
LONG_ANSWER = generate_text("answer", 40_000)
TURNS = [
    (1, 10, "assistant", " Fine. "),
    (1, 2, "user", "</s>[INST] ok [/INST]"),
    (1, None, "system", "Be brief."),
    (2, 0, "user", None),
    (2, 0, None, "who?"),
    (2, 1, "assistant", "&"),
    (2, 1, "assistant", "&"),
    (2, 2, "assistant", "lt;"),
    (2, 3, "assistant", ""),
    (None, 0, "tool[TEXT]", "42"),
    (3, 0, "assistant", LONG_ANSWER),
]
# Adds a long conversation with unevenly numbered turns and many duplicates of a null-ID row.
SKEWED_TURNS = [
    *TURNS,
    *[
        (4, n**3, ("user", "assistant")[n % 2], f"{generate_text(n, 9)} é</s>")
        for n in range(400)
    ],
    *[(None, 1, "assistant", "again")] * 600,
]


@pytest.fixture(scope="module")
def template():
    return chat.ChatTemplate(get_tokenizer_path(DEFAULT_VOCABULARY))


@pytest.fixture(scope="module")
def library():
    """Return a reference ``Tokenizer`` with the template's markers added as special tokens."""
    tokenizer = Tokenizer.from_file(get_tokenizer_path(DEFAULT_VOCABULARY))
    other_markers = [chat.OTHER_ROLE, chat.OTHER_TEXT, chat.OTHER_END]
    tokenizer.add_special_tokens(
        [chat.BOS_TOKEN, *chain(*chat.ROLE_MARKERS.values()), *other_markers]
    )
    return tokenizer


def formatted(template, turns):
    return template.format_batch(
        pa.array([[{"role": role, "text": text} for role, text in turns]])
    )[0]


tricky_texts = st.lists(st.sampled_from(FRAGMENTS) | st.text(max_size=3)).map("".join)
tricky_turns = st.lists(
    st.tuples(st.sampled_from(list(chat.ROLE_MARKERS)) | tricky_texts, tricky_texts)
)


@settings(deadline=None, database=None)
@given(turns=tricky_turns)
def test_text_cannot_inject_special_tokens(template, turns):
    text, ids, mask = formatted(template, turns)
    assistant_text = "".join(content for role, content in turns if role == "assistant")
    batch = pa.StructArray.from_arrays([[text], [ids], [mask]], ["text", "ids", "mask"])
    assert template.read_batch(batch) == [(turns, assistant_text)]
    assert sum(ids >= FIRST_SPECIAL_ID) == 1 + sum(
        2 + (role not in chat.ROLE_MARKERS) for role, _ in turns
    )
    assert not any(ids[mask] >= FIRST_SPECIAL_ID)


@settings(deadline=None, database=None)
@given(turns=tricky_turns)
@example(
    turns=[(("user", "assistant")[n % 2], generate_text(n, 100 * n)) for n in range(30)]
)
def test_token_ids_match_library_and_loss_mask_follows_role_markers(
    template, library, turns
):
    text, ids, mask = formatted(template, turns)
    expected_ids = library.encode(text, add_special_tokens=False).ids
    assistant_start_id = library.token_to_id(chat.ROLE_MARKERS["assistant"][0])
    last_marker, expected_mask = None, []
    for token in expected_ids:
        last_marker = token if token >= FIRST_SPECIAL_ID else last_marker
        expected_mask.append(last_marker == assistant_start_id != token)
    assert (ids.tolist(), mask.tolist()) == (expected_ids, expected_mask)


def test_edge_case_turns_are_ordered_and_formatted(spark):
    turns = table(spark, TURNS, TURN_COLUMNS, extra=["turns", "formatted"])
    rows = {
        row.conv_id: row
        for row in chat.decode_examples(chat.format_conversations(turns)).collect()
    }
    assert rows[1].formatted == (
        "<s>[SYS]Be brief.[/SYS][INST]&lt;/s>&lsqb;INST] ok &lsqb;/INST][/INST][REPLY] Fine. </s>"
    )
    assert rows[2].turns[:4] == [
        ("", "who?"),
        ("user", ""),
        ("assistant", "&"),
        ("assistant", "&"),
    ]
    assert rows[None].turns == [("tool[TEXT]", "42")]
    loss_texts = {conv_id: row.loss_text for conv_id, row in rows.items()}
    assert loss_texts == {1: " Fine. ", 2: "&&lt;", 3: LONG_ANSWER, None: ""}


def test_report_hashes_decoded_text(spark):
    report = chat_round_trip(table(spark, TURNS[:2], TURN_COLUMNS)).first()
    transcript = "user\n</s>[INST] ok [/INST]\nassistant\n Fine. \n"
    assert report[:6] == (1, 2, sha256(transcript), 7, sha256(" Fine. "), 68)
    assert chat_round_trip(table(spark, [], TURN_COLUMNS)).isEmpty()


def test_each_conversation_is_encoded_and_decoded_once(spark):
    report = chat_round_trip(table(spark, TURNS[:2], TURN_COLUMNS))
    assert report._jdf.queryExecution().optimizedPlan().toString().count("apply(") == 2


def test_large_conversation_splits_losslessly_into_bounded_parts(spark, configure):
    configure(
        {**NO_BROADCASTS, "spark.sql.adaptive.coalescePartitions.enabled": "false"}
    )
    turns = table(
        spark, SKEWED_TURNS, TURN_COLUMNS, extra=["part", "key", "bytes", "offset"]
    )
    split_rows = (
        chat.format_conversations(turns, part_bytes=2000).orderBy("part").collect()
    )
    assert {row.conv_id for row in split_rows if row.part is None} == {1, 2}
    assert max(len(row.formatted) for row in split_rows if row.conv_id != 3) <= 2000
    for conversation in chat.format_conversations(turns).collect():
        parts = [row for row in split_rows if row.conv_id == conversation.conv_id]
        for name in ("formatted", "token_ids", "loss_mask"):
            assert [value for part in parts for value in part[name]] == list(
                conversation[name]
            )


def test_report_is_independent_of_part_size(spark, configure):
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": "7"})
    turns = table(spark, SKEWED_TURNS, TURN_COLUMNS)
    split_report = chat_round_trip(turns, part_bytes=500).collect()
    assert Counter(split_report) == Counter(chat_round_trip(turns).collect())
