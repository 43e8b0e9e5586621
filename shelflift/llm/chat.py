"""Chat templating for fine-tuning, with a loss mask aligned by byte offsets.

Each conversation is rendered in full and tokenized once. Binary search then matches the byte spans
of the assistant messages against the byte offsets of the tokens.

A conversation too large for one row is split at turn boundaries. No token crosses a marker, so
concatenating the parts reproduces the text, tokens and mask of the full conversation exactly.
"""

import re
from collections.abc import Iterable
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelflift.llm.batches import apply_batch_udf
from shelflift.llm.bpe import Decoder, TrieEncoder
from shelflift.llm.corpus import (
    broadcast_if_small,
    filter_by_keys,
    materialize,
    get_tokenizer_path,
    valid_utf8_text,
)
from shelflift.llm.vocabulary import DEFAULT_VOCABULARY, read_vocabulary

# Chat template markers. Any other role is rendered as [ROLE]name[TEXT]text[/ROLE].
BOS_TOKEN = "<s>"
ROLE_MARKERS = {
    "system": ("[SYS]", "[/SYS]"),
    "user": ("[INST]", "[/INST]"),
    "assistant": ("[REPLY]", "</s>"),
}
OTHER_ROLE = "[ROLE]"
OTHER_TEXT = "[TEXT]"
OTHER_END = "[/ROLE]"
# Special tokens and escape sequences in the input are escaped by replacing their first character.
ESCAPES = {"<": "&lt;", "[": "&lsqb;", "&": "&amp;"}
TRAINED_ROLE = "assistant"

# About a million tokens. A turn's size is its role and text plus a fixed overhead for markers.
PART_BYTES = 4 * 1024 * 1024
TURN_OVERHEAD_BYTES = 16


def format_conversations(
    turns: DataFrame, vocabulary_path: str | None = None, part_bytes: int = PART_BYTES
) -> DataFrame:
    """Return ``conv_id``, ``part``, ``formatted``, ``token_ids`` and ``loss_mask``.

    The mask is true for exactly the tokens of assistant text. Each template marker is a single
    token with an id after the base vocabulary, and cannot be injected through a text or role.

    Turns are ordered by ``turn``, then role and text, with nulls first. A null role or text is
    treated as empty, duplicate rows are kept as repeated turns, and rows with a null id form one
    conversation. Other columns are ignored.

    Args:
        turns: DataFrame with ``conv_id``, ``turn``, ``role`` and ``text`` columns.
        vocabulary_path: Path to a byte-level BPE vocabulary, which encodes any text losslessly.
        part_bytes: Conversations up to this size produce one row with a null ``part``. Larger ones
            are split across tasks into rows of about this size, with ``part`` ascending from 0.
    """
    if part_bytes < 1:
        raise ValueError("part_bytes must be positive.")
    template = ChatTemplate(vocabulary_path or get_tokenizer_path(DEFAULT_VOCABULARY))
    example = apply_batch_udf(
        turns.sparkSession,
        template.format_parts,
        F.struct("turns", "part"),
        "formatted string, token_ids array<int>, loss_mask array<boolean>",
    )
    # Use inline: selecting fields directly would duplicate the UDF in the aggregate for each one.
    return (
        _with_parts(turns, part_bytes)
        .groupBy("conv_id", "part")
        .agg(F.sort_array(F.collect_list("turn")).alias("turns"))
        .select("conv_id", "part", F.inline(F.array(example)))
    )


def decode_examples(
    examples: DataFrame, vocabulary_path: str | None = None
) -> DataFrame:
    """Add ``turns``, parsed from ``formatted``, and ``loss_text``, decoded from loss mask tokens.

    Both are unescaped, so they show the model's input and its training target.
    """
    template = ChatTemplate(vocabulary_path or get_tokenizer_path(DEFAULT_VOCABULARY))
    decoded = apply_batch_udf(
        examples.sparkSession,
        template.read_batch,
        F.struct("formatted", "token_ids", "loss_mask"),
        "turns array<struct<role: string, text: string>>, loss_text string",
    )
    return examples.withColumns(
        {name: decoded[name] for name in ("turns", "loss_text")}
    )


class ChatTemplate:
    """A chat template and a tokenizer with the template's markers added as special tokens."""

    def __init__(self, vocabulary_path: str):
        markers = [marker for pair in ROLE_MARKERS.values() for marker in pair]
        markers = [BOS_TOKEN, *markers, OTHER_ROLE, OTHER_TEXT, OTHER_END]
        vocabulary = read_vocabulary(vocabulary_path).with_added(markers)
        self._encoder = TrieEncoder(vocabulary)
        self._decoder = Decoder(vocabulary)
        self._token_bytes = np.array([len(token) for token in vocabulary.spellings])
        reserved = [*vocabulary.added, *ESCAPES.values()]
        if any(text[0] not in ESCAPES for text in reserved):
            raise ValueError(
                f"Special tokens must start with one of {' '.join(ESCAPES)}."
            )
        escape_patterns = (
            f"{re.escape(text[0])}(?={re.escape(text[1:])})" for text in reserved
        )
        self._to_escape = re.compile("|".join(escape_patterns))
        self._escaped = re.compile(_build_alternation_regex(ESCAPES.values()))
        self._originals = {escape: character for character, escape in ESCAPES.items()}
        self._marker = re.compile(f"({_build_alternation_regex(markers)})")

    def escape(self, text: str) -> str:
        """Escape any special tokens and escape sequences in the text."""
        return self._to_escape.sub(lambda match: ESCAPES[match[0]], text)

    def unescape(self, text: str) -> str:
        """Restore the original text from the output of ``escape``."""
        return self._escaped.sub(lambda match: self._originals[match[0]], text)

    def format_batch(self, conversations: pa.Array) -> list[tuple]:
        """Return the rendered text, token ids and loss mask for each list of turns."""
        rendered = [self._render(turns) for turns in conversations.to_pylist()]
        encoded = self._encoder(
            pa.array([text for text, _ in rendered], pa.large_string())
        )
        return [
            (text, ids, self._mask(ids, spans))
            for (text, spans), ids in zip(rendered, encoded)
        ]

    def format_parts(self, parts: pa.StructArray) -> list[tuple]:
        """Apply ``format_batch`` to numbered parts, keeping ``BOS_TOKEN`` only in the first."""
        turns, part_ids = parts.flatten()
        return [
            (
                (text.removeprefix(BOS_TOKEN), ids[1:], mask[1:])
                if part_id
                else (text, ids, mask)
            )
            for (text, ids, mask), part_id in zip(
                self.format_batch(turns), part_ids.to_pylist()
            )
        ]

    def read_batch(self, examples: pa.StructArray) -> list[tuple]:
        """Return the parsed turns and the text selected by the loss mask for each example."""
        texts, token_ids, masks = examples.flatten()
        runs_by_example = [
            _extract_masked_runs(ids.values, mask.values)
            for ids, mask in zip(token_ids, masks)
        ]
        all_runs = pa.array(
            [run for runs in runs_by_example for run in runs], pa.list_(pa.int32())
        )
        responses = map(self.unescape, self._decoder(all_runs))
        return [
            (self._parse(text), "".join(islice(responses, len(runs))))
            for text, runs in zip(texts.to_pylist(), runs_by_example)
        ]

    def _render(self, turns: list[dict]) -> tuple[str, np.ndarray]:
        """Return the rendered conversation and the byte span of each ``TRAINED_ROLE`` message."""
        rendered = bytearray(BOS_TOKEN.encode())
        spans = []
        for turn in turns:
            role = turn["role"]
            text = self.escape(turn["text"]).encode()
            fallback_markers = (OTHER_ROLE + self.escape(role) + OTHER_TEXT, OTHER_END)
            opening, closing = ROLE_MARKERS.get(role, fallback_markers)
            rendered += opening.encode()
            if role == TRAINED_ROLE:
                spans.append((len(rendered), len(rendered) + len(text)))
            rendered += text + closing.encode()
        return rendered.decode(), np.array(spans, np.int64).reshape(-1, 2)

    def _mask(self, ids: np.ndarray, spans: np.ndarray) -> np.ndarray:
        """Flag tokens that end inside a span. Markers delimit spans, so no token crosses one."""
        token_ends = self._token_bytes[ids].cumsum()
        mask = np.zeros(len(ids), bool)
        for start, end in token_ends.searchsorted(spans, side="right").tolist():
            mask[start:end] = True
        return mask

    def _parse(self, formatted: str) -> list[tuple[str, str]]:
        role_by_marker = {opening: role for role, (opening, _) in ROLE_MARKERS.items()}
        segments = self._marker.split(formatted)
        turns = []
        for marker, content in zip(segments[1::2], map(self.unescape, segments[2::2])):
            if marker == OTHER_ROLE:
                role_by_marker[OTHER_TEXT] = content
            elif marker in role_by_marker:
                turns.append((role_by_marker[marker], content))
        return turns


def _with_parts(turns: DataFrame, part_bytes: int) -> DataFrame:
    """Return ``conv_id``, ``part`` and a ``turn`` struct that sorts in conversation order."""
    role = valid_utf8_text("role")
    text = valid_utf8_text()
    key = F.struct("conv_id")
    sized_df = turns.select(
        "conv_id",
        F.struct("turn", role.alias("role"), text.alias("text")).alias("turn"),
        (F.octet_length(role) + F.octet_length(text) + TURN_OVERHEAD_BYTES).alias(
            "bytes"
        ),
    )
    oversized_keys = materialize(
        sized_df.groupBy("conv_id")
        .agg(F.sum("bytes").alias("bytes"))
        .filter(F.col("bytes") > part_bytes)
        .select(key.alias("key"))
    )
    unsplit_df = sized_df.select(
        "conv_id", F.lit(None).cast("long").alias("part"), "turn"
    )
    if oversized_keys.isEmpty():
        return unsplit_df
    offsets_df = _with_offsets(
        filter_by_keys(sized_df, key, oversized_keys, "semi").withColumn("key", key)
    )
    split_df = offsets_df.selectExpr(
        "conv_id", f"offset DIV {part_bytes} AS part", "turn"
    )
    return filter_by_keys(unsplit_df, key, oversized_keys, "anti").union(split_df)


def _with_offsets(turns: DataFrame) -> DataFrame:
    """Add each turn's byte ``offset`` in its conversation, using prefix sums over range partitions.

    Row ids allow a partition boundary to fall between duplicate rows. Row ids and partition ids are
    materialized so that they stay stable across task retries.
    """

    def bytes_before(order_col: str, *partition_cols: str) -> Column:
        window = (
            Window.partitionBy(*partition_cols)
            .orderBy(order_col)
            .rowsBetween(Window.unboundedPreceding, 0)
        )
        return F.sum("bytes").over(window) - F.col("bytes")

    numbered_df = materialize(turns.withColumn("row", F.monotonically_increasing_id()))
    repartitioned_df = numbered_df.repartitionByRange("key", "turn", "row")
    with_partition_ids = materialize(
        repartitioned_df.withColumn("slice", F.spark_partition_id())
    )
    start_offsets = materialize(
        with_partition_ids.groupBy("key", "slice")
        .agg(F.sum("bytes").alias("bytes"))
        .select("key", "slice", bytes_before("slice", "key").alias("start"))
    )
    return with_partition_ids.join(
        broadcast_if_small(start_offsets), ["key", "slice"]
    ).withColumn("offset", F.col("start") + bytes_before("turn", "key", "slice"))


def _extract_masked_runs(ids: pa.Array, mask: pa.Array) -> list[np.ndarray]:
    """Return each contiguous run of token ids where the mask is true."""
    padded = np.concatenate([[False], mask.to_numpy(zero_copy_only=False), [False]])
    boundaries = np.flatnonzero(padded[1:] != padded[:-1])
    id_array = ids.to_numpy()
    return [id_array[start:end] for start, end in boundaries.reshape(-1, 2).tolist()]


def _build_alternation_regex(strings: Iterable[str]) -> str:
    return "|".join(map(re.escape, strings))
