"""Trie-based byte-pair encoding (BPE) and decoding.

Removing the last token from an encoding gives the encoding of the remaining prefix. It is therefore
enough to store the last token of each prefix, which can be derived from the last tokens of shorter
prefixes. Each batch inserts its uncached words into a trie and traverses it depth first, so a
shared prefix is encoded only once. No shuffle is required.
"""

import math
import re
from array import array
from collections.abc import Iterable, Iterator
from functools import cached_property, lru_cache, partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelflift.llm.batches import apply_batch_udf
from shelflift.llm.corpus import get_tokenizer_path, valid_utf8_text
from shelflift.llm.vocabulary import DEFAULT_VOCABULARY, Vocabulary, read_vocabulary

# Limits on the caches a worker keeps across batches. They bound memory without affecting results.
REMEMBERED_WORD_BYTES = 4_000_000
PAIR_CACHE_SIZE = 200_000

_NON_BMP_PATTERN = re.compile("[\U00010000-\U0010ffff]")
_END_OF_WORD = -1


def encode(docs: DataFrame, vocabulary_path: str | None = None) -> DataFrame:
    """Add ``token_ids``, matching the ``tokenizers`` library with no special tokens added.

    Null or empty text produces no tokens. A special token that appears in the text maps to its id.
    """
    encoder = TrieEncoder(_load_vocabulary(vocabulary_path))
    return docs.withColumn(
        "token_ids",
        apply_batch_udf(docs.sparkSession, encoder, valid_utf8_text(), "array<int>"),
    )


def decode(df: DataFrame, vocabulary_path: str | None = None) -> DataFrame:
    """Add ``decoded_text`` by decoding ``token_ids``, including special tokens.

    A null list is treated as empty, null and unknown ids are skipped, and a truncated character
    is replaced with U+FFFD.
    """
    decoder = Decoder(_load_vocabulary(vocabulary_path))
    ids = F.coalesce("token_ids", F.array())
    return df.withColumn(
        "decoded_text", apply_batch_udf(df.sparkSession, decoder, ids, "string")
    )


def encode_and_decode(docs: DataFrame, vocabulary_path: str | None = None) -> DataFrame:
    """Compute ``decode(encode(docs))`` using one Python worker per task instead of two."""
    vocabulary = _load_vocabulary(vocabulary_path)
    batch_fn = partial(
        _round_trip, encoder=TrieEncoder(vocabulary), decoder=Decoder(vocabulary)
    )
    result = apply_batch_udf(
        docs.sparkSession, batch_fn, valid_utf8_text(), "ids array<int>, text string"
    )
    return docs.withColumns(
        {"token_ids": result["ids"], "decoded_text": result["text"]}
    )


class TrieEncoder:
    """Encodes batches of texts into token ids."""

    def __init__(self, vocabulary: Vocabulary):
        self.lengths = [len(token_bytes) for token_bytes in vocabulary.spellings]
        self.byte_tokens = vocabulary.byte_tokens
        self.merged = {(left, right): token for left, right, token in vocabulary.merges}
        self.rank = {
            token: rank for rank, (_, _, token) in enumerate(vocabulary.merges)
        }
        self.right_part = {token: right for _, right, token in vocabulary.merges}
        self.added = {
            text: array("i", [token]).tobytes()
            for text, token in vocabulary.added.items()
        }
        longest_first = map(re.escape, sorted(self.added, key=len, reverse=True))
        self.added_pattern = re.compile(f"({'|'.join(longest_first) or '(?!)'})")
        self.word_pattern = re.compile(vocabulary.word_pattern)
        self.basic_word_pattern = re.compile(vocabulary.basic_word_pattern)
        self.known, self.known_bytes = dict(self.added), 0

    def __call__(self, texts: pa.Array) -> list[np.ndarray]:
        if self.known_bytes > REMEMBERED_WORD_BYTES:
            self.known, self.known_bytes = dict(self.added), 0
        documents = [self._words(text) for text in texts.to_pylist()]
        new_words = [
            word.encode() for word in set().union(*documents).difference(self.known)
        ]
        self.known.update(
            self._walk(_build_trie(new_words), max(map(len, new_words), default=0))
        )
        self.known_bytes += sum(map(len, new_words))
        get_ids = self.known.__getitem__
        return [
            np.frombuffer(b"".join(map(get_ids, words)), np.int32)
            for words in documents
        ]

    def _words(self, text: str) -> list[str]:
        pattern = (
            self.word_pattern
            if _NON_BMP_PATTERN.search(text)
            else self.basic_word_pattern
        )
        words = []
        for segment in self.added_pattern.split(text):
            words += [segment] if segment in self.added else pattern.findall(segment)
        return words

    def _walk(self, root: dict, max_depth: int) -> Iterator[tuple[str, bytes]]:
        """Yield each trie word with its packed ids, tracking the last token of each prefix."""
        lengths = self.lengths
        byte_tokens = self.byte_tokens
        try_merge = self._remembered_growth
        last_tokens = [0] * (max_depth + 1)
        stack = [(0, b"", root)]
        while stack:
            depth, edge, node = stack.pop()
            for byte in edge:
                start, token = depth, byte_tokens[byte]
                depth += 1
                while (
                    start
                    and (merged_token := try_merge(last_tokens[start], token))
                    is not None
                ):
                    start = depth - lengths[merged_token]
                    token = merged_token
                last_tokens[depth] = token
            if type(node) is dict:
                for byte, child in node.items():
                    edge = (byte,) if type(child) is dict else child[depth:]
                    stack.append((depth, edge, child))
            else:
                ids = []
                while depth:
                    ids.append(last_tokens[depth])
                    depth -= lengths[last_tokens[depth]]
                yield node.decode(), array("i", ids[::-1]).tobytes()

    @cached_property
    def _remembered_growth(self):
        return lru_cache(PAIR_CACHE_SIZE)(self._grow)

    def _grow(self, previous: int, token: int) -> int | None:
        """Return the result of merging ``token`` into a prefix ending in ``previous``, or None.

        As merges are applied to the prefix, its last token is each successive right child within
        ``previous``, from the last byte upward. ``token`` merges with the first of these for which
        the merge ranks earlier than that child's merge with its left neighbour.
        """
        merged_token, parent_rank = None, math.inf
        while previous is not None:
            candidate = self.merged.get((previous, token))
            if candidate is not None and self.rank[candidate] < parent_rank:
                merged_token = candidate
            previous, parent_rank = self.right_part.get(previous), self.rank.get(
                previous
            )
        return merged_token


def _build_trie(words: Iterable[bytes]) -> dict:
    """Build a trie of dicts keyed by byte. A word becomes a leaf once its prefix is unique."""
    root = {}
    for word in words:
        node = root
        for depth, byte in enumerate(word, start=1):
            child = node.get(byte)
            if child is None:
                node[byte] = word
                break
            if type(child) is bytes:
                child = node[byte] = {
                    child[depth] if depth < len(child) else _END_OF_WORD: child
                }
            node = child
        else:
            node[_END_OF_WORD] = word
    return root


class Decoder:
    """Decodes batches of token id lists into text."""

    def __init__(self, vocabulary: Vocabulary):
        self.unknown = len(vocabulary.spellings)
        self.spellings = pa.array([*vocabulary.spellings, b""])

    def __call__(self, batch: pa.ListArray) -> list[str]:
        ids = batch.values.fill_null(self.unknown).to_numpy()
        tokens = self.spellings.take(
            np.where((ids >= 0) & (ids < self.unknown), ids, self.unknown)
        )
        joined = pc.binary_join(pa.ListArray.from_arrays(batch.offsets, tokens), b"")
        return [text.decode(errors="replace") for text in joined.to_pylist()]


def _round_trip(
    texts: pa.Array, encoder: TrieEncoder, decoder: Decoder
) -> pa.StructArray:
    ids = pa.array(encoder(texts), pa.list_(pa.int32()))
    return pa.StructArray.from_arrays(
        [ids, pa.array(decoder(ids), pa.string())], ["ids", "text"]
    )


def _load_vocabulary(path: str | None) -> Vocabulary:
    return read_vocabulary(path or get_tokenizer_path(DEFAULT_VOCABULARY))
