"""Load a byte-level BPE vocabulary from a ``tokenizers`` JSON file."""

import json
from collections.abc import Iterable
from dataclasses import dataclass, replace
from functools import cache
from pathlib import Path
from typing import Self

DEFAULT_VOCABULARY = "byte_bpe_50k.json"

# Pre-tokenization regex template, with letter (L), number (N) and whitespace (S) character classes.
WORD_PATTERN = (
    "'s|'t|'re|'ve|'m|'ll|'d| ?[{L}]+| ?[{N}]+| ?[^{S}{L}{N}]+|[{S}]+(?![^{S}])|[{S}]+"
)
# Code points that can be letters, numbers or whitespace: the BMP and supplementary planes 1 to 3.
BASIC_PLANE = (range(0xD800), range(0xE000, 0x10000))
SUPPLEMENTARY_PLANES = (
    range(0x10000, 0x20000),
    range(0x20000, 0x30000),
    range(0x30000, 0x40000),
)


@dataclass(frozen=True)
class Vocabulary:
    """The tokens and merge rules of a byte-level BPE tokenizer.

    Attributes:
        spellings: The bytes of each token, indexed by token id.
        byte_tokens: The token id of each byte value.
        merges: ``(left, right, merged)`` token ids, in rank order.
        added: Ids of the added tokens, which always encode as a single token.
        word_pattern: Pre-tokenization regex that splits any text into words.
        basic_word_pattern: Faster equivalent for text without characters above U+FFFF.
    """

    spellings: list[bytes]
    byte_tokens: list[int]
    merges: list[tuple[int, int, int]]
    added: dict[str, int]
    word_pattern: str
    basic_word_pattern: str

    def with_added(self, tokens: Iterable[str]) -> Self:
        """Return a copy with extra added tokens, assigning them ids after the existing ones."""
        new_tokens = [
            token for token in dict.fromkeys(tokens) if token not in self.added
        ]
        new_ids = {
            token: i for i, token in enumerate(new_tokens, start=len(self.spellings))
        }
        token_bytes = [*self.spellings, *map(str.encode, new_tokens)]
        return replace(self, spellings=token_bytes, added=self.added | new_ids)


def read_vocabulary(path: str) -> Vocabulary:
    """Load a vocabulary, raising ``ValueError`` if it is not plain byte-level BPE."""
    config = json.loads(Path(path).read_text(encoding="utf-8"))
    if not _is_plain_byte_level(config):
        raise ValueError(f"{path} is not a plain byte-level BPE vocabulary.")
    vocab = config["model"]["vocab"]
    alphabet = _byte_alphabet()
    added_tokens = {token["content"]: token["id"] for token in config["added_tokens"]}
    id_to_bytes = {
        token_id: bytes(map(alphabet.get, token)) for token, token_id in vocab.items()
    }
    id_to_bytes |= {
        token_id: token.encode() for token, token_id in added_tokens.items()
    }
    byte_tokens = [vocab[char] for char in sorted(alphabet, key=alphabet.get)]
    pairs = (
        pair.split(" ") if isinstance(pair, str) else pair
        for pair in config["model"]["merges"]
    )
    merges = [(vocab[left], vocab[right], vocab[left + right]) for left, right in pairs]

    seen_ids = set(byte_tokens)
    for left, right, merged in merges:
        if left not in seen_ids or right not in seen_ids or merged in seen_ids:
            raise ValueError(
                f"{path} does not make each token once, from earlier tokens."
            )
        seen_ids.add(merged)
    return Vocabulary(
        spellings=[
            id_to_bytes.get(token_id, b"") for token_id in range(max(id_to_bytes) + 1)
        ],
        byte_tokens=byte_tokens,
        merges=merges,
        added=added_tokens,
        word_pattern=_build_word_pattern(BASIC_PLANE + SUPPLEMENTARY_PLANES),
        basic_word_pattern=_build_word_pattern(BASIC_PLANE),
    )


def _is_plain_byte_level(config: dict) -> bool:
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    options = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    match_options = ("single_word", "lstrip", "rstrip")
    return (
        (model["type"], pre_tokenizer.get("type"), config["normalizer"])
        == ("BPE", "ByteLevel", None)
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer["add_prefix_space"]
        and not any(model.get(option) for option in options)
        and not any(
            token[option]
            for token in config["added_tokens"]
            for option in match_options
        )
    )


def _byte_alphabet() -> dict[str, int]:
    """Return the character-to-byte mapping of the byte-level alphabet.

    Printable bytes other than space represent themselves. The rest use code points from U+0100.
    """
    printable = [
        byte for byte in range(256) if chr(byte).isprintable() and byte != ord(" ")
    ]
    non_printable = [byte for byte in range(256) if byte not in printable]
    return {chr(byte): byte for byte in printable} | {
        chr(256 + offset): byte for offset, byte in enumerate(non_printable)
    }


@cache
def _build_word_pattern(blocks: tuple[range, ...]) -> str:
    """Fill in ``WORD_PATTERN`` with the character classes used by the ``tokenizers`` library.

    Its Unicode version differs from Python's, so the classes are inferred from its pre-tokenizer:
    given all code points in order, it splits wherever the character class changes.
    """
    from tokenizers.pre_tokenizers import ByteLevel

    pre_tokenize = ByteLevel(add_prefix_space=False).pre_tokenize_str
    sample_chars = {"L": "a", "N": "1", "S": "\t"}
    char_classes = {"L": "", "N": "", "S": " "}
    for block in blocks:
        # Replace the space with a control character, or it would attach to the following run.
        text = "".join(map(chr, block)).replace(" ", "\0")
        for _, (start, end) in pre_tokenize(text):
            for name, sample_char in sample_chars.items():
                if len(pre_tokenize(sample_char + text[start])) == 1:
                    char_classes[
                        name
                    ] += f"\\U{block[start]:08x}-\\U{block[end - 1]:08x}"
    return WORD_PATTERN.format(**char_classes)
