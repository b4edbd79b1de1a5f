"""Encode full texts as subword token ids using a ``tokenizers`` vocabulary file."""

from __future__ import annotations

import json
import os
from dataclasses import dataclass
from functools import cached_property, lru_cache
from hashlib import sha256
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import SparkSession
from tiktoken import Encoding
from tokenizers import Tokenizer, pre_tokenizers

from tapehouse.llm.batches import to_binary_array, flatten_bytes, lengths_to_offsets

DEFAULT_TOKENIZER = "byte_bpe_50k.json"

_EMPTY_IDS = np.empty(0, "<u4")

# The standard pre-tokenization pattern that byte-level tokenizers apply before BPE merges.
_BYTE_LEVEL_SPLIT_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)

# Leading bytes of UTF-8 characters that cannot be whitespace.
_VISIBLE_FIRST_BYTES = [*range(0x21, 0x7F), *range(0xC3, 0xE1), *range(0xE4, 0xF5)]

_SENTENCE_TERMINATORS = (".", "!", "?", "…")
_UNSPACED_TERMINATORS = ("\n", "。", "！", "？")
_CLOSING_PUNCTUATION = "\"')]”’»"


@dataclass(frozen=True)
class Vocabulary:
    """A tokenizer definition, broadcast so that executors do not need a copy of the file.

    ``version`` combines the file name with a content hash, and ``size`` is the number of token ids.
    """

    version: str
    size: int
    definition: Broadcast

    @classmethod
    def load(cls, spark: SparkSession, path: str | None = None) -> Vocabulary:
        """Load a tokenizer file, defaulting to the byte-level tokenizer in ``TOKENIZER_DIR``."""
        file = Path(path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER))
        definition = file.read_text(encoding="utf-8")
        version = f"{file.stem}@{sha256(definition.encode()).hexdigest()[:12]}"
        return cls(
            version,
            Tokenizer.from_str(definition).get_vocab_size(),
            spark.sparkContext.broadcast(definition),
        )

    def encoder(self) -> Encoder:
        """Return the encoder, which is cached per process and reused across tasks."""
        return get_encoder(self.definition.value)


class Encoder:
    """Encodes texts as token ids without truncating them or adding special tokens."""

    def __init__(self, definition: str):
        # Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self.size = self._tokenizer.get_vocab_size()

    def encode(self, texts: pa.StringArray) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the offsets of the text boundaries."""
        encoded = [self._encode_text(text) for text in texts.to_pylist()]
        return np.concatenate([_EMPTY_IDS, *encoded]), lengths_to_offsets(
            list(map(len, encoded))
        )

    def sentence_ends(self, ids: np.ndarray) -> np.ndarray:
        """Return offsets in ``ids`` after a newline, a CJK terminator, or a terminator followed by whitespace."""
        is_unspaced_terminator, is_terminator, has_leading_space = self._token_roles
        return 1 + np.flatnonzero(
            is_unspaced_terminator[ids[:-1]]
            | (is_terminator[ids[:-1]] & has_leading_space[ids[1:]])
        )

    def _encode_text(self, text: str) -> np.ndarray:
        return np.array(
            self._tokenizer.encode(text, add_special_tokens=False).ids, _EMPTY_IDS.dtype
        )

    @cached_property
    def _token_roles(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        tokens = self._tokenizer.decode_batch(
            [[token_id] for token_id in range(self.size)]
        )
        return (
            np.array([token.endswith(_UNSPACED_TERMINATORS) for token in tokens]),
            np.array(
                [
                    token.rstrip(_CLOSING_PUNCTUATION).endswith(_SENTENCE_TERMINATORS)
                    for token in tokens
                ]
            ),
            np.array([token[:1].isspace() for token in tokens]),
        )


class ByteLevelEncoder(Encoder):
    """A much faster encoder that produces the same ids for plain byte-level BPE vocabularies.

    These tokenizers never merge across the boundary before a space that is followed by a visible character. Texts are
    split at those boundaries, and each distinct word in a batch is encoded once by ``tiktoken`` with the same ranks.
    """

    def __init__(self, definition: str):
        super().__init__(definition)
        added_tokens = {
            token.content: token_id
            for token_id, token in self._tokenizer.get_added_tokens_decoder().items()
        }
        byte_decoder = _build_byte_decoder()
        vocab_items = self._tokenizer.get_vocab().items()
        ranks = {
            bytes(map(byte_decoder.get, token)): token_id
            for token, token_id in vocab_items
            if token not in added_tokens
        }
        self._merger = Encoding(
            "byte-level",
            pat_str=_BYTE_LEVEL_SPLIT_PATTERN,
            mergeable_ranks=ranks,
            special_tokens=added_tokens,
        )

        self._token_bytes = np.zeros(self.size, np.int64)
        self._token_bytes[[*ranks.values(), *added_tokens.values()]] = [
            *map(len, ranks),
            *map(len, map(str.encode, added_tokens)),
        ]
        self._starts_word = np.zeros(256, bool)
        self._starts_word[_VISIBLE_FIRST_BYTES] = True
        self._starts_word[[token.encode()[0] for token in added_tokens]] = False

    def encode(self, texts: pa.StringArray) -> tuple[np.ndarray, np.ndarray]:
        data, text_offsets = flatten_bytes(texts)
        is_boundary = self._safe_cuts(data, text_offsets)
        is_boundary[text_offsets] = True
        word_offsets = np.flatnonzero(is_boundary)
        words = to_binary_array(data, word_offsets).dictionary_encode()

        ids, byte_offsets = flatten_bytes(
            to_binary_array(*self._encode_words(words.dictionary)).take(words.indices)
        )
        return (
            ids.view(_EMPTY_IDS.dtype),
            byte_offsets[np.searchsorted(word_offsets, text_offsets)]
            // _EMPTY_IDS.itemsize,
        )

    def _encode_words(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Encode words separated by safe split points in one call, then recover word offsets from token lengths."""
        data, offsets = flatten_bytes(words)
        run_offsets = np.union1d([0], offsets[~self._safe_cuts(data, offsets)[offsets]])
        ids = np.concatenate(
            [
                _EMPTY_IDS,
                *(
                    self._encode_text(data[start:end].tobytes().decode())
                    for start, end in pairwise(run_offsets)
                ),
            ]
        )
        return ids, np.searchsorted(lengths_to_offsets(self._token_bytes[ids]), offsets)

    def _encode_text(self, text: str) -> np.ndarray:
        try:
            return self._merger.encode_to_numpy(text, allowed_special="all")
        except ValueError:
            # tiktoken's regex engine fails on about a million consecutive whitespace characters.
            return super()._encode_text(text)

    def _safe_cuts(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return a mask of length ``len(data) + 1`` marking spaces followed by a visible character in the same text."""
        is_boundary = np.zeros(len(data) + 1, bool)
        spaces = np.flatnonzero(data[:-1] == ord(" "))
        is_boundary[spaces[self._starts_word[data[spaces + 1]]]] = True
        is_boundary[offsets[offsets > 0] - 1] = False
        return is_boundary


def _build_byte_decoder() -> dict[str, int]:
    """Map each byte-level alphabet character to its byte: its own code point, or the next non-printable byte."""
    alphabet = sorted(pre_tokenizers.ByteLevel.alphabet())
    printable = [ord(character) for character in alphabet if ord(character) < 256]
    return dict(
        zip(alphabet, printable + sorted(set(range(256)) - set(printable)), strict=True)
    )


def _is_plain_byte_level(config: dict) -> bool:
    """Return whether the tokenizer uses only the standard byte-level split and BPE merges ranked by token id."""
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    if (
        model.get("type") != "BPE"
        or pre_tokenizer.get("type") != "ByteLevel"
        or not pre_tokenizer.get("use_regex", True)
    ):
        return False
    unsupported_options = [config["normalizer"], pre_tokenizer["add_prefix_space"]]
    unsupported_options += [
        model.get(name)
        for name in ("dropout", "continuing_subword_prefix", "end_of_word_suffix")
    ]
    for token in config["added_tokens"]:
        unsupported_options += [
            " " in token["content"],
            token["lstrip"],
            token["rstrip"],
            token["single_word"],
        ]
    if any(unsupported_options):
        return False
    merged_tokens = ["".join(merge).replace(" ", "") for merge in model["merges"]]
    regular_tokens = model["vocab"].keys() - {
        token["content"] for token in config["added_tokens"]
    }
    return regular_tokens == {*_build_byte_decoder(), *merged_tokens} and all(
        a < b for a, b in pairwise(map(model["vocab"].get, merged_tokens))
    )


@lru_cache(maxsize=2)
def get_encoder(definition: str) -> Encoder:
    """Return the fastest encoder compatible with the given tokenizer JSON definition."""
    return (
        ByteLevelEncoder if _is_plain_byte_level(json.loads(definition)) else Encoder
    )(definition)
