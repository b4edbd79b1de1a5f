from __future__ import annotations

import os
from pathlib import Path

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tapehouse.llm.subwords import ByteLevelEncoder, Encoder, get_encoder

PIECES = [
    " ",
    "  ",
    "\n",
    "\t",
    " ",
    "　",
    "\u0085",
    "\x1c",
    "a",
    "the",
    "'s",
    "'",
    "é",
    "你",
    "🙂",
    "4",
    ".",
]


def encode_to_ids(encoder: Encoder, texts: list[str]) -> list[list[int]]:
    ids, offsets = encoder.encode(pa.array(["skipped", *texts])[1:])
    return [part.tolist() for part in np.split(ids, offsets[1:])[:-1]]


@settings(max_examples=400, deadline=None, database=None)
@given(
    st.lists(
        st.lists(st.sampled_from([*PIECES, "<|endoftext|>"]) | st.text(max_size=3)).map(
            "".join
        ),
        max_size=5,
    )
)
def test_byte_level_encoder_matches_tokenizer_ids(vocabulary, tokenizer, texts):
    assert isinstance(vocabulary.encoder(), ByteLevelEncoder)
    assert encode_to_ids(vocabulary.encoder(), texts) == [
        tokenizer.encode(t, add_special_tokens=False).ids for t in texts
    ]


def test_encodes_very_long_whitespace_run(vocabulary, tokenizer):
    text = "a" + "\n" * 1_100_000
    assert tokenizer.decode(encode_to_ids(vocabulary.encoder(), [text])[0]) == text


def test_normalising_tokenizer_receives_unsplit_texts():
    tokenizer_json = Path(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json").read_text(
        encoding="utf-8"
    )
    texts = ["Hello,   WORLD é", ""]
    expected = Tokenizer.from_str(tokenizer_json).encode_batch(
        texts, add_special_tokens=False
    )
    assert encode_to_ids(get_encoder(tokenizer_json), texts) == [
        encoding.ids for encoding in expected
    ]


def test_sentences_end_at_punctuation_before_whitespace_and_at_newlines(
    vocabulary, tokenizer
):
    ids = np.array(tokenizer.encode('Version 4.0 is out. "Really?" Yes\nit is').ids)
    sentences = [
        tokenizer.decode(part.tolist())
        for part in np.split(ids, vocabulary.encoder().sentence_ends(ids))
    ]
    assert sentences == ["Version 4.0 is out.", ' "Really?"', " Yes\n", "it is"]
