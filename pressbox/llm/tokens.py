"""Encode whole documents as token ids using a Hugging Face ``tokenizers`` file."""

import json
import os
from array import array
from collections.abc import Callable
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from pressbox.llm.words import (
    NON_WHITESPACE_BYTES,
    TokenizedTexts,
    build_byte_class,
    split_words,
    match_byte_class,
    get_bytes_and_offsets,
)

DEFAULT_TOKENIZER = "word_bpe_49k.json"
EOS_TOKEN_ID = 1
# A worker clears its cache of encoded words once it exceeds this size, which fits over a million words.
REMEMBERED_BYTES = 56 << 20
WORD_IDS_SCHEMA = pa.schema({"word": pa.large_binary(), "ids": pa.large_binary()})

# Normalizer and pre-tokenizer settings under which a text's token ids are the concatenation of its words' ids.
WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
WORD_LEVEL_TOKENIZER_CONFIG = {
    "normalizer": {
        "type": "Sequence",
        "normalizers": [
            {"type": "NFC"},
            {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
            {"type": "Lowercase"},
        ],
    },
    "pre_tokenizer": {
        "type": "Sequence",
        "pretokenizers": [
            {
                "type": "Split",
                "pattern": {"Regex": WORD_PATTERN},
                "behavior": "Removed",
                "invert": True,
            },
            {
                "type": "ByteLevel",
                "add_prefix_space": False,
                "trim_offsets": True,
                "use_regex": False,
            },
        ],
    },
}
LETTER_BYTES = build_byte_class(rb"[A-Za-z]")
TRAILING_PUNCTUATION_BYTES = build_byte_class(rb"[.,;:!?)\"#$%&*]")


class DocumentEncoder:
    """Encodes texts exactly as the tokenizer does, without adding special tokens, and appends ``eos_token_id`` to each.

    A corpus has roughly thirty times as many words as distinct words. If the tokenizer encodes words
    independently, each distinct word is encoded once and cached. Other tokenizers encode the full texts.
    """

    def __init__(self, definition: str, eos_token_id: int = EOS_TOKEN_ID):
        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.end_id = eos_token_id
        self.wordwise = _supports_word_level_encoding(json.loads(definition))
        self.known = WORD_IDS_SCHEMA.empty_table()

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated uint32 token ids of all texts, and the boundary offsets of each text."""
        if self.wordwise:
            words = _split_trailing_punctuation(*get_bytes_and_offsets(texts))
            encoded = self._encode_words(words.vocabulary).take(words.codes)
            bounds = words.bounds
        else:
            encoded = pa.array(self._ask(texts.to_pylist()), pa.large_binary())
            bounds = np.arange(len(texts) + 1)
        packed_ids, offsets = get_bytes_and_offsets(encoded)
        ids = np.frombuffer(packed_ids, np.uint32)
        bounds = offsets[bounds] // 4
        return np.insert(ids, bounds[1:], self.end_id), bounds + np.arange(len(bounds))

    def _encode_words(self, vocabulary: pa.Array) -> pa.Array:
        if self.known.nbytes > REMEMBERED_BYTES:
            self.known = WORD_IDS_SCHEMA.empty_table()
        vocab_indices = pc.index_in(self.known["word"], value_set=vocabulary)
        cached_indices = vocab_indices.drop_null().to_numpy()
        cached_ids = self.known["ids"].filter(vocab_indices.is_valid())
        uncached_indices = np.delete(np.arange(len(vocabulary)), cached_indices)
        new_words = vocabulary.take(uncached_indices)
        new_ids = pa.array(
            self._ask(new_words.cast(pa.large_string()).to_pylist()), pa.large_binary()
        )
        if len(uncached_indices):
            self.known = pa.concat_tables(
                [self.known, pa.table([new_words, new_ids], schema=WORD_IDS_SCHEMA)]
            )
        return pa.concat_arrays([*cached_ids.chunks, new_ids]).take(
            np.argsort(np.append(cached_indices, uncached_indices))
        )

    def _ask(self, texts: list[str], batch_size: int = 256) -> list[bytes]:
        return [
            array("I", encoding.ids).tobytes()
            for start in range(0, len(texts), batch_size)
            for encoding in self.tokenizer.encode_batch_fast(
                texts[start : start + batch_size], add_special_tokens=False
            )
        ]


def broadcast_encoder(
    spark: SparkSession,
    tokenizer_file: str | None = None,
    eos_token_id: int = EOS_TOKEN_ID,
) -> Callable[[], DocumentEncoder]:
    """Return a function that gets the worker's encoder, which is created once and reused across tasks.

    The tokenizer file is read on the driver and broadcast, so executors do not need a copy. It defaults to
    ``word_bpe_49k.json`` in the directory set by the ``TOKENIZER_DIR`` environment variable.
    """
    tokenizer_path = Path(
        tokenizer_file or Path(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER)
    )
    broadcast_state = spark.sparkContext.broadcast(
        {"definition": tokenizer_path.read_text("utf-8")}
    )

    def get_encoder() -> DocumentEncoder:
        if "encoder" not in broadcast_state.value:
            # Disable tokenizer parallelism because Spark allocates one core per task.
            os.environ["TOKENIZERS_PARALLELISM"] = "false"
            broadcast_state.value["encoder"] = DocumentEncoder(
                broadcast_state.value["definition"], eos_token_id
            )
        return broadcast_state.value["encoder"]

    return get_encoder


def _split_trailing_punctuation(data: bytes, offsets: np.ndarray) -> TokenizedTexts:
    """Split texts into words, starting a new word at punctuation that follows a letter, as ``WORD_PATTERN`` does."""
    return split_words(
        data,
        offsets,
        NON_WHITESPACE_BYTES,
        match_byte_class(data, LETTER_BYTES)[:-1]
        & match_byte_class(data, TRAILING_PUNCTUATION_BYTES)[1:],
    )


def _supports_word_level_encoding(definition: dict) -> bool:
    added_tokens = pa.array(
        [token["content"] for token in definition["added_tokens"]], pa.string()
    )
    added_tokens_intact = len(
        _split_trailing_punctuation(*get_bytes_and_offsets(added_tokens)).codes
    ) == len(added_tokens)
    return added_tokens_intact and all(
        definition[step] == expected_config
        for step, expected_config in WORD_LEVEL_TOKENIZER_CONFIG.items()
    )
