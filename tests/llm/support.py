"""Small test corpora and helpers. All texts are synthetic."""

import os
import random
from functools import cache
from pathlib import Path

import pyarrow.parquet as pq
from tokenizers import Tokenizer

FUNCTION_WORDS = "the of and to a in is that it for was with".split()
SYLLABLES = "ba ke li mo nu ra se ti vo zu dan fer gil hon".split()


def generate_text(seed: object, n_words: int) -> str:
    """Generate sentences of synthetic words, deterministically for a given seed."""
    rng, words = random.Random(str(seed)), []
    for _ in range(n_words):
        word = (
            rng.choice(FUNCTION_WORDS)
            if rng.random() < 0.3
            else "".join(rng.choices(SYLLABLES, k=3))
        )
        words.append(word + rng.choices(["", ".", ","], [16, 2, 1])[0])
    return " ".join(words)


LONG_TEXT = "\n".join(generate_text(f"long{line}", 400) for line in range(1000))
# Nulls, empty and blank texts, a text longer than any batch, duplicate rows, an ID with two texts and special characters.
EDGE_CASE_ROWS = [
    (1, None),
    (2, ""),
    (3, " \t\r\n "),
    (4, "One"),
    (5, generate_text("twice", 80)),
    (5, generate_text("twice", 80)),
    (6, generate_text("this", 70)),
    (6, generate_text("that", 70)),
    (None, generate_text("unnamed", 60)),
    (None, generate_text("twice", 80)),
    (None, None),
    (
        -7,
        "İstanbul ΣΟΦΟΣ Straße é \U0001f600 x y \x00 it's <|endoftext|> 12.5% wait... \x0b\x0c\x1c end",
    ),
    (2**62, LONG_TEXT),
]


def id_order(doc_id: int | None) -> tuple:
    """Return a sort key that orders IDs with nulls last."""
    return doc_id is None, doc_id or 0


def sample_rows(data_dir: str, name: str, *columns: str) -> list[tuple]:
    """Read the given columns of a sample table as a list of tuples."""
    return list(
        zip(
            *pq.read_table(f"{data_dir}/{name}.parquet", columns=list(columns))
            .to_pydict()
            .values()
        )
    )


def get_tokenizer_path(name: str) -> str:
    """Return the path of a public tokenizer file."""
    return str(Path(os.environ["TOKENIZER_DIR"], name))


@cache
def token_ids(text: str | None, name: str = "word_bpe_49k.json") -> list[int]:
    """Return a document's reference token IDs from the ``tokenizers`` library, plus the end-of-document token."""
    return [*_load_tokenizer(name).encode(text or "", add_special_tokens=False).ids, 1]


@cache
def _load_tokenizer(name: str) -> Tokenizer:
    return Tokenizer.from_file(get_tokenizer_path(name))
