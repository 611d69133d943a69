"""Test phrase and proximity search against a brute-force scan of every position in every document."""

import random
import re
from collections import Counter

import pytest

from pressbox.llm.decontamination import measure_contamination, drop_contaminated
from pressbox.llm.phrase_index import build_index
from tests.llm.support import LONG_TEXT, EDGE_CASE_ROWS, generate_text
from tests.support import to_sorted_tuples

ITEM_SCHEMA = "item_id long, text string"
QUESTION_WORDS = generate_text("question", 30).split()
BENCHMARK_ITEMS = [
    (9, " ".join(QUESTION_WORDS)),
    (10, " ".join(QUESTION_WORDS[5:17])),
    (10, " ".join(QUESTION_WORDS[5:17])),
    (11, "Straße É"),
    (12, "ONE!"),
    (13, " ".join(LONG_TEXT.split()[-10:])),
    (14, "..."),
    (15, None),
    (None, "nameless item"),
]
CONTAMINATED_ROWS = [
    (
        20,
        f"{generate_text(20, 15)} {' -- '.join(QUESTION_WORDS).upper()} {generate_text(21, 15)}",
    ),
    (21, " ".join(QUESTION_WORDS[:9] + ["intruder"] + QUESTION_WORDS[9:18])),
    (22, "a nameless item, straße É and STRASSE é"),
]


def split_words(text):
    return re.findall(rb"[0-9a-z\x80-\xff]+", (text or "").encode().lower())


def reference_match_positions(words, item_words, window, slop):
    """Return the word positions covered by any phrase match, matching each phrase word as early as possible."""
    matched_positions = set()
    for phrase_start in range(max(len(item_words) - window + 1, bool(item_words))):
        phrase = item_words[phrase_start : phrase_start + window]
        for start in (
            position for position, word in enumerate(words) if word == phrase[0]
        ):
            remaining = list(phrase)
            for position in range(start, min(start + len(phrase) + slop, len(words))):
                if (
                    words[position] == remaining[0]
                    and remaining.pop(0)
                    and not remaining
                ):
                    matched_positions.update(range(start, position + 1))
                    break
    return matched_positions


def reference_contamination(rows, items, window=10, slop=0):
    for doc_id, text in rows:
        words = split_words(text)
        matches = [
            (
                item_id,
                reference_match_positions(words, split_words(item_text), window, slop),
            )
            for item_id, item_text in items
        ]
        matched_item_ids = sorted(
            {
                str(item_id)
                for item_id, positions in matches
                if positions and item_id is not None
            }
        )
        n_matched_words = len(set().union(*(positions for _, positions in matches)))
        yield doc_id, len(words), n_matched_words, tuple(
            matched_item_ids
        ), n_matched_words > 0


def to_row_counter(df):
    return Counter((*row[:3], tuple(row[3]), row[4]) for row in df.collect())


@pytest.mark.parametrize(
    ("rows", "items"),
    [
        (EDGE_CASE_ROWS + CONTAMINATED_ROWS, BENCHMARK_ITEMS),
        ([], BENCHMARK_ITEMS),
        (CONTAMINATED_ROWS, []),
        ([(1, None)], BENCHMARK_ITEMS),
    ],
    ids=range(4),
)
def test_exact_phrase_contamination_matches_reference(corpus, tmp_path, rows, items):
    result_df = measure_contamination(
        build_index(corpus(rows), f"{tmp_path}/index"), corpus(items, ITEM_SCHEMA)
    )
    assert to_row_counter(result_df) == Counter(reference_contamination(rows, items))


def test_index_is_reusable_across_window_slop_and_block_size(corpus, tmp_path):
    rng = random.Random(1)
    rows, items = (
        [
            (i, " ".join(rng.choices("abcde", k=rng.randrange(word_limit))))
            for i in range(n_rows)
        ]
        for n_rows, word_limit in ((80, 40), (12, 9))
    )
    index = build_index(corpus(rows), f"{tmp_path}/index")
    benchmark_df = corpus(items, ITEM_SCHEMA)
    for window, slop in [(1, 0), (4, 0), (4, 1), (5, 3)]:
        result_df = measure_contamination(index, benchmark_df, window, slop)
        assert to_row_counter(result_df) == Counter(
            reference_contamination(rows, items, window, slop)
        )
    assert to_sorted_tuples(
        index.search(benchmark_df, 4, block_bytes=40)
    ) == to_sorted_tuples(index.search(benchmark_df, 4))


def test_drop_contaminated_preserves_clean_rows(corpus):
    docs = corpus(EDGE_CASE_ROWS + CONTAMINATED_ROWS)
    clean_df = drop_contaminated(docs, corpus(BENCHMARK_ITEMS, ITEM_SCHEMA))
    assert clean_df.schema == docs.schema and clean_df.exceptAll(docs).isEmpty()
    assert sorted(row.doc_id for row in docs.exceptAll(clean_df).collect()) == [
        4,
        20,
        22,
        2**62,
    ]
