"""A positional inverted index over a corpus, with phrase and proximity search.

The index is partitioned by document, as in search engines. Each segment covers about 2 MB of whole
documents and stores their terms and posting lists. Building the index therefore needs no shuffle, and
even the most frequent term has no more postings per task than a segment has words.

A word is a run of ASCII alphanumeric or non-ASCII characters, with ASCII letters lowercased.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, inline

from pressbox.llm.batches import (
    to_list_array,
    map_text_batches,
    concat_ranges,
    split_ranges_by_size,
)
from pressbox.llm.documents import (
    DOCUMENT_KEY_COLUMNS,
    DOCUMENT_KEY_SCHEMA,
    select_keyed_texts,
    sanitize_text,
)
from pressbox.llm.words import (
    ALPHANUMERIC_BYTES,
    get_bytes_and_offsets,
    split_lowercase_words,
)
from pressbox.runtime import union_all
from pressbox.sources.parquet import write_parquet
from pressbox.sources.scratch import materialize

SEGMENT_SCHEMA = (
    f"documents array<struct<{DOCUMENT_KEY_SCHEMA}, n_words long>>, "
    "terms binary, term_lengths binary, frequencies binary, position_gaps binary"
)
# Each segment is one large row, so the Parquet writer must check the row group size after every row.
SEGMENT_WRITE_OPTIONS = {
    "parquet.block.size": str(16 << 20),
    "parquet.page.size.row.check.min": "1",
    "parquet.page.size.row.check.max": "1",
    "parquet.enable.dictionary": "false",
}
# Maximum bytes of query text per broadcast, and maximum candidate positions a task holds in memory at once.
QUERY_BLOCK_BYTES = 4 << 20
CANDIDATE_BATCH_SIZE = 1 << 20
# MISSING_WORD_ID pads short phrases. SENTINEL_POSITION indicates that a term has no more postings in a segment.
MISSING_WORD_ID = -1
SENTINEL_POSITION = (1 << 31) - 1


class QueryPhrases(NamedTuple):
    """Dictionary-encoded phrases. Phrase ``i`` has the words ``vocabulary[words[i]]`` and belongs to ``item_ids[items[i]]``."""

    vocabulary: pa.Array
    words: np.ndarray
    items: np.ndarray
    item_ids: pa.Array


class Postings:
    """A segment's posting lists as one sorted array, with the term ID in the high 32 bits and the position in the low 32."""

    def __init__(self, frequencies: np.ndarray, position_gaps: np.ndarray):
        self.frequencies = frequencies.astype(np.int64)
        self.firsts = np.cumsum(self.frequencies) - self.frequencies
        term_bits = np.repeat(np.arange(len(frequencies)) << 32, frequencies)
        self.entries = np.append(
            term_bits | np.cumsum(position_gaps, dtype=np.uint32),
            np.iinfo(np.int64).max,
        )

    def positions(self, term_ids: np.ndarray) -> np.ndarray:
        """Return the concatenated posting lists of the given terms."""
        return (
            self.entries[
                concat_ranges(self.firsts[term_ids], self.frequencies[term_ids])
            ]
            & SENTINEL_POSITION
        )

    def seek(self, term_ids: np.ndarray, positions: np.ndarray) -> np.ndarray:
        """Return each term's first posting at or after the given position, or ``SENTINEL_POSITION`` if there is none."""
        next_entries = self.entries[
            np.searchsorted(self.entries, (term_ids << 32) + positions)
        ]
        return np.where(
            next_entries >> 32 == term_ids,
            next_entries & SENTINEL_POSITION,
            SENTINEL_POSITION,
        )


@dataclass(frozen=True)
class PhraseIndex:
    """A persisted index that is built once and can be reused for any number of query sets."""

    spark: SparkSession
    path: str

    def documents(self) -> DataFrame:
        """Return ``doc_id``, ``text_hash`` and ``n_words`` for every indexed row."""
        return self._segments().select(inline("documents"))

    def search(
        self,
        items: DataFrame,
        window: int,
        slop: int = 0,
        block_bytes: int = QUERY_BLOCK_BYTES,
    ) -> DataFrame:
        """Find occurrences of any ``window`` consecutive words from the query items (``item_id``, ``text``).

        An item shorter than ``window`` is searched as a single phrase, and an item with no words is skipped.
        A phrase matches where a document contains its words in order, with at most ``slop`` intervening words
        in total. Returns ``doc_id``, ``text_hash``, ``item_id`` as a string, and the word range from ``start``
        to ``end`` (exclusive). Overlapping or adjacent matches of the same item are merged into one row.

        Items are broadcast in blocks of at most ``block_bytes``, and a larger item gets its own block. The
        index is scanned once per block.
        """
        if window < 1 or slop < 0:
            raise ValueError("a window needs a word, and slop cannot be negative")
        return union_all(
            self._search_block(_build_query_phrases(*block, window), slop)
            for block in _iter_query_blocks(items, block_bytes)
        )

    def _search_block(self, phrases: QueryPhrases, slop: int) -> DataFrame:
        broadcast_phrases = self.spark.sparkContext.broadcast(tuple(phrases))

        def search_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for segment in batch.to_struct_array():
                    yield _search_segment(
                        segment, QueryPhrases(*broadcast_phrases.value), slop
                    )

        matches_df = materialize(
            self._segments().mapInArrow(
                search_batches,
                f"{DOCUMENT_KEY_SCHEMA}, item_id string, start long, end long",
            )
        )
        broadcast_phrases.destroy()
        return matches_df

    def _segments(self) -> DataFrame:
        return self.spark.read.schema(SEGMENT_SCHEMA).parquet(self.path)


def build_index(docs: DataFrame, path: str) -> PhraseIndex:
    """Index all words in the documents and write the index to a new Parquet table.

    Null and empty texts have no words. A text larger than the segment size gets its own segment. Duplicate rows
    and rows with null IDs are indexed normally. Extra columns are ignored, and empty input produces an empty index.
    """
    write_parquet(
        map_text_batches(select_keyed_texts(docs), _build_segment, SEGMENT_SCHEMA),
        path,
        **SEGMENT_WRITE_OPTIONS,
    )
    return PhraseIndex(docs.sparkSession, path)


def _build_segment(docs: pa.RecordBatch) -> pa.RecordBatch:
    words = split_lowercase_words(docs["text"], ALPHANUMERIC_BYTES)
    entries = np.sort(words.codes.astype(np.int64) << 32 | np.arange(len(words.codes)))
    documents = (
        docs.select(DOCUMENT_KEY_COLUMNS)
        .append_column("n_words", pa.array(np.diff(words.bounds)))
        .to_struct_array()
    )
    term_bytes, term_offsets = get_bytes_and_offsets(words.vocabulary)
    segment = {
        "documents": to_list_array(documents, np.array([0, len(docs)])),
        "terms": [zstandard.compress(term_bytes, 1)],
        "term_lengths": [_compress_ints(np.diff(term_offsets))],
        "frequencies": [_compress_ints(np.bincount(words.codes))],
        # Deltas between posting lists can wrap around in uint32. The cumulative sum wraps the same way when decoding.
        "position_gaps": [
            _compress_ints(np.diff(entries.astype(np.uint32), prepend=np.uint32(0)))
        ],
    }
    return pa.record_batch(segment)


def _compress_ints(values: np.ndarray) -> bytes:
    """Compress 32-bit integers, splitting them into byte planes first because the high bytes are mostly zero."""
    return zstandard.compress(
        np.ascontiguousarray(
            values.astype("<u4").view(np.uint8).reshape(-1, 4).T
        ).tobytes(),
        1,
    )


def _decompress_ints(compressed: pa.Scalar) -> np.ndarray:
    byte_planes = np.frombuffer(
        zstandard.decompress(compressed.as_py()), np.uint8
    ).reshape(4, -1)
    return np.column_stack(byte_planes).view("<u4").ravel()


def _iter_query_blocks(
    items: DataFrame, block_bytes: int
) -> Iterator[tuple[list, list]]:
    item_ids, texts, size = [], [], 0
    queries_df = items.select(
        col("item_id").cast("string"), sanitize_text().cast("binary")
    )
    for item_id, text in queries_df.toLocalIterator():
        if texts and size + len(text) > block_bytes:
            yield item_ids, texts
            item_ids, texts, size = [], [], 0
        if text:
            item_ids.append(item_id)
            texts.append(bytes(text))
            size += len(text)
    yield item_ids, texts


def _build_query_phrases(item_ids: list, texts: list, window: int) -> QueryPhrases:
    words = split_lowercase_words(
        pa.array(texts, pa.large_binary()), ALPHANUMERIC_BYTES
    )
    word_counts = np.diff(words.bounds)
    phrase_counts = np.maximum(word_counts - window + 1, word_counts > 0)
    item_indices = np.repeat(np.arange(len(word_counts)), phrase_counts)
    positions = concat_ranges(words.bounds[:-1], phrase_counts)[:, None] + np.arange(
        window
    )
    word_ids = np.where(
        positions < words.bounds[item_indices + 1, None],
        words.codes.take(positions, mode="clip"),
        MISSING_WORD_ID,
    )
    distinct_phrases = np.unique(
        np.column_stack([item_indices.astype(word_ids.dtype), word_ids]), axis=0
    )
    return QueryPhrases(
        words.vocabulary,
        distinct_phrases[:, 1:],
        distinct_phrases[:, 0],
        pa.array(item_ids, pa.string()),
    )


def _search_segment(
    segment: pa.StructScalar, phrases: QueryPhrases, slop: int
) -> pa.RecordBatch:
    documents = pa.RecordBatch.from_struct_array(segment["documents"].values)
    doc_bounds = np.concatenate([[0], np.cumsum(documents["n_words"])])
    term_offsets = np.concatenate(
        [[0], np.cumsum(_decompress_ints(segment["term_lengths"]), dtype=np.int64)]
    )
    buffers = [
        None,
        pa.py_buffer(term_offsets),
        pa.py_buffer(zstandard.decompress(segment["terms"].as_py())),
    ]
    terms = pa.Array.from_buffers(pa.large_binary(), len(term_offsets) - 1, buffers)

    # Both lookup arrays get an extra trailing entry, which is selected by indexing with MISSING_WORD_ID (-1).
    word_to_term = pc.index_in(phrases.vocabulary, value_set=terms)
    is_present = np.append(word_to_term.is_valid().to_numpy(zero_copy_only=False), True)
    word_to_term = np.append(
        word_to_term.fill_null(0).to_numpy().astype(np.int64), MISSING_WORD_ID
    )
    candidate_phrases = np.flatnonzero(is_present[phrases.words].all(axis=1))

    spans = np.zeros((3, 0), np.int64)
    postings = Postings(
        _decompress_ints(segment["frequencies"]),
        _decompress_ints(segment["position_gaps"]),
    )
    for matched_rows, starts, ends in _find_occurrences(
        postings, word_to_term[phrases.words[candidate_phrases]], slop
    ):
        in_one_document = (
            ends <= doc_bounds[np.searchsorted(doc_bounds, starts, "right")]
        )
        new_spans = np.stack(
            [phrases.items[candidate_phrases[matched_rows]], starts, ends]
        )[:, in_one_document]
        spans = _merge_spans(np.hstack([spans, new_spans]), doc_bounds)

    item_indices, starts, ends = spans
    doc_indices = np.searchsorted(doc_bounds, starts, "right") - 1
    match_columns = {
        "item_id": phrases.item_ids.take(item_indices),
        "start": starts - doc_bounds[doc_indices],
        "end": ends - doc_bounds[doc_indices],
    }
    return pa.record_batch(
        {name: documents[name].take(doc_indices) for name in DOCUMENT_KEY_COLUMNS}
        | match_columns
    )


def _find_occurrences(
    postings: Postings, term_ids: np.ndarray, slop: int
) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield the row, start and end of each match in bounded batches. Each row of ``term_ids`` is one phrase.

    Candidate starts are the rarest term's postings minus its offset in the phrase. The remaining terms filter
    the candidates in order of increasing frequency, so long posting lists are only probed, never scanned.
    """
    frequencies = np.append(postings.frequencies, SENTINEL_POSITION)[term_ids]
    frequency_order = np.argsort(frequencies, axis=1)
    for batch_start, batch_end in split_ranges_by_size(
        frequencies.min(axis=1) * (slop + 1), CANDIDATE_BATCH_SIZE
    ):
        rows = np.arange(batch_start, batch_end)
        rarest_terms = term_ids[rows, frequency_order[rows, 0]]
        rows = np.repeat(rows, postings.frequencies[rarest_terms])
        starts = (postings.positions(rarest_terms) - frequency_order[rows, 0])[
            :, None
        ] - np.arange(slop + 1)
        candidates = np.unique(((rows[:, None] << 32) + starts)[starts >= 0])
        rows = candidates >> 32
        starts = candidates & SENTINEL_POSITION

        for rank in range(1, term_ids.shape[1]):
            offsets = frequency_order[rows, rank]
            probe_terms = term_ids[rows, offsets]
            within_slop = (probe_terms == MISSING_WORD_ID) | (
                postings.seek(probe_terms, starts + offsets) <= starts + offsets + slop
            )
            rows = rows[within_slop]
            starts = starts[within_slop]

        # With slop, terms can be near their expected positions but out of order. Take the earliest in-order match.
        ends = (
            np.where(
                postings.seek(term_ids[rows, 0], starts) == starts,
                starts,
                SENTINEL_POSITION,
            )
            + 1
        )
        for probe_terms in term_ids[rows].T[1:]:
            ends = np.where(
                probe_terms == MISSING_WORD_ID,
                ends,
                postings.seek(probe_terms, ends) + 1,
            )
        is_match = (
            ends - starts <= (term_ids[rows] != MISSING_WORD_ID).sum(axis=1) + slop
        )
        yield rows[is_match], starts[is_match], ends[is_match]


def _merge_spans(spans: np.ndarray, doc_bounds: np.ndarray) -> np.ndarray:
    """Merge overlapping or adjacent (item, start, end) spans that belong to the same item and document."""
    item_indices, starts, ends = spans[:, np.lexsort(spans[::-1])]
    running_max_end = np.maximum.accumulate((item_indices << 32) + ends)
    is_new_span = (
        (item_indices << 32) + starts > np.append(-1, running_max_end)[:-1]
    ) | np.isin(starts, doc_bounds)
    return np.stack(
        [
            item_indices[is_new_span],
            starts[is_new_span],
            running_max_end[np.roll(is_new_span, -1)] & SENTINEL_POSITION,
        ]
    )
