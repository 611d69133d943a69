"""Remove duplicate and near-duplicate paragraphs from documents using MinHash LSH (Broder, 1997)."""

from collections.abc import Callable
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_position,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    explode,
    flatten,
    greatest,
    lag,
    lead,
    struct,
    when,
    xxhash64,
    zip_with,
)

from pressbox.llm.batches import to_list_array, map_text_batches
from pressbox.llm.documents import (
    DOCUMENT_KEY_COLUMNS,
    DOCUMENT_KEY_SCHEMA,
    build_document_key,
    select_keyed_texts,
)
from pressbox.llm.paragraphs import HashedTexts, DedupConfig
from pressbox.llm.similar_paragraphs import (
    TILE_ROWS,
    find_lsh_candidates,
    build_verified_edges,
)
from pressbox.llm.words import NON_WHITESPACE_BYTES, match_byte_class
from pressbox.operators.components import connected_components
from pressbox.operators.joins import join_lookup
from pressbox.sources.scratch import release_materialized, materialize

DEDUP_UNIT_SCHEMA = (
    f"{DOCUMENT_KEY_SCHEMA}, start int, end int, digest long, bands array<long>"
)
DEDUPED_TEXT_SCHEMA = "doc_id long, text string, n_removed_spans long, n_removed_words long, n_repeated_words long"


def find_duplicate_spans(
    docs: DataFrame, rules: DedupConfig = DedupConfig(), tile_rows: int = TILE_ROWS
) -> DataFrame:
    """Find near-duplicate paragraphs, and exact duplicate passages within and across paragraphs.

    Paragraphs are deduplicated by digest and bucketed by MinHash band. Candidates are verified by exact
    Jaccard similarity and clustered into connected components. Passages are found by exact match on their
    excerpts (see ``HashedTexts.excerpts``), and each removed passage is extended as far as its words match
    the first occurrence. Words, shingles and digests are 64-bit hashes.

    Returns one row per occurrence in each cluster with multiple occurrences: ``doc_id``, ``text_hash``, the word
    range ``[start, end)``, ``cluster``, ``first_doc_id`` and ``removed``. A cluster's first occurrence, ordered by
    id and then position, is kept, along with any occurrences that overlap it. The rest are marked as removed.

    Null, empty and short texts have no duplicates. Long texts are not truncated. Rows with the same id and
    text count as one document, not as duplicates of each other. ``text_hash`` breaks ties between texts with
    the same id, and null ids sort last. Other columns are ignored, and empty input produces empty output.
    """
    texts = select_keyed_texts(docs)
    units = materialize(
        map_text_batches(
            texts, partial(_extract_dedup_units, rules=rules), DEDUP_UNIT_SCHEMA
        )
    )
    paragraphs = units.where(col("bands").isNotNull())
    candidates = materialize(find_lsh_candidates(paragraphs))
    shingles = materialize(_fetch_shingles(texts, paragraphs, candidates, rules))
    labels = connected_components(
        build_verified_edges(candidates, shingles, rules.similarity, tile_rows)
    )
    release_materialized(candidates, shingles)

    duplicate_digests = (
        units.groupBy("digest").count().where("count > 1").select("digest")
    )
    clusters = duplicate_digests.join(
        labels.toDF("digest", "cluster"), "digest", "full"
    )
    clusters = clusters.withColumn("cluster", coalesce("cluster", "digest"))
    duplicate_spans = materialize(
        join_lookup(units.drop("bands"), clusters, ["digest"], "inner")
        .drop("digest")
        .distinct()
    )
    release_materialized(units)

    flagged_spans = materialize(_flag_spans_for_removal(duplicate_spans, rules))
    release_materialized(duplicate_spans)
    extended_spans = flagged_spans.where("NOT outermost").unionByName(
        _extend_matches(flagged_spans.where("outermost"), texts, rules)
    )
    return extended_spans.select(
        *DOCUMENT_KEY_COLUMNS,
        "start",
        "end",
        "cluster",
        col("first.key.doc_id").alias("first_doc_id"),
        "removed",
    )


def remove_duplicate_spans(docs: DataFrame, duplicate_spans: DataFrame) -> DataFrame:
    """Remove the ``duplicate_spans`` flagged as ``removed`` from the documents.

    Returns one row per input row: ``doc_id``, the deduplicated ``text``, ``n_removed_spans``, ``n_removed_words``
    and ``n_repeated_words``, which also counts the retained first occurrences.

    Overlapping or adjacent spans are merged. Of the whitespace on either side of a removed span, the side with
    more line breaks is kept. Texts without duplicates are returned unchanged, and null texts become empty strings.
    """
    span = array("start", "end", col("removed").cast("int"))
    spans_by_doc = duplicate_spans.groupBy(build_document_key().alias("key")).agg(
        flatten(collect_set(span)).alias("spans")
    )
    texts_with_spans = join_lookup(
        select_keyed_texts(docs).withColumn("key", build_document_key()),
        spans_by_doc,
        ["key"],
    )
    return map_text_batches(
        texts_with_spans.select("doc_id", "text", "spans"),
        _remove_spans_from_batch,
        DEDUPED_TEXT_SCHEMA,
    )


def _extract_dedup_units(docs: pa.RecordBatch, rules: DedupConfig) -> pa.RecordBatch:
    """Return the paragraphs with their LSH bands, followed by the excerpts with null bands."""
    texts = HashedTexts(docs["text"], rules)
    starts, ends = texts.paragraphs()
    digests, bands = texts.signatures(starts, ends)
    excerpt_starts, excerpt_digests = texts.excerpts()

    starts = np.append(starts, excerpt_starts)
    ends = np.append(ends, excerpt_starts + rules.min_words)
    doc_indices = np.searchsorted(texts.words.bounds, starts, "right") - 1
    band_lists = to_list_array(
        bands.ravel(), np.arange(len(bands) + 1) * bands.shape[1]
    )
    unit_columns = {
        "start": (starts - texts.words.bounds[doc_indices]).astype(np.int32),
        "end": (ends - texts.words.bounds[doc_indices]).astype(np.int32),
        "digest": np.append(digests, excerpt_digests),
        "bands": pa.concat_arrays(
            [band_lists, pa.nulls(len(excerpt_starts), band_lists.type)]
        ),
    }
    return pa.record_batch(
        {name: docs[name].take(doc_indices) for name in DOCUMENT_KEY_COLUMNS}
        | unit_columns
    )


def _fetch_shingles(
    texts: DataFrame, paragraphs: DataFrame, candidates: DataFrame, rules: DedupConfig
) -> DataFrame:
    """Return each candidate's ``digest`` and distinct ``shingles``, computed from one of its occurrences.

    Rereading the texts for the few candidates is cheaper than storing shingles for every paragraph.
    """
    candidate_paragraphs = (
        paragraphs.drop("bands")
        .dropDuplicates(["digest"])
        .join(candidates.select("digest").distinct(), "digest")
    )
    spans = candidate_paragraphs.select(
        col("digest").alias("tag"), _build_span_location().alias("place")
    )
    return _fetch_span_hashes(
        texts, spans, rules, shingles=HashedTexts.shingle_set
    ).withColumnRenamed("tag", "digest")


def _flag_spans_for_removal(
    duplicate_spans: DataFrame, rules: DedupConfig
) -> DataFrame:
    """Add the cluster's ``first`` location, a ``removed`` flag, and ``outermost`` for excerpts at a removed passage's edge."""
    clusters = duplicate_spans.groupBy("cluster").agg(
        F.min(_build_span_location()).alias("first"), count("*").alias("n")
    )
    flagged_spans = join_lookup(
        duplicate_spans, clusters.where("n > 1").drop("n"), ["cluster"], "inner"
    )
    flagged_spans = flagged_spans.withColumn(
        "removed", col("start") >= _get_first_occurrence_end()
    )
    is_removed_excerpt = col("removed") & (col("end") - col("start") == rules.min_words)
    doc_window = Window.partitionBy(*DOCUMENT_KEY_COLUMNS, is_removed_excerpt).orderBy(
        "start", "cluster"
    )
    is_interior = (lag("end").over(doc_window) >= col("start")) & (
        lead("start").over(doc_window) <= col("end")
    )
    return flagged_spans.withColumn(
        "outermost", is_removed_excerpt & ~is_interior.eqNullSafe(True)
    )


def _extend_matches(
    excerpts: DataFrame, texts: DataFrame, rules: DedupConfig
) -> DataFrame:
    """Extend each excerpt's ``start`` and ``end`` while the surrounding words match those of its ``first`` occurrence."""
    locations = excerpts.select(
        explode(array(_build_span_location(), "first")).alias("place")
    ).distinct()
    context_readers = {
        "before": HashedTexts.words_before,
        "after": HashedTexts.words_after,
    }
    contexts = materialize(
        _fetch_span_hashes(
            texts,
            locations.withColumn("tag", xxhash64("place")),
            rules,
            **context_readers,
        )
    )
    with_context = excerpts.withColumns(
        {"tag": xxhash64(_build_span_location()), "first_tag": xxhash64("first")}
    )
    with_context = join_lookup(with_context, contexts, ["tag"], "inner")
    with_context = join_lookup(
        with_context,
        contexts.toDF(*(f"first_{name}" for name in contexts.columns)),
        ["first_tag"],
        "inner",
    )

    def count_matching_words(side: str) -> Column:
        matches = array_append(
            zip_with(
                side,
                f"first_{side}",
                lambda word, first_word: word.eqNullSafe(first_word),
            ),
            False,
        )
        return array_position(matches, False).cast("int") - 1

    start = greatest(
        col("start") - count_matching_words("before"), _get_first_occurrence_end()
    )
    end = col("end") + count_matching_words("after")
    return with_context.withColumns({"start": start, "end": end}).select(
        excerpts.columns
    )


def _build_span_location() -> Column:
    return struct(build_document_key().alias("key"), "start", "end")


def _get_first_occurrence_end() -> Column:
    """Return the end offset of the retained first occurrence if it is in the row's document, otherwise 0."""
    return when(build_document_key() == col("first.key"), col("first.end")).otherwise(0)


def _fetch_span_hashes(
    texts: DataFrame, spans: DataFrame, rules: DedupConfig, **readers: Callable
) -> DataFrame:
    """Return one row per span ``tag``, with a column of the hashes that each ``HashedTexts`` reader returns at its ``place``."""

    def read_hashes(docs: pa.RecordBatch) -> pa.RecordBatch:
        hashed_texts = HashedTexts(docs["text"], rules)
        requested_spans = docs["wanted"].flatten()
        doc_indices = np.repeat(np.arange(len(docs)), docs["wanted"].value_lengths())
        locations = list(
            zip(
                doc_indices.tolist(),
                requested_spans.field("start").to_pylist(),
                requested_spans.field("end").to_pylist(),
            )
        )
        columns = {"tag": requested_spans.field("tag")}
        for name, reader in readers.items():
            hashes = [reader(hashed_texts, *location) for location in locations]
            columns[name] = to_list_array(
                np.concatenate(hashes).view(np.int64), np.cumsum([0, *map(len, hashes)])
            )
        return pa.record_batch(columns)

    span_list = collect_list(struct("tag", "place.start", "place.end"))
    spans_by_doc = spans.groupBy("place.key").agg(span_list.alias("wanted"))
    texts_with_spans = join_lookup(
        texts.withColumn("key", build_document_key()), spans_by_doc, ["key"], "inner"
    ).select("text", "wanted")
    schema = ", ".join(["tag long", *(f"{name} array<long>" for name in readers)])
    return map_text_batches(texts_with_spans, read_hashes, schema).dropDuplicates(
        ["tag"]
    )


def _remove_spans_from_batch(docs: pa.RecordBatch) -> pa.RecordBatch:
    texts = docs["text"].cast(pa.large_binary()).to_pylist()
    counts = np.zeros((3, len(docs)), np.int64)
    for row in np.flatnonzero(docs["spans"].is_valid()):
        spans = docs["spans"][row].values.to_numpy().reshape(-1, 3)
        removed_mask = _build_coverage_mask(spans[spans[:, 2] == 1])
        merged_spans = _find_mask_boundaries(removed_mask).reshape(-1, 2)
        texts[row], counts[:, row] = _remove_word_spans(texts[row], merged_spans), (
            len(merged_spans),
            removed_mask.sum(),
            _build_coverage_mask(spans).sum(),
        )
    count_columns = dict(
        zip(("n_removed_spans", "n_removed_words", "n_repeated_words"), counts)
    )
    return pa.record_batch(
        {"doc_id": docs["doc_id"], "text": pa.array(texts, docs["text"].type)}
        | count_columns
    )


def _build_coverage_mask(spans: np.ndarray) -> np.ndarray:
    """Return a boolean mask of the words covered by any span, up to the end of the last span."""
    end_counts = np.bincount(spans[:, 1])
    return (
        np.cumsum(np.bincount(spans[:, 0], minlength=len(end_counts)) - end_counts) > 0
    )


def _remove_word_spans(text: bytes, spans: np.ndarray) -> bytes:
    """Remove the words in each ``[start, end)`` span from the text."""
    # Gap i is the whitespace before word i; the last gap is the trailing whitespace.
    gaps = np.concatenate(
        [
            [0],
            _find_mask_boundaries(match_byte_class(text, NON_WHITESPACE_BYTES)),
            [len(text)],
        ]
    ).reshape(-1, 2)
    parts, cursor = [], 0
    for start, end in spans:
        gap_before = text[slice(*gaps[start])]
        gap_after = text[slice(*gaps[end])]
        is_interior = start > 0 and end < len(gaps) - 1
        parts += [
            text[cursor : gaps[start, 0]],
            (
                max(gap_before, gap_after, key=lambda gap: gap.count(b"\n"))
                if is_interior
                else b""
            ),
        ]
        cursor = gaps[end, 1]
    return b"".join([*parts, text[cursor:]])


def _find_mask_boundaries(mask: np.ndarray) -> np.ndarray:
    """Return the alternating start and end indices of each run of true values."""
    return np.flatnonzero(np.diff(mask, prepend=False, append=False))
