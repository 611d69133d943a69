"""Detect and remove training documents that contain benchmark passages."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    array,
    array_sort,
    coalesce,
    collect_set,
    greatest,
    lit,
    struct,
    zeroifnull,
)

from pressbox.llm.documents import build_document_key, drop_documents
from pressbox.llm.phrase_index import PhraseIndex, build_index
from pressbox.operators.joins import join_lookup
from pressbox.sources.files import remove_temporary_folder
from pressbox.sources.scratch import create_scratch_folder

WINDOW_WORDS = 10


def measure_contamination(
    index: PhraseIndex,
    benchmark: DataFrame,
    window_size: int = WINDOW_WORDS,
    slop: int = 0,
) -> DataFrame:
    """Measure how much of each indexed document overlaps with the benchmark (``item_id``, ``text``).

    A word counts as a hit if it is part of a match of ``window_size`` consecutive words of an item, or of an
    entire shorter item; see ``PhraseIndex.search``. Returns, for every indexed row: ``doc_id``, ``n_words``,
    ``n_hit``, ``item_ids`` (the matched items, sorted as strings), ``contaminated`` and ``text_hash``.

    Null and empty texts, on either side, have no words and match nothing. Long texts are searched in
    full. Duplicate documents each get the same result, and item ids are deduplicated. An item with a
    null id produces hits but is omitted from ``item_ids``. Other columns are ignored. An empty index
    returns no rows, and an empty benchmark marks no document as contaminated.
    """
    matches = index.search(benchmark, window_size, slop)
    hits = matches.groupBy(build_document_key().alias("key")).agg(
        _count_covered_words(array_sort(collect_set(struct("start", "end")))).alias(
            "n_hit"
        ),
        array_sort(collect_set("item_id")).alias("item_ids"),
    )
    return join_lookup(
        index.documents().withColumn("key", build_document_key()), hits, ["key"]
    ).select(
        "doc_id",
        "n_words",
        zeroifnull("n_hit").alias("n_hit"),
        coalesce("item_ids", array().cast("array<string>")).alias("item_ids"),
        hits["n_hit"].isNotNull().alias("contaminated"),
        "text_hash",
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    window_size: int = WINDOW_WORDS,
    slop: int = 0,
) -> DataFrame:
    """Drop the rows that ``measure_contamination`` would flag, preserving all columns. Uses a temporary index."""
    folder = create_scratch_folder(docs.sparkSession, "index")
    matches = build_index(docs, f"{folder}/segments").search(
        benchmark, window_size, slop
    )
    remove_temporary_folder(docs.sparkSession, folder)
    return drop_documents(docs, matches)


def _count_covered_words(spans: Column) -> Column:
    """Count the words covered by at least one span. The spans must be sorted by start."""

    def merge_span(acc: Column, span: Column) -> Column:
        max_end = greatest(acc["reach"], span["end"])
        word_count = acc["words"] + max_end - greatest(acc["reach"], span["start"])
        return struct(word_count.alias("words"), max_end.alias("reach"))

    zero = lit(0).cast("long")
    return aggregate(
        spans, struct(zero.alias("words"), zero.alias("reach")), merge_span
    )["words"]
