"""Queries that run each operator on a full table with default settings, given a SparkSession and the tables directory."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    length,
    lower,
    lpad,
    sha2,
    size,
    substring_index,
    transform,
    when,
)

from pressbox.llm.decontamination import measure_contamination
from pressbox.llm.exact_dedup import find_exact_duplicates
from pressbox.llm.licenses import scan_licenses
from pressbox.llm.packing import pack_documents
from pressbox.llm.phrase_index import build_index
from pressbox.llm.quality import fit_quality_model
from pressbox.llm.simhash import find_near_duplicates
from pressbox.llm.substring_dedup import remove_duplicate_spans, find_duplicate_spans
from pressbox.llm.token_shards import write_token_shards
from pressbox.llm.warc import (
    normalise_archives,
    read_index,
    read_records,
    write_archives,
)
from pressbox.sources.files import remove_temporary_folder
from pressbox.sources.scratch import create_scratch_folder


def read_table(spark: SparkSession, tables: str, name: str) -> DataFrame:
    """Read the named Parquet table from the ``tables`` directory."""
    return spark.read.parquet(f"{tables}/{name}.parquet")


def quality_scores(spark: SparkSession, tables: str) -> DataFrame:
    """Return each document's probability of being clean and a keep flag, from a model fitted on the unlabeled corpus."""
    docs = read_table(spark, tables, "documents")
    return fit_quality_model(docs).score(docs)


def documents_without_repeats(spark: SparkSession, tables: str) -> DataFrame:
    """Remove paragraphs and passages that occur earlier in the corpus, and report how much was removed per document."""
    docs = read_table(spark, tables, "documents")
    return remove_duplicate_spans(docs, find_duplicate_spans(docs))


def benchmark_overlap(spark: SparkSession, tables: str) -> DataFrame:
    """Count the words in each document covered by benchmark 10-grams, and summarize the matching benchmark items."""
    index = build_index(
        read_table(spark, tables, "documents"),
        f"{create_scratch_folder(spark, 'index')}/segments",
    )
    return measure_contamination(index, read_table(spark, tables, "benchmark")).select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("long").alias("n_items"),
        sha2(array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
    )


def packing_plan(spark: SparkSession, tables: str) -> DataFrame:
    """Return the sequence and offset of each document chunk when packed into 4096-token sequences."""
    return pack_documents(read_table(spark, tables, "documents"))


def exact_copies(spark: SparkSession, tables: str) -> DataFrame:
    """Map each document to the canonical document of its exact-duplicate group, ignoring whitespace."""
    duplicates_df = find_exact_duplicates(read_table(spark, tables, "documents"))
    return duplicates_df.select(
        "doc_id",
        "keep_id",
        "group_size",
        "kept",
        lower(F.hex("digest")).alias("text_sha256"),
    )


def declared_licenses(spark: SparkSession, tables: str) -> DataFrame:
    """Return each document's most restrictive license and all its notices formatted as ``license:start:end``."""
    return scan_licenses(read_table(spark, tables, "documents")).select(
        "doc_id",
        "license",
        "category",
        "coverage",
        size("notices").cast("long").alias("n_notices"),
        _format_spans(col("notices"), "license").alias("notices"),
    )


def near_copies(spark: SparkSession, tables: str) -> DataFrame:
    """Return each document's SimHash over three-word shingles and its near-duplicate cluster (Hamming distance <= 2)."""
    return find_near_duplicates(read_table(spark, tables, "documents")).select(
        "doc_id",
        lpad(lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"),
        "component_id",
        "kept",
    )


def archived_pages(spark: SparkSession, tables: str) -> DataFrame:
    """Write pages to WARC archives, make the archives seekable, and return the record metadata read back for each page."""
    raw_dir = create_scratch_folder(spark, "warc")
    seekable_dir = f"{create_scratch_folder(spark, 'warc')}/archives"
    normalise_archives(
        write_archives(read_table(spark, tables, "pages"), f"{raw_dir}/archives"),
        seekable_dir,
    )
    remove_temporary_folder(spark, raw_dir)

    # Compute size and digest from the payload for responses. Revisit records have no payload, so use their stated values.
    is_revisit = col("record_type") == "revisit"
    stated_digest = substring_index("stated_digest", ":", -1)
    return read_records(read_index(spark, seekable_dir)).select(
        "page_id",
        when(is_revisit, col("stated_bytes"))
        .otherwise(length("payload"))
        .alias("payload_bytes"),
        when(is_revisit, stated_digest)
        .otherwise(sha2("payload", 256))
        .alias("payload_digest"),
        "record_type",
        "refers_to",
    )


def stored_tokens(spark: SparkSession, tables: str) -> DataFrame:
    """Write binary token shards, and return each document's location and a checksum of the token IDs read back."""
    shards = write_token_shards(
        read_table(spark, tables, "documents"),
        f"{create_scratch_folder(spark, 'tokens')}/shards",
    )
    return shards.documents().select(
        "doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32")
    )


def _format_spans(spans: Column, label_field: str) -> Column:
    return array_join(
        transform(
            spans,
            lambda span: concat_ws(":", span[label_field], span["start"], span["end"]),
        ),
        ",",
    )
