"""Exact deduplication by a tree merge of sorted digest runs, using only DataFrame operations."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    col,
    lit,
    monotonically_increasing_id,
    octet_length,
    regexp_replace,
    row_number,
    sha2,
    shiftright,
    spark_partition_id,
    struct,
    unhex,
    xxhash64,
)

from pressbox.llm.documents import (
    DOCUMENT_KEY_COLUMNS,
    build_document_key,
    keep_documents,
    select_keyed_texts,
)
from pressbox.operators.joins import join_lookup
from pressbox.sources.scratch import release_materialized, materialize

# Matches any whitespace run except a single space, which is already normalized.
IRREGULAR_WHITESPACE_PATTERN = r"[\x20\x09-\x0D]{2,}|[\x09-\x0D]"
# The digest plus two independently computed collision checks: byte length and checksum.
SIGNATURE_COLUMNS = ["digest", "n_bytes", "checksum"]
# The merge key. ``variant`` distinguishes different texts whose signatures collide.
VERIFIED_DIGEST_COLUMNS = [*SIGNATURE_COLUMNS, "variant"]
# Maximum number of 64-bit words in the Bloom filter of duplicate signatures, which also caps the broadcast row count.
BLOOM_FILTER_WORDS = 1 << 20


def sha256(text: Column) -> Column:
    """Return the 32-byte binary SHA-256 digest of a text column."""
    return unhex(sha2(text, 256))


def find_exact_duplicates(
    docs: DataFrame,
    fan_in: int = 8,
    digest: Callable[[Column], Column] = sha256,
    checksum: Callable[[Column], Column] = xxhash64,
    compare_texts: bool = True,
) -> DataFrame:
    """Group documents whose texts are identical after collapsing each run of ASCII whitespace to one space.

    Returns, for every input row: ``doc_id``, ``keep_id`` (the smallest id in its group), ``group_size``,
    ``kept``, the binary ``digest`` of the normalized text, and ``text_hash``.

    Each input partition forms a sorted run of distinct digests. At every level, a run is merged into the
    run whose id is its own with the next base-``fan_in`` digit zeroed. This is a binomial tree reduction
    taken ``log2(fan_in)`` steps at a time. Every merge keeps the smallest id among the entries with the
    same digest, length and independent checksum. Runs are partitioned by digest, so even the root is
    distributed across tasks, and a group of any size contributes at most ``fan_in`` rows to a merge.
    The tree merge never shuffles the texts themselves.

    Merged texts are then compared byte by byte. On a hash collision, the texts get distinct variants and the
    runs are merged again, so the result is exact for any digest function. This check rescans the texts and
    shuffles those that pass a Bloom filter of duplicate signatures. Tens of millions of signatures saturate
    the filter, and then every distinct text is shuffled once. Disable ``compare_texts`` to rely on hashes alone.

    Null and empty texts form one group; a whitespace-only text is not empty. If rows tie for the smallest
    id, exactly one is kept. A null id is kept only if its group has no non-null id. Texts of any length are
    treated alike, other columns are ignored, and empty input returns no rows.
    """
    if fan_in < 2:
        raise ValueError("a merge needs a fan_in of at least 2")
    text = col("text")
    texts = select_keyed_texts(docs).withColumn(
        "text", regexp_replace(text, IRREGULAR_WHITESPACE_PATTERN, " ")
    )
    texts = texts.withColumns(
        {
            "digest": digest(text),
            "n_bytes": octet_length(text),
            "checksum": checksum(text),
        }
    )
    entries = _build_run_entries(texts.withColumn("variant", lit(0)))
    groups = materialize(merge_runs(entries, fan_in))
    if compare_texts:
        distinct_texts = (
            _prefilter_by_signature(texts, groups.where("group_size > 1"))
            .select(*SIGNATURE_COLUMNS, "text")
            .distinct()
        )
        collisions = materialize(
            distinct_texts.groupBy(SIGNATURE_COLUMNS).count().where("count > 1")
        )
        if not collisions.isEmpty():
            variant = row_number().over(
                Window.partitionBy(*SIGNATURE_COLUMNS).orderBy("text")
            )
            variants = materialize(
                distinct_texts.join(collisions, SIGNATURE_COLUMNS).withColumn(
                    "variant", variant
                )
            )
            release_materialized(entries, groups)
            entries = _build_run_entries(
                join_lookup(texts, variants, [*SIGNATURE_COLUMNS, "text"]).fillna(
                    0, ["variant"]
                )
            )
            groups = materialize(merge_runs(entries, fan_in))
            release_materialized(variants)
        release_materialized(collisions)
    return join_lookup(entries, groups, VERIFIED_DIGEST_COLUMNS, "inner").select(
        "doc_id",
        col("smallest.key.doc_id").alias("keep_id"),
        "group_size",
        (col("row") == col("smallest.row")).alias("kept"),
        "digest",
        "text_hash",
    )


def drop_exact_duplicates(docs: DataFrame, compare_texts: bool = True) -> DataFrame:
    """Return the rows that ``find_exact_duplicates`` marks as ``kept``, preserving all columns."""
    return keep_documents(
        docs, find_exact_duplicates(docs, compare_texts=compare_texts).where("kept")
    )


def merge_runs(entries: DataFrame, fan_in: int) -> DataFrame:
    """Merge all runs into run 0, returning the ``smallest`` entry and ``group_size`` for each verified digest."""
    max_run_id = entries.agg(F.max("run")).first()[0] or 0
    runs = entries.withColumns(
        {
            "smallest": struct(build_document_key().alias("key"), "row"),
            "group_size": lit(1),
        }
    )
    stride = 1
    while True:
        stride *= fan_in
        reassigned = runs.withColumn("run", col("run") - col("run") % stride)
        # Spark uses sort-based aggregation for the min of a struct, so each side of the exchange merges sorted rows.
        runs = reassigned.groupBy("run", *VERIFIED_DIGEST_COLUMNS).agg(
            F.min("smallest").alias("smallest"), F.sum("group_size").alias("group_size")
        )
        if stride > max_run_id:
            return runs.drop("run")


def _build_run_entries(texts: DataFrame) -> DataFrame:
    """Assign each row a ``run`` and ``row`` id, and materialize the result so the ids stay stable on recomputation."""
    run_id = spark_partition_id().cast("long")
    row_id = monotonically_increasing_id()
    return materialize(
        texts.select(
            *DOCUMENT_KEY_COLUMNS,
            *VERIFIED_DIGEST_COLUMNS,
            run_id.alias("run"),
            row_id.alias("row")
        )
    )


def _prefilter_by_signature(texts: DataFrame, signatures: DataFrame) -> DataFrame:
    """Keep the texts that pass a Bloom filter of ``signatures``. The result may include false positives."""
    signature_hash = xxhash64("n_bytes", "checksum")
    word_index = shiftright(signature_hash, 6).bitwiseAND(BLOOM_FILTER_WORDS - 1)
    bit_mask = call_function(
        "shiftleft", lit(1).cast("long"), signature_hash.bitwiseAND(63).cast("int")
    )
    bloom_filter = signatures.groupBy(word_index.alias("word")).agg(
        bit_or(bit_mask).alias("bits")
    )
    return (
        texts.withColumn("word", word_index)
        .join(broadcast(bloom_filter), "word")
        .where(col("bits").bitwiseAND(bit_mask) != 0)
    )
