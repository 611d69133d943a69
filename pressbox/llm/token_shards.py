"""Store a corpus as binary shards of token ids, each a wavelet matrix that can be queried without decoding.

A shard is a single checksummed Zstandard frame. It contains the 8 magic bytes ``WAVELET1`` and five arrays
in NumPy's ``.npy`` format: the document ids, their null mask, the document boundary offsets, the matrix's
alphabet, and its bit planes. A ``manifest`` table in the same directory lists the shards.
"""

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from io import BytesIO

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, lit, spark_partition_id

from pressbox.llm.batches import (
    SMALL_ARROW_BATCH_CONF,
    split_at_boundaries,
    text_slices,
)
from pressbox.llm.documents import select_keyed_texts
from pressbox.llm.task_files import (
    create_file,
    create_output_dir,
    open_file,
    repartition_file_listing,
)
from pressbox.llm.tokens import EOS_TOKEN_ID, DocumentEncoder, broadcast_encoder
from pressbox.llm.wavelet import BitPlane, WaveletMatrix
from pressbox.runtime import session_defaults
from pressbox.sources.files import qualify_path
from pressbox.sources.parquet import write_parquet
from pressbox.sources.scratch import release_materialized, materialize

MAGIC = b"WAVELET1"
SHARD_ENTRY_SCHEMA = (
    "part long, name string, start long, n_documents long, n_tokens long"
)


@dataclass
class Shard:
    """Concatenated whole documents, where ``doc_ids[i]`` spans token positions ``[bounds[i], bounds[i + 1])``."""

    doc_ids: pa.Array
    bounds: np.ndarray
    matrix: WaveletMatrix

    def write(self, path: str) -> None:
        """Write the shard to a single file."""
        buffer = BytesIO()
        buffer.write(MAGIC)
        planes = np.stack([plane.words for plane in self.matrix.planes])
        for array in (
            self.doc_ids.fill_null(0),
            self.doc_ids.is_null(),
            self.bounds,
            self.matrix.alphabet,
            planes,
        ):
            np.save(buffer, np.asarray(array), allow_pickle=False)
        with create_file(path) as file:
            file.write(
                zstandard.ZstdCompressor(level=1, write_checksum=True).compress(
                    buffer.getvalue()
                )
            )

    @classmethod
    def read(cls, path: str) -> "Shard":
        """Read a shard file, raising an error if it is corrupt."""
        with open_file(path) as file:
            buffer = BytesIO(zstandard.decompress(file.read()))
        if buffer.read(len(MAGIC)) != MAGIC:
            raise ValueError(f"{path} is no shard of token ids")
        doc_ids, null_mask, bounds, alphabet, planes = (
            np.load(buffer) for _ in range(5)
        )
        matrix = WaveletMatrix(
            alphabet, [BitPlane(words, int(bounds[-1])) for words in planes]
        )
        return cls(pa.array(doc_ids, mask=null_mask), bounds, matrix)

    def owners(self, positions: np.ndarray) -> np.ndarray:
        """Return the index of the document containing each shard-local position."""
        return np.searchsorted(self.bounds, positions, "right") - 1


@dataclass(frozen=True)
class TokenShards:
    """Reader for a directory of shards. A ``position`` is a zero-based token offset into the whole corpus."""

    spark: SparkSession
    folder: str

    def manifest(self) -> DataFrame:
        """Return each shard's file ``name``, ``start`` position, ``n_documents`` and ``n_tokens``."""
        return self.spark.read.parquet(f"{self.folder}/manifest")

    def documents(self) -> DataFrame:
        """Return each document's ``doc_id``, ``start``, ``n_tokens`` and ``ids`` (packed as little-endian uint32)."""

        def decode_documents(shard: Shard, shard_start: int) -> dict:
            ids = pa.array(
                [
                    doc_tokens.tobytes()
                    for doc_tokens in split_at_boundaries(
                        shard.matrix.ids(), shard.bounds
                    )
                ],
                pa.binary(),
            )
            token_counts = np.diff(shard.bounds)
            return {
                "doc_id": shard.doc_ids,
                "start": shard_start + shard.bounds[:-1],
                "n_tokens": token_counts,
                "ids": ids,
            }

        return self._map(
            self.manifest(),
            decode_documents,
            "doc_id long, start long, n_tokens long, ids binary",
        )

    def count(self, token_ids: Sequence[int]) -> DataFrame:
        """Return ``n_occurrences`` for each requested ``token_id``, using wavelet matrix rank queries."""
        distinct_ids = sorted(set(token_ids))

        def count_tokens(shard: Shard, _: int) -> dict:
            counts = map(shard.matrix.count, distinct_ids)
            return {
                "token_id": pa.array(distinct_ids, pa.int64()),
                "n": pa.array(counts, pa.int64()),
            }

        counts = self._map(self.manifest(), count_tokens, "token_id long, n long")
        return counts.groupBy("token_id").agg(F.sum("n").alias("n_occurrences"))

    def occurrences(self, token_id: int) -> DataFrame:
        """Return the ``position``, ``doc_id`` and in-document ``offset`` of each occurrence, using select queries."""

        def find_occurrences(shard: Shard, shard_start: int) -> dict:
            positions = shard.matrix.places(token_id)
            doc_indices = shard.owners(positions)
            offsets = positions - shard.bounds[doc_indices]
            return {
                "position": shard_start + positions,
                "doc_id": shard.doc_ids.take(doc_indices),
                "offset": offsets,
            }

        return self._map(
            self.manifest(), find_occurrences, "position long, doc_id long, offset long"
        )

    def tokens(self, start: int, end: int) -> DataFrame:
        """Return ``position``, ``doc_id`` and ``token_id`` for ``[start, end)``, reading only the overlapping shards."""

        def read_tokens(shard: Shard, shard_start: int) -> dict:
            positions = np.arange(
                max(start - shard_start, 0), min(end - shard_start, shard.bounds[-1])
            )
            ids = shard.matrix.access(positions).astype(np.int64)
            return {
                "position": shard_start + positions,
                "doc_id": shard.doc_ids.take(shard.owners(positions)),
                "token_id": ids,
            }

        overlapping_shards = self.manifest().where(
            (col("start") < end) & (col("start") + col("n_tokens") > start)
        )
        return self._map(
            overlapping_shards, read_tokens, "position long, doc_id long, token_id long"
        )

    def _map(
        self, shards: DataFrame, shard_fn: Callable[[Shard, int], dict], schema: str
    ) -> DataFrame:
        def process_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for entry in batch.to_pylist():
                    yield pa.record_batch(
                        shard_fn(Shard.read(entry["path"]), entry["start"])
                    )

        path = concat(lit(f"{qualify_path(self.spark, self.folder)}/"), "name")
        return repartition_file_listing(
            shards.select(path.alias("path"), "start")
        ).mapInArrow(process_partition, schema)


def write_token_shards(
    docs: DataFrame,
    output_dir: str,
    tokenizer_file: str | None = None,
    eos_token_id: int = EOS_TOKEN_ID,
    shard_tokens: int = 1 << 21,
) -> TokenShards:
    """Tokenize each document, append ``eos_token_id``, and write shards sorted by ``doc_id`` to a new ``output_dir``.

    The texts are shuffled once, range-partitioned by id. A task closes a shard after the document that brings
    it to ``shard_tokens``, so documents are never split across shards. The manifest is written last, from the
    successful task attempts; a directory without a manifest is incomplete.

    All rows are written, including duplicates. Rows with the same id are ordered by text hash, and null ids
    sort last. A null or empty text is encoded as just the EOS token. Other columns are ignored, and empty
    input produces an empty manifest.
    """
    spark = docs.sparkSession
    get_encoder, output_dir = broadcast_encoder(
        spark, tokenizer_file, eos_token_id
    ), create_output_dir(spark, output_dir)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        partition_id = TaskContext.get().partitionId()
        start = 0
        for shard_index, shard in enumerate(
            _build_shards(batches, get_encoder(), shard_tokens)
        ):
            name = f"part-{partition_id:06}-{shard_index:05}.wavelet"
            n_tokens = int(shard.bounds[-1])
            shard.write(f"{output_dir}/{name}")
            entry = {
                "part": partition_id,
                "name": name,
                "start": start,
                "n_documents": len(shard.doc_ids),
                "n_tokens": n_tokens,
            }
            yield pa.RecordBatch.from_pylist([entry])
            start += n_tokens

    # Include the source partition id so that heavily duplicated rows can be split across ranges, avoiding skew.
    sort_keys = col("doc_id").asc_nulls_last(), "text_hash", "origin"
    texts = select_keyed_texts(docs).withColumn("origin", spark_partition_id())
    sorted_texts = (
        texts.repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
        .select("doc_id", "text")
    )
    with session_defaults(spark, SMALL_ARROW_BATCH_CONF):
        shards = materialize(
            sorted_texts.mapInArrow(write_partition, SHARD_ENTRY_SCHEMA)
        )

    # The unpartitioned window is safe because it has only one row per task.
    partitions = shards.groupBy("part").agg(F.sum("n_tokens").alias("size"))
    partitions = partitions.select(
        "part",
        (F.sum("size").over(Window.orderBy("part")) - col("size")).alias("before"),
    )
    manifest = shards.join(partitions, "part").withColumn(
        "start", col("before") + col("start")
    )
    write_parquet(manifest.drop("part", "before"), f"{output_dir}/manifest")
    release_materialized(shards)
    return TokenShards(spark, output_dir)


def _build_shards(
    batches: Iterator[pa.RecordBatch], encoder: DocumentEncoder, shard_tokens: int
) -> Iterator[Shard]:
    doc_ids, token_arrays, bounds = [], [], [0]

    def finalize_shard() -> Shard:
        return Shard(
            pa.array(doc_ids, pa.int64()),
            np.array(bounds),
            WaveletMatrix.of(np.concatenate(token_arrays)),
        )

    for batch in text_slices(batches):
        for doc_id, token_ids in zip(
            batch["doc_id"].to_pylist(),
            split_at_boundaries(*encoder.encode(batch["text"])),
        ):
            doc_ids.append(doc_id)
            token_arrays.append(token_ids)
            bounds.append(bounds[-1] + len(token_ids))
            if bounds[-1] >= shard_tokens:
                yield finalize_shard()
                doc_ids, token_arrays, bounds = [], [], [0]
    if token_arrays:
        yield finalize_shard()
