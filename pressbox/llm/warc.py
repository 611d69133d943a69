"""Write pages as WARC, convert whole-file gzip archives to a seekable format, and read records by offset.

A single gzip stream is the most compact format to transfer, but it is not splittable: one task must read
it from the start. Normalisation decompresses it once and rewrites each record as a separate gzip member,
with a sidecar index of offsets. This gives every task random access to any record.
"""

import gzip
import json
import zlib
from collections.abc import Iterator
from contextlib import ExitStack
from datetime import datetime, timezone
from hashlib import sha256
from io import BytesIO
from itertools import groupby
from operator import itemgetter
from typing import BinaryIO

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, count, length, lit, nullif, sha2
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from pressbox.llm.batches import MAX_SLICE_BYTES, split_ranges_by_size, iter_text_ranges
from pressbox.llm.documents import sanitize_text
from pressbox.llm.task_files import (
    create_file,
    create_output_dir,
    open_file,
    repartition_file_listing,
)
from pressbox.llm.warc_records import (
    build_page_record,
    parse_header_fields,
    read_header,
    stream_records,
)
from pressbox.sources.files import qualify_path
from pressbox.sources.scratch import release_materialized, materialize

INDEX_SUFFIX = ".idx"
INDEX_SCHEMA = "archive string, offset long, length long, record_type string, record_id string, url string"
REPORT_SCHEMA = "source string, path string, n_records long, error string"
RECORD_SCHEMA = (
    "record_type string, record_id string, url string, page_id long, refers_to long, "
    "payload binary, stated_bytes long, stated_digest string"
)
# The zlib wbits value that selects the gzip format for compression and decompression.
GZIP_WBITS = 16 + zlib.MAX_WBITS
CORRUPT_ARCHIVE_ERRORS = ValueError, EOFError, zlib.error, gzip.BadGzipFile


def write_archives(
    pages: DataFrame,
    output_dir: str,
    min_revisit_bytes: int = 100,
    captured_at: datetime | None = None,
    level: int = 1,
) -> DataFrame:
    """Write ``page_id``, ``url`` and ``html`` rows as WARC records to a new directory and return each file's ``path``.

    Each task writes one gzip stream. Payloads of at least ``min_revisit_bytes`` are deduplicated: the page
    with the smallest id is written as a response and the rest as revisits that refer to it. Finding the
    duplicates aggregates only digests, not payloads.

    Null html is written as an empty payload and a null url as ``about:blank``. Rows tied for the smallest id
    are all responses, and null ids sort last. Long values get no special handling, other columns are ignored,
    and empty input produces no files.
    """
    output_dir = create_output_dir(pages.sparkSession, output_dir)
    date = (
        (captured_at or datetime.now())
        .astimezone(timezone.utc)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    payload = sanitize_text("html").cast("binary")
    pages = pages.select(
        col("page_id").cast("long").alias("page_id"),
        sanitize_text("url").alias("url"),
        payload.alias("payload"),
        sha2(payload, 256).alias("digest"),
    )
    candidates = pages.where(length("payload") >= min_revisit_bytes)
    by_digest = candidates.groupBy("digest").agg(
        F.min("page_id").alias("original_id"), count("*").alias("copies")
    )
    originals = materialize(by_digest.where("copies > 1").drop("copies"))
    records = pages.join(originals, "digest", "left").withColumn(
        "original_id", nullif("original_id", "page_id")
    )

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        path = f"{output_dir}/part-{TaskContext.get().partitionId():06}.warc.gz"
        stream = None
        with ExitStack() as stack:
            for batch in batches:
                if stream is None:
                    file = stack.enter_context(create_file(path))
                    stream = stack.enter_context(
                        gzip.GzipFile("", "wb", level, file, mtime=0)
                    )
                for start, end in iter_text_ranges(batch["payload"]):
                    stream.write(
                        b"".join(
                            build_page_record(page, date)
                            for page in batch[start:end].to_pylist()
                        )
                    )
        if stream is not None:
            yield pa.record_batch({"path": [path]})

    written_paths = materialize(records.mapInArrow(write_partition, "path string"))
    release_materialized(originals)
    return written_paths


def list_archives(spark: SparkSession, location: str) -> DataFrame:
    """List the ``path`` of every ``.warc.gz`` file in a directory or glob, without opening the files."""
    return spark.read.load(location, "binaryFile", pathGlobFilter="*.warc.gz").select(
        "path"
    )


def normalise_archives(
    archives: DataFrame, output_dir: str, level: int = 1
) -> DataFrame:
    """Rewrite each archive in ``path`` to a new directory, with one gzip member per record and a sidecar index.

    Record bytes and order are preserved. Records are streamed, so neither an archive nor a record has to fit
    in memory. The index is JSON Lines, with one entry per record. Returns each archive's ``source``, output
    ``path``, ``n_records`` and ``error``.

    For a corrupt or truncated archive, the records before the failure are kept and ``error`` describes it.
    Multi-member archives are also supported. Null paths are skipped, repeated paths are deduplicated, other
    columns are ignored, and empty input produces an empty directory.
    """
    output_dir = create_output_dir(archives.sparkSession, output_dir)
    report_schema = to_arrow_schema(StructType.fromDDL(REPORT_SCHEMA))

    def normalise_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            reports = [
                _normalise_archive(source, output_dir, level)
                for source in batch["path"].to_pylist()
            ]
            yield pa.RecordBatch.from_pylist(reports, report_schema)

    source_paths = repartition_file_listing(archives.select("path").dropna()).distinct()
    return materialize(source_paths.mapInArrow(normalise_partition, REPORT_SCHEMA))


def read_index(spark: SparkSession, directory: str) -> DataFrame:
    """Read the sidecar indexes of a normalised directory as one DataFrame, adding each record's archive ``path``.

    Filter the result to limit which records are read.
    """
    entries = spark.read.json(
        directory, INDEX_SCHEMA, pathGlobFilter=f"*{INDEX_SUFFIX}", mode="FAILFAST"
    )
    return entries.withColumn(
        "path", concat(lit(f"{qualify_path(spark, directory)}/"), "archive")
    ).drop("archive")


def read_records(index: DataFrame) -> DataFrame:
    """Read the record at each index row's offset.

    ``payload`` is the content block without its HTTP header, so it is empty for a revisit. ``stated_bytes`` and
    ``stated_digest`` are the full payload's size and digest as declared in the headers. Missing fields are null.
    """
    schema = to_arrow_schema(StructType.fromDDL(RECORD_SCHEMA))

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, end in split_ranges_by_size(
                batch["length"].to_numpy(), MAX_SLICE_BYTES
            ):
                for path, entries in groupby(
                    batch[start:end].to_pylist(), itemgetter("path")
                ):
                    with open_file(path) as file:
                        records = [
                            _parse_record(
                                file.read_at(entry["length"], entry["offset"])
                            )
                            for entry in entries
                        ]
                    yield pa.RecordBatch.from_pylist(records, schema)

    return index.select("path", "offset", "length").mapInArrow(
        read_partition, RECORD_SCHEMA
    )


def _normalise_archive(source: str, output_dir: str, level: int) -> dict:
    # Hash the source path so that files with the same name in different directories do not collide.
    stem = (
        source.rpartition("/")[2].removesuffix(".gz").removesuffix(".warc").lstrip("._")
    )
    filename = f"{stem}-{sha256(source.encode()).hexdigest()[:16]}.warc.gz"
    report = {
        "source": source,
        "path": f"{output_dir}/{filename}",
        "n_records": 0,
        "error": None,
    }
    # Open the sidecar first so that it is closed last. Its presence then marks the archive as complete.
    with create_file(report["path"] + INDEX_SUFFIX) as sidecar, create_file(
        report["path"]
    ) as archive:
        with open_file(source) as file, gzip.GzipFile("", "rb", fileobj=file) as stream:
            try:
                for entry in _write_gzip_members(stream, archive, level):
                    sidecar.write(
                        json.dumps({"archive": filename} | entry).encode() + b"\n"
                    )
                    report["n_records"] += 1
            except CORRUPT_ARCHIVE_ERRORS as error:
                report["error"] = str(error)
    return report


def _write_gzip_members(
    stream: BinaryIO, archive: pa.NativeFile, level: int
) -> Iterator[dict]:
    for fields, chunks in stream_records(stream):
        offset = archive.tell()
        compressor = zlib.compressobj(level, wbits=GZIP_WBITS)
        try:
            for chunk in chunks:
                archive.write(compressor.compress(chunk))
        finally:
            # A truncated record is not indexed, but its member is finalised so that the file remains valid gzip.
            archive.write(compressor.flush())
        yield {
            "offset": offset,
            "length": archive.tell() - offset,
            "record_type": fields.get("warc-type"),
            "record_id": fields.get("warc-record-id"),
            "url": fields.get("warc-target-uri"),
        }


def _parse_record(gzip_member: bytes) -> dict:
    record = BytesIO(zlib.decompress(gzip_member, GZIP_WBITS))
    fields = parse_header_fields(read_header(record))
    payload = record.read(int(fields["content-length"]))
    http_fields = {}
    if fields.get("content-type", "").startswith("application/http"):
        http_header, _, payload = payload.partition(b"\r\n\r\n")
        http_fields = parse_header_fields(http_header)
    return {
        "record_type": fields.get("warc-type"),
        "record_id": fields.get("warc-record-id"),
        "url": fields.get("warc-target-uri"),
        "page_id": _parse_long(fields.get("page-id")),
        "refers_to": _parse_long(fields.get("refers-to-page-id")),
        "payload": payload,
        "stated_bytes": _parse_long(http_fields.get("content-length")),
        "stated_digest": fields.get("warc-payload-digest"),
    }


def _parse_long(text: str | None) -> int | None:
    """Parse a signed 64-bit integer, returning None if the value is missing, invalid or out of range."""
    if (
        text
        and len(text) <= 20
        and text.removeprefix("-").isdecimal()
        and -(2**63) <= int(text) < 2**63
    ):
        return int(text)
    return None
