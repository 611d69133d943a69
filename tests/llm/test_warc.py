"""Test that pages round-trip through WARC archives and that normalisation changes only the compression."""

import gzip
import json
from collections import Counter

import pytest

from pressbox.llm.warc import (
    list_archives,
    normalise_archives,
    read_index,
    read_records,
    write_archives,
)
from tests.llm.support import LONG_TEXT
from tests.support import to_sorted_tuples

PAGE_SCHEMA = "page_id long, url string, html string"
# Synthetic pages, each mapped to the page ID its revisit record should refer to (None for a response record).
PAGES = {
    (3, "http://example.org/a", "é" * 50): None,
    (8, "http://example.org/b", "é" * 50): 3,
    (None, "http://example.org/c", "é" * 50): 3,
    (1, None, "x" * 99): None,
    (2, "", "x" * 99): None,
    (4, "http://example.org/\r\nPage-ID: 77", None): None,
    (5, "http://example.org/ü", ""): None,
    (
        -6,
        "http://example.org/inner",
        "\r\n\r\nWARC/1.1\r\nContent-Length: 3\r\n\r\n\x00",
    ): None,
    (7, "http://example.org/long", LONG_TEXT): None,
}


def make_warc_record(record_type, block):
    """Build a WARC record as a third-party tool might write it, including a folded header field."""
    header = (
        b"WARC/1.0\r\nwarc-type: %s\r\nNote: one\r\n two\r\ncontent-length: %d\r\n\r\n"
        % (record_type, len(block))
    )
    return header + block + b"\r\n\r\n"


RECORDS = [
    make_warc_record(b"warcinfo", b"software: made up"),
    make_warc_record(b"resource", b""),
    make_warc_record(b"resource", LONG_TEXT.encode()),
]


@pytest.mark.parametrize(
    "pages", [[*PAGES, next(iter(PAGES))], []], ids=["odd", "empty"]
)
def test_pages_round_trip_as_response_and_revisit_records(
    spark, corpus, tmp_path, pages
):
    report_df = normalise_archives(
        write_archives(corpus(pages, PAGE_SCHEMA), f"{tmp_path}/whole"),
        f"{tmp_path}/split",
    )
    assert sum(
        row.n_records for row in report_df.collect() if row.error is None
    ) == len(pages)

    records = read_records(read_index(spark, f"{tmp_path}/split")).collect()
    payload_by_id = {
        row.page_id: row.payload for row in records if row.record_type == "response"
    }
    actual = [
        (
            row.page_id,
            payload_by_id.get(row.refers_to, row.payload),
            row.stated_bytes,
            row.refers_to,
        )
        for row in records
    ]
    payloads = [(page, (page[2] or "").encode()) for page in pages]
    assert Counter(actual) == Counter(
        (page[0], payload, len(payload), PAGES[page]) for page, payload in payloads
    )
    assert all(
        (row.record_type == "revisit") == (row.refers_to is not None) for row in records
    )


@pytest.fixture
def normalised(spark, tmp_path):
    """Provide a function that normalises one archive and returns its report, output bytes and index entries."""

    def normalise(content):
        (tmp_path / "in").mkdir()
        (tmp_path / "in" / "a crawl.warc.gz").write_bytes(content)
        archives_df = list_archives(spark, f"{tmp_path}/in")
        (report,) = normalise_archives(
            archives_df.union(archives_df), f"{tmp_path}/out"
        ).collect()
        (archive_path,), (index_path,) = tmp_path.glob("out/*.gz"), tmp_path.glob(
            "out/*.idx"
        )
        return (
            report,
            archive_path.read_bytes(),
            list(map(json.loads, index_path.read_text().splitlines())),
        )

    return normalise


def test_each_record_is_written_unchanged_as_a_separate_gzip_member(
    spark, normalised, tmp_path
):
    report, archive, index = normalised(gzip.compress(b"".join(RECORDS), 1))
    assert (report.n_records, report.error) == (3, None)
    assert [
        gzip.decompress(archive[entry["offset"] :][: entry["length"]])
        for entry in index
    ] == RECORDS
    assert gzip.decompress(archive) == b"".join(RECORDS)
    warcinfo_df = read_records(
        read_index(spark, f"{tmp_path}/out").where("record_type = 'warcinfo'")
    )
    assert to_sorted_tuples(warcinfo_df.select("payload")) == [(b"software: made up",)]


# Deliberately corrupt archives, each with the number of valid records before the corruption.
CORRUPT_ARCHIVES = {
    "cut off": (gzip.compress(b"".join(RECORDS), 1)[:-1000], 2),
    "no record": (gzip.compress(RECORDS[0] + b"junk\r\n\r\n" + RECORDS[1]), 1),
    "no gzip": (RECORDS[0], 0),
}


@pytest.mark.parametrize("damage", CORRUPT_ARCHIVES)
def test_recovers_records_preceding_corruption(normalised, damage):
    content, n_valid = CORRUPT_ARCHIVES[damage]
    report, archive, index = normalised(content)
    assert report.error and report.n_records == n_valid
    assert [
        gzip.decompress(archive[entry["offset"] :][: entry["length"]])
        for entry in index
    ] == RECORDS[:n_valid]
