"""Tests that operators produce the baseline output when workers crash during each task's first attempt."""

import os
from contextlib import contextmanager
from pathlib import Path

import pytest
from pyspark import TaskContext

from pressbox.llm.batches import text_slices
from pressbox.llm.decontamination import drop_contaminated
from pressbox.llm.packing import pack_documents
from pressbox.llm.simhash import find_near_duplicates
from pressbox.llm.task_files import create_file
from pressbox.llm.token_shards import write_token_shards
from pressbox.llm.warc import (
    list_archives,
    normalise_archives,
    read_index,
    read_records,
    write_archives,
)
from tests.llm.support import generate_text
from tests.support import to_sorted_tuples

# Each text appears twice. The passwords are dummy test values.
ROWS = [
    (number, f"{generate_text(number % 15, 60)} password=made-up-{number % 15}")
    for number in range(30)
]


@pytest.fixture
def die_once(tmp_path_factory):
    """Yield a function that kills its worker on a task's first attempt. Fail the test if no worker was killed."""
    crash_marker_dir = str(tmp_path_factory.mktemp("deaths"))

    def crash_on_first_attempt():
        if TaskContext.get().attemptNumber() == 0:
            Path(crash_marker_dir, str(TaskContext.get().taskAttemptId())).touch()
            os._exit(1)

    yield crash_on_first_attempt
    assert os.listdir(crash_marker_dir)


def archived(docs, folder):
    write_archives(
        docs.selectExpr("doc_id AS page_id", "NULL AS url", "text AS html"),
        f"{folder}/shipped",
    )
    normalise_archives(
        list_archives(docs.sparkSession, f"{folder}/shipped"), f"{folder}/seekable"
    )
    return read_records(read_index(docs.sparkSession, f"{folder}/seekable"))


def sharded(docs, folder):
    return write_token_shards(docs, folder, shard_tokens=500).documents()


def packed(docs, _):
    return pack_documents(docs, capacity=400)


def grouped(docs, _):
    return find_near_duplicates(docs)


def decontaminated(docs, _):
    return drop_contaminated(
        docs, docs.where("doc_id = 3").selectExpr("doc_id AS item_id", "text")
    ).select("doc_id")


@pytest.mark.parametrize(
    "finished", [False, True], ids=["within a file", "after a file"]
)
@pytest.mark.parametrize("job", [archived, sharded])
def test_task_retry_does_not_duplicate_written_records(
    corpus, die_once, monkeypatch, tmp_path, job, finished
):
    @contextmanager
    def create_file_and_crash(path):
        with create_file(path) as file:
            yield file
            if not finished:
                die_once()
        die_once()

    docs = corpus(ROWS)
    expected = to_sorted_tuples(job(docs, f"{tmp_path}/undisturbed"))
    for module in ("warc", "token_shards"):
        monkeypatch.setattr(f"pressbox.llm.{module}.create_file", create_file_and_crash)
    assert to_sorted_tuples(job(docs, f"{tmp_path}/disturbed")) == expected and len(
        expected
    ) == len(ROWS)


@pytest.mark.parametrize("job", [packed, grouped, decontaminated])
def test_task_retry_does_not_duplicate_returned_rows(
    corpus, die_once, monkeypatch, tmp_path, job
):
    def slice_batches_and_crash(batches):
        yield from text_slices(batches)
        die_once()

    docs = corpus(ROWS)
    expected = to_sorted_tuples(job(docs, f"{tmp_path}/undisturbed"))
    for module in ("batches", "packing"):
        monkeypatch.setattr(
            f"pressbox.llm.{module}.text_slices", slice_batches_and_crash
        )
    assert to_sorted_tuples(job(docs, f"{tmp_path}/disturbed")) == expected != []
