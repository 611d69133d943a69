"""Test the label model against known accuracies, and the quality classifier against held-out labels."""

from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from pressbox.llm.label_model import fit_defect_model
from pressbox.llm.labellers import TextStatistics
from pressbox.llm.quality import drop_low_quality, fit_quality_model
from tests.llm.support import EDGE_CASE_ROWS, generate_text
from tests.support import to_sorted_tuples


def test_label_model_recovers_accuracies_from_votes_alone():
    rng = np.random.default_rng(0)
    accuracies = np.array([0.95, 0.85, 0.7, 0.6])
    true_labels = np.where(rng.random((100_000, 1)) < 0.7, 1, -1)
    votes = np.where(
        rng.random((100_000, 4)) < accuracies, true_labels, -true_labels
    ) * (rng.random((100_000, 4)) < 0.8)
    model = fit_defect_model(*np.unique(votes, axis=0, return_counts=True))
    assert model.clean_share == pytest.approx(0.7, abs=0.02)
    assert model.accuracy_on_clean == pytest.approx(accuracies, abs=0.02)
    assert model.accuracy_on_junk == pytest.approx(accuracies, abs=0.02)
    model_preds = model.posterior(votes) > 0.5
    majority_preds = votes.sum(axis=1) >= 0
    assert (
        np.mean(model_preds == (true_labels[:, 0] > 0))
        > np.mean(majority_preds == (true_labels[:, 0] > 0)) + 0.02
    )


def test_signals_are_independent_of_adjacent_texts_in_batch():
    signals = TextStatistics(
        pa.array(["go go", "go go go go The END. #1 of", "", "of"])
    ).signals
    assert {name: values[1] for name, values in signals.items()} == pytest.approx(
        {
            "n_words": 8,
            "letter_share": 16 / 19,
            "capital_share": 4 / 16,
            "symbols_per_word": 1 / 8,
            "plain_word_share": 7 / 8,
            "stop_word_share": 2 / 8,
            "stop_word_kinds": 2,
            "sentences_per_word": 1 / 8,
            "top_word_share": 4 / 8,
            "word_variety": np.log(6) / np.log(9),
            "doubled_word_share": 3 / 8,
            "repeated_trigram_share": 1 / 8,
        }
    )


def test_model_fitted_without_labels_matches_held_out_labels(spark, landings):
    model = fit_quality_model(
        spark.read.parquet(f"{landings['sf0.01']}/documents.parquet"), sample_rows=800
    )
    docs, labels = (
        spark.read.parquet(f"{landings['sf0.1']}/{name}.parquet")
        for name in ("documents", "labels")
    )
    predictions_df = model.score(docs).select("doc_id", "keep").join(labels, "doc_id")
    confusion = Counter(to_sorted_tuples(predictions_df.select("quality", "keep")))
    assert (
        confusion[1, False] < 0.01 * confusion[1, True]
        and confusion[0, True] < 0.03 * confusion[0, False]
    )


def test_drops_low_quality_and_blank_rows_and_preserves_the_rest(corpus):
    # Generate deliberately corrupted text.
    corruptions = [
        lambda text: text.replace(" ", "### "),
        lambda text: "buy " * 50 + "now " * 50,
    ]
    low_quality_rows = [
        (1000 + i, corruptions[i % 2](generate_text(i, 100))) for i in range(20)
    ]
    docs = corpus(
        [
            *EDGE_CASE_ROWS,
            *((100 + i, generate_text(-i, 100)) for i in range(60)),
            *low_quality_rows,
        ]
    )
    filtered_df = drop_low_quality(docs)
    assert filtered_df.schema == docs.schema and filtered_df.exceptAll(docs).isEmpty()
    dropped_ids = Counter(
        row.doc_id for row in docs.exceptAll(filtered_df).collect() if row.doc_id != -7
    )
    assert dropped_ids == Counter([None, 1, 2, 3, *range(1000, 1020)])


@pytest.mark.parametrize("count", [0, 1, 50])
def test_keeps_all_documents_in_clean_corpus(corpus, count):
    docs = corpus((i, generate_text(i, 20 + 9 * i)) for i in range(count))
    assert to_sorted_tuples(
        fit_quality_model(docs).score(docs).select("doc_id", "keep")
    ) == [(n, True) for n in range(count)]
