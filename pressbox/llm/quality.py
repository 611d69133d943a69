"""A weakly supervised quality classifier that needs no labeled documents (based on Ratner et al., NeurIPS 2016).

Heuristic labeling functions vote on every document. A label model estimates their accuracy from their
agreement, and its posterior labels train a linear classifier on hashed features that also include the words.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, expr, lit, pmod, xxhash64
from pyspark.sql.types import StructType
from xxhash import xxh3_64_intdigest

from pressbox.llm.batches import to_list_array, map_text_batches, iter_text_ranges
from pressbox.llm.documents import (
    DOCUMENT_KEY_COLUMNS,
    select_keyed_texts,
    sanitize_text,
)
from pressbox.llm.label_model import LabelModel, fit_label_model, sigmoid
from pressbox.llm.labellers import LABELING_FUNCTIONS, LabelingFunction, TextStatistics
from pressbox.llm.words import mix_bits
from pressbox.sources.scratch import release_materialized, materialize

# Vote patterns are counted in Spark and collected to the driver. There are at most 3 ** MAX_LABELING_FUNCTIONS.
MAX_LABELING_FUNCTIONS = 12
SHORT_TEXT_WORDS = 25


@dataclass(frozen=True)
class QualityModel:
    """A fitted label model and the linear classifier trained on its labels."""

    labels: LabelModel
    weights: np.ndarray
    intercept: float

    def score(self, docs: DataFrame, threshold: float = 0.5) -> DataFrame:
        """Return ``doc_id``, ``quality`` (probability of being clean) and ``keep`` (``quality >= threshold``) per row.

        Scores use the full text and nothing else, so duplicate texts get the same score and IDs may be null or
        duplicated. Null text is scored as empty. Extra columns are ignored, and empty input returns an empty DataFrame.
        """
        scored_df = docs.select(
            col("doc_id").cast("long").alias("doc_id"), self.quality().alias("quality")
        )
        return scored_df.withColumn("keep", col("quality") >= threshold)

    def filter(self, docs: DataFrame, threshold: float = 0.5) -> DataFrame:
        """Return the rows that score at least ``threshold``, preserving all columns. Requires no shuffle."""
        return docs.where(self.quality() >= threshold)

    def quality(self) -> Column:
        """Return an expression that scores the ``text`` column. Texts with no words score 0."""

        @arrow_udf("double")
        def predict_quality(texts: pa.Array) -> pa.Array:
            scores = np.zeros(len(texts))
            for start, end in iter_text_ranges(texts):
                stats = TextStatistics(texts[start:end])
                row_indices, feature_indices, values = extract_hashed_features(
                    stats, len(self.weights)
                )
                weighted_sums = np.bincount(
                    row_indices, self.weights[feature_indices] * values, stats.size
                )
                scores[start:end] = sigmoid(weighted_sums + self.intercept) * (
                    stats.signals["n_words"] > 0
                )
            return pa.array(scores)

        return predict_quality(sanitize_text())


def fit_quality_model(
    docs: DataFrame,
    labeling_functions: Sequence[LabelingFunction] = LABELING_FUNCTIONS,
    sample_rows: int = 20_000,
    num_features: int = 1 << 14,
) -> QualityModel:
    """Fit the label model on votes from all rows, then train the classifier on its labels for a sample.

    Sampling is deterministic, based on a hash of ID and text, and selects about ``sample_rows`` documents, or
    all of them if there are fewer. Duplicate rows count toward the votes but are deduplicated in the sample.
    With empty input, the classifier returns 0.5 for any text that contains words.
    """
    if not 0 < len(labeling_functions) <= MAX_LABELING_FUNCTIONS:
        raise ValueError(f"there must be 1 to {MAX_LABELING_FUNCTIONS} labellers")
    texts_df = select_keyed_texts(docs)
    votes, counts = count_vote_patterns(texts_df, labeling_functions)
    label_model = fit_label_model(labeling_functions, votes, counts)
    sample_df = texts_df.where(
        pmod(xxhash64(*DOCUMENT_KEY_COLUMNS), lit(max(1, int(counts.sum()))))
        < sample_rows
    )
    return QualityModel(
        label_model,
        *_fit_scorer(
            sample_df.dropDuplicates(list(DOCUMENT_KEY_COLUMNS)),
            label_model,
            num_features,
        ),
    )


def drop_low_quality(docs: DataFrame) -> DataFrame:
    """Fit a quality model on ``docs`` and use it to drop low-quality rows, preserving all columns."""
    return fit_quality_model(docs).filter(docs)


def count_vote_patterns(
    texts_df: DataFrame, labeling_functions: Sequence[LabelingFunction]
) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct vote patterns for the ``text`` column and the number of texts with each pattern."""
    powers_of_three = 3 ** np.arange(len(labeling_functions))

    def count_batch_patterns(batch: pa.RecordBatch) -> pa.RecordBatch:
        patterns, counts = np.unique(
            (_build_vote_matrix(TextStatistics(batch["text"]), labeling_functions) + 1)
            @ powers_of_three,
            return_counts=True,
        )
        return pa.record_batch({"pattern": patterns, "n": counts})

    partial_counts_df = map_text_batches(
        texts_df.select("text"), count_batch_patterns, "pattern long, n long"
    )
    totals = (
        partial_counts_df.groupBy("pattern")
        .agg(F.sum("n").alias("n"))
        .toArrow()
        .sort_by("pattern")
    )
    return (
        totals["pattern"].to_numpy()[:, None] // powers_of_three % 3 - 1,
        totals["n"].to_numpy(),
    )


def extract_hashed_features(
    stats: TextStatistics, num_features: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the row indices, feature indices and values for square-root term frequencies and bucketized signals."""
    row_indices = [stats.owners]
    hashes = [stats.hashes]
    values = [np.sqrt(stats.counts / stats.signals["n_words"][stats.owners])]
    # Ratios in short texts reach extremes that would indicate low quality in longer ones, so they get separate buckets.
    short_text_offset = (stats.signals["n_words"] < SHORT_TEXT_WORDS).astype(
        np.uint64
    ) << np.uint64(32)
    for name, signal in stats.signals.items():
        # Ten buckets between 0 and 1, narrowest near 0, then one bucket per doubling above 1.
        bucket = 10 * np.sqrt(np.minimum(signal, 1)) + np.log2(np.maximum(signal, 1))
        row_indices.append(np.arange(stats.size))
        hashes.append(
            mix_bits(
                bucket.astype(np.uint64)
                + short_text_offset
                + np.uint64(xxh3_64_intdigest(name.encode()))
            )
        )
        values.append(np.ones(stats.size))
    feature_indices = (np.concatenate(hashes) % np.uint64(num_features)).astype(
        np.int64
    )
    return np.concatenate(row_indices), feature_indices, np.concatenate(values)


def _build_vote_matrix(
    stats: TextStatistics, labeling_functions: Sequence[LabelingFunction]
) -> np.ndarray:
    return np.column_stack([lf.vote(stats.signals) for lf in labeling_functions])


def _fit_scorer(
    sample_df: DataFrame, label_model: LabelModel, num_features: int
) -> tuple[np.ndarray, float]:
    def build_training_batch(batch: pa.RecordBatch) -> pa.RecordBatch:
        stats = TextStatistics(batch["text"])
        features = _to_sparse_vectors(
            *extract_hashed_features(stats, num_features), stats.size, num_features
        )
        return pa.record_batch(
            {
                "features": features,
                "clean": label_model.posterior(
                    _build_vote_matrix(stats, label_model.labellers)
                ),
            }
        )

    schema = StructType().add("features", VectorUDT()).add("clean", "double")
    training_df = materialize(
        map_text_batches(sample_df.select("text"), build_training_batch, schema)
    )
    weights, intercept = np.zeros(num_features), 0.0
    if not training_df.isEmpty():
        # Expand each soft label into one row per class, weighted by its probability. Drop near-zero weights to save time.
        weighted_labels = expr(
            "stack(2, 1.0D, clean, 0.0D, 1 - clean) AS (label, weight)"
        )
        estimator = LogisticRegression(
            weightCol="weight", regParam=1e-4, standardization=False, maxIter=40
        )
        model = estimator.fit(
            training_df.select("features", weighted_labels).where("weight > 1e-3")
        )
        weights = model.coefficients.toArray()
        intercept = model.intercept
    release_materialized(training_df)
    return weights, intercept


def _to_sparse_vectors(
    row_indices: np.ndarray,
    feature_indices: np.ndarray,
    values: np.ndarray,
    num_rows: int,
    num_features: int,
) -> pa.Array:
    """Convert features to Spark ML's sparse vector layout, summing values that collide on the same index."""
    flat_indices, inverse = np.unique(
        row_indices * num_features + feature_indices, return_inverse=True
    )
    row_bounds = np.searchsorted(flat_indices, np.arange(num_rows + 1) * num_features)
    vectors = {
        "type": np.zeros(num_rows, np.int8),
        "size": np.full(num_rows, num_features, np.int32),
        "indices": to_list_array(
            (flat_indices % num_features).astype(np.int32), row_bounds
        ),
        "values": to_list_array(np.bincount(inverse, values), row_bounds),
    }
    return pa.record_batch(vectors).to_struct_array()
