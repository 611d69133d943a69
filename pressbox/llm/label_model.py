"""Estimate labeling function accuracies without ground-truth labels (based on Dawid and Skene, 1979)."""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

from pressbox.llm.labellers import CLEAN, JUNK, LabelingFunction

# The prior accuracy of a labeling function, and the prior's weight as a pseudo-count of documents.
PRIOR_ACCURACY = 0.8
PRIOR_DOCUMENTS = 5


@dataclass(frozen=True)
class DefectModel:
    """Parameters for one defect: the fraction of clean documents and each labeling function's per-class accuracy."""

    clean_share: float
    accuracy_on_clean: np.ndarray
    accuracy_on_junk: np.ndarray

    def posterior(self, votes: np.ndarray) -> np.ndarray:
        """Return the probability that a document is clean, for each row of votes. Abstentions are ignored."""
        log_odds = np.log(self.clean_share / (1 - self.clean_share))
        log_odds = log_odds + (votes == CLEAN) @ np.log(
            self.accuracy_on_clean / (1 - self.accuracy_on_junk)
        )
        log_odds = log_odds + (votes == JUNK) @ np.log(
            (1 - self.accuracy_on_clean) / self.accuracy_on_junk
        )
        return sigmoid(log_odds)


@dataclass(frozen=True)
class LabelModel:
    """One model per defect. With a single junk class, the most common defect would explain away the others."""

    labellers: Sequence[LabelingFunction]
    flaws: dict[str, DefectModel]

    def posterior(self, votes: np.ndarray) -> np.ndarray:
        """Return the probability that a document has no defects, for each row of all labeling functions' votes."""
        probabilities = [
            model.posterior(_select_defect_votes(defect, votes, self.labellers))
            for defect, model in self.flaws.items()
        ]
        return np.prod(probabilities, axis=0)


def fit_label_model(
    labeling_functions: Sequence[LabelingFunction],
    votes: np.ndarray,
    counts: np.ndarray,
) -> LabelModel:
    """Fit one model per defect on the distinct rows of ``votes``, weighted by their document ``counts``."""
    defects = dict.fromkeys(lf.flaw for lf in labeling_functions)
    return LabelModel(
        labeling_functions,
        {
            defect: fit_defect_model(
                _select_defect_votes(defect, votes, labeling_functions), counts
            )
            for defect in defects
        },
    )


def fit_defect_model(
    votes: np.ndarray,
    counts: np.ndarray,
    tolerance: float = 1e-9,
    max_iterations: int = 1000,
) -> DefectModel:
    """Estimate the accuracies by expectation-maximisation.

    Initially, each junk vote is assumed to halve a document's probability of being clean. Every labeling
    function is constrained to be no worse than chance, which prevents label switching between the two classes.
    """
    p_clean = 0.5 ** (votes == JUNK).sum(axis=1)
    for _ in range(max_iterations):
        clean_accuracy = _estimate_accuracy(
            counts * p_clean, votes == CLEAN, votes == JUNK
        )
        junk_accuracy = _estimate_accuracy(
            counts * (1 - p_clean), votes == JUNK, votes == CLEAN
        )
        model = DefectModel(
            (counts @ p_clean + 1) / (counts.sum() + 2),
            clean_accuracy,
            np.maximum(junk_accuracy, 1 - clean_accuracy),
        )
        p_clean, prev_p_clean = model.posterior(votes), p_clean
        if np.abs(p_clean - prev_p_clean).max(initial=0) < tolerance:
            break
    return model


def sigmoid(log_odds: np.ndarray) -> np.ndarray:
    """Convert log odds to probabilities without overflow."""
    return 0.5 + 0.5 * np.tanh(log_odds / 2)


def _select_defect_votes(
    defect: str, votes: np.ndarray, labeling_functions: Sequence[LabelingFunction]
) -> np.ndarray:
    return votes[:, [lf.flaw == defect for lf in labeling_functions]]


def _estimate_accuracy(
    weights: np.ndarray, is_correct: np.ndarray, is_incorrect: np.ndarray
) -> np.ndarray:
    return (weights @ is_correct + PRIOR_ACCURACY * PRIOR_DOCUMENTS) / (
        weights @ (is_correct | is_incorrect) + PRIOR_DOCUMENTS
    )
