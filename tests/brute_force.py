"""Brute-force reference implementations of the library's optimised algorithms."""

import math
from collections import Counter
from collections.abc import Iterable, Sequence

import numpy as np


def lcs_length(left: str, right: str) -> int:
    """Return the length of the longest common subsequence."""
    row = [0] * (len(right) + 1)
    for left_char in left:
        prev_row, row = row, [0]
        for j, right_char in enumerate(right):
            row.append(
                prev_row[j] + 1
                if left_char == right_char
                else max(row[j], prev_row[j + 1])
            )
    return row[-1]


def similarity(left: str, right: str) -> float:
    """Return the highest LCS similarity over all sliding windows of the longer name."""
    scores = [0.0]
    for short, long in ((left, right), (right, left)):
        if 0 < len(short) <= len(long):
            for start in range(1 - len(short), len(long)):
                window = long[max(start, 0) : start + len(short)]
                scores.append(
                    200 * lcs_length(short, window) / (len(short) + len(window))
                )
    return max(scores)


def find_best_spelling(name: str, spellings: Iterable[str]) -> tuple[str, float]:
    """Return the spelling most similar to ``name`` and its score."""
    neg_score, _, best_match = min(
        (-similarity(name, s), abs(len(name) - len(s)), s) for s in spellings
    )
    return best_match, -neg_score


def find_component_roots(edges: Sequence[tuple[str, str]]) -> dict[str, str]:
    """Map each name to the lexicographically smallest name in its connected component."""
    components = {name: {name} for edge in edges for name in edge}
    for left, right in edges:
        merged = components[left] | components[right]
        components.update(dict.fromkeys(merged, merged))
    return {name: min(component) for name, component in components.items()}


def class_prior_log_loss(train_labels: Sequence, test_labels: Sequence) -> float:
    """Return the log loss of a baseline that always predicts the training class priors."""
    counts = Counter(train_labels)
    return -sum(
        math.log(counts[label] / len(train_labels)) for label in test_labels
    ) / len(test_labels)


def fit_logistic_regression(
    x: np.ndarray, labels: np.ndarray, weights: np.ndarray
) -> np.ndarray:
    """Fit per-class slopes and intercepts by Newton's method, minimising weighted log loss plus an
    L2 penalty of half the sum of the squared slopes."""
    design = np.column_stack([x, np.ones(len(x))])
    num_coefs = design.shape[1]
    penalty = np.diag(([1.0] * (num_coefs - 1) + [0.0]) * 3)
    theta = np.zeros(3 * num_coefs)
    for _ in range(50):
        exp_logits = np.exp(design @ theta.reshape(3, num_coefs).T)
        p = exp_logits / exp_logits.sum(axis=1, keepdims=True)
        gradient = np.einsum(
            "n,nk,ni->ki", weights, p - np.eye(3)[labels], design
        ).ravel()
        covariance = np.einsum("nk,kl->nkl", p, np.eye(3)) - np.einsum(
            "nk,nl->nkl", p, p
        )
        hessian = np.einsum("n,nkl,ni,nj->kilj", weights, covariance, design, design)
        penalised_hessian = hessian.reshape(penalty.shape) + penalty
        theta -= np.linalg.pinv(penalised_hessian, 1e-12) @ (gradient + penalty @ theta)
    return theta.reshape(3, num_coefs)


def fit_logistic_slopes(
    x: np.ndarray, labels: np.ndarray, weights: np.ndarray
) -> np.ndarray:
    """Return the three class slopes from ``fit_logistic_regression`` for a single feature."""
    return fit_logistic_regression(x, labels, weights)[:, 0]
