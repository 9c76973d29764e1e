"""IVF coarse quantiser for unit vectors, fitted on a bounded sample, with probe count tuning."""

from dataclasses import dataclass

import numpy as np

_ROUNDS = 10
_MIN_SAMPLE_PER_CELL = 16
_RECALL_SAMPLE_QUERIES = 500
_RECALL_NEIGHBOURS = 5


@dataclass(frozen=True)
class Cells:
    """Each cell's normalised centroid and mean, and the recall measured for 1, 2, ... probes."""

    directions: np.ndarray
    means: np.ndarray
    recalls: np.ndarray

    @classmethod
    def fit(cls, sample: np.ndarray, max_cells: int, seed: int) -> "Cells":
        """Fit spherical k-means on half of the sample and estimate recall on the other half.

        Neighbours are closer in the full dataset than in a sample, so the estimate is conservative.
        """
        train, held_out = np.array_split(
            np.random.default_rng(seed).permutation(sample), 2
        )
        num_cells = min(max_cells, len(held_out) // _MIN_SAMPLE_PER_CELL)
        if num_cells < 2:
            mean = sample.sum(axis=0, keepdims=True) / max(1, len(sample))
            return cls(mean, mean, np.ones(1))
        centroids = train[:num_cells]
        for _ in range(_ROUNDS):
            labels = (train @ centroids.T).argmax(axis=1)
            means = np.array(
                [train[labels == cell].mean(axis=0) for cell in np.unique(labels)]
            )
            centroids = means / np.maximum(
                np.linalg.norm(means, axis=1, keepdims=True), 1e-300
            )
        return cls(centroids, means, _estimate_recall_curve(held_out, centroids))

    def nearest(self, vectors: np.ndarray, k: int) -> np.ndarray:
        """Return the indices of the ``k`` nearest cells for each unit vector."""
        return np.argpartition(-vectors @ self.directions.T, k - 1)[:, :k]

    def probes_for(self, recall: float, sizes: list[int], min_rows: int) -> int:
        """Return the number of probes needed to reach ``recall`` and guarantee ``min_rows`` rows.

        ``sizes`` holds the row count of each non-empty cell. A recall of 1 probes every cell.
        """
        num_cells = len(self.means)
        row_probes = (
            num_cells
            - len(sizes)
            + np.searchsorted(np.cumsum(sorted(sizes)), min_rows)
            + 1
        )
        recall_probes = (
            np.searchsorted(self.recalls, recall) + 1 if recall < 1 else num_cells
        )
        return int(min(num_cells, max(row_probes, recall_probes)))


def _estimate_recall_curve(vectors: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    cell_scores = vectors @ centroids.T
    similarities = vectors[:_RECALL_SAMPLE_QUERIES] @ vectors.T
    np.fill_diagonal(similarities, -np.inf)
    neighbours = np.argpartition(similarities, -_RECALL_NEIGHBOURS)[
        :, -_RECALL_NEIGHBOURS:
    ]
    probe_ranks = np.argsort(np.argsort(-cell_scores[:_RECALL_SAMPLE_QUERIES]))
    hit_ranks = np.take_along_axis(
        probe_ranks, cell_scores.argmax(axis=1)[neighbours], axis=1
    )
    return (
        np.cumsum(np.bincount(hit_ranks.ravel(), minlength=len(centroids)))
        / hit_ranks.size
    )
