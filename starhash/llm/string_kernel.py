"""Gap-weighted subsequence kernel (Lodhi et al., 2002) and an SVM using its Nyström approximation."""

from __future__ import annotations

import itertools
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd

_WORD_BATCH_SIZE = 512
_ROW_BATCH_SIZE = 1024
_CHARACTER_BITS = 20
_GAP_BITS = 3
_NEWTON_STEPS = 30
_NUM_CLASSES = 64


@dataclass(frozen=True)
class SubsequenceKernel:
    """String kernel that scores word similarity by shared three-character subsequences.

    Each occurrence is weighted by a factor of ``decay`` per skipped character, with up to
    ``max_gap`` skips (7 at most). Start and end markers count as characters, and the kernel is
    normalised so that a word's similarity with itself is 1.
    """

    decay: float = 0.7
    max_gap: int = 3

    def features(
        self, words: Sequence[str]
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield sparse features of non-empty words in batches of (row, subsequence key, value)."""
        lengths = np.fromiter(map(len, words), np.int64, len(words))
        for length in np.unique(lengths).tolist():
            positions, gaps = self._places(length + 2)
            same_length_rows = np.flatnonzero(lengths == length)
            for rows in np.split(
                same_length_rows,
                range(_WORD_BATCH_SIZE, len(same_length_rows), _WORD_BATCH_SIZE),
            ):
                delimited_words = "".join([f"^{words[row]}$" for row in rows.tolist()])
                code_points = np.frombuffer(
                    delimited_words.encode("utf-32-le"), np.uint32
                )
                code_points = code_points.reshape(len(rows), -1).astype(np.int64)
                code_points &= (1 << _CHARACTER_BITS) - 1
                codes = gaps
                for slot, slot_positions in enumerate(positions):
                    shifted = code_points << _GAP_BITS + slot * _CHARACTER_BITS
                    codes = codes | shifted.take(slot_positions, axis=1)
                yield self._summed(rows, np.sort(codes, axis=1))

    def gram(self, words: Sequence[str], landmarks: Sequence[str]) -> np.ndarray:
        """Return the Gram matrix with one row per word and one column per landmark."""
        columns, keys, weights = map(np.concatenate, zip(*self.features(landmarks)))
        order = np.argsort(keys)
        columns = columns[order]
        keys = keys[order]
        weights = weights[order]
        gram = np.zeros((len(words), len(landmarks)))
        for rows, subsequences, values in self.features(words):
            starts = np.searchsorted(keys, subsequences)
            counts = np.searchsorted(keys, subsequences, side="right") - starts
            left_idx = np.repeat(np.arange(len(rows)), counts)
            right_idx = (
                np.arange(len(left_idx))
                + (starts + counts - np.cumsum(counts))[left_idx]
            )
            flat_idx = rows[left_idx] * len(landmarks) + columns[right_idx]
            np.add.at(gram.ravel(), flat_idx, values[left_idx] * weights[right_idx])
        return gram

    def _places(self, length: int) -> tuple[np.ndarray, np.ndarray]:
        offsets = list(itertools.combinations(range(1, self.max_gap + 3), 2))
        triples = [
            (i, i + mid, i + end) for mid, end in offsets for i in range(length - end)
        ]
        positions = np.array(triples).T
        return positions, positions[2] - positions[0] - 2

    def _summed(self, rows: np.ndarray, codes: np.ndarray) -> tuple[np.ndarray, ...]:
        keys = codes >> _GAP_BITS
        is_first = np.ones(keys.shape, dtype=bool)
        is_first[:, 1:] = keys[:, 1:] != keys[:, :-1]
        weights = (self.decay ** np.arange(1 << _GAP_BITS))[
            codes & (1 << _GAP_BITS) - 1
        ]
        values = np.bincount(np.cumsum(is_first) - 1, weights.ravel())
        sizes = np.count_nonzero(is_first, axis=1)
        norms = np.sqrt(np.add.reduceat(values * values, np.cumsum(sizes) - sizes))
        return np.repeat(rows, sizes), keys[is_first], values / np.repeat(norms, sizes)


@dataclass(frozen=True)
class KernelSvm:
    """Kernel SVM in primal form, with landmark coefficients reduced to one weight per subsequence."""

    kernel: SubsequenceKernel
    subsequences: np.ndarray
    weights: np.ndarray
    bias: float

    def margins(self, words: Sequence[str]) -> np.ndarray:
        """Return each word's signed margin: about 1 for the positive class, -1 for the negative."""
        vocabulary = pd.Index(self.subsequences)
        weights = np.append(self.weights, 0.0)
        margins = np.full(len(words), self.bias)
        for rows, subsequences, values in self.kernel.features(words):
            np.add.at(
                margins, rows, values * weights[vocabulary.get_indexer(subsequences)]
            )
        return margins


class MarginBounds:
    """Upper bounds on an SVM's margins for text spans, computed in constant time per span.

    A margin's numerator is a sum over positions, so it is a difference of prefix sums. The norm is
    smallest when no subsequence repeats. Rare characters share one class with their maximum weight.
    """

    def __init__(self, svm: KernelSvm) -> None:
        self._machine = svm
        mask = (1 << _CHARACTER_BITS) - 1
        triples = np.array(
            [svm.subsequences >> slot * _CHARACTER_BITS & mask for slot in range(3)]
        )
        code_points, counts = np.unique(triples, return_counts=True)
        most_frequent = code_points[
            np.argsort(-counts, kind="stable")[: _NUM_CLASSES - 1]
        ]
        self._classes = np.zeros(mask + 1, np.uint8)
        self._classes[most_frequent] = np.arange(1, len(most_frequent) + 1)
        self._weights = np.zeros((_NUM_CLASSES,) * 3)
        class_idx = tuple(self._classes[triples])
        all_frequent = np.all(class_idx, axis=0)
        self._weights[class_idx] = np.where(all_frequent, svm.weights, 0)
        np.maximum.at(self._weights, class_idx, svm.weights)

    def __call__(
        self,
        code_points: np.ndarray,
        boundaries: np.ndarray,
        first: np.ndarray,
        last: np.ndarray,
    ) -> np.ndarray:
        """Return an upper bound for each span from ``boundaries[first]`` up to ``boundaries[last]``.

        The bound is infinite for spans short enough that one subsequence can cover both ends.
        """
        kernel = self._machine.kernel
        max_offset = kernel.max_gap + 2
        classes = np.pad(
            self._classes.take(code_points, mode="wrap"), max_offset
        ).astype(np.intp)
        start_weights = self._weights[self._classes[ord("^")]].ravel()
        end_weights = self._weights[:, :, self._classes[ord("$")]].ravel()
        context = {
            offset: classes[boundaries + (max_offset + offset)]
            for offset in range(-max_offset, max_offset)
        }
        lengths = boundaries[last] - boundaries[first]
        min_squared_norms = np.zeros(lengths.max(initial=0) + 1)
        start_terms, end_terms = np.zeros((2, len(boundaries)))
        high_idx = classes * _NUM_CLASSES**2
        mid_idx = classes * _NUM_CLASSES
        for end in range(2, max_offset + 1):
            gap_weight = kernel.decay ** (end - 2)
            outer_idx = high_idx[:-end] + classes[end:]
            prefix_sums = np.zeros(len(outer_idx) + 1)
            for mid in range(1, end):
                prefix_sums[1:] += self._weights.take(
                    outer_idx + mid_idx[mid : mid - end]
                )
                start_terms += (
                    gap_weight
                    * start_weights[context[mid - 1] * _NUM_CLASSES + context[end - 1]]
                )
                end_terms += (
                    gap_weight
                    * end_weights[context[-end] * _NUM_CLASSES + context[mid - end]]
                )
                min_squared_norms += gap_weight**2 * np.maximum(
                    np.arange(len(min_squared_norms)) + 2 - end, 0
                )
            np.cumsum(prefix_sums, out=prefix_sums)
            start_terms -= gap_weight * prefix_sums[boundaries + max_offset]
            end_terms += gap_weight * prefix_sums[boundaries + (max_offset - end)]
        bounds = (
            np.maximum(start_terms[first] + end_terms[last], 0)
            / np.sqrt(min_squared_norms)[lengths]
        )
        return np.where(
            lengths < max_offset, np.inf, self._machine.bias + bounds * (1 + 1e-6)
        )


def fit_kernel_svm(
    kernel: SubsequenceKernel,
    words: Sequence[str],
    costs: np.ndarray,
    landmarks: Sequence[str],
) -> KernelSvm:
    """Fit a squared-hinge SVM on Nyström features, using the sign of each word's cost as its label."""
    eigenvalues, eigenvectors = np.linalg.eigh(kernel.gram(landmarks, landmarks))
    is_significant = eigenvalues > 1e-6
    whitening = eigenvectors[:, is_significant] / np.sqrt(eigenvalues[is_significant])
    features = np.ones((len(words), whitening.shape[1] + 1))
    for start in range(0, len(words), _ROW_BATCH_SIZE):
        rows = slice(start, start + _ROW_BATCH_SIZE)
        features[rows, :-1] = kernel.gram(words[rows], landmarks) @ whitening
    solution = _minimize_squared_hinge(features, np.sign(costs), np.abs(costs))

    landmark_idx, keys, values = map(np.concatenate, zip(*kernel.features(landmarks)))
    subsequences, subsequence_idx = np.unique(keys, return_inverse=True)
    weights = np.bincount(
        subsequence_idx, values * (whitening @ solution[:-1])[landmark_idx]
    )
    return KernelSvm(kernel, subsequences, weights, float(solution[-1]))


def _minimize_squared_hinge(
    features: np.ndarray, labels: np.ndarray, costs: np.ndarray
) -> np.ndarray:
    """Minimise |w|² + Σ cost · max(0, 1 - label · w·x)² by damped Newton steps."""

    def objective(weights: np.ndarray) -> float:
        return (
            weights @ weights
            + costs @ np.maximum(1 - labels * (features @ weights), 0) ** 2
        )

    weights = np.zeros(features.shape[1])
    for _ in range(_NEWTON_STEPS):
        support = np.flatnonzero(labels * (features @ weights) < 1)
        step = _solve_ridge(features, labels, costs, support) - weights
        previous_loss = objective(weights)
        while (loss := objective(weights + step)) > previous_loss:
            step /= 2
        weights += step
        if loss > previous_loss * (1 - 1e-3):
            break
    return weights


def _solve_ridge(
    features: np.ndarray, targets: np.ndarray, costs: np.ndarray, support: np.ndarray
) -> np.ndarray:
    """Minimise |w|² + Σ cost · (target - w·x)² over the ``support`` rows, read in batches."""
    hessian = np.eye(features.shape[1])
    rhs = np.zeros(features.shape[1])
    for rows in np.split(
        support, range(_ROW_BATCH_SIZE, len(support), _ROW_BATCH_SIZE)
    ):
        sqrt_costs = np.sqrt(costs[rows])
        scaled = features[rows] * sqrt_costs[:, None]
        hessian += scaled.T @ scaled
        rhs += scaled.T @ (sqrt_costs * targets[rows])
    return np.linalg.solve(hessian, rhs)
