"""Tests for fitting the kernel SVM. All words are synthetic."""

import random
import tracemalloc

import numpy as np

from starhash.llm.string_kernel import SubsequenceKernel, fit_kernel_svm


def test_fit_holds_at_most_two_copies_of_feature_matrix():
    rng = random.Random(1)
    words = ["".join(rng.choices("abcdefghijklmnop", k=6)) for _ in range(8000)]
    costs = np.where(np.arange(len(words)) % 2, 4.0, -4.0)
    landmarks = words[:200]
    tracemalloc.start()
    try:
        fit_kernel_svm(SubsequenceKernel(), words, costs, landmarks)
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert peak_bytes < 2.5 * len(words) * len(landmarks) * 8
