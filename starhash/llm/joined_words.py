"""Score words formed by concatenating adjacent runs of letters, ignoring any separators."""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator, Sequence
from functools import partial

import numpy as np

from starhash.llm.string_kernel import KernelSvm, MarginBounds

LETTER_RUN = re.compile(r"[^\W\d_]+")
_RUNS_AT_ONCE = 1 << 16


class JoinedWordScorer:
    """Scores every concatenation of two or more adjacent letter runs, up to ``max_letters``."""

    def __init__(self, svm: KernelSvm, max_letters: int) -> None:
        self._machine = svm
        self._bounds = MarginBounds(svm)
        self._max_letters = max_letters

    def raised(self, texts: Sequence[str], margins: Sequence[float]) -> np.ndarray:
        """Return the maximum of each text's margin and the margins of its joined words.

        Upper bounds prune most joined words before they are scored.
        """
        best_margins = np.array(margins, np.float64)
        for text_ids, bounds, get_words in self._joins(texts):
            is_highest = _is_highest_bound(text_ids, bounds)
            for pass_mask in (is_highest, ~is_highest):
                candidates = np.flatnonzero(
                    pass_mask & (bounds > best_margins[text_ids])
                )
                vocabulary: dict[str, int] = {}
                word_ids = [
                    vocabulary.setdefault(word, len(vocabulary))
                    for word in get_words(candidates)
                ]
                np.maximum.at(
                    best_margins,
                    text_ids[candidates],
                    self._machine.margins(list(vocabulary))[word_ids],
                )
        return best_margins

    def suspects(self, texts: Sequence[str]) -> list[str | None]:
        """Return each text's highest-bound joined word; ties go to the word that sorts last."""
        best = [(-np.inf, None)] * len(texts)
        for text_ids, bounds, get_words in self._joins(texts):
            bounds = bounds.round(6)
            candidates = np.flatnonzero(_is_highest_bound(text_ids, bounds))
            for text_id, bound, word in zip(
                text_ids[candidates], bounds[candidates], get_words(candidates)
            ):
                best[text_id] = max(best[text_id], (bound, word))
        return [word for _, word in best]

    def _joins(
        self, texts: Sequence[str]
    ) -> Iterator[tuple[np.ndarray, np.ndarray, Callable]]:
        """Yield all joined words in batches of (text indices, bounds, word lookup function)."""
        code_points = np.frombuffer(" ".join(texts).encode("utf-32-le"), np.uint32)
        letter_lookup = np.bincount(code_points) > 0
        letter_lookup[letter_lookup] = [
            bool(LETTER_RUN.match(chr(code))) for code in np.flatnonzero(letter_lookup)
        ]
        is_letter = letter_lookup[code_points]
        letter_codes = code_points[is_letter]
        letters = letter_codes.tobytes().decode("utf-32-le")
        starts, ends = np.flatnonzero(np.diff(np.pad(is_letter, 1))).reshape(-1, 2).T
        all_offsets = np.append(0, np.cumsum(ends - starts))
        all_text_ids = np.searchsorted(
            np.cumsum([len(text) + 1 for text in texts]), starts, "right"
        )
        for batch_start in range(0, len(starts), _RUNS_AT_ONCE):
            offsets = all_offsets[
                batch_start : batch_start + _RUNS_AT_ONCE + self._max_letters
            ]
            text_ids = all_text_ids[batch_start : batch_start + len(offsets) - 1]
            start_runs = np.arange(min(_RUNS_AT_ONCE, len(text_ids)))
            spans = []
            for num_runs in range(2, self._max_letters + 1):
                start_runs = start_runs[start_runs + num_runs < len(offsets)]
                within_limit = (
                    offsets[start_runs + num_runs] - offsets[start_runs]
                    <= self._max_letters
                )
                start_runs = start_runs[
                    within_limit
                    & (text_ids[start_runs] == text_ids[start_runs + num_runs - 1])
                ]
                spans.append((start_runs, start_runs + num_runs))
            start_runs, end_runs = map(np.concatenate, zip(*spans))
            bounds = self._bounds(
                letter_codes[offsets[0] : offsets[-1]],
                offsets - offsets[0],
                start_runs,
                end_runs,
            )
            yield text_ids[start_runs], bounds, partial(
                _extract_substrings, letters, offsets[start_runs], offsets[end_runs]
            )


def _extract_substrings(
    letters: str, starts: np.ndarray, ends: np.ndarray, chosen: np.ndarray
) -> list[str]:
    return [
        letters[start:end]
        for start, end in zip(starts[chosen].tolist(), ends[chosen].tolist())
    ]


def _is_highest_bound(text_ids: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Return a mask of the bounds that equal the highest finite bound of their text."""
    max_bounds = np.full(text_ids.max(initial=0) + 1, -np.inf)
    np.maximum.at(max_bounds, text_ids, np.where(bounds < np.inf, bounds, -np.inf))
    return bounds == max_bounds[text_ids]
