"""Language-agnostic document statistics for distinguishing prose from low-quality text."""

from __future__ import annotations

import math
import sys
import unicodedata
from collections import Counter

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame

from starhash.llm.frames import arrow_batch_udf, valid_utf8_text, values

STATISTIC_NAMES = (
    "log_words",
    "log_word_length",
    "log_line_length",
    "upper_case_share",
    "digit_share",
    "space_share",
    "punctuation_share",
    "symbol_share",
    "vocabulary_growth",
    "top_word_excess",
    "single_use_share",
    "distinct_line_share",
    "closed_line_share",
    "compression_gain",
)
_UPPER, _DIGIT, _SPACE, _PUNCTUATION, _SYMBOL, _LETTER, _UNSEEN = range(7)
_CATEGORIES = {"L": _LETTER, "M": _LETTER, "N": _DIGIT}
_LINE_ENDINGS = tuple(".!?\"'”»。！？")
_PROSE_PUNCTUATION = frozenset(".,;:?'\"()-’“”«»。，、？")


def with_statistics(docs: DataFrame) -> DataFrame:
    """Add a ``statistics`` array in ``STATISTIC_NAMES`` order, all zeros for text with no words."""
    statistics_udf = arrow_batch_udf(_StatisticsExtractor, "array<double>")
    return docs.withColumn("statistics", statistics_udf(valid_utf8_text()))


class _StatisticsExtractor:
    def __init__(self) -> None:
        self._classes = np.full(sys.maxunicode + 1, _UNSEEN, dtype=np.uint8)
        self._compressor = zstandard.ZstdCompressor(level=-1)

    def __call__(self, texts: pa.Array) -> pa.Array:
        return pa.array(map(self._describe, values(texts)), pa.list_(pa.float64()))

    def _describe(self, text: str) -> list[float]:
        word_counts = list(Counter(text.split()).values())
        if not word_counts:
            return [0.0] * len(STATISTIC_NAMES)
        num_words = sum(word_counts)
        lines = [line for line in map(str.strip, text.split("\n")) if line]
        class_ratios = self._class_counts(text) / len(text)
        data = text.encode()
        return [
            math.log(num_words),
            math.log(len(text) * (1 - class_ratios[_SPACE]) / num_words),
            math.log(len(text) / len(lines)),
            *class_ratios[:_LETTER].tolist(),
            math.log1p(len(word_counts)) / math.log1p(num_words),
            (max(word_counts) - 1) / num_words,
            word_counts.count(1) / num_words,
            len(set(lines)) / len(lines),
            sum(line.endswith(_LINE_ENDINGS) for line in lines) / len(lines),
            max(1 - len(self._compressor.compress(data)) / len(data), 0.0),
        ]

    def _class_counts(self, text: str) -> np.ndarray:
        code_points = np.frombuffer(text.encode("utf-32-le"), np.uint32)
        classes = self._classes.take(code_points)
        if classes.max() == _UNSEEN:
            for code_point in np.unique(code_points[classes == _UNSEEN]).tolist():
                self._classes[code_point] = _classify_character(chr(code_point))
            classes = self._classes.take(code_points)
        return np.bincount(classes, minlength=_UNSEEN)


def _classify_character(character: str) -> int:
    if character.isspace():
        return _SPACE
    if character in _PROSE_PUNCTUATION:
        return _PUNCTUATION
    if character.isupper():
        return _UPPER
    return _CATEGORIES.get(unicodedata.category(character)[0], _SYMBOL)
