"""Language-agnostic, document-level statistics for distinguishing prose from low-quality text."""

from __future__ import annotations

import math
import operator
import unicodedata
from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from furrow.llm.rows import release_memory

STATISTIC_NAMES = (
    "log_words",
    "log_word_length",
    "log_words_per_line",
    "distinct_word_share",
    "top_word_share",
    "doubled_word_share",
    "repeated_line_share",
    "finished_line_share",
    "lower_case_share",
    "upper_case_share",
    "digit_share",
    "stop_share",
    "symbol_share",
)
_LOWER, _UPPER, _DIGIT, _STOP, _SYMBOL, _SPACE = range(6)


def text_statistics(text: Column | str) -> Column:
    """Return an array of statistics in ``STATISTIC_NAMES`` order. All are 0 if the text is null or has no words."""

    @F.arrow_udf("array<double>")
    def statistics_udf(texts: pa.Array) -> pa.Array:
        char_classes = _CharacterClasses()
        stats = pa.array(
            [_compute_statistics(value.as_py() or "", char_classes) for value in texts],
            pa.list_(pa.float64()),
        )
        release_memory()
        return stats

    return statistics_udf(text)


def _compute_statistics(text: str, char_classes: _CharacterClasses) -> list[float]:
    words = text.split()
    if not words:
        return [0.0] * len(STATISTIC_NAMES)
    lines = [line for line in map(str.strip, text.split("\n")) if line]
    word_counts = Counter(words)
    class_counts = char_classes.count(text)[:_SPACE]
    non_space_count = class_counts.sum()
    return [
        math.log1p(len(words)),
        math.log(non_space_count / len(words)),
        math.log(len(words) / len(lines)),
        len(word_counts) / len(words),
        (max(word_counts.values()) - 1) / len(words),
        sum(map(operator.eq, words, words[1:])) / len(words),
        1 - len(set(lines)) / len(lines),
        sum(line[-1] in ".?。" for line in lines) / len(lines),
        *(class_counts / non_space_count).tolist(),
    ]


class _CharacterClasses:
    """Lazily populated lookup table from Unicode code point to character class."""

    def __init__(self):
        self._table = np.full(0x110000, -1, np.int8)

    def count(self, text: str) -> np.ndarray:
        code_points = np.frombuffer(text.encode("utf-32-le"), np.uint32)
        classes = self._table.take(code_points)
        if classes.min() < 0:
            for code_point in np.unique(code_points[classes < 0]):
                self._table[code_point] = _classify_character(chr(code_point))
            classes = self._table.take(code_points)
        return np.bincount(classes, minlength=_SPACE + 1)


def _classify_character(character: str) -> int:
    category = unicodedata.category(character)
    if character.isspace():
        return _SPACE
    if category[0] in "LM":
        return _UPPER if category == "Lu" else _LOWER
    if category[0] == "N":
        return _DIGIT
    return _STOP if character in ".,;:?'\"()-、。" else _SYMBOL
