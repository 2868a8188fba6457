"""Split messages into original and quoted text, and hash both for matching."""

from __future__ import annotations

import re
import unicodedata
from collections.abc import Iterator
from functools import lru_cache
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
import xxhash
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

_PASSAGE_TYPE = pa.struct(
    {"passage": pa.int64(), "level": pa.int32(), "chars": pa.int32()}
)
_PARSED_MESSAGE_TYPE = pa.struct(
    {"text": pa.string(), "passages": pa.list_(_PASSAGE_TYPE)}
)
_QUOTE_MARKS = re.compile(r" {0,3}>[> \t]*")
_ATTRIBUTION = re.compile(
    r"\b(?:wrote|writes|said|schrieb|a écrit|escribió)\b[^:]{0,80}:\s*$"
)
_SENTENCE_END = re.compile(r"[.!?]\s|。")
_WORD = re.compile(r"\w+")


def parse_message(text: Column | str) -> Column:
    """Parse a message into a struct of its unquoted ``text`` and its ``passages`` (hash, quote ``level``, length).

    A line's level is its number of leading ``>`` markers; level 0 is the author's own text. Fenced code is never
    treated as a quote. An attribution line such as "Ana wrote:" is removed with the quote that follows it.
    Passages are the lines, sentences and paragraphs at each level, normalized to ignore case, punctuation and
    line breaks so that trimmed and rewrapped quotes still match.
    """

    @F.arrow_udf(from_arrow_type(_PARSED_MESSAGE_TYPE))
    def parse(messages: pa.Array) -> pa.Array:
        return pa.array(
            [_parse(message.as_py() or "") for message in messages],
            _PARSED_MESSAGE_TYPE,
        )

    return parse(text)


def _parse(text: str) -> dict:
    passages, unquoted_parts = {}, []
    for level, group in groupby(
        _remove_attributions(list(_lines_with_quote_level(text))), itemgetter(0)
    ):
        lines = [line for _, line in group]
        if level == 0 and (part := "\n".join(lines).strip("\n").rstrip()):
            unquoted_parts.append(part)
        for paragraph in _split_paragraphs(lines):
            for passage_hash, n_chars in _hash_passages(paragraph):
                passages[passage_hash, level] = n_chars
    return {
        "text": "\n".join(unquoted_parts),
        "passages": [(*key, n_chars) for key, n_chars in passages.items()],
    }


def _lines_with_quote_level(text: str) -> Iterator[tuple[int, str]]:
    in_code_block = False
    for line in text.replace("\r\n", "\n").split("\n"):
        if not in_code_block and (quote_prefix := _QUOTE_MARKS.match(line)):
            yield quote_prefix[0].count(">"), line[quote_prefix.end() :]
        else:
            in_code_block ^= line.startswith("```") and line.count("```") % 2 == 1
            yield 0, line


def _remove_attributions(lines: list[tuple[int, str]]) -> list[tuple[int, str]]:
    filtered_lines, next_level = [], 0
    for level, line in reversed(lines):
        if not (
            next_level > level
            and line.rstrip().endswith(":")
            and _ATTRIBUTION.search(line)
        ):
            filtered_lines.append((level, line))
        if line.strip():
            next_level = level
    return filtered_lines[::-1]


def _split_paragraphs(lines: list[str]) -> Iterator[tuple[str, ...]]:
    return (
        tuple(group)
        for is_text, group in groupby(lines, lambda line: bool(line.strip()))
        if is_text
    )


@lru_cache(maxsize=64)
def _hash_passages(paragraph: tuple[str, ...]) -> tuple[tuple[int, int], ...]:
    """Return the hash and length of each passage. Results are cached because replies repeat recent paragraphs."""
    sentences = [
        words
        for sentence in _SENTENCE_END.split(" ".join(paragraph))
        if (words := _normalize_passage(sentence))
    ]
    lines = map(_normalize_passage, paragraph) if len(paragraph) > 1 else ()
    passages = filter(None, (" ".join(sentences), *sentences, *lines))
    return tuple(
        (xxhash.xxh3_64_intdigest(passage.encode()) >> 1, len(passage))
        for passage in passages
    )


def _normalize_passage(passage: str) -> str:
    return " ".join(_WORD.findall(unicodedata.normalize("NFKC", passage).casefold()))
