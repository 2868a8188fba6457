"""Finding benchmark items inside documents, with built-in functions only.

Every document is cut into overlapping windows of about each item's size, and every window gets a SimHash.
A multi-index over the items' own windows yields all fingerprints within a Hamming radius. Each hit says
where the item would start, and exactly that many words from there are compared with the item.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from furrow.llm.rows import (
    broadcast_if_small,
    document_key,
    null_to_empty,
    store,
    unique_column_name,
)
from furrow.llm.simhash import (
    build_hamming_index,
    largest_window_shape,
    window_fingerprints,
    explode_probes,
)

_WORD_SEPARATOR = r"[^\p{L}\p{M}\p{N}]+"


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    *,
    width: int = 5,
    threshold: float = 0.8,
    radius: int = 7,
    broadcast_bytes: int = 256 << 20,
) -> DataFrame:
    """Each document's best passage for each item of ``benchmark`` (``item_id``, ``text``) that it holds.

    The result has ``doc_id``, ``key``, ``item_id``, ``first_word`` counted from 0, ``n_words`` and ``similarity``.
    That is the weighted Jaccard similarity of the two sets of ``width``-word shingles, at least ``threshold``, with
    case and punctuation ignored. An item's shingle that n items have weighs 1 / (1 + ln n), so that the stock phrases
    of a benchmark count for less; any other weighs 1. A passage with all of an item's words in order is always
    found, and an edited one whenever one of its windows lies within ``radius`` of 60 bits.

    Null or empty texts, and items of fewer than ``width`` words, match nothing. Ids may be null. Repeated rows of
    either table count once, and of equally good passages the first is given. Other columns are ignored, and an
    empty table gives no rows. An index that is counted to exceed ``broadcast_bytes`` is joined by a shuffle.
    """
    if width < 1 or radius < 0 or not 0 < threshold <= 1:
        raise ValueError(
            "width must be positive, radius not negative, and threshold above 0 and at most 1"
        )
    items = store(_prepare_benchmark_items(benchmark, width, threshold))
    shapes = [
        tuple(shape) for shape in items.agg(F.collect_set("shape")).first()[0]
    ] or [(8, 1)]
    index = store(_build_benchmark_index(items, shapes, radius))
    index = broadcast_if_small(index, index.count(), broadcast_bytes)

    windows = explode_probes(
        window_fingerprints(docs, document_key(), _tokenize("text"), shapes)
    )
    distance = F.bit_count(F.col("fingerprint").bitwiseXOR(F.col("item_fingerprint")))
    place = F.struct(
        "item",
        F.greatest(F.col("first_word") - F.col("offset"), F.lit(0)).alias("first_word"),
        "n_words",
    )
    near = windows.join(index, "probe").filter(distance <= radius)
    hits = near.select(F.col("owner").alias("key"), place.alias("place"))
    candidates = store(hits.groupBy("key").agg(F.collect_set("place").alias("places")))
    candidates = broadcast_if_small(
        candidates, candidates.select(F.explode("places")).count()
    )

    suspects = docs.select(document_key().alias("key"), "text").join(candidates, "key")
    passages = suspects.select(
        "key", "places", _tokenize("text").alias("words")
    ).select("key", F.inline(_candidate_passages(width)))
    scored = passages.join(_weight_shingles(items, width), "item").withColumn(
        "similarity", _weighted_jaccard()
    )
    best = F.max(
        F.struct("similarity", -F.col("first_word"), "first_word", "n_words")
    ).alias("best")
    matches = (
        scored.filter(F.col("similarity") >= threshold)
        .groupBy("key", "item_id")
        .agg(best)
    )
    return matches.select(
        "key.doc_id",
        "key",
        "item_id",
        "best.first_word",
        "best.n_words",
        "best.similarity",
    )


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, **settings) -> DataFrame:
    """The rows, with all their columns and repeats, in which :func:`find_contamination` finds nothing."""
    key = unique_column_name(docs, "key")
    found = store(
        find_contamination(docs, benchmark, **settings).select(F.col("key").alias(key))
    )
    keyed = docs.withColumn(key, document_key())
    return keyed.join(broadcast_if_small(found, found.count()), key, "left_anti").drop(
        key
    )


def _tokenize(text: str) -> Column:
    # Upper case also makes ß equal to SS, which lower case would not.
    return F.array_remove(F.split(F.upper(null_to_empty(text)), _WORD_SEPARATOR), "")


def _shingles(words: Column, first: Column, count: Column, width: int) -> Column:
    """The distinct shingles of ``count`` words from ``first``, or of as many as there are."""
    last = F.least(first + count, F.size(words)) - width
    starts = F.slice(
        F.sequence(first, F.greatest(first, last)),
        1,
        F.greatest(last - first + 1, F.lit(0)),
    )
    return F.array_distinct(
        F.transform(
            starts, lambda start: F.array_join(F.slice(words, start + 1, width), " ")
        )
    )


def _prepare_benchmark_items(
    benchmark: DataFrame, width: int, threshold: float
) -> DataFrame:
    """An item's windows leave room for the words that a passage may lose at one end and still be similar."""
    distinct = benchmark.select("item_id", _tokenize("text").alias("words")).distinct()
    worded = distinct.withColumn("n_words", F.size("words"))
    spare = F.floor(
        (F.col("n_words") - width + 1) * (1 - threshold) / (1 + threshold) + 1e-9
    )
    return worded.filter(F.col("n_words") >= width).withColumns(
        {
            "shape": largest_window_shape(F.col("n_words") - spare),
            "item": F.monotonically_increasing_id(),
        }
    )


def _build_benchmark_index(
    items: DataFrame, shapes: list[tuple[int, int]], radius: int
) -> DataFrame:
    """An item's windows start at every word, because a document's start only every few."""
    shifted = items.withColumn(
        "shift", F.explode(F.sequence(F.lit(0), F.col("shape.stride") - 1))
    )
    tail = F.slice("words", F.col("shift") + 1, F.col("n_words"))
    windows = window_fingerprints(
        shifted, F.struct("item", "n_words", "shape", "shift"), tail, shapes
    )
    return build_hamming_index(
        windows.filter(F.struct("stride", "runs") == F.col("owner.shape")), radius
    ).select(
        "probe",
        F.col("fingerprint").alias("item_fingerprint"),
        (F.col("first_word") + F.col("owner.shift")).alias("offset"),
        "owner.item",
        "owner.n_words",
    )


def _weight_shingles(items: DataFrame, width: int) -> DataFrame:
    shingles = _shingles(F.col("words"), F.lit(0), F.col("n_words"), width)
    each = items.select("item", "item_id", F.explode(shingles).alias("shingle"))
    weights = each.groupBy("shingle").agg(
        (1 / (1 + F.log(F.count("*")))).alias("weight")
    )
    listed = F.sort_array(F.collect_list(F.struct("shingle", "weight")))
    return (
        each.join(weights, "shingle")
        .groupBy("item", "item_id")
        .agg(listed.alias("expected"))
    )


def _candidate_passages(width: int) -> Column:
    def passage(place: Column) -> Column:
        return place.withField(
            "found",
            _shingles(F.col("words"), place["first_word"], place["n_words"], width),
        )

    return F.transform("places", passage)


def _weighted_jaccard() -> Column:
    def weight(shingles: Column) -> Column:
        return F.aggregate(
            shingles, F.lit(0.0), lambda total, shingle: total + shingle["weight"]
        )

    shared = F.filter(
        "expected", lambda shingle: F.array_contains("found", shingle["shingle"])
    )
    return weight(shared) / (
        weight(F.col("expected")) + F.size(F.array_except("found", "expected.shingle"))
    )
