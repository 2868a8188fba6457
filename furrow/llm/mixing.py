"""Sample from possibly overlapping sources to match target weights.

Word counts are aggregated by pattern, the set of sources a document belongs to. A minimum-cost flow
allocates each pattern's words to its sources' quotas, with each repeat of a pattern costing more than
the last. Whole documents are then sampled in a seeded order until each pattern's allocation is filled.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from furrow.llm.quotas import (
    SourcePattern,
    Source,
    compute_capped_targets,
    allocate_words,
)
from furrow.llm.rows import document_key, null_to_empty, store, unique_column_name

Weights = Mapping[Source, float] | Callable[[Sequence[Source]], Mapping[Source, float]]

_WORD_PATTERN = r"[^\x20\x09-\x0D]+"
_QUOTA_TYPE = pa.struct(
    {
        "source": pa.string(),
        "source_size": pa.int64(),
        "target": pa.float64(),
        "end": pa.int64(),
    }
)
_ALLOCATION_SCHEMA = pa.schema(
    {
        "pattern": pa.list_(pa.string()),
        "pattern_size": pa.int64(),
        "quotas": pa.list_(_QUOTA_TYPE),
    }
)


@dataclass(frozen=True)
class MixConfig:
    """Configuration for a data mix.

    ``weights`` maps sources to weights, or is a callable that builds that mapping from the sources sorted by
    code point, null last. A source with no weight contributes nothing. The total target is ``budget`` times the
    corpus word count. No document is sampled more than ``max_repeats`` times, so each target is capped at that
    multiple of its source's size and the excess is redistributed to the other sources.
    """

    weights: Weights
    budget: float = 1.0
    max_repeats: int = 2
    seed: int = 0


def plan_mix(
    docs: DataFrame,
    config: MixConfig,
    sources: Column | None = None,
    max_patterns: int = 500_000,
) -> DataFrame:
    """Compute how many times each row is sampled.

    ``sources`` is an array column of each document's sources, defaulting to just its ``source``. The result has
    ``doc_id``, ``key``, ``size`` in words, ``quotas`` (``source``, ``source_size`` and ``target`` for each of
    its sources), ``credited`` (the source each copy is assigned to) and ``taken`` (sampled words, including
    repeats). A pattern's sampled word count differs from its allocation by at most half a document. If the
    targets of overlapping sources cannot all be met, their total is as large as their documents allow.

    A null source is treated as a distinct source, and a null or empty array means no source. Null and empty texts
    have size 0 and are never sampled. Duplicate rows and rows with a null ID are ordinary documents. Other columns
    are ignored, an empty input returns no rows, and results are deterministic regardless of partitioning.
    The flow is solved in memory, so more than ``max_patterns`` distinct source sets raises ``ValueError``.
    """
    memberships = F.array("source") if sources is None else sources
    pattern = F.array_sort(
        F.array_distinct(F.coalesce(memberships.cast("array<string>"), F.array()))
    )
    word_count = F.regexp_count(null_to_empty("text"), F.lit(_WORD_PATTERN)).cast(
        "long"
    )
    doc_sizes = docs.select(
        pattern.alias("pattern"), document_key().alias("key"), word_count.alias("size")
    )
    doc_counts = store(doc_sizes.groupBy("pattern", "key", "size").count())
    totals = (
        doc_counts.groupBy("pattern")
        .agg(F.sum(F.col("size") * F.col("count")))
        .take(max_patterns + 1)
    )
    if len(totals) > max_patterns:
        raise ValueError(
            f"the documents have more than {max_patterns} distinct sets of sources"
        )
    allocations = docs.sparkSession.createDataFrame(
        _build_allocation_table(
            {tuple(members): size for members, size in totals}, config
        )
    )

    shuffled = _shuffle_with_offsets(doc_counts, config.seed)
    plan = shuffled.join(F.broadcast(allocations), "pattern").withColumn(
        "credited", _assign_copies_to_sources(config.max_repeats)
    )
    return plan.select(
        "key.doc_id",
        "key",
        "size",
        F.transform("quotas", lambda quota: quota.dropFields("end")).alias("quotas"),
        "credited",
        (F.col("size") * F.size("credited")).alias("taken"),
    )


def mix(docs: DataFrame, config: MixConfig, sources: Column | None = None) -> DataFrame:
    """Return each row as many times as :func:`plan_mix` samples it, with a zero-based index in ``copy``.

    Other columns are preserved, but an existing ``copy`` column is overwritten. For rows with the same ID, text
    and sources, the copy counts are summed and one of the rows is used for all copies.
    """
    memberships = (F.array("source") if sources is None else sources).cast(
        "array<string>"
    )
    key_col = unique_column_name(docs, "key")
    counts_col = unique_column_name(docs, "share")
    n_copies = F.col(counts_col)["copies"]
    is_duplicate = F.col(counts_col)["rows"] > 1
    sample_counts = store(
        plan_mix(docs, config, memberships)
        .groupBy(
            F.struct("key", F.col("quotas.source").alias("pattern")).alias(key_col)
        )
        .agg(
            F.struct(
                F.sum(F.size("credited")).alias("copies"), F.count("*").alias("rows")
            ).alias(counts_col)
        )
        .filter(n_copies > 0)
    )
    join_key = F.struct(
        document_key().alias("key"),
        F.array_sort(F.array_distinct(memberships)).alias("pattern"),
    )
    sampled = docs.withColumn(key_col, join_key).join(sample_counts, key_col)
    if not sample_counts.filter(is_duplicate).isEmpty():
        sampled = sampled.filter(~is_duplicate).unionByName(
            sampled.filter(is_duplicate).dropDuplicates([key_col])
        )
    return sampled.withColumn(
        "copy", F.explode(F.sequence(F.lit(0), n_copies - 1))
    ).drop(key_col, counts_col)


def _shuffle_with_offsets(doc_counts: DataFrame, seed: int) -> DataFrame:
    """Order each pattern's rows by a seeded hash and add each row's cumulative word offset as ``before``.

    The top bits of the hash split a pattern of any size into even buckets, and the next bits subdivide those. Prefix
    sums are computed separately per level, so each row-level window covers only about 1/65,536 of a pattern's rows.
    """
    rows = doc_counts.withColumn("repeat", F.explode(F.sequence(F.lit(1), "count")))
    sort_hash = F.xxhash64(F.lit(seed), "key", "repeat")
    bucketed = rows.withColumns(
        {
            "coarse": F.shiftright(sort_hash, 56),
            "fine": F.shiftright(sort_hash, 48),
            "draw": sort_hash,
        }
    )

    def sum_preceding_sizes(*levels: str) -> Column:
        window = (
            Window.partitionBy(*levels[:-1])
            .orderBy(levels[-1])
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        return F.zeroifnull(F.sum("size").over(window))

    def compute_bucket_offsets(*levels: str) -> DataFrame:
        bucket_sizes = bucketed.groupBy(*levels).agg(F.sum("size").alias("size"))
        return bucket_sizes.select(
            *levels, sum_preceding_sizes(*levels).alias(f"{levels[-1]}_start")
        )

    coarse_keys = ["pattern", "coarse"]
    fine_keys = ["pattern", "coarse", "fine"]
    with_offsets = bucketed.join(
        compute_bucket_offsets(*fine_keys).join(
            compute_bucket_offsets(*coarse_keys), coarse_keys
        ),
        fine_keys,
    )
    return with_offsets.withColumn(
        "before",
        F.col("coarse_start")
        + F.col("fine_start")
        + sum_preceding_sizes(*fine_keys, "draw"),
    )


def _source_sort_key(source: Source) -> tuple[bool, str]:
    return source is None, source or ""


def _build_allocation_table(
    pattern_sizes: Mapping[SourcePattern, int], config: MixConfig
) -> pa.Table:
    """Build one row per pattern, with its per-source word allocations as cumulative end offsets."""
    patterns = dict(
        sorted(
            pattern_sizes.items(), key=lambda item: list(map(_source_sort_key, item[0]))
        )
    )
    source_sizes = Counter()
    for pattern, size in patterns.items():
        source_sizes.update(dict.fromkeys(pattern, size))
    weights = (
        config.weights(sorted(source_sizes, key=_source_sort_key))
        if callable(config.weights)
        else config.weights
    )
    limits = {
        source: config.max_repeats * size for source, size in source_sizes.items()
    }
    targets = compute_capped_targets(
        config.budget * sum(patterns.values()), weights, limits
    )
    allocations = allocate_words(
        patterns,
        {source: round(target) for source, target in targets.items()},
        config.max_repeats,
    )

    def build_quotas(pattern: SourcePattern) -> list[tuple]:
        end_offsets = accumulate(allocations[pattern][source] for source in pattern)
        return [
            (source, source_sizes[source], targets[source], end)
            for source, end in zip(pattern, end_offsets)
        ]

    return pa.table(
        [
            list(map(list, patterns)),
            list(patterns.values()),
            list(map(build_quotas, patterns)),
        ],
        schema=_ALLOCATION_SCHEMA,
    )


def _assign_copies_to_sources(max_repeats: int) -> Column:
    """Assign each copy to the source whose word range contains its midpoint, with one epoch per pattern repeat."""
    epochs = F.sequence(F.lit(0), F.lit(max_repeats - 1))
    midpoints = F.transform(
        epochs,
        lambda epoch: epoch * F.col("pattern_size")
        + F.col("before")
        + F.shiftright("size", 1),
    )
    sampled = F.filter(
        midpoints,
        lambda midpoint: (F.col("size") > 0) & (midpoint < F.array_max("quotas.end")),
    )
    return F.transform(
        sampled,
        lambda midpoint: F.filter("quotas", lambda quota: midpoint < quota["end"])[0][
            "source"
        ],
    )
