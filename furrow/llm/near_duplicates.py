"""Group near-duplicate documents using an exact Jaccard similarity self-join on word shingles.

Shingles are ordered by corpus frequency, and each distinct shingle set gets signatures from
:mod:`furrow.llm.shingle_sets`. Sets that share a signature are candidate pairs, which are verified against their texts.
To avoid enumerating all pairs in a large group of near duplicates, each signature's sets are first compared with a
single leader, which connects such a group. Only pairs that remain unconnected are then compared individually.
"""

from __future__ import annotations

from collections.abc import Iterator
from fractions import Fraction
from itertools import count, pairwise

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from furrow.llm.packs import PACK_BYTES, DocumentPacks, frequency_levels
from furrow.llm.rows import (
    broadcast_if_small,
    document_key,
    release_memory,
    store,
    unique_column_name,
)
from furrow.llm.shingle_sets import (
    SKETCH_WORDS,
    hashed_shingles,
    parity_sketch,
    shingles,
    compute_signatures,
)
from furrow.operators.components import connected_components

_TILE = 1024
_PAIRS_PER_POSTING = 16
_PROFILE_SCHEMA = pa.schema(
    {
        "key": pa.struct({"doc_id": pa.int64(), "text_hash": pa.int64()}),
        "size": pa.int64(),
        "digest": pa.binary(),
        "text": pa.string(),
        "sketch": pa.list_(pa.int64()),
        "signatures": pa.map_(pa.int64(), pa.int64()),
    }
)


def find_duplicate_groups(
    docs: DataFrame,
    width: int = 5,
    threshold: float = 0.8,
    *,
    class_levels: tuple[int, ...] = (6, 12),
    pack_bytes: int = PACK_BYTES,
    links_per_task: int = 1_000_000,
) -> DataFrame:
    """Group documents that are linked, directly or transitively, by a similarity of at least ``threshold``.

    For each row of ``docs``, returns ``doc_id``, ``key``, ``n_shingles``, ``component_id`` (the group's smallest ID)
    and ``keeper`` (that document's key; null IDs sort last, and ties are broken by text hash).

    A text shorter than ``width`` words is a single shingle. A text that is null or has no words has no shingles and
    never matches. Duplicate rows each produce a row, other columns are ignored, and an empty input returns no rows.
    The keyword-only options affect only performance: shingles in more than 2 ** ``class_levels[i]`` documents are
    indexed i + 2 at a time, and above ``links_per_task`` links the connected components computation is distributed.
    """
    if width < 1 or not 0 < threshold <= 1:
        raise ValueError("width must be positive, and threshold above 0 and at most 1")
    min_similarity = Fraction(threshold).limit_denominator(1_000_000)
    packs = DocumentPacks(docs, pack_bytes)
    responses = packs.census(
        lambda rows: hashed_shingles(rows["text"], width)[0], packs_per_range=2
    )

    def profile_pack(_: int, rows: pa.Table, pack_responses: pa.Table) -> pa.Table:
        return pa.Table.from_pylist(
            list(
                _build_profiles(
                    rows, pack_responses, width, min_similarity, class_levels
                )
            ),
            _PROFILE_SCHEMA,
        )

    profiles = store(packs.revisit(responses, profile_pack, _PROFILE_SCHEMA))
    candidates, singletons = (
        profiles.filter(condition)
        for condition in (F.isnotnull("digest"), F.isnull("digest"))
    )
    first_doc = F.min(F.struct(F.isnull("key.doc_id").alias("lacks_id"), "key")).alias(
        "first"
    )
    detail_aggs = (
        F.any_value(name, True).alias(name)
        for name in ("size", "text", "sketch", "signatures")
    )
    shingle_sets = store(
        candidates.groupBy("digest")
        .agg(first_doc, *detail_aggs)
        .withColumn("node", F.monotonically_increasing_id())
    )

    components = store(
        _SimilarityJoin(
            shingle_sets, width, min_similarity, links_per_task
        ).components()
    )
    representatives = store(
        components.groupBy("component").agg(F.min("first")["key"].alias("keeper"))
    )
    representative_by_digest = components.join(representatives, "component").select(
        "digest", "keeper"
    )
    all_docs = candidates.join(representative_by_digest, "digest").unionByName(
        singletons.withColumn("keeper", F.col("key"))
    )
    return all_docs.select(
        "key.doc_id",
        "key",
        F.col("size").alias("n_shingles"),
        F.col("keeper.doc_id").alias("component_id"),
        "keeper",
    )


def drop_near_duplicates(
    docs: DataFrame, width: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Keep the row with the smallest ID in each group from :func:`find_duplicate_groups`, preserving all columns."""
    key_col = unique_column_name(docs, "key")
    is_kept = (F.col("key") == F.col("keeper")).alias("is_kept")
    key_counts = (
        find_duplicate_groups(docs, width, threshold)
        .groupBy(F.col("key").alias(key_col), is_kept)
        .count()
    )
    # Join only on the keys to drop or deduplicate, so that other rows need not be shuffled.
    duplicate_keys = store(key_counts.filter("count > 1 OR NOT is_kept"))
    n_keys, n_kept_keys = duplicate_keys.agg(
        F.count("*"), F.count_if("is_kept")
    ).first()
    keyed_docs = docs.withColumn(key_col, document_key())
    deduplicated = keyed_docs.join(
        broadcast_if_small(duplicate_keys, n_keys), key_col, "left_anti"
    )
    if n_kept_keys:
        exact_duplicates = keyed_docs.join(
            broadcast_if_small(duplicate_keys.filter("is_kept"), n_kept_keys),
            key_col,
            "left_semi",
        )
        deduplicated = deduplicated.unionByName(
            exact_duplicates.dropDuplicates([key_col])
        )
    return deduplicated.drop(key_col)


def _build_profiles(
    rows: pa.Table,
    responses: pa.Table,
    width: int,
    min_similarity: Fraction,
    class_levels: tuple[int, ...],
) -> Iterator[dict]:
    """Yield a profile per document, with a digest only if enough of its shingles occur elsewhere.

    The text, sketch and signatures are included only once per distinct shingle set in the pack.
    """
    all_tokens, bounds = hashed_shingles(rows["text"], width)
    all_levels = frequency_levels(all_tokens, responses)
    seen_digests = set()
    for key, text, (start, stop) in zip(
        rows["key"].to_pylist(), rows["text"], pairwise(bounds.tolist())
    ):
        tokens = all_tokens[start:stop]
        levels = all_levels[start:stop]
        profile = {"key": key, "size": len(tokens)}
        if (
            len(tokens)
            and np.count_nonzero(levels) * min_similarity.denominator
            >= len(tokens) * min_similarity.numerator
        ):
            profile["digest"] = xxhash.xxh3_128_digest(tokens)
            if profile["digest"] not in seen_digests:
                seen_digests.add(profile["digest"])
                signatures = list(
                    compute_signatures(
                        tokens, levels, min_similarity, class_levels
                    ).items()
                )
                profile.update(
                    text=text.as_py(),
                    sketch=parity_sketch(tokens),
                    signatures=signatures,
                )
        yield profile


class _SimilarityJoin:
    """Finds enough links between distinct shingle sets to produce the same connected components as the full join."""

    def __init__(
        self,
        shingle_sets: DataFrame,
        width: int,
        min_similarity: Fraction,
        links_per_task: int,
    ):
        self._sets = shingle_sets
        self._width = width
        self._least = min_similarity
        self._links_per_task = links_per_task

    def components(self) -> DataFrame:
        """Return each shingle set's ``digest``, ``first`` document and connected ``component``."""
        postings = self._sets.select(
            "node",
            F.col("node").alias("component"),
            "size",
            # The initial leader is the set with the fewest unique shingles, since near duplicates cluster around it.
            (F.col("size") - F.array_max(F.map_values("signatures"))).alias("turn"),
            F.explode("signatures").alias("signature", "reach"),
        )
        postings, _, n_pairs = self._unsettled(postings)
        links = self._verified(self._with_leaders(postings))
        for iteration in count():
            roots = _find_component_roots(links, self._links_per_task)
            prev_n_pairs = n_pairs
            relabelled = _with_component(postings, roots).withColumn(
                "turn", F.xxhash64("node", F.lit(iteration))
            )
            postings, n_postings, n_pairs = self._unsettled(relabelled)
            if n_pairs <= max(_TILE**2, _PAIRS_PER_POSTING * n_postings) or (
                iteration and 2 * n_pairs > prev_n_pairs
            ):
                break
            links = links.union(self._verified(self._with_leaders(postings)))
        if n_pairs:
            roots = _find_component_roots(
                links.union(self._verified(self._across_components(postings))),
                self._links_per_task,
            )
        return _with_component(self._sets.select("node", "digest", "first"), roots)

    def _unsettled(self, postings: DataFrame) -> tuple[DataFrame, int, int]:
        """Return the postings that could still link two components, their count, and an upper bound on their pairs."""
        component_stats = postings.groupBy("signature", "component").agg(
            F.count("*").alias("members"),
            F.min("size").alias("least_size"),
            F.min(F.struct("turn", "node", "component", "size", "reach")).alias(
                "leader"
            ),
        )
        signature_stats = component_stats.groupBy("signature").agg(
            F.sum("members").alias("members"),
            (F.sum("members") - F.max("members")).alias("outsiders"),
            F.max(F.struct("members", "component"))["component"].alias("largest"),
            F.min("least_size").alias("least_size"),
            F.min("leader").alias("leader"),
        )
        # Spark can split a skewed join only if neither side comes directly from an aggregation on the join key.
        shared_signatures = store(signature_stats.filter("outsiders > 0"))
        joined = postings.select(
            "signature", "node", "component", "size", "reach"
        ).join(shared_signatures, "signature")
        candidates = store(
            joined.filter(
                self._suffices(F.col("reach"), F.col("size") + F.col("least_size"))
            )
        )
        n_postings, n_pairs = candidates.agg(
            F.count("*"),
            F.sum(
                F.when(_is_outside_largest_component(), F.col("members").cast("double"))
            ),
        ).first()
        return candidates, n_postings, int(n_pairs or 0)

    def _suffices(self, overlap: Column, total_size: Column) -> Column:
        return (
            overlap * (self._least.numerator + self._least.denominator)
            >= total_size * self._least.numerator
        )

    def _may_link(self, other: Column) -> Column:
        can_meet_threshold = self._suffices(
            F.least("reach", other["reach"]), F.col("size") + other["size"]
        )
        return (F.col("component") != other["component"]) & can_meet_threshold

    def _with_leaders(self, postings: DataFrame) -> DataFrame:
        return postings.filter(self._may_link(F.col("leader"))).select(
            "node", F.col("leader.node").alias("other")
        )

    def _across_components(self, postings: DataFrame) -> DataFrame:
        """Pair sets outside a signature's largest component with the signature's other sets, in bounded-size tiles."""
        with_sketches = postings.drop("leader").join(
            self._sets.select("node", "sketch"), "node"
        )
        n_tile_rows, n_tile_cols = (
            F.ceil(F.col(name) / _TILE) for name in ("outsiders", "members")
        )
        outside_largest = with_sketches.filter(_is_outside_largest_component()).select(
            "signature",
            F.pmod(F.xxhash64("node"), n_tile_rows).alias("row"),
            F.explode(F.sequence(F.lit(0), n_tile_cols - 1)).alias("column"),
            F.struct("node", "component", "size", "reach", "sketch").alias("other"),
        )
        all_postings = with_sketches.withColumn(
            "column", F.pmod(F.xxhash64("node"), n_tile_cols)
        )
        all_postings = all_postings.withColumn(
            "row", F.explode(F.sequence(F.lit(0), n_tile_rows - 1))
        )
        other = F.col("other")
        total_size = F.col("size") + F.col("other.size")
        xor_words = (
            F.col("sketch")[i].bitwiseXOR(other["sketch"][i])
            for i in range(SKETCH_WORDS)
        )
        hamming_distance = sum(map(F.bit_count, xor_words))
        is_canonical_order = ~_is_outside_largest_component() | (
            F.col("node") < other["node"]
        )
        passes_sketch_filter = self._suffices(
            total_size - hamming_distance, 2 * total_size
        )
        pairs = all_postings.join(
            outside_largest, ["signature", "row", "column"]
        ).filter(is_canonical_order & self._may_link(other) & passes_sketch_filter)
        return pairs.select("node", other["node"].alias("other"))

    def _verified(self, pairs: DataFrame) -> DataFrame:
        width, min_similarity = self._width, self._least

        def verify_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            cached_node, other_shingles = None, set()
            for batch in batches:
                is_similar = []
                for other, text, other_text in zip(
                    batch["other"].to_pylist(), batch["text"], batch["other_text"]
                ):
                    if other != cached_node:
                        cached_node = other
                        other_shingles = shingles(other_text.as_py(), width)
                    node_shingles = shingles(text.as_py(), width)
                    overlap = len(node_shingles & other_shingles)
                    is_similar.append(
                        overlap
                        >= min_similarity
                        * (len(node_shingles) + len(other_shingles) - overlap)
                    )
                yield batch.select(["node", "other"]).filter(
                    pa.array(is_similar, pa.bool_())
                )
            release_memory()

        texts = self._sets.select("node", F.col("text").cast("binary").alias("text"))
        text_pairs = (
            pairs.distinct()
            .join(texts, "node")
            .join(texts.toDF("other", "other_text"), "other")
        )
        return store(text_pairs.mapInArrow(verify_pairs, "node long, other long"))


def _is_outside_largest_component() -> Column:
    return F.col("component") != F.col("largest")


def _with_component(rows: DataFrame, roots: DataFrame) -> DataFrame:
    return (
        rows.join(roots, "node", "left")
        .withColumn("component", F.coalesce("root", "node"))
        .drop("root")
    )


def _find_component_roots(links: DataFrame, links_per_task: int) -> DataFrame:
    """Map each linked ``node`` to its ``root``, the smallest node in its connected component."""
    if links.count() > links_per_task:
        return connected_components(links, [])
    return store(
        links.repartition(1).mapInArrow(_find_roots_in_memory, "node long, root long")
    )


def _find_roots_in_memory(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    links = np.hstack(
        [
            np.empty((2, 0), np.int64),
            *([batch["node"], batch["other"]] for batch in batches),
        ]
    )
    nodes, endpoints = np.unique(links, return_inverse=True)
    roots = np.arange(len(nodes))
    endpoints = endpoints.reshape(2, -1)
    while (endpoints := endpoints[:, endpoints[0] != endpoints[1]]).size:
        np.minimum.at(roots, endpoints.max(axis=0), endpoints.min(axis=0))
        while (roots != roots[roots]).any():
            roots = roots[roots]
        endpoints = roots[endpoints]
    yield pa.record_batch({"node": nodes, "root": nodes[roots]})
