"""Fuzzy matching against reference names, ignoring case and whitespace and allowing an edit distance of one.

There are no pairwise comparisons. Equi-joins resolve exact and normalized matches. The remaining names
generate deletion signatures, such that a name and a reference name share exactly one if they are one edit
apart and none otherwise. The reference side is pre-aggregated by signature, so the join is many-to-one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from furrow.functions.names import normal_form
from furrow.workspace import materialize

MATCH_TYPES = ("exact", "normalized", "one_edit")

# Tags distinguish signature types. A substitution is tagged with its 1-based position.
_NAME_IS_SHORTER, _NAME_IS_LONGER = -2, -1
_MAX_UNHASHED_LENGTH = 63


def _hash_if_long(text: Column) -> Column:
    return F.when(F.length(text) > _MAX_UNHASHED_LENGTH, F.sha2(text, 256)).otherwise(
        text
    )


def _deletion_signatures(
    normalized_df: DataFrame, keep_cols: list[str], whole_tag: int, shortened_tag: int
) -> DataFrame:
    """Return one row per normalized name and signature. Position 0 is the full name; others delete one character."""

    def build_signature(tag: Column | int) -> Column:
        return F.struct(F.lit(tag).alias("tag"), F.col("_text").alias("text"))

    normalized_name = F.col("_form")
    position = F.col("_position")
    # Any deletion within a run of repeated characters gives the same text, so count only the first.
    is_run_start = (position == 1) | (
        F.substr(normalized_name, position, F.lit(1))
        != F.substr(normalized_name, position - 1, F.lit(1))
    )
    deletion_signatures = F.array(
        build_signature(position), F.when(is_run_start, build_signature(shortened_tag))
    )
    return (
        normalized_df.withColumn(
            "_position", F.explode(F.sequence(F.lit(0), F.length(normalized_name)))
        )
        .withColumn(
            "_text",
            _hash_if_long(
                F.concat(
                    F.left(normalized_name, position - 1),
                    F.substr(normalized_name, position + 1),
                )
            ),
        )
        .select(
            *keep_cols,
            F.inline(
                F.when(position == 0, F.array(build_signature(whole_tag))).otherwise(
                    deletion_signatures
                )
            ),
        )
        .filter(F.col("tag").isNotNull())
    )


def _find_one_edit_matches(
    unmatched_df: DataFrame, normalized_reference_df: DataFrame, within: str
) -> DataFrame:
    """For each unmatched ``_id``, return the number of reference names one edit away and one of those names."""
    reference_signatures_df = (
        _deletion_signatures(
            normalized_reference_df,
            [within, "_id", "_count"],
            whole_tag=_NAME_IS_LONGER,
            shortened_tag=_NAME_IS_SHORTER,
        )
        .groupBy(within, "tag", "text")
        .agg(F.sum("_count").alias("_count"), F.min("_id").alias("_near_id"))
    )
    matches_df = (
        _deletion_signatures(
            unmatched_df,
            [within, "_id"],
            whole_tag=_NAME_IS_SHORTER,
            shortened_tag=_NAME_IS_LONGER,
        )
        # Force a sort-merge join: Spark's size estimate ignores the explode and could cause an oversized broadcast.
        .join(reference_signatures_df.hint("merge"), [within, "tag", "text"])
        .groupBy(within, "_id")
        .agg(F.sum("_count").alias("_near_count"), F.min("_near_id").alias("_near_id"))
    )
    spellings_df = normalized_reference_df.select(
        within,
        F.col("_id").alias("_near_id"),
        F.col("_spelling").alias("_near_spelling"),
    )
    return matches_df.join(spellings_df, [within, "_near_id"])


def match_names(names_df: DataFrame, reference_df: DataFrame, within: str) -> DataFrame:
    """Add ``match_type``, ``standard_name`` and ``candidate_count`` to each distinct ``name``.

    Only reference names that share the blocking key ``within`` are considered. The match type is
    the first of :data:`MATCH_TYPES` with any candidates, or ``unmatched`` if there are none. The
    standard name is set only when that match type has exactly one candidate.
    """
    normalized_name = normal_form(F.col("name"))
    normalized_cols = {"_form": normalized_name, "_id": _hash_if_long(normalized_name)}
    grouped_reference = reference_df.withColumns(normalized_cols).groupBy(
        within, *normalized_cols
    )
    normalized_reference_df = grouped_reference.agg(
        F.count("*").alias("_count"), F.min("name").alias("_spelling")
    )
    joined_df = materialize(
        names_df.withColumns(normalized_cols)
        .join(
            reference_df.select(within, "name", F.lit(1).alias("_exact")),
            [within, "name"],
            "left",
        )
        .join(normalized_reference_df.drop("_form"), [within, "_id"], "left")
    )
    unmatched_df = (
        joined_df.filter(F.isnull("_count")).select(within, *normalized_cols).distinct()
    )
    count_cols = ("_exact", "_count", "_near_count")
    match_types = (
        F.when(F.isnotnull(count_col), match_type)
        for count_col, match_type in zip(count_cols, MATCH_TYPES)
    )
    candidate_count = F.coalesce(*count_cols, F.lit(0))
    standard_name = F.coalesce(
        F.when(F.isnotnull("_exact"), F.col("name")), "_spelling", "_near_spelling"
    )
    return joined_df.join(
        _find_one_edit_matches(unmatched_df, normalized_reference_df, within),
        [within, "_id"],
        "left",
    ).select(
        *names_df.columns,
        F.coalesce(*match_types, F.lit("unmatched")).alias("match_type"),
        F.when(candidate_count == 1, standard_name).alias("standard_name"),
        candidate_count.alias("candidate_count"),
    )
