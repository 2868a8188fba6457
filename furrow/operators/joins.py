"""Skew-aware joins that broadcast only tables known to be small and otherwise salt hot keys."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from furrow.operators.layout import SALT_COLUMN
from furrow.operators.running import max_before, with_position
from furrow.operators.sizing import (
    get_broadcast_threshold,
    fits_broadcast,
    is_full_table_scan,
    estimate_source_bytes,
    estimate_size_bytes,
)
from furrow.workspace import materialize

_HOT_KEY_SAMPLE_BYTES = 256 * 1024**2

# Lookup rows vary in size, so a partial broadcast targets slightly below the threshold and may need a retry.
_BROADCAST_FILL_RATIO = 0.9
_MAX_BROADCAST_ATTEMPTS = 3


def join_lookup(
    df: DataFrame,
    lookup_df: DataFrame,
    on: Sequence[str],
    how: str = "left",
    skewed_like: DataFrame | None = None,
    counted: DataFrame | None = None,
) -> DataFrame:
    """Join ``df`` with a lookup table that has at most one row per key; ``how`` is ``left`` or ``inner``.

    A lookup within ``spark.sql.autoBroadcastJoinThreshold`` is broadcast, so ``df`` is not shuffled.
    A lookup derived from larger inputs is materialized first to measure its actual size.
    Above the threshold, both sides are shuffled and hot keys are salted. Detecting hot keys requires a scan
    of ``df``, unless ``counted`` provides the ``count`` of each key. If ``df`` is expensive to compute,
    pass its source table as ``skewed_like`` to sample that instead.

    With ``counted``, as many of the most frequent keys as fit are still broadcast, and only rows with
    other keys are shuffled. ``df`` is then read twice, so it must be deterministic.
    """
    if fits_broadcast(lookup_df):
        return df.join(F.broadcast(lookup_df), list(on), how)
    if not is_full_table_scan(lookup_df):
        return join_lookup(df, materialize(lookup_df), on, how, skewed_like, counted)
    if counted is None:
        counted = _sample_key_counts(
            df if skewed_like is None else skewed_like, list(on)
        )
    elif (
        hot_lookup_df := _select_hot_lookup_rows(lookup_df, list(on), counted)
    ) is not None:
        return _partial_broadcast_join(
            df, lookup_df, list(on), how, counted, F.broadcast(hot_lookup_df)
        )
    return _salted_join(
        df, lookup_df, list(on), how, F.broadcast(_find_hot_keys(counted, list(on)))
    )


def _select_hot_lookup_rows(
    lookup_df: DataFrame, keys: list[str], counts_df: DataFrame
) -> DataFrame | None:
    """Return lookup rows for as many of the most frequent keys as fit in a broadcast, or ``None`` if no attempt fits."""
    threshold_bytes = get_broadcast_threshold(lookup_df.sparkSession)
    if threshold_bytes <= 0:
        return None
    # Add a hash-based fraction to break ties between keys with equal counts.
    frequency_score = F.col("count") + F.pmod(F.xxhash64(*keys), F.lit(1024)) / 1024
    hot_lookup_df, fraction = lookup_df, 1.0
    for _ in range(_MAX_BROADCAST_ATTEMPTS):
        fraction *= (
            _BROADCAST_FILL_RATIO * threshold_bytes / estimate_size_bytes(hot_lookup_df)
        )
        cutoff = counts_df.agg(
            F.percentile_approx(frequency_score, 1 - fraction)
        ).scalar()
        # The subset is roughly broadcast-sized. Write one file, since extra footers would count against the threshold.
        hot_lookup_df = materialize(
            lookup_df.join(
                counts_df.filter(frequency_score > cutoff), keys, "left_semi"
            ).repartition(1)
        )
        if fits_broadcast(hot_lookup_df):
            return hot_lookup_df
    return None


def _partial_broadcast_join(
    df: DataFrame,
    lookup_df: DataFrame,
    on: list[str],
    how: str,
    counts_df: DataFrame,
    hot_lookup_df: DataFrame,
) -> DataFrame:
    remaining_df, remaining_lookup_df, remaining_counts_df = (
        input_df.join(hot_lookup_df, on, "left_anti")
        for input_df in (df, lookup_df, counts_df)
    )
    shuffled_df = _salted_join(
        remaining_df,
        remaining_lookup_df,
        on,
        how,
        F.broadcast(_find_hot_keys(remaining_counts_df, on)),
    )
    return df.join(hot_lookup_df, on).unionByName(shuffled_df)


def _sample_key_counts(df: DataFrame, keys: list[str]) -> DataFrame:
    """Count rows per key in a sample. Sampling affects only the join's load balancing, not its result."""
    fraction = min(
        1.0, max(1e-5, _HOT_KEY_SAMPLE_BYTES / max(estimate_source_bytes(df), 1))
    )
    return materialize(df.select(*keys).sample(fraction, seed=0).groupBy(*keys).count())


def _find_hot_keys(counts_df: DataFrame, keys: list[str]) -> DataFrame:
    """Return keys with over an eighth of an average shuffle partition's rows, and each one's salt bucket count.

    The keys' row fractions sum to one, so there are at most eight times as many hot keys as partitions.
    """
    total_buckets = 8 * int(
        counts_df.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    num_salt_buckets = F.ceil(
        F.col("count") / counts_df.agg(F.sum("count")).scalar() * total_buckets
    ).cast("int")
    return counts_df.select(
        F.struct(*keys).alias("_hot_key"), num_salt_buckets.alias("_ways")
    ).filter(F.col("_ways") > 1)


def _salted_join(
    df: DataFrame, lookup_df: DataFrame, on: list[str], how: str, hot_keys_df: DataFrame
) -> DataFrame:
    # Struct comparison treats null fields as equal, so skewed null keys are salted like any other hot key.
    is_hot = F.struct(*on) == F.col("_hot_key")
    num_salt_buckets = F.coalesce("_ways", F.lit(1))
    # Both salt sources spread out duplicate rows and are stable across task retries.
    salt = F.col(SALT_COLUMN) if SALT_COLUMN in df.columns else F.spark_partition_id()
    salted_df = df.join(hot_keys_df, is_hot, "left").withColumn(
        "_salt", F.pmod(salt, num_salt_buckets).cast("int")
    )
    replicated_lookup_df = lookup_df.join(hot_keys_df, is_hot, "left").withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), num_salt_buckets - 1))
    )
    temp_cols = ("_hot_key", "_ways")
    return (
        salted_df.drop(*temp_cols)
        .join(replicated_lookup_df.drop(*temp_cols), [*on, "_salt"], how)
        .drop("_salt")
    )


def cross_join_values(df: DataFrame, values_df: DataFrame) -> DataFrame:
    """Cross join ``df`` with a single-column table of distinct values to build a grid of keys.

    A small table is collected into one array and exploded, avoiding a shuffle. A large table is
    indexed and joined by position.
    """
    (value_col,) = values_df.columns
    if fits_broadcast(values_df):
        with_array_df = df.withColumn(
            value_col, values_df.agg(F.collect_list(value_col)).scalar()
        )
        return with_array_df.withColumn(value_col, F.explode(value_col))
    num_values = values_df.count()
    positions = F.slice(F.sequence(F.lit(0), F.lit(num_values)), 1, num_values)
    indexed_df = with_position(values_df, [], [value_col], "_position")
    return (
        df.withColumn("_position", F.explode(positions))
        .join(indexed_df, "_position")
        .drop("_position")
    )


def as_of_join(
    df: DataFrame,
    events_df: DataFrame,
    on: Sequence[str],
    row_order: Sequence[str],
    event_order: Sequence[str],
) -> DataFrame:
    """Add an ``event`` struct with the latest event for each row's key at or before the row's time.

    ``row_order`` and ``event_order`` each name a time column and a tie-breaking id. ``event`` is null if
    no event matches or the join key is null. Rows and events are sorted into one timeline per key and the
    last event is forward-filled, which avoids a many-to-many join.
    """
    payload_cols = [
        name for name in events_df.columns if name not in (*on, *event_order)
    ]

    def build_sort_columns(order: Sequence[str], is_row: bool) -> dict:
        time_col, id_col = order
        return {
            "_time": F.col(time_col),
            "_is_row": F.lit(is_row),
            "_id": F.col(id_col),
        }

    sort_cols = list(build_sort_columns(row_order, True))
    event_structs_df = (
        events_df.dropna(subset=list(on))
        .withColumns(build_sort_columns(event_order, False))
        .select(*on, *sort_cols, F.struct(*event_order, *payload_cols).alias("_event"))
    )
    timeline_df = df.withColumns(build_sort_columns(row_order, True)).unionByName(
        event_structs_df, allowMissingColumns=True
    )
    return (
        max_before(timeline_df, on, sort_cols, F.col("_event"), "event")
        .filter("_is_row")
        .select(*df.columns, "event")
    )
