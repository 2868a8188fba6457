"""Group districts within a state whose weekly price changes are correlated.

Any two districts in a state may be linked, but pairs are never materialized as rows. Each market (a
state and a commodity) is partitioned into blocks of districts. A task correlates two blocks using
matrix products, finds the connected components, and returns one row per district. Most markets fit
in one block and need no further work. For larger ones, the tasks' partial components are merged.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from furrow.operators.components import connected_components, find_component_roots
from furrow.operators.joins import join_lookup
from furrow.plans.observations import PRICE, filter_valid_dates, filter_valid_prices
from furrow.schemas import PAIR_KEY
from furrow.sources.tables import Tables
from furrow.workspace import materialize

_MARKET_KEY = ["commodity", "state_name"]
_MEMBER_KEY = [*_MARKET_KEY, "district"]
# Variance this small relative to the mean square is rounding error, so the series is treated as constant.
_VARIANCE_EPSILON = 1e-12


@dataclass(frozen=True)
class LinkRule:
    least_common_dates: int = 12
    least_correlation: float = 0.6

    def links(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return the adjacency matrix between rows of ``left`` and ``right``. Columns are dates; NaN means missing."""
        x, y = np.nan_to_num(left), np.nan_to_num(right).T
        mask_x = np.isfinite(left).astype(float)
        mask_y = np.isfinite(right).astype(float).T
        n = mask_x @ mask_y
        sum_x = x @ mask_y
        sum_y = mask_x @ y
        n_sum_sq_x = n * ((x * x) @ mask_y)
        n_sum_sq_y = n * (mask_x @ (y * y))
        scaled_var_x = n_sum_sq_x - sum_x**2
        scaled_var_y = n_sum_sq_y - sum_y**2
        is_comparable = (
            (n >= self.least_common_dates)
            & (scaled_var_x > _VARIANCE_EPSILON * n_sum_sq_x)
            & (scaled_var_y > _VARIANCE_EPSILON * n_sum_sq_y)
        )
        scaled_cov = n * (x @ y) - sum_x * sum_y
        return is_comparable & (
            scaled_cov
            >= self.least_correlation * np.sqrt(abs(scaled_var_x * scaled_var_y))
        )


def group_markets(
    observations: DataFrame,
    districts: DataFrame,
    rule: LinkRule = LinkRule(),
    block_size: int = 1024,
) -> DataFrame:
    """Label each commodity and district with its group's alphabetically first district and the group size."""
    series = materialize(_compute_weekly_changes(observations, districts))
    block_counts = series.groupBy(*_MARKET_KEY).agg(
        F.ceil(F.count("*") / block_size).cast("int").alias("blocks")
    )
    tile_components = materialize(
        _find_tile_components(join_lookup(series, block_counts, _MARKET_KEY), rule)
    )

    members = tile_components.filter("is_whole_market").select(*_MEMBER_KEY, "root")
    partial_components = tile_components.filter(~F.col("is_whole_market"))
    if not partial_components.isEmpty():
        members = members.unionByName(_merge_partial_components(partial_components))
    group_sizes = members.groupBy("commodity", "root").agg(
        F.count("*").alias("group_size")
    )
    return join_lookup(members, group_sizes, ["commodity", "root"]).select(
        "commodity",
        "district",
        "state_name",
        F.col("root").alias("group_district"),
        "group_size",
    )


def _compute_weekly_changes(observations: DataFrame, districts: DataFrame) -> DataFrame:
    """Return one row per market and district with its week-over-week log price changes, at most one per date."""
    prices = filter_valid_dates(filter_valid_prices(observations)).select(
        *PAIR_KEY, F.unix_date("day").alias("day"), PRICE
    )
    daily_prices = prices.groupBy(*PAIR_KEY, "day").agg(F.avg(PRICE).alias("price"))
    prev_week_price = F.max("price").over(
        Window.partitionBy(*PAIR_KEY).orderBy("day").rangeBetween(-7, -7)
    )
    series = (
        daily_prices.withColumn("change", F.log(F.col("price") / prev_week_price))
        .groupBy(*PAIR_KEY)
        .agg(
            F.collect_list(
                F.when(F.isnotnull("change"), F.struct("day", "change"))
            ).alias("changes")
        )
    )
    return series.join(districts.filter(F.isnotnull("state_name")), "district")


def _find_tile_components(series: DataFrame, rule: LinkRule) -> DataFrame:
    """Find each district's component ``root`` in every tile (pair of blocks) that contains its block."""
    block = F.col("block")
    partner_block = F.col("partner")
    tiles = (
        series.withColumn("block", F.pmod(F.hash("district"), F.col("blocks")))
        .withColumn("partner", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
        .withColumn("is_whole_market", F.col("blocks") == 1)
        .groupBy(
            *_MARKET_KEY,
            "is_whole_market",
            F.least(block, partner_block),
            F.greatest(block, partner_block),
        )
        .agg(
            F.sort_array(
                F.collect_list(F.struct("district", "block", "changes"))
            ).alias("members")
        )
    )

    @F.arrow_udf("array<long>")
    def find_root_indices(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            yield pa.array(
                (_find_component_roots(tile.values, rule) for tile in batch),
                pa.list_(pa.int64()),
            )

    district_names = F.col("names")
    return (
        tiles.withColumns(
            {"names": F.col("members.district"), "roots": find_root_indices("members")}
        )
        .select(
            *_MARKET_KEY,
            "is_whole_market",
            district_names,
            F.posexplode("roots").alias("position", "root_position"),
        )
        .select(
            *_MARKET_KEY,
            "is_whole_market",
            district_names[F.col("position")].alias("district"),
            district_names[F.col("root_position")].alias("root"),
        )
    )


def _find_component_roots(members: pa.StructArray, rule: LinkRule) -> np.ndarray:
    """For each district in a tile, return the index of the first district in its connected component."""
    change_lists = members.field("changes")
    points = change_lists.flatten()
    days, day_indices = np.unique(points.field("day").to_numpy(), return_inverse=True)
    changes = np.full((len(members), len(days)), np.nan)
    changes[
        np.repeat(np.arange(len(members)), change_lists.value_lengths().to_numpy()),
        day_indices,
    ] = points.field("change")

    block_ids = members.field("block").to_numpy()
    left_mask = block_ids == block_ids.min()
    right_mask = block_ids == block_ids.max()
    adjacency = np.zeros((len(members), len(members)), bool)
    adjacency[np.ix_(left_mask, right_mask)] = rule.links(
        changes[left_mask], changes[right_mask]
    )
    return find_component_roots(adjacency | adjacency.T)


def _merge_partial_components(partial_components: DataFrame) -> DataFrame:
    edges = partial_components.select(
        *_MARKET_KEY, F.col("district").alias("node"), F.col("root").alias("other")
    )
    roots = connected_components(edges, _MARKET_KEY).withColumnRenamed(
        "node", "district"
    )
    members = (
        partial_components.select(*_MEMBER_KEY)
        .distinct()
        .join(roots, _MEMBER_KEY, "left")
    )
    return members.withColumn("root", F.coalesce("root", "district"))


def integrated_market_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the groups of districts that form an integrated market for each commodity.

    Two districts in a state are linked if their weekly log price changes have a correlation of 0.6 or more
    over at least twelve common dates. Each connected component is a group, identified by its alphabetically
    first district, ``group_district``.
    """
    tables = Tables(spark, data_dir)
    return group_markets(tables.market_obs, tables.target_districts)
