"""Compute each commodity's plausible monthly price band by iterative sigma clipping.

Rows are aggregated to a count per price, and each month's prices are hashed into blocks to limit task size.
Single-block months are clipped to convergence within one task. Multi-block months need one job per iteration
to combine their partial sums. Both use :func:`_compute_band`, whose integer arithmetic is exact even at the
band boundaries.
"""

from __future__ import annotations

import math
from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from furrow.functions.dates import year_month
from furrow.operators.joins import join_lookup
from furrow.plans.observations import PRICE, filter_valid_dates, filter_valid_prices
from furrow.sources.tables import Tables
from furrow.workspace import materialize

SIGMAS = 3
_GROUP_KEY = ["commodity", "obs_month"]
_BAND_SCHEMA = (
    "kept_count long, mean_price double, stddev double, lowest long, highest long"
)
_MAX_PRICE = 2**63 - 1


def find_price_bands(
    observations: DataFrame, prices_per_task: int = 500_000
) -> DataFrame:
    """Return the sigma-clipped mean price and a band of three standard deviations around it."""
    prices = filter_valid_dates(filter_valid_prices(observations)).select(
        "commodity",
        year_month(F.col("obs_date")).alias("obs_month"),
        F.col(PRICE).alias("price"),
    )
    counts = materialize(prices.groupBy(*_GROUP_KEY, "price").count())
    group_sizes = counts.groupBy(*_GROUP_KEY).agg(
        F.sum("count").alias("row_count"),
        F.ceil(F.count("*") / prices_per_task).alias("blocks"),
    )
    blocks = materialize(
        join_lookup(counts, group_sizes, _GROUP_KEY)
        .groupBy(
            *_GROUP_KEY,
            "row_count",
            "blocks",
            F.pmod(F.xxhash64("price"), "blocks").alias("block"),
        )
        .agg(F.sort_array(F.collect_list(F.struct("price", "count"))).alias("prices"))
    )
    bands = _sigma_clip_in_tasks(blocks.where("blocks = 1"))
    multi_block = blocks.where("blocks > 1")
    if not multi_block.isEmpty():
        bands = bands.unionByName(_sigma_clip_distributed(multi_block))
    mean = F.col("band.mean_price")
    half_width = SIGMAS * F.col("band.stddev")
    bounds = (mean - half_width).alias("band_low"), (mean + half_width).alias(
        "band_high"
    )
    return bands.select(*_GROUP_KEY, "row_count", "band.kept_count", mean, *bounds)


def _compute_band(
    count: int, total: int, sum_squares: int
) -> tuple[int, float, float, int, int]:
    """Compute the ``_BAND_SCHEMA`` fields from price sums. The last two are the inclusive integer price bounds."""
    scaled_variance = count * sum_squares - total * total
    dof = max(count - 1, 1)
    scaled_margin = math.isqrt(SIGMAS**2 * count * scaled_variance // dof)
    lowest = max(-((scaled_margin - total) // count), 0)
    highest = min((total + scaled_margin) // count, _MAX_PRICE)
    return (
        count,
        total / count,
        math.sqrt(scaled_variance / (count * dof)),
        lowest,
        highest,
    )


def _build_range_sum_lookup(
    prices: np.ndarray, counts: np.ndarray
) -> Callable[[int, int], np.ndarray]:
    """Build a function that returns the count, sum and sum of squares of the sorted prices in an inclusive range."""
    powers = prices.astype(object)[:, None] ** [0, 1, 2]
    cumsums = np.vstack(
        [[0, 0, 0], np.cumsum(powers * counts.astype(object)[:, None], axis=0)]
    )
    return (
        lambda low, high: cumsums[np.searchsorted(prices, high, "right")]
        - cumsums[np.searchsorted(prices, low)]
    )


def _sigma_clip(
    prices: np.ndarray, counts: np.ndarray
) -> tuple[int, float, float, int, int]:
    range_sums = _build_range_sum_lookup(prices, counts)
    low = 0
    high = _MAX_PRICE
    prev_band = None
    while (band := _compute_band(*range_sums(low, high))) != prev_band:
        low = max(low, band[-2])
        high = min(high, band[-1])
        prev_band = band
    return band


def _sigma_clip_in_tasks(blocks: DataFrame) -> DataFrame:
    @F.pandas_udf(_BAND_SCHEMA)
    def sigma_clip_udf(prices: pd.Series, counts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame(map(_sigma_clip, prices, counts))

    return blocks.select(
        *_GROUP_KEY,
        "row_count",
        sigma_clip_udf("prices.price", "prices.count").alias("band"),
    )


def _sigma_clip_distributed(blocks: DataFrame) -> DataFrame:
    """Sigma-clip multi-block groups. Sums are serialized as strings because they can overflow Spark's numeric types."""

    @F.pandas_udf("array<string>")
    def block_sums_udf(
        prices: pd.Series, counts: pd.Series, lows: pd.Series, highs: pd.Series
    ) -> pd.Series:
        ranges = zip(map(_build_range_sum_lookup, prices, counts), lows, highs)
        return pd.Series(
            [list(map(str, range_sums(low, high))) for range_sums, low, high in ranges]
        )

    @F.pandas_udf(_BAND_SCHEMA)
    def compute_band_udf(groups: pd.Series) -> pd.DataFrame:
        return pd.DataFrame(
            _compute_band(*(sum(map(int, partials)) for partials in zip(*sums)))
            for sums in groups
        )

    state_cols = [*_GROUP_KEY, "low", "high", "kept_before"]
    bounds = (
        blocks.select(*_GROUP_KEY, *map(F.lit, (0, _MAX_PRICE, -1)))
        .toDF(*state_cols)
        .distinct()
    )
    while True:
        sums = block_sums_udf("prices.price", "prices.count", "low", "high")
        block_sums = join_lookup(blocks, bounds, _GROUP_KEY).withColumn("sums", sums)
        grouped_sums = block_sums.groupBy(*state_cols, "row_count").agg(
            F.collect_list("sums").alias("sums")
        )
        bands = materialize(grouped_sums.withColumn("band", compute_band_udf("sums")))
        if bands.where("band.kept_count <> kept_before").isEmpty():
            return bands.select(*_GROUP_KEY, "row_count", "band")
        next_state = (
            F.greatest("low", "band.lowest"),
            F.least("high", "band.highest"),
            "band.kept_count",
        )
        bounds = bands.select(*_GROUP_KEY, *next_state).toDF(*state_cols)


def robust_price_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the plausible modal price range for each commodity and month.

    Prices more than three standard deviations from the mean are removed iteratively, because large
    outliers mask smaller ones. The band is centered on the mean of the remaining ``kept_count``
    prices.
    """
    return find_price_bands(Tables(spark, data_dir).market_obs)
