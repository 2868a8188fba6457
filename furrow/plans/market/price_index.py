"""Per-commodity price index that is robust to changes in the set of reporting yards.

The two-way fixed effects model ``ln price = yard effect + date effect`` is fitted by least squares.
Eliminating the yard effects algebraically leaves a linear system with one unknown per date, to which
each yard contributes an additive term. For commodities whose date count is within a threshold,
Spark sums those terms over shards of yards and a single task solves the system directly. All other
commodities are solved by the conjugate gradient method, with Spark aggregations in each iteration.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from furrow.operators.components import connected_components, find_component_roots
from furrow.operators.joins import join_lookup
from furrow.operators.linear_systems import conjugate_gradient
from furrow.plans.observations import PRICE, filter_valid_prices
from furrow.schemas import SERIES_KEY
from furrow.sources.tables import Tables
from furrow.workspace import materialize

_COMMODITY_DATE_KEY = ["commodity", "obs_date"]
_EQUATIONS_SCHEMA = "commodity string, obs_date string, excess double, yard_count long, others array<long>, overlaps array<double>"
_INDEX_SCHEMA = "commodity string, obs_date string, yard_count long, price_index double"
_YARDS_PER_PRODUCT = 2048
_DATES_PER_SUM = 64


def fit_price_index(
    observations: DataFrame, rows_per_shard: int = 200_000, dates_per_task: int = 6_000
) -> DataFrame:
    """Fit the index per commodity and date: 100 on the base (first) date, null on dates not connected to it by yards.

    The direct solver needs up to three square matrices of dimension ``dates_per_task``, or 0.9 GB by default.
    """
    valid_prices = filter_valid_prices(observations)
    num_shards = F.ceil(F.count("*") / rows_per_shard).alias("shards")
    commodity_sizes = materialize(
        valid_prices.groupBy("commodity").agg(
            num_shards, F.count_distinct("obs_date").alias("dates")
        )
    )
    cells = valid_prices.groupBy(*SERIES_KEY, "obs_date").agg(
        F.count("*").alias("rows"), F.sum(F.log(PRICE)).alias("log_sum")
    )
    exceeds_date_limit = F.col("dates") > dates_per_task
    direct_index = _fit_directly(cells, commodity_sizes.where(~exceeds_date_limit))
    large_commodities = commodity_sizes.where(exceeds_date_limit).select("commodity")
    if large_commodities.isEmpty():
        return direct_index
    return direct_index.unionByName(
        _fit_by_aggregates(
            materialize(join_lookup(cells, large_commodities, ["commodity"], "inner"))
        )
    )


def _fit_directly(cells: DataFrame, commodity_sizes: DataFrame) -> DataFrame:
    """Fit the commodities in ``commodity_sizes``, which holds their number of ``dates`` and of yard ``shards``."""
    shard_id = F.pmod(F.xxhash64("district", "apmc_name"), F.col("shards"))
    sharded = (
        join_lookup(cells, commodity_sizes, ["commodity"], "inner")
        .withColumn("shard", shard_id)
        .drop("shards", "dates")
    )
    shard_equations = sharded.groupBy("commodity", "shard").applyInPandas(
        _build_shard_equations, _EQUATIONS_SCHEMA
    )
    block_id = F.pmod(
        F.xxhash64("obs_date"),
        F.ceil(F.col("dates") * F.col("shards") / _DATES_PER_SUM),
    )
    blocks = (
        join_lookup(shard_equations, commodity_sizes, ["commodity"])
        .withColumn("block", block_id)
        .groupBy("commodity", "block")
    )
    return (
        blocks.applyInPandas(_sum_equations, _EQUATIONS_SCHEMA)
        .groupBy("commodity")
        .applyInPandas(_solve_date_effects, _INDEX_SCHEMA)
    )


def _hash_dates(dates: pd.Index | pd.Series) -> np.ndarray:
    """Hash dates, which may be arbitrary strings, to integer IDs that are consistent across tasks."""
    return pd.util.hash_array(dates.to_numpy(object)).view(np.int64)


def _build_shard_equations(cells: pd.DataFrame) -> pd.DataFrame:
    """Compute one shard's contribution to each date's equation.

    ``overlaps`` holds the weights with which shared yards connect the date to each later date in ``others``.
    ``excess`` is the sum of the date's log price residuals from their yard means.
    """
    yard_idx = cells.groupby(["district", "apmc_name"], sort=False).ngroup().to_numpy()
    date_idx, dates = pd.factorize(cells["obs_date"], sort=True)
    row_counts = cells["rows"].to_numpy(float)
    log_sum = cells["log_sum"].to_numpy()
    rows_per_yard = np.bincount(yard_idx, row_counts)

    overlap = np.zeros((len(dates), len(dates)))
    for start in range(0, len(rows_per_yard), _YARDS_PER_PRODUCT):
        in_batch = (yard_idx >= start) & (yard_idx < start + _YARDS_PER_PRODUCT)
        weights = np.zeros(
            (min(_YARDS_PER_PRODUCT, len(rows_per_yard) - start), len(dates))
        )
        weights[yard_idx[in_batch] - start, date_idx[in_batch]] = row_counts[
            in_batch
        ] / np.sqrt(rows_per_yard[yard_idx[in_batch]])
        overlap += weights.T @ weights

    date_ids = _hash_dates(dates)
    later_neighbours = [
        i + 1 + np.flatnonzero(overlap[i, i + 1 :]) for i in range(len(dates))
    ]
    return pd.DataFrame(
        {
            "commodity": cells["commodity"].iat[0],
            "obs_date": dates,
            "excess": np.bincount(
                date_idx,
                log_sum
                - row_counts
                * (np.bincount(yard_idx, log_sum) / rows_per_yard)[yard_idx],
            ),
            "yard_count": np.bincount(date_idx),
            "others": [date_ids[neighbour_idx] for neighbour_idx in later_neighbours],
            "overlaps": [
                row[neighbour_idx]
                for row, neighbour_idx in zip(overlap, later_neighbours)
            ],
        }
    )


def _sum_equations(parts: pd.DataFrame) -> pd.DataFrame:
    by_date = parts.groupby("obs_date", as_index=False)
    sums = by_date.agg({"commodity": "first", "excess": "sum", "yard_count": "sum"})
    all_others = parts["others"].to_numpy()
    all_overlaps = parts["overlaps"].to_numpy()
    others = []
    overlaps = []
    for row_idx in map(by_date.indices.get, sums["obs_date"]):
        unique_ids, inverse = np.unique(
            np.concatenate(all_others[row_idx]), return_inverse=True
        )
        others.append(unique_ids)
        overlaps.append(
            np.bincount(inverse, np.concatenate(all_overlaps[row_idx])).astype(float)
        )
    return sums.assign(others=others, overlaps=overlaps)


def _solve_date_effects(equations: pd.DataFrame) -> pd.DataFrame:
    """Solve one commodity's system with the first date's effect fixed at 0."""
    dates = equations.sort_values("obs_date")
    date_ids = pd.Index(_hash_dates(dates["obs_date"]))
    laplacian = np.zeros((len(dates), len(dates)))
    for i, (others, overlaps) in enumerate(zip(dates["others"], dates["overlaps"])):
        neighbour_idx = date_ids.get_indexer(others)
        laplacian[i, neighbour_idx] = laplacian[neighbour_idx, i] = -overlaps
    np.fill_diagonal(laplacian, -laplacian.sum(axis=1))

    connected_idx = np.flatnonzero(find_component_roots(laplacian < 0) == 0)[1:]
    effects = np.full(len(dates), np.nan)
    effects[0] = 0.0
    effects[connected_idx] = np.linalg.solve(
        laplacian[np.ix_(connected_idx, connected_idx)],
        dates["excess"].to_numpy()[connected_idx],
    )
    return dates[["commodity", "obs_date", "yard_count"]].assign(
        price_index=100 * np.exp(effects)
    )


def _fit_by_aggregates(cells: DataFrame) -> DataFrame:
    """Fit commodities with any number of dates by conjugate gradient. Tasks hold only running sums."""

    def matvec(effects: DataFrame) -> DataFrame:
        # The base date and disconnected dates are not unknowns, so their effects are treated as zero.
        return _sum_yard_residuals(
            join_lookup(cells, effects, _COMMODITY_DATE_KEY),
            F.col("rows") * F.zeroifnull("value"),
            "product",
        )

    dates = materialize(
        cells.groupBy(*_COMMODITY_DATE_KEY).agg(
            F.count("*").alias("yard_count"), F.sum("rows").alias("scale")
        )
    )
    base_dates = dates.groupBy("commodity").agg(F.min("obs_date").alias("obs_date"))
    connected_dates = dates.join(
        _find_connected_dates(base_dates, cells), _COMMODITY_DATE_KEY
    )
    equations = connected_dates.join(
        _sum_yard_residuals(cells, F.col("log_sum"), "target"), _COMMODITY_DATE_KEY
    )
    solution = conjugate_gradient(equations, ["commodity"], "obs_date", matvec)
    effects = solution.unionByName(base_dates.withColumn("solution", F.lit(0.0)))
    price_index = (100 * F.exp("solution")).alias("price_index")
    return dates.join(effects, _COMMODITY_DATE_KEY, "left").select(
        *_COMMODITY_DATE_KEY, "yard_count", price_index
    )


def _find_connected_dates(base_dates: DataFrame, cells: DataFrame) -> DataFrame:
    """Return the later dates that are transitively connected to their commodity's base date by shared yards."""
    series_starts = cells.groupBy(*SERIES_KEY).agg(F.min("obs_date").alias("other"))
    edges = join_lookup(cells, series_starts, SERIES_KEY).withColumnRenamed(
        "obs_date", "node"
    )
    roots = base_dates.withColumnRenamed("obs_date", "root")
    connected_dates = join_lookup(
        connected_components(edges, ["commodity"]),
        roots,
        ["commodity", "root"],
        "inner",
    )
    return connected_dates.select("commodity", F.col("node").alias("obs_date"))


def _sum_yard_residuals(
    cells: DataFrame, cell_total: Column, output_col: str
) -> DataFrame:
    """Sum residuals per date, where a residual is ``cell_total`` minus the cell's row count times its yard mean."""
    yard_means = cells.groupBy(*SERIES_KEY).agg(
        (F.sum(cell_total) / F.sum("rows")).alias("yard_mean")
    )
    residual_sum = F.sum(cell_total - F.col("rows") * F.col("yard_mean"))
    return (
        join_lookup(cells, yard_means, SERIES_KEY)
        .groupBy(*_COMMODITY_DATE_KEY)
        .agg(residual_sum.alias(output_col))
    )


def price_index_adjusted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the price index per commodity and date, adjusted for the mix of reporting yards.

    A simple mean rises whenever a high-priced yard starts reporting, so this index uses only within-yard changes.
    It is 100 on the commodity's first date, and null on dates not connected to that date through shared yards.
    """
    return fit_price_index(Tables(spark, data_dir).market_obs)
