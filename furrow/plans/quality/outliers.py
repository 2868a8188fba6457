"""Detect price outliers relative to other market yards on the same day."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from furrow.operators.joins import join_lookup
from furrow.operators.medians import exact_median
from furrow.plans.observations import PRICE, filter_valid_prices
from furrow.schemas import OBSERVATION_KEY
from furrow.sources.tables import Tables
from furrow.workspace import materialize

_COMMODITY_DATE_KEY = ("commodity", "obs_date")


def find_outliers(
    observations: DataFrame, threshold: float = 5, min_rows: int = 5
) -> DataFrame:
    """Return rows more than ``threshold`` median absolute deviations (MAD) from their commodity's daily median.

    Both the median and the MAD are exact, and are computed from report counts per price.
    """
    reports = filter_valid_prices(observations).select(
        "batch_id", *OBSERVATION_KEY, PRICE
    )
    counts = materialize(
        reports.distinct().groupBy(*_COMMODITY_DATE_KEY, PRICE).count()
    )
    medians = exact_median(
        counts, _COMMODITY_DATE_KEY, F.col(PRICE), "median_price", weight="count"
    )
    with_median = join_lookup(
        counts,
        medians.filter(F.col("row_count") >= min_rows),
        _COMMODITY_DATE_KEY,
        "inner",
    )

    deviation = F.col(PRICE) - F.col("median_price")
    mads = exact_median(
        with_median,
        [*_COMMODITY_DATE_KEY, "median_price"],
        F.abs(deviation),
        "mad",
        weight="count",
    )
    return (
        join_lookup(
            reports, mads.filter(F.col("mad") > 0), _COMMODITY_DATE_KEY, "inner"
        )
        .filter(F.abs(deviation) > threshold * F.col("mad"))
        .select(
            *reports.columns,
            "median_price",
            "mad",
            (deviation / F.col("mad")).alias("score")
        )
        .distinct()
    )


def price_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report modal prices that are likely data entry errors.

    Each price is compared with all reports for its commodity and date. ``score`` is its signed distance
    from their median, in units of their median absolute deviation ``mad``, which is robust to outliers.
    Groups with fewer than five reports or a ``mad`` of zero are skipped.
    """
    return find_outliers(Tables(spark, data_dir).market_obs)
