"""Crop profitability rankings and breakdowns by growing conditions."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from furrow.functions.agronomy import npk_ratio, price_to_cost_ratio, revenue_per_ha
from furrow.functions.numbers import finite
from furrow.operators.joins import join_lookup
from furrow.operators.picking import top_per_key
from furrow.plans.dataset.features import COST, YIELD, with_profitability
from furrow.plans.observations import PRICE, filter_valid_prices
from furrow.schemas import PAIR_KEY
from furrow.sources.lookups import Lookups
from furrow.sources.tables import Tables

_CONDITIONS = ("soil_type", "season", "water_requirement")


def rank_crops(observations: DataFrame, crops: DataFrame, top_n: int = 3) -> DataFrame:
    """Return the top crops per district and season, ranked by revenue-to-cost ratio at their mean price."""
    eligible_crops = crops.filter(
        F.isnotnull("season") & (F.col(COST) > 0) & (finite(F.col(YIELD)) > 0)
    )
    mean_prices = (
        filter_valid_prices(observations)
        .groupBy(*PAIR_KEY)
        .agg(F.count("*").alias("row_count"), F.avg(PRICE).alias("mean_price"))
    )
    revenue = revenue_per_ha(F.col(YIELD), F.col("mean_price"))
    metrics = {
        "revenue_per_ha": revenue,
        "margin_per_ha": revenue - F.col(COST),
        "price_to_cost_ratio": price_to_cost_ratio(revenue, F.col(COST)),
    }
    profitability = join_lookup(
        mean_prices, eligible_crops, ["commodity"], "inner"
    ).withColumns(metrics)
    top_crops = top_per_key(
        profitability,
        ["district", "season"],
        [F.desc("price_to_cost_ratio"), "commodity"],
        top_n,
    )
    return top_crops.select(
        "district",
        "season",
        "rank_no",
        "commodity",
        "row_count",
        "mean_price",
        *metrics
    )


def compare_conditions(observations: DataFrame, lookups: Lookups) -> DataFrame:
    """Aggregate profitability over a cube of soil type, season and water requirement.

    Soil is constant within a district, and the cube expands its input eightfold. Rows are therefore
    pre-aggregated per district before the soil join and the cube.
    """
    valid_ratio = F.when(
        finite(F.col("price_to_cost_ratio")) > 0, F.col("price_to_cost_ratio")
    )
    district_totals = (
        with_profitability(join_lookup(observations, lookups.crops, ["commodity"]))
        .groupBy("district", "season", "water_requirement")
        .agg(
            F.count("*").alias("rows"),
            F.count(valid_ratio).alias("rated"),
            F.sum(valid_ratio).alias("ratio_sum"),
            F.count_if(valid_ratio >= 1).alias("paying"),
        )
        .join(lookups.soil, "district", "left")
    )
    npk = npk_ratio(F.col("n"), F.col("p"), F.col("k"))
    row_count = F.col("rows")
    metrics = {
        "row_count": F.sum(row_count),
        "district_count": F.count_distinct("district"),
        "rated_rows": F.sum("rated"),
        "mean_ratio": F.try_divide(F.sum("ratio_sum"), F.sum("rated")),
        "break_even_share": F.try_divide(F.sum("paying"), F.sum("rated")),
        "mean_npk_ratio": F.sum(npk * row_count)
        / F.sum(F.when(npk.isNotNull(), row_count)),
    }
    return (
        district_totals.cube(*_CONDITIONS)
        .agg(
            F.grouping_id().cast("int").alias("rolled_up"),
            *(metric.alias(name) for name, metric in metrics.items())
        )
        .select("rolled_up", *_CONDITIONS, *metrics)
    )


def crop_profitability_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the three most profitable crops per district and season.

    Revenue per hectare is the crop's typical yield valued at the district's mean price. Crops are ranked
    by revenue-to-cost ratio, even if they make a loss. Crops without a season, cost or yield are excluded.
    """
    tables = Tables(spark, data_dir)
    return rank_crops(tables.market_obs, tables.crop_metadata)


def soil_crop_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize profitability and nutrients for every combination of soil type, season and water requirement.

    ``rolled_up`` is a bitmask of the rolled-up dimensions: 4 for soil type, 2 for season and 1 for
    water requirement. It distinguishes subtotals from groups whose key is null.
    """
    tables = Tables(spark, data_dir)
    return compare_conditions(tables.market_obs, Lookups.from_tables(tables))
