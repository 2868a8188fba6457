"""Price time series: rolling statistics, gap filling and smoothing.

Every job first reduces a series to one row per date. Window and array sizes are then bounded by the
number of dates, regardless of how many yards or duplicates the data has.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from furrow.functions.dates import week_start
from furrow.operators.layout import repartition_by_keys
from furrow.plans.observations import (
    PRICE,
    filter_valid_dates,
    last_prices,
    filter_valid_prices,
)
from furrow.schemas import PAIR_KEY, SERIES_KEY
from furrow.sources.tables import Tables


def compute_price_trends(observations: DataFrame, window_days: int = 28) -> DataFrame:
    """Return each yard's price with its previous price and rolling statistics over the trailing ``window_days``."""
    series_window = Window.partitionBy(*SERIES_KEY).orderBy("day_no")
    rolling_window = series_window.rangeBetween(1 - window_days, 0)
    previous_price = F.lag(PRICE).over(series_window)
    return (
        repartition_by_keys(filter_valid_dates(last_prices(observations)), *SERIES_KEY)
        .withColumn("day_no", F.unix_date("day"))
        .select(
            *SERIES_KEY,
            "obs_date",
            PRICE,
            previous_price.alias("previous_price"),
            (F.col("day_no") - F.lag("day_no").over(series_window)).alias(
                "days_since_previous"
            ),
            (F.col(PRICE) / previous_price).alias("price_ratio"),
            F.count("*").over(rolling_window).alias("window_rows"),
            F.avg(PRICE).over(rolling_window).alias("window_mean"),
            F.min(PRICE).over(rolling_window).alias("window_low"),
            F.max(PRICE).over(rolling_window).alias("window_high"),
        )
    )


def fill_weekly_gaps(observations: DataFrame) -> DataFrame:
    """Compute weekly mean prices per district and commodity, linearly interpolating gaps between observed weeks."""
    prices = filter_valid_dates(filter_valid_prices(observations)).select(
        *PAIR_KEY, week_start(F.col("day")).alias("week"), PRICE
    )
    weekly_prices = prices.groupBy(*PAIR_KEY, "week").agg(
        F.count("*").alias("rows"), F.avg(PRICE).alias("mean")
    )
    pair_window = Window.partitionBy(*PAIR_KEY).orderBy("week")
    weeks_to_next = F.coalesce(
        (F.datediff(F.lead("week").over(pair_window), "week") / 7).cast("int"), F.lit(1)
    )
    price_delta = F.zeroifnull(F.lead("mean").over(pair_window) - F.col("mean"))
    step = F.col("step")
    return (
        weekly_prices.withColumns({"weeks_to_next": weeks_to_next, "rise": price_delta})
        .withColumn("step", F.explode(F.sequence(F.lit(0), F.col("weeks_to_next") - 1)))
        .select(
            *PAIR_KEY,
            F.date_add("week", 7 * step).alias("week_start"),
            F.when(step == 0, F.col("rows")).otherwise(0).alias("row_count"),
            (F.col("mean") + F.col("rise") * step / F.col("weeks_to_next")).alias(
                "price"
            ),
            (step > 0).alias("is_filled"),
        )
    )


def smooth_prices(
    observations: DataFrame, level_weight: float = 0.5, trend_weight: float = 0.1
) -> DataFrame:
    """Apply Holt's linear smoothing to each yard's series, one step per observation, and forecast the next price."""

    def make_state(level: Column, trend: Column) -> Column:
        return F.struct(level.alias("level"), trend.alias("trend"))

    def update_state(state: Column, point: Column) -> Column:
        level = level_weight * point[PRICE] + (1 - level_weight) * (
            state["level"] + state["trend"]
        )
        return make_state(
            level,
            trend_weight * (level - state["level"])
            + (1 - trend_weight) * state["trend"],
        )

    points = F.col("reports")
    initial_state = make_state(points[0][PRICE].cast("double"), F.lit(0.0))
    return (
        # Repartition first: a map-side collect_list would shuffle just as many prices and make each task sort its whole input.
        repartition_by_keys(last_prices(observations), *SERIES_KEY)
        .groupBy(*SERIES_KEY)
        .agg(F.sort_array(F.collect_list(F.struct("obs_date", PRICE))).alias("reports"))
        .withColumn(
            "last",
            F.aggregate(
                F.slice(points, 2, F.size(points)), initial_state, update_state
            ),
        )
        .select(
            *SERIES_KEY,
            F.element_at(points, -1)["obs_date"].alias("last_obs_date"),
            F.size(points).cast("long").alias("point_count"),
            F.col("last.level").alias("smoothed_level"),
            (F.col("last.level") + F.col("last.trend")).alias("next_price"),
        )
    )


def price_trend_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each yard's price with its previous observation and a rolling four-week window.

    Returns one row per series and date, using the most recently ingested price. The window is a date
    range, so after a reporting gap it holds fewer observations instead of reaching further back.
    """
    return compute_price_trends(Tables(spark, data_dir).market_obs)


def price_series_gap_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a gap-filled weekly price series for each district and commodity.

    A week's ``price`` is the mean over the district's yards. Missing weeks are linearly interpolated
    and flagged with ``is_filled``. Series are not extrapolated beyond their first or last observed
    price.
    """
    return fill_weekly_gaps(Tables(spark, data_dir).market_obs)


def price_smoothing_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the smoothed level and one-step-ahead price forecast for each yard's series.

    Each observation corrects the level by half the forecast error, and the trend by a tenth of that
    correction. No training is needed, so this also covers series that are too new for the forecast model.
    """
    return smooth_prices(Tables(spark, data_dir).market_obs)
