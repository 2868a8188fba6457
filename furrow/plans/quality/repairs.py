"""Repair errors in raw rows where the correct value is unambiguous."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from furrow.functions.agronomy import WEATHER_BOUNDS
from furrow.plans.observations import PRICE
from furrow.sources.tables import Tables

_ZERO_CELSIUS_IN_KELVIN = 273.15


def repair_observations(observations: DataFrame) -> DataFrame:
    """Return all rows with repairs applied and their comma-separated names in ``repairs``.

    A repair is applied only if it makes the row internally consistent, so merely unusual rows are unchanged.
    """
    low = F.col("min_price_rs_qtl")
    modal = F.col(PRICE)
    high = F.col("max_price_rs_qtl")
    celsius = F.col("temperature") - _ZERO_CELSIUS_IN_KELVIN
    rescaled_price = F.expr(f"{PRICE} DIV 10")
    repair_rules = {
        "kelvin": celsius.between(*WEATHER_BOUNDS["temperature"]),
        "swapped_bounds": (high > 0) & (low > high) & modal.between(high, low),
        "extra_zero": (low > 0)
        & (modal > high)
        & (modal % 10 == 0)
        & rescaled_price.between(low, high),
    }
    return observations.withColumns(
        {
            "temperature": F.when(repair_rules["kelvin"], celsius).otherwise(
                F.col("temperature")
            ),
            "min_price_rs_qtl": F.when(repair_rules["swapped_bounds"], high).otherwise(
                low
            ),
            "max_price_rs_qtl": F.when(repair_rules["swapped_bounds"], low).otherwise(
                high
            ),
            PRICE: F.when(repair_rules["extra_zero"], rescaled_price).otherwise(modal),
            "repairs": F.concat_ws(
                ",",
                *(F.when(condition, name) for name, condition in repair_rules.items()),
            ),
        }
    )


def observation_repairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw rows that can be repaired instead of quarantined, with their corrected values.

    ``repairs`` lists the errors: a temperature in ``kelvin``, ``swapped_bounds`` for reversed minimum and
    maximum prices, or an ``extra_zero`` appended to the modal price. Rows are not deduplicated.
    """
    return repair_observations(Tables(spark, data_dir).market_obs).filter(
        F.col("repairs") != ""
    )
