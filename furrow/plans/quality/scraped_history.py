"""Audit prices from the legacy scraping ingest and reconcile them with the current ingest."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from furrow.functions.numbers import finite
from furrow.operators.joins import join_lookup
from furrow.plans.ingest.pages import parse_first_row_prices
from furrow.plans.observations import PRICE, first_landings
from furrow.schemas import OBSERVATION_KEY
from furrow.sources.raw_shapes import to_current_schema
from furrow.sources.tables import Tables


def audit_positions(pages: DataFrame) -> DataFrame:
    """Count pages where the price scraped by position differs from the modal price, per day and commodity.

    The scraper reads the fourth cell, which holds the minimum price on some pages. ``mean_ratio`` is
    the mean ratio of the scraped price to the true price on the mismatched pages.
    """
    is_misread = F.col("by_position") != F.col("by_header")
    return (
        parse_first_row_prices(pages)
        .groupBy(F.col("captured_at").cast("date").alias("capture_date"), "commodity")
        .agg(
            F.count("*").alias("pages"),
            F.count_if("is_reordered").alias("reordered_pages"),
            F.count_if(is_misread).alias("misread_prices"),
            F.avg(F.when(is_misread, F.try_divide("by_position", "by_header"))).alias(
                "mean_ratio"
            ),
        )
    )


def compare_ingests(current: DataFrame, legacy: DataFrame) -> DataFrame:
    """Compare the observations collected by both ingests, per commodity.

    ``price_ratio`` is the geometric mean of the legacy-to-current price ratio. A value other
    than 1 would introduce a level shift in every series at the ingest cutover.
    """

    def deduplicate(observations: DataFrame, alias: str) -> DataFrame:
        values = F.struct(
            F.log(PRICE).alias("log_price"),
            finite(F.col("temperature")).alias("temperature"),
        )
        return first_landings(observations).select(
            *OBSERVATION_KEY, values.alias(alias)
        )

    # The ingests overlap for only a few weeks, so filter out the other dates before shuffling.
    overlap = join_lookup(
        current, legacy.select("obs_date").distinct(), ["obs_date"], "inner"
    )
    matched = deduplicate(overlap, "new").join(
        deduplicate(to_current_schema(legacy), "old"), list(OBSERVATION_KEY)
    )
    log_price_diff = F.col("old.log_price") - F.col("new.log_price")
    return matched.groupBy("commodity").agg(
        F.count("*").alias("shared_keys"),
        F.count(log_price_diff).alias("both_priced"),
        F.count_if(log_price_diff == 0).alias("equal_prices"),
        F.exp(F.avg(log_price_diff)).alias("price_ratio"),
        F.avg(F.abs(log_price_diff)).alias("mean_log_gap"),
        F.avg(F.col("old.temperature") - F.col("new.temperature")).alias(
            "temperature_bias"
        ),
    )


def scrape_position_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many modal prices were scraped from the wrong column of the page.

    Returns one row per day and commodity, comparing the cell at the scraper's fixed position with the
    cell identified by the page's header.
    """
    return audit_positions(Tables(spark, data_dir).portal_pages)


def ingest_overlap_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether the legacy and current ingests agree where they overlap.

    Returns one row per commodity that both collected. Review it before merging the two histories.
    """
    tables = Tables(spark, data_dir)
    return compare_ingests(tables.market_obs, tables.legacy_obs)
