"""Approximate aggregations using bounded-size sketches, where exact results would shuffle the full history."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType

from furrow import schemas
from furrow.functions.dates import year_month, parse_day
from furrow.plans.observations import PRICE, filter_valid_dates, filter_valid_prices
from furrow.sources.tables import Tables
from furrow.workspace import new_scratch_path

_QUANTILES = {"p05": 0.05, "p25": 0.25, "p50": 0.5, "p75": 0.75, "p95": 0.95}
# A KLL sketch of this size has a rank error below 0.3% with 99% confidence.
_KLL_SIZE = 1000

# Number of tasks that merge the per-partition frequent-items sketches, so that no single task receives them all.
_MERGE_TASKS = 512

# Maps each coverage metric to the extraction log columns that form its distinct-count key.
_COVERAGE_KEYS = {
    "districts": ("district",),
    "yards": ("district", "apmc"),
    "price_series": ("district", "apmc", "commodity"),
}
# 2^14 HyperLogLog registers give a standard error of 0.8%.
_HLL_PRECISION = 14
_SUMMARY_SCHEMA = schemas.struct(
    month=schemas.TEXT,
    row_count=schemas.LONG,
    **dict.fromkeys(_COVERAGE_KEYS, BinaryType()),
)


def estimate_quantiles(observations: DataFrame) -> DataFrame:
    """Estimate five price quantiles per commodity, for each month and for ``all`` months combined.

    Each price is added only to its month's sketch. Overall quantiles come from merging the monthly sketches.
    """
    monthly_sketches = (
        filter_valid_dates(filter_valid_prices(observations))
        .select("commodity", year_month(F.col("obs_date")).alias("month"), PRICE)
        .groupBy("commodity", "month")
        .agg(
            F.count("*").alias("rows"),
            F.kll_sketch_agg_bigint(PRICE, _KLL_SIZE).alias("sketch"),
        )
    )
    merged_sketch = F.kll_merge_agg_bigint("sketch", _KLL_SIZE)
    quantiles = F.kll_sketch_get_quantile_bigint(
        merged_sketch, F.lit(list(_QUANTILES.values()))
    )
    return (
        monthly_sketches.withColumn(
            "period_key", F.explode(F.array("month", F.lit("all")))
        )
        .groupBy("commodity", "period_key")
        .agg(
            F.sum("rows").alias("row_count"),
            *(quantiles[index].alias(name) for index, name in enumerate(_QUANTILES)),
        )
    )


def save_coverage_summaries(extraction_log: DataFrame, output_dir: str) -> None:
    """Write a row count and one HyperLogLog sketch per coverage metric for each month of the extraction log."""
    sketches = (
        F.hll_sketch_agg(F.xxhash64(*key), _HLL_PRECISION).alias(name)
        for name, key in _COVERAGE_KEYS.items()
    )
    monthly_summaries = (
        extraction_log.filter(parse_day(F.col("date_scraped")).isNotNull())
        .groupBy(year_month(F.col("date_scraped")).alias("month"))
        .agg(F.count("*").alias("row_count"), *sketches)
    )
    monthly_summaries.write.parquet(f"{output_dir}/coverage")


def estimate_coverage(spark: SparkSession, summary_dir: str) -> DataFrame:
    """Estimate coverage per month, per year and overall, using only the stored summaries."""
    periods = F.array("month", F.col("month").substr(1, 4), F.lit("all"))
    estimates = (
        F.hll_sketch_estimate(F.hll_union_agg(name)).alias(name)
        for name in _COVERAGE_KEYS
    )
    return (
        spark.read.schema(_SUMMARY_SCHEMA)
        .parquet(f"{summary_dir}/coverage")
        .withColumn("period_key", F.explode(periods))
        .groupBy("period_key")
        .agg(F.sum("row_count").alias("row_count"), *estimates)
    )


def find_frequent_pairs(
    observations: DataFrame, min_support: float = 0.002
) -> DataFrame:
    """Return all district-commodity pairs with at least ``min_support`` of the rows, and none below half of that.

    A frequent-items sketch with m counters has an error of at most 3.5/m of the rows, in any input order.
    With 16/min_support counters the error is under a quarter of ``min_support``, so a threshold at three
    quarters of ``min_support`` satisfies both guarantees.
    """
    num_counters = math.ceil(16 / min_support)
    threshold = 0.75 * min_support
    # Upper bound on the number of pairs that can each reach half of min_support.
    max_pairs = math.ceil(2 / min_support)
    # Length-prefix the district so that the composite key can always be split unambiguously.
    encoded_pair = F.concat(F.length("district"), F.lit(":"), "district", "commodity")
    partial_sketches = (
        observations.select(
            encoded_pair.alias("pair"),
            (F.spark_partition_id() % _MERGE_TASKS).alias("merger"),
        )
        .groupBy("merger")
        .agg(
            F.expr(f"approx_top_k_accumulate(pair, {num_counters})").alias("sketch"),
            F.count("*").alias("rows"),
        )
    )
    top_pairs = partial_sketches.groupBy(F.lit("all")).agg(
        F.expr(
            f"approx_top_k_estimate(approx_top_k_combine(sketch, {num_counters}), {max_pairs})"
        ).alias("busiest"),
        F.sum("rows").alias("total_rows"),
    )
    parts = F.split("item", ":", 2)
    district_length = parts[0].cast("int")
    names = parts[1]
    return (
        top_pairs.select(F.inline("busiest"), "total_rows")
        .filter(F.col("count") >= threshold * F.col("total_rows"))
        .select(
            F.left(names, district_length).alias("district"),
            F.substr(names, district_length + 1).alias("commodity"),
            F.col("count").alias("estimated_rows"),
            "total_rows",
        )
    )


def approx_price_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each commodity's price quantiles per month and over the full history.

    Each of the five quantiles is an observed price within 1% of the true rank.
    ``period_key`` is the month or ``all``, and ``row_count`` is exact.
    """
    return estimate_quantiles(Tables(spark, data_dir).market_obs)


def approx_market_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count distinct districts, yards and price series in the extraction log per month, per year and overall.

    The counts are estimates with a standard error under 1%. They are merged from stored monthly
    sketches, so a yard that appears in several months is counted once per year.
    """
    summary_dir = new_scratch_path(spark, "summaries")
    save_coverage_summaries(Tables(spark, data_dir).extraction_log, summary_dir)
    return estimate_coverage(spark, summary_dir)


def approx_busiest_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the most frequent district-commodity pairs (heavy hitters) in the full history.

    These are the hot keys that cause join skew. Every pair with at least 0.2% of the rows is returned and
    none below 0.1%, using a fixed-size sketch instead of counting every pair.
    """
    return find_frequent_pairs(Tables(spark, data_dir).market_obs)
