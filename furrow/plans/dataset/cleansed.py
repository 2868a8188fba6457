"""Cleansed datasets for the full history and for a single weekly batch.

The standard weekly dataset keeps every row as it landed. Cleansed datasets are meant for training:
obvious errors are repaired, other invalid rows are quarantined, misspelled names are standardized to
match the lookups, observations are deduplicated, and missing weather is imputed.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from furrow.operators.layout import short_tasks
from furrow.plans.dataset.builds import DatasetFolder, write_dataset
from furrow.plans.observations import first_landings, nullify_invalid_weather
from furrow.plans.quality.cleansing import cleanse, impute_weather, filter_valid_rows
from furrow.plans.quality.names import get_lookup_names, with_standard_names
from furrow.plans.quality.repairs import repair_observations
from furrow.schemas import MARKET_OBS, PAIR_KEY, WEATHER
from furrow.sources.lookups import Lookups
from furrow.sources.tables import Tables
from furrow.workspace import materialize, new_scratch_path, scratch_scope


def _cleanse_and_deduplicate(
    observations: DataFrame, lookups: Lookups, output: DatasetFolder
) -> DataFrame:
    """Repair, validate, standardize names and deduplicate, writing quarantined rows to ``output``.

    An invalid weather reading is set to null; the rest of its row is kept.
    """
    repaired_df = repair_observations(observations).drop("repairs")
    valid_df = cleanse(nullify_invalid_weather(repaired_df), output.path).sound
    # Standardizing names can create duplicate keys within a batch. The original spelling is the tie-breaker.
    standardized_df = with_standard_names(
        valid_df.withColumn("spelling", F.struct(*PAIR_KEY)), get_lookup_names(lookups)
    )
    return materialize(
        first_landings(standardized_df, "spelling").select(*MARKET_OBS.names)
    )


@scratch_scope()
def build_cleansed(
    observations: DataFrame, lookups: Lookups, output_dir: str
) -> DatasetFolder:
    """Publish the cleansed dataset along with its quarantined rows."""
    with short_tasks(observations), DatasetFolder.building(
        observations.sparkSession, output_dir
    ) as output:
        write_dataset(
            impute_weather(_cleanse_and_deduplicate(observations, lookups, output)),
            lookups,
            output,
        )
    return output


def cleanse_batch(
    batch_df: DataFrame, lookups: Lookups, output: DatasetFolder, history_df: DataFrame
) -> DataFrame:
    """Return the cleansed rows of one batch. Weather flagged ``is_fallback`` is treated as missing.

    Missing weather is imputed from the batch itself and from the valid rows of ``history_df``.
    """
    is_measured = ~F.col("is_fallback").eqNullSafe(True)
    masked_df = batch_df.withColumns(
        {col_name: F.when(is_measured, F.col(col_name)) for col_name in WEATHER}
    )
    cleansed_df = _cleanse_and_deduplicate(
        masked_df.select(*MARKET_OBS.names), lookups, output
    )
    with short_tasks(history_df):
        return materialize(
            impute_weather(cleansed_df, also_from=filter_valid_rows(history_df)).select(
                *MARKET_OBS.names
            )
        )


def ml_ready_cleansed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 32-column dataset of all valid observations, with standardized names and imputed weather.

    Rows are repaired and validated first, so a valid row from a later batch replaces an invalid earlier one.
    Names are standardized before deduplication, and weather is imputed from the remaining rows.
    """
    tables = Tables(spark, data_dir)
    return build_cleansed(
        tables.market_obs,
        Lookups.from_tables(tables),
        new_scratch_path(spark, "cleansed"),
    ).read_dataset()
