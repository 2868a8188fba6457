"""Save, reuse and extend label encodings, and measure code drift across refits."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from furrow import schemas
from furrow.operators.encoding import LabelCodes, encoded
from furrow.operators.joins import join_lookup
from furrow.operators.picking import first_per_key
from furrow.operators.running import with_position
from furrow.operators.sizing import measured
from furrow.plans.dataset.builds import DatasetFolder
from furrow.plans.dataset.features import (
    CATEGORICAL_COLUMNS,
    EncodedLookups,
    count_categories,
    fit_label_codes,
)
from furrow.plans.observations import newest_batch_id
from furrow.sources.append_table import AppendTable
from furrow.sources.lookups import Lookups
from furrow.sources.tables import Tables
from furrow.workspace import new_scratch_path, scratch_scope

# Queries that reuse saved codes fit them on batches whose IDs sort lexicographically before this cutoff.
DEFAULT_FIT_BEFORE = "20240101"

_LABEL_KEY = ["column_name", "label"]
_STABLE_SCHEMA = schemas.struct(
    column_name=schemas.TEXT,
    label=schemas.TEXT,
    first_batch_id=schemas.TEXT,
    first_count=schemas.LONG,
    code=schemas.DOUBLE,
)


def encode_observations(
    observations: DataFrame, lookups: Lookups, codes: LabelCodes
) -> DataFrame:
    """Return each observation's key, its six label codes, and its number of unseen labels."""
    unseen_count = sum(
        (F.isnotnull(col_name) & F.isnull(encoded(col_name))).cast("int")
        for col_name in CATEGORICAL_COLUMNS
    )
    encoded_df = (
        EncodedLookups.of(lookups, codes)
        .attach_to(observations)
        .withColumn("unseen_count", unseen_count)
    )
    return codes.fill_unknown(encoded_df, CATEGORICAL_COLUMNS).select(
        "batch_id",
        *schemas.OBSERVATION_KEY,
        *map(encoded, CATEGORICAL_COLUMNS),
        "unseen_count",
    )


@dataclass(frozen=True)
class StableDictionary:
    """A persistent, append-only label dictionary that keeps codes stable across weekly batches."""

    spark: SparkSession
    path: str

    @property
    def _table(self) -> AppendTable:
        return AppendTable(self.spark, f"{self.path}/entries", _STABLE_SCHEMA)

    def exists(self) -> bool:
        return bool(self._table.numbers())

    def codes(self) -> LabelCodes:
        return LabelCodes(self._table.read())

    @scratch_scope()
    def extend(self, observations: DataFrame, lookups: Lookups) -> None:
        """Assign the next available codes to new labels, as if the batches had been added one at a time."""
        existing_df = self._table.read()
        first_seen_df = first_per_key(
            count_categories(observations, lookups, ["batch_id"]),
            _LABEL_KEY,
            ["batch_id"],
        )
        new_labels_df = measured(
            first_seen_df.join(existing_df, _LABEL_KEY, "left_anti")
        )
        ranked_df = with_position(
            new_labels_df,
            ["column_name"],
            ["batch_id", F.desc("row_count"), "label"],
            "position",
        )
        self._table.append(
            join_lookup(
                ranked_df,
                existing_df.groupBy("column_name").agg(F.count("*").alias("taken")),
                ["column_name"],
            ).select(
                *_LABEL_KEY,
                F.col("batch_id").alias("first_batch_id"),
                F.col("row_count").alias("first_count"),
                (F.zeroifnull("taken") + F.col("position"))
                .cast("double")
                .alias("code"),
            )
        )


def load_codes(spark: SparkSession, path: str) -> LabelCodes:
    """Load label codes from the stable dictionary at ``path``, or else from the latest dataset published there."""
    dictionary = StableDictionary(spark, path)
    latest_build = DatasetFolder.published(spark, path)
    if dictionary.exists():
        return dictionary.codes()
    return LabelCodes.load(spark, latest_build.path if latest_build else path)


def measure_code_drift(observations: DataFrame, lookups: Lookups) -> DataFrame:
    """Summarize each label's code drift when batches are fitted separately. The fit has one row per label and batch."""
    previous_code = F.lag("code").over(
        Window.partitionBy(*_LABEL_KEY).orderBy("batch_id")
    )
    return (
        fit_label_codes(observations, lookups, scope=["batch_id"])
        .table.withColumn("changed", F.col("code") != previous_code)
        .groupBy(*_LABEL_KEY)
        .agg(
            F.count("*").alias("batch_count"),
            F.min("code").alias("min_code"),
            F.max("code").alias("max_code"),
            F.max_by("code", "batch_id").alias("last_code"),
            F.count_if("changed").alias("code_changes"),
        )
    )


def label_dictionary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit codes for the six categorical columns on the full history, save them, and read them back.

    Returns one row per observed ``column_name`` and ``label``. Codes are consecutive from 0, in descending
    order of label frequency. Join the result to a dataset to decode its codes back to labels.
    """
    tables = Tables(spark, data_dir)
    return (
        fit_label_codes(tables.market_obs, Lookups.from_tables(tables))
        .save(new_scratch_path(spark, "codes"))
        .table
    )


def encode_with_saved_labels(
    spark: SparkSession, data_dir: str, fit_before: str = DEFAULT_FIT_BEFORE
) -> DataFrame:
    """Fit and save codes on the batches before ``fit_before``, then use them to encode the remaining batches.

    This is how new rows are prepared for an already trained model. Null and unseen labels share the code
    after the last fitted one, and a rising ``unseen_count`` indicates that a refit is needed.
    """
    tables = Tables(spark, data_dir)
    lookups = Lookups.from_tables(tables)
    is_before_cutoff = F.col("batch_id") < fit_before
    codes = fit_label_codes(tables.market_obs.filter(is_before_cutoff), lookups).save(
        new_scratch_path(spark, "codes")
    )
    return encode_observations(
        tables.market_obs.filter(~is_before_cutoff), lookups, codes
    )


def label_dictionary_extend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a stable dictionary from the earlier batches, extend it with the latest batch, and return it.

    Labels are numbered by the batch in which they first appear, then by descending frequency. A code
    therefore never changes once assigned, regardless of how many batches a run adds.
    """
    tables = Tables(spark, data_dir)
    lookups = Lookups.from_tables(tables)
    is_latest_batch = F.col("batch_id") == newest_batch_id(tables.market_obs)
    dictionary = StableDictionary(spark, new_scratch_path(spark, "codes"))
    dictionary.extend(tables.market_obs.filter(~is_latest_batch), lookups)
    dictionary.extend(tables.market_obs.filter(is_latest_batch), lookups)
    return dictionary.codes().table


def label_code_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how much each label's code drifts across weekly refits.

    Returns one row per label, with its code range, its latest code, and the number of times the code
    changed from the label's previous batch. Any change means that weekly datasets must not be combined
    without re-encoding.
    """
    tables = Tables(spark, data_dir)
    return measure_code_drift(tables.market_obs, Lookups.from_tables(tables))
