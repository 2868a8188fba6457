"""Feature engineering and label encoding that turn raw observations into dataset rows."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from furrow.functions import agronomy
from furrow.operators.columns import conform_to_schema
from furrow.operators.encoding import LabelCodes, count_labels
from furrow.operators.joins import join_lookup
from furrow.operators.sizing import fits_broadcast, measured
from furrow.schemas import DATASET, PAIR_KEY
from furrow.session import run_concurrently
from furrow.sources.lookups import Lookups
from furrow.workspace import materialize

COST = "typical_costs_rs_per_ha"
YIELD = "average_yield_tons_per_ha"

# Default values for crops with a missing cost or yield.
CROP_DEFAULTS = {COST: 0, YIELD: 0.0}

# Label-encoded columns, in dataset column order.
CATEGORICAL_COLUMNS = (
    "soil_type",
    "water_requirement",
    "season",
    "export_potential",
    "district",
    "commodity",
)

# Numeric soil and weather columns, named as in the dataset schema.
MEASURED_CONDITIONS = ("N", "P", "K", "ph", "temperature", "humidity", "rainfall")
DERIVED_CONDITIONS = ("NPK_Ratio", "Temp_Humidity_Index", "Rainfall_pH_Interaction")
CONDITION_FEATURES = (*MEASURED_CONDITIONS, *DERIVED_CONDITIONS)


class _Dimension(NamedTuple):
    """A join key, its lookup table, and the categorical columns that the lookup provides."""

    key: str
    lookup: DataFrame
    categories: tuple[str, ...]


def _dimensions(lookups: Lookups) -> tuple[_Dimension, _Dimension]:
    return (
        _Dimension("district", lookups.soil, ("soil_type",)),
        _Dimension(
            "commodity",
            lookups.crops,
            ("water_requirement", "season", "export_potential"),
        ),
    )


def with_growing_conditions(df: DataFrame) -> DataFrame:
    """Fill missing rainfall with 0 and add the three derived soil and weather features."""
    return df.fillna({"rainfall": 0.0}).withColumns(
        {
            "npk_ratio": agronomy.npk_ratio(F.col("n"), F.col("p"), F.col("k")),
            "temp_humidity_index": agronomy.temp_humidity_index(
                F.col("temperature"), F.col("humidity")
            ),
            "rainfall_ph_interaction": F.col("rainfall") * F.col("ph"),
        }
    )


def with_profitability(df: DataFrame) -> DataFrame:
    """Fill missing cost and yield with 0, then add revenue per hectare and the revenue-to-cost ratio."""
    revenue = agronomy.revenue_per_ha(F.col(YIELD), F.col("modal_price_rs_qtl"))
    return df.fillna(CROP_DEFAULTS).withColumns(
        {
            "revenue_per_ha": revenue,
            "price_to_cost_ratio": agronomy.price_to_cost_ratio(revenue, F.col(COST)),
        }
    )


def with_features(
    observations: DataFrame, lookups: Lookups, skewed_like: DataFrame | None = None
) -> DataFrame:
    """Join both lookups to the observations and add all features. Unmatched join keys produce nulls."""
    for key, lookup_df, _ in _dimensions(lookups):
        observations = join_lookup(
            observations, lookup_df, [key], skewed_like=skewed_like
        )
    return with_profitability(with_growing_conditions(observations))


@dataclass(frozen=True)
class KeyCounts:
    """Observation counts by district, by commodity and by scan ``task``, within each ``scope``.

    A single pass provides all the statistics a build needs up front: codes, hot keys, sizes and layout.
    """

    table: DataFrame
    scope: Sequence[str] = ()

    @classmethod
    def take(
        cls,
        observations: DataFrame,
        scope: Sequence[str] = (),
        materialize_fn: Callable[[DataFrame], DataFrame] = measured,
    ) -> KeyCounts:
        tagged_df = observations.withColumn(
            "task", F.spark_partition_id().cast("string")
        )
        unpivoted_df = tagged_df.unpivot(
            list(scope), [*PAIR_KEY, "task"], "key", "name"
        )
        return cls(
            materialize_fn(unpivoted_df.groupBy(*scope, "key", "name").count()), scope
        )

    def of(self, key: str) -> DataFrame:
        return self.table.filter(F.col("key") == key).select(
            *self.scope, F.col("name").alias(key), "count"
        )

    def categories(self, lookups: Lookups) -> DataFrame:
        """Return label counts for the six categorical columns, all derived from the district or commodity."""
        district_counts_df, commodity_counts_df = (
            count_labels(
                self.of(key).join(lookup_df, key, "left"),
                [key, *category_cols],
                self.scope,
                weight="count",
            )
            for key, lookup_df, category_cols in _dimensions(lookups)
        )
        return district_counts_df.unionByName(commodity_counts_df)

    def codes(self, lookups: Lookups) -> LabelCodes:
        return LabelCodes.fit(self.categories(lookups), self.scope)


def count_categories(
    observations: DataFrame, lookups: Lookups, scope: Sequence[str] = ()
) -> DataFrame:
    """Count observations per label for the six categorical columns."""
    return KeyCounts.take(observations, scope).categories(lookups)


def fit_label_codes(
    observations: DataFrame, lookups: Lookups, scope: Sequence[str] = ()
) -> LabelCodes:
    return KeyCounts.take(observations, scope).codes(lookups)


@dataclass(frozen=True)
class EncodedLookups:
    """Lookup tables, indexed by join key, with the six label codes pre-joined.

    This reduces the number of joins on the observations from eight to two.
    """

    tables: Mapping[str, DataFrame]
    codes: LabelCodes
    fitted_on: KeyCounts | None = None

    @classmethod
    def of(
        cls, lookups: Lookups, codes: LabelCodes, fitted_on: KeyCounts | None = None
    ) -> EncodedLookups:
        """Join the label codes to the lookup tables.

        Pass ``fitted_on`` when encoding the same rows that the codes were fitted on. Later rows may have
        keys that exist only in a lookup, and keeping those requires a full outer join and a shuffle.
        """
        join_type = "left" if fitted_on else "full"
        tables = {
            key: codes.look_up(
                codes.of(key).join(lookup_df, key, join_type), category_cols
            )
            for key, lookup_df, category_cols in _dimensions(lookups)
        }
        return cls(tables, codes, fitted_on)

    def stored(self) -> EncodedLookups:
        """Materialize the tables so they can be reused or their actual size measured."""
        write_fns = (partial(materialize, table) for table in self.tables.values())
        return replace(
            self,
            tables=dict(
                zip(
                    self.tables,
                    run_concurrently(self.codes.table.sparkSession, *write_fns),
                )
            ),
        )

    def fit_broadcast(self) -> bool:
        """Return whether all tables can be broadcast, so joining them does not shuffle the observations."""
        return all(map(fits_broadcast, self.tables.values()))

    def attach_to(self, observations: DataFrame) -> DataFrame:
        """Join both lookups and the six label codes. Codes are null for null and unseen labels."""
        joined_df = observations
        for key, table in self.tables.items():
            key_counts_df = self.fitted_on.of(key) if self.fitted_on else None
            joined_df = join_lookup(
                joined_df,
                table,
                [*self.codes.scope, key],
                skewed_like=observations,
                counted=key_counts_df,
            )
        return joined_df


def build_dataset_rows(
    observations: DataFrame,
    encoded_lookups: EncodedLookups,
    schema: StructType = DATASET,
    extra_cols: Sequence[str] = (),
) -> DataFrame:
    """Build one dataset row per observation, with exactly the columns in ``schema`` and ``extra_cols``."""
    encoded_df = encoded_lookups.codes.fill_unknown(
        encoded_lookups.attach_to(observations), CATEGORICAL_COLUMNS
    )
    return conform_to_schema(
        with_profitability(with_growing_conditions(encoded_df)),
        schema,
        {"Date": "obs_date"},
        extra_cols,
    )
