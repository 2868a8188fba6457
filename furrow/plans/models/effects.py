"""Target encoding of categorical columns using additive group effects.

District and yard cardinality is too high for a coefficient vector in a single process, so the
effects are fitted with aggregations, stored as tables, and applied with joins.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from furrow import schemas, storage
from furrow.operators.joins import join_lookup
from furrow.workspace import materialize

# Smoothing: each effect is shrunk as if its group had this many extra rows with a zero residual.
_PRIOR_ROWS = 2


def expected_column_name(target: str) -> str:
    return f"expected_{target}"


@dataclass(frozen=True)
class GroupEffects:
    """Target encoder that estimates each target as its global mean plus one effect per grouping of string columns.

    Each grouping is fitted to the residuals of the preceding ones. Unseen groups have an effect of zero.
    """

    spark: SparkSession
    path: str
    means: dict[str, float]
    groupings: Sequence[Sequence[str]]

    @classmethod
    def fit_transform(
        cls,
        df: DataFrame,
        targets: Sequence[str],
        groupings: Sequence[Sequence[str]],
        path: str,
        partitioned_df: DataFrame,
    ) -> DataFrame:
        """Fit and save the effects to ``path``, then materialize ``partitioned_df`` and add its expected values.

        ``partitioned_df`` holds the same rows as ``df``, partitioned by the last grouping. Each of its groups must
        fit in one task. That single shuffle is used both to fit and to apply the high-cardinality effects.
        """
        *coarse_groupings, keys = groupings
        coarse_model = cls._fit_tables(df, targets, coarse_groupings, path)
        group_window = Window.partitionBy(*keys)
        effects = (
            _shrunk_residual(target, lambda agg: agg.over(group_window))
            for target in targets
        )
        materialized_df = materialize(
            coarse_model.transform(partitioned_df).select("*", *effects)
        )
        materialized_df.select(
            *keys, *map(_effect_column_name, targets)
        ).distinct().write.parquet(f"{path}/{'-'.join(keys)}")
        coarse_model._describe(groupings)
        # Match join semantics: rows with a null key get no effect.
        keys_not_null = reduce(and_, map(F.isnotnull, keys))
        matched_effects = {
            _effect_column_name(target): F.when(
                keys_not_null, F.col(_effect_column_name(target))
            )
            for target in targets
        }
        return coarse_model._add_effects(materialized_df.withColumns(matched_effects))

    @classmethod
    def fit(
        cls,
        df: DataFrame,
        targets: Sequence[str],
        groupings: Sequence[Sequence[str]],
        path: str,
    ) -> GroupEffects:
        """Fit the effects, save them to the directory ``path``, and return the reloaded model."""
        cls._fit_tables(df, targets, groupings, path)._describe(groupings)
        return cls.load(df.sparkSession, path)

    @classmethod
    def _fit_tables(
        cls,
        df: DataFrame,
        targets: Sequence[str],
        groupings: Sequence[Sequence[str]],
        path: str,
    ) -> GroupEffects:
        spark = df.sparkSession
        means = (
            df.agg(*(F.zeroifnull(F.avg(target)).alias(target) for target in targets))
            .first()
            .asDict()
        )
        for level, keys in enumerate(groupings):
            encoded_df = cls(spark, path, means, groupings[:level]).transform(df)
            encoded_df.groupBy(*keys).agg(
                *map(_shrunk_residual, targets)
            ).write.parquet(f"{path}/{'-'.join(keys)}")
        return cls(spark, path, means, groupings)

    def _describe(self, groupings: Sequence[Sequence[str]]) -> None:
        metadata = json.dumps({"means": self.means, "groupings": groupings})
        storage.write_text(self.spark, f"{self.path}/effects.json", metadata)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> GroupEffects:
        return cls(
            spark, path, **json.loads(storage.read_text(spark, f"{path}/effects.json"))
        )

    def transform(self, df: DataFrame) -> DataFrame:
        """Add each target's expected value without reading the target columns."""
        effect_cols = list(map(_effect_column_name, self.means))
        df = df.withColumns(
            {
                expected_column_name(target): F.lit(mean)
                for target, mean in self.means.items()
            }
        )
        for keys in self.groupings:
            schema = schemas.struct(
                **dict.fromkeys(keys, schemas.TEXT),
                **dict.fromkeys(effect_cols, schemas.DOUBLE),
            )
            effects_df = self.spark.read.schema(schema).parquet(
                f"{self.path}/{'-'.join(keys)}"
            )
            df = self._add_effects(join_lookup(df, effects_df, keys))
        return df

    def _add_effects(self, df: DataFrame) -> DataFrame:
        expected_values = {
            expected_column_name(target): F.col(expected_column_name(target))
            + F.zeroifnull(_effect_column_name(target))
            for target in self.means
        }
        return df.withColumns(expected_values).drop(
            *map(_effect_column_name, self.means)
        )


def _effect_column_name(target: str) -> str:
    return f"{target}_effect"


def _shrunk_residual(
    target: str, of_group: Callable[[Column], Column] = lambda agg: agg
) -> Column:
    residual = F.col(target) - F.col(expected_column_name(target))
    return (
        of_group(F.sum(residual)) / (of_group(F.count(residual)) + _PRIOR_ROWS)
    ).alias(_effect_column_name(target))
