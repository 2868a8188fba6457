"""Schema and column operators for DataFrames."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType


def conform_to_schema(
    rows: DataFrame,
    schema: StructType,
    aliases: Mapping[str, str] | None = None,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Reorder and cast the columns of ``rows`` to match ``schema``, followed by the columns in ``keep``.

    Each field resolves to the column of the same name (case-insensitive), falling back to its
    entry in ``aliases`` and then to a typed null. All other columns are dropped.
    """
    source_cols = {name.lower(): name for name in rows.columns}
    aliases = aliases or {}

    def build_cast_expr(field: StructField) -> str:
        source_col = source_cols.get(field.name.lower()) or source_cols.get(
            aliases.get(field.name, "").lower()
        )
        source_expr = f"`{source_col}`" if source_col else "NULL"
        return (
            f"CAST({source_expr} AS {field.dataType.simpleString()}) AS `{field.name}`"
        )

    return rows.selectExpr(
        *map(build_cast_expr, schema.fields), *(f"`{name}`" for name in keep)
    )


def no_rows(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create a DataFrame that the optimizer recognizes as an empty relation."""
    return conform_to_schema(spark.range(0).limit(0).drop("id"), schema)


def computed_once(rows: DataFrame, **columns: Column) -> DataFrame:
    """Add expensive columns so that they are evaluated only once per row.

    Predicate pushdown inlines projected expressions into the filter, which would reparse a document
    for every reference. Wrapping the expressions in a generator prevents this.
    """
    values = F.struct(*(value.alias(name) for name, value in columns.items()))
    return rows.select("*", F.inline(F.array(values)))
