"""Storage for the latest row per key, optimized for micro-batches that update only a few keys."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from furrow.operators.picking import latest_per_key
from furrow.operators.sizing import get_small_input_threshold, estimate_size_bytes
from furrow.sources.versioned_table import VersionedTable


def select_layers_to_compact(layer_sizes: Mapping[str, int], small: int) -> list[str]:
    """Return the layers to compact, skipping the largest while it exceeds both ``small`` and all smaller layers combined.

    Skipped layers therefore grow geometrically, which limits both the layer count and write amplification.
    """
    to_compact = sorted(layer_sizes, key=layer_sizes.get)
    while to_compact and layer_sizes[to_compact[-1]] > max(
        small, sum(layer_sizes[name] for name in to_compact[:-1])
    ):
        to_compact.pop()
    return to_compact


class LatestRowsTable:
    """A merge-on-read table holding the latest row per key, as ranked by the ``order`` columns.

    Rewriting the table for every micro-batch would scale with its total size. Instead, each micro-batch
    is stored as a new layer, and readers take the latest row per key across all layers. A small table
    is always compacted into one layer.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        keys: Sequence[str],
        order: Sequence[str],
    ):
        self._layers = VersionedTable(spark, path, schema)
        self._keys = list(keys)
        self._order = order

    def update(self, df: DataFrame, epoch_id: int) -> None:
        """Upsert the rows of micro-batch ``epoch_id``. This call is idempotent."""
        layers = self._layers
        previous_version = epoch_id - 1
        layer_sizes = {
            name: estimate_size_bytes(layers.read([name], previous_version))
            for name in layers.folders(previous_version)
        }
        to_compact = select_layers_to_compact(
            layer_sizes, get_small_input_threshold(layers.spark)
        )
        layers.replace(
            self._latest(layers.read(to_compact, previous_version).unionByName(df)),
            emptied=to_compact,
            version=epoch_id,
        )

    def read(self) -> DataFrame:
        """Return the latest row for each key."""
        version = self._layers.latest_version()
        return self._resolve(self._layers.read(version=version), version)

    def read_before(self, df: DataFrame, epoch_id: int) -> DataFrame:
        """Return the rows stored for the keys in ``df`` before micro-batch ``epoch_id``."""
        keys_df = df.select(*self._keys).distinct()
        return self._resolve(
            self._layers.read(version=epoch_id - 1).join(
                keys_df, self._keys, "left_semi"
            ),
            epoch_id - 1,
        )

    def _resolve(self, stored_df: DataFrame, version: int) -> DataFrame:
        """Deduplicate across layers. Keys are unique within a layer, so a single layer needs no shuffle."""
        return (
            self._latest(stored_df)
            if len(self._layers.folders(version)) > 1
            else stored_df
        )

    def _latest(self, df: DataFrame) -> DataFrame:
        return latest_per_key(df, self._keys, self._order)
