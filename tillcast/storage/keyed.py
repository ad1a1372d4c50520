"""Merge-on-read tables whose upserts write only the changed keys.

Each upsert adds a *layer*, sorted by key, whose rows supersede all rows with the same keys in older layers.
The newest layers are compacted periodically. A large layer is rewritten only once the newer layers have
reached half its size, so the amortized cost of an upsert is proportional to its own row count.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from tillcast.storage.files import Folder
from tillcast.storage.scratch import materialize_with_metrics
from tillcast.storage.table import LoadId, Table

MAX_LAYERS = 8
# Up to this many lookup values are pushed down as a filter, so Parquet can skip files, row groups and pages.
MAX_PUSHED_VALUES = 5_000
_MERGED_FILE_BYTES = 2**27
_ROWS_PER_FILE = 2**21
_LAYER = "_layer"


class KeyedTable:
    """A stored table that supports upserts by key. Reading requires only its path."""

    def __init__(self, spark: SparkSession, path: str):
        self._layers = Table(spark, f"{path.rstrip('/')}/_layers")

    def exists(self) -> bool:
        return self._layers.exists()

    def contains(self, load_id: LoadId) -> bool:
        """Return whether the load has already been applied."""
        return self._layers.contains(load_id)

    def read(self) -> DataFrame:
        """Read a snapshot of the table. Later writes do not affect the result."""
        return self._visible(self._layers.partitions()).drop(_LAYER)

    def read_matching(self, keys_df: DataFrame) -> DataFrame:
        """Read the rows whose first key appears in ``keys_df``, which must contain only that column."""
        (key,), rows = keys_df.columns, self.read()
        values = [
            row[key]
            for row in keys_df.distinct().limit(MAX_PUSHED_VALUES + 1).collect()
        ]
        if len(values) > MAX_PUSHED_VALUES:
            return rows.join(keys_df.distinct(), key, "semi").select(*rows.columns)
        return rows.filter(col(key).isin(values))

    def upsert(
        self, rows: DataFrame, keys: Sequence[str], load_id: LoadId | None = None
    ) -> None:
        """Insert ``rows``, replacing all stored rows with the same non-null ``keys``. Writes one file per task."""
        if self.exists() and (
            stored_keys := _get_key_columns(self._layers.read(()))
        ) != list(keys):
            raise ValueError(
                f"{self._layers.path} has the keys {stored_keys}, not {list(keys)}"
            )
        self._add_layer(rows, keys, (), load_id)
        layers = self._layers.partitions()
        if len(layers) > MAX_LAYERS:
            sizes = [
                Folder(self._layers.spark, path).size()
                for path in self._layers.folders()
            ]
            start = len(layers) - 2
            while start and sizes[start - 1] <= 2 * sum(sizes[start:]):
                start -= 1
            num_files = 1 + sum(sizes[start:]) // _MERGED_FILE_BYTES
            self._add_layer(
                self._visible(layers[start:]).repartitionByRange(num_files, *keys),
                keys,
                layers[start:],
            )

    def _add_layer(
        self,
        rows: DataFrame,
        keys: Sequence[str],
        replaced_layers: Sequence[str],
        load_id: LoadId | None = None,
    ) -> None:
        layer_id = 1 + max(map(int, self._layers.partitions()), default=0)
        layer_df = rows.drop(_LAYER).select(
            "*", lit(layer_id).alias(_LAYER, metadata={"keys": list(keys)})
        )
        layer_table = Table(self._layers.spark, self._layers.path, f"{layer_id:010d}")
        layer_table.replace_partitions(
            layer_df.sortWithinPartitions(*keys), replaced_layers, load_id
        )

    def _visible(self, layers: Sequence[str]) -> DataFrame:
        """Return the latest rows per key in these layers. The oldest (and largest) layer is only anti-joined."""
        base_df = self._layers.read(layers[:1])
        if len(layers) < 2:
            return base_df
        keys = _get_key_columns(base_df)
        updates_df = self._layers.read(layers[1:])
        is_latest = col(_LAYER) == F.max(_LAYER).over(Window.partitionBy(*keys))
        latest_df = (
            updates_df.withColumn("_is_latest", is_latest)
            .filter("_is_latest")
            .drop("_is_latest")
        )
        return latest_df.unionByName(
            base_df.join(updates_df.select(*keys).distinct(), keys, "anti")
        )


def repartition_by_key_range(changes: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Range-partition changes by key, deriving the partition count from the row count, not the upstream tasks."""
    changes, metrics = materialize_with_metrics(changes, count=count("*"))
    return changes.repartitionByRange(1 + metrics["count"] // _ROWS_PER_FILE, *keys)


def _get_key_columns(rows: DataFrame) -> list[str]:
    return rows.schema[_LAYER].metadata["keys"]
