"""Versioned Parquet tables with atomic, idempotent updates.

Overwriting Parquet in place deletes the old files before the new ones are written, so a job that
fails midway loses data. Instead, each write goes to a new directory and is committed by a small
version file, written last, that lists the table's current directories and applied loads. Nothing
is deleted. Concurrent writers are not supported.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable, Collection, Mapping
from dataclasses import asdict, dataclass, field
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import collect_set, expr
from pyspark.sql.types import StructType

from tillcast.storage.files import Folder, parquet_writer
from tillcast.storage.scratch import materialize_with_metrics

_PARTITION_COLUMN = "part"
_DEFAULT_PARTITION = "all"


class LoadId(NamedTuple):
    """An idempotency key that ensures a write is applied only once. Streams use increasing batch numbers."""

    name: str
    batch: int = 0


class Partitioning(NamedTuple):
    """Assigns rows to the partitions that an update replaces.

    ``label`` is a SQL expression whose values must be valid directory names. With ``gather``, rows are
    shuffled by label before a write, which produces a few evenly sized files.
    """

    label: str
    gather: bool = True


def partition_by_period(date_column: str, period: str) -> Partitioning:
    """Partition by ``week``, ``month``, ``quarter`` or ``year``, for tables where mostly recent dates change."""
    return Partitioning(f"string(trunc(`{date_column}`, '{period}'))")


@dataclass
class _TableVersion:
    number: int = 0
    schema: dict | None = None
    label: str | None = None
    folders: dict[str, list[str]] = field(default_factory=dict)
    loads: dict[str, int] = field(default_factory=dict)

    def contains(self, load_id: LoadId | None) -> bool:
        return load_id is not None and self.loads.get(load_id.name, -1) >= load_id.batch


class Table:
    """A versioned table. Reading requires only its path. Only :meth:`replace` can change its partitioning.

    If ``partitioning`` is a string, all rows are written to the static partition of that name.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        partitioning: Partitioning | str = _DEFAULT_PARTITION,
    ):
        self.spark = spark
        self.path = path.rstrip("/")
        self.label = (
            f"'{_DEFAULT_PARTITION}'"
            if isinstance(partitioning, str)
            else partitioning.label
        )
        self._partitioning = partitioning
        self._folder = Folder(spark, self.path)

    def exists(self) -> bool:
        return self._folder.exists(_version_file_path(1))

    def contains(self, load_id: LoadId) -> bool:
        """Return whether the load has already been applied."""
        return self._latest().contains(load_id)

    def loads(self) -> list[LoadId]:
        return [LoadId(*entry) for entry in self._latest().loads.items()]

    def read(self, partitions: Collection[str] | None = None) -> DataFrame:
        """Read a snapshot of the table or of the given partitions. Later writes do not affect the result."""
        return self._read(self._latest(), partitions)

    def replace(self, df: DataFrame, load_id: LoadId | None = None) -> DataFrame:
        """Overwrite the whole table with ``df`` and return the stored rows."""
        version = self._latest()
        if not version.contains(load_id):
            version = self._commit(version, df, {}, load_id)
        return self._read(version)

    def append(self, df: DataFrame, load_id: LoadId | None = None) -> None:
        """Append rows without rewriting existing data."""
        self.replace_partitions(df, (), load_id)

    def replace_partitions(
        self, df: DataFrame, partitions: Collection[str], load_id: LoadId | None = None
    ) -> None:
        """Atomically drop the given partitions and append ``df``."""
        version = self._latest()
        if version.label not in (None, self.label):
            raise ValueError(
                f"{self.path} is partitioned by {version.label}, not by {self.label}"
            )
        if not version.contains(load_id):
            retained_folders = {
                label: paths
                for label, paths in version.folders.items()
                if label not in partitions
            }
            self._commit(version, df, retained_folders, load_id)

    def merge(
        self,
        changes: DataFrame,
        merge_fn: Callable[[DataFrame, DataFrame], DataFrame],
        load_id: LoadId | None = None,
    ) -> None:
        """Rewrite the partitions affected by ``changes`` as ``merge_fn(existing rows, changes)``."""
        if self.contains(load_id):
            return
        if not self.exists():
            self.append(changes, load_id)
            return
        changes, metrics = materialize_with_metrics(
            changes, labels=collect_set(expr(self.label))
        )
        if affected_partitions := metrics["labels"]:
            self.replace_partitions(
                merge_fn(self.read(affected_partitions), changes),
                affected_partitions,
                load_id,
            )

    def partitions(self) -> list[str]:
        return sorted(self._latest().folders)

    def folders(self) -> list[str]:
        """Return the Parquet directories in use. Any others under ``data/`` are left over from earlier writes."""
        return self._paths(self._latest(), None)

    def _latest(self) -> _TableVersion:
        # Version numbers are contiguous, so an exponential search finds the latest without listing the directory.
        number, step = 0, 1
        while self._folder.exists(_version_file_path(number + step)):
            number, step = number + step, step * 2
        while step := step // 2:
            if self._folder.exists(_version_file_path(number + step)):
                number += step
        return (
            _TableVersion(
                **json.loads(self._folder.read_text(_version_file_path(number)))
            )
            if number
            else _TableVersion()
        )

    def _paths(
        self, version: _TableVersion, partitions: Collection[str] | None
    ) -> list[str]:
        labels = version.folders if partitions is None else partitions
        return [
            f"{self.path}/{path}"
            for label in sorted(labels)
            for path in version.folders.get(label, [])
        ]

    def _read(
        self, version: _TableVersion, partitions: Collection[str] | None = None
    ) -> DataFrame:
        if version.schema is None:
            raise FileNotFoundError(f"No table has been written at {self.path}")
        schema = StructType.fromJson(version.schema)
        return self.spark.read.schema(schema).parquet(*self._paths(version, partitions))

    def _write(self, df: DataFrame) -> dict[str, str]:
        """Write ``df`` to a new directory and return the relative path of each partition."""
        target_dir = f"data/{uuid.uuid4().hex}"
        if isinstance(self._partitioning, str):
            parquet_writer(df).parquet(f"{self.path}/{target_dir}")
            return {self._partitioning: target_dir}
        labelled_df = df.withColumn(_PARTITION_COLUMN, expr(self.label))
        if self._partitioning.gather:
            # The rebalance hint also splits large partitions, but is ignored when AQE is disabled.
            aqe_enabled = self.spark.conf.get("spark.sql.adaptive.enabled") == "true"
            labelled_df = labelled_df.hint(
                "rebalance" if aqe_enabled else "repartition", _PARTITION_COLUMN
            )
        parquet_writer(labelled_df).partitionBy(_PARTITION_COLUMN).parquet(
            f"{self.path}/{target_dir}"
        )
        dir_names = (
            name
            for name in self._folder.children(target_dir)
            if name.startswith(f"{_PARTITION_COLUMN}=")
        )
        return {
            name.removeprefix(f"{_PARTITION_COLUMN}="): f"{target_dir}/{name}"
            for name in dir_names
        }

    def _commit(
        self,
        base: _TableVersion,
        df: DataFrame,
        retained_folders: Mapping[str, list[str]],
        load_id: LoadId | None,
    ) -> _TableVersion:
        folders = dict(retained_folders)
        for label, path in self._write(df).items():
            folders[label] = [*folders.get(label, []), path]
        loads = {**base.loads, load_id.name: load_id.batch} if load_id else base.loads
        version = _TableVersion(
            base.number + 1, df.schema.jsonValue(), self.label, folders, loads
        )
        self._folder.create_text(
            _version_file_path(version.number), json.dumps(asdict(version))
        )
        return version


def _version_file_path(number: int) -> str:
    return f"_versions/{number:010d}.json"
