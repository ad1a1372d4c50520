"""Results that are fully overwritten on each write, stored as plain Parquet directories that any tool can read.

A result is written to a staging directory and then moved into place, so readers never see a partial table.
The previous version is archived under ``_superseded``. Directories that this library did not write are
never modified.
"""

import uuid
from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tillcast.storage.files import Folder, parquet_writer
from tillcast.storage.keyed import KeyedTable
from tillcast.storage.table import Table
from tillcast.tuning import run_concurrently

_PUBLISHED_MARKER = "_PUBLISHED"


def write_results(
    spark: SparkSession, output: str, **builders: Callable[[], DataFrame]
) -> dict[str, DataFrame]:
    """Concurrently build and overwrite one directory under ``output`` per builder, and return the stored results."""
    folder = Folder(spark, output)
    run_id = uuid.uuid4().hex

    def build_and_publish(name: str) -> DataFrame:
        if folder.children(name) and not folder.exists(f"{name}/{_PUBLISHED_MARKER}"):
            raise FileExistsError(
                f"{output}/{name} holds other files than an earlier result"
            )
        df = builders[name]()
        staging_dir = f"_draft-{run_id}-{name}"
        parquet_writer(df).parquet(f"{output}/{staging_dir}")
        Folder(spark, f"{output}/{staging_dir}").create_text(_PUBLISHED_MARKER, run_id)
        if folder.exists(name):
            folder.move(name, f"_superseded/{run_id}/{name}")
        folder.move(staging_dir, name)
        return spark.read.schema(df.schema).parquet(f"{output}/{name}")

    return run_concurrently(
        spark, {name: partial(build_and_publish, name) for name in builders}
    )


def write_result(df: DataFrame, output: str, name: str) -> DataFrame:
    """Overwrite the directory ``name`` under ``output`` and return the stored result."""
    return write_results(df.sparkSession, output, **{name: lambda: df})[name]


def read_stored_table(spark: SparkSession, path: str) -> DataFrame:
    """Read any table stored by a job, whether it is versioned, keyed or plain Parquet."""
    for table in (Table(spark, path), KeyedTable(spark, path)):
        if table.exists():
            return table.read()
    return spark.read.parquet(path)
