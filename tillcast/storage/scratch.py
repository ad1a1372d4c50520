"""Intermediate data, stored in the cluster's shared checkpoint directory so that it survives executor loss."""

import logging
import tempfile
import uuid
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from tillcast.session import is_local

logger = logging.getLogger(__name__)


def get_scratch_root(spark: SparkSession) -> str:
    """Give the folder named by ``spark.checkpoint.dir``. Only a local session may leave it unset."""
    sc = spark.sparkContext
    checkpoint_dir = sc.getCheckpointDir()
    scratch_root = spark.conf.get("spark.checkpoint.dir", None) or checkpoint_dir
    if not scratch_root:
        if not is_local(spark):
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that all executors share"
            )
        scratch_root = tempfile.mkdtemp(prefix="tillcast-")
    if not checkpoint_dir:
        sc.setCheckpointDir(scratch_root)
    return scratch_root.rstrip("/")


def new_scratch_path(spark: SparkSession, name: str) -> str:
    """Return a unique path under the scratch root."""
    return f"{get_scratch_root(spark)}/{name}-{uuid.uuid4().hex}"


def resolve_output_path(spark: SparkSession, output: str | None, name: str) -> str:
    """Log and return a job's output directory: ``output`` if given, otherwise a new scratch path."""
    output_path = output or new_scratch_path(spark, name)
    logger.log(
        logging.INFO if output else logging.WARNING,
        "Results are stored in %s",
        output_path,
    )
    return output_path


def stage_as_parquet(rows: DataFrame) -> DataFrame:
    """Materialize a large DataFrame as Parquet. Unlike a checkpoint, it is compressed and supports column pruning."""
    path = new_scratch_path(rows.sparkSession, "staged")
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def materialize(rows: DataFrame) -> DataFrame:
    """Checkpoint a DataFrame so that it can be reused without recomputation."""
    get_scratch_root(rows.sparkSession)
    return rows.checkpoint()


def materialize_with_metrics(
    rows: DataFrame, **metrics: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Checkpoint a DataFrame and compute aggregate metrics over it in the same pass."""
    observation = Observation()
    observed_df = rows.observe(
        observation, *(metric.alias(name) for name, metric in metrics.items())
    )
    return materialize(observed_df), observation.get
