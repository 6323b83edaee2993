"""Temporary storage in the cluster's shared checkpoint directory."""

import atexit
import shutil
import tempfile
import uuid
from functools import cache
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, SparkSession

from wardhouse.errors import ConfigurationError
from wardhouse.sources.folder import Folder

CHECKPOINT_DIR_SETTING = "spark.checkpoint.dir"

# Storage path of each DataFrame materialized during this run.
_MATERIALIZED_PATHS: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the session's checkpoint directory. If unset, fall back to a temporary one in local mode only."""
    context = spark.sparkContext
    configured_dir = (
        spark.conf.get(CHECKPOINT_DIR_SETTING, None) or context.getCheckpointDir()
    )
    if configured_dir:
        return configured_dir.rstrip("/")
    if not context.master.startswith("local"):
        raise ConfigurationError(
            f"set {CHECKPOINT_DIR_SETTING} to a folder that every executor can reach"
        )
    temp_dir = tempfile.mkdtemp(prefix="wardhouse-")
    atexit.register(shutil.rmtree, temp_dir, ignore_errors=True)
    context.setCheckpointDir(temp_dir)
    return context.getCheckpointDir()


def scratch_path(spark: SparkSession) -> str:
    """Return a unique path for data that is only needed while the application runs."""
    return f"{_scratch_root(spark, get_checkpoint_dir(spark))}/{uuid.uuid4().hex}"


def materialize(rows: DataFrame) -> DataFrame:
    """Write a DataFrame to temporary Parquet files and read it back, so it is computed only once.

    The result survives executor loss and gives Spark accurate size statistics for join planning.
    """
    spark = rows.sparkSession
    path = scratch_path(spark)
    rows.write.parquet(path)
    materialized_df = spark.read.schema(rows.schema).parquet(path)
    _MATERIALIZED_PATHS[materialized_df] = path
    return materialized_df


def delete_materialized(*dfs: DataFrame) -> None:
    """Delete the files of ``materialize`` results that are no longer needed. Other DataFrames are ignored."""
    for df in dfs:
        if path := _MATERIALIZED_PATHS.pop(df, None):
            root, name = path.rsplit("/", 1)
            Folder(df.sparkSession, root).delete(name)


@cache
def _scratch_root(spark: SparkSession, shared: str) -> str:
    return Folder(spark, shared).temporary_subfolder()
