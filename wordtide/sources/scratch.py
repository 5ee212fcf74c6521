"""Scratch storage that is shared by all executors and survives executor loss."""

import tempfile

from pyspark.sql import DataFrame, SparkSession

from wordtide.session import is_local
from wordtide.sources.folder import Folder

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"


def get_shared_folder(spark: SparkSession) -> Folder:
    """Return the cluster's configured checkpoint directory.

    It may be unset only in local mode, where it defaults to the system temporary directory.
    """
    path = (
        spark.conf.get(SHARED_FOLDER_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if path is None and not is_local(spark):
        raise RuntimeError(
            f"set {SHARED_FOLDER_SETTING} to a folder that all executors share"
        )
    return Folder(spark, path or f"file://{tempfile.gettempdir()}")


def create_workspace(spark: SparkSession) -> Folder:
    """Create an empty folder on shared storage for the lifetime of the Spark application."""
    return get_shared_folder(spark).make_scratch("wordtide")


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to Parquet on shared storage and read it back.

    This truncates the lineage in a way that survives executor loss. It also gives the planner
    accurate size statistics, so a later join broadcasts the result only if it really is small.
    """
    path = (create_workspace(df.sparkSession) / "rows").path
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
