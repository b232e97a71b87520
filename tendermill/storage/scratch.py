"""Scratch space in the shared folder that the cluster names in `spark.checkpoint.dir`."""

import tempfile
from functools import cache

from pyspark.sql import DataFrame, SparkSession

from tendermill.session import default_settings
from tendermill.storage.files import HadoopPath

# Upstream shuffle files are no longer needed once the result is written to a table.
SHUFFLE_CLEANUP_SETTINGS = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


def get_shared_folder(spark: SparkSession) -> str:
    """Return the checkpoint directory shared by all executors. Only local mode falls back to a temp directory."""
    sc = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if folder:
        return folder
    if sc.master.split("[")[0] != "local":
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that every executor can reach."
        )
    return _local_temp_folder()


def create_scratch_folder(spark: SparkSession, label: str) -> str:
    """Create an empty shared folder that is deleted when the application exits."""
    folder = HadoopPath(spark, get_shared_folder(spark)).new_folder(
        f"tendermill-{label}"
    )
    folder.remove_at_exit()
    return str(folder)


def materialize(df: DataFrame, label: str) -> DataFrame:
    """Write `df` to a scratch table and read it back, so it is computed only once.

    The table survives executor loss and gives Spark accurate size statistics: a later join broadcasts it if
    it is below the session's threshold and shuffles it otherwise.
    """
    spark = df.sparkSession
    path = f"{create_scratch_folder(spark, label)}/rows"
    with default_settings(spark, SHUFFLE_CLEANUP_SETTINGS):
        df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


@cache
def _local_temp_folder() -> str:
    return tempfile.mkdtemp(prefix="tendermill-")
