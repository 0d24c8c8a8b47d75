"""Scratch space on the cluster's shared storage, where intermediate data survives executor loss."""

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"


def get_shared_folder(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. Only a session on one machine may go without."""
    context = spark.sparkContext
    folder = spark.conf.get(SHARED_FOLDER_SETTING, None) or context.getCheckpointDir()
    if folder:
        return folder.rstrip("/")
    if not context.master.startswith("local"):
        raise ValueError(
            f"Set {SHARED_FOLDER_SETTING} to a folder that every executor can reach."
        )
    context.setCheckpointDir(tempfile.mkdtemp(prefix="droughtmart-"))
    return context.getCheckpointDir()


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """Return a new, unique path in the shared folder."""
    return f"{get_shared_folder(spark)}/{label}-{uuid.uuid4().hex}"


def materialise(rows: DataFrame, label: str, **options: str) -> DataFrame:
    """Write ``rows`` to the shared folder and read them back, so that they are computed only once.

    This truncates the lineage, survives executor loss, enables column pruning downstream, and gives Spark
    accurate size statistics for choosing a join strategy. ``options`` are passed to the Parquet writer.
    """
    spark = rows.sparkSession
    scratch_path = new_scratch_path(spark, label)
    rows.write.options(**options).parquet(scratch_path)
    return spark.read.schema(rows.schema).parquet(scratch_path)
