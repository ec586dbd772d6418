"""Session helpers: where jobs may write their intermediate and output tables."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide checkpoint folder.

    Jobs that cut lineage or write result tables put them here, because on a cluster this folder
    lives on shared storage that survives the loss of an executor. It is the folder named by
    ``spark.checkpoint.dir``; when the session names none, a ``_checkpoints`` folder under the
    session's warehouse folder is registered as the checkpoint folder. That default serves local
    sessions; on a cluster the setting is required, since the warehouse may be a local folder.
    """
    sc = spark.sparkContext
    path = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if not path:
        if not sc.master.startswith("local"):
            raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
        warehouse = spark.conf.get("spark.sql.warehouse.dir").rstrip("/")
        path = f"{warehouse}/_checkpoints"
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(path)
    return sc.getCheckpointDir().rstrip("/")


def run_dir(spark: SparkSession, name: str) -> str:
    """A new, unique folder under the shared checkpoint folder for one run of a job."""
    return f"{shared_dir(spark)}/tunelake/{name}/{uuid.uuid4().hex}"


def materialized(df: DataFrame, name: str = "tables") -> DataFrame:
    """Write ``df`` once as Parquet to the shared checkpoint folder and read it from there.

    Used where a job reads the same expensive intermediate (such as the de-duplicated log)
    several times, and to cut the lineage of iterative work. Later reads prune columns and push
    filters down to the files, and a lost executor costs no recomputation.
    """
    spark = df.sparkSession
    path = run_dir(spark, name)
    df.write.option("compression", "zstd").parquet(path)  # ids hardly shrink otherwise
    return spark.read.schema(df.schema).parquet(path)
