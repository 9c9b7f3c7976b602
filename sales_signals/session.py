"""Session helpers: where jobs keep durable output and stream progress."""

from __future__ import annotations

import hashlib
import uuid

from pyspark.sql import DataFrame, SparkSession

OUTPUT_DIR_KEY = "sales_signals.output.dir"


def storage_root(spark: SparkSession) -> str:
    """Folder for tables and stream checkpoints written by the jobs.

    Taken from ``sales_signals.output.dir`` if set, else the cluster's shared
    ``spark.checkpoint.dir``, else the SQL warehouse folder. Never a local
    temporary folder: on a cluster all three name shared storage.
    """
    conf = spark.conf
    for key in (OUTPUT_DIR_KEY, "spark.checkpoint.dir"):
        value = conf.get(key, None)
        if value:
            return value.rstrip("/")
    ckpt = spark.sparkContext.getCheckpointDir()
    if ckpt:
        return ckpt.rstrip("/")
    return conf.get("spark.sql.warehouse.dir").rstrip("/")


def job_folder(spark: SparkSession, job: str, *inputs: str) -> str:
    """A stable folder for one job over one set of inputs.

    The same job over the same inputs always maps to the same folder, so a
    restarted stream finds its saved progress; other inputs get their own.
    """
    digest = hashlib.sha1("\x00".join(inputs).encode("utf-8")).hexdigest()[:12]
    return f"{storage_root(spark)}/sales_signals/{job}-{digest}"


def checkpointed(df: DataFrame) -> DataFrame:
    """``df`` written once to shared storage, so that every later read sees
    the same rows. As files, small tables show their size, and Spark can
    broadcast them where they are joined."""
    path = f"{storage_root(df.sparkSession)}/sales_signals/steps/{uuid.uuid4().hex}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
