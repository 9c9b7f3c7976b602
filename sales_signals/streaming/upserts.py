"""Upsert tables kept as one folder per micro-batch.

A streaming aggregation in update mode emits, for every key it touched, the
key's complete current figures. Each batch's rows are written to
``<table>/batch_id=<id>``, replacing that folder if the batch is replayed
after a failure. The current table is, per key, the row of the latest batch.

Every ``COMPACT_EVERY`` batches the current table is written down as a whole,
under ``<table>_compacted/upto=<id>``. A reader takes the last complete one
and the few batches since, so reading costs the same however long a stream has
been running. A replayed batch writes the same compacted table again.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: Batches between two compactions.
COMPACT_EVERY = 50


def batch_folder(table: str, batch_id: int) -> str:
    return f"{table}/batch_id={batch_id}"


def compacted_folder(table: str, upto: int) -> str:
    return f"{table}_compacted/upto={upto}"


def write_batch(df: DataFrame, table: str, batch_id: int) -> None:
    """Write one micro-batch's rows, idempotently."""
    df.write.mode("overwrite").parquet(batch_folder(table, batch_id))


def upsert_batch(df: DataFrame, table: str, batch_id: int, keys: list[str]) -> None:
    """Write one micro-batch's upserted rows and compact the table when due."""
    write_batch(df, table, batch_id)
    if (batch_id + 1) % COMPACT_EVERY == 0:
        current = read_current(df.sparkSession, table, keys, batch_id)
        current.write.mode("overwrite").parquet(compacted_folder(table, batch_id))


def _numbers(spark: SparkSession, folder: str) -> list[int]:
    """Numbers of the finished tables in ``folder``, such as 7 for
    ``batch_id=7``; a table is finished once its success file is there."""
    place = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{folder}/*=*/_SUCCESS")
    found = place.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).globStatus(place)
    return sorted(int(status.getPath().getParent().getName().split("=")[1]) for status in found or [])


def last_batch(spark: SparkSession, table: str) -> int:
    """Number of the latest finished batch, -1 if there is none."""
    return max(_numbers(spark, table), default=-1)


def read_current(spark: SparkSession, table: str, keys: list[str], upto: int | None = None) -> DataFrame:
    """The latest row per key, as of batch ``upto`` or the last one."""
    batches = [n for n in _numbers(spark, table) if upto is None or n <= upto]
    # A replayed batch doesn't start from the compaction that it makes itself.
    bases = [n for n in _numbers(spark, f"{table}_compacted") if upto is None or n < upto]
    base = bases[-1] if bases else -1
    paths = [batch_folder(table, n) for n in batches if n > base]
    parts = [spark.read.option("basePath", table).parquet(*paths)] if paths else []
    if bases:
        parts.append(spark.read.parquet(compacted_folder(table, base)).withColumn("batch_id", F.lit(base)))
    rows = reduce(DataFrame.unionByName, parts)
    values = [c for c in rows.columns if c not in keys and c != "batch_id"]
    latest = rows.groupBy(*keys).agg(F.max_by(F.struct(*values), F.col("batch_id")).alias("_v"))
    return latest.select(*keys, *[F.col(f"_v.{c}").alias(c) for c in values])


def run_to_end(query) -> None:
    """Wait for an ``availableNow`` query and surface its failure."""
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
