"""Inputs shared by the jobs.

The analyses read the enriched table that the ETL writes, as a data team's
batch and dashboard jobs read the processed table: the ETL runs once per
version of the raw inputs, and every later job scans the written Parquet,
where column pruning and filter pushdown apply.
"""

from __future__ import annotations

import hashlib
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from ..session import job_folder
from ..sources import tables, versions


def _fs_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def exists(spark: SparkSession, path: str) -> bool:
    fs, hpath = _fs_path(spark, path)
    return fs.exists(hpath)


def version(spark: SparkSession, *paths: str) -> str:
    """Size, file count and modification time of each input, and the library's
    code. It changes whenever an input or the way it is processed does; each
    input costs one call, however many files it has."""
    code = hashlib.sha1()
    for package in ("functions", "operators", "plans", "sources"):
        for module in sorted((Path(__file__).parent.parent / package).glob("*.py")):
            code.update(module.read_bytes())
    parts = [code.hexdigest()]
    for path in paths:
        fs, hpath = _fs_path(spark, path)
        if not fs.exists(hpath):
            parts.append(f"{path}:missing")
            continue
        summary = fs.getContentSummary(hpath)
        changed = fs.getFileStatus(hpath).getModificationTime()
        parts.append(f"{path}:{summary.getLength()}:{summary.getFileCount()}:{changed}")
    return "|".join(parts)


def raw_paths(tables_dir: str) -> tuple[str, str, str]:
    return tuple(tables.table_path(tables_dir, n) for n in ("pos_lines", "social_posts", "lexicon"))


def refreshed(spark: SparkSession, name: str, tables_dir: str, build, *params: str, always: bool = False) -> DataFrame:
    """A derived table kept in one place for the folder and ``params``.

    ``build(path)`` writes a new version if the inputs or the code have
    changed since the current one, or ``always``. Until it is complete, and
    if it fails, others go on reading the current version.
    """
    folder = job_folder(spark, name, tables_dir, *params)
    now = version(spark, *raw_paths(tables_dir))
    known = versions.current(spark, folder)
    if always or known is None or known["inputs"] != now:
        return spark.read.parquet(versions.publish(spark, folder, build, inputs=now))
    return spark.read.parquet(known["path"])


def enriched(spark: SparkSession, tables_dir: str, always: bool = False) -> DataFrame:
    """The enriched sales table of the folder's raw tables: the ETL's
    written output, produced first if there is none of these inputs."""
    from .etl import run_etl

    return refreshed(
        spark, "enriched_sales", tables_dir, lambda out: run_etl(spark, *raw_paths(tables_dir), out), always=always
    )


def enriched_columns(spark: SparkSession, tables_dir: str) -> list[str]:
    """The columns that the enriched table of these sale lines can have, from
    their schema alone: revenue needs both price and quantity."""
    have = tables.read_pos_lines(spark, tables.table_path(tables_dir, "pos_lines")).columns
    revenue = ["sales"] if {"actual_selling_price", "quantity_sold"} <= set(have) else []
    return [*have, *revenue, "sentiment", "num_posts"]


def materialized(spark: SparkSession, name: str, tables_dir: str, build, *params: str) -> DataFrame:
    """A derived table written once per version of the folder's raw inputs
    (and ``params``) and read back by every job that needs it. Writing it
    also cuts the lineage of expensive stages such as per-series fits."""
    from ..sources import sinks

    return refreshed(spark, name, tables_dir, lambda out: sinks.write_table(build(), out), *params)
