"""Jobs on the raw exports: loading them from CSV, and what their repeated,
corrected and late rows mean for item names, baskets and revenue."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..operators import baskets, deliveries, repair
from ..sources import sinks, tables


def ingest_exports(spark: SparkSession, lines_csv: str, posts_csv: str, folder: str) -> tuple[DataFrame, DataFrame]:
    """Load the sales and the post export from CSV files and keep them as the
    typed Parquet tables of ``folder``, where every other job finds them.

    Returns both loaded tables, one row for each record of the files.
    """
    loaded = []
    for name, path in (("pos_lines", lines_csv), ("social_posts", posts_csv)):
        out = tables.table_path(folder, name)
        sinks.write_table(tables.read_table(spark, path, tables.DECLARED[name], fmt="csv"), out)
        loaded.append(spark.read.parquet(out))
    return tuple(loaded)


def _lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tables.read_pos_lines(spark, tables.table_path(tables_dir, "pos_lines"))


def item_name_variants(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Menu item names that differ only by case, trailing space or Unicode form."""
    return baskets.name_variants(_lines(spark, tables_dir))


def item_affinity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every pair of items sharing a ticket, with support, confidence and lift."""
    return baskets.affinity(baskets.baskets(_lines(spark, tables_dir)))


def revenue_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exported revenue per restaurant, split into undated, repeated,
    superseded and current."""
    return deliveries.reconcile_revenue(_lines(spark, tables_dir))


def revenue_as_reported(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each month's revenue as every month-end close saw it."""
    return deliveries.revenue_as_reported(_lines(spark, tables_dir))


def late_arrival_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines and posts per day of delay between their date and their arrival."""
    posts = tables.read_social_posts(spark, tables.table_path(tables_dir, "social_posts"))
    return deliveries.arrival_delays(_lines(spark, tables_dir), posts)


def repair_pos_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every sale line, with missing values recovered from lines that share them."""
    return repair.repair_lines(_lines(spark, tables_dir))
