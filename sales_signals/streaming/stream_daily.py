"""Daily tables kept current from streams.

* ``daily_sentiment_stream``: mean post score and post count per post day,
  from the post feed.
* ``daily_totals_stream``: units and revenue per restaurant and day, from
  the sale lines.

Both aggregate without a watermark, so a row arriving months after its day
still updates that day; the state holds one entry per key and day, which
is bounded by the calendar, not by the data volume.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import prepare, sentiment
from ..session import job_folder
from ..sources import tables
from . import upserts


def _is_file(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hpath) and fs.getFileStatus(hpath).isFile()


def stream_source(spark: SparkSession, path: str) -> str:
    """The path to stream from: a folder as it is, a single file as a glob
    matching exactly that file (the file source watches folders)."""
    if _is_file(spark, path) and path[-1] not in "*?[]{}\\":
        return f"{path[:-1]}[{path[-1]}]"
    return path


def stream_table(spark: SparkSession, path: str, declared, max_files: int | None = None) -> DataFrame:
    """A Parquet table read as a file stream, conformed to ``declared``.

    ``max_files`` bounds the files taken per micro-batch, so a backlog is
    worked off in several batches."""
    try:
        schema = spark.read.parquet(path).schema
    except AnalysisException:
        # Nothing has arrived yet: start from the declared columns.
        schema = ", ".join(f"{name} {dtype}" for name, dtype in declared)
    reader = spark.readStream.schema(schema)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return tables.conform(reader.parquet(stream_source(spark, path)), declared)


def _start(agg: DataFrame, table: str, checkpoint: str, keys: list[str]):
    def upsert(batch: DataFrame, batch_id: int) -> None:
        upserts.upsert_batch(batch, table, batch_id, keys)

    writer = agg.writeStream.outputMode("update").foreachBatch(upsert).option("checkpointLocation", checkpoint)
    return writer.trigger(availableNow=True).start()


def run_daily_sentiment(spark: SparkSession, posts_path: str, lexicon: DataFrame, folder: str) -> None:
    """Fold all posts that arrived since the last run into the day table."""
    posts = stream_table(spark, posts_path, tables.SOCIAL_POSTS)
    scored = sentiment.score_posts(prepare.clean_dates(posts), lexicon)
    agg = scored.groupBy("date").agg(
        F.sum("score").alias("score_sum"),
        F.count(F.lit(1)).alias("posts"),
        F.count("post_text").alias("num_posts"),
    )
    upserts.run_to_end(_start(agg, f"{folder}/table", f"{folder}/checkpoint", ["date"]))


def read_daily_sentiment(spark: SparkSession, folder: str) -> DataFrame:
    cur = upserts.read_current(spark, f"{folder}/table", ["date"])
    return cur.select("date", (F.col("score_sum") / F.col("posts")).alias("sentiment"), "num_posts")


def daily_sentiment_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run the day table's stream over the folder's post feed to its end
    and return the current day table."""
    posts_path = tables.table_path(tables_dir, "social_posts")
    lexicon = tables.read_lexicon(spark, tables.table_path(tables_dir, "lexicon"))
    # A new lexicon starts a new table, as scores by two lexicons don't mix.
    folder = job_folder(spark, "daily_sentiment_stream", posts_path, sentiment.lexicon_version(lexicon))
    run_daily_sentiment(spark, posts_path, lexicon, folder)
    return read_daily_sentiment(spark, folder)


def run_daily_totals(spark: SparkSession, lines_path: str, folder: str) -> None:
    """Fold all sale lines that arrived since the last run into the
    restaurant-day table."""
    lines = stream_table(spark, lines_path, tables.POS_LINES)
    valid = prepare.add_revenue(prepare.clean_dates(lines)).where(F.col("restaurant_id").isNotNull())
    agg = valid.groupBy("restaurant_id", "date").agg(
        F.sum("quantity_sold").alias("quantity"),
        F.sum("sales").alias("revenue"),
    )
    upserts.run_to_end(_start(agg, f"{folder}/table", f"{folder}/checkpoint", ["restaurant_id", "date"]))


def read_daily_totals(spark: SparkSession, folder: str) -> DataFrame:
    cur = upserts.read_current(spark, f"{folder}/table", ["restaurant_id", "date"])
    return cur.select(
        "restaurant_id",
        "date",
        F.coalesce(F.col("quantity"), F.lit(0)).cast("bigint").alias("quantity"),
        F.coalesce(F.col("revenue"), F.lit(0)).cast("decimal(38,2)").alias("revenue"),
    )


def daily_totals_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run the restaurant-day stream over the folder's sale lines to its
    end and return the current table."""
    lines_path = tables.table_path(tables_dir, "pos_lines")
    folder = job_folder(spark, "daily_totals_stream", lines_path)
    run_daily_totals(spark, lines_path, folder)
    return read_daily_totals(spark, folder)
