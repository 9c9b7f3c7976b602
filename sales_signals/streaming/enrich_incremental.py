"""The enriched table kept current as sale lines and posts arrive.

Both inputs are read as file streams and unioned into one query, so their
micro-batches are applied one at a time, in order. Each batch:

1. stores its valid sale lines, with revenue, under
   ``lines/batch_id=<id>``, in the order they came, which is roughly by day;
2. stores its posts' per-day partial sums (score sum, post count, count of
   posts with text) under ``daily/batch_id=<id>``;

Once all that has arrived is stored, the enriched table is brought up to date
in one write, however many batches there were. The new lines go to
``enriched/date=<day>/batch_id=<id>``, with their days' current figures: the
sums of the partials of all batches. Lines of earlier runs are rewritten only
for days with new posts, as the figures of those days have changed.

Every write replaces exactly the folders it is named for, and ``applied`` notes
the last batch that the enriched table holds. So whatever a restart repeats
produces the same files, and the result converges to a full ETL run over
everything that has arrived.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..operators import prepare, sentiment
from ..plans.common import exists
from ..session import job_folder
from ..sources import tables, versions
from . import upserts
from .stream_daily import stream_table

#: Files of each input that one batch takes at most; a backlog takes several batches.
BATCH_FILES = 1000


def store_batch(batch: DataFrame, batch_id: int, lexicon: DataFrame, folder: str) -> None:
    """Store one micro-batch of (line, post) rows.

    Lines and posts are each read from the batch's files; held in memory, a
    batch would be as large as the backlog.
    """
    lines = prepare.add_revenue(prepare.clean_dates(batch.where("line IS NOT NULL").select("line.*")))
    posts = prepare.clean_dates(batch.where("post IS NOT NULL").select("post.*"))
    partial = sentiment.score_posts(posts, lexicon).groupBy("date").agg(
        F.sum("score").alias("score_sum"),
        F.count(F.lit(1)).alias("posts"),
        F.count("post_text").alias("num_posts"),
    )
    upserts.write_batch(lines, f"{folder}/lines", batch_id)
    upserts.write_batch(partial, f"{folder}/daily", batch_id)


def bring_up_to_date(spark: SparkSession, folder: str) -> None:
    """Write what the batches since the last call change in the enriched table."""
    applied = versions.current(spark, f"{folder}/applied")
    since = int(applied["batch"]) if applied else -1
    last = upserts.last_batch(spark, f"{folder}/daily")
    if last <= since:
        return
    stored = spark.read.option("mergeSchema", True).parquet(f"{folder}/lines")
    partials = spark.read.parquet(f"{folder}/daily")
    # At most one value per calendar day, so the list fits the filter that
    # reaches the Parquet scan.
    changed = [row.date for row in partials.where(F.col("batch_id") > since).select("date").distinct().collect()]
    earlier = stored.where((F.col("batch_id") <= since) & F.col("date").isin(changed))
    days = partials.groupBy("date").agg(
        (F.sum("score_sum") / F.sum("posts")).alias("sentiment"),
        F.sum("num_posts").alias("num_posts"),
    )
    current = prepare.attach_sentiment(stored.where(F.col("batch_id") > since).union(earlier), days)
    (
        current.hint("rebalance", F.col("date"), F.col("batch_id"))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("date", "batch_id")
        .parquet(f"{folder}/enriched")
    )
    versions.note(spark, f"{folder}/applied", batch=str(last))


def run(spark: SparkSession, lines_path: str, posts_path: str, lexicon: DataFrame, folder: str,
        max_files: int = BATCH_FILES) -> None:
    """Process everything that arrived since the last run."""
    lines = stream_table(spark, lines_path, tables.POS_LINES, max_files).select(F.struct("*").alias("line"))
    posts = stream_table(spark, posts_path, tables.SOCIAL_POSTS, max_files).select(F.struct("*").alias("post"))
    both = lines.unionByName(posts, allowMissingColumns=True)

    def each(batch: DataFrame, batch_id: int) -> None:
        store_batch(batch, batch_id, lexicon, folder)

    query = (
        both.writeStream.foreachBatch(each)
        .option("checkpointLocation", f"{folder}/checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    upserts.run_to_end(query)
    bring_up_to_date(spark, folder)


def read_enriched(spark: SparkSession, folder: str) -> DataFrame:
    """The incrementally maintained enriched table, with the ETL's columns in
    the ETL's order; empty if no line with a valid date has arrived."""
    if exists(spark, f"{folder}/lines"):
        stored = spark.read.option("mergeSchema", True).parquet(f"{folder}/lines").drop("batch_id").schema
    else:
        stored = T.StructType.fromDDL(", ".join(f"{name} {dtype}" for name, dtype in tables.ENRICHED[:-2]))
    schema = stored.add("sentiment", T.DoubleType()).add("num_posts", T.LongType())
    if not exists(spark, f"{folder}/enriched"):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(f"{folder}/enriched").select(*schema.names)


def etl_enrich_incremental(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run the incremental enrichment over the folder's tables to the end
    of what has arrived and return the enriched table."""
    lines_path = tables.table_path(tables_dir, "pos_lines")
    posts_path = tables.table_path(tables_dir, "social_posts")
    lexicon = tables.read_lexicon(spark, tables.table_path(tables_dir, "lexicon"))
    folder = job_folder(spark, "enriched_by_batch", lines_path, posts_path, sentiment.lexicon_version(lexicon))
    run(spark, lines_path, posts_path, lexicon, folder)
    return read_enriched(spark, folder)
