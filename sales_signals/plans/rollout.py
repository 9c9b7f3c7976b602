"""Bring the enriched table up to date after the lexicon has changed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import prepare, sentiment
from ..sources import sinks, versions


def roll_out_lexicon(spark: SparkSession, folder: str, posts: DataFrame, lexicon: DataFrame) -> DataFrame:
    """Score ``posts`` with a new ``lexicon`` and replace the enriched table
    kept in ``folder``, while others go on reading it.

    Sale lines keep all they have but their day's sentiment and post count, so
    the table is read and written once and never shuffled. Returns, per date,
    ``lines``, ``sentiment_before`` and ``sentiment_after``. The earlier
    sentiment is that of the version the last successful run replaced, so
    running the job again, after a failure or not, gives the same rows.
    """
    now = versions.current(spark, folder)
    marker = sentiment.lexicon_version(lexicon)
    if now.get("lexicon") != marker:
        old = spark.read.parquet(now["path"])
        daily = sentiment.daily_sentiment(prepare.valid_posts(posts, lexicon))
        new = prepare.attach_sentiment(old.drop("sentiment", "num_posts"), daily).select(*old.columns)
        versions.publish(spark, folder, lambda path: sinks.write_table(new, path), lexicon=marker, before=now["path"])
        now = versions.current(spark, folder)

    def days(path: str, name: str) -> DataFrame:
        return spark.read.parquet(path).groupBy("date").agg(F.count("*").alias("lines"), F.max("sentiment").alias(name))

    before = days(now["before"], "sentiment_before").drop("lines")
    return days(now["path"], "sentiment_after").join(before, "date").select(
        "date", "lines", "sentiment_before", "sentiment_after"
    )
