"""The streaming jobs converge to their batch results, whatever the batch
sizes, with late rows and with restarts from saved progress."""

from __future__ import annotations

import tempfile

from pyspark.sql import functions as F
from pyspark.sql.window import Window

from sales_signals.operators import metrics, prepare, sentiment
from sales_signals.plans.common import enriched
from sales_signals.sources import tables
from sales_signals.streaming import enrich_incremental, stream_daily, upserts

from .compare import assert_same_rows
from .conftest import data_dir


def staged(spark, df, order_col, parts):
    """Split a table into ``parts`` chunks in arrival order, for feeding
    a stream piece by piece."""
    ordered = df.withColumn("_chunk", F.ntile(parts).over(Window.orderBy(order_col)))
    return [ordered.where(F.col("_chunk") == i).drop("_chunk") for i in range(1, parts + 1)]


def feed(folder, chunks, upto):
    """Deliver the chunks up to ``upto`` that are not in ``folder`` yet."""
    import os

    for i, chunk in enumerate(chunks[:upto]):
        target = f"{folder}/part={i:03d}"
        if not os.path.exists(target):
            chunk.coalesce(1).write.parquet(target)


def test_daily_sentiment_stream_with_restarts(spark):
    src = data_dir("odd")
    posts = spark.read.parquet(tables.table_path(src, "social_posts"))
    lexicon = tables.read_lexicon(spark, tables.table_path(src, "lexicon"))
    inbox = tempfile.mkdtemp(prefix="posts-in-")
    state = tempfile.mkdtemp(prefix="posts-state-")
    chunks = staged(spark, posts, "fetched_at", 3)
    for upto in (1, 2, 3, 3):
        feed(inbox, chunks, upto)
        stream_daily.run_daily_sentiment(spark, inbox, lexicon, state)
    got = stream_daily.read_daily_sentiment(spark, state)
    want = sentiment.daily_sentiment(prepare.valid_posts(tables.conform(posts, tables.SOCIAL_POSTS), lexicon))
    assert_same_rows(got.collect(), want.collect(), label="daily_sentiment_stream")


def test_daily_totals_stream_with_restarts(spark):
    src = data_dir("odd")
    lines = spark.read.parquet(tables.table_path(src, "pos_lines"))
    inbox = tempfile.mkdtemp(prefix="lines-in-")
    state = tempfile.mkdtemp(prefix="lines-state-")
    chunks = staged(spark, lines, "loaded_at", 3)
    for upto in (2, 3, 3):
        feed(inbox, chunks, upto)
        stream_daily.run_daily_totals(spark, inbox, state)
    got = stream_daily.read_daily_totals(spark, state)
    want = metrics.daily_totals(enriched(spark, src), ("restaurant_id",))
    assert_same_rows(got.collect(), want.collect(), label="daily_totals_stream")


def test_compaction_keeps_the_latest_rows_and_reads_few_batches(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(upserts, "COMPACT_EVERY", 3)
    table, want = str(tmp_path / "table"), {}
    for batch in [0, 1, 2, 2, 3, 4, 5, 5, 6, 7]:
        rows = [(key, 100 * batch + key) for key in (batch, batch + 1)]
        want.update(rows)
        upserts.upsert_batch(spark.createDataFrame(rows, "key int, value int").coalesce(1), table, batch, ["key"])
    current = upserts.read_current(spark, table, ["key"])
    assert dict(map(tuple, current.collect())) == want
    folders = {name.rsplit("/", 2)[1] for name in current.inputFiles()}
    assert folders == {"batch_id=6", "batch_id=7", "upto=5"}
    # A compaction that was cut short is passed over.
    (tmp_path / "table_compacted/upto=5/_SUCCESS").rename(tmp_path / "lost")
    assert dict(map(tuple, upserts.read_current(spark, table, ["key"]).collect())) == want


def test_incremental_enrichment_takes_late_posts(spark):
    src = data_dir("sf0.001")
    lines = spark.read.parquet(tables.table_path(src, "pos_lines"))
    posts = spark.read.parquet(tables.table_path(src, "social_posts"))
    lexicon = tables.read_lexicon(spark, tables.table_path(src, "lexicon"))
    lines_in = tempfile.mkdtemp(prefix="lines-in-")
    posts_in = tempfile.mkdtemp(prefix="posts-in-")
    state = tempfile.mkdtemp(prefix="enrich-state-")
    line_chunks = staged(spark, lines, "loaded_at", 2)
    post_chunks = staged(spark, posts, "fetched_at", 2)
    # Lines first, posts of those days later: earlier lines must be rewritten.
    feed(lines_in, line_chunks, 2)
    enrich_incremental.run(spark, lines_in, posts_in, lexicon, state)
    feed(posts_in, post_chunks, 1)
    enrich_incremental.run(spark, lines_in, posts_in, lexicon, state)
    feed(posts_in, post_chunks, 2)
    enrich_incremental.run(spark, lines_in, posts_in, lexicon, state)
    enrich_incremental.run(spark, lines_in, posts_in, lexicon, state)
    # The folders that the chunks came in add a column of their own.
    got = enrich_incremental.read_enriched(spark, state).drop("part")
    want = enriched(spark, src)
    assert got.columns == want.columns
    assert_same_rows(got.collect(), want.collect(), label="etl_enrich_incremental")


LINE = "ticket_id bigint, line_no int, date string, actual_selling_price decimal(12,2), quantity_sold bigint, till string"
POST = "post_id bigint, date string, post_text string"


def test_incremental_enrichment_keeps_extra_columns_and_splits_large_days(spark, tmp_path):
    lexicon = tables.read_lexicon(spark, tables.table_path(data_dir("odd"), "lexicon"))
    inbox, posts_in, state = (str(tmp_path / name) for name in ("lines", "posts", "state"))
    one_day = spark.range(20_000).selectExpr(
        "id AS ticket_id", "1 AS line_no", "'2024-03-01' AS date", "CAST(2.5 AS decimal(12,2)) AS actual_selling_price",
        "2L AS quantity_sold", "sha2(CAST(id AS string), 256) AS till",
    )
    one_day.repartition(4).write.parquet(inbox)
    spark.createDataFrame([(1, "n/a", "bueno")], POST).write.parquet(posts_in)
    sizes = {"spark.sql.adaptive.advisoryPartitionSizeInBytes": "200k", "spark.sql.files.maxPartitionBytes": "200k"}
    for key, value in sizes.items():
        spark.conf.set(key, value)
    try:
        enrich_incremental.run(spark, inbox, posts_in, lexicon, state)
    finally:
        for key in sizes:
            spark.conf.unset(key)
    files = list((tmp_path / "state/enriched/date=2024-03-01").rglob("*.parquet"))
    assert len(files) > 1
    got = enrich_incremental.read_enriched(spark, state)
    assert got.columns == [*one_day.columns, "sales", "sentiment", "num_posts"]
    assert got.distinct().count() == got.count() == 20_000
    # A later post changes the lines already written.
    spark.createDataFrame([(2, "2024-03-01", None)], POST).union(
        spark.createDataFrame([(3, "2024-03-01", "x")], POST)).write.mode("append").parquet(posts_in)
    enrich_incremental.run(spark, inbox, posts_in, lexicon, state)
    assert [tuple(r) for r in enrich_incremental.read_enriched(spark, state).groupBy("num_posts").count().collect()] == [(1, 20_000)]


def test_incremental_enrichment_without_valid_dates_is_empty(spark, tmp_path):
    lexicon = tables.read_lexicon(spark, tables.table_path(data_dir("odd"), "lexicon"))
    inbox, posts_in, state = (str(tmp_path / name) for name in ("lines", "posts", "state"))
    assert enrich_incremental.read_enriched(spark, state).columns == [name for name, _ in tables.ENRICHED]
    spark.createDataFrame([(1, 1, "TBD", None, 3, "a")], LINE).write.parquet(inbox)
    spark.createDataFrame([(1, None, "bueno")], POST).write.parquet(posts_in)
    enrich_incremental.run(spark, inbox, posts_in, lexicon, state)
    got = enrich_incremental.read_enriched(spark, state)
    assert "till" in got.columns and got.count() == 0


def test_batches_are_stored_without_holding_them_in_memory(spark, small_dir, tmp_path, monkeypatch):
    lines, posts, lexicon = tables.read_folder(spark, small_dir)
    batch = lines.select(F.struct("*").alias("line")).unionByName(posts.select(F.struct("*").alias("post")), True)
    held = []
    monkeypatch.setattr(type(batch), "persist", lambda self, *level: held.append(1) or self)
    enrich_incremental.store_batch(batch, 0, lexicon, str(tmp_path))
    assert not held and spark.read.parquet(str(tmp_path / "lines")).count() > 0
