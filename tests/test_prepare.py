"""Cleaning, revenue, the enrichment join, validation and line merging."""

from __future__ import annotations

import datetime as dt
import logging
import os
import tempfile
from decimal import Decimal

from pyspark.sql import functions as F

from sales_signals.operators import prepare
from sales_signals.plans import etl
from sales_signals.sources import sinks, tables

LEXICON = [("bueno", "es", "word", 0.8, None), ("malo", "es", "word", -0.6, None),
           ("muy", "es", "intensifier", None, 1.5), ("no", "es", "negation", None, None)]
LEX_SCHEMA = "term string, lang string, kind string, polarity double, intensity double"


def lexicon(spark):
    return spark.createDataFrame(LEXICON, LEX_SCHEMA)


def test_revenue_and_sentiment_columns(spark):
    sales = spark.createDataFrame(
        [("2024-01-01", Decimal("10.00"), 5, 1, "sunny"), ("2024-01-01", Decimal("12.00"), 3, 0, "sunny")],
        "date string, actual_selling_price decimal(12,2), quantity_sold bigint, has_promotion int, weather_condition string",
    )
    posts = spark.createDataFrame([("2024-01-01", "muy bueno"), ("2024-01-01", "malo")], "date string, post_text string")
    out = prepare.enrich(tables.conform(sales, tables.POS_LINES), posts, lexicon(spark))
    rows = sorted(out.collect(), key=lambda r: r["sales"])
    assert [r["sales"] for r in rows] == [Decimal("36.00"), Decimal("50.00")]
    assert {"sentiment", "num_posts"} <= set(out.columns)
    assert rows[0]["num_posts"] == 2
    assert abs(rows[0]["sentiment"] - (1.0 - 0.6) / 2) < 1e-12


def test_date_rule(spark):
    texts = ["2024-01-05", "1/5/2024", "01/05/2024", " 2024-01-05 ", "2024-01-05 13:45:00", "2024-02-30",
             "junk", None, "", "31/12/2024", "2024-01-05 25:00:00", "0000-00-00", "2024-1-5"]
    df = spark.createDataFrame([(t,) for t in texts], "date string")
    got = [r["date"] for r in prepare.clean_dates(df).collect()]
    assert got == [dt.date(2024, 1, 5)] * 5


def test_daily_sentiment_null_text_counts_zero_but_not_posts(spark):
    # One post scoring 0.8 and one with null text on the same day.
    posts = spark.createDataFrame([("2024-01-05", "bueno"), ("2024-01-05", None)], "date string, post_text string")
    daily = prepare.valid_posts(posts, lexicon(spark))
    from sales_signals.operators.sentiment import daily_sentiment

    row = daily_sentiment(daily).collect()[0]
    assert abs(row["sentiment"] - 0.4) < 1e-12 and row["num_posts"] == 1


def test_days_without_posts_and_posts_without_sales(spark):
    sales = spark.createDataFrame([("2024-01-02", Decimal("1.00"), 1)],
                                  "date string, actual_selling_price decimal(12,2), quantity_sold bigint")
    posts = spark.createDataFrame([("2024-01-03", "bueno")], "date string, post_text string")
    rows = prepare.enrich(sales, posts, lexicon(spark)).collect()
    assert len(rows) == 1 and rows[0]["sentiment"] == 0.0 and rows[0]["num_posts"] == 0


def test_enrich_plan_broadcasts_days_and_runs_no_python(spark, small_dir):
    sales, posts, lex = tables.read_folder(spark, small_dir)
    plan = prepare.enrich(sales, posts, lex)._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in plan or "BroadcastExchange" in plan
    assert "Python" not in plan and "ArrowEval" not in plan


def test_enrich_keeps_every_valid_line_and_ignores_partitioning(spark, small_dir):
    sales, posts, lex = tables.read_folder(spark, small_dir)
    valid = prepare.clean_dates(sales).count()
    a = prepare.enrich(sales, posts, lex)
    b = prepare.enrich(sales.repartition(7), posts.repartition(3), lex)
    assert a.count() == valid
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_validate_counts_nan_and_null(spark, caplog):
    df = spark.createDataFrame([(1.0,), (float("nan"),), (None,)], "a double")
    row = prepare.validate(df).collect()[0]
    assert row["null_cells"] == 2 and row["ok"] is False
    with caplog.at_level(logging.WARNING):
        prepare.warn_on_nulls(row["null_cells"])
    assert any("null cells" in r.message for r in caplog.records)


def test_validate_clean_table_logs_no_warning(spark, caplog):
    df = spark.createDataFrame([(1,), (2,)], "a int")
    row = prepare.validate(df).collect()[0]
    assert row["null_cells"] == 0 and row["ok"] is True
    with caplog.at_level(logging.WARNING):
        prepare.warn_on_nulls(row["null_cells"])
    assert not [r for r in caplog.records if r.levelno >= logging.WARNING]


def test_latest_lines_laws(spark, odd_dir):
    lines = tables.read_pos_lines(spark, tables.table_path(odd_dir, "pos_lines"))
    once = prepare.latest_lines(lines)
    twice = prepare.merge_lines(once, lines.sample(0.3, seed=1))
    assert once.count() <= lines.count()
    assert once.count() == lines.select("ticket_id", "line_no").distinct().count()
    assert once.exceptAll(twice).count() == 0 and twice.exceptAll(once).count() == 0
    latest = lines.groupBy("ticket_id", "line_no").agg(F.max("loaded_at").alias("m"))
    assert once.join(latest, ["ticket_id", "line_no"]).where(F.col("loaded_at") != F.col("m")).count() == 0


def test_csv_round_trip_with_quotes_and_na(spark):
    folder = tempfile.mkdtemp(prefix="csv-")
    path = os.path.join(folder, "posts.csv")
    with open(path, "w", encoding="utf-8") as fh:
        fh.write('post_id,date,post_text\n1,2024-01-05,"say ""hi"", ok"\n2,NA,plain\n')
    df = tables.read_table(spark, path, tables.SOCIAL_POSTS, fmt="csv")
    rows = sorted(df.collect(), key=lambda r: r["post_id"])
    assert rows[0]["post_text"] == 'say "hi", ok' and rows[1]["date"] is None
    out = os.path.join(folder, "out")
    sinks.write_table(df, out, fmt="csv")
    back = tables.read_table(spark, out, tables.SOCIAL_POSTS, fmt="csv")
    assert sorted(back.collect()) == sorted(df.collect())


def test_etl_writes_and_reads_back_csv(spark, small_dir):
    from sales_signals.plans import etl

    out = os.path.join(tempfile.mkdtemp(prefix="etl-csv-"), "enriched")
    paths = [tables.table_path(small_dir, n) for n in ("pos_lines", "social_posts", "lexicon")]
    back = etl.run_etl(spark, *paths, out, out_fmt="csv")
    parquet = etl.run_etl(spark, *paths, out + "-parquet")
    assert back.schema == parquet.schema
    assert back.exceptAll(parquet).count() == 0 and parquet.exceptAll(back).count() == 0


def test_etl_writes_lines_in_the_order_of_the_export(spark, small_dir, tmp_path):
    lines = spark.read.parquet(f"{small_dir}/pos_lines.parquet").orderBy("ticket_id", "line_no", "loaded_at").coalesce(1)
    lines.write.parquet(str(tmp_path / "lines"))
    out = etl.run_etl(spark, str(tmp_path / "lines"), f"{small_dir}/social_posts.parquet", f"{small_dir}/lexicon.parquet", str(tmp_path / "out"))
    tickets = [r.ticket_id for r in out.select("ticket_id").collect()]
    assert tickets and tickets == sorted(tickets)


def test_first_merge_reads_the_curated_lines_as_written(spark, small_dir, tmp_path, capsys):
    lines = spark.read.parquet(f"{small_dir}/pos_lines.parquet")
    curated = etl.merge_curated(lines, str(tmp_path / "curated"))
    curated.explain()
    assert "Aggregate" not in capsys.readouterr().out
    assert curated.count() == lines.select("ticket_id", "line_no").distinct().count()
    assert etl.merge_curated(lines, str(tmp_path / "curated")).count() == curated.count()
