"""Cleaning, derived columns and the enrichment join of the ETL."""

from __future__ import annotations

import logging

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from ..functions.dates import parse_business_date
from . import sentiment

log = logging.getLogger(__name__)

SALES_TYPE = "decimal(38,2)"


def clean_dates(df: DataFrame, date_col: str = "date") -> DataFrame:
    """Parse ``date_col`` by the business-day rule and drop rows where it is
    invalid; every other row stays, repeats included. Column order is kept."""
    cols = [parse_business_date(F.col(date_col)).alias(date_col) if c == date_col else F.col(f"`{c}`")
            for c in df.columns]
    return df.select(*cols).where(F.col(date_col).isNotNull())


def add_revenue(df: DataFrame, price_col: str = "actual_selling_price", qty_col: str = "quantity_sold",
                out_col: str = "sales") -> DataFrame:
    """Line revenue ``price * quantity`` as an exact decimal; null if either is null."""
    return df.withColumn(out_col, (F.col(price_col) * F.col(qty_col).cast("decimal(20,0)")).cast(SALES_TYPE))


def attach_sentiment(sales: DataFrame, daily: DataFrame, date_col: str = "date") -> DataFrame:
    """Left-join each day's sentiment and post count onto the sale lines.

    Days without posts get sentiment 0.0 and num_posts 0; post days without
    lines add nothing. The daily side has at most one row per calendar day
    of a four-digit year (under 3.7 million rows whatever the data volume),
    so it is broadcast and the sale lines are never shuffled.
    """
    day = daily.select(
        F.col(date_col).alias("_day"),
        F.col("sentiment").alias("_sentiment"),
        F.col("num_posts").alias("_num_posts"),
    )
    joined = sales.join(F.broadcast(day), sales[date_col] == day["_day"], "left")
    return joined.select(
        *[F.col(f"`{c}`") for c in sales.columns],
        F.coalesce(F.col("_sentiment"), F.lit(0.0)).alias("sentiment"),
        F.coalesce(F.col("_num_posts"), F.lit(0)).cast("bigint").alias("num_posts"),
    )


def valid_posts(posts: DataFrame, lexicon: DataFrame) -> DataFrame:
    """Posts with a valid date, each with its sentiment score."""
    return sentiment.score_posts(clean_dates(posts), lexicon)


def enrich(sales: DataFrame, posts: DataFrame, lexicon: DataFrame) -> DataFrame:
    """The enriched table: one row per sale line with a valid date, its
    revenue, and the day's mean post sentiment and post count."""
    lines = add_revenue(clean_dates(sales))
    daily = sentiment.daily_sentiment(valid_posts(posts, lexicon))
    return attach_sentiment(lines, daily)


def _null_counters(df: DataFrame) -> list[Column]:
    """One aggregate per column: its count of null cells, NaN counted as
    null in floating-point columns."""
    aggs = []
    for field in df.schema.fields:
        c = F.col(f"`{field.name}`")
        missing = c.isNull()
        if field.dataType.typeName() in ("double", "float"):
            missing = missing | F.isnan(c)
        aggs.append(F.count_if(missing).alias(field.name))
    return aggs


def null_cell_counts(df: DataFrame) -> DataFrame:
    """One row with one column per input column: its count of null cells."""
    return df.agg(*_null_counters(df))


def observe_nulls(df: DataFrame, seen: Observation) -> DataFrame:
    """``df`` unchanged; the action that runs it leaves the null cells of
    each column in ``seen``, without a pass of its own."""
    return df.observe(seen, *_null_counters(df))


def validate(df: DataFrame) -> DataFrame:
    """One row ``(null_cells, ok)`` over all cells of ``df``."""
    counts = null_cell_counts(df)
    total = F.lit(0).cast("bigint")
    for name in df.columns:
        total = total + F.col(f"`{name}`")
    return counts.select(total.alias("null_cells")).select("null_cells", (F.col("null_cells") == 0).alias("ok"))


def warn_on_nulls(null_cells: int) -> None:
    """Log a warning when the enriched table has null cells; never blocks."""
    if null_cells > 0:
        log.warning("enriched table has %d null cells", null_cells)
    else:
        log.info("enriched table has no null cells")


def latest_lines(lines: DataFrame, keys: tuple[str, ...] = ("ticket_id", "line_no"),
                 version_col: str = "loaded_at") -> DataFrame:
    """Current state of every sale line: the row with the greatest
    ``version_col`` per key. Rows equal in key and version are copies, so
    any one stands for them.

    Rows are dealt by key before they are aggregated: few keys repeat, so sorting
    whole input splits to collapse them earlier would only spill. A hot key
    never builds a large group, as its rows are read one by one.
    """
    others = [c for c in lines.columns if c not in keys]
    packed = F.struct(*[F.col(f"`{c}`") for c in others])
    reduced = lines.repartition(*keys).groupBy(*keys).agg(F.max_by(packed, F.col(version_col)).alias("_row"))
    return reduced.select(*[F.col(f"`{c}`") if c in keys else F.col(f"_row.`{c}`").alias(c) for c in lines.columns])


def merge_lines(current: DataFrame, updates: DataFrame,
                keys: tuple[str, ...] = ("ticket_id", "line_no"), version_col: str = "loaded_at") -> DataFrame:
    """Merge newly loaded lines into a curated lines table, the later
    ``version_col`` winning per key; re-applying rows already merged
    changes nothing."""
    return latest_lines(current.unionByName(updates), keys, version_col)
