"""What late, repeated and corrected deliveries do to the figures."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.dates import parse_business_date
from .metrics import money_sum
from .prepare import add_revenue, clean_dates

LINE = ("ticket_id", "line_no")


def reconcile_revenue(lines: DataFrame) -> DataFrame:
    """Revenue per restaurant, split by what each delivered row is worth:
    ``undated`` rows, ``repeated`` copies of a row, versions ``superseded`` by
    a later one, and ``current`` lines. The four add up to ``exported``.

    Rows are dealt by ticket line once, for copies and for versions.
    """
    rows = add_revenue(lines).select(
        *LINE, "loaded_at", "restaurant_id", "sales", parse_business_date(F.col("date")).isNotNull().alias("dated")
    )
    version = rows.repartition(*LINE).groupBy(*LINE, "loaded_at", "dated", "restaurant_id", "sales").agg(
        F.count(F.lit(1)).alias("copies")
    )
    last = F.max(F.when(F.col("dated"), F.col("loaded_at"))).over(Window.partitionBy(*LINE))
    marked = version.withColumn("late", F.col("loaded_at") < last).where(F.col("restaurant_id").isNotNull())

    def revenue(rows_of_class: Column, copies: Column) -> Column:
        return money_sum(F.when(rows_of_class, F.col("sales") * copies.cast("decimal(20,0)")))

    dated, late, one = F.col("dated"), F.col("late"), F.lit(1)
    return marked.groupBy("restaurant_id").agg(
        revenue(F.lit(True), F.col("copies")).alias("exported"),
        revenue(~dated, F.col("copies")).alias("undated"),
        revenue(dated, F.col("copies") - 1).alias("repeated"),
        revenue(dated & late, one).alias("superseded"),
        revenue(dated & ~late, one).alias("current"),
    )


def arrival_delays(lines: DataFrame, posts: DataFrame) -> DataFrame:
    """``(delay_days, lines, posts)``: rows by the calendar days from their
    date to the day they were loaded or fetched; negative if loaded before."""

    def delays(rows: DataFrame, arrived: str, name: str, other: str) -> DataFrame:
        delay = F.datediff(F.col(arrived).cast("date"), F.col("date")).alias("delay_days")
        return clean_dates(rows).select(delay, F.lit(1).alias(name), F.lit(0).alias(other))

    both = delays(lines, "loaded_at", "lines", "posts").unionByName(delays(posts, "fetched_at", "posts", "lines"))
    return both.groupBy("delay_days").agg(
        F.sum("lines").cast("bigint").alias("lines"), F.sum("posts").cast("bigint").alias("posts")
    )


def revenue_as_reported(lines: DataFrame) -> DataFrame:
    """``(month, close, lines, revenue, revision)``: each month's revenue in
    the books of every month-end close since its first line.

    A version of a line enters the books in the month it was loaded and leaves
    them in the month its successor was. So the books change by sums of these
    entries, and only one row per month and close is ever accumulated.
    """
    dated = add_revenue(clean_dates(lines)).select(*LINE, "loaded_at", "date", "sales").repartition(*LINE)
    version = dated.groupBy(*LINE, "loaded_at").agg(F.first(F.struct("date", "sales")).alias("v"))
    version = version.withColumn("left_at", F.lead("loaded_at").over(Window.partitionBy(*LINE).orderBy("loaded_at")))

    def entry(at: Column, sign: int) -> Column:
        amount = (F.coalesce("v.sales", F.lit(0)) * sign).cast("decimal(38,2)")
        return F.struct(F.trunc(at, "month").alias("close"), F.lit(sign).alias("lines"), amount.alias("revenue"))

    entries = version.select(
        F.trunc("v.date", "month").alias("month"),
        F.explode(F.array(entry(F.col("loaded_at"), 1), entry(F.col("left_at"), -1))).alias("e"),
    )
    changes = entries.where("e.close IS NOT NULL").groupBy("month", "e.close").agg(
        F.sum("e.lines").alias("lines"), F.sum("e.revenue").alias("revenue")
    )
    # One row per month and close from here on.
    ends = changes.agg(F.min("close").alias("first"), F.max("close").alias("last"))
    closes = ends.select(F.sequence("first", "last", F.expr("INTERVAL 1 MONTH")).alias("closes"))
    every = changes.select("month").distinct().join(F.broadcast(closes)).select("month", F.explode("closes").alias("close"))
    so_far = Window.partitionBy("month").orderBy("close")
    books = (
        every.join(changes, ["month", "close"], "left")
        .withColumn("lines", F.coalesce(F.sum("lines").over(so_far), F.lit(0)).cast("bigint"))
        .withColumn("revenue", F.coalesce(F.sum("revenue").over(so_far), F.lit(0)).cast("decimal(38,2)"))
        .withColumn("known", F.max("lines").over(so_far) > 0)
        .where("known")
    )
    before = F.coalesce(F.lag("revenue").over(so_far), F.lit(0))
    return books.select("month", "close", "lines", "revenue", (F.col("revenue") - before).cast("decimal(38,2)").alias("revision"))
