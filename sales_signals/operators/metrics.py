"""Headline figures, grouped totals and rankings over the enriched table.

Every grouped operator leaves out rows whose key is null, sums skip nulls
and an empty sum is 0. Group-level rankings run an unpartitioned window
only over rows already reduced to one per group.
"""

from __future__ import annotations

from functools import reduce
from multiprocessing.pool import ThreadPool

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from ..session import checkpointed
from . import ranking

MONEY = "decimal(38,2)"

# The comparison dimensions of the dashboard, in display order.
DIMENSIONS = ["meal_type", "restaurant_type", "has_promotion", "weather_condition"]


def money_sum(c: str | Column) -> Column:
    """Exact decimal sum, 0 when nothing is added."""
    c = F.col(c) if isinstance(c, str) else c
    return F.coalesce(F.sum(c), F.lit(0)).cast(MONEY)


def count_sum(c: str | Column) -> Column:
    """Integer sum, 0 when nothing is added."""
    c = F.col(c) if isinstance(c, str) else c
    return F.coalesce(F.sum(c), F.lit(0)).cast("bigint")


def _kpi_columns() -> list[Column]:
    return [
        money_sum("sales").alias("total_sales"),
        count_sum("quantity_sold").alias("total_quantity"),
        F.avg("sentiment").alias("avg_sentiment"),
        F.count_distinct("menu_item_name").alias("unique_items"),
    ]


def kpis(df: DataFrame) -> DataFrame:
    """Total revenue, total units, row-weighted mean sentiment and the
    number of distinct item names, over all rows."""
    return df.agg(*_kpi_columns())


def kpis_with_count(df: DataFrame) -> DataFrame:
    """``kpis`` preceded by the row count."""
    return df.agg(F.count(F.lit(1)).alias("row_count"), *_kpi_columns())


def kpis_by(df: DataFrame, key: str = "restaurant_id") -> DataFrame:
    """The KPI row for every non-null value of ``key`` at once."""
    return df.where(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias("row_count"), *_kpi_columns())


def kpis_by_month_and_type(df: DataFrame) -> DataFrame:
    """The KPI row of every calendar month and restaurant type with rows."""
    month = F.trunc("date", "month").alias("month")
    return df.where(F.col("restaurant_type").isNotNull()).groupBy(month, "restaurant_type").agg(*_kpi_columns())


def like_for_like_growth(df: DataFrame) -> DataFrame:
    """Revenue per month and restaurant type against a year earlier, for
    outlets with rows in both months; the revenue of outlets that ``opened``
    or ``closed`` in between stands apart.

    Rows are reduced to outlet months first, so only those are joined.
    """
    keys = ["month", "restaurant_type", "restaurant_id"]
    monthly = df.dropna(subset=keys[1:]).groupBy(F.trunc("date", "month").alias("month"), *keys[1:]).agg(
        money_sum("sales").alias("now")
    )
    year_ago = monthly.select(F.add_months("month", 12).alias("month"), *keys[1:], F.col("now").alias("before"))
    both = monthly.join(year_ago, keys, "full")
    stayed = F.col("now").isNotNull() & F.col("before").isNotNull()
    figures = both.groupBy("month", "restaurant_type").agg(
        F.count_if(stayed).alias("outlets"),
        money_sum(F.when(stayed, F.col("now"))).alias("sales"),
        money_sum(F.when(stayed, F.col("before"))).alias("sales_before"),
        money_sum(F.when(F.col("before").isNull(), F.col("now"))).alias("opened"),
        money_sum(F.when(F.col("now").isNull(), F.col("before"))).alias("closed"),
        (F.count("now") * F.count("before") > 0).alias("_compared"),
    )
    growth = F.when(F.col("sales_before") > 0, F.col("sales").cast("double") / F.col("sales_before").cast("double") - 1)
    return figures.where("_compared").select(
        "month", "restaurant_type", "outlets", "sales", "sales_before", growth.alias("growth"), "opened", "closed"
    )


def kpis_approx(df: DataFrame, rsd: float = 0.01) -> DataFrame:
    """KPIs with a HyperLogLog++ distinct item count (relative standard
    deviation ``rsd``), whose memory does not grow with the item count."""
    return df.agg(
        money_sum("sales").alias("total_sales"),
        count_sum("quantity_sold").alias("total_quantity"),
        F.avg("sentiment").alias("avg_sentiment"),
        F.approx_count_distinct("menu_item_name", rsd).cast("bigint").alias("unique_items_approx"),
    )


def daily_totals(df: DataFrame, keys: tuple[str, ...] = ()) -> DataFrame:
    """Units and revenue per key and observed day; null keys left out."""
    cond = F.lit(True)
    for k in keys:
        cond = cond & F.col(k).isNotNull()
    return df.where(cond).groupBy(*keys, "date").agg(
        count_sum("quantity_sold").alias("quantity"),
        money_sum("sales").alias("revenue"),
    )


def daily_panel(df: DataFrame) -> DataFrame:
    """Daily units, revenue and mean sentiment on one row per day, in one
    aggregate rather than three aligned series.

    All lines of a day carry the day's sentiment, so it is taken as it is: an
    average would differ in its last digit from day to day and make constant
    sentiment look varied.
    """
    return df.groupBy("date").agg(
        count_sum("quantity_sold").alias("quantity"),
        money_sum("sales").alias("revenue"),
        F.max("sentiment").alias("sentiment"),
    )


def daily_trend_stats(df: DataFrame) -> DataFrame:
    """Mean and sample std of daily units, and the best and worst day
    (ties to the earliest date); observed days only."""
    daily = df.groupBy("date").agg(count_sum("quantity_sold").alias("q"))
    peak = F.min_by(F.struct("date", "q"), F.struct(F.negative("q"), F.col("date")))
    trough = F.min_by(F.struct("date", "q"), F.struct(F.col("q"), F.col("date")))
    return daily.agg(
        F.avg("q").alias("mean"),
        F.stddev_samp("q").alias("std"),
        peak.alias("peak"),
        trough.alias("trough"),
    ).select(
        "mean",
        "std",
        F.col("peak.date").alias("peak_date"),
        F.col("peak.q").alias("peak"),
        F.col("trough.date").alias("trough_date"),
        F.col("trough.q").alias("trough"),
    )


def _ranked(df: DataFrame, *order: Column, name: str = "rank") -> DataFrame:
    return df.withColumn(name, F.row_number().over(Window.orderBy(*order)))


def type_stats(df: DataFrame, by: str = "restaurant_type") -> DataFrame:
    """Mean, sample std and count of units and total revenue per type;
    mean and std rounded to two places half to even."""
    return df.where(F.col(by).isNotNull()).groupBy(by).agg(
        F.bround(F.avg("quantity_sold"), 2).alias("mean"),
        F.bround(F.stddev_samp("quantity_sold"), 2).alias("std"),
        F.count("quantity_sold").alias("count"),
        money_sum("sales").alias("sales"),
    )


def type_totals(df: DataFrame, by: str = "restaurant_type") -> DataFrame:
    """Revenue and units per type, ranked by revenue (ties by name)."""
    totals = df.where(F.col(by).isNotNull()).groupBy(by).agg(
        money_sum("sales").alias("sales"),
        count_sum("quantity_sold").alias("quantity"),
    )
    return _ranked(totals, F.desc("sales"), F.asc(by))


def type_revenue_gap(totals: DataFrame, by: str = "restaurant_type") -> DataFrame:
    """Best and worst type by revenue and their gap; ties to the type
    first in ascending order."""
    row = F.struct(F.col(by).alias("t"), F.col("sales").alias("s"))
    best = F.min_by(row, F.struct(F.negative("sales"), F.col(by)))
    worst = F.min_by(row, F.struct(F.col("sales"), F.col(by)))
    return totals.agg(best.alias("b"), worst.alias("w")).select(
        F.col("b.t").alias("best_type"),
        F.col("b.s").alias("best_sales"),
        F.col("w.t").alias("worst_type"),
        F.col("w.s").alias("worst_sales"),
        (F.col("b.s") - F.col("w.s")).cast(MONEY).alias("gap"),
    )


def meal_share(df: DataFrame, by: str = "meal_type") -> DataFrame:
    """Revenue per meal type and its share of the returned total."""
    totals = df.where(F.col(by).isNotNull()).groupBy(by).agg(money_sum("sales").alias("sales"))
    # The total is a decimal, so amounts that cancel out give exactly zero.
    grand = F.sum("sales").over(Window.partitionBy())
    shared = totals.withColumn("share", F.when(grand != 0, F.col("sales").cast("double") / grand.cast("double")))
    return _ranked(shared, F.desc("sales"), F.asc(by))


def promotion_impact(df: DataFrame, flag: str = "has_promotion") -> DataFrame:
    """Revenue and units with and without promotion, labelled."""
    return df.where(F.col(flag).isNotNull()).groupBy(flag).agg(
        money_sum("sales").alias("sales"),
        count_sum("quantity_sold").alias("quantity"),
    ).select(
        flag,
        F.when(F.col(flag) == 1, "with promotion").when(F.col(flag) == 0, "without promotion").alias("promotion"),
        "sales",
        "quantity",
    )


def ranked_revenue(df: DataFrame, by: str) -> DataFrame:
    """Revenue per value of ``by``, ranked descending, ties by value."""
    totals = df.where(F.col(by).isNotNull()).groupBy(by).agg(money_sum("sales").alias("sales"))
    return _ranked(totals, F.desc("sales"), F.asc(by))


def weather_sales(df: DataFrame) -> DataFrame:
    return ranked_revenue(df, "weather_condition")


def dimension_moments(df: DataFrame, dims: list[str], measure: str) -> DataFrame:
    """``(dimension, value, _n, _mean, _m2, _total)`` of ``measure`` per
    non-null value of each dimension, the value as text; ``_m2`` is the sum
    of squared deviations from the mean.

    One scan reduces the rows to the combinations of all dimensions. Only
    those are fanned out to one row per dimension and combined.
    """
    x = F.col(measure).cast("double")
    cells = df.groupBy(*dims).agg(
        F.count(measure).alias("_n"),
        F.avg(x).alias("_mean"),
        (F.var_pop(x) * F.count(measure)).alias("_m2"),
        F.min(x).alias("_lo"),
        F.max(x).alias("_hi"),
        money_sum(measure).alias("_total"),
    )
    pairs = F.array(*[F.struct(F.lit(d).alias("dimension"), F.col(d).cast("string").alias("value")) for d in dims])
    stacked = cells.select(F.explode(pairs).alias("_d"), "*").select(
        "_d.dimension", "_d.value", "_n", "_mean", "_m2", "_lo", "_hi", "_total"
    ).where(F.col("value").isNotNull())
    group = Window.partitionBy("dimension", "value")
    centre = F.sum(F.col("_n") * F.col("_mean")).over(group) / F.nullif(F.sum("_n").over(group), F.lit(0))
    squares = F.sum(F.col("_m2") + F.col("_n") * F.pow(F.col("_mean") - F.col("_centre"), 2))
    constant = F.min("_lo") == F.max("_hi")  # free of rounding, so its spread is exactly zero
    return stacked.withColumn("_centre", centre).groupBy("dimension", "value").agg(
        F.sum("_n").alias("_n"),
        F.when(constant, F.min("_lo")).otherwise(F.max("_centre")).alias("_mean"),
        F.when(constant, F.lit(0.0)).otherwise(squares).alias("_m2"),
        money_sum("_total").alias("_total"),
    )


def group_stats(df: DataFrame, dims: list[str] | None = None, measure: str = "sales") -> DataFrame:
    """Mean, sample std, count and total of ``measure`` per value of each
    dimension, ranked by mean within the dimension (nulls last, ties by
    value)."""
    stats = dimension_moments(df, dims or DIMENSIONS, measure).select(
        "dimension", "value",
        F.col("_mean").alias("mean"),
        F.sqrt(F.col("_m2") / F.nullif(F.col("_n") - 1, F.lit(0))).alias("std"),
        F.col("_n").alias("count"),
        F.col("_total").alias("total"),
    )
    w = Window.partitionBy("dimension").orderBy(F.desc_nulls_last("mean"), F.asc("value"))
    return stats.withColumn("rank", F.row_number().over(w))


def sentiment_by_type(df: DataFrame, by: str = "restaurant_type") -> DataFrame:
    """Row-weighted mean sentiment and revenue per type, ranked by sentiment."""
    totals = df.where(F.col(by).isNotNull()).groupBy(by).agg(
        F.avg("sentiment").alias("sentiment"),
        money_sum("sales").alias("sales"),
    )
    return _ranked(totals, F.desc_nulls_last("sentiment"), F.asc(by))


def top_items(df: DataFrame, k: int = 10, by: str = "menu_item_name") -> DataFrame:
    """The ``k`` items with the most units; ties by name in code point order."""
    totals = df.where(F.col(by).isNotNull()).groupBy(by).agg(count_sum("quantity_sold").alias("quantity"))
    top = totals.orderBy(F.desc("quantity"), F.asc(by)).limit(k)
    return top.select(F.row_number().over(Window.orderBy(F.desc("quantity"), F.asc(by))).alias("rank"), by, "quantity")


def type_ranking(df: DataFrame, by: str = "restaurant_type") -> DataFrame:
    """Types ranked by mean units per line, best and worst flagged."""
    stats = df.where(F.col(by).isNotNull()).groupBy(by).agg(
        F.avg("quantity_sold").alias("mean"),
        F.stddev_samp("quantity_sold").alias("std"),
    )
    ranked = _ranked(stats, F.desc_nulls_last("mean"), F.asc(by))
    last = F.max("rank").over(Window.partitionBy())
    return ranked.select(
        "rank", by, "mean", "std",
        (F.col("rank") == 1).alias("is_best"),
        (F.col("rank") == last).alias("is_worst"),
    )


def boxes(df: DataFrame, by: str, measure: str) -> DataFrame:
    """The box of ``measure`` per value of ``by``: row count ``n``, exact
    quartiles, whiskers at the furthest values within 1.5 IQR of the box and
    the number of outliers beyond them.

    Rows are only ever read and counted; the quartiles are selected without
    sorting a group. Rows where either column is null are left out. For whole
    numbers and money the limits are exact, so a value equal to one is inside.
    """
    pairs = df.select(by, F.col(measure).cast("double").alias("_x")).dropna()
    exact = "double" if df.schema[measure].dataType.typeName() in ("double", "float") else "decimal(30,6)"
    q1, q3 = F.col("_q")[0], F.col("_q")[2]
    reach = (q3.cast(exact) - q1.cast(exact)) * F.lit(3) / F.lit(2)
    fences = checkpointed(ranking.group_quantiles(pairs, by, "_x").select(
        by, "_q", (q1.cast(exact) - reach).cast("double").alias("_lo"), (q3.cast(exact) + reach).cast("double").alias("_hi")
    ))
    inside = F.col("_x").between(F.col("_lo"), F.col("_hi"))
    whiskers = pairs.join(fences, by).groupBy(by).agg(
        F.count(F.lit(1)).alias("n"),
        F.min(F.when(inside, F.col("_x"))).alias("whisker_low"),
        F.max(F.when(inside, F.col("_x"))).alias("whisker_high"),
        F.count_if(~inside).alias("outliers"),
    ).join(fences.select(by, "_q"), by)
    return whiskers.select(
        by, "n", q1.alias("q1"), F.col("_q")[1].alias("median"), q3.alias("q3"), "whisker_low", "whisker_high", "outliers"
    )


def box_stats(df: DataFrame, by: str = "restaurant_type", measure: str = "quantity_sold") -> DataFrame:
    """``boxes`` with the mean over all groups beside each."""
    known = df.where(F.col(by).isNotNull())
    overall = known.agg(F.avg(F.col(measure).cast("double")).alias("global_mean"))
    return boxes(known, by, measure).drop("n").join(F.broadcast(overall))  # one row


def boxes_by_dimension(df: DataFrame, dims: list[str] | None = None, measure: str = "sales") -> DataFrame:
    """``(dimension, value, ...)``: the boxes of ``measure`` per value of each
    dimension. Every dimension reads two columns of its own, side by side with
    the others."""

    def box(dim: str) -> DataFrame:
        found = boxes(df, dim, measure)
        return found.select(F.lit(dim).alias("dimension"), F.col(dim).cast("string").alias("value"), *found.columns[1:])

    dims = dims or DIMENSIONS
    with ThreadPool(len(dims)) as pool:
        return reduce(DataFrame.unionByName, pool.map(box, dims))


def box_stats_approx(df: DataFrame, by: str = "restaurant_id", measure: str = "sales",
                     accuracy: int = 1000) -> DataFrame:
    """Exact row count and approximate quartiles of ``measure`` per group.

    ``percentile_approx`` keeps a bounded quantile summary per group (rank
    error about n / ``accuracy``; 1000 gives 0.001 n, well inside a 0.01
    quantile tolerance), so memory does not grow with group size.
    """
    rows = df.where(F.col(by).isNotNull() & F.col(measure).isNotNull())
    q = F.percentile_approx(F.col(measure).cast("double"), [0.25, 0.5, 0.75], accuracy)
    return rows.groupBy(by).agg(F.count(F.lit(1)).alias("n"), q.alias("_q")).select(
        by, "n", F.col("_q")[0].alias("q1"), F.col("_q")[1].alias("median"), F.col("_q")[2].alias("q3")
    )
