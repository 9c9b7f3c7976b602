"""Correlation, least-squares and ANOVA tests as distributed aggregates.

Each test reduces its input to a few moments per group in one aggregate and
computes the statistic and its p-value from those moments, so no sample is
ever collected. Undefined statistics (too few points, a constant side, no
within-group spread) are null rather than NaN or an error.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from ..functions.stats import (
    direction_label,
    f_upper_tail,
    pearson_from_moments,
    pearson_p_value,
    strength_label,
)
from .metrics import DIMENSIONS, dimension_moments

MEASURES = ("quantity", "revenue")


def _measure_rows(df: DataFrame, measures, x: str) -> DataFrame:
    pairs = F.array(*[F.struct(F.lit(m).alias("measure"), F.col(m).cast("double").alias("_y")) for m in measures])
    cols = [c for c in df.columns if c not in measures and c != x]
    return df.select(*cols, F.col(x).cast("double").alias("_x"), F.explode(pairs).alias("_m")).select(
        *cols, "_m.measure", "_x", "_m._y"
    ).where(F.col("_x").isNotNull() & F.col("_y").isNotNull())


def _for_each(found: DataFrame, name: str, values: Sequence[str]) -> DataFrame:
    """``found`` with a row for each of ``values``, with nulls where it had none."""
    every = found.sparkSession.createDataFrame([(value,) for value in values], f"{name} string")
    return every.join(found, name, "left")


def _moments(rows: DataFrame, keys: list[str]) -> DataFrame:
    return rows.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n"),
        F.covar_pop("_x", "_y").alias("_cxy"),
        F.var_pop("_x").alias("_vx"),
        F.var_pop("_y").alias("_vy"),
        F.avg("_x").alias("_mx"),
        F.avg("_y").alias("_my"),
    )


def correlation(df: DataFrame, measures=MEASURES, x: str = "sentiment", keys: tuple[str, ...] = ()) -> DataFrame:
    """Pearson r of each measure with ``x`` and its two-sided p-value, per key.

    Rows lacking the measure or ``x`` are dropped. r and p are null when
    n < 2 or a side is constant; p is 1 when n = 2.
    """
    m = _moments(_measure_rows(df, measures, x), [*keys, "measure"])
    if not keys:
        m = _for_each(m, "measure", measures).withColumn("n", F.coalesce("n", F.lit(0)))
    r = pearson_from_moments(F.col("n"), F.col("_cxy"), F.col("_vx"), F.col("_vy"))
    return m.select(*keys, "measure", F.col("n").cast("bigint").alias("n"), r.alias("r")).withColumn(
        "p_value", pearson_p_value(F.col("r"), F.col("n"))
    )


def interpret_correlation(corr: DataFrame) -> DataFrame:
    """Strength, direction, significance, relevance and impact labels."""
    r, p = F.col("r"), F.col("p_value")
    significant = F.when(r.isNotNull(), p < 0.05)
    return corr.select(
        "measure", "r", "p_value",
        strength_label(r).alias("strength"),
        direction_label(r).alias("direction"),
        significant.alias("significant"),
        F.when(r.isNotNull(), significant & (F.abs(r) > 0.3)).alias("relevant"),
        F.when(r.isNotNull(), F.abs(r) > 0.5).alias("high_impact"),
    )


def trendline(df: DataFrame, measures=MEASURES, x: str = "sentiment") -> DataFrame:
    """Least-squares line ``measure = intercept + slope * x`` and its r2.

    Null when fewer than two points remain or ``x`` is constant; r2 is
    null when the measure is constant."""
    m = _for_each(_moments(_measure_rows(df, measures, x), ["measure"]), "measure", measures)
    ok = (F.col("n") >= 2) & (F.col("_vx") > 0)
    slope = F.when(ok, F.col("_cxy") / F.col("_vx"))
    r = pearson_from_moments(F.col("n"), F.col("_cxy"), F.col("_vx"), F.col("_vy"))
    return m.select(
        "measure",
        slope.alias("slope"),
        F.when(ok, F.col("_my") - slope * F.col("_mx")).alias("intercept"),
        F.when(ok & (F.col("_vy") > 0), r * r).alias("r2"),
    )


def _anova_from_groups(groups: DataFrame, keys: list[str]) -> DataFrame:
    """One-way ANOVA from per-group ``(n_i, mean_i, m2_i)`` rows."""
    w = Window.partitionBy(*keys)
    centred = groups.withColumn("_g", F.sum(F.col("_n") * F.col("_mean")).over(w) / F.sum("_n").over(w))
    total = centred.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("groups"),
        F.sum("_n").alias("n"),
        F.sum("_m2").alias("_ssw"),
        F.sum(F.col("_n") * F.pow(F.col("_mean") - F.col("_g"), 2)).alias("_ssb"),
    )
    ssb = F.col("_ssb")
    d1 = F.col("groups") - 1
    d2 = F.col("n") - F.col("groups")
    defined = (F.col("groups") >= 2) & (d2 >= 1) & (F.col("_ssw") > 0)
    f = F.when(defined, (ssb / d1) / (F.col("_ssw") / d2))
    total = total.select(
        *keys,
        F.col("groups").cast("bigint").alias("groups"),
        F.coalesce("n", F.lit(0)).cast("bigint").alias("n"),
        f.alias("f"),
    )
    p = F.when(F.col("f").isNotNull(), f_upper_tail(F.col("f"), F.col("groups") - 1, F.col("n") - F.col("groups")))
    return total.withColumn("p_value", p).withColumn("significant", F.col("p_value") < 0.05)


def _group_moments(rows: DataFrame, keys: list[str], group: str, y: str) -> DataFrame:
    return rows.groupBy(*keys, group).agg(
        F.count(F.lit(1)).alias("_n"),
        F.avg(y).alias("_mean"),
        (F.var_pop(y) * F.count(F.lit(1))).alias("_m2"),
    )


def anova(df: DataFrame, by: str = "restaurant_type", measure: str = "quantity_sold") -> DataFrame:
    """Equal-variance one-way ANOVA of ``measure`` across values of ``by``,
    over rows (not days); upper-tail p of F(k - 1, N - k)."""
    rows = df.where(F.col(by).isNotNull() & F.col(measure).isNotNull()).select(
        by, F.col(measure).cast("double").alias("_y")
    )
    return _anova_from_groups(_group_moments(rows, [], by, "_y"), [])


def anova_by_dimension(df: DataFrame, dims: list[str] | None = None, measure: str = "sales") -> DataFrame:
    """The ANOVA of ``measure`` for each dimension, in one scan."""
    dims = dims or DIMENSIONS
    groups = dimension_moments(df.where(F.col(measure).isNotNull()), dims, measure)
    tested = _for_each(_anova_from_groups(groups, ["dimension"]), "dimension", dims)
    return tested.withColumns({c: F.coalesce(c, F.lit(0)) for c in ("groups", "n")})


def correlation_summary(daily: DataFrame, x: str = "sentiment") -> DataFrame:
    """One row: day count, r of revenue and of units with ``x``, and the
    strength, direction and impact labels of the revenue r."""
    rows = daily.select(
        F.col("revenue").cast("double").alias("revenue"),
        F.col("quantity").cast("double").alias("quantity"),
        F.col(x).cast("double").alias("_x"),
    )
    agg = rows.agg(
        F.count(F.lit(1)).alias("n"),
        F.covar_pop("_x", "revenue").alias("_cr"),
        F.covar_pop("_x", "quantity").alias("_cq"),
        F.var_pop("_x").alias("_vx"),
        F.var_pop("revenue").alias("_vr"),
        F.var_pop("quantity").alias("_vq"),
    )
    r_rev = pearson_from_moments(F.col("n"), F.col("_cr"), F.col("_vx"), F.col("_vr"))
    r_qty = pearson_from_moments(F.col("n"), F.col("_cq"), F.col("_vx"), F.col("_vq"))
    out = agg.select(F.col("n").cast("bigint").alias("n"), r_rev.alias("r_revenue"), r_qty.alias("r_quantity"))
    r = F.col("r_revenue")
    return out.select(
        "n", "r_revenue", "r_quantity",
        strength_label(r).alias("strength"),
        direction_label(r).alias("direction"),
        F.when(r.isNotNull(), F.abs(r) > 0.5).alias("high_impact"),
    )
