"""Closed-form statistics as lazy column expressions.

p-values need the regularised incomplete beta function I(x; a, b). Spark
bundles Apache Commons Math, whose ``Beta.regularizedBeta`` is called through
``reflect``, so the tests stay lazy, distributed and inside the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def regularized_beta(x: Column, a: Column, b: Column) -> Column:
    """I(x; a, b); null when any argument is null."""
    call = F.reflect(
        F.lit("org.apache.commons.math3.special.Beta"),
        F.lit("regularizedBeta"),
        x.cast("double"),
        a.cast("double"),
        b.cast("double"),
    )
    return F.when(x.isNotNull() & a.isNotNull() & b.isNotNull(), call.cast("double"))


def pearson_from_moments(n: Column, cov_pop: Column, var_x_pop: Column, var_y_pop: Column) -> Column:
    """Pearson r from population moments; null for n < 2 or a constant side."""
    defined = (n >= 2) & (var_x_pop > 0) & (var_y_pop > 0)
    return F.when(defined, cov_pop / F.sqrt(var_x_pop * var_y_pop))


def pearson_p_value(r: Column, n: Column) -> Column:
    """Two-sided p of the t test of r = 0 with n - 2 degrees of freedom:
    I(1 - r^2; (n - 2) / 2, 1 / 2); 1 when n = 2; null when r is null."""
    x = F.greatest(F.lit(0.0), F.least(F.lit(1.0), 1 - r * r))
    return F.when(r.isNull(), F.lit(None).cast("double")).when(n == 2, F.lit(1.0)).otherwise(
        regularized_beta(x, (n - 2) / 2.0, F.lit(0.5))
    )


def f_upper_tail(f: Column, d1: Column, d2: Column) -> Column:
    """Upper tail of the F(d1, d2) distribution at f."""
    x = d2 / (d2 + d1 * f)
    return regularized_beta(x, d2 / 2.0, d1 / 2.0)


def strength_label(r: Column) -> Column:
    """Strength of a correlation by |r|, strict thresholds 0.7 / 0.5 / 0.3 / 0.1."""
    a = F.abs(r)
    return (
        F.when(r.isNull(), F.lit(None).cast("string"))
        .when(a > 0.7, "very strong")
        .when(a > 0.5, "strong")
        .when(a > 0.3, "moderate")
        .when(a > 0.1, "weak")
        .otherwise("very weak")
    )


def direction_label(r: Column) -> Column:
    """'positive' when r > 0, else 'negative'; null when r is null."""
    return F.when(r.isNull(), F.lit(None).cast("string")).when(r > 0, "positive").otherwise("negative")
