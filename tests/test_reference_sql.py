"""Every job that has reference SQL returns the same rows as DuckDB does
over the same tables, on the small folder and on the folder with nulls,
repeated rows and repeated keys."""

from __future__ import annotations

import pytest

from sales_signals.plans import analysis, dashboard, deliveries, etl, reference_sql, series
from sales_signals.streaming import enrich_incremental, stream_daily

from .compare import assert_same_rows
from .conftest import data_dir, duck

MODULES = (etl, deliveries, analysis, dashboard, series, stream_daily, enrich_incremental)
# p-values in the SQL come from a truncated power series.
LOOSE = {"sentiment_correlation", "interpret_correlation", "anova_units_by_type",
         "anova_revenue_by_dimension", "correlation_by_restaurant"}


def job(name):
    for module in MODULES:
        fn = getattr(module, name, None)
        if callable(fn):
            return fn
    raise LookupError(name)


@pytest.mark.parametrize("scale", ["odd", "sf0.001"])
@pytest.mark.parametrize("name", reference_sql.available())
def test_matches_reference_sql(spark, name, scale):
    folder = data_dir(scale)
    result = job(name)(spark, folder)
    expected = duck(folder).execute(reference_sql.statement(name)).fetchall()
    tol = 1e-7 if name in LOOSE else 1e-9
    assert_same_rows(result.collect(), expected, rel=tol, abs_tol=tol, label=name)
