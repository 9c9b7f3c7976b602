"""Sales and social-sentiment analytics on Spark.

The library cleans point-of-sale lines and social posts, scores each post's
sentiment from a lexicon, attaches each day's mean sentiment to that day's
sales lines and answers the batch and dashboard questions asked of that
enriched table: KPIs, rankings, seasonality, correlation and ANOVA tests and
ARIMA forecasts for many series at once.

Every operator is a ``DataFrame -> DataFrame`` function built from Spark's
own expressions, so Catalyst prunes columns, pushes filters to the scan and
plans partial aggregation; the only Python inside tasks is the per-series
ARIMA fit, which runs through ``applyInPandas``.
"""

__all__ = ["sources", "functions", "operators", "plans", "streaming"]
