"""Range-partitioned positions and exact quantiles against NumPy."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from sales_signals.operators import ranking


def test_exact_quantiles_match_numpy_across_many_partitions(spark):
    rng = np.random.default_rng(7)
    groups = {"a": rng.integers(0, 50, 3000), "b": rng.normal(size=7), "c": np.array([4.0]),
              "d": np.repeat([1.0, 2.0], [1, 999])}
    rows = [(g, float(v)) for g, vals in groups.items() for v in vals]
    df = spark.createDataFrame(rows, "g string, v double").repartition(9)
    probs = [0.0, 0.25, 0.5, 0.75, 1.0]
    got = {r["g"]: r["_q"] for r in ranking.group_quantiles(df, "g", "v", probs).collect()}
    for g, vals in groups.items():
        assert got[g] == pytest.approx(list(np.quantile(vals.astype(float), probs)), rel=1e-12, abs=1e-12)


def test_positions_number_each_key_from_one(spark):
    df = spark.createDataFrame([("x", str(i)) for i in range(500)] + [("y", "b"), ("y", "a")], "k string, v string")
    out = ranking.positions(df.repartition(5), ["k"], "v").collect()
    pos = {(r["k"], r["v"]): r["position"] for r in out}
    assert pos[("y", "a")] == 1 and pos[("y", "b")] == 2
    xs = sorted(str(i) for i in range(500))
    assert all(pos[("x", v)] == i + 1 for i, v in enumerate(xs))


@pytest.mark.parametrize("reuse", ["true", "false"])
def test_quantiles_of_many_values_do_not_depend_on_exchange_reuse(spark, reuse):
    spark.conf.set("spark.sql.exchange.reuse", reuse)
    try:
        values = spark.range(1_500_001).select(F.lit("a").alias("g"), F.col("id").cast("double").alias("v"))
        (row,) = ranking.group_quantiles(values, "g", "v").collect()
    finally:
        spark.conf.unset("spark.sql.exchange.reuse")
    assert row["_q"] == [375_000.0, 750_000.0, 1_125_000.0]


def test_selected_quantiles_match_numpy(spark):
    rng = np.random.default_rng(3)
    groups = {"a": rng.integers(0, 5, 30_000), "b": rng.normal(size=20_000) * 1e6, "c": np.array([4.0]),
              "d": np.array([1.0, 2.0]), "e": np.repeat([1.0, 2.0], [2_500, 7_501]), "f": np.arange(50_001) + 7e12}
    rows = [(g, float(v), 0) for g, values in groups.items() for v in values]
    table = spark.createDataFrame(rows + [("g", None, 0), (None, 1.0, 0)], "i string, n double, lo int").repartition(7)
    got = {r["i"]: r["_q"] for r in ranking.group_quantiles(table, "i", "n").collect()}
    assert got == {g: pytest.approx(list(np.quantile(v.astype(float), [0.25, 0.5, 0.75])), rel=1e-12) for g, v in groups.items()}

    wide = table.where("i is not null").select(*[F.when(F.col("i") == g, F.col("n")).alias(g) for g in [*groups, "g"]])
    assert {r["column_name"]: r["_q"] for r in ranking.column_quantiles(wide, wide.columns).collect()} == got


def test_brackets_that_miss_are_widened(spark, monkeypatch):
    monkeypatch.setattr(ranking, "_brackets", lambda x, probs: F.struct(
        F.count(x).alias("n"), F.min(x).alias("min"), F.max(x).alias("max"), F.array(*[F.min(x)] * 6).alias("near")))
    (row,) = ranking.group_quantiles(spark.range(101).select(F.lit("a").alias("g"), "id"), "g", "id").collect()
    assert row["_q"] == [25.0, 50.0, 75.0]
