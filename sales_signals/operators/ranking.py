"""Positions and exact quantiles without holding a group in one task.

Quantiles are selected: approximate ones bracket each, one pass counts what
lies below the brackets, and only the few values inside them are sorted.

Rows are range-partitioned by (keys, order), so a large group spreads over
many tasks. Each task numbers its own rows; a small table of per-partition
totals then gives every partition its offset within each group. The
partitioned rows are written once, so both steps see the same ranges. Exact
order statistics are found by locating the rows whose running count spans
the wanted positions, so no task ever holds all values of a group.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from ..session import checkpointed


#: Quartiles, and how finely approximate ones are told apart.
QUARTILES = (0.25, 0.5, 0.75)
ACCURACY = 2000


def running_counts(df: DataFrame, keys: list[str], order: str, weight: str, parts: int | None = None) -> DataFrame:
    """Adds ``_before``: the sum of ``weight`` over the rows of the same
    keys that sort before this row by ``order`` (ties need distinct
    ``order`` values, as after a reduction to distinct values)."""
    ranged = df.repartitionByRange(*([parts] if parts else []), *keys, order)
    ranged = checkpointed(ranged.withColumn("_pid", F.spark_partition_id()))
    earlier = Window.partitionBy("_pid", *keys).orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
    local = ranged.withColumn("_local", F.coalesce(F.sum(weight).over(earlier), F.lit(0)))
    totals = ranged.groupBy("_pid", *keys).agg(F.sum(weight).alias("_t"))
    before_part = Window.partitionBy(*keys).orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select("_pid", *keys, F.coalesce(F.sum("_t").over(before_part), F.lit(0)).alias("_off"))
    joined = local.join(offsets, ["_pid", *keys])
    return joined.withColumn("_before", F.col("_local") + F.col("_off")).drop("_pid", "_local", "_off")


def positions(df: DataFrame, keys: list[str], order: str, name: str = "position") -> DataFrame:
    """Numbers distinct ``order`` values from 1 within each key."""
    counted = running_counts(df.withColumn("_w", F.lit(1)), keys, order, "_w")
    return counted.withColumn(name, (F.col("_before") + 1).cast("int")).drop("_w", "_before")


def _brackets(x: Column, probs: Sequence[float]) -> Column:
    """Struct of what one pass tells about a column: its size ``n``, its ends
    and, in ``near``, values just below and above each quantile."""
    margin = 3 / ACCURACY
    around = [min(max(p + side, 0.0), 1.0) for p in probs for side in (-margin, margin)]
    return F.struct(
        F.count(x).alias("n"), F.min(x).alias("min"), F.max(x).alias("max"),
        F.percentile_approx(x, around, ACCURACY).alias("near"),
    )


def _counts(x: Column, near: Column, probs: Sequence[float]) -> Column:
    """How many values lie below each bracket, and up to its end."""
    return F.array(*[
        F.struct(F.count_if(x < near[2 * i]).alias("below"), F.count_if(x <= near[2 * i + 1]).alias("upto"))
        for i in range(len(probs))
    ])


def _checked(found: Column, counts: Column, probs: Sequence[float]) -> Column:
    """Per quantile, where to look: ``lo``, ``hi``, the number of values
    ``below`` and the exact position ``at`` from the bracket's first value. A
    bracket that misses its quantile is widened to the whole column."""
    parts = []
    for i, p in enumerate(probs):
        at = F.lit(float(p)) * (found["n"] - 1)
        holds = (counts[i]["below"] <= F.floor(at)) & (F.ceil(at) < counts[i]["upto"])
        parts.append(F.struct(
            F.lit(i).alias("i"),
            F.when(holds, found["near"][2 * i]).otherwise(found["min"]).alias("lo"),
            F.when(holds, found["near"][2 * i + 1]).otherwise(found["max"]).alias("hi"),
            (at - F.when(holds, counts[i]["below"]).otherwise(0)).alias("at"),
        ))
    return F.array(*parts)


def _settled(brackets: DataFrame, inside: DataFrame, keys: list[str], probs: Sequence[float]) -> DataFrame:
    """``keys`` and array ``_q`` of the exact quantiles, from ``brackets``
    (keys, i, lo, hi, at) and the rows ``inside`` them (keys, i, x)."""
    # Written first, as dealing rows by range reads them twice.
    counted = checkpointed(inside.groupBy(*keys, "i", "x").agg(F.count(F.lit(1)).alias("c")))
    spans = running_counts(counted, [*keys, "i"], "x", "c").join(brackets, [*keys, "i"])
    start, stop, at = F.col("_before"), F.col("_before") + F.col("c"), F.col("at")

    def value(rank: Column) -> Column:
        return F.max(F.when((start <= rank) & (rank < stop), F.col("x")))

    low, high, part = F.col("low"), F.col("high"), F.col("part")
    sorted_out = spans.groupBy(*keys, "i").agg(
        value(F.floor(at)).alias("low"), value(F.ceil(at)).alias("high"), F.first(at - F.floor(at)).alias("part")
    ).select(*keys, "i", (low + part * (high - low)).alias("q"))
    # A bracket of one value needs no sorting.
    known = brackets.where("lo = hi").select(*keys, "i", F.col("lo").alias("q"))
    picks = [F.max(F.when(F.col("i") == i, F.col("q"))) for i in range(len(probs))]
    return known.union(sorted_out).groupBy(*keys).agg(F.array(*picks).alias("_q"))


def group_quantiles(rows: DataFrame, by: str, measure: str, probs: Sequence[float] = QUARTILES) -> DataFrame:
    """``(by, _q)``: exact quantiles of ``measure`` per value of ``by``, with
    linear interpolation between order statistics.

    Groups meet their brackets by a join, which Spark broadcasts if the table
    of groups is small. Nulls in either column are left out.
    """
    x = F.col("x")
    pairs = rows.select(F.col(by).alias("_group"), F.col(measure).cast("double").alias("x")).dropna()
    found = checkpointed(pairs.groupBy("_group").agg(_brackets(x, probs).alias("found")))
    # The brackets join again afterwards: carried through, they would make Spark sort the rows.
    counts = pairs.join(found, "_group").groupBy("_group").agg(_counts(x, F.col("found.near"), probs).alias("counts"))
    counted = counts.join(found, "_group")
    checked = checkpointed(counted.select("_group", _checked(F.col("found"), F.col("counts"), probs).alias("brackets")))
    open_here = F.filter("brackets", lambda b: (b["lo"] < b["hi"]) & x.between(b["lo"], b["hi"]))
    inside = pairs.join(checked, "_group").select("_group", "x", F.explode(open_here).alias("b")).select("_group", "b.i", "x")
    brackets = checked.select("_group", F.explode("brackets").alias("b")).select("_group", "b.*")
    return _settled(brackets, inside, ["_group"], probs).withColumnRenamed("_group", by)


def column_quantiles(df: DataFrame, names: Sequence[str], probs: Sequence[float] = QUARTILES) -> DataFrame:
    """``(column_name, _q)``: exact quantiles of each of several numeric
    columns, read together; columns without values are absent.

    The brackets, a few numbers a column, become part of the plan, so a row
    yields only those of its values that lie inside one.
    """
    spark = df.sparkSession
    wide = df.select(*[F.col(f"`{n}`").cast("double").alias(f"x{k}") for k, n in enumerate(names)])
    xs = [F.col(f"x{k}") for k in range(len(names))]
    found = wide.agg(*[_brackets(x, probs).alias(f"f{k}") for k, x in enumerate(xs)]).first()
    filled = [k for k in range(len(names)) if found[k]["n"]]
    if not filled:
        return spark.createDataFrame([], "column_name string, _q array<double>")
    nears = {k: F.array(*map(F.lit, found[k]["near"])) for k in filled}
    counts = wide.agg(*[_counts(xs[k], nears[k], probs).alias(f"c{k}") for k in filled])
    one = counts.select(*[
        _checked(F.struct(*[F.lit(found[k][f]).alias(f) for f in ("n", "min", "max")], nears[k].alias("near")), F.col(f"c{k}"), probs)
        for k in filled
    ]).first()
    rows = [(names[k], *bracket) for k, brackets in zip(filled, one) for bracket in brackets]
    brackets = spark.createDataFrame(rows, "column_name string, i int, lo double, hi double, at double")
    inside = [
        F.when(xs[names.index(name)].between(lo, hi), F.struct(F.lit(name).alias("column_name"), F.lit(i).alias("i"), xs[names.index(name)].alias("x")))
        for name, i, lo, hi, _ in rows if lo < hi
    ]
    none = F.array().cast("array<struct<column_name:string,i:int,x:double>>")
    values = wide.select(F.explode(F.array_compact(F.array(*inside)) if inside else none).alias("v")).select("v.*")
    return _settled(brackets, values, ["column_name"], probs)
