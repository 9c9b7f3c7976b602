"""Mix sources to target weights by pivotal dependent rounding.

Every document of a source should be taken the same number of times: the
source's target over its size, at most three. The whole part is certain. The
fraction is rounded by the pivotal method: two documents meet, and one hands
words to the other at random until one of them is decided, either taken once
more or not. A document keeps its expected share, and the words taken from a
source miss its target by less than one document. The longest meet first, so
the last one undecided is mostly short. Documents meet in small hashed groups
and the undecided of each group meet again, so a large source is a tree of
small tasks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sales_signals.llm.common import saved, word_count

#: Documents that meet in one group, on average.
GROUP = 32
#: No document is taken more often.
MOST_COPIES = 3


def source_targets(sizes: DataFrame, weights: Sequence[int] = (1, 2, 3)) -> DataFrame:
    """(source, source_size, n_units, target) from (source, source_size, n_units).

    Sources in code-point order, null last, weigh ``weights`` in turn and
    share the total size by weight. A target stops at three times the
    source's size and the rest is shared anew. This equals filling all
    sources to one level: with sources ordered by the level at which they
    are full, those full at or below the common level are capped. One task
    holds the source table, one row a source.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    everything = Window.partitionBy()
    turn = (F.row_number().over(by_name) - 1) % len(weights)
    weighed = sizes.withColumn("weight", F.element_at(F.array(*map(F.lit, weights)), turn + 1)).withColumn(
        "cap", MOST_COPIES * F.col("source_size")
    )
    by_level = Window.orderBy(F.col("cap") / F.col("weight"), F.col("source").asc_nulls_last()).rowsBetween(
        Window.unboundedPreceding, 0
    )
    summed = weighed.select(
        "*",
        F.sum("source_size").over(everything).alias("total"),
        F.sum("weight").over(everything).alias("all_weight"),
        F.sum("cap").over(by_level).alias("full"),
        F.sum("weight").over(by_level).alias("full_weight"),
    )
    needed = F.col("full") + F.col("cap") / F.col("weight") * (F.col("all_weight") - F.col("full_weight"))
    marked = summed.withColumn("capped", needed <= F.col("total"))
    taken = F.sum(F.when(F.col("capped"), F.col("cap")).otherwise(0)).over(everything)
    weight_left = F.sum(F.when(F.col("capped"), 0).otherwise(F.col("weight"))).over(everything)
    level = F.try_divide(F.col("total") - taken, weight_left)
    target = F.when(F.col("capped"), F.col("cap").cast("double")).otherwise(
        F.least(F.col("weight") * level, F.col("cap").cast("double"))
    )
    return marked.select("source", "source_size", "n_units", target.alias("target"))


def _meet(left: Column, right: Column) -> tuple[Column, Column]:
    """The document decided when two meet, and the one that goes on.

    ``p`` is a document's chance to be taken once more and ``words`` its
    words; the sum of ``p * words`` stays.
    """
    have, got = left["p"] * left["words"], right["p"] * right["words"]
    to_right = F.least(have, right["words"] - got)
    to_left = F.least(got, left["words"] - have)
    draw = F.pmod(F.xxhash64(left["draw"], right["draw"]), F.lit(1 << 40)) / float(1 << 40)
    rightwards = draw * (to_right + to_left) < to_left
    empties_left = have <= right["words"] - got
    empties_right = got <= left["words"] - have

    def now(doc: Column, p: Column | float) -> Column:
        return doc.withField("p", F.lit(p) if isinstance(p, float) else p)

    both = have + got
    decided = F.when(rightwards, F.when(empties_left, now(left, 0.0)).otherwise(now(right, 1.0))).otherwise(
        F.when(empties_right, now(right, 0.0)).otherwise(now(left, 1.0))
    )
    open_right = now(right, both / right["words"])
    open_left = now(left, both / left["words"])
    goes_on = F.when(
        rightwards, F.when(empties_left, open_right).otherwise(now(left, (both - right["words"]) / left["words"]))
    ).otherwise(F.when(empties_right, open_left).otherwise(now(right, (both - left["words"]) / right["words"])))
    return decided, goes_on


def _one_level(units: DataFrame, level: int) -> DataFrame:
    """(source, n_units, decided, rest) of every group of ``units``."""
    groups = F.ceil(F.col("n_units") / float(GROUP ** (level + 1)))
    group = F.pmod(F.xxhash64("unit.draw", F.lit(level)), groups)
    met = (
        units.groupBy("source", "n_units", group.alias("group"))
        .agg(F.sort_array(F.collect_list("unit"), asc=False).alias("units"))
        .select(
            "source",
            "n_units",
            F.aggregate(
                F.slice("units", 2, F.greatest(F.size("units") - 1, F.lit(0))),
                F.struct(F.slice("units", 1, 0).alias("decided"), F.col("units")[0].alias("rest")),
                lambda state, unit: F.struct(
                    F.array_append(state["decided"], _meet(state["rest"], unit)[0]).alias("decided"),
                    _meet(state["rest"], unit)[1].alias("rest"),
                ),
            ).alias("met"),
        )
    )
    return met.select("source", "n_units", "met.decided", "met.rest")


def mix(sized: DataFrame, weights: Sequence[int] = (1, 2, 3)) -> DataFrame:
    """How often the mix takes each document of ``sized`` (doc_id, source, size).

    Returns (doc_id, source, size, n_rows, source_size, target, copies), one
    row for each different (doc_id, source, size): rows that agree in these
    are taken equally often, ``n_rows`` of them. Documents without words, or
    without any words in all the corpus, are taken zero times. Draws depend
    on the rows alone, so reruns agree.
    """
    units = saved(sized.groupBy("doc_id", "source", "size").agg(F.count("*").alias("n_rows")))
    sizes = units.groupBy("source").agg(
        F.sum(F.col("size") * F.col("n_rows")).alias("source_size"), F.count("*").alias("n_units")
    )
    targets = saved(source_targets(sizes, weights))
    most = targets.agg(F.max("n_units")).first()[0] or 0
    rates = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    rated = units.join(targets.withColumn("rate", rates), units.source.eqNullSafe(targets.source)).select(
        units["*"], "source_size", "target", "n_units", "rate"
    )
    level_units = rated.where("size > 0").select(
        "source",
        "n_units",
        F.struct(
            (F.col("size") * F.col("n_rows")).cast("double").alias("words"),
            F.xxhash64("doc_id", "source", "size").alias("draw"),
            "doc_id",
            "size",
            "n_rows",
            (F.col("rate") - F.floor("rate")).alias("p"),
        ).alias("unit"),
    )
    decided = []
    level = 0
    while True:
        met = saved(_one_level(level_units, level))
        decided.append(met.select("source", F.explode("decided").alias("unit")))
        level_units = met.select("source", "n_units", F.col("rest").alias("unit"))
        level += 1
        if GROUP**level >= most:
            break
    last_draw = F.pmod(F.col("unit.draw"), F.lit(1 << 40)) / float(1 << 40)
    last = level_units.select(
        "source", F.col("unit").withField("p", F.when(last_draw < F.col("unit.p"), 1.0).otherwise(0.0)).alias("unit")
    )
    for part in decided:
        last = last.union(part)
    rounded = last.select("source", "unit.doc_id", "unit.size", "unit.n_rows", F.col("unit.p").alias("more")).union(
        units.where("size = 0").select("source", "doc_id", "size", "n_rows", F.lit(0.0))
    )
    whole = F.when(F.col("size") > 0, F.floor("rate")).otherwise(0)
    return rounded.join(targets.withColumn("rate", rates), rounded.source.eqNullSafe(targets.source)).select(
        "doc_id",
        rounded.source,
        "size",
        "n_rows",
        "source_size",
        "target",
        (whole + F.col("more")).cast("int").alias("copies"),
    )


def taken_words(docs: DataFrame) -> DataFrame:
    """(doc_id, size, source_size, target, taken) for each row of ``docs``.

    ``size`` counts the text's words (null: none) and ``taken`` those the mix
    takes, repeats counted. Repeated rows each get a row.
    """
    mixed = mix(docs.select("doc_id", "source", word_count(F.col("text")).alias("size")))
    return mixed.select(
        "doc_id",
        "size",
        "source_size",
        "target",
        (F.col("size") * F.col("copies")).alias("taken"),
        F.explode(F.sequence(F.lit(1), F.col("n_rows"))).alias("row"),
    ).drop("row")


def mixed_rows(docs: DataFrame) -> DataFrame:
    """The rows of ``docs``, each as often as the mix takes it."""
    rows = docs.select(F.struct("*").alias("doc"), word_count(F.col("text")).alias("size"))
    copies = mix(rows.select("doc.doc_id", "doc.source", "size")).where("copies > 0")
    same = (
        rows.doc.doc_id.eqNullSafe(copies.doc_id)
        & rows.doc.source.eqNullSafe(copies.source)
        & (rows["size"] == copies["size"])
    )
    repeated = rows.join(copies, same).select("doc", F.explode(F.sequence(F.lit(1), F.col("copies"))).alias("copy"))
    return repeated.select("doc.*")
