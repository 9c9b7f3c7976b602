"""Menu items as customers buy them: spellings of one dish, and dishes that
share a ticket."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.text import item_key


def name_variants(lines: DataFrame) -> DataFrame:
    """``(item, menu_item_name, lines)`` for stored names whose normalised
    form, ``item``, has several spellings.

    Lines are reduced to one row per spelling before spellings are compared.
    """
    names = lines.where(F.col("menu_item_name").isNotNull()).groupBy("menu_item_name").agg(
        F.count(F.lit(1)).alias("lines")
    )
    keyed = names.withColumn("item", item_key(F.col("menu_item_name")))
    spellings = F.count(F.lit(1)).over(Window.partitionBy("item"))
    return keyed.withColumn("_n", spellings).where("_n > 1").select("item", "menu_item_name", "lines")


def baskets(lines: DataFrame) -> DataFrame:
    """``(ticket_id, items)``: the sorted set of normalised item names on each
    ticket's current lines.

    The latest version of a line counts. Voids (quantity 0 or less) and lines
    without a name are left out, and tickets without any other line. Lines are
    dealt by ticket once; picking versions and filling baskets both use that.
    """
    item = F.when(F.coalesce(F.col("quantity_sold") > 0, F.lit(True)), item_key(F.col("menu_item_name")))
    dealt = lines.select("ticket_id", "line_no", "loaded_at", item.alias("item")).repartition("ticket_id")
    current = dealt.groupBy("ticket_id", "line_no").agg(
        F.max_by(F.struct("item"), F.col("loaded_at"))["item"].alias("item")
    )
    return current.where(F.col("item").isNotNull()).groupBy("ticket_id").agg(
        F.sort_array(F.collect_set("item")).alias("items")
    )


def affinity(filled: DataFrame) -> DataFrame:
    """Every two items that share a basket, with the baskets holding both,
    support, confidence both ways and lift.

    Pairs come from inside each basket, so lines are never joined with lines;
    a basket holds at most the lines of one ticket.
    """
    after = F.transform("items", lambda a, i: F.struct(a.alias("a"), F.slice("items", i + 2, F.size("items")).alias("bs")))
    pairs = (
        filled.select(F.explode(after).alias("p"))
        .select("p.a", F.explode("p.bs").alias("b"))
        .groupBy("a", "b")
        .agg(F.count(F.lit(1)).alias("tickets"))
    )
    held = filled.select(F.explode("items").alias("item")).groupBy("item").agg(F.count(F.lit(1)).alias("held"))
    total = filled.agg(F.count(F.lit(1)).alias("total"))
    held = held.join(F.broadcast(total))  # one row
    of_a = held.select(F.col("item").alias("a"), F.col("held").alias("held_a"), "total")
    of_b = held.select(F.col("item").alias("b"), F.col("held").alias("held_b"))
    both = pairs.join(of_a, "a").join(of_b, "b")
    confidence = F.col("tickets") / F.col("held_a")
    return both.select(
        F.col("a").alias("item_a"),
        F.col("b").alias("item_b"),
        "tickets",
        (F.col("tickets") / F.col("total")).alias("support"),
        confidence.alias("confidence_ab"),
        (F.col("tickets") / F.col("held_b")).alias("confidence_ba"),
        (confidence / (F.col("held_b") / F.col("total"))).alias("lift"),
    )
