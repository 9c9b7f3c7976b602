"""Recover values that sale lines lack from lines that must share them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.dates import parse_business_date
from ..session import checkpointed

#: Columns that can be recovered, in the order in which ``repaired`` names them.
SHARED = ["date", "restaurant_id", "restaurant_type", "meal_type", "weather_condition"]


def _agreed(rows: DataFrame, keys: list[str], names: list[str]) -> DataFrame:
    """Per ``keys``, the value of each column on which all its rows that have
    one agree; null where they don't."""
    same = [F.when(F.min(n) == F.max(n), F.min(n)).alias(f"_{n}") for n in names]
    return rows.dropna(subset=keys).groupBy(*keys).agg(*same)


def _filled(rows: DataFrame, sources: dict[tuple[str, ...], list[str]]) -> DataFrame:
    """``rows`` with gaps filled from the rows that agree in the given keys.

    Only rows with a gap are joined; all others pass by untouched.
    """
    names = [name for group in sources.values() for name in group]
    gap = F.greatest(*[F.col(n).isNull() for n in names]) if len(names) > 1 else F.col(names[0]).isNull()
    fixed = rows.where(gap)
    for keys, group in sources.items():
        fixed = fixed.join(_agreed(rows, list(keys), group), list(keys), "left")
    fixed = fixed.select(*[F.coalesce(n, f"_{n}").alias(n) if n in names else F.col(f"`{n}`") for n in rows.columns])
    return rows.where(~gap).union(fixed)


def repair_lines(lines: DataFrame) -> DataFrame:
    """Every sale line with its date parsed, gaps filled where other lines
    leave no doubt, and the names of the filled columns in ``repaired``.

    Lines of one ticket share date, outlet and meal; then lines of one outlet
    share its type, and those of one outlet and day the weather. Where lines
    disagree, the gap stays. Values that are present never change.
    """
    dated = lines.withColumn("date", parse_business_date(F.col("date")))
    gaps = F.array_compact(F.array(*[F.when(F.col(n).isNull(), n) for n in SHARED]))
    by_ticket = _filled(dated.withColumn("_gaps", gaps), {("ticket_id",): ["date", "restaurant_id", "meal_type"]})
    whole = _filled(
        checkpointed(by_ticket),
        {("restaurant_id",): ["restaurant_type"], ("restaurant_id", "date"): ["weather_condition"]},
    )

    def filled(name: str) -> Column:
        return F.when(F.array_contains("_gaps", name) & F.col(name).isNotNull(), name)

    return whole.withColumn("repaired", F.array_compact(F.array(*map(filled, SHARED)))).drop("_gaps")
