"""Display forms used by the dashboard tables."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def money_text(amount: Column) -> Column:
    """'$' and the amount with comma thousands separators and two decimals,
    rounded half to even: 1234.5 gives $1,234.50 and -1 gives $-1.00."""
    return F.when(amount.isNotNull(), F.concat(F.lit("$"), F.format_number(amount, 2)))
