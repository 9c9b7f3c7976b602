"""Business-day parsing.

A date text is valid when, after trimming spaces, it has one of three
layouts and names a real calendar day:

* ``yyyy-MM-dd``
* ``yyyy-MM-dd HH:mm:ss`` (the time must be valid and is then dropped)
* ``M/d/yyyy`` with one- or two-digit month and day

Anything else, including null and empty text, is invalid and parses to null.
The layouts are tested by pattern first, so the result never depends on row
order or on which layout happens to come first in the data.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Accepted layouts: anchored patterns and the matching Spark datetime formats.
ISO_DAY = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
ISO_TIMESTAMP = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z"
US_DAY = r"^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}\z"


def parse_business_date(text: Column) -> Column:
    """Date of a business-day text, or null when the text is invalid."""
    s = F.trim(text)
    iso_day = F.try_to_date(F.substring(s, 1, 10), "yyyy-MM-dd")
    return (
        F.when(s.rlike(ISO_DAY), iso_day)
        .when(
            s.rlike(ISO_TIMESTAMP)
            & F.try_to_timestamp(s, F.lit("yyyy-MM-dd HH:mm:ss")).isNotNull(),
            iso_day,
        )
        .when(s.rlike(US_DAY), F.try_to_date(s, "M/d/yyyy"))
    )
