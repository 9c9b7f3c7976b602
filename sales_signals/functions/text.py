"""Text normalisation and tokenisation that stay inside the JVM."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A token is a maximal run of Unicode letters.
TOKEN_PATTERN = r"\p{L}+"


def nfc(text: Column) -> Column:
    """Unicode NFC form of a string column, computed by the ICU library
    that ships with Spark; null stays null."""
    return F.when(
        text.isNotNull(),
        F.reflect(F.lit("com.ibm.icu.text.Normalizer"), F.lit("compose"), text, F.lit(False)),
    )


def item_key(name: Column) -> Column:
    """Menu item name without the differences that tills add: in lower case
    and NFC form, without trailing spaces. Leading and inner spaces, accents
    and punctuation stay."""
    return F.rtrim(nfc(F.lower(name)))


def tokens(text: Column) -> Column:
    """Array of lower-case letter tokens of NFC-normalised text.

    Spaces, punctuation, digits and emoji only separate tokens, so case,
    composed or decomposed accents and extra white space never change the
    result. Null text gives null.
    """
    return F.regexp_extract_all(F.lower(nfc(text)), F.lit(TOKEN_PATTERN), 0)
