"""Table readers with declared column types.

Known columns are cast by name to their declared types and every other
column is passed through unchanged, so a wider export still loads. Parquet
is the default format; CSV is read with a header, ``"`` as the quote and
escape character, quoted line breaks as text and the usual null markers as null.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Declared types of the point-of-sale export, in export order.
POS_LINES = [
    ("ticket_id", "bigint"),
    ("line_no", "int"),
    ("date", "string"),
    ("restaurant_id", "bigint"),
    ("restaurant_type", "string"),
    ("menu_item_name", "string"),
    ("meal_type", "string"),
    ("weather_condition", "string"),
    ("has_promotion", "int"),
    ("actual_selling_price", "decimal(12,2)"),
    ("quantity_sold", "bigint"),
    ("loaded_at", "timestamp_ntz"),
]

# Declared types of the social post feed.
SOCIAL_POSTS = [
    ("post_id", "bigint"),
    ("date", "string"),
    ("post_text", "string"),
    ("platform", "string"),
    ("fetched_at", "timestamp_ntz"),
]

# Declared types of the sentiment lexicon.
LEXICON = [
    ("term", "string"),
    ("lang", "string"),
    ("kind", "string"),
    ("polarity", "double"),
    ("intensity", "double"),
]

# Declared types of the enriched table the ETL writes.
ENRICHED = [(n, "date" if n == "date" else t) for n, t in POS_LINES] + [
    ("sales", "decimal(38,2)"),
    ("sentiment", "double"),
    ("num_posts", "bigint"),
]

DECLARED = {"pos_lines": POS_LINES, "social_posts": SOCIAL_POSTS, "lexicon": LEXICON, "enriched": ENRICHED}


# Cells of a CSV file that stand for a missing value.
CSV_NULLS = [
    "", "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan", "1.#IND", "1.#QNAN", "<NA>", "N/A", "NA",
    "NULL", "NaN", "None", "n/a", "nan", "null",
]


def conform(df: DataFrame, declared: list[tuple[str, str]]) -> DataFrame:
    """Cast declared columns by name; keep undeclared columns after them.

    A declared column missing from ``df`` is left out, so an operator that
    needs only some columns still runs on a partial table. A flag column
    stored as boolean becomes 0/1. NaN in a double column becomes null, so
    it is counted and skipped like any missing value.
    """
    present = set(df.columns)
    cols = []
    for name, dtype in declared:
        if name not in present:
            continue
        c = F.col(name)
        source_type = df.schema[name].dataType.simpleString()
        if source_type == "boolean" and dtype == "int":
            c = c.cast("int")
        elif source_type == "string" and dtype == "date":
            c = F.to_date(c, "yyyy-MM-dd")
        elif source_type == "string" and dtype == "double":
            c = c.try_cast(dtype)
        elif source_type != dtype:
            c = c.cast(dtype)
        if dtype == "double":
            c = F.nanvl(c, F.lit(None).cast("double"))
        cols.append(c.alias(name))
    known = {name for name, _ in declared}
    cols.extend(F.col(f"`{name}`") for name in df.columns if name not in known)
    return df.select(*cols)


def table_path(folder: str, name: str) -> str:
    """Path of a named Parquet table inside a folder of tables."""
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, path: str, declared: list[tuple[str, str]], fmt: str = "parquet") -> DataFrame:
    """Read one table in ``fmt`` and conform it to ``declared``.

    CSV is read as text and then cast by name. Quoted text may hold line
    breaks, so only the start of a file is sure to begin a record: each file
    is one task, and a large export should come as many files. A cell that is
    exactly a null marker is null, quoted or not.
    """
    if fmt == "csv":
        df = (
            spark.read.option("header", True)
            .option("quote", '"')
            .option("escape", '"')
            .option("multiLine", True)
            .option("ignoreLeadingWhiteSpace", False)
            .option("ignoreTrailingWhiteSpace", False)
            .csv(path)
        )
        df = df.select(*[F.when(~F.col(f"`{c}`").isin(CSV_NULLS), F.col(f"`{c}`")).alias(c) for c in df.columns])
    else:
        df = spark.read.format(fmt).load(path)
    return conform(df, declared)


def read_pos_lines(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    return read_table(spark, path, POS_LINES, fmt)


def read_social_posts(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    return read_table(spark, path, SOCIAL_POSTS, fmt)


def read_lexicon(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    return read_table(spark, path, LEXICON, fmt)


def read_folder(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Sale lines, posts and lexicon from a folder of Parquet tables."""
    return (
        read_pos_lines(spark, table_path(folder, "pos_lines")),
        read_social_posts(spark, table_path(folder, "social_posts")),
        read_lexicon(spark, table_path(folder, "lexicon")),
    )
