"""The ETL job and the row-level tables around it.

``run_etl`` reads sale lines and posts, drops rows with invalid dates, adds
line revenue, scores the posts, attaches each day's mean sentiment and post
count to every line, counts null cells (a warning, never a block) and
overwrites the enriched table. Spark runs it as two scans, one shuffle of
per-day partial aggregates, a broadcast join and one write.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from ..operators import prepare, sentiment
from ..session import job_folder
from ..sources import sinks, tables
from .common import enriched, exists

log = logging.getLogger(__name__)


def run_etl(spark: SparkSession, sales_path: str, posts_path: str, lexicon_path: str, out_path: str,
            fmt: str = "parquet", out_fmt: str = "parquet") -> DataFrame:
    """Build the enriched table, warn on null cells and overwrite ``out_path``.

    Returns the written table read back, so later steps start from the
    files rather than from the lineage. Errors propagate; inputs are only read.
    """
    sales = tables.read_pos_lines(spark, sales_path, fmt)
    posts = tables.read_social_posts(spark, posts_path, fmt)
    lexicon = tables.read_lexicon(spark, lexicon_path)
    nulls = Observation("null_cells")
    out = prepare.observe_nulls(prepare.enrich(sales, posts, lexicon), nulls)
    # Lines stay in the order of the export, which is roughly by day. So filters on
    # dates can skip row groups, and no task sorts its lines.
    sinks.write_table(out, out_path, out_fmt)
    prepare.warn_on_nulls(sum(nulls.get.values()))
    return read_enriched(spark, out_path, out_fmt)


def read_enriched(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """An enriched table written by ``run_etl``. CSV loses the types, so it
    is cast back by name; a malformed date stops the read."""
    if fmt == "csv":
        return tables.read_table(spark, path, tables.ENRICHED, fmt="csv")
    return spark.read.format(fmt).load(path)


def etl_enrich_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ETL over a folder of tables, written under the session's output
    folder, where the analysis jobs read it."""
    return enriched(spark, tables_dir, always=True)


def score_posts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every post's sentiment score, repeats kept."""
    posts = tables.read_social_posts(spark, tables.table_path(tables_dir, "social_posts"))
    lexicon = tables.read_lexicon(spark, tables.table_path(tables_dir, "lexicon"))
    return sentiment.score_posts(posts, lexicon).select("post_id", "fetched_at", "score")


def daily_sentiment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean post score and post count per valid post day."""
    posts = tables.read_social_posts(spark, tables.table_path(tables_dir, "social_posts"))
    lexicon = tables.read_lexicon(spark, tables.table_path(tables_dir, "lexicon"))
    return sentiment.daily_sentiment(prepare.valid_posts(posts, lexicon))


def sentiment_by_platform(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean post score and post count per valid post day and platform."""
    _, posts, lexicon = tables.read_folder(spark, tables_dir)
    scored = prepare.valid_posts(posts, lexicon)
    return sentiment.daily_sentiment(scored, by=("platform",)).select("date", "platform", "sentiment", "num_posts")


def sentiment_terms(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What each lexicon word adds to each month's post scores."""
    _, posts, lexicon = tables.read_folder(spark, tables_dir)
    return sentiment.term_contributions(prepare.clean_dates(posts), lexicon)


def post_topics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How posts that use a word score against all others, for every word
    outside the lexicon."""
    _, posts, lexicon = tables.read_folder(spark, tables_dir)
    return sentiment.topics(posts, lexicon)


def dedupe_pos_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Merge the sale lines into the curated lines table (latest correction
    wins per ticket line) and return the curated table."""
    lines = tables.read_pos_lines(spark, tables.table_path(tables_dir, "pos_lines"))
    return merge_curated(lines, job_folder(spark, "curated_lines", tables_dir) + "/table")


def merge_curated(lines: DataFrame, path: str) -> DataFrame:
    """Merge ``lines`` into the curated table at ``path`` and return its
    current state.

    Only lines and corrections that the table lacks are added to it, and the
    latest of each ticket line is picked on reading, so a merge never rewrites
    what earlier exports brought. Merging the same lines again adds nothing.
    """
    spark = lines.sparkSession
    reader = spark.read.option("mergeSchema", True)
    new = prepare.latest_lines(lines)
    merged = exists(spark, path)
    if merged:
        new = new.join(reader.parquet(path), ["ticket_id", "line_no", "loaded_at"], "left_anti").select(*lines.columns)
    new.write.mode("append").parquet(path)
    curated = reader.parquet(path)
    # A new table has each ticket line once.
    return prepare.latest_lines(curated) if merged else curated


def null_cell_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Null cells across the enriched table and whether there are none; a
    table with null cells is warned about on every run."""
    checked = prepare.validate(enriched(spark, tables_dir))
    found = checked.first()
    prepare.warn_on_nulls(found["null_cells"])
    return spark.createDataFrame([found], checked.schema)


def null_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Nulls per column of the enriched table, only columns that have some."""
    from ..operators import quality

    return quality.null_counts(enriched(spark, tables_dir))


def etl_row_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows read, rows with valid dates and rows written by the ETL."""
    from ..functions.dates import parse_business_date

    sales, posts, lexicon = tables.read_folder(spark, tables_dir)

    def stages(df: DataFrame, counts: dict) -> DataFrame:
        row = df.agg(*[c.alias(name) for name, c in counts.items()])
        pairs = [F.struct(F.lit(name).alias("stage"), F.col(name).alias("rows")) for name in counts]
        return row.select(F.explode(F.array(*pairs)).alias("s")).select("s.stage", "s.rows")

    def read_and_valid(df: DataFrame, name: str) -> DataFrame:
        return stages(df, {
            f"{name}_read": F.count(F.lit(1)),
            f"{name}_valid": F.count(parse_business_date(F.col("date"))),
        })

    written = stages(enriched(spark, tables_dir), {"enriched_written": F.count(F.lit(1))})
    return read_and_valid(sales, "pos_lines").unionByName(read_and_valid(posts, "social_posts")).unionByName(written)
