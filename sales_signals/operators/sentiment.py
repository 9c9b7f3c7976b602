"""Post sentiment scoring and the daily social table.

A post's score is the mean of its lexicon hits:

* text is put in NFC form and lower-cased; tokens are maximal runs of
  Unicode letters;
* a token equal to a ``word`` term is a hit worth the term's polarity (a
  word without a polarity is no hit);
* an ``intensifier`` just before a hit multiplies it by its intensity,
  clipped to [-1, 1];
* a ``negation`` just before the hit, or just before that intensifier,
  then multiplies it by -0.5;
* a post without hits, or with null text, scores 0.0.

Scoring is a narrow projection made of Spark's higher-order array functions,
so it needs no shuffle and no Python. The lexicon is one map literal.
"""

from __future__ import annotations

import json

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.text import nfc, tokens

WORD, INTENSIFIER, NEGATION = "word", "intensifier", "negation"


def _normalised_lexicon(lexicon: DataFrame) -> DataFrame:
    """(term, kind, weight); words and intensifiers without a figure say
    nothing and are left out, so they count as any other token."""
    return lexicon.select(
        F.lower(nfc(F.col("term"))).alias("term"),
        F.col("kind"),
        F.when(F.col("kind") == WORD, F.col("polarity"))
        .when(F.col("kind") == INTENSIFIER, F.col("intensity"))
        .alias("weight"),
    ).where(F.col("term").isNotNull() & ((F.col("kind") == NEGATION) | F.col("weight").isNotNull()))


def lexicon_version(lexicon: DataFrame) -> str:
    """A text that changes whenever the lexicon's words or figures do."""
    total = F.sum(F.xxhash64("term", "kind", "weight").cast("decimal(38,0)"))
    return str(_normalised_lexicon(lexicon).agg(total).first()[0])


def _hit(weight: Column, prev_kind: Column, prev_weight: Column, prev2_kind: Column) -> Column:
    """Value of a hit with base ``weight`` given the two tokens before it."""
    boosted = F.when(
        prev_kind == INTENSIFIER, F.greatest(F.lit(-1.0), F.least(F.lit(1.0), weight * prev_weight))
    ).otherwise(weight)
    negated = (F.coalesce(prev_kind, F.lit("")) == NEGATION) | (
        (F.coalesce(prev_kind, F.lit("")) == INTENSIFIER) & (F.coalesce(prev2_kind, F.lit("")) == NEGATION)
    )
    return F.when(negated, boosted * F.lit(-0.5)).otherwise(boosted)


def _with_hits(df: DataFrame, text_col: str, terms: list) -> DataFrame:
    """Adds ``hits``: the text's lexicon words in order, each with the value
    it adds, as array<struct<term, value>>; empty for null text."""
    entry = "map<string,struct<k:string,w:double,t:string>>"
    known = F.from_json(
        F.lit(json.dumps({term: {"k": kind, "w": weight, "t": term} for term, kind, weight in terms})), entry
    )
    # Each token's lexicon kind and weight, computed once per post.
    info = F.transform(tokens(F.col(text_col)), lambda token: F.try_element_at(known, token))
    informed = df.withColumn("_info", F.coalesce(info, F.array()))
    # Pair every token with the one and the two before it.
    blank = F.array(F.lit(None).cast("struct<k:string,w:double,t:string>"))
    shifted1 = F.slice(F.concat(blank, F.col("_info")), 1, F.size(F.col("_info")))
    shifted2 = F.slice(F.concat(blank, blank, F.col("_info")), 1, F.size(F.col("_info")))
    triples = F.arrays_zip(F.col("_info").alias("cur"), shifted1.alias("p1"), shifted2.alias("p2"))
    hits = F.transform(
        triples,
        lambda x: F.when(
            x["cur"]["k"] == WORD,
            F.struct(
                x["cur"]["t"].alias("term"),
                _hit(x["cur"]["w"], x["p1"]["k"], x["p1"]["w"], x["p2"]["k"]).alias("value"),
            ),
        ),
    )
    return informed.withColumn("hits", F.filter(hits, lambda hit: hit.isNotNull())).drop("_info")


def post_hits(posts: DataFrame, lexicon: DataFrame, text_col: str = "post_text") -> DataFrame:
    """Every post with its lexicon ``hits``, array<struct<term, value>>.

    The lexicon is a fixed list of words that does not grow with the posts;
    it becomes part of the plan, in batches and streams alike.
    """
    terms = [(r["term"], r["kind"], r["weight"]) for r in _normalised_lexicon(lexicon).collect()]
    if not terms:
        return posts.withColumn("hits", F.array().cast("array<struct<term:string,value:double>>"))
    return _with_hits(posts, text_col, terms)


def score_posts(posts: DataFrame, lexicon: DataFrame, text_col: str = "post_text") -> DataFrame:
    """Every post with its polarity ``score`` in [-1, 1]; repeats kept."""
    total = F.aggregate("hits", F.lit(0.0), lambda acc, hit: acc + hit["value"])
    found = post_hits(posts, lexicon, text_col)
    return found.withColumn("score", F.coalesce(F.try_divide(total, F.size("hits")), F.lit(0.0))).drop("hits")


def term_contributions(posts: DataFrame, lexicon: DataFrame) -> DataFrame:
    """``(month, term, posts, hits, contribution)``: how lexicon words move
    each month's scores. Posts carry a valid ``date``.

    A post's score is the mean of its hits, so each hit adds its value over
    their number; a month's contributions add up to its posts' scores. Hits of
    one term are joined inside the post, and partial sums precede the shuffle.
    """
    found = post_hits(posts, lexicon).where(F.size("hits") > 0)
    terms = F.array_distinct(F.transform("hits", lambda hit: hit["term"]))

    def of_term(term: Column) -> Column:
        own = F.filter("hits", lambda hit: hit["term"] == term)
        value = F.aggregate(own, F.lit(0.0), lambda acc, hit: acc + hit["value"])
        return F.struct(term.alias("term"), F.size(own).alias("hits"), (value / F.size("hits")).alias("value"))

    month = F.trunc("date", "month").alias("month")
    per_post = found.select(month, F.explode(F.transform(terms, of_term)).alias("t")).select("month", "t.*")
    return per_post.groupBy("month", "term").agg(
        F.count(F.lit(1)).alias("posts"),
        F.sum("hits").cast("bigint").alias("hits"),
        F.sum("value").alias("contribution"),
    )


def daily_sentiment(scored: DataFrame, date_col: str = "date", text_col: str = "post_text",
                    by: tuple[str, ...] = ()) -> DataFrame:
    """One row per post day: mean score (null text counts as 0.0) and the
    number of posts with non-null text. Rows must already carry a valid date.
    ``by`` names further columns to tell apart, such as the platform; rows
    where one is null are left out.

    Partial aggregation runs before the shuffle, so a day holding a large
    share of the posts still arrives as one partial row per task.
    """
    told_apart = scored.dropna(subset=list(by)) if by else scored
    return told_apart.groupBy(date_col, *by).agg(
        F.avg("score").alias("sentiment"),
        F.count(text_col).alias("num_posts"),
    )


def topics(posts: DataFrame, lexicon: DataFrame) -> DataFrame:
    """``(word, posts, score_with, score_without, t)`` for every word outside
    the lexicon: how posts that use it score against all others.

    A post counts once for a word, however often it says it. What the other
    posts score follows from the totals, so each post yields its own words
    only. ``t`` is Welch's statistic; null if a side has fewer than two posts
    or if neither side varies.
    """
    scored = score_posts(posts.where(F.col("post_text").isNotNull()), lexicon).select("post_text", "score")
    ends = scored.agg(F.avg("score").alias("mean"), F.min("score").alias("low"), F.max("score").alias("high"))
    # One row of totals; distances from the mean keep the variances exact.
    away = F.col("score") - F.col("mean")
    totals = scored.join(F.broadcast(ends)).groupBy("mean", "low", "high").agg(
        F.count(F.lit(1)).alias("all"), F.sum(away).alias("all_1"), F.sum(away * away).alias("all_2"),
        F.count_if(F.col("score") == F.col("low")).alias("at_low"), F.count_if(F.col("score") == F.col("high")).alias("at_high"),
    )
    known = lexicon.select(F.lower(nfc(F.col("term"))).alias("word"))
    said = scored.select(F.explode(F.array_distinct(tokens(F.col("post_text")))).alias("word"), "score")
    own = said.join(known, "word", "left_anti").join(F.broadcast(totals)).groupBy("word", *totals.columns).agg(
        F.count(F.lit(1)).alias("posts"), F.sum(away).alias("own_1"), F.sum(away * away).alias("own_2"),
        F.min("score").alias("least"), F.max("score").alias("most"),
    )
    n, others = F.col("posts"), F.col("all") - F.col("posts")
    rest_1, rest_2 = F.col("all_1") - F.col("own_1"), F.col("all_2") - F.col("own_2")

    def variance(squares: Column, total: Column, size: Column) -> Column:
        return F.greatest(F.try_divide(squares - total * total / size, size - 1), F.lit(0.0))

    # If these posts all score alike, the others do so only if two scores exist at most, one for each side.
    least = F.col("least")
    apart = ((least == F.col("low")) & (n == F.col("at_low"))) | ((least == F.col("high")) & (n == F.col("at_high")))
    two_scores = F.col("at_low") + F.col("at_high") == F.col("all")
    constant = (least == F.col("most")) & ((F.col("low") == F.col("high")) | (two_scores & apart))
    score_with = F.col("mean") + F.col("own_1") / n
    score_without = F.col("mean") + F.try_divide(rest_1, others)
    spread = F.sqrt(variance(F.col("own_2"), F.col("own_1"), n) / n + variance(rest_2, rest_1, others) / others)
    t = F.when((n > 1) & (others > 1) & ~constant, F.try_divide(score_with - score_without, spread))
    return own.select("word", "posts", score_with.alias("score_with"), score_without.alias("score_without"), t.alias("t"))
