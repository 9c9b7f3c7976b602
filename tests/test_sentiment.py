"""Post scoring: lexicon hits, intensifiers, negations and its laws."""

from __future__ import annotations

import unicodedata

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from sales_signals.operators import sentiment

LEXICON = [("bueno", "es", "word", 0.8, None), ("increíble", "es", "word", 0.9, None),
           ("malo", "es", "word", -0.6, None), ("muy", "es", "intensifier", None, 1.5),
           ("poco", "es", "intensifier", None, 0.5), ("no", "es", "negation", None, None),
           ("good", "en", "word", 0.6, None), ("not", "en", "negation", None, None)]
LEX_SCHEMA = "term string, lang string, kind string, polarity double, intensity double"


def score(spark, texts, more=()):
    lex = spark.createDataFrame(LEXICON + list(more), LEX_SCHEMA)
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, post_text string")
    rows = sentiment.score_posts(df, lex).orderBy("i").collect()
    return [r["score"] for r in rows]


# Invented terms that stand for a lexicon of several thousand words.
MANY = [(f"zz{chr(97 + i // 676 % 26)}{chr(97 + i // 26 % 26)}{chr(97 + i % 26)}", "es", "word", 0.1, None)
        for i in range(6000)]


@pytest.mark.parametrize("more", [(), MANY], ids=["short lexicon", "long lexicon"])
def test_rules(spark, more):
    got = score(spark, [
        "bueno",                 # hit
        "muy bueno",             # intensified and clipped: 1.2 -> 1.0
        "no bueno",              # negated: -0.4
        "no muy bueno",          # negation before the intensifier: -0.5
        "bueno malo",            # mean of 0.8 and -0.6
        "nothing here 123 😀",   # no hit
        None,                    # null text
        "",                      # empty text
        "poco malo!!",           # 0.5 * -0.6
        "Not good.",             # English negation
    ], more)
    want = [0.8, 1.0, -0.4, -0.5, 0.1, 0.0, 0.0, 0.0, -0.3, -0.3]
    assert got == pytest.approx(want, abs=1e-12)


def test_case_form_and_spacing_do_not_change_scores(spark):
    base = "El postre estuvo increíble, no muy bueno"
    variants = [base, base.upper(), unicodedata.normalize("NFD", base), base.replace(" ", "   \n "),
                unicodedata.normalize("NFD", base.upper())]
    got = score(spark, variants)
    assert got == pytest.approx([got[0]] * len(variants), abs=1e-12)


@settings(max_examples=25, deadline=None)
@given(st.lists(st.sampled_from(["bueno", "malo", "muy", "poco", "no", "good", "not", "x", "!", " ", "é"]),
                max_size=12))
def test_scores_stay_in_range(spark, words):
    assert -1.0 <= score(spark, [" ".join(words)])[0] <= 1.0


def test_terms_without_a_figure_are_plain_tokens(spark):
    more = [("casi", "es", "intensifier", None, None), ("raro", "es", "word", None, None)]
    # "no" reaches past an intensifier, not past another token.
    assert score(spark, ["casi bueno", "no casi bueno", "raro", "raro bueno"], more) == [0.8, 0.8, 0.0, 0.8]
