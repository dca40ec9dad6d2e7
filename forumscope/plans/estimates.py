"""Approximate aggregations using fixed-memory sketches.

Each task builds a local sketch and only the sketches are shuffled, so skewed years or tags add no
cost. Word sketches exclude undated questions and empty tokens.
"""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_prepend,
    array_remove,
    coalesce,
    col,
    count,
    count_if,
    explode,
    expr,
    format_string,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    percentile_approx,
    pmod,
    posexplode,
    when,
    xxhash64,
)

from forumscope.functions.text import tokenize
from forumscope.operators.lists import drop_listed
from forumscope.plans.normalize import (
    filter_known_askers,
    filter_valid_dates,
    drop_null_tags,
    join_distinct_tags,
    filter_valid_scores,
    with_asker,
)
from forumscope.plans.scores import PERCENTILES
from forumscope.plans.trends import explode_year_totals
from forumscope.plans.words import explode_title_words

# 2^14 HyperLogLog registers give a standard error of 0.8 percent.
DISTINCT_PRECISION = 14

# The relative rank error of a quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 1000

# With these dimensions, a count-min sketch (Cormode and Muthukrishnan, 2005) overestimates by more
# than 0.01 percent of the total with probability below 0.4 percent.
SKETCH_DEPTH = 3
SKETCH_WIDTH = 1 << 16


def approx_distinct_profile(questions: DataFrame, stop_words: DataFrame) -> DataFrame:
    """Count questions exactly and estimate distinct askers and words, per year and overall."""
    # Prepend an empty sentinel token per question so that one scan computes all three metrics.
    tokens = array_prepend(array_remove(tokenize("title"), ""), "")
    token_df = with_asker(filter_valid_dates(questions)).select(
        "year", "asker", explode(tokens).alias("word")
    )
    is_question = col("word") == ""
    token_df = drop_listed(token_df, "word", stop_words.filter(~is_question))
    yearly_sketches = token_df.groupBy("year").agg(
        count_if(is_question).alias("n"),
        _distinct_sketch(when(is_question, col("asker"))).alias("askers"),
        _distinct_sketch(when(~is_question, col("word"))).alias("words"),
    )
    periods = explode(array(format_string("%04d", "year"), lit("all")))
    estimates = [
        hll_sketch_estimate(hll_union_agg(name)).alias(name)
        for name in ("askers", "words")
    ]
    per_period = yearly_sketches.withColumn("period", periods).groupBy("period")
    return per_period.agg(F.sum("n").alias("n"), *estimates)


def approx_askers_per_tag(questions: DataFrame, tags: DataFrame) -> DataFrame:
    """Return ``(tag, askers)`` with the approximate number of distinct askers per tag."""
    askers = hll_sketch_estimate(_distinct_sketch(col("asker")))
    # HyperLogLog ignores duplicates, so tag rows do not need to be deduplicated first.
    return (
        filter_known_askers(questions)
        .join(drop_null_tags(tags), "id")
        .groupBy("tag")
        .agg(askers.alias("askers"))
    )


def approx_score_quantiles(questions: DataFrame, tags: DataFrame) -> DataFrame:
    """Return each tag's exact scored-question count and approximate score percentiles."""
    fractions = [percent / 100 for percent in PERCENTILES]
    quantiles = percentile_approx("score", fractions, QUANTILE_ACCURACY)
    columns = [
        quantiles[i].alias(f"p{percent}") for i, percent in enumerate(PERCENTILES)
    ]
    return (
        join_distinct_tags(filter_valid_scores(questions), tags)
        .groupBy("tag")
        .agg(count("*").alias("n"), *columns)
    )


def approx_frequent_words(
    questions: DataFrame, stop_words: DataFrame, min_support: float = 0.002
) -> DataFrame:
    """Return ``(year, word, estimate, total)`` for each year's heavy hitters.

    Includes every word that accounts for at least ``min_support`` of the year's ``total``, and no
    word below half that threshold.
    """
    # A frequent-items sketch with m counters has an error of at most 3.5 / m of the total, which is
    # min_support / 4 here.
    num_counters = math.ceil(14 / min_support)
    threshold = 0.75 * min_support
    candidates = expr(
        f"approx_top_k(word, {math.ceil(2 / min_support)}, {num_counters})"
    )
    return (
        explode_title_words(filter_valid_dates(questions), stop_words, keep_empty=False)
        .groupBy("year")
        .agg(candidates.alias("candidates"), count("*").alias("total"))
        .select("year", inline("candidates").alias("word", "estimate"), "total")
        .filter(col("estimate") >= threshold * col("total"))
    )


def word_summaries(questions: DataFrame, stop_words: DataFrame) -> DataFrame:
    """Build a count-min sketch of each year's words as ``(year, layer, bucket, n)`` rows.

    Each year has at most ``SKETCH_DEPTH x SKETCH_WIDTH`` rows, regardless of vocabulary size.
    """
    words = explode_title_words(
        filter_valid_dates(questions), stop_words, keep_empty=False
    )
    cells = words.select("year", _explode_sketch_cells(col("word")))
    return cells.groupBy("year", "layer", "bucket").agg(count("*").alias("n"))


def estimate_mentions(sketches: DataFrame, terms: DataFrame) -> DataFrame:
    """Query stored sketches for ``(year, term, estimate, total)``. Estimates never undercount."""
    totals = (
        sketches.filter(col("layer") == 0)
        .groupBy("year")
        .agg(F.sum("n").alias("total"))
    )
    term_years = terms.select("term", explode_year_totals(totals))
    cells = term_years.select("*", _explode_sketch_cells(col("term")))
    return (
        cells.join(sketches, ["year", "layer", "bucket"], "left")
        .groupBy("year", "term", "total")
        .agg(F.min(coalesce("n", lit(0))).alias("estimate"))
        .select("year", "term", "estimate", "total")
    )


def _distinct_sketch(value: Column) -> Column:
    return hll_sketch_agg(value, DISTINCT_PRECISION)


def _explode_sketch_cells(word: Column) -> Column:
    """Return a generator column that emits the word's hash ``bucket`` for each ``layer``."""
    buckets = [pmod(xxhash64(lit(i), word), SKETCH_WIDTH) for i in range(SKETCH_DEPTH)]
    return posexplode(array(*buckets)).alias("layer", "bucket")
