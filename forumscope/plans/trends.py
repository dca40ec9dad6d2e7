"""Yearly trends in mentions of languages, editors and other words.

A mention is a title token that matches the term exactly, so ``sql?`` does not match ``sql``. Each
report scans the titles once, regardless of how many terms and years it covers.
"""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_contains,
    array_distinct,
    array_union,
    broadcast,
    coalesce,
    col,
    collect_list,
    collect_set,
    count_if,
    create_map,
    desc,
    explode,
    isnotnull,
    isnull,
    lit,
    sort_array,
    try_divide,
    when,
)

from forumscope.functions.text import tokenize
from forumscope.operators.joins import broadcast_if_small
from forumscope.operators.lists import drop_listed, keep_listed, keep_listed_elements
from forumscope.operators.ranking import rank_small_groups, top_k_per_group
from forumscope.plans.activity import filter_years
from forumscope.plans.normalize import filter_valid_dates
from forumscope.plans.words import explode_title_words, yearly_word_counts
from forumscope.sources.workspace import checkpoint

LANGUAGES = "language"
EDITORS = "editor"
TREND_YEARS = range(2008, 2017)


def term_list(terms: DataFrame, list_name: str) -> DataFrame:
    """Return the terms that belong to ``list_name``."""
    return terms.filter(col("list_name") == list_name)


def find_mentions(
    questions: DataFrame, stop_words: DataFrame, terms: DataFrame
) -> DataFrame:
    """Return one row per ``term`` mention in each question's title, batch or streaming."""
    tokens = questions.withColumn("term", explode(tokenize("title"))).drop("title")
    return keep_listed(tokens, "term", _exclude_stop_words(terms, stop_words))


def find_occurrences(
    questions: DataFrame, stop_words: DataFrame, year: int, word: str
) -> DataFrame:
    """Return ``(id, year, word)`` for each occurrence of ``word`` in titles from ``year``."""
    words = explode_title_words(filter_years(questions, [year]), stop_words)
    return words.filter(col("word") == word).select("id", "year", "word")


def tokens_per_year(
    questions: DataFrame, stop_words: DataFrame, years: Iterable[int] = TREND_YEARS
) -> DataFrame:
    """Return the token count for each of ``years`` as ``(year, n)``, including zero counts."""
    years = list(years)
    words = explode_title_words(filter_years(questions, years), stop_words)
    return sum_per_year(words.withColumn("n", lit(1)), years)


def sum_per_year(
    word_counts: DataFrame, years: Iterable[int] = TREND_YEARS
) -> DataFrame:
    """Compute :func:`tokens_per_year` from pre-aggregated ``(year, word, n)`` counts."""
    counts = word_counts.groupBy("year").agg(F.sum("n").alias("count"))
    all_years = word_counts.sparkSession.range(1, numPartitions=1).select(
        explode_years(years)
    )
    return _join_counts(all_years, counts)


def term_counts(
    questions: DataFrame,
    stop_words: DataFrame,
    terms: DataFrame,
    years: Iterable[int] = TREND_YEARS,
) -> DataFrame:
    """Return the mention count ``n`` per term and ``year``, including zero counts."""
    years = list(years)
    counts = (
        find_mentions(filter_years(questions, years), stop_words, terms)
        .groupBy("year", "term")
        .count()
    )
    return _join_counts(terms.select(explode_years(years), "*"), counts)


def compute_term_trend(
    questions: DataFrame,
    stop_words: DataFrame,
    terms: DataFrame,
    list_name: str,
    years: Iterable[int] = TREND_YEARS,
) -> DataFrame:
    """Rank a list's terms by yearly mentions as ``(year, term, n, rank)``; ties keep list order."""
    return _rank_terms(
        term_counts(questions, stop_words, term_list(terms, list_name), years)
    )


def compute_term_trend_from_counts(
    word_counts: DataFrame,
    terms: DataFrame,
    list_name: str,
    years: Iterable[int] = TREND_YEARS,
) -> DataFrame:
    """Like :func:`compute_term_trend`, but from pre-aggregated ``(year, word, n)`` counts."""
    terms = term_list(terms, list_name)
    counts = word_counts.selectExpr("year", "word AS term", "n AS count")
    counts = keep_listed(counts, "term", terms.select("term"))
    return _rank_terms(_join_counts(terms.select(explode_years(years), "*"), counts))


def compute_term_share_trend(
    questions: DataFrame, stop_words: DataFrame, terms: DataFrame
) -> DataFrame:
    """Compute each term's yearly mentions per 10,000 words, and the year-over-year ratio.

    Normalizing by word count separates a term's growth from overall forum growth.
    """
    words = explode_title_words(filter_valid_dates(questions), stop_words)
    tracked_terms = broadcast_if_small(terms.select("term"))
    # Untracked words get a null term, so they form a single group per year.
    labelled_words = words.join(tracked_terms, col("word") == col("term"), "left")
    counts = checkpoint(labelled_words.groupBy("year", "term").count())
    totals = counts.groupBy("year").agg(F.sum("count").alias("total"))
    grid = terms.select("term", "list_name", explode_year_totals(totals))
    shares = _join_counts(grid, counts).withColumn(
        "per_10k", 1e4 * col("n") / col("total")
    )
    prev_year_window = Window.partitionBy("term").orderBy("year").rangeBetween(-1, -1)
    growth = try_divide("per_10k", F.max("per_10k").over(prev_year_window))
    return shares.select(
        "term", "list_name", "year", "n", "per_10k", growth.alias("growth")
    )


def rising_words(questions: DataFrame, stop_words: DataFrame, k: int = 20) -> DataFrame:
    """Return each year's top ``k`` words by ``rise = n / (previous_n + 1)``.

    A year is excluded if the previous year has no words to use as a baseline.
    """
    counts = checkpoint(yearly_word_counts(questions, stop_words, keep_empty=False))
    years_with_baseline = counts.select((col("year") + 1).alias("year")).distinct()
    # Each word's window partition has at most one row per year.
    prev_year_window = Window.partitionBy("word").orderBy("year").rangeBetween(-1, -1)
    word_growth = (
        counts.withColumn(
            "previous_n", coalesce(F.max("n").over(prev_year_window), lit(0))
        )
        .withColumn("rise", col("n") / (col("previous_n") + 1))
        .join(broadcast(years_with_baseline), "year", "left_semi")
    )
    return top_k_per_group(word_growth, "year", [desc("rise"), desc("n"), "word"], k)


def count_language_editor_mentions(
    questions: DataFrame, stop_words: DataFrame, terms: DataFrame
) -> DataFrame:
    """Count the titles that mention each language-editor pair as ``n``, including zero counts.

    ``share`` divides ``n`` by the number of titles that mention the language. Titles are
    pre-aggregated by their set of mentioned terms, and pairs are generated only from those sets.
    """
    languages, editors = (
        term_list(terms, name).select("term") for name in (LANGUAGES, EDITORS)
    )
    term_sets = (
        _extract_mentioned_terms(questions, stop_words, terms).groupBy("named").count()
    )
    term_sets = term_sets.withColumns(
        {"languages": col("named"), "editors": col("named")}
    )
    term_sets = keep_listed_elements(term_sets, "languages", languages)
    term_sets = keep_listed_elements(term_sets, "editors", editors)

    # Append a null editor to every set, so rows with a null editor hold the per-language totals.
    pairs = term_sets.withColumn("language", explode("languages")).select(
        "language", explode(array_append("editors", None)).alias("editor"), "count"
    )
    all_editors = editors.agg(collect_list("term")).scalar()
    zero_counts = languages.select("term", all_editors.alias("editors"))
    zero_counts = zero_counts.select("term", explode("editors"), lit(0))
    counts = (
        pairs.union(zero_counts)
        .groupBy("language", "editor")
        .agg(F.sum("count").alias("n"))
    )
    language_total = F.max(when(isnull("editor"), col("n"))).over(
        Window.partitionBy("language")
    )
    return counts.withColumn("share", try_divide("n", language_total)).filter(
        isnotnull("editor")
    )


def compare_title_and_tag_mentions(
    questions: DataFrame, tags: DataFrame, stop_words: DataFrame, terms: DataFrame
) -> DataFrame:
    """For each term, count the questions that have it in the title, in the tags, and in both."""
    tracked_tags = keep_listed(tags, "tag", terms.select("term"))
    tag_sets = tracked_tags.groupBy("id").agg(collect_set("tag").alias("tagged"))
    joined = _extract_mentioned_terms(questions, stop_words, terms).join(
        tag_sets, "id", "left"
    )
    title_or_tag_terms = array_union("named", coalesce("tagged", "named"))
    in_title, in_tags = (
        array_contains(name, col("term")) for name in ("named", "tagged")
    )
    counts = (
        joined.withColumn("term", explode(title_or_tag_terms))
        .groupBy("term")
        .agg(
            count_if(in_title).alias("in_title"),
            count_if(in_tags).alias("in_tags"),
            count_if(in_title & in_tags).alias("in_both"),
        )
    )
    shares = {
        "tagged_share": try_divide("in_both", "in_title"),
        "named_share": try_divide("in_both", "in_tags"),
    }
    all_term_counts = terms.select("term", "list_name").join(counts, "term", "left")
    return all_term_counts.fillna(0).withColumns(shares)


def explode_years(years: Iterable[int]) -> Column:
    """Return a generator column that expands each row into one row per ``year``."""
    return explode(lit(sorted(set(years))).cast("array<int>")).alias("year")


def explode_year_totals(totals: DataFrame) -> Column:
    """Return a generator column that expands each row into one row per ``(year, total)``.

    Years have four digits, so fewer than 10,000 rows are collected to the driver.
    """
    entries = [
        lit(value) for row in totals.select("year", "total").collect() for value in row
    ]
    return explode(create_map(*entries).cast("map<int, bigint>")).alias("year", "total")


def _rank_terms(counts: DataFrame) -> DataFrame:
    ranked = rank_small_groups(counts, [desc("n"), "list_pos"], within=["year"])
    return ranked.select("year", "term", "n", "rank")


def _exclude_stop_words(terms: DataFrame, stop_words: DataFrame) -> DataFrame:
    """Remove stop words from the term list, which avoids filtering them out of every title."""
    return drop_listed(terms.select("term"), "term", stop_words)


def _extract_mentioned_terms(
    questions: DataFrame, stop_words: DataFrame, terms: DataFrame
) -> DataFrame:
    """Return ``(id, named)`` with a sorted array of the distinct terms mentioned in each title."""
    tokens = questions.select("id", tokenize("title").alias("named"))
    mentions = keep_listed_elements(
        tokens, "named", _exclude_stop_words(terms, stop_words)
    )
    return mentions.withColumn("named", sort_array(array_distinct("named")))


def _join_counts(grid: DataFrame, counts: DataFrame) -> DataFrame:
    """Left join ``counts`` onto ``grid``, adding ``count`` as ``n`` with 0 for unmatched rows."""
    joined = grid.join(counts, counts.drop("count").columns, "left")
    return joined.select(*grid.columns, coalesce("count", lit(0)).alias("n"))
