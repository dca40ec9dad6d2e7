"""Tests that compare sketch-based estimates with exact counts."""

from bisect import bisect_left, bisect_right

import pytest
from pyspark.sql.functions import coalesce, col, lit, when

from forumscope.plans import estimates as plans
from forumscope.queries import estimates
from forumscope.queries.sql import FORUM_CTES
from forumscope.sources.snapshots import SnapshotTable
from tests.support import collect_sorted_rows, query_duckdb

WORD_COUNTS_SQL = f"""{FORUM_CTES}
SELECT year, word, count(*), sum(count(*)) OVER (PARTITION BY year)
FROM real_words WHERE year IS NOT NULL GROUP BY year, word"""


@pytest.fixture(params=["sample_forum", "awkward_forum"])
def folder(request):
    return request.getfixturevalue(request.param)


def test_distinct_profile_is_within_three_percent(spark, folder):
    exact = query_duckdb(
        folder,
        f"""{FORUM_CTES}
        SELECT coalesce(year::TEXT, 'all'), count(DISTINCT id), count(DISTINCT asker),
               count(DISTINCT word)
        FROM typed LEFT JOIN real_words USING (id, year)
        WHERE year IS NOT NULL GROUP BY ROLLUP (year) ORDER BY 1""",
    )
    estimated = collect_sorted_rows(estimates.approx_distinct_profile(spark, folder))
    assert [row[:2] for row in estimated] == [row[:2] for row in exact]
    for estimated_row, exact_row in zip(estimated, exact, strict=True):
        assert estimated_row[2:] == pytest.approx(exact_row[2:], rel=0.03, abs=1)


def test_askers_per_tag_are_within_three_percent(spark, folder):
    statement = f"{FORUM_CTES} SELECT tag, count(DISTINCT asker) n FROM tagged GROUP BY tag HAVING n > 0"
    estimated = dict(
        collect_sorted_rows(estimates.approx_askers_per_tag(spark, folder))
    )
    assert estimated == pytest.approx(dict(query_duckdb(folder, statement)), rel=0.03)


def test_asker_estimate_is_accurate_at_high_cardinality(spark):
    questions_df = spark.range(300_000).withColumn(
        "owner_user_id", col("id").cast("string")
    )
    tags_df = questions_df.select("id", lit("java").alias("tag"))
    estimated_df = plans.approx_askers_per_tag(questions_df, tags_df)
    assert collect_sorted_rows(estimated_df) == [
        ("java", pytest.approx(300_000, rel=0.03))
    ]


def test_quantiles_are_observed_scores_within_rank_error(spark, folder):
    statement = f"""{FORUM_CTES}
    SELECT tag, list(score ORDER BY score) FROM tagged WHERE score IS NOT NULL GROUP BY tag"""
    exact = dict(query_duckdb(folder, statement))
    estimated = collect_sorted_rows(estimates.approx_score_quantiles(spark, folder))
    assert len(estimated) == len(exact)
    for tag, n, *quantiles in estimated:
        scores = exact[tag]
        assert n == len(scores)
        for probability, value in zip((0.5, 0.9, 0.99), quantiles, strict=True):
            assert value in scores
            assert bisect_left(scores, value) <= (probability + 0.002) * n + 1
            assert bisect_right(scores, value) >= (probability - 0.002) * n - 1


def test_frequent_words_include_heavy_hitters_and_exclude_rare_words(spark, folder):
    exact = {
        (year, word): (n, total)
        for year, word, n, total in query_duckdb(folder, WORD_COUNTS_SQL)
    }
    estimated = collect_sorted_rows(estimates.approx_frequent_words(spark, folder))
    for year, word, estimate, total in estimated:
        n, exact_total = exact[year, word]
        assert total == exact_total
        assert n >= 0.001 * total
        assert abs(estimate - n) <= 0.0005 * total
    heavy_hitters = {key for key, (n, total) in exact.items() if n >= 0.002 * total}
    assert heavy_hitters <= {row[:2] for row in estimated}


def test_frequent_words_are_found_when_vocabulary_exceeds_sketch_capacity(spark):
    word = when(col("id") % 450 == 0, "common").when(col("id") % 1100 == 1, "scarce")
    title = coalesce(word, col("id").cast("string"))
    questions_df = spark.range(400_000).select(
        lit(2015).alias("year"), title.alias("title")
    )
    estimated_df = plans.approx_frequent_words(
        questions_df, spark.createDataFrame([], "word string")
    )
    assert collect_sorted_rows(estimated_df) == [
        (2015, "common", pytest.approx(889, abs=200), 400_000)
    ]


def test_term_counts_never_underestimate_and_rarely_exceed_error_bound(spark, folder):
    counts = query_duckdb(folder, WORD_COUNTS_SQL)
    exact = {(year, word): n for year, word, n, _ in counts}
    totals = {year: total for year, _, _, total in counts}
    terms = [term for (term,) in query_duckdb(folder, "SELECT term FROM tracked_terms")]
    estimated = collect_sorted_rows(estimates.approx_term_counts(spark, folder))
    assert [row[:2] for row in estimated] == sorted(
        (y, term) for y in totals for term in terms
    )
    errors = [
        (n - exact.get((year, term), 0)) / totals[year]
        for year, term, n, _ in estimated
    ]
    assert all(total == totals[year] for year, _, _, total in estimated)
    assert min(errors) >= 0
    assert sum(error > 0.0001 for error in errors) <= 0.01 * len(errors)


def test_stored_sketches_estimate_counts_for_untracked_terms(
    spark, awkward_forum, tmp_path
):
    estimates.approx_term_counts(spark, awkward_forum, str(tmp_path))
    terms_df = spark.createDataFrame([("größe",)], "term string")
    estimated_df = plans.estimate_mentions(
        SnapshotTable(spark, str(tmp_path)).read(), terms_df
    )
    exact = [
        row for row in query_duckdb(awkward_forum, WORD_COUNTS_SQL) if row[1] == "größe"
    ]
    assert collect_sorted_rows(estimated_df.filter("estimate > 0")) == sorted(exact)
