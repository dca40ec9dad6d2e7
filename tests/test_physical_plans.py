"""Tests for the Spark physical plan properties that determine query scalability."""

import re

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, md5, when

from forumscope.plans import activity, profile, trends
from forumscope.plans.normalize import join_distinct_tags
from forumscope.plans.tags import tag_keywords
from forumscope.queries.catalog import all_queries
from forumscope.sources.forum import Forum
from tests.support import get_physical_plan, settings

QUERIES = all_queries()


def get_scanned_columns(plan):
    schemas = re.findall(r"ReadSchema: struct<(.*)>", plan)
    return sorted(re.findall(r"(\w+):", schema) for schema in schemas)


@pytest.mark.parametrize(
    ("name", "expected"),
    [
        ("questions_per_year", [["creation_date"]]),
        ("question_profile", [["id", "owner_user_id", "creation_date", "score"]]),
        ("top_tags", [["tag"]]),
        ("approx_score_quantiles", [["id", "score"], ["id", "tag"]]),
    ],
)
def test_each_table_is_scanned_once_with_column_pruning(
    spark, sample_forum, name, expected
):
    assert (
        get_scanned_columns(get_physical_plan(QUERIES[name].run(spark, sample_forum)))
        == expected
    )


def test_term_counts_scans_titles_once_without_python_udfs(spark, sample_forum):
    forum = Forum(spark, sample_forum)
    plan = get_physical_plan(
        trends.term_counts(forum.questions, forum.stop_words, forum.terms)
    )
    assert get_scanned_columns(plan) == [
        ["creation_date", "title"],
        ["term", "list_name", "list_pos"],
    ]
    assert not re.search("Python|Arrow|UDF", plan)


@pytest.mark.parametrize("name", ["top_questions", "top_words", "top_tags"])
def test_top_k_queries_avoid_global_sort(spark, sample_forum, name):
    plan = get_physical_plan(QUERIES[name].run(spark, sample_forum))
    assert "TakeOrderedAndProject" in plan
    assert "rangepartitioning" not in plan


@pytest.mark.usefixtures("as_if_huge")
@pytest.mark.parametrize(
    "name", ["top_questions_per_tag", "rising_words", "tag_keywords"]
)
def test_window_group_limit_is_applied_before_shuffle(spark, awkward_forum, name):
    plan = get_physical_plan(QUERIES[name].run(spark, awkward_forum))
    assert re.search(r"Exchange hashpartitioning.*\n.*WindowGroupLimit .*Partial", plan)


def test_year_filter_prunes_published_table_partitions(spark, awkward_forum):
    published = QUERIES["publish_tagged_questions"].run(spark, awkward_forum)
    plan = get_physical_plan(activity.hour_distribution(published, [2014, 2015]))
    assert re.search(r"PartitionFilters: \[year#\d+ IN \(2014,2015\)\]", plan)
    assert get_scanned_columns(plan) == [["hour"]]


def test_join_distinct_tags_uses_skew_join_for_hot_key(spark):
    skewed_id = when(col("id") % 3 > 0, col("id")).otherwise(0).alias("id")
    tags = spark.range(60_000).select(
        skewed_id, md5(col("id").cast("string")).alias("tag")
    )
    skew_join_conf = {
        "spark.sql.autoBroadcastJoinThreshold": -1,
        "spark.sql.shuffle.partitions": 32,
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "50k",
        "spark.sql.adaptive.coalescePartitions.minPartitionSize": "10k",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "100k",
    }
    with settings(spark, skew_join_conf):
        agg_df = join_distinct_tags(spark.range(60_000), tags).agg(
            F.count("tag"), F.max("tag")
        )
        assert agg_df.collect()[0][0] == 60_000
    assert "skew=true" in get_physical_plan(agg_df)


def get_keyword_count_plan(spark, monkeypatch, tags):
    """Return the executed plan for the (tag, word) counts over 60,000 identical titles."""
    plans = []

    def capture_plan(counts):
        counts.collect()
        plans.append(get_physical_plan(counts).partition("== Initial Plan ==")[0])
        return counts

    monkeypatch.setattr("forumscope.plans.tags.checkpoint", capture_plan)
    questions = spark.range(60_000).withColumn("title", lit("Sort the list"))
    tag_keywords(questions, tags, spark.sql("SELECT 'the' AS word"))
    return plans[0]


def test_tag_keywords_shuffles_tags_once_and_tokenizes_after_join(spark, monkeypatch):
    tags = spark.range(3000).selectExpr("id div 3 AS id", "string(id % 7) AS tag")
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": -1}):
        plan = get_keyword_count_plan(spark, monkeypatch, tags)
    shuffles = re.findall(
        r"Exchange hashpartitioning\((.*), \d+\)", re.sub(r"#\d+L?", "", plan)
    )
    assert shuffles == ["tag, word", "id", "id"]
    assert "split(text" in plan.partition("SortMergeJoin")[0]


def test_tag_keywords_uses_skew_join_for_hot_key(spark, monkeypatch):
    tags = spark.range(60_000).selectExpr(
        "if(id % 3 > 0, id, 0) AS id", "md5(string(id)) AS tag"
    )
    skew_join_conf = {
        "spark.sql.autoBroadcastJoinThreshold": -1,
        "spark.sql.shuffle.partitions": 32,
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "50k",
        "spark.sql.adaptive.coalescePartitions.minPartitionSize": "10k",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "100k",
    }
    with settings(spark, skew_join_conf):
        assert "skew=true" in get_keyword_count_plan(spark, monkeypatch, tags)


@pytest.mark.parametrize("count", [1000, 3000])
def test_input_audit_scales_shuffle_partitions_with_row_count(spark, count):
    questions = spark.range(count).selectExpr(
        "id % 900 AS id",
        "2010 AS year",
        "1D AS score",
        "'a' AS title",
        "'7' AS owner_user_id",
    )
    tags = spark.range(count).selectExpr(
        "if(id % 2 = 0, 0, NULL) AS id", "string(id % 10) AS tag"
    )
    with settings(spark, {"spark.forumscope.taskRows": 200}):
        audit = profile.input_audit(questions, tags)
    shuffles = re.findall(
        r"Exchange hashpartitioning.*, (\d+)\), (\w+)", get_physical_plan(audit)
    )
    assert shuffles == [(str(count // 100), "REPARTITION_BY_NUM")] * 2
    failures = {row.check_name: row.failed for row in audit.collect() if row.failed}
    untagged = count - len(range(0, count, 900))
    assert failures == {
        "untagged": untagged,
        "orphan_tag": count // 2,
        "repeated_tag": count - 10,
    }
