"""Queries that publish tables and update them incrementally. Each is safe to rerun."""

from pyspark.sql import DataFrame, SparkSession

from forumscope.jobs import publish
from forumscope.jobs.merge_feed import QuestionStore
from forumscope.jobs.word_counts import WordCountStore
from forumscope.plans.normalize import type_questions
from forumscope.queries.sql import (
    LATEST_VERSIONS_SQL,
    FORUM_CTES,
    build_forum_ctes,
    build_typed_questions_sql,
)
from forumscope.sources.forum import Forum
from forumscope.sources.workspace import make_unique_path


def publish_tagged_questions(
    spark: SparkSession, data: str, output: str | None = None
) -> DataFrame:
    """Write a typed table of questions with their tags, partitioned by year."""
    forum = Forum(spark, data)
    output_path = output or make_unique_path(spark, "published")
    return publish.publish_tagged_questions(
        forum.spread_table("questions"), forum.tags, output_path
    )


PUBLISH_TAGGED_QUESTIONS_SQL = f"""{FORUM_CTES}
SELECT id, owner_user_id, score, title, year, month, hour,
       coalesce((SELECT list(tag ORDER BY tag) FROM tags WHERE tags.id = typed.id), []) AS tags
FROM typed WHERE year IS NOT NULL AND score IS NOT NULL"""


def merge_question_feed(
    spark: SparkSession, data: str, output: str | None = None
) -> DataFrame:
    """Upsert new and changed questions from the feed into the stored questions table."""
    forum = Forum(spark, data)
    store = QuestionStore(spark, output or make_unique_path(spark, "merged"))
    store.start(forum.table("questions"))
    store.upsert(forum.table("question_feed"))
    return store.read()


MERGE_QUESTION_FEED_SQL = f"""
SELECT *, CASE WHEN id IN (SELECT id FROM questions) THEN 'updated' ELSE 'inserted' END AS status
FROM ({LATEST_VERSIONS_SQL})
UNION ALL
SELECT *, NULL, 'kept' FROM questions WHERE id NOT IN (SELECT id FROM question_feed)"""


def refresh_word_counts(
    spark: SparkSession, data: str, output: str | None = None
) -> DataFrame:
    """Incrementally update the stored yearly word counts from the feed."""
    forum = Forum(spark, data)
    output_path = output or make_unique_path(spark, "word_counts")
    store = WordCountStore(forum.spread_questions, forum.stop_words, output_path)
    store.start()
    store.refresh(type_questions(forum.table("question_feed")))
    return store.read()


_YEARLY_COUNTS_SQL = (
    "SELECT year, word, count(*) AS n FROM words WHERE year IS NOT NULL GROUP BY ALL"
)

REFRESH_WORD_COUNTS_SQL = f"""
SELECT year, word, coalesce(archive.n, 0) AS old_n, coalesce(merged.n, 0) AS n
FROM ({FORUM_CTES} {_YEARLY_COUNTS_SQL}) archive
FULL JOIN ({build_forum_ctes(build_typed_questions_sql(f"({MERGE_QUESTION_FEED_SQL})"))} {_YEARLY_COUNTS_SQL}) merged
USING (year, word)"""
