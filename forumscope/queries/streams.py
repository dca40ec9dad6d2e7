"""Queries that run each streaming job until all available input is processed.

When rerun with the same ``output``, a query reads only the files added since the previous run. To
run a job continuously, start it from :mod:`forumscope.streaming` with a trigger interval.
"""

from pyspark.sql import DataFrame, SparkSession

from forumscope.plans.normalize import PUBLISHED_COLUMNS, type_questions
from forumscope.queries.sql import (
    ACCEPTED_RECORDS_SQL,
    LATEST_VERSIONS_SQL,
    FORUM_CTES,
    build_typed_questions_sql,
)
from forumscope.sources.forum import Forum
from forumscope.sources.workspace import make_unique_path
from forumscope.streaming import counts, leaders, load
from forumscope.streaming.sinks import StreamingSink


def stream_load_questions(
    spark: SparkSession, data: str, output: str | None = None
) -> DataFrame:
    """Ingest a stream of question CSV lines exactly once, quarantining malformed lines."""
    sink = _create_sink(spark, output)
    lines = Forum(spark, data).stream("question_lines")
    load.start_question_load(lines, sink).awaitTermination()
    return load.read_loaded_questions(lines, sink).accepted.select(
        "line_id", *PUBLISHED_COLUMNS
    )


STREAM_LOAD_QUESTIONS_SQL = f"""
SELECT line_id, id, owner_user_id, score, title, year, month, hour FROM ({ACCEPTED_RECORDS_SQL})"""


def stream_hour_activity(
    spark: SparkSession, data: str, output: str | None = None
) -> DataFrame:
    """Count feed questions per year and hour of day, deduplicating updates and redeliveries."""
    sink = _create_sink(spark, output)
    feed = type_questions(Forum(spark, data).stream("question_feed"))
    counts.start_hour_activity(feed, sink).awaitTermination()
    return sink.read()


STREAM_HOUR_ACTIVITY_SQL = f"""
SELECT year, hour, count(DISTINCT id) AS n FROM ({build_typed_questions_sql("question_feed")})
WHERE year IS NOT NULL GROUP BY year, hour"""


def stream_term_trend(
    spark: SparkSession, data: str, output: str | None = None
) -> DataFrame:
    """Count mentions of the tracked terms in seven-day sliding windows."""
    sink = _create_sink(spark, output)
    forum = Forum(spark, data)
    questions = type_questions(forum.stream("questions"))
    counts.start_term_trend(
        questions, forum.stop_words, forum.terms, sink
    ).awaitTermination()
    return sink.read().drop("year")


STREAM_TERM_TREND_SQL = f"""{FORUM_CTES}
SELECT created_at::DATE - age::INT AS window_start, term, list_name, count(*) AS n
FROM real_words JOIN tracked_terms ON word = term, range(7) days(age)
WHERE year IS NOT NULL GROUP BY ALL"""


def stream_top_questions(
    spark: SparkSession, data: str, output: str | None = None
) -> DataFrame:
    """Maintain a leaderboard of the feed's top 20 questions as scores increase or decrease."""
    sink = _create_sink(spark, output)
    feed = type_questions(Forum(spark, data).stream("question_feed"))
    leaders.start_top_questions(feed, sink).awaitTermination()
    return sink.read()


STREAM_TOP_QUESTIONS_SQL = f"""
SELECT row_number() OVER (ORDER BY score DESC, id)::INT AS rank, id, score, title, exported_at
FROM ({build_typed_questions_sql(f"({LATEST_VERSIONS_SQL})")}) WHERE score IS NOT NULL QUALIFY rank <= 20"""


def stream_top_tags(
    spark: SparkSession, data: str, output: str | None = None
) -> DataFrame:
    """Maintain a leaderboard of the 20 most frequent tags, deduplicating redelivered rows."""
    sink = _create_sink(spark, output)
    leaders.start_top_tags(
        Forum(spark, data).stream("question_tags"), sink
    ).awaitTermination()
    return sink.read()


STREAM_TOP_TAGS_SQL = f"""{FORUM_CTES}
SELECT row_number() OVER (ORDER BY count(*) DESC, tag)::INT AS rank, tag, count(*) AS n
FROM tags GROUP BY tag QUALIFY rank <= 20"""


def stream_tag_months(
    spark: SparkSession, data: str, output: str | None = None
) -> DataFrame:
    """Join the question and tag streams and count questions per tag and month."""
    sink = _create_sink(spark, output)
    forum = Forum(spark, data)
    questions = type_questions(forum.stream("questions"))
    counts.start_tag_months(
        questions, forum.stream("question_tags"), sink
    ).awaitTermination()
    return sink.read()


STREAM_TAG_MONTHS_SQL = f"""{FORUM_CTES}
SELECT year, month, tag, count(*) AS n FROM tagged WHERE year IS NOT NULL GROUP BY ALL"""


def _create_sink(spark: SparkSession, output: str | None) -> StreamingSink:
    return StreamingSink(spark, output or make_unique_path(spark, "stream"))
