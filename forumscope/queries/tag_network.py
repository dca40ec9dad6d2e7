"""Queries on the tag co-occurrence graph."""

from pyspark.sql import DataFrame, SparkSession

from forumscope.plans import tag_network
from forumscope.queries.sql import FORUM_CTES
from forumscope.sources.forum import Forum

_TAG_EDGE_CTES = f"""{FORUM_CTES},
uses AS (SELECT *, count(*) OVER (PARTITION BY tag) AS size FROM tags),
links AS (
    SELECT a.tag AS tag_a, b.tag AS tag_b, a.size AS size_a, b.size AS size_b, count(*) AS n
    FROM uses a JOIN uses b ON a.id = b.id AND a.tag <> b.tag GROUP BY ALL)"""


def tag_cooccurrence(spark: SparkSession, data: str) -> DataFrame:
    """Compute the co-occurrence count, Jaccard similarity and lift for each tag pair."""
    return tag_network.tag_cooccurrence(Forum(spark, data).tags)


TAG_COOCCURRENCE_SQL = f"""{_TAG_EDGE_CTES}
SELECT tag_a, tag_b, n, n / (size_a + size_b - n) AS jaccard,
       n * (SELECT count(DISTINCT id) FROM tags) / (size_a * size_b) AS lift
FROM links WHERE tag_a < tag_b"""


def tag_pagerank(spark: SparkSession, data: str) -> DataFrame:
    """Compute each tag's PageRank in the co-occurrence graph."""
    return tag_network.tag_pagerank(Forum(spark, data).tags)


def tag_communities(spark: SparkSession, data: str) -> DataFrame:
    """Detect technology communities in the full tag co-occurrence graph."""
    return tag_network.tag_communities(Forum(spark, data).tags)


def tag_families(spark: SparkSession, data: str) -> DataFrame:
    """Group tags into families: connected components over strong co-occurrence edges."""
    return tag_network.tag_families(Forum(spark, data).tags)


TAG_FAMILIES_SQL = f"""{_TAG_EDGE_CTES},
strong AS (SELECT * FROM links WHERE n >= 2 AND 20 * n >= size_a + size_b - n),
reach(tag, other) AS (
    SELECT tag, tag FROM tags
    UNION SELECT tag, tag_b FROM reach JOIN strong ON other = tag_a)
SELECT tag, min(other) AS family, count(*) AS family_size FROM reach GROUP BY tag"""


def frequent_tag_sets(spark: SparkSession, data: str) -> DataFrame:
    """Mine frequent itemsets of tags to identify technology stacks."""
    return tag_network.frequent_tag_sets(Forum(spark, data).tags)


FREQUENT_TAG_SETS_SQL = f"""{FORUM_CTES},
baskets AS (SELECT count(DISTINCT id) AS total FROM tags),
held(id, items) AS (
    SELECT id, [tag] FROM tags
    UNION ALL
    SELECT id, list_append(items, tag) FROM held JOIN tags USING (id), baskets WHERE tag > items[-1]
    QUALIFY count(*) OVER (PARTITION BY items, tag) >= greatest(5, total / 1000))
SELECT items AS tags, count(*) AS n, n / total AS support
FROM held, baskets WHERE len(items) > 1 GROUP BY items, total"""
