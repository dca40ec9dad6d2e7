"""Precomputed counts and embeddings for looking up any word or tag without retraining."""

from collections.abc import Iterable
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    lit,
    lower,
    sort_array,
    struct,
)

from forumscope.operators.joins import broadcast_if_small
from forumscope.operators.lists import keep_listed
from forumscope.operators.parallel import side_by_side
from forumscope.operators.vector_search import nearest
from forumscope.plans.activity import filter_years
from forumscope.plans.embeddings import tag_embeddings, title_embeddings
from forumscope.plans.tags import tag_trend
from forumscope.plans.trends import TREND_YEARS, explode_years
from forumscope.plans.words import yearly_word_counts
from forumscope.sources.snapshots import SnapshotTable
from forumscope.sources.workspace import stage


class TermStore:
    """Yearly counts and embeddings for all title words and tags, stored as tables in ``folder``."""

    def __init__(self, spark: SparkSession, folder: str):
        self._spark, self._folder = spark, folder

    def build(
        self, questions: DataFrame, tags: DataFrame, stop_words: DataFrame
    ) -> None:
        """Build counts and embeddings from all typed questions and tags, overwriting each table."""

        def write_table(name, build_df, *partition_by):
            self._table(name).write(build_df(), partition_by)

        count_words = partial(yearly_word_counts, questions, stop_words)
        side_by_side(
            self._spark,
            partial(
                write_table,
                "word_vectors",
                partial(title_embeddings, questions, stop_words),
            ),
            partial(write_table, "tag_vectors", partial(tag_embeddings, tags)),
            partial(write_table, "word_counts", count_words, "year"),
            partial(
                write_table, "tag_counts", partial(tag_trend, questions, tags), "year"
            ),
        )

    def look_up(
        self, queries: DataFrame, years: Iterable[int] = TREND_YEARS, k: int = 10
    ) -> DataFrame:
        """Return ``(kind, query, year, n, neighbours, similarities)`` for a one-column query table.

        Each query is looked up lowercased as a ``word`` and unchanged as a ``tag``. The arrays hold
        its ``k`` nearest neighbours other than itself, nearest first, and are empty if it has no
        embedding.
        """
        queries = stage(queries.toDF("query").dropna().distinct())
        years = list(years)
        word_results = self._answers(queries, "word", lower("query"), years, k)
        return word_results.union(self._answers(queries, "tag", col("query"), years, k))

    def _answers(
        self,
        queries: DataFrame,
        kind: str,
        lookup_key: Column,
        years: list[int],
        k: int,
    ) -> DataFrame:
        keyed_queries = queries.withColumn("id", lookup_key)
        query_ids = keyed_queries.select("id").distinct()
        counts, vectors = (
            self._table(f"{kind}_{name}").read().withColumnRenamed(kind, "id")
            for name in ("counts", "vectors")
        )
        counts = keep_listed(filter_years(counts, years), "id", query_ids).select(
            "id", "year", "n"
        )
        query_vectors = vectors.join(broadcast_if_small(query_ids), "id", "left_semi")
        sorted_by_rank = sort_array(
            collect_list(struct("rank", "neighbour", "similarity"))
        )
        neighbours = (
            nearest(query_vectors, vectors, k, skip_own=True)
            .groupBy("id")
            .agg(sorted_by_rank.alias("best"))
        )
        return (
            keyed_queries.select("*", explode_years(years))
            .join(counts, ["id", "year"], "left")
            .join(neighbours, "id", "left")
            .select(
                lit(kind).alias("kind"),
                "query",
                "year",
                coalesce("n", lit(0)).alias("n"),
                coalesce("best.neighbour", array()).alias("neighbours"),
                coalesce("best.similarity", array()).alias("similarities"),
            )
        )

    def _table(self, name: str) -> SnapshotTable:
        return SnapshotTable(self._spark, f"{self._folder}/{name}")
