"""Embeddings and similarity search for title words and tags.

``vectors`` is a DataFrame of ``(word or tag, n, vector)``. Training is non-deterministic, so save
the vectors once and run searches against the saved table.
"""

from collections.abc import Sequence

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, exists, isnotnull, lit, size

from forumscope.functions.vectors import distance, has_direction, mean_vector, unit
from forumscope.operators.baskets import to_sentences
from forumscope.operators.lists import drop_listed
from forumscope.operators.neighbour_index import Accuracy, all_neighbours
from forumscope.operators.vector_search import nearest
from forumscope.operators.word2vec import (
    SENTENCE_WORDS,
    SkipGram,
    learn_vectors,
    packed_sentence_vectors,
)
from forumscope.plans.normalize import drop_null_tags
from forumscope.plans.words import with_words
from forumscope.sources.workspace import checkpoint

# Query words and tags for the standard nearest-neighbour reports.
REPORT_WORDS = ("Javascript", "hadoop", "spark", "function", "ipython", "rstudio")
REPORT_TAGS = ("android",)


def title_embeddings(
    questions: DataFrame, stop_words: DataFrame, settings: SkipGram = SkipGram()
) -> DataFrame:
    """Train ``(word, n, vector)`` embeddings for frequent words, using each title as a sentence."""
    return learn_vectors(with_words(questions, stop_words), settings)


def tag_embeddings(tags: DataFrame, settings: SkipGram = SkipGram()) -> DataFrame:
    """Train ``(tag, n, vector)`` embeddings for frequent tags, with one sentence per question."""
    vectors = learn_vectors(
        to_sentences(drop_null_tags(tags), "id", "tag", SENTENCE_WORDS), settings
    )
    return vectors.withColumnRenamed("word", "tag")


def similar_words(
    vectors: DataFrame, words: Sequence[str] = REPORT_WORDS, k: int = 10
) -> DataFrame:
    """Find the ``k`` nearest neighbours of each word, ignoring case and skipping unknown words."""
    return _find_similar(vectors, "word", [word.lower() for word in words], k)


def similar_tags(
    vectors: DataFrame, tags: Sequence[str] = REPORT_TAGS, k: int = 10
) -> DataFrame:
    """Find the ``k`` nearest neighbours of each tag in ``tags``, skipping unknown tags."""
    return _find_similar(vectors, "tag", list(tags), k)


def word_neighbour_table(
    vectors: DataFrame, k: int = 10, accuracy: Accuracy = Accuracy(recall=0.96)
) -> DataFrame:
    """Return ``(word, rank, neighbour, similarity)`` for each word's approximate ``k``-NN."""
    neighbours = all_neighbours(vectors.withColumnRenamed("word", "id"), k, accuracy)
    return neighbours.withColumnRenamed("id", "word")


def expand_term_lists(vectors: DataFrame, terms: DataFrame, k: int = 20) -> DataFrame:
    """Find the ``k`` words nearest to each term list's centroid, excluding existing terms."""
    centroids = (
        vectors.join(terms, col("word") == col("term"))
        .select(col("list_name").alias("id"), unit(col("vector")).alias("vector"))
        .groupBy("id")
        .agg(mean_vector("vector", _infer_dimensions(vectors)).alias("vector"))
    )
    candidates = drop_listed(_drop_empty_words(vectors), "word", terms.select("term"))
    neighbours = nearest(centroids, candidates.withColumnRenamed("word", "id"), k)
    return neighbours.toDF("list_name", "rank", "word", "similarity")


def related_questions(
    questions: DataFrame,
    stop_words: DataFrame,
    vectors: DataFrame,
    k: int = 5,
    accuracy: Accuracy = Accuracy(loss=0.025),
) -> DataFrame:
    """Find each question's ``k`` approximate nearest neighbours by mean title word vector.

    Questions with no words in ``vectors`` are excluded.
    """
    titles = with_words(questions, stop_words, keep_empty=False)
    points, unpack = packed_sentence_vectors(
        titles, vectors, _infer_dimensions(vectors)
    )
    return all_neighbours(points, k, accuracy, unpack).withColumnRenamed(
        "neighbour", "related_id"
    )


def tag_clusters(
    vectors: DataFrame, num_clusters: int = 20, seed: int = 1
) -> DataFrame:
    """Cluster normalised tag vectors with k-means and return ``(tag, n, cluster, distance)``.

    ``distance`` is measured from the tag's unit vector to its cluster centroid.
    """
    points = checkpoint(vectors.withColumn("vector", unit(col("vector"))))
    # Spark's k-means fails if the number of clusters exceeds the number of distinct points.
    num_clusters = points.select("vector").distinct().limit(num_clusters).count()
    if num_clusters < 2:
        return points.select(
            "tag", "n", lit(0).alias("cluster"), lit(0.0).alias("distance")
        )
    features = points.withColumn("features", array_to_vector("vector"))
    model = KMeans(k=num_clusters, seed=seed, predictionCol="cluster").fit(features)
    assignments = checkpoint(model.transform(features).drop("features"))
    centroid = mean_vector("vector", _infer_dimensions(points)).alias("centre")
    centroids = broadcast(assignments.groupBy("cluster").agg(centroid))
    return assignments.join(centroids, "cluster").select(
        "tag", "n", "cluster", distance(col("vector"), col("centre")).alias("distance")
    )


def cosine_top_k(embeddings: DataFrame, dimensions: int, k: int = 10) -> DataFrame:
    """Find the ``k`` vectors nearest each label centroid in ``(vec_id, embedding, label)`` rows.

    The search is exact and spans all labels. Zero and invalid vectors are ignored.
    """
    points = _filter_valid_vectors(embeddings, dimensions)
    centroids = (
        points.filter(isnotnull("label"))
        .groupBy(col("label").alias("id"))
        .agg(mean_vector("vector", dimensions).alias("vector"))
        .filter(exists("vector", lambda x: x != 0))
    )
    return nearest(centroids, points, k).toDF("label", "rank", "vec_id", "similarity")


def approx_nearest_vectors(
    embeddings: DataFrame,
    dimensions: int,
    k: int = 10,
    accuracy: Accuracy = Accuracy(loss=0.02),
) -> DataFrame:
    """Find the approximate ``k``-NN of each valid, non-zero ``(vec_id, embedding)`` row."""
    neighbours = all_neighbours(
        _filter_valid_vectors(embeddings, dimensions), k, accuracy
    )
    return neighbours.toDF("vec_id", "rank", "neighbour_id", "similarity")


def _find_similar(
    vectors: DataFrame, id_col: str, query_ids: list[str], k: int
) -> DataFrame:
    points = vectors.withColumnRenamed(id_col, "id")
    neighbours = nearest(
        points.filter(col("id").isin(query_ids)), points, k, skip_own=True
    )
    return neighbours.toDF("query", "rank", id_col, "similarity")


def _drop_empty_words(vectors: DataFrame) -> DataFrame:
    return vectors.filter(col("word") != "")


def _infer_dimensions(vectors: DataFrame) -> int:
    first_row = vectors.select(size("vector")).first()
    return first_row[0] if first_row else 1


def _filter_valid_vectors(embeddings: DataFrame, dimensions: int) -> DataFrame:
    points = embeddings.withColumnsRenamed({"vec_id": "id", "embedding": "vector"})
    points = points.withColumn("vector", col("vector").cast("array<double>"))
    return points.filter(has_direction(col("vector"), dimensions))
