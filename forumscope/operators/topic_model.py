"""Latent Dirichlet allocation (LDA) for short documents stored in a ``words`` array column.

The model is fitted by expectation maximisation with the leave-one-out update of Asuncion et al.
(2009). Each pass scans all documents: tasks compute topic assignments for a batch with vectorised
operations, and Spark aggregates the counts by word. Spark ML's LDA iterates over each document
individually, which is many times slower for documents of only a few words.
"""

from collections.abc import Callable, Iterator
from copy import copy

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    explode,
    lit,
    log,
    pmod,
    posexplode,
    sequence,
    struct,
    transform,
    xxhash64,
    zip_with,
)
from pyspark.sql.types import StructType

from forumscope.functions.matrices import (
    count_topics,
    known_words,
    to_lists,
    to_matrix,
    topic_shares,
)
from forumscope.functions.vectors import sum_vector
from forumscope.operators.joins import fits_broadcast
from forumscope.operators.passes import EncodedRows
from forumscope.operators.vocabulary import vocabulary
from forumscope.sources.workspace import stage

# Dirichlet priors for the document-topic and topic-word distributions.
TOPIC_PRIOR = 0.1
WORD_PRIOR = 0.01


class TopicModel:
    """An LDA model built from ``(word, counts, fit)`` rows of topic counts and log likelihoods.

    If ``is_small`` is set, the model is known to fit in a broadcast and is broadcast. Otherwise it
    remains a DataFrame that is joined to the documents' words.
    """

    def __init__(self, counts: DataFrame, topics: int, is_small: bool):
        self._spark = counts.sparkSession
        self._topics = topics
        smoothed = counts.withColumn(
            "counts", transform("counts", lambda n: n + WORD_PRIOR)
        )
        self._words = self._weights = self._table = None
        if is_small:
            table = smoothed.toArrow()
            matrix = to_matrix(table["counts"])
            # Sort words by frequency so that most lookups hit the CPU cache.
            order = np.argsort(-matrix.sum(axis=1))
            self._words = pd.Index(table["word"].take(order).to_pandas())
            self._weights = matrix[order] / matrix.sum(axis=0)
            self.fit: float = pc.sum(table["fit"]).as_py()
        else:
            staged = stage(smoothed)
            totals, log_likelihood = staged.agg(
                sum_vector("counts", topics), F.sum("fit")
            ).first()
            weights = zip_with("counts", lit(totals), lambda n, total: n / total)
            self._table = staged.select("word", weights.alias("weights"))
            self.fit = log_likelihood or 0.0

    def word_weights(self) -> DataFrame:
        """Return each topic's word probabilities as ``(topic, word, weight)`` rows."""
        df = self._table
        if df is None:
            words, weights = self._words, self._weights
            columns = {
                "word": pa.array(words, pa.string()),
                "weights": to_lists(weights),
            }
            df = self._spark.createDataFrame(pa.table(columns))
        weights = df.select("word", posexplode("weights").alias("topic", "weight"))
        return weights.select("topic", "word", "weight")

    def mixtures(self, docs: DataFrame) -> DataFrame:
        """Replace ``words`` with ``mixture``, the topic distribution of each document ``id``.

        Each distribution sums to 1. Documents with no in-vocabulary words are dropped.
        """
        passthrough_df = docs.drop("words")
        passthrough_cols = passthrough_df.columns

        def infer_mixtures(batch, lengths, word_ids, weights):
            sums = np.zeros((len(batch), weights.shape[1]))
            for doc_indices, _, topic_probs, _ in topic_shares(
                lengths, word_ids, weights, TOPIC_PRIOR
            ):
                sums[doc_indices] = topic_probs.sum(axis=1).T
            non_empty = np.flatnonzero(lengths)
            mixture = to_lists(sums[non_empty] / lengths[non_empty, None])
            return (
                batch.select(passthrough_cols)
                .take(non_empty)
                .append_column("mixture", mixture)
            )

        schema = passthrough_df.withColumn(
            "mixture", lit(None).cast("array<double>")
        ).schema
        return self._divide(docs, infer_mixtures, schema)

    def improvements(self, docs: DataFrame) -> Iterator["TopicModel"]:
        """Return an infinite iterator of updated models, one per pass over all documents."""
        return (
            self._broadcast_passes(docs)
            if self._table is None
            else self._joined_passes(docs)
        )

    def _broadcast_passes(self, docs: DataFrame) -> Iterator["TopicModel"]:
        """Yield updated models, encoding words once and aggregating counts per partition."""
        broadcast_vocab = self._spark.sparkContext.broadcast(self._words)

        def encode(batch):
            doc_indices, word_ids = known_words(batch["words"], broadcast_vocab.value)
            return np.bincount(doc_indices), word_ids

        def compute_counts(batches, weights):
            counts, log_likelihood = count_topics(batches, weights, TOPIC_PRIOR)
            return counts, log_likelihood.sum()

        encoded = EncodedRows(docs.select("words"), encode, (np.int32, np.int32))
        model = self
        while True:
            counts, (log_likelihood,) = encoded.totals(
                compute_counts, model._weights, (float, float)
            )
            smoothed = counts.reshape(-1, self._topics) + WORD_PRIOR
            model = copy(model)
            model._weights, model.fit = smoothed / smoothed.sum(axis=0), float(
                log_likelihood
            )
            yield model

    def _joined_passes(self, docs: DataFrame) -> Iterator["TopicModel"]:
        def compute_counts(batch, lengths, _, weights):
            words = batch["words"].flatten().field("word").dictionary_encode()
            word_ids = words.indices.to_numpy()
            first_indices = np.unique(word_ids, return_index=True)[1]
            counts, log_likelihood = count_topics(
                [(lengths, word_ids)], weights[first_indices], TOPIC_PRIOR
            )
            columns = {
                "word": words.dictionary,
                "counts": to_lists(counts),
                "fit": log_likelihood,
            }
            return pa.record_batch(columns)

        model = self
        while True:
            totals = (
                model._divide(
                    docs,
                    compute_counts,
                    "word string, counts array<double>, fit double",
                )
                .groupBy("word")
                .agg(
                    sum_vector("counts", self._topics).alias("counts"),
                    F.sum("fit").alias("fit"),
                )
            )
            model = TopicModel(totals, self._topics, is_small=False)
            yield model

    def _divide(
        self, docs: DataFrame, batch_fn: Callable, schema: StructType | str
    ) -> DataFrame:
        """Apply ``batch_fn`` to each batch with its document lengths, word ids and weights."""
        broadcast_model = None
        if self._table is None:
            broadcast_model = self._spark.sparkContext.broadcast(
                (self._words, self._weights)
            )
        else:
            passthrough_cols = docs.drop("words").columns
            tokens = docs.select(*passthrough_cols, explode("words").alias("word"))
            weighted_words = collect_list(struct("word", "weights")).alias("words")
            docs = (
                tokens.join(self._table.hint("merge"), "word")
                .groupBy(passthrough_cols)
                .agg(weighted_words)
            )

        def process_batches(batches):
            for batch in batches:
                if broadcast_model is None:
                    doc_indices = pc.list_parent_indices(batch["words"]).to_numpy()
                    word_ids = np.arange(len(doc_indices))
                    weights = to_matrix(batch["words"].flatten().field("weights"))
                else:
                    vocab_index, weights = broadcast_model.value
                    doc_indices, word_ids = known_words(batch["words"], vocab_index)
                if len(doc_indices):
                    yield batch_fn(batch, np.bincount(doc_indices), word_ids, weights)

        return docs.mapInArrow(process_batches, schema)


def learn_topics(
    docs: DataFrame,
    topics: int,
    min_count: int = 5,
    tolerance: float = 0.005,
    seed: int = 1,
) -> TopicModel:
    """Fit ``topics`` topics to ``(id, words)`` rows, using words seen at least ``min_count`` times.

    Training stops when a pass improves the log likelihood by at most ``tolerance`` times the total
    improvement so far. The likelihood is that of each word given the rest of its document.
    """
    docs = stage(docs.select("id", "words"))

    def random_count(topic):
        random_int = pmod(xxhash64(lit(seed), "word", topic), lit(1 << 30)) + 1
        return -log(random_int / (1 << 30)) * col("n") / topics

    counts = transform(sequence(lit(1), lit(topics)), random_count).alias("counts")
    initial_counts = stage(
        vocabulary(docs, min_count).select("word", counts, lit(0.0).alias("fit"))
    )
    if initial_counts.isEmpty():
        return TopicModel(initial_counts, topics, is_small=False)
    models = TopicModel(
        initial_counts, topics, fits_broadcast(initial_counts)
    ).improvements(docs)
    model = next(models)
    first_log_likelihood = model.fit
    while True:
        prev_log_likelihood = model.fit
        model = next(models)
        if model.fit - prev_log_likelihood <= tolerance * abs(
            model.fit - first_log_likelihood
        ):
            return model
