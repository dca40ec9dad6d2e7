"""A full-vocabulary unigram model with add-one smoothing, the baseline for stronger models."""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    count,
    explode,
    floor,
    lit,
    log10,
    log2,
    monotonically_increasing_id,
    octet_length,
    struct,
)

from forumscope.llm.corpus import stage_in_small_batches, unique_column_name
from forumscope.llm.tokens import token_lists

# Longer tokens always go through the join, which bounds the size of the broadcast table.
MAX_COMMON_BYTES = 32

# Logarithms are summed as integer multiples of this unit, so the sum is order-independent.
LOG_UNIT = 2.0**-34


@dataclass(frozen=True)
class UnigramModel:
    """A unigram model with a ``(token, n)`` row in ``counts`` for each distinct token.

    ``vocabulary`` is the number of distinct tokens.
    """

    counts: DataFrame
    train_tokens: int
    vocabulary: int

    @classmethod
    def fit(cls, docs: DataFrame) -> "UnigramModel":
        """Count the tokens in every row, including duplicate rows."""
        partial_counts = docs.select("text").mapInArrow(
            _count_tokens, "token string, n bigint"
        )
        counts = stage_in_small_batches(
            partial_counts.groupBy("token").agg(F.sum("n").alias("n"))
        )
        total, vocab_size = counts.agg(F.sum("n"), count("*")).first()
        return cls(counts, total or 0, vocab_size)

    def score(self, docs: DataFrame, common_tokens: int = 1 << 18) -> DataFrame:
        """Replace ``text`` with ``unigram``, a struct of ``n_tokens``, ``n_known`` and ``log10_p``.

        Empty text is scored as just the end token, and a model fitted on no data scores 0. Up to
        ``common_tokens`` of the most frequent tokens are broadcast to avoid join skew. All other
        tokens are joined with their counts.
        """
        spark = docs.sparkSession
        weight = F.round(log10(col("n") + 1) / LOG_UNIT).cast("long").alias("weight")
        short_tokens = self.counts.filter(octet_length("token") <= MAX_COMMON_BYTES)
        common_weights = most_frequent(short_tokens, common_tokens).select(
            "token", weight
        )
        weights_bc = spark.sparkContext.broadcast(common_weights.toArrow())

        @arrow_udf("n_tokens bigint, weight bigint, rare array<string>")
        def lookup_weights(texts: pa.Array) -> pa.Array:
            return pa.concat_arrays(
                [
                    _lookup_token_weights(chunk, weights_bc.value)
                    for chunk in token_lists(texts)
                ]
            )

        metadata = docs.drop("text")
        lookup_col = unique_column_name(docs, "found")
        id_col = unique_column_name(docs, "row")
        columns = {
            lookup_col: lookup_weights("text"),
            id_col: monotonically_increasing_id(),
        }
        staged = stage_in_small_batches(docs.withColumns(columns).drop("text"))
        rare_col = unique_column_name(staged, "joined")
        rare_totals = (
            staged.select(id_col, explode(f"{lookup_col}.rare").alias("token"))
            .join(self.counts.select("token", weight), "token")
            .groupBy(id_col)
            .agg(
                struct(count("*").alias("n"), F.sum("weight").alias("weight")).alias(
                    rare_col
                )
            )
        )
        n_tokens = col(f"{lookup_col}.n_tokens")
        lookup_summary = col(lookup_col).withField("rare", F.size(f"{lookup_col}.rare"))
        n_known = (
            n_tokens - col(f"{lookup_col}.rare") + coalesce(f"{rare_col}.n", lit(0))
        )
        total_weight = col(f"{lookup_col}.weight") + coalesce(
            f"{rare_col}.weight", lit(0)
        )
        denominator = max(self.train_tokens + self.vocabulary + 1, 1)
        result = struct(
            n_tokens.alias("n_tokens"),
            n_known.alias("n_known"),
            (total_weight * LOG_UNIT - n_tokens * math.log10(denominator)).alias(
                "log10_p"
            ),
        )
        scored = staged.withColumn(lookup_col, lookup_summary).join(
            rare_totals, id_col, "left"
        )
        return scored.withColumn(unique_column_name(metadata, "unigram"), result).drop(
            lookup_col, id_col, rare_col
        )


def most_frequent(counts: DataFrame, limit: int) -> DataFrame:
    """Return at most ``limit`` top rows by count, using a histogram cutoff to avoid a sort."""
    bucket = floor(4 * log2("n"))
    for bucket_id, size in sorted(
        counts.groupBy(bucket).count().collect(), reverse=True
    ):
        limit -= size
        if limit < 0:
            return counts.filter(bucket > bucket_id)
    return counts


def _count_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for chunk in token_lists(batch["text"]):
            yield pa.record_batch(
                pc.value_counts(chunk.flatten()).flatten(), ["token", "n"]
            )


def _lookup_token_weights(
    chunk: pa.ListArray, common_weights: pa.Table
) -> pa.StructArray:
    """Return each token list's length, total common-token weight and remaining rare tokens."""
    tokens = chunk.flatten()
    offsets = chunk.offsets.to_numpy()
    indices = pc.index_in(tokens, common_weights["token"].cast(pa.string()))
    weights = common_weights["weight"].take(indices).fill_null(0).to_numpy()
    rare_idx = pc.indices_nonzero(indices.is_null()).to_numpy().astype(np.int64)
    rare_lists = pa.ListArray.from_arrays(
        rare_idx.searchsorted(offsets), tokens.take(rare_idx)
    )
    fields = [
        np.diff(offsets).astype(np.int64),
        np.add.reduceat(weights, offsets[:-1]),
        rare_lists,
    ]
    return pa.StructArray.from_arrays(fields, ["n_tokens", "weight", "rare"])
