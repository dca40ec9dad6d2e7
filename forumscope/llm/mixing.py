"""Mix sources to target weights using systematic sampling.

Within a source, documents get consecutive intervals whose length is their expected copy count. The
intervals are shifted by one random offset, and a document is sampled once per integer in its
interval. Documents are sorted by size, so the sampled word count differs from the target by less
than the size of the source's largest document.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    coalesce,
    col,
    count,
    count_if,
    explode,
    floor,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    size,
    struct,
    try_divide,
    when,
    xxhash64,
)

from forumscope.llm.corpus import document_key, join_doc_attributes, unique_column_name
from forumscope.llm.text import words
from forumscope.operators.joins import broadcast_if_small
from forumscope.operators.ordering import with_rank, with_running_total
from forumscope.sources.workspace import stage

# Decimal sums are exact, so the sample does not depend on how the rows are partitioned.
COPIES_TYPE = "decimal(20, 12)"


def cyclic_weights(docs: DataFrame, cycle: Sequence[float]) -> DataFrame:
    """Return ``(source, weight)``, assigning the weights in ``cycle`` round-robin.

    Sources are sorted by code point, with nulls last.
    """
    sources = stage(docs.select("source").distinct()).withColumn("all", lit(0))
    cycle_index = (col("rank") - 1) % len(cycle)
    weight = lit([float(weight) for weight in cycle])[cycle_index]
    ranked = with_rank(sources, "all", [asc_nulls_last("source")])
    return ranked.select("source", weight.alias("weight"))


def plan_mix(
    docs: DataFrame,
    weights: DataFrame,
    scale: float = 1.0,
    max_epochs: float = 2.0,
    seed: int = 0,
) -> DataFrame:
    """Compute how many copies of each document to include in the mix.

    A budget of ``scale`` times the corpus word count is allocated to sources by ``weights``, a
    ``(source, weight)`` table. Each target is capped at ``max_epochs`` times the source's word
    count, and the excess is redistributed to the other sources by weight. Null is treated as a
    regular source, multiple weights for a source are summed, and sources with no words or no
    positive weight contribute nothing.

    The result has ``doc_id``, ``source``, ``size``, ``source_size``, ``target`` and ``copies``.
    Rows with the same id, text and source are all counted, and are sampled as one larger document.
    """
    sampled = _sample_copies(docs, weights, scale, max_epochs, seed)
    exploded = sampled.withColumn("repeat", explode(sequence(lit(1), "repeats")))
    return exploded.select(
        "doc.doc_id", "doc.source", "size", "source_size", "target", "copies"
    )


def mix_documents(
    docs: DataFrame,
    weights: DataFrame,
    scale: float = 1.0,
    max_epochs: float = 2.0,
    seed: int = 0,
) -> DataFrame:
    """Resample documents according to :func:`plan_mix`, adding a 1-based ``copy`` column.

    If that column already exists, underscores are appended to the new column's name.
    """
    sampled = _sample_copies(docs, weights, scale, max_epochs, seed).filter(
        "copies > 0"
    )
    joined, attrs_col = join_doc_attributes(
        docs, sampled.select("doc", "copies"), "inner", _key()
    )
    copy_number = explode(sequence(lit(1), col(attrs_col)["copies"]))
    return joined.withColumn(unique_column_name(joined, "copy"), copy_number).drop(
        attrs_col
    )


def _key() -> Column:
    return document_key().withField("source", col("source"))


def _sample_copies(
    docs: DataFrame, weights: DataFrame, scale: float, max_epochs: float, seed: int
) -> DataFrame:
    word_count = size(words(col("text"))).cast("long")
    sizes = docs.select(_key().alias("doc"), word_count.alias("size"))
    sizes = stage(sizes.groupBy("doc", "size").agg(count("*").alias("repeats")))
    # Wrap the source in a struct to make the join key null-safe.
    sizes = sizes.withColumns(
        {"pool": struct("doc.source"), "words": col("size") * col("repeats")}
    )
    targets = _allocate_targets(sizes, weights, scale, max_epochs)
    rate = coalesce(try_divide("target", "source_size"), lit(0)).cast(COPIES_TYPE)
    doc_rates = sizes.join(broadcast_if_small(targets), "pool").withColumn("rate", rate)

    sort_keys = ["words", xxhash64(lit(seed), "doc"), "doc"]
    intervals = with_running_total(doc_rates, "pool", sort_keys, col("rate"), "end")
    offset = (pmod(xxhash64(lit(seed), "pool"), lit(10**9)) / 10**9).cast(COPIES_TYPE)
    end = col("end") + offset
    return intervals.withColumn(
        "copies", (floor(end) - floor(end - col("rate"))).cast("int")
    )


def _allocate_targets(
    sizes: DataFrame, weights: DataFrame, scale: float, max_epochs: float
) -> DataFrame:
    """Allocate the word budget by water-filling and return ``(pool, source_size, target)``."""
    weights = weights.groupBy(struct("source").alias("pool")).agg(
        F.sum("weight").alias("weight")
    )
    sources = sizes.groupBy("pool").agg(F.sum("words").alias("source_size"))
    sources = stage(sources.join(weights, "pool", "left"))
    weight = greatest(col("weight").cast("double"), lit(0.0))
    cap = col("source_size") * float(max_epochs)

    words_per_weight, prev_n_capped = 0.0, -1
    while True:
        is_capped = cap <= weight * words_per_weight
        total_words, capped_words, uncapped_weight, n_capped = sources.agg(
            F.sum("source_size"),
            F.sum(when(is_capped, cap).otherwise(0)),
            F.sum(when(~is_capped, weight)),
            count_if(is_capped),
        ).first()
        if not uncapped_weight or n_capped <= prev_n_capped:
            target = least(cap, weight * words_per_weight).alias("target")
            return sources.select("pool", "source_size", target)
        words_per_weight = (scale * total_words - capped_words) / uncapped_weight
        prev_n_capped = n_capped
