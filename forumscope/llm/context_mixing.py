"""A byte-level language model based on logistic context mixing, trained on the full corpus.

Each bit of a text is predicted from several contexts. A mixer combines the predictions using
weights selected by their confidence, and an adaptive probability map refines the result.

Training runs three Spark aggregations: count the byte n-grams of all texts, roll those counts up
into the predictors, and average mixers trained online on shards of the n-grams. Scoring does not
update the model, so scores are independent of partitioning and of other texts.

The predictors are a table of exact counts that grows with the corpus. Contexts never collide,
and each task loads only the part of the table needed for one shard of n-grams.
"""

import math
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    avg,
    coalesce,
    col,
    collect_set,
    explode,
    lit,
    monotonically_increasing_id,
    pmod,
    shiftright,
    struct,
    xxhash64,
)

from forumscope.llm.bit_mixer import (
    PREFIX_SPANS,
    STEP_GRAMS,
    PrefixCounters,
    Mixer,
    predict_bits,
    prefix_counts,
    hash64,
)
from forumscope.llm.corpus import stage_in_small_batches, unique_column_name
from forumscope.llm.tokens import PIECE_BYTES, START, token_lists
from forumscope.llm.unigram_model import most_frequent
from forumscope.sources.workspace import stage

Batches = Iterator[pa.RecordBatch]

MAX_ORDER = 6

# Each text is left-padded with enough start markers to fill the first byte's 64-bit word.
PADDING = 7

# Distinct n-grams per mixer training shard, and per block when computing coding costs.
SHARD_GRAMS = 1 << 16
BLOCK_GRAMS = 1 << 12

# Approximate number of keys (counted plus requested) held in memory per bucket.
BUCKET_KEYS = 1 << 17

# Maximum number of n-gram costs to broadcast, at 16 bytes each. The remaining costs are joined.
COMMON_GRAMS = 1 << 20

# Fixed-point unit, in bits. Costs are summed as integers so that totals are order-independent.
BIT_UNIT = 2.0**-24


@dataclass(frozen=True)
class ContextModel:
    """A corpus's ``(gram, n)`` counts, their ``(key, n)`` totals per order, and mixer weights."""

    orders: tuple[int, ...]
    grams: DataFrame
    counts: DataFrame
    parameters: np.ndarray

    @classmethod
    def fit(
        cls, docs: DataFrame, orders: Sequence[int] = (1, 2, 3, 4)
    ) -> "ContextModel":
        """Train on every byte of the ``text`` column, including duplicate rows.

        ``orders`` are the context lengths in bytes.
        """
        orders = tuple(orders)
        if not orders or not all(0 <= order <= MAX_ORDER for order in orders):
            raise ValueError(f"orders must be between 0 and {MAX_ORDER}.")
        partial_counts = docs.select("text").mapInArrow(
            partial(_count_grams, order=max(orders)), "gram bigint, n bigint"
        )
        grams = stage_in_small_batches(
            partial_counts.groupBy("gram").agg(F.sum("n").alias("n"))
        )
        counts = stage(
            grams.select(_keys(orders), "n").groupBy("key").agg(F.sum("n").alias("n"))
        )
        return cls(orders, grams, counts, _fit_mixer_parameters(grams, counts, orders))

    def score(self, docs: DataFrame, common_grams: int = COMMON_GRAMS) -> DataFrame:
        """Replace ``text`` with ``mixed``, a struct of ``bits``, ``bits_per_byte`` and ``log10_p``.

        The scored bytes are the words with A to Z lowercased, each followed by one space, and then
        an end marker; an empty text is just that marker. A model fitted on an empty corpus costs
        eight bits per byte. ``common_grams`` limits the broadcast size and does not affect scores.
        """
        name = unique_column_name(docs, "mixed")
        return self.complete(
            docs.withColumn(name, self.look_up(common_grams)).drop("text"), name
        )

    def look_up(self, common_grams: int = COMMON_GRAMS) -> Column:
        """Return the step of :meth:`score` that reads ``text``, so other work can share the scan.

        The costs of up to ``common_grams`` of the most frequent n-grams are broadcast to avoid hot
        join keys. The remaining n-grams are returned in an array for :meth:`complete` to join.
        """
        common = (
            self._costs(most_frequent(self.grams, common_grams))
            .toArrow()
            .sort_by("gram")
        )
        arrays = common["gram"].to_numpy(), common["units"].to_numpy()
        lookup = self.grams.sparkSession.sparkContext.broadcast(arrays)
        order = max(self.orders)

        @arrow_udf("n_bytes bigint, units bigint, rare array<bigint>")
        def score_common_grams(texts: pa.Array) -> pa.Array:
            chunks = [
                _compute_coding_costs(tokens, order, *lookup.value)
                for tokens in token_lists(texts)
            ]
            return pa.concat_arrays(chunks)

        return score_common_grams("text")

    def complete(self, rows: DataFrame, name: str) -> DataFrame:
        """Convert the :meth:`look_up` output in column ``name`` to the :meth:`score` struct."""
        row_id = unique_column_name(rows, "row")
        rare_units = unique_column_name(rows, "joined")
        rows = stage_in_small_batches(
            rows.withColumn(row_id, monotonically_increasing_id())
        )
        lookup = col(name)
        rare = rows.select(row_id, explode(lookup["rare"]).alias("gram"))
        costs = stage(self._costs(stage(rare.select("gram").distinct())))
        rare_totals = (
            rare.join(costs, "gram")
            .groupBy(row_id)
            .agg(F.sum("units").alias(rare_units))
        )
        bits = (lookup["units"] + coalesce(rare_units, lit(0))) * BIT_UNIT
        result = struct(
            bits.alias("bits"),
            (bits / lookup["n_bytes"]).alias("bits_per_byte"),
            (-bits * math.log10(2)).alias("log10_p"),
        )
        scored = rows.withColumn(name, lookup.dropFields("rare")).join(
            rare_totals, row_id, "left"
        )
        return scored.withColumn(name, result).drop(row_id, rare_units)

    def _costs(self, grams: DataFrame) -> DataFrame:
        """Return ``(gram, units)``, the coding cost of each of the distinct ``grams``."""
        orders, parameters = self.orders, self.parameters

        def compute_costs(shard: pa.Table, counters: PrefixCounters) -> pa.Table:
            values = shard["gram"].to_numpy()
            mixer = Mixer(len(orders), parameters)
            blocks = np.split(values, range(BLOCK_GRAMS, len(values), BLOCK_GRAMS))
            costs = np.concatenate(
                [mixer.cost(predict_bits(counters, orders, block)) for block in blocks]
            )
            return pa.table(
                {"gram": values, "units": np.rint(costs / BIT_UNIT).astype(np.int64)}
            )

        return _map_shards(
            grams, self.counts, orders, compute_costs, "gram bigint, units bigint"
        )


def _keys(orders: tuple[int, ...]) -> Column:
    """Explode ``gram`` into one ``key`` per order, matching ``bit_mixer.gram_keys``."""
    keys = [
        col("gram").bitwiseAND((1 << 8 * (order + 1)) - 1).bitwiseOR(order << 56)
        for order in sorted(set(orders))
    ]
    return explode(array(*keys)).alias("key")


def _map_shards(
    grams: DataFrame,
    counts: DataFrame,
    orders: tuple[int, ...],
    func: Callable[[pa.Table, PrefixCounters], pa.Table],
    schema: str,
) -> DataFrame:
    """Hash the staged ``grams`` into even shards and apply ``func`` to each with its counters.

    Keys are cogrouped with their context's counts by bucket. A context has at most 256 keys, each
    looked up once no matter how many shards need it, so frequent contexts do not cause skew.
    """

    def look_up_counts(requests: pa.Table, key_counts: pa.Table) -> pa.Table:
        requests = requests.sort_by("key")
        key_counts = key_counts.sort_by("key")
        keys = key_counts["key"].to_numpy()
        occurrences = key_counts["n"].to_numpy()
        totals = prefix_counts(keys, occurrences, requests["key"].to_numpy()).ravel()
        lists = pa.ListArray.from_arrays(
            np.arange(0, len(totals) + 1, len(PREFIX_SPANS)), totals
        )
        shard_ids = requests["shards"].cast(lists.type)
        return pa.table({"key": requests["key"], "shards": shard_ids, "seen": lists})

    def process_shard(shard: pa.Table, lookup: pa.Table) -> pa.Table:
        lookup = lookup.sort_by("key")
        totals = (
            pc.list_flatten(lookup["seen"]).to_numpy().reshape(-1, len(PREFIX_SPANS))
        )
        return func(shard, PrefixCounters(lookup["key"].to_numpy(), totals))

    n_grams = grams.count()
    n_shards = max(math.ceil(n_grams / SHARD_GRAMS), 1)
    n_buckets = max(
        math.ceil((n_grams * len(orders) + counts.count()) / BUCKET_KEYS), 1
    )
    bucket = pmod(xxhash64(shiftright("key", 8)), lit(n_buckets))
    sharded = grams.withColumn("shard", pmod(xxhash64("gram"), lit(n_shards)))
    shard_counts = (
        sharded.select(_keys(orders), "shard")
        .groupBy("key")
        .agg(collect_set("shard").alias("shards"))
        .withColumn("bucket", bucket)
        .groupBy("bucket")
        .cogroup(counts.withColumn("bucket", bucket).groupBy("bucket"))
        .applyInArrow(
            look_up_counts, "key bigint, shards array<bigint>, seen array<bigint>"
        )
        .select(explode("shards").alias("shard"), "key", "seen")
    )
    left, right = (df.repartition(n_shards, "shard") for df in (sharded, shard_counts))
    return (
        left.groupBy("shard")
        .cogroup(right.groupBy("shard"))
        .applyInArrow(process_shard, schema)
    )


def _fit_mixer_parameters(
    grams: DataFrame, counts: DataFrame, orders: tuple[int, ...]
) -> np.ndarray:
    """Train one mixer online per hash shard of the n-grams and average their parameters."""

    def train_mixer(shard: pa.Table, counters: PrefixCounters) -> pa.Table:
        values = shard["gram"].to_numpy()
        occurrences = shard["n"].to_numpy()
        permutation = hash64(values.view(np.uint64)).argsort()
        mixer = Mixer(len(orders))
        history = np.zeros_like(mixer.parameters)
        for start in range(0, len(permutation), STEP_GRAMS):
            batch_indices = permutation[start : start + STEP_GRAMS]
            predictions = predict_bits(
                counters, orders, values[batch_indices], leave_out=True
            )
            mixer.learn(predictions, occurrences[batch_indices], history)
        return pa.table({"place": np.arange(len(history)), "value": mixer.parameters})

    means = (
        _map_shards(grams, counts, orders, train_mixer, "place bigint, value double")
        .groupBy("place")
        .agg(avg(col("value").cast("decimal(20, 9)")))
    )
    parameters = Mixer(len(orders)).parameters
    for index, value in means.collect():
        parameters[index] = value
    return parameters


def _byte_stream(tokens: pa.ListArray) -> tuple[pa.Buffer, np.ndarray]:
    """Return the concatenated padded texts and their start offsets, plus the final end offset."""
    texts = pc.binary_join_element_wise(
        START * PADDING, pc.binary_join(tokens, " "), ""
    )
    _, offsets, content = texts.buffers()
    return content, np.frombuffer(offsets, np.int32, len(texts) + 1)


def _iter_grams(
    content: pa.Buffer, size: int, order: int
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield ``(start, grams)`` chunks with one n-gram per byte after the initial padding."""
    words = np.ndarray(size - PADDING, ">i8", content, strides=1)
    for start in range(0, len(words), 2 * PIECE_BYTES):
        yield start, words[start : start + 2 * PIECE_BYTES] & (
            (1 << 8 * (order + 1)) - 1
        )


def _is_text(grams: np.ndarray) -> np.ndarray:
    return grams & 255 != ord(START)


def _count_grams(batches: Batches, order: int) -> Batches:
    for batch in batches:
        for tokens in token_lists(batch["text"]):
            content, offsets = _byte_stream(tokens)
            for _, grams in _iter_grams(content, offsets[-1], order):
                counts = pa.record_batch(
                    pc.value_counts(grams).flatten(), ["gram", "n"]
                )
                yield counts.filter(_is_text(counts["gram"].to_numpy()))


def _compute_coding_costs(
    tokens: pa.ListArray, order: int, common_grams: np.ndarray, costs: np.ndarray
) -> pa.StructArray:
    """Return each text's byte count, total cost of common n-grams, and remaining n-grams.

    ``common_grams`` must be sorted.
    """
    content, offsets = _byte_stream(tokens)
    totals = np.zeros(len(tokens), np.int64)
    rare = []
    rare_offsets = np.zeros(len(offsets), np.int64)
    for start, grams in _iter_grams(content, offsets[-1], order):
        encoded = pc.dictionary_encode(grams)
        distinct = encoded.dictionary.to_numpy()
        indices = encoded.indices.to_numpy()
        positions = common_grams.searchsorted(distinct)
        is_common = positions < len(common_grams)
        is_common[is_common] = common_grams[positions[is_common]] == distinct[is_common]
        units = np.zeros(len(distinct), np.int64)
        units[is_common] = costs[positions[is_common]]
        chunk_offsets = (offsets - start).clip(0, len(grams))
        text_indices = np.flatnonzero(np.diff(chunk_offsets))
        totals[text_indices] += np.add.reduceat(
            units[indices], chunk_offsets[text_indices]
        )
        rare_indices = np.flatnonzero((~is_common & _is_text(distinct))[indices])
        rare.append(grams[rare_indices])
        rare_offsets += rare_indices.searchsorted(chunk_offsets)
    n_bytes = np.diff(offsets).astype(np.int64) - PADDING
    rare_lists = pa.ListArray.from_arrays(rare_offsets, np.concatenate(rare))
    return pa.StructArray.from_arrays(
        [n_bytes, totals, rare_lists], ["n_bytes", "units", "rare"]
    )
