"""Word segmentation of names such as ``cheappills`` using a unigram model."""

import math

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    collect_list,
    explode,
    least,
    length,
    lit,
    log,
    md5,
    sequence,
    sort_array,
    struct,
    substring,
    unhex,
)

from forumscope.operators.joins import broadcast_if_small

MAX_WORD_LETTERS = 24

# An out-of-vocabulary (OOV) word costs the same as a word seen once, plus this penalty per letter.
LETTER_COST = math.log(8)


def segment(names: DataFrame, counts: DataFrame) -> DataFrame:
    """Segment distinct, non-empty names into ``(name, words)`` rows using ``(word, n)`` counts.

    The vocabulary stays in a DataFrame and can be any size: it is joined with the substrings of
    each name, so the Viterbi search only receives words that occur in that name. Out-of-vocabulary
    spans are left unsplit.
    """
    total = counts.agg(F.sum("n")).first()[0] or 0
    oov_cost = math.log(total + 2)
    costs = counts.select("word", (oov_cost - log("n")).alias("cost"))
    max_length = least(length("name") - col("start"), lit(MAX_WORD_LETTERS))
    keyed_names = names.select("name", unhex(md5("name")).alias("key"))
    matches = (
        keyed_names.withColumn("start", explode(sequence(lit(0), length("name") - 1)))
        .select(
            "key",
            "start",
            substring("name", col("start") + 1, max_length).alias("rest"),
        )
        .withColumn("letters", explode(sequence(lit(1), length("rest"))))
        .withColumn("word", substring("rest", 1, col("letters")))
        .join(broadcast_if_small(costs), "word")
        .groupBy("key")
        .agg(
            sort_array(collect_list(struct("start", "letters", "cost"))).alias("known")
        )
    )

    @arrow_udf("array<string>")
    def segment_batch(texts: pa.Array, known_words: pa.Array) -> pa.Array:
        pairs = zip(texts.to_pylist(), known_words.to_pylist())
        paths = [_viterbi(name, words or [], oov_cost) for name, words in pairs]
        return pa.array(paths, pa.list_(pa.string()))

    words = segment_batch("name", "known").alias("words")
    return keyed_names.join(matches, "key", "left").select("name", words)


def _viterbi(name: str, known_words: list[dict], oov_cost: float) -> list[str]:
    """Return the minimum-cost segmentation of ``name``, in time linear in its length."""
    words_by_end: dict[int, list[dict]] = {}
    for word in known_words:
        words_by_end.setdefault(word["start"] + word["letters"], []).append(word)

    # Each entry holds the cost of a prefix's best segmentation and the start of its last word.
    best = [(0.0, 0)]
    best_oov = (math.inf, 0)
    for end in range(1, len(name) + 1):
        cost, start = min(best_oov, (best[-1][0] + oov_cost, end - 1))
        best_oov = (cost + LETTER_COST, start)
        options = [
            (best[w["start"]][0] + w["cost"], w["start"])
            for w in words_by_end.get(end, ())
        ]
        best.append(min([best_oov, *options]))

    words, end = [], len(name)
    while end:
        words.append(name[best[end][1] : end])
        end = best[end][1]
    return words[::-1]
