"""Detect and remove benchmark contamination in training documents."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_join,
    coalesce,
    col,
    collect_list,
    collect_set,
    explode,
    greatest,
    lit,
    md5,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    unhex,
    when,
)

from forumscope.llm.corpus import exclude_documents
from forumscope.llm.phrase_index import PhraseIndex, terms
from forumscope.operators.joins import broadcast_if_small
from forumscope.sources.workspace import stage


def find_contamination(
    corpus: DataFrame | PhraseIndex,
    benchmark: DataFrame,
    ngram_size: int = 10,
    slop: int = 2,
) -> DataFrame:
    """Report each document's overlap with the ``(item_id, text)`` benchmark.

    Search for every n-gram of ``ngram_size`` words in each item. Shorter items are matched in
    full, and items with no words are skipped. The result has ``doc``, ``n_words`` and:

    - ``spans``: the ``(first, last)`` word positions of each exactly matched span, and ``n_hit``,
      the number of words they cover;
    - ``item_ids``: the distinct items with an exact match. An item with a null id counts toward
      the spans but is not listed;
    - ``near_item_ids``: additional items with an n-gram whose words all occur within ``slop``
      words of their expected positions, for example after a small edit.

    ``corpus`` is either the documents or a saved index, which avoids rescanning the texts for
    each new benchmark. A null text has no words, and duplicate rows are reported once per
    occurrence. An empty benchmark produces no hits.
    """
    index, phrases, phrase_items = _prepare_phrase_search(corpus, benchmark, ngram_size)
    matches = stage(index.search(phrases, slop))
    exact_ids = collect_set(when(col("exact"), col("item_id")))
    items = (
        matches.join(broadcast_if_small(phrase_items), "phrase_id")
        .groupBy("doc")
        .agg(
            sort_array(exact_ids).alias("item_ids"),
            sort_array(array_except(collect_set("item_id"), exact_ids)).alias(
                "near_item_ids"
            ),
        )
    )
    report = index.lengths().join(
        _merge_hit_spans(matches.filter("exact")), "doc", "left"
    )
    arrays = {
        name: coalesce(name, array()) for name in ("spans", "item_ids", "near_item_ids")
    }
    return report.join(items, "doc", "left").fillna({"n_hit": 0}).withColumns(arrays)


def decontaminate(
    docs: DataFrame, benchmark: DataFrame, ngram_size: int = 10, slop: int = 0
) -> DataFrame:
    """Drop documents that contain any benchmark n-gram, using exact matching by default."""
    index, phrases, _ = _prepare_phrase_search(docs, benchmark, ngram_size)
    return exclude_documents(docs, index.search(phrases, slop))


def _prepare_phrase_search(
    corpus: DataFrame | PhraseIndex, benchmark: DataFrame, ngram_size: int
) -> tuple[PhraseIndex, DataFrame, DataFrame]:
    """Return the index, the distinct n-grams as phrases, and a ``(phrase_id, item_id)`` mapping."""
    items = benchmark.select("item_id", terms(col("text")).alias("item")).filter(
        "size(item) > 0"
    )
    starts = sequence(lit(1), greatest(size("item") - ngram_size + 1, lit(1)))
    slices = transform(starts, lambda start: F.slice("item", start, ngram_size))
    ngrams = items.select("item_id", explode(slices).alias("terms")).distinct()
    ngrams = stage(ngrams.withColumn("phrase_id", unhex(md5(array_join("terms", " ")))))
    phrases = ngrams.select("phrase_id", "terms").distinct()
    vocabulary = ngrams.select(explode("terms").alias("term"))
    if isinstance(corpus, PhraseIndex):
        index = corpus.narrowed(vocabulary)
    else:
        index = PhraseIndex.build(corpus, vocabulary)
    return index, phrases, ngrams.select("phrase_id", "item_id")


def _merge_hit_spans(matches: DataFrame) -> DataFrame:
    """Merge overlapping matches into spans and return ``(doc, n_hit, spans)``."""
    doc_window = Window.partitionBy("doc").orderBy("first", "last")
    prev_max_end = F.max("last").over(
        doc_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    span_start = when(col("first") > coalesce(prev_max_end, lit(-1)), col("first"))
    return (
        matches.select("doc", "first", "last", span_start.alias("opens"))
        .withColumn("first", F.max("opens").over(doc_window))
        .groupBy("doc", "first")
        .agg(F.max("last").alias("last"))
        .groupBy("doc")
        .agg(
            F.sum(col("last") - col("first") + 1).alias("n_hit"),
            sort_array(collect_list(struct("first", "last"))).alias("spans"),
        )
    )
