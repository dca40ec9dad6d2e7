"""Queries that run each corpus operator on a directory of tables with production settings."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    arrays_overlap,
    coalesce,
    col,
    crc32,
    lit,
    sha2,
    size,
    sort_array,
)

from forumscope.llm import html_examples, licence_examples, url_examples
from forumscope.llm.context_mixing import ContextModel
from forumscope.llm.corpus import read_table
from forumscope.llm.decontamination import find_contamination
from forumscope.llm.examples import literal_table
from forumscope.llm.html_extraction import extract_main_text, fit_block_tree
from forumscope.llm.jaccard import JaccardJoin
from forumscope.llm.licences import LicenceScanner
from forumscope.llm.line_dedup import find_common_lines
from forumscope.llm.mixing import cyclic_weights, plan_mix
from forumscope.llm.quality_classifier import QualityModel, with_statistics
from forumscope.llm.quality_rules import BASE_RULES, evaluate_documents
from forumscope.llm.unigram_model import UnigramModel
from forumscope.llm.url_filter import filter_urls
from forumscope.sources.workspace import stage

SOURCE_WEIGHTS = (3, 1, 2)
MIX_SCALE = 1.5
MIN_QUALITY_SCORE = 0.3
URL_RULES = [
    ("com", "/", "allow"),
    ("example.com", "/en/", "block"),
    ("www.example.com", "/en/", "allow"),
    ("net", "/es/", "block"),
    ("net", "/fr/", "block"),
]


def decontamination(spark: SparkSession, data: str) -> DataFrame:
    """Count each document's words that overlap benchmark items, and hash the matched item IDs."""
    report = find_contamination(
        _read_documents(spark, data), read_table(spark, data, "benchmark")
    )
    item_ids_csv = array_join(sort_array(col("item_ids").cast("array<string>")), ",")
    return report.select(
        "doc.doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("long").alias("n_items"),
        sha2(item_ids_csv, 256).alias("items_sha256"),
        (col("n_hit") > 0).alias("contaminated"),
        size("near_item_ids").cast("long").alias("n_near_items"),
    )


def source_mix(spark: SparkSession, data: str) -> DataFrame:
    """Compute how many words each document contributes to a weighted mix of sources."""
    weights = cyclic_weights(read_table(spark, data, "documents"), SOURCE_WEIGHTS)
    plan = plan_mix(_read_documents(spark, data), weights, MIX_SCALE)
    sampled_words = (col("size") * col("copies")).alias("taken")
    return plan.select(
        "doc_id", "size", "source_size", "target", sampled_words, "source", "copies"
    )


def jaccard_join(spark: SparkSession, data: str) -> DataFrame:
    """Cluster documents whose three-word shingles have a Jaccard similarity of at least 0.9."""
    components = JaccardJoin(
        _read_documents(spark, data), width=3, threshold=0.9
    ).components()
    return components.select(
        "doc.doc_id", "n_shingles", "component_id", "component_size"
    )


JACCARD_JOIN_SQL = r"""
WITH RECURSIVE texts AS (
    SELECT doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x20\x09-\x0D]+') AS words
    FROM documents
), shingles AS (
    SELECT DISTINCT doc_id, unnest(list_transform(
        range(1, greatest(len(words) - 1, 2)), lambda i: array_to_string(words[i:i + 2], ' ')
    )) AS shingle
    FROM texts WHERE len(words) > 0
), sizes AS (
    SELECT doc_id, count(shingle) AS n FROM texts LEFT JOIN shingles USING (doc_id) GROUP BY ALL
), overlap AS (
    SELECT a.doc_id AS a, b.doc_id AS b, count(*) AS shared
    FROM shingles a JOIN shingles b USING (shingle) GROUP BY ALL
), links AS (
    SELECT a, b FROM overlap JOIN sizes x ON x.doc_id = a JOIN sizes y ON y.doc_id = b
    WHERE 100 * shared >= 90 * (x.n + y.n - shared)
), reach(doc_id, other) AS (
    SELECT doc_id, doc_id FROM texts UNION SELECT doc_id, b FROM reach JOIN links ON a = other
)
SELECT doc_id, n AS n_shingles, min(other) AS component_id, count(*) AS component_size
FROM reach JOIN sizes USING (doc_id) GROUP BY ALL
"""


def quality_classifier(spark: SparkSession, data: str) -> DataFrame:
    """Score the quality of every document, holding out one of five folds from training."""
    held_out = _fold(5) == 0
    features = stage(with_statistics(_read_documents(spark, data)))
    model = QualityModel.fit(
        features, read_table(spark, data, "labels").filter(~held_out)
    )
    scored = features.select(
        "doc_id", held_out.alias("held_out"), model.score().alias("score")
    )
    return scored.withColumn(
        "predicted", (col("score") >= MIN_QUALITY_SCORE).cast("int")
    )


def licence_scan(spark: SparkSession, data: str) -> DataFrame:
    """Detect the licence families whose notices appear in each document."""
    scanner = LicenceScanner.fit(
        licence_examples.default_examples(spark),
        licence_examples.default_templates(spark),
    )
    return scanner.scan(_read_documents(spark, data))


def url_filter(spark: SparkSession, data: str) -> DataFrame:
    """Allow or block each page by rule, falling back to the words in its URL."""
    rules = literal_table(spark, URL_RULES, "host string, path string, verdict string")
    pages = read_table(spark, data, "pages")
    return filter_urls(pages, rules, url_examples.default_examples(spark))


def quality_rules(spark: SparkSession, data: str) -> DataFrame:
    """Mark documents as kept if they pass the quality rules and their source is not rejected."""
    return evaluate_documents(_read_documents(spark, data)).select(
        "doc.doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        arrays_overlap("failed_rules", lit(list(BASE_RULES))).alias("base_failed"),
        "kept",
        "failed_rules",
        "host_failure_rate",
        "host_rejected",
    )


def lm_scoring(spark: SparkSession, data: str) -> DataFrame:
    """Score every text with context-mixing and unigram models trained on six of seven folds."""
    docs = _read_documents(spark, data).select(
        "doc_id", "text", (_fold(7) == 2).alias("held_out")
    )
    train_docs = docs.filter("NOT held_out")
    unigram_model = UnigramModel.fit(train_docs)
    context_model = ContextModel.fit(train_docs)
    scored = unigram_model.score(docs.withColumn("mixed", context_model.look_up()))
    return context_model.complete(scored, "mixed").select(
        "doc_id",
        "held_out",
        "unigram.n_tokens",
        "unigram.n_known",
        lit(unigram_model.train_tokens).cast("long").alias("train_tokens"),
        col("unigram.log10_p").alias("base_score"),
        col("mixed.log10_p").alias("score"),
        "mixed.bits_per_byte",
    )


def line_dedup(spark: SparkSession, data: str) -> DataFrame:
    """Drop lines shared by ten or more documents, and hash each document's remaining text."""
    report = find_common_lines(_read_documents(spark, data)).report()
    return report.select(
        "doc_id", "n_lines", "n_dropped", sha2("text", 256).alias("kept_sha256")
    )


LINE_DEDUP_SQL = r"""
WITH split AS (
    SELECT doc_id, string_split(coalesce(text, ''), chr(10)) AS parts FROM documents
), lines AS (
    SELECT doc_id, unnest(parts) AS line, generate_subscripts(parts, 1) AS number FROM split
), keyed AS (
    SELECT *, translate(
        regexp_replace(line, '^[\x20\x09-\x0D]+|[\x20\x09-\x0D]+$', '', 'g'),
        'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS line_key
    FROM lines
), judged AS (
    SELECT *, line_key != '' AND count(DISTINCT doc_id) OVER (PARTITION BY line_key) >= 10 AS gone
    FROM keyed
)
SELECT doc_id, count(*) AS n_lines, count(*) FILTER (gone) AS n_dropped,
    sha256(coalesce(string_agg(line, chr(10) ORDER BY number) FILTER (NOT gone), '')) AS kept_sha256
FROM judged GROUP BY doc_id
"""


def html_extraction(spark: SparkSession, data: str) -> DataFrame:
    """Extract the main text of every page."""
    tree = fit_block_tree(html_examples.default_examples(spark))
    return extract_main_text(read_table(spark, data, "pages", spread=True), tree)


def _read_documents(spark: SparkSession, data: str) -> DataFrame:
    return read_table(spark, data, "documents", spread=True)


def _fold(n_folds: int) -> Column:
    """Assign a fold from the CRC32 of ``doc_id``, or -1 if the ID is null."""
    return coalesce(crc32(col("doc_id").cast("string")) % n_folds, lit(-1))
