"""Allow or block pages based on their URL.

Explicit rules take precedence. For the remaining URLs, the tokens in the host and path are
segmented into words and scored by a multinomial naive Bayes model trained on labelled URLs.
"""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    count_distinct,
    count_if,
    exp,
    explode,
    flatten,
    length,
    lit,
    log,
    md5,
    posexplode,
    regexp_extract,
    regexp_replace,
    size,
    sort_array,
    split,
    stack,
    startswith,
    struct,
    substring_index,
    unhex,
    when,
    xxhash64,
)

from forumscope.llm.segmentation import segment
from forumscope.llm.text import lower_ascii, words
from forumscope.operators.joins import broadcast_if_small
from forumscope.sources.workspace import stage

URL_PATTERN = "://([^/?#]*)([^?#]*)"
NAME = "[a-z]+"

# A token that starts a path segment or is adjacent to a hyphen or underscore is likely one word.
DELIMITED_WORD_PATTERN = "(?<=[-_/])[a-z]++|(?<![a-z])[a-z]++(?=[-_])"

# Minimum number of distinct hosts for a delimited word from the crawl to enter the vocabulary.
MIN_HOSTS = 3

SMOOTHING = 0.1


def filter_urls(
    pages: DataFrame, rules: DataFrame, examples: DataFrame, block_prior: float = 0.1
) -> DataFrame:
    """Return ``(page_id, host, path, rule, verdict, host_words, block_probability)`` per page.

    The host runs from the first ``://`` to the next ``/``, ``?`` or ``#``, with ASCII letters
    lowercased, and the path runs from there to ``?`` or ``#``. Both are empty if the URL is null or
    has no ``://``, in which case it is classified by ``block_prior`` alone.

    A ``(host, path, verdict)`` rule matches its host and all subdomains if its path is a prefix of
    the URL's path. The longest ``rule`` (host plus path) wins, and ties go to ``block``. Rules with
    a null host or verdict are ignored, and a null path matches every path. ``examples`` has columns
    ``(url, blocked)``; words that appear in no example do not affect the score.
    """
    parsed = stage(_parse_urls(pages, "page_id"))
    urls = stage(parsed.select("host", "path").distinct())
    labelled = _parse_urls(examples, "blocked").filter("blocked IS NOT NULL")
    prior_log_odds = math.log(block_prior / (1 - block_prior))
    log_odds = coalesce("evidence", lit(0)).cast("double") + prior_log_odds
    model_verdict = when(log_odds > 0, "block").otherwise("allow")
    join_keys = ["host", "path"]
    scored = _score_urls(urls, labelled).join(
        _match_rules(urls, rules), join_keys, "full"
    )
    return parsed.join(stage(scored), join_keys, "left").select(
        "page_id",
        "host",
        "path",
        "rule",
        coalesce("verdict", model_verdict).alias("verdict"),
        coalesce("host_words", array()).alias("host_words"),
        (1 / (1 + exp(-log_odds))).alias("block_probability"),
    )


def _parse_urls(df: DataFrame, passthrough_col: str) -> DataFrame:
    url = coalesce("url", lit(""))
    host, path = (regexp_extract(url, URL_PATTERN, group) for group in (1, 2))
    return df.select(
        passthrough_col, lower_ascii(host).alias("host"), path.alias("path")
    )


def _match_rules(urls: DataFrame, rules: DataFrame) -> DataFrame:
    """Return ``(host, path, rule, verdict)`` with the best rule for each URL that matches one."""
    rules = rules.filter("host IS NOT NULL AND verdict IS NOT NULL").select(
        lower_ascii(col("host")).alias("domain"),
        coalesce("path", lit("")).alias("prefix"),
        "verdict",
    )
    max_depth = rules.agg(F.max(size(split("domain", r"\.")))).first()[0] or 1
    suffixes = [
        substring_index("host", ".", -depth) for depth in range(1, max_depth + 1)
    ]
    rule = concat("domain", "prefix")
    is_block = col("verdict") == "block"
    precedence = struct(length(rule), is_block, rule.alias("rule"), "verdict")
    return (
        urls.withColumn("domain", explode(array_distinct(array(*suffixes))))
        .join(broadcast_if_small(rules), "domain")
        .filter(startswith("path", "prefix"))
        .groupBy("host", "path")
        .agg(F.max(precedence).alias("best"))
        .select("host", "path", "best.rule", "best.verdict")
    )


def _score_urls(urls: DataFrame, labelled: DataFrame) -> DataFrame:
    """Return ``(host, path, host_words, evidence)``; ``evidence`` is the log-likelihood ratio."""
    # Use a hash as a surrogate key to avoid copying a long URL for each of its tokens.
    urls = urls.withColumn("key", unhex(md5(concat("host", "path"))))
    tokens = _extract_letter_runs(urls, "key")
    example_tokens = _extract_letter_runs(labelled, "blocked")
    distinct_tokens = stage(
        tokens.select("name").union(example_tokens.select("name")).distinct()
    )
    segmented = stage(segment(distinct_tokens, _build_vocabulary(urls, labelled)))
    token_words = segmented.select("name", explode("words").alias("word"))
    word_weights = _word_weights(example_tokens.join(token_words, "name"))
    token_weights = (
        token_words.join(word_weights, "word")
        .groupBy("name")
        .agg(F.sum("weight").alias("weight"))
    )
    token_lookup = broadcast_if_small(
        stage(segmented.join(token_weights, "name", "left"))
    )

    host_tokens = collect_list(when(col("in_host"), struct("place", "words")))
    scores = (
        tokens.join(token_lookup, "name")
        .groupBy("key")
        .agg(
            flatten(sort_array(host_tokens)["words"]).alias("host_words"),
            F.sum("weight").alias("evidence"),
        )
    )
    return urls.join(scores, "key").drop("key")


def _extract_letter_runs(urls: DataFrame, key: str) -> DataFrame:
    """Return ``(key, in_host, place, name)`` per run of letters, excluding the top-level domain."""
    host_without_tld = regexp_replace("host", r"\.[^.]*\z", "")
    parts = stack(
        lit(2), lit(True), host_without_tld, lit(False), lower_ascii(col("path"))
    )
    return urls.select(key, parts.alias("in_host", "part")).select(
        key, "in_host", posexplode(words(col("part"), NAME)).alias("place", "name")
    )


def _build_vocabulary(urls: DataFrame, labelled: DataFrame) -> DataFrame:
    """Return ``(word, n)``: distinct hosts per delimited word, summed over crawl and examples."""

    def count_hosts(df: DataFrame) -> DataFrame:
        delimited_words = words(
            lower_ascii(concat("host", "path")), DELIMITED_WORD_PATTERN
        )
        occurrences = df.select(
            xxhash64("host").alias("site"), delimited_words.alias("marked")
        )
        occurrences = occurrences.select("site", explode("marked").alias("word"))
        return occurrences.groupBy("word").agg(count_distinct("site").alias("n"))

    counts = (
        count_hosts(urls).filter(col("n") >= MIN_HOSTS).union(count_hosts(labelled))
    )
    return stage(counts.groupBy("word").agg(F.sum("n").alias("n")))


def _word_weights(occurrences: DataFrame) -> DataFrame:
    """Return ``(word, weight)``: the smoothed log-likelihood ratio of blocked to allowed."""
    counts = stage(
        occurrences.groupBy("word").agg(
            count_if("blocked").alias("blocked"),
            count_if(~col("blocked")).alias("allowed"),
        )
    )
    vocab_size, blocked_total, allowed_total = counts.agg(
        count("*"), F.sum("blocked"), F.sum("allowed")
    ).first()

    def log_likelihood(count_col: str, total: int | None) -> Column:
        return log(
            (col(count_col) + SMOOTHING)
            / ((total or 0) + SMOOTHING * max(vocab_size, 1))
        )

    weight = log_likelihood("blocked", blocked_total) - log_likelihood(
        "allowed", allowed_total
    )
    # Cast to decimal so that sums are exact and independent of row order.
    return counts.select("word", weight.cast("decimal(12, 8)").alias("weight"))
