"""Rule-based quality filtering at the document and host level.

A host is rejected entirely if most of its documents fail a rule. Its failure rate is first shrunk
towards a beta prior estimated from all hosts, so a few bad documents do not trigger a rejection.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_distinct,
    col,
    concat_ws,
    count,
    count_if,
    expr,
    get,
    least,
    length,
    lit,
    regexp_count,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from forumscope.llm.corpus import keyed_texts, exclude_documents
from forumscope.llm.text import WORD, let, lines, words
from forumscope.operators.joins import broadcast_if_small
from forumscope.sources.workspace import stage

SYMBOL = "[#*$%&|<>]"
REPEAT_WINDOW = 5

# Each rule is a SQL predicate over the quality metrics that is true when a document fails.
BASE_RULES = {
    "too_short": "n_words < 10",
    "repetitive": "100 * n_repeat_words > 20 * n_words",
}
RULES = BASE_RULES | {
    "symbols": "n_symbols >= 5 AND 4 * n_symbols > n_words",
    "repeated_lines": "n_dup_lines >= 5 AND 2 * n_dup_lines > n_lines",
    "word_length": "2 * word_chars < 3 * n_words OR word_chars > 30 * n_words",
}

# Lower and upper bounds on the prior strength, as an equivalent number of documents.
PRIOR_DOCUMENTS = (2.0, 1000.0)


def compute_quality_metrics(docs: DataFrame, *extra_cols: Column | str) -> DataFrame:
    """Return ``doc``, ``extra_cols`` and the following metrics, which are all 0 for empty text.

    - ``n_words``, ``word_chars``: the word count and the total code points in those words;
    - ``n_symbols``: occurrences of the characters ``#*$%&|<>``;
    - ``n_lines``, ``n_dup_lines``: non-blank lines, and those that duplicate an earlier line;
    - ``n_repeat_words``: words covered by any 5-gram that occurs more than once in the text.
    """
    texts = keyed_texts(docs, *extra_cols)
    non_blank_lines = F.filter(lines(col("text")), lambda line: line.rlike(WORD))
    metrics = {
        "n_words": size("words"),
        "word_chars": length(concat_ws("", "words")),
        "n_symbols": regexp_count("text", lit(SYMBOL)),
        "n_lines": size("lines"),
        "n_dup_lines": size("lines") - size(array_distinct("lines")),
        "n_repeat_words": _repeated_words(col("words")),
    }
    return (
        texts.withColumns({"words": words(col("text")), "lines": non_blank_lines})
        .withColumns({name: metric.cast("long") for name, metric in metrics.items()})
        .drop("text", "words", "lines")
    )


def evaluate_hosts(outcomes: DataFrame, max_failure_rate: float = 0.5) -> DataFrame:
    """Aggregate ``(host, failed)`` rows and flag hosts whose smoothed failure rate is too high.

    Returns ``(host, documents, failures, host_failure_rate, host_rejected)``.
    """
    counts = stage(
        outcomes.filter("host IS NOT NULL")
        .groupBy("host")
        .agg(count("*").alias("documents"), count_if("failed").alias("failures"))
    )
    mean, strength = _beta_prior(counts)
    rate = (col("failures") + mean * strength) / (col("documents") + strength)
    return counts.withColumns(
        {"host_failure_rate": rate, "host_rejected": rate > max_failure_rate}
    )


def evaluate_documents(
    docs: DataFrame,
    host: Column | str = "source",
    rules: Mapping[str, str] = RULES,
    max_failure_rate: float = 0.5,
) -> DataFrame:
    """Return :func:`compute_quality_metrics` columns, ``failed_rules``, host results and ``kept``.

    A document is kept if it passes every rule and its host is not rejected. ``host`` may be an
    expression, such as the domain of a URL. Documents with a null host skip the host check.
    """
    host = col(host) if isinstance(host, str) else host
    failed_rules = array(
        *(when(expr(condition), name) for name, condition in rules.items())
    )
    metrics = stage(compute_quality_metrics(docs, host.alias("host")))
    metrics = metrics.withColumn("failed_rules", array_compact(failed_rules))
    has_failed = size("failed_rules") > 0
    hosts = evaluate_hosts(
        metrics.select("host", has_failed.alias("failed")), max_failure_rate
    )
    return (
        metrics.join(
            broadcast_if_small(hosts.drop("documents", "failures")), "host", "left"
        )
        .fillna({"host_rejected": False})
        .withColumn("kept", ~has_failed & ~col("host_rejected"))
    )


def filter_by_quality(docs: DataFrame, **options) -> DataFrame:
    """Return the documents that pass :func:`evaluate_documents` with the given ``options``."""
    return exclude_documents(
        docs, evaluate_documents(docs, **options).filter("NOT kept")
    )


def _repeated_words(tokens: Column) -> Column:
    n_ngrams = size(tokens) - REPEAT_WINDOW + 1
    starts = sequence(lit(0), n_ngrams - 1)

    def get_ngram(start: Column) -> list[Column]:
        return [tokens[start + offset] for offset in range(REPEAT_WINDOW)]

    def to_entry(start: Column) -> Column:
        return struct(
            concat_ws(" ", *get_ngram(start)).alias("text"), start.alias("start")
        )

    def find_repeats(sorted_ngrams: Column) -> Column:
        def is_duplicate(entry: Column, index: Column) -> Column:
            before = get(sorted_ngrams, index - 1)
            after = get(sorted_ngrams, index + 1)
            return (entry["text"] == before["text"]) | (entry["text"] == after["text"])

        return sort_array(F.filter(sorted_ngrams, is_duplicate)["start"])

    def count_words(repeat_starts: Column) -> Column:
        def span_length(start: Column, index: Column) -> Column:
            return least(get(repeat_starts, index + 1) - start, lit(REPEAT_WINDOW))

        return aggregate(
            transform(repeat_starts, span_length), lit(0), lambda acc, x: acc + x
        )

    # If all hashes are distinct, no n-gram repeats, so most texts can skip the sort.
    hashes = transform(starts, lambda start: xxhash64(*get_ngram(start)))
    return (
        when(n_ngrams < 2, 0)
        .when(size(array_distinct(hashes)) == n_ngrams, 0)
        .otherwise(
            let(let(sort_array(transform(starts, to_entry)), find_repeats), count_words)
        )
    )


def _beta_prior(counts: DataFrame) -> tuple[float, float]:
    """Estimate the failure rate prior's mean and strength by beta-binomial method of moments."""
    n = col("documents").cast("double")
    failures = col("failures").cast("double")
    n_hosts, n_docs, n_failed, squared_sizes, squared_rates = counts.agg(
        count("*"),
        F.sum(n),
        F.sum(failures),
        F.sum(n * n),
        F.sum(failures * failures / n),
    ).first()
    min_strength, max_strength = PRIOR_DOCUMENTS
    mean = n_failed / n_docs if n_hosts else 0.0
    if n_hosts < 2 or n_docs == n_hosts or mean in (0.0, 1.0):
        return mean, min_strength
    chi_squared = (squared_rates - n_docs * mean**2) / (mean * (1 - mean))
    correlation = (chi_squared - (n_hosts - 1)) / (
        n_docs - squared_sizes / n_docs - (n_hosts - 1)
    )
    strength = 1 / correlation - 1 if correlation > 0 else max_strength
    return mean, min(max(strength, min_strength), max_strength)
