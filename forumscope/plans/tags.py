"""Tag usage statistics. Tag comparisons are case- and whitespace-sensitive."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_distinct,
    array_join,
    array_remove,
    array_repeat,
    asc_nulls_last,
    avg,
    broadcast,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    count_distinct,
    desc,
    explode,
    flatten,
    isnull,
    sort_array,
    split,
    struct,
    transform,
)

from forumscope.functions.text import empty_string_array
from forumscope.limits import GROUP_ROWS
from forumscope.operators.baskets import group_for_collect
from forumscope.operators.joins import (
    prepare_lookup_table,
    split_skewed_keys,
    filter_by_ids,
)
from forumscope.operators.ordering import with_rank
from forumscope.operators.ranking import top_k, top_k_per_group
from forumscope.plans.normalize import (
    filter_valid_dates,
    join_distinct_tags,
    with_asker,
)
from forumscope.plans.words import with_words
from forumscope.sources.workspace import checkpoint


def tag_frequency(tags: DataFrame) -> DataFrame:
    """Return the row count per tag as ``(tag, n)``, including null tags and duplicate rows."""
    return tags.groupBy("tag").agg(count("*").alias("n"))


def top_tags(tags: DataFrame, k: int = 20) -> DataFrame:
    """Return the top ``k`` tags by row count."""
    return top_k(tag_frequency(tags), [desc("n"), asc_nulls_last("tag")], k)


def tag_baskets(tags: DataFrame) -> DataFrame:
    """Return ``(id, tags)`` with each id's non-null tags in a sorted array, including duplicates.

    For skewed ids, duplicates are pre-aggregated into counts before the shuffle and expanded again
    only in the output row.
    """
    unskewed_tags, skewed_tags = split_skewed_keys(tags, "id", GROUP_ROWS.of(tags))
    baskets = group_for_collect(unskewed_tags, "id").agg(
        sort_array(collect_list("tag")).alias("tags")
    )
    if skewed_tags is None:
        return baskets
    tag_counts = skewed_tags.groupBy("id", "tag").agg(
        count("tag").cast("int").alias("copies")
    )
    runs = sort_array(collect_list(struct("tag", "copies")))
    basket = flatten(
        transform(runs, lambda run: array_repeat(run["tag"], run["copies"]))
    )
    return baskets.union(tag_counts.groupBy("id").agg(basket))


def with_tags(questions: DataFrame, tags: DataFrame) -> DataFrame:
    """Add ``tags``: a sorted array of the question's distinct tags, empty if it has none.

    Skewed ids with no matching question, such as placeholder ids, are dropped before aggregation.
    """
    tags, skewed_tags = split_skewed_keys(tags, "id", GROUP_ROWS.of(tags))
    if skewed_tags is not None:
        matched_ids = filter_by_ids(
            questions.select("id"), checkpoint(skewed_tags.select("id").distinct())
        )
        tags = tags.unionByName(
            skewed_tags.join(prepare_lookup_table(matched_ids), "id", "left_semi")
        )
    tag_sets = tags.groupBy("id").agg(sort_array(collect_set("tag")).alias("tags"))
    return questions.join(tag_sets, "id", "left").withColumn(
        "tags", coalesce("tags", empty_string_array())
    )


def tag_trend(questions: DataFrame, tags: DataFrame) -> DataFrame:
    """Rank all tags within each year by their ``share`` of that year's questions."""
    question_years = filter_valid_dates(questions).select("id", "year")
    counts = (
        join_distinct_tags(question_years, tags)
        .groupBy("year", "tag")
        .agg(count("*").alias("n"))
    )
    totals = broadcast(question_years.groupBy("year").count())
    shares = counts.join(totals, "year").withColumn("share", col("n") / col("count"))
    return with_rank(shares.drop("count"), "year", [desc("n"), "tag"])


def tag_scorecard(questions: DataFrame, tags: DataFrame) -> DataFrame:
    """Summarize each tag's question count, distinct askers, scores, and first and last year."""
    tagged = join_distinct_tags(with_asker(questions), tags)
    return tagged.groupBy("tag").agg(
        count("*").alias("n"),
        count_distinct("asker").alias("askers"),
        avg("score").alias("mean_score"),
        F.max("score").alias("max_score"),
        avg((col("score") < 0).cast("int")).alias("negative_share"),
        F.min("year").alias("first_year"),
        F.max("year").alias("last_year"),
    )


def tag_word_counts(tagged_titles: DataFrame) -> DataFrame:
    """Return ``(tag, word, n)`` question counts from one ``(tag, words)`` row per question and tag.

    A null word is appended to every title, so rows with a null ``word`` hold the per-tag totals.
    """
    words = array_append(array_distinct("words"), None)
    pairs = tagged_titles.select("tag", explode(words).alias("word"))
    return pairs.groupBy("tag", "word").agg(count("*").alias("n"))


def tag_keywords(
    questions: DataFrame,
    tags: DataFrame,
    stop_words: DataFrame,
    k: int = 10,
    min_count: int = 5,
) -> DataFrame:
    """Return each tag's top ``k`` title words by Jaccard similarity.

    ``jaccard`` divides the ``n`` questions with both the tag and the word by those with either.
    Pairs in fewer than ``min_count`` questions are excluded as too rare to score reliably.
    """
    n = col("n")
    titles = with_words(questions, stop_words, keep_empty=False).select("id", "words")
    unskewed_tags, skewed_tags = split_skewed_keys(tags, "id", GROUP_ROWS.of(tags))
    tagged = _tagged_titles(titles, unskewed_tags, few_per_id=True)
    if skewed_tags is not None:
        # Join skewed ids separately so that their rows can be spread across multiple tasks.
        skewed_questions = questions.join(
            prepare_lookup_table(skewed_tags.select("id").distinct()), "id", "left_semi"
        )
        skewed_questions = with_words(skewed_questions, stop_words, keep_empty=False)
        tagged = tagged.union(
            _tagged_titles(skewed_questions, skewed_tags, few_per_id=False)
        )
    counts = checkpoint(tag_word_counts(tagged).filter(n >= min_count))
    tag_totals = counts.filter(isnull("word")).select("tag", n.alias("with_tag"))
    word_totals = (
        titles.select(explode(array_distinct("words")).alias("word"))
        .groupBy("word")
        .agg(count("*").alias("with_word"))
        .filter(col("with_word") >= min_count)
    )
    jaccard = n / (col("with_tag") + col("with_word") - n)
    pairs = (
        counts.join(prepare_lookup_table(tag_totals), "tag")
        .join(prepare_lookup_table(word_totals), "word")
        .select("tag", "word", "n", jaccard.alias("jaccard"))
    )
    return top_k_per_group(pairs, "tag", [desc("jaccard"), "word"], k)


def _tagged_titles(titles: DataFrame, tags: DataFrame, few_per_id: bool) -> DataFrame:
    """Return one ``(tag, words)`` row per title and distinct tag, excluding empty words.

    Words contain no spaces, so they are shuffled as one delimited string, half the size of an array.
    """
    title_strings = titles.select("id", array_join("words", " ").alias("text"))
    words = array_remove(split("text", " "), "")
    return join_distinct_tags(title_strings, tags, few_per_id).select(
        "tag", words.alias("words")
    )
