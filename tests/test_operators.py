"""Tests comparing skew-resistant operators with reference implementations."""

import itertools
import re
from collections import Counter

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lag, lit, row_number, when

from forumscope.limits import BROADCAST_BYTES, GROUP_ROWS
from forumscope.operators import baskets, lists
from forumscope.operators.joins import fits_broadcast, split_skewed_keys, filter_by_ids
from forumscope.operators.ordering import with_previous, with_rank, with_running_total
from forumscope.sources.workspace import stage
from tests.support import get_physical_plan, collect_sorted_rows, settings


@pytest.fixture
def events(spark):
    """Return skewed events (over half in group 0) with many tied times and some null values."""
    row_id = col("id")
    return spark.range(600).select(
        "id",
        when(row_id % 7 < 4, 0).otherwise(row_id % 23).alias("group"),
        (row_id * 37 % 5).alias("time"),
        when(row_id % 9 > 0, row_id % 4).alias("value"),
    )


@pytest.mark.usefixtures("either_plan")
def test_skew_resistant_windows_match_native_windows(events):
    order_cols = ["time", "id"]
    window = Window.partitionBy("group").orderBy(*order_cols)
    cases = [
        (with_rank(events, "group", order_cols), row_number()),
        (
            with_running_total(events, "group", order_cols, col("time"), "x"),
            F.sum("time"),
        ),
        (with_previous(events, "group", order_cols, "value", "x"), lag("value")),
    ]
    for actual_df, window_func in cases:
        assert collect_sorted_rows(actual_df) == collect_sorted_rows(
            events.withColumn("x", window_func.over(window))
        )


@pytest.mark.usefixtures("either_plan")
@pytest.mark.parametrize("listed", [[], ["b", "it's", "\\"]])
def test_array_filters_preserve_order_and_duplicates(spark, listed):
    arrays = [[], ["b"], ["c", "b", "", "it's", "a", "\\", "c", "b"]] * 2
    df = spark.createDataFrame([(array,) for array in arrays], "words array<string>")
    lookup_df = spark.createDataFrame([(word,) for word in listed], "word string")
    for filter_func, keep in (
        (lists.keep_listed_elements, True),
        (lists.drop_listed_elements, False),
    ):
        expected = sorted(
            ([w for w in array if (w in listed) == keep],) for array in arrays
        )
        assert collect_sorted_rows(filter_func(df, "words", lookup_df)) == expected


def test_split_skewed_keys_handles_null_keys(spark):
    df = spark.createDataFrame([(None,)] * 3 + [(1,)] * 3 + [(2,)] * 2, "key int")
    non_skewed_df, skewed_df = split_skewed_keys(df, "key", 2)
    assert collect_sorted_rows(non_skewed_df) == [(2,)] * 2
    assert collect_sorted_rows(skewed_df) == [(None,)] * 3 + [(1,)] * 3
    assert split_skewed_keys(df, "key", 3) == (df, None)


def test_broadcast_size_accounts_for_value_length(spark):
    small_df, large_df = (
        spark.range(10).select(F.array(lit("x" * size))) for size in (1, 500)
    )
    with settings(spark, {BROADCAST_BYTES.setting: 1000}):
        assert fits_broadcast(small_df.toDF("words"))
        assert not fits_broadcast(large_df.toDF("words"))


@pytest.mark.parametrize("min_count", [1, 2])
def test_cooccurrence_counts_are_exact_for_large_and_small_baskets(spark, min_count):
    contents = {
        1: "abcdefghijklmnopqrstuvw",
        None: "abcvwxyz" * 3,
        2: "ab",
        3: "c",
        4: "deeeez",
    }
    rows = [(key, item) for key, items in contents.items() for item in items]
    itemsets = [sorted(set(items)) for items in contents.values()]
    expected = Counter(
        pair for items in itemsets for pair in itertools.combinations(items, 2)
    )
    with settings(spark, {GROUP_ROWS.setting: 4}):
        df = spark.createDataFrame(rows, "id int, tag string")
        pairs, items, num_baskets = baskets.Baskets(df, "id", "tag").cooccurrence(
            min_count
        )
    assert collect_sorted_rows(pairs) == sorted(
        (*pair, n) for pair, n in expected.items() if n >= min_count
    )
    assert dict(items.collect()) == Counter(itertools.chain(*itemsets))
    assert num_baskets == len(contents)


def test_to_sentences_chunks_large_baskets_in_stable_order(spark):
    rows = [(None, "spam")] * 900 + [(None, f"tag{i}") for i in range(110)]
    df = spark.createDataFrame(
        [*rows, (2, "a"), (2, "a"), (2, "b")], "id int, tag string"
    )

    def collect_sentences(max_length):
        return sorted(
            row.words
            for row in baskets.to_sentences(df, "id", "tag", max_length).collect()
        )

    with settings(spark, {GROUP_ROWS.setting: 2}):
        short, long = collect_sentences(2000)
    assert (sorted(short), Counter(long)) == (
        ["a", "a", "b"],
        Counter(tag for _, tag in rows),
    )
    assert collect_sentences(50) == sorted(
        [short, *(long[i : i + 50] for i in range(0, 1010, 50))]
    )


@pytest.mark.usefixtures("either_plan")
def test_id_filter_is_pushed_down_to_scan(spark):
    filtered_df = filter_by_ids(stage(spark.range(1000)), spark.range(100, 400, 7))
    assert collect_sorted_rows(filtered_df) == [(id_,) for id_ in range(100, 400, 7)]
    assert re.search(
        r"PushedFilters: \[.*(In\(id|GreaterThanOrEqual\(id)",
        get_physical_plan(filtered_df),
    )


def test_frequent_itemsets_min_support_is_inclusive(spark):
    contents = ["abc"] * 7 + ["de"] * 6 + ["f"] * 87
    rows = [(key, item) for key, items in enumerate(contents) for item in items * 2]
    df = spark.createDataFrame(rows, "id int, tag string")
    itemsets_df = baskets.find_frequent_itemsets(
        df, "id", "tag", min_baskets=2, min_support=0.07
    )
    assert collect_sorted_rows(itemsets_df) == [
        (list(items), 7, 0.07) for items in ("ab", "abc", "ac", "bc")
    ]
