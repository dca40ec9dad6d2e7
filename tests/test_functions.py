"""Tests for timestamp parsing, score parsing and tokenization on hand-picked values."""

import itertools
import random
import re
from datetime import datetime

import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.ml.feature import StopWordsRemover, Tokenizer

from forumscope.functions.fields import parse_score, parse_timestamp
from forumscope.functions.text import adjacent_pairs, tokenize
from forumscope.plans.normalize import type_questions
from forumscope.plans.words import extract_title_tokens
from forumscope.sources.forum import SCHEMAS, Forum
from forumscope.sources.word_lists import create_stop_word_table, create_term_table
from tests.support import collect_sorted_rows


def apply_column_function(spark, function, values):
    df = spark.createDataFrame([(value,) for value in values], "text string")
    return dict(df.select("text", function("text")).collect())


def test_parse_timestamp_ignores_suffix_and_rejects_invalid_input(spark):
    expected = {
        "2008-12-31T23:59:59Z": datetime(2008, 12, 31, 23, 59, 59),
        "2016-02-29T00:00:00+05:30": datetime(2016, 2, 29),
        "2014-09-28T03:00:00.999 and more": datetime(2014, 9, 28, 3),
        "1582-10-10T01:02:03": datetime(1582, 10, 10, 1, 2, 3),
    }
    invalid_values = [
        *(None, "", "2014-03-09", "2014-03-09 17:05:41", "2015-02-29T00:00:00"),
        *("2014-03-09T24:00:00", "2014-03-09T23:60:00", "2014-03-09T23:59:60"),
        *("0000-01-01T00:00:00", "2014-00-09T01:02:03", "2014-03-00T01:02:03"),
        *("2014-03-09t01:02:03", "2014-03-09T01:02:3Z", "2014-03-09T01:02:3 "),
        *("\n2014-03-09T01:02:03", "-014-03-09T01:02:03", "２０１４-03-09T01:02:03"),
        *("2014-03-09T01:02:3.", "12014-03-09T01:02:03", "2014-03-09T1:2:3.45"),
        "2014-3-09T01:02:03Z",
    ]
    expected |= dict.fromkeys(invalid_values)
    assert apply_column_function(spark, parse_timestamp, expected) == expected


def test_parse_timestamp_matches_strict_parser_on_fuzzed_input(spark):
    def parse_strict(text):
        match = re.match(r"(\d{4})-(\d\d)-(\d\d)T(\d\d):(\d\d):(\d\d)", text, re.ASCII)
        try:
            return match and datetime(*map(int, match.groups()))
        except ValueError:
            return None

    def make_fuzzed_timestamp(rng):
        chars = list(
            rng.choice(
                ["2016-02-29T23:59:59Z", "0001-01-01T00:00:00", "2014-3-9T1:2:3"]
            )
        )
        for _ in range(rng.randrange(1, 4)):
            index = rng.randrange(len(chars))
            chars[index : index + rng.randrange(2)] = rng.choice(
                ["", *"01269-+:.TZ \t\x7f"]
            )
        return "".join(chars)

    expected = {
        text: parse_strict(text)
        for text in map(make_fuzzed_timestamp, [random.Random(1)] * 60_000)
    }
    assert apply_column_function(spark, parse_timestamp, expected) == expected


def test_parse_score_accepts_only_plain_decimals(spark):
    expected = {"-73": -73.0, " +7  ": 7.0, "007.50": 7.5}
    invalid_values = [
        None,
        "",
        "1e3",
        "7d",
        "NaN",
        "Infinity",
        "7.",
        ".5",
        "7\n",
        "\t7",
        "٣",
    ]
    expected |= dict.fromkeys(invalid_values)
    assert apply_column_function(spark, parse_score, expected) == expected


def test_tokenize_preserves_punctuation_and_interior_empty_tokens(spark):
    expected = {
        "How to  use C#?": ["how", "to", "", "use", "c#?"],
        " lead": ["", "lead"],
        "trail \n": ["trail"],
        "a\tb\nc\x0bd\x0ce\rf": list("abcdef"),
        "x\xa0y\u2028": ["x\xa0y\u2028"],
        "İ ΟΔΟΣ ΣΑΣ": ["i\u0307", "οδος", "σας"],
        "": [""],
        " \t": [],
        None: [],
    }
    assert apply_column_function(spark, tokenize, expected) == expected


def test_title_tokens_match_spark_ml_transformers(spark):
    fragments = ["The", "c++", " ", "\t", "\r\n", "\x1f", "É"]
    titles = [
        "".join(p)
        for size in range(5)
        for p in itertools.product(fragments, repeat=size)
    ]
    questions_df = spark.createDataFrame(enumerate(titles), "id bigint, title string")
    tokens_df = Tokenizer(inputCol="title", outputCol="words").transform(questions_df)
    expected_df = StopWordsRemover(inputCol="words", outputCol="filtered").transform(
        tokens_df
    )
    actual_df = extract_title_tokens(questions_df, create_stop_word_table(spark))
    assert collect_sorted_rows(actual_df) == collect_sorted_rows(
        expected_df.drop("title")
    )


def test_adjacent_pairs(spark):
    expected = {None: [], "a": [], "a b b": [("a", "b"), ("b", "b")]}
    assert (
        apply_column_function(
            spark, lambda title: adjacent_pairs(tokenize(title)), expected
        )
        == expected
    )


@pytest.mark.parametrize(
    ("date", "score", "reason"),
    [("2014-03-09", "1", "bad_date"), ("2014-03-09T01:02:03Z", None, "bad_score")],
)
def test_strict_mode_error_identifies_invalid_question(spark, date, score, reason):
    rows = [
        (1, "5", "2014-03-09T01:02:03Z", "NA", "1", None),
        (2, "5", date, "NA", score, "x"),
    ]
    raw_df = spark.createDataFrame(rows, SCHEMAS["questions"])
    assert type_questions(raw_df).count() == 2
    assert type_questions(raw_df.filter("id = 1"), strict=True).count() == 1
    with pytest.raises(
        SparkRuntimeException, match=f"Question 2 is unreadable: {reason}"
    ):
        type_questions(raw_df, strict=True).count()


def test_built_in_word_lists_match_sample_forum(spark, sample_forum):
    forum = Forum(spark, sample_forum)
    assert collect_sorted_rows(create_term_table(spark)) == collect_sorted_rows(
        forum.terms
    )
    assert collect_sorted_rows(create_stop_word_table(spark)) == collect_sorted_rows(
        forum.stop_words
    )
