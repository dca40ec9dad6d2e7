"""Tests for URL filtering by longest matching rule, with a word-based classifier as fallback."""

import math
import random

import pytest

from forumscope.llm import queries, url_examples
from forumscope.llm.examples import literal_table
from forumscope.llm.segmentation import LETTER_COST, segment
from forumscope.llm.url_filter import filter_urls
from tests.llm.corpora import write_tables
from tests.support import assert_same_rows, collect_sorted_rows

# Synthetic URLs mapped to their expected (host, path, rule, verdict).
CASES = {
    "https://Example.COM/en/1?x=/": (
        "example.com",
        "/en/1",
        "example.com/en/",
        "block",
    ),
    "http://a.b.example.com/en/": (
        "a.b.example.com",
        "/en/",
        "example.com/en/",
        "block",
    ),
    "http://m.www.example.com/en/#a": (
        "m.www.example.com",
        "/en/",
        "www.example.com/en/",
        "allow",
    ),
    "http://notexample.com/en/": ("notexample.com", "/en/", "com/", "allow"),
    "http://example.com/EN/": ("example.com", "/EN/", "com/", "allow"),
    "http://casinobonus.com/": ("casinobonus.com", "/", "com/", "allow"),
    "x://net/fr/a://b": ("net", "/fr/a://b", "net/fr/", "block"),
    "http://example.com?a=/en/": ("example.com", "", None, "allow"),
    "http://example.com:80/en/": ("example.com:80", "/en/", None, "allow"),
    "http://É.example.net/es": ("É.example.net", "/es", None, "allow"),
    "http://luckypokerjackpot.test/": ("luckypokerjackpot.test", "/", None, "block"),
    "http://zzq.test/BuyViagraPills": ("zzq.test", "/BuyViagraPills", None, "block"),
    "http://essexlibrarydownloads.test/": (
        "essexlibrarydownloads.test",
        "/",
        None,
        "allow",
    ),
    "http://a.test/" + "q" * 20_000: ("a.test", "/" + "q" * 20_000, None, "allow"),
    "example.com/en/": ("", "", None, "allow"),
    "": ("", "", None, "allow"),
    None: ("", "", None, "allow"),
}


def test_rules_take_precedence_over_classifier(spark, tmp_path):
    pages = [(page_id, url, None) for page_id, url in enumerate(CASES)]
    pages += [pages[0], (0, None, None), (None, pages[1][1], None)]
    rows = queries.url_filter(spark, write_tables(tmp_path, pages=pages)).collect()
    expected = [(page_id, *CASES[url]) for page_id, url, _ in pages]
    assert_same_rows([row[:5] for row in rows], expected)
    words_by_host = {row.host: row.host_words for row in rows}
    assert words_by_host["luckypokerjackpot.test"] == ["lucky", "poker", "jackpot"]
    assert words_by_host["essexlibrarydownloads.test"] == [
        "essex",
        "library",
        "downloads",
    ]


def test_handles_edge_case_rules_and_learns_vocabulary_from_urls(spark, as_if_huge):
    urls = [f"http://zorb-quux{n}.test/" for n in range(3)] + ["http://quuxzorb.test/a"]
    pages_df = literal_table(spark, enumerate(urls), "page_id int, url string")
    rules = [("TEST", "/a", "allow"), ("test", "/a", "block"), ("test", None, "allow")]
    rules += [(None, "/", "block"), ("quuxzorb.test", "/", None)]
    rules = literal_table(spark, rules, "host string, path string, verdict string")
    result_df = filter_urls(pages_df, rules, url_examples.default_examples(spark))
    assert collect_sorted_rows(
        result_df.select("page_id", "rule", "verdict", "host_words")
    )[2:] == [
        (2, "test", "allow", ["zorb", "quux"]),
        (3, "test/a", "block", ["quux", "zorb"]),
    ]


def test_segmentation_finds_minimum_cost_split(spark):
    rng = random.Random(0)
    word_counts = {"ab": 30, "abc": 2, "cab": 9, "b": 1, "bca": 5, "ccc": 4}
    base_cost = math.log(sum(word_counts.values()) + 2)

    def word_cost(word):
        return base_cost + (
            -math.log(word_counts[word])
            if word in word_counts
            else len(word) * LETTER_COST
        )

    def find_min_cost(name):
        split_costs = (
            word_cost(name[:end]) + find_min_cost(name[end:])
            for end in range(1, len(name) + 1)
        )
        return min(split_costs, default=0)

    names = {"".join(rng.choices("abc", k=rng.randint(1, 10))) for _ in range(150)}
    rows = segment(
        literal_table(spark, zip(names), "name string"),
        literal_table(spark, word_counts.items(), "word string, n bigint"),
    ).collect()
    assert {"".join(words) for _, words in rows} == names
    for name, words in rows:
        assert sum(map(word_cost, words)) == pytest.approx(find_min_cost(name))
