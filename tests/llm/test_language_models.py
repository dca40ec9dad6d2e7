"""Tests for exact unigram scoring and for context-mixing normalization and predictive quality."""

import math
import random
import zlib
from collections import Counter
from dataclasses import replace

import numpy as np
import pyarrow as pa
import pytest

from forumscope.llm import context_mixing, queries
from forumscope.llm.bit_mixer import (
    PrefixCounters,
    Mixer,
    predict_bits,
    gram_keys,
    prefix_counts,
)
from forumscope.llm.context_mixing import ContextModel
from forumscope.llm.corpus import read_table
from forumscope.llm.tokens import token_lists
from forumscope.llm.unigram_model import UnigramModel
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    lower,
    make_document_rows,
    make_random_text,
    split_words,
    write_tables,
)
from tests.support import assert_same_rows, collect_sorted_rows


def tokenize(text):
    return [*split_words(lower(text)), None]


def unigram_score(text, counts):
    tokens = tokenize(text)
    smoothed_total = counts.total() + len(counts) + 1
    score = math.fsum(
        math.log10((counts[token] + 1) / smoothed_total) for token in tokens
    )
    return len(tokens), sum(token in counts for token in tokens), score


def extract_byte_ngrams(text):
    encoded = ("S" * 4 + " ".join([*split_words(lower(text)), "E"])).encode()
    return np.array(
        [int.from_bytes(encoded[i : i + 5]) for i in range(len(encoded) - 4)]
    )


@pytest.fixture(scope="module")
def model(spark, sample_forum):
    return ContextModel.fit(
        read_table(spark, sample_forum, "documents").filter("doc_id >= 100")
    )


@pytest.fixture(scope="module")
def unseen_texts(spark, sample_forum):
    rows = read_table(spark, sample_forum, "documents").filter("doc_id < 100").collect()
    return [row.text for row in rows]


def cost(model, ngrams, parameters):
    counts = model.counts.toArrow().sort_by("key")
    keys = np.unique(gram_keys(ngrams, model.orders))
    prefix_freqs = prefix_counts(counts["key"].to_numpy(), counts["n"].to_numpy(), keys)
    return Mixer(4, parameters).cost(
        predict_bits(PrefixCounters(keys, prefix_freqs), model.orders, ngrams)
    )


def get_bit_prefixes(ngram, order):
    suffix = int(ngram) % 256 ** (order + 1)
    return [(order, length, suffix >> 8 - length) for length in range(9)]


def test_unigram_baseline_matches_brute_force(spark, tmp_path):
    texts = [make_random_text(length, length) for length in (*range(30), 20_000)]
    docs = make_document_rows([*EDGE_CASE_TEXTS, "E S e", "x" * 99, *texts])
    docs += [docs[7], (7, "same id", None), (None, "no id", None)]

    def is_held_out(doc_id):
        return doc_id is not None and zlib.crc32(str(doc_id).encode()) % 7 == 2

    counts = Counter(
        t for doc_id, text, _ in docs if not is_held_out(doc_id) for t in tokenize(text)
    )
    result_df = queries.lm_scoring(spark, write_tables(tmp_path, documents=docs))
    baseline_columns = [
        "doc_id",
        "held_out",
        "train_tokens",
        "n_tokens",
        "n_known",
        "base_score",
    ]
    assert_same_rows(
        collect_sorted_rows(result_df.select(baseline_columns)),
        [
            (i, is_held_out(i), counts.total(), *unigram_score(text, counts))
            for i, text, _ in docs
        ],
    )
    assert all(-math.inf < row.score < 0 for row in result_df.collect())


def test_tokens_over_broadcast_limit_fall_back_to_join(spark):
    texts = [make_random_text(seed, 50, 200) for seed in range(20)]
    docs_df = documents(spark, make_document_rows(texts))
    counts = Counter(token for text in texts[:5] for token in tokenize(text))
    scored_df = UnigramModel.fit(docs_df.filter("doc_id < 5")).score(
        docs_df, common_tokens=3
    )
    assert scored_df.columns == [*docs_df.drop("text").columns, "unigram"]
    assert_same_rows(
        collect_sorted_rows(scored_df.select("doc_id", "unigram.*")),
        [(doc_id, *unigram_score(text, counts)) for doc_id, text in enumerate(texts)],
    )


def test_empty_training_set_scores_eight_bits_per_byte(spark):
    docs_df = documents(spark, make_document_rows(EDGE_CASE_TEXTS))
    empty_df = documents(spark, [])
    context_model = ContextModel.fit(empty_df)
    partial_df = docs_df.withColumn("m", context_model.look_up())
    scored_df = context_model.complete(
        UnigramModel.fit(empty_df).score(partial_df), "m"
    )
    assert set(
        collect_sorted_rows(scored_df.select("m.bits_per_byte", "unigram.log10_p"))
    ) == {(8.0, 0.0)}


def test_score_equals_sum_of_byte_costs(spark, model, unseen_texts):
    texts = [*EDGE_CASE_TEXTS, *unseen_texts[:10]]
    scored_df = model.score(documents(spark, make_document_rows(texts))).select(
        "doc_id", "mixed"
    )
    for doc_id, (bits, bits_per_byte, log10_p) in scored_df.collect():
        costs = cost(model, extract_byte_ngrams(texts[doc_id]), model.parameters)
        assert (bits, bits_per_byte) == pytest.approx((costs.sum(), costs.mean()))
        assert log10_p == pytest.approx(-bits * math.log10(2))


def test_chunk_size_does_not_affect_coding_costs(model, unseen_texts, monkeypatch):
    [tokens] = token_lists(pa.array(unseen_texts[:5]))
    common_ngrams = np.unique(extract_byte_ngrams(unseen_texts[0]))
    args = tokens, max(model.orders), common_ngrams, np.arange(len(common_ngrams)) + 1
    expected = context_mixing._compute_coding_costs(*args)
    monkeypatch.setattr(context_mixing, "PIECE_BYTES", 61)
    assert context_mixing._compute_coding_costs(*args) == expected


def test_unseen_context_does_not_use_counts_from_other_contexts(spark, model):
    # Generate noise from control characters, which never occur in the training data.
    rng = random.Random(0)
    noise = "".join(rng.choices([chr(code) for code in range(14, 27)], k=2000))
    docs_df = documents(spark, make_document_rows([noise[:1], noise]))
    untuned_model = replace(model, parameters=Mixer(4).parameters)
    bits = dict(untuned_model.score(docs_df).select("doc_id", "mixed.bits").collect())
    assert bits[1] - bits[0] == 8 * (len(noise) - 1)


@pytest.mark.parametrize("common_grams", [0, 100])
def test_ngrams_over_broadcast_limit_use_exact_counts(spark, monkeypatch, common_grams):
    monkeypatch.setattr(context_mixing, "SHARD_GRAMS", 300)
    monkeypatch.setattr(context_mixing, "BUCKET_KEYS", 200)
    texts = [*(make_random_text(seed, 40) for seed in range(8)), *EDGE_CASE_TEXTS]
    docs_df = documents(spark, make_document_rows(texts))
    fitted_model = ContextModel.fit(docs_df.filter("doc_id < 4"))
    orders = fitted_model.orders
    mixer = Mixer(4, fitted_model.parameters)
    train_ngrams = np.concatenate([extract_byte_ngrams(text) for text in texts[:4]])
    expected_counts = Counter(
        p
        for ngram in train_ngrams
        for order in orders
        for p in get_bit_prefixes(ngram, order)
    )

    def compute_expected_bits(text):
        keys = np.unique(gram_keys(extract_byte_ngrams(text), orders))
        prefix_freqs = np.array(
            [
                [expected_counts[p] for p in get_bit_prefixes(key, int(key) >> 56)]
                for key in keys
            ]
        )
        return mixer.cost(
            predict_bits(
                PrefixCounters(keys, prefix_freqs), orders, extract_byte_ngrams(text)
            )
        ).sum()

    bits = dict(
        fitted_model.score(docs_df, common_grams)
        .select("doc_id", "mixed.bits")
        .collect()
    )
    assert bits == pytest.approx(
        {doc_id: compute_expected_bits(text) for doc_id, text in enumerate(texts)}
    )


def test_next_byte_probabilities_sum_to_one(model):
    for context in (b" the", b"SSSS", b"\x01\x02\x03\x04"):
        ngrams = int.from_bytes(context) * 256 + np.arange(256)
        assert np.exp2(-cost(model, ngrams, model.parameters)).sum() == pytest.approx(1)


def test_trained_mixer_outperforms_each_predictor_and_their_mean_on_unseen_text(
    model, unseen_texts
):
    text = " ".join(unseen_texts)
    shuffled_text = "".join(random.Random(0).sample(text, 20_000))
    trained_cost = cost(model, extract_byte_ngrams(text), model.parameters).mean()
    for weights in [np.full(4, 0.25), *np.eye(4)]:
        baseline_mixer = Mixer(4)
        baseline_mixer.weights[:] = weights[:, None]
        assert (
            trained_cost
            < cost(model, extract_byte_ngrams(text), baseline_mixer.parameters).mean()
        )
    assert (
        trained_cost
        < 3
        < 5
        < cost(model, extract_byte_ngrams(shuffled_text), model.parameters).mean()
    )
