"""Tests for quality rules against reference metrics and the classifier against held-out labels."""

import zlib
from collections import Counter

import numpy as np
import pytest

from forumscope.llm import queries
from forumscope.llm.corpus import read_table
from forumscope.llm.examples import literal_table
from forumscope.llm.quality_classifier import MIN_VARIANCE, N_STATISTICS, QualityModel
from forumscope.llm.quality_rules import filter_by_quality
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    make_document_rows,
    make_random_text,
    split_words,
    write_tables,
)
from tests.support import assert_same_rows, collect_sorted_rows


def compute_quality_metrics(text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    ngrams = [tuple(words[start : start + 5]) for start in range(len(words) - 4)]
    ngram_counts = Counter(ngrams)
    repeated_starts = [
        start for start, ngram in enumerate(ngrams) if ngram_counts[ngram] > 1
    ]
    repeated_positions = {
        start + offset for start in repeated_starts for offset in range(5)
    }
    return (
        len(words),
        sum(map(len, words)),
        sum(character in "#*$%&|<>" for character in text or ""),
        len(lines) - len(set(lines)),
        len(repeated_positions),
        len(words) < 10 or 100 * len(repeated_positions) > 20 * len(words),
    )


def test_quality_metrics_match_reference_implementation(spark, tmp_path):
    repeated_ngram = "a b c d e"
    texts = [
        *EDGE_CASE_TEXTS,
        "x " * 5,
        "x " * 6,
        "x\n \nx\n \nx \nX",
        "<a> 5% & $1 | #*",
        "y " * 20_000,
    ]
    texts += [
        f"{repeated_ngram} {make_random_text(0, gap)} {repeated_ngram}"
        for gap in (39, 40, 20_000)
    ]
    docs = make_document_rows(
        [*texts, *(make_random_text(seed, 60, 3) for seed in range(20))]
    )
    docs += [
        docs[8],
        (8, make_random_text(1, 30), None),
        (None, make_random_text(2, 30), None),
    ]
    rows = queries.quality_rules(
        spark, write_tables(tmp_path, documents=docs)
    ).collect()
    expected = [(doc_id, *compute_quality_metrics(text)) for doc_id, text, _ in docs]
    assert_same_rows([row[:7] for row in rows], expected)
    assert not any(row.kept and row.base_failed for row in rows)


def test_drops_low_quality_host_unless_sample_is_small(spark, either_plan):
    failures_by_host = {"farm": (45, 50), "small": (2, 3), None: (20, 21)}
    failures_by_host |= {f"site{i}": (i % 4, 30) for i in range(20)}
    rows = [
        ("too short" if i < failed else make_random_text(i, 30), host)
        for host, (failed, total) in failures_by_host.items()
        for i in range(total)
    ]
    rows.append((make_random_text(0, 30).replace(" ", " | "), "site0"))
    docs_df = documents(spark, [(doc_id, *row) for doc_id, row in enumerate(rows)])
    filtered_df = filter_by_quality(docs_df)
    assert filtered_df.columns == docs_df.columns
    assert Counter(row.source for row in filtered_df.collect()) == {
        host: total - failed
        for host, (failed, total) in failures_by_host.items()
        if host != "farm"
    }


def test_classifier_is_accurate_on_held_out_labels(spark, sample_forum):
    scored_df = queries.quality_classifier(spark, sample_forum).filter("held_out")
    rows = scored_df.join(read_table(spark, sample_forum, "labels"), "doc_id").collect()
    for quality in (0, 1):
        assert (
            np.mean(
                [row.predicted == quality for row in rows if row.quality == quality]
            )
            >= 0.9
        )


def test_scores_match_regularised_gaussian_posterior(spark):
    rng = np.random.default_rng(0)
    class_samples = [
        rng.normal(0.3 * k, 1 + 0.2 * k, (40 + 20 * k, N_STATISTICS)) for k in (0, 1)
    ]
    features = np.concatenate(class_samples)
    pooled_cov = sum(
        len(rows) * np.cov(rows.T, bias=True) for rows in class_samples
    ) / len(features)
    densities = []
    for rows in class_samples:
        blended_cov = 0.8 * np.cov(rows.T, bias=True) + 0.2 * pooled_cov
        covariance = 0.95 * blended_cov + np.diag(
            0.05 * blended_cov.diagonal() + MIN_VARIANCE
        )
        deviations = features - rows.mean(axis=0)
        squared_distances = (deviations @ np.linalg.inv(covariance) * deviations).sum(
            axis=1
        )
        sqrt_det = np.sqrt(np.linalg.det(covariance))
        densities.append((len(rows) + 1) * np.exp(-squared_distances / 2) / sqrt_det)

    schema = "doc_id int, statistics array<double>"
    features_df = literal_table(spark, enumerate(features.tolist()), schema)
    labels = [
        *enumerate([0] * 40 + [1] * 60),
        (0, 0),
        (1, None),
        (2, 7),
        (None, 1),
        (999, 0),
    ]
    model = QualityModel.fit(
        features_df, literal_table(spark, labels, "doc_id int, quality int")
    )
    scores = [
        score
        for _, score in collect_sorted_rows(features_df.select("doc_id", model.score()))
    ]
    assert scores == pytest.approx(densities[1] / sum(densities))


def test_classifier_ignores_held_out_labels_and_scores_edge_cases(
    spark, tmp_path_factory
):
    texts = [
        make_random_text(n, 40).replace(" ", "### " if n % 2 else " ")
        for n in range(60)
    ]
    docs = make_document_rows([*texts, *EDGE_CASE_TEXTS, make_random_text(0, 20_000)])
    docs += [docs[0], (None, "no id", None)]
    results = []
    for flip in (0, 1):
        held_out = [zlib.crc32(str(n).encode()) % 5 == 0 for n in range(60)]
        labels = [(n, (n + 1 + flip * held_out[n]) % 2) for n in range(60)]
        folder = write_tables(
            tmp_path_factory.mktemp("corpus"), documents=docs, labels=labels
        )
        results.append(collect_sorted_rows(queries.quality_classifier(spark, folder)))
    assert_same_rows(*results)
    assert len(results[0]) == len(docs)
    for *_, score, predicted in results[0]:
        assert 0 <= score <= 1 and predicted == (score >= 0.3)


def test_scores_fall_back_to_prior_with_single_class(spark, tmp_path):
    folder = write_tables(
        tmp_path, documents=make_document_rows(EDGE_CASE_TEXTS), labels=[(1, 1), (2, 1)]
    )
    scores = [row.score for row in queries.quality_classifier(spark, folder).collect()]
    assert scores == pytest.approx([0.75] * len(EDGE_CASE_TEXTS))
