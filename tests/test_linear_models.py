"""Tests comparing linear models with Newton's method solutions on the full design matrix."""

import numpy as np
import pytest
from pyspark.ml.feature import HashingTF

from forumscope.operators import linear_models, passes
from forumscope.queries import learning
from tests.support import get_physical_plan


def make_collinear_rows(spark):
    """Generate labeled rows with two independent words and one of five collinear word groups."""
    phrase = "transform(sequence(0, id % 5), place -> 'p' || id % 5 || place)"
    independent_words = (
        "array('a' || pmod(xxhash64(id), 7), 'b' || pmod(xxhash64(id, 1), 90))"
    )
    label = "double(pmod(xxhash64(id, 2), 20) < id % 5 + pmod(xxhash64(id), 7))"
    return spark.range(5000).selectExpr(
        f"concat({phrase}, {independent_words}) AS words", f"{label} AS label"
    )


def build_design_matrix(scored_df):
    """Return the design matrix (active hashed features, then intercept), labels and predictions."""
    encoder = HashingTF(
        numFeatures=linear_models.MIN_WEIGHTS, inputCol="words", outputCol="slots"
    )
    rows = encoder.transform(scored_df).collect()
    active_indices = np.unique(np.concatenate([row.slots.indices for row in rows]))
    design = np.array(
        [[*np.isin(active_indices, row.slots.indices), 1] for row in rows], float
    )
    return design, np.array([row.label for row in rows]), [row.result for row in rows]


def build_ridge_penalty(design, penalty):
    return np.diag([penalty] * (design.shape[1] - 1) + [0])


def test_logistic_regression_reaches_optimum_in_few_passes(spark, monkeypatch):
    monkeypatch.setattr(linear_models, "MAX_STEPS", 16)
    df = make_collinear_rows(spark)
    design, labels, predictions = build_design_matrix(
        linear_models.with_probability(df, df, "result")
    )
    weights = np.zeros(design.shape[1])
    ridge = build_ridge_penalty(design, 10)
    for _ in range(12):
        probs = 1 / (1 + np.exp(-design @ weights))
        hessian = design.T * (probs * (1 - probs)) @ design + ridge
        weights -= np.linalg.solve(
            hessian, design.T @ (probs - labels) + ridge @ weights
        )
    assert predictions == pytest.approx(probs, abs=2e-6)


def test_ridge_regression_reaches_optimum_and_scores_without_shuffle(
    spark, monkeypatch
):
    monkeypatch.setattr(linear_models, "MAX_STEPS", 12)
    monkeypatch.setattr(linear_models, "COMMON_TOKENS", 30)
    df = make_collinear_rows(spark)
    scored_df = linear_models.with_estimate(df, df, "result")
    plan = get_physical_plan(scored_df)
    design, labels, predictions = build_design_matrix(scored_df)
    ridge = build_ridge_penalty(design, 30 / labels.std(ddof=1))
    weights = np.linalg.solve(design.T @ design + ridge, design.T @ labels)
    assert predictions == pytest.approx(design @ weights, abs=2e-6)
    assert "ArrowEvalPython" in plan
    assert "Exchange" not in plan


@pytest.mark.parametrize(("logistic", "steps"), [(False, 30), (True, 100)])
def test_fit_converges_in_few_passes_with_collinear_rare_tokens(
    spark, monkeypatch, logistic, steps
):
    monkeypatch.setattr(linear_models, "MAX_STEPS", steps)
    monkeypatch.setattr(linear_models, "COMMON_TOKENS", 1)
    phrase = (
        "transform(sequence(0, 20 + id % 30), place -> 'p' || id % 30 || '-' || place)"
    )
    label = "double(pmod(xxhash64(id), 20) < 6 + pmod(xxhash64(id % 30), 8))"
    df = spark.range(1500).selectExpr(f"{phrase} AS words", f"{label} AS label")
    fit_predict = (
        linear_models.with_probability if logistic else linear_models.with_estimate
    )
    design, labels, predictions = build_design_matrix(fit_predict(df, df, "result"))
    weights = np.zeros(design.shape[1])
    ridge = build_ridge_penalty(design, 10 if logistic else 30 / labels.std(ddof=1))
    for _ in range(8):
        expected = 1 / (1 + np.exp(-design @ weights)) if logistic else design @ weights
        hessian = (
            design.T * (expected * (1 - expected) if logistic else 1) @ design + ridge
        )
        weights -= np.linalg.solve(
            hessian, design.T @ (expected - labels) + ridge @ weights
        )
    assert predictions == pytest.approx(expected, abs=2e-6)


def test_scoring_does_not_reaggregate_tags(spark, awkward_forum):
    plan = get_physical_plan(learning.predict_score(spark, awkward_forum))
    assert "Exchange" not in plan
    assert "collect_set" not in plan


@pytest.mark.parametrize(
    ("pieces", "task_rows", "waves"), [(1, 50_000, 1), (9, 30_000, 2)]
)
def test_passes_use_all_cores_for_any_partitioning(
    spark, monkeypatch, pieces, task_rows, waves
):
    def count_tasks_and_rows(batches, _):
        return 1, sum(len(ids) for (ids,) in batches)

    monkeypatch.setattr(passes, "MAX_TASK_ROWS", task_rows)
    cores = spark.sparkContext.defaultParallelism
    df = spark.range(cores * 40_000, numPartitions=pieces)
    encoded = passes.EncodedRows(df, lambda batch: [batch["id"]], [np.int64])
    (num_tasks,), (num_rows,) = encoded.totals(
        count_tasks_and_rows, None, (float, float)
    )
    assert (num_tasks, num_rows) == (waves * cores, cores * 40_000)
