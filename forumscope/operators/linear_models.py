"""Regularised linear models on binary bag-of-words features.

Rows have their tokens in an array column ``words``, and training rows also have a numeric
``label``. Feature hashing means that no vocabulary is collected, the model size is bounded and
scoring needs no shuffle.

Each training iteration is one Spark pass. Ridge regression uses conjugate gradients and logistic
regression uses L-BFGS, both preconditioned with token frequencies and co-occurrence counts.
Spark ML's own estimators take many more iterations, send every unused weight to the driver in each
one, and may scan the whole model for each row that they score.
"""

from collections import deque
from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml.feature import HashingTF
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    array,
    arrow_udf,
    avg,
    desc,
    exp,
    lit,
    stddev,
    unwrap_udt,
)

from forumscope.functions.matrices import by_length
from forumscope.operators.passes import EncodedRows
from forumscope.operators.vocabulary import vocabulary
from forumscope.sources.workspace import stage

# Allocate several weights per distinct token, within these bounds, to limit hash collisions.
WEIGHTS_PER_TOKEN = 4
MIN_WEIGHTS, MAX_WEIGHTS = 1 << 14, 1 << 22

# Training raises an error if it has not converged within this many iterations.
MAX_STEPS = 2000

# Training has converged when the predicted decrease is below this fraction of the initial loss.
TOLERANCE = 1e-12

# The preconditioner uses co-occurrences of the most common tokens, which does not change the
# optimum. Within these bounds, a token is common if its Hessian diagonal entry, before
# regularisation, is at least COMMON_EVIDENCE times the penalty.
MIN_COMMON_TOKENS, COMMON_TOKENS = 1024, 3072
COMMON_EVIDENCE = 16

# Number of previous steps that L-BFGS uses to approximate the curvature.
HISTORY = 10

LinearOperator = Callable[[np.ndarray], np.ndarray]


def with_probability(
    training: DataFrame, rows: DataFrame, name: str, penalty: float = 10.0
) -> DataFrame:
    """Fit a logistic regression and add the probability of label 1 to ``rows`` as ``name``.

    Labels must be 0 or 1.
    """
    return _fit_and_apply(training, rows, name, penalty, logistic=True, is_stored=False)


def with_estimate(
    training: DataFrame,
    rows: DataFrame,
    name: str,
    penalty: float = 30.0,
    is_stored: bool = False,
) -> DataFrame:
    """Fit a ridge regression and add the predicted label to ``rows`` as ``name``.

    As in Spark ML, the penalty is divided by the standard deviation of the labels. The training
    data is read several times, so it is materialised first unless ``is_stored`` is true.
    """
    return _fit_and_apply(
        training, rows, name, penalty, logistic=False, is_stored=is_stored
    )


def _fit_and_apply(
    training: DataFrame,
    rows: DataFrame,
    name: str,
    penalty: float,
    logistic: bool,
    is_stored: bool,
) -> DataFrame:
    training = training.select("words", "label")
    training = training if is_stored else stage(training)
    label_mean, label_stddev, labels_differ = training.agg(
        avg("label"), stddev("label"), F.min("label") < F.max("label")
    ).first()
    token_counts = stage(vocabulary(training, min_count=1))
    vocab_size = token_counts.agg(approx_count_distinct("word")).first()[0]
    if not (labels_differ and vocab_size):
        return rows.withColumn(name, lit(label_mean or 0.0))
    size = min(max(WEIGHTS_PER_TOKEN * vocab_size, MIN_WEIGHTS), MAX_WEIGHTS)
    encoder = HashingTF(
        numFeatures=size, binary=True, inputCol="words", outputCol="features"
    )
    feature_indices = unwrap_udt("features")["indices"]
    examples = encoder.transform(training).select(
        feature_indices.alias("slots"), "label"
    )
    hashed = encoder.transform(token_counts.select(array("word").alias("words"), "n"))
    feature_counts = hashed.groupBy(feature_indices[0].alias("slot")).agg(
        F.sum("n").alias("n")
    )
    active_features = (
        feature_counts.orderBy(desc("n"), "slot")
        .select("slot")
        .toArrow()["slot"]
        .to_numpy()
    )
    penalty = penalty if logistic else penalty / label_stddev
    model = rows.sparkSession.sparkContext.broadcast(
        _fit(examples, size, active_features, label_mean, penalty, logistic)
    )

    @arrow_udf("double")
    def margin(index_lists: pa.Array) -> pa.Array:
        weights, intercept = model.value
        row_ids = pc.list_parent_indices(index_lists).to_numpy()
        indices = index_lists.flatten().to_numpy()
        return pa.array(
            np.bincount(row_ids, weights[indices], len(index_lists)) + intercept
        )

    prediction = (
        1 / (1 + exp(-margin(feature_indices))) if logistic else margin(feature_indices)
    )
    return encoder.transform(rows).select(*rows.columns, prediction.alias(name))


def _fit(
    examples: DataFrame,
    size: int,
    active_features: np.ndarray,
    label_mean: float,
    penalty: float,
    logistic: bool,
) -> tuple[np.ndarray, float]:
    """Fit on ``(slots, label)`` rows and return all ``size`` feature weights and the intercept.

    Losses are summed, so the penalty is a fixed prior whose influence shrinks with more data.
    The parameter vector holds the intercept followed by the weights of ``active_features``, ordered
    by descending frequency for CPU cache locality. All other weights are 0.
    """
    index_map = np.zeros(size, np.int32)
    index_map[active_features] = np.arange(len(active_features)) + 1
    index_map_bc = examples.sparkSession.sparkContext.broadcast(index_map)

    def encode(batch):
        lengths = batch["slots"].value_lengths().to_numpy()
        indices = index_map_bc.value[batch["slots"].flatten().to_numpy()]
        return (
            np.insert(indices, np.cumsum(lengths) - lengths, 0),
            lengths + 1,
            batch["label"],
        )

    def compute_loss_and_gradient(batches, params):
        # NumPy's add.at is many times slower with the dtype object of an unpickled array.
        params, gradient, loss = params.astype(float), np.zeros(len(params)), 0.0
        for indices, lengths, labels in batches:
            indices = indices.astype(np.intp)
            margins = np.add.reduceat(
                params.take(indices), np.cumsum(lengths) - lengths
            )
            if logistic:
                softplus = np.logaddexp(0, margins)
                residuals = np.exp(margins - softplus) - labels
                losses = softplus - labels * margins
            else:
                residuals = margins - labels
                losses = (margins - labels) ** 2 / 2
            np.add.at(gradient, indices, np.repeat(residuals, lengths))
            loss += losses.sum()
        return loss, gradient

    def objective(params):
        (loss,), gradient = encoded.totals(
            compute_loss_and_gradient, params, (float, np.float32)
        )
        if not np.isfinite(loss):
            raise ValueError("Every label must be a finite number.")
        weights = np.append(0, params[1:])
        return loss + penalty * (weights @ weights) / 2, gradient + penalty * weights

    encoded = EncodedRows(examples, encode, (np.int32, np.int32, float))
    intercept, curvature = (
        (np.log(label_mean / (1 - label_mean)), label_mean * (1 - label_mean))
        if logistic
        else (label_mean, 1)
    )
    initial_params = np.append(intercept, np.zeros(len(active_features)))
    dense_block, diagonal = _hessian_parts(
        encoded, len(initial_params), curvature, penalty
    )
    precondition = _build_preconditioner(dense_block, diagonal)
    if logistic:
        solution = _minimise(objective, initial_params, precondition)
    else:
        solution = _minimise_quadratic(
            objective,
            _ridge_hessian(encoded, dense_block, penalty),
            initial_params,
            precondition,
        )
    weights = np.zeros(size)
    weights[active_features] = solution[1:]
    return weights, solution[0]


def _hessian_parts(
    encoded: EncodedRows, size: int, curvature: float, penalty: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return the initial Hessian's dense block (intercept, common features) and full diagonal."""

    def count_features(batches, size):
        counts = np.zeros(size)
        for indices, _, _ in batches:
            np.add.at(counts, indices, 1.0)
        return [counts]

    def count_pairs(batches, block_size):
        """Count co-occurrences of common features, as a lower triangle in row-major order."""
        row_offsets = np.cumsum(np.arange(block_size)) - np.arange(block_size)
        pair_counts = np.zeros(block_size * (block_size - 1) // 2)
        for indices, lengths, _ in batches:
            row_ids = np.repeat(np.arange(len(lengths)), lengths)
            is_common = indices < block_size
            common_indices = indices[is_common]
            for _, positions in by_length(np.bincount(row_ids[is_common]), 1):
                sorted_indices = np.sort(common_indices[positions], axis=0)
                for i in range(1, len(sorted_indices)):
                    np.add.at(
                        pair_counts,
                        (row_offsets[sorted_indices[i]] + sorted_indices[:i]).ravel(),
                        1.0,
                    )
        return [pair_counts]

    loss_diagonal = curvature * encoded.totals(count_features, size, [float])[0]
    num_common = np.count_nonzero(loss_diagonal[1:] >= COMMON_EVIDENCE * penalty)
    block_size = 1 + min(max(num_common, MIN_COMMON_TOKENS), COMMON_TOKENS, size - 1)
    diagonal = np.append(loss_diagonal[0], loss_diagonal[1:] + penalty)
    hessian = np.zeros((block_size, block_size))
    lower_mask = np.tri(block_size, k=-1, dtype=bool)
    hessian[lower_mask] = hessian.T[lower_mask] = (
        curvature * encoded.totals(count_pairs, block_size, [float])[0]
    )
    np.fill_diagonal(hessian, diagonal[:block_size])
    return hessian, diagonal


def _build_preconditioner(
    dense_block: np.ndarray, diagonal: np.ndarray
) -> LinearOperator:
    """Approximate the inverse Hessian: dense for intercept and common features, else diagonal."""
    block_size = len(dense_block)
    # Diagonal jitter keeps the block invertible even for collinear tokens with no penalty.
    inverse = np.linalg.inv(dense_block + np.diag(1e-6 * diagonal[:block_size]))

    def precondition(gradient):
        preconditioned = gradient / diagonal
        preconditioned[:block_size] = inverse @ gradient[:block_size]
        return preconditioned

    return precondition


def _ridge_hessian(
    encoded: EncodedRows, dense_block: np.ndarray, penalty: float
) -> LinearOperator:
    """Return a function that computes the exact Hessian-vector product for ridge regression.

    ``dense_block`` already covers the pairs of common features in all rows. A Spark pass adds the
    remaining pairs, which occur only in rows with a rare feature.
    """
    block_size = len(dense_block)

    def filter_rows_with_rare_features(arrays):
        indices, lengths, labels = arrays
        has_rare = (
            np.maximum.reduceat(indices, np.cumsum(lengths) - lengths) >= block_size
        )
        return (
            indices[np.repeat(has_rare, lengths)],
            lengths[has_rare],
            labels[has_rare],
        )

    def sum_rare_pairs(batches, direction):
        direction, product = direction.astype(float), np.zeros(len(direction))
        for indices, lengths, _ in batches:
            indices = indices.astype(np.intp)
            row_offsets = np.cumsum(lengths) - lengths
            values = direction.take(indices)
            is_rare = indices >= block_size
            row_sums = np.repeat(np.add.reduceat(values, row_offsets), lengths)
            rare_sums = np.repeat(
                np.add.reduceat(values * is_rare, row_offsets), lengths
            )
            np.add.at(product, indices, np.where(is_rare, row_sums, rare_sums))
        return [product]

    rare_rows = encoded.recoded(filter_rows_with_rare_features)

    def matvec(direction):
        local_product = np.append(
            dense_block @ direction[:block_size], penalty * direction[block_size:]
        )
        return (
            local_product + rare_rows.totals(sum_rare_pairs, direction, [np.float32])[0]
        )

    return matvec


def _minimise_quadratic(
    objective: Callable,
    hessian: LinearOperator,
    params: np.ndarray,
    precondition: LinearOperator,
) -> np.ndarray:
    """Return the minimiser of a quadratic ``objective``, using preconditioned conjugate gradients.

    The line search is exact, so no Spark pass is wasted on a step that overshoots.
    """
    initial_loss, gradient = objective(params)
    direction = 0.0
    decrement = np.inf
    is_gradient_fresh = True
    for _ in range(MAX_STEPS):
        preconditioned = precondition(gradient)
        prev_decrement = decrement
        decrement = gradient @ preconditioned
        if decrement > TOLERANCE * initial_loss:
            direction = decrement / prev_decrement * direction - preconditioned
            hessian_product = hessian(direction)
            step_size = decrement / (direction @ hessian_product)
            is_gradient_fresh = False
            params = params + step_size * direction
            gradient = gradient + step_size * hessian_product
        elif is_gradient_fresh:
            return params
        else:
            # Updates accumulate rounding error, so recompute the gradient to confirm convergence.
            gradient = objective(params)[1]
            decrement = np.inf
            is_gradient_fresh = True
    raise _convergence_error()


def _minimise(
    objective: Callable, params: np.ndarray, precondition: LinearOperator
) -> np.ndarray:
    """Minimise a convex ``objective``, which returns its value and gradient, using L-BFGS."""
    loss, gradient = objective(params)
    threshold = TOLERANCE * loss
    history = deque(maxlen=HISTORY)
    step_size = 1.0
    for _ in range(MAX_STEPS):
        direction = _lbfgs_direction(gradient, history, precondition)
        if (
            -(gradient @ direction) <= threshold
            and gradient @ precondition(gradient) <= threshold
        ):
            return params + direction
        step = step_size * direction
        new_loss, new_gradient = objective(params + step)
        if new_loss > loss + 1e-4 * (gradient @ step):
            step_size /= 2
            continue
        grad_delta = new_gradient - gradient
        if step @ grad_delta > 0:
            history.append(
                (
                    step.astype(np.float32),
                    grad_delta.astype(np.float32),
                    step @ grad_delta,
                )
            )
        params = params + step
        loss = new_loss
        gradient = new_gradient
        step_size = 1.0
    raise _convergence_error()


def _convergence_error() -> RuntimeError:
    return RuntimeError(
        f"The fit has not converged in {MAX_STEPS} steps. Raise the penalty."
    )


def _lbfgs_direction(
    gradient: np.ndarray, history: deque, precondition: LinearOperator
) -> np.ndarray:
    """Compute the L-BFGS search direction with the two-loop recursion (Nocedal, 1980)."""
    direction, alphas = -gradient, []
    for step, grad_delta, curvature in reversed(history):
        alphas.append(step @ direction / curvature)
        direction -= alphas[-1] * grad_delta
    direction = precondition(direction)
    if history:
        # Rare tokens in the same rows each correct the same error, so an unscaled step overshoots.
        _, grad_delta, curvature = history[-1]
        direction *= curvature / (grad_delta @ precondition(grad_delta))
    for step, grad_delta, curvature in history:
        direction += (alphas.pop() - grad_delta @ direction / curvature) * step
    return direction
