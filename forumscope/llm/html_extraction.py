"""Extract the main text from web pages.

Each page is split into flat text blocks. A decision tree classifies each block by its word count
and link density, those of its neighbours (Kohlschütter et al., 2010), and the zone inferred from
the markup. Pages are processed within their input partition, so extraction needs no shuffle.
"""

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, length, xxhash64

from forumscope.llm.html_blocks import FEATURES, extract_block_features, split_blocks


class Split(NamedTuple):
    """An internal decision tree node. Leaves are booleans, ``True`` for main text."""

    feature: int
    threshold: float
    below: "Split | bool"
    above: "Split | bool"


def fit_block_tree(
    examples: DataFrame,
    max_blocks: int = 100_000,
    max_depth: int = 7,
    min_leaf: int = 8,
) -> Split | bool:
    """Fit a decision tree on ``(html, main_text)`` pages, whose main text has one block per line.

    Training uses at most ``max_blocks`` labelled blocks, sampled by hash.
    """
    blocks = examples.select("html", "main_text").mapInArrow(
        _label_blocks, "features array<double>, is_main boolean, text string"
    )
    sample = (
        blocks.orderBy(xxhash64("text", "features"))
        .limit(max_blocks)
        .drop("text")
        .toArrow()
    )
    if not sample.num_rows:
        raise ValueError("The labelled pages have no text to learn from.")
    features = np.array(sample["features"].to_pylist())
    return _grow_tree(features, sample["is_main"].to_numpy(), max_depth, min_leaf)


def extract_main_text(pages: DataFrame, tree: Split | bool) -> DataFrame:
    """Return ``(page_id, url, text, n_chars)`` for each page, with one main-text block per line.

    Null, empty and textless pages yield an empty string. Parsing of malformed HTML is best-effort.
    """

    @arrow_udf("string")
    def extract_text(html_batch: pa.Array) -> pa.Array:
        texts = []
        for html in html_batch:
            blocks = split_blocks(html.as_py())
            featurized = zip(blocks, extract_block_features(blocks))
            texts.append(
                "\n".join(
                    block.text for block, row in featurized if _predict(tree, row)
                )
            )
        return pa.array(texts, pa.string())

    extracted = pages.select("page_id", "url", extract_text("html").alias("text"))
    return extracted.withColumn("n_chars", length("text").cast("long"))


def _predict(tree: Split | bool, features: Sequence[float]) -> bool:
    while not isinstance(tree, bool):
        tree = tree.below if features[tree.feature] <= tree.threshold else tree.above
    return tree


def _label_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for page in batch.to_pylist():
            if blocks := split_blocks(page["html"]):
                main_lines = set((page["main_text"] or "").split("\n"))
                yield pa.record_batch(
                    {
                        "features": np.array(
                            extract_block_features(blocks), float
                        ).tolist(),
                        "is_main": [block.text in main_lines for block in blocks],
                        "text": [block.text for block in blocks],
                    }
                )


def _grow_tree(
    features: np.ndarray, labels: np.ndarray, depth: int, min_leaf: int
) -> Split | bool:
    """Grow a decision tree greedily, minimizing Gini impurity at each node."""
    majority = bool(2 * labels.sum() >= len(labels))
    if not depth or labels.all() or not labels.any():
        return majority
    candidates = [
        (*split, feature)
        for feature in range(len(FEATURES))
        if (split := _find_best_split(features[:, feature], labels, min_leaf))
    ]
    if not candidates:
        return majority
    _, threshold, feature = min(candidates, key=lambda candidate: candidate[0])
    is_below = features[:, feature] <= threshold
    below, above = (
        _grow_tree(features[mask], labels[mask], depth - 1, min_leaf)
        for mask in (is_below, ~is_below)
    )
    return below if below == above else Split(feature, threshold, below, above)


def _find_best_split(
    values: np.ndarray, labels: np.ndarray, min_leaf: int
) -> tuple[float, float] | None:
    """Return ``(impurity, threshold)`` for the best split, or ``None`` if no split is valid."""
    order = values.argsort()
    values = values[order]
    positives = labels[order].cumsum()
    sizes = np.flatnonzero(np.diff(values)) + 1
    sizes = sizes[(sizes >= min_leaf) & (sizes <= len(values) - min_leaf)]
    if not len(sizes):
        return None
    left = positives[sizes - 1]
    right = positives[-1] - positives[sizes - 1]
    impurity = left * (1 - left / sizes) + right * (1 - right / (len(values) - sizes))
    size = sizes[impurity.argmin()]
    return float(impurity.min()), float(values[size - 1] + values[size]) / 2
