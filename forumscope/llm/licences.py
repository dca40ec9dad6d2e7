"""Detect licence notices in documents with a trained paragraph classifier.

A multinomial logistic regression over unigrams and bigrams labels each paragraph with a licence
family or as unknown. A prediction is confirmed only if the paragraph contains most of one of that
family's templates. A paragraph with multiple notices is also classified once per notice. The model
is stored as a table, so inference uses only joins and aggregations.
"""

from dataclasses import dataclass

import numpy as np
from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import CountVectorizerModel, Normalizer, StringIndexer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_distinct,
    array_except,
    array_intersect,
    array_max,
    array_position,
    array_size,
    arrays_overlap,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    count,
    element_at,
    exp,
    explode,
    flatten,
    get,
    least,
    lit,
    log,
    lower,
    pmod,
    posexplode,
    posexplode_outer,
    replace,
    size,
    sort_array,
    split,
    sqrt,
    stack,
    struct,
    transform,
    when,
    xxhash64,
)

from forumscope.llm.corpus import keyed_texts
from forumscope.llm.examples import literal_table
from forumscope.llm.licence_examples import UNKNOWN
from forumscope.llm.text import let, words
from forumscope.operators.joins import broadcast_if_small
from forumscope.sources.workspace import stage

# Uninformative words. They are used only in bigrams whose other word is not a stop word.
STOP_WORDS = "a an and are as at be by for from he in is it no of on or that the this to was with".split()

# A newline ends a paragraph unless it is a line wrap: the previous line has a typical wrap width
# and does not end a sentence, and the next line contains more than comment markers.
WRAPPED_LINE = r"(?<![^\n])[^\n]{39,99}[^.!?\s]\r?\n"
PARAGRAPH_BREAK = rf"\n(?!(?<={WRAPPED_LINE})[^\n\p{{L}}\d]*+[\p{{L}}\d])"

# Search grid for calibration.
LOGIT_SCALES = [0.5, 0.75, 1.0, 1.25, 1.5, 2.0]
UNKNOWN_BIASES = [-1.0, -0.5, 0.0, 0.5, 1.0, 2.0]


@dataclass(frozen=True)
class LicenceScanner:
    """A fitted licence classifier.

    ``weights`` has one ``(gram, weights)`` row per feature. Its arrays and ``intercepts`` follow
    the order of ``families``. ``templates`` has one ``(family, wording)`` row per template, where
    ``wording`` holds the template's n-grams.
    """

    families: list[str]
    intercepts: list[float]
    weights: DataFrame
    templates: DataFrame

    @classmethod
    def fit(
        cls, examples: DataFrame, templates: DataFrame, max_features: int = 1 << 16
    ) -> "LicenceScanner":
        """Train on ``(family, text)`` paragraphs, which must include the ``unknown`` family.

        A 20% holdout set is used to calibrate the logit scale and the ``unknown`` class bias.
        Examples with no family or no words are ignored, and duplicates count once. Raises
        ``ValueError`` if the examples have more than ``max_features`` distinct n-grams.
        """
        labelled = stage(
            _gram_sets(examples).repartition(1).sortWithinPartitions("family", "text")
        )
        indexer = StringIndexer(
            inputCol="family", outputCol="label", stringOrderType="alphabetAsc"
        )
        indexer = indexer.fit(labelled)
        families = list(indexer.labels)
        if UNKNOWN not in families or len(families) < 2:
            raise ValueError(
                f"The examples need the family '{UNKNOWN}' and at least one other."
            )
        grams = labelled.select(explode("grams")).distinct().limit(max_features + 1)
        vocabulary = sorted(gram for (gram,) in grams.collect())
        if len(vocabulary) > max_features:
            raise ValueError(
                f"The examples have more than max_features={max_features} n-grams."
            )

        encoder = CountVectorizerModel.from_vocabulary(
            vocabulary, "grams", "features", binary=True
        )
        encoded = Normalizer(inputCol="features", outputCol="unit").transform(
            encoder.transform(indexer.transform(labelled))
        )
        is_holdout = pmod(xxhash64("text"), lit(5)) == 0
        regression = LogisticRegression(
            featuresCol="unit",
            family="multinomial",
            regParam=1e-4,
            standardization=False,
            tol=1e-3,
        )
        model = regression.fit(encoded.filter(~is_holdout))
        is_unknown = np.array([family == UNKNOWN for family in families], float)
        logit_scale, bias = _calibrate(
            model, encoded.filter(is_holdout), families.index(UNKNOWN)
        )

        rows = zip(
            vocabulary, (model.coefficientMatrix.toArray().T * logit_scale).tolist()
        )
        weights = literal_table(
            examples.sparkSession, rows, "gram string, weights array<double>"
        )
        return cls(
            families,
            (
                model.interceptVector.toArray() * logit_scale + bias * is_unknown
            ).tolist(),
            stage(weights),
            stage(
                _gram_sets(templates).select("family", col("grams").alias("wording"))
            ),
        )

    def classify(
        self,
        docs: DataFrame,
        separator: str = PARAGRAPH_BREAK,
        min_similarity: float = 0.75,
    ) -> DataFrame:
        """Classify paragraphs, returning ``(doc, paragraph, family, probability, similarity)``.

        Paragraphs are split on the ``separator`` regex and indexed from 0. By default each line is
        a paragraph, unless it is wrapped as in a file header. ``similarity`` is the highest
        fraction of a template's n-grams found in the paragraph, over the family's templates.
        Paragraphs with no in-vocabulary n-grams are unknown and produce no row.

        If a paragraph reaches ``min_similarity`` for templates of multiple families, it gets an
        extra row per matching template, classified with the other notices' words removed.
        """
        exploded = posexplode(split("text", separator)).alias("paragraph", "text")
        paragraphs = keyed_texts(docs).select("doc", exploded)
        vocabulary = self.weights.select("gram").union(
            self.templates.select(explode("wording"))
        )
        paragraph_grams = (
            _extract_grams(paragraphs, "doc", "paragraph")
            .join(broadcast_if_small(vocabulary), "gram", "left_semi")
            .groupBy("doc", "paragraph")
            .agg(sort_array(collect_set("gram")).alias("grams"))
        )
        logits = [
            F.sum(col("weights")[i]) / sqrt(count("*")) + intercept
            for i, intercept in enumerate(self.intercepts)
        ]
        max_logit = array_max("logits")
        family = element_at(
            lit(self.families), array_position("logits", max_logit).cast("int")
        )
        predictions = (
            _candidate_passages(paragraph_grams, self.templates, min_similarity)
            .select("doc", "paragraph", "reading", explode("grams").alias("gram"))
            .join(broadcast_if_small(self.weights), "gram", "left")
            .groupBy("doc", "paragraph", "reading")
            .agg(array(*logits).alias("logits"), collect_list("gram").alias("grams"))
            .filter(max_logit.isNotNull())
            .withColumns(
                {
                    "family": family,
                    "probability": exp(max_logit - _log_sum_exp("logits")),
                }
            )
        )
        templates = self.templates.groupBy("family").agg(
            collect_list("wording").alias("wordings")
        )
        containment_scores = transform(
            "wordings",
            lambda grams: size(array_intersect(grams, "grams")) / size(grams),
        )
        similarity = coalesce(array_max(containment_scores), lit(0.0)).alias(
            "similarity"
        )
        return predictions.join(broadcast_if_small(templates), "family", "left").select(
            "doc", "paragraph", "family", "probability", similarity
        )

    def scan(
        self,
        docs: DataFrame,
        min_probability: float = 0.5,
        min_similarity: float = 0.75,
        separator: str = PARAGRAPH_BREAK,
    ) -> DataFrame:
        """Return ``(doc_id, licence, families, notices)`` for every document.

        ``notices`` lists the confirmed predictions in paragraph order, and ``families`` their
        distinct families. ``licence`` is the most probable family, or ``unknown`` if there is none.
        """
        confirmed = (
            self.classify(docs, separator, min_similarity)
            .filter(col("probability") >= min_probability)
            .filter(col("similarity") >= min_similarity)
            .groupBy("doc", "paragraph", "family")
            .agg(*(F.max(name).alias(name) for name in ("probability", "similarity")))
        )
        notice = struct("paragraph", "family", "probability", "similarity")
        per_document = confirmed.groupBy("doc").agg(
            F.max(struct("probability", "family"))["family"].alias("licence"),
            sort_array(collect_set("family")).alias("families"),
            sort_array(collect_list(notice)).alias("notices"),
        )
        return (
            keyed_texts(docs)
            .join(per_document, "doc", "left")
            .select(
                "doc.doc_id",
                coalesce("licence", lit(UNKNOWN)).alias("licence"),
                *(
                    coalesce(name, array()).alias(name)
                    for name in ("families", "notices")
                ),
            )
        )


def _extract_grams(paragraphs: DataFrame, *keys: str) -> DataFrame:
    """Explode ``text`` into one ``gram`` row per unigram and bigram, keeping the ``keys``."""
    normalized = replace(lower("text"), lit("licence"), lit("license"))
    tokens = paragraphs.select(*keys, words(normalized, r"[\p{L}\d]+").alias("words"))
    word = col("word")
    next_word = get("words", col("place") + 1)
    is_stop_word = word.isin(STOP_WORDS)
    both_stop_words = is_stop_word & next_word.isin(STOP_WORDS)
    bigram = when(~both_stop_words, concat(word, lit(" "), next_word))
    return (
        tokens.select(*keys, "words", posexplode_outer("words").alias("place", "word"))
        .select(*keys, stack(lit(2), when(~is_stop_word, word), bigram).alias("gram"))
        .filter("gram IS NOT NULL")
    )


def _candidate_passages(
    paragraph_grams: DataFrame, templates: DataFrame, min_similarity: float
) -> DataFrame:
    """Return the ``(doc, paragraph, reading, grams)`` rows to classify.

    Each paragraph has a row with all its n-grams, plus one per notice if multiple families match.
    """
    keys = "doc", "paragraph", "grams"
    template_grams = templates.distinct().withColumn("gram", explode("wording"))
    is_match = col("count") / array_size("wording") >= min_similarity
    matched_grams = array_intersect("wording", "grams").alias("held")
    match = when(is_match, struct("family", "wording", matched_grams))
    has_multiple_families = size(array_distinct("matches.family")) > 1
    notice_grams = when(
        has_multiple_families, transform("matches", _isolate_notice_grams)
    ).otherwise(array())
    candidates = posexplode(concat(array("grams"), notice_grams)).alias(
        "reading", "grams"
    )
    return (
        paragraph_grams.withColumn("gram", explode("grams"))
        .join(broadcast_if_small(template_grams), "gram", "left")
        .groupBy(*keys, "family", "wording")
        .count()
        .groupBy(*keys)
        .agg(collect_list(match).alias("matches"))
        .select("doc", "paragraph", candidates)
    )


def _isolate_notice_grams(match: Column) -> Column:
    """Return a paragraph's ``grams`` without the terms unique to other notices in ``matches``.

    A partial match that shares half its n-grams with another is treated as the same notice, and the
    classifier chooses between them. For example, the Lesser GPL's name contains most of the GPL's.
    """

    def is_same_notice(other: Column) -> Column:
        sizes = size(match["held"]), size(other["held"])
        overlaps = 2 * size(array_intersect(match["held"], other["held"])) >= least(
            *sizes
        )
        is_partial = sizes[0] < size(match["wording"])
        return (other["family"] == match["family"]) | (is_partial & overlaps)

    def drop_grams(excluded: Column) -> Column:
        return F.filter(
            "grams", lambda gram: ~arrays_overlap(_with_words(gram), excluded)
        )

    notice_grams = flatten(F.filter("matches", is_same_notice)["held"])
    return let(array_except(flatten("matches.held"), notice_grams), drop_grams)


def _with_words(gram: Column) -> Column:
    return array_append(split(gram, " "), gram)


def _gram_sets(labelled: DataFrame) -> DataFrame:
    grams = _extract_grams(labelled.filter("family IS NOT NULL"), "family", "text")
    return grams.groupBy("family", "text").agg(collect_set("gram").alias("grams"))


def _log_sum_exp(logits_col: str) -> Column:
    def shifted_log_sum_exp(max_logit: Column) -> Column:
        return max_logit + log(
            aggregate(logits_col, lit(0.0), lambda acc, x: acc + exp(x - max_logit))
        )

    return let(array_max(logits_col), shifted_log_sum_exp)


def _calibrate(
    model: LogisticRegressionModel, holdout: DataFrame, unknown_index: int
) -> tuple[float, float]:
    """Return the logit scale and unknown-class bias with the lowest log loss on the holdout set."""
    logits = transform(
        vector_to_array(col("rawPrediction")),
        lambda x, i: x * col("sharpness")
        + (i == unknown_index).cast("int") * col("bias"),
    )
    loss = _log_sum_exp("logits") - col("logits")[col("label").cast("int")]
    best = (
        model.transform(holdout)
        .withColumn("sharpness", explode(lit(LOGIT_SCALES)))
        .withColumn("bias", explode(lit(UNKNOWN_BIASES)))
        .withColumn("logits", logits)
        .groupBy("sharpness", "bias")
        .agg(F.sum(loss).alias("loss"))
        .orderBy("loss", "sharpness", "bias")
        .first()
    )
    return (best.sharpness, best.bias) if best else (1.0, 0.0)
