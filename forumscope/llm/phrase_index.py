"""A positional inverted index over a corpus, for phrase and proximity search."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    asc_nulls_first,
    col,
    count,
    explode,
    floor,
    lit,
    posexplode,
    row_number,
    sequence,
    size,
    struct,
)

from forumscope.llm.corpus import keyed_texts
from forumscope.llm.text import lower_ascii, words
from forumscope.operators.joins import broadcast_if_small
from forumscope.sources.files import escape_glob
from forumscope.sources.workspace import stage

# Matches runs of digits, lowercase letters and non-ASCII characters.
TERM = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"

# Sentinel term appended to every document. Its position equals the document length.
END = ""


def terms(text: Column) -> Column:
    """Tokenize text into an ordered array of index terms, ignoring ASCII case and punctuation."""
    return words(lower_ascii(text), TERM)


@dataclass(frozen=True)
class PhraseIndex:
    """An index of materialized ``postings``, one ``(doc, position, term)`` row per occurrence."""

    postings: DataFrame

    @classmethod
    def build(
        cls, docs: DataFrame, vocabulary: DataFrame | None = None
    ) -> "PhraseIndex":
        """Build and materialize the postings for all documents in a single pass.

        If ``vocabulary`` (a DataFrame with a ``term`` column) is given, only its terms are indexed.
        The index is then smaller and returns the same results for phrases made of those terms.
        """
        tokens = array_append(terms(col("text")), END)
        postings = keyed_texts(docs).select(
            "doc", posexplode(tokens).alias("position", "term")
        )
        return (
            cls(stage(postings))
            if vocabulary is None
            else cls(postings).narrowed(vocabulary)
        )

    @classmethod
    def write(cls, docs: DataFrame, path: str) -> "PhraseIndex":
        """Write a full index to the new directory ``path``, so any phrase can be queried later.

        Postings are range-partitioned and sorted by term, document and position, so a frequent
        term's posting list spans many files.
        """
        keys = ["term", "doc", "position"]
        sorted_df = (
            cls.build(docs)
            .postings.repartitionByRange(*keys)
            .sortWithinPartitions(*keys)
        )
        sorted_df.write.parquet(path)
        return cls.read(docs.sparkSession, path)

    @classmethod
    def read(cls, spark: SparkSession, path: str) -> "PhraseIndex":
        """Load an index saved to ``path`` by :meth:`write` in this or an earlier session."""
        return cls(spark.read.parquet(escape_glob(path)))

    def narrowed(self, vocabulary: DataFrame) -> "PhraseIndex":
        """Return a materialized copy filtered to the ``term`` values in ``vocabulary``."""
        sentinel = self.postings.sparkSession.range(1).select(lit(END))
        required_terms = stage(vocabulary.select("term").union(sentinel).distinct())
        filtered = self.postings.join(
            broadcast_if_small(required_terms), "term", "left_semi"
        )
        return PhraseIndex(stage(filtered))

    def lengths(self) -> DataFrame:
        """Return ``(doc, n_words)`` for every indexed row."""
        sentinels = self.postings.filter(col("term") == END)
        return sentinels.select("doc", col("position").cast("long").alias("n_words"))

    def search(self, phrases: DataFrame, slop: int = 0) -> DataFrame:
        """Find all occurrences of the given ``(phrase_id, terms)`` phrases.

        A phrase matches when each term is within ``slop`` words of its expected position relative
        to the phrase's rarest term. Returns ``(doc, phrase_id, first, last, exact)``: the span of
        the match as zero-based word positions, and whether every term is at its expected position.

        The posting lists of the two rarest terms are intersected first. The long lists of frequent
        terms are joined only for the few candidate documents, with the document in the join key to
        avoid skew.
        """
        query_terms = self._slots(phrases)
        rarest = broadcast_if_small(query_terms.filter("rarity = 1"))
        second_rarest = broadcast_if_small(
            query_terms.filter("rarity = least(2, length)")
        )
        match_keys = ["doc", "phrase_id", "start"]

        anchors = self.postings.join(rarest, "term").select(
            "doc", "phrase_id", (col("position") - col("offset")).alias("start")
        )
        second_postings = self.postings.join(second_rarest, "term", "left_semi")
        pairs = _probe_postings(
            anchors.join(second_rarest, "phrase_id"), second_postings, slop, "left_semi"
        )
        candidates = stage(pairs.select(match_keys).distinct())

        candidate_docs = broadcast_if_small(candidates.select("doc").distinct())
        candidate_postings = self.postings.join(candidate_docs, "doc", "left_semi")
        probes = candidates.join(broadcast_if_small(query_terms), "phrase_id")
        nearest = F.min(struct(_position_distance().alias("shift"), "position")).alias(
            "nearest"
        )
        return (
            _probe_postings(probes, candidate_postings, slop, "inner")
            .groupBy(*match_keys, "length", "offset")
            .agg(nearest)
            .groupBy(*match_keys, "length")
            .agg(
                count("*").alias("found"),
                F.min("nearest.position").alias("first"),
                F.max("nearest.position").alias("last"),
                (F.max("nearest.shift") == 0).alias("exact"),
            )
            .filter("found = length")
            .select("doc", "phrase_id", "first", "last", "exact")
        )

    def _slots(self, phrases: DataFrame) -> DataFrame:
        """Explode phrases into terms with their ``offset`` and ``rarity`` rank (1 is rarest)."""
        query_terms = phrases.select(
            "phrase_id",
            size("terms").alias("length"),
            posexplode("terms").alias("offset", "term"),
        )
        # Materialize the counts to avoid skew: joining directly on the aggregation would send
        # every row for a frequent term such as "the" to one task.
        counts = stage(self.postings.groupBy("term").count())
        joined = query_terms.join(broadcast_if_small(counts), "term", "left")
        by_rarity = Window.partitionBy("phrase_id").orderBy(
            asc_nulls_first("count"), "offset"
        )
        return stage(
            joined.withColumn("rarity", row_number().over(by_rarity)).drop("count")
        )


def _position_distance() -> Column:
    return F.abs(col("position") - col("start") - col("offset"))


def _probe_postings(
    probes: DataFrame, postings: DataFrame, slop: int, how: str
) -> DataFrame:
    """Join each probe to its term's postings within ``slop`` of ``start + offset``.

    The join key includes a position bucket, so a term repeated many times in one document is only
    compared with nearby occurrences.
    """

    def to_bucket(position: Column) -> Column:
        return floor(position / (16 * slop + 1))

    position = col("position")
    buckets = explode(sequence(to_bucket(position - slop), to_bucket(position + slop)))
    bucketed = postings.withColumn("stretch", buckets).select(
        struct("doc", "term", "stretch").alias("posted"), "position"
    )
    key = struct(
        "doc", "term", to_bucket(col("start") + col("offset")).alias("stretch")
    )
    return probes.join(
        bucketed, (key == col("posted")) & (_position_distance() <= slop), how
    )
