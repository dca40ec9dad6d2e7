"""Yearly word counts, updated incrementally from a feed of new and edited questions."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, inline, lit, struct

from forumscope.operators.joins import filter_by_ids
from forumscope.plans.normalize import filter_valid_dates
from forumscope.plans.versions import detect_changes, get_latest_versions
from forumscope.plans.words import explode_title_words, yearly_word_counts
from forumscope.sources.counters import add_to_years
from forumscope.sources.snapshots import SnapshotTable
from forumscope.sources.workspace import checkpoint

VERSION_COLUMNS = ("id", "exported_at", "year", "title")


class WordCountStore:
    """A table of ``(year, word, old_n, n)``: each word's archive-only count and current count.

    ``folder/counts`` holds the counts and ``folder/counted`` the feed versions already applied.
    Each commit of the counts records the matching version of ``counted``, so a failure between the
    two writes causes no data loss or double counting. The archive and the feed are typed questions.
    """

    def __init__(self, archive: DataFrame, stop_words: DataFrame, folder: str):
        self._archive = archive.withColumn(
            "exported_at", lit(None).cast("timestamp_ntz")
        )
        self._stop_words = stop_words
        self._counts = SnapshotTable(archive.sparkSession, f"{folder}/counts")
        self._counted = SnapshotTable(archive.sparkSession, f"{folder}/counted")

    def start(self) -> None:
        """Initialize the counts table from the archive if it does not exist yet."""
        if not self._counts.exists():
            counts = yearly_word_counts(self._archive, self._stop_words)
            counts = counts.select("year", "word", col("n").alias("old_n"), "n")
            self._counts.write(counts, ["year"], counted_version=0)

    def refresh(self, feed: DataFrame) -> None:
        """Decrement the word counts for replaced titles and increment them for new titles.

        The archive is queried only for ids not seen in an earlier feed, only titles whose text or
        year changed are tokenized, and only changed versions are written. Stale and duplicate
        versions are ignored.
        """
        incoming = checkpoint(get_latest_versions(feed.select(*VERSION_COLUMNS)))
        counted_version = self._counts.commit().note["counted_version"]
        counted, unseen = incoming.limit(0), incoming
        if counted_version:
            counted = checkpoint(
                filter_by_ids(self._counted.read(counted_version), incoming)
            )
            unseen = checkpoint(incoming.select("id").join(counted, "id", "left_anti"))
        existing = filter_by_ids(
            self._archive.select(*VERSION_COLUMNS), unseen
        ).unionByName(counted)
        changes = checkpoint(detect_changes(incoming, get_latest_versions(existing)))
        if changes.isEmpty():
            return
        if counted_version:
            self._counted.append(changes.drop("old"), onto=counted_version)
        else:
            self._counted.write(changes.drop("old"))
        deltas = self._differences(changes)
        add_to_years(
            self._counts, deltas, ["word"], counted_version=self._counted.version
        )

    def compact(self) -> None:
        """Rewrite the ``counted`` table sorted by id, dropping superseded versions."""
        if counted_version := self._counts.commit().note["counted_version"]:
            self._counted.write(
                get_latest_versions(self._counted.read(counted_version)).orderBy("id")
            )
            self._counts.append(
                self.read().limit(0), counted_version=self._counted.version
            )

    def read(self) -> DataFrame:
        """Return the counts for every year and word where ``old_n`` or ``n`` is positive."""
        return self._counts.read()

    def _differences(self, changes: DataFrame) -> DataFrame:
        def build_signed_title(prefix: str, sign: int):
            return struct(f"{prefix}year", f"{prefix}title", lit(sign).alias("sign"))

        edits = changes.filter(
            build_signed_title("", 0) != build_signed_title("old.", 0)
        )
        titles = edits.select(
            inline(array(build_signed_title("", 1), build_signed_title("old.", -1)))
        )
        grouped_words = explode_title_words(
            filter_valid_dates(titles), self._stop_words
        ).groupBy("year", "word")
        return grouped_words.agg(
            lit(0).cast("bigint").alias("old_n"), F.sum("sign").alias("n")
        )
