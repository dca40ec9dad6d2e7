"""Default stop words and tracked terms for forums that do not provide their own."""

from collections.abc import Mapping, Sequence

from pyspark.ml.feature import StopWordsRemover
from pyspark.sql import DataFrame, SparkSession

# Programming languages and editors whose mentions are tracked. List order breaks ranking ties.
DEFAULT_TERM_LISTS = {
    "language": (
        "javascript html css sql java bash shell python c# php c++ ruby swift go objective-c "
        "vb.net r matlab vba scala spark angularjs nodejs"
    ).split(),
    "editor": (
        "visual notepad++ sublime vim intellij android eclipse atom pycharm xcode phpstorm "
        "netbeans ipython emacs rstudio rubymine"
    ).split(),
}


def create_stop_word_table(spark: SparkSession, language: str = "english") -> DataFrame:
    """Create a DataFrame of Spark ML's default stop words for ``language``, one per row."""
    words = StopWordsRemover.loadDefaultStopWords(language)
    return spark.createDataFrame([(word,) for word in words], "word string")


def create_term_table(
    spark: SparkSession, term_lists: Mapping[str, Sequence[str]] = DEFAULT_TERM_LISTS
) -> DataFrame:
    """Create a ``(term, list_name, list_pos)`` DataFrame from named lists of lowercase terms."""
    rows = [
        (term, list_name, position)
        for list_name, terms in term_lists.items()
        for position, term in enumerate(terms, start=1)
    ]
    return spark.createDataFrame(rows, "term string, list_name string, list_pos int")
