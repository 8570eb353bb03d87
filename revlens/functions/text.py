"""Text expressions: report words and model tokens."""

from __future__ import annotations

from functools import lru_cache

from pyspark.sql import Column
from pyspark.sql import functions as F

#: One run of characters that are not ASCII letters, digits or underscore.
#: Java matches its named classes several times faster than a negated list of ranges.
NON_WORD_RUN = r"\W+"
#: One run of characters that are not ASCII letters or digits (model tokens
#: also split on underscores).
NON_TOKEN_RUN = r"\P{Alnum}+"
#: Shortest model token kept.
MIN_TOKEN_LENGTH = 4


def normalize_text(text: Column) -> Column:
    """Each run of non-word characters becomes one space, then lower case.
    Non-ASCII letters count as separators: ``café_bar`` gives ``caf _bar``."""
    return F.lower(F.regexp_replace(text, NON_WORD_RUN, " "))


def report_words(text: Column, drop_empty: bool = False) -> Column:
    """The words of a review text as the word reports count them.

    The normalised text is split on single spaces with trailing empty pieces
    dropped, so a text that starts with a separator yields one empty word
    first, an empty text yields one empty word, and a text that is only
    separators yields none.  ``drop_empty`` removes the empty word.
    """
    words = F.when(text.rlike(rf"^{NON_WORD_RUN}\z"), F.array().cast("array<string>")).otherwise(
        F.split(F.rtrim(normalize_text(text)), " "))
    return F.filter(words, lambda w: w != "") if drop_empty else words


@lru_cache(maxsize=4)
def english_stop_words(language: str = "english") -> tuple[str, ...]:
    """Spark ML's default stop-word list for ``language`` (181 English words).

    The list is read from the Spark ML library that ships with PySpark, so it
    is available before a session starts; with a running session the ML
    API is asked instead when the library file is not found.
    """
    import glob
    import os
    import zipfile

    import pyspark

    resource = f"org/apache/spark/ml/feature/stopwords/{language}.txt"
    homes = [os.path.dirname(pyspark.__file__), os.environ.get("SPARK_HOME", "")]
    for home in homes:
        for jar in glob.glob(os.path.join(home, "jars", "spark-mllib_*.jar")):
            with zipfile.ZipFile(jar) as archive:
                if resource in archive.namelist():
                    words = archive.read(resource).decode("utf-8").split("\n")
                    return tuple(w for w in (w.strip() for w in words) if w)
    from pyspark.ml.feature import StopWordsRemover

    return tuple(StopWordsRemover.loadDefaultStopWords(language))


def is_stop_word(word: Column, language: str = "english") -> Column:
    """True for words in the default stop-word list; planned as a hash set."""
    return word.isin(list(english_stop_words(language)))


def model_tokens(text: Column, min_length: int = MIN_TOKEN_LENGTH) -> Column:
    """Tokens as the sentiment model sees them: lower-cased pieces between runs
    of characters other than ASCII letters and digits, at least ``min_length``
    long.  ``Not bad, VERY good_food café`` gives ``very, good, food``."""
    pieces = F.split(F.lower(text), NON_TOKEN_RUN)
    return F.filter(pieces, lambda t: F.length(t) >= min_length)
