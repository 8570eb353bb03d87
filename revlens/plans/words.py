"""Word reports over review texts.

Words are split out with JVM string functions and counted with a hash
aggregate; the partial (map-side) aggregate absorbs common words, so a word
used in a third of all reviews costs one row per task before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from revlens.functions.lists import computed_once
from revlens.functions.text import english_stop_words, is_stop_word, model_tokens, report_words
from revlens.operators.rewritten import RewrittenTable
from revlens.sources import tables
from revlens.sources.reports import publish_report

#: Reviews rated above this many stars are positive.
POSITIVE_ABOVE = 3.0
#: Up to this many review ids are sent to every task.
MAX_BROADCAST_IDS = 500_000


def is_positive(stars: Column) -> Column:
    return stars > POSITIVE_ABOVE


def review_word_rows(reviews: DataFrame, *others: str) -> DataFrame:
    """One row per counted word occurrence: ``stars, word`` and the columns ``others``.

    Reviews with null text or null stars are skipped; stop words removed.
    """
    return (reviews.where(F.col("stars").isNotNull() & F.col("text").isNotNull())
            .select("stars", *others, F.explode(report_words(F.col("text"))).alias("word"))
            .where(~is_stop_word(F.col("word"))))


def sentiment_words(reviews: DataFrame, positive: bool, *others: str) -> DataFrame:
    """Word occurrences of positive (``stars > 3``) or other rated reviews, with the columns ``others``."""
    cond = is_positive(F.col("stars")) if positive else ~is_positive(F.col("stars"))
    return review_word_rows(reviews.where(cond), *others).select("word", *others)


def top_reviews(reviews: DataFrame) -> DataFrame:
    """Word counts of reviews rated above 3 stars, most frequent first."""
    return sentiment_words(reviews, True).groupBy("word").count().orderBy(F.desc("count"))


def worst_reviews(reviews: DataFrame) -> DataFrame:
    """Word counts of reviews rated 3 stars or fewer, most frequent first."""
    return sentiment_words(reviews, False).groupBy("word").count().orderBy(F.desc("count"))


def sentiment_word_counts(reviews: DataFrame) -> DataFrame:
    """``positive, word, count``: counts per sentiment and word in one pass
    over the review texts, the shared input of both word reports."""
    return (review_word_rows(reviews)
            .groupBy(is_positive(F.col("stars")).alias("positive"), "word")
            .agg(F.count(F.lit(1)).alias("count")))


def split_word_reports(counts: DataFrame) -> dict[str, DataFrame]:
    """Both word reports from :func:`sentiment_word_counts`."""
    return {"top_reviews": counts.where("positive").select("word", "count").orderBy(F.desc("count")),
            "worst_reviews": counts.where(~F.col("positive")).select("word", "count")
            .orderBy(F.desc("count"))}


def word_sentiment_counts(reviews: DataFrame) -> DataFrame:
    """Per word, occurrences in positive and in other rated reviews, in one
    pass over the reviews (a conditional aggregate, not a join)."""
    pos = is_positive(F.col("stars"))
    return (review_word_rows(reviews).groupBy("word")
            .agg(F.count(F.when(pos, 1)).alias("positive"),
                 F.count(F.when(~pos, 1)).alias("negative")))


def written_once(reviews: DataFrame) -> DataFrame:
    """``review_id, business_id, text`` of the reviews with a text, one row per review.

    Copies of a review are identical rows.  Only reviews that have copies are exchanged to merge
    them; all other texts stay where they were read.
    """
    written = reviews.where(F.col("text").isNotNull()).select("review_id", "business_id", "text")
    copied = RewrittenTable(reviews.sparkSession, "copied_reviews").replace(
        written.groupBy("review_id").count().where(F.col("count") > 1).select("review_id"))
    if copied.count() <= MAX_BROADCAST_IDS:
        copied = F.broadcast(copied)
    merged = written.join(copied, "review_id", "left_semi").dropDuplicates(["review_id"])
    return written.join(copied, "review_id", "left_anti").unionByName(merged)


def token_counts(written: DataFrame, *keys: str) -> DataFrame:
    """Per ``keys`` and ``token``: the ``documents`` that contain it and its ``occurrences``."""
    # In sorted order equal tokens are neighbours, and the first of them counts the review.
    rows = computed_once(written, "tokens", F.array_sort(model_tokens(F.col("text"))))
    marked = F.transform("tokens", lambda token, i: F.struct(
        token.alias("token"), (~token.eqNullSafe(F.get("tokens", i - 1))).cast("int").alias("first")))
    return (rows.select(*keys, F.inline(marked)).groupBy(*keys, "token")
            .agg(F.sum("first").alias("documents"), F.count(F.lit(1)).alias("occurrences")))


def word_document_frequency(reviews: DataFrame) -> DataFrame:
    """Per model token, the number of distinct reviews containing it and its
    total occurrences.

    Tokens are counted where their review is read, so that only one row per
    task and token is exchanged.  Repeated review rows count once.
    """
    return token_counts(written_once(reviews))


def business_keywords(reviews: DataFrame, k: int = 10, min_documents: int = 5) -> DataFrame:
    """The ``k`` tokens that set each business's reviews apart.

    A token scores its occurrences in the business's reviews times
    ``ln((N + 1) / (d + 1))``, where ``d`` of all ``N`` reviews contain it;
    tokens in fewer than ``min_documents`` are left out, and ties go to the
    smaller token.  Copies of a review count once.
    """
    written = written_once(reviews)
    total = written.count()
    per_token = (token_counts(written).select("token", F.col("documents").alias("d"))
                 .where(F.col("d") >= min_documents))
    per_business = token_counts(written.where(F.col("business_id").isNotNull()), "business_id")
    score = F.col("occurrences") * F.log((F.lit(total) + 1) / (F.col("d") + 1))
    best = Window.partitionBy("business_id").orderBy(F.desc("score"), F.asc("token"))
    return (per_business.join(per_token, "token")
            .withColumn("score", score).withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
            .select("business_id", "rank", "token", "occurrences", "score"))


def approx_top_words(reviews: DataFrame, k: int = 100) -> DataFrame:
    """The ``k`` most frequent words of positive reviews with their counts.

    Counting is exact and runs as a partial plus final hash aggregate, which
    spills rather than grows past memory; the top ``k`` is then taken with a
    bounded per-task heap (``TakeOrderedAndProject``), so no task holds more
    than ``k`` candidates.  Exact counts meet any error allowance.
    """
    counts = sentiment_words(reviews, True).groupBy("word").count()
    top = counts.orderBy(F.desc("count"), F.asc("word")).limit(k)
    # The window sees only the k rows left after the limit.
    rank = F.row_number().over(Window.orderBy(F.desc("count"), F.asc("word")))
    return top.select(rank.alias("rank"), "word", "count")


def top_reviews_job(spark: SparkSession, source: str, sink: str | None = None) -> DataFrame:
    """Write the top_reviews report and return its rows."""
    return publish_report(spark, top_reviews(tables.reviews(spark, source)), "top_reviews", sink, ordered=True)


def worst_reviews_job(spark: SparkSession, source: str, sink: str | None = None) -> DataFrame:
    """Write the worst_reviews report and return its rows."""
    return publish_report(spark, worst_reviews(tables.reviews(spark, source)), "worst_reviews", sink, ordered=True)


def word_sentiment_counts_job(spark: SparkSession, source: str) -> DataFrame:
    return word_sentiment_counts(tables.reviews(spark, source))


def word_document_frequency_job(spark: SparkSession, source: str) -> DataFrame:
    return word_document_frequency(tables.reviews(spark, source))


def business_keywords_job(spark: SparkSession, source: str, k: int = 10) -> DataFrame:
    return business_keywords(tables.reviews(spark, source), k)


def approx_top_words_job(spark: SparkSession, source: str, k: int = 100) -> DataFrame:
    return approx_top_words(tables.reviews(spark, source), k)


def _stop_list_sql() -> str:
    # Stop words with an apostrophe can never match a normalised word.
    return ", ".join(f"'{w}'" for w in english_stop_words() if "'" not in w)


def review_words_sql(where: str) -> str:
    """Reference SQL (DuckDB): ``stars, word`` occurrences of rated reviews
    matching ``where``."""
    return f"""
WITH norm AS (
  SELECT stars, lower(regexp_replace(text, '[^A-Za-z0-9_]+', ' ', 'g')) AS t
  FROM reviews WHERE stars IS NOT NULL AND text IS NOT NULL AND ({where})),
words AS (
  SELECT stars, unnest(CASE WHEN t = ' ' THEN []::VARCHAR[]
                            ELSE string_split(regexp_replace(t, ' $', ''), ' ') END) AS word
  FROM norm)
SELECT stars, word FROM words WHERE word NOT IN ({_stop_list_sql()})
"""


def top_reviews_sql() -> str:
    return (f"SELECT word, count(*) AS count FROM ({review_words_sql('stars > 3')}) "
            "GROUP BY word ORDER BY count DESC")


def worst_reviews_sql() -> str:
    return (f"SELECT word, count(*) AS count FROM ({review_words_sql('stars <= 3')}) "
            "GROUP BY word ORDER BY count DESC")


def word_sentiment_counts_sql() -> str:
    return (f"SELECT word, count(*) FILTER (WHERE stars > 3) AS positive, "
            f"count(*) FILTER (WHERE stars <= 3) AS negative "
            f"FROM ({review_words_sql('true')}) GROUP BY word")


WORD_DOCUMENT_FREQUENCY_SQL = """
WITH docs AS (SELECT review_id, any_value(text) AS text FROM reviews
              WHERE text IS NOT NULL GROUP BY review_id),
toks AS (SELECT review_id, unnest(string_split_regex(lower(text), '[^A-Za-z0-9]+')) AS token FROM docs)
SELECT token, count(DISTINCT review_id) AS documents, count(*) AS occurrences
FROM toks WHERE length(token) >= 4 GROUP BY token
"""


BUSINESS_KEYWORDS_SQL = """
WITH docs AS (SELECT review_id, any_value(business_id) AS business_id, any_value(text) AS text FROM reviews
              WHERE text IS NOT NULL GROUP BY review_id),
toks AS (SELECT review_id, business_id, unnest(string_split_regex(lower(text), '[^A-Za-z0-9]+')) AS token FROM docs),
df AS (SELECT token, count(DISTINCT review_id) AS d FROM toks WHERE length(token) >= 4 GROUP BY token),
scored AS (
  SELECT business_id, token, count(*) AS occurrences,
         count(*) * ln(((SELECT count(*) FROM docs) + 1) / (any_value(d) + 1)) AS score
  FROM toks JOIN df USING (token) WHERE d >= 5 AND business_id IS NOT NULL GROUP BY business_id, token),
ranked AS (SELECT *, row_number() OVER (PARTITION BY business_id ORDER BY score DESC, token)::INT AS rank FROM scored)
SELECT business_id, rank, token, occurrences, score FROM ranked WHERE rank <= 10
"""


def approx_top_words_sql(k: int = 100) -> str:
    """Reference SQL (DuckDB) for :func:`approx_top_words` (exact counts,
    ties by word)."""
    return (f"SELECT row_number() OVER (ORDER BY count DESC, word)::INT AS rank, word, count "
            f"FROM ({top_reviews_sql()}) ORDER BY count DESC, word LIMIT {k}")
