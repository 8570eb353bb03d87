"""Every version of the businesses' listings, and reviews read against the listing of their time.

The lines of one delivery time take effect together.  For each business and time the newest value of
every field that was set is taken, values are carried forward over the times that left a field
alone, and a version begins wherever the listing as a whole has changed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from revlens import schemas
from revlens.functions.dates import TIMESTAMP_PATTERN, strict_timestamp
from revlens.plans.reviews import distinct_reviews
from revlens.plans.snapshots import delivered_rows
from revlens.session import new_work_folder
from revlens.sources import landing, tables, versioned

KEY = "business_id"
FIELDS = [f for f in schemas.BUSINESS.fields if f.name != KEY]


def business_listing_history(businesses: DataFrame, raw: DataFrame) -> DataFrame:
    """One row per version of a business, numbered from 1, with the period ``valid_from`` (null for the listing that
    ``businesses`` holds) to ``valid_to`` (null for the latest version) and the listing's fields."""
    lines = delivered_rows(landing.parse_lines(raw.where(F.col("dataset") == "business")), "business")
    newest = F.struct("file", "line_no")
    # A field is a struct around its value where it was set, even to null, and null where it was not.
    delivered = lines.groupBy(KEY, "received_at").agg(*[
        F.max_by(F.when(F.col(f"_set_{f.name}"), F.struct(F.col(f.name).alias("value"))),
                 F.when(F.col(f"_set_{f.name}"), newest)).alias(f.name) for f in FIELDS])
    known = businesses.select(KEY, F.lit(None).cast("timestamp").alias("received_at"),
                              *[F.struct(F.col(f.name).alias("value")).alias(f.name) for f in FIELDS])
    in_order = Window.partitionBy(KEY).orderBy(F.col("received_at").asc_nulls_first())
    carried = known.unionByName(delivered).select(
        KEY, "received_at", F.struct(*[
            F.last(f.name, ignorenulls=True).over(in_order.rowsBetween(Window.unboundedPreceding, 0))["value"].alias(f.name)
            for f in FIELDS]).alias("listing"))
    before = carried.withColumn("_before", F.lag("listing").over(in_order))
    changed = before.where(F.col("_before").isNull() | ~F.col("listing").eqNullSafe(F.col("_before")))
    return changed.select(KEY, F.row_number().over(in_order).alias("version"), F.col("received_at").alias("valid_from"),
                          F.lead("received_at").over(in_order).alias("valid_to"), "listing.*")


def business_listing_history_job(spark: SparkSession, source: str, target: str | None = None) -> DataFrame:
    """Write the history as the next version of the table at ``target`` and return it."""
    target = target or new_work_folder(spark, "listing_history")
    version = versioned.write_next(
        business_listing_history(tables.businesses(spark, source), tables.raw_lines(spark, source)), target)
    return spark.read.parquet(versioned.version_path(target, version))


def reviews_with_listing_then(reviews: DataFrame, history: DataFrame) -> DataFrame:
    """Each review with the version of its business's listing that was valid at its date.

    The versions of a business travel as one row, so every review meets one row at most and the
    reviews of a busy business can be split over tasks.
    """
    versions = history.groupBy(KEY).agg(F.collect_list(F.struct(
        "valid_from", "valid_to", "version", "name", "city", F.col("stars").alias("listed_stars"), "is_open")).alias("versions"))
    at = F.when(strict_timestamp(F.col("date")).isNotNull(), F.concat("date", F.lit("+00:00")).cast("timestamp"))
    valid = F.filter("versions", lambda v: (v["valid_from"].isNull() | (v["valid_from"] <= F.col("at")))
                     & (v["valid_to"].isNull() | (v["valid_to"] > F.col("at"))))
    dated = distinct_reviews(reviews, KEY, "stars", "date").withColumn("at", at)
    then = dated.join(versions, KEY, "left").withColumn("then", F.when(F.col("at").isNotNull(), F.get(valid, F.lit(0))))
    return then.select("review_id", KEY, "stars", "date",
                       *[f"then.{c}" for c in ("version", "name", "city", "listed_stars", "is_open")])


def reviews_with_listing_then_job(spark: SparkSession, source: str) -> DataFrame:
    history = business_listing_history(tables.businesses(spark, source), tables.raw_lines(spark, source))
    return reviews_with_listing_then(tables.reviews(spark, source), history)


def _history_sql() -> str:
    kinds = {"string": "VARCHAR", "double": "DOUBLE", "bigint": "BIGINT"}
    names = [f.name for f in FIELDS]
    kept = ", ".join(f"{{'v': {n}}} AS {n}" for n in names)
    lines = ", ".join(f"CASE WHEN json_exists(j, '$.{f.name}') THEN {{'v': CAST(json_extract_string(j, '$.{f.name}') AS "
                      f"{kinds[f.dataType.simpleString()]})}} END AS {f.name}" for f in FIELDS)
    latest = ", ".join(f"arg_max({n}, (file, line_no)) FILTER (WHERE {n} IS NOT NULL) AS {n}" for n in names)
    carried = ", ".join(f"last_value({n} IGNORE NULLS) OVER (PARTITION BY business_id ORDER BY received_at NULLS FIRST "
                        f"ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW).v AS {n}" for n in names)
    listing = "{" + ", ".join(f"'{n}': {n}" for n in names) + "}"
    return f"""
p AS ({landing.PARSED_LINES_SQL}),
delivered AS (
  SELECT j->>'$.business_id' AS business_id, received_at, file, line_no, {lines}
  FROM p WHERE dataset = 'business' AND {landing.valid_line_sql(['business'])}),
steps AS (
  SELECT business_id, NULL::TIMESTAMPTZ AS received_at, {kept} FROM businesses
  UNION ALL SELECT business_id, received_at, {latest} FROM delivered GROUP BY business_id, received_at),
carried AS (SELECT business_id, received_at, {carried} FROM steps),
compared AS (
  SELECT *, {listing} AS listing, lag({listing}) OVER w AS before, row_number() OVER w AS step
  FROM carried WINDOW w AS (PARTITION BY business_id ORDER BY received_at NULLS FIRST)),
history AS (
  SELECT business_id, (row_number() OVER w)::INT AS version, received_at AS valid_from,
    lead(received_at) OVER w AS valid_to, {', '.join(names)}
  FROM compared WHERE step = 1 OR listing IS DISTINCT FROM before
  WINDOW w AS (PARTITION BY business_id ORDER BY received_at NULLS FIRST))
"""


BUSINESS_LISTING_HISTORY_SQL = f"WITH {_history_sql()} SELECT * FROM history"

REVIEWS_WITH_LISTING_THEN_SQL = f"""
WITH {_history_sql()},
dated AS (
  SELECT DISTINCT review_id, business_id, stars, date,
    CASE WHEN regexp_matches(date, '{TIMESTAMP_PATTERN.replace(chr(92) + "z", "$")}')
         THEN try_cast(date || '+00' AS TIMESTAMPTZ) END AS at
  FROM reviews)
SELECT r.review_id, r.business_id, r.stars, r.date, h.version, h.name, h.city, h.stars AS listed_stars, h.is_open
FROM dated r LEFT JOIN history h ON h.business_id = r.business_id
  AND (h.valid_from IS NULL AND r.at IS NOT NULL OR h.valid_from <= r.at) AND (h.valid_to IS NULL OR h.valid_to > r.at)
"""
