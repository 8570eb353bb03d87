"""Check-in reports over packed check-in lists.

Each ``checkins`` row packs a business's check-in timestamps into one
comma-joined text.  Per-row reports reduce that list inside the row (no
shuffle, and two rows of one business stay two results); per-event reports
explode it into one typed row per check-in.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from revlens.functions.dates import as_date_literal, leading_iso_date, months_ago, strict_timestamp
from revlens.functions.lists import computed_once, nonblank_items, packed_length
from revlens.operators.lists import count_where, list_mode, parse_entries
from revlens.plans.params import resolve_as_of
from revlens.sources import tables
from revlens.sources.reports import publish_report

#: A business needs more check-ins than this, under 12 months old, to count
#: as recently busy.
MIN_RECENT_CHECKINS = 30
#: Check-ins younger than this many whole months are recent.
RECENT_CHECKIN_MONTHS = 12


def checkin_timestamps(date: F.Column) -> F.Column:
    """The valid ``yyyy-MM-dd HH:mm:ss`` entries of a packed list as
    ``TIMESTAMP_NTZ`` values; blank, date-only and malformed entries are
    skipped."""
    return parse_entries(nonblank_items(date), strict_timestamp)


def checkin_days(date: F.Column) -> F.Column:
    """The dates of the entries of a packed list, each taken as the text
    before its first space; entries without a valid ISO date are skipped."""
    return parse_entries(nonblank_items(date), leading_iso_date)


def spread_lists(checkins: DataFrame) -> DataFrame:
    """``business_id, date`` of the rows with a list, dealt evenly over all tasks.

    Packed lists compress so well that a file of very many check-ins is small enough to be read by one
    task, which would then parse all of them.  The small batches of a stream stay as they are.
    """
    lists = checkins.where(F.col("date").isNotNull()).select("business_id", "date")
    if checkins.isStreaming:
        return lists
    return lists.repartition(int(checkins.sparkSession.conf.get("spark.sql.shuffle.partitions")))


def business_checkins(businesses: DataFrame, checkins: DataFrame) -> DataFrame:
    """Lifetime check-in counts per business with its listing fields.

    The packed list is reduced to a number before the join, so only ids and
    counts are shuffled.  Every matching (business, check-in row) pair gives
    a row; pairs with a null listing field or a null list are dropped.
    """
    listing = businesses.select("business_id", "name", "city", "is_open",
                                "review_count", "stars").dropna()
    counts = (checkins.where(F.col("business_id").isNotNull() & F.col("date").isNotNull())
              .select("business_id", packed_length(F.col("date")).cast("bigint").alias("checkin_count")))
    return (listing.join(counts, "business_id")
            .select("name", "city", "is_open", "review_count", "stars", "checkin_count")
            .orderBy(F.desc("checkin_count")))


def checkin_stats(checkins: DataFrame, businesses: DataFrame) -> DataFrame:
    """Per check-in row, the most frequent year, month, day of month and hour
    of its valid entries, each chosen independently (smallest on ties).

    Rows are matched to businesses afterwards; business id and city come
    from the matched business and are null for an unknown business.
    """
    listed = spread_lists(checkins.where(F.col("business_id").isNotNull()))
    stamps = (computed_once(listed, "stamps", checkin_timestamps(F.col("date")))
              .select(F.col("business_id").alias("checkin_business_id"), "stamps").where(F.size("stamps") > 0))
    modes = stamps.select(
        "checkin_business_id",
        list_mode(F.transform("stamps", F.year)).alias("year"),
        list_mode(F.transform("stamps", F.month)).alias("month"),
        list_mode(F.transform("stamps", F.dayofmonth)).alias("day"),
        list_mode(F.transform("stamps", F.hour)).alias("hour"))
    listing = businesses.select("business_id", "city")
    return (modes.join(listing, modes["checkin_business_id"] == listing["business_id"], "left")
            .select(listing["business_id"], "city", "year", "month", "day", "hour"))


def recent_checkins(checkins: DataFrame, as_of: dt.date | str,
                    min_checkins: int = MIN_RECENT_CHECKINS,
                    months: int = RECENT_CHECKIN_MONTHS) -> DataFrame:
    """Check-in rows with more than ``min_checkins`` entries under ``months``
    whole months old as of ``as_of`` (future entries count), with that count.
    Rows of one business are not merged."""
    day0 = as_date_literal(as_of)
    listed = spread_lists(checkins.where(F.col("business_id").isNotNull()))
    recent = count_where(checkin_days(F.col("date")), lambda d: months_ago(d, day0) < months)
    counted = computed_once(listed, "checkins", recent).select("business_id", "checkins")
    return counted.where(F.col("checkins") > min_checkins)


def checkin_events(checkins: DataFrame) -> DataFrame:
    """One row per valid check-in entry: ``business_id, checkin_at``.

    Repeated rows and entries repeated within a list give repeated rows.
    """
    return spread_lists(checkins).select(
        "business_id", F.explode(checkin_timestamps(F.col("date"))).alias("checkin_at"))


def write_checkin_events(events: DataFrame, path: str, mode: str = "overwrite") -> T.StructType:
    """Write check-in events as Parquet partitioned by year, so that reports
    over a period read only its partitions; returns the written schema."""
    # The rebalance hint lets adaptive execution split a busy year over
    # several tasks and merge small ones, instead of one file per task and year.
    table = events.withColumn("year", F.year("checkin_at"))
    table.hint("rebalance", "year").write.mode(mode).partitionBy("year").parquet(path)
    return table.schema


def checkin_hour_profile(checkins: DataFrame, businesses: DataFrame) -> DataFrame:
    """Check-ins per exact city value and hour of day, for peak-time reports.

    Events are counted per (business, hour) first, so the join with
    businesses sees at most 24 rows per business however busy it is.
    """
    per_business = (checkin_events(checkins)
                    .groupBy("business_id", F.hour("checkin_at").alias("hour"))
                    .agg(F.count(F.lit(1)).alias("n")))
    return (per_business.join(businesses.select("business_id", "city"), "business_id")
            .groupBy("city", "hour").agg(F.sum("n").alias("checkins")))


def business_checkins_job(spark: SparkSession, source: str, sink: str | None = None) -> DataFrame:
    """Write the business_checkins report and return its rows."""
    return publish_report(spark, business_checkins(tables.businesses(spark, source),
                                                   tables.checkins(spark, source)),
                          "business_checkins", sink, ordered=True)


def checkin_stats_job(spark: SparkSession, source: str, sink: str | None = None) -> DataFrame:
    """Write the checkin_stats report and return its rows."""
    return publish_report(spark, checkin_stats(tables.checkins(spark, source),
                                               tables.businesses(spark, source)),
                          "checkin_stats", sink)


def recent_checkins_job(spark: SparkSession, source: str, as_of=None) -> DataFrame:
    return recent_checkins(tables.checkins(spark, source), resolve_as_of(spark, as_of))


def checkin_events_job(spark: SparkSession, source: str, sink: str | None = None) -> DataFrame:
    """Unpack the check-in lists, write them partitioned by year under
    ``sink`` (a fresh work folder when not given) and return the table."""
    from revlens.session import new_work_folder

    path = sink or new_work_folder(spark, "checkin_events")
    schema = write_checkin_events(checkin_events(tables.checkins(spark, source)), path)
    # With the schema given, a table without rows (and so without files) reads as empty.
    return spark.read.schema(schema).parquet(path).select("business_id", "checkin_at")


def checkin_hour_profile_job(spark: SparkSession, source: str) -> DataFrame:
    return checkin_hour_profile(tables.checkins(spark, source), tables.businesses(spark, source))


# Reference SQL (DuckDB) for the check-in reports.  ``checkins`` rows carry
# no key, so the row position stands in for one.
_ENTRIES_SQL = """
WITH rows_ AS (
  SELECT row_number() OVER () AS rid, business_id, date FROM checkins
  WHERE business_id IS NOT NULL AND date IS NOT NULL),
entries AS (
  SELECT rid, business_id, trim(e) AS e FROM rows_, unnest(string_split(date, ',')) AS t(e)),
stamps AS (
  SELECT rid, business_id, CAST(e AS TIMESTAMP) AS ts FROM entries
  WHERE regexp_matches(e, '^\\d{4}-\\d{2}-\\d{2} \\d{2}:\\d{2}:\\d{2}$')
    AND CAST(substr(e, 12, 2) AS INT) < 24
    AND try_cast(e AS TIMESTAMP) IS NOT NULL)
"""

BUSINESS_CHECKINS_SQL = """
SELECT b.name, b.city, b.is_open, b.review_count, b.stars,
  CASE WHEN regexp_matches(c.date, '^,+$') THEN 0
       ELSE len(string_split(regexp_replace(c.date, ',+$', ''), ',')) END AS checkin_count
FROM businesses b JOIN checkins c ON b.business_id = c.business_id
WHERE b.name IS NOT NULL AND b.city IS NOT NULL AND b.is_open IS NOT NULL
  AND b.review_count IS NOT NULL AND b.stars IS NOT NULL AND c.date IS NOT NULL
ORDER BY checkin_count DESC
"""

CHECKIN_STATS_SQL = _ENTRIES_SQL + """,
parts AS (
  SELECT rid, 'year' AS part, year(ts) AS v FROM stamps
  UNION ALL SELECT rid, 'month', month(ts) FROM stamps
  UNION ALL SELECT rid, 'day', day(ts) FROM stamps
  UNION ALL SELECT rid, 'hour', hour(ts) FROM stamps),
freq AS (SELECT rid, part, v, count(*) AS n FROM parts GROUP BY ALL),
best AS (
  SELECT rid, part, v, row_number() OVER (PARTITION BY rid, part ORDER BY n DESC, v) AS r
  FROM freq),
modes AS (
  SELECT s.rid, any_value(s.business_id) AS business_id,
    max(CASE WHEN part = 'year' THEN v END) AS year,
    max(CASE WHEN part = 'month' THEN v END) AS month,
    max(CASE WHEN part = 'day' THEN v END) AS day,
    max(CASE WHEN part = 'hour' THEN v END) AS hour
  FROM best JOIN (SELECT DISTINCT rid, business_id FROM stamps) s ON s.rid = best.rid
  WHERE r = 1 GROUP BY s.rid)
SELECT b.business_id, b.city, m.year::INT AS year, m.month::INT AS month,
       m.day::INT AS day, m.hour::INT AS hour
FROM modes m LEFT JOIN businesses b ON m.business_id = b.business_id
"""

CHECKIN_EVENTS_SQL = _ENTRIES_SQL.replace(
    "WHERE business_id IS NOT NULL AND date IS NOT NULL", "WHERE date IS NOT NULL") + """
SELECT business_id, ts AS checkin_at FROM stamps
"""

CHECKIN_HOUR_PROFILE_SQL = _ENTRIES_SQL.replace(
    "WHERE business_id IS NOT NULL AND date IS NOT NULL", "WHERE date IS NOT NULL") + """
SELECT b.city, hour(s.ts)::INT AS hour, count(*) AS checkins
FROM stamps s JOIN businesses b ON s.business_id = b.business_id
GROUP BY b.city, hour(s.ts)
"""


def recent_checkins_sql(as_of: str, drop_later: bool = False) -> str:
    """Reference SQL (DuckDB) for :func:`recent_checkins`; ``drop_later``
    first removes entries dated after ``as_of``."""
    later = f" AND d <= DATE '{as_of}'" if drop_later else ""
    return f"""
WITH rows_ AS (
  SELECT row_number() OVER () AS rid, business_id, date FROM checkins
  WHERE business_id IS NOT NULL AND date IS NOT NULL),
entries AS (
  SELECT rid, business_id, trim(e) AS e FROM rows_, unnest(string_split(date, ',')) AS t(e)),
days AS (
  SELECT rid, business_id, try_cast(split_part(e, ' ', 1) AS DATE) AS d FROM entries
  WHERE regexp_matches(split_part(e, ' ', 1), '^\\d{{4}}-\\d{{2}}-\\d{{2}}$')),
aged AS (
  SELECT rid, business_id, d, {months_ago_sql('d', f"DATE '{as_of}'")} AS m FROM days
  WHERE d IS NOT NULL{later}),
counted AS (
  SELECT r.rid, r.business_id, count(a.d) FILTER (WHERE a.m < 12) AS checkins
  FROM rows_ r LEFT JOIN aged a ON a.rid = r.rid GROUP BY r.rid, r.business_id)
SELECT business_id, checkins::INT AS checkins FROM counted WHERE checkins > 30
"""


def months_ago_sql(day: str, as_of: str) -> str:
    """DuckDB expression for signed whole months from ``day`` back to ``as_of``."""
    def whole(lo: str, hi: str) -> str:
        m = f"(12 * (year({hi}) - year({lo})) + month({hi}) - month({lo}))"
        return (f"({m} - CASE WHEN least(day({lo}), day(last_day({hi}))) > day({hi}) "
                f"THEN 1 ELSE 0 END)")
    return f"(CASE WHEN {day} <= {as_of} THEN {whole(day, as_of)} ELSE -{whole(as_of, day)} END)"




def checkin_weekday_profile(checkins: DataFrame, businesses: DataFrame) -> DataFrame:
    """Check-ins per normalised city, ISO weekday (1 Monday to 7 Sunday) and
    hour of day, for businesses with a non-blank city.  Events are counted
    per business first, so the join sees at most 168 rows per business."""
    from revlens.functions.cities import normalized_city

    weekday = ((F.dayofweek("checkin_at") + 5) % 7 + 1).alias("weekday")
    per_business = (checkin_events(checkins)
                    .groupBy("business_id", weekday, F.hour("checkin_at").alias("hour"))
                    .agg(F.count(F.lit(1)).alias("n")))
    cities = (businesses.select("business_id", normalized_city(F.col("city")).alias("city"))
              .where(F.col("city").isNotNull()))
    return (per_business.join(cities, "business_id")
            .groupBy("city", "weekday", "hour").agg(F.sum("n").alias("checkins")))


def checkin_weekday_profile_job(spark: SparkSession, source: str) -> DataFrame:
    return checkin_weekday_profile(tables.checkins(spark, source), tables.businesses(spark, source))


CHECKIN_WEEKDAY_PROFILE_SQL = _ENTRIES_SQL.replace(
    "WHERE business_id IS NOT NULL AND date IS NOT NULL", "WHERE date IS NOT NULL") + """
SELECT nullif(lower(regexp_replace(b.city, '^\\s+|\\s+$', '', 'g')), '') AS city,
       isodow(s.ts)::INT AS weekday, hour(s.ts)::INT AS hour, count(*) AS checkins
FROM stamps s JOIN businesses b ON s.business_id = b.business_id
WHERE nullif(lower(regexp_replace(b.city, '^\\s+|\\s+$', '', 'g')), '') IS NOT NULL
GROUP BY ALL
"""
