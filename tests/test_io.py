"""Reports written and read back, landing and snapshot merges on small
rows built here (names, lines and ids are made up for the tests)."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from revlens import schemas
from revlens.operators.merge import DELIVERED, stacked_base, upsert_latest_fields
from revlens.plans import readers
from revlens.plans.snapshots import merge_into_table, merge_snapshots
from revlens.sources import landing, reports, tables


def test_report_round_trip_keeps_text(spark, scratch):
    cities = [None, "", " Alpha ", 'Bravo, "Inc"', "line\nbreak", "café"]
    df = spark.createDataFrame([(c, i) for i, c in enumerate(cities)], "city string, count bigint")
    reports.write_report(df, scratch, "business_by_city")
    back = readers.read_business_by_city(spark, scratch).collect()
    assert sorted(map(tuple, back), key=repr) == sorted(((c, i) for i, c in enumerate(cities)), key=repr)


def test_report_refuses_existing_output(spark, scratch):
    df = spark.createDataFrame([("a", 1)], "city string, count bigint")
    reports.write_report(df, scratch, "business_by_city")
    with pytest.raises(Exception):
        reports.write_report(df, scratch, "business_by_city")
    reports.write_report(df, scratch, "business_by_city", mode="overwrite")


def test_missing_report_is_an_error(spark, scratch):
    with pytest.raises(FileNotFoundError):
        readers.read_checkin_stats(spark, scratch)


def test_open_flag_reader_drops_other_flags(spark, scratch):
    folder = os.path.join(scratch, "business_by_is_open")
    os.makedirs(folder)
    with open(os.path.join(folder, "part-00000.csv"), "w") as f:
        f.write('is_open,count\n1,4\n0,2\n2,1\nyes,3\n\\N,5\n1,x\n1\n0,7,extra\n')
    got = sorted(map(tuple, readers.read_business_by_is_open(spark, scratch).collect()), key=repr)
    assert got == sorted([(True, 4), (False, 2), (False, 7)], key=repr)


def test_business_checkins_reader_keeps_quoted_names(spark, scratch):
    folder = os.path.join(scratch, "business_checkins")
    os.makedirs(folder)
    with open(os.path.join(folder, "part-00000.csv"), "w") as f:
        f.write('name,city,is_open,review_count,stars,checkin_count\n'
                '"Bravo, Inc",Austin,0,80,4.5,30\nShort,Row,1\nBad,Flag,yes,1,1.0,2\n')
    got = [tuple(r) for r in readers.read_business_checkins(spark, scratch).collect()]
    assert got == [("Bravo, Inc", "Austin", False, 80, 4.5, 30)]


def test_user_details_reader_reads_decimal_stars(spark, scratch):
    folder = os.path.join(scratch, "user_details")
    os.makedirs(folder)
    with open(os.path.join(folder, "part-00000.csv"), "w") as f:
        f.write("user_id,review_count,average_stars,tenure_years,friends\nu1,12,4.0,11,2\nu2,1,x,0,1\n")
    got = [tuple(r) for r in readers.read_user_details(spark, scratch).collect()]
    assert got == [(12, 4.0, 11, 2)]


def test_convert_text_columns_drops_failed_rows(spark):
    schema = T.StructType([T.StructField("n", T.LongType()), T.StructField("x", T.DoubleType()),
                           T.StructField("t", T.TimestampNTZType())])
    rows = [("1", "4.5", "2021-02-28 10:00:00"), (None, None, None), ("1.5", "1", None),
            ("2", "abc", None), ("3", "2", "2021-02-28"), ("4", "3", "2021-02-30 00:00:00")]
    df = spark.createDataFrame(rows, "n string, x string, t string")
    got = [tuple(r) for r in readers.convert_text_columns(df, schema).collect()]
    assert got == [(1, 4.5, dt.datetime(2021, 2, 28, 10, 0)), (None, None, None)]


def test_scan_csv_keeps_text(spark, scratch):
    df = spark.createDataFrame([("b1", "A, \"B\"", 4.5, None), ("b2", "", 1.0, 3)],
                               "business_id string, name string, stars double, review_count bigint")
    path = os.path.join(scratch, "csv")
    reports.write_csv(df, path)
    got = sorted(tuple(r) for r in reports.scan_csv(spark, path).collect())
    assert got == [("b1", 'A, "B"', "4.5", None), ("b2", "", "1.0", "3")]


RAW = [  # delivered lines, made up for the tests
    ("business/d1/a.json", 1, "business", '{"business_id": "b1", "name": "One", "stars": 4}'),
    ("business/d1/a.json", 1, "business", '{"business_id": "b1", "name": "One", "stars": 4}'),
    ("business/d1/a.json", 2, "business", '{"business_id": "b2", "stars": "high"}'),
    ("business/d1/a.json", 3, "business", "{not json"),
    ("business/d1/a.json", 4, "business", "null"),
    ("business/d1/a.json", 5, "business", '{"business_id": "", "name": "x"}'),
    ("business/d2/a.json", 1, "business", '{"business_id": "b1", "city": null, "extra": {"k": 1}}'),
    ("user/d1/a.json", 1, "user", '{"user_id": "u1", "review_count": 5.0}'),
    ("user/d1/a.json", 2, "user", '  {"user_id": "u2", "review_count": 5}  '),
    ("review/d1/a.json", 1, "review", '{"review_id": "r1", "stars": 5}'),
    ("checkin/d1/a.json", 1, "checkin", "[]"),
]


def raw_frame(spark):
    base = dt.datetime(2022, 1, 1)
    rows = [(f, n, base + dt.timedelta(days=int(f.split("/")[1][1:])), d, line) for f, n, d, line in RAW]
    return spark.createDataFrame(rows, schemas.RAW_LINE)


def test_landing_counts_and_quarantine(spark, scratch):
    counts = {r[0]: tuple(r[1:]) for r in landing.land_raw_datasets(raw_frame(spark), scratch).collect()}
    assert counts == {"business": (6, 2, 4), "user": (2, 1, 1), "review": (1, 1, 0), "checkin": (1, 0, 1)}
    quarantined = spark.read.parquet(f"{scratch}/quarantine")
    assert quarantined.count() == 6
    assert spark.read.parquet(f"{scratch}/businesses").count() == 2
    again = landing.land_raw_datasets(raw_frame(spark), scratch)
    assert again.count() == 4
    assert spark.read.parquet(f"{scratch}/quarantine").count() == 6


def test_snapshot_merge_newest_field_wins(spark):
    base_rows = [("b1", "Old", None, "Austin", None, None, None, None, 3.0, 5, 1, None),
                 ("b3", "Keep", None, "Boston", None, None, None, None, 2.0, 1, 0, None)]
    base = spark.createDataFrame(base_rows, schemas.BUSINESS)
    merged, quarantined = merge_snapshots(base, raw_frame(spark), "business")
    got = {r["business_id"]: r for r in merged.collect()}
    assert set(got) == {"b1", "b3"}
    assert got["b1"]["name"] == "One" and got["b1"]["stars"] == 4.0
    assert got["b1"]["city"] is None and got["b1"]["review_count"] == 5
    assert got["b3"]["name"] == "Keep"
    assert quarantined.count() == 4
    again, _ = merge_snapshots(merged, raw_frame(spark), "business")
    assert sorted(map(tuple, again.collect())) == sorted(map(tuple, merged.collect()))


def test_upsert_of_base_only_is_identity(spark):
    base = spark.createDataFrame([("b1", "A", None, None, None, None, None, None, 1.0, 2, 1, None)],
                                 schemas.BUSINESS)
    out = upsert_latest_fields(stacked_base(base, "business_id", schemas.BUSINESS), "business_id",
                               schemas.BUSINESS)
    assert [tuple(r) for r in out.drop(DELIVERED).collect()] == [tuple(r) for r in base.collect()]


def test_older_deliveries_change_nothing_when_applied_again(spark, scratch):
    raw = spark.createDataFrame([(f"business/d{day}/a.json", n, dt.datetime(2022, 1, day), "business", line)
                                 for day, n, line in [  # made-up lines
                                     (1, 1, '{"business_id": "b1", "name": "First", "city": "Austin"}'), (1, 2, "{"),
                                     (2, 1, '{"business_id": "b1", "name": "Second"}'), (2, 2, "[]")]], schemas.RAW_LINE)
    seed = spark.createDataFrame([], schemas.BUSINESS)
    for day in (1, 2, 1):
        table = merge_into_table(spark, f"{scratch}/t", seed, raw.where(F.dayofmonth("received_at") == day), "business")
    assert [tuple(r) for r in table.select("business_id", "name", "city").collect()] == [("b1", "Second", "Austin")]
    assert table.columns == schemas.BUSINESS.fieldNames()
    assert sorted(r["line"] for r in spark.read.parquet(f"{scratch}/t/quarantine").collect()) == ["[]", "{"]


def test_json_landing_uses_declared_schema(spark, scratch):
    import json

    src = os.path.join(scratch, "src")
    os.makedirs(src)
    rows = {  # made-up records
        "businesses": [{"business_id": "b1", "stars": 4, "name": "A"}, {"business_id": "b2", "extra": [1]}],
        "users": [{"user_id": "u1", "average_stars": 3.5}],
        "reviews": [{"review_id": "r1", "stars": 5, "text": "ok"}],
        "checkins": [{"business_id": "b1", "date": "2020-01-01 10:00:00"}],
    }
    for table, records in rows.items():
        with open(os.path.join(src, f"{table}.json"), "w") as f:
            f.write("\n".join(json.dumps(r) for r in records) + "\n")
    with open(os.path.join(src, "reviews.json"), "a") as f:
        f.write('{"review_id": 7}\n')
    counts = {r[0]: tuple(r[1:]) for r in landing.land_json_datasets(spark, src, os.path.join(scratch, "out")).collect()}
    assert counts == {"business": (2, 2, 0), "user": (1, 1, 0), "review": (2, 1, 1), "checkin": (1, 1, 0)}
    b = tables.businesses(spark, os.path.join(scratch, "out"))
    assert b.columns == schemas.BUSINESS.fieldNames()
    assert dict(b.select("business_id", "stars").collect()) == {"b1": 4.0, "b2": None}


def test_scan_table_and_retries(spark, scratch):
    from revlens.sources import storage

    path = os.path.join(scratch, "t")
    spark.range(100).write.parquet(path)
    with pytest.raises(Exception):
        storage.load_with_retry(spark, os.path.join(scratch, "missing"), "parquet", attempts=3,
                                first_backoff=0.01)


def test_optional_switches(spark):
    from revlens.functions.text import report_words
    from revlens.plans.users import user_details

    df = spark.createDataFrame([("!Great",)], "t string")
    assert df.select(report_words(F.col("t"), drop_empty=True)).first()[0] == ["great"]
    users = spark.createDataFrame([("u1", 1, "2020-01-01", "None", 0, 0, 4.0),
                                   ("u2", 1, "2020-01-01", "", 0, 0, 4.0),
                                   ("u3", 1, "2020-01-01", "a, b", 0, 0, 4.0)], schemas.USER)
    got = dict((r[0], r[4]) for r in user_details(users, "2021-01-01", ("", "None")).collect())
    assert got == {"u1": 0, "u2": 0, "u3": 2}


def test_nothing_may_follow_the_object_on_a_line(spark):
    import datetime as dt

    from revlens.sources import landing

    # Made-up deliveries.
    good = '{"business_id":"x","name":"N"}'
    lines = [good, f"  {good} ", f"{good} trailing", f"{good},", f"{good}{good}", f"{good},{good}", f"{good}] [", f"{good}}} {{"]
    raw = spark.createDataFrame([("f", i, dt.datetime(2022, 1, 1), "business", line) for i, line in enumerate(lines)],
                                "file string, line_no long, received_at timestamp, dataset string, line string")
    landed = landing.parse_lines(raw).where("reason IS NULL").select("line_no").collect()
    assert {r[0] for r in landed} == {0, 1}
