"""A small, hand-made set of review-platform tables that sits on every
threshold of the reports.  All rows are made up for the tests."""

from __future__ import annotations

import datetime as dt
import os

from revlens import schemas

AS_OF = dt.date(2021, 2, 28)


def _pack(*entries: str) -> str:
    return ", ".join(entries)


def business_rows():
    def b(bid, name, city, stars, rc, is_open):
        return (bid, name, None, city, None, None, None, None, stars, rc, is_open, None)
    return [
        b("b1", "Alpha Cafe", "Austin", 4.5, 120, 1),
        b("b2", "Bravo, Inc", "Austin", 4.5, 80, 0),
        b("b3", "Cedar Bar", "Boston", 3.0, 10, 1),
        b("b4", "Delta Deli", None, 5.0, 3, 1),
        b("b5", "Echo Gym", "Austin", 2.0, 7, 0),
        b("b6", "Fox Books", "Boston", 4.0, 40, 1),
    ]


def checkin_rows():
    return [
        ("b1", _pack(*(["2021-01-15 18:00:00"] * 31), "2020-02-29 09:00:00")),
        ("b2", _pack(*(["2020-03-01 12:00:00"] * 30))),
        ("b3", _pack("2019-05-01 09:00:00", "2019-07-02 20:00:00", "2020-07-03 09:00:00",
                     "2018-06-03 20:00:00")),
        ("b4", _pack(*(["2021-02-01 08:00:00"] * 40))),
        ("b6", _pack(*(["2020-12-24 10:00:00"] * 31))),
        ("b8", None),
        ("b9", "2020-06-05 07:00:00"),
    ]


def review_rows():
    rows = []
    n = 0

    def add(copies, bid, stars, date, text="fine", user="u1"):
        nonlocal n
        for _ in range(copies):
            n += 1
            rows.append((f"r{n}", user, bid, stars, 0, 0, 0, text, date))

    add(5, "b1", 5.0, "2021-02-01 10:00:00")
    add(1, "b1", 4.0, "2020-02-01 10:00:00")
    add(1, "b1", 5.0, "2020-01-30 10:00:00")
    add(1, "b1", 3.0, "2021-02-01 10:00:00")
    add(6, "b2", 5.0, "2021-02-01 10:00:00")
    add(6, "b4", 5.0, "2021-02-01 10:00:00")
    add(5, "b6", 5.0, "2021-02-01 10:00:00")
    return rows


def word_review_rows():
    texts = [("Great food!", 5.0), ('"Great" service, the best', 4.0),
             ("Didn't like the food", 3.0), ("café_bar 42", 1.0), ("!!!", 2.0), ("ignored", None)]
    return [(f"w{i}", "u1", "b1", stars, 0, 0, 0, text, "2020-01-01 00:00:00")
            for i, (text, stars) in enumerate(texts)]


def user_rows():
    return [
        ("u1", 12, "2010-12-31 23:59:59", "u2, u3", 0, 0, 3.91),
        ("u2", 1, "2021-01-01 00:00:00", "None", 0, 0, 5.0),
        ("u3", 0, "2020-12-31 00:00:00", "", 0, 0, 1.0),
        ("u4", 3, "2015-06-01 00:00:00", None, 0, 0, 4.0),
    ]


def frames(spark):
    return {
        "businesses": spark.createDataFrame(business_rows(), schemas.BUSINESS),
        "checkins": spark.createDataFrame(checkin_rows(), schemas.CHECKIN),
        "reviews": spark.createDataFrame(review_rows(), schemas.REVIEW),
        "word_reviews": spark.createDataFrame(word_review_rows(), schemas.REVIEW),
        "users": spark.createDataFrame(user_rows(), schemas.USER),
    }


def write_source(spark, folder: str) -> str:
    """Write the fixture as a source folder of Parquet tables."""
    f = frames(spark)
    for name in ("businesses", "checkins", "users"):
        f[name].write.mode("overwrite").parquet(os.path.join(folder, f"{name}.parquet"))
    f["reviews"].unionByName(f["word_reviews"]).write.mode("overwrite").parquet(
        os.path.join(folder, "reviews.parquet"))
    return folder
