"""Column expressions: edge cases and property tests against plain Python."""

import calendar
import datetime as dt
from collections import Counter

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from revlens.functions.dates import leading_iso_date, months_ago, strict_timestamp
from revlens.functions.lists import friend_ids, packed_length
from revlens.functions.text import model_tokens, report_words
from revlens.operators.lists import list_mode


def one_column(spark, values, type_):
    return spark.createDataFrame([(v,) for v in values], f"v {type_}")


def java_split_count(s: str) -> int:
    """Item count of Java's ``String.split(",")``."""
    if "," not in s:
        return 1
    parts = s.split(",")
    while parts and parts[-1] == "":
        parts.pop()
    return len(parts)


def calendar_months(lo: dt.date, hi: dt.date) -> int:
    m = 12 * (hi.year - lo.year) + hi.month - lo.month
    y, mo = divmod(lo.month - 1 + m, 12)
    last = calendar.monthrange(lo.year + y, mo + 1)[1]
    moved = dt.date(lo.year + y, mo + 1, min(lo.day, last))
    return m - 1 if moved > hi else m


def test_packed_length_edges(spark):
    cases = {"": 1, "a, b": 2, "a,b,": 2, "a,,b": 3, ",": 0, ",a": 2, "a, ": 2, "None": 1}
    df = one_column(spark, list(cases), "string")
    got = dict(df.select("v", packed_length(F.col("v"))).collect())
    assert got == cases


@settings(max_examples=30, deadline=None)
@given(st.lists(st.text(alphabet="ab, ", max_size=8), min_size=1, max_size=40))
def test_packed_length_matches_java_split(spark, values):
    df = one_column(spark, values, "string")
    got = [r[1] for r in df.select("v", packed_length(F.col("v"))).collect()]
    assert got == [java_split_count(v) for v in values]


def test_months_ago_edges(spark):
    cases = [("2021-01-30", "2021-02-28", 1), ("2020-01-29", "2021-02-28", 13),
             ("2020-01-30", "2021-02-28", 13), ("2020-01-30", "2020-02-29", 1),
             ("2019-01-30", "2020-02-29", 13), ("2021-03-31", "2021-02-28", -1)]
    df = spark.createDataFrame([(dt.date.fromisoformat(d), dt.date.fromisoformat(a)) for d, a, _ in cases],
                               "d date, a date")
    got = [r[0] for r in df.select(months_ago(F.col("d"), F.col("a"))).collect()]
    assert got == [m for _, _, m in cases]


@settings(max_examples=20, deadline=None)
@given(st.lists(st.tuples(st.dates(dt.date(2000, 1, 1), dt.date(2030, 12, 31)),
                          st.dates(dt.date(2000, 1, 1), dt.date(2030, 12, 31))),
                min_size=1, max_size=60))
def test_months_ago_matches_calendar_rule(spark, pairs):
    df = spark.createDataFrame(pairs, "d date, a date")
    got = [r[0] for r in df.select(months_ago(F.col("d"), F.col("a"))).collect()]
    want = [calendar_months(d, a) if d <= a else -calendar_months(a, d) for d, a in pairs]
    assert got == want


def test_strict_timestamp(spark):
    values = ["2021-02-28 10:00:00", "2021-02-30 10:00:00", "2021-02-28", "2021-02-28T10:00:00",
              "2021/02/28 10:00:00", "2021-01-01 24:00:00", " 2021-02-28 10:00:00", None]
    got = [r[0] for r in one_column(spark, values, "string").select(strict_timestamp(F.col("v"))).collect()]
    assert got[0] == dt.datetime(2021, 2, 28, 10, 0, 0)
    assert got[1:] == [None] * 7


def test_leading_iso_date(spark):
    values = ["2021-02-28 10:00:00", "2021-02-28", "2021-02-28T10:00:00", "2021-02-30", "2011/10/25 06:46:28"]
    got = [r[0] for r in one_column(spark, values, "string").select(leading_iso_date(F.col("v"))).collect()]
    assert got == [dt.date(2021, 2, 28), dt.date(2021, 2, 28), None, None, None]


def test_report_words(spark):
    values = ["Great food!", '"Great" food', "!!!", "", "café_bar 42", "tab\tand\nline"]
    got = [r[0] for r in one_column(spark, values, "string").select(report_words(F.col("v"))).collect()]
    assert got == [["great", "food"], ["", "great", "food"], [], [""], ["caf", "_bar", "42"],
                   ["tab", "and", "line"]]


def test_model_tokens(spark):
    df = one_column(spark, ["Not bad, VERY good_food café"], "string")
    assert df.select(model_tokens(F.col("v"))).first()[0] == ["very", "good", "food"]


def test_friend_ids(spark):
    df = one_column(spark, ["a, b,", "None", "", " x ,None, y"], "string")
    got = [r[0] for r in df.select(friend_ids(F.col("v"))).collect()]
    assert got == [["a", "b"], [], [], ["x", "y"]]


def test_list_mode_edges(spark):
    df = spark.createDataFrame([([9, 3, 9, 3, 5],), ([],), ([7],), ([2, 1, 2, 1],)], "v array<int>")
    assert [r[0] for r in df.select(list_mode(F.col("v"))).collect()] == [3, None, 7, 1]


@settings(max_examples=20, deadline=None)
@given(st.lists(st.lists(st.integers(0, 6), min_size=1, max_size=30), min_size=1, max_size=30))
def test_list_mode_matches_counter(spark, lists):
    df = spark.createDataFrame([(v,) for v in lists], "v array<int>")
    got = [r[0] for r in df.select(list_mode(F.col("v"))).collect()]
    want = []
    for v in lists:
        c = Counter(v)
        top = max(c.values())
        want.append(min(x for x, n in c.items() if n == top))
    assert got == want


def java_report_words(text: str) -> list[str]:
    """Words of a text: non-word runs to one space, lower case, then Java's
    ``split(" ")``, which drops trailing empty pieces."""
    import re

    norm = re.sub(r"[^A-Za-z0-9_]+", " ", text).lower()
    if norm == "":
        return [""]
    parts = norm.split(" ")
    while parts and parts[-1] == "":
        parts.pop()
    return parts


@settings(max_examples=30, deadline=None)
@given(st.lists(st.text(alphabet="aZ9_ .,!'\t\né", max_size=12), min_size=1, max_size=40))
def test_report_words_match_java_split(spark, values):
    df = one_column(spark, values, "string")
    got = [r[0] for r in df.select(report_words(F.col("v"))).collect()]
    assert got == [java_report_words(v) for v in values]


def test_report_words_normalise_a_text_once(spark):
    words = one_column(spark, ["Good food"], "string").select(report_words(F.col("v")).alias("w"))
    plan = words._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("regexp_replace(") <= 1


@settings(max_examples=30, deadline=None)
@given(st.lists(st.text(alphabet="aZ9_ .,\n\u0085é\u0663\u212a😀", max_size=16), min_size=1, max_size=40))
def test_model_tokens_match_ascii_ranges(spark, values):
    import re

    df = one_column(spark, values, "string")
    got = [r[0] for r in df.select(model_tokens(F.col("v"))).collect()]
    assert got == [[t for t in re.split(r"[^A-Za-z0-9]+", v.lower()) if len(t) >= 4] for v in values]


def test_a_trailing_line_break_is_no_part_of_a_value(spark):
    from revlens.functions import dates, decode, lists

    row = spark.createDataFrame([("2021-02-03 04:05:06\n", "2021-02-03\n", "12\n", "a,\n")],
                                "t string, d string, n string, l string").select(
        dates.strict_timestamp(F.col("t")), dates.leading_iso_date(F.col("d")), decode.to_int(F.col("n")),
        decode.to_double(F.col("n")), lists.packed_length(F.col("l"))).first()
    assert tuple(row) == (None, None, None, None, 2)
