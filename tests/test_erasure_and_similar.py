"""Erased accounts, withdrawn deliveries and similar businesses, each against a plain version."""

import json
from collections import Counter

import numpy as np
import pytest

from revlens import schemas
from revlens.ml import similar
from revlens.plans import erasure, refresh
from revlens.sources import tables, versioned


def friends_of(text):
    return [f.strip() for f in (text or "").split(",") if f.strip() not in ("", "None")]


def parsed(row):
    """The valid object of a delivered line, or None."""
    _, key, schema = schemas.DATASETS[row["dataset"]]
    kinds = {"string": str, "bigint": int, "double": (int, float)}
    try:
        value = json.loads(row["line"])
    except ValueError:
        return None
    if not isinstance(value, dict) or not isinstance(value.get(key), str) or not value[key]:
        return None
    ok = all(value.get(f.name) is None or isinstance(value[f.name], kinds[f.dataType.simpleString()]) for f in schema.fields)
    return value if ok else None


def plain_erasure(users, reviews, raw, ids):
    """Cleaned users, reviews and values of user and review lines, and the counts of the report."""
    values = [(r, parsed(r)) for r in raw if r["dataset"] in ("user", "review")]
    profiles = [u.asDict() for u in users] + [v for r, v in values if v and r["dataset"] == "user"]
    if ids is None:
        named = {f for p in profiles for f in friends_of(p.get("friends"))} | {r["user_id"] for r in reviews}
        named |= {v.get("user_id") for r, v in values if v and r["dataset"] == "review"}
        ids = named - {None} - {p["user_id"] for p in profiles}

    def left(profile):
        kept = [f for f in friends_of(profile.get("friends")) if f not in ids]
        return kept, len(kept) < len(friends_of(profile.get("friends")))

    kept_users = [(u["user_id"], *left(u.asDict())) for u in users if u["user_id"] not in ids]
    kept_lines = [(r["file"], r["line_no"], *left(v if r["dataset"] == "user" else {}),
                   {k: x for k, x in v.items() if k != "friends"}) for r, v in values if v and v.get("user_id") not in ids]
    kept_reviews = [r for r in reviews if r["user_id"] not in ids]
    counts = {"users": (len(users), len(users) - len(kept_users), sum(u[2] for u in kept_users)),
              "reviews": (len(reviews), len(reviews) - len(kept_reviews), 0),
              "raw_lines": (len(raw), len(values) - len(kept_lines), sum(x[3] for x in kept_lines))}
    return kept_users, kept_reviews, kept_lines, counts


def test_erasure_matches_plain_version(spark, sf001, scratch):
    # Made-up accounts and lines, beside the users and reviews of the tables.
    source = f"{scratch}/source"
    lines = [("user", '{"user_id":"new","friends":"gone1, None, kept,gone2","fans":3,"average_stars":4.5,"more":{"friends":"gone1"}}'),
             ("user", '{"user_id":"kept","friends":null}'), ("user", '{"user_id":"alone","friends":"gone1"}'),
             ("user", '{"user_id":"bad","fans":"gone1"}'), ("review", '{"review_id":"r","user_id":"gone3","stars":4}'),
             ("review", '{"review_id":"s","user_id":"new","text":"\\u00e9 \\"x\\""}'), ("review", "gone1 wrote"), ("business", "{gone1"),
             ("business", '{"business_id":"b","user_id":"gone1"}'), ("review", '{"review_id":"t"}')]
    stamp = tables.raw_lines(spark, sf001).first()["received_at"]
    made_up = [(f"{d}/1/a.json", i, stamp, d, line) for i, (d, line) in enumerate(lines)]
    raw = spark.createDataFrame(made_up + made_up[:5], schemas.RAW_LINE).unionByName(tables.raw_lines(spark, sf001))
    users = tables.users(spark, sf001).unionByName(spark.createDataFrame(
        [("old", 1, None, "gone2,  new, gone4, ", 0, 0, 1.0), ("quiet", 1, None, None, 0, 0, None)], schemas.USER))
    for name, df in (("users", users), ("reviews", tables.reviews(spark, sf001)), ("raw_lines", raw)):
        df.write.parquet(tables.table_path(source, name))
    some = [u["user_id"] for u in users.limit(3).collect()]
    for step, ids in enumerate((None, ["new", "gone1", "nobody", *some])):
        target = f"{scratch}/target{step}"
        before = [load(spark, source).collect() for load in (tables.users, tables.reviews, tables.raw_lines)]
        kept_users, kept_reviews, kept_lines, counts = plain_erasure(*before, None if ids is None else set(ids))
        report = {r["table_name"]: tuple(r)[1:] for r in erasure.erase_users(spark, source, target, ids).collect()}
        assert report == counts
        assert sorted((u["user_id"], friends_of(u["friends"])) for u in tables.users(spark, target).collect()) \
            == sorted((u, f) for u, f, _ in kept_users)
        assert Counter(tables.reviews(spark, target).collect()) == Counter(kept_reviews)
        after = tables.raw_lines(spark, target).collect()
        cleaned = [(r["file"], r["line_no"], parsed(r)) for r in after if r["dataset"] in ("user", "review")]
        assert sorted(((f, n, friends_of(v.get("friends") if "user/" in f else None), {k: x for k, x in v.items() if k != "friends"})
                       for f, n, v in cleaned), key=lambda x: x[:2]) \
            == sorted(((f, n, kept, rest) for f, n, kept, _, rest in kept_lines), key=lambda x: x[:2])
        assert Counter(r for r in after if r["dataset"] not in ("user", "review")) \
            == Counter(r for r in before[2] if r["dataset"] not in ("user", "review"))
        again = erasure.erase_users(spark, target, f"{target}-again", ids).collect()
        assert all(r["removed"] == r["changed"] == 0 for r in again)


def replayed(spark, source, skipped):
    """The four tables after all lines but those of the files ``skipped``, as multisets."""
    lines = sorted({tuple(r): r for r in tables.raw_lines(spark, source).collect() if r["file"] not in skipped}.values(),
                   key=lambda r: (r["received_at"], r["file"], r["line_no"]))
    out = {}
    for dataset, (name, key, schema) in schemas.DATASETS.items():
        rows = [r.asDict() for r in tables.load_table(spark, source, name).collect()]
        values = [{f: v[f] for f in schema.names if f in v} for r in lines if r["dataset"] == dataset and (v := parsed(r))]
        if dataset == "checkin":
            rows += values
        else:
            named = {v[key] for v in values}
            newest = {r[key]: r for r in rows if r[key] in named}
            for v in values:
                newest.setdefault(v[key], {}).update(v)
            rows = [r for r in rows if r[key] not in named] + list(newest.values())
        out[name] = Counter(tuple(r.get(f) for f in schema.names) for r in rows)
    return out


def test_withdrawn_files_leave_no_effect(spark, sf001, scratch):
    raw = tables.raw_lines(spark, sf001)
    last = {r["file"] for r in refresh.last_files(raw).collect()}
    newest = {}
    for r in raw.collect():
        newest[r["dataset"]] = max(newest.get(r["dataset"], ()), (r["received_at"], r["file"]))
    assert last == {file for _, file in newest.values()}
    report = {r["table_name"]: tuple(r)[1:] for r in refresh.withdraw_deliveries(spark, sf001, scratch).collect()}
    current, corrected = replayed(spark, sf001, ()), replayed(spark, sf001, last)
    for name, wanted in corrected.items():
        written = Counter(map(tuple, tables.load_table(spark, versioned.version_path(scratch, 0), name).collect()))
        assert written == wanted, name
        assert report[name] == (wanted.total(), (wanted - current[name]).total(), (current[name] - wanted).total()), name
    # Neither a second withdrawal nor a refresh brings anything back.
    again = refresh.withdraw_deliveries(spark, sf001, scratch).collect()
    assert all(r["added"] == r["removed"] == 0 for r in again)
    refreshed = refresh.refresh_reports_from_deliveries(spark, sf001, scratch).collect()
    assert all(r["added"] == r["removed"] == 0 for r in refreshed)


def all_pairs(x, k):
    """Cosine of the k-th most similar other row, for each row."""
    unit = x / np.linalg.norm(x, axis=1, keepdims=True)
    near = unit @ unit.T
    np.fill_diagonal(near, -2)
    return near, np.sort(near, axis=1)[:, -k]


@pytest.mark.parametrize("rows, least", [(40, 1.0), (6000, 0.9)])
def test_similar_items_match_all_pairs(spark, rows, least):
    rng = np.random.default_rng(5)
    x = rng.gamma(0.7, size=(rows, 10))  # like non-negative factors, many near zero
    x[rows // 2:rows // 2 + 10] = x[0]  # equal tastes
    frame = spark.createDataFrame([(i, [float(v) for v in row]) for i, row in enumerate(x)] + [(rows, [0.0] * 10)],
                                  "id int, features array<float>")
    found = similar.similar_items(frame, 10).toPandas()
    near, last = all_pairs(x.astype(np.float32).astype(float), 10)
    assert (found.groupby("id").size() == 10).all() and found["id"].nunique() == rows
    assert not found.duplicated(["id", "similar_id"]).any() and (found["id"] != found["similar_id"]).all()
    assert np.allclose(found["similarity"], near[found["id"], found["similar_id"]])
    assert (found["similarity"].to_numpy() >= last[found["id"]] - 1e-9).mean() >= least


def test_similar_items_of_few_rows(spark):
    frame = spark.createDataFrame([(1, [1.0, 0.0]), (2, [0.0, 1.0]), (3, [2.0, 1.0])], "id int, features array<float>")
    assert [tuple(r)[:3] for r in similar.similar_items(frame).orderBy("id", "rank").collect()] == [
        (1, 1, 3), (1, 2, 2), (2, 1, 3), (2, 2, 1), (3, 1, 1), (3, 2, 2)]
    assert similar.similar_items(frame.where("id = 1")).count() == 0
    assert similar.similar_items(frame.limit(0)).count() == 0
