"""Fair stars against a dense solve, and competitors against all pairs, on made-up rows."""

import math
import os
import random

import numpy as np
import pandas as pd
import pytest

from revlens.plans.fair_stars import fair_business_stars, fair_business_stars_job
from revlens.plans.nearby import nearby_competitors


def dense(reviews: pd.DataFrame, weight=5.0):
    """``fair_stars`` by business from the full system of equations."""
    rated = reviews.dropna(subset=["user_id", "business_id", "stars"]).drop_duplicates("review_id")
    users, user = np.unique(rated["user_id"], return_inverse=True)
    names, business = np.unique(rated["business_id"], return_inverse=True)
    rows = np.zeros((len(rated), len(users) + len(names)))
    rows[np.arange(len(rated)), user] = 1
    rows[np.arange(len(rated)), len(users) + business] = 1
    mean = rated["stars"].mean()
    offsets = np.linalg.solve(rows.T @ rows + weight * np.eye(rows.shape[1]), rows.T @ (rated["stars"] - mean))
    return dict(zip(names, mean + offsets[len(users):]))


def test_fair_stars_match_a_dense_solve(spark):
    rng = random.Random(4)
    rows = [(f"r{i}", rng.choice([None, *"uvwxyz", "busy", "busy"]), rng.choice([None, "hot", "hot", *"abcdefgh"]),
             rng.choice([None, 1.0, 2.0, 4.0, 5.0])) for i in range(600)]
    rows += rows[:50] + [("lonely", "only", "alone", 1.0)]
    frame = pd.DataFrame(rows, columns=["review_id", "user_id", "business_id", "stars"])
    reviews = spark.createDataFrame(rows, "review_id string, user_id string, business_id string, stars double")
    found = {r["business_id"]: r for r in fair_business_stars(reviews).collect()}
    wanted = dense(frame)
    assert found.keys() == wanted.keys()
    assert all(abs(found[b]["fair_stars"] - stars) < 1e-5 for b, stars in wanted.items())
    assert found["alone"]["reviews"] == 1 and found["alone"]["mean_stars"] == 1.0
    assert fair_business_stars(reviews.limit(0)).count() == 0


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_fair_stars_of_the_tables(spark, data_root, folder):
    source = os.path.join(data_root, folder)
    if not os.path.isdir(source):
        pytest.skip("no such tables in the test data")
    wanted = dense(pd.read_parquet(f"{source}/reviews.parquet", columns=["review_id", "user_id", "business_id", "stars"]))
    found = {r["business_id"]: r["fair_stars"] for r in fair_business_stars_job(spark, source).collect()}
    assert found.keys() == wanted.keys()
    assert all(abs(found[b] - stars) < 1e-5 for b, stars in wanted.items())


def all_pairs(rows, radius):
    """competitors, nearest_km and mean_stars by comparing every business with every other."""
    def km(a, b):
        half = (math.sin(math.radians(a[2] - b[2]) / 2) ** 2 + math.cos(math.radians(a[2])) * math.cos(math.radians(b[2]))
                * math.sin(math.radians(a[3] - b[3]) / 2) ** 2)
        return 2 * 6371 * math.asin(min(1, math.sqrt(half)))

    out = {}
    for a in rows:
        near = [(km(a, b), b[1]) for b in rows if a[0] != b[0] and set(a[4].split(", ")) & set(b[4].split(", "))]
        near = [(d, stars) for d, stars in near if d <= radius]
        stars = [s for _, s in near if s is not None]
        out[a[0]] = (len(near), min(near)[0] if near else None, sum(stars) / len(stars) if stars else None)
    return out


@pytest.mark.parametrize("radius", [2.0, 500.0])
def test_competitors_at_poles_meridian_and_in_a_crowd(spark, radius, monkeypatch):
    monkeypatch.setattr("revlens.plans.nearby.BLOCK", 40)  # so that the crowd needs several blocks
    rng = random.Random(9)
    centres = [(90, 0, 0.01), (-90, 40, 0.02), (10, 180, 0.02), (0, 0, 0.02), (52.5, 13.4, 0.01)]
    rows = []
    for i in range(500):
        lat, lon, spread = centres[i % 5] if i < 200 else centres[4]
        lat = max(-90.0, min(90.0, lat + rng.uniform(-spread, spread)))
        lon = rng.uniform(-180, 180) if abs(lat) > 89 else lon + rng.uniform(-spread, spread)
        lon = lon - 360 if lon > 180 else lon
        kinds = ", ".join(rng.sample(["bars", "food", "pets", "spas"], rng.randint(1, 3)))
        rows.append((f"b{i}", rng.choice([None, 1.0, 3.5, 5.0]), lat, lon, kinds))
    df = spark.createDataFrame([(*r, 1) for r in rows], "business_id string, stars double, latitude double, longitude double, "
                                                        "categories string, is_open long")
    found = {r["business_id"]: tuple(r)[1:] for r in nearby_competitors(df, radius).collect()}
    wanted = all_pairs(rows, radius)
    assert {b: r[0] for b, r in found.items()} == {b: r[0] for b, r in wanted.items()}
    assert all(found[b][i] == pytest.approx(wanted[b][i], abs=1e-6) for b in wanted for i in (1, 2))
