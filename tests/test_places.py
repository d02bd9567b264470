"""Nearest places and double listings against comparing everything with everything."""

import math
import random

import duckdb
import numpy as np
import pytest

from frames import difference
from ratingkit.operators import listings, places
from ratingkit.plans import jobs
from ratingkit.plans.reference_sql import DUPLICATE_LISTINGS_SQL


def km(a, b):
    (lat_a, lon_a), (lat_b, lon_b) = (map(math.radians, p) for p in (a, b))
    inner = math.sin((lat_b - lat_a) / 2) ** 2 + math.cos(lat_a) * math.cos(lat_b) * math.sin((lon_b - lon_a) / 2) ** 2
    return 2 * 6371 * math.asin(min(1, math.sqrt(inner)))


def edits(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        before, row = row, [i]
        for j, y in enumerate(b, 1):
            row.append(min(before[j] + 1, row[-1] + 1, before[j - 1] + (x != y)))
    return row[-1]


def world(random, n):
    """A dense city, both sides of the 180th meridian, the poles, one crowded spot and far-off places."""
    spots = [(40.7, -74.0, 0.01), (10.0, 180.0, 0.5), (90.0, 0.0, 1.0), (-89.9, 10.0, 0.1), (0.0, 0.0, 90.0), (5.0, 5.0, 0.0)]
    for i in range(n):
        lat, lon, spread = spots[i % len(spots)]
        lat, lon = lat + spread * random.uniform(-1, 1), lon + 2 * spread * random.uniform(-1, 1)
        yield max(-89.9, min(89.9 - i / 1e5, lat)), (lon + 180) % 360 - 180


@pytest.mark.parametrize("rated", [0, 1, 7, 300])
def test_cold_businesses(spark, rated):
    random = np.random.default_rng(2)
    at = {f"b{i}": (float(lat), float(lon)) for i, (lat, lon) in enumerate(world(random, rated + 60))}
    stars = {f"b{i}": [float(x) for x in random.integers(1, 6, 1 + i % 3)] for i in range(rated)}
    businesses = spark.createDataFrame([(b, *p) for b, p in at.items()], "business_id string, latitude double, longitude double")
    train = spark.createDataFrame([(f"u{i}", b, s) for b, own in stars.items() for i, s in enumerate(own)],
                                  "user_id string, business_id string, stars double")
    got = {r.business_id: r for r in places.cold_business_predictions(businesses, train).collect()}
    assert got.keys() == at.keys() - stars.keys()
    for b, row in got.items():
        near = sorted((km(at[b], at[o]), sum(own) / len(own)) for o, own in stars.items())
        near = [(d, s) for d, s in near if d <= near[min(9, len(near) - 1)][0] + 1e-9]
        assert row.n_neighbors == len(near)
        if near:
            assert math.isclose(row.farthest_km, near[-1][0], rel_tol=1e-9, abs_tol=1e-6)
            assert math.isclose(row.prediction, sum(s for _, s in near) / len(near), rel_tol=1e-9)


def test_double_listings(spark):
    # Made up for the test: names a few edits apart, with odd spacing, accents and very short ones.
    random = np.random.default_rng(3)
    base = ["The Old Spoon", "  the  old\tspoon ", "Café Zoé", "cafe zoe", "", " ", "A", "ab", "Bistro Nord", "Bistro Süd", "日本 食堂"]
    letters = "abcé o"
    rows = []
    for i in range(240):
        name = base[i % len(base)]
        for _ in range(random.integers(0, 4)):
            at, kind = random.integers(0, len(name) + 1), random.integers(0, 3)
            name = name[:at] + (letters[random.integers(0, 6)] if kind else "") + name[at + (kind < 2):]
        rows.append((f"b{i}", name, [10.0, -10.0][i % 2] + random.uniform(-0.05, 0.05), [180.0, -179.99, 40.0][i % 3] + random.uniform(-0.02, 0.0)))
    got = listings.duplicate_listings(spark.createDataFrame(rows, "business_id string, name string, latitude double, longitude double")).collect()
    plain = {b: " ".join(name.lower().split()) for b, name, *_ in rows}
    want = {(a[0], b[0]): (edits(plain[a[0]], plain[b[0]]), km(a[2:], b[2:])) for a in rows for b in rows
            if a[0] < b[0] and plain[a[0]] and plain[b[0]] and km(a[2:], b[2:]) <= 5 and edits(plain[a[0]], plain[b[0]]) <= 2}
    assert len(got) == len(want) > 100
    for row in got:
        n, distance = want[row.business_a, row.business_b]
        assert row.edits == n and math.isclose(row.distance_km, distance, rel_tol=1e-9, abs_tol=1e-6)


def test_double_listings_match_sql(spark, data_root):
    folder = f"{data_root}/sf0.1"
    con = duckdb.connect()
    con.execute(f"CREATE VIEW businesses AS SELECT * FROM '{folder}/businesses.parquet'")
    want = con.execute(DUPLICATE_LISTINGS_SQL).df()
    assert len(want) > 0
    assert difference(jobs.duplicate_listings(spark, folder).toPandas(), want) is None


def test_similar_names_are_all_found_whatever_their_length(spark):
    rng = random.Random(3)
    # Names made up for the test.
    names = sorted({"".join(rng.choice("abé") for _ in range(rng.randrange(1, 12))) for _ in range(150)})
    frame = spark.createDataFrame([(n,) for n in names], "name string")
    want = frame.crossJoin(frame.withColumnRenamed("name", "other")).selectExpr("name", "other", "levenshtein(name, other) AS edits").filter("edits <= 2")
    for long in (40, 5, 0):
        assert sorted(listings.similar_names(frame, long).collect()) == sorted(want.collect())
