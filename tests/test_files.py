"""Export files: exact line numbers across splits, and the whole job from files."""

import json
import math
import os

import pytest

from ratingkit.plans import jobs
from ratingkit.sources import files


def test_line_numbers_are_exact_when_files_are_split(spark, scratch):
    paths = []
    for k, count in enumerate([1, 57, 240]):
        path = os.path.join(scratch, f"part {k}.txt")
        with open(path, "w") as handle:
            handle.write("".join(f"file {k} line {n}\n" for n in range(1, count + 1)))
        paths.append(path)
    previous = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "300")
    try:
        rows = files.read_lines(spark, paths).collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", previous)
    assert len(rows) == 1 + 57 + 240
    for r in rows:
        k = int(r["file_name"].split()[1].split(".")[0])
        assert r["line"] == f"file {k} line {r['line_no']}"


def _number(value):
    return None if value is None or (isinstance(value, float) and math.isnan(value)) else value


def test_whole_job_from_export_files_equals_the_job_on_tables(spark, data_root, scratch):
    folder = str(data_root / "sf0.001")
    train = jobs.latest_rating_per_pair(spark, folder, output_dir=os.path.join(scratch, "t"))
    requests = spark.read.parquet(f"{folder}/review_requests.parquet")
    profiles = jobs.latest_reviewer_profile(spark, folder)
    businesses = spark.read.parquet(f"{folder}/businesses.parquet")

    exports = os.path.join(scratch, "exports")
    os.makedirs(exports)
    with open(os.path.join(exports, "yelp_train.csv"), "w") as handle:
        handle.write("user_id, business_id, stars\n")
        for r in train.select("user_id", "business_id", "stars").collect():
            handle.write(f"{r[0]},{r[1]},{r[2]}\n")
    with open(os.path.join(exports, "yelp_val.csv"), "w") as handle:
        handle.write("user_id, business_id, stars\n")
        for r in requests.select("user_id", "business_id", "stars", "holdout").collect():
            label = "" if r[2] is None or r[3] != "validation" else r[2]
            handle.write(f"{r[0]},{r[1]},{label}\n")
    with open(os.path.join(exports, "user.json"), "w") as handle:
        for r in profiles.select("user_id", "review_count", "useful", "average_stars").collect():
            handle.write(json.dumps({"user_id": r[0], "review_count": r[1], "useful": r[2],
                                     "average_stars": _number(r[3]), "friends": []}) + "\n")
    with open(os.path.join(exports, "business.json"), "w") as handle:
        for r in businesses.select("business_id", "stars", "review_count").collect():
            handle.write(json.dumps({"business_id": r[0], "stars": _number(r[1]),
                                     "review_count": r[2], "attributes": {"wifi": "no"}}) + "\n")

    from_files = jobs.hybrid_from_exports(
        spark, os.path.join(exports, "yelp_train.csv"), os.path.join(exports, "yelp_val.csv"),
        os.path.join(exports, "user.json"), os.path.join(exports, "business.json"),
        output_dir=os.path.join(scratch, "out"))
    from_tables = jobs.hybrid_rating_predictions(spark, folder, output_dir=os.path.join(scratch, "o2"))
    got = {(r[0], r[1]): r[2] for r in from_files.collect()}
    want = {(r[0], r[1]): r[2] for r in from_tables.collect()}
    assert set(got) == set(want)
    for key, value in want.items():
        assert got[key] == pytest.approx(value, rel=1e-9, abs=1e-9)
