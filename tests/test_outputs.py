"""Stored outputs: a rerun adds a newer version and keeps the earlier one."""

import os

from ratingkit.plans import jobs
from ratingkit.plans.hybrid import read_predictions_csv, write_predictions_csv
from ratingkit.session import current_version


def test_rerun_adds_a_version_and_readers_take_the_newest(spark, data_root, scratch):
    folder = str(data_root / "sf0.001")
    first = jobs.latest_rating_per_pair(spark, folder, output_dir=scratch)
    first_version = current_version(spark, scratch)
    second = jobs.latest_rating_per_pair(spark, folder, output_dir=scratch)
    second_version = current_version(spark, scratch)
    assert second_version > first_version
    assert os.path.isdir(first_version)
    assert sorted(map(tuple, first.collect())) == sorted(map(tuple, second.collect()))


def test_parsed_exports_are_marked_complete(spark, data_root, scratch):
    jobs.load_training_ratings(spark, str(data_root / "sf0.001"), output_dir=scratch)
    version = current_version(spark, scratch)
    assert version is not None
    assert os.path.isdir(f"{version}/rows") and os.path.isdir(f"{version}/quarantine")


def test_prediction_csv_is_headed_and_sorted(spark, data_root, scratch):
    result = jobs.write_predictions_csv(spark, str(data_root / "sf0.001"), output_dir=scratch)
    version = current_version(spark, scratch)
    parts = sorted(p for p in os.listdir(version) if p.startswith("part-"))
    lines = []
    for part in parts:
        with open(os.path.join(version, part)) as handle:
            body = handle.read().splitlines()
        assert body[0] == "user_id,business_id,prediction"
        lines += body[1:]
    keys = [tuple(line.split(",")[:2]) for line in lines]
    assert keys == sorted(keys)
    assert len(keys) == result.count()


def test_prediction_csv_keeps_odd_ids(spark, scratch):
    rows = [(" u1 ", "b,1", 1.1), ("", 'b"2"', 0.1 + 0.2), ("u\t", " ", 3.0), ("u1", "b,1", 1e-300)]
    write_predictions_csv(spark.createDataFrame(rows, "user_id STRING, business_id STRING, prediction DOUBLE"),
                          f"{scratch}/csv")
    assert sorted(map(tuple, read_predictions_csv(spark, f"{scratch}/csv").collect())) == sorted(rows)
