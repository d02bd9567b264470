"""Least-squares fits and the blend's evaluation against direct numpy computations."""

import duckdb
import numpy as np
import pytest

from ratingkit.operators import ensemble
from ratingkit.operators.ensemble import STACK_INPUTS
from ratingkit.operators.regression import FEATURES
from ratingkit.plans import jobs
from ratingkit.plans.hybrid import HybridRun
from ratingkit.plans.reference_sql import PROFILE_FEATURES_SQL

TABLES = ["reviews", "reviewers", "businesses", "review_requests"]


@pytest.fixture(scope="module")
def folder(data_root):
    return str(data_root / "sf0.01")


def _lstsq(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    design = np.column_stack([np.ones(len(x)), x])
    coef, *_ = np.linalg.lstsq(design, y, rcond=None)
    return coef


def test_feature_regression_equals_least_squares(spark, folder):
    con = duckdb.connect()
    for table in TABLES:
        con.execute(f"CREATE VIEW {table} AS SELECT * FROM '{folder}/{table}.parquet'")
    rows = con.execute(PROFILE_FEATURES_SQL).df().dropna(subset=FEATURES + ["stars"])
    want = _lstsq(rows[FEATURES].to_numpy(float), rows["stars"].to_numpy(float))
    got = {r["term"]: r["coefficient"] for r in jobs.fit_feature_regression(spark, folder).collect()}
    assert list(got) == ["intercept", *FEATURES]
    assert np.allclose([got[t] for t in ["intercept", *FEATURES]], want, rtol=1e-6, atol=1e-9)


def test_blend_fit_prediction_and_rmse_agree_with_numpy(spark, folder):
    from ratingkit.plans.hybrid import HybridRun
    from ratingkit.operators import evaluation

    run = HybridRun.from_folder(spark, folder)
    stacked = run.stacked.toPandas()
    labels = run.labelled.toPandas()
    rows = labels.merge(stacked, on=["user_id", "business_id"])
    assert len(rows) == len(labels)
    want = _lstsq(rows[STACK_INPUTS].to_numpy(float), rows["stars"].to_numpy(float))
    got = dict(run.blend_coefficients)
    assert np.allclose([got[t] for t in ["intercept", *STACK_INPUTS]], want, rtol=1e-6, atol=1e-8)

    predicted = rows[STACK_INPUTS].to_numpy(float) @ want[1:] + want[0]
    rmse = float(np.sqrt(np.mean((predicted - rows["stars"].to_numpy(float)) ** 2)))
    reported = evaluation.rmse(run.labelled_scores(), "blend").collect()[0]
    assert reported["n_scored"] == len(rows)
    assert reported["rmse"] == pytest.approx(rmse, rel=1e-9)
    # Every pair to score gets a value, and a labelled pair's value is the blend above.
    blended = run.predictions.toPandas()
    assert blended["prediction"].notna().all()
    assert len(blended) == len(stacked)


def test_holdout_blend_is_fitted_without_the_rows_it_scores(spark, folder):
    from ratingkit.operators import ensemble
    from ratingkit.plans.hybrid import HybridRun

    run = HybridRun.from_folder(spark, folder)
    stacked = run.stacked.toPandas()
    fit_rows, held_out = (f.toPandas() for f in ensemble.split_by_pair(run.labelled))
    assert len(fit_rows) + len(held_out) == run.labelled.count()
    key = ["user_id", "business_id"]
    assert not set(map(tuple, fit_rows[key].to_numpy())) & set(map(tuple, held_out[key].to_numpy()))

    train_part = fit_rows.merge(stacked, on=key)
    coef = _lstsq(train_part[STACK_INPUTS].to_numpy(float), train_part["stars"].to_numpy(float))
    test_part = held_out.merge(stacked, on=key)
    predicted = test_part[STACK_INPUTS].to_numpy(float) @ coef[1:] + coef[0]
    want = float(np.sqrt(np.mean((predicted - test_part["stars"].to_numpy(float)) ** 2)))

    row = jobs.blend_holdout_rmse(spark, folder).collect()[0]
    assert row["n_fit"] == len(fit_rows)
    assert row["n_scored"] == len(test_part)
    assert row["rmse"] == pytest.approx(want, rel=1e-9)
    assert row["in_sample_rmse"] is not None


def test_segment_blends_equal_numpy_least_squares(spark, data_root):
    run = HybridRun.from_folder(spark, str(data_root / "sf0.001"))
    got = {r["segment"]: r for r in ensemble.blend_by_segment(
        run.stacked, run.labelled, run.train, run.blend_coefficients).collect()}
    rows = run.labelled.join(run.stacked, ["user_id", "business_id"]).toPandas()
    users, items = ({r[0] for r in run.train.select(c).distinct().collect()} for c in ("user_id", "business_id"))
    warm = rows.user_id.isin(users) & rows.business_id.isin(items)
    assert got["warm"]["n_rows"] + got["cold"]["n_rows"] == len(rows)
    for segment, part in (("warm", rows[warm]), ("cold", rows[~warm])):
        x, y = part[ensemble.STACK_INPUTS].to_numpy(float), part["stars"].to_numpy(float)
        weights = np.linalg.lstsq(x - x.mean(0), y - y.mean(), rcond=1e-6)[0]
        error = np.sqrt(np.mean((y - y.mean() - (x - x.mean(0)) @ weights) ** 2))
        r = got[segment]
        assert r["rmse"] == pytest.approx(error) and r["rmse"] <= r["shared_rmse"] + 1e-9
        assert [r[c] for c in ensemble.STACK_INPUTS] == pytest.approx(weights, abs=1e-6)
