"""The choice of the factorisation model's settings, and recommendations against later likes."""

import datetime as dt

import duckdb
import pytest

from ratingkit.plans import jobs
from ratingkit.plans.reference_sql import POPULARITY_BACKTEST_SQL


def test_best_setting_is_chosen(spark, data_root):
    rows = jobs.tune_factorization(spark, f"{data_root}/sf0.001").collect()
    assert {(r["rank"], r.regularisation) for r in rows} == {(r, g) for r in (5, 10, 20) for g in (0.03, 0.1, 0.3)}
    chosen, = (r for r in rows if r.chosen)
    assert chosen.tuning_rmse == min(r.tuning_rmse for r in rows) and chosen.validation_rmse > 0
    assert len({r.n_scored for r in rows}) == 1 and all(r.validation_rmse is None for r in rows if not r.chosen)


def test_recommendations_against_later_likes(spark, data_root):
    folder = f"{data_root}/sf0.01"
    got = {r.model: r for r in jobs.recommendation_backtest(spark, folder).collect()}
    con = duckdb.connect()
    con.execute(f"CREATE VIEW reviews AS SELECT * FROM '{folder}/reviews.parquet'")
    assert tuple(got["popularity"]) == pytest.approx(con.execute(POPULARITY_BACKTEST_SQL).fetchone())
    for row in got.values():
        assert row.n_users == got["popularity"].n_users > 0
        assert 0 <= max(row.precision, row.recall) <= row.hit_rate <= 1
