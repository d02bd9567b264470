"""Every job with reference SQL returns exactly what the SQL states."""

import duckdb
import pytest

from frames import difference
from ratingkit.plans import jobs
from ratingkit.plans.reference_sql import reference_queries

TABLES = ["reviews", "reviewers", "businesses", "review_requests"]


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(data_root, request):
    """The sf0.01 tables, and a copy of them with extra nulls, copies and repeated keys."""
    return str(data_root / request.param)


@pytest.fixture(scope="module")
def duck(folder):
    con = duckdb.connect()
    for table in TABLES:
        con.execute(f"CREATE VIEW {table} AS SELECT * FROM '{folder}/{table}.parquet'")
    return con


@pytest.mark.parametrize("name", sorted(reference_queries()))
def test_job_matches_reference_sql(spark, duck, folder, scratch, name):
    job = getattr(jobs, name)
    kwargs = {"output_dir": scratch} if "output_dir" in job.__code__.co_varnames else {}
    got = job(spark, folder, **kwargs).toPandas()
    want = duck.execute(reference_queries()[name]).df()
    assert len(want) > 0
    assert difference(got, want) is None, difference(got, want)
