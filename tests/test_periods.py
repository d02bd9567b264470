"""Distinct raters of periods from monthly summaries against exact counts."""

from ratingkit.plans import jobs


def test_estimates_are_near_the_exact_numbers(spark, data_root, scratch):
    folder = f"{data_root}/sf0.1"
    rated = {}
    for row in spark.read.parquet(f"{folder}/reviews.parquet").filter("stars BETWEEN 1 AND 5").selectExpr(
            "date_trunc('MONTH', created_at) AS month", "user_id").distinct().collect():
        rated.setdefault(row.month.date(), set()).add(row.user_id)
    got = {(r.first_month, r.last_month): r.raters for r in jobs.distinct_raters_by_period(spark, folder, scratch).collect()}
    months = sorted(rated)
    assert len(got) == len(months) * (len(months) + 1) // 2
    for i, first in enumerate(months):
        people = set()
        for last in months[i:]:
            people |= rated[last]
            assert abs(got[first, last] / len(people) - 1) <= 0.05
