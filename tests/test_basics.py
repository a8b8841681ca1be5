import os

import pytest

from pantry.jobs import basics as jobs
from pantry.plans import orders
from tests.oracle import check_against_sql


@pytest.mark.parametrize("job, sql", [(jobs.place_points, jobs.PLACE_POINTS_SQL),
                                      (jobs.order_price_statistics, jobs.ORDER_PRICE_STATISTICS_SQL)])
def test_operator_jobs_match_sql(spark, sf_dir, job, sql):
    df = job(spark, sf_dir)
    if "point" in df.columns:
        df, sql = df.select("city_name", "state_abbr", "point.*"), f"SELECT city_name, state_abbr, point.* FROM ({sql})"
    check_against_sql(df, sql, sf_dir)
