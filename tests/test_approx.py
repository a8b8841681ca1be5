import math
import os

import pytest

from pantry.jobs import approx as jobs
from tests.oracle import duck


def _exact_daily_distinct(sf_dir, column):
    con = duck(sf_dir)
    return dict(con.execute(
        f"SELECT CAST(event_timestamp AS DATE), count(DISTINCT {column}) FROM website_activity "
        f"WHERE event_timestamp IS NOT NULL GROUP BY 1").fetchall())


@pytest.fixture(params=["sf0.01", "odd"])
def data_dir(request, data_root):
    return os.path.join(data_root, request.param)


@pytest.mark.parametrize("job,column,name", [
    (jobs.approx_daily_unique_sessions, "session_id", "approx_sessions"),
    (jobs.approx_daily_unique_users, "user_id", "approx_users"),
])
def test_daily_distinct_within_five_percent(spark, data_dir, job, column, name):
    sf_dir = data_dir
    exact = _exact_daily_distinct(sf_dir, column)
    got = {r.event_day: r[name] for r in job(spark, sf_dir).collect()}
    assert set(got) == set(exact)
    for day, n in exact.items():
        assert abs(got[day] - n) <= 0.05 * n, (day, got[day], n)
