"""Visit reports against reference SQL and plain Python."""

import os
from collections import Counter, defaultdict

import numpy as np
import pytest

from pantry.jobs import activity as jobs
from pantry.jobs import approx, places
from pantry.plans import approx as approx_plan
from pantry.plans import search, spelling, visits
from tests.oracle import check_against_sql, duck


@pytest.fixture(params=["sf0.01", "odd"])
def data_dir(request, data_root):
    return os.path.join(data_root, request.param)


@pytest.mark.parametrize("job,sql", [
    (jobs.peak_open_sessions, visits.PEAK_OPEN_SESSIONS_SQL),
    (jobs.recipes_viewed_together, visits.RECIPES_VIEWED_TOGETHER_SQL),
    (jobs.search_recipes, search.SEARCH_RECIPES_SQL),
], ids=["peak", "together", "search"])
def test_matches_reference_sql(spark, data_dir, job, sql):
    check_against_sql(job(spark, data_dir), sql, data_dir)


def edits(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        row, above = [i], row
        for j, y in enumerate(b, 1):
            row.append(min(above[j] + 1, row[-1] + 1, above[j - 1] + (x != y)))
    return row[-1]


def test_suggested_places_equal_all_comparisons(spark, data_dir):
    rows = places.suggest_known_places(spark, data_dir).collect()
    unknown = Counter((r.city_norm, r.state_norm) for r in places.validate_customer_addresses(spark, data_dir).collect()
                      if r.reason == "unknown_place")
    assert {(r.city_norm, r.state_norm): r.address_rows for r in rows} == unknown and len(rows) == len(unknown)
    known = defaultdict(set)
    for city, state in duck(data_dir).execute("SELECT city_name, state_abbr FROM us_cities").fetchall():
        known[state.strip(" ").upper()].add(city.strip(" ").upper())
    for r in rows:
        near = sorted((n, c) for c in known[r.state_norm] if (n := edits(r.city_norm, c)) <= 2)
        expected = (near[0][1], near[0][0], sum(n == near[0][0] for n, _ in near)) if near else (None, None, 0)
        assert (r.suggested_city, r.edits, r.equally_near) == expected


def test_short_and_long_names(spark):
    cities = spark.createDataFrame([(*c, 1.0, 1.0) for c in [("A", "X"), ("", "X"), ("ÉTÉ", "X"), ("ABCD", "Y")]],
                                   "city_name string, state_abbr string, lat double, long double")
    typed = ["b", "abc", "ete", "x" * 5000, "été!!"]
    table = spark.createDataFrame([(1, c, "x") for c in typed] + [(2, None, "x")], "customer_id long, customer_city string, customer_state string")
    found = {r.city_norm: (r.suggested_city, r.edits, r.equally_near) for r in spelling.suggest_known_places(table, cities).collect()}
    assert found == {"B": ("", 1, 2), "ABC": ("A", 2, 1), "ETE": ("ÉTÉ", 2, 1), "X" * 5000: (None, None, 0), "ÉTÉ!!": ("ÉTÉ", 2, 1)}


def test_trailing_users_within_five_percent(spark, data_dir, tmp_path):
    exact = duck(data_dir).execute("""
        WITH days AS (SELECT DISTINCT CAST(event_timestamp AS DATE) AS d, user_id FROM website_activity WHERE event_timestamp IS NOT NULL)
        SELECT a.d, count(DISTINCT b.user_id) FILTER (b.d > a.d - 7), count(DISTINCT b.user_id)
        FROM (SELECT DISTINCT d FROM days) a JOIN days b ON b.d <= a.d AND b.d > a.d - 28 GROUP BY a.d""").fetchall()
    found = {r.event_day: tuple(r)[1:] for r in approx.approx_trailing_active_users(spark, data_dir).collect()}
    assert set(found) == {d for d, _, _ in exact}
    for day, *counts in exact:
        assert all(abs(a - n) <= 0.05 * n for a, n in zip(found[day], counts)), (day, counts, found[day])
    stored = approx_plan.summarise_daily_users(spark.read.parquet(f"{data_dir}/website_activity.parquet"))
    day, week, _ = max(exact)
    assert approx_plan.distinct_users(stored, day.replace(year=1990), day.replace(year=1991)).first()[0] == 0
