"""Supplier site planning against a plain search over a small made-up map."""

import math
import os
import random

import pytest

from pantry.functions.geo import EARTH_RADIUS_M
from pantry.jobs import places as jobs
from pantry.operators.nearest import sites_within
from pantry.plans import sites
from tests.oracle import check_against_sql


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_matches_reference_sql(spark, data_root, folder):
    data = os.path.join(data_root, folder)
    check_against_sql(jobs.plan_supplier_sites(spark, data), sites.PLAN_SUPPLIER_SITES_SQL, data, ordered=True)


def metres(a, b):
    (lon1, lat1), (lon2, lat2) = [tuple(map(math.radians, p)) for p in (a, b)]
    h = math.sin((lat2 - lat1) / 2) ** 2 + math.cos(lat1) * math.cos(lat2) * math.sin((lon2 - lon1) / 2) ** 2
    return 2 * EARTH_RADIUS_M * math.asin(min(1, math.sqrt(h)))


def test_sites_within_finds_all_and_only_those(spark):
    rng = random.Random(1)
    place = lambda: (rng.uniform(-180, 180), math.degrees(math.asin(rng.uniform(-1, 1))))
    points = [(i, *place(), rng.choice([0.0, 1e3, 1e5, 3e6, 1.2e7, 2.1e7])) for i in range(60)]
    known = [(i, *place()) for i in range(80)] + [(80 + i, lon + 1e-4, lat) for i, lon, lat, _ in points if abs(lat) < 80]
    found = sites_within(spark.createDataFrame(points, "p int, long double, lat double, radius double"),
                         spark.createDataFrame(known, "s int, long double, lat double"), "radius")
    expected = {(p, s) for p, *a, r in points for s, *b in known if metres(a, b) < r}
    rows = [(r.p, r.s) for r in found.collect()]
    assert len(rows) == len(set(rows)) and set(rows) == expected


def test_small_map(spark):
    rng = random.Random(2)
    towns = [(f"TOWN{i}", "KS", 35 + rng.random() * 5, -100 + rng.random() * 8) for i in range(25)]
    homes = [(c, rng.choice(towns)[0].lower(), "ks ") for c in range(90)]
    cities = spark.createDataFrame(towns + [("NOWHERE", "KS", None, None)], "city_name string, state_abbr string, lat double, long double")
    plan = lambda n: sites.plan_supplier_sites(
        cities, spark.createDataFrame(homes, "customer_id long, customer_city string, customer_state string"),
        spark.createDataFrame([(c,) for c, _, _ in homes], "customer_id long"),
        spark.createDataFrame([(1, "first", "Town0", "KS")], "supplier_id long, supplier_name string, supplier_city string, supplier_state string"), n)
    at = {t[0]: (t[3], t[2]) for t in towns}
    present = {c: metres(at[city.upper()], at["TOWN0"]) for c, city, _ in homes}
    expected = []
    while True:
        saving = {}
        for name, state, lat, long in towns:
            gained = {c: d for c, city, _ in homes if (d := metres(at[city.upper()], (long, lat))) < present[c] - 1}
            saving[name] = (sum(present[c] - d for c, d in gained.items()), gained)
        best = max(saving, key=lambda name: saving[name][0])
        if not saving[best][1]:
            break
        expected.append((best, len(saving[best][1]), saving[best][0] / 1609))
        present.update(saving[best][1])
    assert [(r.city_name, r.customers_gained) for r in plan(3).collect()] == [e[:2] for e in expected[:3]]
    everything = plan(40).collect()
    assert [r.city_name for r in everything] == [e[0] for e in expected]
    assert all(math.isclose(r.miles_saved, e[2], rel_tol=1e-9) for r, e in zip(everything, expected))
